"""Job registry for the command line.

A batch job is a public function whose only required parameters are `(spark, source_dir)` and that
returns a DataFrame. Any other parameters, such as `output_dir` and `as_of`, must have defaults.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from martwright.ingest.commissions import load_commissions
from martwright.ingest.sheets import load_sheets
from martwright.streaming.demand import count_demand
from martwright.streaming.dispatch import watch_dispatch
from martwright.streaming.ledger import post_commissions
from martwright.streaming.line_amounts import price_lines
from martwright.streaming.sessions import group_visits
from martwright.streaming.shipments import track_shipments
from martwright.streaming.state_counts import count_state_changes

BATCH_PACKAGES = (
    "plans ingest quality incremental reports network estimates models".split()
)

LOADS = {"sheets": load_sheets, "commissions": load_commissions}

# Maps each stream to its start function and the tables whose landing directories it reads.
STREAMS = {
    "priced_lines": (price_lines, ["seller_orders", "order_lines"]),
    "shipment_milestones": (track_shipments, ["state_transitions"]),
    "hourly_state_counts": (count_state_changes, ["state_transitions"]),
    "category_demand": (count_demand, ["order_lines"]),
    "dispatch_outcomes": (watch_dispatch, ["seller_orders", "state_transitions"]),
    "ledger": (post_commissions, ["order_commissions"]),
    "buyer_sessions": (group_visits, ["seller_orders"]),
}

Job = Callable[..., DataFrame]


def _is_job(function: Job) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [param.name for param in parameters if param.default is param.empty]
    return required == ["spark", "source_dir"] and not function.__name__.startswith("_")


def discover_batch_jobs() -> dict[str, Job]:
    jobs = {}
    for package in (import_module(f"martwright.{name}") for name in BATCH_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            jobs.update(
                (name, function) for name, function in functions if _is_job(function)
            )
    return jobs
