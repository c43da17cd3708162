"""Priced order lines from the order and line change streams.

Either side may arrive first or be corrected a year later, which rules out a time-bounded
stream-stream join. Instead, each side keeps a change log of its latest active versions, and the two
are joined at read time. A micro-batch needs no lookup against stored data, and an order change
writes one row regardless of how many lines the order has.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.dedupe import filter_active, get_latest_versions
from martwright.plans.lines import (
    AMOUNT_COLUMNS,
    project_line_versions,
    join_lines_to_orders,
    with_amounts,
)
from martwright.plans.orders import is_booked
from martwright.sources.tables import Table
from martwright.streaming.change_log import ChangeLog
from martwright.streaming.runner import start_foreach_batch

ORDER_FIELDS = ("order_id", "order_status", "order_type", "updated_at")
LINE_FIELDS = """
    order_line_id order_id order_line_status unit_qty per_unit_sp_paise order_line_sp_paise
    taxes_paise updated_at
""".split()


def _change_logs(spark: SparkSession, output_dir: str) -> list[ChangeLog]:
    return [
        ChangeLog(
            Table(spark, f"{output_dir}/priced_lines/{side}"),
            [key],
            newest_by="updated_at",
        )
        for side, key in (("orders", "order_id"), ("lines", "order_line_id"))
    ]


def price_lines(
    orders: DataFrame, lines: DataFrame, output_dir: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that maintains priced lines from streams of raw order and line versions."""
    is_line = col("order_line_id").isNotNull()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        order_log, line_log = _change_logs(batch_df.sparkSession, output_dir)
        latest_orders = get_latest_versions(batch_df.filter(~is_line), "order_id")
        latest_lines = get_latest_versions(batch_df.filter(is_line), "order_line_id")
        order_log.apply(batch_id, latest_orders.select(*ORDER_FIELDS))
        line_log.apply(batch_id, latest_lines.select(*LINE_FIELDS))

    order_changes = filter_active(orders).select(*ORDER_FIELDS)
    line_changes = filter_active(project_line_versions(lines)).select(*LINE_FIELDS)
    changes = order_changes.unionByName(line_changes, allowMissingColumns=True)
    return start_foreach_batch(
        changes, upsert_batch, f"{output_dir}/progress/priced_lines", every
    )


def priced_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the priced lines, equivalent to running `line_amounts` on all data ingested so far."""
    orders, lines = (log.read() for log in _change_logs(spark, output_dir))
    return with_amounts(join_lines_to_orders(orders.filter(is_booked()), lines)).select(
        *AMOUNT_COLUMNS
    )
