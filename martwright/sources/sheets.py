"""Manually maintained lookup sheets, stored in a single table.

Keys are matched exactly. Each sheet is deduplicated to the latest row per key, so joining to a
sheet never causes fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    map_from_entries,
    max_by,
    struct,
)

from martwright.operators import Keys, as_key_list
from martwright.operators.joins import lookup

# These sheets are keyed by key1 and key2, all others by key1 alone.
COMPOSITE_KEY_SHEETS = ("zone", "top60")

BROADCAST_LIMIT_BYTES = 4 * 1024 * 1024


class Sheets:
    """Lookups against the mapping sheets, which are broadcast only if known to be small on disk."""

    def __init__(self, df: DataFrame, size_in_bytes: int | None = None):
        self._rows = df
        self.are_small = (
            size_in_bytes is not None and size_in_bytes <= BROADCAST_LIMIT_BYTES
        )
        self._by_key_count: dict[int, DataFrame] = {}

    def _in_force(self, key_count: int) -> DataFrame:
        """Return one row per key with a map from sheet name to its latest values.

        The DataFrame is memoized so that all lookups in a plan share its computation.
        """
        if key_count not in self._by_key_count:
            keys = ["key1", "key2"][:key_count]
            entries = (
                self._rows.filter(
                    col("sheet").isin(*COMPOSITE_KEY_SHEETS) == (key_count == 2)
                )
                .groupBy(*keys, "sheet")
                .agg(max_by(struct("value1", "value2"), "row_id").alias("values"))
                .groupBy(*keys)
                .agg(map_from_entries(collect_list(struct("sheet", "values"))))
            )
            self._by_key_count[key_count] = (
                broadcast(entries) if self.are_small else entries
            )
        return self._by_key_count[key_count]

    def attach(self, df: DataFrame, on: Keys, sheets: Sequence[str]) -> DataFrame:
        """Add a `<sheet>_entry` struct of value1 and value2 per sheet, null for unmatched keys.

        `on` names the columns of `df` to join to key1 and, for composite-key sheets, key2.
        """
        join_keys = as_key_list(on)
        joined = lookup(
            df, self._in_force(len(join_keys)).toDF(*join_keys, "_entries"), join_keys
        )
        entry_exprs = [f"_entries['{sheet}'] AS {sheet}_entry" for sheet in sheets]
        return joined.selectExpr("* EXCEPT (_entries)", *entry_exprs)
