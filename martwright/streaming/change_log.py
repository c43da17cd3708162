"""An append-only change log that gives a streaming table upsert and delete semantics."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from martwright.operators.dedupe import top_row
from martwright.operators.joins import semi_join
from martwright.sources.tables import Table
from martwright.sources.updates import read_days
from martwright.streaming.runner import append_idempotent


class ChangeLog:
    """Merge-on-read table returning the latest row per key by `newest_by` (default: batch ID).

    Compaction drops superseded rows. If the table is partitioned by a time column, that column
    must be one of the `keys`.
    """

    def __init__(self, table: Table, keys: Sequence[str], newest_by: str = "_batch"):
        self.table = table
        self._keys = keys
        self._newest_by = newest_by

    def _newest(self, entries: DataFrame) -> DataFrame:
        return top_row(entries, self._keys, desc(self._newest_by), "_removed")

    def _rows(self, entries: DataFrame) -> DataFrame:
        return self._newest(entries).filter("NOT _removed").drop("_batch", "_removed")

    def apply(
        self, batch_id: int, upserts: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in `removed`, then apply `upserts`. Idempotent per batch."""
        entries = upserts.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones = removed.withColumn("_removed", lit(True))
            entries = entries.unionByName(tombstones, allowMissingColumns=True)
        entries = entries.withColumn("_batch", lit(batch_id).cast("long"))
        append_idempotent(self.table, entries, batch_id, self._newest)

    def read(self) -> DataFrame:
        return self._rows(self.table.read())

    def read_before(
        self, batch_id: int, days: Collection[date], keys_df: DataFrame
    ) -> DataFrame:
        """Return the rows for `days` that match `keys_df`, as they were before `batch_id`."""
        entries = read_days(self.table, days).filter(col("_batch") < batch_id)
        return self._rows(semi_join(entries, keys_df))
