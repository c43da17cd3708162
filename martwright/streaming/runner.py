"""Helpers for reading landing directories as streams and starting streaming queries."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martwright.functions.money import total
from martwright.session import apply_defaults, overridden, get_shuffle_partitions
from martwright.sources.schemas import SOURCE_SCHEMAS
from martwright.sources.tables import Table
from martwright.staging import staged

# Takes a micro-batch and its ID. An interrupted batch is replayed with the same rows and ID.
BatchHandler = Callable[[DataFrame, int], None]

# Once a table consists of this many writes, the most recent ones are compacted into larger files.
COMPACT_AFTER_WRITES = 50

# State has an entry per ID, so use RocksDB to keep it on disk rather than on the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SHUFFLE_PARTITIONS_PER_STATE_PARTITION = 8


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the Parquet files in `<landing_dir>/<table>` as a stream, using the table's schema."""
    apply_defaults(spark)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{landing_dir}/{table}"
    )


def stateful_query_settings(
    spark: SparkSession, partitions: int | None
) -> AbstractContextManager[None]:
    """Temporarily set the Spark config inherited by stateful queries started in the `with` block.

    The first run permanently fixes the number of state partitions. Each partition commits in every
    micro-batch, so the default is a fraction of the shuffle partition count (which is sized for the
    data volume), but no less than the number of cores.
    """
    scaled_partitions = (
        get_shuffle_partitions(spark) // SHUFFLE_PARTITIONS_PER_STATE_PARTITION
    )
    num_partitions = partitions or max(
        scaled_partitions, spark.sparkContext.defaultParallelism
    )
    return overridden(
        spark,
        STATE_STORE_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)},
    )


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: timedelta | None
) -> StreamingQuery:
    """Start or resume a query. If `every` is None, process all available data and then stop."""
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
    return writer.option("checkpointLocation", checkpoint_dir).start()


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to `handler`.

    The batch is staged first, so it is computed only once and the handler runs in the caller's
    session, with accurate size statistics and adaptive query execution.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, stream.sparkSession) as staged_df:
            handler(staged_df, batch_id)

    return start(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint_dir,
        every,
    )


def append_idempotent(
    table: Table,
    df: DataFrame,
    batch_id: int,
    compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Append `df` unless this batch is already committed, and return the rows the batch wrote.

    When earlier batches are compacted, only the rows returned by `compact_fn` are retained.
    """
    commit_tag = f"batch {batch_id}"
    if table.stamp != commit_tag:
        if len(table.writes) >= COMPACT_AFTER_WRITES:
            table.compact(compact_fn)
        table.append(df, commit_tag)
    return table.read_last_write()


def update_totals_idempotent(
    totals: Table, deltas: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add `deltas` to a small table of totals by `keys`, unless this batch is already committed."""
    commit_tag = f"batch {batch_id}"
    if totals.stamp != commit_tag:
        combined = deltas.unionByName(totals.read()) if totals.exists else deltas
        sums = [total(name).alias(name) for name in deltas.columns if name not in keys]
        totals.replace(combined.groupBy(*keys).agg(*sums), commit_tag)
