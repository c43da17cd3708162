"""Staging tables in the cluster's shared checkpoint directory.

Reused DataFrames and the state of iterative jobs are materialized as Parquet. Unlike a cache, this
survives executor loss. It also truncates lineage, enables column pruning for each reader, and
gives the planner accurate size statistics.
"""

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import cache
from threading import Lock
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from martwright.files import ScratchFolder
from martwright.session import overridden

# A table's shuffle files are never read after it is written, so they can be removed without
# waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
COMPRESSION = "zstd"

Result = TypeVar("Result")

_writers: Counter[SparkSession] = Counter()
_overrides: dict[SparkSession, ExitStack] = {}
_writers_lock = Lock()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in the `with` block.

    Blocks may overlap across threads, so the last one to exit restores the setting.
    """
    with _writers_lock:
        if not _writers[spark]:
            _overrides[spark] = ExitStack()
            _overrides[spark].enter_context(overridden(spark, SHUFFLE_CLEANUP_SETTINGS))
        _writers[spark] += 1
    try:
        yield
    finally:
        with _writers_lock:
            _writers[spark] -= 1
            if not _writers[spark]:
                del _writers[spark]
                _overrides.pop(spark).close()


@cache
def _local_temp_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="martwright-", ignore_cleanup_errors=True)


def get_staging_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Only a local session may leave it unset; it gets a folder that goes when the process ends.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_root().name


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the staging root."""
    return output_dir or f"{get_staging_root(spark)}/output-{uuid4().hex}"


class Workspace:
    """Context manager for a job's staging tables, deleted on exit unless passed to `keep`."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: dict[ScratchFolder, DataFrame | None] = {}
        self._started = ExitStack()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self._started.close()
        while self._tables:
            self._tables.popitem()[0].remove_if_own()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a staging table and return a DataFrame that reads it."""
        folder = ScratchFolder(self._spark, get_staging_root(self._spark))
        self._tables[folder] = None
        with freeing_shuffles(self._spark):
            rows.write.mode("append").parquet(folder.path, compression=COMPRESSION)
        self._tables[folder] = self._spark.read.schema(rows.schema).parquet(folder.path)
        return self._tables[folder]

    def store_side_by_side(self, *builders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Build and store independent tables concurrently, so stragglers don't leave cores idle."""

        def build_and_store(build: Callable[[], DataFrame]) -> DataFrame:
            return self.store(build())

        with ThreadPoolExecutor(len(builders)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self._spark)(build_and_store), build
                )
                for build in builders
            ]
            return [future.result() for future in futures]

    def start(self, step: Callable[[], Result]) -> Callable[[], Result]:
        """Run `step` in a background thread and return a function that waits for its result.

        On exit, the workspace waits for all running steps before deleting any tables.
        """
        pool = self._started.enter_context(ThreadPoolExecutor(1))
        return pool.submit(inheritable_thread_target(self._spark)(step)).result

    def store_with(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, float]:
        """Like `store`, but also compute the aggregate `metric` (0 if null) in the same pass."""
        observation = Observation()
        table = self.store(rows.observe(observation, metric.alias("measure")))
        return table, observation.get["measure"] or 0

    def store_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        return self.store_with(rows, count("*"))

    def _give_up(self, table: DataFrame) -> list[ScratchFolder]:
        folders = [
            folder for folder, stored in list(self._tables.items()) if stored is table
        ]
        for folder in folders:
            del self._tables[folder]
        return folders

    def release(self, *tables: DataFrame) -> None:
        """Delete staging tables early, ignoring any that this workspace doesn't own."""
        for table in tables:
            for folder in self._give_up(table):
                folder.remove_if_own()

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a staging table beyond the `with` block, until the application exits."""
        for folder in self._give_up(table):
            folder.remove_at_exit()
        return table


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block.

    Uses `spark` if given, otherwise the DataFrame's own session.
    """
    with Workspace(spark or rows.sparkSession) as workspace:
        yield workspace.store(rows)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` until the application exits, so that lazy results can still read them."""
    with Workspace(rows.sparkSession) as workspace:
        return workspace.keep(workspace.store(rows))


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, float]:
    """Like `materialize`, but also compute the aggregate `metric` (0 if null) in the same pass."""
    with Workspace(rows.sparkSession) as workspace:
        table, value = workspace.store_with(rows, metric)
        return workspace.keep(table), value
