"""Output tables with atomic commits.

Overwriting in place loses the table if the job fails midway, and can't empty a partition. Instead,
each write goes to a new directory and is committed by a small manifest listing the directories
that make up the table. Readers see the snapshot before or after a write, never a partial write.

    line_mart/data/<write id>/month=2020-08/part-....parquet
    line_mart/manifests/00000007.json

Writes never delete files; `unused_folders` lists what a retention job can remove.
"""

import json
from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from martwright.files import Folder, ScratchFolder
from martwright.functions.dates import format_month
from martwright.operators.slices import rebalance_by_month
from martwright.sources.schemas import validate_schema
from martwright.staging import COMPRESSION, freeing_shuffles

_EMPTY_MANIFEST = {"version": 0, "stamp": None, "folders": []}

# The data for one write: a single DataFrame or batches with the same schema.
DataFrameOrBatches = DataFrame | Sequence[DataFrame]


def _as_batches(data: DataFrameOrBatches) -> Sequence[DataFrame]:
    return [data] if isinstance(data, DataFrame) else data


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_month(folder: str) -> str:
    return folder.partition("month=")[2]


class Table:
    """A manifest-based table that supports one writer at a time.

    If `month_of` names a non-null date or timestamp column, data is partitioned by its month and
    sorted by it within each file, and individual months can be read and overwritten. A write's
    `stamp` is an idempotency token committed atomically with the data, so a restarted job can
    check whether that write completed.

    Data is shuffled by month before writing, unless `arranged` indicates that it is already
    partitioned with few months per task. Batches are written sequentially, each cleaning up its
    shuffle files, and are committed together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        month_of: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.month_of = month_of
        self._manifests = Folder(spark, f"{path}/manifests")
        latest_file = self._manifests.last_name("*.json")
        self._manifest = (
            json.loads(self._manifests.read_text(latest_file))
            if latest_file
            else _EMPTY_MANIFEST
        )

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._manifest["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def stamp(self) -> str | None:
        """The idempotency token of the last committed write."""
        return self._manifest["stamp"]

    @property
    def months(self) -> set[str]:
        return {_parse_partition_month(folder) for folder in self._manifest["folders"]}

    def months_from(self, start_month: str) -> set[str]:
        return {month for month in self.months if month >= start_month}

    @property
    def writes(self) -> list[str]:
        """The write IDs referenced by the current manifest, oldest first."""
        return list(dict.fromkeys(map(_parse_write_id, self._manifest["folders"])))

    @property
    def folders(self) -> list[tuple[str, str]]:
        """The partition month, if any, and path of each data directory."""
        return [
            (_parse_partition_month(name), self._path_of(name))
            for name in self._manifest["folders"]
        ]

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return StructType.fromJson(self._manifest["schema"])

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or only of `months`. Later writes don't affect it."""
        return self._read(
            lambda folder: months is None or _parse_partition_month(folder) in months
        )

    def read_with_month(self) -> DataFrame:
        """Read the table with its `month` column ('yyyy-MM'), which supports partition pruning."""
        schema = self.schema.add("month", "string")
        dfs = [
            self.spark.read.load(
                [
                    path
                    for _, path in self.folders
                    if path.startswith(self._path_of(write_id))
                ],
                self._manifest["format"],
                schema,
                basePath=self._path_of(write_id),
            )
            for write_id in self.writes
        ]
        return reduce(
            DataFrame.union, dfs or [self.read().withColumn("month", lit(""))]
        )

    def read_last_write(self) -> DataFrame:
        return self._read(
            lambda folder: _parse_write_id(folder) == self._manifest["write"]
        )

    def replace(
        self, data: DataFrameOrBatches, stamp: str | None = None, arranged: bool = False
    ) -> DataFrame:
        """Overwrite the table with `data` and return the new snapshot."""
        self._write(data, [], stamp, arranged)
        return self.read()

    def replace_months(
        self,
        data: DataFrameOrBatches,
        months: Collection[str],
        stamp: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Drop the partitions for `months` and append `data`, matching columns by name."""
        retained_folders = [
            folder
            for folder in self._manifest["folders"]
            if _parse_partition_month(folder) not in months
        ]
        self._write(
            list(map(self.aligned, _as_batches(data))),
            retained_folders,
            stamp,
            arranged,
        )

    def append(self, df: DataFrame, stamp: str | None = None) -> None:
        """Append `df`, matching columns by name."""
        self.replace_months(df, (), stamp)

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact the most recent writes into one, applying `transform` to their rows.

        Compaction stops at a write more than twice the size of all newer writes combined, so each
        row is rewritten only a logarithmic number of times.
        """
        merged_ids, merged_size = [], 0
        for write_id in reversed(self.writes):
            write_size = Folder(self.spark, self._path_of(write_id)).size_in_bytes()
            if len(merged_ids) > 1 and write_size > 2 * merged_size:
                break
            merged_ids.append(write_id)
            merged_size += write_size
        compacted = transform(
            self._read(lambda folder: _parse_write_id(folder) in merged_ids)
        )
        retained_folders = [
            folder
            for folder in self._manifest["folders"]
            if _parse_write_id(folder) not in merged_ids
        ]
        self._write(compacted, retained_folders, None)

    def aligned(self, df: DataFrame) -> DataFrame:
        """Return `df` in the table's column order, raising on a name or type mismatch."""
        if not self.exists:
            return df
        validate_schema(df.schema, self.schema, f"rows for {self.path}")
        return df.select(*self.schema.names)

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and uncommitted writes.

        Call this only while no job is using the table.
        """
        unreferenced_writes = set(
            Folder(self.spark, f"{self.path}/data").names()
        ) - set(self.writes)
        active_paths = {path for _, path in self.folders}
        partition_paths = [
            f"{path}/{name}"
            for path in map(self._path_of, self.writes)
            for name in Folder(self.spark, path).names()
            if _parse_partition_month(name)
        ]
        return sorted(
            {*map(self._path_of, unreferenced_writes), *partition_paths} - active_paths
        )

    def _path_of(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _read(self, predicate: Callable[[str], bool]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).format(self._manifest["format"])
        return reader.load(
            list(map(self._path_of, filter(predicate, self._manifest["folders"])))
        )

    def _write(
        self,
        data: DataFrameOrBatches,
        retained_folders: list[str],
        stamp: str | None,
        arranged: bool = False,
    ) -> None:
        batches = _as_batches(data)
        schema = batches[0].schema
        target = ScratchFolder(self.spark, f"{self.path}/data", prefix="")
        with freeing_shuffles(self.spark):
            for batch in batches:
                self._write_files(batch, target, arranged)
        manifest = {
            "version": self.version + 1,
            "format": self.file_format,
            "write": target.name,
            "stamp": stamp,
            "folders": retained_folders + self._folders_in(target),
            "schema": schema.jsonValue(),
        }
        self._manifests.publish_text(
            f"{manifest['version']:08d}.json", json.dumps(manifest)
        )
        self._manifest = manifest

    def _write_files(
        self, df: DataFrame, target: ScratchFolder, arranged: bool
    ) -> None:
        options = (
            {"compression": COMPRESSION}
            if self.file_format in ("parquet", "orc")
            else {}
        )
        if self.month_of is None:
            df.write.save(target.path, self.file_format, "append", **options)
            return
        partitioned = df if arranged else rebalance_by_month(df, self.month_of)
        partitioned = partitioned.withColumn("month", format_month(self.month_of))
        partitioned.sortWithinPartitions("month", self.month_of).write.save(
            target.path, self.file_format, "append", partitionBy="month", **options
        )

    def _folders_in(self, target: ScratchFolder) -> list[str]:
        if self.month_of is None:
            return [target.name]
        return [
            f"{target.name}/{name}"
            for name in target.names()
            if _parse_partition_month(name)
        ]
