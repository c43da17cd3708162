"""File operations missing from the DataFrame API, for any file system that Spark can access."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Uniquely named directories created by this process. Nothing outside them is ever deleted.
_OWNED_PATHS: set[str] = set()
_SCHEMA_CONVERTER_CLASS = (
    "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter"
)


class Folder:
    """A directory on a Hadoop file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java_class(self, name: str):
        return getattr(self._spark._jvm, name)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._root).toString()

    def uri(self) -> str:
        """Return the `qualified` path as a percent-encoded URI."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def names(self) -> list[str]:
        if not self._fs.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._root)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order matching the glob `pattern`, fetching only that one."""
        sorted_matches = self._fs.globStatus(self._child(pattern))
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._root).getLength()

    def parquet_columns(self) -> StructType:
        """Read the schema of the first top-level Parquet file, if any, without a Spark job."""
        entries = self._fs.listStatus(self._root) if self._fs.exists(self._root) else []
        visible_entries = (
            entry for entry in entries if entry.getPath().getName()[0] not in "_."
        )
        first_entry = next(visible_entries, None)
        if first_entry is None or not first_entry.isFile() or not first_entry.getLen():
            return StructType()
        input_file = self._java_class(
            "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromStatus(first_entry, self._fs.getConf())
        reader = self._java_class("org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
        try:
            parquet_schema = reader.getFileMetaData().getSchema()
        finally:
            reader.close()
        sql_conf = self._spark._jsparkSession.sessionState().conf()
        spark_schema = self._java_class(_SCHEMA_CONVERTER_CLASS)(sql_conf).convert(
            parquet_schema
        )
        return StructType.fromJson(json.loads(spark_schema.json()))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically; raise `FileExistsError` if it already exists."""
        temp_path = self._child(f".{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def remove_if_own(self) -> bool:
        """Delete the directory if it is this process's `ScratchFolder` or a direct child of one."""
        if _OWNED_PATHS.isdisjoint([self.path, self.path.rpartition("/")[0]]):
            return False
        removed = self._fs.delete(self._root, True)
        _OWNED_PATHS.discard(self.path)
        return removed


class ScratchFolder(Folder):
    """A uniquely named directory that this process creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "staging-"):
        self.name = prefix + uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")
        self.create()
        _OWNED_PATHS.add(self.path)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._root)
