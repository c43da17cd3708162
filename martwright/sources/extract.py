"""Access to the raw marketplace tables."""

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64

from martwright.files import Folder
from martwright.operators.dedupe import get_current_rows
from martwright.session import apply_defaults
from martwright.settings import DEFAULT_SETTINGS, MartSettings
from martwright.sources.schemas import (
    SOURCE_SCHEMAS,
    VERSIONED_TABLE_KEYS,
    find_schema_mismatches,
    validate_schema,
    source_schema,
)
from martwright.sources.sheets import Sheets

CATALOG_PREFIX = "catalog:"


class Extract:
    """Reader for the raw tables at `source`, with the `settings` used to build marts from them.

    `source` is either a directory with a `<name>.parquet` file or subdirectory per table, or
    'catalog:<database>' for tables or views of any format in the session catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        settings: MartSettings = DEFAULT_SETTINGS,
    ):
        apply_defaults(spark)
        self.settings = settings
        self.spark = spark
        self.source = str(source).rstrip("/")
        self._in_catalog = self.source.startswith(CATALOG_PREFIX)
        self._tables: dict[str, DataFrame] = {}

    def _location(self, name: str) -> str:
        if self._in_catalog:
            return f"{self.source.removeprefix(CATALOG_PREFIX)}.{name}"
        return f"{self.source}/{name}.parquet"

    def _as_stored(self, name: str) -> DataFrame:
        read = self.spark.table if self._in_catalog else self.spark.read.parquet
        return read(self._location(name))

    def _as_declared(self, name: str) -> DataFrame:
        """Read a table and validate it against its declared schema.

        One Parquet footer is enough to validate most tables. The rest fall back to schema
        inference, which costs one Spark job per table.
        """
        location = self._location(name)
        declared_schema = source_schema(name)
        if not self._in_catalog:
            footer_schema = Folder(self.spark, location).parquet_columns()
            if not find_schema_mismatches(
                footer_schema, declared_schema, allow_extra=True
            ):
                return self.spark.read.schema(declared_schema).parquet(location)
        df = self._as_stored(name)
        validate_schema(df.schema, declared_schema, location, allow_extra=True)
        return (
            df.select(*declared_schema.names)
            if df.columns != declared_schema.names
            else df
        )

    def table(self, name: str) -> DataFrame:
        """Return all rows of a table with its declared columns, raising on a schema mismatch."""
        if name not in self._tables:
            self._tables[name] = self._as_declared(name)
        return self._tables[name]

    def narrowed(self, **overrides: DataFrame) -> "Extract":
        """Return a copy of this extract with the named tables replaced by the given DataFrames."""
        extract = copy(self)
        extract._tables = self._tables | overrides
        return extract

    def current(self, name: str) -> DataFrame:
        """Return the current row for each key in a versioned table."""
        return get_current_rows(self.table(name), VERSIONED_TABLE_KEYS[name])

    def check(self, *names: str) -> None:
        """Eagerly validate the named tables (all by default), raising if any is invalid."""
        for name in names or SOURCE_SCHEMAS:
            self.table(name)

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when any source file is added, removed or rewritten."""
        if self._in_catalog:
            paths = [
                path
                for name in SOURCE_SCHEMAS
                for path in self.table(name).inputFiles()
            ]
        else:
            paths = list(map(self._location, SOURCE_SCHEMAS))
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return files.agg(concat_ws("/", count("*"), F.hex(digest))).first()[0]

    @cached_property
    def sheets(self) -> Sheets:
        location = self._location("mapping_sheets")
        size = (
            None if self._in_catalog else Folder(self.spark, location).size_in_bytes()
        )
        return Sheets(self.table("mapping_sheets"), size)
