"""Compare Spark results with reference SQL queries run by DuckDB on the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from martwright.sources.schemas import SOURCE_SCHEMAS


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = Path(source_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql(sql: str, source_dir: str) -> pa.Table:
    with connect(source_dir) as connection:
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all non-nested columns, with floats last because their rounding may differ."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: (pa.types.is_floating(field.type), field.name))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(result_df: DataFrame, sql: str, source_dir: str) -> int:
    """Assert equal column names, types and rows, and return the row count."""
    sql_result = run_sql(sql, source_dir)
    assert dict(result_df.dtypes) == {
        field.name: from_arrow_type(
            field.type, prefer_timestamp_ntz=True
        ).simpleString()
        for field in sql_result.schema
    }
    actual = _sort_table(result_df.toArrow())
    expected = _sort_table(sql_result)
    assert len(actual) == len(expected)
    for name in result_df.columns:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert not [pair for pair in pairs if not _values_match(*pair)], name
    return len(actual)
