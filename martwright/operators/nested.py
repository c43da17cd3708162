"""Project and explode arrays of structs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, inline


def select_array_fields(array_col: str, fields: Sequence[str]) -> Column:
    """Select `fields` from each struct in `array_col`; a null element gets null fields.

    This enables Parquet nested column pruning, which a plain explode or filter doesn't.
    """
    return arrays_zip(*(col(f"{array_col}.{name}").alias(name) for name in fields))


def explode_fields(
    df: DataFrame, array_col: str, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode `array_col` into rows of the parent's `keep` columns and the element's `fields`.

    Null and empty arrays produce no rows.
    """
    projected = df.select(
        *keep, select_array_fields(array_col, fields).alias("_elements")
    )
    return projected.select(*keep, inline("_elements"))
