"""Operators for time series with one row per day or month, small enough for a single partition."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
)

from martwright.functions import ColumnOrName


def fill_gaps(
    totals: DataFrame, period_col: str, unit: str, until: date | None = None
) -> DataFrame:
    """Add a row of zeros for each missing 'day' or 'month', up to `until` or the last row."""
    start = col(period_col)
    step = expr(f"INTERVAL 1 {unit}")
    if until is not None:
        totals = totals.filter(start <= until)
    gap_end = lead(start).over(Window.orderBy(period_col)) - step
    spans = totals.withColumn("_end", coalesce(gap_end, lit(until), start))
    filled = spans.withColumn("_period", explode(sequence(start, col("_end"), step)))
    return filled.select(
        col("_period").alias(period_col),
        *(
            when(col("_period") == start, col(name)).otherwise(0).alias(name)
            for name in totals.columns
            if name != period_col
        ),
    )


def cumulative_sum(value_col: ColumnOrName, period_col: str) -> Column:
    """Return the running total of `value_col` up to and including the current period."""
    return F.sum(value_col).over(Window.orderBy(period_col))
