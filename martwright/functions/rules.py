"""Classifiers built from ordered rules."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import when

from martwright.functions import ColumnOrName, as_column


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first (condition, value) pair whose condition is true.

    A null condition counts as false. A matching rule ends evaluation even if its value is null.
    """
    (condition, value), *remaining_rules = rules
    case_expr = when(condition, value)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def flag(condition: Column, true_value: object, false_value: object) -> Column:
    """Return `true_value` where `condition` is true, and `false_value` where it is false or null."""
    return when(condition, true_value).otherwise(false_value)


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    text = as_column(text)
    return reduce(or_, (text.contains(keyword) for keyword in keywords))


def keyword_bucket(text: ColumnOrName, buckets: Mapping[str, Sequence[str]]) -> Column:
    """Return the first bucket with a keyword in `text` (case-sensitive), or null if none match."""
    return first_match(
        (contains_any(text, keywords), name) for name, keywords in buckets.items()
    )
