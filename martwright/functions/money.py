"""Amounts are summed in integer paise and converted to rupees last, so totals are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, rint, when

from martwright.functions import ColumnOrName, as_column

PAISE_PER_RUPEE = 100


def paise_to_rupees(amount_paise: ColumnOrName) -> Column:
    return as_column(amount_paise) / PAISE_PER_RUPEE


def paise(amount_rupees: ColumnOrName) -> Column:
    """Convert a mart's rupee column back to exact integer paise."""
    return rint(as_column(amount_rupees) * PAISE_PER_RUPEE).cast("bigint")


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `where`, returning 0 instead of null."""
    amount = as_column(amount) if where is None else when(where, as_column(amount))
    return coalesce(F.sum(amount), lit(0))


def list_total(amounts: ColumnOrName) -> Column:
    """Sum an array of paise amounts, ignoring nulls. A null or empty array yields 0."""
    zero = lit(0).cast("bigint")
    array_sum = aggregate(
        amounts, zero, lambda acc, amount: acc + coalesce(amount, zero)
    )
    return coalesce(array_sum, zero)
