"""Exact money: amounts rounded half-up to cents as decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(38,2)"


def cents(amount: Column) -> Column:
    """Round a double half-up to cents as an exact decimal.

    The cast rounds the shortest decimal text of the double, so 2.675 gives
    2.68.  Values beyond the decimal range give NULL instead of failing.
    """
    return amount.try_cast(CENTS)


def sum_cents(amount: Column) -> Column:
    """Exact sum of amounts rounded to cents; 0 for an empty group."""
    return F.coalesce(F.sum(cents(amount)), F.lit(0).cast(CENTS)).cast(CENTS)
