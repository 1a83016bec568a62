"""Numeric parsing and money aggregation.

Money is stored as double. Sums go through DECIMAL(18,4) so that every amount
is rounded to four decimals before adding and the result does not depend on the
order in which rows arrive at the aggregate.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import as_column, strip_space

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MONEY = "decimal(18,4)"


def parse_amount(c: str | Column) -> Column:
    """Text to double: surrounding white space is ignored, anything that is not a
    finite decimal number gives null."""
    t = strip_space(as_column(c))
    x = F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
    # Spark orders NaN above every number, so one test drops NaN and both infinities.
    return F.when(F.abs(x) <= F.lit(sys.float_info.max), x)


def revenue(amount: str | Column = "amount") -> Column:
    """Sum of non-null amounts, each rounded to 4 decimals, as double; null if none."""
    return joined_sums(*money_sums(amount))


def money_sums(amount: str | Column = "amount") -> tuple[Column, Column]:
    """The exact sum of the amounts that MONEY can hold, and the sum of the others as doubles, which at that
    size have no four decimals to lose."""
    exact = as_column(amount).try_cast(MONEY)
    return F.sum(exact), F.sum(F.when(exact.isNull(), as_column(amount).cast("double")))


def joined_sums(exact: Column, large: Column) -> Column:
    """Both of the money sums in one double; null if there is neither."""
    return F.coalesce(exact.cast("double") + large, exact.cast("double"), large)


def amount_count(amount: str | Column = "amount") -> Column:
    """Number of non-null amounts, the divisor of the average ticket."""
    return F.count(as_column(amount))


def money_aggregates(amount: str | Column = "amount", with_avg: bool = True) -> list[Column]:
    """Order count, revenue and (optionally) the sum's divisor for the mean ticket."""
    out = [F.count(F.lit(1)).alias("total_orders"), revenue(amount).alias("revenue")]
    if with_avg:
        out.append(amount_count(amount).alias("_amounts"))
    return out


def with_avg_ticket(df, drop: bool = True):
    """Adds avg_ticket = revenue / non-null amounts from money_aggregates' output."""
    out = df.withColumn(
        "avg_ticket", F.when(F.col("_amounts") > 0, F.col("revenue") / F.col("_amounts"))
    )
    return out.drop("_amounts") if drop else out
