"""Exact decimal arithmetic and formatting for amounts. All rounding is half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierbook.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(25,2)"
RATE_TYPE = "decimal(9,6)"


def as_total(amount: ColumnOrName) -> Column:
    """Cast an amount to `TOTAL_TYPE`, replacing null with 0."""
    return F.zeroifnull(amount).cast(TOTAL_TYPE)


def total(column: str, where: Column | None = None) -> Column:
    """Sum a column, optionally over only the rows matching `where`. Return 0 if there are no values."""
    return as_total(F.sum(column if where is None else F.when(where, F.col(column))))


def totals(*columns: str, **aliased_columns: str) -> list[Column]:
    """Build a `total` per column. Positional columns keep their names; `alias=column` arguments are aliased."""
    columns_by_alias = {column: column for column in columns} | aliased_columns
    return [
        F.expr(f"CAST(coalesce(sum({column}), 0) AS {TOTAL_TYPE}) AS {alias}")
        for alias, column in columns_by_alias.items()
    ]


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two decimals and round to two places, returning null if the denominator is 0.

    Spark already rounds high-precision quotients, and double rounding can be off by 0.01. Truncating the
    quotient to three places is exact and keeps every digit that affects the final rounding.
    """
    scaled = as_column(numerator) * 1000
    thousandths = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return F.round(thousandths * Decimal("0.001"), 2)


def attainment(sales: ColumnOrName, objective: ColumnOrName) -> Column:
    """Return sales as a percentage of the objective, or 0 if the objective is not positive."""
    return as_total(
        F.when(
            as_column(objective) > 0, rounded_ratio(as_column(sales) * 100, objective)
        )
    )


def share_of_total(amount: ColumnOrName, total_amount: ColumnOrName) -> Column:
    """Return `amount / total_amount` as a double, or null if `total_amount` is not positive."""
    return F.when(
        as_column(total_amount) > 0,
        as_column(amount).cast("double") / as_column(total_amount).cast("double"),
    )


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount as `$1,234.50` or `$-1,234.50` regardless of locale, preserving nulls."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def format_percent(percentage: ColumnOrName) -> Column:
    """Format a decimal with two places as a percentage, e.g. `1234.50%`."""
    return F.concat(as_column(percentage).cast("string"), F.lit("%"))
