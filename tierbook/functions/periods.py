"""Calendar month conversions for `yyyy-MM` strings (periods), month names and a continuous index for arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierbook.functions import ColumnOrName, as_column

MONTH_NAMES = tuple(
    "January February March April May June July August September October November December".split()
)
MONTH_COLUMNS = tuple(name.lower() for name in MONTH_NAMES)


def month_number(name: ColumnOrName) -> Column:
    """Convert an English month name to its number (1 to 12), or null if it is not recognized."""
    return F.nullif(F.find_in_set(name, F.lit(",".join(MONTH_NAMES))), F.lit(0))


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month, or null if either argument is null."""
    return F.make_date(year, month, F.lit(1))


def date_to_period(date: ColumnOrName) -> Column:
    """Convert a date to its `yyyy-MM` period."""
    return F.substring(as_column(date).cast("string"), 1, 7)


def make_period(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Build a period from a year and month number, or null if either is null."""
    return date_to_period(month_start(year, month))


def period_year(period: ColumnOrName) -> Column:
    return F.substring(period, 1, 4).cast("int")


def period_month(period: ColumnOrName) -> Column:
    return F.substring(period, 6, 2).cast("int")


def date_to_month_index(date: ColumnOrName) -> Column:
    """Convert a date to a month index that is continuous across year boundaries."""
    return F.year(date) * 12 + F.month(date) - 1


def period_to_month_index(period: ColumnOrName) -> Column:
    """Convert a period to a month index (see `date_to_month_index`)."""
    return period_year(period) * 12 + period_month(period) - 1


def month_index_to_year(index: ColumnOrName) -> Column:
    return F.floor(as_column(index) / 12).cast("int")


def month_index_to_period(index: ColumnOrName) -> Column:
    """Convert a month index (see `date_to_month_index`) to a period."""
    return make_period(month_index_to_year(index), as_column(index) % 12 + 1)


def explode_months() -> Column:
    """Generate one row per month number from 1 to 12, for reports that include empty months."""
    return F.explode(F.sequence(F.lit(1), F.lit(12)))
