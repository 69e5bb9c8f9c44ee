"""Parse numbers, dates and ids from trimmed spreadsheet cells.

A cell that is malformed or overflows its type parses as null. Formats are validated before casting
because Spark's casts are far more lenient: they accept the part number `12E5` as a number and the
invoice number `2026` as a date. Numbers are never converted to floating point.

Each function takes a column name and builds one SQL expression. A batch of statements needs about a
hundred of them, and composing them from `Column` calls would cost seconds in JVM round trips.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierbook.functions.money import MONEY_TYPE, RATE_TYPE

_UNSIGNED = r"[0-9]+(?:\.[0-9]+)?"
_NUMBER = rf"[+-]?{_UNSIGNED}"
_YEAR = r"(?!0000)[0-9]{4}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ISO_DATE = rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}(?: {_TIME})?"


def _match_or_null_sql(text: str, pattern: str) -> str:
    """Build SQL that returns `text` if it fully matches `pattern`, otherwise null."""
    return rf"if({text} RLIKE r'\A{pattern}\z', {text}, NULL)"


def _divide_by_100_sql(number_text: str) -> str:
    """Build SQL that divides a numeric string by 100 by appending an exponent, so only the cast rounds."""
    return f"concat({number_text}, 'E-2')"


def _parse_rate_sql(cell: str, percent: bool, decimal_comma: bool) -> str:
    stripped = f"replace({cell}, '%')"
    number = _match_or_null_sql(
        f"replace({stripped}, ',', '.')" if decimal_comma else stripped, _NUMBER
    )
    return (
        f"try_cast({_divide_by_100_sql(number) if percent else number} AS {RATE_TYPE})"
    )


def _parse_iso_date_sql(cell: str) -> str:
    return f"try_cast({_match_or_null_sql(cell, _ISO_DATE)} AS date)"


def _parse_us_date_sql(cell: str, separators: str) -> str:
    pattern = rf"([0-9]{{1,2}})([{separators}])([0-9]{{1,2}})\2({_YEAR})"
    return f"try_cast(regexp_replace({_match_or_null_sql(cell, pattern)}, r'{pattern}', '$4-$1-$3') AS date)"


def parse_number(cell: str, data_type: str) -> Column:
    """Parse a plain decimal number, rounding half away from zero to the scale of `data_type`."""
    return F.expr(f"try_cast({_match_or_null_sql(cell, _NUMBER)} AS {data_type})")


def parse_integer(cell: str) -> Column:
    """Parse a number and round it to an integer."""
    return parse_number(cell, "decimal(10,0)").try_cast("int")


def is_zero(cell: str) -> Column:
    """Check whether the cell is zero, allowing a sign, padding and decimals. Null returns false."""
    return F.expr(rf"coalesce({cell} RLIKE r'\A[+-]?0+(?:\.0+)?\z', false)")


def parse_money(cell: str, data_type: str = MONEY_TYPE) -> Column:
    """Parse an amount or quantity, ignoring dollar signs and thousands separators."""
    return parse_number(f"replace(replace({cell}, '$'), ',')", data_type)


def money_or_zero(cell: str) -> Column:
    """Parse an amount with `parse_money`, defaulting to 0 for blank or invalid cells."""
    return F.zeroifnull(parse_money(cell))


def parse_rate(cell: str, *, percent: bool, decimal_comma: bool = False) -> Column:
    """Parse a rate, stripping any percent sign and dividing by 100 if `percent` is true."""
    return F.expr(_parse_rate_sql(cell, percent, decimal_comma))


def infer_rate(cell: str) -> Column:
    """Parse a rate given as a percentage or a fraction: `5%`, `5` and `0.05` give 0.05; invalid values give 0."""
    unsigned_number = _match_or_null_sql(cell, _UNSIGNED)
    return F.expr(rf"""coalesce(CASE
            WHEN contains({cell}, '%') THEN {_parse_rate_sql(cell, percent=True, decimal_comma=True)}
            WHEN {cell} RLIKE r'\A0*[1-9]' THEN try_cast({_divide_by_100_sql(unsigned_number)} AS decimal(7,4))
            ELSE try_cast({unsigned_number} AS decimal(7,4))
        END, 0.0)""")


def parse_iso_date(cell: str) -> Column:
    """Parse a valid `yyyy-MM-dd` date with an optional time of day."""
    return F.expr(_parse_iso_date_sql(cell))


def parse_us_date(cell: str, separator: str) -> Column:
    """Parse a valid date written as month, day and four-digit year, delimited by `separator`."""
    return F.expr(_parse_us_date_sql(cell, separator))


def parse_date(cell: str) -> Column:
    """Parse a valid date in any of the ISO or US formats that vendors use."""
    return F.expr(
        f"coalesce({_parse_iso_date_sql(cell)}, {_parse_us_date_sql(cell, '/-')})"
    )


def clean_id(cell: str) -> Column:
    """Normalize an identifier that a spreadsheet may have stored as a float: `0123.0` gives `0123`."""
    return F.expr(rf"regexp_replace({cell}, r'\A([0-9]+)\.0+\z', '$1')")
