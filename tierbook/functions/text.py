"""Normalize and compare manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierbook.functions import ColumnOrName

# Characters with the Unicode White_Space property. Spark's built-in `trim` only removes ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def clean_text(column: str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return F.expr(clean_text_sql(column))


def clean_text_sql(text: str) -> str:
    """Build the SQL equivalent of `clean_text` for a SQL expression."""
    return f"nullif(btrim({text}, '{WHITESPACE}'), '')"


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is null, empty or only whitespace."""
    return F.coalesce(trimmed(text), F.lit("")) == ""


def collapsed(text: ColumnOrName) -> Column:
    """Trim text and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def name_key(name: ColumnOrName) -> Column:
    """Normalize a name's case and whitespace for matching, returning null if it is blank."""
    return F.nullif(F.lower(collapsed(name)), F.lit(""))


def strip_leading_zeros(text: ColumnOrName) -> Column:
    """Strip leading zeros, which spreadsheets drop from zip codes and account numbers."""
    return F.ltrim(text, F.lit("0"))


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether text contains `substring` (which must be lowercase), ignoring case. Null returns false."""
    return F.coalesce(F.lower(text).contains(substring), F.lit(False))
