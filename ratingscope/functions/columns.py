"""Column expressions for typing raw review and catalog fields.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
PLAIN_DECIMAL = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$"


def nan_to_null(c: Column) -> Column:
    """A floating-point value with NaN read as missing (null)."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: Column, floating: bool) -> Column:
    """True where the value is null, or NaN in a floating-point column."""
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, ties to even, on the scaled double (as NumPy does)."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def whole_number(text: Column) -> Column:
    """The text, trimmed of spaces, as a whole number; null unless it is one."""
    t = F.trim(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def vote_pair(helpful: Column) -> tuple[Column, Column]:
    """Helpful and total votes from text such as ``[2, 3]``.

    Leading and trailing brackets are stripped and the rest is split at the first
    comma; each part must be one whole number, else that vote count is null.
    """
    parts = F.split(F.btrim(helpful, F.lit("[]")), ",", 2)
    return whole_number(F.get(parts, 0)), whole_number(F.get(parts, 1))


def year_from_suffix(text: Column) -> Column:
    """The last four characters read as a number (the year of ``MM D, YYYY``), else null."""
    tail = F.right(text, F.lit(4))
    return F.when(tail.rlike(PLAIN_DECIMAL), tail.try_cast("double"))


def first_category(categories: Column) -> Column:
    """Element 0 of path 0 of a category-path list; null if absent or empty text."""
    return F.nullif(F.get(F.get(categories, 0), 0), F.lit(""))


def space_tokens(text: Column) -> Column:
    """Lower-case the text and split it at every single space, keeping empty tokens."""
    return F.split(F.lower(text), " ")


def safe_size(c: Column) -> Column:
    """Entry count of an array or map; null for a null collection under any size policy."""
    return F.when(c.isNotNull(), F.size(c))
