"""Column expressions for raw text: trimming, symbols and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters stripped from both ends of raw text: space, tab,
# line feed, vertical tab, form feed and carriage return.
_SPACE_CHARS = " \t\n\u000b\f\r"

# A decimal number between white space: optional sign, digits with an optional fraction,
# optional exponent. NaN, infinity, words and thousands separators fail.
NUMBER_PATTERN = r"^[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove white space at both ends of a string column."""
    return F.trim(_col(c), F.lit(_SPACE_CHARS))


def normalize_symbol(c: Column | str) -> Column:
    """Symbols compare after trimming and upper-casing."""
    return F.upper(strip_space(c))


def is_valid_number(c: Column | str) -> Column:
    """True when the text is a finite decimal number between white space, false otherwise."""
    text = _col(c)
    return F.coalesce(text.rlike(NUMBER_PATTERN) & (F.abs(text.try_cast("double")) < F.lit(float("inf"))),
                      F.lit(False))


def parse_number(c: Column | str) -> Column:
    """Parse text as a finite double; null for anything that is not one.

    The pattern rules out forms that the cast accepts but a decimal number may not have
    (NaN, infinity, type suffixes, hexadecimal). The cast itself ignores white space.
    """
    return F.when(is_valid_number(c), _col(c).try_cast("double"))


def parse_whole_number(c: Column | str) -> Column:
    """Parse text as a number and keep its whole part as a long ('1714.0' -> 1714)."""
    return parse_number(c).try_cast("long")


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes null; other text is kept exactly."""
    col = _col(c)
    return F.when(col != "", col)
