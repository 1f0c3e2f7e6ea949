"""Numeric parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Excludes NaN, Infinity and hex forms.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer: optional minus sign, then digits.
INTEGER_PATTERN = r"^-?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(c: str | Column) -> Column:
    """True when the text is a plain decimal number (null-safe: false for null)."""
    return F.coalesce(_col(c).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(c: str | Column) -> Column:
    """The double a decimal text parses to, else null (null, empty, 'n/a', ...)."""
    c = _col(c)
    return F.when(is_decimal(c), c.try_cast("double"))


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round to ``places`` decimals with halves toward +infinity.

    ``floor(x * 10^p + 0.5) / 10^p`` in doubles; Spark's ``round`` rounds
    halves away from zero on the decimal value, which differs for negative
    halves and for doubles just below a half.
    """
    scale = float(10 ** places)
    return (F.floor(_col(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)).cast("double")


def format_number(c: str | Column, missing: str = "0.0") -> Column:
    """Shortest decimal text that reads back to the same double, plain notation.

    Whole numbers keep a trailing '.0'. Spark's double-to-string cast already
    gives the shortest round-trip digits; scientific notation is expanded.
    """
    c = _col(c)
    as_text = c.cast("string")
    expanded = F.regexp_replace(
        F.regexp_replace(c.try_cast("decimal(38,16)").cast("string"), "0+$", ""), r"\.$", ".0")
    plain = F.when(as_text.rlike("[eE]"), expanded).otherwise(as_text)
    return F.coalesce(plain, F.lit(missing))
