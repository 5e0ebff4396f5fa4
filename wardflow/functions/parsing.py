"""Column expressions that turn raw text into numbers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

# An integer key, optionally written with a '.0' fraction (as exports of floats do).
INTEGER_KEY_PATTERN = r"^-?[0-9]+(\.0)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(c: str | Column) -> Column:
    """The whole text as a finite double when it is a decimal number, else null.

    A regular expression guards the cast, because a plain cast accepts
    'NaN', 'Infinity' and suffixes such as '1d', none of which count. Text
    that passes it is never NaN; only an overflowing exponent ('1e999')
    gives an infinity, which is dropped.
    """
    text = _col(c)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def chart_number(c: str | Column) -> Column:
    """A chart value as a number: trimmed of spaces, then a finite decimal, else null."""
    return decimal_or_null(F.trim(_col(c)))


def is_chart_number(c: str | Column) -> Column:
    """True when the chart text counts as a number (never null)."""
    return chart_number(c).isNotNull()


def integer_key(c: str | Column) -> Column:
    """A key written as an integer, with or without '.0', as a bigint; else null."""
    text = _col(c)
    whole = F.regexp_replace(text, r"\.0\z", "")
    return F.when(text.rlike(INTEGER_KEY_PATTERN), whole.try_cast("bigint"))


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))
