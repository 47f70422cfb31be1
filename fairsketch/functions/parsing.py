"""Strict text-to-number parsing as Spark column expressions.

Everything here stays inside the JVM (regular expressions and casts), so the
parsing of raw lines keeps whole-stage code generation and needs no Python
worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space as Python's str.strip() sees it for ASCII text: space, tab,
# line feed, vertical tab, form feed and carriage return.
_OUTER_WS = " \t\n\x0b\f\r"

# A signed 64-bit integer written as an optional sign and ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and carriage returns too)."""
    return F.btrim(col, F.lit(_OUTER_WS))


def strict_long(col: Column) -> Column:
    """Parse text as a signed 64-bit integer, or null when it is not one.

    Valid text is, after outer white space is removed, an optional ``+`` or
    ``-`` followed by ASCII digits; leading zeros are allowed and the value must
    fit in a signed 64-bit integer. Anything else (fractions, exponents, hex,
    thousands separators, non-ASCII digits, empty text) gives null.
    """
    s = strip_ws(col)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def strict_double(col: Column) -> Column:
    """Parse text as a finite decimal number, or null when it is not one.

    Surrounding white space is allowed; ``nan``, ``inf`` and values that
    overflow to infinity are rejected.
    """
    s = strip_ws(col)
    v = s.try_cast("double")
    return F.when(s.rlike(DECIMAL_PATTERN) & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)
