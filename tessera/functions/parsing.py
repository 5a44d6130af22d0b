"""Column expressions shared by the line parsers.

The patterns are anchored and written so that Java and RE2 (DuckDB) agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the JVM's \s: space, tab, newline, carriage return, form feed, vertical tab.
WS_CLASS = r"[ \t\n\r\f\x0B]"

# A plain decimal: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# A decimal number that may also start or end with the point and carry an exponent.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(col: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(col, f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def field(parts: Column, index: int) -> Column:
    """0-based element of an array, null when the array is shorter."""
    return F.get(parts, index)


def is_number(text: Column, pattern: str = NUMBER) -> Column:
    return text.rlike(pattern)


def to_double(text: Column, pattern: str = NUMBER) -> Column:
    """The number in ``text``, or null when it is not a decimal number."""
    return F.when(text.rlike(pattern), text.try_cast("double"))


def first_invalid(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, or null when all pass.

    Each check is ``(condition_that_is_true_when_bad, reason)``.
    """
    expr = None
    for bad, reason in checks:
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr
