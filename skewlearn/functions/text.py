"""Text helpers for header and data lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, carriage returns included.
EDGE_SPACE = r"^\s+|\s+$"

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. NaN, infinities, hex and empty tokens fail.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of every kind (not only blanks)."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, EDGE_SPACE, "")


def is_plain_number(c: Column) -> Column:
    return c.rlike(PLAIN_NUMBER)


def parse_number(c: Column) -> Column:
    """The token as a double when it is a plain decimal number, else NULL."""
    return F.when(is_plain_number(c), c.try_cast("double"))
