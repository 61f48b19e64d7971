"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral: optional sign, digits, optional fraction.
DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def strip_blank(c: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_decimal(c: Column) -> Column:
    """Text to double when, once stripped, it is a decimal numeral; null otherwise.

    ``' 5'``, ``'05'`` and ``'5.0'`` give 5.0; ``'?'``, ``'5,0'``, ``'x'``,
    ``'n/a'``, empty text and null give null.  Never raises, whatever the
    session's ANSI setting.
    """
    s = strip_blank(c.cast("string"))
    return F.when(s.rlike(DECIMAL_NUMERAL), s.try_cast("double"))
