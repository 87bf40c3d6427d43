"""Strict parsing of day-first date text.

Fill dates arrive as text that is meant to be ``dd/MM/yyyy``. Only text of
exactly that shape (two-digit day and month, four-digit year, no blanks) that
also names a real calendar day is a date; everything else -- unpadded,
dashed, ISO, blank-padded, impossible days such as 31/02 -- becomes NULL.
The shape test is a JVM regular expression and the calendar test is
``try_to_date``, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly two ASCII digits, slash, two digits, slash, four digits.
DAY_MONTH_YEAR = "^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_day_month_year(col: str | Column) -> Column:
    """Date of a ``dd/MM/yyyy`` text, or NULL when the text is not exactly such a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DAY_MONTH_YEAR), F.try_to_date(c, "dd/MM/yyyy"))
