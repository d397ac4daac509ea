"""Calendar arithmetic used by the models.

Month and year differences count calendar boundaries crossed, not elapsed
time: from 31 January to 1 February is one month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date the models are computed as of when a caller gives none.
DEFAULT_AS_OF = dt.date(2026, 7, 18)


def as_date(value) -> Column:
    """A date literal from a ``date``, an ISO string or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(end, start)


def years_between(start: Column, end: Column) -> Column:
    """Calendar years crossed from ``start`` to ``end``."""
    return F.year(end) - F.year(start)


def months_between(start: Column, end: Column) -> Column:
    """Calendar months crossed: 12 * year difference + month difference."""
    return years_between(start, end) * 12 + (F.month(end) - F.month(start))
