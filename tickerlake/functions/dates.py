"""Date arithmetic for look-backs and partition names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_offset(col: Column | str, days: int) -> Column:
    """Subtract ``days`` calendar days from a date column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_sub(c, days)


def iso_date(col: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``, the form used in partition paths."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd")


def month_key(col: Column | str) -> Column:
    """``yyyy-MM`` of a date: the storage partition of every table."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")


def months_between_dates(start: dt.date, end_exclusive: dt.date) -> list[str]:
    """``yyyy-MM`` keys of every month overlapping ``[start, end_exclusive)``."""
    if end_exclusive <= start:
        return []
    last = end_exclusive - dt.timedelta(days=1)
    keys = []
    y, m = start.year, start.month
    while (y, m) <= (last.year, last.month):
        keys.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return keys
