"""Return arithmetic between a close and the previous close."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.schemas import CHANGE


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def price_change(close: Column | str, prev: Column | str) -> Column:
    """Exact decimal difference, ``decimal(19,4)``; NULL if either is NULL."""
    return (_c(close) - _c(prev)).cast(CHANGE)


def simple_return(close: Column | str, prev: Column | str) -> Column:
    """Change over previous close as a fraction; NULL when prev is NULL or 0.

    The exact decimal change is cast to double before dividing, so the result
    is a double rather than a high-scale decimal.
    """
    return F.try_divide((_c(close) - _c(prev)).cast("double"), _c(prev).cast("double"))


def log_return(close: Column | str, prev: Column | str) -> Column:
    """Natural log of close over previous close.

    NULL when the ratio is NULL (missing side or zero previous close) or not
    above zero, so it never yields an infinity.
    """
    ratio = F.try_divide(_c(close).cast("double"), _c(prev).cast("double"))
    return F.when(ratio > 0, F.ln(ratio))
