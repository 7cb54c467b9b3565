"""Indicator arithmetic over moving statistics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_DAYS_PER_YEAR = 252


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def price_to_sma(close: Column | str, sma: Column | str) -> Column:
    """Close over its moving mean, NULL unless the mean is above zero."""
    s = _c(sma)
    return F.when(s > 0, _c(close).cast("double") / s)


def annualize(daily_sd: Column | str, periods: int = TRADING_DAYS_PER_YEAR) -> Column:
    """Scale a daily standard deviation to a year of ``periods`` sessions."""
    return _c(daily_sd) * F.lit(math.sqrt(periods))


def golden_cross(sma_short: Column | str, sma_long: Column | str) -> Column:
    """Level flag: 1 while the short mean is above the long one, else 0.

    NULL means compare as not above, so they give 0.
    """
    return F.when(_c(sma_short) > _c(sma_long), F.lit(1)).otherwise(F.lit(0)).cast("int")
