"""Cleaning and typing of raw bar columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.schemas import PRICE

PRICE_FIELDS = ("open", "high", "low", "close", "adjusted_close")


def normalize_ticker(col: Column | str) -> Column:
    """Trim space characters (U+0020 only) from both ends, then upper-case.

    ``trim`` without a character set strips spaces only, so tabs stay, as
    the staging rule demands.
    """
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def nan_to_null(col: Column | str) -> Column:
    """Turn a floating NaN into NULL; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def to_price(col: Column | str) -> Column:
    """Double feed price to ``decimal(18,4)``, rounded half-up, NaN as NULL."""
    return nan_to_null(col).cast(PRICE)


def to_volume(col: Column | str) -> Column:
    """Double feed volume to bigint, truncated toward zero, NaN as NULL."""
    return nan_to_null(col).cast("bigint")


def cast_bar_types(long: DataFrame) -> DataFrame:
    """Cast long feed bars to bronze types.

    ``date`` becomes the calendar date of the session timestamp, prices become
    ``decimal(18,4)`` and volume bigint; NaN anywhere becomes NULL. Columns
    other than the bar fields (such as ``snapshot_date``) pass through in
    place.
    """
    exprs = []
    for name in long.columns:
        if name == "date":
            exprs.append(F.to_date("date").alias("date"))
        elif name in PRICE_FIELDS:
            exprs.append(to_price(name).alias(name))
        elif name == "volume":
            exprs.append(to_volume(name).alias(name))
        else:
            exprs.append(F.col(name))
    return long.select(*exprs)
