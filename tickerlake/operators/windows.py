"""Per-series window operators.

A series is one ticker's bars (or one sector's rows) in date order. Frames
count rows, not days: a gap of a week is one step. Rows sharing a date are
ordered by their values so every run sees the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tie-break of bars that share ticker and date, after the date itself.
SERIES_TIES = ("close_price", "open_price", "high_price", "low_price",
               "volume", "adjusted_close_price")


def series_order(df: DataFrame, date_col: str = "trading_date") -> list[Column]:
    """Ascending date, then the value tie-break (NULLs first) of the columns present."""
    ties = [F.col(c).asc_nulls_first() for c in SERIES_TIES if c in df.columns]
    return [F.col(date_col).asc()] + ties


def returns_order(df: DataFrame, date_col: str = "trading_date") -> list[Column]:
    """Series order of returns rows, which no longer carry the adjusted close.

    Rows equal in every remaining sort column are placed leader first: the
    one whose previous close came from an earlier row (not from its tied
    twin). Followers all carry a zero move, so any order among them gives
    the same values.
    """
    order = series_order(df, date_col)
    if "prev_close" in df.columns and "close_price" in df.columns:
        order.append(F.col("prev_close").eqNullSafe(F.col("close_price")).asc())
    return order


def series_window(df: DataFrame, group: str = "ticker",
                  date_col: str = "trading_date") -> WindowSpec:
    """Window over one group's rows in series order."""
    return Window.partitionBy(group).orderBy(*series_order(df, date_col))


def trailing(window: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return window.rowsBetween(1 - n, Window.currentRow)


def prev_value(col: str, window: WindowSpec) -> Column:
    """Value of the previous row in the window, however far back; NULL first."""
    return F.lag(col).over(window)


def rolling_mean(col: str, window: WindowSpec, n: int, scale: int | None = None) -> Column:
    """Mean of the non-NULL values over the last ``n`` rows; no minimum count.

    For a decimal column of scale ``s`` the exact decimal sum is scaled to an
    integer and divided once, so equal means always give equal doubles and a
    flat series can never compare above itself through rounding noise.
    """
    frame = trailing(window, n)
    count = F.count(col).over(frame)
    if scale is None:
        return F.try_divide(F.sum(F.col(col).cast("double")).over(frame), count.cast("double"))
    unit = 10 ** scale
    units = (F.sum(col).over(frame) * F.lit(unit)).cast("double")
    return F.try_divide(units, (count * F.lit(unit)).cast("double"))


def rolling_stddev(col: str, window: WindowSpec, n: int) -> Column:
    """Sample standard deviation of the non-NULL values over the last ``n`` rows.

    A NULL takes a frame slot but is not counted; fewer than two values give
    NULL.
    """
    return F.stddev_samp(col).over(trailing(window, n))


def running_compound(r: Column | str, window: WindowSpec) -> Column:
    """Running product of ``1 + r`` up to the current row, minus 1; NULL as 0.

    ``product`` handles zero and negative factors, which a sum of logs would
    not.
    """
    c = F.col(r) if isinstance(r, str) else r
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.product(F.lit(1.0) + F.coalesce(c, F.lit(0.0))).over(frame) - F.lit(1.0)


def decimal_scale(df: DataFrame, col: str) -> int | None:
    """Scale of a decimal column, or None for other types."""
    dtype = df.schema[col].dataType
    return dtype.scale if isinstance(dtype, T.DecimalType) else None
