"""Row filters: keys, ticker lists, date ranges and snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.dates import date_offset


def drop_null_keys(raw: DataFrame, ticker: str = "ticker", date: str = "date") -> DataFrame:
    """Keep rows that have both a ticker and a date; a blank ticker survives."""
    return raw.where(F.col(ticker).isNotNull() & F.col(date).isNotNull())


def drop_missing_close(long: DataFrame, close: str = "close") -> DataFrame:
    """Drop bars whose close is NULL or NaN; other missing fields stay."""
    c = F.col(close)
    return long.where(c.isNotNull() & ~F.isnan(c))


def ticker_in(col: str, tickers: Iterable[str] | str) -> Column:
    """Exact-match predicate on a list of tickers, or one; an empty list matches nothing."""
    values = [tickers] if isinstance(tickers, str) else list(tickers)
    if not values:
        return F.lit(False)
    return F.col(col).isin(values)


def filter_tickers(df: DataFrame, tickers: Iterable[str] | str,
                   ticker: str = "ticker") -> DataFrame:
    """Keep rows of the given tickers, compared exactly."""
    return df.where(ticker_in(ticker, tickers))


def date_range(col: str, start: dt.date, end: dt.date) -> Column:
    """Half-open ``start <= col < end`` on a date or midnight timestamp column.

    Comparing the column itself, not a function of it, lets the predicate
    reach the Parquet scan.
    """
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def since(df: DataFrame, mark: dt.date | None, look_back_days: int,
          date_col: str = "trading_date") -> DataFrame:
    """Rows on or after ``mark - look_back_days``; everything when there is no mark."""
    if mark is None:
        return df
    return df.where(F.col(date_col) >= date_offset(F.lit(mark), look_back_days))


def high_water_mark_of(df: DataFrame, date_col: str = "trading_date") -> dt.date | None:
    """Largest date of a frame as a driver-side scalar (None when empty).

    Used as a literal in later filters, so those filters reach the scan.
    """
    return df.agg(F.max(date_col)).collect()[0][0]


def latest_date(df: DataFrame, date_col: str = "trading_date") -> DataFrame:
    """One-row frame holding the table-wide latest date."""
    return df.agg(F.max(date_col).alias("_latest"))


def latest_snapshot(df: DataFrame, as_of: DataFrame | None = None,
                    date_col: str = "trading_date") -> DataFrame:
    """Rows on the table-wide latest date, not each group's latest row.

    ``as_of`` is a one-row frame naming the date (by default the latest date
    of ``df`` itself). The one-row side is broadcast: its size is fixed.
    """
    latest = as_of if as_of is not None else latest_date(df, date_col)
    latest = latest.select(F.col(latest.columns[0]).alias("_latest"))
    return (df.join(F.broadcast(latest), F.col(date_col) == F.col("_latest"), "left_semi"))
