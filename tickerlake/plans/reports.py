"""Reports over the gold marts, as lazy DataFrames.

Latest-day reports keep only rows on one table-wide date, by a semi-join to a
one-row maximum. Callers that hold stored marts can look the date up first and
filter by it, so that scans skip other days.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.display import flag_label, ratio_to_percent, to_percent
from tickerlake.operators.filters import filter_tickers, latest_date, latest_snapshot
from tickerlake.operators.joins import join_snapshots
from tickerlake.operators.long_series import compound_by_parts
from tickerlake.operators.ordering import ordered_series, sort_by_metric
from tickerlake.operators.windows import returns_order, running_compound


def latest_signals(returns: DataFrame, averages: DataFrame, volatility: DataFrame) -> DataFrame:
    """Per-ticker signals on the latest date of ``returns``.

    Close, day return in percent, percent distance from the 30-row mean,
    30-row volatility in percent and the level-flag label, by distance from
    the mean, largest first (missing last, ties by ticker).
    """
    as_of = latest_date(returns)
    snap = join_snapshots(latest_snapshot(volatility, as_of),
                          latest_snapshot(averages, as_of),
                          latest_snapshot(returns, as_of))
    out = snap.select(
        "ticker", "close_price",
        to_percent("daily_return_pct").alias("return_pct"),
        ratio_to_percent("price_to_sma_30").alias("vs_30d_avg"),
        to_percent("annualized_volatility_30d").alias("vol_30d_pct"),
        flag_label("golden_cross_signal").alias("golden_cross"),
    )
    return sort_by_metric(out, "vs_30d_avg", ascending=False)


def cumulative_returns(returns: DataFrame, tickers: Iterable[str] | str | None = None) -> DataFrame:
    """Compounded percent return of the chosen tickers (all when None) over their history.

    The first row of each ticker is 0; a missing return counts as no move. Very
    long histories are spread over several tasks.
    """
    chosen = returns if tickers is None else filter_tickers(returns, tickers)
    return compound_by_parts(chosen, "daily_return_pct", returns_order, "compound").select(
        "ticker", "trading_date", to_percent("compound").alias("cumulative_return"))


def price_vs_averages(averages: DataFrame, ticker: str) -> DataFrame:
    """One ticker's close and both moving means, by date."""
    one = filter_tickers(averages, [ticker])
    return ordered_series(one, ["trading_date", "close_price", "sma_7", "sma_30", "ticker"]) \
        .drop("ticker")


def volatility_ranking(volatility: DataFrame, returns: DataFrame) -> DataFrame:
    """30-row annualized volatility in percent on the latest returns date, lowest first."""
    snap = latest_snapshot(volatility, latest_date(returns))
    out = snap.select("ticker", to_percent("annualized_volatility_30d").alias("vol_pct"))
    return sort_by_metric(out, "vol_pct", ascending=True)


def sector_cumulative_returns(sector_perf: DataFrame) -> DataFrame:
    """Each sector's mean daily return compounded into an equal-weight index path."""
    w = Window.partitionBy("sector").orderBy("trading_date")
    return sector_perf.select(
        "sector", "trading_date",
        to_percent(running_compound("avg_daily_return_pct", w)).alias("cumulative_return"))


def latest_sector_breadth(sector_perf: DataFrame) -> DataFrame:
    """Sector return and breadth on the sector mart's own latest date, lowest return first."""
    snap = latest_snapshot(sector_perf)
    out = snap.select("sector", to_percent("avg_daily_return_pct").alias("return_pct"),
                      "breadth_pct", "ticker_count")
    return sort_by_metric(out, "return_pct", ascending=True, tie="sector")
