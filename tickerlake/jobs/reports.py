"""Report jobs over marts built from the input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.jobs import new_warehouse, read_input, silver_bars
from tickerlake.jobs.gold import sector_perf_of
from tickerlake.jobs.silver import most_traded_tickers
from tickerlake.operators import filters, joins, ordering
from tickerlake.operators.long_series import by_parts
from tickerlake.plans import dashboard, incremental, marts, reports, studies


def _latest_bars(bars: DataFrame, day: dt.date | None) -> DataFrame:
    """Bars of the latest date, after those that its longest window looks back to."""
    return bars.limit(0) if day is None else incremental.recent_bars(bars, day, max(marts.DEFAULT_WINDOWS))


def _latest_marts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns, averages and volatility rows of the latest date of all bars."""
    bars = silver_bars(spark, data_dir)
    day = filters.high_water_mark_of(bars)
    metrics = marts.with_metrics(_latest_bars(bars, day)).where(F.col("trading_date") == F.lit(day).cast("date"))
    return marts.returns_rows(metrics), marts.averages_rows(metrics), marts.volatility_rows(metrics)


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-day signals per ticker, by distance from the 30-row mean."""
    returns, averages, volatility = _latest_marts(spark, data_dir)
    return reports.latest_signals(returns, averages, volatility)


def signals_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-day signals per ticker from the stored marts.

    The date is looked up first, so that each scan gets it as a constant and
    skips the row groups of other days.
    """
    returns, averages, volatility = (read_input(spark, data_dir, f"gold_{x}")
                                     for x in ("returns", "averages", "volatility"))
    day = returns.agg(F.max("trading_date")).first()[0]
    return reports.latest_signals(*(x.where(F.col("trading_date") == F.lit(day).cast("date"))
                                    for x in (returns, averages, volatility)))


def same_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, averages and returns rows of the latest date joined by ticker."""
    returns, averages, volatility = _latest_marts(spark, data_dir)
    as_of = filters.latest_date(returns)
    snap = joins.join_snapshots(filters.latest_snapshot(volatility, as_of),
                                filters.latest_snapshot(averages, as_of),
                                filters.latest_snapshot(returns, as_of))
    return snap.select("ticker", "annualized_volatility_30d", "sma_30",
                       "price_to_sma_30", "daily_return_pct")


def latest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns rows on the table-wide latest date."""
    return _latest_marts(spark, data_dir)[0]


def volatility_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-day 30-row volatility, highest first, missing last."""
    returns, _, volatility = _latest_marts(spark, data_dir)
    snap = filters.latest_snapshot(volatility, filters.latest_date(returns))
    return ordering.sort_by_metric(snap.select("ticker", "annualized_volatility_30d"),
                                   "annualized_volatility_30d", ascending=False)


def compounded_percent(spark: SparkSession, data_dir: str, tickers=None) -> DataFrame:
    """Compounded percent return of ``tickers`` (every ticker by default)."""
    returns = by_parts(silver_bars(spark, data_dir), marts.daily_returns, 1)
    return reports.cumulative_returns(returns, tickers)


def price_and_means(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """One ticker's close and moving means by date; by default the most traded ticker."""
    bars = silver_bars(spark, data_dir)
    if ticker is None:
        ticker = most_traded_tickers(bars, 1)[0]
    return reports.price_vs_averages(marts.moving_averages(bars), ticker)


def volatility_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-day 30-row volatility in percent, lowest first."""
    returns, _, volatility = _latest_marts(spark, data_dir)
    return reports.volatility_ranking(volatility, returns)


def sector_index_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's equal-weight index path as a cumulative percent return."""
    return reports.sector_cumulative_returns(sector_perf_of(spark, data_dir))


def sector_breadth_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector returns and breadth on the sector mart's latest date: the last one of any ticker with a sector."""
    bars, sectors = silver_bars(spark, data_dir), read_input(spark, data_dir, "ticker_sectors")
    listed = bars.join(sectors, "ticker", "left_semi")
    day = filters.high_water_mark_of(listed)
    returns = marts.daily_returns(_latest_bars(listed, day)).where(F.col("trading_date") == F.lit(day).cast("date"))
    return reports.latest_sector_breadth(marts.sector_performance(returns, sectors))


def drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's deepest fall from a peak, with its dates."""
    return studies.worst_drawdowns(silver_bars(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns of following the moving-average signal and of plain holding."""
    return studies.backtest_cross_signal(silver_bars(spark, data_dir))


def weekly_and_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars per week and per month."""
    return studies.period_bars(silver_bars(spark, data_dir))


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """All values behind the dashboard's ticker sections, from the stored marts."""
    return dashboard.publish(spark, new_warehouse(spark), *(read_input(spark, data_dir, f"gold_{x}")
                                                            for x in ("returns", "averages", "volatility")))
