"""Grouped aggregates: sector breadth statistics and dataset summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTOR_GROUP = ("sector", "trading_date")


def sector_ticker_count() -> Column:
    """Exact number of distinct tickers, whatever their return."""
    return F.count_distinct("ticker").alias("ticker_count")


def sector_mean_returns() -> list[Column]:
    """Equal-weight means of simple and log returns; NULLs ignored."""
    return [F.avg("daily_return_pct").alias("avg_daily_return_pct"),
            F.avg("daily_log_return").alias("avg_log_return")]


def sector_advance_decline() -> list[Column]:
    """Rows with a rise and rows with a fall; zero and NULL are neither."""
    return [F.count_if(F.col("daily_return_pct") > 0).alias("advancing_count"),
            F.count_if(F.col("daily_return_pct") < 0).alias("declining_count")]


def sector_extremes() -> list[Column]:
    """Largest and smallest return of the group."""
    return [F.max("daily_return_pct").alias("best_return_pct"),
            F.min("daily_return_pct").alias("worst_return_pct")]


def sector_dispersion() -> Column:
    """Sample standard deviation of returns across the group; NULL under two."""
    return F.stddev_samp("daily_return_pct").alias("return_dispersion")


def breadth_pct(advancing: Column | str, tickers: Column | str) -> Column:
    """Advancing over tickers, times 100, rounded half-up to one decimal.

    Computed as ``floor((2000 a + n) / (2 n)) / 10`` on whole numbers, which
    is the exact half-up rounding of ``100 a / n``; no binary rounding of
    the ratio can move a tie. NULL when there are no tickers.
    """
    a = F.col(advancing) if isinstance(advancing, str) else advancing
    n = F.col(tickers) if isinstance(tickers, str) else tickers
    tenths = F.floor(F.try_divide(F.lit(2000) * a + n, F.lit(2) * n))
    return F.when(n > 0, tenths / F.lit(10.0))


def approx_sector_ticker_count(joined: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tickers per sector and day (HyperLogLog++).

    For universes too wide for exact distinct counting; ``rsd`` is the
    target relative standard deviation. An error of 5% is five times the default,
    so that hardly any group among millions exceeds it.
    """
    return (joined.groupBy(*SECTOR_GROUP)
            .agg(F.approx_count_distinct("ticker", rsd).alias("approx_ticker_count")))


def dataset_summary(df: DataFrame, date_col: str = "trading_date") -> DataFrame:
    """Latest date, number of distinct tickers and the sorted ticker list.

    Tickers are reduced to one row each in a distributed step first (with
    their own latest date), so only one value per ticker reaches the final
    one-row aggregate.
    """
    per_ticker = df.groupBy("ticker").agg(F.max(date_col).alias("_last"))
    return per_ticker.agg(F.max("_last").alias("as_of"),
                          F.count("ticker").alias("ticker_count"),
                          F.sort_array(F.collect_list("ticker")).alias("tickers"))
