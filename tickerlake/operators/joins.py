"""Equi-joins of the marts and the sector seed."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_sectors(returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Returns inner-joined to the seed on exact ticker equality.

    The seed is not normalised, so a padded or lower-case seed ticker matches
    nothing; a ticker listed twice joins twice; unmapped tickers vanish. Spark
    broadcasts the seed as long as its size in bytes is below the session's
    threshold.
    """
    return (returns.join(sectors.select("ticker", "sector", "industry"), "ticker", "inner")
            .select("sector", "industry", "trading_date", "ticker", "close_price",
                    "daily_return_pct", "daily_log_return"))


def join_averages(returns: DataFrame, averages: DataFrame) -> DataFrame:
    """Left join of returns rows to averages rows of the same ticker and date.

    An unmatched return keeps NULL means; a repeated key multiplies rows.
    """
    avg = averages.select("ticker", "trading_date", "sma_7", "sma_30")
    return returns.join(avg, ["ticker", "trading_date"], "left")


def join_snapshots(volatility: DataFrame, averages: DataFrame, returns: DataFrame) -> DataFrame:
    """Inner join of same-day volatility, averages and returns rows by ticker.

    A ticker missing from any side is absent; repeats multiply.
    """
    v = volatility.select("ticker", "annualized_volatility_30d", "golden_cross_signal")
    a = averages.select("ticker", "close_price", "sma_30", "price_to_sma_30")
    r = returns.select("ticker", "daily_return_pct")
    return v.join(a, "ticker", "inner").join(r, "ticker", "inner")
