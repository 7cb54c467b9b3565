"""The data behind the dashboard's ticker sections, published from the stored marts.

Building no mart, the run looks up the latest date of the returns, reads that
day's rows for the latest-day sections and all rows for the histories, and
writes one table per section.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.display import ratio_to_percent, to_percent
from tickerlake.operators.filters import high_water_mark_of
from tickerlake.operators.joins import join_snapshots
from tickerlake.operators.long_series import compound_by_parts
from tickerlake.sources import tables


def _stored_order(_: DataFrame) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ("trading_date", "close_price", "daily_return_pct")]


def sections(returns: DataFrame, averages: DataFrame, volatility: DataFrame) -> dict[str, DataFrame]:
    """A frame per section: ``ticker``, ``trading_date`` and the section's metrics.

    ``signals`` and ``volatility`` are of the latest date of the returns,
    ``cumulative_returns`` and ``averages`` of all dates. Missing metrics stay
    NULL and repeated rows stay.
    """
    day = F.lit(high_water_mark_of(returns)).cast("date")
    today = [df.where(F.col("trading_date") == day) for df in (volatility, averages, returns)]
    compounded = compound_by_parts(returns.select("ticker", "trading_date", "close_price", "daily_return_pct"),
                                   "daily_return_pct", _stored_order, "compound")
    return {
        "signals": join_snapshots(*today).select(
            "ticker", day.alias("trading_date"), "close_price", to_percent("daily_return_pct").alias("return_pct"),
            ratio_to_percent("price_to_sma_30").alias("vs_30d_avg"),
            to_percent("annualized_volatility_30d").alias("vol_30d_pct"), "golden_cross_signal"),
        "cumulative_returns": compounded.select("ticker", "trading_date", to_percent("compound").alias("cumulative_return")),
        "averages": averages.select("ticker", "trading_date", "close_price", "sma_7", "sma_30"),
        "volatility": today[0].select("ticker", "trading_date", to_percent("annualized_volatility_30d").alias("vol_pct")),
    }


def publish(spark: SparkSession, root: str, returns: DataFrame, averages: DataFrame, volatility: DataFrame) -> DataFrame:
    """Write each section as the table ``<root>/dashboard/<section>``; returns all their values, one per row.

    Columns: ``section``, ``ticker``, ``trading_date``, ``metric``, ``value``.
    """
    values = []
    for name, rows in sections(returns, averages, volatility).items():
        path = tables.layer_path(root, "dashboard", name)
        tables.write_table(rows, path, "trading_date")
        stored = tables.read_table(spark, path)
        metrics = [F.col(c).cast("double").alias(c) for c in stored.columns[2:]]
        values.append(stored.select(F.lit(name).alias("section"), "ticker", "trading_date", *metrics)
                      .unpivot(["section", "ticker", "trading_date"], stored.columns[2:], "metric", "value"))
    return reduce(DataFrame.unionByName, values)
