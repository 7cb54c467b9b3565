"""Distinct tickers per sector over months, quarters and years, from stored daily sketches.

Counts of days can't be added up, as a ticker trades on many of them. A sketch
of each day's tickers can: merged sketches count as if they had seen all days'
rows at once. So periods never go back to the returns, and a new day only adds
its own sketches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.aggregates import SECTOR_GROUP
from tickerlake.sources import tables

#: Logarithm of a sketch's registers. Counts stray by 0.8% (standard deviation), so 5% is
#: six times that. A sketch of few tickers is a short list, a full one takes 16 KB.
REGISTERS = 14
#: Calendar periods by the unit that :func:`date_trunc` takes.
PERIODS = ("month", "quarter", "year")


def daily_sketches(joined: DataFrame) -> DataFrame:
    """One sketch of tickers per sector and day of returns joined to sectors."""
    return joined.groupBy(*SECTOR_GROUP).agg(F.hll_sketch_agg("ticker", F.lit(REGISTERS)).alias("tickers"))


def refresh_sketches(spark: SparkSession, path: str, joined: DataFrame, since: dt.date | None = None) -> None:
    """Store the sketches of all days, or bring those from ``since`` on up to date."""
    if since is None or not tables.table_exists(spark, path):
        tables.write_table(daily_sketches(joined), path, "trading_date", ("sector",))
        return
    recent = joined.where(F.col("trading_date") >= F.lit(since))
    tables.replace_from(spark, path, daily_sketches(recent), since, "trading_date", ("sector",))


def count_by_period(sketches: DataFrame) -> DataFrame:
    """Approximate distinct tickers per sector and period.

    Columns: ``sector``, ``period``, ``period_start``, ``approx_ticker_count``.
    """
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "trading_date").cast("date").alias("period_start"))
                       for p in PERIODS])
    return (sketches.select("sector", "tickers", F.inline(starts)).groupBy("sector", "period", "period_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("tickers")).cast("double").alias("approx_ticker_count")))
