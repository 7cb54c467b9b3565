"""Longer studies of price history: drawdowns, a signal backtest and period bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.indicators import golden_cross
from tickerlake.functions.returns import simple_return
from tickerlake.operators.windows import SERIES_TIES, series_window
from tickerlake.plans.marts import with_moving_averages

PRICE_UNITS = 10_000


def _valid_price() -> Column:
    """Adjusted close as a whole number of its smallest unit; NULL unless above zero.

    Whole numbers divide to the same double whenever their ratios are equal,
    so equal falls tie and a common factor changes nothing.
    """
    price = F.col("adjusted_close_price")
    return F.when(price > 0, (price * PRICE_UNITS).cast("double"))


def worst_drawdowns(bars: DataFrame) -> DataFrame:
    """Each ticker's deepest fall from an earlier peak in adjusted price.

    Bars without a price above zero are skipped. Of equal falls the first
    counts. ``recovery_date`` is NULL while the peak is not reached again; a
    ticker that never fell has 0 and no dates.

    Columns: ``ticker``, ``max_drawdown_pct``, ``peak_date``, ``trough_date``,
    ``recovery_date``.
    """
    priced = bars.withColumn("price", _valid_price()).where(F.col("price").isNotNull())
    series = series_window(priced)
    placed = priced.select("ticker", "trading_date", "price", F.row_number().over(series).alias("at"))
    so_far = Window.partitionBy("ticker").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # The first of the highest bars so far; a bar that reaches the peak again starts another stretch.
    peaks = placed.withColumn("top", F.max(F.struct("price", -F.col("at"), "trading_date")).over(so_far))
    stretches = (peaks.withColumn("stretch", F.sum((F.col("price") == F.col("top.price")).cast("long")).over(so_far))
                 .groupBy("ticker", "stretch")
                 .agg(F.min("at").alias("start"), F.min_by("trading_date", "at").alias("reached"),
                      F.min(F.struct((F.col("price") / F.col("top.price")).alias("left"), "at", "trading_date",
                                     F.col("top.trading_date").alias("peak_date"))).alias("low")))
    recovery = F.lead("reached").over(Window.partitionBy("ticker").orderBy("stretch"))
    worst = (stretches.select("ticker", F.struct("low.*", recovery.alias("recovery_date")).alias("low"))
             .groupBy("ticker").agg(F.min("low").alias("low")))
    fell = F.col("low.left") < 1
    return worst.select(
        "ticker", ((F.col("low.left") - 1) * 100).alias("max_drawdown_pct"),
        F.when(fell, F.col("low.peak_date")).alias("peak_date"),
        F.when(fell, F.col("low.trading_date")).alias("trough_date"),
        F.when(fell, F.col("low.recovery_date")).alias("recovery_date"))


def backtest_cross_signal(bars: DataFrame) -> DataFrame:
    """What holding a ticker only after a moving-average signal would have earned.

    A bar is held if the signal was on at the bar before it, so nothing is
    traded on its own close. Growth is measured in adjusted prices, against the
    latest earlier price above zero. There are no costs.

    Columns: ``ticker``, ``bars``, ``held_bars``, ``entries``,
    ``strategy_return_pct``, ``holding_return_pct``.
    """
    series = series_window(bars)
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    marked = (with_moving_averages(bars.withColumn("price", _valid_price()))
              .withColumn("on", golden_cross("sma_7", "sma_30") == 1)
              .select("ticker",
                      F.coalesce(F.lag("on").over(series), F.lit(False)).alias("held"),
                      F.coalesce(F.lag("on", 2).over(series), F.lit(False)).alias("held_before"),
                      F.coalesce(F.col("price") / F.last("price", ignorenulls=True).over(before), F.lit(1.0))
                      .alias("growth")))
    held_growth = F.when(F.col("held"), F.col("growth")).otherwise(1.0)
    return marked.groupBy("ticker").agg(
        F.count("*").alias("bars"),
        F.count_if("held").alias("held_bars"),
        F.count_if(F.col("held") & ~F.col("held_before")).alias("entries"),
        ((F.product(held_growth) - 1) * 100).alias("strategy_return_pct"),
        ((F.product("growth") - 1) * 100).alias("holding_return_pct"))


def period_bars(bars: DataFrame) -> DataFrame:
    """Weekly and monthly bars with their returns.

    A week starts on Monday. Open and close are the first and last that are
    known in series order. Everything is aggregated before it is shuffled; only
    the finished periods of a ticker are put in order.

    Columns: ``ticker``, ``period``, ``period_start``, the prices, ``volume``,
    ``bar_count``, ``period_return_pct`` (a fraction).
    """
    periods = F.array(*[F.struct(F.lit(x).alias("period"), F.trunc("trading_date", x).alias("period_start"))
                        for x in ("week", "month")])
    place = F.struct("trading_date", *SERIES_TIES)

    def known(price: str) -> Column:
        return F.when(F.col(price).isNotNull(), place)

    rolled = (bars.select("*", F.inline(periods)).groupBy("ticker", "period", "period_start")
              .agg(F.min(known("open_price"))["open_price"].alias("open_price"),
                   F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
                   F.max(known("close_price"))["close_price"].alias("close_price"),
                   F.sum("volume").alias("volume"), F.count("*").alias("bar_count")))
    previous = F.lag("close_price").over(Window.partitionBy("ticker", "period").orderBy("period_start"))
    return (rolled.withColumn("previous", previous)
            .withColumn("period_return_pct", simple_return("close_price", "previous")).drop("previous"))
