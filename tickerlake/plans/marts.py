"""Silver staging and the four gold marts, as full builds.

Each builder is a pure function from frames to a frame; storage and
incremental maintenance live in :mod:`tickerlake.plans.incremental`.
All per-ticker statistics share one window (partition by ticker, series
order), so Spark plans a single exchange and sort for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.bars import normalize_ticker
from tickerlake.functions.indicators import annualize, golden_cross, price_to_sma
from tickerlake.functions.returns import log_return, price_change, simple_return
from tickerlake.operators import aggregates as agg
from tickerlake.operators.filters import drop_null_keys
from tickerlake.operators.joins import join_averages, join_sectors
from tickerlake.operators.windows import (decimal_scale, prev_value, rolling_mean,
                                          rolling_stddev, series_window)
from tickerlake.schemas import (AVERAGES_COLUMNS, RETURNS_COLUMNS, SECTOR_COLUMNS,
                                VOLATILITY_COLUMNS)

DEFAULT_WINDOWS = (7, 30)


def stage_bars(raw: DataFrame) -> DataFrame:
    """Silver bars from bronze rows.

    Drops rows without ticker or date, trims spaces from and upper-cases the
    ticker, renames the price columns and drops ``loaded_at``. Repeated rows
    and keys are kept: deduplication is the quality checks' business.
    """
    return drop_null_keys(raw).select(
        normalize_ticker("ticker").alias("ticker"),
        F.col("date").alias("trading_date"),
        F.col("open").alias("open_price"),
        F.col("high").alias("high_price"),
        F.col("low").alias("low_price"),
        F.col("close").alias("close_price"),
        F.col("adjusted_close").alias("adjusted_close_price"),
        F.col("volume").cast("bigint").alias("volume"),
    )


def with_prev_close(bars: DataFrame) -> DataFrame:
    """Bars plus ``prev_close``, the previous row's close in series order."""
    w = series_window(bars)
    return bars.withColumn("prev_close", prev_value("close_price", w))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Returns mart: previous close, change, simple and log return per bar."""
    return returns_rows(with_prev_close(bars))


def returns_rows(df: DataFrame) -> DataFrame:
    """Returns mart rows of bars that have their previous close."""
    return df.select(
        *RETURNS_COLUMNS[:8],
        price_change("close_price", "prev_close").alias("price_change"),
        simple_return("close_price", "prev_close").alias("daily_return_pct"),
        log_return("close_price", "prev_close").alias("daily_log_return"),
    )


def with_moving_averages(bars: DataFrame, windows: Sequence[int] = DEFAULT_WINDOWS) -> DataFrame:
    """Bars plus ``sma_n`` for each window length, over rows not days."""
    w = series_window(bars)
    scale = decimal_scale(bars, "close_price")
    return bars.withColumns({f"sma_{n}": rolling_mean("close_price", w, n, scale)
                             for n in windows})


def moving_averages(bars: DataFrame, windows: Sequence[int] = DEFAULT_WINDOWS) -> DataFrame:
    """Averages mart: moving means of close and close-to-mean ratios."""
    return averages_rows(with_moving_averages(bars, windows), windows)


def averages_rows(df: DataFrame, windows: Sequence[int] = DEFAULT_WINDOWS) -> DataFrame:
    """Averages mart rows of bars that have their moving means."""
    ratios = [price_to_sma("close_price", f"sma_{n}").alias(f"price_to_sma_{n}") for n in windows]
    columns = ["ticker", "trading_date", "close_price"] + [f"sma_{n}" for n in windows]
    return df.select(*columns, *ratios)


def log_return_col(window) -> "F.Column":
    """Log return of each bar against the previous bar of ``window``."""
    return log_return("close_price", prev_value("close_price", window))


def with_volatility(bars: DataFrame, windows: Sequence[int] = DEFAULT_WINDOWS) -> DataFrame:
    """Bars plus their log return and annualized rolling deviation of it.

    Computed from bars in series order (not from a stored returns table) so
    that rows sharing a date keep the exact order the returns were made in.
    """
    w = series_window(bars)
    df = bars.withColumn("daily_log_return", log_return_col(w))
    return df.withColumns({f"annualized_volatility_{n}d":
                           annualize(rolling_stddev("daily_log_return", w, n))
                           for n in windows})


def volatility_from_parts(vol_rows: DataFrame, averages: DataFrame) -> DataFrame:
    """Join per-bar volatility rows to averages rows and add the level flag."""
    vol = vol_rows.select("ticker", "trading_date", "close_price",
                          "annualized_volatility_30d", "annualized_volatility_7d")
    joined = join_averages(vol, averages)
    return joined.select(
        *VOLATILITY_COLUMNS[:7],
        golden_cross("sma_7", "sma_30").alias("golden_cross_signal"),
    )


def volatility(bars: DataFrame, averages: DataFrame) -> DataFrame:
    """Volatility mart: annualized 7- and 30-row deviation of log returns and
    the moving-average level flag.

    One row per returns row joined to the averages rows of its ticker and
    date (NULL means if none; a repeated key multiplies rows).
    """
    return volatility_from_parts(with_volatility(bars), averages)


def with_metrics(bars: DataFrame) -> DataFrame:
    """Bars with all that the three marts of single tickers need, after one shuffle by ticker.

    ``day_means`` holds the moving means of all bars of the ticker and date.
    """
    df = with_volatility(with_moving_averages(with_prev_close(bars)))
    same_day = Window.partitionBy("ticker", "trading_date")
    return df.withColumn("day_means", F.collect_list(F.struct("sma_7", "sma_30")).over(same_day))


def volatility_rows(df: DataFrame) -> DataFrame:
    """Volatility mart rows of bars with all metrics.

    Each bar meets every bar of its ticker and date, as in a join of the
    volatility to the averages rows, so a repeated key multiplies rows.
    """
    own = df.select("ticker", "trading_date", "close_price", "annualized_volatility_30d", "annualized_volatility_7d",
                    F.inline("day_means"))
    return own.select(*VOLATILITY_COLUMNS[:7], golden_cross("sma_7", "sma_30").alias("golden_cross_signal"))


def sector_aggregate(joined: DataFrame) -> DataFrame:
    """Sector mart statistics of returns already joined to sectors."""
    stats = (joined.groupBy(*agg.SECTOR_GROUP)
             .agg(agg.sector_ticker_count(), *agg.sector_mean_returns(),
                  *agg.sector_advance_decline(), *agg.sector_extremes(),
                  agg.sector_dispersion()))
    return stats.select(*SECTOR_COLUMNS[:-1],
                        agg.breadth_pct("advancing_count", "ticker_count").alias("breadth_pct"))


def sector_performance(returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Sector mart: daily breadth statistics per sector."""
    return sector_aggregate(join_sectors(returns, sectors))


def build_all(bars: DataFrame, sectors: DataFrame) -> dict[str, DataFrame]:
    """The four marts over the same bars, as lazy frames."""
    returns = daily_returns(bars)
    averages = moving_averages(bars)
    return {
        "returns": returns,
        "averages": averages,
        "volatility": volatility(bars, averages),
        "sector_perf": sector_performance(returns, sectors),
    }


__all__ = ["AVERAGES_COLUMNS", "averages_rows", "build_all", "daily_returns", "moving_averages", "returns_rows",
           "sector_aggregate", "sector_performance", "stage_bars", "volatility", "volatility_from_parts",
           "volatility_rows", "with_metrics", "with_moving_averages", "with_prev_close", "with_volatility"]
