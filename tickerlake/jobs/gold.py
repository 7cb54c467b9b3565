"""Jobs that build the gold marts and their parts from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.functions import display, indicators
from tickerlake.jobs import new_warehouse, read_input, silver_bars
from tickerlake.operators import aggregates, joins, quality, windows
from tickerlake.operators.long_series import by_parts, compound_by_parts
from tickerlake.plans import marts, period_counts
from tickerlake.sources import tables


def returns_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy returns mart over the input bars."""
    return marts.daily_returns(silver_bars(spark, data_dir))


def averages_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy averages mart over the input bars."""
    return marts.moving_averages(silver_bars(spark, data_dir))


def volatility_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy volatility mart over the input bars."""
    bars = silver_bars(spark, data_dir)
    return marts.volatility_rows(marts.with_metrics(bars))


def sectors_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sector seed as delivered."""
    return read_input(spark, data_dir, "ticker_sectors")


def sector_joined_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns joined to the sector seed."""
    return joins.join_sectors(returns_of(spark, data_dir), sectors_of(spark, data_dir))


def sector_perf_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy sector mart over the input bars and seed."""
    return marts.sector_aggregate(sector_joined_of(spark, data_dir))


def _publish(spark: SparkSession, df: DataFrame, name: str, cluster: str = "ticker") -> DataFrame:
    path = tables.layer_path(new_warehouse(spark), "gold", name)
    tables.write_table(df, path, "trading_date", (cluster,))
    return tables.read_table(spark, path)


def build_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the returns mart, written and read back.

    The unique-key check runs on the written table; repeated keys are
    counted, not removed.
    """
    out = _publish(spark, returns_of(spark, data_dir), "returns")
    quality.check_unique_key(out, ["ticker", "trading_date"]).count()
    return out


def build_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the averages mart, written and read back."""
    return _publish(spark, averages_of(spark, data_dir), "averages")


def build_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the volatility mart, written and read back."""
    return _publish(spark, volatility_of(spark, data_dir), "volatility")


def build_sector_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the sector mart, written and read back, with its key check."""
    out = _publish(spark, sector_perf_of(spark, data_dir), "sector_perf", "sector")
    quality.check_unique_key(out, ["sector", "trading_date"]).count()
    return out


# Parts of the returns mart --------------------------------------------------

def previous_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's close and the previous bar's close of its ticker."""
    bars = silver_bars(spark, data_dir)
    w = windows.series_window(bars)
    return bars.select("ticker", "trading_date", "close_price",
                       windows.prev_value("close_price", w).alias("prev_close"))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_of(spark, data_dir).select("ticker", "trading_date", "price_change")


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_of(spark, data_dir).select("ticker", "trading_date", "daily_return_pct")


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_of(spark, data_dir).select("ticker", "trading_date", "daily_log_return")


def return_outliers(spark: SparkSession, data_dir: str, limit: float = 0.5) -> DataFrame:
    """Returns beyond ``limit`` in absolute value where a previous close exists."""
    return quality.check_return_bounds(returns_of(spark, data_dir), limit)


def filled_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    r = returns_of(spark, data_dir)
    return r.select("ticker", "trading_date",
                    display.fill_missing_return("daily_return_pct").alias("filled_return"))


def compounded_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running compounded return per ticker, as a fraction."""
    returns = by_parts(silver_bars(spark, data_dir), marts.daily_returns, 1)
    return compound_by_parts(returns, "daily_return_pct", windows.returns_order, "compound").select(
        "ticker", "trading_date", "compound")


# Parts of the averages and volatility marts ---------------------------------

def moving_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return averages_of(spark, data_dir).select("ticker", "trading_date", "sma_7", "sma_30")


def close_to_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return averages_of(spark, data_dir).select("ticker", "trading_date",
                                               "price_to_sma_7", "price_to_sma_30")


def level_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    a = averages_of(spark, data_dir)
    return a.select("ticker", "trading_date",
                    indicators.golden_cross("sma_7", "sma_30").alias("golden_cross_signal"))


def log_return_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 7- and 30-row sample deviation of log returns, not annualized."""
    bars = silver_bars(spark, data_dir)
    w = windows.series_window(bars)
    df = bars.withColumn("daily_log_return", marts.log_return_col(w))
    return df.select("ticker", "trading_date",
                     windows.rolling_stddev("daily_log_return", w, 7).alias("sd_7"),
                     windows.rolling_stddev("daily_log_return", w, 30).alias("sd_30"))


def annualized_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-row deviation of log returns scaled to a year."""
    bars = silver_bars(spark, data_dir)
    w = windows.series_window(bars)
    df = bars.withColumn("daily_log_return", marts.log_return_col(w))
    return df.select("ticker", "trading_date",
                     indicators.annualize(windows.rolling_stddev("daily_log_return", w, 30))
                     .alias("annualized"))


def flag_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    v = volatility_of(spark, data_dir)
    return v.select("ticker", "trading_date",
                    display.flag_label("golden_cross_signal").alias("label"))


def percent_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns and close-to-mean ratios of each bar in percent."""
    bars = silver_bars(spark, data_dir)
    r = marts.daily_returns(bars).select("ticker", "trading_date", "daily_return_pct")
    a = marts.moving_averages(bars).select("ticker", "trading_date", "price_to_sma_30")
    joined = a.join(r, ["ticker", "trading_date"], "inner")
    return joined.select("ticker", "trading_date",
                         display.to_percent("daily_return_pct").alias("pct_return"),
                         display.ratio_to_percent("price_to_sma_30").alias("pct_vs_30d"))


# Parts of the sector mart ---------------------------------------------------

def sector_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_joined_of(spark, data_dir)


def _sector_stats(spark: SparkSession, data_dir: str, *aggs) -> DataFrame:
    return sector_joined_of(spark, data_dir).groupBy(*aggregates.SECTOR_GROUP).agg(*aggs)


def sector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sector_stats(spark, data_dir, aggregates.sector_ticker_count())


def sector_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sector_stats(spark, data_dir, *aggregates.sector_mean_returns())


def sector_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sector_stats(spark, data_dir, *aggregates.sector_advance_decline())


def sector_best_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sector_stats(spark, data_dir, *aggregates.sector_extremes())


def sector_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sector_stats(spark, data_dir, aggregates.sector_dispersion())


def sector_breadths(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = _sector_stats(spark, data_dir, aggregates.sector_ticker_count(),
                          *aggregates.sector_advance_decline())
    return stats.select(*aggregates.SECTOR_GROUP,
                        aggregates.breadth_pct("advancing_count", "ticker_count").alias("breadth_pct"))


def sector_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tickers per sector and day (1% standard error)."""
    return aggregates.approx_sector_ticker_count(sector_joined_of(spark, data_dir))



def sector_counts_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tickers per sector and month, quarter and year, from stored daily sketches."""
    path = tables.layer_path(new_warehouse(spark), "gold", "sector_tickers")
    period_counts.refresh_sketches(spark, path, sector_joined_of(spark, data_dir))
    return period_counts.count_by_period(tables.read_table(spark, path))
