"""Fixed schemas of the bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 4)
CHANGE = T.DecimalType(19, 4)

# Long extract as landed: one row per ticker and session, feed types.
LONG_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adjusted_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

LANDED_BARS = T.StructType(
    [T.StructField("snapshot_date", T.DateType())] + LONG_BARS.fields)

# Bronze: typed raw bars, no constraints.
RAW = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("close", PRICE),
    T.StructField("adjusted_close", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])
RAW_COLUMNS = [f.name for f in RAW.fields if f.name != "loaded_at"]

# Silver: cleaned and renamed bars.
BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trading_date", T.DateType()),
    T.StructField("open_price", PRICE),
    T.StructField("high_price", PRICE),
    T.StructField("low_price", PRICE),
    T.StructField("close_price", PRICE),
    T.StructField("adjusted_close_price", PRICE),
    T.StructField("volume", T.LongType()),
])

SECTORS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
])

RETURNS_COLUMNS = [
    "ticker", "trading_date", "open_price", "high_price", "low_price",
    "close_price", "volume", "prev_close", "price_change",
    "daily_return_pct", "daily_log_return",
]
AVERAGES_COLUMNS = [
    "ticker", "trading_date", "close_price", "sma_7", "sma_30",
    "price_to_sma_7", "price_to_sma_30",
]
VOLATILITY_COLUMNS = [
    "ticker", "trading_date", "close_price", "sma_7", "sma_30",
    "annualized_volatility_30d", "annualized_volatility_7d",
    "golden_cross_signal",
]
SECTOR_COLUMNS = [
    "sector", "trading_date", "ticker_count", "avg_daily_return_pct",
    "avg_log_return", "advancing_count", "declining_count",
    "best_return_pct", "worst_return_pct", "return_dispersion", "breadth_pct",
]
