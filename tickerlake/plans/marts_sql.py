"""Reference SQL of the silver bars and the four marts, in DuckDB dialect.

Independent statements of what the DataFrame builders compute, over views
named like the input tables (``raw_ohlcv``, ``ticker_sectors``). Tests run
them in DuckDB and compare with the Spark results.
"""

# Silver bars: keyed rows, tickers trimmed of spaces and upper-cased.
SILVER_BARS_SQL = """
SELECT upper(trim(ticker, ' ')) AS ticker, date AS trading_date,
       open AS open_price, high AS high_price, low AS low_price, close AS close_price,
       adjusted_close AS adjusted_close_price, volume
FROM raw_ohlcv
WHERE ticker IS NOT NULL AND date IS NOT NULL
"""

# Series order of a ticker's bars, shared by every window below.
SERIES_ORDER_SQL = """PARTITION BY ticker ORDER BY trading_date, close_price NULLS FIRST,
    open_price NULLS FIRST, high_price NULLS FIRST, low_price NULLS FIRST,
    volume NULLS FIRST, adjusted_close_price NULLS FIRST"""

# Bars numbered in series order once; every later window orders by that
# number, so rows equal in every sort column keep one order throughout.
RETURNS_BASE_SQL = f"""
WITH bars AS ({SILVER_BARS_SQL}),
numbered AS (SELECT *, row_number() OVER ({SERIES_ORDER_SQL}) AS rn FROM bars),
lagged AS (SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY rn) AS prev_close
           FROM numbered)
SELECT *,
       CAST(close_price - prev_close AS DECIMAL(19,4)) AS price_change,
       CASE WHEN prev_close <> 0
            THEN CAST(close_price - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) END
           AS daily_return_pct,
       CASE WHEN prev_close <> 0 AND CAST(close_price AS DOUBLE) / CAST(prev_close AS DOUBLE) > 0
            THEN ln(CAST(close_price AS DOUBLE) / CAST(prev_close AS DOUBLE)) END
           AS daily_log_return
FROM lagged
"""

RETURNS_MART_SQL = f"""
SELECT ticker, trading_date, open_price, high_price, low_price, close_price, volume,
       prev_close, price_change, daily_return_pct, daily_log_return
FROM ({RETURNS_BASE_SQL}) b
"""

AVERAGES_MART_SQL = f"""
WITH bars AS ({SILVER_BARS_SQL}),
sums AS (
  SELECT ticker, trading_date, close_price,
         sum(close_price) OVER ({SERIES_ORDER_SQL} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
         count(close_price) OVER ({SERIES_ORDER_SQL} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
         sum(close_price) OVER ({SERIES_ORDER_SQL} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
         count(close_price) OVER ({SERIES_ORDER_SQL} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30
  FROM bars),
means AS (
  SELECT ticker, trading_date, close_price,
         CASE WHEN n7 > 0 THEN CAST(s7 * 10000 AS DOUBLE) / CAST(n7 * 10000 AS DOUBLE) END AS sma_7,
         CASE WHEN n30 > 0 THEN CAST(s30 * 10000 AS DOUBLE) / CAST(n30 * 10000 AS DOUBLE) END AS sma_30
  FROM sums)
SELECT ticker, trading_date, close_price, sma_7, sma_30,
       CASE WHEN sma_7 > 0 THEN CAST(close_price AS DOUBLE) / sma_7 END AS price_to_sma_7,
       CASE WHEN sma_30 > 0 THEN CAST(close_price AS DOUBLE) / sma_30 END AS price_to_sma_30
FROM means
"""

VOLATILITY_MART_SQL = f"""
WITH r AS ({RETURNS_BASE_SQL}),
v AS (
  SELECT ticker, trading_date, close_price,
         stddev_samp(daily_log_return) OVER (PARTITION BY ticker ORDER BY rn
             ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) * sqrt(252) AS annualized_volatility_30d,
         stddev_samp(daily_log_return) OVER (PARTITION BY ticker ORDER BY rn
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * sqrt(252) AS annualized_volatility_7d
  FROM r),
a AS ({AVERAGES_MART_SQL})
SELECT v.ticker, v.trading_date, v.close_price, a.sma_7, a.sma_30,
       v.annualized_volatility_30d, v.annualized_volatility_7d,
       CAST(CASE WHEN a.sma_7 > a.sma_30 THEN 1 ELSE 0 END AS INTEGER) AS golden_cross_signal
FROM v LEFT JOIN a ON v.ticker = a.ticker AND v.trading_date = a.trading_date
"""

SECTOR_JOINED_SQL = f"""
SELECT s.sector, s.industry, r.trading_date, r.ticker, r.close_price,
       r.daily_return_pct, r.daily_log_return
FROM ({RETURNS_MART_SQL}) r JOIN ticker_sectors s ON r.ticker = s.ticker
"""

SECTOR_MART_SQL = f"""
WITH j AS ({SECTOR_JOINED_SQL}),
g AS (
  SELECT sector, trading_date,
         count(DISTINCT ticker) AS ticker_count,
         avg(daily_return_pct) AS avg_daily_return_pct,
         avg(daily_log_return) AS avg_log_return,
         CAST(sum(CASE WHEN daily_return_pct > 0 THEN 1 ELSE 0 END) AS BIGINT) AS advancing_count,
         CAST(sum(CASE WHEN daily_return_pct < 0 THEN 1 ELSE 0 END) AS BIGINT) AS declining_count,
         max(daily_return_pct) AS best_return_pct,
         min(daily_return_pct) AS worst_return_pct,
         stddev_samp(daily_return_pct) AS return_dispersion
  FROM j GROUP BY sector, trading_date)
SELECT *, floor((2000 * advancing_count + ticker_count) / (2 * ticker_count)) / 10.0 AS breadth_pct
FROM g
"""

# Columns of one mart, selected from its full statement.
def _cols(sql: str, cols: str, where: str = "") -> str:
    return f"SELECT {cols} FROM ({sql}) t {where}"


PREV_CLOSE_SQL = _cols(RETURNS_MART_SQL, "ticker, trading_date, close_price, prev_close")
PRICE_CHANGE_SQL = _cols(RETURNS_MART_SQL, "ticker, trading_date, price_change")
SIMPLE_RETURN_SQL = _cols(RETURNS_MART_SQL, "ticker, trading_date, daily_return_pct")
LOG_RETURN_SQL = _cols(RETURNS_MART_SQL, "ticker, trading_date, daily_log_return")
FILLED_RETURN_SQL = _cols(RETURNS_MART_SQL,
                          "ticker, trading_date, coalesce(daily_return_pct, 0.0) AS filled_return")
RETURN_BOUNDS_SQL = _cols(RETURNS_MART_SQL,
                          "ticker, trading_date, close_price, prev_close, daily_return_pct",
                          "WHERE prev_close IS NOT NULL AND abs(daily_return_pct) > 0.5")
ROLLING_MEAN_SQL = _cols(AVERAGES_MART_SQL, "ticker, trading_date, sma_7, sma_30")
PRICE_TO_SMA_SQL = _cols(AVERAGES_MART_SQL, "ticker, trading_date, price_to_sma_7, price_to_sma_30")
GOLDEN_CROSS_SQL = _cols(AVERAGES_MART_SQL, "ticker, trading_date, "
                         "CAST(CASE WHEN sma_7 > sma_30 THEN 1 ELSE 0 END AS INTEGER) AS golden_cross_signal")
FLAG_LABEL_SQL = _cols(VOLATILITY_MART_SQL, "ticker, trading_date, "
                       "CASE golden_cross_signal WHEN 1 THEN '✅ Yes' ELSE '—' END AS label")

ROLLING_STDDEV_SQL = f"""
WITH r AS ({RETURNS_BASE_SQL})
SELECT ticker, trading_date,
       stddev_samp(daily_log_return) OVER (PARTITION BY ticker ORDER BY rn
           ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sd_7,
       stddev_samp(daily_log_return) OVER (PARTITION BY ticker ORDER BY rn
           ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sd_30
FROM r
"""
ANNUALIZE_SQL = _cols(ROLLING_STDDEV_SQL, "ticker, trading_date, sd_30 * sqrt(252) AS annualized")

TO_PERCENT_SQL = f"""
SELECT a.ticker, a.trading_date, r.daily_return_pct * 100 AS pct_return,
       (a.price_to_sma_30 - 1) * 100 AS pct_vs_30d
FROM ({AVERAGES_MART_SQL}) a JOIN ({RETURNS_MART_SQL}) r
  ON a.ticker = r.ticker AND a.trading_date = r.trading_date
"""

JOIN_AVERAGES_SQL = f"""
SELECT r.ticker, r.trading_date, r.daily_log_return, a.sma_7, a.sma_30
FROM ({RETURNS_MART_SQL}) r
LEFT JOIN (SELECT * FROM ({AVERAGES_MART_SQL}) x WHERE trading_date >= DATE '2020-01-01') a
  ON r.ticker = a.ticker AND r.trading_date = a.trading_date
"""

_SECTOR_GROUP = "GROUP BY sector, trading_date"
SECTOR_TICKER_COUNT_SQL = f"SELECT sector, trading_date, count(DISTINCT ticker) AS ticker_count FROM ({SECTOR_JOINED_SQL}) j {_SECTOR_GROUP}"
SECTOR_MEANS_SQL = f"SELECT sector, trading_date, avg(daily_return_pct) AS avg_daily_return_pct, avg(daily_log_return) AS avg_log_return FROM ({SECTOR_JOINED_SQL}) j {_SECTOR_GROUP}"
SECTOR_MOVES_SQL = f"SELECT sector, trading_date, count(*) FILTER (WHERE daily_return_pct > 0) AS advancing_count, count(*) FILTER (WHERE daily_return_pct < 0) AS declining_count FROM ({SECTOR_JOINED_SQL}) j {_SECTOR_GROUP}"
SECTOR_EXTREMES_SQL = f"SELECT sector, trading_date, max(daily_return_pct) AS best_return_pct, min(daily_return_pct) AS worst_return_pct FROM ({SECTOR_JOINED_SQL}) j {_SECTOR_GROUP}"
SECTOR_DISPERSION_SQL = f"SELECT sector, trading_date, stddev_samp(daily_return_pct) AS return_dispersion FROM ({SECTOR_JOINED_SQL}) j {_SECTOR_GROUP}"
SECTOR_BREADTH_SQL = _cols(SECTOR_MART_SQL, "sector, trading_date, breadth_pct")

BARS_NOT_NULL_SQL = f"""
WITH b AS ({SILVER_BARS_SQL})
SELECT "column", failures, failures = 0 AS passed FROM (
  SELECT 'ticker' AS "column", count(*) FILTER (WHERE ticker IS NULL) AS failures FROM b UNION ALL
  SELECT 'trading_date', count(*) FILTER (WHERE trading_date IS NULL) FROM b UNION ALL
  SELECT 'open_price', count(*) FILTER (WHERE open_price IS NULL) FROM b UNION ALL
  SELECT 'high_price', count(*) FILTER (WHERE high_price IS NULL) FROM b UNION ALL
  SELECT 'low_price', count(*) FILTER (WHERE low_price IS NULL) FROM b UNION ALL
  SELECT 'close_price', count(*) FILTER (WHERE close_price IS NULL) FROM b UNION ALL
  SELECT 'volume', count(*) FILTER (WHERE volume IS NULL) FROM b)
"""
BARS_REPEATED_KEYS_SQL = f"""
SELECT ticker, trading_date, count(*) AS n FROM ({SILVER_BARS_SQL}) b
GROUP BY ticker, trading_date HAVING count(*) > 1
"""
KEYED_BRONZE_SQL = """
SELECT ticker, date, open, high, low, close, adjusted_close, volume
FROM raw_ohlcv WHERE ticker IS NOT NULL AND date IS NOT NULL
"""
TICKER_FORMS_SQL = """
SELECT DISTINCT ticker, upper(trim(ticker, ' ')) AS normalized FROM raw_ohlcv WHERE ticker IS NOT NULL
"""
PROJECTED_BRONZE_SQL = "SELECT ticker, date, close FROM raw_ohlcv"
CLOSE_SERIES_SQL = _cols(SILVER_BARS_SQL, "ticker, trading_date, close_price")
SINCE_MARK_SQL = f"""
WITH b AS ({SILVER_BARS_SQL})
SELECT * FROM b WHERE trading_date >= (
  SELECT max(trading_date) - INTERVAL 30 DAY FROM b WHERE trading_date < DATE '2024-06-03')
"""
MOST_TRADED_SQL = f"""
WITH b AS ({SILVER_BARS_SQL}),
top AS (SELECT ticker FROM b GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 10)
SELECT * FROM b WHERE ticker IN (SELECT ticker FROM top) OR ticker = 'NOPE'
"""
MERGE_UPSERT_SQL = f"""
WITH b AS ({SILVER_BARS_SQL}),
t AS (SELECT * FROM b WHERE trading_date < DATE '2024-01-01'
      QUALIFY count(*) OVER (PARTITION BY ticker, trading_date) = 1),
u AS (SELECT * FROM b WHERE trading_date >= DATE '2023-12-01'
      QUALIFY count(*) OVER (PARTITION BY ticker, trading_date) = 1)
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.ticker = t.ticker AND u.trading_date = t.trading_date)
UNION ALL SELECT * FROM u
"""
BACKFILL_SQL = _cols(RETURNS_MART_SQL, "ticker, trading_date, prev_close, daily_return_pct, daily_log_return")
