"""Reference SQL of bronze upkeep, in DuckDB dialect, over ``landed_bars`` and ``raw_ohlcv``."""

RECONCILE_SQL = """
WITH landed AS (
  SELECT upper(trim(ticker, ' ')) AS ticker, CAST(date AS DATE) AS date, snapshot_date,
         CASE WHEN NOT isnan(close) THEN CAST(close AS DECIMAL(18,4)) END AS close
  FROM landed_bars WHERE ticker IS NOT NULL AND date IS NOT NULL),
newest AS (
  SELECT * FROM landed
  QUALIFY snapshot_date IS NOT DISTINCT FROM max(snapshot_date) OVER (PARTITION BY ticker, date)),
l AS (SELECT ticker, date, coalesce(list_sort(list(DISTINCT close) FILTER (close IS NOT NULL)), []) AS closes
      FROM newest GROUP BY ticker, date),
b AS (SELECT upper(trim(ticker, ' ')) AS ticker, date,
             coalesce(list_sort(list(DISTINCT close) FILTER (close IS NOT NULL)), []) AS closes
      FROM raw_ohlcv WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT ticker,
       count(*) FILTER (l.closes = b.closes) AS equal_dates,
       count(*) FILTER (l.closes <> b.closes) AS different_dates,
       count(*) FILTER (b.closes IS NULL) AS landed_only_dates,
       count(*) FILTER (l.closes IS NULL) AS bronze_only_dates
FROM l FULL JOIN b USING (ticker, date) GROUP BY ticker
"""

REPAIRED_BARS_SQL = """
SELECT upper(trim(ticker, ' ')) AS ticker, date AS trading_date, open AS open_price, high AS high_price,
       low AS low_price, close AS close_price, adjusted_close AS adjusted_close_price, volume, loaded_at
FROM raw_ohlcv
WHERE ticker IS NOT NULL AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
  AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY upper(trim(ticker, ' ')), date
  ORDER BY loaded_at DESC NULLS LAST, close DESC, open DESC, high DESC, low DESC, volume DESC,
           adjusted_close DESC NULLS LAST) = 1
"""
