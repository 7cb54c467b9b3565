"""Reference SQL of the price studies, in DuckDB dialect, over ``raw_ohlcv``."""

from tickerlake.plans.marts_sql import SERIES_ORDER_SQL, SILVER_BARS_SQL

# Every pair of a later bar and the peak before it, judged by plain subqueries.
WORST_DRAWDOWNS_SQL = f"""
WITH priced AS (
  SELECT ticker, trading_date, CAST(adjusted_close_price * 10000 AS DOUBLE) AS price,
         row_number() OVER ({SERIES_ORDER_SQL}) AS rn
  FROM ({SILVER_BARS_SQL}) WHERE adjusted_close_price > 0),
peaks AS (SELECT *, max(price) OVER (PARTITION BY ticker ORDER BY rn) AS peak FROM priced),
troughs AS (
  SELECT * FROM peaks QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY price / peak, rn) = 1)
SELECT ticker, (price / peak - 1) * 100 AS max_drawdown_pct,
       CASE WHEN price < peak THEN (SELECT arg_min(p.trading_date, p.rn) FROM priced p
                                    WHERE p.ticker = t.ticker AND p.price = t.peak) END AS peak_date,
       CASE WHEN price < peak THEN trading_date END AS trough_date,
       CASE WHEN price < peak THEN (SELECT arg_min(p.trading_date, p.rn) FROM priced p
                                    WHERE p.ticker = t.ticker AND p.rn > t.rn AND p.price >= t.peak) END
         AS recovery_date
FROM troughs t
"""

CROSS_BACKTEST_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER ({SERIES_ORDER_SQL}) AS rn,
         CASE WHEN adjusted_close_price > 0 THEN CAST(adjusted_close_price AS DOUBLE) END AS price
  FROM ({SILVER_BARS_SQL})),
sums AS (
  SELECT ticker, rn, price,
         sum(close_price) OVER w7 AS s7, count(close_price) OVER w7 AS n7,
         sum(close_price) OVER w30 AS s30, count(close_price) OVER w30 AS n30,
         last_value(price IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY rn
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM numbered
  WINDOW w7 AS (PARTITION BY ticker ORDER BY rn ROWS 6 PRECEDING),
         w30 AS (PARTITION BY ticker ORDER BY rn ROWS 29 PRECEDING)),
held AS (
  SELECT *, coalesce(lag(s7 * n30 > s30 * n7) OVER (PARTITION BY ticker ORDER BY rn), false) AS held,
         coalesce(price / earlier, 1) AS growth
  FROM sums),
entered AS (
  SELECT *, held AND NOT coalesce(lag(held) OVER (PARTITION BY ticker ORDER BY rn), false) AS entry FROM held)
SELECT ticker, count(*) AS bars, count(*) FILTER (held) AS held_bars, count(*) FILTER (entry) AS entries,
       (coalesce(product(growth) FILTER (held), 1) - 1) * 100 AS strategy_return_pct,
       (product(growth) - 1) * 100 AS holding_return_pct
FROM entered GROUP BY ticker
"""

PERIOD_BARS_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER ({SERIES_ORDER_SQL}) AS rn FROM ({SILVER_BARS_SQL})),
periods AS (
  SELECT *, 'week' AS period, CAST(date_trunc('week', trading_date) AS DATE) AS period_start FROM numbered
  UNION ALL
  SELECT *, 'month', CAST(date_trunc('month', trading_date) AS DATE) FROM numbered),
rolled AS (
  SELECT ticker, period, period_start,
         arg_min(open_price, rn) FILTER (open_price IS NOT NULL) AS open_price,
         max(high_price) AS high_price, min(low_price) AS low_price,
         arg_max(close_price, rn) FILTER (close_price IS NOT NULL) AS close_price,
         sum(volume) AS volume, count(*) AS bar_count
  FROM periods GROUP BY ALL)
SELECT *, CAST(close_price AS DOUBLE) / nullif(CAST(lag(close_price) OVER (
            PARTITION BY ticker, period ORDER BY period_start) AS DOUBLE), 0) - 1 AS period_return_pct
FROM rolled
"""
