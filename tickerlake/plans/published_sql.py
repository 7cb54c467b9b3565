"""Reference SQL of period counts and dashboard tables, in DuckDB dialect, over the input tables."""

from tickerlake.plans.marts_sql import SECTOR_JOINED_SQL

#: Exact counts; the published ones are within 5% of them.
PERIOD_COUNTS_SQL = f"""
SELECT sector, period, CAST(date_trunc(period, trading_date) AS DATE) AS period_start,
       CAST(count(DISTINCT ticker) AS DOUBLE) AS approx_ticker_count
FROM ({SECTOR_JOINED_SQL}) j, (VALUES ('month'), ('quarter'), ('year')) p(period)
GROUP BY ALL
"""

DASHBOARD_SQL = """
WITH today AS (SELECT max(trading_date) AS day FROM gold_returns),
r AS (SELECT * FROM gold_returns, today WHERE trading_date = day),
v AS (SELECT * FROM gold_volatility, today WHERE trading_date = day),
a AS (SELECT * FROM gold_averages, today WHERE trading_date = day),
paths AS (SELECT ticker, trading_date, (product(1 + coalesce(daily_return_pct, 0)) OVER (
            PARTITION BY ticker ORDER BY trading_date, close_price NULLS FIRST, daily_return_pct NULLS FIRST
            ROWS UNBOUNDED PRECEDING) - 1) * 100 AS value FROM gold_returns)
SELECT 'signals' AS section, ticker, v.day AS trading_date, m.metric, m.value
FROM v JOIN a USING (ticker) JOIN r USING (ticker), LATERAL (VALUES
  ('close_price', CAST(a.close_price AS DOUBLE)), ('return_pct', r.daily_return_pct * 100),
  ('vs_30d_avg', (a.price_to_sma_30 - 1) * 100), ('vol_30d_pct', v.annualized_volatility_30d * 100),
  ('golden_cross_signal', CAST(v.golden_cross_signal AS DOUBLE))) m(metric, value)
UNION ALL SELECT 'cumulative_returns', ticker, trading_date, 'cumulative_return', value FROM paths
UNION ALL SELECT 'averages', ticker, trading_date, m.metric, m.value FROM gold_averages, LATERAL (VALUES
  ('close_price', CAST(close_price AS DOUBLE)), ('sma_7', sma_7), ('sma_30', sma_30)) m(metric, value)
UNION ALL SELECT 'volatility', ticker, trading_date, 'vol_pct', annualized_volatility_30d * 100 FROM v
"""
