"""Reference SQL of the reports, in DuckDB dialect, over the input tables."""

from tickerlake.plans.marts_sql import (AVERAGES_MART_SQL, RETURNS_BASE_SQL, RETURNS_MART_SQL,
                                        SECTOR_MART_SQL, VOLATILITY_MART_SQL)

_LATEST = f"(SELECT max(trading_date) FROM ({RETURNS_MART_SQL}) x)"

LATEST_RETURNS_SQL = f"""
SELECT * FROM ({RETURNS_MART_SQL}) r
WHERE trading_date = {_LATEST}
"""

SAME_DAY_ROWS_SQL = f"""
SELECT v.ticker, v.annualized_volatility_30d, a.sma_30, a.price_to_sma_30, r.daily_return_pct
FROM (SELECT * FROM ({VOLATILITY_MART_SQL}) x WHERE trading_date = {_LATEST}) v
JOIN (SELECT * FROM ({AVERAGES_MART_SQL}) x WHERE trading_date = {_LATEST}) a ON v.ticker = a.ticker
JOIN (SELECT * FROM ({RETURNS_MART_SQL}) x WHERE trading_date = {_LATEST}) r ON v.ticker = r.ticker
"""

LATEST_SIGNALS_SQL = f"""
SELECT v.ticker, a.close_price, r.daily_return_pct * 100 AS return_pct,
       (a.price_to_sma_30 - 1) * 100 AS vs_30d_avg, v.annualized_volatility_30d * 100 AS vol_30d_pct,
       CASE v.golden_cross_signal WHEN 1 THEN '✅ Yes' ELSE '—' END AS golden_cross
FROM (SELECT * FROM ({VOLATILITY_MART_SQL}) x WHERE trading_date = {_LATEST}) v
JOIN (SELECT * FROM ({AVERAGES_MART_SQL}) x WHERE trading_date = {_LATEST}) a ON v.ticker = a.ticker
JOIN (SELECT * FROM ({RETURNS_MART_SQL}) x WHERE trading_date = {_LATEST}) r ON v.ticker = r.ticker
"""

VOLATILITY_BY_LEVEL_SQL = f"""
SELECT ticker, annualized_volatility_30d FROM ({VOLATILITY_MART_SQL}) x WHERE trading_date = {_LATEST}
"""

VOLATILITY_RANK_SQL = f"""
SELECT ticker, annualized_volatility_30d * 100 AS vol_pct FROM ({VOLATILITY_MART_SQL}) x
WHERE trading_date = {_LATEST}
"""

CUMULATIVE_RETURNS_SQL = f"""
SELECT ticker, trading_date,
       (product(1 + coalesce(daily_return_pct, 0.0)) OVER (PARTITION BY ticker ORDER BY rn
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1) * 100 AS cumulative_return
FROM ({RETURNS_BASE_SQL}) r
"""

COMPOUND_SQL = f"""
SELECT ticker, trading_date, cumulative_return / 100 AS compound FROM ({CUMULATIVE_RETURNS_SQL}) c
"""

SECTOR_PATHS_SQL = f"""
SELECT sector, trading_date,
       (product(1 + coalesce(avg_daily_return_pct, 0.0)) OVER (
          PARTITION BY sector ORDER BY trading_date
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1) * 100 AS cumulative_return
FROM ({SECTOR_MART_SQL}) s
"""

SECTOR_BREADTH_TODAY_SQL = f"""
SELECT sector, avg_daily_return_pct * 100 AS return_pct, breadth_pct, ticker_count
FROM ({SECTOR_MART_SQL}) s
WHERE trading_date = (SELECT max(trading_date) FROM ({SECTOR_MART_SQL}) x)
"""
