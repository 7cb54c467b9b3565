"""Jobs against their reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from tickerlake.jobs import gold, reports, silver
from tickerlake.plans import marts_sql, published_sql, reports_sql, studies_sql, upkeep_sql

CASES = [
    (silver.stage_silver, marts_sql.SILVER_BARS_SQL),
    (gold.build_returns, marts_sql.RETURNS_MART_SQL),
    (gold.build_averages, marts_sql.AVERAGES_MART_SQL),
    (gold.build_volatility, marts_sql.VOLATILITY_MART_SQL),
    (gold.build_sector_perf, marts_sql.SECTOR_MART_SQL),
    (gold.log_return_deviations, marts_sql.ROLLING_STDDEV_SQL),
    (silver.bars_not_null, marts_sql.BARS_NOT_NULL_SQL),
    (silver.bars_repeated_keys, marts_sql.BARS_REPEATED_KEYS_SQL),
    (reports.signals, reports_sql.LATEST_SIGNALS_SQL),
    (reports.compounded_percent, reports_sql.CUMULATIVE_RETURNS_SQL),
    (reports.sector_index_paths, reports_sql.SECTOR_PATHS_SQL),
    (reports.sector_breadth_today, reports_sql.SECTOR_BREADTH_TODAY_SQL),
    (reports.dashboard_tables, published_sql.DASHBOARD_SQL),
    (reports.drawdowns, studies_sql.WORST_DRAWDOWNS_SQL),
    (reports.signal_backtest, studies_sql.CROSS_BACKTEST_SQL),
    (reports.weekly_and_monthly_bars, studies_sql.PERIOD_BARS_SQL),
    (silver.landing_reconciled, upkeep_sql.RECONCILE_SQL),
    (silver.repair_bars, upkeep_sql.REPAIRED_BARS_SQL),
]


def _value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, int, float)) and not isinstance(v, bool):
        return round(float(v), 7)
    if isinstance(v, dt.datetime):
        return v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _bag(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in ("raw_ohlcv", "ticker_sectors", "landed_bars", "gold_returns", "gold_averages", "gold_volatility"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, duck, job, sql):
    df = job(spark, sf001)
    got = _bag(df.collect())
    cur = duck.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in df.columns)} FROM ({sql}) q")
    want = _bag(cur.fetchall())
    assert len(got) == len(want)
    assert got == want
