"""Table maintenance: upsert, range replace, and incremental refresh equal to full builds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import bars_frame, close_to, series, weekdays
from tickerlake.plans import incremental, marts
from tickerlake.schemas import LANDED_BARS
from tickerlake.session import scratch_path
from tickerlake.sources import tables


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_replaces_and_inserts(spark):
    path = scratch_path(spark, "t-upsert")
    bars = series(spark, [1, 2, 3])
    tables.write_table(bars, path, "trading_date")
    days = weekdays(dt.date(2024, 1, 2), 4)
    updates = bars_frame(spark, [("AAA", days[1], 20), ("AAA", days[3], 4)])
    tables.merge_upsert(spark, path, updates, ["ticker", "trading_date"], "trading_date")
    got = _rows(tables.read_table(spark, path), "trading_date", "close_price")
    assert [float(c) for _, c in got] == [1.0, 20.0, 3.0, 4.0]


def test_upsert_refuses_repeated_keys_and_leaves_target(spark):
    path = scratch_path(spark, "t-upsert-dup")
    bars = series(spark, [1, 2, 3])
    tables.write_table(bars, path, "trading_date")
    day = dt.date(2024, 1, 3)
    updates = bars_frame(spark, [("AAA", day, 7), ("AAA", day, 8)])
    with pytest.raises(tables.DuplicateKeyError):
        tables.merge_upsert(spark, path, updates, ["ticker", "trading_date"], "trading_date")
    assert [float(r[1]) for r in _rows(tables.read_table(spark, path), "trading_date", "close_price")] \
        == [1.0, 2.0, 3.0]


def _landed(spark, rows):
    data = [(dt.date(2024, 12, 31), t, dt.datetime.combine(d, dt.time()), c, c, c, c, c, 10.0)
            for t, d, c in rows]
    return spark.createDataFrame(data, LANDED_BARS)


def test_refresh_keeps_first_new_rows_return(spark):
    path = scratch_path(spark, "t-returns")
    full = series(spark, [100, 110, 99, 99, 148.5, 59.4])
    tables.write_table(marts.daily_returns(full.where(F.col("trading_date") < dt.date(2024, 1, 9))),
                       path, "trading_date")
    incremental.refresh_returns(spark, full, path)
    got = _rows(tables.read_table(spark, path), "trading_date", "daily_return_pct")
    assert close_to(got[4][1], 0.5) and close_to(got[5][1], -0.6)


def test_refresh_averages_warms_up_by_rows(spark):
    path = scratch_path(spark, "t-avg")
    full = series(spark, list(range(1, 36)))
    cut = weekdays(dt.date(2024, 1, 2), 35)[34]
    before = marts.moving_averages(full.where(F.col("trading_date") < cut))
    tables.write_table(before, path, "trading_date")
    incremental.refresh_averages(spark, full, path)
    got = _rows(tables.read_table(spark, path), "trading_date", "sma_7", "sma_30")
    assert got[34][1:] == (32.0, 20.5)
    assert got[33][1:] == (31.0, 19.5)


def test_refresh_into_missing_target_is_full_build(spark):
    path = scratch_path(spark, "t-empty")
    full = series(spark, [1, 2, 3, 4])
    incremental.refresh_returns(spark, full, path)
    assert tables.read_table(spark, path).count() == 4


def test_incremental_equals_full_on_sample(spark, sf0001):
    from tickerlake.jobs import read_input
    bars = marts.stage_bars(read_input(spark, sf0001, "raw_ohlcv"))
    sectors = read_input(spark, sf0001, "ticker_sectors")
    cut = dt.date(2021, 3, 15)
    old = bars.where(F.col("trading_date") < cut)
    r, a, v, s = (scratch_path(spark, n) for n in ("r", "a", "v", "s"))
    tables.write_table(marts.daily_returns(old), r, "trading_date")
    tables.write_table(marts.moving_averages(old), a, "trading_date")
    tables.write_table(marts.volatility(old, tables.read_table(spark, a)), v, "trading_date")
    tables.write_table(marts.sector_performance(tables.read_table(spark, r), sectors), s,
                       "trading_date", ("sector",))
    incremental.refresh_returns(spark, bars, r)
    incremental.refresh_averages(spark, bars, a)
    incremental.refresh_volatility(spark, bars, a, v)
    incremental.refresh_sectors(spark, r, sectors, s)
    full_avg = marts.moving_averages(bars)
    pairs = [(r, marts.daily_returns(bars)), (a, full_avg), (v, marts.volatility(bars, full_avg)),
             (s, marts.sector_performance(marts.daily_returns(bars), sectors))]
    for path, expected in pairs:
        got = _rounded(tables.read_table(spark, path).select(*expected.columns))
        want = _rounded(expected)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _rounded(df):
    """Doubles rounded to 9 places, so summation order cannot matter."""
    return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c)
                       for c, t in df.dtypes])
