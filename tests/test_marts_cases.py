"""Hand-worked cases of the marts: one ticker, frame edges, zeros, sector day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import bars_frame, close_to, series
from tickerlake.plans import marts, reports


def _by_date(df, *cols):
    return [tuple(r) for r in df.orderBy("trading_date").select(*cols).collect()]


def test_one_ticker_returns_and_volatility(spark):
    bars = series(spark, [100, 110, 99, 99, 148.5, 59.4])
    r = _by_date(marts.daily_returns(bars), "price_change", "daily_return_pct", "daily_log_return")
    expect = [(None, None, None), (10, 0.1, 0.09531), (-11, -0.1, -0.105361), (0, 0, 0),
              (49.5, 0.5, 0.405465), (-89.1, -0.6, -0.916291)]
    for got, want in zip(r, expect):
        assert all(close_to(g, w, 1e-5) for g, w in zip(got, want)), (got, want)
    a = _by_date(marts.moving_averages(bars), "sma_7", "sma_30")
    for got, want in zip(a, [100, 105, 103, 102, 111.3, 102.65]):
        assert close_to(got[0], want) and close_to(got[1], want)
    v = _by_date(marts.volatility(bars, marts.moving_averages(bars)),
                 "annualized_volatility_30d", "golden_cross_signal")
    for got, want in zip(v, [None, None, 2.252523, 1.59344, 3.495981, 7.816939]):
        assert close_to(got[0], want, 1e-5) and got[1] == 0
    cum = _by_date(reports.cumulative_returns(marts.daily_returns(bars)), "cumulative_return")
    for got, want in zip(cum, [0, 10, -1, -1, 48.5, -40.6]):
        assert close_to(got[0], want)


def test_return_bounds_only_strictly_above(spark):
    from tickerlake.operators.quality import check_return_bounds
    bars = series(spark, [100, 110, 99, 99, 148.5, 59.4])
    out = check_return_bounds(marts.daily_returns(bars)).collect()
    assert [r.trading_date for r in out] == [dt.date(2024, 1, 9)]



def test_ramp_frame_edges(spark):
    bars = series(spark, list(range(1, 36)))
    rows = _by_date(marts.volatility(bars, marts.moving_averages(bars)),
                    "sma_7", "sma_30", "golden_cross_signal")
    assert rows[6] == (4.0, 4.0, 0)
    assert rows[7] == (5.0, 4.5, 1)
    assert rows[29] == (27.0, 15.5, 1)
    assert rows[30] == (28.0, 16.5, 1)
    assert rows[34] == (32.0, 20.5, 1)


def test_flat_series_never_crosses(spark):
    bars = series(spark, [10.04] * 35)
    rows = _by_date(marts.volatility(bars, marts.moving_averages(bars)),
                    "golden_cross_signal", "annualized_volatility_30d")
    assert all(r[0] == 0 for r in rows)
    assert all(r[1] == 0.0 for r in rows[2:])


def test_unmatched_return_has_null_means(spark):
    bars = series(spark, [1, 2, 3])
    averages = marts.moving_averages(bars).where(F.col("trading_date") > F.lit(dt.date(2024, 1, 2)))
    first = _by_date(marts.volatility(bars, averages), "sma_7", "golden_cross_signal")[0]
    assert first == (None, 0)


def test_zero_closes(spark):
    bars = series(spark, [10, 0, 5])
    r = _by_date(marts.daily_returns(bars), "daily_return_pct", "daily_log_return")
    assert r == [(None, None), (-1.0, None), (None, None)]
    z = _by_date(marts.moving_averages(series(spark, [0, 0])), "price_to_sma_7", "price_to_sma_30")
    assert z == [(None, None), (None, None)]


def test_sector_day(spark):
    day0, day1 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    rows = []
    for t, move in [("A", 0.10), ("B", -0.05), ("C", 0.0)]:
        rows += [(t, day0, 100), (t, day1, 100 * (1 + move))]
    rows += [("D", day1, 50), ("E", day0, 10), ("E", day1, 11)]
    bars = bars_frame(spark, rows)
    # Made-up seed: E has no sector and must vanish.
    seed = spark.createDataFrame([(t, f"{t} Corp", "Tech", "Software") for t in "ABCD"],
                                 "ticker string, company_name string, sector string, industry string")
    out = marts.sector_performance(marts.daily_returns(bars), seed) \
        .where(F.col("trading_date") == F.lit(day1)).collect()[0]
    assert out.ticker_count == 4
    assert close_to(out.avg_daily_return_pct, 0.016667, 1e-5)
    assert (out.advancing_count, out.declining_count) == (1, 1)
    assert close_to(out.best_return_pct, 0.10) and close_to(out.worst_return_pct, -0.05)
    assert close_to(out.return_dispersion, 0.076376, 1e-5)
    assert out.breadth_pct == 25.0


def test_breadth_rounds_half_up(spark):
    from tickerlake.operators.aggregates import breadth_pct
    df = spark.createDataFrame([(1, 16), (1, 4), (0, 1), (2, 3)], "a long, n long")
    got = [r[0] for r in df.select(breadth_pct("a", "n")).collect()]
    assert got == [6.3, 25.0, 0.0, 66.7]


def test_one_ticker_sector_has_no_dispersion(spark):
    bars = series(spark, [1, 2])
    seed = spark.createDataFrame([("AAA", "x", "Solo", "y")],
                                 "ticker string, company_name string, sector string, industry string")
    out = marts.sector_performance(marts.daily_returns(bars), seed).collect()
    assert all(r.return_dispersion is None for r in out)


def test_duplicate_rows_order_leader_first(spark):
    d = [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    bars = bars_frame(spark, [("AAA", d[0], 100), ("AAA", d[1], 110), ("AAA", d[1], 110)])
    got = sorted((r.daily_return_pct or 0.0) for r in marts.daily_returns(bars).collect())
    assert got == [0.0, 0.0, 0.1] or close_to(got[2], 0.1)
    cum = sorted(r.cumulative_return for r in
                 reports.cumulative_returns(marts.daily_returns(bars)).collect())
    assert close_to(cum[1], 10.0) and close_to(cum[2], 10.0)
