"""Latest-day reports over hand-made bars: values, columns and order."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import bars_frame, weekdays
from tickerlake.jobs import reports
from tickerlake.session import scratch_path

DAYS = weekdays(dt.date(2024, 1, 2), 200)


@pytest.fixture(scope="module")
def market(spark):
    """UP rises to the last day, DOWN falls, FLAT trades long before and then on the last day, GONE stops early."""
    rows = [("UP", d, 100 + i) for i, d in enumerate(DAYS)] + [("DOWN", d, 500 - i) for i, d in enumerate(DAYS)]
    rows += [("FLAT", d, 10) for d in [*DAYS[:40], DAYS[-1]]] + [("GONE", d, 5) for d in DAYS[:-1]]
    folder = scratch_path(spark, "market")
    bars = bars_frame(spark, rows)
    (bars.selectExpr("ticker", "trading_date as date", "open_price as open", "high_price as high", "low_price as low",
                     "close_price as close", "adjusted_close_price as adjusted_close", "volume",
                     "cast(null as timestamp) as loaded_at").write.parquet(f"{folder}/raw_ohlcv.parquet"))
    spark.createDataFrame([("UP", "u", "Tech", "x"), ("GONE", "g", "Gold", "y")],
                          "ticker string, company_name string, sector string, industry string"
                          ).write.parquet(f"{folder}/ticker_sectors.parquet")
    return folder


def test_latest_signals_go_by_distance_from_the_mean(spark, market):
    rows = reports.signals(spark, market).collect()
    assert [r.ticker for r in rows] == ["UP", "FLAT", "DOWN"]
    up = rows[0]
    assert up.return_pct == pytest.approx(100 / 298) and up.vs_30d_avg == pytest.approx((299 / 284.5 - 1) * 100)
    # 30 rows of FLAT, though 29 of them are months old.
    assert rows[1].vol_30d_pct == 0 and rows[1].vs_30d_avg == pytest.approx(0)


def test_latest_snapshot_has_all_columns_of_the_returns(spark, market):
    got = reports.latest_returns(spark, market)
    assert got.columns == ["ticker", "trading_date", "open_price", "high_price", "low_price", "close_price", "volume",
                           "prev_close", "price_change", "daily_return_pct", "daily_log_return"]
    assert {(r.ticker, r.trading_date, float(r.prev_close)) for r in got.collect()} == {
        ("UP", DAYS[-1], 298.0), ("DOWN", DAYS[-1], 302.0), ("FLAT", DAYS[-1], 10.0)}


def test_volatility_reports_are_sorted(spark, market):
    ranked = reports.volatility_rank(spark, market).collect()
    assert [r.ticker for r in ranked][0] == "FLAT" and ranked == sorted(ranked, key=lambda r: r.vol_pct)
    down = reports.volatility_by_level(spark, market).collect()
    assert [r.ticker for r in down] == [r.ticker for r in reversed(ranked)]


def test_sector_breadth_is_of_the_last_day_with_a_sector(spark, market):
    assert [(r.sector, r.ticker_count, r.breadth_pct) for r in reports.sector_breadth_today(spark, market).collect()] == [
        ("Tech", 1, 100.0)]
