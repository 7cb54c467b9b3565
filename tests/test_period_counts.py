"""Period counts come from stored daily sketches and stay near the exact ones."""

from __future__ import annotations

import datetime as dt

import duckdb

from tickerlake.jobs import gold
from tickerlake.plans import period_counts
from tickerlake.plans.published_sql import PERIOD_COUNTS_SQL
from tickerlake.session import scratch_path
from tickerlake.sources import tables


def _rows(spark, first: int, last: int, days: list[dt.date]):
    """Every ticker of a range on each day, twice."""
    return spark.range(first, last).selectExpr("'Tech' as sector", "concat('T', id) as ticker").crossJoin(
        spark.createDataFrame([(d,) for d in days * 2], "trading_date date"))


def _counts(spark, path) -> dict:
    return {(r.period, str(r.period_start)): r.approx_ticker_count
            for r in period_counts.count_by_period(tables.read_table(spark, path)).collect()}


def test_days_overlap_within_a_period(spark):
    """Wide days share half of their tickers; a new day leaves other quarters as they are."""
    path = scratch_path(spark, "sketches")
    old = _rows(spark, 0, 20_000, [dt.date(2024, 1, 5)]).union(_rows(spark, 10_000, 30_000, [dt.date(2024, 2, 5)]))
    period_counts.refresh_sketches(spark, path, old)
    before = _counts(spark, path)
    exact = {("month", "2024-01-01"): 20_000, ("month", "2024-02-01"): 20_000, ("quarter", "2024-01-01"): 30_000,
             ("year", "2024-01-01"): 30_000}
    assert before.keys() == exact.keys() and all(abs(before[k] / n - 1) < 0.05 for k, n in exact.items())

    new = _rows(spark, 30_000, 40_000, [dt.date(2024, 4, 1)])
    period_counts.refresh_sketches(spark, path, old.union(new), since=dt.date(2024, 4, 1))
    after = _counts(spark, path)
    assert {k: after[k] for k in before if k[0] != "year"} == {k: n for k, n in before.items() if k[0] != "year"}
    assert abs(after["year", "2024-01-01"] / 40_000 - 1) < 0.05


def test_small_universes_are_counted_exactly(spark, sf0001):
    con = duckdb.connect()
    for t in ("raw_ohlcv", "ticker_sectors"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf0001}/{t}.parquet'")
    want = con.execute(PERIOD_COUNTS_SQL).fetchall()
    assert sorted(map(tuple, gold.sector_counts_by_period(spark, sf0001).collect())) == sorted(want)
