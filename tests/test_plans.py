"""Physical-plan properties: no Python UDFs, partitioned windows, pushed filters."""

from __future__ import annotations

import datetime as dt

from tickerlake.jobs import gold, read_input, reports
from tickerlake.plans import marts
from tickerlake.session import scratch_path
from tickerlake.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_stay_in_the_jvm(spark, sf0001):
    for df in (gold.volatility_of(spark, sf0001), gold.sector_perf_of(spark, sf0001),
               reports.signals(spark, sf0001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_windows_are_partitioned_by_ticker(spark, sf0001):
    plan = _plan(gold.returns_of(spark, sf0001))
    assert "hashpartitioning(ticker" in plan
    assert "SinglePartition" not in plan


def test_sector_seed_is_broadcast(spark, sf0001):
    assert "Broadcast" in _plan(gold.sector_perf_of(spark, sf0001))


def test_projection_reaches_the_scan(spark, sf0001):
    df = marts.stage_bars(read_input(spark, sf0001, "raw_ohlcv")).select("ticker", "close_price")
    plan = _plan(df)
    assert "ReadSchema: struct<ticker:string,date:date,close:decimal(18,4)>" in plan


def test_dated_reads_open_no_older_month(spark):
    rows = spark.createDataFrame([("A", dt.date(2024, m, 2)) for m in range(1, 7)] + [("A", None)],
                                 "ticker string, trading_date date")
    path = scratch_path(spark, "months")
    tables.write_table(rows, path, "trading_date")
    recent = tables.read_since(spark, path, dt.date(2024, 5, 20))
    assert {f.split("month_key=")[1][:7] for f in recent.inputFiles()} == {"2024-05", "2024-06"}
    assert tables.read_since(spark, path, dt.date(2025, 1, 1)).count() == 0
