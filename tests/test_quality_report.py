"""Planted faults, and only those, show in the quality report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import bars_frame
from tickerlake.operators.quality import check_return_bounds, quality_report
from tickerlake.plans import marts

DAYS = [dt.date(2024, 1, n) for n in range(1, 5)]


def _tables(spark, rows):
    sectors = spark.createDataFrame([("AAA", "Acme", "Tech", None)],
                                    "ticker string, company_name string, sector string, industry string")
    bars = bars_frame(spark, rows)
    return {"bars": bars, **marts.build_all(bars, sectors)}


def _failures(report):
    return {(r["table"], r["check"]): r["failures"] for r in report.where("not passed").collect()}


def test_clean_and_empty_tables_pass_all_checks(spark):
    for rows in ([("AAA", day, 10) for day in DAYS], []):
        report = quality_report(_tables(spark, rows))
        assert report.count() == 23 and _failures(report) == {}


def test_planted_faults_are_counted(spark):
    # Made-up faults: a repeated key, a missing close, and moves of exactly and just over a half.
    tables = _tables(spark, [("AAA", DAYS[0], 10), ("AAA", DAYS[1], 15), ("AAA", DAYS[2], 22.6), ("AAA", DAYS[3], 22),
                             ("BBB", DAYS[0], 5), ("BBB", DAYS[0], 5), ("BBB", DAYS[1], None)])
    tables["sector_perf"] = tables["sector_perf"].withColumn("sector", F.lit(None).cast("string"))
    assert _failures(quality_report(tables)) == {
        ("bars", "unique"): 1, ("returns", "unique"): 1, ("averages", "unique"): 1, ("volatility", "unique"): 1,
        ("bars", "not_null:open_price"): 1, ("bars", "not_null:high_price"): 1, ("bars", "not_null:low_price"): 1,
        ("bars", "not_null:close_price"): 1, ("returns", "not_null:close_price"): 1,
        ("averages", "not_null:close_price"): 1, ("returns", "return_bounds"): 1,
        ("sector_perf", "not_null:sector"): 4}
    assert [r["trading_date"] for r in check_return_bounds(tables["returns"]).collect()] == [DAYS[2]]
