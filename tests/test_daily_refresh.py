"""Daily refreshes: few jobs, latest dates without any, and older bars where recent ones are too few."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tickerlake.operators.quality import quality_report
from tickerlake.schemas import RAW
from tickerlake.session import scratch_path
from tickerlake.sources import tables

FIRST = dt.date(2024, 1, 1)


def _bars(ticker: str, days: range, base: int = 100) -> list[tuple]:
    """Made-up bars, one a day."""
    price = [Decimal(base + 7 * d % 13) for d in days]
    return [(ticker, FIRST + dt.timedelta(days=d), p, p, p, p, p, 1000 + d, None) for d, p in zip(days, price)]


def _jobs(spark, name: str, work) -> int:
    spark.sparkContext.setJobGroup(name, name)
    work()
    found = spark.sparkContext.statusTracker().getJobIdsForGroup(name)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(found)


@pytest.fixture(scope="module")
def sectors(spark):
    rows = [("AAA", "a", "Tech", "x"), ("HALT", "h", "Tech", "x"), ("NEW", "n", "Gold", "y")]
    seed = spark.createDataFrame(rows, "ticker string, company_name string, sector string, industry string")
    return tables.stage(seed, "sectors")[0]


def test_latest_date_needs_no_job(spark):
    path = scratch_path(spark, "marks")

    def mark() -> dt.date | None:
        found = []
        assert _jobs(spark, f"mark-{path[-6:]}", lambda: found.append(tables.high_water_mark(spark, path, "date"))) == 0
        return found[0]

    assert mark() is None
    tables.write_table(spark.createDataFrame(_bars("A", range(40)), RAW), path, "date")
    assert mark() == FIRST + dt.timedelta(days=39)
    tables.append_rows(spark.createDataFrame(_bars("A", range(35, 37)), RAW), path, "date")
    assert mark() == FIRST + dt.timedelta(days=39)
    tables.replace_from(spark, path, spark.createDataFrame([], RAW), FIRST + dt.timedelta(days=33), "date")
    assert mark() == FIRST + dt.timedelta(days=32)


def test_latest_date_after_the_last_month_is_gone(spark):
    """The folder's latest date lies in a month that is gone, so the month before is read."""
    path = scratch_path(spark, "marks")
    tables.write_table(spark.createDataFrame(_bars("A", range(40)), RAW), path, "date")
    tables.replace_from(spark, path, spark.createDataFrame([], RAW), dt.date(2024, 2, 1), "date")
    assert tables.high_water_mark(spark, path, "date") == dt.date(2024, 1, 31)


def test_rewriting_refuses_rows_of_other_months(spark):
    path = scratch_path(spark, "months")
    rows = spark.createDataFrame(_bars("A", range(60)), RAW)
    tables.write_table(rows, path, "date")
    with pytest.raises(ValueError, match="2024-02"):
        tables.rewrite_months(spark, path, rows, ["2024-01"], "date")
    tables.rewrite_months(spark, path, rows.where("date = date'2024-01-05'"), ["2024-01"], "date")
    assert tables.read_table(spark, path).count() == 1 + 29
