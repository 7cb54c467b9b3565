"""Snapshots that arrive in pieces and out of order, and refusals of bad input."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from tickerlake.schemas import LANDED_BARS
from tickerlake.session import scratch_path
from tickerlake.sources import feed, landing, tables

SNAPSHOTS = [dt.date(2024, 3, 1), dt.date(2024, 1, 2), dt.date(2022, 6, 1), dt.date(2024, 2, 1)]


def _landed(spark):
    rows = []
    for number, snap in enumerate(SNAPSHOTS):
        for back in (0, 5, 40, 200, 364):
            for ticker in ("AAA", "BBB", "CCC", "DDD"):
                day = dt.datetime.combine(snap - dt.timedelta(days=back), dt.time())
                rows.append((snap, ticker, day, *[float(number + 1)] * 5, 10.0))
    return spark.createDataFrame(rows, LANDED_BARS)


def _rows(df):
    return sorted(map(tuple, df.select("ticker", "date", "close", "volume").collect()))


def test_updates_without_a_date_are_refused(spark):
    path = scratch_path(spark, "bars")
    rows = spark.createDataFrame([("A", None, 1), ("B", dt.date(2024, 1, 2), 2)], "ticker string, day date, n int")
    tables.write_table(rows, path, "day")
    with pytest.raises(ValueError, match="without a day"):
        tables.merge_upsert(spark, path, rows, ["ticker", "day"], "day")
    assert tables.read_table(spark, path).count() == 2


def test_full_build_drops_stale_months_whatever_the_session_says(spark):
    path = scratch_path(spark, "bars")
    rows = spark.createDataFrame([("A", dt.date(2024, 1, 2)), ("A", dt.date(2024, 2, 2))], "ticker string, day date")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        tables.write_table(rows, path, "day")
        tables.write_table(rows.limit(0).union(rows.where("day < '2024-02-01'")), path, "day")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert tables.read_table(spark, path).count() == 1


BAR = "struct<Open:double,High:double,Low:double,Close:double,`Adj Close`:double,Volume:double>"


def test_request_of_null_bars_only_is_refused(spark):
    panel = spark.createDataFrame([(1, dt.date(2024, 1, 2), (1.0,) * 6), (2, dt.date(2024, 1, 2), None)],
                                  f"request_id long, Date date, AAA {BAR}")
    with pytest.raises(ValueError, match="1 requests without any bar"):
        landing.land_quote_panel(panel, scratch_path(spark, "quotes"))


def test_flat_panel_needs_its_ticker(spark):
    flat = spark.createDataFrame([(dt.date(2024, 1, 2), *(1.0,) * 6)],
                                 "Date date, Open double, High double, Low double, Close double, "
                                 "`Adj Close` double, Volume double")
    assert [r.ticker for r in feed.wide_to_long(flat, ["AAA"]).collect()] == ["AAA"]
    with pytest.raises(ValueError, match="must be named"):
        feed.wide_to_long(flat)
