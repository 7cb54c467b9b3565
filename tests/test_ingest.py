"""Feed reshaping, landing and the seed round trip."""

from __future__ import annotations

import datetime as dt
import warnings

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.bars import cast_bar_types, normalize_ticker
from tickerlake.jobs import silver
from tickerlake.operators.filters import drop_missing_close
from tickerlake.plans import marts
from tickerlake.schemas import LANDED_BARS
from tickerlake.session import scratch_path
from tickerlake.sources import feed, landing, seed

BAR = T.StructType([T.StructField(n, T.DoubleType()) for n in
                    ("Open", "High", "Low", "Close", "Adj Close", "Volume")])
PANEL = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("Date", T.DateType()),
                      T.StructField("AAA", BAR), T.StructField("BBB", BAR), T.StructField("CCC", BAR)])
NAN = float("nan")


def _panel(spark):
    # Made-up downloads: BBB has a NaN close on one day, CCC was not requested.
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    rows = [(1, d1, (1.0, 2.0, 0.5, 1.5, 1.5, 100.0), (NAN, 3.0, 1.0, NAN, NAN, NAN), None),
            (1, d2, (1.5, 2.5, 1.0, 2.0, 2.0, 120.0), (2.0, 3.0, 1.0, 2.5, 2.5, 50.0), None)]
    return spark.createDataFrame(rows, PANEL)


def test_wide_to_long_keeps_nan_rows_as_nulls(spark):
    long = feed.wide_to_long(_panel(spark))
    assert long.count() == 4
    bad = long.where((F.col("ticker") == "BBB") & (F.col("date") == dt.date(2024, 1, 2))).first()
    assert bad.close is None and bad.open is None and bad.high == 3.0
    assert drop_missing_close(long).count() == 3


def test_conform_and_union_match_wide_to_long(spark):
    panel = _panel(spark)
    parts = [feed.conform_columns(panel, t) for t in ["AAA", "BBB", "CCC"]]
    union = feed.union_feeds(parts)
    assert union.columns == ["request_id", "ticker", "date", "open", "high", "low", "close",
                             "adjusted_close", "volume"]
    assert union.exceptAll(feed.wide_to_long(panel)).count() == 0
    with pytest.raises(ValueError):
        feed.union_feeds([])


def test_absent_tickers_warn_or_fail(spark):
    panel = _panel(spark)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        feed.wide_to_long(panel, ["AAA", "ZZZ"])
    assert any("ZZZ" in str(w.message) for w in caught)
    with pytest.raises(ValueError):
        feed.wide_to_long(panel, ["ZZZ"])


def test_land_quote_panel_twice_replaces(spark):
    root = scratch_path(spark, "t-land")
    panel = _panel(spark)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        landing.land_quote_panel(panel, root)
        landing.land_quote_panel(panel, root)
    out = landing.read_snapshots(spark, root, landing.QUOTE_SNAPSHOT_SCHEMA)
    assert out.count() == 3
    assert {r[0] for r in out.select("snapshot_date").distinct().collect()} == {dt.date(2024, 1, 3)}


FLAT = "download_id long, Date date, " + ", ".join(
    f"`{x}` double" for x in ("Open", "High", "Low", "Close", "Adj Close", "Volume"))


def test_downloads_of_one_date_land_side_by_side(spark):
    root, day = scratch_path(spark, "t-flat"), dt.date(2024, 1, 3)
    requests = spark.createDataFrame(
        [(1, 7, "AAA", day), (2, 7, "BBB", day), (3, 8, "AAA", day), (4, 8, "CCC", day)],
        "download_id long, request_id long, ticker string, snapshot_date date")

    def land(*bars):
        ids = [b[0] for b in bars]
        landing.land_flat_downloads(spark.createDataFrame([(i, day, 1.0, NAN, 1.0, c, 1.0, 5.0) for i, c in bars], FLAT),
                                    requests.where(F.col("download_id").isin(ids)), root)
        return sorted((r.request_id, r.ticker, r.close, r.high) for r in
                      landing.read_snapshots(spark, root, landing.QUOTE_SNAPSHOT_SCHEMA).collect())

    with pytest.warns(UserWarning, match="'CCC' returned no bars"):
        assert land((1, 1.0), (2, 2.0), (4, NAN)) == [(7, "AAA", 1.0, None), (7, "BBB", 2.0, None)]
    assert land((3, 3.0)) == [(7, "AAA", 1.0, None), (7, "BBB", 2.0, None), (8, "AAA", 3.0, None)]
    assert land((1, 4.0)) == [(7, "AAA", 4.0, None), (7, "BBB", 2.0, None), (8, "AAA", 3.0, None)]


def test_requests_of_one_date_land_side_by_side(spark):
    root, panel = scratch_path(spark, "t-land"), _panel(spark)
    for request in (1, 2):
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            landing.land_quote_panel(panel.withColumn("request_id", F.lit(request)), root)
    out = landing.read_snapshots(spark, root, landing.QUOTE_SNAPSHOT_SCHEMA).groupBy("request_id").count()
    assert sorted(map(tuple, out.collect())) == [(1, 3), (2, 3)]


def test_silver_view_shows_bronze_as_it_is(spark):
    from tickerlake.schemas import RAW
    root = scratch_path(spark, "t-view")
    for n, ticker in enumerate([" aaa", "bbb", None], 1):
        spark.createDataFrame([(ticker, dt.date(2024, 1, n)) + (None,) * 7], RAW).write.mode("append").parquet(
            f"{root}/raw_ohlcv.parquet")
        if n == 1:
            silver.publish_silver(spark, root)
    bars = spark.table("silver_bars")
    assert sorted(r.ticker for r in bars.collect()) == ["AAA", "BBB"]
    assert bars.schema == marts.stage_bars(spark.read.parquet(f"{root}/raw_ohlcv.parquet")).schema


def test_cast_bar_types_rounds_half_up(spark):
    row = [(dt.date(2024, 1, 1), " aaa ", dt.datetime(2024, 1, 2), 1.00005, NAN, 1.0, 2.0, 2.0, 1e6 + 0.9)]
    typed = cast_bar_types(spark.createDataFrame(row, LANDED_BARS)).first()
    assert str(typed.open) == "1.0001" and typed.high is None and typed.volume == 1000000
    assert typed.date == dt.date(2024, 1, 2)


def test_dirty_tickers_normalise(spark):
    df = spark.createDataFrame([(" aaa ",), ("\tbb",), ("   ",)], "t string")
    got = [r[0] for r in df.select(normalize_ticker("t")).collect()]
    assert got == ["AAA", "\tBB", ""]


def test_staging_drops_null_keys_only(spark):
    from tickerlake.schemas import RAW
    raw = spark.createDataFrame(
        [(None, dt.date(2024, 1, 2)) + (None,) * 6 + (dt.datetime(2024, 1, 2),),
         ("aaa", None) + (None,) * 6 + (dt.datetime(2024, 1, 2),),
         ("  ", dt.date(2024, 1, 2)) + (None,) * 6 + (dt.datetime(2024, 1, 2),)], RAW)
    assert [r.ticker for r in marts.stage_bars(raw).collect()] == [""]


def test_latest_version_and_restatements(spark):
    s1, s2 = dt.date(2024, 1, 3), dt.date(2024, 1, 4)
    t = dt.datetime(2024, 1, 3)
    rows = [(s1, "AAA", t, 1.0, 1.0, 1.0, 10.0, 10.0, 5.0),
            (s2, "AAA", t, 1.0, 1.0, 1.0, 11.0, 11.0, 5.0),
            (s2, "AAA", t, 1.0, 1.0, 1.0, 11.0, 11.0, 5.0),
            (s1, "BBB", t, 1.0, 1.0, 1.0, 10.0, 10.0, NAN),
            (s2, "BBB", t, 1.0, 1.0, 1.0, 10.0, 10.0, NAN)]
    landed = spark.createDataFrame(rows, LANDED_BARS)
    latest = landing.latest_landed_version(landed).orderBy("ticker").collect()
    assert [(r.ticker, r.snapshot_date, r.close) for r in latest] == [("AAA", s2, 11.0), ("BBB", s2, 10.0)]
    assert latest[1].volume is None
    restated = landing.snapshot_restatements(landed).collect()
    assert [(r.ticker, r.snapshots, r.closes) for r in restated] == [("AAA", 2, 2)]


def test_seed_csv_round_trip(spark):
    # Made-up seed rows with commas, quotes, Unicode and a NULL industry.
    rows = [("ABC", 'Acme, "Widgets" Ltd', "Tech", "Software"),
            ("xyz ", "Zürich Ĥoldings", "Finance", None),
            ("LONG", "N" * 5000, "Energy", "Oil")]
    df = spark.createDataFrame(rows, "ticker string, company_name string, sector string, industry string")
    path = scratch_path(spark, "t-seed")
    seed.write_sector_seed(df, path)
    back = seed.read_sector_seed(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
