"""Landing of long extracts as Parquet snapshots, and reads across them.

Each lander run writes its extract under one ``snapshot_date`` partition (its
end date minus one day). Snapshots overlap: a bar recurs in every snapshot
whose year covers it, and later snapshots may restate it.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.bars import nan_to_null
from tickerlake.operators.filters import drop_missing_close, ticker_in
from tickerlake.sources.feed import FEED_FIELDS, bar_fields, flat_fields, wide_to_long

SNAPSHOT = "snapshot_date"
DEFAULT_HISTORY_DAYS = 365


def write_snapshots(extract: DataFrame, root: str, within: Sequence[str] = ()) -> None:
    """Write an extract holding one or more snapshots, partitioned by ``snapshot_date``.

    Dynamic partition overwrite: each snapshot present replaces its own
    partition; others are untouched, so a rerun never appends. ``within``
    names columns that divide a snapshot into parts replaced on their own. Rows are
    range-partitioned by snapshot and ticker, so a large snapshot is written
    by many tasks and each task writes few partitions.
    """
    (extract.repartitionByRange(F.col(SNAPSHOT), F.col("ticker")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(SNAPSHOT, *within).parquet(root))


def read_snapshots(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a landing folder back with its declared schema (partition column first)."""
    df = spark.read.schema(schema).parquet(root)
    return df.select(*[f.name for f in schema.fields])


def land_snapshot(extract: DataFrame, root: str, end: dt.date | None = None) -> None:
    """Land an extract under ``end - 1 day``, or under its own ``snapshot_date`` column.

    The session date of each bar stays in its own ``date`` column.
    """
    if end is not None:
        extract = extract.withColumn(SNAPSHOT, F.lit(end - dt.timedelta(days=1)))
    cols = [SNAPSHOT] + [c for c in extract.columns if c != SNAPSHOT]
    write_snapshots(extract.select(*cols), root)


def extract_range(extract: DataFrame, tickers: Sequence[str] | str,
                  start: dt.date | None = None, end: dt.date | None = None,
                  history_days: int = DEFAULT_HISTORY_DAYS) -> DataFrame:
    """Rows of the listed tickers (exact match) with ``start <= date < end``.

    By default ``end`` is the latest snapshot date plus one day and ``start``
    is ``history_days`` before ``end``. The bounds are compared with the
    timestamp column itself, so they reach the Parquet scan.
    """
    if end is None:
        latest = extract.agg(F.max(SNAPSHOT)).collect()[0][0]
        if latest is None:
            return extract.limit(0)
        end = latest + dt.timedelta(days=1)
    if start is None:
        start = end - dt.timedelta(days=history_days)
    date = F.col("date")
    lo, hi = F.lit(start), F.lit(end)
    if isinstance(extract.schema["date"].dataType, (T.TimestampNTZType, T.TimestampType)):
        kind = extract.schema["date"].dataType.simpleString()
        lo, hi = lo.cast(kind), hi.cast(kind)
    return extract.where(ticker_in("ticker", tickers) & (date >= lo) & (date < hi))


def land_quote_panel(panel: DataFrame, root: str, tickers: Sequence[str] | None = None) -> None:
    """Lander run over delivered downloads.

    Reshapes each request's panel to long bars, drops bars without a close,
    and writes them under the request's snapshot date (its last ``Date``), beside
    other requests of that date.
    Warns about a requested ticker that yields no bars in a request, and
    raises if a request yields none at all (nothing is written then).
    """
    wide = wide_to_long(panel, tickers)
    kept = (wide.groupBy("request_id", "ticker")
            .agg(F.count_if(F.col("close").isNotNull()).alias("bars")))
    served = kept.where(F.col("bars") > 0).select("request_id").distinct()
    empty = panel.select("request_id").distinct().join(served, "request_id", "left_anti")
    if missing := empty.count():
        raise ValueError(f"{missing} requests without any bar, among them "
                         f"{[r[0] for r in empty.orderBy('request_id').limit(20).collect()]}")
    for r in kept.where(F.col("bars") == 0).toLocalIterator():
        warnings.warn(f"request {r[0]}: ticker {r[1]!r} returned no bars", stacklevel=2)
    ends = panel.groupBy("request_id").agg(F.max("Date").alias(SNAPSHOT))
    bars = drop_missing_close(wide).join(ends, "request_id")
    write_snapshots(bars.select("request_id", SNAPSHOT, "ticker", "date", "open", "high", "low",
                                "close", "adjusted_close", "volume"), root, ("request_id",))


def land_flat_downloads(downloads: DataFrame, requests: DataFrame, root: str) -> None:
    """Lander run over single-ticker downloads, which don't say whose bars they hold.

    ``downloads`` has ``download_id``, ``Date`` and the feed's six fields;
    ``requests`` tells the ``request_id``, ``ticker`` and ``snapshot_date`` of
    each download. Bars without a close are dropped. A download without any
    close is warned about and lands nothing. Landing a download again replaces
    its own rows only.
    """
    bars = drop_missing_close(downloads.select("download_id", F.col("Date").alias("date"), *flat_fields()))
    for r in requests.join(bars, "download_id", "left_anti").toLocalIterator():
        warnings.warn(f"request {r['request_id']}: ticker {r['ticker']!r} returned no bars", stacklevel=2)
    write_snapshots(bars.join(requests, "download_id")
                    .select(*[f.name for f in QUOTE_SNAPSHOT_SCHEMA]), root, ("request_id", "ticker"))


def read_mixed_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Wide downloads that each hold other tickers, from ``<folder>/snapshot_date=<date>``.

    A download is JSON lines, one for each session: its ``Date``, and ``bars``
    with the feed's six fields under each ticker, exactly as requested. Tickers
    are read into one map column, so neither schema nor plan grows with them.
    """
    fields = ", ".join(f"`{name}` double" for name, _ in FEED_FIELDS)
    return spark.read.schema(f"Date date, bars map<string, struct<{fields}>>, {SNAPSHOT} date").json(folder)


def land_mixed_downloads(downloads: DataFrame, root: str) -> None:
    """Lander run over many wide downloads that each asked for other tickers.

    Takes what :func:`read_mixed_downloads` returns. Bars without a close are
    dropped, and a ticker without any in its download is warned about. Each
    download becomes one snapshot partition, and landing it again replaces that
    only. A download without any close lands nothing: the others are landed,
    then an error names it.
    """
    held = downloads.select(SNAPSHOT, F.explode("bars").alias("ticker", "bar"), F.col("Date").alias("date"))
    bars = held.select(SNAPSHOT, "ticker", "date", *bar_fields("bar"))
    closes = bars.groupBy(SNAPSHOT, "ticker").agg(F.count("close").alias("closes"))
    for r in closes.where("closes = 0").toLocalIterator():
        warnings.warn(f"download {r[SNAPSHOT]}: ticker {r['ticker']!r} returned no bars", stacklevel=2)
    write_snapshots(drop_missing_close(bars), root)
    empty = downloads.select(SNAPSHOT).distinct().join(closes.where("closes > 0"), SNAPSHOT, "left_anti")
    if failed := [str(r[0]) for r in empty.orderBy(SNAPSHOT).limit(20).collect()]:
        raise ValueError(f"downloads without any bar, among them {failed}")


QUOTE_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField(SNAPSHOT, T.DateType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
] + [T.StructField(n, T.DoubleType()) for n in
     ("open", "high", "low", "close", "adjusted_close", "volume")])
MIXED_SNAPSHOT_SCHEMA = T.StructType([f for f in QUOTE_SNAPSHOT_SCHEMA if f.name != "request_id"])


def _clean(landed: DataFrame) -> DataFrame:
    return landed.select("ticker", F.to_date("date").alias("date"), SNAPSHOT,
                         nan_to_null("close").alias("close"),
                         nan_to_null("volume").alias("volume"))


def latest_landed_version(landed: DataFrame) -> DataFrame:
    """Each ticker and date's bar from the newest snapshot holding it.

    One aggregation with map-side partial maxima: the largest
    ``(snapshot_date, close, volume)`` per key, so exact duplicates collapse
    and a key present in many snapshots never gathers them in one place.
    """
    best = (_clean(landed).groupBy("ticker", "date")
            .agg(F.max(F.struct(SNAPSHOT, "close", "volume")).alias("v")))
    return best.select("ticker", "date", F.col(f"v.{SNAPSHOT}").alias(SNAPSHOT),
                       F.col("v.close").alias("close"), F.col("v.volume").alias("volume"))


def _distinct_values(col: str):
    """Distinct values of a column counting NULL as one value of its own."""
    return F.size(F.collect_set(col)) + F.max(F.col(col).isNull().cast("int"))


def snapshot_restatements(landed: DataFrame) -> DataFrame:
    """Bars held by two or more snapshots whose close or volume differ.

    NULL equals NULL. Columns: ticker, date, snapshots (distinct snapshot
    dates) and closes (distinct close values).
    """
    g = (_clean(landed).groupBy("ticker", "date")
         .agg(F.size(F.collect_set(SNAPSHOT)).alias("snapshots"),
              _distinct_values("close").alias("closes"),
              _distinct_values("volume").alias("volumes")))
    return (g.where((F.col("snapshots") >= 2) & ((F.col("closes") > 1) | (F.col("volumes") > 1)))
            .select("ticker", "date", F.col("snapshots").cast("bigint"),
                    F.col("closes").cast("bigint")))


def quote_panel_gaps(panel: DataFrame) -> DataFrame:
    """Sessions a requested ticker is missing from, per download.

    The trading calendar is every session date seen in any download. For
    each request and each ticker it asked for (a non-NULL struct), every
    calendar session between the request's first and last date must carry a
    close. Columns: request_id, ticker, date and reason:
    ``close_missing`` (the row is there, its close is NaN) or
    ``session_missing`` (the download has no row for that session).
    """
    wide = wide_to_long(panel)
    requested = wide.select("request_id", "ticker").distinct()
    calendar = panel.select(F.col("Date").alias("date")).distinct()
    spans = panel.groupBy("request_id").agg(F.min("Date").alias("lo"), F.max("Date").alias("hi"))
    days = spans.select("request_id", F.explode(F.sequence("lo", "hi")).alias("date"))
    sessions = days.join(calendar, "date", "left_semi")
    expected = requested.join(sessions, "request_id")
    present = wide.where(F.col("close").isNotNull()).select("request_id", "ticker", "date")
    missing = expected.join(present, ["request_id", "ticker", "date"], "left_anti")
    request_days = panel.select("request_id", F.col("Date").alias("date"), F.lit(True).alias("_row")) \
        .distinct()
    return (missing.join(request_days, ["request_id", "date"], "left")
            .select("request_id", "ticker", "date",
                    F.when(F.col("_row"), F.lit("close_missing"))
                    .otherwise(F.lit("session_missing")).alias("reason")))
