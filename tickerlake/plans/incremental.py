"""Incremental refresh of the gold marts.

A refresh recomputes the rows dated on or after ``emit_from`` (by default the
target's high-water mark minus a look-back of calendar days) and writes only
those rows. Windowed marts first read each ticker's last ``n`` earlier rows as
warm-up, chosen by row count, not days, so a 30-row frame always sees 29
earlier rows; warm-up rows are read, never written. The result equals a full
build whenever source changes are on or after ``emit_from``.

Two write modes:

* ``merge`` replaces target rows whose (group, date) key was recomputed and
  inserts the rest; nothing else is deleted.
* ``replace`` replaces every target row on or after ``emit_from``; used after
  a bronze reload, which can remove bars.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.plans import marts
from tickerlake.operators.joins import join_sectors
from tickerlake.operators.long_series import PART_ROWS, by_parts
from tickerlake.operators.windows import SERIES_TIES, series_window
from tickerlake.session import remove_own_path
from tickerlake.sources import tables

GOLD = "gold"
RETURNS_LOOK_BACK_DAYS = 1
AVERAGES_LOOK_BACK_DAYS = 30
SECTOR_LOOK_BACK_DAYS = 1
#: Earlier bars of a ticker that the longest window of any mart looks at.
WARM_UP_ROWS = max(marts.DEFAULT_WINDOWS)
#: Reads bars of the months from a date on, so that a refresh leaves older ones alone.
ReadSince = Callable[[dt.date], DataFrame]


def emit_start(spark: SparkSession, target: str, look_back_days: int,
               since: dt.date | None, date_col: str = "trading_date") -> dt.date | None:
    """First date to recompute, or None for a full build.

    ``since`` wins when given. Otherwise one table-wide mark minus the
    look-back; a missing or empty target means a full build.
    """
    if since is not None:
        return since
    mark = tables.high_water_mark(spark, target, date_col)
    if mark is None:
        return None
    return mark - dt.timedelta(days=look_back_days)


def last_rows(df: DataFrame, n: int) -> DataFrame:
    """Each ticker's last ``n`` rows in series order.

    A ``row_number`` filter, which Spark limits per group before the
    shuffle.
    """
    desc = [F.col("trading_date").desc()] + \
        [F.col(c).desc_nulls_last() for c in SERIES_TIES if c in df.columns]
    w = Window.partitionBy("ticker").orderBy(*desc)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def _recent_start(emit_from: dt.date, n: int) -> dt.date:
    """A date that usually has ``n`` sessions between it and ``emit_from``."""
    return emit_from - dt.timedelta(days=2 * n + 14)


def warm_up(bars: DataFrame, emit_from: dt.date, n: int, near: DataFrame | None = None) -> DataFrame:
    """Each ticker's last ``n`` bars dated before ``emit_from``.

    Looks in a recent window first (about ``n`` sessions of calendar days
    with slack); older months are read only if a ticker is still short of
    ``n`` rows there, and then only for such tickers. ``near`` may hold the
    bars from the recent window on, to spare a read of all months.
    """
    near = bars if near is None else near
    if n <= 0:
        return bars.limit(0)
    recent_start = _recent_start(emit_from, n)
    recent = near.where((F.col("trading_date") >= F.lit(recent_start))
                        & (F.col("trading_date") < F.lit(emit_from)))
    recent_last = last_rows(recent, n)
    counts = recent_last.groupBy("ticker").agg(F.count(F.lit(1)).alias("_k"))
    touched = near.where(F.col("trading_date") >= F.lit(emit_from)).select("ticker").distinct()
    short = (touched.join(counts, "ticker", "left")
             .where(F.coalesce(F.col("_k"), F.lit(0)) < n).select("ticker"))
    older = bars.where(F.col("trading_date") < F.lit(recent_start))
    if short.isEmpty():
        return recent_last
    older = older.join(short, "ticker", "left_semi")
    return last_rows(recent_last.unionByName(older), n)


def recent_bars(bars: DataFrame, emit_from: dt.date, n: int, read_since: ReadSince | None = None) -> DataFrame:
    """Bars from ``emit_from`` on plus ``n`` warm-up bars per ticker."""
    near = bars if read_since is None else read_since(_recent_start(emit_from, n))
    new = near.where(F.col("trading_date") >= F.lit(emit_from))
    return new.unionByName(warm_up(bars, emit_from, n, near))


def write_recomputed(spark: SparkSession, target: str, rows: DataFrame, emit_from: dt.date | None,
                     keys: Sequence[str], mode: str, cluster: Sequence[str], keyed: DataFrame | None = None) -> None:
    """Put ``rows``, all dated on or after ``emit_from``, in the place of what they replace, in one write.

    ``keyed`` may be a cheaper frame with the same keys as ``rows``, repeated or not.
    """
    if emit_from is None:
        tables.write_table(rows, target, "trading_date", cluster)
        return
    months = tables.months_since(spark, target, emit_from)
    old = tables.read_months(spark, target, months)
    if mode == "merge":
        stays = old.join((keyed or rows).select(*keys), list(keys), "left_anti")
    elif mode == "replace":
        stays = old.where(F.col("trading_date") < F.lit(emit_from))
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    tables.rewrite_months(spark, target, stays.unionByName(rows), months, "trading_date", cluster)


def _windowed(bars: DataFrame, build: Callable[[DataFrame], DataFrame], rows_before: int,
              split_long: bool) -> DataFrame:
    return by_parts(bars, build, rows_before, PART_ROWS) if split_long else build(bars)


def recomputed_metrics(read_since: ReadSince, read_before: Callable[[dt.date], DataFrame], emit_from: dt.date
                       ) -> tuple[DataFrame, list[str]]:
    """Bars from ``emit_from`` on with the metrics of all marts, written once; returns them and their folders.

    Reads recent months only. Where a ticker has too few bars there for the
    longest window, ``read_before`` gives its older ones: of the bars before a
    date at least each ticker's last :data:`WARM_UP_ROWS`.
    """
    n = WARM_UP_ROWS
    start = _recent_start(emit_from, n)
    near = read_since(start).where(F.col("trading_date") >= F.lit(start))

    def metrics(bars: DataFrame) -> DataFrame:
        whole = series_window(bars).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        earlier = F.count_if(F.col("trading_date") < F.lit(emit_from)).over(whole)
        return marts.with_metrics(bars.withColumn("_earlier", earlier)).where(F.col("trading_date") >= F.lit(emit_from))

    fewest = Observation()
    rows, path = tables.stage(metrics(near).observe(fewest, F.min("_earlier").alias("bars")), "recomputed")
    try:
        enough = fewest.get["bars"] >= n
    except Py4JJavaError:  # Spark observes nothing where it finds no rows
        enough = True
    if enough:
        return rows, [path]
    short = rows.where(F.col("_earlier") < n).select("ticker").distinct()
    older = read_before(start).where(F.col("trading_date") < F.lit(start)).join(short, "ticker", "left_semi")
    older, older_path = tables.stage(last_rows(older, n), "older-bars")
    if older.isEmpty():
        remove_own_path(older.sparkSession, older_path)
        return rows, [path]
    late = older.select("ticker").distinct()
    again, again_path = tables.stage(metrics(near.unionByName(older).join(late, "ticker", "left_semi")), "recomputed")
    return rows.join(late, "ticker", "left_anti").unionByName(again), [path, older_path, again_path]


def refresh_returns(spark: SparkSession, bars: DataFrame, target: str,
                    since: dt.date | None = None, mode: str = "merge",
                    look_back_days: int = RETURNS_LOOK_BACK_DAYS,
                    recent: DataFrame | None = None, split_long: bool = False) -> dt.date | None:
    """Bring the returns mart up to date with ``bars``; returns ``emit_from``.

    ``recent`` may hold what :func:`recent_bars` returns for the same or an
    earlier date and at least as many warm-up bars, so that refreshes share it.
    ``split_long`` spreads tickers with very many bars over several tasks, for
    one more pass over the bars; the result is the same.
    """
    emit_from = emit_start(spark, target, look_back_days, since)
    if emit_from is None:
        write_recomputed(spark, target, _windowed(bars, marts.daily_returns, 1, split_long), None, (), mode, ("ticker",))
        return None
    rows = _windowed(recent or recent_bars(bars, emit_from, 1), marts.daily_returns, 1, split_long)
    rows = rows.where(F.col("trading_date") >= F.lit(emit_from))
    write_recomputed(spark, target, rows, emit_from, ("ticker", "trading_date"), mode, ("ticker",))
    return emit_from


def refresh_averages(spark: SparkSession, bars: DataFrame, target: str,
                     since: dt.date | None = None, mode: str = "merge",
                     look_back_days: int = AVERAGES_LOOK_BACK_DAYS,
                     windows: Sequence[int] = marts.DEFAULT_WINDOWS,
                     recent: DataFrame | None = None, split_long: bool = False) -> dt.date | None:
    """Bring the averages mart up to date, warming up ``max(windows) - 1`` rows."""
    before = max(windows) - 1

    def build(rows: DataFrame) -> DataFrame:
        return marts.moving_averages(rows, windows)

    emit_from = emit_start(spark, target, look_back_days, since)
    if emit_from is None:
        write_recomputed(spark, target, _windowed(bars, build, before, split_long), None, (), mode, ("ticker",))
        return None
    rows = _windowed(recent or recent_bars(bars, emit_from, before), build, before, split_long)
    rows = rows.where(F.col("trading_date") >= F.lit(emit_from))
    write_recomputed(spark, target, rows, emit_from, ("ticker", "trading_date"), mode, ("ticker",))
    return emit_from


def refresh_volatility(spark: SparkSession, bars: DataFrame, averages_path: str, target: str,
                       since: dt.date | None = None, mode: str = "merge",
                       look_back_days: int = AVERAGES_LOOK_BACK_DAYS,
                       recent: DataFrame | None = None) -> dt.date | None:
    """Bring the volatility mart up to date; run after the averages refresh.

    Log returns are recomputed from bars in series order with 30 warm-up
    bars (29 earlier returns rows, each needing its own previous close),
    then joined to the refreshed averages rows of the emitted dates.
    """
    emit_from = emit_start(spark, target, look_back_days, since)
    if emit_from is None:
        averages = tables.read_table(spark, averages_path)
        write_recomputed(spark, target, marts.volatility(bars, averages), None, (), mode, ("ticker",))
        return None
    window_rows = max(marts.DEFAULT_WINDOWS)
    part = marts.with_volatility(recent or recent_bars(bars, emit_from, window_rows))
    part = part.where(F.col("trading_date") >= F.lit(emit_from))
    recent_avg = tables.read_since(spark, averages_path, emit_from).where(F.col("trading_date") >= F.lit(emit_from))
    rows = marts.volatility_from_parts(part, recent_avg)
    write_recomputed(spark, target, rows, emit_from, ("ticker", "trading_date"), mode, ("ticker",))
    return emit_from


def refresh_sectors(spark: SparkSession, returns_path: str, sectors: DataFrame, target: str,
                    since: dt.date | None = None, mode: str = "merge",
                    look_back_days: int = SECTOR_LOOK_BACK_DAYS) -> dt.date | None:
    """Bring the sector mart up to date from the refreshed returns mart.

    Sector groups are independent days, so no warm-up is needed.
    """
    emit_from = emit_start(spark, target, look_back_days, since)
    if emit_from is None:
        returns = tables.read_table(spark, returns_path)
        write_recomputed(spark, target, marts.sector_performance(returns, sectors), None, (), mode, ("sector",))
        return None
    recent = tables.read_since(spark, returns_path, emit_from).where(F.col("trading_date") >= F.lit(emit_from))
    joined = join_sectors(recent, sectors)
    write_recomputed(spark, target, marts.sector_aggregate(joined), emit_from, ("sector", "trading_date"), mode,
                     ("sector",), keyed=joined)
    return emit_from


__all__ = ["emit_start", "recent_bars", "recomputed_metrics", "refresh_averages", "refresh_returns", "refresh_sectors",
           "refresh_volatility", "warm_up", "write_recomputed"]
