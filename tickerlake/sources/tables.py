"""Parquet tables whose every change is one switch.

A table is a folder of row folders, each split by ``month_key`` (``yyyy-MM`` of
the table's date column), and one small file, ``_live.json``, that names the
row folders each month consists of and the latest date of each folder. A change writes its new rows once, writes
the old rows that stay in the touched months once, and then replaces that file.
Until then readers see the old table and afterwards the new one, also when the
writer stops half-way. Reads open only the months they ask for.

One writer at a time is assumed. Replaced rows stay on disk, as running readers
may still need them; :func:`unused_folders` names what a clean-up may delete.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.dates import month_key
from tickerlake.session import (list_folders, new_folder, path_exists, read_small_file, remove_own_path,
                                replace_small_file, scratch_path)

PARTITION = "month_key"
LIVE = "_live.json"
#: Stands for the month of rows without a date.
UNDATED = "undated"
#: Numbers of the changes that bring a row into a table and take it out again.
BEGIN, END = "begin_change", "end_change"
#: Changes whose rows one task writes, about.
CHANGES_A_TASK = 8
#: Column with the month of each row, in folders that hold several months.
MONTH = "row_month"
#: Ends the names of such folders in the live file.
MIXED = f"/{PARTITION}=several"


class DuplicateKeyError(ValueError):
    """Raised when updates repeat a key that must be unique."""


class BatchRangeError(ValueError):
    """Raised when a reload batch is empty or has rows outside its range."""


def layer_path(root: str, layer: str, name: str) -> str:
    """Location of a table: ``<root>/<layer>/<name>``."""
    return f"{root.rstrip('/')}/{layer}/{name}"


# --- what a table consists of --------------------------------------------------

def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was ever published at ``path``."""
    return path_exists(spark, f"{path}/{LIVE}")


class Live(NamedTuple):
    """A table's schema, the row folders of each month, and the latest date in each folder."""

    schema: T.StructType
    months: dict[str, list[str]]
    latest: dict[str, str]


def _live(spark: SparkSession, path: str) -> Live | None:
    """What the table consists of, or None if it was never published."""
    text = read_small_file(spark, f"{path}/{LIVE}")
    if text is None:
        return None
    held = json.loads(text)
    return Live(T.StructType.fromJson(held["schema"]), held["months"], held["latest"])


def _publish(spark: SparkSession, path: str, schema: T.StructType, months: dict[str, list[str]],
             latest: dict[str, str]) -> None:
    """The switch: from here on the table consists of ``months``."""
    used = {folder for folders in months.values() for folder in folders}
    replace_small_file(spark, f"{path}/{LIVE}", json.dumps(
        {"schema": schema.jsonValue(), "months": dict(sorted(months.items())),
         "latest": {folder: day for folder, day in latest.items() if folder in used}}, indent=1))


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Row folders that no month of the table uses any more, or that a stopped writer left."""
    used = {folder.split("/")[0] for folders in _live(spark, path).months.values() for folder in folders}
    return [f"{path}/{name}" for name in list_folders(spark, path) if name not in used]


def list_months(spark: SparkSession, path: str) -> list[str]:
    """Months that hold rows, in order; no Spark job."""
    return _dated(_live(spark, path))


def _dated(live: Live | None) -> list[str]:
    return sorted(m for m in live.months if m != UNDATED) if live else []


def month_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """For each month, undated rows included, a text that changes whenever its rows do; no Spark job."""
    return {month: " ".join(folders) for month, folders in _live(spark, path).months.items()}


def months_since(spark: SparkSession, path: str, since: dt.date) -> list[str]:
    """The month of ``since`` and all later ones that hold rows."""
    return [m for m in list_months(spark, path) if m >= f"{since:%Y-%m}"]


# --- reads -----------------------------------------------------------------------

def _rows_of(spark: SparkSession, path: str, schema: T.StructType, months: dict[str, list[str]]) -> DataFrame:
    folders, mixed = [], defaultdict(list)
    for month in sorted(months):
        for folder in months[month]:
            if folder.endswith(MIXED):
                mixed[folder].append(month)
            else:
                folders.append(f"{path}/{folder}/{PARTITION}={month}")
    rows = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    for folder, held in mixed.items():  # one at most, see change_in_turn
        found = spark.read.schema(T.StructType([*schema.fields, T.StructField(MONTH, T.StringType())])).parquet(f"{path}/{folder}")
        rows = rows.unionByName(found.where(F.col(MONTH).isin(held)).drop(MONTH))
    return rows


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A table, whole or projected, as it stands now."""
    live = _live(spark, path)
    df = _rows_of(spark, path, live.schema, live.months)
    return df.select(*columns) if columns else df


def read_months(spark: SparkSession, path: str, months: Sequence[str]) -> DataFrame:
    """Rows of the given months; files of other months are not even listed."""
    live = _live(spark, path)
    return _rows_of(spark, path, live.schema, {m: live.months[m] for m in set(months) & set(live.months)})


def read_since(spark: SparkSession, path: str, since: dt.date) -> DataFrame:
    """Rows of the month of ``since`` and all later ones."""
    return read_months(spark, path, months_since(spark, path, since))


def high_water_mark(spark: SparkSession, path: str, date_col: str) -> dt.date | None:
    """Latest date of a table, or None if it is missing or empty.

    The live file has it, without a Spark job, unless the last month shares a
    folder with rows that a later change took out; then that month is read.
    """
    live = _live(spark, path)
    months = _dated(live)
    if not months:
        return None
    days = [live.latest.get(folder, "") for folder in live.months[months[-1]]]
    if all(day.startswith(months[-1]) for day in days):
        return dt.date.fromisoformat(max(days))
    return read_months(spark, path, months[-1:]).agg(F.max(date_col)).first()[0]


# --- changes ---------------------------------------------------------------------

def _write_rows(df: DataFrame, path: str, date_col: str, cluster: Sequence[str]
                ) -> tuple[str, list[str], dict[str, str]]:
    """Write rows to a folder of their own that no reader sees yet; returns its name, months and latest date.

    The rebalance gives each month few files and splits months that are too
    large for one task. Files are sorted for min/max skipping.
    """
    folder = new_folder(path, "rows")
    keys = [c for c in cluster if c in df.columns]
    seen = Observation()
    (df.observe(seen, F.max(F.to_date(date_col)).alias("latest")).withColumn(PARTITION, F.coalesce(month_key(date_col), F.lit(UNDATED)))
     .hint("rebalance", F.col(PARTITION)).sortWithinPartitions(PARTITION, *keys)
     .write.partitionBy(PARTITION).parquet(folder))
    prefix = f"{PARTITION}="
    months = [n[len(prefix):] for n in list_folders(df.sparkSession, folder) if n.startswith(prefix)]
    name = folder.rsplit("/", 1)[1]
    dated = any(month != UNDATED for month in months)  # Spark observes nothing where it finds no rows
    return name, months, {name: f"{seen.get['latest']}"} if dated else {}


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])


def write_table(df: DataFrame, path: str, date_col: str, cluster: Sequence[str] = ("ticker",)) -> None:
    """Full build: make ``df`` the whole table. It may be derived from the table itself."""
    folder, months, latest = _write_rows(df, path, date_col, cluster)
    _publish(df.sparkSession, path, _nullable(df.schema), {m: [folder] for m in months}, latest)


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table if none exists; returns whether it was created."""
    if table_exists(spark, path):
        return False
    _publish(spark, path, _nullable(schema), {}, {})
    return True


def append_rows(df: DataFrame, path: str, date_col: str, cluster: Sequence[str] = ("ticker",)) -> None:
    """Append rows to a table; nothing is replaced."""
    spark = df.sparkSession
    create_table(spark, path, df.schema)
    schema, live, known = _live(spark, path)
    folder, months, latest = _write_rows(df.to(schema), path, date_col, cluster)
    _publish(spark, path, schema, live | {m: [*live.get(m, []), folder] for m in months}, known | latest)


def rewrite_months(spark: SparkSession, path: str, rows: DataFrame, months: Sequence[str], date_col: str,
                   cluster: Sequence[str] = ("ticker",)) -> None:
    """Make ``rows`` the whole of ``months``, in one write; they may be derived from the table itself.

    Rows may also open months that the table lacks. Rows of any other month are
    refused and leave the table unchanged.
    """
    schema, live, known = _live(spark, path)
    folder, written, latest = _write_rows(rows.to(schema), path, date_col, cluster)
    if strays := set(written) & set(live) - set(months):
        remove_own_path(spark, f"{path}/{folder}")
        raise ValueError(f"rows of months that are not rewritten: {sorted(strays)}")
    _publish(spark, path, schema, {m: x for m, x in live.items() if m not in months} | {m: [folder] for m in written},
             known | latest)


def replace_where(spark: SparkSession, path: str, new_rows: DataFrame, months: Sequence[str],
                  keep_old: Callable[[DataFrame, DataFrame], DataFrame], date_col: str,
                  cluster: Sequence[str] = ("ticker",),
                  check: Callable[[DataFrame, list[str]], None] | None = None) -> None:
    """Add ``new_rows``, and keep of the old rows what ``keep_old(old, new)`` returns.

    That goes for the old rows of ``months`` and of all months that get new
    rows; other months stay as they are. ``check`` sees the new rows and their
    months before anything takes effect, and may raise to refuse them.
    """
    create_table(spark, path, new_rows.schema)
    schema, live, known = _live(spark, path)
    folder, added, latest = _write_rows(new_rows.to(schema), path, date_col, cluster)
    new = _rows_of(spark, path, schema, {m: [folder] for m in added})
    if check:
        try:
            check(new, added)
        except Exception:
            remove_own_path(spark, f"{path}/{folder}")
            raise
    touched = {m: live[m] for m in {*months, *added} & set(live)}
    after = {m: folders for m, folders in live.items() if m not in touched} | {m: [folder] for m in added}
    if touched:
        kept, left, day = _write_rows(keep_old(_rows_of(spark, path, schema, touched), new), path, date_col, cluster)
        after |= {m: [*after.get(m, []), kept] for m in left}
        latest |= day
    _publish(spark, path, schema, after, known | latest)


def change_in_turn(spark: SparkSession, path: str, rows: DataFrame, changes: int, months: Sequence[str],
                   date_col: str, cluster: Sequence[str] = ("ticker",)) -> None:
    """Make several changes to ``months`` one after the other, each with a switch of its own.

    ``rows`` are all rows that these months hold at any time. A row belongs to the
    table from change ``BEGIN`` on until change ``END`` takes it out; changes count from 1, and
    rows that stay have an ``END`` beyond the last. All rows are written before the
    first switch, so a change costs no Spark job. Those left at the end are written
    together, as a full build would. Rows that one change brings and the next takes
    out share a file whatever their months, as there would be very many small files.
    """
    schema, live, known = _live(spark, path)
    others = {m: folders for m, folders in live.items() if m not in months}
    final, left, latest = _write_rows(rows.where(F.col(END) > changes).to(schema), path, date_col, cluster)
    if changes > 1:
        folder = new_folder(path, "turns")
        parts = [BEGIN, END, PARTITION]
        brief = (F.col(BEGIN) > 0) & (F.col(END) == F.col(BEGIN) + 1)
        early = (rows.where(F.col(BEGIN) < changes).withColumn(MONTH, month_key(date_col))
                 .withColumn(PARTITION, F.when(brief, F.lit(MIXED.split("=")[1])).otherwise(F.col(MONTH))))
        found = early.select(BEGIN, END, MONTH, brief).distinct().collect()  # a few months for each change
        (early.repartition(1 + changes // CHANGES_A_TASK, *parts).sortWithinPartitions(*parts, *cluster)
         .write.partitionBy(*parts).parquet(folder))
        begins, ends = defaultdict(list), defaultdict(list)
        for begin, end, month, is_brief in found:
            piece = month, f"{folder.rsplit('/', 1)[1]}/{BEGIN}={begin}/{END}={end}{MIXED if is_brief else ''}"
            begins[begin].append(piece)
            ends[end].append(piece)
        held = defaultdict(list)
        for change in range(changes):
            for month, piece in ends[change]:
                held[month].remove(piece)
            for month, piece in begins[change]:
                held[month].append(piece)
            if change:
                _publish(spark, path, schema, others | {m: pieces for m, pieces in held.items() if pieces}, known)
    _publish(spark, path, schema, others | {m: [final] for m in left}, known | latest)


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` if any key combination repeats."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1)
    total, example = repeated.agg(F.count(F.lit(1)), F.min(F.struct(*keys))).first()
    if total:
        raise DuplicateKeyError(f"updates repeat {total} keys {list(keys)}, among them {tuple(example)}")


def merge_upsert(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                 date_col: str, allow_repeated_keys: bool = False,
                 cluster: Sequence[str] = ("ticker",)) -> None:
    """Merge ``updates`` into the table on a composite key.

    Target rows whose key appears in the updates are replaced wholly by the
    update rows of that key (NULL values included); other update rows are
    inserted; nothing else is deleted. Repeated update keys are refused and
    leave the table unchanged, unless ``allow_repeated_keys`` (used by mart
    refreshes, whose recomputed rows may repeat a key exactly as a full build
    does). The date column must be one of the keys, and updates without a date
    are refused.
    """
    if date_col not in keys:
        raise ValueError("the date column must be part of the merge key")

    def check(new: DataFrame, months: list[str]) -> None:
        if UNDATED in months:
            raise ValueError(f"updates without a {date_col} have no key to merge on")
        if not allow_repeated_keys:
            assert_unique_keys(new, keys)

    replace_where(spark, path, updates, [], lambda old, new: old.join(new.select(*keys), list(keys), "left_anti"),
                  date_col, cluster, check)


def replace_from(spark: SparkSession, path: str, new_rows: DataFrame, since: dt.date,
                 date_col: str, cluster: Sequence[str] = ("ticker",)) -> None:
    """Replace every row dated on or after ``since`` with ``new_rows``.

    Unlike a merge this also removes old rows on or after ``since`` that the
    new rows no longer hold (for example after a reload dropped a bar).
    """
    replace_where(spark, path, new_rows.where(F.col(date_col) >= F.lit(since)), months_since(spark, path, since),
                  lambda old, _: old.where(F.col(date_col) < F.lit(since)), date_col, cluster)


def stage(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` under the checkpoint folder and read it back, so that it is computed once."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path
