"""Ingest jobs: feed reshaping, landing, bronze loads and the sector seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.jobs import new_warehouse, read_input
from tickerlake.operators.filters import drop_missing_close
from tickerlake.schemas import LANDED_BARS, RAW
from tickerlake.sources import bronze, feed, landing, seed, tables


def panel_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "quote_panel")


def landed_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "landed_bars")


def long_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested ticker's rows of the downloads, in the long schema."""
    return feed.wide_to_long(panel_of(spark, data_dir))


def conformed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows built one ticker column at a time, then concatenated."""
    panel = panel_of(spark, data_dir)
    return feed.union_feeds([feed.conform_columns(panel, t) for t in feed.ticker_columns(panel)])


def bars_with_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long bars that have a close."""
    return drop_missing_close(long_bars(spark, data_dir))


def combined_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker long frames with a close, concatenated with duplicates kept."""
    panel = panel_of(spark, data_dir)
    frames = [drop_missing_close(feed.conform_columns(panel, t)) for t in feed.ticker_columns(panel)]
    return feed.union_feeds(frames)


def land_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every download as a snapshot partition and read the landing back."""
    root = f"{new_warehouse(spark)}/landing/quotes"
    landing.land_quote_panel(panel_of(spark, data_dir), root)
    out = landing.read_snapshots(spark, root, landing.QUOTE_SNAPSHOT_SCHEMA)
    return out.select("request_id", "snapshot_date", "ticker", "date", "open", "high", "low",
                      "close", "adjusted_close", "volume")


def land_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the landed extracts, rerun the landing, and read back: the rerun adds nothing."""
    root = f"{new_warehouse(spark)}/landing/bars"
    for _ in range(2):
        landing.land_snapshot(landed_of(spark, data_dir), root)
    return landing.read_snapshots(spark, root, LANDED_BARS)


def newest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.latest_landed_version(landed_of(spark, data_dir))


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.snapshot_restatements(landed_of(spark, data_dir))


def download_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.quote_panel_gaps(panel_of(spark, data_dir))


def _bronze_copy(spark: SparkSession, data_dir: str) -> str:
    """A warehouse bronze table holding the delivered bronze rows."""
    path = tables.layer_path(new_warehouse(spark), "bronze", "raw")
    raw = read_input(spark, data_dir, "raw_ohlcv").select(*[f.name for f in RAW.fields])
    tables.write_table(raw, path, "date")
    return path


def _latest_snapshot(landed: DataFrame) -> DataFrame:
    latest = landed.agg(F.max("snapshot_date").alias("_s"))
    return landed.join(F.broadcast(latest), F.col("snapshot_date") == F.col("_s"), "left_semi")


def append_latest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the newest landed snapshot to bronze; returns bronze without ``loaded_at``."""
    path = _bronze_copy(spark, data_dir)
    bronze.append_bronze(spark, path, _latest_snapshot(landed_of(spark, data_dir)))
    return bronze.read_bronze(spark, path).drop("loaded_at")


def reload_latest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace bronze's last year with the newest landed snapshot."""
    path = _bronze_copy(spark, data_dir)
    landed = landed_of(spark, data_dir)
    snap = landed.agg(F.max("snapshot_date")).collect()[0][0]
    start, end = bronze.snapshot_range(snap)
    bronze.replace_date_range(spark, path, landed.where(F.col("snapshot_date") == F.lit(snap)),
                              start, end)
    return bronze.read_bronze(spark, path).drop("loaded_at")


def reload_all_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loader run over every landed snapshot in ascending order."""
    path = _bronze_copy(spark, data_dir)
    bronze.load_bronze_range(spark, path, landed_of(spark, data_dir))
    return bronze.read_bronze(spark, path).drop("loaded_at")


def reload_all_landings_at_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net effect of the loader run over every landed snapshot, in one change."""
    path = _bronze_copy(spark, data_dir)
    bronze.load_bronze_range_net(spark, path, landed_of(spark, data_dir))
    return bronze.read_bronze(spark, path).drop("loaded_at")


def seed_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the seed CSV and publish it as the ``reference.ticker_sectors`` table."""
    sectors = seed.read_sector_seed(spark, csv_path)
    path = tables.layer_path(new_warehouse(spark), "reference", "ticker_sectors")
    sectors.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def snapshot_dates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed snapshot: its reload start, the two mart look-backs and its partition name."""
    from tickerlake.functions.dates import date_offset, iso_date
    snaps = landed_of(spark, data_dir).select("snapshot_date").distinct()
    return snaps.select(
        "snapshot_date",
        date_offset(F.date_add("snapshot_date", 1), bronze.HISTORY_DAYS).alias("start_date"),
        date_offset("snapshot_date", 1).alias("look_back_1"),
        date_offset("snapshot_date", 30).alias("look_back_30"),
        iso_date("snapshot_date").alias("partition"))
