"""The daily run and the full quality report as jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.jobs import new_warehouse, read_input
from tickerlake.plans import pipeline
from tickerlake.schemas import RAW
from tickerlake.sources import tables


def seeded_warehouse(spark: SparkSession, data_dir: str) -> pipeline.Warehouse:
    """A warehouse whose bronze holds the delivered bronze rows and whose
    marts are fully built on it."""
    wh = pipeline.Warehouse(new_warehouse(spark))
    raw = read_input(spark, data_dir, "raw_ohlcv").select(*[f.name for f in RAW.fields])
    tables.write_table(raw, wh.bronze, "date")
    pipeline.build_marts(spark, wh, read_input(spark, data_dir, "ticker_sectors"))
    return wh


def full_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 23 checks over silver bars and fully built marts."""
    wh = seeded_warehouse(spark, data_dir)
    return pipeline.run_checks(spark, wh)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily run with the newest landed snapshot over the delivered warehouse."""
    wh = seeded_warehouse(spark, data_dir)
    return pipeline.daily_market_run(spark, wh, read_input(spark, data_dir, "landed_bars"),
                                     read_input(spark, data_dir, "ticker_sectors"))
