"""Runnable jobs over a folder of input tables.

Each job takes a session and the folder holding the Parquet inputs
(``raw_ohlcv``, ``ticker_sectors``, ``landed_bars``, ``quote_panel``) and
returns a DataFrame. Jobs that publish tables write them under a fresh
warehouse folder inside ``spark.checkpoint.dir`` and return what they read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.plans import marts
from tickerlake.session import scratch_path


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def silver_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver bars over the bronze input."""
    return marts.stage_bars(read_input(spark, data_dir, "raw_ohlcv"))


def new_warehouse(spark: SparkSession) -> str:
    """A fresh warehouse root under the checkpoint folder."""
    return scratch_path(spark, "warehouse")
