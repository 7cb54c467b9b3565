"""Bronze rows streamed into the returns and sector marts.

Rows arrive in load order, late bars (loaded long after their session)
included. Each micro-batch

1. lands its rows in the stream's bronze folder under its batch id
   (overwrite, so a re-run batch does not duplicate rows);
2. finds, per affected ticker, the earliest session it touches;
3. recomputes that ticker's returns from there on, with one warm-up bar,
   and replaces exactly those rows of the returns mart;
4. optionally recomputes the sector mart from the earliest touched session.

The final marts equal full builds over every row streamed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake.functions.bars import normalize_ticker
from tickerlake.plans import incremental, marts
from tickerlake.schemas import RAW
from tickerlake.session import remove_own_path
from tickerlake.sources import tables


def bronze_stream(spark: SparkSession, feed_root: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of bronze rows from Parquet files, taken oldest file first."""
    reader = spark.readStream.schema(RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_root)


def stream_bars(spark: SparkSession, inbox: str) -> DataFrame:
    """Silver bars over every batch landed so far."""
    return marts.stage_bars(spark.read.schema(RAW).parquet(inbox))


def _affected(batch: DataFrame) -> DataFrame:
    """Per normalised ticker, the earliest session the batch touches."""
    keyed = batch.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    return (keyed.groupBy(normalize_ticker("ticker").alias("ticker"))
            .agg(F.min("date").alias("_since")))


def update_returns(spark: SparkSession, bars: DataFrame, affected: DataFrame,
                   returns_path: str) -> dt.date | None:
    """Recompute affected tickers' returns from their earliest touched session.

    Returns the earliest such session over all tickers (None if none).
    """
    aff, aff_path = tables.stage(affected, "affected")
    try:
        return _replace_returns(spark, bars, aff, returns_path)
    finally:
        remove_own_path(spark, aff_path)


def _replace_returns(spark: SparkSession, bars: DataFrame, aff: DataFrame,
                     returns_path: str) -> dt.date | None:
    first = aff.agg(F.min("_since")).collect()[0][0]
    if first is None:
        return None
    mine = bars.join(aff, "ticker")
    new = mine.where(F.col("trading_date") >= F.col("_since")).drop("_since")
    before = mine.where(F.col("trading_date") < F.col("_since")).drop("_since")
    warm = incremental.last_rows(before, 1)
    rows = marts.daily_returns(new.unionByName(warm)).join(aff, "ticker") \
        .where(F.col("trading_date") >= F.col("_since")).drop("_since")
    def keep(old: DataFrame, _new: DataFrame) -> DataFrame:
        tagged = old.join(aff, "ticker", "left")
        return tagged.where(F.col("_since").isNull() | (F.col("trading_date") < F.col("_since"))) \
            .drop("_since")

    tables.replace_where(spark, returns_path, rows, tables.months_since(spark, returns_path, first), keep,
                         "trading_date")
    return first


def start_bars_to_marts(stream: DataFrame, inbox: str, returns_path: str, checkpoint: str,
                        sectors: DataFrame | None = None, sector_path: str | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream maintaining returns (and the sector mart when given)."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{inbox}/batch={batch_id}")
        landed = spark.read.schema(RAW).parquet(f"{inbox}/batch={batch_id}")
        first = update_returns(spark, stream_bars(spark, inbox), _affected(landed), returns_path)
        if first is not None and sectors is not None and sector_path is not None:
            returns = tables.read_table(spark, returns_path)
            rows = marts.sector_performance(
                returns.where(F.col("trading_date") >= F.lit(first)), sectors)
            tables.replace_from(spark, sector_path, rows, first, "trading_date",
                                cluster=("sector",))

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
