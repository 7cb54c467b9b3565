"""Jobs over bronze and silver bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import bars as bar_fns
from tickerlake.jobs import new_warehouse, read_input, silver_bars
from tickerlake.operators import aggregates, filters, ordering, quality
from tickerlake.plans import marts, upkeep
from tickerlake.schemas import RAW_COLUMNS
from tickerlake.sources import tables


def stage_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage bronze into silver bars and publish them as the ``silver_bars`` view."""
    silver_bars(spark, data_dir).createOrReplaceTempView("silver_bars")
    return spark.table("silver_bars")


def keyed_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with both a ticker and a date, without ``loaded_at``."""
    return filters.drop_null_keys(read_input(spark, data_dir, "raw_ohlcv")).drop("loaded_at")


def ticker_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored ticker and its normalised form."""
    raw = read_input(spark, data_dir, "raw_ohlcv")
    return (raw.select("ticker").where(F.col("ticker").isNotNull()).distinct()
            .select("ticker", bar_fns.normalize_ticker("ticker").alias("normalized")))


def projected_bronze(spark: SparkSession, data_dir: str,
                     columns: Sequence[str] = ("ticker", "date", "close")) -> DataFrame:
    """The bronze table projected to ``columns``; all columns when empty."""
    raw = read_input(spark, data_dir, "raw_ohlcv")
    return raw.select(*columns) if columns else raw


def most_traded_tickers(bars: DataFrame, k: int) -> list[str]:
    """The ``k`` tickers with most bars, ties by ticker (a top-k report)."""
    top = (bars.groupBy("ticker").count()
           .orderBy(F.col("count").desc(), F.col("ticker").asc()).limit(k).collect())
    return [r[0] for r in top]


def chosen_bars(spark: SparkSession, data_dir: str,
                tickers: Sequence[str] | None = None) -> DataFrame:
    """Bars of the given tickers; by default the ten most traded plus an absent name."""
    bars = silver_bars(spark, data_dir)
    if tickers is None:
        tickers = most_traded_tickers(bars, 10) + ["NOPE"]
    return filters.filter_tickers(bars, tickers)


def close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar's ticker, date and close, ordered by ticker and date."""
    return ordering.ordered_series(silver_bars(spark, data_dir), ["ticker", "trading_date", "close_price"])


def bars_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest date, distinct ticker count and sorted ticker list of the bars."""
    return aggregates.dataset_summary(silver_bars(spark, data_dir))


def bars_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the required silver columns."""
    return quality.check_not_null(silver_bars(spark, data_dir), quality.NOT_NULL_COLUMNS["bars"])


def bars_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker and date pairs held by two or more silver bars."""
    return quality.check_unique_key(silver_bars(spark, data_dir), ["ticker", "trading_date"])


def feed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed bars cast to bronze types."""
    return bar_fns.cast_bar_types(read_input(spark, data_dir, "landed_bars"))


# A view defined by a statement lists the files of bronze anew in each query; one made of a DataFrame does not.
SILVER_VIEW_SQL = """
CREATE OR REPLACE TEMPORARY VIEW silver_bars AS
SELECT upper(trim(ticker)) AS ticker, date AS trading_date, open AS open_price, high AS high_price,
       low AS low_price, close AS close_price, adjusted_close AS adjusted_close_price, volume
FROM parquet.`{path}`
WHERE ticker IS NOT NULL AND date IS NOT NULL
"""


def publish_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver bars as the ``silver_bars`` view and as a fully rebuilt table.

    The view shows bronze as it is when queried. Returns the table read back.
    Publishing again replaces the table.
    """
    path = f"{data_dir.rstrip('/')}/raw_ohlcv.parquet".replace("`", "``")
    spark.sql(SILVER_VIEW_SQL.format(path=path))
    path = tables.layer_path(new_warehouse(spark), "silver", "bars")
    tables.write_table(spark.table("silver_bars"), path, "trading_date")
    return tables.read_table(spark, path)


def landing_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, on how many dates the landed extracts and bronze agree."""
    return upkeep.reconcile(read_input(spark, data_dir, "landed_bars"), read_input(spark, data_dir, "raw_ohlcv"))


def repair_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one complete bar per ticker and date, and all other rows to a quarantine.

    Returns the repaired bars once they have passed the not-null and unique-key checks.
    """
    repaired, quarantine = upkeep.split_repaired(read_input(spark, data_dir, "raw_ohlcv"))
    warehouse = new_warehouse(spark)
    path = tables.layer_path(warehouse, "bronze", "repaired")
    tables.write_table(repaired, path, "date")
    tables.write_table(quarantine, tables.layer_path(warehouse, "bronze", "quarantine"), "date")
    kept = tables.read_table(spark, path)
    bars = marts.stage_bars(kept)
    failed = quality.quality_report({"bars": bars}).where("not passed").collect()
    if failed:
        raise ValueError(f"repaired bars fail {[(r['check'], r['failures']) for r in failed]}")
    return kept.select(*[F.col(a).alias(b) for a, b in zip(RAW_COLUMNS, bars.columns)], "loaded_at")
