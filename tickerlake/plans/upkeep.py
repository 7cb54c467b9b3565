"""Upkeep of bronze: comparing it with what was landed, and repairing its bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.bars import normalize_ticker, to_price
from tickerlake.operators.filters import drop_null_keys
from tickerlake.schemas import RAW_COLUMNS

#: Fields without which a bar is incomplete.
REQUIRED = ("ticker", "date", "open", "high", "low", "close", "volume")
#: Of complete bars with one key the largest in these fields stays, compared in this order.
PREFERENCE = ("loaded_at", "close", "open", "high", "low", "volume", "adjusted_close")


def reconcile(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Per ticker, on how many dates landing and bronze agree.

    A landed date counts with its closes in the newest snapshot that has it, a
    bronze date with all its known closes. Two dates agree if they have the same set
    of closes. Rows without a ticker or date are left out.

    Columns: ``ticker``, ``equal_dates``, ``different_dates``,
    ``landed_only_dates``, ``bronze_only_dates``.
    """
    def closes(rows: DataFrame, *more: str) -> DataFrame:
        keyed = rows.select(normalize_ticker("ticker").alias("ticker"), F.to_date("date").alias("date"),
                            "close", *more)
        return drop_null_keys(keyed).groupBy("ticker", "date", *more).agg(
            F.sort_array(F.collect_set("close")).alias("closes"))

    newest = (closes(landed.withColumn("close", to_price("close")), "snapshot_date")
              .groupBy("ticker", "date").agg(F.max(F.struct("snapshot_date", "closes"))["closes"].alias("landed")))
    both = newest.join(closes(raw).withColumnRenamed("closes", "bronze"), ["ticker", "date"], "full")
    return both.groupBy("ticker").agg(
        F.count_if(F.col("landed") == F.col("bronze")).alias("equal_dates"),
        F.count_if(F.col("landed") != F.col("bronze")).alias("different_dates"),
        F.count_if(F.col("bronze").isNull()).alias("landed_only_dates"),
        F.count_if(F.col("landed").isNull()).alias("bronze_only_dates"))


def split_repaired(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bronze rows as one complete bar per ticker and date, and all the others.

    The second frame holds the other rows unchanged, with the ``reason``
    ``incomplete`` or ``superseded``. Equal rows are counted before anything
    else, so that copies never gather in one task; of those that stay out,
    each is a row again at the end.
    """
    complete = F.lit(True)
    for name in REQUIRED:
        complete &= F.col(name).isNotNull()
    rows = (raw.select(*RAW_COLUMNS, "loaded_at").groupBy(*RAW_COLUMNS, "loaded_at")
            .agg(F.count("*").alias("copies"))
            .withColumns({"key": normalize_ticker("ticker"), "complete": complete,
                          "rank": F.struct(*PREFERENCE, "ticker")}))
    best = (rows.where("complete").groupBy("key", "date").agg(F.max("rank").alias("best")))
    repaired = best.select(F.col("key").alias("ticker"), "date", *[f"best.{x}" for x in PREFERENCE])

    # Only complete rows have a best one to be compared with.
    stays = F.when(F.col("rank") == F.col("best"), 1).otherwise(0)
    others = (rows.where("complete").join(best, ["key", "date"])
              .withColumns({"copies": F.col("copies") - stays, "reason": F.lit("superseded")})
              .unionByName(rows.where("not complete").withColumn("reason", F.lit("incomplete")),
                           allowMissingColumns=True))
    quarantine = (others.where("copies > 0")
                  .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
                  .select(*RAW_COLUMNS, "loaded_at", "reason"))
    return repaired.select(*RAW_COLUMNS, "loaded_at"), quarantine
