"""Exact deduplication that stays even when one text holds most rows.

Equal texts are combined in three stages: within each task, within salted
groups, and then the winners of all salts. Each stage groups by the whole
normalised text beside its digest, so texts are compared and never only their
digests. No stage gathers the copies of a text: they shrink to a count and a
largest id before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.shared import keyed, lower_ascii

SALTS = 16


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      salts: int = SALTS) -> DataFrame:
    """One row per document: which copy of its text stays.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty, and empty texts equal each other. The row with the largest id
    stays. Rows that repeat an id are all returned and counted; a null id
    never wins over another id. Other columns of the input are ignored.

    Columns: the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    return _marked(docs, id_col, text_col, F.lit(0), salts).drop("row").withColumnRenamed("id", id_col)


def _marked(docs: DataFrame, id_col: str, text_col: str, row: Column, salts: int) -> DataFrame:
    normal = docs.select(
        F.col(id_col).alias("id"), row.alias("row"),
        lower_ascii(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("normal"))
    digested = normal.withColumn("digest", F.sha2(F.col("normal"), 256))

    # A task's rows share one salt, so its copies of a text become one row.
    salted = (digested.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
              .groupBy("digest", "normal", "salt")
              .agg(F.max("id").alias("id"), F.count("*").alias("copies")))
    groups = (salted.groupBy("digest", "normal")
              .agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"))
              .select("digest", F.octet_length("normal").alias("size"), "keep_id", "group_size"))

    members = digested.select("id", "row", "digest", F.octet_length("normal").alias("size"))
    return members.join(groups, ["digest", "size"]).select(
        "id",
        "row",
        "keep_id",
        "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      salts: int = SALTS, row_col: str | None = None) -> DataFrame:
    """One input row of each text, with all its columns.

    Of copies that share the largest id too, one stays. ``row_col`` names a
    stored column that differs for all rows, if there is one.
    """
    rows, key = keyed(docs, row_col)
    kept = (_marked(rows, id_col, text_col, F.col(key), salts).where("kept")
            .groupBy("text_sha256", "keep_id").agg(F.max("row").alias(key)))
    return rows.join(kept, key, "left_semi").select(docs.columns)
