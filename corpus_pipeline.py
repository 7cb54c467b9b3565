"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. ``run`` writes the result of
every stage to the shared scratch folder, so a lost executor never repeats an
earlier stage. The first stage gives each row a key, by which the later ones
tell rows apart: ids may be missing or repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.jobs import read_input
from tickerlake.llm import exact_copies, near_copies, packing, perplexity, quality_ranking
from tickerlake.llm.queries import tokenizer_path
from tickerlake.llm.shared import ROW_KEY, stored


def row_key(docs: DataFrame) -> str | None:
    """The column with the rows' keys, if they have some already."""
    return ROW_KEY if ROW_KEY in docs.columns else None


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the learned quality ranking accepts."""
    good = quality_ranking.drop_low_quality(docs, read_input(spark, data_dir, "labels"))
    return good.withColumn(ROW_KEY, F.monotonically_increasing_id())


def apply_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the surface rules and the perplexity band of their language."""
    return perplexity.drop_rejected(spark, docs, row_col=row_key(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_copies.drop_exact_copies(docs, row_col=row_key(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(spark, docs, row_col=row_key(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents as tokens in training sequences."""
    return packing.pack_documents(spark, docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_quality),
    ("quality rules", apply_rules),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the result is that of the last."""
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
