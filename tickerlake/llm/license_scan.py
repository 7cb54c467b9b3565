"""Find licence notices in documents by diagonal voting.

All pairs of neighbouring words of all documents are joined by hash to the
word pairs of the templates. A hit at document word i and template word j lies
on diagonal i - j. Where a template stands in a document, its hits share a
diagonal; a word inserted or left out moves the rest to a neighbouring one, so
neighbouring diagonals are merged, up to a width that grows with the template:
so a notice's words in another order don't pass for the notice. A span is
verified by the share of the template's word pairs that it holds; neither a
place in the template nor one in the document counts twice.

Everything runs in DataFrame operations. Only the templates are broadcast.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.license_texts import NOTICES, PHRASES
from tickerlake.llm.shared import lower_ascii

#: Characters between words: ASCII other than digits and small letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Diagonals at most this far apart belong to one place.
MAX_SHIFT = 3
#: Word pairs in all templates together, at most, as they are broadcast.
MAX_TEMPLATE_PAIRS = 100_000


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def _template_pairs(spark: SparkSession, phrases: list[tuple[str, str]],
                    notices: list[tuple[str, str, float]]) -> DataFrame:
    rows = []
    for number, (text, label, least, exact) in enumerate(
            [(*x, 1.0, True) for x in phrases] + [(*x, False) for x in notices]):
        words = [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]
        if len(words) < 2:
            raise ValueError(f"a template needs two words or more: {text!r}")
        rows += [(number, label, exact, least, len(words) - 1, at, f"{a} {b}")
                 for at, (a, b) in enumerate(zip(words, words[1:]))]
    if len(rows) > MAX_TEMPLATE_PAIRS:
        raise ValueError(f"{len(rows)} word pairs in the templates; at most {MAX_TEMPLATE_PAIRS}")
    return spark.createDataFrame(
        rows, "template int, label string, exact boolean, least double, pairs int, place int, template_pair string"
    ).withColumn("pair_hash", F.xxhash64("template_pair"))


def scan_licenses(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str, float]] = NOTICES) -> DataFrame:
    """One row per document with the licences it names or grants.

    Phrases count only word for word, notices also with small changes. A null
    or empty text has no words and no labels. Rows that repeat an id are all
    returned; other columns are ignored.

    Columns: the id, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their first and last start, from 0),
    ``base_labels`` (of phrases), ``labels`` (of phrases and notices),
    ``score`` (the largest share of a template found in one place).
    """
    pairs = F.transform("words", lambda word, at: F.concat_ws(" ", word, F.get(F.col("words"), at + 1)))
    placed = (docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"),
                          F.monotonically_increasing_id().alias("row"))
              .select("id", "row", F.size("words").cast("long").alias("n_words"),
                      F.posexplode_outer(pairs).alias("at", "pair"))
              .withColumn("pair_hash", F.xxhash64("pair")))
    templates = F.broadcast(_template_pairs(spark, phrases, notices))

    # The first word stays without a hit too, so that every document has a row.
    hits = (placed.join(templates, (placed["pair_hash"] == templates["pair_hash"])
                        & (placed["pair"] == templates["template_pair"]), "left")
            .where(F.col("template").isNotNull() | (F.coalesce("at", F.lit(0)) == 0)))
    document = ["row", "id", "n_words"]
    diagonals = (hits.withColumn("diagonal", F.col("at") - F.col("place"))
                 .groupBy(*document, "template", "label", "exact", "least", "pairs", "diagonal")
                 .agg(F.collect_list("place").alias("places")))

    def different(places: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(places))))

    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT)
    # A run of neighbouring diagonals is cut into overlapping strips, each two steps wide.
    run = Window.partitionBy("row", "template", "run")
    step = F.greatest(F.lit(1), F.floor(F.col("pairs") / 4))
    strip = F.floor((F.col("diagonal") - F.min("diagonal").over(run)) / step)
    spans = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("run", F.sum("apart").over(along))
             .withColumn("strip", strip)
             .withColumn("strip", F.explode(F.when(F.col("strip") > 0, F.array(F.col("strip") - 1, "strip"))
                                            .otherwise(F.array("strip"))))
             .groupBy(*document, "template", "label", "exact", "least", "pairs", "run", "strip")
             .agg(F.least(different(F.col("places")), different(F.transform("places", lambda x: x + F.col("diagonal"))))
                  .alias("votes"), F.min("diagonal").alias("start"))
             .withColumn("share", F.when(F.col("votes") > 0, F.least(F.lit(1.0), F.col("votes") / F.col("pairs")))))

    base = F.col("exact") & (F.col("votes") == F.col("pairs"))
    found = base | (~F.col("exact") & (F.col("share") >= F.col("least")))

    def labels(condition: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")

    return spans.groupBy(*document).agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).drop("row").withColumnRenamed("id", id_col)
