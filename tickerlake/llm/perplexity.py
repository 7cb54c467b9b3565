"""Quality rules: surface counts and the perplexity of an n-gram model.

The model is an interpolated modified Kneser-Ney model over the bytes of all
texts. Spark counts the n-grams, so the model grows with the corpus. Up to
trigrams it has a fixed size limit and is fitted as sorted arrays; longer
n-grams stay a table that Spark fits. To score documents, tasks get the
frequent n-grams as sorted arrays, and the rest are joined. Documents far above
or below the usual perplexity of their language are rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.shared import keyed, slices, stored

#: Bytes in the longest n-grams.
ORDER = 5
#: Bytes in the longest n-grams that are fitted in one place: there are at most 256**3.
BASE_ORDER = 3
#: Tasks get the n-grams that make up at least one in so many occurrences. There
#: can't be more than this number of them, which take 16 bytes each.
MAX_BROADCAST_GRAMS = 2_000_000
#: Bands reach this many interquartile ranges beyond the quartiles of log perplexity.
BAND_REACH = 3.0
#: Interquartile range that a band has at least, so that many copies of one text don't close it.
LEAST_SPREAD = 0.05
#: Languages whose bands may be broadcast: at most a few megabytes.
MAX_BROADCAST_BANDS = 10_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"


# --- surface counts ----------------------------------------------------------

def surface_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated 3-word windows."""
    text = text or ""
    data = text.encode()
    words = data.split()
    chars = len(text) - (len(data) - len(data.translate(None, SPACE)))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        found = Counter(windows)
        marks = bytearray(len(words))
        for at, window in enumerate(windows):
            if found[window] > 1:
                marks[at:at + 3] = b"\1\1\1"
        repeated = sum(marks)
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


# --- the model ---------------------------------------------------------------

def text_grams(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams that end at each byte of the texts, and each text's number of bytes.

    Before its first byte a text counts as preceded by zero bytes.
    """
    encoded = [x.encode() for x in texts]
    sizes = np.array([len(x) for x in encoded], np.int64)
    pad = bytes(order - 1)
    codes = np.frombuffer(pad + pad.join(encoded), np.uint8).astype(np.int64)
    packed = codes[order - 1:].copy()
    for back in range(1, order):
        packed |= codes[order - 1 - back:len(codes) - back] << (8 * back)
    own = np.ones(len(packed), bool)
    ends = np.cumsum(sizes[:-1]) + (order - 1) * np.arange(len(sizes) - 1)
    for step in range(order - 1):
        own[ends + step] = False
    return packed[own], sizes


def _count_grams(order: int):
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for texts in slices(frame["text"]):
                grams, _ = text_grams(texts, order)
                if len(grams):
                    present = np.flatnonzero(np.bincount(grams & 255, minlength=256)
                                             + np.bincount(grams >> 8 & 255, minlength=256)
                                             + (np.arange(256) == 0))
                    if order > 3 or len(present) > 200:
                        keys, counts = np.unique(grams, return_counts=True)
                    else:  # few byte values: count in a dense table
                        code = np.zeros(256, np.int64)
                        code[present] = np.arange(len(present))
                        dense = np.zeros(len(grams), np.int64)
                        for back in reversed(range(order)):
                            dense = dense * len(present) + code[grams >> (8 * back) & 255]
                        counts = np.bincount(dense)
                        dense = np.flatnonzero(counts)
                        counts, keys = counts[dense], np.zeros(len(dense), np.int64)
                        for back in range(order):
                            keys |= present[dense % len(present)] << (8 * back)
                            dense = dense // len(present)
                    yield pd.DataFrame({"gram": keys, "n": counts})

    return count


@dataclass
class KneserNey:
    """Sorted packed n-grams per order with log probabilities, and context weights.

    ``grams[m]`` and ``log_p[m]`` hold the n-grams of m + 1 bytes;
    ``contexts[m]`` and ``log_w[m]`` the contexts of m bytes and the log of the
    weight that an unseen continuation passes to the shorter context.
    ``once[m]`` marks the n-grams that were counted once.
    """

    grams: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_w: list[np.ndarray]
    once: list[np.ndarray]

    def without_once(self) -> KneserNey:
        """The model as it rates a text whose own n-grams don't count: those found only there are unseen."""
        return KneserNey([x[~one] for x, one in zip(self.grams, self.once)],
                         [x[~one] for x, one in zip(self.log_p, self.once)], self.contexts, self.log_w, self.once)

    def score(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each packed n-gram, given the others."""
        out = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        for m in reversed(range(len(self.grams))):
            key = grams[open_] & ((1 << 8 * (m + 1)) - 1)
            at, seen = _find(self.grams[m], key)
            out[open_[seen]] += self.log_p[m][at[seen]]
            open_, key = open_[~seen], key[~seen] >> 8
            if not len(open_):
                return out
            at, known = _find(self.contexts[m], key)
            out[open_[known]] += self.log_w[m][at[known]]
        out[open_] -= np.log(256)
        return out


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def fit_kneser_ney(grams: np.ndarray, counts: np.ndarray, order: int = BASE_ORDER) -> KneserNey:
    """Modified Kneser-Ney estimates from the counts of all n-grams of the highest order.

    Shorter n-grams count in how many different contexts they occur. Each
    order has three discounts, from how many n-grams occur once, twice, three
    and four times; below all orders every byte is equally likely.
    """
    tables = [(np.asarray(grams, np.int64), np.asarray(counts, np.float64))]
    for m in range(order - 1, 0, -1):
        keys, contexts = np.unique(tables[0][0] & ((1 << 8 * m) - 1), return_counts=True)
        tables.insert(0, (keys, contexts.astype(np.float64)))
    model = KneserNey([], [], [], [], [])
    for m, (keys, number) in enumerate(tables):
        by_key = np.argsort(keys)
        keys, number = keys[by_key], number[by_key]
        steps = _discounts(*(float((number == x).sum()) for x in (1, 2, 3, 4)))
        cut = np.array(steps)[np.minimum(number, 3).astype(int) - 1]
        contexts, of = np.unique(keys >> 8, return_inverse=True)
        total, kept_back = np.bincount(of, number), np.bincount(of, cut)
        weight = kept_back / total
        if m:
            at, _ = _find(model.grams[m - 1], keys & ((1 << 8 * m) - 1))
            lower = np.exp(model.log_p[m - 1][at])
        else:
            lower = 1 / 256
        model.grams.append(keys)
        model.log_p.append(np.log((number - cut) / total[of] + weight[of] * lower))
        model.contexts.append(contexts)
        model.log_w.append(np.log(weight))
        model.once.append(number == 1)
    return model


def _discounts(n1: float, n2: float, n3: float, n4: float) -> list[float]:
    """What n-grams that occur once, twice, and more often pass on to unseen ones."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    steps = [x - (x + 1) * y * more / n if n else 0.5 for x, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return [float(x) for x in np.clip(steps, 0.05, [0.95, 1.9, 2.8])]


def _last_bytes(number: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << 8 * number) - 1))


def _fit_longer(grams: DataFrame, lower: DataFrame) -> DataFrame:
    """Estimates for n-grams one byte longer than those in ``lower``.

    Columns: ``gram``, ``n``, ``p``, and ``rest_p``, the estimate for a text
    that holds the n-gram itself: if it occurs nowhere else, it counts as unseen.
    """
    found = grams.agg(*[F.count(F.when(F.col("n") == x, 1)).alias(f"n{x}") for x in (1, 2, 3, 4)]).first()
    once, twice, more = _discounts(*found)
    # At most 256 n-grams share a context, and as many share an ending.
    context = Window.partitionBy(F.shiftright("gram", 8))
    cut = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
    return (grams.withColumn("cut", cut)
            .withColumn("total", F.sum("n").over(context)).withColumn("weight", F.sum("cut").over(context) / F.col("total"))
            .join(lower, "ending")
            .select("gram", "n", ((F.col("n") - F.col("cut")) / F.col("total") + F.col("weight") * F.col("lower_p")).alias("p"),
                    (F.col("weight") * F.col("lower_rest_p")).alias("unseen_p"))
            .select("gram", "n", "p", F.when(F.col("n") == 1, F.col("unseen_p")).otherwise(F.col("p")).alias("rest_p")))


def train_model(spark: SparkSession, docs: DataFrame, text_col: str = "text", order: int = ORDER) -> DataFrame:
    """One row per n-gram of all texts: ``gram`` (packed), ``n`` and ``log_p``.

    ``log_p`` is the log probability of its last byte given the others, as
    estimated for a text that holds it. ``order`` is from 4 to 7 bytes.
    """
    if not BASE_ORDER < order < 8:
        raise ValueError("order must be 4 to 7: shorter n-grams say too little, longer ones don't fit a long")
    counted = stored(spark, docs.select(F.col(text_col).alias("text")).mapInPandas(_count_grams(order), "gram long, n long")
                     .groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    # Shorter n-grams count in how many different contexts they occur.
    tables = {order: counted}
    for m in range(order - 1, BASE_ORDER - 1, -1):
        tables[m] = tables[m + 1].groupBy(_last_bytes(m).alias("gram")).agg(F.count("*").alias("n"))
    shortest = tables[BASE_ORDER].toPandas()
    base = fit_kneser_ney(shortest["gram"].to_numpy(np.int64), shortest["n"].to_numpy(np.int64), BASE_ORDER)
    fitted = spark.createDataFrame(pd.DataFrame({"gram": base.grams[-1], "p": np.exp(base.log_p[-1]),
                                                 "rest_p": np.exp(base.without_once().score(base.grams[-1]))}),
                                   "gram long, p double, rest_p double")
    for m in range(BASE_ORDER + 1, order + 1):
        lower = fitted.select(F.col("gram").alias("ending"), F.col("p").alias("lower_p"),
                              F.col("rest_p").alias("lower_rest_p"))
        fitted = _fit_longer(tables[m].withColumn("ending", _last_bytes(m - 1)), lower)
    return stored(spark, fitted.select("gram", "n", F.log("rest_p").alias("log_p")), "model")


# --- documents ---------------------------------------------------------------

MEASURE_SCHEMA = ("id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                  "n_repeat_words long, n_bytes long, log_p double, rare array<long>")


def _measure(frequent, order: int):
    """Counts of each text, the log probability of its frequent n-grams, and its rare ones as they are."""

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, log_p = frequent.value
        for frame in frames:
            done = 0
            for texts in slices(frame["text"]):
                out = pd.DataFrame([surface_counts(x) for x in texts],
                                   columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
                grams, sizes = text_grams(texts, order)
                doc = np.repeat(np.arange(len(texts)), sizes)
                at, held = _find(table, grams)
                out["n_bytes"] = sizes
                out["log_p"] = np.bincount(doc[held], log_p[at[held]], minlength=len(texts)).astype(float)
                ends = np.cumsum(np.bincount(doc[~held], minlength=len(texts)))[:-1]
                out["rare"] = pd.Series(np.split(grams[~held], ends), dtype=object)
                rows = frame.iloc[done:done + len(texts)]
                done += len(texts)
                out.insert(0, "id", rows["id"].array)
                out.insert(1, "lang", rows["lang"].array)
                yield out

    return measure


def _log_perplexity(measured: DataFrame, model: DataFrame) -> DataFrame:
    """Measured rows with their log perplexity, once the rare n-grams are looked up in the model.

    No rare n-gram has a large share of all occurrences, so the join has no hot key.
    """
    rare = (measured.select("row", F.explode("rare").alias("gram")).join(model.select("gram", F.col("log_p").alias("rare_p")), "gram")
            .groupBy("row").agg(F.sum("rare_p").alias("rare_p")))
    log_p = F.col("log_p") + F.coalesce("rare_p", F.lit(0.0))
    return (measured.drop("rare").join(rare, "row", "left")
            .withColumn("log_perplexity", -log_p / F.greatest("n_bytes", F.lit(1))))


def rate_documents(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang", order: int = ORDER, band_reach: float = BAND_REACH,
                   least_spread: float = LEAST_SPREAD, max_broadcast: int = MAX_BROADCAST_GRAMS) -> DataFrame:
    """One row per document with its counts, perplexity and verdict.

    A document fails the base rules with under 50 words, or with over half of
    its words in repeated 3-word windows. The others are kept if their log
    perplexity lies within the band of their language, ends included. A null
    language is a language of its own; a null text has no words and fails.
    Other columns are ignored.

    Columns: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``,
    ``perplexity``.
    """
    model = train_model(spark, docs, text_col, order)
    occurrences = model.agg(F.sum("n")).first()[0] or 0
    frequent = model.where(F.col("n") * max_broadcast >= occurrences).select("gram", "log_p").toPandas().sort_values("gram")
    arrays = spark.sparkContext.broadcast((frequent["gram"].to_numpy(np.int64), frequent["log_p"].to_numpy(np.float64)))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(F.col(lang_col), F.lit("")).alias("lang"))
    measured = stored(spark, texts.mapInPandas(_measure(arrays, order), MEASURE_SCHEMA)
                      .withColumn("row", F.monotonically_increasing_id())
                      .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
                          100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))), "measured")
    measured = stored(spark, _log_perplexity(measured, model), "perplexity")
    quartiles = F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.75)), 10_000)
    bands = (measured.where("not base_failed").groupBy("lang").agg(quartiles.alias("q"))
             .withColumn("reach", band_reach * F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(least_spread)))
             .select("lang", (F.col("q")[0] - F.col("reach")).alias("low"), (F.col("q")[1] + F.col("reach")).alias("high")))
    # A band is broadcast to the documents while languages are few; else both sides meet by language.
    if bands.count() <= MAX_BROADCAST_BANDS:
        bands = F.broadcast(bands)
    return measured.join(bands, "lang", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")),
                                            F.lit(False))).alias("kept"),
        F.exp("log_perplexity").alias("perplexity"))


def drop_rejected(spark: SparkSession, docs: DataFrame, text_col: str = "text",
                  lang_col: str = "lang", row_col: str | None = None) -> DataFrame:
    """The input rows that the rules keep, with all their columns.

    Each row is judged by its own text, whatever ids it shares. ``row_col``
    names a stored column of longs that differs for all rows, if there is one.
    """
    rows, key = keyed(docs, row_col)
    out = rate_documents(spark, rows, key, text_col, lang_col).where("not kept").select(key)
    return rows.join(out, key, "left_anti").select(docs.columns)
