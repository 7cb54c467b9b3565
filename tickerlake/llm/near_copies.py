"""Near-duplicate documents by SimHash fingerprints and anchor points.

Documents are near copies when their 64-bit fingerprints differ in few bits.
To find such pairs without comparing all fingerprints, the codewords of the
Hamming code over 63 of the bits serve as anchors. The code covers its space
with radius 1: every fingerprint is one flip or none away from an anchor. Two
fingerprints t bits apart have a midpoint at most t/2 (rounded up) from both,
so both lie within 1 + t/2 of the midpoint's anchor. Each fingerprint is sent
to all anchors within that reach (32 of them for two bits), and fingerprints
are compared only with those at the same anchor. At most a few thousand
different fingerprints exist around an anchor, so no anchor's share grows with
the corpus, however many near copies a document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components
from tickerlake.llm.shared import keyed, stored

HASH_SEED = 42
COVERED_BITS = 63
COVERING_RADIUS = 1
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


# --- fingerprints ------------------------------------------------------------

def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the hashes of the text's
    word shingles, repeats included. A text with fewer words than a shingle
    has one shingle, all its words; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)),
                         np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash fingerprint of a text column, as a long."""

    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, shingle_words) for x in texts], dtype="int64")

    return F.pandas_udf(batch, "long")(text)


# --- links between fingerprints ----------------------------------------------

def _flips(reach: int) -> list[np.ndarray]:
    """By syndrome, the masks of at most ``reach`` flips that lead to a codeword.

    Bit i stands at position i + 1 of the Hamming code, and the syndrome of a
    word is the exclusive or of the positions of its set bits.
    """
    masks: list[list[int]] = [[] for _ in range(COVERED_BITS + 1)]
    for n in range(reach + 1):
        for places in combinations(range(1, COVERED_BITS + 1), n):
            syndrome = mask = 0
            for place in places:
                syndrome ^= place
                mask |= 1 << (place - 1)
            masks[syndrome].append(mask)
    return [np.array(x, np.uint64) for x in masks]


def _syndromes(words: np.ndarray) -> np.ndarray:
    found = np.zeros(len(words), np.int64)
    for bit in range(6):
        checked = sum(1 << (p - 1) for p in range(1, COVERED_BITS + 1) if p >> bit & 1)
        found |= (np.bitwise_count(words & np.uint64(checked)) & 1).astype(np.int64) << bit
    return found


def _to_anchors(reach: int):
    def replicate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flips = _flips(reach)
        for frame in frames:
            prints = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
            covered = prints & np.uint64((1 << COVERED_BITS) - 1)
            syndromes = _syndromes(covered)
            for syndrome in np.unique(syndromes):
                at = np.flatnonzero(syndromes == syndrome)
                anchors = covered[at, None] ^ flips[syndrome][None, :]
                yield pd.DataFrame({
                    "anchor": anchors.ravel().view(np.int64),
                    "fingerprint": np.repeat(prints[at], anchors.shape[1]).view(np.int64)})

    return replicate


def _star_links(anchors: np.ndarray, prints: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links within anchors, fewer than there are rows: each row to the lowest it can reach."""
    n = len(anchors)
    lefts, rights = [], []
    rows = np.arange(n - 1)
    step = 1
    while len(rows := rows[rows + step < n]):
        rows = rows[anchors[rows] == anchors[rows + step]]
        close = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= max_bits]
        lefts.append(close)
        rights.append(close + step)
        step += 1
    left, right = (np.concatenate([np.empty(0, np.int64), *x]) for x in (lefts, rights))
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, right, low[left])
        np.minimum.at(new, left, low[right])
        new = new[new]
        if np.array_equal(new, low):
            break
        low = new
    linked = np.flatnonzero(low != np.arange(n))
    return pd.DataFrame({"a": prints[linked].view(np.int64),
                         "b": prints[low[linked]].view(np.int64)}).drop_duplicates()


def _compare(max_bits: int):
    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by anchor; the last anchor of a batch waits for the next."""
        anchors, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for frame in frames:
            anchors = np.concatenate([anchors, frame["anchor"].to_numpy(np.int64)])
            prints = np.concatenate([prints, frame["fingerprint"].to_numpy(np.int64).view(np.uint64)])
            whole = np.searchsorted(anchors, anchors[-1]) if len(anchors) else 0
            if whole:
                yield _star_links(anchors[:whole], prints[:whole], max_bits)
                anchors, prints = anchors[whole:], prints[whole:]
        if len(anchors):
            yield _star_links(anchors, prints, max_bits)

    return links


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within ``max_bits`` bits.

    Fingerprints that close are linked directly or through others: the links
    have the same connected components as all close pairs.
    """
    reach = COVERING_RADIUS + -(-max_bits // 2)
    return (prints.select("fingerprint")
            .mapInPandas(_to_anchors(reach), "anchor long, fingerprint long")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(_compare(max_bits), "a long, b long"))


# --- documents ---------------------------------------------------------------

def mark_near_copies(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its fingerprint and its group of near copies.

    Words are separated by ASCII white space, A-Z is lower-cased. A null text
    counts as empty. ``component_id`` is the smallest id that can be reached
    over near copies, the document itself included; it is null only where all
    ids of the group are. Rows that repeat an id are all returned. Other
    columns are ignored.

    Columns: the id, ``fingerprint`` (16 hex digits), ``component_id``.
    """
    return _grouped(spark, docs, shingle_words, max_bits, id_col, text_col).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def _grouped(spark: SparkSession, docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str,
             *row_col: str) -> DataFrame:
    marked = stored(spark, docs.select(F.col(id_col).alias("id"), *[F.col(x).alias("row") for x in row_col],
                                       fingerprint(F.col(text_col), shingle_words).alias("fingerprint")),
                    "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(spark, close_fingerprints(prints, max_bits))
    rooted = (prints.join(roots, prints["fingerprint"] == roots["node"], "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(firsts, "root").select("fingerprint", "root", "component_id")
    return marked.join(groups, "fingerprint")


def drop_near_copies(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                     id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """The input rows without near copies: the smallest id of each group stays.

    Of rows that share that id too, one stays. ``row_col`` names a stored
    column that differs for all rows, if there is one.
    """
    rows, key = keyed(docs, row_col)
    kept = (_grouped(spark, rows, shingle_words, max_bits, id_col, text_col, key)
            .where(F.col("id").eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.min("row").alias(key)))
    return rows.join(kept, key, "left_semi").select(docs.columns)
