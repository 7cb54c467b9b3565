"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes, so a document falls into groups at the
places where tokens of both end, and tokens of the two are linked where they
overlap. An inverted index holds the linked pairs: for each pair and block of
texts, bitmaps of the texts that have it. The first plane marks texts with the
pair at all, further planes hold the binary digits of how many more links each
text has. Counted, the first gives the pair's documents, and all of them its
links. Once all blocks are added up, the bitmaps take each pair's count back to
the documents.

Neither tokenizer joins a space and the letter after it with what comes
before, so texts are cut there and equal words of a slice are encoded once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.shared import stored

#: Characters that a Python worker aligns at once, in whole texts.
BLOCK_CHARS = 3_000_000
#: Characters of a text that are cut into words at once, and words whose groups are hashed at once.
PIECE_CHARS = 1_000_000
#: Texts of one block at most, so that two bytes name one.
BLOCK_TEXTS = 1 << 16
#: A plane is a list of texts unless this share of the block's texts is in it; then it is a bitmap.
DENSE_SHARE = 1 / 16
#: A single space between things other than white space.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Ids of the second tokenizer are below this.
ID_SPAN = 1 << 32

#: A row for each text, and a row for each plane of each pair in each block.
TEXT_SCHEMA = pa.schema({"id": pa.int64(), "text": pa.int32(), "n_a": pa.int64(), "n_b": pa.int64(),
                         "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string()})
PLANE_SCHEMA = pa.schema({"pair": pa.int64(), "weight": pa.int64(), "first": pa.bool_(), "n_texts": pa.int32(),
                          "dense": pa.bool_(), "texts": pa.binary()})
INDEX_SCHEMA = pa.schema([pa.field("block", pa.int64()), *TEXT_SCHEMA, *PLANE_SCHEMA])


# --- tokenizers ------------------------------------------------------------------

def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 bytes stand for themselves; the others, in order, for the
    letters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, and the bytes and decimal digits of each id."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many workers as there are cores
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = _byte_letters()
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        first = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            first[i] = bytes(letters[x] for x in token) if all(x in letters for x in token) else token.encode()
        second = []
        for i in range(self.second.get_piece_size()):
            piece = self.second.id_to_piece(i)
            second.append(bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode())
        self.bytes = first, second
        self.lengths = tuple(np.array([len(x) for x in side], np.int64) for side in self.bytes)
        self.digits = tuple(np.array([f"{i}," for i in range(len(side))], object) for side in self.bytes)

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of a space and each word: the second tokenizer adds the space itself."""
        first = self.first.encode_batch_fast([" " + w for w in words], add_special_tokens=False)
        return [x.ids for x in first], self.second.encode(words, num_threads=1)


# --- words -------------------------------------------------------------------------

def split_words(text: str) -> list[str]:
    """Cut a text at the spaces where both tokenizers always cut, and drop these.

    Those are single spaces before something else than white space.
    """
    words = text.split(" ")
    if "" not in words and not re.search(r" \s", text):
        return words
    out: list[str] = []
    glue = False
    for word in words:
        if out and (glue or not word or word[0].isspace()):
            out[-1] += " " + word
        else:
            out.append(word)
        glue = not word
    return out


class Aligned(NamedTuple):
    """Aligned words: token counts, groups as text, and links in rows of ``begin[i]:begin[i + 1]``."""

    usable: np.ndarray
    counts: np.ndarray
    groups: list[str]
    begin: np.ndarray
    pairs: np.ndarray


def align_words(tokenizers: Tokenizers, words: list[str]) -> Aligned:
    """Groups and links of each word with the space before it."""
    sides = tokenizers.encode(words)
    usable = np.ones(len(words), bool)
    whole = " ".join(["", *words]).encode()
    if any(b"".join(map(known.__getitem__, chain.from_iterable(side))) != whole
           for side, known in zip(sides, tokenizers.bytes)):
        for n, word in enumerate(words):
            usable[n] = all(b"".join(map(known.__getitem__, side[n])) == (" " + word).encode()
                            for side, known in zip(sides, tokenizers.bytes))
        sides = [[ids if good else [] for ids, good in zip(side, usable)] for side in sides]

    sizes = [np.fromiter(map(len, side), np.int64, len(side)) for side in sides]
    ids = [np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(sides, sizes)]
    ends = [np.cumsum(lengths[i]) for lengths, i in zip(tokenizers.lengths, ids)]
    # Each stretch between ends is where one token of either side overlaps one of the other.
    merged = np.sort(np.concatenate(ends), kind="stable")
    again = np.diff(merged, prepend=-1) == 0
    stretches, cuts = merged[~again], merged[again]
    a, b = (np.searchsorted(x, stretches) for x in ends)

    # Where each group ends on either side, and the tokens as text in the order of the groups.
    last = [np.searchsorted(x, cuts) for x in ends]
    group_sizes = [np.diff(x, prepend=-1) for x in last]
    text = np.empty(len(merged), object)
    for side, (mark, shift) in enumerate((("|", last[1] - group_sizes[1] + 1), (";", last[0] + 1))):
        tokens = tokenizers.digits[side][ids[side]]
        tokens[last[side]] = [x[:-1] + mark for x in tokens[last[side]].tolist()]
        text[np.arange(len(tokens)) + np.repeat(shift, group_sizes[side])] = tokens
    text = text.tolist()
    at = np.concatenate([[0], np.cumsum(sizes[0] + sizes[1])]).tolist()

    bounds = np.cumsum(tokenizers.lengths[0][ids[0]])[np.cumsum(sizes[0]) - 1] if len(ids[0]) else np.zeros(len(words), int)
    bounds = np.where(np.cumsum(sizes[0]) > 0, bounds, 0)  # where each word ends
    link_begin, group_begin = (np.concatenate([[0], np.searchsorted(x, bounds, side="right")]) for x in (stretches, cuts))
    return Aligned(usable, np.stack([*sizes, np.diff(group_begin), np.diff(link_begin)], axis=1),
                   ["".join(text[i:j]) for i, j in zip(at, at[1:])], link_begin, ids[0][a] * ID_SPAN + ids[1][b])


# --- blocks of texts ---------------------------------------------------------------

def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and whole texts, as many as a block may hold."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for row, text in zip(batch["id"].to_pylist(), batch["text"]):
            ids.append(row)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= BLOCK_CHARS or len(ids) == BLOCK_TEXTS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def numbering() -> dict[str, int]:
    """Gives each word that it is asked for the next number."""
    return defaultdict(count().__next__)


def _numbered(text: str, number: dict[str, int]) -> np.ndarray:
    """The words of a text by number."""
    found, start = [], 0
    while start < len(text):
        cut = BETWEEN_WORDS.search(text, start + PIECE_CHARS)
        end = cut.start() if cut else len(text)
        words = split_words(text[start:end])
        found.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
        start = end + 1
    return np.concatenate(found) if found else np.empty(0, np.int64)


def _groups_digest(words: np.ndarray, groups: list[str]) -> str:
    """SHA-256 of the groups of a text; the separator after the last one is left out."""
    digest = hashlib.sha256()
    for start in range(0, len(words), PIECE_CHARS):
        text = "".join(map(groups.__getitem__, words[start:start + PIECE_CHARS].tolist()))
        digest.update((text if start + PIECE_CHARS < len(words) else text[:-1]).encode())
    return digest.hexdigest()


def _links_by_text(words: list[np.ndarray], aligned: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs, texts that have them, and how many links each has; in order of pair and text."""
    distinct, pair = np.unique(aligned.pairs, return_inverse=True)
    keys, times = [], []
    for text, used in enumerate(words):
        word, count = np.unique(used, return_counts=True)
        n_links = aligned.begin[word + 1] - aligned.begin[word]
        within = np.arange(n_links.sum()) - np.repeat(np.cumsum(n_links) - n_links, n_links)
        keys.append(pair[np.repeat(aligned.begin[word], n_links) + within] * BLOCK_TEXTS + text)
        times.append(np.repeat(count, n_links))
    key, links = np.concatenate(keys), np.concatenate(times)
    order = np.argsort(key)
    key, links = key[order], links[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    key = key[starts]
    return distinct[key // BLOCK_TEXTS], key % BLOCK_TEXTS, np.add.reduceat(links, starts) if len(starts) else links


def _plane(pairs: np.ndarray, texts: np.ndarray, n_texts: int, weight: int, first: bool) -> Iterator[dict]:
    """One plane of all pairs: lists of texts for rare pairs, bitmaps for frequent ones."""
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    sizes = np.diff(starts, append=len(pairs))
    dense = sizes > n_texts * DENSE_SHARE
    of_dense = np.repeat(dense, sizes)
    bits = np.zeros((dense.sum(), n_texts), np.uint8)
    bits[np.repeat(np.arange(len(bits)), sizes[dense]), texts[of_dense]] = 1
    bits = np.packbits(bits, axis=1)
    for is_dense, values, lengths in ((False, texts[~of_dense].astype(np.uint16), 2 * sizes[~dense]),
                                      (True, bits, np.full(len(bits), bits.shape[1]))):
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        same = dense == is_dense
        yield {"pair": pairs[starts[same]], "weight": np.full(len(lengths), weight), "first": np.full(len(lengths), first),
               "n_texts": sizes[same], "dense": np.full(len(lengths), is_dense),
               "texts": pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(values.tobytes())])}


def _index_rows(block: int, columns: dict) -> pa.RecordBatch:
    rows = len(next(iter(columns.values())))
    columns = columns | {"block": np.full(rows, block)}
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in INDEX_SCHEMA],
        schema=INDEX_SCHEMA)


def _index(byte_level: str, pieces: bytes):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(byte_level, pieces)
        for n, (ids, texts) in enumerate(_blocks(batches)):
            block = (TaskContext.get().partitionId() << 32) + n
            number = numbering()
            words = [_numbered(text, number) for text in texts]
            aligned = align_words(tokenizers, list(number))
            # A text with a word whose bytes a tokenizer changes has no tokens at all.
            words = [w if aligned.usable[w].all() else w[:0] for w in words]
            counts = np.array([aligned.counts[w].sum(0) for w in words])
            yield _index_rows(block, dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts.T)) | {
                "id": ids, "text": np.arange(len(ids)),
                "groups_sha256": [_groups_digest(w, aligned.groups) if len(w) else "" for w in words]})
            pairs, held_by, links = _links_by_text(words, aligned)
            for plane in range(-1, int(links.max(initial=1) - 1).bit_length()):
                has = slice(None) if plane < 0 else (links - 1) >> plane & 1 == 1
                for rows in _plane(pairs[has], held_by[has], len(ids), 1 << max(plane, 0), plane < 0):
                    if len(rows["pair"]):
                        yield _index_rows(block, rows)

    return align


# --- scores ------------------------------------------------------------------------

def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the planes of each block give its texts. Rows come sorted by block."""
    block, scores = None, None

    def result() -> pa.RecordBatch:
        text = np.flatnonzero(scores[0])
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(text), block)), pa.array(text.astype(np.int32)),
                                           *map(pa.array, scores[:, text])], ["block", "text", "count_sum", "n_best"])

    for batch in batches:
        blocks = batch["block"].to_numpy()
        for start, end in zip(*_runs(blocks)):
            if blocks[start] != block:
                if block is not None:
                    yield result()
                block, scores = int(blocks[start]), np.zeros((2, BLOCK_TEXTS), np.int64)
            rows = batch.slice(start, end - start)
            given = np.stack([rows[x].to_numpy() for x in ("links", "best")]) * rows["weight"].to_numpy()
            for is_dense in (False, True):
                same = rows["dense"].to_numpy(zero_copy_only=False) == is_dense
                held = rows["texts"].filter(pa.array(same)).to_pylist()
                if is_dense:
                    for score, data in zip(given[:, same].T, held):
                        bits = np.unpackbits(np.frombuffer(data, np.uint8))
                        scores[:, :len(bits)] += score[:, None] * bits
                elif held:
                    texts = np.frombuffer(b"".join(held), np.uint16)
                    times = np.fromiter(map(len, held), np.int64, len(held)) // 2
                    for k in range(2):
                        np.add.at(scores[k], texts, np.repeat(given[k, same], times))
    if block is not None:
        yield result()


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values start and end."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, int)
    return starts, np.append(starts[1:], len(values))


class Alignment(NamedTuple):
    """Texts with their token counts and scores, and linked id pairs with their counts."""

    texts: DataFrame
    pairs: DataFrame


def align_tokenizers(spark: SparkSession, docs: DataFrame, byte_level_file: str, piece_file: str,
                     id_col: str = "doc_id", text_col: str = "text") -> Alignment:
    """Line up a byte-level tokenizer (a) with a piece tokenizer (b) over a corpus.

    A text is tokenised with a space before it and without special tokens. Null
    and empty texts, and those whose bytes a tokenizer changes, have no tokens:
    all counts are 0. Rows that repeat an id are texts of their own. Other
    columns are ignored. A worker holds one block of texts, or one text if that
    is longer.

    ``texts``: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is the most frequent of its b id, ties included),
    ``count_sum`` (corpus-wide links of each link's pair, added up),
    ``groups_sha256`` (of the groups' ids, as ``a1,a2|b1;a3|b2,b3``).
    ``pairs``: ``a_id``, ``b_id``, ``n_docs``, ``links``, ``best`` (0 or 1).
    """
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        align = _index(a.read(), b.read())
    schema = ("block long, id long, text int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "pair long, weight long, first boolean, n_texts int, dense boolean, texts binary")
    index = stored(spark, docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                   .mapInArrow(align, schema), "token-index")
    planes = index.where("pair is not null").select("block", *PLANE_SCHEMA.names)
    counted = planes.groupBy("pair").agg(
        F.sum(F.when(F.col("first"), F.col("n_texts")).otherwise(0)).alias("n_docs"),
        F.sum(F.col("weight") * F.col("n_texts")).alias("links")).withColumn("b_id", F.col("pair") % ID_SPAN)
    counted = stored(spark, counted, "token-pairs")
    most = counted.groupBy("b_id").agg(F.max("links").alias("most"))
    pairs = counted.join(most, "b_id").withColumn("best", (F.col("links") == F.col("most")).cast("long"))
    scores = (planes.join(pairs.select("pair", "links", "best"), "pair")
              .select("block", "weight", "dense", "texts", "links", "best")
              .repartition("block").sortWithinPartitions("block")
              .mapInArrow(_scores, "block long, text int, count_sum long, n_best long"))
    texts = index.where("text is not null").join(scores, ["block", "text"], "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
    return Alignment(texts, pairs.select((F.col("pair") / ID_SPAN).cast("long").alias("a_id"), "b_id", "n_docs", "links",
                                         "best"))
