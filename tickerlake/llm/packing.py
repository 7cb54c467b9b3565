"""Tokenise documents and pack them into training sequences.

Documents become pieces of at most one sequence of tokens. Pieces are dealt
into groups of bounded size, and each group is packed by bin completion: take
the largest piece left, try the fillings of the room beside it that no other
filling dominates, least waste first, and leave a branch once its waste shows
that it cannot beat the best packing so far. Best-fit decreasing gives the
first packing to beat.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.shared import slices

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Documents packed together. Each group wastes at most about one sequence.
GROUP_DOCS = 8192
#: Steps that bin completion may take in a group beyond its best-fit packing.
MAX_STEPS = 200_000
#: Pieces that a searched filling adds to its largest one; best-fit has no such bound.
MAX_FILLING = 100
#: Distinct words whose ids a Python worker remembers.
WORD_CACHE = 500_000
#: Words that the tokenizer gets in one text, and the character that stands between them.
RUN_WORDS = 100
MARK = "\x01"

PIECE_SCHEMA = "id long, piece int, start long, length long, ids_crc32 long"


# --- packing lengths ---------------------------------------------------------

def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each length goes where it leaves the least room."""
    rooms: list[int] = []
    open_bins: dict[int, list[list[int]]] = defaultdict(list)
    bins = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms.pop(at)
            chosen = open_bins[room].pop()
        else:
            room, chosen = capacity, []
            bins.append(chosen)
        chosen.append(length)
        if room > length:
            insort(rooms, room - length)
            open_bins[room - length].append(chosen)
    return bins


class _Stock:
    """The lengths not yet packed: how many of each, and which there are."""

    def __init__(self, lengths: list[int]):
        self.count = Counter(lengths)
        self.sizes = sorted(self.count)

    def take(self, length: int) -> None:
        self.count[length] -= 1
        if not self.count[length]:
            self.sizes.pop(bisect_left(self.sizes, length))

    def put(self, length: int) -> None:
        if not self.count[length]:
            insort(self.sizes, length)
        self.count[length] += 1

    def any_between(self, above: int, most: int) -> bool:
        """Whether a length is left that is over ``above`` and at most ``most``."""
        at = bisect_right(self.sizes, above)
        return at < len(self.sizes) and self.sizes[at] <= most


class _StepsUsedUp(Exception):
    pass


def complete_bins(lengths: list[int], capacity: int, max_steps: int = MAX_STEPS) -> list[list[int]]:
    """Pack lengths into as few bins as the search finds; never worse than best-fit."""
    best = best_fit(lengths, capacity)
    total = sum(lengths)
    fewest = -(-total // capacity)
    if len(best) <= fewest:
        return best
    stock = _Stock(lengths)
    steps = [max_steps]

    def exact(target: int, largest: int, most: int = MAX_FILLING) -> Iterator[list[int]]:
        """Choices from the stock that sum to the target, larger lengths first.

        A choice is out of the stock while the caller looks at it.
        """
        if not target:
            yield []
        largest = min(target, largest)
        while most and largest and (at := bisect_right(stock.sizes, largest)):
            steps[0] -= 1
            if steps[0] < 0:
                raise _StepsUsedUp
            length = stock.sizes[at - 1]
            stock.take(length)
            for rest in exact(target - length, length, most - 1):
                yield [length, *rest]
            stock.put(length)
            largest = length - 1

    def fillings(room: int, spare: int) -> Iterator[tuple[int, list[int]]]:
        """Undominated fillings of the room that waste no more than is to spare."""
        for waste in range(min(room, spare) + 1):
            for chosen in exact(room - waste, room):
                dominated = waste and (stock.any_between(0, waste)
                                       or any(stock.any_between(x, x + waste) for x in chosen))
                if not dominated:
                    yield waste, chosen

    done: list[list[int]] = []
    searches: list[Iterator[tuple[int, list[int]]]] = []
    largest_of: list[int] = []
    wasted = [0]

    def descend() -> None:
        largest = stock.sizes[-1]
        stock.take(largest)
        largest_of.append(largest)
        spare = (len(best) - 1) * capacity - total - wasted[-1]
        searches.append(fillings(capacity - largest, spare))

    try:
        descend()
        while searches:
            found = next(searches[-1], None)
            if found is None:
                searches.pop()
                stock.put(largest_of.pop())
                if done:
                    done.pop()
                    wasted.pop()
                continue
            waste, chosen = found
            if wasted[-1] + waste > (len(best) - 1) * capacity - total:
                continue
            done.append([largest_of[-1], *chosen])
            wasted.append(wasted[-1] + waste)
            if stock.sizes:
                descend()
                continue
            if len(done) < len(best):
                best = [list(x) for x in done]
                if len(best) <= fewest:
                    break
            done.pop()
            wasted.pop()
    except _StepsUsedUp:
        pass
    return best


def place(lengths: list[int], capacity: int, max_steps: int = MAX_STEPS) -> tuple[list[int], list[int]]:
    """For each length the number of its bin and its offset there."""
    waiting: dict[int, list[int]] = defaultdict(list)
    for at, length in enumerate(lengths):
        waiting[length].append(at)
    bin_of, offset_of = [0] * len(lengths), [0] * len(lengths)
    for number, chosen in enumerate(complete_bins(lengths, capacity, max_steps)):
        offset = 0
        for length in chosen:
            at = waiting[length].pop()
            bin_of[at], offset_of[at] = number, offset
            offset += length
    return bin_of, offset_of


# --- tokens ------------------------------------------------------------------

class _Encoder(NamedTuple):
    """A tokenizer and what is known of it.

    ``letters`` encodes words of a-z alike without its slow search for word limits, if there
    is such a way. ``signs`` are always taken apart from a letter or digit before them.
    ``known`` holds the ids of words.
    """

    tokenizer: Tokenizer
    letters: Tokenizer | None
    signs: bytes
    known: dict[bytes, bytes]


_loaded: dict[int, _Encoder] = {}


def _letters_only(tokenizer: Tokenizer, added: str) -> Tokenizer | None:
    """The bare model, if the tokenizer does no more to letters than lower-case them."""
    pairs = "".join(a + b for a in string.ascii_lowercase for b in string.ascii_lowercase)
    normalizer, limits = tokenizer.normalizer, tokenizer.pre_tokenizer
    if (any(x.isalpha() for x in added.split()) or not normalizer or not limits
            or normalizer.normalize_str(pairs + pairs.upper()) != 2 * pairs
            or [x for x, _ in limits.pre_tokenize_str(pairs)] != [pairs]):
        return None
    from tokenizers import Tokenizer, pre_tokenizers

    bare = Tokenizer(tokenizer.model)
    bare.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    return bare


def _signs_apart(tokenizer: Tokenizer, added: str) -> bytes:
    """Signs that never join what is before them, without those of added tokens, which may end a word."""
    limits = tokenizer.pre_tokenizer
    return "".join(sign for sign in string.punctuation if limits and sign not in added and all(
        len(limits.pre_tokenize_str(x + sign)) == 2 for x in string.ascii_letters + string.digits)).encode()


def _encoder(definition: str) -> _Encoder:
    """The tokenizer with its word cache, kept for the life of the worker."""
    key = hash(definition)
    if key not in _loaded:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many workers as there are cores
        _loaded.clear()
        tokenizer = Tokenizer.from_str(definition)
        added = " ".join(token.content for token in tokenizer.get_added_tokens_decoder().values())
        _loaded[key] = _Encoder(tokenizer, _letters_only(tokenizer, added), _signs_apart(tokenizer, added), {})
    return _loaded[key]


def _encode_words(tokenizer: Tokenizer, mark: str, words: list[bytes]) -> Iterator[bytes]:
    """Token ids of each word.

    One call for a run of words costs half as much as a call for each, so runs are
    joined by a mark and cut again at its id. A run in which the mark doesn't come
    out exactly once between words, say because a word holds it, is encoded word by word.
    """
    mark_ids = tokenizer.encode(mark, add_special_tokens=False).ids
    runs = [[w.decode() for w in words[at:at + RUN_WORDS]] for at in range(0, len(words), RUN_WORDS)]
    joined = tokenizer.encode_batch_fast([f" {mark} ".join(run) for run in runs], add_special_tokens=False)
    for run, encoded in zip(runs, joined):
        ids = np.array(encoded.ids, "<u4")
        ends = np.flatnonzero(ids == mark_ids[0]) if len(mark_ids) == 1 else None
        if ends is not None and len(ends) == len(run) - 1:
            data, start = ids.tobytes(), 0
            for end in [*(4 * ends).tolist(), len(data)]:
                yield data[start:end]
                start = end + 4
        else:
            for alone in tokenizer.encode_batch_fast(run, add_special_tokens=False):
                yield np.array(alone.ids, "<u4").tobytes()


def encode_slice(definition: str, texts: list[str]) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit integers.

    The tokenizer drops white space and never joins what it separates, so each
    distinct word is encoded once and texts are put together from words. Words that
    differ only in the signs at their end, or in case where that is ignored, share their stem.
    """
    tokenizer, letters, signs, known = _encoder(definition)
    words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    coded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    new = [word for word in distinct if word not in known]
    if len(known) + len(new) > WORD_CACHE:
        known.clear()
        new = distinct
    stems = []
    for word in new:
        stem = word.rstrip(signs) if signs else word
        stems.append(stem if stem[-1:].isalnum() else word)
    ends = [word[len(stem):] for word, stem in zip(new, stems)]
    if letters:
        stems = [stem.lower() if stem.isalpha() else stem for stem in stems]
    parts = {*stems, *ends}.difference(known)
    plain = [x for x in parts if x.isalpha()] if letters else []
    if plain:
        known.update(zip(plain, _encode_words(letters, "!", plain)))
    rest = list(parts.difference(plain))
    known.update(zip(rest, _encode_words(tokenizer, MARK, rest)))
    for word, stem, end in zip(new, stems, ends):
        known[word] = known[stem] + known[end]
    ids = pa.array([known[word] for word in distinct], pa.large_binary()).take(coded.indices)
    _, starts, data = ids.buffers()  # the ids of all words in a row, and where each word starts
    limits = np.frombuffer(starts, "<i8")[words.offsets.to_numpy()].tolist()
    data = data.to_pybytes() if data else b""
    return [data[start:end] for start, end in zip(limits, limits[1:])]


def _pieces(definition: str, capacity: int, end_id: int):
    ending = array("I", [end_id]).tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = iter(frame["id"])
            for texts in slices(frame["text"]):
                rows = []
                for data in encode_slice(definition, texts):
                    doc, data = next(ids), data + ending
                    for piece, start in enumerate(range(0, len(data), 4 * capacity)):
                        part = data[start:start + 4 * capacity]
                        rows.append((doc, piece, start // 4, len(part) // 4, zlib.crc32(part)))
                out = pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])
                out["id"] = out["id"].astype("Int64")
                yield out

    return cut


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str, capacity: int = 4096,
                   end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
                   group_docs: int = GROUP_DOCS) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    A document is its tokens and then ``end_id``; a null or empty text is just
    that. Only documents longer than a sequence are cut. Rows that repeat an
    id are packed as documents of their own. Other columns are ignored.

    Columns, one row per piece: the id, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    groups = max(1, -(-docs.count() // group_docs))
    pieces = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
              .mapInPandas(_pieces(definition, capacity, end_id), PIECE_SCHEMA)
              .withColumn("pack", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups))))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["id", "piece", "ids_crc32"], kind="stable", ignore_index=True)
        bins, offsets = place(frame["length"].tolist(), capacity)
        frame["sequence_id"] = frame["pack"] * (1 << 32) + pd.Series(bins, dtype="int64")
        frame["offset"] = pd.Series(offsets, dtype="int64")
        return frame.drop(columns="pack")

    packed = pieces.groupBy("pack").applyInPandas(
        pack, PIECE_SCHEMA + ", sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
