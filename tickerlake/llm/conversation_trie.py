"""The tree of all beginnings that conversations share.

Conversations that are equal become one sequence, sequences are sorted over
all tasks, and neighbours tell how many first turns they share. The members of
a node, which is a sequence of first turns, then stand side by side: from any
member they reach as far left and right as the least number shared along the
way is not below the node's depth. A sparse table of range minima answers that,
so every beginning searches both its ends by itself. What a node needs to know
are sums and minima over its members, so nodes that reach over several tasks
are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.shared import stored

#: Bytes that stand for a turn in a sequence.
TURN_BYTES = 16
#: Turns of distinct sequences that a task searches at once.
PART_TURNS = 20_000

NODE_SCHEMA = "node binary, parent binary, depth long, conv_id long, n_convs long, n_leaves long, saved long"


class Trie(NamedTuple):
    """Nodes of the tree, and for each conversation the node where it ends."""

    nodes: DataFrame
    ends: DataFrame


# --- sequences -------------------------------------------------------------------

def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as one binary ``sequence``, and the length of its texts.

    Turns go by ``turn``, those without a number first, and by their contents
    where numbers repeat. A null role or text is empty. ``conversations`` may
    name further ids, which then have no turns. Rows without a ``conv_id``
    belong to no conversation and are left out.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    mark = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN_BYTES)
    gathered = (turns.where("conv_id is not null")
                .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
                .agg(F.sort_array(F.collect_list(F.struct("turn", mark.alias("mark"), F.char_length(text).alias("chars"))))
                     .alias("turns")))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        gathered = ids.join(gathered, "conv_id", "full")
    return gathered.select(
        "conv_id", F.coalesce(F.unhex(F.array_join("turns.mark", "")), F.lit(b"")).alias("sequence"),
        F.coalesce(F.col("turns.chars"), F.array().cast("array<int>")).alias("chars"))


def _sorted_parts(spark: SparkSession, sequences: DataFrame) -> DataFrame:
    """Distinct sequences in order, in parts that know the nearest sequence on either side."""
    distinct = stored(spark, sequences.groupBy("sequence").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.first("chars").alias("chars")), "sequences")
    turns = distinct.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    ordered = stored(spark, distinct.repartitionByRange(turns // PART_TURNS + 1, "sequence")
                     .sortWithinPartitions("sequence")
                     .withColumn("part", F.spark_partition_id())
                     .withColumn("place", F.monotonically_increasing_id()), "ordered")
    # One row for each part, so this window is small however many sequences there are.
    by_part = Window.orderBy("part")
    sides = ordered.groupBy("part").agg(F.min("sequence").alias("first"), F.max("sequence").alias("last"))
    before = sides.select("part", F.lag("last").over(by_part).alias("sequence"), F.lit(-1).alias("place"))
    after = sides.select("part", F.lead("first").over(by_part).alias("sequence"), F.lit((1 << 63) - 1).alias("place"))
    return (ordered.unionByName(before.union(after).where("sequence is not null"), allowMissingColumns=True)
            .repartition("part").sortWithinPartitions("part", "place"))


# --- nodes of a part ---------------------------------------------------------------

class RangeMinimum:
    """Minima of any stretch of an array, from those of stretches of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (width := 1 << len(self.levels)) <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-(width // 2)], last[width // 2:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << int(k))])
        return out

    def reach_right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far each start can go right over values that are not below ``least``."""
        end = start.copy()
        for k in reversed(range(len(self.levels))):
            minima = self.levels[k]
            inside = end < len(minima)
            inside[inside] = minima[end[inside]] >= least[inside]
            end[inside] += 1 << k
        return end

    def reach_left(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The same to the left."""
        end = start.copy()
        for k in reversed(range(len(self.levels))):
            inside = end >= 1 << k
            inside[inside] = self.levels[k][end[inside] - (1 << k)] >= least[inside]
            end[inside] -= 1 << k
        return end


def _shared_turns(marks: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many first turns each sequence shares with the one before it; the first has none before it."""
    both = np.minimum(sizes[1:], sizes[:-1])
    ends = np.cumsum(both)
    within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - both, both)
    differs = marks[np.repeat(starts[1:], both) + within] != marks[np.repeat(starts[:-1], both) + within]
    pair = np.repeat(np.arange(len(both)), both)[differs]
    shared = both.copy()
    np.minimum.at(shared, pair, within[differs])
    return shared


def _sums(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def part_nodes(rows: pa.Table) -> pa.RecordBatch:
    """What the sequences of one part add to each node that they belong to."""
    rows = rows.combine_chunks()
    own = rows["copies"].is_valid().to_numpy()
    keys = rows["sequence"].to_pylist()
    marks = np.frombuffer(b"".join(keys), f"V{TURN_BYTES}")
    sizes = np.array([len(x) // TURN_BYTES for x in keys])
    shared = _shared_turns(marks, _sums(sizes)[:-1], sizes)
    # Shared with the sequence before and with the one after; -1 at either end of all sequences.
    before, after = np.concatenate([[-1], shared])[own], np.concatenate([shared, [-1]])[own]

    rows, keys, sizes = rows.filter(pa.array(own)), [k for k, x in zip(keys, own) if x], sizes[own]
    copies, ids = rows["copies"].to_numpy(), rows["conv_id"].to_numpy()
    chars = _sums(rows["chars"].combine_chunks().flatten().to_numpy())
    begin = _sums(sizes)[:-1]
    total = chars[begin + sizes] - chars[begin]

    # Every beginning of every sequence looks for its members; the leftmost of them speaks for all.
    at = np.repeat(np.arange(len(sizes)), sizes + 1)
    depth = np.arange(len(at)) - np.repeat(_sums(sizes + 1)[:-1], sizes + 1)
    neighbours = RangeMinimum(after[:-1])
    first, last = neighbours.reach_left(at, depth), neighbours.reach_right(at, depth)
    speaks = first == at
    at, depth, last = at[speaks], depth[speaks], last[speaks]

    def members(values: np.ndarray) -> np.ndarray:
        sums = _sums(values)
        return sums[last + 1] - sums[at]

    # A text is saved once less than conversations have it: all texts from the node on, less those of distinct nodes.
    above = chars[begin[at] + np.maximum(depth - 1, 0)] - chars[begin[at]]
    new_chars = total - (chars[begin + np.maximum(before, 0)] - chars[begin])
    begins_here = np.where(before[at] < depth, total[at] - above - new_chars[at], 0)
    n_convs = members(copies)
    saved = members(copies * total) - n_convs * above - members(new_chars) - begins_here

    nodes, parents = [], []
    wanted = np.split(depth, np.flatnonzero(np.diff(at)) + 1) if len(at) else []
    for sequence, depths in zip(np.unique(at), wanted):
        digest, known = hashlib.sha256(), []
        data = keys[sequence]
        for turn in range(int(depths[-1]) + 1):
            if turn:
                digest.update(data[(turn - 1) * TURN_BYTES:turn * TURN_BYTES])
            known.append(digest.digest())
        nodes += [known[d] for d in depths]
        parents += [known[d - 1] if d else None for d in depths]
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), pa.array(depth), pa.array(RangeMinimum(ids).of(at, last)),
         pa.array(n_convs), pa.array(members(after < sizes)), pa.array(saved)],
        ["node", "parent", "depth", "conv_id", "n_convs", "n_leaves", "saved"])


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by part; the last part of a batch waits for the next batch."""
    waiting: list[pa.Table] = []
    for batch in batches:
        parts = batch["part"].to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)]
        for start, end in zip(starts, starts[1:]):
            if waiting and end > start and waiting[0]["part"][0].as_py() != parts[start]:
                yield part_nodes(pa.concat_tables(waiting))
                waiting = []
            if end > start:
                waiting.append(pa.Table.from_batches([batch.slice(start, end - start)]))
    if waiting:
        yield part_nodes(pa.concat_tables(waiting))


# --- the tree ----------------------------------------------------------------------

def build_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The tree of all beginnings of conversations, from the root without turns.

    See :func:`turn_sequences` for what makes a conversation. Two conversations
    share a turn if its role and text are equal. A task holds 16 bytes and a
    few numbers for each turn of a conversation, never its texts. Other columns
    are ignored.

    ``nodes``: ``node`` (a key), ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` (characters that are not repeated if the node's whole
    subtree is stored once). ``ends``: ``conv_id`` and the ``node`` that is all
    of it. Without conversations both are empty.
    """
    sequences = stored(spark, turn_sequences(turns, conversations), "conversations")
    merged = stored(spark, _sorted_parts(spark, sequences).mapInArrow(_by_part, NODE_SCHEMA).groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")),
        "nodes")
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = merged.join(children, "node", "left").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens")
    return Trie(nodes, sequences.select("conv_id", F.unhex(F.sha2("sequence", 256)).alias("node")))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        for key, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
            if key != node:
                if digest:
                    yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}])
                node, digest = key, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
    if digest:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}])


def with_ends_digest(trie: Trie) -> DataFrame:
    """Nodes with the SHA-256 of the ids that end there, ascending and joined by commas.

    Ids stream through the hash in order, so a node's ids are never held together.
    """
    digests = (trie.ends.repartition("node").sortWithinPartitions("node", "conv_id")
               .mapInArrow(_digest_ids, "node binary, ends_sha256 string"))
    return trie.nodes.join(digests, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256))).drop("node")
