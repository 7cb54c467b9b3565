"""Near copies among embedding vectors by lattice hashing.

Several tables each project vectors to random directions, eight at a time, and
decode every eight numbers to the nearest point of the E8 lattice. Vectors that
point almost the same way land in the same cell or in neighbouring ones, so
each vector enters its own cell of every table and those nearest to it, and is
compared by cosine only with what it meets there. A pair may meet in many
cells; it counts in the one with the smallest key, which both vectors can tell
from the keys they carry. So links are counted without listing pairs, and
a crowded cell costs comparisons but no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components
from tickerlake.llm.shared import stored

#: Tables, lattice points that make a cell, and cells that a vector enters in each table.
TABLES, BLOCKS, PROBES = 6, 2, 16
#: Standard deviation of a unit vector's projections, in units of the lattice. With the
#: numbers above, 98% of pairs with cosine 0.9 meet, nearly all closer ones, and one in
#: 6,000 of unrelated pairs.
SPREAD = 0.7
#: Sign bits in which two vectors alone in a cell may differ to be compared. At cosine 0.9
#: the mean is 9 and one pair in a million exceeds this; unrelated vectors differ in 32.
MAX_SIGNS = 24
#: Vectors of a cell that are compared at once; larger cells are split.
PART_VECTORS = 1024
#: Vectors hashed at once.
HASH_ROWS = 2048


# --- cells ---------------------------------------------------------------------

def shortest_vectors() -> np.ndarray:
    """The 240 steps from an E8 lattice point to its neighbours."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            steps.append(step)
    halves = np.array(list(product((0.5, -0.5), repeat=8)))
    return np.concatenate([steps, halves[(halves < 0).sum(1) % 2 == 0]])


def nearest_points(places: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row of eight numbers.

    E8 is the integer points with an even sum, and the same moved by a half in
    all coordinates.
    """
    best, least = None, None
    for shift in (0.0, 0.5):
        moved = places - shift
        points = np.rint(moved)
        off = moved - points
        odd = np.flatnonzero(points.sum(1) % 2)
        worst = np.abs(off[odd]).argmax(1)
        points[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        points += shift
        distance = ((places - points) ** 2).sum(1)
        if best is None:
            best, least = points, distance
        else:
            best = np.where((distance < least)[:, None], points, best)
    return best


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision; none may be zero."""
    rows = vectors.astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Lattice:
    """The random directions and cell keys for vectors of one length."""

    def __init__(self, length: int):
        random = np.random.default_rng(length)
        self.directions = random.standard_normal((TABLES * BLOCKS * 8, length)).T * SPREAD
        self.planes = random.standard_normal((length, 64))
        self.factors = random.integers(1 << 62, size=(TABLES, BLOCKS, 8)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        self.tables = random.integers(1 << 62, size=TABLES).astype(np.uint64)
        self.steps = shortest_vectors()

    def signs(self, units: np.ndarray) -> np.ndarray:
        """A bit for the side of each of 64 planes on which a vector lies."""
        return np.packbits(units @ self.planes > 0, axis=1).view(np.int64)[:, 0]

    def _near(self, places: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the nearest lattice points, and how much farther than the nearest each is."""
        point = nearest_points(places)
        farther = 2 - 2 * ((places - point) @ self.steps.T)
        order = np.argpartition(farther, PROBES - 1, axis=1)[:, :PROBES - 1]
        points = np.concatenate([point[:, None], point[:, None] + self.steps[order]], axis=1)
        keys = ((2 * points).astype(np.int64).view(np.uint64) * factors).sum(-1, dtype=np.uint64)
        return keys, np.pad(np.take_along_axis(farther, order, 1), ((0, 0), (1, 0)))

    def cells(self, units: np.ndarray) -> np.ndarray:
        """Keys of all cells that each vector enters, a row per vector."""
        places = (units @ self.directions).reshape(len(units), TABLES, BLOCKS, 8)
        found = []
        for table in range(TABLES):
            keys, cost = np.full((len(units), 1), self.tables[table]), np.zeros((len(units), 1))
            for block in range(BLOCKS):
                more, farther = self._near(places[:, table, block], self.factors[table, block])
                keys = (keys[:, :, None] + more[:, None]).reshape(len(units), -1)
                cost = (cost[:, :, None] + farther[:, None]).reshape(len(units), -1)
                order = np.argpartition(cost, PROBES - 1, axis=1)[:, :PROBES]
                keys, cost = np.take_along_axis(keys, order, 1), np.take_along_axis(cost, order, 1)
            found.append(keys)
        return np.concatenate(found, axis=1).view(np.int64)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lattices: dict[int, Lattice] = {}
    for whole in batches:
        for start in range(0, whole.num_rows, HASH_ROWS):
            batch = whole.slice(start, HASH_ROWS)
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                lattice = lattices.setdefault(int(length), Lattice(int(length)))
                units = unit_rows(rows["vector"].flatten().to_numpy().reshape(rows.num_rows, length))
                cells = lattice.cells(units)
                ends = np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows["node"], pa.array(lattice.signs(units)), pa.ListArray.from_arrays(ends, cells.ravel())],
                    ["node", "signs", "cells"])


# --- comparisons -----------------------------------------------------------------

def _met_before(cell: int, cells: pa.ListArray) -> np.ndarray:
    """For all pairs of vectors, whether they also meet in a cell with a smaller key."""
    owner = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
    keys = cells.flatten().to_numpy()
    earlier = keys < cell
    _, column, sizes = np.unique(keys[earlier], return_inverse=True, return_counts=True)
    shared = sizes > 1
    place = np.cumsum(shared) - 1
    used = shared[column]
    owner, column = owner[earlier][used], place[column[used]]
    met = np.zeros((len(cells), len(cells)), bool)
    for start in range(0, int(shared.sum()), PART_VECTORS):
        inside = (column >= start) & (column < start + PART_VECTORS)
        enters = np.zeros((len(cells), PART_VECTORS), np.float32)
        enters[owner[inside], column[inside] - start] = 1
        met |= enters @ enters.T > 0
    return met


def _lowest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it can reach."""
    low = np.arange(len(linked))
    while True:
        new = np.minimum(low, np.where(linked, low[None], len(low)).min(1))
        new = new[new]
        if np.array_equal(new, low):
            return low
        low = new


def _links_of(group: pa.Table, min_cosine: float) -> pa.RecordBatch | None:
    """Links between the vectors of a cell, or of two parts of it, that first meet there."""
    group = group.combine_chunks()
    column = {name: group[name].chunk(0) for name in group.column_names}
    new = ~_met_before(column["cell"][0].as_py(), column["cells"])
    np.fill_diagonal(new, False)
    if group["low_part"][0] != group["high_part"][0]:
        part = column["part"].to_numpy()
        new &= part[:, None] != part
    if not new.any():
        return None
    units = unit_rows(column["vector"].flatten().to_numpy().reshape(len(new), -1))
    linked = new & (units @ units.T >= min_cosine)
    rows = np.flatnonzero(linked.any(1))
    if not len(rows):
        return None
    node, low = column["node"].to_numpy(), _lowest_reachable(linked)
    return pa.RecordBatch.from_arrays(
        [pa.array(node[rows]), pa.array(node[low[rows]]),
         pa.array((linked[rows] @ column["copies"].to_numpy()).astype(np.int64))], ["a", "b", "links"])


def _compare(min_cosine: float):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by cell; the last cell of a batch waits for the next batch."""
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            keys = np.stack([rows[x].to_numpy() for x in ("cell", "low_part", "high_part")])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1)]
            for start, end in zip(starts, starts[1:]):
                if (found := _links_of(rows.slice(start, end - start), min_cosine)) is not None:
                    yield found
            waiting = rows.slice(starts[-1]) if rows.num_rows else None
        if waiting is not None and (found := _links_of(waiting, min_cosine)) is not None:
            yield found

    return links


def _in_parts(met: DataFrame) -> DataFrame:
    """Rows of large cells once for each pair of parts of the cell that theirs belongs to."""
    parts = F.ceil(F.col("size") / PART_VECTORS).cast("int")
    return (met.withColumn("part", F.pmod(F.hash("node"), parts))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("low_part", F.least("part", "other")).withColumn("high_part", F.greatest("part", "other"))
            .drop("size", "other"))


def cell_links(spark: SparkSession, vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Links between distinct vectors: ``a``, ``b`` and the ``links`` of ``a`` found there.

    ``vectors`` is a stored table of ``node``, ``vector`` and ``copies``. Rows
    join all linked vectors, directly or through others, and ``links`` adds up
    to the copies of all vectors that ``a`` is linked to.
    """
    hashed = stored(spark, vectors.select("node", "vector").mapInArrow(
        _hash, "node long, signs long, cells array<long>"), "cells")
    entered = hashed.select("node", "signs", F.explode("cells").alias("cell"))
    apart = F.bit_count(F.expr("bit_or(signs) ^ bit_and(signs)"))
    crowded = (entered.groupBy("cell").agg(F.count("*").alias("size"), apart.alias("apart"))
               .where((F.col("size") > 2) | (F.col("size") == 2) & (F.col("apart") <= MAX_SIGNS))
               .select("cell", "size"))
    met = stored(spark, entered.select("node", "cell").join(crowded, "cell"), "meetings")
    own = met.groupBy("node").agg(F.collect_list("cell").alias("cells"))
    return (_in_parts(met).join(own.join(vectors, "node"), "node")
            .repartition("cell", "low_part", "high_part").sortWithinPartitions("cell", "low_part", "high_part")
            .mapInArrow(_compare(min_cosine), "a long, b long, links long"))


# --- all rows --------------------------------------------------------------------

def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def mark_vector_copies(spark: SparkSession, rows: DataFrame, min_cosine: float = 0.9,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector with its number of links and its group of near copies.

    Vectors are linked if their cosine is at least ``min_cosine``. Equal
    vectors are compared once and count as often as they occur. Null and zero
    vectors, those with a null or non-finite component, and vectors of
    different lengths are linked with nothing. Rows that repeat an id are all
    returned; rows without an id count as links but never name a group. Other
    columns are ignored.

    Columns: the id, ``n_links``, ``component_id`` (smallest id that can be
    reached over links, the vector itself included), ``kept`` (whether that is
    its own).
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    vectors = stored(spark, rows.where(is_usable(F.col("vector"))).groupBy("vector")
                     .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
                     .withColumn("node", F.monotonically_increasing_id()), "vectors")
    links = stored(spark, cell_links(spark, vectors.select("node", "vector", "copies"), min_cosine), "vector-links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(spark, links.select("a", "b"))
    grouped = (vectors.join(counts, "node", "left").join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    firsts = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = grouped.join(firsts, "root").select(
        "vector", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
