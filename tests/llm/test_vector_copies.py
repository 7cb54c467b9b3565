"""Near copies of vectors against all pairs compared one by one."""

from __future__ import annotations

import numpy as np

from tickerlake.llm.vector_copies import mark_vector_copies, nearest_points, shortest_vectors

SCHEMA = "vec_id long, embedding array<float>, vector string, node int"


def brute_force(vectors: dict[int, list], min_cosine: float = 0.9) -> tuple[dict, dict]:
    """Links per id and smallest reachable id, by comparing all usable vectors."""
    ids = [i for i, v in vectors.items()
           if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    low = {i: i for i in vectors}
    links = {i: set() for i in vectors}
    for i in ids:
        for j in ids:
            if i != j and len(vectors[i]) == len(vectors[j]):
                a, b = (np.array(vectors[k], np.float32).astype(float) for k in (i, j))
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= min_cosine:
                    links[i].add(j)
    for _ in vectors:
        low = {i: min([low[i], *(low[j] for j in links[i])]) for i in vectors}
    return {i: len(x) for i, x in links.items()}, low


def found(spark, vectors) -> list:
    rows = [(i, v, "x", 0) for i, v in vectors]
    return sorted(tuple(r) for r in mark_vector_copies(spark, spark.createDataFrame(rows, SCHEMA)).collect())


def test_groups_equal_all_pairs(spark):
    random = np.random.default_rng(5)
    vectors = {i: random.normal(size=32).tolist() for i in range(120)}
    for i in range(120, 240):  # copies that stray little from a few vectors, some exact
        vectors[i] = (np.array(vectors[i % 7]) * 3 + random.normal(size=32) * (0, 0.05, 0.3)[i % 3]).tolist()
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [1.0] * 5, [2.0] * 5]
    vectors |= dict(enumerate(odd, 1000))
    links, low = brute_force(vectors)
    assert found(spark, vectors.items()) == sorted((i, links[i], low[i], low[i] == i) for i in vectors)
    assert sum(links.values()) > 1000


def test_large_cells_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr("tickerlake.llm.vector_copies.PART_VECTORS", 16)
    random = np.random.default_rng(6)
    centre = random.normal(size=16)
    vectors = {i: (centre + random.normal(size=16) * 0.2).tolist() for i in range(90)}
    links, low = brute_force(vectors)
    rows = found(spark, vectors.items())
    assert [r[2] for r in rows] == [low[i] for i in range(90)]
    assert sum(r[1] for r in rows) >= 0.98 * sum(links.values())
    assert all(r[1] <= links[r[0]] for r in rows)


def test_most_pairs_at_the_bound_are_found(spark):
    """Pairs whose cosine is just over the bound are the hardest to meet."""
    random = np.random.default_rng(7)
    vectors = {}
    for i in range(0, 600, 2):
        a, b = np.linalg.qr(random.normal(size=(64, 2)))[0].T
        cosine = (0.902, 0.898)[i // 2 % 2]
        vectors[i], vectors[i + 1] = a.tolist(), (cosine * a + np.sqrt(1 - cosine ** 2) * b).tolist()
    links = {r[0]: r[1] for r in found(spark, vectors.items())}
    assert not any(links[i] for i in range(2, 600, 4))
    assert sum(links[i] for i in range(0, 600, 4)) >= 0.9 * 150


def test_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.01]), (7, [0.0, 1.0]), (None, [0.0, -1.0])]
    got = mark_vector_copies(spark, spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (7, 0, 7, True), (None, 0, None, True)]))


def test_no_rows(spark):
    assert found(spark, []) == []


def test_nearest_lattice_points():
    """No neighbour of the decoded point is nearer."""
    places = np.random.default_rng(8).normal(size=(500, 8)) * 2
    points = nearest_points(places)
    assert not (2 * points % 1).any() and not (points.sum(1) % 2).any()
    own = ((places - points) ** 2).sum(1)
    others = ((places[:, None] - points[:, None] - shortest_vectors()) ** 2).sum(-1)
    assert (own[:, None] <= others + 1e-9).all()
