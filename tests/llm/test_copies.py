from __future__ import annotations

import hashlib
import random

import numpy as np
import xxhash

from tickerlake.llm import components, exact_copies, near_copies


def test_exact_copies_keep_the_largest_id(odd_docs, no_docs):
    got = {r.doc_id: r for r in exact_copies.mark_exact_copies(odd_docs).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (4, 1, True),
        5: (8, 3, False), 6: (8, 3, False), 7: (7, 1, True), 8: (8, 3, True)}
    # Only A-Z is lower-cased, so the capital umlaut stays.
    assert got[4].text_sha256 == hashlib.sha256("Über maß 日本 🙂".encode()).hexdigest()
    kept = exact_copies.drop_exact_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 7, 8]
    assert exact_copies.mark_exact_copies(no_docs).count() == 0


def _plain_simhash(text: str | None, k: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_fingerprints_match_plain_computation():
    rng = random.Random(3)
    for n in (0, 1, 2, 3, 4, 60):
        text = " ".join(rng.choice("the The of ä b cd".split()) for _ in range(n))
        assert near_copies.simhash(text, 3) & (1 << 64) - 1 == _plain_simhash(text, 3)


def test_anchors_miss_no_close_pair(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for x in prints[:20]:  # chains of neighbours one to three flips away
        for _ in range(5):
            for bit in rng.sample(range(64), rng.choice([1, 2, 3])):
                x ^= 1 << bit
            prints.append(x)
    prints = np.unique(np.array(prints, np.uint64))
    root = np.arange(len(prints))
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 2):
            root[root == max(root[i], root[j])] = min(root[i], root[j])

    rows = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    links = components.connected_components(spark, near_copies.close_fingerprints(rows, 2)).collect()
    lead = {int(x): int(x) for x in prints.view(np.int64)} | {r.node: r.root for r in links}
    found = [lead[int(x)] for x in prints.view(np.int64)]
    assert all((found[i] == found[j]) == (root[i] == root[j])
               for i in range(len(prints)) for j in range(i))
    assert len(set(root)) < len(prints)


def test_near_copies_of_odd_rows(spark, odd_docs, no_docs):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_copies.mark_near_copies(spark, odd_docs).collect()}
    assert got[1] == got[2] == got[3] == ("0" * 16, 1)
    assert got[5] == got[6] == got[8] and got[5][1] == 5
    assert sorted(r.doc_id for r in near_copies.drop_near_copies(spark, odd_docs).collect()) == [1, 4, 5, 7]
    assert near_copies.mark_near_copies(spark, no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(70, 71), (5, 5), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in components.connected_components(spark, links).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {71: 70}


def test_rows_that_share_an_id_are_told_apart(spark):
    """Made-up rows with missing and repeated ids: one of each text stays, whatever its id."""
    texts = ["one two three four", "five six seven eight", "nine ten eleven twelve"]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (7, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for kept in (exact_copies.drop_exact_copies(docs), near_copies.drop_near_copies(spark, docs)):
        assert kept.columns == docs.columns
        assert {(r.text, r.doc_id) for r in kept.collect()} == {(texts[0], None), (texts[1], 7), (texts[2], 7)}
        assert kept.count() == 3
