"""Token alignment against whole texts encoded and compared token by token."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

from tickerlake.llm import token_alignment
from tickerlake.llm.token_alignment import align_tokenizers

#: Made up for the tests: white space of all kinds, special tokens as text, and a character that pieces can't return.
TEXTS = ["the cat sat on the mat", "The  cat\n sat\n  on\t the mat \n", "", None, " ", "  x", "a\r\n b \r\n", "der Löwe, größer 🙂",
         "<|endoftext|> </s> <s>x", "under▁score", "日本語 テキスト　です", "it's they'll 12345 x86!!", "the " * 3000, "x" * 900,
         "a\x00b \x1f c\xa0d", "the cat sat on the mat", "é ​ z"]
FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def plain_alignment(folder: str, texts: list[str | None]) -> tuple[list[tuple], Counter]:
    """Every pair of tokens of a text is compared."""
    first, second = token_alignment.Tokenizers(*(open(os.path.join(folder, f), "rb").read().decode() if f.endswith("json")
                                                 else open(os.path.join(folder, f), "rb").read() for f in FILES)), None
    first, second, known = first.first, first.second, first.bytes
    links, groups = defaultdict(list), defaultdict(str)
    sizes = {}
    for n, text in enumerate(texts):
        whole = (" " + (text or "")).encode()
        sides = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        if any(b"".join(k[i] for i in side) != whole for side, k in zip(sides, known)):
            sides = [[], []]
        spans = []
        for side, k in zip(sides, known):
            at, found = 0, []
            for i in side:
                found.append((at, at := at + len(k[i]), i))
            spans.append(found)
        links[n] = [(a, b) for s, e, a in spans[0] for t, f, b in spans[1] if max(s, t) < min(e, f)]
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups[n] = ";".join("|".join(",".join(str(i) for _, e, i in side if low < e <= cut) for side in spans)
                             for low, cut in zip([0, *cuts], cuts))
        sizes[n] = len(sides[0]), len(sides[1]), len(cuts)
    counts = Counter(x for found in links.values() for x in found)
    most = defaultdict(int)
    for (_, b), c in counts.items():
        most[b] = max(most[b], c)
    return [(n, *sizes[n], len(links[n]), sum(counts[x] == most[x[1]] for x in links[n]), sum(counts[x] for x in links[n]),
             hashlib.sha256(groups[n].encode()).hexdigest() if groups[n] else "") for n in sizes], counts


def aligned(spark, folder, texts):
    docs = spark.createDataFrame([(n, t, "x", 0) for n, t in enumerate(texts)], "doc_id long, text string, id string, block int")
    return align_tokenizers(spark, docs.repartition(3), *(os.path.join(folder, f) for f in FILES))


def test_texts_and_pairs_equal_a_plain_alignment(spark, tokenizers):
    got = aligned(spark, tokenizers, TEXTS)
    want, counts = plain_alignment(tokenizers, TEXTS)
    assert sorted(map(tuple, got.texts.select(COLUMNS).collect())) == want
    pairs = got.pairs.collect()
    assert {(r.a_id, r.b_id): r.links for r in pairs} == counts
    assert max(r.n_docs for r in pairs) < len(TEXTS)
    assert sum(not r[1] for r in want) == 3


def test_long_texts_are_cut_between_words(tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "PIECE_CHARS", 5)
    text = "one two  three\n four five six   seven 🙂 eight"
    number = token_alignment.numbering()
    cut = token_alignment._numbered(text, number)
    assert " ".join(list(number)[i] for i in cut) == text


def test_no_texts(spark, tokenizers):
    got = aligned(spark, tokenizers, [])
    assert got.texts.collect() == [] and got.pairs.collect() == []
