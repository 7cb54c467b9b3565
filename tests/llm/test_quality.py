from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from tickerlake.llm import language_profiles, license_scan, perplexity, quality_ranking


def test_surface_counts_by_hand():
    assert perplexity.surface_counts(None) == (0, 0, 0, 0, 0)
    # "a b c" stands twice: all six words lie in repeated windows, and one line is a repeat.
    assert perplexity.surface_counts("a b c\n\na b c\n#é |") == (8, 9, 2, 1, 6)


def test_kneser_ney_is_a_probability_distribution():
    texts = ["abracadabra", "a cadabra bra", "", "xyz"]
    grams, sizes = perplexity.text_grams(texts, 3)
    assert sizes.tolist() == [11, 13, 0, 3] and len(grams) == 27
    assert grams[-3:].tolist() == [ord("x"), ord("x") << 8 | ord("y"), ord("x") << 16 | ord("y") << 8 | ord("z")]
    model = perplexity.fit_kneser_ney(*np.unique(grams, return_counts=True))
    for context in ("ab", "br", "zz", "q\0"):
        start = ord(context[0]) << 16 | ord(context[1]) << 8
        assert np.exp(model.score(start + np.arange(256))).sum() == pytest.approx(1)


def test_grams_are_counted_over_all_texts(spark):
    texts = ["the cat", "the hat", None, "ä" * 3]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.gram: r.n for r in docs.mapInPandas(perplexity._count_grams(3), "gram long, n long")
           .groupBy("gram").sum("n").withColumnRenamed("sum(n)", "n").collect()}
    expected: Counter = Counter()
    for text in texts:
        data = b"\0\0" + (text or "").encode()
        expected.update(int.from_bytes(data[i:i + 3]) for i in range(len(data) - 2))
    assert got == expected


def test_longer_grams_match_the_model_fitted_in_one_place(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["ab", "abba", "bab", "cab", "é", "back"], k=40)) for _ in range(30)] + ["only once", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = perplexity.train_model(spark, docs).toPandas().sort_values("gram")
    grams, counts = np.unique(perplexity.text_grams([t or "" for t in texts], 5)[0], return_counts=True)
    assert got["gram"].tolist() == grams.tolist() and got["n"].tolist() == counts.tolist()
    model = perplexity.fit_kneser_ney(grams, counts, 5)
    often = counts > 1
    assert np.allclose(got["log_p"][often], model.score(grams)[often])
    # An n-gram that occurs once is rated as if it were not in the model.
    assert np.allclose(got["log_p"], model.without_once().score(grams))
    assert (model.without_once().score(grams)[~often] < model.score(grams)[~often]).all()


def test_rules_reject_words_in_senseless_order(spark):
    """Made-up sentences of a small grammar; the last texts have the same words shuffled."""
    rng = random.Random(8)
    names = ["".join(rng.choice("bdgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 3))) for _ in range(300)]
    follows = {x: rng.sample(names, 4) for x in names}

    def text():
        words = [rng.choice(names)]
        while len(words) < 120:
            words.append(rng.choice(follows[words[-1]]))
        return words

    def shuffled(words):
        return rng.sample(words, len(words))

    rows = [(i, " ".join(shuffled(text()) if i >= 400 else text()), "en") for i in range(420)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in perplexity.rate_documents(spark, docs).collect()}
    assert all(not got[i].base_failed for i in got if i >= 400)
    assert sum(got[i].kept for i in range(400, 420)) <= 2
    assert sum(got[i].kept for i in range(400)) >= 0.94 * 400
    # Looking most n-grams up by a join gives the same as holding them all.
    joined = {r.doc_id: r for r in perplexity.rate_documents(spark, docs, max_broadcast=500).collect()}
    assert all(joined[i].kept == r.kept and joined[i].perplexity == pytest.approx(r.perplexity) for i, r in got.items())


def _prose(rng, n):
    return " ".join(rng.choice("some plain words that make up quiet prose about nothing at all".split()) for _ in range(n))


def test_rules_keep_prose_and_reject_noise(spark, odd_docs, no_docs):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvw") for _ in range(rng.randint(3, 8))) for _ in range(4000)]
    rows = [(i, " ".join(rng.sample(words, 80)), "en") for i in range(60)]
    rows += [(99, " ".join("".join(chr(rng.randint(33, 126)) for _ in range(6)) for _ in range(80)), "en")]
    got = {r.doc_id: r.kept for r in perplexity.rate_documents(
        spark, spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [i for i, kept in got.items() if not kept] == [99]
    odd = perplexity.rate_documents(spark, odd_docs).collect()
    assert len(odd) == 8 and all(r.base_failed and not r.kept for r in odd)
    assert perplexity.rate_documents(spark, no_docs).count() == 0


def test_rules_judge_each_row_by_its_own_text(spark):
    """Made-up rows: a rejected text shares its missing or repeated id with good ones."""
    rng = random.Random(2)
    good = [" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(80)) for _ in range(4)]
    rows = [(None, good[0], "en"), (None, "too short", "en"), (5, good[1], "en"), (5, "short too", "en"),
            (6, good[2], "en"), (7, good[3], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.text for r in perplexity.drop_rejected(spark, docs).collect()) == sorted(good)


def test_ranking_prefers_good_texts(spark, odd_docs, no_docs):
    rng = random.Random(4)
    docs = [(i, _prose(rng, 40) if i % 4 else "### ".join(_prose(rng, 40).split())) for i in range(200)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    held = [r for r in quality_ranking.rate_quality(frame, labels).collect() if r.held_out]
    assert len(held) > 20 and all(r.predicted == (r.doc_id % 4 > 0) and 0 <= r.score <= 1 for r in held)
    assert quality_ranking.rate_quality(odd_docs, labels).count() == 8
    assert quality_ranking.rate_quality(no_docs, labels).count() == 0
    # Without labels nothing is rejected.
    assert quality_ranking.drop_low_quality(odd_docs, labels.limit(0)).count() == 8


def test_languages_are_told_apart(spark, odd_docs, no_docs):
    rng = random.Random(6)
    syllables = {"xx": "ka to mi ra su ne".split(), "yy": "str ung ach ber ing ost".split()}
    docs = [(i, " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(30)), lang)
            for i in range(120) for lang in [("xx", "yy")[i % 5 == 0]]]
    frame = spark.createDataFrame(docs + [(900, "12 !", "xx"), (901, None, "yy")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_profiles.identify_languages(frame).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in docs if got[i].held_out)
    assert got[900].lang_pred == got[901].lang_pred == "und"
    assert language_profiles.identify_languages(odd_docs).count() == 8
    assert language_profiles.identify_languages(no_docs).count() == 0


def test_language_vectors_do_not_depend_on_other_texts():
    texts = ["some words", "a", "12 b", "", "é"]
    vectors, known = language_profiles.document_vectors(texts)
    assert known.tolist() == [True, True, True, False, True]
    for text, vector in zip(texts, vectors):
        assert np.allclose(vector, language_profiles.document_vectors([text])[0][0])
    assert np.linalg.norm(vectors[1]) == pytest.approx(1)


def test_repeated_words_do_not_complete_a_notice(spark):
    text = "under the terms of the GNU General Public License (General Public License, version 2)"
    row = license_scan.scan_licenses(spark, spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == "gpl" and row.score == 1  # the phrase is there in full, the LGPL notice is not


def test_a_notice_in_reverse_order_is_no_notice(spark):
    """Made-up texts: every word pair of a notice, from the last to the first."""
    for notice, label, _ in license_scan.NOTICES:
        words = notice.split()
        text = " ".join(f"{a} {b}" for a, b in reversed(list(zip(words, words[1:]))))
        docs = spark.createDataFrame([(1, notice), (2, text)], "doc_id long, text string")
        got = {r.doc_id: r for r in license_scan.scan_licenses(spark, docs).collect()}
        assert label in got[1].labels.split(",") and got[2].labels == got[2].base_labels


def test_license_scan(spark, odd_docs, no_docs):
    grant = ("Permission is hereby granted, free of charge, to any person who gets a copy of this software and "
             "associated documentation files, to deal in the Software without restriction")
    texts = ["The MIT-License, or: mit license.", "GNU General Public License", "general public",
             grant, "licensed under CC BY-NC 4.0", "mit", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:7] for r in license_scan.scan_licenses(spark, rows).collect()}
    assert got == {0: (6, 2, 1, 4, "mit", "mit"), 1: (4, 1, 1, 1, "gpl", "gpl"), 2: (2, 0, None, None, "", ""),
                   3: (28, 0, None, None, "", "mit"), 4: (7, 0, None, None, "", "cc-by-nc"),
                   5: (1, 0, None, None, "", ""), 6: (0, 0, None, None, "", "")}
    assert license_scan.scan_licenses(spark, odd_docs).count() == 8
    assert license_scan.scan_licenses(spark, no_docs).count() == 0


def test_ranking_learns_from_every_labelled_text(spark):
    """The threshold leaves out as many labelled texts as are bad, so a part of them would miss it."""
    rng = random.Random(5)
    rows = [(i, " ".join(f"{rng.getrandbits(rng.randint(8, 60)):x}" for _ in range(rng.randint(5, 40))) + "!" * (i % 3 == 0),
             int(i % 3 > 0)) for i in range(30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality_ranking.rate_quality(docs.drop("quality"), docs.drop("text")).join(docs, "doc_id").where("not held_out")
    bad, left_out = got.agg(F.count_if(F.col("quality") == 0), F.count_if(F.col("predicted") == 0)).first()
    assert abs(bad - left_out) <= 2 and bad > 7000
