from __future__ import annotations

import os
import random
import zlib
from functools import lru_cache

import numpy as np
import sentencepiece
from tokenizers import Tokenizer, models, pre_tokenizers

from tickerlake.llm import packing, piece_transducer


def _fewest_bins(lengths: tuple[int, ...], capacity: int) -> int:
    @lru_cache(None)
    def search(left: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not left:
            return len(rooms)
        options = [search(left[1:], tuple(sorted((*rooms, capacity - left[0]))))]
        for at in range(len(rooms)):
            if rooms[at] >= left[0]:
                options.append(search(left[1:], tuple(sorted((*rooms[:at], rooms[at] - left[0], *rooms[at + 1:])))))
        return min(options)

    return search(tuple(sorted(lengths, reverse=True)), ())


def test_bin_completion_finds_the_fewest_bins():
    rng = random.Random(11)
    better = 0
    for _ in range(150):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(0, 9))]
        bins = packing.complete_bins(lengths, 20)
        assert sorted(x for b in bins for x in b) == sorted(lengths) and all(sum(b) <= 20 for b in bins)
        assert len(bins) == _fewest_bins(tuple(lengths), 20)
    # Best-fit needs four bins here, three are enough.
    hard = [8, 8, 8, 6, 6, 6, 6, 6, 6]
    assert len(packing.complete_bins(hard, 20)) == 3
    better += len(packing.best_fit(hard, 20)) > 3
    assert better


def test_texts_put_together_from_words_have_the_ids_of_the_library(tokenizers):
    with open(os.path.join(tokenizers, "word_bpe_49k.json"), encoding="utf-8") as f:
        usual = f.read()
    # Here signs and capitals belong to the word, so no stem may be shared.
    joining = Tokenizer(models.BPE({"a": 0, "A": 1, ".": 2, "a.": 3, "A.": 4}, [("a", "."), ("A", ".")]))
    joining.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    rng = random.Random(5)
    # Made-up texts with what is easily split or composed in another way.
    parts = ["a", "A", "the", "ing", " ", "  ", "\n", "é", "H", "\u0331", "\u0301", "日本", "==", "'s", "'", "10", "²", "\x01", ".",
             ",", "!", "…", "<|endoftext|>", "<|", "|>", "_", "\x00", "\x1c", "\xa0", "ß", "Σ", "İ", "\u0338"]
    texts = ["", *("".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) for _ in range(5000))]
    for definition in (usual, joining.to_str()):
        library = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
        assert packing.encode_slice(definition, texts) == [np.array(x.ids, "<u4").tobytes() for x in library]


def test_words_share_their_stem(tokenizers, monkeypatch):
    encode, seen = packing._encode_words, []
    monkeypatch.setattr(packing, "_encode_words", lambda tokenizer, mark, words: seen.extend(words) or encode(tokenizer, mark, words))
    monkeypatch.setattr(packing, "_loaded", {})
    with open(os.path.join(tokenizers, "word_bpe_49k.json"), encoding="utf-8") as f:
        packing.encode_slice(f.read(), ["stem stem, Stem. STEM!", "stem... (stem"])
    assert sorted(seen) == [b"", b"!", b"(stem", b",", b".", b"...", b"stem"]


def test_documents_are_packed_whole(spark, odd_docs, no_docs, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = packing.pack_documents(spark, odd_docs, path, capacity=64).toPandas()
    tokenizer = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert set(rows["doc_id"]) == set(texts)
    for doc_id, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1], "<u4")
        assert own["length"].sum() == len(ids)
        for x in own.itertuples():
            assert zlib.crc32(ids[x.start:x.start + x.length].tobytes()) == x.ids_crc32
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 64
    assert packing.pack_documents(spark, no_docs, path).count() == 0


def test_transducer_encodes_as_the_library_does(tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    with open(path, "rb") as f:
        transducer = piece_transducer.PieceTransducer(f.read())
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    parts = ["a", "the", "ing", " ", "   ", "\n", "é", "日本", "🙂", "==", "aaaa", "10", "\t", "er"]
    for _ in range(1500):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        ids = transducer.encode(text)
        assert ids.tolist() == library.encode(text)
        assert transducer.decode(ids) == text


def test_encoded_documents_decode_to_their_texts(spark, odd_docs, no_docs, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    encoded = piece_transducer.encode_documents(odd_docs, path)
    assert encoded.where("not round_trip").count() == 0
    texts = {r.doc_id: r.text for r in piece_transducer.decode_documents(encoded, path).collect()}
    assert texts == {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert piece_transducer.encode_documents(no_docs, path).count() == 0
