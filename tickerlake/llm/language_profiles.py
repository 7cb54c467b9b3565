"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of a letter trigram
binds the vectors of its letters, each permuted by its place, by
multiplication. A document is the bundle (sum) of its trigram vectors, and a
language the bundle of its documents. A document gets the language whose
profile is closest by cosine.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.shared import slices

DIMENSIONS = 1024
#: Documents per language that its profile is learned from, about.
DOCS_PER_LANGUAGE = 2_000
UNKNOWN = "und"
#: Documents whose trigram counts are multiplied at once.
BLOCK = 64


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(sys.maxunicode + 1)])


@lru_cache(maxsize=4096)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def document_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The vector of each text, of length 1, and whether the text has a letter.

    Case is ignored, and whatever stands between letters counts as one space.
    """
    folded = [f" {x.lower()} " for x in texts]
    codes = np.frombuffer("".join(folded).encode("utf-32-le", "surrogatepass"), np.uint32)
    doc = np.repeat(np.arange(len(texts)), [len(x) for x in folded])
    letter = _letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[np.cumsum([0] + [len(x) for x in folded[:-1]])] = True  # the space before each text
    codes, doc, letter = np.where(letter, codes, 32)[kept], doc[kept], letter[kept]
    has_letter = np.bincount(doc, letter, minlength=len(texts)) > 0

    alphabet = np.flatnonzero(np.bincount(codes))
    place = np.zeros(alphabet[-1] + 1, np.int64)
    place[alphabet] = np.arange(len(alphabet))
    codes, k = place[codes], len(alphabet)
    whole = doc[2:] == doc[:-2]
    grams, doc = ((codes[:-2] * k + codes[1:-1]) * k + codes[2:])[whole], doc[2:][whole]
    if k < 300:
        present = np.flatnonzero(np.bincount(grams, minlength=1))
        column = np.zeros(k ** 3, np.int32)
        column[present] = np.arange(len(present))
        grams = column[grams]
    else:
        present, grams = np.unique(grams, return_inverse=True)

    vectors = np.array([_letter_vector(int(c)) for c in alphabet])
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    starts = np.searchsorted(doc, np.arange(0, len(texts) + BLOCK, BLOCK))
    for block, (a, b) in enumerate(zip(starts, starts[1:])):
        used, column = np.unique(grams[a:b], return_inverse=True)
        if not len(used):
            continue
        rows = min(BLOCK, len(texts) - block * BLOCK)
        counts = np.bincount((doc[a:b] - block * BLOCK) * len(used) + column,
                             minlength=rows * len(used)).reshape(rows, -1).astype(np.float32)
        first, rest = np.divmod(present[used], k * k)
        second, third = np.divmod(rest, k)
        for at in range(0, len(used), 4096):
            part = slice(at, at + 4096)
            bound = (np.roll(vectors[first[part]], 2, axis=1) * np.roll(vectors[second[part]], 1, axis=1)
                     * vectors[third[part]])
            out[block * BLOCK:block * BLOCK + rows] += counts[:, part] @ bound.astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9), has_letter


def learn_profiles(docs: DataFrame, usable: Column, text_col: str = "text", lang_col: str = "lang",
                   id_col: str = "doc_id", docs_per_language: int = DOCS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """A profile per language, from about ``docs_per_language`` usable documents each.

    Documents are chosen by a hash of their id, so every language is learned
    from however rare it is.
    """
    pool = docs.where(usable & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    numbers = {r["lang"]: r["count"] for r in pool.groupBy("lang").count().collect()}
    if not numbers:
        return {}
    one_in = F.create_map(*[F.lit(x) for lang, n in sorted(numbers.items())
                            for x in (lang, max(1, n // docs_per_language))])
    chosen = pool.where(F.pmod(F.xxhash64("id"), one_in[F.col("lang")]) == 0)

    def bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            langs = iter(frame["lang"])
            for texts in slices(frame["text"]):
                for vector in document_vectors(texts)[0]:
                    lang = next(langs)
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        for lang, vector in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": vector})

    summed = (chosen.mapInPandas(bundle, "lang string, place int, value double")
              .groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas())
    profiles = {}
    for lang, rows in summed.sort_values(["lang", "place"]).groupby("lang"):
        vector = rows["value"].to_numpy()
        profiles[lang] = vector / max(np.linalg.norm(vector), 1e-9)
    return profiles


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """One row per document with its predicted language.

    Learned from three documents in four; the others, by the checksum of their
    id, are held out. A text without a letter, or null, is ``und`` with score
    0, and so is every text if there is nothing to learn from. Ties go to the
    language that sorts first. Other columns are ignored.

    Columns: the id, ``held_out``, ``lang_pred``, ``score`` (0 to 1).
    """
    held = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))
    profiles = learn_profiles(docs, ~held, text_col, lang_col, id_col)
    names = sorted(profiles)
    matrix = np.array([profiles[x] for x in names], np.float32).reshape(len(names), DIMENSIONS)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            langs, scores = [], []
            for texts in slices(frame["text"]):
                vectors, known = document_vectors(texts)
                if not names:
                    known[:] = False
                close = vectors @ matrix.T if names else np.zeros((len(texts), 1))
                best = close.argmax(axis=1)
                langs += [names[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores += np.where(known, np.clip(close.max(axis=1), 0, 1), 0.0).tolist()
            yield pd.DataFrame({"id": frame["id"], "held_out": frame["held_out"],
                                "lang_pred": langs, "score": scores})

    return (docs.select(F.col(id_col).cast("long").alias("id"), held.alias("held_out"), F.col(text_col).alias("text"))
            .mapInPandas(predict, "id long, held_out boolean, lang_pred string, score double")
            .withColumnRenamed("id", id_col))
