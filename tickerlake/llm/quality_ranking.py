"""Quality classifier learned from preference pairs.

A Bradley-Terry model gives every document a worth, so that of two documents
the one with the higher worth is likelier to be the good one. It is learned by
logistic loss on the feature differences of every good with every bad labelled
document. As the loss of a pair depends on its two worths alone, documents are
summed up by narrow bins of worth, and bins are paired instead of documents.
The decision threshold is the quantile of the worths that leaves out as large
a share as the bad ones have among the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.shared import stored

#: Bins of worth; a pair of documents counts with the mean worths of their bins.
BINS = 1024
#: Weight of the penalty on large coefficients.
PENALTY = 1e-3
#: The score of a document right at the quantile threshold.
THRESHOLD_SCORE = 0.3

UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&|<>@^~_=+{}[]\\"


def text_features(text: str | None) -> list[float]:
    """Surface features of a whole text; a null text counts as empty."""
    data = (text or "").encode()
    words = data.split()
    n, size = max(len(words), 1), max(len(data), 1)

    def share(chars: bytes) -> float:
        return (len(data) - len(data.translate(None, chars))) / size

    return [
        np.log1p(len(words)),
        np.log1p(sum(map(len, words)) / n),
        share(SYMBOLS),
        share(UPPER),
        share(DIGITS),
        share(b"!?"),
        share(b".,;:"),
        data.count(b"|") / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n,
    ]


N_FEATURES = len(text_features(""))
FEATURES = [f"f{n}" for n in range(N_FEATURES)]
#: Pairs of features whose products are summed up.
ROWS, COLUMNS = np.triu_indices(N_FEATURES)


@dataclass
class Ranking:
    """Coefficients of the worth, and the worth at the quantile threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def standard(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8)

    def worth(self, features: np.ndarray) -> np.ndarray:
        return self.standard(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1, rising with the worth; ``THRESHOLD_SCORE`` at the threshold."""
        odds = THRESHOLD_SCORE / (1 - THRESHOLD_SCORE)
        margin = np.clip(self.worth(features) - self.threshold, -500, 500)
        return odds / (odds + np.exp(-margin))


def _sums_by_worth(rows: DataFrame, ranking: Ranking, low: float, high: float) -> pd.DataFrame:
    """Documents with a worth from ``low`` to ``high``, summed up by label and bin of worth.

    Columns: ``good``, ``bin``, the least and greatest worth, the sums of ones, worths,
    features and products of features. At most two rows for each bin come back.
    """
    sums = ["n", "worth", *FEATURES, *[f"p{n}" for n in range(len(ROWS))]]

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = ranking.standard(frame[FEATURES].to_numpy())
            worth = x @ ranking.weights
            inside = (worth >= low) & (worth <= high)
            x, worth = x[inside], worth[inside]
            part = pd.DataFrame(np.column_stack([np.ones(len(x)), worth, x, x[:, ROWS] * x[:, COLUMNS]]), columns=sums)
            part.insert(0, "good", frame["good"].to_numpy()[inside])
            part.insert(1, "bin", np.minimum((worth - low) / max(high - low, 1e-300) * BINS, BINS - 1).astype(int))
            part.insert(2, "least", worth)
            part.insert(3, "greatest", worth)
            yield part.groupby(["good", "bin"], as_index=False).agg(
                {"least": "min", "greatest": "max"} | dict.fromkeys(sums, "sum"))

    schema = "good boolean, bin long, least double, greatest double, " + ", ".join(f"{x} double" for x in sums)
    return (rows.mapInPandas(add_up, schema).groupBy("good", "bin")
            .agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"), *[F.sum(x).alias(x) for x in sums])
            .toPandas().sort_values(["bin", "good"]))


def _newton_step(sums: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    """The step that lowers the mean loss over all pairs of a good and a bad document."""
    good, bad = sums[sums["good"]], sums[~sums["good"]]
    n_good, n_bad = good["n"].to_numpy(), bad["n"].to_numpy()
    x_good, x_bad = good[FEATURES].to_numpy(), bad[FEATURES].to_numpy()
    gap = (good["worth"].to_numpy() / n_good)[:, None] - (bad["worth"].to_numpy() / n_bad)
    lost = 1 / (1 + np.exp(np.clip(gap, -500, 500)))
    pairs = n_good.sum() * n_bad.sum()
    slope = ((n_good @ lost) @ x_bad - (lost @ n_bad) @ x_good) / pairs + PENALTY * weights
    curve = lost * (1 - lost)
    products = [f"p{n}" for n in range(len(ROWS))]
    half = np.zeros((N_FEATURES, N_FEATURES))
    half[ROWS, COLUMNS] = (curve @ n_bad) @ good[products].to_numpy() + (n_good @ curve) @ bad[products].to_numpy()
    cross = x_good.T @ curve @ x_bad
    bend = (half + np.triu(half, 1).T - cross - cross.T) / pairs + PENALTY * np.eye(N_FEATURES)
    step = np.linalg.solve(bend, slope)
    return step * min(1.0, 2.0 / (np.linalg.norm(step) + 1e-12))


def _worth_at(rows: DataFrame, ranking: Ranking, below: int, reach: float) -> float:
    """The worth that ``below`` documents are under: halfway between the two beside it."""
    low, high = -reach, reach
    while True:
        bins = _sums_by_worth(rows, ranking, low, high).groupby("bin").agg({"n": "sum", "least": "min", "greatest": "max"})
        upto = bins["n"].cumsum().to_numpy()
        at = int(np.searchsorted(upto, below))
        if upto[at] == below:
            return float(bins["greatest"].iloc[at] + bins["least"].iloc[at + 1]) / 2
        below -= int(upto[at] - bins["n"].iloc[at])
        inner = float(bins["least"].iloc[at]), float(bins["greatest"].iloc[at])
        if inner[0] == inner[1] or inner == (low, high) and len(bins) == 1:
            return inner[0]
        low, high = inner


def fit_ranking(rows: DataFrame) -> Ranking:
    """Fit the worths by Newton steps on the logistic loss over all preference pairs.

    ``rows`` have the columns ``good`` and ``FEATURES`` and are read once a step. Without both kinds
    of labels there is no preference: all worths are zero and every document
    scores above the threshold.
    """
    found = rows.agg(F.count_if("good"), F.count_if(~F.col("good")), *[F.avg(x) for x in FEATURES],
                     *[F.stddev_pop(x) for x in FEATURES]).first()
    weights = np.zeros(N_FEATURES)
    if not found[0] or not found[1]:
        return Ranking(weights, np.ones(N_FEATURES), weights, -1.0)
    mean, scale = np.array(found[2:], float).reshape(2, -1)
    scale[scale < 1e-9] = 1.0
    ranking = Ranking(mean, scale, weights, 0.0)
    for _ in range(30):
        reach = 8 * np.abs(ranking.weights).sum() + 1e-9
        step = _newton_step(_sums_by_worth(rows, ranking, -reach, reach), ranking.weights)
        ranking = replace(ranking, weights=ranking.weights - step)
        if np.linalg.norm(step) < 1e-3:
            break
    reach = 8 * np.abs(ranking.weights).sum() + 1e-9
    return replace(ranking, threshold=_worth_at(rows, ranking, found[1], reach))


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> Ranking:
    """Learn from all labelled documents whose id is ``usable``.

    Rows with a null id or label are not learned from.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable)
              .groupBy(F.col(id_col).alias("id")).agg((F.max(label_col) == 1).alias("good")))
    texts = docs.where(F.col(id_col).isNotNull() & usable).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = np.array([text_features(x) for x in frame["text"]], np.float64).reshape(-1, N_FEATURES)
            yield pd.DataFrame(rows, columns=FEATURES).assign(id=frame["id"].to_numpy())

    # The join moves numbers, not texts.
    measured = texts.mapInPandas(features, "id long, " + ", ".join(f"{x} double" for x in FEATURES))
    return fit_ranking(stored(docs.sparkSession, measured.join(chosen, "id").drop("id"), "quality-features"))


def score_quality(docs: DataFrame, ranking: Ranking, text_col: str = "text") -> Column:
    """Score of each text, as a column over ``docs``."""

    def batch(texts: pd.Series) -> pd.Series:
        rows = np.array([text_features(x) for x in texts], np.float64).reshape(-1, N_FEATURES)
        return pd.Series(ranking.score(rows))

    return F.pandas_udf(batch, "double")(docs[text_col])


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept out of training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def rate_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "quality") -> DataFrame:
    """One row per document with its quality score and prediction.

    The score depends on the text alone; a null text counts as empty. One
    document in five is held out of training. Rows that repeat an id are all
    returned, a null id is never learned from, other columns are ignored.

    Columns: the id, ``held_out``, ``score``, ``predicted`` (1: good).
    """
    ranking = learn_quality(docs, labels, ~held_out(id_col), id_col, text_col, label_col)
    scored = docs.select(F.col(id_col), score_quality(docs, ranking, text_col).alias("score"))
    return scored.select(id_col, held_out(id_col).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD_SCORE).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality") -> DataFrame:
    """The input rows that are predicted to be good, with all their columns."""
    ranking = learn_quality(docs, labels, ~held_out(id_col), id_col, text_col, label_col)
    return docs.where(score_quality(docs, ranking, text_col) >= THRESHOLD_SCORE)
