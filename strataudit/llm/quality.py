"""A quality classifier: a generalised additive model with pairwise interactions.

Each feature of a text falls into a bin. Boosting goes round the features, one shallow tree at a
time, and adds every tree to the feature's lookup table; then it does the same for the pairs of
features that explain most of what is left. A score is a sum of table entries, so every decision
can be read off the tables.
"""


from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataudit.llm.hashing import SPACED, distinct, grams, hashed_words, text_slices

BINS, COARSE = 32, 8

#: Groups of characters whose share of a text is a feature.
CHARACTERS = {
    "lower": "abcdefghijklmnopqrstuvwxyz", "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789",
    "stops": ".,", "marks": "!?", "signs": "#$%&*@^~", "bars": "|", "code": "<>{}[]()=/\\_;+", "quotes": "\"':-",
    "lines": "\n", "spaces": " \t",
}
FEATURES = [*CHARACTERS, "length", "word_length", "distinct_words", "repeated_runs", "common_word", "stutter"]
_GROUPS = np.array([[chr(b) in group for group in CHARACTERS.values()] for b in range(256)], float)


def text_features(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of `FEATURES` per text, computed over the whole text; an empty text gives zeros."""
    rows = []
    for _, data, offsets in text_slices(column):
        words, begins = hashed_words(data, offsets, SPACED)
        for n in range(len(offsets) - 1):
            text, own = data[offsets[n] : offsets[n + 1]], words[begins[n] : begins[n + 1]]
            if not len(own):
                rows.append(np.zeros(len(FEATURES)))
                continue
            shares = np.bincount(text, minlength=256) @ _GROUPS / len(text)
            _, counts = distinct(own)
            runs = grams(own, min(4, len(own)))
            rows.append(np.r_[shares, np.log(len(own)), len(text) / len(own), len(counts) / len(own) ** 0.8,
                              1 - len(distinct(runs)[0]) / len(runs), counts.max() / len(own), np.mean(own[1:] == own[:-1]) if len(own) > 1 else 0])
    return np.array(rows).reshape(-1, len(FEATURES))


def _split(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The best cut of a row of bins in two: its gain and the first bin on the right."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = g**2 / (w + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1) - gradient.sum() ** 2 / (weight.sum() + 1)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The step that a regression tree of at most `depth` cuts in a row gives each bin."""
    gain, cut = _split(gradient, weight)
    if depth and gain > 1e-9:
        return np.r_[shallow_tree(gradient[:cut], weight[:cut], depth - 1), shallow_tree(gradient[cut:], weight[cut:], depth - 1)]
    return np.full(len(gradient), gradient.sum() / (weight.sum() + 1))


def pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a square of bins into quarters: its gain and the step of each cell."""
    def quarters(values: np.ndarray) -> np.ndarray:
        sums = values.cumsum(0).cumsum(1)
        corner, right, bottom = sums[:-1, :-1], sums[:-1, -1:], sums[-1:, :-1]
        return np.stack([corner, right - corner, bottom - corner, sums[-1, -1] - right - bottom + corner])

    g, w = quarters(gradient), quarters(weight)
    gains = (g**2 / (w + 1)).sum(axis=0)
    at = np.unravel_index(gains.argmax(), gains.shape)
    steps = (g / (w + 1))[:, at[0], at[1]]
    low, high = np.arange(len(gradient)) <= at[0], np.arange(gradient.shape[1]) <= at[1]
    return float(gains.max()), np.where(low[:, None], np.where(high, steps[0], steps[1]), np.where(high, steps[2], steps[3]))


@dataclass
class AdditiveModel:
    """Lookup tables of single features and of pairs, over the bins that `edges` cut."""

    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    intercept: float

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, "right") for e, column in zip(self.edges, features.T)])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        at = self.bins(features)
        total = self.intercept + sum(table[b] for table, b in zip(self.tables, at))
        total = total + sum((table[at[i] * COARSE // BINS, at[j] * COARSE // BINS]
                             for (i, j), table in zip(self.pairs, self.pair_tables)), np.zeros(len(features)))
        return 1 / (1 + np.exp(-total))


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 8, rate: float = 0.2) -> AdditiveModel:
    """Boost the tables of single features, then those of the best `pairs` of features.

    Without rows of both labels, every text scores the share of label 1, or 0.5 without any.
    """
    edges = [np.quantile(column, np.arange(1, BINS) / BINS) if len(column) else np.zeros(BINS - 1) for column in features.T]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, np.zeros((len(edges), BINS)), [], np.zeros((pairs, COARSE, COARSE)), float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    at = model.bins(features)
    total = np.full(len(labels), model.intercept)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1 - chance), size)

    for _ in range(rounds):
        for table, cells in zip(model.tables, at):
            step = rate * shallow_tree(*sums(cells, BINS))
            table += step
            total += step[cells]
    crossed = {(i, j): (at[i] * COARSE // BINS) * COARSE + at[j] * COARSE // BINS for i, j in combinations(range(len(edges)), 2)}
    square = lambda cells: pair_tree(*(s.reshape(COARSE, COARSE) for s in sums(cells, COARSE**2)))
    model.pairs = sorted(crossed, key=lambda pair: -square(crossed[pair])[0])[:pairs]
    for _ in range(rounds // 3):
        for table, pair in zip(model.pair_tables, model.pairs):
            step = rate * square(crossed[pair])[1]
            table += step
            total += step.ravel()[crossed[pair]]
    return model


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
          most_rows: int = 30_000, seed: int = 11) -> AdditiveModel:
    """Fit the model on about `most_rows` labelled documents, drawn by a hash of their id.

    Rows without an id or label are left out. Only the features of the sample reach the driver.
    """
    known = labels.select(F.col(f"`{id}`").alias("_id"), F.col(f"`{label}`").cast("double").alias("_label")).dropna()
    share = min(1.0, most_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64(F.lit(seed), "_id"), F.lit(1_000_000)) < share * 1_000_000)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["_id"].cast(pa.string()), batch["_label"], pa.array(list(text_features(batch["text"])), pa.list_(pa.float64()))],
                                  names=["id", "label", "features"])

    texts = docs.select(F.col(f"`{id}`").alias("_id"), F.col(f"`{text}`").cast("string").alias("text"))
    rows = texts.join(sample, "_id").mapInArrow(measured, "id string, label double, features array<double>").toPandas()
    rows = rows.sort_values(["id", "label"])  # so that reruns add up in the same order
    features = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(features, rows["label"].to_numpy(float))


def quality_score(docs: DataFrame, model: AdditiveModel, text: str = "text") -> Column:
    """The score of each document, from 0 to 1; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(text_features(pa.array(texts, pa.string()))))

    return score(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")))


def with_quality(docs: DataFrame, model: AdditiveModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add the score as column `name`, which replaces an existing one."""
    return docs.withColumn(name, quality_score(docs, model, text))
