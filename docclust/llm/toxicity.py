"""Toxicity by logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal keeps a learning rate for every weight and sets weights that
carry too little evidence to exactly zero. Of the 2^20 possible features, some
hundred weights stay, small enough to send to every task. A logistic curve,
fitted on labelled texts that the weights have not seen, turns their sum into a
probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docclust.llm.shared import fit_curve, labelled_sample

_BITS = 20
_WORD = re.compile(r"\w+")
_WORDS_AT_ONCE = 1 << 17


class WordHashes(dict):
    """Remembers the hash of each word seen; starts afresh when it holds too many."""

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def features(text: str, hashes: WordHashes) -> np.ndarray:
    """Distinct hashed features of a text: its words, pairs of neighbours, and pairs with one word skipped."""
    words = _WORD.findall(text.lower())
    found = []
    for start in range(0, len(words), _WORDS_AT_ONCE):
        part = words[start : start + _WORDS_AT_ONCE + 2]
        one = np.fromiter(map(hashes.__getitem__, part), np.uint64, len(part))
        both = np.concatenate([one, one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:], one[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + one[2:]])
        found.append(np.unique(both * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - _BITS)).astype(np.int64))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def train_ftrl(rows: list[np.ndarray], labels: np.ndarray, passes: int = 3, rate: float = 1.0, l1: float = 4.0, l2: float = 1.0) -> np.ndarray:
    """Weights of all features after ``passes`` over the rows."""
    size = (1 << _BITS) + 1  # the last place is the intercept
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        over = np.maximum(np.abs(z[at]) - l1, 0)
        return -np.sign(z[at]) * over / ((1 + np.sqrt(n[at])) / rate + l2)

    for _ in range(passes):
        for row, label in zip(rows, labels):
            at = np.append(row, size - 1)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / rate * w
            n[at] += error * error
    return weights(slice(None))[:-1]


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero weights (at most 2^20) by feature, and the curve that turns their sum into a score."""

    at: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic, from 0 to 1. A missing text counts as empty."""
        at, weights, slope, intercept = self.at, self.weights, self.slope, self.intercept

        def of(texts: pd.Series) -> pd.Series:
            dense, hashes = np.zeros(1 << _BITS), WordHashes()
            dense[at] = weights
            total = slope * np.array([dense[features(t, hashes)].sum() for t in texts]) + intercept
            return pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return F.pandas_udf(of, "double")(F.coalesce(text, F.lit("")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4000, max_chars: int = 20_000) -> ToxicityModel:
    """Fit on at most ``per_class`` toxic and harmless texts of up to ``max_chars`` characters.

    ``labels`` holds ``doc_id, toxic``. The sample is small enough for one
    task. Three quarters of it train the weights, the rest fits the curve, as
    if toxic and harmless texts were equally common. With a class missing,
    every text scores 0.5.
    """

    def train(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["order", "text"])
        hashes = WordHashes()
        rows, label = [features(t, hashes).astype(np.int32) for t in sample["text"]], sample["label"].to_numpy(float)
        mine = np.arange(len(rows)) % 4 > 0
        weights, slope, intercept = np.zeros(1 << _BITS), 0.0, 0.0
        if min(label[mine].sum(), (1 - label[mine]).sum(), label[~mine].sum(), (1 - label[~mine]).sum()) > 0:
            weights = train_ftrl([r for r, m in zip(rows, mine) if m], label[mine])
            y = label[~mine]
            sums = np.array([weights[r].sum() for r, m in zip(rows, mine) if not m])
            slope, intercept = fit_curve(sums, y, np.where(y > 0, 0.5 / y.sum(), 0.5 / (1 - y).sum()) * len(y))
        at = np.flatnonzero(weights)
        return pd.DataFrame({"feature": np.append(at, [-1, -2]), "weight": np.append(weights[at], [slope, intercept])})

    sample = labelled_sample(docs, labels, "toxic", per_class, max_chars).withColumn("order", F.xxhash64("text"))
    trained = sample.groupBy().applyInPandas(train, "feature long, weight double").toPandas().set_index("feature")["weight"]
    weights = trained[trained.index >= 0]
    return ToxicityModel(weights.index.to_numpy(), weights.to_numpy(), float(trained.get(-1, 0.0)), float(trained.get(-2, 0.0)))
