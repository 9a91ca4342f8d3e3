"""Text quality by compression: does a text pack better beside good or beside bad texts?

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text is cut into windows, each window is compressed with
either dictionary, and the difference of the two compressed sizes per byte of
text becomes a probability through a logistic curve fitted on further labelled
texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docclust.llm.shared import fit_curve, labelled_sample

_WINDOW = 512
_LEVEL = 3
_DICTIONARY = 112_640


def size_differences(texts: list[str], good: bytes, bad: bytes) -> np.ndarray:
    """Bytes saved per byte of text by the good dictionary over the bad one; 0 for an empty text."""
    packers = []
    for data in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(data)
        dictionary.precompute_compress(level=_LEVEL)
        packers.append(zstandard.ZstdCompressor(level=_LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False).compress)
    out = np.zeros(len(texts))
    for row, text in enumerate(texts):
        raw = text.encode()
        windows = [raw[i : i + _WINDOW] for i in range(0, len(raw), _WINDOW)]
        with_good, with_bad = (sum(len(pack(w)) for w in windows) for pack in packers)
        out[row] = (with_bad - with_good) / max(1, len(raw))
    return out


def dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    samples = [raw[i : i + 1000] for raw in (t.encode() for t in texts) for i in range(0, len(raw), 1000)]
    try:
        return zstandard.train_dictionary(_DICTIONARY, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:_DICTIONARY]


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries of at most 110 KB each and the curve that turns a size difference into a score."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability that a text is good, from 0 to 1. A missing text counts as empty."""
        good, bad, slope, intercept = self.good, self.bad, self.slope, self.intercept

        def of(texts: pd.Series) -> pd.Series:
            at = slope * size_differences(list(texts), good, bad) + intercept
            return pd.Series(1 / (1 + np.exp(-np.clip(at, -30, 30))))

        return F.pandas_udf(of, "double")(F.coalesce(text, F.lit("")))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000, max_chars: int = 20_000) -> QualityModel:
    """Fit on at most ``per_class`` good and bad texts of up to ``max_chars`` characters.

    ``labels`` holds ``doc_id, quality``. Half of the texts fill the
    dictionaries and the rest fit the curve, weighted back to the shares that
    good and bad have among all labels. The only text of a class is halved for
    that. With a class missing, every text scores the share of good labels (0.5
    without any label).
    """
    share = labels.filter("quality in (0, 1)").agg(F.avg("quality")).first()[0]
    rows = labelled_sample(docs, labels, "quality", per_class, max_chars).collect()
    texts = [sorted(r["text"] for r in rows if r["label"] == value) for value in (0, 1)]
    if not all(texts):
        share = min(max(0.5 if share is None else share, 1e-6), 1 - 1e-6)
        return QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    texts = [part if len(part) > 1 else [part[0][: len(part[0]) // 2], part[0][len(part[0]) // 2 :]] for part in texts]
    bad, good = (dictionary(part[::2]) for part in texts)
    rest = [part[1::2] for part in texts]
    y = np.repeat([0.0, 1.0], [len(part) for part in rest])
    weight = np.where(y > 0, share / len(rest[1]), (1 - share) / len(rest[0])) * len(y)
    return QualityModel(good, bad, *fit_curve(size_differences(rest[0] + rest[1], good, bad), y, weight))
