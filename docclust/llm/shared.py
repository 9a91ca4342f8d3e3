"""Helpers that several operators share: scratch tables, label samples, score curves and word splitting.

A *word* is a run of characters other than the six ASCII blanks (space, tab,
line feed, vertical tab, form feed, carriage return). That is exactly how
``bytes.split()`` cuts, so tasks split encoded text; SQL uses ``WORD``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docclust.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return the written table.

    Cuts the lineage: what is costly runs once, and a lost executor takes no
    part of the result with it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text, with a missing one as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def id_bucket(id_col: str, buckets: int) -> Column:
    """``crc32`` of the id written as text, modulo ``buckets``: a stable split into folds."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % buckets


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int) -> DataFrame:
    """At most ``per_class`` whole texts for each value 0 and 1 of ``label``: columns ``text, label``.

    The ids are drawn by hash from ``labels`` alone, so the corpus is read
    once and only the drawn rows leave the scan. Texts longer than
    ``max_chars`` are left out, which bounds the sample's memory by
    ``2 * per_class * max_chars`` characters.
    """
    drawn = [
        labels.filter(F.col(label) == value)
        .select("doc_id", F.lit(value).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(per_class)
        for value in (0, 1)
    ]
    ids = drawn[0].unionByName(drawn[1])
    texts = docs.select("doc_id", text_of().alias("text")).filter(F.length("text") <= max_chars)
    return texts.join(ids, "doc_id").select("text", "label")


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the weighted logistic regression of ``y`` on ``x`` (Newton steps, light ridge)."""
    scale = float(np.std(x)) or 1.0
    rows = np.stack([x / scale, np.ones(len(x))], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - 1e-3 * beta
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / scale), float(beta[1])
