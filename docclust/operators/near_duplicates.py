"""Near-duplicate vectors by random-hyperplane LSH, verified with the exact distance.

Equal vectors are collapsed first, so copies are compared once. Each distinct
non-zero vector gets a key per *band*, made of the signs of several random
projections; two vectors at angle t agree on one sign with probability
``1 - t/pi``. Vectors that share a key are candidates, and every candidate is
checked with the exact cosine distance, so no reported pair is wrong.

The number of signs per key grows with the logarithm of the number of vectors,
which keeps chance meetings in line with the input. The number of bands
follows from it, so that a pair at the distance limit is missed with
probability ``max_miss`` at most.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docclust.functions.vectors import cosine_distance, is_zero_vector
from docclust.operators.kernel import dense_matrix
from docclust.session import written

_SIGNS_AT_ONCE = 1 << 20


def band_layout(n_vectors: int, max_distance: float, max_miss: float = 0.001) -> tuple[int, int]:
    """Number of bands and of signs per band for ``n_vectors`` distinct vectors."""
    bits = 24 + 6 * max(0, math.ceil(math.log2(max(n_vectors, 1))) - 8)
    agree = (1 - math.acos(max(-1.0, 1 - max_distance)) / math.pi) ** bits
    bands = 1 if agree >= 1 else math.ceil(math.log(max_miss) / math.log1p(-agree))
    return bands, bits


def band_keys(vectors: np.ndarray, planes: np.ndarray, mix: np.ndarray) -> np.ndarray:
    """One key per vector and band, from the signs of its projections; ``mix`` has a number for each sign of a band.

    A bounded number of projections is held at a time, however many bands there are.
    """
    step = max(1, _SIGNS_AT_ONCE // len(planes))
    found = np.empty((len(vectors), len(planes) // len(mix)), np.int64)
    for start in range(0, len(vectors), step):
        signs = (vectors[start : start + step] @ planes.T >= 0).reshape(-1, found.shape[1], len(mix))
        found[start : start + step] = signs.astype(np.int64) @ mix
    return found


def _band_keys(dim: int, bands: int, bits: int, seed: int):
    random = np.random.default_rng(seed)
    planes = random.standard_normal((bands * bits, dim))
    mix = random.integers(-(2**63), 2**63, bits, dtype=np.int64)

    @F.arrow_udf("array<bigint>")
    def keys(features: pa.Array) -> pa.Array:
        found = band_keys(dense_matrix(features, dim), planes, mix)
        return pa.ListArray.from_arrays(np.arange(0, found.size + 1, bands, dtype=np.int32), pa.array(found.ravel()))

    return keys


def candidate_pairs(distinct: DataFrame, max_distance: float = 0.001, seed: int = 7) -> DataFrame:
    """Pairs ``a < b`` of keys of ``distinct`` (``key, f``, one row per vector) that share a band."""
    n, dim = distinct.agg(F.count("*"), F.max(F.size("f"))).first()
    bands, bits = band_layout(n, max_distance)
    keyed = written(distinct.select("key", F.posexplode(_band_keys(dim or 0, bands, bits, seed)(F.col("f"))).alias("band", "signs")), "band-keys")
    a, b = (keyed.select("band", "signs", F.col("key").alias(side)) for side in ("a", "b"))
    return a.join(b, ["band", "signs"]).filter("a < b").select("a", "b").distinct()


def near_duplicate_pairs(vectors: DataFrame, max_distance: float = 0.001, id_col: str = "id", features_col: str = "features", seed: int = 7) -> DataFrame:
    """Pairs ``id_a < id_b`` of non-zero vectors within ``max_distance``, with the least distance.

    Missing vectors take no part. An id with several vectors is compared by
    all of them, and never paired with itself.
    """
    f = F.col(features_col).cast("array<double>")
    key = F.struct(F.xxhash64("f").alias("x"), F.xxhash64(F.lit(1), "f").alias("y"))
    members = written(vectors.select(F.col(id_col).alias("id"), f.alias("f")).filter(~is_zero_vector("f")).withColumn("key", key), "vectors")
    distinct = written(members.groupBy("key").agg(F.first("f").alias("f"), F.count_distinct("id").alias("ids")), "distinct-vectors")
    copies = distinct.filter("ids > 1").select(F.col("key").alias("a"), F.col("key").alias("b"))
    vector = lambda side: distinct.select(F.col("key").alias(side), F.col("f").alias(f"f_{side}"))
    pairs = candidate_pairs(distinct.select("key", "f"), max_distance, seed).union(copies).join(vector("a"), "a").join(vector("b"), "b")
    close = pairs.select("a", "b", cosine_distance("f_a", "f_b").alias("distance")).filter(F.col("distance") <= F.lit(max_distance))
    ids = members.select("key", "id").distinct()
    named = close.join(ids.select(F.col("key").alias("a"), F.col("id").alias("x")), "a").join(ids.select(F.col("key").alias("b"), F.col("id").alias("y")), "b")
    once = named.filter(F.when(F.col("a") == F.col("b"), F.col("x") < F.col("y")).otherwise(F.col("x") != F.col("y")))
    return once.groupBy(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b")).agg(F.min("distance").alias("distance"))
