"""Vector column expressions: hash buckets, bucket counts, dot products and cosine distance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_buckets(words: str | Column, num_features: int = 50) -> Column:
    """Bucket of every word: ``pmod(hash(word), num_features)``.

    Spark SQL's ``hash`` is 32-bit Murmur3 with seed 42 over the UTF-8 bytes,
    mixing each trailing byte as a sign-extended word; this is the hashing
    that HashingTF used before Spark 3.0.
    """
    return F.transform(_col(words), lambda w: F.pmod(F.hash(w), F.lit(num_features)))


def _counts_udf(num_features: int, weights: list[float] | None):
    @F.arrow_udf("array<double>")
    def bucket_counts_arrow(buckets: pa.Array) -> pa.Array:
        rows = len(buckets)
        values = pc.list_flatten(buckets).to_numpy(zero_copy_only=False).astype(np.int64)
        parents = pc.list_parent_indices(buckets).to_numpy(zero_copy_only=False).astype(np.int64)
        counts = np.bincount(parents * num_features + values, minlength=rows * num_features)
        counts = counts.astype(np.float64).reshape(rows, num_features)
        if weights is not None:
            counts *= np.asarray(weights)
        offsets = np.arange(0, rows * num_features + 1, num_features, dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(counts.ravel()))

    return bucket_counts_arrow


def bucket_counts(buckets: str | Column, num_features: int = 50, weights: list[float] | None = None) -> Column:
    """Dense term counts: element b is how many entries of ``buckets`` equal b, times ``weights[b]`` if there are weights.

    Runs as an Arrow-batched UDF: one ``bincount`` per batch, no per-row
    Python. A null list counts as empty.
    """
    return _counts_udf(int(num_features), weights)(F.coalesce(_col(buckets), F.array().cast("array<int>")))


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two equally long double arrays."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a: str | Column) -> Column:
    """Euclidean norm of a double array."""
    return F.sqrt(F.aggregate(_col(a), F.lit(0.0), lambda acc, v: acc + v * v))


def cosine_distance(a: str | Column, b: str | Column, norm_a: Column | None = None, norm_b: Column | None = None) -> Column:
    """``1 - a.b / (|a| |b|)``; null when either norm is 0 or a vector is missing.

    Precomputed norms may be passed to avoid recomputing them per pair.
    """
    na = norm(a) if norm_a is None else norm_a
    nb = norm(b) if norm_b is None else norm_b
    return F.lit(1.0) - F.try_divide(dot(a, b), F.when((na * nb) != 0, na * nb))


def is_zero_vector(a: str | Column) -> Column:
    """True when every element is 0 (or the array is empty)."""
    return F.forall(_col(a), lambda v: v == 0)
