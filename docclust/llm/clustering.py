"""k-means over integer vectors, where every comparison and every mean is exact.

A vector is nearer to centroid j than to centroid i if it lies beyond the plane
halfway between them, that is if ``normal . x > threshold`` for an integer normal
and threshold that depend on the two centroids alone. They are computed once a
round for every pair. A vector then takes part in a tournament: centroid 0 meets 1,
the winner meets 2, and so on. Each test is linear and removes one centroid; on the
plane itself the smaller number wins. Only the distance to the last winner is
computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docclust.llm.shared import saved


def whole_vectors(vectors: DataFrame, dimensions: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """``id, vector`` with ``floor(scale * x)`` of each component x, one row for each row that can be clustered.

    Left out are vectors that are missing, have another length, or hold a
    missing or non-finite component. Repeated rows stay. A component so large that
    distances might not fit into a long (2^27 after scaling, at 64 dimensions)
    fails the job.
    """
    largest = (2**60 / dimensions) ** 0.5
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    fits = F.forall(x, lambda v: F.abs(v * scale) < largest)
    checked = F.when(fits, x).otherwise(F.raise_error(F.lit("a vector has a component too large to cluster exactly")).cast("array<double>"))
    kept = vectors.filter((F.size(x) == dimensions) & finite)
    return kept.select(F.col(id_col).alias("id"), F.transform(checked, lambda v: F.floor(v * scale).cast("long")).alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The vectors of the ``k`` rows with the smallest SHA-256 of ``<seed>:<id>``, in that order; rows without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [r["vector"] for r in vectors.orderBy(order.asc_nulls_last(), "vector").select("vector").limit(k).collect()]


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals and thresholds such that ``normals[i, j] . x > thresholds[i, j]`` if x is nearer to centroid j than to i."""
    sizes = (centroids * centroids).sum(axis=1)
    return 2 * (centroids[None] - centroids[:, None]), sizes[None] - sizes[:, None]


def tournament(vectors: np.ndarray, normals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Number of the nearest centroid of each vector, the smaller one of equally near ones."""
    winner = np.zeros(len(vectors), np.int64)
    for other in range(1, len(normals)):
        side = np.einsum("ij,ij->i", vectors, normals[winner, other])
        winner[side > thresholds[winner, other]] = other
    return winner


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Componentwise ``floor(sum / count)`` over the vectors nearest to each centroid; one without vectors stays."""
    normals, thresholds = bisectors(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            x = _matrix(batch.column(0), centroids.shape[1])
            nearest = tournament(x, normals, thresholds)
            for number in np.unique(nearest):
                sums[number] += x[nearest == number].sum(axis=0)
            counts += np.bincount(nearest, minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some]), pa.array(list(sums[some]), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(add, "cluster long, n long, sums array<long>")
    by_place = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place")
    moved = centroids.copy()
    for cluster, place, total, n in by_place.agg(F.sum(F.col("part").cast("decimal(38,0)")), F.sum("n")).collect():
        moved[cluster, place] = int(total) // n
    return moved


def cluster(vectors: DataFrame, k: int, rounds: int, seed: int) -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid`` for every row of ``vectors`` (``id, vector``).

    Starts from ``first_centroids``, moves the centroids ``rounds`` times and
    assigns the vectors once more. ``distance`` is the squared Euclidean one;
    ``cluster_inertia`` and ``inertia`` are its sums over the cluster and over
    all rows. With fewer than ``k`` rows there are as many clusters as rows, and
    equal start vectors leave the larger number empty. Only centroids reach the
    driver; the normals take ``k * k`` vectors of memory in each task.
    """
    vectors = saved(vectors, "integer-vectors")
    start = first_centroids(vectors, k, seed)
    centroids = np.array(start, np.int64).reshape(len(start), len(start[0]) if start else 1)
    for _ in range(rounds if start else 0):
        moved = _next_centroids(vectors, centroids)
        if (moved == centroids).all():
            break
        centroids = moved
    normals, thresholds = bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), centroids.shape[1])
            nearest = tournament(x, normals, thresholds)
            distance = ((x - centroids[nearest]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    assigned = saved(vectors.select("id", "vector").mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clusters")
    sums = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    about = [(number, sums.get(number, 0), sum(sums.values()), centroid.tolist()) for number, centroid in enumerate(centroids)]
    table = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(table), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
