"""Nearest-centroid assignment and distances to centroids.

Centroids are few compared with the vectors: one per seed. They are collected
and sent to the tasks with the function that scores a batch of vectors, so no
vector is joined or shuffled. The Lloyd loop uses the same kernel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docclust.operators import kernel


def _centroid_rows(centroids: DataFrame) -> list[tuple[int, list[float]]]:
    rows = centroids.select("cluster_id", F.col("centroid").cast("array<double>").alias("c")).orderBy("cluster_id").collect()
    return [(int(r["cluster_id"]), [float(x) for x in r["c"]]) for r in rows]


def dedupe_centroids(rows: list[tuple[int, list[float]]], tie_break: str) -> list[tuple[int, list[float]]]:
    """Identical centroids count once, under the lowest (``first``) or highest (``last``) id."""
    keep: dict[tuple, tuple[int, list[float]]] = {}
    for cid, c in sorted(rows):
        key = tuple(c)
        if key not in keep or tie_break == "last":
            keep[key] = (cid, c)
    return sorted(keep.values())


def _arrays(rows: list[tuple[int, list[float]]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([cid for cid, _ in rows], np.int32), np.array([c for _, c in rows], np.float64).reshape(len(rows), -1)


def _distances(features: Column, rows: list[tuple[int, list[float]]]) -> Column:
    """Array of (cluster_id, distance) to every centroid; the distance is null for a zero norm."""
    ids, C = _arrays(rows)

    @F.arrow_udf("array<struct<cluster_id:int,distance:double>>")
    def to_all(f: pa.Array) -> pa.Array:
        X = kernel.dense_matrix(f, C.shape[1])
        d = kernel.cosine_matrix(X, np.sqrt((X * X).sum(axis=1)), C).ravel()
        items = pa.StructArray.from_arrays([pa.array(np.tile(ids, len(X))), pa.array(d, mask=np.isnan(d))], names=["cluster_id", "distance"])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(X) + 1, dtype=np.int32) * len(ids)), items)

    return to_all(features.cast("array<double>"))


def cosine_distances(vectors: DataFrame, centroids: DataFrame, id_col: str = "id", features_col: str = "features") -> DataFrame:
    """Every vector against every centroid: ``<id_col>, cluster_id, distance`` (null for a zero norm)."""
    return vectors.select(id_col, F.inline(_distances(F.col(features_col), _centroid_rows(centroids))))


def nearest_centroid(features: Column, rows: list[tuple[int, list[float]]], tie_break: str = "first") -> Column:
    """Struct ``(cluster_id, distance)`` of the nearest of ``rows`` (already de-duplicated).

    Undefined distances rank after defined ones; ties go to the lowest or
    highest cluster id; with no defined distance the lowest id wins and the
    distance is null.
    """
    ids, C = _arrays(rows)

    @F.arrow_udf("struct<cluster_id:int,distance:double>")
    def nearest(f: pa.Array) -> pa.Array:
        X = kernel.dense_matrix(f, C.shape[1])
        pos, best = kernel.nearest(X, np.sqrt((X * X).sum(axis=1)), C, tie_break)
        return pa.StructArray.from_arrays([pa.array(ids[pos]), pa.array(best, mask=np.isnan(best))], names=["cluster_id", "distance"])

    return nearest(features.cast("array<double>"))


def assign_clusters(
    vectors: DataFrame,
    centroids: DataFrame,
    tie_break: str = "first",
    id_col: str = "id",
    features_col: str = "features",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Nearest centroid of every vector by cosine distance: ``<id_col>, cluster_id, distance``."""
    if tie_break not in ("first", "last"):
        raise ValueError("tie_break must be 'first' or 'last'")
    rows = dedupe_centroids(_centroid_rows(centroids), tie_break)
    if not rows:
        raise ValueError("no centroids to assign to")
    best = nearest_centroid(F.col(features_col), rows, tie_break)
    return vectors.select(id_col, *keep, best.alias("__b")).select(id_col, *keep, "__b.cluster_id", "__b.distance")


def assignment_margins(members: DataFrame, centroids: DataFrame, id_col: str = "id", features_col: str = "features") -> DataFrame:
    """Distance to the assigned centroid (``best``) and to the nearest other one (``second``).

    ``members`` holds ``<id_col>, cluster_id`` and the vector; ``centroids``
    are the ones the assignment used. ``margin = second - best``; both are
    null when undefined, and ``second`` only counts defined distances.
    """
    scored = members.select(id_col, "cluster_id", _distances(F.col(features_col), _centroid_rows(centroids)).alias("__d"))
    mine = F.filter(F.col("__d"), lambda x: x["cluster_id"] == F.col("cluster_id"))
    others = F.filter(F.col("__d"), lambda x: (x["cluster_id"] != F.col("cluster_id")) & x["distance"].isNotNull())
    out = scored.select(
        id_col,
        "cluster_id",
        F.get(mine, 0)["distance"].alias("best"),
        F.array_min(F.transform(others, lambda x: x["distance"])).alias("second"),
    )
    return out.withColumn("margin", F.col("second") - F.col("best"))
