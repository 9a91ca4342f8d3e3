"""Cluster summaries: member lists, mean centroids, centroid shift and SSE."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docclust.operators.lloyd import default_tol

def _keys(df: DataFrame) -> list[str]:
    return ["run_id", "cluster_id"] if "run_id" in df.columns else ["cluster_id"]


def cluster_members(assignments: DataFrame, id_col: str = "id") -> DataFrame:
    """Per cluster with members: ``n_members`` and ``member_ids`` in code point order.

    This puts a whole cluster in one row, so it is an export, not a step of
    the loop.
    """
    keys = _keys(assignments)
    return assignments.groupBy(*keys).agg(
        F.count("*").alias("n_members"),
        F.sort_array(F.collect_list(id_col)).alias("member_ids"),
    )


def update_centroids(members: DataFrame, features_col: str = "features") -> DataFrame:
    """Element-wise mean of each cluster's raw member vectors: ``n_members, centroid``.

    ``members`` holds ``cluster_id`` (and optionally ``run_id``) with the
    member's features; a missing vector counts as all zeros. Partial
    aggregation keeps the shuffle at one row per cluster and task.
    """
    keys = _keys(members)
    f = F.col(features_col).cast("array<double>")
    dim = members.select(F.max(F.size(f))).first()[0] or 0
    filled = F.coalesce(f, F.array_repeat(F.lit(0.0), F.lit(dim)))
    exploded = members.select(*keys, F.posexplode(filled).alias("pos", "v"))
    means = exploded.groupBy(*keys, "pos").agg(F.avg("v").alias("v"), F.count("*").alias("n"))
    return means.groupBy(*keys).agg(
        F.max("n").alias("n_members"),
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "v"))), lambda x: x["v"]).alias("centroid"),
    )


def centroid_shift(before: DataFrame, after: DataFrame, tol: float | None = None) -> DataFrame:
    """Per run: cluster counts before and after, the largest coordinate move, and convergence.

    Converged means the same cluster ids on both sides and no move above
    ``tol`` (by default 0.01 for 49 or more coordinates, else 1e-12).
    """
    b = before if "run_id" in before.columns else before.withColumn("run_id", F.lit(0).cast("long"))
    a = after if "run_id" in after.columns else after.withColumn("run_id", F.lit(0).cast("long"))
    b = b.select("run_id", "cluster_id", F.col("centroid").cast("array<double>").alias("cb"))
    a = a.select("run_id", "cluster_id", F.col("centroid").cast("array<double>").alias("ca"))
    dim = b.select(F.max(F.size("cb"))).first()[0] or 0
    limit = default_tol(dim) if tol is None else tol
    joined = b.join(a, ["run_id", "cluster_id"], "full_outer")
    move = F.array_max(F.zip_with("cb", "ca", lambda x, y: F.abs(x - y)))
    per_run = joined.groupBy("run_id").agg(
        F.count("cb").cast("int").alias("n_before"),
        F.count("ca").cast("int").alias("n_after"),
        F.max(F.when(F.col("cb").isNotNull() & F.col("ca").isNotNull(), move)).alias("max_shift"),
        F.bool_and(F.col("cb").isNotNull() & F.col("ca").isNotNull()).alias("same_ids"),
    )
    return per_run.select(
        "run_id",
        "n_before",
        "n_after",
        "max_shift",
        (F.col("same_ids") & F.coalesce(F.col("max_shift") <= F.lit(limit), F.lit(False))).alias("converged"),
    )


def clustering_sse(assignments: DataFrame) -> DataFrame:
    """Per run: rows, the sum of squared defined distances, and rows with no distance."""
    a = assignments if "run_id" in assignments.columns else assignments.withColumn("run_id", F.lit(0).cast("long"))
    return a.groupBy("run_id").agg(
        F.count("*").alias("n_docs"),
        F.coalesce(F.sum(F.col("distance") * F.col("distance")), F.lit(0.0)).alias("sse"),
        F.count_if(F.col("distance").isNull()).alias("n_undefined"),
    )
