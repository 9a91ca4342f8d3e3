"""Synthetic 2-D point clusters: a labelled table of star-shaped groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ring offsets around a centre, in the order points are laid out: ring r adds
# r times each of these (dx, dy) pairs.
RING_OFFSETS = ((-1, 0), (1, 0), (0, 1), (0, -1), (1, 1), (-1, -1), (1, -1), (-1, 1))


def points_per_cluster(min_points: int) -> int:
    """A centre plus whole rings of eight: ``1 + 8 * ceil((min_points - 1) / 8)``."""
    return 1 + 8 * (-(-(max(min_points, 1) - 1) // 8))


def generate_point_clusters(spark: SparkSession, k: int, min_points: int = 25) -> DataFrame:
    """``point_id, cluster, x, y`` for ``k`` clusters centred at ``x = y = c * (min_points + 100)``.

    Rows are generated in parallel from ``spark.range``; the table's size is
    ``k * points_per_cluster(min_points)``.
    """
    per = points_per_cluster(min_points)
    dx = F.array(*[F.lit(o[0]) for o in RING_OFFSETS])
    dy = F.array(*[F.lit(o[1]) for o in RING_OFFSETS])
    ids = spark.range(k * per)
    cluster = F.floor(F.col("id") / per)
    j = F.col("id") % per
    ring = F.floor((j - 1) / 8) + 1
    slot = ((j - 1) % 8 + 1).cast("int")
    centre = cluster * (min_points + 100)
    x = F.when(j == 0, centre).otherwise(centre + ring * F.element_at(dx, slot))
    y = F.when(j == 0, centre).otherwise(centre + ring * F.element_at(dy, slot))
    return ids.select(
        F.col("id").alias("point_id"),
        cluster.cast("long").alias("cluster"),
        x.cast("long").alias("x"),
        y.cast("long").alias("y"),
    )
