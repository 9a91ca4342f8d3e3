"""Table queries that compare documents with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docclust.operators import near_duplicates as nd
from docclust.plans.common import archive_vectors


def near_duplicate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of archived vectors within cosine distance 0.001, found by LSH and checked exactly."""
    return nd.near_duplicate_pairs(archive_vectors(spark, tables_dir))
