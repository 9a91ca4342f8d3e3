"""Corpus maintenance: upserting new versions of posts by document id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docclust.functions import text as tf

CORPUS_COLUMNS = (
    "id",
    "source",
    "file_name",
    "post_id",
    "post_type",
    "parent_id",
    "creation_date",
    "last_activity_date",
    "score",
    "owner_user_id",
    "title",
    "tags",
    "body",
)


def as_corpus_rows(posts: DataFrame, source: str) -> DataFrame:
    """Post rows in corpus layout with their document id and a ``source`` label."""
    with_id = posts if "id" in posts.columns else posts.withColumn("id", tf.doc_id("file_name", "post_id", "post_type"))
    return with_id.withColumn("source", F.lit(source)).select(*CORPUS_COLUMNS)


def upsert_latest(base: DataFrame, delta: DataFrame) -> DataFrame:
    """One row per id from ``base`` and ``delta`` (both in corpus layout): the newest version wins.

    Newest means the latest ``last_activity_date`` (null is oldest); on equal
    times a ``delta`` row beats a ``base`` row, and a hash of the row decides
    between equals. This is one partially
    aggregated ``max_by`` per id, so hot ids are combined before the shuffle,
    and applying the same delta twice gives the same table.
    """
    rows = base.unionByName(delta)
    order = F.struct(F.col("last_activity_date"), (F.col("source") == "delta").cast("int"), F.xxhash64(*CORPUS_COLUMNS))
    payload = F.struct(*[F.col(c) for c in CORPUS_COLUMNS])
    latest = rows.groupBy("id").agg(F.max_by(payload, order).alias("__r"))
    return latest.select("__r.*")
