"""Term counts of every post, kept current as months of new posts come in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docclust.functions import text as tf
from docclust.operators import features as feat

STORED_COLUMNS = ("id", "last_activity_date", "strength", "counts")


def newest_bodies(posts: DataFrame, strength: int) -> DataFrame:
    """``id, last_activity_date, strength, body`` of each id's newest row; of equally new ones, the greatest body.

    A missing time is the oldest, and a missing body counts as empty.
    """
    newest = F.max(F.struct("last_activity_date", F.coalesce("body", F.lit("")).alias("body"))).alias("newest")
    return posts.groupBy("id").agg(newest).select("id", "newest.last_activity_date", F.lit(strength).alias("strength"), "newest.body")


def counted(posts: DataFrame, num_features: int = 50) -> DataFrame:
    """The stored form of ``newest_bodies``: bucket counts in place of the text."""
    words = feat.with_words(feat.with_tokens(posts.withColumn("content", tf.strip_tags("body"))))
    return feat.hashing_tf(words, num_features=num_features).select(*STORED_COLUMNS)


def changed_posts(stored: DataFrame, posts: DataFrame) -> DataFrame:
    """Those of ``posts`` (from ``newest_bodies``) that are new or replace a stored row.

    The later time wins, then the higher strength. Rows taken in before are
    equal in both and change nothing. Stored counts are not read for this.
    """
    age = F.struct("last_activity_date", "strength")
    known = stored.select("id", age.alias("stored_age"))
    return posts.join(known, "id", "left").filter(F.col("stored_age").isNull() | (age > F.col("stored_age"))).drop("stored_age")
