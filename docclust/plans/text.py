"""Table queries of the feature chain over the post dump rows.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame
(fitting bucket weights runs one aggregation job first where needed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docclust.functions import text as tf
from docclust.functions import vectors as vf
from docclust.operators import features as feat
from docclust.plans.common import document_vectors, post_docs, post_vectors, table
from docclust.session import materialize, written


def _words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.with_words(feat.with_tokens(post_docs(spark, tables_dir)))


def doc_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump row with its corpus-wide id ``<stem>--<Id>--<PostTypeId>``."""
    posts = table(spark, tables_dir, "post_rows")
    return posts.select("file_name", "post_id", "post_type", tf.doc_id("file_name", "post_id", "post_type").alias("id"))


def strip_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post bodies with markup removed, one row per dump row."""
    return post_docs(spark, tables_dir)


def tokenize_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case tokens of each cleaned post body."""
    return feat.with_tokens(post_docs(spark, tables_dir)).select("id", "tokens")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each post without English stop words."""
    return _words(spark, tables_dir).select("id", "words")


def hashing_tf_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts in 50 buckets with the SQL (pre-3.0) Murmur3 hashing."""
    return feat.hashing_tf(_words(spark, tables_dir), hasher="sql").select("id", "counts")


def hashing_tf_ml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts in 50 buckets with today's ML HashingTF hashing."""
    return feat.hashing_tf(_words(spark, tables_dir), hasher="ml").select("id", "counts")


def fit_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket weights fitted over every post row."""
    tf_df = feat.hashing_tf(_words(spark, tables_dir))
    return feat.fit_idf(tf_df, num_features=50)


def apply_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense TF-IDF vectors: counts times the fitted bucket weights."""
    tf_df = written(feat.hashing_tf(_words(spark, tables_dir)).select("id", "counts"), "term-counts")
    idf = feat.fit_idf(tf_df, num_features=50)
    return feat.apply_idf(tf_df, idf).select("id", "features")


def vectorize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain from dump rows to 50-bucket TF-IDF vectors."""
    return post_vectors(spark, tables_dir, cache=False)[0]


def vectorize_posts_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chain with 1024 buckets."""
    return post_vectors(spark, tables_dir, 1024, cache=False)[0]


def vectorize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chain over the shared documents table (text already clean)."""
    return document_vectors(spark, tables_dir, cache=False)[0]


def token_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary: per word its bucket, document frequency and occurrences."""
    return feat.token_statistics(_words(spark, tables_dir))


def bucket_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket: how many distinct words share it and which is most frequent."""
    return feat.bucket_collisions(token_document_frequency(spark, tables_dir))


def undefined_distance_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose vector is all zeros, with token counts and the reason."""
    counted = feat.hashing_tf(_words(spark, tables_dir))
    tf_df = written(counted.select("id", F.size("tokens").alias("n_tokens"), F.size("words").alias("n_words"), "counts"), "term-counts")
    model = feat.fit_idf(tf_df, num_features=50)
    vec = feat.apply_idf(tf_df, model)
    zero = vec.filter(vf.is_zero_vector("features"))
    return zero.select(
        "id",
        "n_tokens",
        "n_words",
        F.when(F.col("n_words") == 0, "no_words").otherwise("zero_weight_buckets").alias("reason"),
    )


def _digest(c):
    """SHA-256 of the UTF-8 text: equal digests stand for equal texts (a collision needs about 2^128 texts)."""
    return F.sha2(c, 256)


def duplicate_doc_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids held by more than one dump row, with file and body variety.

    Bodies are compared by digest, so the shuffle carries 32 bytes per row
    instead of the text.
    """
    posts = table(spark, tables_dir, "post_rows").select(
        tf.doc_id("file_name", "post_id", "post_type").alias("id"), "file_name", _digest(F.col("body")).alias("body_key")
    )
    per_id = posts.groupBy("id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("file_name").alias("n_files"),
        (F.count_distinct("body_key") + F.max(F.col("body_key").isNull().cast("int"))).alias("n_bodies"),
    )
    return per_id.filter(F.col("n_rows") > 1).select("id", "n_rows", "n_files", F.col("n_bodies").cast("long"))


def exact_duplicate_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of distinct ids sharing one exact cleaned content.

    Contents are keyed by digest, so only digests and ids are shuffled; the
    distinct (digest, id) pairs are checkpointed, so the text is read once,
    and the group statistics are a partial aggregate per digest. Joining them
    back is keyed by a possibly hot digest (such as that of the empty
    content), which adaptive execution splits as a skewed join.
    """
    pairs = materialize(post_docs(spark, tables_dir).select(_digest(F.col("content")).alias("key"), "id").distinct())
    groups = pairs.groupBy("key").agg(F.min("id").alias("group_id"), F.count("*").alias("group_size")).filter(F.col("group_size") >= 2)
    return pairs.join(groups, "key").select("id", "group_id", "group_size")


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct words per site (HyperLogLog++, 1% relative error)."""
    words = _words(spark, tables_dir).select(tf.site_of("id").alias("site"), F.explode_outer("words").alias("w"))
    return words.groupBy("site").agg(F.approx_count_distinct("w", 0.01).cast("double").alias("n_distinct"))
