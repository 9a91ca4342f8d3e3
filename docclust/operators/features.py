"""The feature chain: tokens, stop words, hashed term counts and TF-IDF weights.

Text is tokenized and hashed with built-in expressions; term counts are
formed per Arrow batch. Fitting the weights is one aggregation whose shuffle
carries at most ``num_features + 1`` rows per task after partial aggregation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docclust.functions import text as tf
from docclust.functions import vectors as vf
from docclust.session import written

HASHERS = ("sql", "ml")

IDF_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.IntegerType(), False),
        T.StructField("doc_freq", T.LongType(), False),
        T.StructField("n_docs", T.LongType(), False),
        T.StructField("idf", T.DoubleType(), False),
    ]
)


def with_tokens(df: DataFrame, content_col: str = "content", tokens_col: str = "tokens") -> DataFrame:
    """Add the lower-cased token list of ``content_col``.

    The split is its own projection, so the optimizer keeps it apart (it is
    not cheap to repeat) and whole-stage code generation evaluates it once.
    """
    split = f"__{tokens_col}_split"
    out = df.withColumn(split, tf.split_tokens(content_col))
    return out.withColumn(tokens_col, tf.fix_blank_tokens(split, content_col)).drop(split)


def with_words(df: DataFrame, tokens_col: str = "tokens", words_col: str = "words", stop_words: list[str] | None = None) -> DataFrame:
    """Add ``words``: the tokens without stop words."""
    return df.withColumn(words_col, tf.remove_stop_words(tokens_col, stop_words))


def hashing_tf(
    df: DataFrame,
    words_col: str = "words",
    counts_col: str = "counts",
    num_features: int = 50,
    hasher: str = "sql",
) -> DataFrame:
    """Add raw term counts per hash bucket as a dense double array.

    ``hasher="sql"`` buckets by ``pmod(hash(word), n)`` (the pre-3.0 HashingTF
    behaviour); ``hasher="ml"`` uses today's ``pyspark.ml.feature.HashingTF``.
    """
    if hasher == "sql":
        return df.withColumn(counts_col, vf.bucket_counts(vf.hash_buckets(words_col, num_features), num_features))
    if hasher == "ml":
        from pyspark.ml.feature import HashingTF
        from pyspark.ml.functions import vector_to_array

        tmp = f"__{counts_col}_vec"
        out = HashingTF(inputCol=words_col, outputCol=tmp, numFeatures=num_features).transform(df)
        return out.withColumn(counts_col, vector_to_array(F.col(tmp), "float64")).drop(tmp)
    raise ValueError(f"hasher must be one of {HASHERS}, got {hasher!r}")


def _nonzero_positions(counts: Column) -> Column:
    positions = F.transform(counts, lambda c, i: F.when(c > 0, i).otherwise(F.lit(-1)))
    return F.filter(positions, lambda i: i >= 0)


def fit_idf(tf_df: DataFrame, counts_col: str = "counts", num_features: int | None = None, buckets_col: str | None = None) -> DataFrame:
    """Per-bucket inverse document frequency ``ln((n_docs + 1) / (doc_freq + 1))``.

    Every row counts as a document, also rows without words. One pass: each
    row contributes a marker row and one row per bucket it uses, so document
    frequencies and the document count come out of the same aggregate.
    Returns one row per bucket ``0 .. num_features - 1``. With ``buckets_col``,
    the buckets of each row's words are read instead of its counts.
    """
    used = F.coalesce(buckets_col, F.array().cast("array<int>")) if buckets_col else _nonzero_positions(F.col(counts_col))
    marked = tf_df.select(F.explode(F.array_union(F.array(F.lit(-1)), used)).alias("bucket"))
    agg = marked.groupBy("bucket").count()
    counts = {r["bucket"]: r["count"] for r in agg.collect()}
    n_docs = int(counts.pop(-1, 0))
    if num_features is None:
        width = tf_df.select(F.max(F.size(counts_col))).first()[0]
        num_features = int(width or 0)
    rows = []
    for b in range(num_features):
        df_b = int(counts.get(b, 0))
        rows.append((b, df_b, n_docs, math.log((n_docs + 1.0) / (df_b + 1.0))))
    return tf_df.sparkSession.createDataFrame(rows, IDF_SCHEMA)


def idf_weights(idf: DataFrame) -> list[float]:
    """The weights of an idf table as a list indexed by bucket (a small collect)."""
    rows = idf.select("bucket", "idf").collect()
    weights = [0.0] * len(rows)
    for r in rows:
        weights[r["bucket"]] = float(r["idf"])
    return weights


def apply_idf(tf_df: DataFrame, idf: DataFrame | list[float], counts_col: str = "counts", features_col: str = "features") -> DataFrame:
    """Multiply term counts by bucket weights: ``features[b] = counts[b] * idf[b]``."""
    weights = idf_weights(idf) if isinstance(idf, DataFrame) else list(idf)
    w = F.array(*[F.lit(float(x)) for x in weights])
    return tf_df.withColumn(features_col, F.zip_with(F.col(counts_col), w, lambda c, x: c * x))


@dataclass
class FeatureModel:
    """Fitted bucket weights plus the settings needed to vectorize new text."""

    num_features: int
    hasher: str
    weights: list[float]
    idf: DataFrame

    def counts(self, df: DataFrame, content_col: str = "content") -> DataFrame:
        out = with_words(with_tokens(df, content_col))
        return hashing_tf(out, num_features=self.num_features, hasher=self.hasher)

    def transform(self, df: DataFrame, content_col: str = "content", keep: tuple[str, ...] = ()) -> DataFrame:
        """Vectorize ``content_col`` with the fitted weights (no refit)."""
        cols = [c for c in df.columns if c != content_col] if not keep else list(keep)
        out = apply_idf(self.counts(df, content_col), self.weights)
        return out.select(*cols, "features")


def vectorize(
    docs: DataFrame,
    content_col: str = "content",
    num_features: int = 50,
    hasher: str = "sql",
    cache: bool = False,
) -> tuple[DataFrame, FeatureModel]:
    """The whole chain: tokens, stop words, counts, weights fitted on all rows, TF-IDF.

    Returns the vectors (every column of ``docs`` but the content, plus
    ``features``) and the fitted model. The text is read and tokenized once:
    term counts are written to a scratch table while the weights are fitted,
    and the vectors are lazy products of the two. With ``cache`` the vectors
    are cached; until then, only the buckets of each row's words are, which
    take far less room than counts for many buckets.
    """
    keep = [c for c in docs.columns if c != content_col]
    words = with_words(with_tokens(docs, content_col))
    if cache and hasher == "sql":
        buckets = words.select(*keep, vf.hash_buckets("words", num_features).alias("buckets")).persist(StorageLevel.MEMORY_AND_DISK)
        idf = fit_idf(buckets, num_features=num_features, buckets_col="buckets")
        model = FeatureModel(num_features, hasher, idf_weights(idf), idf)
        vectors = buckets.select(*keep, vf.bucket_counts("buckets", num_features, model.weights).alias("features"))
        return _cached_from(buckets, vectors), model
    counts = hashing_tf(words, num_features=num_features, hasher=hasher).select(*keep, "counts")
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK) if cache else written(counts, "term-counts")
    idf = fit_idf(counts, num_features=num_features)
    model = FeatureModel(num_features, hasher, idf_weights(idf), idf)
    vectors = apply_idf(counts, model.weights).select(*keep, "features")
    return _cached_from(counts, vectors) if cache else vectors, model


def _cached_from(source: DataFrame, vectors: DataFrame) -> DataFrame:
    """``vectors``, cached; the cached ``source`` that they are made from is released."""
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    vectors.count()
    source.unpersist()
    return vectors


def token_statistics(words_df: DataFrame, words_col: str = "words", num_features: int = 50) -> DataFrame:
    """Per distinct word: its bucket, how many rows use it and its total count.

    Each row emits one entry per word occurrence and one per distinct word in
    a single generator, so one partially aggregated shuffle yields both counts.
    """
    words = F.col(words_col)
    entries = F.concat(
        F.transform(words, lambda w: F.struct(w.alias("token"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
        F.transform(F.array_distinct(words), lambda w: F.struct(w.alias("token"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))),
    )
    exploded = words_df.select(F.inline(entries))
    return exploded.groupBy("token").agg(
        F.sum("doc").cast("long").alias("doc_freq"),
        F.sum("occ").cast("long").alias("n_occurrences"),
    ).select(
        "token",
        F.pmod(F.hash("token"), F.lit(num_features)).cast("int").alias("bucket"),
        "doc_freq",
        "n_occurrences",
    )


def bucket_collisions(token_stats: DataFrame, num_features: int = 50) -> DataFrame:
    """Per bucket: distinct words in it, their occurrences and the most frequent word."""
    spark = token_stats.sparkSession
    per_bucket = token_stats.groupBy("bucket").agg(
        F.count("*").alias("n_tokens"),
        F.sum("n_occurrences").alias("n_occurrences"),
        F.min_by(F.col("token"), F.struct(-F.col("n_occurrences"), F.col("token"))).alias("top_token"),
    )
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    return buckets.join(per_bucket, "bucket", "left").select(
        "bucket",
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce("n_occurrences", F.lit(0)).cast("long").alias("n_occurrences"),
        "top_token",
    )
