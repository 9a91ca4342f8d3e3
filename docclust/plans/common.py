"""Shared building blocks of the table queries: loaders, corpora and the standard fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docclust.functions import text as tf
from docclust.operators import features as feat
from docclust.operators import lloyd
from docclust.operators.seeding import seed_lenient
from docclust.session import spread, written
from docclust.sources import posts as src
from docclust.sources import seeds as seed_src


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet under ``tables_dir`` (spread if the session asks for it)."""
    return spread(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))


def post_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post row as a document ``id, content`` (tags stripped), repeats kept."""
    return src.posts_as_docs(table(spark, tables_dir, "post_rows"))


def post_rows_as_docs(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    """Every post row as a document ``id, content`` with further columns of the row."""
    posts = table(spark, tables_dir, "post_rows")
    return posts.select(tf.doc_id("file_name", "post_id", "post_type").alias("id"), *keep, tf.strip_tags("body").alias("content"))


def parsed_lines(spark: SparkSession, tables_dir: str, name: str, quarantine_to: str) -> DataFrame:
    """The posts of the dump lines in table ``name``; malformed lines are written to the new folder ``quarantine_to``.

    The lines are parsed once, into a scratch table.
    """
    classified = written(src.classify_dump_lines(table(spark, tables_dir, name)), "dump-lines")
    src.quarantine_from_classified(classified).write.mode("errorifexists").parquet(quarantine_to)
    return src.rows_from_classified(classified)


def post_vectors(spark: SparkSession, tables_dir: str, num_features: int = 50, cache: bool = True) -> tuple[DataFrame, feat.FeatureModel]:
    """TF-IDF vectors of every post row, weights fitted over all rows (cached unless asked not to)."""
    return feat.vectorize(post_docs(spark, tables_dir), "content", num_features, cache=cache)


def document_vectors(spark: SparkSession, tables_dir: str, cache: bool = True) -> tuple[DataFrame, feat.FeatureModel]:
    """TF-IDF vectors of the shared documents table (text used as is)."""
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("content"))
    return feat.vectorize(docs, "content", cache=cache)


def embedding_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared embeddings as ``vec_id, features`` doubles."""
    return table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("features"))


def archive_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vectors of the archived corpus, every row."""
    return table(spark, tables_dir, "archived_vectors").select("id", F.col("features").cast("array<double>").alias("features"))


def center_list(spark: SparkSession, tables_dir: str, list_name: str) -> DataFrame:
    """Seed ids (``id``) of one seed list, each distinct line once."""
    lines = table(spark, tables_dir, "center_lists").filter(F.col("list_name") == list_name)
    return seed_src.seed_ids_from_lines(lines).select("id")


def run_file(spark: SparkSession, tables_dir: str, file_name: str) -> DataFrame:
    """Runs (``run_id, k, seed_ids``) of one run file; fails if the file does not parse."""
    lines = table(spark, tables_dir, "run_specs").filter(F.col("file_name") == file_name)
    runs, failures = seed_src.parse_run_specs(lines)
    return seed_src.single_run_file(runs, failures, file_name)


def cached(vectors: DataFrame, id_col: str = "id") -> DataFrame:
    """Vectors cached once for seeding and fitting."""
    return lloyd.prepare_vectors(vectors, id_col)


def first_rows_seeds(vectors: DataFrame, id_col: str, n: int) -> DataFrame:
    """Seeds from the rows whose numeric id is 0 to n - 1, numbered by ascending id."""
    ids = vectors.sparkSession.range(n).select(F.col("id").alias("id"))
    return seed_lenient(vectors, ids, id_col)


def post_fit(spark: SparkSession, tables_dir: str, list_name: str = "centers.txt", num_features: int = 50) -> tuple[lloyd.KMeansResult, feat.FeatureModel]:
    """The single fit of the post corpus from a seed list (ties to the highest id, 100 iterations)."""
    vectors, model = post_vectors(spark, tables_dir, num_features)
    vectors = cached(vectors)
    seeds = seed_lenient(vectors, center_list(spark, tables_dir, list_name))
    return lloyd.kmeans_fit(vectors, seeds, max_iter=100, tie_break="last"), model


def post_fit_over(docs: DataFrame, spark: SparkSession, tables_dir: str) -> tuple[lloyd.KMeansResult, feat.FeatureModel, DataFrame]:
    """The single fit over ``docs`` (from ``post_rows_as_docs``), and their vectors with the columns that ``docs`` carries."""
    vectors, model = feat.vectorize(docs, cache=True)
    return lloyd.kmeans_fit(vectors, seed_lenient(vectors, center_list(spark, tables_dir, "centers.txt"))), model, vectors


def archive_fit(spark: SparkSession, tables_dir: str, list_name: str = "archive_centers.txt", **kw) -> lloyd.KMeansResult:
    """The single fit of the archived vectors from a seed list."""
    vectors = cached(archive_vectors(spark, tables_dir))
    seeds = seed_lenient(vectors, center_list(spark, tables_dir, list_name))
    return lloyd.kmeans_fit(vectors, seeds, **kw)
