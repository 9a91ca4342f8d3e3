"""The end-to-end jobs: vectorize, single fit and sweep, as entry points and as table queries.

The entry points take locations (seed file, posts, run files, output
folder) like the command-line jobs they replace; the ``*_rows`` variants take
DataFrames so the same job runs over tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docclust.operators import features as feat
from docclust.operators import lloyd
from docclust.operators.seeding import seed_lenient
from docclust.operators.sweep import kmeans_sweep, sweep_report
from docclust.sources import posts as src
from docclust.sources import seeds as seed_src
from docclust.sources import sinks


def load_posts(spark: SparkSession, path: str, fmt: str = "parquet", quarantine: str | None = None) -> DataFrame:
    """Posts as documents ``id, content`` from a post-row table, XML dump files or dump line files.

    ``fmt`` is ``parquet`` (a table with ``file_name, post_id, post_type,
    body``), ``xml`` (whole dump files, read strictly) or ``lines`` (dump
    files read line by line; malformed lines are written to the new folder
    ``quarantine`` with their file and line number).
    """
    if fmt == "parquet":
        return src.posts_as_docs(spark.read.parquet(path))
    if fmt == "xml":
        return src.read_post_files(spark, path).select("id", "content")
    if fmt == "lines":
        rows, bad = src.parse_dump_lines(src.read_dump_lines(spark, path))
        if quarantine:
            bad.write.mode("errorifexists").parquet(quarantine)
        return rows.select("id", src.tf.strip_tags("body").alias("content"))
    raise ValueError(f"unknown posts format {fmt!r}")


def vectorize_rows(docs: DataFrame, output_dir: str, num_features: int = 50) -> DataFrame:
    """Vectorize ``id, content`` and write ``vectors`` and ``bucket_weights`` below ``output_dir``."""
    spark = docs.sparkSession
    sinks.require_new(spark, output_dir)
    vectors, model = feat.vectorize(docs, "content", num_features, cache=True)
    vectors.select("id", "features").write.mode("errorifexists").parquet(f"{output_dir}/vectors")
    model.idf.write.mode("errorifexists").parquet(f"{output_dir}/bucket_weights")
    vectors.unpersist()
    return spark.read.parquet(f"{output_dir}/vectors")


def vectorize_job(spark: SparkSession, posts_path: str, output_dir: str, posts_format: str = "parquet") -> DataFrame:
    """Entry point: posts to stored vectors and bucket weights."""
    return vectorize_rows(load_posts(spark, posts_path, posts_format, f"{output_dir}_quarantine"), output_dir)


def single_fit_rows(docs: DataFrame, seed_ids: DataFrame, output_dir: str, num_features: int = 50, max_iter: int = 100) -> DataFrame:
    """Vectorize ``docs``, fit from the seed ids found, write the clusters, return the member rows.

    The written records are ``cluster_id, centroid, id, features, distance``,
    one per member; the returned rows are ``id, cluster_id, distance,
    centroid`` read back from them.
    """
    spark = docs.sparkSession
    sinks.require_new(spark, output_dir)
    vectors = lloyd.prepare_vectors(feat.vectorize(docs, "content", num_features, cache=True)[0])
    result = lloyd.kmeans_fit(vectors, seed_lenient(vectors, seed_ids), max_iter=max_iter, tie_break="last")
    records = result.with_features().select("cluster_id", "centroid", "id", "features", "distance")
    sinks.write_clusters(records, output_dir)
    result.unpersist()
    return sinks.read_clusters(spark, output_dir).select("id", "cluster_id", "distance", "centroid")


def single_fit_job(spark: SparkSession, seed_path: str, posts_path: str, output_dir: str, posts_format: str = "parquet") -> DataFrame:
    """Entry point: seed file, posts location and a new output folder."""
    sinks.require_new(spark, output_dir)
    seeds = seed_src.read_seed_ids(spark, seed_path).select("id")
    return single_fit_rows(load_posts(spark, posts_path, posts_format, f"{output_dir}_quarantine"), seeds, output_dir)


def sweep_rows(docs: DataFrame, runs: DataFrame, output_dir: str, seed: int = 0, num_features: int = 50, max_iter: int = 200) -> DataFrame:
    """Vectorize ``docs`` (weights from every row), keep one row per id, fit every run, write the report."""
    spark = docs.sparkSession
    sinks.require_new(spark, output_dir)
    vectors, _ = feat.vectorize(docs, "content", num_features, cache=True)
    result = kmeans_sweep(vectors, runs, seed=seed, max_iter=max_iter, tie_break="first")
    report = sweep_report(result)
    sinks.write_sweep_report(report, output_dir)
    result.unpersist()
    vectors.unpersist()
    lines = sinks.read_sweep_report(spark, output_dir)
    labels = F.broadcast(result.summary.select("run_id", "k"))
    return lines.join(labels, "run_id").select("run_id", "k", F.col("line").alias("report"))


def sweep_job(spark: SparkSession, input_dir: str, output_dir: str, posts_format: str = "parquet", seed: int = 0) -> DataFrame:
    """Entry point: ``<input_dir>/data`` posts and ``<input_dir>/configuration`` run files.

    With several run files, runs are numbered in file-name and line order.
    """
    sinks.require_new(spark, output_dir)
    lines = seed_src.read_text_lines(spark, f"{input_dir}/configuration", "file_name")
    runs, failures = seed_src.parse_run_specs(lines)
    bad = [r["file_name"] for r in failures.collect()]
    if bad:
        raise ValueError(f"run files with a blank or non-numeric line: {sorted(bad)}")
    names = sorted(r["file_name"] for r in runs.select("file_name").distinct().collect())
    if len(names) > 1:
        runs = runs.withColumn("run_id", (F.row_number().over(Window.orderBy("file_name", "run_id")) - 1).cast("long"))
    docs = load_posts(spark, f"{input_dir}/data", posts_format, f"{output_dir}_quarantine")
    return sweep_rows(docs, runs.drop("file_name"), output_dir, seed=seed)
