"""Table queries about fitted models: what their clusters hold, how they change, and models kept for later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docclust.functions import text as tf
from docclust.operators import saved_model
from docclust.operators.features import FeatureModel
from docclust.operators.lloyd import KMeansResult
from docclust.operators.sweep import best_runs, kmeans_sweep
from docclust.plans.common import parsed_lines, post_fit, post_fit_over, post_rows_as_docs, post_vectors, run_file
from docclust.plans.dumps import refit_from
from docclust.session import scratch_path


def cluster_exemplars(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` posts nearest to the centroid of each cluster of the post fit, with their text.

    Posts are ranked without their text, first within slices of a cluster and
    then among the best of every slice. Only the texts of the winners are
    looked up, by their id, cluster and distance.
    """
    docs = post_rows_as_docs(spark, tables_dir)
    result, model, vectors = post_fit_over(docs, spark, tables_dir)
    rounded = F.round("distance", 9).alias("distance")
    members = result.score(vectors, keep=("id",)).filter("distance is not null").groupBy("cluster_id", "id").agg(F.round(F.min("distance"), 9).alias("distance"))
    order = ["distance", "id"]
    sliced = members.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(64)))
    best = sliced.withColumn("rank", F.row_number().over(Window.partitionBy("cluster_id", "slice").orderBy(*order))).filter(F.col("rank") <= n)
    top = best.withColumn("rank", F.row_number().over(Window.partitionBy("cluster_id").orderBy(*order))).filter(F.col("rank") <= n).drop("slice")
    winners = docs.join(F.broadcast(top.select("id").distinct()), "id", "left_semi")
    scored = result.score(model.transform(winners.withColumn("text", F.col("content"))), keep=("id", "text")).select("cluster_id", "id", rounded, "text")
    texts = scored.groupBy("cluster_id", "id", "distance").agg(F.min("text").alias("content"))
    return top.join(texts, ["cluster_id", "id", "distance"]).select("cluster_id", "rank", "id", "distance", "content")


def cluster_moves_after_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many posts went from which cluster to which when the corpus was refreshed and fitted again.

    The new fit starts from the old centroids, so equal numbers mean the same
    cluster. Posts that are new come from cluster -1; one whose rows were in
    several clusters comes from the lowest.
    """
    before, _ = post_fit(spark, tables_dir)
    after = refit_from(before, spark, tables_dir)
    came_from = before.assignments.groupBy("id").agg(F.min("cluster_id").alias("from_cluster"))
    moves = after.assignments.select("id", F.col("cluster_id").alias("to_cluster")).join(came_from, "id", "left")
    return moves.groupBy(F.coalesce("from_cluster", F.lit(-1)).alias("from_cluster"), "to_cluster").agg(F.count("*").alias("n_ids"))


def best_run_per_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each k of the run file ``k.txt``, every post's cluster in the run with the lowest error."""
    result = kmeans_sweep(post_vectors(spark, tables_dir)[0], run_file(spark, tables_dir, "k.txt"))
    return best_runs(result).select("k", "run_id", "sse", "id", "cluster_id")


def save_post_model(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Fit the posts, save weights and centroids to the new folder ``path``, and return them as read by a new session."""
    result, model = post_fit(spark, tables_dir)
    saved_model.save_clustering(path, model, result)
    return saved_model.model_table(spark.newSession(), path)


def save_cluster_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model of the post fit: one row of bucket weights and one for each centroid."""
    return save_post_model(spark, tables_dir, scratch_path(spark, "post-model"))


def score_lines(spark: SparkSession, tables_dir: str, name: str, model: FeatureModel, clustering: KMeansResult | saved_model.SavedClustering) -> DataFrame:
    """``file_name, line_no, id, cluster_id, distance`` of every post in the table ``name`` of dump lines.

    With a model from ``saved_model.load_clustering`` nothing but that table is
    read. Malformed lines go to a scratch table.
    """
    posts = parsed_lines(spark, tables_dir, name, scratch_path(spark, "quarantine"))
    vectors = model.transform(posts.select("file_name", "line_no", "id", tf.strip_tags("body").alias("content")))
    return clustering.score(vectors, keep=("file_name", "line_no", "id")).drop("run_id")


def model_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share and mean distance of each cluster, for the corpus it was fitted on and for the posts of two later months."""
    result, model = post_fit(spark, tables_dir)
    months = {"month1": "dump_lines", "month2": "next_dump_lines"}
    rows = result.score(result.data).select(F.lit("base").alias("source"), "cluster_id", "distance")
    for source, name in months.items():
        rows = rows.unionByName(score_lines(spark, tables_dir, name, model, result).select(F.lit(source).alias("source"), "cluster_id", "distance"))
    counts = rows.groupBy("source", "cluster_id").agg(F.count("*").alias("n_posts"), F.avg("distance").alias("mean_distance"))
    share = F.col("n_posts") / F.sum("n_posts").over(Window.partitionBy("source"))
    return counts.select("source", "cluster_id", "n_posts", share.alias("share"), "mean_distance")
