"""A current list of questions and their answers, kept as posts arrive in any order.

Every batch is brought down to links: one row for each cluster a question lies
in, and one for each answer of a question, with its earliest time. Merging links
again and again, in whatever order, gives the same table. So a batch only writes
its own links, a replayed batch changes nothing, and an answer may come long
before its question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docclust.operators import lloyd
from docclust.operators.features import FeatureModel
from docclust.operators.saved_model import SavedClustering
from docclust.sources.sinks import path_exists
from docclust.streaming import jobs

_LINKS = "file_name string, question_id string, cluster_id int, answer_id string, answered_at timestamp"


def _merged(links: DataFrame) -> DataFrame:
    return links.groupBy("file_name", "question_id", "cluster_id", "answer_id").agg(F.min("answered_at").alias("answered_at"))


def _links(posts: DataFrame, model: FeatureModel, fit: lloyd.KMeansResult | SavedClustering) -> DataFrame:
    """The links in a batch of post rows. Only questions are vectorized."""
    asked = jobs.assigned_posts(posts.filter("post_type = '1'"), model, fit, keep=("file_name", "post_id"))
    none = F.lit(None)
    questions = asked.select("file_name", F.col("post_id").alias("question_id"), "cluster_id", none.cast("string").alias("answer_id"), none.cast("timestamp").alias("answered_at"))
    answers = posts.filter("post_type = '2' and parent_id is not null").select(
        "file_name", F.col("parent_id").alias("question_id"), none.cast("int").alias("cluster_id"), F.col("post_id").alias("answer_id"), F.col("creation_date").alias("answered_at")
    )
    return _merged(questions.unionByName(answers))


def _current_links(spark: SparkSession, root: str) -> DataFrame:
    upto, folder = jobs.latest_snapshot(spark, root)
    links = spark.read.schema(_LINKS).parquet(folder)
    if path_exists(spark, f"{root}/deltas"):
        later = spark.read.schema(f"{_LINKS}, batch long").parquet(f"{root}/deltas").filter(F.col("batch") > upto)
        links = links.unionByName(later.drop("batch"))
    return _merged(links)


def stream_question_status(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    posts_schema: T.StructType,
    model: FeatureModel,
    fit: lloyd.KMeansResult | SavedClustering,
    compact_every: int = 20,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Keep the links of arriving post rows below ``output_dir``; read them with :func:`question_status`.

    Every ``compact_every`` batches, all links are folded into a new snapshot.
    """
    if jobs.latest_snapshot(spark, output_dir) is None:
        jobs.write_snapshot(spark.createDataFrame([], _LINKS), output_dir, -1)

    def keep(batch: DataFrame, batch_id: int) -> None:
        jobs.write_batch(_links(batch, model, fit), f"{output_dir}/deltas", batch_id)
        if (batch_id + 1) % compact_every == 0:
            jobs.write_snapshot(_current_links(spark, output_dir), output_dir, batch_id)

    posts = jobs.arriving(spark, source, posts_schema, files_per_batch)
    return jobs.started(posts.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint_dir), available_now)


def question_status(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per question and cluster it lies in: how many answers it has, and when the first one was written.

    Questions that still wait for an answer have ``n_answers = 0``.
    """
    links = _current_links(spark, output_dir)
    answers = links.filter("answer_id is not null").groupBy("file_name", "question_id").agg(F.count("*").alias("n"), F.min("answered_at").alias("first_answer_at"))
    questions = links.filter("cluster_id is not null").select("file_name", "question_id", "cluster_id")
    status = questions.join(answers, ["file_name", "question_id"], "left")
    return status.select("file_name", F.col("question_id").alias("post_id"), "cluster_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_answers"), "first_answer_at")
