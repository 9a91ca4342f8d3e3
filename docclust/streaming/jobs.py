"""Streaming versions of the dump and scoring jobs.

Every job reads a folder of arriving Parquet files and keeps its progress in
a checkpoint folder, so a stopped job restarts where it left off. Outputs
are either Spark's file sink (exactly once through its commit log) or
``foreachBatch`` writers that overwrite a folder named after the batch id,
so a replayed batch replaces its own output instead of adding to it.

Scoring jobs take a fitted clustering. Get it from ``saved_model.load_or_fit``,
so that a restarted stream goes on with the centroids it began with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docclust.operators import lloyd
from docclust.operators.corpus import as_corpus_rows, upsert_latest
from docclust.operators.features import FeatureModel
from docclust.operators.saved_model import SavedClustering
from docclust.sources import posts as src
from docclust.sources.sinks import finished_folders, path_exists


def arriving(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def started(writer, available_now: bool):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch=<id>`` of the table at ``root``.

    Dynamic partition overwrite replaces only that partition, so a replayed
    batch rewrites its own rows instead of adding them twice.
    """
    (
        df.withColumn("batch", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(root)
    )


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All rows written by :func:`write_batch` below ``root`` (with their ``batch``)."""
    return spark.read.parquet(root)


def latest_batch_id(spark: SparkSession, root: str) -> int | None:
    """The highest batch id written below ``root``, or None when nothing is there."""
    if not path_exists(spark, root):
        return None
    row = read_batches(spark, root).agg(F.max("batch")).first()
    return None if row[0] is None else int(row[0])


def stream_parse_dump_lines(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    lines_schema: T.StructType,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Parse arriving dump lines; rows go to ``<output_dir>/rows``, bad lines to ``<output_dir>/quarantine``."""
    lines = arriving(spark, source, lines_schema, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = src.classify_dump_lines(batch).persist()
        write_batch(src.rows_from_classified(classified), f"{output_dir}/rows", batch_id)
        write_batch(src.quarantine_from_classified(classified), f"{output_dir}/quarantine", batch_id)
        classified.unpersist()

    return started(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir), available_now)


def stream_assign_posts(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    posts_schema: T.StructType,
    model: FeatureModel,
    fit: lloyd.KMeansResult | SavedClustering,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Vectorize arriving post rows with fixed weights and assign them with fixed centroids (file sink)."""
    posts = arriving(spark, source, posts_schema, files_per_batch)
    scored = assigned_posts(posts, model, fit)
    writer = scored.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint_dir).outputMode("append")
    return started(writer, available_now)


def assigned_posts(posts: DataFrame, model: FeatureModel, fit: lloyd.KMeansResult | SavedClustering, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Post rows scored with a fitted model: ``<keep>, creation_date, cluster_id, distance``."""
    docs = posts.select(
        src.tf.doc_id("file_name", "post_id", "post_type").alias("id"),
        *[c for c in keep if c != "id"],
        "creation_date",
        src.tf.strip_tags("body").alias("content"),
    )
    vectors = model.transform(docs, "content")
    carried = tuple(dict.fromkeys([*keep, "creation_date"]))
    return fit.score(vectors, keep=carried).drop("run_id")


def stream_assign_dump_lines(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    lines_schema: T.StructType,
    model: FeatureModel,
    fit: lloyd.KMeansResult | SavedClustering,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Parse arriving dump lines and score the posts; scores to ``rows``, bad lines to ``quarantine``."""
    lines = arriving(spark, source, lines_schema, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = src.classify_dump_lines(batch).persist()
        rows = src.rows_from_classified(classified)
        docs = rows.select("file_name", "line_no", "id", src.tf.strip_tags("body").alias("content"))
        scored = fit.score(model.transform(docs, "content"), keep=("file_name", "line_no", "id")).drop("run_id")
        write_batch(scored, f"{output_dir}/rows", batch_id)
        write_batch(src.quarantine_from_classified(classified), f"{output_dir}/quarantine", batch_id)
        classified.unpersist()

    return started(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir), available_now)


def _utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def stream_cluster_daily_counts(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    posts_schema: T.StructType,
    model: FeatureModel,
    fit: lloyd.KMeansResult | SavedClustering,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Running posts per cluster and UTC creation day; each batch writes the complete counts.

    No watermark: a late row still lands in its own day. State holds one
    count per cluster and day.
    """
    posts = arriving(spark, source, posts_schema, files_per_batch)
    counts = assigned_posts(posts, model, fit).groupBy("cluster_id", _utc_day(F.col("creation_date")).alias("day")).agg(
        F.count("*").alias("n_posts")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output_dir, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return started(writer, available_now)


def latest_counts(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete result written by :func:`stream_cluster_daily_counts`."""
    last = latest_batch_id(spark, root)
    if last is None:
        raise FileNotFoundError(f"no batch written under {root}")
    return read_batches(spark, root).filter(F.col("batch") == last).drop("batch")


def stream_cluster_counts_watermark(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    posts_schema: T.StructType,
    model: FeatureModel,
    fit: lloyd.KMeansResult | SavedClustering,
    delay: str = "30 days",
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Posts per cluster and UTC day with a watermark on ``creation_date``; rows later than ``delay`` are dropped.

    A day's count is appended once the watermark passes the day's end, so
    state stays bounded by the days still open.
    """
    posts = arriving(spark, source, posts_schema, files_per_batch)
    scored = assigned_posts(posts, model, fit).withWatermark("creation_date", delay)
    counts = scored.groupBy(F.window("creation_date", "1 day"), "cluster_id").agg(F.count("*").alias("n_posts"))
    out = counts.select("cluster_id", _utc_day(F.col("window.start")).alias("day"), "n_posts")
    writer = out.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint_dir).outputMode("append")
    return started(writer, available_now)


def stream_dedupe_doc_ids(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    posts_schema: T.StructType,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Keep the first arriving row of every document id.

    The state is the set of ids seen so far; it is kept per state partition
    in RocksDB, so it may outgrow memory, and checkpointed, so a restart never re-emits an id.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    posts = arriving(spark, source, posts_schema, files_per_batch)
    rows = posts.select(
        src.tf.doc_id("file_name", "post_id", "post_type").alias("id"), "file_name", "post_id", "post_type", "creation_date", "body"
    )
    writer = rows.dropDuplicates(["id"]).writeStream.format("parquet").option("path", output_dir)
    return started(writer.option("checkpointLocation", checkpoint_dir).outputMode("append"), available_now)


def stream_upsert_corpus(
    spark: SparkSession,
    base: DataFrame,
    source: str,
    corpus_dir: str,
    checkpoint_dir: str,
    lines_schema: T.StructType,
    compact_every: int = 8,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Merge arriving dump lines into the corpus by document id, newest activity winning.

    The corpus is kept merge-on-read: ``<corpus_dir>/snapshots`` holds
    compacted versions (folders ``upto=<n>.<name>``, n being the last batch
    folded in; -1 is ``base``) and ``<corpus_dir>/deltas`` holds each batch's parsed rows
    (partition ``batch``). A batch writes only its own rows, so its cost
    follows the batch, not the corpus; every ``compact_every`` batches the
    newest snapshot and the later deltas are folded into a new snapshot.
    Because the newest-wins rule is idempotent and order-free, a replayed
    batch (its partition is overwritten) or a repeated compaction changes
    nothing. Malformed lines go to ``<corpus_dir>/quarantine``.
    """
    if latest_snapshot(spark, corpus_dir) is None:
        write_snapshot(as_corpus_rows(base, "base"), corpus_dir, -1)
    lines = arriving(spark, source, lines_schema, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        classified = src.classify_dump_lines(batch).persist()
        write_batch(src.quarantine_from_classified(classified), f"{corpus_dir}/quarantine", batch_id)
        write_batch(as_corpus_rows(src.rows_from_classified(classified), "delta"), f"{corpus_dir}/deltas", batch_id)
        classified.unpersist()
        if (batch_id + 1) % compact_every == 0:
            compact_corpus(spark, corpus_dir)

    return started(lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir), available_now)


def write_snapshot(rows: DataFrame, corpus_dir: str, upto: int) -> None:
    """Write a snapshot to a folder of its own; nothing that exists is replaced."""
    rows.write.parquet(f"{corpus_dir}/snapshots/upto={upto}.{uuid.uuid4().hex}")


def latest_snapshot(spark: SparkSession, corpus_dir: str) -> tuple[int, str] | None:
    """Last batch folded into the newest completed snapshot, and its folder; None before the first one."""
    root = f"{corpus_dir}/snapshots"
    found = [(int(name.partition("=")[2].partition(".")[0]), f"{root}/{name}") for name in finished_folders(spark, root)]
    return max(found, default=None)


def current_corpus(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The corpus as of the last written batch: newest snapshot merged with the later deltas."""
    newest = latest_snapshot(spark, corpus_dir)
    if newest is None:
        raise FileNotFoundError(f"no corpus snapshot under {corpus_dir}")
    upto, folder = newest
    snapshot = spark.read.parquet(folder)
    if not path_exists(spark, f"{corpus_dir}/deltas"):
        return snapshot
    later = read_batches(spark, f"{corpus_dir}/deltas").filter(F.col("batch") > upto).drop("batch")
    return upsert_latest(snapshot, later)


def compact_corpus(spark: SparkSession, corpus_dir: str) -> None:
    """Fold every delta into a new snapshot, written once to its own folder.

    A snapshot counts from the moment its write is complete; one that was cut
    off is ignored, and the next compaction writes another one.
    """
    last = latest_batch_id(spark, f"{corpus_dir}/deltas")
    newest = latest_snapshot(spark, corpus_dir)
    if last is None or (newest is not None and last <= newest[0]):
        return
    write_snapshot(current_corpus(spark, corpus_dir), corpus_dir, last)


__all__ = [
    "assigned_posts",
    "compact_corpus",
    "current_corpus",
    "latest_snapshot",
    "latest_counts",
    "latest_batch_id",
    "read_batches",
    "write_batch",
    "stream_assign_dump_lines",
    "stream_assign_posts",
    "stream_cluster_counts_watermark",
    "stream_cluster_daily_counts",
    "stream_dedupe_doc_ids",
    "stream_parse_dump_lines",
    "stream_upsert_corpus",
]
