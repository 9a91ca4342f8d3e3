"""Session helpers: a configured SparkSession and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def get_session(master: str = "local[*]", app_name: str = "docclust", **conf: str) -> SparkSession:
    """Build or reuse a session with the settings the jobs are tuned for.

    Adaptive execution (with skew-join splitting) is on, and streaming state
    lives in RocksDB, so the id set of the de-duplicating stream can grow
    past executor memory.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows over ``spark.docclust.scanPartitions`` partitions, if the session sets it.

    Meant for small tables that lie in a single row group, which one task
    would read alone. Unset, every scan keeps its own splits.
    """
    parts = df.sparkSession.conf.get("spark.docclust.scanPartitions", None)
    return df.repartition(int(parts)) if parts else df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory). A session without one is a configuration error: jobs that
    save state or write scratch tables must not fall back to a machine-local
    folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/docclust/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and return the written table.

    For tables that later steps read more than once: what made them runs
    once, and a lost executor takes no part of them with it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return it with its lineage cut.

    Used for small intermediate tables that a plan reads twice, so their
    (large) input is scanned once. The SparkContext's checkpoint directory is
    set from ``spark.checkpoint.dir`` when it is not set yet.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/docclust-rdd")
    return df.checkpoint(eager=True)
