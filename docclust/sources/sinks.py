"""Writers for fit results and text files. Every writer refuses an existing output folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_clusters(records: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one record per member: ``cluster_id, centroid, id, features``.

    ``centroid`` is the centroid used for the last assignment. Fails, leaving
    the folder untouched, when ``path`` exists.
    """
    records.write.mode("errorifexists").format(fmt).save(path)


def read_clusters(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back what :func:`write_clusters` wrote."""
    return spark.read.format(fmt).load(path)


def write_sweep_report(report: DataFrame, path: str) -> None:
    """Write one text line per run (``run_id, report``), in one folder per run id.

    Fails when ``path`` exists.
    """
    report.select("run_id", F.col("report").alias("value")).write.mode("errorifexists").partitionBy("run_id").text(path)


def read_sweep_report(spark: SparkSession, path: str) -> DataFrame:
    """The written report lines as ``run_id, line``."""
    return spark.read.text(path).select(F.col("run_id").cast("bigint").alias("run_id"), F.col("value").alias("line"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders in ``root`` whose write was completed, from a listing alone."""
    if not path_exists(spark, root):
        return []
    p = spark._jvm.org.apache.hadoop.fs.Path(root)
    names = [f.getPath().getName() for f in p.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(p)]
    return [name for name in names if path_exists(spark, f"{root}/{name}/_SUCCESS")]


def require_new(spark: SparkSession, path: str) -> None:
    """Fail before any work when an output folder already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"output folder {path} already exists")


def write_named_files(lines: DataFrame, path: str, *order: str) -> None:
    """Write ``line`` of every row to the text file ``<path>/<file_name>``, in the given order.

    Fails when ``path`` exists, and on a name that is no plain file name or
    that Spark would not read (it skips names that begin with a dot or an
    underscore). One task writes a file, a line at a time. ``_SUCCESS`` is
    written last. Only the file names reach the driver.
    """
    spark = lines.sparkSession
    require_new(spark, path)
    names = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    if bad := [name for name in names if not name or name[0] in "._" or "/" in name]:
        raise ValueError(f"not usable as file names: {bad}")
    parts = f"{path}/_parts"
    placed = lines.withColumn("of", F.md5("file_name")).repartition("of").sortWithinPartitions("of", *order)
    placed.select("of", "line").write.option("lineSep", "\n").option("maxRecordsPerFile", 0).partitionBy("of").text(parts)
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for name in names:
        (written,) = files.listStatus(hadoop.Path(f"{parts}/of={hashlib.md5(name.encode()).hexdigest()}"))
        if not files.rename(written.getPath(), hadoop.Path(hadoop.Path(path), name)):
            raise OSError(f"could not name the file {name} in {path}")
    files.delete(hadoop.Path(parts), True)
    files.create(hadoop.Path(f"{path}/_SUCCESS")).close()
