"""Seed files (one document id per line) and run files (``k`` or ``k|id,id,...``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Run-file fields are trimmed of every character up to U+0020.
_EDGE = "^[\\x00-\\x20]+|[\\x00-\\x20]+$"


def _trim(c):
    return F.regexp_replace(c, _EDGE, "")


def read_text_lines(spark: SparkSession, path: str, name_col: str = "file_name") -> DataFrame:
    """Small text files as ``<name_col>, line_no, line``; lines split at ``\\n`` only.

    A file's final newline does not make an extra empty line. Meant for seed
    and run files, which are small; each file is read whole by one task.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), "\\+", "%2B")).alias(name_col),
        "value",
    )
    lines = files.select(name_col, F.posexplode(F.split("value", "\n", -1)).alias("pos", "line"), F.size(F.split("value", "\n", -1)).alias("n"))
    lines = lines.filter(~((F.col("pos") == F.col("n") - 1) & (F.col("line") == "")))
    return lines.select(name_col, (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def seed_ids_from_lines(lines: DataFrame, list_col: str = "list_name") -> DataFrame:
    """One row per distinct line of each list: ``<list_col>, id``, exactly as written."""
    return lines.select(list_col, F.col("line").alias("id")).distinct()


def read_seed_ids(spark: SparkSession, path: str) -> DataFrame:
    """Seed files as ``list_name, id``: each distinct line, untrimmed, per file."""
    return seed_ids_from_lines(read_text_lines(spark, path, "list_name"))


def parse_run_specs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run lines to ``file_name, run_id, k, seed_ids`` plus the files that fail.

    ``run_id`` is ``line_no - 1``. ``k`` is the first ``|`` field and the ids
    are the last one, split at ``,``, trimmed, empty ids dropped; middle
    fields are ignored. A file with a blank line or a ``k`` that is not a
    decimal int yields no runs and appears in the failures with its reason.
    """
    fields = F.split(F.col("line"), "\\|", -1)
    k_text = _trim(fields[0])
    has_ids = F.instr(F.col("line"), "|") > 0
    ids_text = F.when(has_ids, F.element_at(fields, -1)).otherwise(F.lit(""))
    ids = F.filter(F.transform(F.split(ids_text, ",", -1), _trim), lambda s: s != "")
    k_ok = k_text.rlike("^[+-]?[0-9]+$")
    parsed = lines.select(
        "file_name",
        (F.col("line_no") - 1).cast("long").alias("run_id"),
        F.when(k_ok, k_text.try_cast("int")).alias("k"),
        ids.alias("seed_ids"),
        F.col("line"),
    )
    bad = parsed.filter(F.col("k").isNull()).groupBy("file_name").agg(
        F.min(F.col("run_id") + 1).alias("first_bad_line"),
        F.count("*").alias("n_bad_lines"),
    )
    runs = parsed.join(F.broadcast(bad.select("file_name")), "file_name", "left_anti").select("file_name", "run_id", "k", "seed_ids")
    return runs, bad


def read_run_specs(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Run files under ``path`` parsed as in :func:`parse_run_specs`."""
    return parse_run_specs(read_text_lines(spark, path, "file_name"))


def single_run_file(runs: DataFrame, failures: DataFrame, file_name: str) -> DataFrame:
    """The runs of one file; fails when that file did not parse."""
    if failures.filter(F.col("file_name") == file_name).limit(1).count():
        raise ValueError(f"run file {file_name} has a blank or non-numeric line")
    return runs.filter(F.col("file_name") == file_name).drop("file_name")
