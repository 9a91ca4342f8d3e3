"""Prepare a corpus for training: from raw documents to token ids.

``STAGES`` lists the stages in order. Each takes (spark, docs, tables_dir) and
returns a DataFrame. Between stages the documents are written as Parquet and
read again, so a stage starts from finished files whatever happened before it.
All stages but the last return the columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docclust.llm import bpe, mixing, quality, secret_scan, simhash
from docclust.llm.queries import tokenizer_file
from docclust.llm.shared import saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that are more likely good than bad, learned from the labels table."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return docs.filter(quality.fit_quality(docs, labels).score(F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, or any if none has an id.

    Ids may be missing or repeated, so rows are told apart by numbers of their own.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    keyed = rows.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    groups = simhash.near_duplicate_groups(keyed, max_distance=4, words_per_shingle=4, id_col="_key")
    copies = groups.filter("doc_id._row <> component_id._row").select("doc_id._row")
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts and count the characters anew."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for, shuffled over output shards."""
    return mixing.shuffled(mixing.mix(docs)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, ids``: each document as byte-level BPE token ids."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the result of the last one."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
