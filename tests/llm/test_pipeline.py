"""The corpus pipeline: columns, decisions of each stage, and odd tables."""

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stages_keep_the_columns_and_decide(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("score", F.lit(1))
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["quality", "near_duplicates", "secrets", "mix", "tokenize"]
    stage = dict(corpus_pipeline.STAGES)
    good = stage["quality"](spark, docs, tables)
    assert good.columns == docs.columns and 0 < good.count() < docs.count()
    copies = docs.unionByName(docs.withColumn("doc_id", F.col("doc_id") + 1_000_000))
    single = stage["near_duplicates"](spark, copies, tables)
    assert single.columns == docs.columns and single.count() <= docs.count()
    assert single.filter("doc_id >= 1000000").count() == 0
    # A made-up credential.
    secret = docs.withColumn("text", F.concat(F.lit("token=abcdefghijklmnop "), "text"))
    masked = stage["secrets"](spark, secret, tables)
    assert masked.columns == docs.columns and masked.filter(~F.col("text").startswith("[secret] ")).count() == 0
    assert masked.filter(F.col("n_chars") != F.length("text")).count() == 0
    mixed = stage["mix"](spark, docs, tables)
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2


def test_one_row_of_each_near_duplicate_group_stays(spark, tables):
    # Made-up texts; ids are repeated and missing.
    a, b, c = (" ".join(f"{name}{i}" for i in range(80)) for name in "abc")
    docs = spark.createDataFrame([(7, a), (7, a), (None, a), (3, a), (7, b), (None, c), (None, c)], "doc_id long, text string")
    kept = dict(corpus_pipeline.STAGES)["near_duplicates"](spark, docs, tables).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [(a, 3), (b, 7), (c, None)]


def test_empty_and_missing_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    odd = docs.limit(3).select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0, name
        stage(spark, odd, tables).collect()


def test_whole_run(spark, tables):
    result = corpus_pipeline.run(spark, tables)
    assert result.columns == ["doc_id", "ids"] and result.count() > 100
