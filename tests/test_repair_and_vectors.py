"""Repaired dump files read back whole, and stored vectors that equal vectorizing anew."""

import os

import pytest
from docclust.operators import features as feat
from docclust.plans import common
from docclust.plans import history as jobs

LINES = "file_name string, line_no bigint, line string"


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_stored_vectors_equal_vectorizing_anew(spark, data_root, scratch, name):
    folder = os.path.join(data_root, name)
    best = {}
    for strength, source in enumerate(jobs.SOURCES):
        posts = common.table(spark, folder, "post_rows") if source == "base" else common.parsed_lines(spark, folder, jobs.MONTHS[source], f"{scratch}/{source}")
        for r in jobs.as_corpus_rows(posts, source).select("id", "last_activity_date", "body").collect():
            age = (r["last_activity_date"] is not None, r["last_activity_date"], strength, r["body"] or "")
            best[r["id"]] = max(best.get(r["id"], age), age)
    corpus = spark.createDataFrame([(i, age[3]) for i, age in best.items()], "id string, body string")
    anew, model = feat.vectorize(corpus.select("id", common.tf.strip_tags("body").alias("content")))
    rows = lambda df: sorted(map(tuple, df.select("id", "features").collect()))
    want = rows(anew)
    assert rows(jobs.update_vectors_job(spark, folder)) == want
    assert rows(jobs.build_vectors(spark, folder, f"{scratch}/other", ("month2", "month1", "month2"))) == want
    assert feat.idf_weights(spark.read.parquet(f"{scratch}/other/3/bucket_weights")) == model.weights
    assert rows(spark.read.parquet(f"{scratch}/other/1/vectors")) != want
