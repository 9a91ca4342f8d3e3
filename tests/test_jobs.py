"""The job entry points end to end, from XML dump files to written outputs."""

import os

import pytest

from docclust.plans import jobs

# Two tiny made-up dump files in the format of a site's Posts dump.
COOKING = """<?xml version="1.0" encoding="utf-8"?>
<posts>
  <row Id="1" PostTypeId="1" Body="&lt;p&gt;Bake the bread&lt;/p&gt;&#xA;" />
  <row Id="2" PostTypeId="2" Body="&lt;p&gt;bake bread oven&lt;/p&gt;&#xA;&#xA;&lt;p&gt;oven&lt;/p&gt;&#xA;" />
</posts>
"""
MOVIE = """<?xml version="1.0" encoding="utf-8"?>
<posts>
  <row Id="1" PostTypeId="1" Body="&lt;p&gt;The &lt;b&gt;movie&lt;/b&gt; actor&lt;/p&gt;&#xA;" />
  <row Id="2" PostTypeId="2" Body="&lt;p&gt;film actor movie movie&lt;/p&gt;&#xA;" />
</posts>
"""


def make_input(root):
    os.makedirs(f"{root}/data")
    os.makedirs(f"{root}/configuration")
    with open(f"{root}/data/cooking_posts.xml", "w") as fh:
        fh.write(COOKING)
    with open(f"{root}/data/movie_posts.xml", "w") as fh:
        fh.write(MOVIE)
    with open(f"{root}/configuration/k.txt", "w") as fh:
        fh.write("2|cooking_posts--1--1,movie_posts--1--1\n")
    with open(f"{root}/centers.txt", "w") as fh:
        fh.write("cooking_posts--1--1\nmovie_posts--1--1")


@pytest.mark.parametrize("fmt", ["xml", "lines"])
def test_sweep_job(spark, scratch, fmt):
    make_input(scratch)
    out = jobs.sweep_job(spark, scratch, f"{scratch}/out", posts_format=fmt).collect()
    assert [(r["run_id"], r["k"], r["report"]) for r in out] == [
        (0, 2, "(2,(cooking_posts--1--1,cooking_posts--2--2),(movie_posts--1--1,movie_posts--2--2))")
    ]
    lines = [r["value"] for r in spark.read.text(f"{scratch}/out").collect()]
    assert lines == ["(2,(cooking_posts--1--1,cooking_posts--2--2),(movie_posts--1--1,movie_posts--2--2))"]
    with pytest.raises(FileExistsError):
        jobs.sweep_job(spark, scratch, f"{scratch}/out", posts_format=fmt)


def test_single_fit_job(spark, scratch):
    make_input(scratch)
    rows = jobs.single_fit_job(spark, f"{scratch}/centers.txt", f"{scratch}/data", f"{scratch}/fit", posts_format="xml").collect()
    by_id = {r["id"]: r for r in rows}
    assert {k: r["cluster_id"] for k, r in by_id.items()} == {
        "cooking_posts--1--1": 0,
        "cooking_posts--2--2": 0,
        "movie_posts--1--1": 1,
        "movie_posts--2--2": 1,
    }
    sse = sum(r["distance"] ** 2 for r in rows)
    assert sse == pytest.approx(0.196639, abs=5e-7)
    records = spark.read.parquet(f"{scratch}/fit")
    assert set(records.columns) >= {"cluster_id", "centroid", "id", "features"}
    assert records.count() == 4
    with pytest.raises(FileExistsError):
        jobs.single_fit_job(spark, f"{scratch}/centers.txt", f"{scratch}/data", f"{scratch}/fit", posts_format="xml")


def test_single_fit_capped(spark, scratch):
    make_input(scratch)
    docs = jobs.load_posts(spark, f"{scratch}/data", "xml")
    seeds = spark.createDataFrame([("cooking_posts--1--1",), ("movie_posts--1--1",)], "id string")
    rows = jobs.single_fit_rows(docs, seeds, f"{scratch}/capped", max_iter=1).collect()
    assert sum(r["distance"] ** 2 for r in rows) == pytest.approx(0.513119, abs=5e-7)


def test_vectorize_job(spark, scratch):
    make_input(scratch)
    vectors = jobs.vectorize_job(spark, f"{scratch}/data", f"{scratch}/vec", posts_format="xml")
    assert vectors.count() == 4
    weights = spark.read.parquet(f"{scratch}/vec/bucket_weights")
    assert weights.count() == 50 and weights.filter("bucket = 22").first()["doc_freq"] == 1
