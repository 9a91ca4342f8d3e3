"""Results must not depend on the size of a model, the order of rows or the number of partitions."""

import datetime
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from docclust.functions import text as tf
from docclust.operators import assign, corpus, kernel, lloyd
from docclust.operators import features as feat
from docclust.operators.seeding import seed_lenient
from docclust.plans import jobs
from docclust.sources import posts as src
from docclust.streaming import jobs as streams

UTC = datetime.timezone.utc


@pytest.mark.parametrize("tie", ["first", "last"])
def test_more_centroids_than_one_block(tie):
    rng = np.random.default_rng(3)
    # Whole numbers, so that products are exact and ties are real.
    X = rng.integers(-9, 10, (300, 3)).astype(float)
    C = rng.integers(-9, 10, (2 * kernel.CENTROID_BLOCK + 50, 3)).astype(float)
    C[5], C[-1], X[0], C[7] = X[3], X[3], 0, 0
    pos, best = kernel.nearest(X, np.sqrt((X * X).sum(axis=1)), C, tie)
    whole = kernel.cosine_matrix(X, np.sqrt((X * X).sum(axis=1)), C)
    for row in range(1, len(X)):
        ties = np.flatnonzero(whole[row] == np.nanmin(whole[row]))
        assert pos[row] == (ties[0] if tie == "first" else ties[-1]) and best[row] == whole[row][pos[row]]
    assert pos[0] == 0 and np.isnan(best[0])


def test_many_centroids_are_assigned(spark):
    rows = [(i, [float(np.cos(i)), float(np.sin(i))]) for i in range(1500)]
    centroids = spark.createDataFrame(rows, "cluster_id int, centroid array<double>")
    vectors = centroids.select(F.col("cluster_id").alias("id"), F.col("centroid").alias("features"))
    found = assign.assign_clusters(vectors, centroids)
    assert found.filter("id <> cluster_id").count() == 0


def test_tokenizer_takes_long_blanks_in_stride(spark):
    text = "a" + " " * 1_000_000 + "b  "
    start = time.perf_counter()
    n = spark.createDataFrame([(text,)], "t string").select(F.size(tf.tokenize("t"))).first()[0]
    assert n == 1_000_001 and time.perf_counter() - start < 20


def test_dump_lines_are_parsed_once(spark):
    lines = spark.createDataFrame([("a.xml", 1, '<row Id="1" />')], "file_name string, line_no long, line string")
    plan = src.parse_dump_lines(lines)[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_refresh_is_repeatable_for_equal_times(spark):
    day = datetime.datetime(2024, 5, 1, tzinfo=UTC)
    # Made-up versions of one post that share their time.
    rows = [("a.xml", "1", "1", None, day, day, n, None, None, None, f"body {n}") for n in range(40)]
    schema = "file_name string, post_id string, post_type string, parent_id string, creation_date timestamp, last_activity_date timestamp, score int, owner_user_id long, title string, tags string, body string"
    table = spark.createDataFrame(rows, schema)
    picked = {
        corpus.upsert_latest(corpus.as_corpus_rows(table.limit(0), "base"), corpus.as_corpus_rows(order.repartition(parts), "delta")).first()["body"]
        for parts in (1, 3, 7)
        for order in (table, table.orderBy("score"), table.orderBy(F.desc("score")))
    }
    assert len(picked) == 1


def test_jobs_keep_bad_dump_lines(spark, scratch):
    with open(f"{scratch}/a.xml", "w") as file:
        file.write('<posts>\n<row Id="1" PostTypeId="1" Body="bread" />\n<row Id="2" Body="a & b" />\n</posts>\n')  # made-up, line 3 is broken
    jobs.vectorize_job(spark, f"{scratch}/a.xml", f"{scratch}/out", "lines")
    assert [(r["file_name"], r["line_no"]) for r in spark.read.parquet(f"{scratch}/out_quarantine").collect()] == [("a.xml", 3)]


def test_watermark_drops_only_the_late_row(spark, scratch):
    """Thirty days of posts in order, with one row that comes ten days after its time."""
    days = [datetime.datetime(2024, 1, 1, 12, tzinfo=UTC) + datetime.timedelta(days=d) for d in range(30)]
    rows = [("a.xml", str(n), "1", day, ("bread oven", "movie actor")[n % 2]) for n, day in enumerate(d for d in days for _ in range(2))]
    late = ("a.xml", "999", "1", days[10], "bread oven")
    schema = "file_name string, post_id string, post_type string, creation_date timestamp, body string"
    table = spark.createDataFrame(rows, schema)
    vectors, model = feat.vectorize(src.posts_as_docs(table))
    fit = lloyd.kmeans_fit(vectors, seed_lenient(vectors, spark.createDataFrame([("a--0--1",), ("a--1--1",)], "id string")))
    for n, part in enumerate((rows[:20], rows[20:42], rows[42:52], rows[52:] + [late])):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{scratch}/in/{n}")
        time.sleep(0.1)
    streams.stream_cluster_counts_watermark(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/checkpoint", table.schema, model, fit, delay="5 days", files_per_batch=1)
    found = {}
    for r in spark.read.parquet(f"{scratch}/out").collect():
        found[r["day"]] = found.get(r["day"], 0) + r["n_posts"]
    closed = [d.date() for d in days if d.date() < (days[-1] - datetime.timedelta(days=5)).date()]
    assert found == {d: 2 for d in closed}
