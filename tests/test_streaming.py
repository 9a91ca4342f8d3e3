"""Streaming jobs: output after restarts equals the batch result, with nothing lost or repeated."""

import datetime

import pytest

from pyspark.sql import functions as F

from docclust.operators import corpus
from docclust.operators import features as feat
from docclust.operators import lloyd
from docclust.operators.seeding import seed_lenient
from docclust.sources import posts as src
from docclust.streaming import jobs

UTC = datetime.timezone.utc

# Made-up post rows for the test: two sites, a repeated row and a late row.
POSTS = [
    ("a_posts.xml", "1", "1", None, datetime.datetime(2020, 1, 1, 10, tzinfo=UTC), datetime.datetime(2020, 1, 2, tzinfo=UTC), 1, 5, "t", "<x>", "<p>bake the bread</p>"),
    ("a_posts.xml", "2", "2", "1", datetime.datetime(2020, 1, 1, 23, tzinfo=UTC), datetime.datetime(2020, 1, 3, tzinfo=UTC), 2, 6, None, None, "bread oven oven"),
    ("a_posts.xml", "2", "2", "1", datetime.datetime(2020, 1, 1, 23, tzinfo=UTC), datetime.datetime(2020, 1, 3, tzinfo=UTC), 2, 6, None, None, "bread oven oven"),
    ("b_posts.xml", "1", "1", None, datetime.datetime(2020, 1, 2, 1, tzinfo=UTC), datetime.datetime(2020, 1, 2, 2, tzinfo=UTC), 0, None, "m", "<y>", "the movie actor"),
    ("b_posts.xml", "2", "2", "1", datetime.datetime(2020, 1, 3, 1, tzinfo=UTC), datetime.datetime(2020, 1, 4, tzinfo=UTC), 3, 7, None, None, "film actor movie"),
    ("b_posts.xml", "3", "2", "1", datetime.datetime(2015, 6, 1, 1, tzinfo=UTC), datetime.datetime(2015, 6, 2, tzinfo=UTC), 3, 7, None, None, "the"),
]
POST_SCHEMA = (
    "file_name string, post_id string, post_type string, parent_id string, creation_date timestamp, "
    "last_activity_date timestamp, score int, owner_user_id bigint, title string, tags string, body string"
)

# Made-up delta dump lines for the test, one of them broken.
DELTA = [
    ("a_posts.delta-1.xml", 1, '<?xml version="1.0" encoding="utf-8"?>'),
    ("a_posts.delta-1.xml", 2, "<posts>"),
    ("a_posts.delta-1.xml", 3, '  <row Id="2" PostTypeId="2" LastActivityDate="2021-01-01T00:00:00.000" Body="new oven bread" />'),
    ("a_posts.delta-1.xml", 4, '  <row Id="9" PostTypeId="1" CreationDate="2026-12-01T00:00:00.000" LastActivityDate="2026-12-01T00:00:00.000" Body="movie film" />'),
    ("a_posts.delta-1.xml", 5, '  <row Id="10" Body="a & b" />'),
    ("a_posts.delta-1.xml", 6, "</posts>"),
]
LINE_SCHEMA = "file_name string, line_no bigint, line string"


def land_in_two(spark, rows, schema, folder):
    """Write the rows as two files; return a function that lands the second one later."""
    df = spark.createDataFrame(rows, schema)
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], schema).coalesce(1).write.parquet(f"{folder}/part1")

    def second():
        spark.createDataFrame(rows[half:], schema).coalesce(1).write.parquet(f"{folder}/part2")

    return df, f"{folder}/*", second


def fitted(spark):
    posts = spark.createDataFrame(POSTS, POST_SCHEMA)
    vectors, model = feat.vectorize(src.posts_as_docs(posts))
    seeds = seed_lenient(vectors, spark.createDataFrame([("a_posts--1--1",), ("b_posts--1--1",)], "id string"))
    return posts, model, lloyd.kmeans_fit(vectors, seeds)


def test_parse_stream_restart(spark, scratch):
    df, source, second = land_in_two(spark, DELTA, LINE_SCHEMA, f"{scratch}/in")
    schema = df.schema
    jobs.stream_parse_dump_lines(spark, source, f"{scratch}/out", f"{scratch}/ckpt", schema, files_per_batch=1)
    second()
    jobs.stream_parse_dump_lines(spark, source, f"{scratch}/out", f"{scratch}/ckpt", schema, files_per_batch=1)
    jobs.stream_parse_dump_lines(spark, source, f"{scratch}/out", f"{scratch}/ckpt", schema, files_per_batch=1)
    rows = sorted((r["file_name"], r["line_no"]) for r in spark.read.parquet(f"{scratch}/out/rows").collect())
    want, bad = src.parse_dump_lines(df)
    assert rows == sorted((r["file_name"], r["line_no"]) for r in want.collect())
    assert sorted(r["line_no"] for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()) == [5]


def test_assign_stream_equals_batch_scores(spark, scratch):
    posts, model, fit = fitted(spark)
    _, source, second = land_in_two(spark, POSTS, POST_SCHEMA, f"{scratch}/in")
    second()
    jobs.stream_assign_posts(spark, source, f"{scratch}/out", f"{scratch}/ckpt", posts.schema, model, fit, files_per_batch=1)
    got = sorted((r["id"], r["cluster_id"]) for r in spark.read.parquet(f"{scratch}/out").collect())
    want = sorted((r["id"], r["cluster_id"]) for r in fit.assignments.collect())
    assert got == want


def test_daily_counts_and_watermark(spark, scratch):
    posts, model, fit = fitted(spark)
    _, source, second = land_in_two(spark, POSTS, POST_SCHEMA, f"{scratch}/in")
    jobs.stream_cluster_daily_counts(spark, source, f"{scratch}/daily", f"{scratch}/c1", posts.schema, model, fit, files_per_batch=1)
    second()
    jobs.stream_cluster_daily_counts(spark, source, f"{scratch}/daily", f"{scratch}/c1", posts.schema, model, fit, files_per_batch=1)
    daily = jobs.latest_counts(spark, f"{scratch}/daily")
    assert daily.agg(F.sum("n_posts")).first()[0] == len(POSTS)
    assert daily.filter(F.col("day") == datetime.date(2015, 6, 1)).count() == 1
    jobs.stream_cluster_counts_watermark(spark, source, f"{scratch}/wm", f"{scratch}/c2", posts.schema, model, fit, delay="1 day", files_per_batch=1)
    assert spark.read.parquet(f"{scratch}/wm").agg(F.sum("n_posts")).first()[0] <= len(POSTS)


def test_dedupe_stream_restart(spark, scratch):
    posts = spark.createDataFrame(POSTS, POST_SCHEMA)
    _, source, second = land_in_two(spark, POSTS, POST_SCHEMA, f"{scratch}/in")
    jobs.stream_dedupe_doc_ids(spark, source, f"{scratch}/out", f"{scratch}/ckpt", posts.schema, files_per_batch=1)
    second()
    jobs.stream_dedupe_doc_ids(spark, source, f"{scratch}/out", f"{scratch}/ckpt", posts.schema, files_per_batch=1)
    ids = [r["id"] for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert sorted(ids) == sorted({"a_posts--1--1", "a_posts--2--2", "b_posts--1--1", "b_posts--2--2", "b_posts--3--2"})


@pytest.mark.parametrize("compact_every", [1, 100])
def test_upsert_stream_equals_batch_refresh(spark, scratch, compact_every):
    base = spark.createDataFrame(POSTS, POST_SCHEMA)
    df, source, second = land_in_two(spark, DELTA, LINE_SCHEMA, f"{scratch}/in")

    def run():
        jobs.stream_upsert_corpus(
            spark, base, source, f"{scratch}/corpus", f"{scratch}/ckpt", df.schema, compact_every=compact_every, files_per_batch=1
        )

    run()
    second()
    run()
    run()
    streamed = sorted(tuple(r) for r in jobs.current_corpus(spark, f"{scratch}/corpus").collect())
    rows, _ = src.parse_dump_lines(df)
    batch = corpus.upsert_latest(corpus.as_corpus_rows(base, "base"), corpus.as_corpus_rows(rows, "delta"))
    assert streamed == sorted(tuple(r) for r in batch.collect())
    jobs.compact_corpus(spark, f"{scratch}/corpus")
    assert sorted(tuple(r) for r in jobs.current_corpus(spark, f"{scratch}/corpus").collect()) == streamed
    twice = corpus.upsert_latest(batch, corpus.as_corpus_rows(rows, "delta"))
    assert sorted(tuple(r) for r in twice.collect()) == streamed
    by_id = {r["id"]: r for r in batch.collect()}
    assert by_id["a_posts--2--2"]["source"] == "delta" and by_id["a_posts--2--2"]["body"] == "new oven bread"
    assert by_id["a_posts--1--1"]["source"] == "base"
    assert "a_posts--9--1" in by_id
    quarantined = spark.read.parquet(f"{scratch}/corpus/quarantine").collect()
    assert [r["line_no"] for r in quarantined] == [5]


def test_unfinished_snapshot_is_ignored(spark, scratch):
    rows = spark.createDataFrame([(1,)], "n int")
    for number in (-1, 3, 12):
        jobs.write_snapshot(rows, scratch, number)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/snapshots/upto=20.cut-off")
    number, folder = jobs.latest_snapshot(spark, scratch)
    assert number == 12 and spark.read.parquet(folder).count() == 1
    assert jobs.latest_snapshot(spark, f"{scratch}/none") is None
