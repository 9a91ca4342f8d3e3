"""Queries over the post fit, sweeps and refreshes on a small made-up corpus with known clusters."""

import datetime
import tracemalloc

import numpy as np
import pytest

from docclust.operators import features as feat
from docclust.operators import near_duplicates as nd
from docclust.operators import saved_model
from docclust.plans import common, fits
from docclust.sources import posts as src
from docclust.streaming import jobs

POST_SCHEMA = (
    "file_name string, post_id string, post_type string, parent_id string, creation_date timestamp, "
    "last_activity_date timestamp, score int, owner_user_id bigint, title string, tags string, body string"
)
LINES = "line_no bigint, line string"
NOON = datetime.datetime(2020, 1, 1, 12, tzinfo=datetime.timezone.utc)

# Made-up posts for the test: two sites writing about bread (cluster 0) and films (cluster 1).
BODIES = {
    ("a", 1): "<p>bread oven bread</p>",
    ("a", 2): "bread oven",
    ("a", 3): "film movie actor",
    ("b", 1): "film movie movie",
    ("b", 2): "the bread bread",
    ("b", 3): "movie film",
    ("b", 4): "film film movie",
}
TOPIC = {f"{site}--{n}--1": int("bread" not in body) for (site, n), body in BODIES.items()}


def dump_row(post_id, body):
    return f'  <row Id="{post_id}" PostTypeId="1" CreationDate="2021-01-01T00:00:00.000" LastActivityDate="2021-01-01T00:00:00.000" Body="{body}" />'


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("posts"))
    posts = [(f"{site}.xml", str(n), "1", None, NOON, NOON, 0, None, None, None, body) for (site, n), body in BODIES.items()]
    posts.append(posts[1])  # one row twice
    seeds = {
        "centers.txt": ["a--1--1", "b--1--1"],
        "centers_messy.txt": ["b--1--1", "a--1--1", "a--1--1", " a--2--1", "A--3--1", "b--3--1\r", "", "z--9--1"],
    }
    runs = {"k_messy.txt": ["5| a--1--1 , b--1--1 ,", "2|a--1--1,a--1--1", " 3", "3|"], "k_random.txt": ["2", "9"]}
    # A made-up delta: a post that moved to films, a new one on bread, and a line that is cut off.
    lines = ['<?xml version="1.0" encoding="utf-8"?>', "<posts>", dump_row(2, "movie film actor"), dump_row(8, "oven bread"), '  <row Id="9" Body="cut', dump_row(7, "film movie"), "</posts>"]
    number = lambda named: [(name, i, line) for name, listed in named.items() for i, line in enumerate(listed, 1)]
    for name, rows, schema in (
        ("post_rows", posts, POST_SCHEMA),
        ("center_lists", number(seeds), f"list_name string, {LINES}"),
        ("run_specs", number(runs), f"file_name string, {LINES}"),
        ("dump_lines", number({"a.delta-1.xml": lines}), f"file_name string, {LINES}"),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("query", [fits.kmeans_fit_posts_messy_seeds, fits.kmeans_fit_posts_wide])
def test_single_fits_find_the_topics(spark, tables, query):
    found = query(spark, tables).collect()
    assert sorted((r["id"], r["cluster_id"]) for r in found) == sorted([*TOPIC.items(), ("a--2--1", 0)])
    assert all(0 <= r["distance"] + 1e-9 < 0.5 for r in found)


def test_messy_sweep(spark, tables):
    found = {}
    for run, k, doc, cluster in rows(fits.kmeans_sweep_messy(spark, tables)):
        found.setdefault((run, k), {})[doc] = cluster
    assert sorted(found) == [(0, 5), (1, 2), (2, 3), (3, 3)]
    assert found[0, 5] == TOPIC
    assert found[1, 2] == dict.fromkeys(TOPIC, 0)
    for run in ((2, 3), (3, 3)):
        assert found[run].keys() == TOPIC.keys() and set(found[run].values()) <= {0, 1, 2}


def test_restarted_stream_keeps_its_model(spark, tables, scratch):
    posts = spark.read.parquet(f"{tables}/post_rows.parquet")
    half = posts.filter("file_name = 'a.xml'"), posts.filter("file_name = 'b.xml'")

    def first_fit():
        fit, features = common.post_fit(spark, tables)
        return features, fit

    def no_refit():
        raise AssertionError("the saved model must be used")

    for part, fit in zip(half, (first_fit, no_refit)):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        features, clustering = saved_model.load_or_fit(spark, f"{scratch}/model", fit)
        jobs.stream_assign_posts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress", posts.schema, features, clustering)
    fit, features = common.post_fit(spark, tables)
    want = fit.score(features.transform(src.posts_as_docs(posts), "content"), keep=("id",)).select("id", "cluster_id", "distance")
    assert rows(spark.read.parquet(f"{scratch}/out").select("id", "cluster_id", "distance")) == rows(want)


def test_vectors_read_the_text_once(spark, tables):
    docs = src.posts_as_docs(spark.read.parquet(f"{tables}/post_rows.parquet"))
    vectors, _ = feat.vectorize(docs)
    assert not any("post_rows" in file for file in vectors.inputFiles())


def test_copied_vectors_are_paired_by_id(spark):
    # Made-up vectors: three copies, one close to them, one far away, a zero and a missing one.
    data = [("c", [1.0, 2.0]), ("a", [1.0, 2.0]), ("b", [1.0, 2.0]), ("d", [1.0, 2.01]), ("e", [2.0, -1.0]), ("z", [0.0, 0.0]), ("n", None)]
    found = nd.near_duplicate_pairs(spark.createDataFrame(data, "id string, features array<double>"))
    assert [r[:2] for r in rows(found)] == [("a", "b"), ("a", "c"), ("a", "d"), ("b", "c"), ("b", "d"), ("c", "d")]
    assert nd.near_duplicate_pairs(spark.createDataFrame([], "id string, features array<double>")).count() == 0


def test_band_layout_keeps_the_miss_rate():
    for n in (0, 1, 1000, 10**6, 10**10):
        bands, bits = nd.band_layout(n, 0.001)
        same_sign = 1 - 0.04472508 / 3.14159265  # the angle at cosine distance 0.001
        assert (1 - same_sign**bits) ** bands <= 0.001


def test_band_keys_hold_few_signs_at_a_time():
    rng = np.random.default_rng(3)
    vectors, planes, mix = rng.normal(size=(6000, 8)), rng.normal(size=(3000, 8)), rng.integers(-(2**63), 2**63, 100, dtype=np.int64)
    tracemalloc.start()
    found = nd.band_keys(vectors, planes, mix)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000
    assert (found[5990:] == ((vectors[5990:] @ planes.T >= 0).reshape(10, 30, 100).astype(np.int64) @ mix)).all()
