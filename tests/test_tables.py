"""Table queries on the shared test tables: known cluster sizes, laws and tolerances."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from docclust.operators import near_duplicates as nd
from docclust.operators.points import generate_point_clusters
from docclust.plans import common, fits, similarity, steps, text


def folder(root, scale):
    return os.path.join(root, scale)


def sizes(df, col="n_docs"):
    return [r[col] for r in df.orderBy("cluster_id").collect()]


def test_flagship_sizes(spark, data_root):
    assert sizes(fits.flagship_cluster_sizes(spark, folder(data_root, "sf0.001"))) == [30, 5, 38, 119, 1, 7]


def test_capped_documents_fit(spark, data_root):
    rows = fits.kmeans_fit_documents_capped(spark, folder(data_root, "sf0.01")).orderBy("cluster_id").collect()
    assert [r["n_docs"] for r in rows] == [673, 4, 21, 228, 42, 32]
    assert rows[0]["sse"] == pytest.approx(40.460147, abs=1e-5)


def test_embeddings_fit(spark, data_root):
    df = fits.kmeans_fit_embeddings(spark, folder(data_root, "sf0.001"))
    assert sizes(df.groupBy("cluster_id").agg(F.count("*").alias("n_docs"))) == [84, 72, 81, 89, 94, 80]
    sse = df.agg(F.sum(F.col("distance") ** 2)).first()[0]
    assert sse == pytest.approx(289.374008, abs=1e-5)


def test_archive_sweep_laws(spark, data_root):
    d = folder(data_root, "sf0.001")
    df = fits.kmeans_sweep_archive(spark, d)
    n_ids = common.table(spark, d, "archived_vectors").select("id").distinct().count()
    per_run = df.groupBy("run_id", "k").agg(F.count("*").alias("n"), F.count_distinct("id").alias("ids"), F.count_distinct("cluster_id").alias("c")).collect()
    assert len(per_run) == 10
    for r in per_run:
        assert r["n"] == r["ids"] == n_ids
        assert r["c"] <= r["k"]


def test_fit_history_and_summary(spark, data_root):
    d = folder(data_root, "sf0.001")
    hist = fits.fit_history(spark, d).orderBy("iteration").collect()
    assert [r["iteration"] for r in hist] == list(range(1, len(hist) + 1))
    assert not any(r["converged"] for r in hist[:-1])
    summary = {r["run_id"]: r for r in fits.fit_summary(spark, d).collect()}
    assert sorted(summary) == list(range(8))
    assert [summary[r]["k"] for r in range(8)] == [2, 5, 4, 3, 6, 3, 2, 4]
    elbow = fits.sweep_elbow(spark, d).collect()
    assert sorted(r["k"] for r in elbow) == list(range(2, 13))


def test_resume_equals_uninterrupted(spark, data_root):
    d = folder(data_root, "sf0.001")
    a = sorted(tuple(r) for r in fits.kmeans_fit_archive(spark, d).collect())
    b = sorted(tuple(r) for r in fits.resume_interrupted_fit(spark, d).collect())
    assert a == b


def test_random_sweep_is_reproducible(spark, data_root):
    d = folder(data_root, "odd")
    a = sorted(tuple(r) for r in fits.kmeans_sweep_random(spark, d, seed=5).collect())
    b = sorted(tuple(r) for r in fits.kmeans_sweep_random(spark, d, seed=5).collect())
    assert a == b
    per_run = {}
    for run_id, k, _id, cid in a:
        per_run.setdefault((run_id, k), set()).add(cid)
    assert all(len(c) <= k for (_, k), c in per_run.items())


def test_per_site_laws(spark, data_root):
    d = folder(data_root, "sf0.001")
    df = fits.per_site_kmeans(spark, d)
    assert df.count() == df.select("id").distinct().count()
    assert df.filter(F.col("site") != F.substring_index("id", "--", 1)).count() == 0
    assert df.groupBy("site").agg(F.count_distinct("cluster_id").alias("c")).filter(F.col("c") > 4).count() == 0


def test_approx_distinct_within_tolerance(spark, data_root):
    d = folder(data_root, "sf0.01")
    approx = {r["site"]: r["n_distinct"] for r in text.approx_distinct_tokens(spark, d).collect()}
    words = text.remove_stop_words(spark, d).select(F.substring_index("id", "--", 1).alias("site"), F.explode("words").alias("w"))
    exact = {r["site"]: r["n"] for r in words.groupBy("site").agg(F.count_distinct("w").alias("n")).collect()}
    for site, n in exact.items():
        assert abs(approx[site] - n) <= 0.05 * n


def test_near_duplicates_match_brute_force(spark, data_root):
    d = folder(data_root, "sf0.01")
    got = {(r["id_a"], r["id_b"]): r["distance"] for r in similarity.near_duplicate_pairs(spark, d).collect()}
    rows = common.archive_vectors(spark, d).collect()
    ids = [r["id"] for r in rows]
    X = np.array([r["features"] for r in rows])
    n = np.linalg.norm(X, axis=1)
    keep = n > 0
    Xn = X[keep] / n[keep][:, None]
    kid = [i for i, k in zip(ids, keep) if k]
    dist = 1 - Xn @ Xn.T
    want = {}
    for i in range(len(kid)):
        for j in range(len(kid)):
            if kid[i] < kid[j] and dist[i, j] <= 0.001:
                key = (kid[i], kid[j])
                want[key] = min(want.get(key, 1.0), dist[i, j])
    assert set(got) <= set(want)
    assert len(got) >= 0.95 * len(want)
    for key, v in got.items():
        assert v == pytest.approx(want[key], abs=1e-9)


def test_near_duplicates_never_pair_an_id_with_itself(spark):
    # Made-up vectors for the test: one id twice with nearly equal vectors, and a copy under another id.
    rows = [("x", [1.0, 2.0, 3.0]), ("x", [1.0, 2.0, 3.0001]), ("y", [2.0, 4.0, 6.0]), ("z", [0.0, 0.0, 0.0]), ("w", [0.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "id string, features array<double>")
    got = sorted((r["id_a"], r["id_b"]) for r in nd.near_duplicate_pairs(df).collect())
    assert got == [("x", "y")]


@pytest.mark.parametrize(
    "k, n, rows, centres",
    [(2, 4, 18, [(0, 0), (104, 104)]), (2, 25, 50, [(0, 0), (125, 125)]), (3, 1, 3, [(0, 0), (101, 101), (202, 202)])],
)
def test_point_clusters(spark, k, n, rows, centres):
    pts = generate_point_clusters(spark, k, n).orderBy("point_id").collect()
    assert len(pts) == rows
    per = rows // k
    assert [(p["x"], p["y"]) for p in pts[::per]] == centres
    if n == 4:
        assert [(p["x"], p["y"]) for p in pts[1:9]] == [(-1, 0), (1, 0), (0, 1), (0, -1), (1, 1), (-1, -1), (1, -1), (-1, 1)]


def test_center_audit_explains_messy_seeds(spark, data_root):
    d = folder(data_root, "sf0.001")
    audit = {(r["list_name"], r["line_no"]): r["n_matches"] for r in steps.center_list_audit(spark, d).collect()}
    lines = {(r["list_name"], r["line_no"]): r["line"] for r in common.table(spark, d, "center_lists").collect()}
    for key, line in lines.items():
        if line != line.strip() or line == "" or line.isupper():
            assert audit[key] == 0
