"""Lloyd loop, sweeps and the step operators against known small cases and the brute-force model."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docclust.operators import assign as asg
from docclust.operators import centroids as cen
from docclust.operators import kernel, lloyd
from docclust.operators.seeding import seed_lenient, seed_random, seed_strict
from docclust.operators.sweep import kmeans_sweep, sweep_report
from tests import brute_force_model as ref

BASE = [("a", [1.0, 0.0]), ("b", [3.0, 1.0]), ("c", [0.0, 1.0]), ("d", [1.0, 3.0])]


def vectors(spark, rows, parts=None):
    df = spark.createDataFrame(rows, "id string, features array<double>")
    return df.repartition(parts) if parts else df


def seeds_of(spark, rows):
    return spark.createDataFrame([(i, c) for i, c in enumerate(rows)], "cluster_id int, centroid array<double>")


def assignment(result):
    return {r["id"]: (r["cluster_id"], r["distance"]) for r in result.assignments.collect()}


def test_fit_two_clusters(spark):
    res = lloyd.kmeans_fit(vectors(spark, BASE), seeds_of(spark, [[1.0, 0.0], [0.0, 1.0]]))
    got = assignment(res)
    assert {k: v[0] for k, v in got.items()} == {"a": 0, "b": 0, "c": 1, "d": 1}
    run = res.runs[0]
    assert run.iteration == 2 and run.converged
    assert run.sse == pytest.approx(0.0018, abs=5e-7)
    cents = {r["cluster_id"]: r["centroid"] for r in res.centroids.collect()}
    assert cents[0] == pytest.approx([2.0, 0.5]) and cents[1] == pytest.approx([0.5, 2.0])


def test_fit_capped_keeps_seed_centroids(spark):
    res = lloyd.kmeans_fit(vectors(spark, BASE), seeds_of(spark, [[1.0, 0.0], [0.0, 1.0]]), max_iter=1)
    run = res.runs[0]
    assert run.iteration == 1 and not run.converged
    assert run.sse == pytest.approx(0.005267, abs=5e-7)
    cents = {r["cluster_id"]: r["centroid"] for r in res.centroids.collect()}
    assert cents == {0: [1.0, 0.0], 1: [0.0, 1.0]}


@pytest.mark.parametrize("tie, expected", [("first", 0), ("last", 1)])
def test_tie_and_zero_vector(spark, tie, expected):
    cents = seeds_of(spark, [[1.0, 0.0], [0.0, 1.0]])
    rows = [("t", [1.0, 1.0]), ("z", [0.0, 0.0])]
    got = {r["id"]: (r["cluster_id"], r["distance"]) for r in asg.assign_clusters(vectors(spark, rows), cents, tie).collect()}
    assert got["t"][0] == expected
    assert got["z"] == (0, None)
    res = lloyd.kmeans(vectors(spark, rows), cents.withColumn("run_id", F.lit(0).cast("long")), tie_break=tie, max_iter=1)
    loop = assignment(res)
    assert loop["t"][0] == expected and loop["z"] == (0, None)


def test_identical_seeds_merge(spark):
    runs = spark.createDataFrame([(0, 2, ["a", "a"])], "run_id bigint, k int, seed_ids array<string>")
    res = kmeans_sweep(vectors(spark, BASE), runs)
    cents = [(r["cluster_id"], r["centroid"]) for r in res.centroids.collect()]
    assert len(cents) == 1 and cents[0][1] == pytest.approx([1.25, 1.25])
    assert {v[0] for v in assignment(res).values()} == {0}


def test_unknown_seed_fails(spark):
    runs = spark.createDataFrame([(0, 2, ["a", "zzz"])], "run_id bigint, k int, seed_ids array<string>")
    with pytest.raises(ValueError, match="zzz"):
        kmeans_sweep(vectors(spark, BASE), runs)


def test_random_seeds_capped_by_corpus(spark):
    runs = spark.createDataFrame([(0, 9, []), (1, 2, [])], "run_id bigint, k int, seed_ids array<string>")
    picks = seed_random(vectors(spark, BASE), runs, seed=3).collect()
    by_run = {}
    for r in picks:
        by_run.setdefault(r["run_id"], []).append(r["id"])
    assert sorted(by_run[0]) == ["a", "b", "c", "d"]
    assert len(by_run[1]) == 2 and len(set(by_run[1])) == 2
    again = seed_random(vectors(spark, BASE), runs, seed=3).collect()
    assert sorted(map(tuple, picks)) == sorted(map(tuple, again))
    with pytest.raises(ValueError):
        seed_random(vectors(spark, BASE), spark.createDataFrame([(0, 0)], "run_id bigint, k int"))


def test_random_seeds_large_corpus_exact_top_k(spark):
    rows = [(f"id{i:04d}", [float(i % 7), 1.0]) for i in range(3000)]
    vec = vectors(spark, rows)
    runs = spark.createDataFrame([(0, 5), (1, 40)], "run_id bigint, k int")
    picks = seed_random(vec, runs, seed=11)
    from docclust.operators.seeding import _uniform

    full = vec.crossJoin(runs.select("run_id")).withColumn("u", _uniform(11, F.col("run_id"), "id"))
    for run_id, k in ((0, 5), (1, 40)):
        expect = [r["id"] for r in full.filter(F.col("run_id") == run_id).orderBy("u", "id").limit(k).collect()]
        got = [r["id"] for r in picks.filter(F.col("run_id") == run_id).orderBy("cluster_id").collect()]
        assert got == expect


@pytest.mark.parametrize("dim, converged", [(49, True), (48, False)])
def test_shift_tolerance_depends_on_dimension(spark, dim, converged):
    before = spark.createDataFrame([(0, [0.0] * dim)], "cluster_id int, centroid array<double>")
    after = spark.createDataFrame([(0, [0.005] + [0.0] * (dim - 1))], "cluster_id int, centroid array<double>")
    row = cen.centroid_shift(before, after).first()
    assert row["converged"] is converged and row["max_shift"] == pytest.approx(0.005)


def test_shift_with_lost_cluster_is_not_converged(spark):
    before = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "cluster_id int, centroid array<double>")
    after = spark.createDataFrame([(0, [1.0, 0.0])], "cluster_id int, centroid array<double>")
    row = cen.centroid_shift(before, after).first()
    assert (row["n_before"], row["n_after"], row["max_shift"], row["converged"]) == (2, 1, 0.0, False)


def random_corpus(seed, n=80, dim=6):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        kind = rng.random()
        if kind < 0.05:
            v = [0.0] * dim
        elif kind < 0.15 and rows:
            v = list(rows[rng.randrange(len(rows))][1])
        else:
            v = [float(rng.choice([0, 0, 1, 2, 3, 5])) for _ in range(dim)]
        rows.append((f"doc{i:03d}", v))
    return rows


@pytest.mark.parametrize("seed, tie", [(1, "last"), (2, "first"), (3, "last"), (4, "first")])
def test_fit_matches_brute_force_model(spark, seed, tie):
    rows = random_corpus(seed)
    seeds = [rows[i][1] for i in (0, 1, 2, 3, 1)]
    res = lloyd.kmeans_fit(vectors(spark, rows, parts=3), seeds_of(spark, seeds), tie_break=tie)
    want = ref.fit(rows, seeds, tie=tie)
    got = assignment(res)
    for vid, cid, d in want["assignments"]:
        assert got[vid][0] == cid
        assert (got[vid][1] is None) == (d is None)
        if d is not None:
            assert got[vid][1] == pytest.approx(d, abs=1e-9)
    assert res.runs[0].iteration == want["iterations"]
    assert res.runs[0].converged == want["converged"]
    assert res.runs[0].sse == pytest.approx(want["sse"], abs=1e-9)


def test_sweep_runs_equal_single_fits_and_ignore_partitioning(spark):
    rows = random_corpus(7, n=60)
    ids = [r[0] for r in rows]
    runs = spark.createDataFrame(
        [(0, 2, [ids[0], ids[5]]), (1, 3, [ids[1], ids[2], ids[3]]), (2, 5, [ids[4], ids[9]])],
        "run_id bigint, k int, seed_ids array<string>",
    )
    a = kmeans_sweep(vectors(spark, rows, parts=2), runs)
    b = kmeans_sweep(vectors(spark, rows, parts=5), runs)
    rows_a = sorted(tuple(r) for r in a.assignments.select("run_id", "id", "cluster_id").collect())
    rows_b = sorted(tuple(r) for r in b.assignments.select("run_id", "id", "cluster_id").collect())
    assert rows_a == rows_b
    lookup = dict(rows)
    for run_id, seed_ids in ((0, [ids[0], ids[5]]), (1, [ids[1], ids[2], ids[3]]), (2, [ids[4], ids[9]])):
        want = ref.fit(rows, [lookup[s] for s in seed_ids], tie="first", max_iter=200)
        got = {r[1]: r[2] for r in rows_a if r[0] == run_id}
        assert got == {vid: cid for vid, cid, _ in want["assignments"]}
    summary = {r["run_id"]: r for r in a.summary.collect()}
    assert summary[2]["k"] == 5 and summary[2]["n_clusters"] <= 2


def test_sweep_report_line(spark):
    runs = spark.createDataFrame([(0, 2, ["a", "c"])], "run_id bigint, k int, seed_ids array<string>")
    res = kmeans_sweep(vectors(spark, BASE), runs)
    assert sweep_report(res).first()["report"] == "(2,(a,b),(c,d))"


def test_seed_lenient_orders_by_id_and_keeps_copies(spark):
    rows = BASE + [("a", [5.0, 5.0])]
    ids = spark.createDataFrame([("c",), ("a",), ("a",), ("zzz",)], "id string")
    got = [(r["cluster_id"], r["id"], r["centroid"]) for r in seed_lenient(vectors(spark, rows), ids).collect()]
    assert got == [(0, "a", [1.0, 0.0]), (1, "a", [5.0, 5.0]), (2, "c", [0.0, 1.0])]
    with pytest.raises(ValueError):
        seed_lenient(vectors(spark, rows), spark.createDataFrame([("nope",)], "id string"))


def test_seed_strict_keeps_listed_order_and_repeats(spark):
    runs = spark.createDataFrame([(4, 5, ["d", "a", "d"])], "run_id bigint, k int, seed_ids array<string>")
    got = [(r["cluster_id"], r["id"]) for r in seed_strict(vectors(spark, BASE), runs).orderBy("cluster_id").collect()]
    assert got == [(0, "d"), (1, "a"), (2, "d")]


def test_step_operators_agree_with_loop(spark):
    rows = random_corpus(5)
    vec = vectors(spark, rows)
    cents = seeds_of(spark, [rows[i][1] for i in (0, 3, 6)])
    sql = {r["id"]: (r["cluster_id"], r["distance"]) for r in asg.assign_clusters(vec, cents, "first").collect()}
    loop = assignment(lloyd.kmeans(vec, cents.withColumn("run_id", F.lit(0).cast("long")), tie_break="first", max_iter=1))
    assert {k: v[0] for k, v in sql.items()} == {k: v[0] for k, v in loop.items()}
    members = asg.assign_clusters(vec, cents, "first", keep=("features",))
    means = {r["cluster_id"]: (r["n_members"], r["centroid"]) for r in cen.update_centroids(members).collect()}
    want = ref.fit(rows, [rows[i][1] for i in (0, 3, 6)], tie="first", max_iter=2, tol=-1)
    for cid, c in want["centroids"].items():
        assert means[cid][1] == pytest.approx(c)
    sse = cen.clustering_sse(asg.assign_clusters(vec, cents, "first")).first()
    assert sse["n_docs"] == len(rows)
    assert sse["n_undefined"] == sum(1 for _, v in rows if not any(v))


def test_resume_after_pause_matches_uninterrupted(spark, scratch):
    rows = random_corpus(9, n=70)
    seeds = seeds_of(spark, [rows[i][1] for i in (0, 1, 2, 3)])
    full = lloyd.kmeans_fit(vectors(spark, rows), seeds, tie_break="last")
    state = f"{scratch}/state"
    lloyd.kmeans_fit(vectors(spark, rows), seeds, tie_break="last", state_dir=state, pause_after=1)
    resumed = lloyd.kmeans_fit(vectors(spark, rows), seeds, tie_break="last", state_dir=state)
    assert assignment(resumed) == assignment(full)
    assert resumed.runs[0].iteration == full.runs[0].iteration
    assert len(resumed.history_rows) == len(full.history_rows)


def test_margins(spark):
    cents = seeds_of(spark, [[1.0, 0.0], [0.0, 1.0], [1.0, 0.0]])
    members = spark.createDataFrame([("t", 0, [1.0, 1.0]), ("z", 0, [0.0, 0.0])], "id string, cluster_id int, features array<double>")
    got = {r["id"]: r for r in asg.assignment_margins(members, cents).collect()}
    assert got["t"]["best"] == pytest.approx(1 - 0.5**0.5)
    assert got["t"]["margin"] == pytest.approx(0.0)
    assert got["z"]["best"] is None and got["z"]["second"] is None and got["z"]["margin"] is None


def test_wide_vectors(spark):
    rows = random_corpus(13, n=50, dim=130)
    seeds = [rows[i][1] for i in (0, 1, 2)]
    res = lloyd.kmeans_fit(vectors(spark, rows, parts=3), seeds_of(spark, seeds), tie_break="last")
    want = ref.fit(rows, seeds, tie="last")
    assert {vid: cid for vid, cid, _ in want["assignments"]} == {k: v[0] for k, v in assignment(res).items()}
    assert res.runs[0].iteration == want["iterations"]
    cents = {r["cluster_id"]: r["centroid"] for r in res.centroids.collect()}
    for cid, c in want["centroids"].items():
        assert cents[cid] == pytest.approx(c)


def test_update_centroids_wide_path(spark):
    rows = [("a", 0, [1.0] * 300), ("b", 0, [3.0] * 300), ("c", 1, [0.5] * 300)]
    members = spark.createDataFrame(rows, "id string, cluster_id int, features array<double>")
    got = {r["cluster_id"]: (r["n_members"], r["centroid"]) for r in cen.update_centroids(members).collect()}
    assert got[0][0] == 2 and got[0][1] == [2.0] * 300
    assert got[1][0] == 1 and got[1][1] == [0.5] * 300


def test_grouped_sweep_equals_each_group_alone(spark):
    rows = random_corpus(21, n=90)
    grouped = [(vid, v, "s1" if i % 3 else "s2") for i, (vid, v) in enumerate(rows)]
    df = spark.createDataFrame(grouped, "id string, features array<double>, site string").repartition(3)
    runs = spark.createDataFrame([(0, 3, "s1"), (1, 4, "s2")], "run_id bigint, k int, group string")
    res = kmeans_sweep(df, runs, seed=4, group_col="site")
    got = {(r["run_id"], r["id"]): r["cluster_id"] for r in res.assignments.collect()}
    seeds = {}
    for r in res.centroids.collect():
        seeds.setdefault(r["run_id"], {})[r["cluster_id"]] = r["centroid"]
    start = seed_random(df, runs, seed=4, group_col="site").collect()
    first = {}
    for r in start:
        first.setdefault(r["run_id"], []).append((r["cluster_id"], r["centroid"]))
    for run_id, site in ((0, "s1"), (1, "s2")):
        members = [(vid, v) for vid, v, s in grouped if s == site]
        want = ref.fit(members, [c for _, c in sorted(first[run_id])], tie="first", max_iter=200)
        assert {vid: cid for vid, cid, _ in want["assignments"]} == {i: c for (r, i), c in got.items() if r == run_id}
    assert len(got) == len(rows)


def test_missing_vector_counts_as_zero(spark):
    rows = BASE + [("n", None)]
    cents = seeds_of(spark, [[1.0, 0.0], [0.0, 1.0]])
    sql = {r["id"]: (r["cluster_id"], r["distance"]) for r in asg.assign_clusters(vectors(spark, rows), cents, "last").collect()}
    res = lloyd.kmeans_fit(vectors(spark, rows), cents, max_iter=1)
    assert sql["n"] == (0, None) and assignment(res)["n"] == (0, None)
    members = asg.assign_clusters(vectors(spark, rows), cents, "first", keep=("features",))
    means = {r["cluster_id"]: r["centroid"] for r in cen.update_centroids(members).collect()}
    assert means[0] == pytest.approx([4.0 / 3, 1.0 / 3])
    assert res.runs[0].n_undefined == 1


def test_pairwise_agreement_equals_pair_counting(spark):
    from itertools import combinations

    from docclust.operators.sweep import pairwise_agreement

    rows = random_corpus(31, n=60)
    runs = spark.createDataFrame([(0, 3, []), (1, 3, []), (2, 4, [])], "run_id bigint, k int, seed_ids array<string>")
    res = kmeans_sweep(vectors(spark, rows), runs, seed=2)
    labels = {}
    for r in res.assignments.collect():
        labels.setdefault(r["run_id"], {})[r["id"]] = r["cluster_id"]
    got = {(r["run_a"], r["run_b"]): r["adjusted_rand"] for r in pairwise_agreement(res, [(0, 1), (0, 2)]).collect()}

    def ari(a, b):
        ids = sorted(a)
        pairs = list(combinations(ids, 2))
        both = sum(1 for x, y in pairs if a[x] == a[y] and b[x] == b[y])
        in_a = sum(1 for x, y in pairs if a[x] == a[y])
        in_b = sum(1 for x, y in pairs if b[x] == b[y])
        expected = in_a * in_b / len(pairs)
        bottom = (in_a + in_b) / 2 - expected
        return 1.0 if bottom == 0 else (both - expected) / bottom

    for (a, b), value in got.items():
        assert value == pytest.approx(ari(labels[a], labels[b]))


def test_missing_seed_vector_and_coordinate_count_as_zeros(spark):
    rows = [(0, None), (1, [3.0, None, 0.0]), (2, [2.0, 0.0, 0.0]), (3, [0.0, 1.0, None]), (4, [0.0, 5.0, 1.0]), (5, [None, 2.0, 0.0])]
    table = spark.createDataFrame(rows, "id long, features array<double>")
    filled = spark.createDataFrame([(i, [x or 0.0 for x in v or [0.0] * 3]) for i, v in rows], table.schema)
    ids = spark.createDataFrame([(0,), (1,), (3,)], "id long")
    fits = [lloyd.kmeans_fit(vectors, seed_lenient(vectors, ids)) for vectors in (table, filled)]
    found, want = (sorted(tuple(r) for r in fit.assignments.collect()) for fit in fits)
    assert found == want and len(found) == 6
    assert [r["centroid"] for r in fits[0].centroids.collect()] == [r["centroid"] for r in fits[1].centroids.collect()]
    assert seed_lenient(table, ids.filter("id = 0")).first()["centroid"] == [0.0, 0.0, 0.0]
    runs = spark.createDataFrame([(0, 2, [0, 1])], "run_id long, k int, seed_ids array<long>")
    assert [r["centroid"] for r in seed_strict(table, runs).collect()] == [[0.0] * 3, [3.0, 0.0, 0.0]]


def test_packed_vectors_keep_every_number_in_little_space():
    rng = np.random.default_rng(5)
    texts = np.zeros((2500, 1024))
    texts[np.arange(2500)[:, None], rng.integers(0, 1024, (2500, 20))] = rng.random((2500, 20)) + 0.5
    texts[1024:2048] = 0
    for X, most in ((texts, texts.nbytes / 20), (rng.random((1500, 3)), 1500 * 3 * 8)):
        groups = [None if i % 7 == 0 else f"g{i % 3}" for i in range(len(X))]
        batch = pa.RecordBatch.from_pydict({"features": pa.array(list(X), pa.list_(pa.float64())), "site": pa.array(groups)})
        packed = list(kernel.pack([batch], X.shape[1], "features", "site"))
        found = list(kernel.unpacked(packed, X.shape[1]))
        assert np.array_equal(np.concatenate([x for x, _ in found]), X)
        assert [g for _, own in found for g in own.to_pylist()] == groups
        assert sum(len(b["at"][0].as_py() or b"") + len(b["numbers"][0].as_py()) for b in packed) <= most
