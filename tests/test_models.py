"""What fitted models tell about their clusters, against plain Python over the fits' own rows."""

import os

import pytest

from docclust.operators import lloyd
from docclust.operators.seeding import seed_strict
from docclust.operators.sweep import best_runs
from docclust.plans import common, models


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_best_run_has_the_lowest_error(spark):
    vectors = spark.createDataFrame([(i, [float(x), float(y)]) for i, (x, y) in enumerate([(9, 1), (8, 1), (1, 9), (1, 8), (5, 5), (0, 0)])], "id long, features array<double>")
    # Runs 1 and 2 are equal; run 0 starts from neighbours and ends worse; run 3 is alone with its k.
    runs = spark.createDataFrame([(0, 2, [0, 0]), (1, 2, [0, 2]), (2, 2, [0, 2]), (3, 7, [4])], "run_id long, k int, seed_ids array<long>")
    result = lloyd.kmeans(vectors, seed_strict(vectors, runs), runs, tie_break="first")
    errors = {r.run_id: r.sse for r in result.runs}
    assert errors[1] == pytest.approx(errors[2]) and errors[0] > errors[1]
    result.runs[1].sse *= 1 + 1e-12  # the last digits of a sum may differ
    found = best_runs(result).collect()
    assert {(r["k"], r["run_id"]) for r in found} == {(2, 1), (7, 3)} and len(found) == 12
    own = {(r["run_id"], r["id"]): r["cluster_id"] for r in result.assignments.collect()}
    assert all(r["cluster_id"] == own[r["run_id"], r["id"]] for r in found)


def test_best_run_per_k_covers_every_id(spark, folder):
    rows = models.best_run_per_k_job(spark, folder).collect()
    ids = {r["id"] for r in common.post_docs(spark, folder).collect()}
    for k in {r["k"] for r in rows}:
        mine = [r for r in rows if r["k"] == k]
        assert len(mine) == len(ids) and {r["id"] for r in mine} == ids and len({(r["run_id"], r["sse"]) for r in mine}) == 1
