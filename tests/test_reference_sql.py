"""Spark queries against their DuckDB reference SQL over the same tables."""

import math
import os

import duckdb
import pytest

from docclust.plans import fits, reference_sql, steps, text

QUERIES = {
    "doc_ids": text.doc_ids,
    "strip_tags": text.strip_tags,
    "duplicate_doc_ids": text.duplicate_doc_ids,
    "exact_duplicate_contents": text.exact_duplicate_contents,
    "read_seed_ids": steps.read_seed_ids,
    "center_list_audit": steps.center_list_audit,
    "seed_lenient": steps.seed_lenient,
    "cosine_distances": steps.cosine_distances,
    "assign_first_tie": steps.assign_first_tie,
    "assign_last_tie": steps.assign_last_tie,
    "cluster_members": steps.cluster_members,
    "cluster_member_rows": steps.cluster_member_rows,
    "clustering_sse": steps.clustering_sse,
    "read_run_specs": steps.read_run_specs,
    "validate_run_seeds": steps.validate_run_seeds,
    "run_spec_failures": steps.run_spec_failures,
    "update_centroids": steps.update_centroids,
    "centroid_shift": steps.centroid_shift,
    "kmeans_fit_archive": fits.kmeans_fit_archive,
    "resume_interrupted_fit": fits.resume_interrupted_fit,
    "kmeans_fit_embeddings": fits.kmeans_fit_embeddings,
    "kmeans_sweep_embeddings": fits.kmeans_sweep_embeddings,
    "fit_summary": fits.fit_summary,
    "sweep_elbow": fits.sweep_elbow,
    "assignment_margins": fits.assignment_margins,
    "simplified_silhouette": fits.simplified_silhouette,
}

TABLES = ("post_rows", "archived_vectors", "center_lists", "run_specs", "dump_lines", "documents", "embeddings")


def norm(v):
    """Rows compare on their non-float parts exactly and on floats to 1e-9 (sums differ in order)."""
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def floats(v):
    if isinstance(v, float):
        return [v]
    if isinstance(v, (list, tuple)):
        return [x for e in v for x in floats(e)]
    return []


def keys(v):
    if isinstance(v, float):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(keys(x) for x in v)
    return v


def rows_of(records):
    return sorted((tuple(r) for r in records), key=lambda r: repr((keys(r), norm(r))))


def assert_same(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert keys(g) == keys(w)
        for a, b in zip(floats(g), floats(w)):
            assert a == pytest.approx(b, abs=1e-9, rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = rows_of(con.execute(reference_sql.ORACLES[name]).fetchall())
    got = rows_of(QUERIES[name](spark, folder).collect())
    assert_same(got, want)
