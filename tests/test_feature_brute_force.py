"""The feature chain over the post rows against a plain Python rebuild of every step."""

import math
import os
import re

import pytest

from docclust.functions.text import ENGLISH_STOP_WORDS
from docclust.plans import text
from tests.murmur import hash_sql, hash_standard

TAG = re.compile("<[^>\n\r\x85\u2028\u2029]*>")
SEP = "[ \t\n\x0b\x0c\r]"
STOP = set(ENGLISH_STOP_WORDS)


def py_tokens(content):
    low = content.lower()
    if low == "":
        return [""]
    trimmed = re.sub(SEP + "+\\Z", "", low)
    if trimmed == "":
        return []
    return re.split(SEP, trimmed)


def py_stem(name):
    return name.split(".", 1)[0]


def py_rows(spark, folder):
    posts = spark.read.parquet(f"{folder}/post_rows.parquet").collect()
    out = []
    for r in posts:
        doc_id = "--".join([py_stem(r["file_name"]), r["post_id"] or "", r["post_type"] or ""])
        words = [w for w in py_tokens(TAG.sub("", r["body"] or "")) if w not in STOP]
        out.append((doc_id, words))
    return out


def test_murmur_model_matches_known_buckets():
    sql = {"": 22, "cat": 6, "bake": 15, "bread": 47, "movie": 5, "film": 3, "oven": 42, "actor": 12, "café": 22}
    ml = {"": 22, "cat": 1, "bake": 15, "bread": 21, "movie": 39, "film": 3, "oven": 42, "actor": 44, "café": 11}
    assert {w: hash_sql(w) % 50 for w in sql} == sql
    assert {w: hash_standard(w) % 50 for w in ml} == ml


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_vectors_match_python_rebuild(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = py_rows(spark, folder)
    n = len(rows)
    counts = []
    for doc_id, words in rows:
        c = [0] * 50
        for w in words:
            c[hash_sql(w) % 50] += 1
        counts.append((doc_id, c))
    doc_freq = [sum(1 for _, c in counts if c[b] > 0) for b in range(50)]
    idf = [math.log((n + 1) / (df + 1)) for df in doc_freq]
    want = sorted((doc_id, tuple(round(c[b] * idf[b], 9) for b in range(50))) for doc_id, c in counts)
    got = sorted((r["id"], tuple(round(x, 9) for x in r["features"])) for r in text.vectorize_posts(spark, folder).collect())
    assert got == want
    fitted = {r["bucket"]: (r["doc_freq"], r["n_docs"]) for r in text.fit_idf(spark, folder).collect()}
    assert fitted == {b: (doc_freq[b], n) for b in range(50)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ml_counts_match_python_rebuild(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want = []
    for doc_id, words in py_rows(spark, folder):
        c = [0.0] * 50
        for w in words:
            c[hash_standard(w) % 50] += 1
        want.append((doc_id, tuple(c)))
    got = sorted((r["id"], tuple(r["counts"])) for r in text.hashing_tf_ml(spark, folder).collect())
    assert got == sorted(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_token_statistics_match_python_rebuild(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    occ, docs = {}, {}
    for _, words in py_rows(spark, folder):
        for w in words:
            occ[w] = occ.get(w, 0) + 1
        for w in set(words):
            docs[w] = docs.get(w, 0) + 1
    want = sorted((w, hash_sql(w) % 50, docs[w], occ[w]) for w in occ)
    got = sorted(tuple(r) for r in text.token_document_frequency(spark, folder).select("token", "bucket", "doc_freq", "n_occurrences").collect())
    assert got == want
    undefined = {r["id"] for r in text.undefined_distance_docs(spark, folder).collect()}
    assert all(isinstance(i, str) for i in undefined)
