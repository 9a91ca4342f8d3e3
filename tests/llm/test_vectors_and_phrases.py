"""Centroid clustering, near-duplicate vectors and phrases against plain Python on small rows, odd ones included."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docclust.llm import clustering, collocations, vector_duplicates

NAN, INF = float("nan"), float("inf")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# --- centroid clustering ------------------------------------------------------------------------


def plain_clusters(vectors, k, rounds, seed):
    start = sorted(vectors, key=lambda v: (hashlib.sha256(f"{seed}:{v[0]}".encode()).hexdigest(), v[1]))
    centroids = [v for _, v in start[:k]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(centroids)), key=lambda j: (square(v, centroids[j]), j))
    for _ in range(rounds):
        at = [nearest(v) for _, v in vectors]
        for j in set(at):
            members = [v for (_, v), c in zip(vectors, at) if c == j]
            centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, nearest(v), square(v, centroids[nearest(v)])) for i, v in vectors]
    total = Counter()
    for _, c, d in found:
        total[c] += d
    return sorted(((i, c, d, total[c], sum(total.values()), centroids[c]) for i, c, d in found), key=repr)


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_clusters_equal_exact_means_and_distances(spark, rounds):
    rng = np.random.default_rng(2)
    # Few different whole numbers, so that equal distances, equal vectors and empty clusters are common.
    points = [(i, [int(x) for x in rng.integers(-3, 4, 3)]) for i in range(120)] + [(7, [1, 1, 1]), (7, [1, 1, 1])]
    table = spark.createDataFrame(points, "id long, vector array<long>").repartition(5)
    assert rows_of(clustering.cluster(table, 9, rounds, seed=3)) == plain_clusters(points, 9, rounds, 3)


def test_scaled_vectors_leave_out_what_cannot_be_clustered(spark):
    rows = [(1, [0.5, -0.0001], "x"), (2, None, "x"), (3, [1.0], "x"), (4, [1.0, None], "x"), (5, [NAN, 1.0], "x"), (6, [1.0, -INF], "x"), (None, [2.0, 3.0], "x"), (1, [0.5, -0.0001], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string")
    assert rows_of(clustering.whole_vectors(table, 2)) == [(1, [512, -1]), (1, [512, -1]), (None, [2048, 3072])]
    with pytest.raises(Exception, match="too large"):
        clustering.whole_vectors(spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<double>"), 2).collect()


def test_fewer_rows_than_clusters(spark):
    table = spark.createDataFrame([(None, [5, 5]), (1, [0, 0])], "id long, vector array<long>")
    assert [(r["id"], r["cluster"], r["inertia"]) for r in clustering.cluster(table, 8, 3, seed=1).orderBy("cluster").collect()] == [(1, 0, 0), (None, 1, 0)]
    assert clustering.cluster(table.limit(0), 8, 3, seed=1).count() == 0


def test_large_components_stay_exact(spark):
    big = (1 << 27) - 1
    points = [(i, [big * s, -big * s] * 32) for i, s in enumerate((1, -1, 1))] + [(3, [big - 1] * 64)]
    table = spark.createDataFrame(points, "id long, vector array<long>")
    assert rows_of(clustering.cluster(table, 2, 2, seed=3)) == plain_clusters(points, 2, 2, 3)


# --- near-duplicate vectors ---------------------------------------------------------------------


def plain_groups(rows, threshold):
    fine = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)
    width = max((len(v) for _, v, _ in rows if v), default=1)
    unit = [np.array(list(v) + [0.0] * (width - len(v))) / np.linalg.norm(v) if fine(v) and label is not None else None for _, v, label in rows]
    n = len(rows)
    linked = [[j for j in range(n) if j != i and unit[i] is not None and unit[j] is not None and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= threshold] for i in range(n)]
    found = []
    for i in range(n):
        seen, queue = {i}, [i]
        while queue:
            new = [j for j in linked[queue.pop()] if j not in seen]
            seen.update(new)
            queue += new
        found.append((rows[i][0], len(linked[i]), min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)))
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(8)
    rows = []
    for group in range(40):
        centre = rng.normal(size=16)
        # From clear copies to pairs just below the threshold.
        rows += [(centre + rng.normal(size=16) * 0.02 * (group % 10), group % 3) for _ in range(8)]
    return [(1000 - i, np.float32(v).tolist(), label) for i, (v, label) in enumerate(rows)]


def test_links_and_groups_equal_all_pairs(spark, vectors, monkeypatch):
    odd = [(5, None, 1), (6, [0.0] * 16, 1), (7, [NAN] * 16, 1), (8, [None] * 16, 1), (9, [INF] * 16, 1), (10, vectors[0][1], None), (11, [], 1), (None, vectors[3][1], 0), (None, [1.0], 9)]
    rows = vectors + vectors[:3] + odd + [(12, [2.0 * x for x in vectors[9][1]], vectors[9][2])]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "vec_id long, embedding array<float>, label int, number int, key string").repartition(4)
    want = plain_groups(rows, 0.98)
    assert sum(n > 0 for _, n, _ in want) > 100
    assert rows_of(vector_duplicates.near_duplicate_vectors(table)) == want
    # A crowded meeting is dealt into parts.
    monkeypatch.setattr(vector_duplicates, "_PART", 3)
    assert rows_of(vector_duplicates.near_duplicate_vectors(table)) == want


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert rows_of(vector_duplicates.near_duplicate_vectors(table)) == [(1, 0, 1)]
    assert vector_duplicates.near_duplicate_vectors(table.limit(0)).count() == 0


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(4)
    a, noise = vector_duplicates.unit_vectors(list(rng.normal(size=(400, 32))), 32), rng.normal(size=(400, 32))
    noise -= (noise * a).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + math.sqrt(1 - 0.81) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    turn = vector_duplicates.rotations(32, 200, seed=1)
    signs, fit = vector_duplicates.encode(a, turn)
    found = vector_duplicates.estimates(signs, fit, b @ turn)
    assert abs(found.mean() - 0.9) < 0.005
    assert (found >= vector_duplicates.lowest_estimate(0.9, fit, turn)).all()
    # Unrelated vectors are told apart without their cosine.
    assert (vector_duplicates.estimates(signs, fit, a[::-1] @ turn) < vector_duplicates.lowest_estimate(0.98, fit, turn)).all()


# --- phrases ------------------------------------------------------------------------------------


def plain_phrases(docs, threshold, top):
    count, size = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(words)
            count.update((lang, *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {p: a for p, a in count.items() if len(p) > 2 and a >= threshold}
    covered = {q for p, a in found.items() if len(p) == 4 for q in (p[:3], (p[0], *p[2:])) if 100 * a >= 50 * found[q]}
    ranked = {}
    for p, a in found.items():
        if p not in covered:
            score, _, left, right = min((1_000_000 * a * a // (count[p[: k + 1]] * count[(p[0], *p[k + 1 :])]), k, count[p[: k + 1]], count[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1))
            ranked.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, size[lang], -score) for lang, all_ in ranked.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(all_)[:top], 1))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(6)
    words = ["Aa", "b", "ç", "東京", "e\x1c", "F\x00", "g-g", "İ"]
    odd = [(None, None), ("en", ""), ("en", " \t .,\n"), (None, "Aa b aA B"), ("und", "aa b"), ("en", "aa " * 5000), ("en", "b\tb\x0bb b")]
    # Frequent phrases come late in some languages, and differ between them.
    return odd + [(("en", "de", None)[i % 3], " ".join(rng.choice(words[i % 3 :], 30, p=None)) + rng.choice([".", "!", "\r\n", " "])) for i in range(90)] * 2


@pytest.mark.parametrize("shards, threshold, top", [(1, 2, 1000), (3, 10, 1000), (4, 25, 7)])
def test_phrases_equal_plain_counts(spark, texts, shards, threshold, top):
    table = spark.createDataFrame([(*t, 1, "x") for t in texts], "lang string, text string, n int, word string").repartition(3)
    want = plain_phrases(texts, threshold, top)
    assert len(want) > 10
    assert rows_of(collocations.collocations(table, top, threshold, shards=shards)) == sorted(want, key=repr)


def test_phrases_are_exact_when_places_are_shared(spark, texts, monkeypatch):
    monkeypatch.setattr(collocations, "_PLACES", 1 << 15)
    monkeypatch.setattr(collocations, "_TOKENS_AT_ONCE", 50)
    monkeypatch.setattr(collocations, "_WORDS_REMEMBERED", 4)
    table = spark.createDataFrame(texts, "lang string, text string")
    assert rows_of(collocations.collocations(table, 1000, 10)) == sorted(plain_phrases(texts, 10, 1000), key=repr)


def test_late_words_get_a_full_circle_where_another_pair_marked_their_place():
    numbers, hashes, shards, found = np.array([1, 2, 3]), np.arange(4, dtype=np.uint64), 3, 0
    for step in range(9):
        words, pairs = (np.full(collocations._PLACES, collocations._NEVER, np.uint8) for _ in range(2))
        # The first word becomes frequent in step 3, but the places of both pairs were marked in step 2.
        for table, places, since in ((words, [2, 3], 1), (pairs, [1, 2], 2), (words, [1], 3)):
            if since <= step:
                table[places] = since
        found += collocations.count_phrases(numbers, hashes, words, pairs, step, shards)[-1][-1].sum()
    assert found == shards


def test_no_phrases(spark):
    table = spark.createDataFrame([("en", None), (None, "one two three")], "lang string, text string")
    assert collocations.collocations(table).count() == 0
    assert collocations.collocations(table.limit(0)).count() == 0


def test_scores_of_very_frequent_phrases_are_exact(spark):
    n, left, right = 3_000_000_000_001, 3_000_000_000_007, 4_000_000_000_009
    row = spark.createDataFrame([(n, left, right)], "n long, l long, r long")
    assert row.select(collocations.attraction(F.col("n"), F.col("l"), F.col("r"))).first()[0] == 1_000_000 * n * n // (left * right)
