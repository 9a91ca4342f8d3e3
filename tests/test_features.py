"""The feature chain against hand-computed weights and against pyspark.ml."""

import math

import pytest

from docclust.operators import features as feat

# Two tiny sites, made up for the test: cleaned post contents and their ids.
DOCS = [
    ("cooking_posts--1--1", "Bake the bread\n"),
    ("cooking_posts--2--2", "bake bread oven\n\noven\n"),
    ("movie_posts--1--1", "The movie actor\n"),
    ("movie_posts--2--2", "film actor movie movie\n"),
]

EXPECTED = {
    "cooking_posts--1--1": {15: 0.510826, 47: 0.510826},
    "cooking_posts--2--2": {15: 0.510826, 22: 0.916291, 42: 1.832581, 47: 0.510826},
    "movie_posts--1--1": {5: 0.510826, 12: 0.510826},
    "movie_posts--2--2": {3: 0.916291, 5: 1.021651, 12: 0.510826},
}


def test_vectorize_matches_hand_computed_weights(spark):
    docs = spark.createDataFrame(DOCS, "id string, content string")
    vectors, model = feat.vectorize(docs)
    got = {r["id"]: r["features"] for r in vectors.collect()}
    for doc, expected in EXPECTED.items():
        nonzero = {i: round(v, 6) for i, v in enumerate(got[doc]) if v}
        assert nonzero == expected
    idf = {r["bucket"]: r for r in model.idf.collect()}
    assert len(idf) == 50
    assert idf[15]["doc_freq"] == 2 and idf[15]["n_docs"] == 4
    assert idf[0]["idf"] == pytest.approx(math.log(5))


def test_idf_matches_spark_ml(spark):
    from pyspark.ml.feature import IDF
    from pyspark.ml.functions import array_to_vector, vector_to_array

    docs = spark.createDataFrame(DOCS + [("empty--1--1", ""), ("stops--1--1", "the a an")], "id string, content string")
    tf_df = feat.hashing_tf(feat.with_words(feat.with_tokens(docs)))
    ours = feat.apply_idf(tf_df, feat.fit_idf(tf_df, num_features=50))
    ml_in = tf_df.withColumn("raw", array_to_vector("counts"))
    ml = IDF(inputCol="raw", outputCol="v").fit(ml_in).transform(ml_in).withColumn("ml", vector_to_array("v"))
    joined = ours.join(ml.select("id", "ml"), "id").collect()
    assert len(joined) == 6
    for r in joined:
        assert r["features"] == pytest.approx(r["ml"], abs=1e-12)


def test_hashing_ml_matches_hashing_tf(spark):
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.functions import vector_to_array

    docs = spark.createDataFrame(DOCS, "id string, content string")
    words = feat.with_words(feat.with_tokens(docs))
    ours = feat.hashing_tf(words, hasher="ml")
    ml = HashingTF(inputCol="words", outputCol="v", numFeatures=50).transform(words).withColumn("ml", vector_to_array("v"))
    for r in ours.join(ml.select("id", "ml"), "id").collect():
        assert r["counts"] == r["ml"]


def test_token_statistics_and_collisions(spark):
    docs = spark.createDataFrame(DOCS, "id string, content string")
    words = feat.with_words(feat.with_tokens(docs))
    stats = {r["token"]: r for r in feat.token_statistics(words).collect()}
    assert stats["movie"]["doc_freq"] == 2 and stats["movie"]["n_occurrences"] == 3
    assert stats["oven"]["doc_freq"] == 1 and stats["oven"]["n_occurrences"] == 2
    assert stats[""]["bucket"] == 22
    coll = {r["bucket"]: r for r in feat.bucket_collisions(feat.token_statistics(words)).collect()}
    assert len(coll) == 50
    assert coll[5]["top_token"] == "movie"
    assert coll[0]["n_tokens"] == 0 and coll[0]["top_token"] is None


def test_wide_vectors_have_requested_width(spark):
    docs = spark.createDataFrame(DOCS, "id string, content string")
    vectors, _ = feat.vectorize(docs, num_features=1024)
    assert {len(r["features"]) for r in vectors.collect()} == {1024}


def test_cached_vectors_are_made_from_buckets_and_equal_the_others(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "Red fox, red hen"), (2, ""), (3, None), (4, "the fox\tran past the old mill"), (4, "hen")], "id int, content string")
    plain, plain_model = feat.vectorize(docs, num_features=1024)

    def wide(*args, **kwargs):
        raise AssertionError("counts of 1,024 numbers a row were made before the weights were known")

    monkeypatch.setattr(feat, "hashing_tf", wide)
    cached, model = feat.vectorize(docs, num_features=1024, cache=True)
    assert model.weights == plain_model.weights
    assert sorted(map(tuple, cached.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    cached.unpersist()
