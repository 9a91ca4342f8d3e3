"""Tag stripping, tokens, stop words, hash buckets and document ids."""

import pytest

from docclust.functions import text as tf
from docclust.functions import vectors as vf
from docclust.operators import features as feat


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "body, expected",
    [
        ("<p>a</p><p>b</p>", "ab"),
        ("1 < 2 and 3 > 2", "1  2"),
        ("<a\nhref='x'>y</a>", "<a\nhref='x'>y"),
        ("<a\u2028b>c</a>", "<a\u2028b>c"),
        ("<a\u0085b>c</a>", "<a\u0085b>c"),
        ("a &amp; b &lt;p&gt;", "a &amp; b &lt;p&gt;"),
        ("  Mixed CASE\t", "  Mixed CASE\t"),
        (None, ""),
    ],
)
def test_strip_tags(spark, body, expected):
    assert one(spark, tf.strip_tags("s"), body) == expected


@pytest.mark.parametrize(
    "content, expected",
    [
        ("A  b\n\nc \n", ["a", "", "b", "", "c"]),
        (" a", ["", "a"]),
        ("", [""]),
        (" \n", []),
        ("x\x0by\x0cz\rw", ["x", "y", "z", "w"]),
        ("no\u00a0break zero\u200bwidth", ["no\u00a0break", "zero\u200bwidth"]),
        ("Café ÉCOLE", ["café", "école"]),
    ],
)
def test_tokenize(spark, content, expected):
    assert one(spark, tf.tokenize("s"), content) == expected


def test_stop_words_keep_order_repeats_and_punctuation(spark):
    df = spark.createDataFrame([("The cat, THE. the  a cat",)], "s string")
    out = df.select(tf.remove_stop_words(tf.tokenize("s")).alias("w")).first()["w"]
    assert out == ["cat,", "the.", "", "cat"]


def test_stop_list_is_sparks_default(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert tf.ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
    assert len(tf.ENGLISH_STOP_WORDS) == 181


SQL_BUCKETS = {"": 22, "cat": 6, "bake": 15, "bread": 47, "movie": 5, "film": 3, "oven": 42, "actor": 12, "café": 22}
ML_BUCKETS = {"": 22, "cat": 1, "bake": 15, "bread": 21, "movie": 39, "film": 3, "oven": 42, "actor": 44, "café": 11}


@pytest.mark.parametrize("hasher, expected", [("sql", SQL_BUCKETS), ("ml", ML_BUCKETS)])
def test_hash_buckets(spark, hasher, expected):
    rows = [(w, [w]) for w in expected]
    df = spark.createDataFrame(rows, "w string, words array<string>")
    out = feat.hashing_tf(df, hasher=hasher).collect()
    for r in out:
        counts = r["counts"]
        assert len(counts) == 50
        assert counts[expected[r["w"]]] == 1.0 and sum(counts) == 1.0


def test_bucket_counts_counts_repeats_and_empty_lists(spark):
    df = spark.createDataFrame([([3, 3, 0],), ([],), (None,)], "b array<int>")
    rows = [r["c"] for r in df.select(vf.bucket_counts("b", 5).alias("c")).collect()]
    assert rows == [[1.0, 0.0, 0.0, 2.0, 0.0], [0.0] * 5, [0.0] * 5]


@pytest.mark.parametrize(
    "file_name, post_id, post_type, expected",
    [
        ("quarrytalk_posts.v2.xml", "7", "1", "quarrytalk_posts--7--1"),
        ("a.v2.xml", "007", "2", "a--007--2"),
        ("a.xml", "4", None, "a--4--"),
        ("salt marsh_posts.xml", "5", "1", "salt marsh_posts--5--1"),
        ("c+tools_posts.xml", "00000042", "1", "c+tools_posts--00000042--1"),
        ("noext", None, "1", "noext----1"),
    ],
)
def test_doc_id(spark, file_name, post_id, post_type, expected):
    df = spark.createDataFrame([(file_name, post_id, post_type)], "f string, p string, t string")
    assert df.select(tf.doc_id("f", "p", "t").alias("id")).first()["id"] == expected


def test_site_of(spark):
    assert one(spark, tf.site_of("s"), "salt marsh_posts--6--2") == "salt marsh_posts"
