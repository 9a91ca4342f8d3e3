"""Answerer suggestions, thread clusters and the question list against plain Python over all rows."""

import os
from collections import defaultdict

import numpy as np
import pytest
from docclust.plans import common
from docclust.streaming import questions as stream
from tests.test_streaming import POST_SCHEMA, POSTS, fitted


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def site(post_id):
    return post_id.split("--")[0]


def status(posts, clusters):
    """The question list of post rows whose clusters are known, in plain Python."""
    answers = defaultdict(dict)
    for p in posts:
        if p["post_type"] == "2":
            times = answers[p["file_name"], p["parent_id"]]
            times[p["post_id"]] = min(times.get(p["post_id"], p["creation_date"]), p["creation_date"])
    asked = {(p["file_name"], p["post_id"], c) for p, c in zip(posts, clusters) if p["post_type"] == "1"}
    return sorted((*q, len(answers[q[:2]]), min(answers[q[:2]].values(), default=None)) for q in asked)


def test_question_list_in_any_order_and_after_a_restart(spark, scratch):
    posts, model, fit = fitted(spark)
    # A made-up question without answers, and an answer without a question.
    extra = [("a_posts.xml", "01", "1", None, *POSTS[0][4:]), ("a_posts.xml", "8", "2", "77", *POSTS[1][4:])]
    rows = POSTS + extra
    scored = fit.score(model.transform(spark.createDataFrame(rows, POST_SCHEMA).coalesce(1).withColumn("content", common.tf.strip_tags("body"))), keep=("file_name", "post_id", "post_type", "parent_id", "creation_date")).collect()
    want = status(scored, [r["cluster_id"] for r in scored])
    assert [r[3] for r in want] == [0, 1, 2]
    for name, ordered in (("forward", rows), ("backward", rows[::-1])):
        source, out = f"{scratch}/{name}", f"{scratch}/{name}-out"
        run = lambda: stream.stream_question_status(spark, f"{source}/*", out, f"{scratch}/{name}-ckpt", posts.schema, model, fit, compact_every=2, files_per_batch=1)
        for number in range(0, len(ordered), 3):
            # Each part arrives with a row of the part before it.
            spark.createDataFrame(ordered[max(number - 1, 0) : number + 3], POST_SCHEMA).coalesce(1).write.parquet(f"{source}/{number}")
            run()
        assert sorted(map(tuple, stream.question_status(spark, out).collect())) == want
