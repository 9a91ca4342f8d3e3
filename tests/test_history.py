"""The version history of posts: any order of intake, repeated intake, and the newest versions."""

import os

import pytest

from docclust.operators import corpus, history
from docclust.plans import common
from docclust.plans import history as jobs

COLUMNS = [c for c in history.HISTORY_COLUMNS]


def rows(df):
    return sorted((tuple(r) for r in df.select(*COLUMNS).collect()), key=repr)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def built(spark, folder):
    return rows(jobs.post_history_job(spark, folder))


def test_order_and_repeats_of_months_do_not_matter(spark, folder, built, scratch):
    for number, months in enumerate([("month2", "month1"), ("month1", "month2", "month1")]):
        assert rows(jobs.build_post_history(spark, folder, f"{scratch}/{number}", months)) == built


def test_versions_are_complete_and_follow_each_other(spark, folder, built, scratch):
    best = {}
    for strength, source in enumerate(jobs.SOURCES):
        posts = common.table(spark, folder, "post_rows") if source == "base" else common.parsed_lines(spark, folder, jobs.MONTHS[source], f"{scratch}/{source}")
        for r in corpus.as_corpus_rows(posts, source).collect():
            best.setdefault((r["id"], r["last_activity_date"]), []).append((strength, r))
    assert len(built) == len(best)
    by_id = {}
    for row in built:
        r = dict(zip(COLUMNS, row))
        by_id.setdefault(r["id"], []).append(r)
        candidates = best[r["id"], r["valid_from"]]
        strongest = max(s for s, _ in candidates)
        same = [c for s, c in candidates if s == strongest]
        assert any(all(r[c] == x[c] for c in corpus.CORPUS_COLUMNS if c != "last_activity_date") for x in same)
    for versions in by_id.values():
        versions.sort(key=lambda r: r["version"])
        assert [r["version"] for r in versions] == list(range(1, len(versions) + 1))
        assert [r["valid_to"] for r in versions] == [r["valid_from"] for r in versions[1:]] + [None]
        assert all(r["valid_from"] is not None for r in versions[1:])


def test_newest_versions_are_the_corpus_after_two_refreshes(spark, folder, built, scratch):
    refreshed = corpus.as_corpus_rows(common.table(spark, folder, "post_rows"), "base")
    for name in ("dump_lines", "next_dump_lines"):
        delta = corpus.as_corpus_rows(common.parsed_lines(spark, folder, name, f"{scratch}/{name}"), "delta")
        refreshed = corpus.upsert_latest(refreshed.withColumn("source", common.F.lit("base")), delta)
    newest = {r[0]: r[2] for r in built if r[3] is None}
    assert newest == {r["id"]: r["last_activity_date"] for r in refreshed.collect()}


def test_corpus_of_a_past_moment(spark):
    # Made-up versions of two posts.
    posts = spark.sql(
        """SELECT id, 'base' source, 'a.xml' file_name, id post_id, '1' post_type, NULL parent_id, NULL creation_date, CAST(t AS TIMESTAMP) last_activity_date,
                  1 score, 1L owner_user_id, NULL title, NULL tags, body FROM VALUES ('x', NULL, 'oldest'), ('x', '2024-02-01', 'second'), ('x', '2024-03-01', 'third'), ('y', '2024-03-01', 'first') v(id, t, body)"""
    )
    versions = history.numbered_versions(history.one_row_per_version(posts, ("base",)))
    at = lambda moment: {r["id"]: r["body"] for r in history.corpus_at(versions, moment).collect()}
    assert at("2024-01-01 00:00:00") == {"x": "oldest"}
    assert at("2024-02-01 00:00:00") == {"x": "second"}
    assert at("2024-05-01 00:00:00") == {"x": "third", "y": "first"}


def test_histories_that_a_month_does_not_name_are_not_shuffled(spark, monkeypatch, capsys):
    # Made-up posts: a long history, and a month with a new version of one post.
    posts = lambda source, ids, day: spark.range(*ids).selectExpr(
        "concat('p', id) id", f"'{source}' source", "'a.xml' file_name", "string(id) post_id", "'1' post_type", "string(NULL) parent_id", "timestamp(NULL) creation_date",
        f"timestamp'{day}' last_activity_date", "1 score", "1L owner_user_id", "string(NULL) title", "string(NULL) tags", "'text' body",
    )
    old = history.numbered_versions(history.one_row_per_version(posts("base", (0, 500), "2024-01-01"), ("base", "month1"))).localCheckpoint()
    take_in = lambda: history.take_in(old, posts("month1", (7, 8), "2024-02-01"), ("base", "month1"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        take_in().explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "SortMergeJoin" not in plan
    found = rows(take_in())
    assert len(found) == 501 and [r[1] for r in found if r[0] == "p7"] == [1, 2]
    # Ids that share a hash with a named one are numbered anew, to the same result.
    monkeypatch.setattr(history, "_PLACES", 2)
    assert rows(take_in()) == found
