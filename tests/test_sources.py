"""Dump-line parsing, strict whole-file reading, seed files and run files."""

import datetime
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docclust.sources import posts as src
from docclust.sources import seeds as seed_src

# Made-up dump lines for the test, including deliberately broken ones.
LINES = [
    ("s.delta-1.xml", 1, '\ufeff<?xml version="1.0" encoding="utf-8"?>'),
    ("s.delta-1.xml", 2, "<posts>"),
    ("s.delta-1.xml", 3, '  <row Id="007" PostTypeId="1" Score="5" CreationDate="2026-12-05T20:17:42.718" Body="&lt;p&gt;a&#xA;b\tc&amp;amp;&lt;/p&gt;" />'),
    ("s.delta-1.xml", 4, '\t<row Body=" x " Id="8" OwnerUserId="-1" LastActivityDate="2026-12-06T01:02:03.004"/>'),
    ("s.delta-1.xml", 5, '  <row Id="9" Body="a & b" />'),
    ("s.delta-1.xml", 6, '  <row Id="10" Body="cut'),
    ("s.delta-1.xml", 7, ""),
    ("s.delta-1.xml", 8, "</posts>"),
    ("t.delta-1.xml", 1, "<posts>"),
    ("t.delta-1.xml", 2, '<item Id="1"/>'),
    ("t.delta-1.xml", 3, '<row Id="2" PostTypeId="2" Score="x"/>'),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_parse_dump_lines(spark):
    rows, bad = src.parse_dump_lines(lines_df(spark))
    got = {(r["file_name"], r["line_no"]): r for r in rows.collect()}
    assert sorted(got) == [("s.delta-1.xml", 3), ("s.delta-1.xml", 4), ("t.delta-1.xml", 3)]
    r = got[("s.delta-1.xml", 3)]
    assert r["id"] == "s--007--1" and r["post_id"] == "007" and r["score"] == 5
    assert r["body"] == "<p>a\nb c&amp;</p>"
    r = got[("s.delta-1.xml", 4)]
    assert r["id"] == "s--8--" and r["body"] == " x " and r["owner_user_id"] == -1 and r["post_type"] is None
    assert got[("t.delta-1.xml", 3)]["score"] is None
    assert sorted((r["file_name"], r["line_no"]) for r in bad.collect()) == [("s.delta-1.xml", 5), ("s.delta-1.xml", 6), ("t.delta-1.xml", 2)]


def test_timestamps_are_utc_whatever_the_session_zone(spark):
    rows, _ = src.parse_dump_lines(lines_df(spark))
    micros = rows.filter(F.col("line_no") == 3).select(F.unix_micros("creation_date").alias("u")).first()["u"]
    expected = datetime.datetime(2026, 12, 5, 20, 17, 42, 718000, tzinfo=datetime.timezone.utc)
    assert micros == int(expected.timestamp() * 1_000_000)


def test_malformed_report(spark):
    out = {(r["file_name"], r["line_no"], r["reason"]) for r in src.malformed_dump_lines(lines_df(spark)).collect()}
    assert out == {
        ("s.delta-1.xml", 5, "malformed_row"),
        ("s.delta-1.xml", 6, "malformed_row"),
        ("t.delta-1.xml", 2, "malformed_row"),
        ("t.delta-1.xml", 3, "unclosed_file"),
    }


def write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_read_post_files(spark, scratch):
    write(
        f"{scratch}/cooking_posts.xml",
        '\ufeff<?xml version="1.0" encoding="utf-8"?>\n<posts>\n'
        '  <row Id="1" PostTypeId="1" Body="&lt;p&gt;Bake the bread&lt;/p&gt;&#xA;" />\n'
        '  <row Id="2" PostTypeId="2" Body=" x " />\n  <row Id="4" />\n</posts>\n',
    )
    write(f"{scratch}/a.v2.xml", '<posts><row Id="007" PostTypeId="2" Body="y"/></posts>')
    got = sorted(tuple(r) for r in src.read_post_files(spark, scratch).collect())
    assert got == [
        ("a.v2.xml", "a--007--2", "y"),
        ("cooking_posts.xml", "cooking_posts--1--1", "Bake the bread\n"),
        ("cooking_posts.xml", "cooking_posts--2--2", " x "),
        ("cooking_posts.xml", "cooking_posts--4--", ""),
    ]


def test_read_post_files_fails_on_malformed_or_missing(spark, scratch):
    write(f"{scratch}/good.xml", '<posts><row Id="1" Body="y"/></posts>')
    write(f"{scratch}/bad.xml", '<posts><row Id="1" Body="y"/>')
    with pytest.raises(Exception, match="bad.xml"):
        src.read_post_files(spark, scratch).collect()
    with pytest.raises(Exception):
        src.read_post_files(spark, f"{scratch}/nothing-here").collect()


RUN_LINES = [
    ("k.txt", 1, "2|a,b"),
    ("k.txt", 2, "2|a,b,"),
    ("k.txt", 3, "2 | a , b"),
    ("k.txt", 4, "3"),
    ("k.txt", 5, "5|a,b"),
    ("k.txt", 6, "2|x|a,b"),
    ("k.txt", 7, "3|"),
    ("k.txt", 8, "\t4\t|a, ,b\r"),
    ("k.txt", 9, "+2|a,a"),
    ("broken.txt", 1, "2|a"),
    ("broken.txt", 2, ""),
    ("broken2.txt", 1, "two"),
]


def test_run_specs(spark):
    runs, failures = seed_src.parse_run_specs(spark.createDataFrame(RUN_LINES, "file_name string, line_no bigint, line string"))
    got = {r["run_id"]: (r["k"], r["seed_ids"]) for r in runs.collect()}
    assert got == {
        0: (2, ["a", "b"]),
        1: (2, ["a", "b"]),
        2: (2, ["a", "b"]),
        3: (3, []),
        4: (5, ["a", "b"]),
        5: (2, ["a", "b"]),
        6: (3, []),
        7: (4, ["a", "b"]),
        8: (2, ["a", "a"]),
    }
    assert sorted(r["file_name"] for r in failures.collect()) == ["broken.txt", "broken2.txt"]


def test_seed_and_run_files(spark, scratch):
    import os

    os.makedirs(f"{scratch}/seeds")
    with open(f"{scratch}/seeds/centers.txt", "wb") as fh:
        fh.write(b"a--1--1\n a--2--2\na--1--1\nb--3--1\r\n\nA--1--1")
    got = sorted(tuple(r) for r in seed_src.read_seed_ids(spark, f"{scratch}/seeds").collect())
    assert got == sorted([("centers.txt", x) for x in ["a--1--1", " a--2--2", "b--3--1\r", "", "A--1--1"]])
    os.makedirs(f"{scratch}/conf")
    with open(f"{scratch}/conf/k.txt", "w") as fh:
        fh.write("2|a,b\n3\n")
    runs, failures = seed_src.read_run_specs(spark, f"{scratch}/conf")
    assert sorted((r["run_id"], r["k"]) for r in runs.collect()) == [(0, 2), (1, 3)]
    assert failures.count() == 0


def test_read_dump_lines_numbers_lines_across_splits(spark, scratch):
    import os

    os.makedirs(f"{scratch}/dumps")
    texts = {
        "big_posts.delta-1.xml": "".join(f'  <row Id="{i}" PostTypeId="1" Body="line {i} {"x" * (i % 37)}" />\n' for i in range(400)),
        "small posts.xml": "\ufeff<posts>\r\n<row Id=\"1\"/>\r\n</posts>",
    }
    for name, body in texts.items():
        with open(f"{scratch}/dumps/{name}", "w", encoding="utf-8") as fh:
            fh.write(body)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = sorted(tuple(r) for r in src.read_dump_lines(spark, f"{scratch}/dumps").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    lines = {name: body.lstrip("\ufeff").split("\n") for name, body in texts.items()}
    want = sorted((name, i + 1, line) for name, ls in lines.items() for i, line in enumerate(ls) if not (line == "" and i == len(ls) - 1))
    assert got == want


def test_read_posts_raw_attributes(spark, scratch):
    write(f"{scratch}/x.v2.xml", '<posts>\n  <row Id="007" Body="a &amp;amp; b&#xA;c\td" />\n  <row PostTypeId="2" />\n</posts>')
    got = sorted((tuple(r) for r in src.read_posts(spark, scratch).collect()), key=repr)
    assert got == sorted([("x.v2.xml", "007", None, "a &amp; b\nc d"), ("x.v2.xml", None, "2", None)], key=repr)
    ids = sorted(r["id"] for r in src.with_doc_id(src.read_posts(spark, scratch)).collect())
    assert ids == ["x----2", "x--007--"]


def test_rows_may_break_over_lines_anywhere(spark, scratch):
    long = "x" * 5000
    files = {
        "first.xml": [f'<row Id="1" Body="{long}', 'more" />', '<row Id="2" Body="b" />'],
        "last.xml": ['<row Id="3" Body="c" />', f'<row Id="4" Body="{long}', "", 'more" />'],
        "only.xml": [f'<row Id="5" Body="{long}', f'{long}"', "/>"],
    }
    for name, rows in files.items():
        with open(f"{scratch}/{name}", "w") as file:
            file.write("\n".join(['<?xml version="1.0"?>', "<posts>", *rows, "</posts>"]))
    got = {r["post_id"]: r["body"] for r in src.read_posts(spark, scratch).coalesce(1).collect()}
    assert got == {"1": f"{long} more", "2": "b", "3": "c", "4": f"{long}  more", "5": f"{long} {long}"}


def test_parsing_holds_few_lines_at_a_time():
    # Posts made up for the test.
    lines = pa.array([f'<row Id="{i}" PostTypeId="1" Body="{"word " * 200}{i}" />' for i in range(10_000)] + [None, "<row"])
    for parse in (src._parse_lines.func, src._clean_lines.func):
        tracemalloc.start()
        kinds = parse(lines).field("kind").to_pylist()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert kinds.count("row") == 10_000 and kinds[-1] == "bad"
        assert peak < 5_000_000
