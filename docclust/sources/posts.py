"""Post sources: whole XML dump files (strict) and dump files read line by line.

Line mode is the one that scales: a dump with one ``<row .../>`` per line is
split across tasks like any text file, each line is parsed on its own, and
lines that are not well-formed are quarantined with their file and line
number instead of failing the job.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docclust.functions import text as tf
from docclust.functions import xmlrow

_PARSED_TYPE = T.StructType([T.StructField(n, T.StringType()) for n in ("kind", *xmlrow.ATTRIBUTES)])


# Lines that a task holds as Python objects at a time.
_LINES_AT_ONCE = 500


def _in_slices(lines: pa.Array, made) -> pa.Array:
    """``made`` over short slices of ``lines``, so that memory does not follow the size of a batch."""
    return pa.concat_arrays([made(lines.slice(start, _LINES_AT_ONCE).to_pylist()) for start in range(0, max(len(lines), 1), _LINES_AT_ONCE)])


def _parsed(lines: list[str | None]) -> pa.Array:
    kinds = []
    columns = {a: [] for a in xmlrow.ATTRIBUTES}
    for line in lines:
        kind, attrs = xmlrow.classify_line(line)
        kinds.append(kind)
        for a in xmlrow.ATTRIBUTES:
            columns[a].append(attrs.get(a) if attrs else None)
    arrays = [pa.array(kinds, pa.string())] + [pa.array(columns[a], pa.string()) for a in xmlrow.ATTRIBUTES]
    return pa.StructArray.from_arrays(arrays, names=["kind", *xmlrow.ATTRIBUTES])


@F.arrow_udf(_PARSED_TYPE)
def _parse_lines(lines: pa.Array) -> pa.Array:
    return _in_slices(lines, _parsed)


# Spark repeats a deterministic function for each place that uses its result, filters included.
_parse_lines = _parse_lines.asNondeterministic()


def _utc_timestamp(c):
    return F.when(c.isNotNull(), F.concat(c, F.lit("Z"))).try_cast("timestamp")


def classify_dump_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every input column plus ``kind`` (``row``, ``skip`` or ``bad``) and the raw attributes."""
    return lines.withColumn("__p", _parse_lines(F.col(line_col))).select("*", "__p.*").drop("__p")


def rows_from_classified(classified: DataFrame) -> DataFrame:
    """Typed post rows of the ``row`` lines: ids, text attributes, score, owner and UTC times."""
    rows = classified.filter(F.col("kind") == "row")
    return rows.select(
        "file_name",
        "line_no",
        tf.doc_id("file_name", "Id", "PostTypeId").alias("id"),
        F.col("Id").alias("post_id"),
        F.col("PostTypeId").alias("post_type"),
        F.col("ParentId").alias("parent_id"),
        F.col("Body").alias("body"),
        F.col("Title").alias("title"),
        F.col("Tags").alias("tags"),
        F.col("Score").try_cast("int").alias("score"),
        F.col("OwnerUserId").try_cast("bigint").alias("owner_user_id"),
        _utc_timestamp(F.col("CreationDate")).alias("creation_date"),
        _utc_timestamp(F.col("LastActivityDate")).alias("last_activity_date"),
    )


def quarantine_from_classified(classified: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that are neither skippable nor one well-formed ``row`` element."""
    return classified.filter(F.col("kind") == "bad").select("file_name", "line_no", F.col(line_col).alias("line"))


def parse_dump_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``file_name, line_no, line`` rows into parsed posts and quarantined lines.

    Both outputs derive from one classification; persist ``lines`` or the
    classification when both are consumed.
    """
    classified = classify_dump_lines(lines)
    return rows_from_classified(classified), quarantine_from_classified(classified)


def _cleaned(lines: list[str | None]) -> pa.Array:
    found = [xmlrow.classify_line(line) for line in lines]
    clean = [None if attrs is None else xmlrow.row_line(attrs) for _, attrs in found]
    return pa.StructArray.from_arrays([pa.array([kind for kind, _ in found], pa.string()), pa.array(clean, pa.string())], names=["kind", "clean"])


@F.arrow_udf(T.StructType([T.StructField(n, T.StringType()) for n in ("kind", "clean")]))
def _clean_lines(lines: pa.Array) -> pa.Array:
    return _in_slices(lines, _cleaned)


_clean_lines = _clean_lines.asNondeterministic()


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Every input column plus ``kind`` (see :func:`classify_dump_lines`) and ``clean``: the post with all its attributes, written anew."""
    return lines.withColumn("__c", _clean_lines("line")).select("*", "__c.*").drop("__c")


def whole_files(repaired: DataFrame) -> DataFrame:
    """``file_name, part, line_no, line`` of well-formed files that hold the posts of :func:`repaired_lines`.

    Sorted by part and line number, a file's lines are its opening, its posts
    and its end. A file without a post keeps its root element.
    """
    frame = F.array(*[F.struct(F.lit(part).alias("part"), F.lit(line).alias("line")) for part, line in ((0, "<posts>"), (2, "</posts>"))])
    around = repaired.select("file_name").distinct().select("file_name", F.inline(frame)).withColumn("line_no", F.lit(0).cast("long"))
    rows = repaired.filter("kind = 'row'").select("file_name", F.lit(1).alias("part"), "line_no", F.col("clean").alias("line"))
    return rows.unionByName(around)


def unclosed_files(lines: DataFrame) -> DataFrame:
    """Files with no line equal, after trimming, to ``</posts>``, at their last line."""
    closing = F.regexp_replace(F.col("line"), "^[ \\t\\r\\n\ufeff]+|[ \\t\\r\\n]+$", "") == "</posts>"
    per_file = lines.groupBy("file_name").agg(
        F.bool_or(closing).alias("closed"),
        F.max_by(F.struct("line_no", "line"), "line_no").alias("last"),
    )
    return per_file.filter(~F.col("closed")).select("file_name", F.col("last.line_no").alias("line_no"), F.col("last.line").alias("line"))


def malformed_dump_lines(lines: DataFrame) -> DataFrame:
    """Quarantined lines (``malformed_row``) and files that end unclosed (``unclosed_file``)."""
    bad = quarantine_from_classified(classify_dump_lines(lines)).withColumn("reason", F.lit("malformed_row"))
    unclosed = unclosed_files(lines).withColumn("reason", F.lit("unclosed_file"))
    return bad.unionByName(unclosed).select("file_name", "line_no", "reason", "line")


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text dump files as ``file_name, line_no, line`` (see :func:`numbered_lines`)."""
    return numbered_lines(spark, path).drop("path")


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``path, file_name, line_no, line``, split across tasks like any text file.

    Lines end at ``\\n`` only, so a carriage return stays in the line; a
    byte-order mark at the start of a file is dropped by the reader. A
    file's splits are read in order, so a line's number is the count of lines
    in the file's earlier splits plus its position in its own split. The
    per-split counts form a small table (one row per split); its running sum
    per file is joined back; files of the same name in different folders
    are numbered apart.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), "\\+", "%2B")).alias("file_name"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("path", "block").agg(F.count("*").alias("n"), F.min("row").alias("first_row"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("path", "block", "first_row", F.coalesce(before, F.lit(0)).alias("offset"))
    numbered = raw.join(offsets, ["path", "block"])
    line_no = F.col("offset") + (F.col("row") - F.col("first_row")) + 1
    return numbered.select("path", "file_name", line_no.cast("long").alias("line_no"), "line")


def strict_posts(lines: DataFrame) -> DataFrame:
    """Posts of dump files given as lines: ``file_name, post_id, post_type, body`` per ``row`` element.

    ``lines`` holds ``file_name, line_no, line`` and may hold ``path`` to tell
    apart files of the same name. A file's lines meet in one task in their
    order and go through the parser one at a time, so memory holds a line, not
    a file. Any file that is not well-formed fails the job, naming the file.
    """
    lines = lines if "path" in lines.columns else lines.withColumn("path", F.col("file_name"))

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        names = ["file_name", "post_id", "post_type", "body"]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(4)], names=names)

    def parse(batches):
        parser, path, name = None, None, None

        def feed(text: str, last: bool) -> list[tuple]:
            try:
                return [(name, a.get("Id"), a.get("PostTypeId"), a.get("Body")) for a in parser.feed(text, last)]
            except xmlrow.xml.parsers.expat.ExpatError as err:
                raise ValueError(f"dump file {name} is not well-formed XML: {err}") from err

        for batch in batches:
            rows = []
            for own_path, own_name, line in zip(*(batch.column(c).to_pylist() for c in ("path", "file_name", "line"))):
                if own_path != path:
                    rows += feed("", True) if parser else []
                    parser, path, name = xmlrow.FileParser(), own_path, own_name
                rows += feed((line or "") + "\n", False)
            yield as_batch(rows)
        if parser:
            yield as_batch(feed("", True))

    ordered = lines.select("path", "file_name", "line_no", "line").repartition("path").sortWithinPartitions("path", "line_no")
    return ordered.mapInArrow(parse, "file_name string, post_id string, post_type string, body string")


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read XML dump files strictly: the posts of :func:`strict_posts` for every file below ``path``.

    One row per direct ``row`` child of each file's root, with the ``Id``,
    ``PostTypeId`` and ``Body`` attributes as text (null when missing) and
    entities decoded once. A malformed file or a missing path fails the job.
    One task parses a file, so very large dumps belong in
    :func:`parse_dump_lines`.
    """
    return strict_posts(numbered_lines(spark, path))


def with_doc_id(posts: DataFrame) -> DataFrame:
    """Add ``id``, the corpus-wide key ``<file stem>--<Id>--<PostTypeId>``."""
    return posts.withColumn("id", tf.doc_id("file_name", "post_id", "post_type"))


def read_post_files(spark: SparkSession, path: str) -> DataFrame:
    """Strictly read XML dump files as documents: ``file_name, id, content`` (tags stripped)."""
    return as_documents(read_posts(spark, path))


def as_documents(posts: DataFrame) -> DataFrame:
    """Posts as ``file_name, id, content``, with markup removed."""
    return with_doc_id(posts).select("file_name", "id", tf.strip_tags("body").alias("content"))


def posts_as_docs(posts: DataFrame) -> DataFrame:
    """Post rows (``file_name, post_id, post_type, body``) as documents ``id, content``."""
    return posts.select(tf.doc_id("file_name", "post_id", "post_type").alias("id"), tf.strip_tags("body").alias("content"))
