"""Every version of every post, with the time each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docclust.operators.corpus import CORPUS_COLUMNS

HISTORY_COLUMNS = ("id", "version", "valid_from", "valid_to", "source") + tuple(c for c in CORPUS_COLUMNS if c not in ("id", "source", "last_activity_date"))

#: Hashes that tell which ids a month names; they bound what is sent to every task.
_PLACES = 1 << 22


def one_row_per_version(rows: DataFrame, sources: tuple[str, ...]) -> DataFrame:
    """One row per id and ``last_activity_date``, from the source named last in ``sources``.

    Rows that share their source as well are decided by a hash of the whole
    row. So the choice does not depend on the order of rows, and choosing
    again among chosen rows and others gives what choosing among all gives.
    """
    strength = F.array_position(F.array(*[F.lit(s) for s in sources]), F.col("source"))
    best = F.max_by(F.struct(*CORPUS_COLUMNS), F.struct(strength, F.xxhash64(*CORPUS_COLUMNS), F.xxhash64(F.lit(1), *CORPUS_COLUMNS)))
    return rows.groupBy("id", "last_activity_date").agg(best.alias("best")).select("best.*")


def numbered_versions(rows: DataFrame) -> DataFrame:
    """``id, version, valid_from, valid_to, ...``: versions counted from 1 by time, a missing time being the oldest."""
    by_time = Window.partitionBy("id").orderBy(F.asc_nulls_first("last_activity_date"))
    timed = rows.withColumn("version", F.row_number().over(by_time)).withColumn("valid_to", F.lead("last_activity_date").over(by_time))
    return timed.withColumnRenamed("last_activity_date", "valid_from").select(*HISTORY_COLUMNS)


def take_in(history: DataFrame, posts: DataFrame, sources: tuple[str, ...]) -> DataFrame:
    """The history with further ``posts`` (in corpus layout, labelled with their source).

    Posts may come in any order and again and again: the result depends only
    on which posts were ever taken in. Histories of ids that ``posts`` does not
    name pass through as they are, without being shuffled or numbered anew. A few
    that share the hash of a named id are numbered anew, which changes nothing.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(_PLACES))
    named, history = F.broadcast(posts.select(place.alias("place")).distinct()), history.withColumn("place", place)
    touched = history.join(named, "place", "left_semi").withColumnRenamed("valid_from", "last_activity_date").select(*CORPUS_COLUMNS)
    renewed = numbered_versions(one_row_per_version(touched.unionByName(posts), sources))
    return history.join(named, "place", "left_anti").drop("place").unionByName(renewed)


def corpus_at(history: DataFrame, moment: str) -> DataFrame:
    """The versions valid at ``moment`` (a UTC time like ``2026-12-31 00:00:00``), one per id that existed by then."""
    at = F.lit(moment).cast("timestamp")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.filter(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
