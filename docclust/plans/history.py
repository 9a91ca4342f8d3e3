"""Table queries over several months of dumps: the version history of the corpus, and its vectors kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docclust.operators import features as feat
from docclust.operators import stored_vectors
from docclust.operators.corpus import as_corpus_rows
from docclust.operators.history import numbered_versions, one_row_per_version, take_in
from docclust.plans.common import parsed_lines, table
from docclust.session import scratch_path, written
from docclust.sources import sinks

#: Where versions come from; of equally old versions, the one from the later source counts.
SOURCES = ("base", "month1", "month2")
#: The table of dump lines that each month arrives in.
MONTHS = {"month1": "dump_lines", "month2": "next_dump_lines"}


def build_post_history(spark: SparkSession, tables_dir: str, output_dir: str, months: tuple[str, ...] = ("month1", "month2")) -> DataFrame:
    """Write the history of the post rows to ``<output_dir>/0``, and after each month taken in to ``1``, ``2`` and so on.

    Malformed lines are written to ``<output_dir>_quarantine/<number>``. The
    order of ``months`` does not matter, nor does naming one twice.
    """
    sinks.require_new(spark, output_dir)
    base = as_corpus_rows(table(spark, tables_dir, "post_rows"), "base")
    numbered_versions(one_row_per_version(base, SOURCES)).write.parquet(f"{output_dir}/0")
    for number, month in enumerate(months, 1):
        posts = as_corpus_rows(parsed_lines(spark, tables_dir, MONTHS[month], f"{output_dir}_quarantine/{number}"), month)
        take_in(spark.read.parquet(f"{output_dir}/{number - 1}"), posts, SOURCES).write.parquet(f"{output_dir}/{number}")
    return spark.read.parquet(f"{output_dir}/{len(months)}")


def post_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each post after two months of deltas, with the time it was valid."""
    return build_post_history(spark, tables_dir, scratch_path(spark, "post-history"))


def build_vectors(spark: SparkSession, tables_dir: str, output_dir: str, months: tuple[str, ...] = ("month1", "month2")) -> DataFrame:
    """Write the vectors of the post rows to ``<output_dir>/0``, and after each month taken in to ``1``, ``2`` and so on.

    Each of these folders holds ``counts`` (what the next month starts from),
    ``bucket_weights`` and ``vectors``. Only texts that a month adds or
    replaces are tokenized; the weights are fitted anew over all counts. The
    order of ``months`` does not matter, nor does naming one twice. A month is
    taken in as a whole. Malformed lines are written to
    ``<output_dir>_quarantine/<number>``.
    """
    sinks.require_new(spark, output_dir)

    def write(counts: DataFrame, number: int) -> DataFrame:
        folder = f"{output_dir}/{number}"
        counts.write.parquet(f"{folder}/counts")
        stored = spark.read.parquet(f"{folder}/counts")
        weights = feat.fit_idf(stored, num_features=50)
        weights.write.parquet(f"{folder}/bucket_weights")
        feat.apply_idf(stored, weights).select("id", "features").write.parquet(f"{folder}/vectors")
        return stored

    base = as_corpus_rows(table(spark, tables_dir, "post_rows"), "base")
    stored = write(stored_vectors.counted(stored_vectors.newest_bodies(base, SOURCES.index("base"))), 0)
    for number, month in enumerate(months, 1):
        posts = parsed_lines(spark, tables_dir, MONTHS[month], f"{output_dir}_quarantine/{number}")
        changed = written(stored_vectors.changed_posts(stored, stored_vectors.newest_bodies(posts, SOURCES.index(month))), "changed-posts")
        stored = write(stored.join(changed, "id", "left_anti").unionByName(stored_vectors.counted(changed)), number)
    return spark.read.parquet(f"{output_dir}/{len(months)}/vectors")


def update_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vector of every post after two months of deltas, as if the whole corpus had been vectorized anew."""
    return build_vectors(spark, tables_dir, scratch_path(spark, "current-vectors"))
