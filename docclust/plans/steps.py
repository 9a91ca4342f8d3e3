"""Table queries of the clustering steps: seed files, run files, seeding and one assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docclust.functions import text as tf
from docclust.operators import assign as asg
from docclust.operators import centroids as cen
from docclust.operators.seeding import seed_lenient as lenient
from docclust.operators.seeding import seed_random as random_seeds
from docclust.operators.seeding import seed_strict as strict
from docclust.operators.sweep import one_row_per_id
from docclust.plans.common import archive_vectors, center_list, run_file, table
from docclust.session import scratch_path
from docclust.sources import seeds as seed_src


def read_seed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seed list's distinct lines, exactly as written."""
    return seed_src.seed_ids_from_lines(table(spark, tables_dir, "center_lists"))


def read_run_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of every run file that parses; the failing files are written to a scratch table, one row each."""
    runs, failures = seed_src.parse_run_specs(table(spark, tables_dir, "run_specs"))
    failures.write.parquet(scratch_path(spark, "run-spec-failures"))
    return runs


def run_spec_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run files that do not parse, with their first bad line."""
    return seed_src.parse_run_specs(table(spark, tables_dir, "run_specs"))[1]


def _archive_seeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    vectors = archive_vectors(spark, tables_dir)
    return vectors, lenient(vectors, center_list(spark, tables_dir, "archive_centers.txt"))


def seed_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start centroids of the archive fit: vectors of the seed ids found, by id."""
    return _archive_seeds(spark, tables_dir)[1].select("cluster_id", "id", "centroid")


def seed_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start centroids of each archive run that lists seed ids, in listed order."""
    runs = run_file(spark, tables_dir, "k_archive.txt").filter(F.size("seed_ids") > 0)
    return strict(one_row_per_id(archive_vectors(spark, tables_dir)), runs)


def seed_random(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Random start centroids of each archive run that lists no ids."""
    runs = run_file(spark, tables_dir, "k_archive.txt").filter(F.size("seed_ids") == 0)
    return random_seeds(one_row_per_id(archive_vectors(spark, tables_dir)), runs, seed)


def cosine_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from every archived vector to every start centroid."""
    vectors, seeds = _archive_seeds(spark, tables_dir)
    return asg.cosine_distances(vectors, seeds)


def assign_first_tie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest start centroid of every archived vector, ties to the lowest id."""
    vectors, seeds = _archive_seeds(spark, tables_dir)
    return asg.assign_clusters(vectors, seeds, "first")


def assign_last_tie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest start centroid of every archived vector, ties to the highest id."""
    vectors, seeds = _archive_seeds(spark, tables_dir)
    return asg.assign_clusters(vectors, seeds, "last")


def cluster_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of each cluster of the first-tie assignment."""
    return cen.cluster_members(assign_first_tie(spark, tables_dir))


def cluster_member_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same assignment with one row per cluster and member id, for clusters too large for a single row."""
    return assign_first_tie(spark, tables_dir).groupBy("cluster_id", "id").agg(F.count("*").alias("n_rows"))


def _first_tie_members(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    vectors, seeds = _archive_seeds(spark, tables_dir)
    members = asg.assign_clusters(vectors, seeds, "first", keep=("features",))
    return seeds, members


def update_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean member vector of each cluster of the first-tie assignment."""
    return cen.update_centroids(_first_tie_members(spark, tables_dir)[1])


def centroid_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the first update moves the start centroids, and whether that converges."""
    seeds, members = _first_tie_members(spark, tables_dir)
    return cen.centroid_shift(seeds, cen.update_centroids(members))


def clustering_sse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared-distance error of the first-tie assignment."""
    return cen.clustering_sse(assign_first_tie(spark, tables_dir))


def _corpus_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of both corpora, flagged ``archive`` for the stored vectors; repeats kept."""
    posts = table(spark, tables_dir, "post_rows").select(tf.doc_id("file_name", "post_id", "post_type").alias("id"), F.lit(False).alias("archive"))
    archive = table(spark, tables_dir, "archived_vectors").select("id", F.lit(True).alias("archive"))
    return posts.unionByName(archive)


def validate_run_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed seed id of every parsed run, and whether the run's corpus has it.

    The few listed ids are semi-joined with the corpus, so only matching corpus
    ids go on.
    """
    runs = read_run_specs(spark, tables_dir)
    entries = runs.select("file_name", "run_id", F.posexplode("seed_ids").alias("position", "seed_id"))
    entries = entries.withColumn("archive", F.col("file_name") == "k_archive.txt")
    wanted = entries.select(F.col("seed_id").alias("id"), "archive").distinct()
    found = _corpus_ids(spark, tables_dir).join(wanted, ["id", "archive"], "left_semi").distinct()
    found = found.select(F.col("id").alias("seed_id"), "archive", F.lit(True).alias("found"))
    return entries.join(found, ["seed_id", "archive"], "left").select(
        "file_name", "run_id", F.col("position").cast("int"), "seed_id", F.coalesce("found", F.lit(False)).alias("found")
    )


def center_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seed-file line with the number of corpus rows whose id equals it."""
    lines = table(spark, tables_dir, "center_lists").withColumn("archive", F.col("list_name").startswith("archive_"))
    wanted = lines.select(F.col("line").alias("id"), "archive").distinct()
    counts = _corpus_ids(spark, tables_dir).join(wanted, ["id", "archive"], "left_semi").groupBy("id", "archive").count()
    counts = counts.withColumnRenamed("id", "line")
    return lines.join(counts, ["line", "archive"], "left").select(
        "list_name", "line_no", "line", F.coalesce("count", F.lit(0)).cast("long").alias("n_matches")
    )
