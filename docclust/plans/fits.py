"""Table queries of whole clusterings: single fits, sweeps and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docclust.functions import text as tf
from docclust.operators import assign as asg
from docclust.operators import lloyd
from docclust.operators.seeding import seed_lenient
from docclust.operators.sweep import kmeans_sweep, labelled_assignments, pairwise_agreement
from docclust.plans.common import (
    archive_fit,
    cached,
    archive_vectors,
    center_list,
    document_vectors,
    embedding_vectors,
    first_rows_seeds,
    post_fit,
    post_vectors,
    run_file,
)
from docclust.session import scratch_path

# The sweep workload of eight seeded runs: run r has k = EMBEDDING_SWEEP_K[r]
# and is seeded by vec_ids 10r to 10r + k - 1.
EMBEDDING_SWEEP_K = (2, 5, 4, 3, 6, 3, 2, 4)


def _sizes(result: lloyd.KMeansResult) -> DataFrame:
    return result.assignments.groupBy("cluster_id").agg(F.count("*").alias("n_docs"))


def flagship_cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents belong together: cluster sizes of a six-seed fit over the documents."""
    vectors = cached(document_vectors(spark, tables_dir)[0], "doc_id")
    result = lloyd.kmeans_fit(vectors, first_rows_seeds(vectors, "doc_id", 6), id_col="doc_id")
    return _sizes(result)


def kmeans_fit_documents_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents fit stopped by a five-iteration cap, with the run's SSE on each row."""
    vectors = cached(document_vectors(spark, tables_dir)[0], "doc_id")
    result = lloyd.kmeans_fit(vectors, first_rows_seeds(vectors, "doc_id", 6), id_col="doc_id", max_iter=5)
    sse = float(result.runs[0].sse)
    return _sizes(result).withColumn("sse", F.lit(sse))


def kmeans_fit_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single fit of the archived vectors from the archive seed list."""
    return archive_fit(spark, tables_dir).assignments.select("id", "cluster_id", "distance")


def kmeans_fit_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single fit of the shared embeddings from the rows with vec_id 0 to 5."""
    vectors = cached(embedding_vectors(spark, tables_dir), "vec_id")
    result = lloyd.kmeans_fit(vectors, first_rows_seeds(vectors, "vec_id", 6), id_col="vec_id")
    return result.assignments.select("vec_id", "cluster_id", "distance")


def fit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-iteration progress of the archive fit."""
    return archive_fit(spark, tables_dir).history


def resume_interrupted_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive fit stopped after three iterations and resumed from its saved state in a new session."""
    state_dir = scratch_path(spark, "fit-state")
    archive_fit(spark, tables_dir, state_dir=state_dir, pause_after=3)
    fresh = spark.newSession()
    return archive_fit(fresh, tables_dir, state_dir=state_dir).assignments.select("id", "cluster_id", "distance")


def kmeans_sweep_archive(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Every run of the archive run file, fitted in one shared sweep."""
    runs = run_file(spark, tables_dir, "k_archive.txt")
    result = kmeans_sweep(archive_vectors(spark, tables_dir), runs, seed=seed)
    return labelled_assignments(result).select("run_id", "k", "id", "cluster_id", "distance")


def seeded_embedding_sweep(spark: SparkSession, tables_dir: str, runs: list[tuple[int, int, list[int]]]) -> lloyd.KMeansResult:
    """Runs seeded by listed vec_ids (missing ones skipped), cluster ids by position."""
    vectors = cached(embedding_vectors(spark, tables_dir), "vec_id")
    wanted = spark.createDataFrame(
        [(run_id, pos, vid) for run_id, _, ids in runs for pos, vid in enumerate(ids)], "run_id bigint, pos int, vec_id bigint"
    )
    found = vectors.join(F.broadcast(wanted), "vec_id").select("run_id", "pos", "vec_id", "features")
    ranked = found.withColumn("cluster_id", (F.row_number().over(Window.partitionBy("run_id").orderBy("pos")) - 1).cast("int"))
    seeds = ranked.select("run_id", "cluster_id", F.col("features").alias("centroid"))
    labels = spark.createDataFrame([(run_id, k) for run_id, k, _ in runs], "run_id bigint, k int")
    return lloyd.kmeans(vectors, seeds, labels, id_col="vec_id", max_iter=200, tie_break="first")


def embedding_sweep(spark: SparkSession, tables_dir: str) -> lloyd.KMeansResult:
    runs = [(r, k, [10 * r + j for j in range(k)]) for r, k in enumerate(EMBEDDING_SWEEP_K)]
    return seeded_embedding_sweep(spark, tables_dir, runs)


def kmeans_sweep_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight-run sweep workload over the shared embeddings."""
    result = embedding_sweep(spark, tables_dir)
    return labelled_assignments(result).select("run_id", "k", "vec_id", "cluster_id", "distance")


def fit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per run of the embeddings sweep."""
    return embedding_sweep(spark, tables_dir).summary


def sweep_elbow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SSE against k for k = 2 to 12, all runs in one sweep, seeded by vec_ids 0 to k - 1."""
    runs = [(k - 2, k, list(range(k))) for k in range(2, 13)]
    result = seeded_embedding_sweep(spark, tables_dir, runs)
    return result.summary.select("k", "n_clusters", "iterations", "sse")


def _post_sweep(spark: SparkSession, tables_dir: str, file_name: str, seed: int = 0) -> lloyd.KMeansResult:
    vectors, _ = post_vectors(spark, tables_dir)
    return kmeans_sweep(vectors, run_file(spark, tables_dir, file_name), seed=seed)


def kmeans_sweep_random(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Randomly seeded sweep over the post corpus (runs give only k)."""
    return labelled_assignments(_post_sweep(spark, tables_dir, "k_random.txt", seed)).select("run_id", "k", "id", "cluster_id")


def random_sweep_agreement(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """How much the random start matters: adjusted Rand index between random-sweep runs of equal k."""
    result = _post_sweep(spark, tables_dir, "k_random.txt", seed)
    ks = {r.run_id: r.k for r in result.runs}
    pairs = [(a, b) for a in sorted(ks) for b in sorted(ks) if a < b and ks[a] == ks[b]]
    if not pairs:
        return spark.createDataFrame([], "run_a bigint, run_b bigint, k int, n_docs bigint, adjusted_rand double")
    labels = F.broadcast(spark.createDataFrame([(a, int(ks[a])) for a in ks], "run_a bigint, k int"))
    return pairwise_agreement(result, pairs).join(labels, "run_a").select("run_a", "run_b", "k", "n_docs", "adjusted_rand")


def kmeans_sweep_messy(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Sweep over the post corpus driven by a hand-edited run file."""
    return labelled_assignments(_post_sweep(spark, tables_dir, "k_messy.txt", seed)).select("run_id", "k", "id", "cluster_id")


def kmeans_fit_posts_messy_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single post fit from a hand-edited seed list; only exact lines match."""
    return post_fit(spark, tables_dir, "centers_messy.txt")[0].assignments.select("id", "cluster_id", "distance")


def kmeans_fit_posts_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single post fit over 1024-bucket vectors."""
    return post_fit(spark, tables_dir, "centers.txt", num_features=1024)[0].assignments.select("id", "cluster_id", "distance")


def assignment_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap between each archived vector's own-centroid distance and its next nearest."""
    result = archive_fit(spark, tables_dir)
    members = result.with_features().select("id", "cluster_id", "features")
    return asg.assignment_margins(members, result.centroids)


def simplified_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cluster mean of ``(b - a) / max(a, b)`` from centroid distances."""
    m = assignment_margins(spark, tables_dir)
    a, b = F.col("best"), F.col("second")
    s = F.when(a.isNull() | b.isNull(), None).when((a == 0) & (b == 0), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    return m.withColumn("s", s).groupBy("cluster_id").agg(
        F.count("*").alias("n_members"),
        F.count("s").alias("n_scored"),
        F.avg("s").alias("mean_silhouette"),
    )


def per_site_kmeans(spark: SparkSession, tables_dir: str, seed: int = 0, k: int = 4) -> DataFrame:
    """Each site clustered on its own (k = 4, random seeds), all sites in one sweep."""
    vectors, _ = post_vectors(spark, tables_dir)
    vectors = vectors.withColumn("site", tf.site_of("id"))
    sites = vectors.select("site").distinct().orderBy("site").collect()
    runs = spark.createDataFrame([(i, k, r["site"]) for i, r in enumerate(sites)], "run_id bigint, k int, group string")
    result = kmeans_sweep(vectors, runs, seed=seed, group_col="site")
    site_of_run = F.broadcast(runs.select("run_id", F.col("group").alias("site")))
    return result.assignments.join(site_of_run, "run_id").select("site", "id", "cluster_id")


def post_fit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post fit's rows: ``id, cluster_id, distance, centroid``."""
    result, _ = post_fit(spark, tables_dir)
    return result.with_centroids().select("id", "cluster_id", "distance", "centroid")


def seed_lenient_posts(spark: SparkSession, tables_dir: str, list_name: str = "centers.txt") -> DataFrame:
    """Start centroids of the post fit."""
    vectors, _ = post_vectors(spark, tables_dir)
    return seed_lenient(vectors, center_list(spark, tables_dir, list_name))
