"""A sweep: many independent k-means runs over one corpus, sharing every scan."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docclust.operators import lloyd
from docclust.operators.seeding import seed_random, seed_strict
from docclust.session import spread


def one_row_per_id(vectors: DataFrame, id_col: str = "id", features_col: str = "features", extra: tuple[str, ...] = ()) -> DataFrame:
    """Keep one row per id: the one with the smallest vector, so the choice is stable on recompute."""
    picked = vectors.groupBy(id_col).agg(F.min(F.struct(F.col(features_col).cast("array<double>").alias(features_col), *extra)).alias("__r"))
    return picked.select(id_col, "__r.*")


def kmeans_sweep(
    vectors: DataFrame,
    runs: DataFrame,
    *,
    seed: int = 0,
    id_col: str = "id",
    features_col: str = "features",
    group_col: str | None = None,
    max_iter: int = 200,
    tol: float | None = None,
    tie_break: str = "first",
    dedupe: bool = True,
    state_dir: str | None = None,
) -> lloyd.KMeansResult:
    """Fit every run of ``runs`` (``run_id, k, seed_ids`` and, with ``group_col``, ``group``).

    Runs that list ids start from them in listed order and any unknown id
    fails the sweep; runs without ids draw ``min(k, n)`` random documents
    fixed by ``seed``. With ``dedupe`` the corpus keeps one row per id first.
    ``k`` is only a label for runs with ids. Defaults follow the sweep job:
    ties to the lowest cluster id, at most 200 iterations.
    """
    extra = (group_col,) if group_col else ()
    data = one_row_per_id(vectors, id_col, features_col, extra) if dedupe else vectors.select(id_col, features_col, *extra)
    data = spread(data).persist(StorageLevel.MEMORY_AND_DISK)
    if "seed_ids" not in runs.columns:
        runs = runs.withColumn("seed_ids", F.array().cast("array<string>"))
    has_ids = F.size(F.coalesce("seed_ids", F.array())) > 0
    listed = runs.filter(has_ids)
    drawn = runs.filter(~has_ids)
    parts = []
    if listed.limit(1).count():
        parts.append(seed_strict(data, listed, id_col, features_col).select("run_id", "cluster_id", "centroid"))
    if drawn.limit(1).count():
        parts.append(seed_random(data, drawn, seed, id_col, features_col, group_col).select("run_id", "cluster_id", "centroid"))
    if not parts:
        raise ValueError("no runs to fit")
    seeds = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return lloyd.kmeans(
        data,
        seeds,
        runs,
        id_col=id_col,
        features_col=features_col,
        group_col=group_col,
        max_iter=max_iter,
        tol=tol,
        tie_break=tie_break,
        state_dir=state_dir,
        persist=False,
    )


def labelled_assignments(result: lloyd.KMeansResult) -> DataFrame:
    """Assignments with each run's ``k`` label (a broadcast of one row per run)."""
    labels = F.broadcast(result.summary.select("run_id", "k"))
    return result.assignments.join(labels, "run_id")


def best_runs(result: lloyd.KMeansResult, tolerance: float = 1e-9) -> DataFrame:
    """Assignments of the best run for each ``k``, with ``k`` and the run's ``sse``.

    The best run has the lowest error. Errors within a relative ``tolerance`` of
    the lowest count as equal, since sums differ in their last digits from one
    execution to the next; among those the lowest ``run_id`` wins. Vectors are
    compared with the centroids of the winners only.
    """
    by_k: dict = {}
    for run in sorted(result.runs, key=lambda r: r.run_id):
        by_k.setdefault(run.k, []).append(run)
    winners = [next(r for r in runs if r.sse <= min(x.sse for x in runs) * (1 + tolerance)) for runs in by_k.values()]
    labels = result.spark.createDataFrame([(r.run_id, r.k, float(r.sse)) for r in winners], "run_id long, k int, sse double")
    model = [m for m in result.scoring_model() if m["run_id"] in {r.run_id for r in winners}]
    assigned = lloyd.assign_dataframe(result.data, model, result.id_col, result.features_col, None)
    return assigned.join(F.broadcast(labels), "run_id")


def sweep_report(result: lloyd.KMeansResult, id_col: str = "id") -> DataFrame:
    """One line per run: ``(k,(ids of cluster 0),(ids of cluster 1),...)``.

    Clusters with members in the last assignment, by cluster id; members in
    ascending order. Each run's whole membership ends up in one row, so this
    is an export for report files.
    """
    a = labelled_assignments(result)
    per_cluster = a.groupBy("run_id", "k", "cluster_id").agg(
        F.concat(F.lit("("), F.array_join(F.transform(F.sort_array(F.collect_list(id_col)), lambda x: x.cast("string")), ","), F.lit(")")).alias("members")
    )
    per_run = per_cluster.groupBy("run_id", "k").agg(F.sort_array(F.collect_list(F.struct("cluster_id", "members"))).alias("cs"))
    return per_run.select(
        "run_id",
        "k",
        F.concat(F.lit("("), F.col("k").cast("string"), F.lit(","), F.array_join(F.transform("cs", lambda c: c["members"]), ","), F.lit(")")).alias("report"),
    )


def pairwise_agreement(result: lloyd.KMeansResult, run_pairs: list[tuple[int, int]]) -> DataFrame:
    """Adjusted Rand index between the assignments of each given pair of runs.

    Each vector's assignments in all runs come out of one row, so the pairs
    of runs are formed inside the row and only the contingency counts
    ``(pair, cluster in a, cluster in b)`` are aggregated (partially, before
    the shuffle); no pairs of documents are ever formed.
    """
    if any(r.group is not None for r in result.runs):
        raise ValueError("agreement needs runs over the same documents; these runs are restricted to groups")
    order = {r.run_id: i + 1 for i, r in enumerate(sorted(result.runs, key=lambda r: r.run_id))}
    pairs = F.array(
        *[F.struct(F.lit(a).cast("bigint").alias("a"), F.lit(b).cast("bigint").alias("b"), F.lit(order[a]).alias("ia"), F.lit(order[b]).alias("ib")) for a, b in run_pairs]
    )
    lists = result.assignment_lists()
    cells = lists.select(
        F.inline(
            F.transform(
                pairs,
                lambda p: F.struct(
                    p["a"].alias("run_a"),
                    p["b"].alias("run_b"),
                    F.element_at("runs", p["ia"])["cluster_id"].alias("ca"),
                    F.element_at("runs", p["ib"])["cluster_id"].alias("cb"),
                ),
            )
        )
    )
    table = cells.groupBy("run_a", "run_b", "ca", "cb").agg(F.count("*").alias("n"))

    def choose2(c):
        return c * (c - 1) / 2.0

    rows_a = table.groupBy("run_a", "run_b", "ca").agg(F.sum("n").alias("n")).groupBy("run_a", "run_b").agg(F.sum(choose2(F.col("n"))).alias("sa"))
    rows_b = table.groupBy("run_a", "run_b", "cb").agg(F.sum("n").alias("n")).groupBy("run_a", "run_b").agg(F.sum(choose2(F.col("n"))).alias("sb"))
    cells_sum = table.groupBy("run_a", "run_b").agg(F.sum(choose2(F.col("n"))).alias("sij"), F.sum("n").alias("n_docs"))
    joined = cells_sum.join(rows_a, ["run_a", "run_b"]).join(rows_b, ["run_a", "run_b"])
    expected = F.col("sa") * F.col("sb") / choose2(F.col("n_docs"))
    top = F.col("sij") - expected
    bottom = (F.col("sa") + F.col("sb")) / 2.0 - expected
    return joined.select(
        "run_a",
        "run_b",
        "n_docs",
        F.when(bottom == 0, F.lit(1.0)).otherwise(top / bottom).alias("adjusted_rand"),
    )
