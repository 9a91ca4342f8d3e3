"""Lloyd's algorithm under cosine distance, for one clustering or a sweep of many.

Every run of a sweep keeps its own centroids, stopping rule and iteration
count, but all active runs share one scan of the persisted vectors per
iteration. The scan runs a NumPy kernel per block of vectors that assigns each
vector to its nearest centroid and folds it into per-partition sums, so what
crosses the network per iteration is ``partitions x clusters x dimensions``
numbers, never the corpus. Only the new centroids reach the driver.

Stopping rule, per run: after assigning with ``C_i``, the member means
``M_i`` are formed; the run stops when ``M_i`` has exactly the cluster ids of
``C_i`` and no coordinate moved more than ``tol`` (0.01 for 49 or more
coordinates, 1e-12 below), or when ``max_iter`` is reached. The result is
the assignment made with ``C_i``. Clusters without members disappear and are
never re-seeded; identical centroids count once, under the lowest cluster id
(``tie_break="first"``) or the highest (``"last"``).
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docclust.operators import kernel
from docclust.session import spread
from docclust.sources.sinks import path_exists

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("n_clusters", T.IntegerType(), False),
        T.StructField("max_shift", T.DoubleType(), True),
        T.StructField("converged", T.BooleanType(), False),
        T.StructField("seconds", T.DoubleType(), True),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("k", T.IntegerType(), True),
        T.StructField("n_clusters", T.IntegerType(), False),
        T.StructField("iterations", T.IntegerType(), False),
        T.StructField("converged", T.BooleanType(), False),
        T.StructField("sse", T.DoubleType(), False),
        T.StructField("n_undefined", T.LongType(), False),
    ]
)

CENTROIDS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
    ]
)


def default_tol(dim: int) -> float:
    """0.01 per coordinate for 49 or more coordinates, otherwise (near) exact equality."""
    return 0.01 if dim >= 49 else 1e-12


@dataclass
class RunState:
    """Driver-side state of one run: its current centroids and progress."""

    run_id: int
    k: int | None
    group: object
    ids: list[int]
    C: np.ndarray
    iteration: int = 0
    done: bool = False
    converged: bool = False
    n_clusters: int = 0
    sse: float = 0.0
    n_undefined: int = 0

    def to_json(self) -> dict:
        return {
            "run_id": self.run_id,
            "k": self.k,
            "group": self.group,
            "ids": list(self.ids),
            "C": self.C.tolist(),
            "iteration": self.iteration,
            "done": self.done,
            "converged": self.converged,
            "n_clusters": self.n_clusters,
            "sse": self.sse,
            "n_undefined": self.n_undefined,
        }

    @staticmethod
    def from_json(d: dict) -> "RunState":
        return RunState(
            run_id=int(d["run_id"]),
            k=d["k"],
            group=d["group"],
            ids=[int(x) for x in d["ids"]],
            C=np.asarray(d["C"], dtype=np.float64).reshape(len(d["ids"]), -1),
            iteration=int(d["iteration"]),
            done=bool(d["done"]),
            converged=bool(d["converged"]),
            n_clusters=int(d["n_clusters"]),
            sse=float(d["sse"]),
            n_undefined=int(d["n_undefined"]),
        )


@dataclass
class KMeansResult:
    """Outcome of a fit or sweep.

    ``centroids`` are the centroids used for each run's last assignment,
    ``assignments`` is that assignment (lazy, one row per run and vector),
    ``summary`` has one row per run and ``history`` one row per run and
    iteration.
    """

    spark: SparkSession
    runs: list[RunState]
    history_rows: list[tuple]
    assignments: DataFrame
    data: DataFrame
    tie_break: str
    id_col: str
    features_col: str
    _model: list[dict] = field(default_factory=list)

    @property
    def centroids(self) -> DataFrame:
        rows = []
        for run in self.runs:
            for cid, c in zip(run.ids, run.C):
                rows.append((run.run_id, int(cid), [float(x) for x in c]))
        return self.spark.createDataFrame(rows, CENTROIDS_SCHEMA)

    @property
    def summary(self) -> DataFrame:
        rows = [(r.run_id, r.k, r.n_clusters, r.iteration, r.converged, float(r.sse), int(r.n_undefined)) for r in self.runs]
        return self.spark.createDataFrame(rows, SUMMARY_SCHEMA)

    @property
    def history(self) -> DataFrame:
        return self.spark.createDataFrame(self.history_rows, HISTORY_SCHEMA)

    def with_centroids(self) -> DataFrame:
        """Assignments joined with the centroid each vector was assigned to."""
        return self.assignments.join(self.centroids, ["run_id", "cluster_id"], "left")

    def with_features(self) -> DataFrame:
        """Assignments with each vector's features and its centroid, from one scan of the vectors."""
        return assign_dataframe(self.data, self._model, self.id_col, self.features_col, None, keep_features=True).join(
            self.centroids, ["run_id", "cluster_id"], "left"
        )

    def score(self, df: DataFrame, keep: tuple[str, ...] = (), group_col: str | None = None) -> DataFrame:
        """Assign any rows carrying ``features`` with the fitted centroids (no refit).

        Returns ``run_id``, the ``keep`` columns, ``cluster_id`` and
        ``distance``; the same vector always gets the same cluster as in the
        fit's last assignment.
        """
        return assign_dataframe(df, self._model, None, self.features_col, group_col, keep_cols=tuple(keep))

    def scoring_model(self) -> list[dict]:
        """Per run: ``run_id``, the live cluster ``ids``, their centroids ``C``, the ``tie`` rule and the run's ``group``."""
        return self._model

    def assignment_lists(self) -> DataFrame:
        """One row per vector: ``<id_col>`` and ``runs``, its (run_id, cluster_id, distance) in every run."""
        dim = int(self._model[0]["C"].shape[1]) if self._model else 0
        model = self._model

        @F.arrow_udf("array<struct<run_id:bigint,cluster_id:int,distance:double>>")
        def nearest_all(features):
            return kernel.assign_all(features, None, model, dim)

        return self.data.select(self.id_col, nearest_all(F.col(self.features_col)).alias("runs"))

    def unpersist(self) -> None:
        self.data.unpersist()


def _live_model(runs: list[RunState], tie_break: str) -> list[dict]:
    """Centroids used for assignment: identical centroids merged under the tie rule's id."""
    model = []
    for run in runs:
        keep: dict[bytes, int] = {}
        for j in range(len(run.ids)):
            key = run.C[j].tobytes()
            if key not in keep or tie_break == "last":
                keep[key] = j
        idx = sorted(keep.values())
        model.append(
            {
                "run_id": int(run.run_id),
                "ids": [int(run.ids[j]) for j in idx],
                "C": run.C[idx].copy(),
                "tie": tie_break,
                "group": run.group,
            }
        )
    return model


def _packed(data: DataFrame, dim: int, features_col: str, group_col: str | None) -> DataFrame:
    """The vectors in blocks of bytes, cached: every iteration reads them, and most coordinates of a text are 0."""
    schema = "n int, at binary, numbers binary"
    if group_col:
        schema += f", groups array<{data.schema[group_col].dataType.simpleString()}>"

    def pack(batches):
        return kernel.pack(batches, dim, features_col, group_col)

    cols = [features_col] + ([group_col] if group_col else [])
    return data.select(*cols).mapInArrow(pack, schema).persist(StorageLevel.MEMORY_AND_DISK)


def _step(blocks: DataFrame, model: list[dict], dim: int) -> dict:
    schema = "run_id long, cluster_id int, chunk int, n long, sse double, n_undefined long, sums array<double>"

    def fold(batches):
        return kernel.partial_sums(batches, model, dim)

    # Partial sums of a cluster meet in one task and are added there; only the totals reach the driver.
    parts = blocks.mapInArrow(fold, schema).repartition("run_id", "cluster_id", "chunk")
    out: dict = {}
    for run_id, cluster_id, chunk, n, sse, n_undefined, sums in parts.mapInArrow(kernel.add_sums, schema).collect():
        entry = out.setdefault((run_id, cluster_id), {"n": 0, "sse": 0.0, "n_undefined": 0, "sums": np.zeros(dim)})
        entry["n"] += n
        entry["sse"] += sse
        entry["n_undefined"] += n_undefined
        start = chunk * kernel.SUM_CHUNK
        entry["sums"][start : start + kernel.SUM_CHUNK] = sums[: dim - start]
    return out


def assign_dataframe(
    data: DataFrame,
    model: list[dict],
    id_col: str | None,
    features_col: str,
    group_col: str | None,
    keep_features: bool = False,
    keep_cols: tuple[str, ...] | None = None,
) -> DataFrame:
    """One row per vector and run: ``run_id, <id_col>, cluster_id, distance`` (lazy).

    ``keep_cols`` replaces ``id_col`` by any list of carried columns.
    """
    dim = int(model[0]["C"].shape[1]) if model else 0
    out_type = "array<struct<run_id:bigint,cluster_id:int,distance:double>>"

    if group_col:

        @F.arrow_udf(out_type)
        def nearest_grouped(features, groups):
            return kernel.assign_all(features, groups, model, dim)

        pairs = nearest_grouped(F.col(features_col), F.col(group_col))
    else:

        @F.arrow_udf(out_type)
        def nearest_all(features):
            return kernel.assign_all(features, None, model, dim)

        pairs = nearest_all(F.col(features_col))
    carried = list(keep_cols) if keep_cols is not None else [id_col]
    extra = [features_col] if keep_features else []
    return data.select(*carried, *extra, F.inline(pairs)).select("run_id", *carried, "cluster_id", "distance", *extra)


def prepare_vectors(vectors: DataFrame, id_col: str = "id", features_col: str = "features", group_col: str | None = None) -> DataFrame:
    """Cache the columns the loop reads (features as doubles) and materialize them.

    Seed lookups and every iteration then read the cached vectors instead of
    recomputing them. Lost cache blocks are rebuilt from lineage.
    """
    if vectors.is_cached:
        return vectors
    cols = [id_col, features_col] + ([group_col] if group_col else [])
    data = vectors.select(*cols).withColumn(features_col, F.col(features_col).cast("array<double>"))
    data = spread(data).persist(StorageLevel.MEMORY_AND_DISK)
    data.count()
    return data


def _prepare(vectors: DataFrame, id_col: str, features_col: str, group_col: str | None, persist: bool) -> DataFrame:
    if not persist or vectors.is_cached:
        return vectors
    return prepare_vectors(vectors, id_col, features_col, group_col)


def save_state(spark: SparkSession, state_dir: str, iteration: int, runs: list[RunState], history: list[tuple]) -> None:
    """Write the loop state after an iteration as ``<state_dir>/iteration=<i>`` (one JSON line)."""
    doc = json.dumps({"iteration": iteration, "runs": [r.to_json() for r in runs], "history": history})
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(f"{state_dir}/iteration={iteration}")


def load_state(spark: SparkSession, state_dir: str) -> tuple[list[RunState], list[tuple]] | None:
    """The latest complete saved state below ``state_dir``, or None."""
    if not path_exists(spark, state_dir):
        return None
    saved = spark.read.text(state_dir)
    if "iteration" not in saved.columns:
        return None
    row = saved.orderBy(F.col("iteration").desc()).first()
    if row is None:
        return None
    doc = json.loads(row["value"])
    runs = [RunState.from_json(d) for d in doc["runs"]]
    history = [tuple(h) for h in doc["history"]]
    return runs, history


def kmeans(
    vectors: DataFrame,
    seeds: DataFrame,
    runs: DataFrame | None = None,
    *,
    id_col: str = "id",
    features_col: str = "features",
    group_col: str | None = None,
    max_iter: int = 100,
    tol: float | None = None,
    tie_break: str = "last",
    state_dir: str | None = None,
    pause_after: int | None = None,
    persist: bool = True,
) -> KMeansResult:
    """Run one or many independent cosine k-means clusterings from given start centroids.

    ``seeds`` holds ``run_id, cluster_id, centroid`` (``run_id`` optional, 0 by
    default). ``runs`` may add ``run_id, k`` labels and, with ``group_col``, a
    ``group`` value restricting a run to the vectors whose ``group_col``
    equals it. With ``state_dir`` the state is saved after every iteration
    and a later call resumes from the last saved iteration; ``pause_after``
    stops this call after that many iterations (the saved state remains).
    """
    if tie_break not in ("first", "last"):
        raise ValueError("tie_break must be 'first' or 'last'")
    spark = vectors.sparkSession
    data = _prepare(vectors, id_col, features_col, group_col, persist)

    restored = load_state(spark, state_dir) if state_dir else None
    if restored is not None:
        states, history = restored
    else:
        history = []
        seed_df = seeds if "run_id" in seeds.columns else seeds.withColumn("run_id", F.lit(0).cast("long"))
        seed_rows = seed_df.select("run_id", "cluster_id", F.col("centroid").cast("array<double>").alias("centroid")).collect()
        labels: dict[int, tuple] = {}
        if runs is not None:
            cols = ["run_id", "k"] + (["group"] if group_col else [])
            for r in runs.select(*cols).collect():
                labels[int(r["run_id"])] = (r["k"], r["group"] if group_col else None)
        by_run: dict[int, list] = {}
        for r in seed_rows:
            by_run.setdefault(int(r["run_id"]), []).append((int(r["cluster_id"]), r["centroid"]))
        missing = sorted(set(labels) - set(by_run))
        if missing:
            raise ValueError(f"runs without any start centroid: {missing}")
        if not by_run:
            raise ValueError("no start centroids: nothing to cluster")
        width = max((len(c) for r in by_run.values() for _, c in r if c is not None), default=0)
        states = []
        for run_id in sorted(by_run):
            items = sorted(by_run[run_id], key=lambda t: t[0])
            k, group = labels.get(run_id, (len(items), None))
            C = np.asarray([c if c is not None else [0.0] * width for _, c in items], dtype=np.float64).reshape(len(items), width)
            states.append(RunState(run_id, None if k is None else int(k), group, [cid for cid, _ in items], C))

    dim = int(states[0].C.shape[1])
    tol_value = default_tol(dim) if tol is None else float(tol)
    steps_here = 0
    blocks = _packed(data, dim, features_col, group_col)
    while True:
        active = [r for r in states if not r.done]
        if not active or (pause_after is not None and steps_here >= pause_after):
            break
        t0 = time.perf_counter()
        model = _live_model(active, tie_break)
        stats = _step(blocks, model, dim)
        seconds = time.perf_counter() - t0
        steps_here += 1
        for run in active:
            run.iteration += 1
            members = sorted(cid for (rid, cid) in stats if rid == run.run_id)
            pos = {cid: j for j, cid in enumerate(run.ids)}
            M = np.asarray([stats[(run.run_id, cid)]["sums"] / stats[(run.run_id, cid)]["n"] for cid in members]).reshape(len(members), dim)
            shift = None
            if members:
                shift = float(np.max(np.abs(M - run.C[[pos[c] for c in members]])))
            converged = members == list(run.ids) and shift is not None and shift <= tol_value
            run.n_clusters = len(members)
            run.sse = float(sum(stats[(run.run_id, c)]["sse"] for c in members))
            run.n_undefined = int(sum(stats[(run.run_id, c)]["n_undefined"] for c in members))
            history.append((run.run_id, run.iteration, len(run.ids), shift, bool(converged), seconds))
            if converged or run.iteration >= max_iter:
                run.done = True
                run.converged = bool(converged)
            else:
                run.ids = members
                run.C = M
        if state_dir:
            save_state(spark, state_dir, max(r.iteration for r in states), states, history)
    blocks.unpersist()

    final_model = _live_model(states, tie_break)
    assignments = assign_dataframe(data, final_model, id_col, features_col, group_col)
    result = KMeansResult(spark, states, history, assignments, data, tie_break, id_col, features_col)
    result._model = final_model
    return result


def kmeans_fit(
    vectors: DataFrame,
    seed_centroids: DataFrame,
    *,
    id_col: str = "id",
    features_col: str = "features",
    max_iter: int = 100,
    tol: float | None = None,
    tie_break: str = "last",
    state_dir: str | None = None,
    pause_after: int | None = None,
) -> KMeansResult:
    """A single clustering (run 0) from ``cluster_id, centroid`` start rows.

    Defaults follow the single-fit job: at most 100 iterations and distance
    ties to the highest cluster id.
    """
    seeds = seed_centroids.select(F.lit(0).cast("long").alias("run_id"), "cluster_id", "centroid")
    return kmeans(
        vectors,
        seeds,
        id_col=id_col,
        features_col=features_col,
        max_iter=max_iter,
        tol=tol,
        tie_break=tie_break,
        state_dir=state_dir,
        pause_after=pause_after,
    )
