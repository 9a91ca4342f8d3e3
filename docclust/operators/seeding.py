"""Start centroids: lenient lookup, strict per-run lookup and reproducible random picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _filled(rows: list, vectors: DataFrame, features_col: str) -> list[list[float]]:
    """The ``centroid`` of each row with 0 for a missing coordinate; a missing vector is zeros, as many as the corpus has coordinates."""
    width = 0
    if any(r["centroid"] is None for r in rows):
        width = vectors.select(F.max(F.size(features_col))).first()[0] or 0
    return [[0.0] * width if r["centroid"] is None else [x or 0.0 for x in r["centroid"]] for r in rows]


def seed_lenient(vectors: DataFrame, seed_ids: DataFrame, id_col: str = "id", features_col: str = "features") -> DataFrame:
    """Every vector whose id equals a seed id becomes a centroid; unknown ids are dropped.

    ``seed_ids`` has one column ``id``; it is matched exactly and a repeated
    id counts once, but an id present twice in ``vectors`` gives two
    centroids. Centroids are ordered by id, copies by vector, and numbered
    from 0. A seed row without a vector gives a centroid of zeros. Fails when nothing matches.
    """
    lines = seed_ids.select(F.col("id").alias("__seed")).distinct()
    matched = vectors.join(lines, F.col(id_col) == F.col("__seed"), "left_semi").select(
        id_col, F.col(features_col).cast("array<double>").alias("centroid")
    )
    rows = matched.orderBy(id_col, "centroid").collect()
    if not rows:
        raise ValueError("no seed id matches a document")
    spark = vectors.sparkSession
    schema = f"cluster_id int, {id_col} {dict(vectors.dtypes)[id_col]}, centroid array<double>"
    centroids = _filled(rows, vectors, features_col)
    return spark.createDataFrame([(i, r[id_col], c) for i, (r, c) in enumerate(zip(rows, centroids))], schema)


def seed_strict(unique_vectors: DataFrame, runs: DataFrame, id_col: str = "id", features_col: str = "features") -> DataFrame:
    """Centroids of each run's listed seed ids, in listed order; any unknown id fails.

    ``runs`` has ``run_id`` and ``seed_ids``; ``unique_vectors`` must hold one
    row per id. A repeated id gives repeated centroids.
    """
    wanted = runs.select("run_id", F.posexplode("seed_ids").alias("cluster_id", "__seed"))
    wanted = wanted.select("run_id", F.col("cluster_id").cast("int"), "__seed")
    ids = wanted.select("__seed").distinct()
    found = unique_vectors.join(ids, F.col(id_col) == F.col("__seed"), "left_semi").select(
        F.col(id_col).alias("__seed"), F.col(features_col).cast("array<double>").alias("centroid"), F.lit(True).alias("__known")
    )
    joined = wanted.join(found, "__seed", "left").select("run_id", "cluster_id", F.col("__seed").alias(id_col), "centroid", "__known")
    rows = joined.collect()
    unknown = sorted({r[id_col] for r in rows if not r["__known"]})
    if unknown:
        raise ValueError(f"unknown seed ids: {unknown}")
    spark = unique_vectors.sparkSession
    schema = f"run_id bigint, cluster_id int, {id_col} {dict(unique_vectors.dtypes)[id_col]}, centroid array<double>"
    rows = sorted(rows, key=lambda r: (r["run_id"], r["cluster_id"]))
    centroids = _filled(rows, unique_vectors, features_col)
    return spark.createDataFrame([(r["run_id"], r["cluster_id"], r[id_col], c) for r, c in zip(rows, centroids)], schema)


def _uniform(seed: int, run_id, id_col: str):
    """A reproducible uniform number in [0, 1) per (seed, run, id)."""
    h = F.xxhash64(F.lit(int(seed)), run_id, F.col(id_col))
    return F.shiftrightunsigned(h, 11).cast("double") / float(2**53)


def seed_random(
    unique_vectors: DataFrame,
    runs: DataFrame,
    seed: int = 0,
    id_col: str = "id",
    features_col: str = "features",
    group_col: str | None = None,
) -> DataFrame:
    """``min(k, n)`` distinct random vectors per run, fixed by ``seed``.

    Each run ranks the ids by a hash of ``(seed, run_id, id)`` and takes the
    ``k`` smallest, so runs draw independently and reruns repeat. The k
    smallest are found without sorting the corpus: rows whose hash falls under
    a per-run threshold sized for about ``2k + 16`` survivors are kept, and a
    run with too few survivors is retried with a doubled threshold, which
    keeps the result exact. With ``group_col``, a run draws only among the
    vectors whose ``group_col`` equals the run's ``group``.
    """
    cols = ["run_id", "k"] + (["group"] if group_col else [])
    plan = [r.asDict() for r in runs.select(*cols).collect()]
    if not plan:
        raise ValueError("no runs to seed")
    for r in plan:
        if r["k"] is None or int(r["k"]) < 1:
            raise ValueError(f"run {r['run_id']} asks for k = {r['k']}; random seeding needs k >= 1")
    if group_col:
        sizes = {row[0]: row[1] for row in unique_vectors.groupBy(group_col).count().collect()}
    else:
        total = unique_vectors.count()
    for r in plan:
        r["n"] = int(sizes.get(r["group"], 0) if group_col else total)
        r["want"] = min(int(r["k"]), r["n"])
        r["p"] = min(1.0, (2.0 * r["k"] + 16.0) / max(r["n"], 1))
    picked: dict[int, list] = {}
    pending = [r for r in plan if r["want"] > 0]
    spark = unique_vectors.sparkSession
    while pending:
        structs = []
        for r in pending:
            fields = [F.lit(r["run_id"]).cast("bigint").alias("run_id"), F.lit(r["p"]).alias("p")]
            if group_col:
                fields.append(F.lit(r["group"]).alias("grp"))
            structs.append(F.struct(*fields))
        spec_arr = F.array(*structs)

        def keep(s):
            cond = _uniform(seed, s["run_id"], id_col) < s["p"]
            if group_col:
                cond = cond & (s["grp"] == F.col(group_col))
            return cond

        hits = unique_vectors.select(
            id_col,
            F.col(features_col).cast("array<double>").alias("centroid"),
            F.inline(F.transform(F.filter(spec_arr, keep), lambda s: F.struct(s["run_id"].alias("run_id")))),
        ).withColumn("u", _uniform(seed, F.col("run_id"), id_col))
        w = Window.partitionBy("run_id").orderBy("u", id_col)
        want = {r["run_id"]: r["want"] for r in pending}
        ranked = hits.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= max(want.values()))
        got: dict[int, list] = {}
        for row in ranked.collect():
            got.setdefault(int(row["run_id"]), []).append(row)
        retry = []
        for r in pending:
            rows = sorted(got.get(r["run_id"], []), key=lambda x: x["rank"])
            if len(rows) >= r["want"] or r["p"] >= 1.0:
                picked[r["run_id"]] = rows[: r["want"]]
            else:
                r["p"] = min(1.0, r["p"] * 2.0)
                retry.append(r)
        pending = retry
    out = []
    for run_id in sorted(picked):
        for i, (row, c) in enumerate(zip(picked[run_id], _filled(picked[run_id], unique_vectors, features_col))):
            out.append((run_id, i, row[id_col], c))
    schema = f"run_id bigint, cluster_id int, {id_col} {dict(unique_vectors.dtypes)[id_col]}, centroid array<double>"
    return spark.createDataFrame(out, schema)
