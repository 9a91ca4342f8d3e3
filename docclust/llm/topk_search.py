"""Exact top-k search by inner product, pruned a block of rows at a time.

Vectors become integers. Rows with neighbouring ids form a *block*, stored as
one matrix (its forward index) with the largest and smallest value of every
term. For a query, the sum over terms of the best those extremes allow is an
upper bound for every row of the block. Blocks are visited in falling order of
that bound and scored whole, until the bound falls below the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docclust.llm.shared import saved

_BLOCK_SCHEMA = "rows int, ids binary, vectors binary"


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """``id, vector`` with ``floor(scale * x)`` for each component x.

    Vectors that are missing, or hold a missing or non-finite component, take
    no part. An id may have several vectors; equal ones are kept once.
    """
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    whole = vectors.filter(F.col(id_col).isNotNull() & x.isNotNull() & finite)
    return whole.select(F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector")).distinct()


def _matrix(vectors: list[np.ndarray]) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Rows in id order packed as matrices of at most ``block_rows``: ``rows, ids, vectors``."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), block_rows):
                part = frame.iloc[start : start + block_rows]
                yield pd.DataFrame({"rows": [len(part)], "ids": [part["id"].to_numpy(np.int64).tobytes()], "vectors": [_matrix(list(part["vector"])).tobytes()]})

    return vectors.repartitionByRange("id").sortWithinPartitions("id").mapInPandas(pack, _BLOCK_SCHEMA)


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, doc_blocks: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids, each queries x k, of the best rows; unused places score below every real one.

    Ties go to the smaller id, and a query's own id is no candidate. An id with
    several vectors takes one place, with its best score.
    """
    none = np.iinfo(np.int64).min
    best = np.full((len(queries), k), none)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    bounds = np.stack([positive @ m.max(axis=0) + negative @ m.min(axis=0) for _, m in doc_blocks], axis=1)
    order = np.argsort(-bounds, axis=1, kind="stable")
    # Products of doubles are exact below 2^53 and far faster than those of integers.
    exact = float(np.abs(queries).max(initial=0)) * max((float(np.abs(m).max(initial=0)) for _, m in doc_blocks), default=0) * queries.shape[1] < 2**53
    number = np.float64 if exact else np.int64
    every_id = np.concatenate([ids for ids, _ in doc_blocks])
    repeated = len(np.unique(every_id)) < len(every_id)
    for step in range(len(doc_blocks)):
        at = order[:, step]
        open_ = bounds[np.arange(len(queries)), at] >= best[:, -1]
        if not open_.any():
            break
        for b in np.unique(at[open_]):
            mine = np.flatnonzero(open_ & (at == b))
            ids, matrix = doc_blocks[b]
            scores = (queries[mine].astype(number) @ matrix.T.astype(number)).astype(np.int64)
            scores[query_ids[mine, None] == ids] = none
            scores = np.concatenate([best[mine], scores], axis=1)
            names = np.concatenate([found[mine], np.broadcast_to(ids, (len(mine), len(ids)))], axis=1)
            if repeated:
                by_id = np.lexsort((-np.maximum(scores, none + 1), names), axis=1)
                ordered = np.take_along_axis(names, by_id, 1)
                again = np.pad(ordered[:, 1:] == ordered[:, :-1], ((0, 0), (1, 0)))
                np.put_along_axis(scores, by_id, np.where(again, none, np.take_along_axis(scores, by_id, 1)), 1)
            top = np.lexsort((names, -np.maximum(scores, none + 1)), axis=1)[:, :k]
            best[mine], found[mine] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    return best, found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 512, docs_per_group: int = 16_384, queries_per_group: int = 2_048) -> DataFrame:
    """The ``k`` best rows for every query: ``query_id, rank, vec_id, score``.

    Both tables hold ``id, vector`` as ``integer_vectors`` gives them. Document
    and query blocks are dealt to groups of bounded size, and each group of
    queries meets each group of documents once; the partial lists of a query
    are then merged. The score of two ids is the best that any of their vectors
    reach. Fewer than ``k`` candidates give fewer rows. Vectors of
    different length are compared as if the shorter one ended in zeros.
    """
    packed = saved(
        blocks(vectors, block_rows).withColumn("query", F.lit(False)).unionByName(blocks(queries, block_rows).withColumn("query", F.lit(True))),
        "vector-blocks",
    )
    sizes = {r["query"]: r["n"] for r in packed.groupBy("query").agg(F.sum("rows").alias("n")).collect()}
    doc_groups, query_groups = -(-sizes.get(False, 0) // docs_per_group) or 1, -(-sizes.get(True, 0) // queries_per_group) or 1
    own = F.xxhash64("ids")
    every = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    dealt = packed.withColumn("doc_group", F.explode(F.when(F.col("query"), every(doc_groups)).otherwise(F.array(F.pmod(own, F.lit(doc_groups)).cast("int")))))
    dealt = dealt.withColumn("query_group", F.explode(F.when(~F.col("query"), every(query_groups)).otherwise(F.array(F.pmod(own, F.lit(query_groups)).cast("int")))))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        read = lambda rows: [(np.frombuffer(i, np.int64), np.frombuffer(v, np.int64).reshape(n, -1)) for n, i, v in zip(rows["rows"], rows["ids"], rows["vectors"])]
        docs, asked = read(group[~group["query"]]), read(group[group["query"]])
        if not docs or not asked:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(m.shape[1] for _, m in docs + asked)
        wide = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
        ids = np.concatenate([i for i, _ in asked])
        scores, names = search_blocks(np.concatenate([wide(m) for _, m in asked]), ids, [(i, wide(m)) for i, m in docs], k)
        real = scores > np.iinfo(np.int64).min
        return pd.DataFrame({"query_id": np.repeat(ids, k)[real.ravel()], "vec_id": names[real], "score": scores[real]})

    found = dealt.groupBy("doc_group", "query_group").applyInPandas(search, "query_id long, vec_id long, score long")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
