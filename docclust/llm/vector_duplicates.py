"""Near-duplicate embeddings: vectors of one label whose cosine reaches a threshold.

Every vector is turned by several random rotations. The signs of the turned
coordinates are its *binary code*, and one number is stored beside it: how well the
code alone represents the vector. The codes serve twice.

- *Who meets.* The code is cut into bands. Vectors of a label that agree on a whole
  band meet there. A band has so many bits that unrelated vectors rarely meet, and
  there are so many bands that a pair at the threshold is missed with probability
  ``miss`` at most.
- *Who is compared.* Between two vectors that meet, the code of one and the turned
  coordinates of the other, divided by the stored number, give an unbiased estimate
  of their cosine. Only if the threshold lies within the estimate's confidence bound
  is the cosine computed in full, and that alone decides on a link.

Copies of a vector are one vector with a count. Pairs are never written: a meeting
yields one row per vector, with its number of links there and one link that holds its
part of the group together. A pair counts in the first band it agrees on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docclust.llm.components import connected_components
from docclust.llm.shared import saved

#: Vectors of a meeting that are compared in one group, with each other or with as many of another part.
_PART = 2_048
#: Width of the confidence bound in standard deviations; an estimate lies outside with probability 3e-7.
_DEVIATIONS = 5.0
_PAIRS_AT_ONCE = 1 << 14
#: Columns that name a group of vectors to compare: a meeting, and two of its parts.
_GROUP = ["label_key", "band", "at", "low", "high"]


def band_layout(n_vectors: int, threshold: float, miss: float) -> tuple[int, int]:
    """Number of bands, and of bits in each (63 at most), for ``n_vectors`` different vectors."""
    bits = min(63, 4 + math.ceil(math.log2(max(n_vectors, 2))))
    agree = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** bits
    return (1 if agree >= 1 else math.ceil(math.log(miss) / math.log1p(-agree))), bits


def rotations(dimensions: int, length: int, seed: int) -> np.ndarray:
    """Random rotations side by side, with ``length`` columns or a few more, scaled to keep the length of a vector."""
    random = np.random.default_rng(seed)
    turns = [np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0] for _ in range(-(-length // dimensions))]
    return np.concatenate(turns, axis=1) / math.sqrt(len(turns))


def unit_vectors(vectors: list, dimensions: int) -> np.ndarray:
    """One row of length 1 per vector, shorter vectors filled up with zeros."""
    out = np.zeros((len(vectors), dimensions))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    out /= np.abs(out).max(axis=1, keepdims=True)  # squares of very large or small numbers would not fit
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def encode(units: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each vector (a row of signs) and its fit: the cosine between the code and the turned vector."""
    turned = units @ turn
    return turned >= 0, np.abs(turned).sum(axis=1) / math.sqrt(turn.shape[1])


def estimates(signs: np.ndarray, fit: np.ndarray, turned: np.ndarray) -> np.ndarray:
    """Unbiased estimates of the cosine between each coded vector and the turned vector in the same row."""
    agreement = np.einsum("ij,ij->i", np.where(signs, np.float32(1), np.float32(-1)), turned)
    return agreement / (fit * math.sqrt(turned.shape[1]))


def lowest_estimate(threshold: float, fit: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """The least estimate within the confidence bound of a pair whose cosine is ``threshold`` or more, for each coded vector."""
    dimensions, length = turn.shape
    spread = np.sqrt(np.maximum(0, 1 - fit**2) / (length / dimensions * max(dimensions - 1, 1))) / fit
    return threshold - _DEVIATIONS * spread * math.sqrt(max(0.0, 1 - threshold**2)) - 1e-5


def _coded(different: DataFrame, turn: np.ndarray, bands: int, bits: int) -> DataFrame:
    """The different vectors, made length 1, with their codes, the fit of each code, and its bands as integers."""

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            units = unit_vectors(list(frame["vector"]), len(turn))
            signs, fit = encode(units, turn)
            keys = signs[:, : bands * bits].reshape(-1, bands, bits) @ (1 << np.arange(bits, dtype=np.int64))
            yield frame.drop(columns="vector").assign(unit=list(units), code=[row.tobytes() for row in np.packbits(signs, axis=1)], fit=fit, keys=list(keys))

    columns = different.select("number", F.xxhash64("label").alias("label_key"), "vector", "copies")
    return saved(columns.mapInPandas(code, "number long, label_key long, copies long, unit array<double>, code binary, fit double, keys array<long>"), "vector-codes")


def whole_groups(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[pa.Table]:
    """The rows of a sorted partition, cut only where a column of ``group`` changes."""
    held = None
    for batch in batches:
        held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])]).combine_chunks()
        changed = np.zeros(max(len(held) - 1, 0), bool)
        for name in group:
            values = held[name].to_numpy()
            changed |= values[1:] != values[:-1]
        if changed.any():
            cut = int(np.flatnonzero(changed)[-1]) + 1
            yield held.slice(0, cut)
            held = held.slice(cut)
    if held:
        yield held


def pairs_to_compare(starts: np.ndarray, low: np.ndarray, high: np.ndarray, part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows, some thousand at a time, of all groups that begin at ``starts``.

    Rows of a group are sorted by part. All pairs of a group are taken if it
    holds a single part, and those between its two parts otherwise.
    """
    rows = np.arange(len(part))
    group = np.searchsorted(starts, rows, side="right") - 1
    ends = np.append(starts[1:], len(part))[group]
    lower = np.bincount(group, weights=part == low, minlength=len(starts)).astype(np.int64)
    begin = np.where(low == high, rows + 1, (starts + lower)[group])
    before = np.append(0, np.cumsum(np.where(part == low, ends - begin, 0)))
    for start in range(0, int(before[-1]), _PAIRS_AT_ONCE):
        place = np.arange(start, min(start + _PAIRS_AT_ONCE, int(before[-1])))
        i = np.searchsorted(before, place, side="right") - 1
        yield i, begin[i] + place - before[i]


def connected_to(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For rows 0 to n - 1 and links between rows ``i`` and ``j``, the first row that each is connected with."""
    first = np.arange(n)
    while True:
        new = first.copy()
        np.minimum.at(new, i, first[j])
        np.minimum.at(new, j, first[i])
        new = new[new]
        if (new == first).all():
            return first
        first = new


def _compare(groups: pa.Table, turn: np.ndarray, threshold: float) -> pa.RecordBatch:
    """``a, b, n`` for every vector with links in a group: one that it is connected with there, and how many rows it is linked with."""
    column = lambda name: groups[name].to_numpy()
    matrix = lambda name: groups[name].combine_chunks().flatten().to_numpy().reshape(len(groups), -1)
    band, low, high, part, number, copies, fit = (column(c) for c in ("band", "low", "high", "part", "number", "copies", "fit"))
    units, keys = matrix("unit"), matrix("keys")
    codes = np.frombuffer(b"".join(groups["code"].to_pylist()), np.uint8).reshape(len(groups), -1)
    turned, lowest = (units @ turn).astype(np.float32), lowest_estimate(threshold, fit, turn)
    changed = np.any([column(c)[1:] != column(c)[:-1] for c in _GROUP], axis=0)
    linked = [(np.zeros(0, np.int64),) * 2]
    for i, j in pairs_to_compare(np.append(0, np.flatnonzero(changed) + 1), low, high, part):
        met = ((keys[i] == keys[j]) & (np.arange(keys.shape[1]) < band[i, None])).any(axis=1)
        i, j = i[~met], j[~met]
        maybe = estimates(np.unpackbits(codes[i], axis=1, count=turn.shape[1]) > 0, fit[i], turned[j]) >= lowest[i]
        i, j = i[maybe], j[maybe]
        close = np.einsum("ij,ij->i", units[i], units[j]) >= threshold
        linked.append((i[close], j[close]))
    i, j = (np.concatenate(side) for side in zip(*linked))
    n = np.bincount(i, copies[j], len(groups)) + np.bincount(j, copies[i], len(groups))
    some, first = np.flatnonzero(n), connected_to(len(groups), i, j)
    return pa.RecordBatch.from_arrays([pa.array(number[some]), pa.array(number[first[some]]), pa.array(n[some].astype(np.int64))], names=["a", "b", "n"])


def _links(different: DataFrame, threshold: float, miss: float, seed: int) -> DataFrame:
    """``a, b, n`` as ``_compare`` gives them, for all bands. Crowded meetings are dealt into parts, and every two parts are compared apart."""
    n_vectors, dimensions = different.agg(F.count("*"), F.max(F.size("vector"))).first()
    bands, bits = band_layout(n_vectors, threshold, miss)
    turn = rotations(dimensions or 1, bands * bits, seed)
    coded = _coded(different, turn, bands, bits)
    place = ["label_key", "band", "at"]
    visits = coded.select("number", "label_key", F.posexplode("keys").alias("band", "at"))
    company = visits.groupBy(place).agg(F.count("*").alias("met")).filter("met > 1").withColumn("parts", F.ceil(F.col("met") / _PART).cast("int"))
    members = (
        visits.join(company, place)
        .withColumn("part", F.pmod(F.xxhash64("number"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(*place, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "number")
    )
    grouped = members.join(coded.drop("label_key"), "number").repartition(*_GROUP).sortWithinPartitions(*_GROUP, "part")
    return saved(grouped.mapInArrow(lambda rows: (_compare(g, turn, threshold) for g in whole_groups(rows, _GROUP)), "a long, b long, n long"), "vector-links")


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", miss: float = 1e-4, seed: int = 11
) -> DataFrame:
    """``id, n_links, component_id`` for every row of ``vectors``.

    Two rows are linked if they have the same label and their cosine is
    ``threshold`` (above 0) or more. ``n_links`` counts the other rows a row is
    linked with; ``component_id`` is the smallest id reachable over links, the
    row's own included. No link is wrong; one at the threshold is missed with
    probability ``miss``, closer ones less often. Rows without a label have no
    links, nor have vectors that are missing, zero, or hold a missing or
    non-finite component. Shorter vectors count as if they ended in zeros.
    Repeated rows are linked with each other. A missing id is nobody's smallest.
    """
    x = F.col("vector").cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    usable = F.col("label").isNotNull() & finite & F.exists(x, lambda v: v != 0)
    key = F.struct(F.xxhash64("label", "vector").alias("x"), F.xxhash64(F.lit(1), "label", "vector").alias("y"))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).withColumn("key", F.when(usable, key))
    different = rows.filter("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("first_id")
    )
    different = saved(different.withColumn("number", F.monotonically_increasing_id()), "different-vectors")
    links = _links(different, threshold, miss, seed)
    counts = links.groupBy(F.col("a").alias("number")).agg(F.sum("n").alias("n"))
    roots = connected_components(links).select(F.col("node").alias("number"), "root")
    grouped = different.select("key", "number", "copies", "first_id").join(roots, "number", "left").withColumn("root", F.coalesce("root", "number"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(smallest, "root").join(counts, "number", "left")
    found = found.select("key", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "component_id")
    return rows.select("id", "key").join(found, "key", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
