"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Comparing all fingerprints is out of the question, so they meet at *anchors*,
the codewords of a covering code:

- The 64 bits are cut into ``max_distance // 2 + 1`` pieces. Two fingerprints
  within ``max_distance`` bits differ in at most one bit of some piece.
- The anchors of a piece are the codewords of a Hamming code over its first
  ``2^m - 1`` bits, with the remaining bits free. Every value lies within one
  bit of exactly one anchor, its *home* (covering radius 1).
- A fingerprint is copied to every anchor that can be the home of a value one
  bit away, all of them within radius + 1 bits. So two fingerprints that are
  close in a piece meet at the home of either, and are compared there on all
  64 bits.

At an anchor, only links that join something new are written, at most one per
fingerprint; thousands of near copies never turn into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docclust.llm.components import connected_components
from docclust.llm.shared import saved, text_of

_SHINGLES_AT_ONCE = 1 << 16
#: Fingerprints at home with one anchor that are compared in one group.
_GROUP = 20_000


def simhash(text: str, words_per_shingle: int = 4) -> int:
    """The 64-bit SimHash of a text over its word shingles, repeats included.

    A bit is set if more than half of the shingles' XXH64 values (seed 42)
    have it. A text with fewer words is one shingle; one without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _SHINGLES_AT_ONCE):
        stop = min(n, start + _SHINGLES_AT_ONCE)
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + words_per_shingle]), 42) for i in range(start, stop)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words_per_shingle: int = 4) -> Column:
    """``simhash`` as a column of signed 64-bit integers."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words_per_shingle) for t in texts], dtype="int64")

    return F.pandas_udf(of, "long")(text)


def pieces(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of each piece the fingerprint is cut into."""
    n = max_distance // 2 + 1
    edges = [round(i * 64 / n) for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def anchors(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Home anchor of each ``width``-bit value, and the other anchors to visit as (row, anchor) pairs."""
    one = np.uint64(1)
    checked = (1 << ((width + 1).bit_length() - 1)) - 1  # the Hamming code covers bits 1 to 2^m - 1
    syndrome = np.zeros(len(values), np.int64)
    for bit in range(checked):
        syndrome ^= ((values >> np.uint64(bit)) & one).astype(np.int64) * (bit + 1)
    flip = lambda at: np.where(at > 0, one << (np.maximum(at, 1) - 1).astype(np.uint64), np.uint64(0))
    home = values ^ flip(syndrome)
    rows, visited = [], []
    for bit in range(width):
        if bit < checked:
            # Flipping two bits whose numbers give the syndrome reaches another codeword; take each pair once.
            other = syndrome ^ (bit + 1)
            near = np.flatnonzero(bit + 1 < other)
            rows.append(near)
            visited.append(values[near] ^ (one << np.uint64(bit)) ^ flip(other[near]))
        else:
            rows.append(np.arange(len(values)))
            visited.append(home ^ (one << np.uint64(bit)))
    return home, np.stack([np.concatenate(rows).astype(np.uint64), np.concatenate(visited)])


def _copies(batches: Iterator[pa.RecordBatch], max_distance: int, visits: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for number, (first, width) in enumerate(pieces(max_distance)):
            values = (prints >> np.uint64(first)) & np.uint64((1 << width) - 1 if width < 64 else 2**64 - 1)
            home, (rows, visited) = anchors(values, width)
            for at, anchor, is_home in ((slice(None), home, True), (rows.astype(np.int64), visited, False))[: 1 + visits]:
                mine = prints[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(mine), number, np.int8)), pa.array(anchor.view(np.int64)), pa.array(mine.view(np.int64)), pa.array(np.full(len(mine), is_home))],
                    names=["piece", "anchor", "fingerprint", "home"],
                )


def link_group(prints: np.ndarray, home: np.ndarray, max_distance: int) -> list[tuple[np.uint64, np.uint64]]:
    """Links (fingerprint, representative) that connect what is close at one anchor.

    A search that grows one component at a time. Every member looks only at
    what no component holds yet, so a dense group costs little more than one
    look per member. Only members at home start a component: for any close
    pair, one of the two is at home at a shared anchor.
    """
    order = np.lexsort((~home, prints))
    prints, home = prints[order], home[order]
    first = np.r_[True, prints[1:] != prints[:-1]] if len(prints) else np.zeros(0, bool)
    left, at_home = prints[first], home[first]
    links = []
    for start in left[at_home]:
        if not len(left):
            break
        queue = [start]
        while queue:
            close = np.bitwise_count(left ^ queue.pop()) <= max_distance
            if close.any():
                found, left = left[close], left[~close]
                found = found[found != start]
                links += [(x, start) for x in found]
                queue += list(found)
                if not len(left):
                    break
    return links


def _links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links of each run of rows with the same group; the rows come sorted by group."""

    def within(run: np.ndarray) -> list:
        return link_group(np.ascontiguousarray(run[:, 4]).view(np.uint64), run[:, 5] > 0, max_distance) if len(run) > 1 else []

    def out(links: list) -> pa.RecordBatch:
        both = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    held: list[np.ndarray] = []
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(6)], axis=1)
        held.append(keys)
        if (keys[0, :4] == keys[-1, :4]).all() and (held[0][0, :4] == keys[-1, :4]).all():
            continue
        rows = np.concatenate(held)
        cuts = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1)) + 1
        held = [rows[cuts[-1] :]]
        yield out([link for run in np.split(rows[: cuts[-1]], cuts[:-1]) for link in within(run)])
    if held:
        yield out(within(np.concatenate(held)))


def fingerprint_links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``max_distance`` bits of each other.

    Not every close pair is listed, but every close pair is connected. An
    anchor that is home to very many fingerprints is dealt into parts, and
    every two parts are compared in a group of their own.
    """
    copy = lambda visits: prints.select("fingerprint").mapInArrow(lambda b: _copies(b, max_distance, visits), "piece byte, anchor long, fingerprint long, home boolean")
    crowded = copy(False).groupBy("piece", "anchor").agg(F.ceil(F.count("*") / _GROUP).cast("int").alias("parts")).filter("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    grouped = (
        copy(True)
        .join(crowded, ["piece", "anchor"], "left")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("piece", "anchor", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "fingerprint", "home")
    )
    group = ["piece", "anchor", "low", "high"]
    return grouped.repartition(*group).sortWithinPartitions(*group).mapInArrow(lambda b: _links(b, max_distance), "a long, b long")


def near_duplicate_groups(docs: DataFrame, max_distance: int = 4, words_per_shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest id among all documents that can be
    reached over fingerprints at most ``max_distance`` bits apart. Missing and
    empty texts have fingerprint 0 and are linked like any other. Repeated
    rows stay repeated rows of the same component.
    """
    prints = saved(docs.select(F.col(id_col).alias("doc_id"), fingerprint(text_of(text_col), words_per_shingle).alias("fingerprint")), "simhash")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(firsts, max_distance))
    linked = firsts.join(roots.select(F.col("node").alias("fingerprint"), "root"), "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    moved = linked.join(smallest, "root").select("fingerprint", "component_id")
    groups = firsts.join(moved, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
