"""Byte-level BPE encoding and decoding from a table of merge ranks.

Encoding repeatedly merges the neighbouring pair of tokens with the lowest
rank, leftmost first. Each piece of text has a segment tree over its byte
positions. A leaf holds the rank of the pair that starts there, and the root
holds the lowest rank with its leftmost position. A merge changes three leaves
(the merged pair, the one before it and the one that vanished), and each change
climbs the tree in logarithmic time. Many pieces of similar length are encoded
side by side as the rows of one array.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docclust.llm.pretokens import StretchEncoder, slices
from docclust.llm.shared import text_of

#: The split pattern of the public rank files: endings, then letters, digits, other signs and blanks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER = np.iinfo(np.int64).max
_CELLS = 1 << 18


class BpeTables:
    """Ranks of tokens and of token pairs. Built from the lines ``base64(token) rank``."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_lines.splitlines() if line.strip())}
        self.width = max(self.ranks.values()) + 2
        self.first = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours make, or ``_NEVER``. A negative id stands for no neighbour."""
        asked = np.where((left >= 0) & (right >= 0), left * self.width + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, asked), len(self.pairs) - 1)
        return np.where(self.pairs[at] == asked, self.pair_ranks[at], _NEVER)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, all of similar length, as 32-bit little-endian bytes."""
        rows, size = len(pieces), 1 << (max(map(len, pieces)) - 1).bit_length()
        lengths = np.fromiter(map(len, pieces), np.int64, rows)
        ids = np.full((rows, size + 1), -1, np.int64)  # the last place stands for "none" on either side
        ids[:, :size][np.arange(size) < lengths[:, None]] = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.where(np.arange(size + 1) + 1 < lengths[:, None], np.arange(size + 1) + 1, size)
        before = np.tile(np.r_[size, np.arange(size)], (rows, 1))
        tree = np.full((rows, 2 * size), _NEVER, np.int64)

        def leaf(ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(ranks < _NEVER, ranks * size + at, _NEVER)

        tree[:, size:] = leaf(self.pair_rank(ids[:, :size], np.take_along_axis(ids, after[:, :size], 1)), np.arange(size))
        level = size
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def update(row: np.ndarray, at: np.ndarray, value: np.ndarray | int) -> None:
            node = at + size
            tree[row, node] = value
            while node[0] > 1:
                least = np.minimum(tree[row, node], tree[row, node ^ 1])
                node = node >> 1
                tree[row, node] = least

        row = np.flatnonzero(tree[:, 1] < _NEVER) if size > 1 else np.zeros(0, np.int64)
        while len(row):
            rank, at = np.divmod(tree[row, 1], size)
            gone = after[row, at]
            beyond, ahead = after[row, gone], before[row, at]
            ids[row, at], ids[row, gone] = rank, -1
            after[row, at], before[row, beyond] = beyond, at
            update(row, gone, _NEVER)
            update(row, at, leaf(self.pair_rank(rank, ids[row, beyond]), at))
            has = ahead < size
            if has.any():
                update(row[has], ahead[has], leaf(self.pair_rank(ids[row[has], ahead[has]], rank[has]), ahead[has]))
            row = row[tree[row, 1] < _NEVER]
        kept = ids >= 0
        return slices(ids[kept], np.cumsum(kept.sum(axis=1)))

    def encode_pieces(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        """Token ids of distinct pieces, as ``merge`` gives them. A piece that is a token itself is that token."""
        found = {p: self.ranks[p].to_bytes(4, "little") for p in pieces if p in self.ranks}
        by_size: dict[int, list[bytes]] = {}
        for p in pieces:
            if p not in found:
                by_size.setdefault((len(p) - 1).bit_length(), []).append(p)
        for bits, group in by_size.items():
            step = max(1, _CELLS >> bits)
            for start in range(0, len(group), step):
                part = group[start : start + step]
                found.update(zip(part, self.merge(part)))
        return found

    def encoder(self, pattern: str = PATTERN) -> StretchEncoder:
        """Encoder of whole texts, which are first split by ``pattern``."""
        split = regex.compile(pattern)

        def encode(stretches: list[str]) -> list[bytes]:
            cut = [[p.encode() for p in split.findall(s)] for s in stretches]
            ids = self.encode_pieces({p for pieces in cut for p in pieces})
            return [ids[pieces[0]] if len(pieces) == 1 else b"".join(map(ids.__getitem__, pieces)) for pieces in cut]

        return StretchEncoder(encode)


def encode(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` for every row; a missing or empty text has no ids.

    ``rank_file`` is the content of a rank file, about 1 MB, which is sent to
    the executors once. Text that looks like a special token is plain text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BpeTables(shared.value).encoder()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids = encoder(part.column(1).to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids))], names=["doc_id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text")).mapInArrow(tokenize, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, rank_file: bytes, ids_col: str = "ids", into: str = "bytes") -> DataFrame:
    """All rows and columns plus ``into``, the bytes that the ids stand for; missing ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def join(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranks = BpeTables(shared.value).ranks
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        for ids in columns:
            yield pd.Series([b"".join(map(tokens.__getitem__, one.tolist())) if one is not None else b"" for one in ids])

    return encoded.withColumn(into, F.pandas_udf(join, "binary")(F.col(ids_col)))
