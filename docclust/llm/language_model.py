"""Bigram language model, kept as a compact trie on disk and read through memory maps.

Counts of words and word pairs are gathered over all training texts. The trie
is cut into files by the hash of the first word. A file has two levels:

- words: their hashes in order, exact counts, and where their successors begin.
  These places only grow, so they are kept in Elias-Fano form, about five bits
  each.
- successors: within each word's stretch, 32-bit hashes in order, with the
  smoothed probability quantised to one byte.

A lookup finds the word, takes its stretch, and searches only there. Tasks map
the files into memory and touch just the pages they need, so the model may
outgrow the memory of a task. The checkpoint folder must be mounted as a file
system on the executors.

Smoothing is absolute discounting: each pair gives up ``DISCOUNT`` of its
count, and the sum is dealt by the words' own (add-one-tenth) probabilities.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docclust.llm.shared import saved, text_of
from docclust.session import scratch_path

DISCOUNT = 0.75
#: Hash of the token that ends every text and stands before every first word; not a hash of any word.
END = np.uint64(0x9E3779B97F4A7C15)
_STEPS = 20  # quantisation steps per factor of ten
_TOKENS_AT_ONCE = 1 << 20


class MonotoneList:
    """Non-decreasing integers in Elias-Fano form: low bits packed, high bits in unary."""

    def __init__(self, low: np.ndarray, high: np.ndarray, before: np.ndarray, bits: int):
        self.low, self.high, self.before, self.bits = low, high, before, bits

    @classmethod
    def build(cls, values: np.ndarray) -> MonotoneList:
        values = values.astype(np.int64)
        bits = max(0, (int(values[-1]) // max(1, len(values))).bit_length() - 1)
        planes = (values[:, None] >> np.arange(bits)) & 1
        low = np.append(np.packbits(planes.astype(np.uint8), bitorder="little"), np.zeros(8, np.uint8))
        ones = np.zeros(((int(values[-1]) >> bits) + len(values) + 64) // 64 * 64, np.uint8)
        ones[(values >> bits) + np.arange(len(values))] = 1
        before = np.cumsum(ones.reshape(-1, 64).sum(axis=1, dtype=np.int64))
        return cls(low, np.packbits(ones, bitorder="little").reshape(-1, 8), np.append(0, before[:-1]).astype(np.uint32), bits)

    def get(self, at: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        word = np.searchsorted(self.before, at, side="right") - 1
        ones = np.unpackbits(np.asarray(self.high[word]), axis=1, bitorder="little").cumsum(axis=1, dtype=np.uint8)
        place = np.argmax(ones > (at - self.before[word])[:, None], axis=1)
        high = word * 64 + place - at
        byte = at * self.bits >> 3
        window = sum(self.low[byte + i].astype(np.int64) << (8 * i) for i in range(5))
        return high << self.bits | window >> (at * self.bits & 7) & ((1 << self.bits) - 1)


class WordHashes(dict):
    """Remembers the hash of each word seen; starts afresh when it holds too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def token_chunks(texts: list[str], hashes: WordHashes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text numbers, tokens, the token before each) of all texts, about a million tokens at a time.

    Tokens are hashes of words, A to Z lower-cased, and ``END`` after each text.
    """
    rows, tokens, held, last = [], [], 0, END

    def chunk() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        both = np.concatenate(tokens)
        return np.concatenate(rows), both, np.append(last, both[:-1])

    for number, text in enumerate(texts):
        words = text.encode().lower().split()
        for start in range(0, len(words) + 1, _TOKENS_AT_ONCE):
            part = words[start : start + _TOKENS_AT_ONCE]
            own = np.fromiter(map(hashes.__getitem__, part), np.uint64, len(part))
            tokens.append(np.append(own, END) if start + _TOKENS_AT_ONCE > len(words) else own)
            rows.append(np.full(len(tokens[-1]), number))
            held += len(tokens[-1])
            if held >= _TOKENS_AT_ONCE:
                done = chunk()
                rows, tokens, held, last = [], [], 0, done[1][-1]
                yield done
    if held:
        yield chunk()


def count_pairs(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair once, in order, with the sum of its counts."""
    order = np.lexsort((second, first))
    first, second, counts = first[order], second[order], counts[order]
    starts = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
    return first[starts], second[starts], np.add.reduceat(counts, starts)


@dataclass(frozen=True)
class TriePart:
    """One file of the trie, opened through memory maps."""

    words: np.ndarray
    counts: np.ndarray
    places: MonotoneList
    successors: np.ndarray
    steps: np.ndarray

    @classmethod
    def write(cls, folder: str, first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[int, int]:
        """Write the part for sorted distinct pairs; returns its tokens and distinct words."""
        starts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
        totals = np.add.reduceat(counts, starts)
        share = (counts - DISCOUNT) / np.repeat(totals, np.diff(np.append(starts, len(first))))
        places = MonotoneList.build(np.append(starts, len(first)))
        os.makedirs(folder)
        for name, values in {
            "words": first[starts], "counts": totals, "successors": second, "steps": np.minimum(np.round(-np.log10(share) * _STEPS), 255).astype(np.uint8),
            "low": places.low, "high": places.high, "before": places.before, "bits": np.array([places.bits]),
        }.items():
            np.save(f"{folder}/{name}.npy", values)
        return int(totals.sum()), len(starts)

    @classmethod
    def open(cls, folder: str) -> TriePart:
        read = lambda name: np.load(f"{folder}/{name}.npy", mmap_mode="r")
        return cls(read("words"), read("counts"), MonotoneList(read("low"), read("high"), read("before"), int(read("bits")[0])), read("successors"), read("steps"))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count, first and last place of the successors of each word; zeros for unknown words."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = np.flatnonzero(self.words[at] == words)
        out = np.zeros((3, len(words)), np.int64)
        out[:, known] = self.counts[at[known]], self.places.get(at[known]), self.places.get(at[known] + 1)
        return out[0], out[1], out[2]

    def after(self, low: np.ndarray, high: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Stored probability of each successor within its stretch from ``low`` to ``high``; 0 if it never followed."""
        left, right = low.copy(), high.copy()
        open_ = np.flatnonzero(left < right)
        while len(open_):
            middle = (left[open_] + right[open_]) >> 1
            less = self.successors[middle] < words[open_]
            left[open_[less]] = middle[less] + 1
            right[open_[~less]] = middle[~less]
            open_ = open_[left[open_] < right[open_]]
        at = np.minimum(left, len(self.successors) - 1)
        return np.where((left < high) & (self.successors[at] == words), 10.0 ** (self.steps[at] / -_STEPS), 0.0)


@dataclass(frozen=True)
class LanguageModel:
    """Where the parts of the trie lie, and the corpus totals."""

    folders: dict[int, str]
    bits: int
    tokens: int
    distinct: int

    def scorer(self):
        """Function of a list of texts: rows of (tokens, known tokens, base score, score)."""
        parts: dict[int, TriePart] = {}
        hashes = WordHashes()

        def slices(words: np.ndarray) -> Iterator[tuple[TriePart, slice]]:
            """Parts that hold the sorted words, with the stretch each one answers for."""
            numbers = part_of(words, self.bits)
            cuts = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1], True])
            for start, stop in zip(cuts, cuts[1:]):
                number = int(numbers[start])
                if number in self.folders:
                    if number not in parts:
                        parts[number] = TriePart.open(self.folders[number])
                    yield parts[number], slice(start, stop)

        def score(texts: list[str]) -> np.ndarray:
            out = np.zeros((len(texts), 4))
            for rows, tokens, before in token_chunks(texts, hashes):
                words, at = np.unique(np.append(before[0], tokens), return_inverse=True)
                found = np.zeros((3, len(words)), np.int64)
                for part, mine in slices(words):
                    found[:, mine] = part.find(words[mine])
                alone = (found[0] + 0.1) / (self.tokens + 0.1 * (self.distinct + 1))
                here, previous = at[1:], at[:-1]
                count, low, high = found[:, previous]
                seen = np.zeros(len(tokens))
                order = np.argsort(previous, kind="stable")
                for part, mine in slices(words[previous[order]]):
                    mine = order[mine]
                    seen[mine] = part.after(low[mine], high[mine], tokens[mine].astype(np.uint32))
                spare = np.where(count > 0, DISCOUNT * (high - low) / np.maximum(count, 1), 1.0)
                values = np.ones(len(tokens)), found[0][here] > 0, np.log10(alone)[here], np.log10(seen + spare * alone[here])
                for column, value in enumerate(values):
                    out[:, column] += np.bincount(rows, value, len(texts))
            return out

        return score

    def score(self, text: Column) -> Column:
        """Struct ``n_tokens, n_known, base_score, score`` of each text; a missing one counts as empty.

        ``base_score`` is the log10 probability under the words' own
        frequencies, ``score`` that under the pair model.
        """

        def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            scorer = self.scorer()
            for texts in batches:
                rows = scorer(list(texts))
                yield pd.DataFrame({"n_tokens": rows[:, 0].astype(np.int64), "n_known": rows[:, 1].astype(np.int64), "base_score": rows[:, 2], "score": rows[:, 3]})

        kind = "n_tokens long, n_known long, base_score double, score double"
        return F.pandas_udf(of, kind)(F.coalesce(text, F.lit("")))


def part_of(words: np.ndarray, bits: int) -> np.ndarray:
    """Number of the part that holds each word: the leading ``bits`` of its hash."""
    return (words >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(words), np.int64)


def packed_pairs(column: str, numbers: np.ndarray, first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each number in ``numbers``, with its pairs packed as bytes and kept in order."""
    order = np.argsort(numbers, kind="stable")
    numbers = numbers[order]
    cuts = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1], True])
    columns = [[values[start:stop].tobytes() for start, stop in zip(cuts, cuts[1:])] for values in (first[order], second[order], counts[order])]
    return pa.RecordBatch.from_arrays([pa.array(numbers[cuts[:-1]]), *(pa.array(c, pa.binary()) for c in columns)], names=[column, "words", "successors", "counts"])


def unpacked_pairs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of all rows, each distinct one once, in order, with the sum of its counts."""
    joined = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind)
    return count_pairs(joined("words", np.uint64), joined("successors", np.uint32), joined("counts", np.int64))


def pair_counts(texts: DataFrame, bits: int) -> DataFrame:
    """Packed pairs of all texts by part: ``part, words, successors, counts``, each distinct pair in one row only.

    Tasks count about a million tokens at a time. Equal pairs then meet by a
    hash of both words, so even the successors of a very frequent word are
    summed in many tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for _, tokens, before in token_chunks(batch.column(0).to_pylist(), hashes):
                first, second, counts = count_pairs(before, tokens.astype(np.uint32), np.ones(len(tokens), np.int64))
                mixed = (first ^ second) * END
                yield packed_pairs("bucket", part_of(mixed, bits), first, second, counts)

    def merge(rows: pa.Table) -> pa.Table:
        first, second, counts = unpacked_pairs(rows)
        return pa.Table.from_batches([packed_pairs("part", part_of(first, bits), first, second, counts)])

    pairs = "words binary, successors binary, counts binary"
    return texts.mapInArrow(count, f"bucket long, {pairs}").groupBy("bucket").applyInArrow(merge, f"part long, {pairs}")


def fit_language_model(docs: DataFrame, text_col: str = "text", part_bytes: int = 16 << 20) -> LanguageModel:
    """Count all words and pairs of ``docs`` and write the trie below the checkpoint folder.

    There is a part for every ``part_bytes`` of text or less, so
    parts keep their size as the corpus grows. An empty table gives a model
    without words.
    """
    spark = docs.sparkSession
    texts = docs.select(text_of(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (max(1, size) - 1) // part_bytes).bit_length()
    root = urlparse(scratch_path(spark, "language-model"))
    folder = unquote(root.path)

    def build(rows: pa.Table) -> pa.Table:
        own = f"{folder}/{uuid.uuid4().hex}"
        tokens, distinct = TriePart.write(own, *unpacked_pairs(rows))
        return pa.table({"part": [rows["part"][0].as_py()], "folder": [own], "tokens": [tokens], "distinct": [distinct]})

    built = pair_counts(texts, bits).groupBy("part").applyInArrow(build, "part long, folder string, tokens long, distinct long")
    parts = saved(built, "language-model-parts").collect()
    return LanguageModel({r["part"]: r["folder"] for r in parts}, bits, sum(r["tokens"] for r in parts), sum(r["distinct"] for r in parts))
