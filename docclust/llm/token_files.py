"""Token-id files: every id in as few bits as the vocabulary needs, readable from any place.

A file is a row of blocks, each with the same number of ids packed at a fixed
width (lowest bit first), then the byte offset of every block, then a tail of
six 64-bit integers: the format's mark, bits per id, ids per block, ids,
blocks, and the place of the offsets. Any range of ids is read by
unpacking the blocks that hold it. Which document lies where is kept beside the
files, in an index table.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docclust.llm.pretokens import BLANK, StretchEncoder, slices, stretches
from docclust.llm.shared import saved, text_of
from docclust.session import scratch_path

_MARK = int.from_bytes(b"tokbits1", "little")
BLOCK = 1 << 16
_JOINED = 1000
# Letters of most European languages, all of them letters in every version of Unicode, and ASCII's punctuation.
_LATIN = "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
_MARKS = r"!-/:-@\[-`{-~"
_WORD = re.compile(f" ?[A-Za-z{_LATIN}]+|[{_MARKS}]+")
#: A word, or the punctuation after it, if nothing else stands before the next blank; otherwise a whole stretch.
_PIECE = re.compile(f" ?[A-Za-z{_LATIN}]++(?=[{_MARKS}]*+(?:[{BLANK}]|\\Z))|[{_MARKS}]++(?=[{BLANK}]|\\Z)|[{BLANK}]*+[^{BLANK}]++|[{BLANK}]++")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids of ``bits`` bits each, one after the other."""
    planes = np.unpackbits(np.asarray(ids, "<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(planes[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids that ``pack`` wrote."""
    planes = np.zeros((count, 32), np.uint8)
    planes[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(planes, axis=1, bitorder="little").view("<u4").ravel()


class TokenFileWriter:
    """Writes ids to one file; only one block is held back."""

    def __init__(self, target, vocabulary: int):
        self.bits = max(1, (vocabulary - 1).bit_length())
        self._target, self._left, self.ids, self._offsets, self._at = target, np.zeros(0, np.uint32), 0, [], 0

    def add(self, ids: np.ndarray) -> None:
        self.ids += len(ids)
        waiting = np.concatenate([self._left, ids.astype(np.uint32)])
        whole = len(waiting) // BLOCK * BLOCK
        for start in range(0, whole, BLOCK):
            self._write(waiting[start : start + BLOCK])
        self._left = waiting[whole:]

    def _write(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self._target.write(data)
        self._offsets.append(self._at)
        self._at += len(data)

    def close(self) -> None:
        if len(self._left):
            self._write(self._left)
        self._target.write(np.array(self._offsets, "<i8").tobytes())
        self._target.write(np.array([_MARK, self.bits, BLOCK, self.ids, len(self._offsets), self._at], "<i8").tobytes())
        self._target.close()


class TokenFileReader:
    """Reads any range of ids from one file; the last block read is kept."""

    def __init__(self, source):
        self._source = source
        end = source.size()
        mark, self.bits, self._block, self.ids, blocks, at = np.frombuffer(source.read_at(48, end - 48), "<i8").tolist()
        if mark != _MARK:
            raise ValueError("not a token file")
        self._offsets = np.append(np.frombuffer(source.read_at(8 * blocks, at), "<i8"), at).tolist()
        self._kept = (-1, np.zeros(0, np.uint32))

    def _read(self, block: int) -> np.ndarray:
        if self._kept[0] != block:
            start, stop = self._offsets[block : block + 2]
            count = min(self._block, self.ids - block * self._block)
            self._kept = block, unpack(self._source.read_at(stop - start, start), self.bits, count)
        return self._kept[1]

    def read(self, start: int, count: int) -> np.ndarray:
        """Ids ``start`` to ``start + count``, the end exclusive."""
        if not count:
            return np.zeros(0, np.uint32)
        first, last = start // self._block, (start + count - 1) // self._block
        ids = np.concatenate([self._read(b) for b in range(first, last + 1)])
        return ids[start - first * self._block :][:count]


def cuts_words(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer takes texts as they are and cuts words from the punctuation after them, as most do."""
    cut = tokenizer.pre_tokenizer
    return bool(cut) and not tokenizer.normalizer and [piece for piece, _ in cut.pre_tokenize_str(" word,")] == ["\u0120word", ","]


def piece_ids(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """Encoder of stretches, or of the pieces that ``_PIECE`` cuts, with a byte-level tokenizer.

    Words and punctuation go to the tokenizer's model directly. For other
    stretches, calls cost far more than characters, so those that begin with one
    space are joined and encoded together. Every character of a byte-level token
    stands for one byte, so the tokens' lengths tell where each stretch ends.
    """
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, number in vocabulary.items():
        lengths[number] = len(token)
    direct = _WORD if cuts_words(tokenizer) else re.compile(r"(?!)")
    # How the model spells the bytes of each character.
    spelled = {ord(c): "".join(piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(c)) for c in " " + _LATIN} if cuts_words(tokenizer) else {}
    tokenize, as_bytes = tokenizer.model.tokenize, [number.to_bytes(4, "little") for number in range(len(lengths))]

    def from_model(piece: str) -> bytes:
        spelling = piece.replace(" ", "\u0120") if piece.isascii() else piece.translate(spelled)
        return b"".join([as_bytes[token.id] for token in tokenize(spelling)])

    def encode(pieces: list[str]) -> list[bytes]:
        found = {piece: from_model(piece) for piece in pieces if direct.fullmatch(piece)}
        others = [p for p in pieces if p not in found]
        plain = [s for s in others if len(s) > 1 and s[0] == " " and not s[1].isspace() and not s[-1].isspace()]
        groups = [plain[i : i + _JOINED] for i in range(0, len(plain), _JOINED)]
        for group, one in zip(groups, tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(one.ids)
            ends = np.cumsum([len(s.encode()) for s in group])
            found.update(zip(group, slices(ids, np.searchsorted(np.cumsum(lengths[ids]), ends) + 1)))
        rest = [s for s in others if s not in found]
        found.update((s, np.array(one.ids, "<i4").tobytes()) for s, one in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False)))
        return [found[p] for p in pieces]

    return encode


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> tuple[Tokenizer, StretchEncoder]:
    """The tokenizer and an encoder of texts, kept by a Python worker with the words they know from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer, StretchEncoder(piece_ids(tokenizer), _PIECE.findall if cuts_words(tokenizer) else stretches)


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write its ids, each text closed by ``end_id``, in ascending order of ids.

    Returns the index: ``file, doc_id, place, start, n_tokens``. ``place`` is
    the first id within the file and ``start`` that within all files together.
    A task writes one file under a new name, and only files of finished tasks
    enter the index, so a task that was lost and run again does no harm.
    Missing texts count as empty, missing ids come first, and rows that repeat
    an id stay next to each other. ``folder`` is a new folder that all
    executors can write to, below the checkpoint folder if not given.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "token-files")
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, encoder = _encoder(shared.value)
        writer, name = None, f"{folder}/{uuid.uuid4().hex}.tokens"
        for batch in batches:
            if writer is None:
                store, path = fs.FileSystem.from_uri(quote(name, safe=":/%"))
                store.create_dir(os.path.dirname(path), recursive=True)
                writer = TokenFileWriter(store.open_output_stream(path), tokenizer.get_vocab_size())
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids = [np.append(one, end_id) for one in encoder(part.column(1).to_pylist())]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                places = writer.ids + np.cumsum(sizes) - sizes
                writer.add(np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(ids)), part.column(0), pa.array(places), pa.array(sizes)], names=["file", "doc_id", "place", "n_tokens"])
        if writer is not None:
            writer.close()

    kind = docs.schema[id_col].dataType.simpleString()
    ordered = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    index = saved(ordered.mapInArrow(write, f"file string, doc_id {kind}, place long, n_tokens long"), "token-index")
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.sum("n_tokens").alias("ids"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), F.col("last").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return index.join(starts, "file").select("file", "doc_id", "place", (F.col("before") + F.col("place")).alias("start"), "n_tokens")


def read_token_files(index: DataFrame) -> DataFrame:
    """The index's columns plus ``ids``, each document's ids read back from its file."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, reader = None, None
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids = []
                for name, place, count in zip(*(part.column(c).to_pylist() for c in ("file", "place", "n_tokens"))):
                    if name != opened:
                        store, path = fs.FileSystem.from_uri(quote(name, safe=":/%"))
                        opened, reader = name, TokenFileReader(store.open_input_file(path))
                    ids.append(reader.read(place, count))
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                column = pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, "ids"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{fields}, ids array<int>")


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of each list of ids, written as little-endian unsigned 32-bit integers."""

    def of(columns: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.asarray(one, "<u4").tobytes()) for one in columns], dtype="int64")

    return F.pandas_udf(of, "long")(ids)
