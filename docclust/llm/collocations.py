"""Phrases whose words occur together far more often than apart, by dynamic itemset counting.

The texts are dealt into *shards* that are scanned in a circle, one per step. A
longer phrase can be frequent only if both phrases it is made of (without its last
word, without its first) are. So counting starts with single words, and a longer
phrase becomes active as soon as both parts have reached the threshold in what was
scanned so far. It is counted from the next step on until every shard has passed once.
Phrases of all lengths are thus counted side by side in one scan, and the scans end
when no phrase is left in the middle of its circle.

Tasks learn which phrases are active from a table of fixed size: each frequent phrase
marks the place that its hash gives, with the step it became frequent in. Other phrases
that share a marked place are counted as well, over a full circle like any other, which
costs time but changes no count. So the table need not grow with the texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docclust.llm.shared import saved

#: Places in the table of active phrases, one byte each.
_PLACES = 1 << 24
_NEVER = 255
_TOKENS_AT_ONCE = 1 << 20
_WORDS_REMEMBERED = 1 << 20
_COUNTS = "a long, b long, c long, lang string, word binary, since int, n long"

# Letters A-Z become lower case, a tab becomes a space, and every character that ends a piece becomes a full stop.
_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
_FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t" + _ENDS, bytes(range(97, 123)) + b" " + b"." * len(_ENDS))


def tokens(text: str) -> list[bytes]:
    """The words of a text in lower case; ``.`` stands where a piece ends, and is never a word."""
    return text.encode().translate(_FOLD).replace(b".", b" . ").split()


class Words(dict):
    """Numbers for the words of one language; ``hashes`` and ``names`` are shared by all languages of a task."""

    def __init__(self, lang: str, seed: int, hashes: list, names: list):
        super().__init__({b".": 0})
        self._seed, self._lang, self._hashes, self._names = xxhash.xxh64_intdigest(lang.encode(), seed), lang, hashes, names

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self._hashes)
        self._hashes.append(xxhash.xxh64_intdigest(word, self._seed))
        self._names.append((self._lang, word))
        return number


def pair_place(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Place of a pair of words in the table, from the hashes of the words (``_place`` is the same in SQL)."""
    return (a ^ (b >> np.uint64(24))) & np.uint64(_PLACES - 1)


def _place() -> Column:
    second = F.coalesce(F.shiftrightunsigned("b", 24), F.lit(0))
    return F.col("a").bitwiseXOR(second).bitwiseAND(_PLACES - 1)


def count_phrases(numbers: np.ndarray, hashes: np.ndarray, words: np.ndarray, pairs: np.ndarray, step: int, shards: int) -> list[tuple]:
    """``(words of each phrase, steps they became active in, counts)`` for lengths 1, 2 and 3, over one stretch of word numbers.

    ``words`` and ``pairs`` tell since which step the words and pairs that hash
    to a place are frequent. Only phrases within their circle are counted.
    """

    def counted(keys: np.ndarray, since: np.ndarray, columns: list[np.ndarray]) -> tuple:
        _, first, n = np.unique(keys, return_index=True, return_counts=True)
        return [column[first] for column in columns], since[first], n

    def running(since: np.ndarray) -> np.ndarray:
        return (since <= step) & (step < since + shards)

    found = []
    if step < shards:
        real = numbers[numbers > 0]
        found.append(counted(real, np.zeros(len(real), np.int64), [real]))
    frequent = words[hashes & np.uint64(_PLACES - 1)].astype(np.int64)
    frequent[0] = _NEVER
    a, b = numbers[:-1], numbers[1:]
    since = np.maximum(frequent[a], frequent[b])
    at = np.flatnonzero(running(since))
    found.append(counted(a[at] * len(hashes) + b[at], since[at], [a[at], b[at]]))
    known = np.full(len(a), _NEVER, np.int64)
    at = np.flatnonzero(since < _NEVER)
    # Another pair may have marked the place before the words of this one were frequent.
    known[at] = np.maximum(since[at], pairs[pair_place(hashes[a[at]], hashes[b[at]])])
    since = np.maximum(known[:-1], known[1:])
    at = np.flatnonzero(running(since))
    _, pair = np.unique(a[at] * len(hashes) + b[at], return_inverse=True)
    found.append(counted(pair * len(hashes) + b[at + 1], since[at], [a[at], b[at], b[at + 1]]))
    return found


def _scan(docs: DataFrame, packed: Broadcast, step: int, shards: int, seed: int) -> DataFrame:
    """Counts of one shard, added up within each stretch of about a million words."""

    def emit(tables: list[np.ndarray], numbers: list[np.ndarray], hashes: list, names: list) -> Iterator[pa.RecordBatch]:
        codes = np.array(hashes, np.uint64)
        for columns, since, n in count_phrases(np.concatenate(numbers), codes, *tables, step, shards):
            none = lambda kind: pa.nulls(len(n), kind)
            phrase = [pa.array(codes[c].view(np.int64)) for c in columns] + [none(pa.int64())] * (3 - len(columns))
            name = [names[i] for i in columns[0]] if len(columns) == 1 else None
            lang = pa.array([lang for lang, _ in name], pa.string()) if name is not None else none(pa.string())
            word = pa.array([word for _, word in name], pa.binary()) if name is not None else none(pa.binary())
            yield pa.RecordBatch.from_arrays([*phrase, lang, word, pa.array(since.astype(np.int32)), pa.array(n)], names=["a", "b", "c", "lang", "word", "since", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.frombuffer(zlib.decompress(table), np.uint8) for table in packed.value]
        hashes, names, langs, waiting, size = [0], [None], {}, [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if lang not in langs:
                    langs[lang] = Words(lang, seed, hashes, names)
                found = tokens(text)
                waiting += [np.fromiter(map(langs[lang].__getitem__, found), np.int64, len(found)), np.zeros(1, np.int64)]
                size += len(found) + 1
                if size >= _TOKENS_AT_ONCE:
                    yield from emit(tables, waiting, hashes, names)
                    waiting, size = [], 0
                    if len(hashes) > _WORDS_REMEMBERED:
                        hashes, names, langs = [0], [None], {}
        if waiting:
            yield from emit(tables, waiting, hashes, names)

    return docs.filter(F.pmod(F.xxhash64("lang", "text"), F.lit(shards)) == step % shards).mapInArrow(count, _COUNTS)


def _mark(table: np.ndarray, frequent: DataFrame, step: int) -> bool:
    """Mark the places of phrases that are frequent now with ``step``; whether any was new. A bit per place reaches the driver."""
    width = 1 << 15
    places = frequent.select(_place().alias("place"))
    bitmaps = places.groupBy(F.shiftright("place", 15).alias("bucket")).agg(F.bitmap_construct_agg(F.col("place") % width).alias("bits"))
    new = False
    for bucket, bits in bitmaps.collect():
        at = int(bucket) * width + np.flatnonzero(np.unpackbits(np.frombuffer(bytes(bits), np.uint8), bitorder="little"))
        fresh = at[table[at] == _NEVER]
        table[fresh] = step
        new |= len(fresh) > 0
    return new


def frequent_phrases(docs: DataFrame, threshold: int = 10, shards: int = 3, seed: int = 0) -> DataFrame:
    """Every word of ``docs`` (``lang, text``), and every phrase of two or three words found ``threshold`` times or more.

    Returns ``a, b, c, lang, word, n``: the hashes of up to three words, the
    language and the word itself for single words, and how often the phrase
    occurs in the texts of its language. ``docs`` is scanned ``shards`` times or more,
    a part of it each time. Words are told apart by 64-bit hashes; should two
    ever share one, all is counted again with other hashes.
    """
    words, pairs = np.full(_PLACES, _NEVER, np.uint8), np.full(_PLACES, _NEVER, np.uint8)
    running, finished, step, last_start = None, [], 0, 0
    frequent = F.col("n") >= threshold
    while step < last_start + shards:
        complete = F.col("since") + shards - 1 <= step
        packed = docs.sparkSession.sparkContext.broadcast([zlib.compress(table, 1) for table in (words, pairs)])
        counts = _scan(docs, packed, step, shards, seed)
        counts = counts if running is None else counts.unionByName(running)
        summed = counts.groupBy("a", "b", "c", "lang", "word", "since").agg(F.sum("n").alias("n"))
        state = saved(summed.filter(~complete | frequent | F.col("b").isNull()), "phrase-counts")
        packed.destroy()
        step += 1
        new_words = _mark(words, state.filter(frequent & F.col("b").isNull()), step)
        new_pairs = _mark(pairs, state.filter(frequent & F.col("b").isNotNull() & F.col("c").isNull()), step)
        last_start = step if new_words or new_pairs else last_start
        finished.append(state.filter(complete))
        running = state.filter(~complete)
    found = saved(reduce(DataFrame.unionByName, finished).drop("since"), "phrases")
    shared = found.filter("b is null").groupBy("a").count().filter("count > 1").limit(1).count()
    return frequent_phrases(docs, threshold, shards, seed + 1) if shared else found


def attraction(n: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * n * n / (left * right))``, exact up to 38 digits."""
    wide = lambda c: c.cast("decimal(38,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(38,0)") * wide(n) * wide(n), wide(left) * wide(right))


def scored_phrases(counts: DataFrame, covered_percent: int = 50) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of each phrase that no longer one covers, from ``frequent_phrases``.

    ``a`` is the phrase's count; ``l`` and ``r`` are those of its two parts at the
    cut with the lowest score, the first of equal ones. A phrase is covered if a
    frequent longer one holds it and occurs at least ``covered_percent`` percent as often.
    """
    words = counts.filter("b is null").select("a", "lang", F.col("word").cast("string").alias("word"), "n")
    phrases = counts.filter("b is not null").select("a", "b", "c", "n")
    pairs, triples = phrases.filter("c is null").drop("c"), phrases.filter("c is not null")
    inside = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))
    longest = triples.select(F.inline(inside), "n").groupBy("a", "b").agg(F.max("n").alias("longer"))
    named = lambda at: words.filter("n > 1").select(F.col("a").alias(at), F.col("word").alias(f"word_{at}"), F.col("n").alias(f"n_{at}"), *(["lang"] if at == "a" else []))
    open_pairs = pairs.join(longest, ["a", "b"], "left").filter(F.coalesce(100 * F.col("longer") < covered_percent * F.col("n"), F.lit(True)))
    both = triples.join(pairs.withColumnRenamed("n", "n_ab"), ["a", "b"]).join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc")), ["b", "c"])
    whole = both.unionByName(open_pairs.drop("longer"), allowMissingColumns=True).join(named("a"), "a").join(named("b"), "b").join(named("c"), "c", "left")

    def cut(after: int, left: Column, right: Column) -> Column:
        return F.struct(attraction(F.col("n"), left, right).alias("score"), F.lit(after).alias("after"), left.alias("l"), right.alias("r"))

    first = cut(1, F.col("n_a"), F.coalesce("n_bc", "n_b"))
    second = F.when(F.col("c").isNotNull(), cut(2, F.col("n_ab"), F.col("n_c")))
    return whole.select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"), F.least(first, second).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"
    )


def collocations(docs: DataFrame, top: int = 2000, threshold: int = 10, lang_col: str = "lang", text_col: str = "text", shards: int = 3) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language, the most attracted words first.

    Phrases have two or three words, do not cross punctuation or line ends, and
    occur ``threshold`` times or more; see ``scored_phrases`` for the numbers. ``n`` counts all words of the
    language. Ties go to the more frequent phrase, then by its bytes. Missing
    languages count as ``und`` and missing texts as empty; repeated rows count
    each time. A table without such phrases gives no rows.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text")).filter(F.length("text") > 0)
    counts = frequent_phrases(texts, threshold, shards)
    sizes = counts.filter("b is null").groupBy("lang").agg(F.sum("n").alias("n"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Two rounds: the best of every slice of a language first, so that no task ranks a whole language.
    sliced = scored_phrases(counts).withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = sliced.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
