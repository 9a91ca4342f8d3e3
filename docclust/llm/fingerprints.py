"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such a bottom-k sketch tells how alike two texts are, how much of one is in the
other and how many different shingles a text has. Sketches of parts merge into
the sketch of the whole. All of it is SQL expressions on arrays, so a sketch is
an ordinary column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 64


def sketch(text: Column, words: int = 5, k: int = K) -> Column:
    """The ``k`` smallest XXH64 values of the text's shingles of ``words`` lower-cased words, ascending.

    A text with fewer words is one shingle. Missing texts and texts without
    words have an empty sketch.
    """
    all_words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(F.array(all_words), lambda ws: smallest(_shingles(ws, words), k))[0]


def _shingles(ws: Column, words: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(ws) - (words - 1), F.lit(1)))
    return F.when(F.size(ws) == 0, F.array().cast("array<bigint>")).otherwise(F.transform(starts, lambda i: F.xxhash64(F.slice(ws, i, words))))


def smallest(hashes: Column, k: int = K) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two texts' shingles together."""
    return smallest(F.concat(a, b), k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of all shingles of two texts that both have, 0 to 1; two empty sketches are alike."""
    both = merge(a, b, k)
    return F.when(F.size(both) == 0, 1.0).otherwise(F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of different shingles; exact below ``k``."""
    spread = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / spread)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has, 0 to 1; 1 for an empty first text."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def printed(a: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(docs: DataFrame, id_col: str, columns: list[str], into: str = "next") -> DataFrame:
    """Every row plus ``into``: the given columns of the row with the next higher id, after the last that of the first.

    The ids are cut into ranges at ids that exist, one range per shuffle
    partition. The first row of a range is also sent to the range before it,
    so no order over the whole table is needed. Rows without an id come
    before all others, and the last row is followed by the first one with an
    id, if there is one. Ids are numbers or times.
    """
    parts = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    steps = F.array(*[F.lit(i / parts) for i in range(parts)])
    cuts = docs.agg(F.percentile_approx(id_col, steps, 100 * parts), F.min(id_col)).first()
    bounds = sorted({*(cuts[0] or []), *([] if cuts[1] is None else [cuts[1]])})
    if not bounds:
        bounds = [0]
    cut = F.array(*[F.lit(b) for b in bounds])
    mine = F.size(F.filter(cut, lambda b: b <= F.col(id_col)))
    own = F.struct(mine.alias("range"), F.lit(False).alias("copy"))
    copy_to = lambda place: F.struct(place.alias("range"), F.lit(True).alias("copy"))
    # The first id follows both the last one and the rows without an id, which are range 0.
    copies = F.when(mine == 1, F.array(copy_to(F.lit(0)), copy_to(F.lit(len(bounds))))).otherwise(F.array(copy_to(mine - 1)))
    sent = docs.withColumn("_at", F.explode(F.when(F.array_contains(cut, F.col(id_col)), F.concat(F.array(own), copies)).otherwise(F.array(own))))
    order = Window.partitionBy("_at.range").orderBy("_at.copy", id_col)
    row = F.struct(*columns)
    return sent.withColumn(into, F.coalesce(F.lead(row).over(order), F.first(row).over(order))).filter(~F.col("_at.copy")).drop("_at")
