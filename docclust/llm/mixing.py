"""Mix sources to target weights, in whole documents, spread over output shards.

Every source is cut into blocks of documents by hash. How much of a source the
mix takes becomes a number of its blocks: some passes over all of them and a
last, partial one. A splitting tree deals these block quotas to the output
shards: at each node, half of the node's quotas, drawn at random without
replacement, go either way, which splits the sources by the multivariate
hypergeometric law and keeps every total exact. A shard then draws the blocks
behind its quotas, which no other shard draws, and shuffles its documents.

Everything is DataFrame and SQL work. Only tables of sources and blocks are
ever ordered as a whole, never the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docclust.llm.shared import WORD, saved


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for a missing one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), total: float = 1.5, repeats: int = 2) -> DataFrame:
    """``source, documents, source_size, target`` from documents with ``source, size``.

    In order of their names (a missing name last), sources get the weights in
    turn and share ``total`` times the size of everything by weight. No target
    exceeds ``repeats`` times its source; what is left over is shared again.
    Closed form: sources fill up in order of size over weight, and the first
    one that its share no longer fills sets the share for all after it.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    sources = sources.withColumn("place", F.row_number().over(by_name))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
    filling = everything.orderBy(F.col("source_size") / F.col("weight"), "place")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(total) - repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    shared = sources.withColumn("share", left / F.sum("weight").over(after))
    limit = (repeats * F.col("source_size")).cast("double")
    unfilled = F.when(F.col("share") * F.col("weight") < limit, F.struct((F.col("source_size") / F.col("weight")).alias("order"), "place", "share"))
    shared = shared.withColumn("share", F.min(unfilled).over(everything)["share"])
    return shared.select("source", "documents", "source_size", F.coalesce(F.least(limit, F.col("share") * F.col("weight")), limit).alias("target"))


def _partial_draws(keyed: DataFrame, partial: DataFrame) -> DataFrame:
    """For each source's last, partial block: which documents fill ``need`` words.

    ``source, cut, fill``: documents up to key ``cut`` that fit at all, and the
    one with key ``fill``, if one brings the sum closer to ``need``.
    """
    inside = keyed.join(partial, ["source_key", "block"]).select("source_key", "need", "key", "size")
    so_far = F.sum(F.when(F.col("size") <= F.col("need"), F.col("size")).otherwise(0)).over(Window.partitionBy("source_key").orderBy("key"))
    inside = inside.withColumn("in", so_far <= F.col("need"))
    fits = F.col("in") & (F.col("size") <= F.col("need"))
    cuts = inside.groupBy("source_key").agg(F.max(F.when(F.col("in"), F.col("key"))).alias("cut"), F.coalesce(F.sum(F.when(fits, F.col("size"))), F.lit(0)).alias("taken"))
    gap = F.col("need") - F.col("taken")
    closer = inside.join(cuts, "source_key").filter(~fits & (F.abs(gap - F.col("size")) < gap))
    fills = closer.groupBy("source_key").agg(F.min_by("key", F.struct(F.abs(gap - F.col("size")), "key")).alias("fill"))
    return cuts.join(fills, "source_key", "left").select("source_key", "cut", "fill")


def _deal(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Send every quota down the splitting tree; its leaf is its ``shard``, from 0 to ``2^levels - 1``."""
    dealt = quotas.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        draw = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source_key", "quota"), "source_key", "quota"))
        dealt = dealt.withColumn("draw", draw).withColumn("all", F.count("*").over(node))
        dealt = dealt.withColumn("shard", F.col("shard") * 2 + (F.col("draw") * 2 > F.col("all") + F.col("shard") % 2).cast("int"))
    return dealt.drop("draw", "all")


def mix(docs: DataFrame, levels: int | None = None, shard_words: int = 10_000_000, block_words: int = 200_000, seed: int = 0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", into: str = "mix", **targets) -> DataFrame:
    """All rows and columns of ``docs`` plus the struct ``into``: ``size, source_size, target, shards``.

    ``shards`` holds one of ``2^levels`` output shards for every time the mix
    takes the document, and is empty if it takes it never. Without ``levels``
    there are as many shards as keep each at about ``shard_words`` words or
    less, so shards keep their size as the corpus grows. ``targets`` are the
    settings of ``source_targets``. Reruns give the same mix. Documents are
    taken whole, so a source misses its target by less than half of its
    largest document. Missing and empty texts have size 0 and follow their
    block; rows that repeat an id and size are taken or left together.
    """
    size = word_count(F.col(text_col))
    key = F.xxhash64(F.lit(seed), F.col(id_col), size)
    # A missing source is a source of its own; the hash stands for the name in all joins.
    source_key = F.xxhash64(F.col(source_col).isNull(), F.col(source_col))
    sizes = saved(docs.select(F.col(source_col).alias("source"), source_key.alias("source_key"), size.alias("size"), key.alias("key")), "sizes")
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    sources = source_targets(sizes, **targets).select(
        F.xxhash64(F.col("source").isNull(), "source").alias("source_key"),
        "source_size",
        "target",
        passes.alias("passes"),
        F.greatest(F.lit(1), F.ceil((F.col("source_size") + F.col("documents")) / block_words)).alias("blocks"),
    )
    sources = saved(sources, "sources")
    if levels is None:
        mixed_words = sources.agg(F.sum("target")).first()[0] or 0
        levels = int(mixed_words // shard_words).bit_length()
    block = F.pmod(F.col("key"), F.col("blocks"))
    keyed = sizes.join(sources, "source_key").withColumn("block", block)
    blocks = keyed.groupBy("source_key", "block").agg(F.sum("size").alias("words"), F.first("passes").alias("passes"), F.first(F.col("target") - F.col("passes") * F.col("source_size")).alias("rest"))
    permuted = Window.partitionBy("source_key").orderBy(F.xxhash64(F.lit(seed), "source_key", "block"), "block")
    before = F.coalesce(F.sum("words").over(permuted.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = saved(blocks.withColumn("order", F.row_number().over(permuted)).withColumn("need", F.col("rest") - before), "blocks")
    partial = blocks.filter("need > 0 and need < words").select("source_key", "block", "need")
    last = F.when(F.col("need") > 0, F.array(F.least("need", F.col("words").cast("double")))).otherwise(F.array().cast("array<double>"))
    whole = F.array_repeat(F.col("words").cast("double"), F.col("passes"))
    quotas = blocks.select("source_key", "block", "words", "order", F.posexplode(F.concat(whole, last)).alias("pass", "need"))
    quotas = quotas.withColumn("quota", F.row_number().over(Window.partitionBy("source_key").orderBy("pass", "order")))
    quotas = _deal(quotas, levels, seed).join(_partial_draws(keyed, partial), "source_key", "left")
    draw = F.struct("shard", F.when(F.col("need") < F.col("words"), F.struct("need", "cut", "fill")).alias("part"))
    draws = saved(quotas.groupBy("source_key", "block").agg(F.sort_array(F.collect_list(draw)).alias("draws")), "draws")
    row = docs.withColumns({"_size": size, "_source_key": source_key}).withColumn("_key", F.xxhash64(F.lit(seed), F.col(id_col), "_size"))
    row = row.join(sources.select(F.col("source_key").alias("_source_key"), F.struct("source_size", "target", "blocks").alias("_of")), "_source_key")
    row = row.withColumn("_block", F.pmod(F.col("_key"), F.col("_of.blocks")))
    row = row.join(draws.select(F.col("source_key").alias("_source_key"), F.col("block").alias("_block"), F.col("draws").alias("_draws")), ["_source_key", "_block"], "left")
    part = lambda d: d["part"]
    taken = lambda d: part(d).isNull() | F.coalesce((F.col("_key") <= part(d)["cut"]) & (F.col("_size") <= part(d)["need"]), F.lit(False)) | F.coalesce(F.col("_key") == part(d)["fill"], F.lit(False))
    shards = F.coalesce(F.transform(F.filter("_draws", taken), lambda d: d["shard"]), F.array().cast("array<int>"))
    mixed = F.struct(F.col("_size").alias("size"), F.col("_of.source_size"), F.col("_of.target"), shards.alias("shards"))
    return row.select(*[F.col(c) for c in docs.columns if c != into], mixed.alias(into))


def shuffled(mixed: DataFrame, seed: int = 0, id_col: str = "doc_id", into: str = "mix") -> DataFrame:
    """The mixed corpus itself: each document as often as it is taken, shard by shard, shuffled within each."""
    copies = mixed.withColumn(into, F.explode(F.col(into)["shards"]))
    return copies.repartition(into).sortWithinPartitions(into, F.xxhash64(F.lit(seed + 1), id_col)).drop(into)
