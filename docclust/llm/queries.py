"""The operators applied to whole tables, with the columns that reports and checks compare.

Every function takes ``(spark, tables_dir)``, reads the Parquet tables below
that folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docclust.llm import bpe, clustering, collocations, fingerprints, mixing, quality, secret_scan, simhash, token_files, topk_search, toxicity, vector_duplicates
from docclust.llm.language_model import fit_language_model
from docclust.llm.shared import id_bucket, text_of


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the highest inner product."""
    vectors = topk_search.integer_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return topk_search.top_k(vectors, vectors.filter("id % 100 = 0"), 10)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, at most four differing bits."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), max_distance=4, words_per_shingle=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scores = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is of good quality, learned from three quarters of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = id_bucket("doc_id", 4) == 2
    return _scored(docs, held_out, quality.fit_quality(docs, labels.filter(~held_out)).score(F.col("text")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is toxic, learned from two thirds of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = id_bucket("doc_id", 3) == 1
    return _scored(docs, held_out, toxicity.fit_toxicity(docs, labels.filter(~held_out)).score(F.col("text")))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts of the base kinds, a digest of their spans, and all spans."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the weighted mix of all sources takes from each document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    taken = F.col("mix.size") * F.size("mix.shards")
    return mixing.mix(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.cast("long").alias("taken"), "mix.shards")


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token-id files in id order, read back: place, length and checksum of each document."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    index = token_files.write_token_files(_table(spark, tables_dir, "documents"), tokenizer, end_id=0)
    return token_files.read_token_files(index).select("doc_id", "start", "n_tokens", token_files.ids_crc32(F.col("ids")).alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of ids and bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    both = bpe.decode(bpe.encode(_table(spark, tables_dir, "documents"), ranks), ranks)
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_bucket("doc_id", 10) == 0
    model = fit_language_model(docs.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("of"))
    return scored.select("doc_id", "held_out", "of.n_tokens", "of.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "of.base_score", "of.score")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited one, whose second half is the start of the next document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", text_of().alias("text"))
    own = docs.withColumn("sketch", fingerprints.sketch(F.col("text")))
    own = fingerprints.with_next(own, "doc_id", ["text", "sketch"]).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next.text", F.lit(1), half))
    both = own.select("doc_id", "n_chars", "sketch", F.col("next.sketch").alias("next_sketch"), edited.alias("edited"))
    both = both.withColumn("edited_sketch", fingerprints.sketch(F.col("edited")))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.printed(F.col("sketch")).alias("fingerprint"),
        fingerprints.printed(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding of 64 components with its cluster: eight clusters after ten rounds."""
    found = clustering.cluster(clustering.whole_vectors(_table(spark, tables_dir, "embeddings"), 64), k=8, rounds=10, seed=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label with a cosine of 0.98 or more; the group's smallest id is kept."""
    found = vector_duplicates.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.98)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.equal_null("id", "component_id").alias("kept"))


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations.collocations(_table(spark, tables_dir, "documents"), top=2000, threshold=10)
