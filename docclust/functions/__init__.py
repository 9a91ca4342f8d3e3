"""Column expressions: ids, markup removal, tokens, hashing and vector math."""

from docclust.functions.text import (
    ENGLISH_STOP_WORDS,
    doc_id,
    file_stem,
    remove_stop_words,
    site_of,
    strip_tags,
    tokenize,
)
from docclust.functions.vectors import (
    bucket_counts,
    cosine_distance,
    dot,
    hash_buckets,
    is_zero_vector,
    norm,
)

__all__ = [
    "ENGLISH_STOP_WORDS",
    "bucket_counts",
    "cosine_distance",
    "doc_id",
    "dot",
    "file_stem",
    "hash_buckets",
    "is_zero_vector",
    "norm",
    "remove_stop_words",
    "site_of",
    "strip_tags",
    "tokenize",
]
