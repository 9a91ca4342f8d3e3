"""Text column expressions: document ids, tag stripping, tokens and stop words.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ML's default English stop list (StopWordsRemover.loadDefaultStopWords("english")),
# 181 words in the order Spark ships them.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself "
    "she her hers herself it its itself they them their theirs themselves what which who whom "
    "this that these those am is are was were be been being have has had having do does did "
    "doing a an the and but if or because as until while of at by for with about against "
    "between into through during before after above below to from up down in out on off over "
    "under again further then once here there when where why how all any both each few more "
    "most other some such no nor not only own same so than too very s t can will just don "
    "should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm "
    "you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't "
    "weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't "
    "mustn't can't couldn't cannot could here's how's let's ought that's there's what's "
    "when's where's who's why's would"
).split()

# The characters the tokenizer splits at: Java's \s class.
_SEPARATORS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_stem(file_name: str | Column) -> Column:
    """File name up to, not including, its first dot (the whole name without one).

    A path is reduced to its last segment first.
    """
    base = F.substring_index(_col(file_name), "/", -1)
    return F.substring_index(base, ".", 1)


def doc_id(file_name: str | Column, post_id: str | Column, post_type: str | Column) -> Column:
    """Corpus-wide id ``<stem>--<Id>--<PostTypeId>``; missing parts count as empty."""
    return F.concat_ws(
        "--",
        F.coalesce(file_stem(file_name), F.lit("")),
        F.coalesce(_col(post_id), F.lit("")),
        F.coalesce(_col(post_type), F.lit("")),
    )


def site_of(doc_id_col: str | Column) -> Column:
    """The site part of a document id: its text before the first ``--``."""
    return F.substring_index(_col(doc_id_col), "--", 1)


def strip_tags(body: str | Column) -> Column:
    """Delete every shortest ``<...>`` span that does not cross a line terminator.

    Java's ``.`` excludes \\n, \\r, U+0085, U+2028 and U+2029, so a tag broken
    across lines survives. Entities are left as written; null becomes ''.
    """
    return F.regexp_replace(F.coalesce(_col(body), F.lit("")), "<.*?>", "")


def split_tokens(content: str | Column) -> Column:
    """Lower-case and split at every white-space character, trailing separators removed first.

    This is the costly part of :func:`tokenize`; it gives [''] for both ''
    and a string of separators only, which :func:`fix_blank_tokens` tells apart.
    """
    text = F.lower(F.coalesce(_col(content), F.lit("")))
    return F.split(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), _SEPARATORS, -1)


def fix_blank_tokens(split: str | Column, content: str | Column) -> Column:
    """[] for a non-empty string of separators only; every other split unchanged."""
    t = _col(split)
    blank = (F.length(F.coalesce(_col(content), F.lit(""))) > 0) & (F.size(t) == 1) & (t[0] == "")
    return F.when(blank, F.array().cast("array<string>")).otherwise(t)


def tokenize(content: str | Column) -> Column:
    """Lower-case and split at every single white-space character.

    Leading and repeated separators make empty tokens, trailing ones are
    dropped; '' gives [''] and a string of separators only gives [].
    """
    return fix_blank_tokens(split_tokens(content), content)


def remove_stop_words(tokens: str | Column, stop_words: list[str] | None = None) -> Column:
    """Drop tokens equal, ignoring case, to a stop word; order and repeats stay."""
    words = sorted({w.lower() for w in (ENGLISH_STOP_WORDS if stop_words is None else stop_words)})
    # A long IN list is planned as a hash-set lookup, also inside the lambda.
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))
