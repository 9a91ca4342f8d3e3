"""Secrets in texts, found by regular expressions behind a trigram index.

From every rule's expression a Boolean query is derived: which three-letter
sequences must a text hold so that the expression can match at all? Each batch
of texts is indexed as a segment of its own, with one posting list per trigram
that some rule asks for. Intersecting the lists gives a rule's candidates, and
only those are searched with the expression. Rules without a mandatory trigram
search every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docclust.llm.shared import text_of


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


#: A private key up to its END line. Without one: the header lines, long base64 runs (line breaks may be
#: written as \n), and lines that are base64 as a whole.
_PRIVATE_KEY = r"""(?x)-----BEGIN\ [A-Z ]{0,20}PRIVATE\ KEY-----
(?: (?:[^-]++|-(?!----))*+ -{5,}END\ [A-Z ]{0,20}PRIVATE\ KEY-----
  | (?: (?:[\s>\#"'+,;/*|-]|\\[nr])*+ (?:[A-Za-z0-9+/=\\]{20,}+ | (?:Proc-Type|DEK-Info):[^\r\n]*+)
      | [^\S\r\n]*+ [\r\n] (?:[\s>\#"'+,;/*|-]|\\[nr])*+ [A-Za-z0-9+/=\\]++ (?=["'+,; \t]*+(?:[\r\n]|\Z)) )*+
)"""

#: Two JSON parts and a signature, with what is written onto the first part. What follows a run of letters is
#: looked at once, from the start of the run; trying it from every "eyJ" takes quadratic time.
_WEB_TOKEN = r"""(?x)(?<![A-Za-z0-9_-]) (?= [A-Za-z0-9_-]++ \.eyJ[A-Za-z0-9_-]{8,}+ \.[A-Za-z0-9_-]{8} )
[A-Za-z0-9_-]*? eyJ[A-Za-z0-9_-]{8,}+ \.eyJ[A-Za-z0-9_-]{8,}+ \.[A-Za-z0-9_-]{8,}+"""

#: The three base kinds, then kinds with a fixed mark of their own.
RULES = (
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", _WEB_TOKEN),
    Rule("url_login", r"://[^\s:/@]*:[^\s/@]{6,}@"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams: a matching text holds all trigrams of at least one of them.

    An empty list means that a match needs no trigram.
    """

    def runs(items) -> list[list[str]]:
        """Alternatives, each a list of literal runs that a match holds; '' marks a gap between runs."""
        ways = [[""]]
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                parts = [[chr(value).lower()]]
            elif name == "SUBPATTERN":
                parts = runs(value[3])
            elif name == "BRANCH":
                parts = [way for branch in value[1] for way in runs(branch)]
            elif name == "MAX_REPEAT" and value[0] > 0:
                parts = [way + [""] for way in runs(value[2])]
            else:
                parts = [["", ""]]
            ways = [way[:-1] + [way[-1] + part[0]] + part[1:] for way in ways for part in parts]
        return ways

    found = [frozenset(run[i : i + 3] for run in way for i in range(len(run) - 2)) for way in runs(syntax.parse(pattern))]
    return found if all(found) else []


def candidates(queries: dict[str, list[frozenset[str]]], texts: list[str]) -> dict[str, np.ndarray]:
    """For each kind, the positions of the texts that its trigram query lets through."""
    lowered = [t.lower() for t in texts]
    asked = {gram for query in queries.values() for way in query for gram in way}
    postings = {gram: np.flatnonzero([gram in t for t in lowered]) for gram in asked}
    everything = np.arange(len(texts))

    def both(way: frozenset[str]) -> np.ndarray:
        left = everything
        for gram in sorted(way, key=lambda g: len(postings[g])):
            left = np.intersect1d(left, postings[gram], assume_unique=True)
        return left

    return {kind: np.unique(np.concatenate([both(way) for way in query])) if query else everything for kind, query in queries.items()}


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row; a span is ``kind, start, end`` in characters, the end exclusive.

    Spans are sorted by start, then by the order of the rules. Matches of one
    kind never overlap; those of different kinds may. Missing and empty texts
    have no spans.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compiled = [(re.compile(rule.pattern), rule) for rule in rules]
        queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
        for frame in frames:
            texts = list(frame["text"])
            spans = [[] for _ in texts]
            chosen = candidates(queries, texts)
            for order, (search, rule) in enumerate(compiled):
                for row in chosen[rule.kind]:
                    spans[row] += [(m.start(), order, m.end()) for m in search.finditer(texts[row]) if m.end(rule.group) - m.start(rule.group) >= rule.least]
            frame["spans"] = [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(found)] for found in spans]
            yield frame[["doc_id", "spans"]]

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
    return rows.mapInPandas(scan, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in the text replaced by ``mask``.

    Overlapping spans become one mask. Missing texts stay missing.
    """

    def masked(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compiled = [(re.compile(rule.pattern), rule) for rule in rules]
        queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
        for texts in columns:
            rows = [t or "" for t in texts]
            spans = [[] for _ in rows]
            chosen = candidates(queries, rows)
            for search, rule in compiled:
                for row in chosen[rule.kind]:
                    spans[row] += [m.span() for m in search.finditer(rows[row]) if m.end(rule.group) - m.start(rule.group) >= rule.least]
            yield pd.Series([None if t is None else _cut(t, sorted(found), mask) for t, found in zip(texts, spans)])

    return docs.withColumn(text_col, F.pandas_udf(masked, "string")(F.col(text_col)))


def _cut(text: str, spans: list[tuple[int, int]], mask: str) -> str:
    out, done = [], 0
    for start, end in spans:
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join(out) + text[done:]
