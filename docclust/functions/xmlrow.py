"""Small XML helpers used inside Arrow UDFs: one dump line, or one whole dump file.

Both use the standard library's expat parser, a conforming non-validating
XML parser: entities are decoded once and literal tabs and line breaks in
attribute values become spaces, as XML requires.
"""

from __future__ import annotations

import re
import xml.parsers.expat
from xml.sax.saxutils import escape

ATTRIBUTES = ("Id", "PostTypeId", "ParentId", "Body", "Title", "Tags", "Score", "OwnerUserId", "CreationDate", "LastActivityDate")

_XML_SPACE = " \t\r\n"
_DECLARATION = re.compile(r"<\?xml[^>]*\?>")


def clean_line(line: str) -> str:
    """The line without surrounding XML white space and a leading byte-order mark."""
    s = line.strip(_XML_SPACE)
    if s.startswith("\ufeff"):
        s = s[1:].strip(_XML_SPACE)
    return s


def classify_line(line: str | None) -> tuple[str, dict | None]:
    """``("skip", None)`` for blank, declaration and root lines, ``("row", attrs)`` or ``("bad", None)``."""
    if line is None:
        return "bad", None
    s = clean_line(line)
    if s == "" or s in ("<posts>", "</posts>") or _DECLARATION.fullmatch(s):
        return "skip", None
    parser = xml.parsers.expat.ParserCreate()
    seen: list = []

    def start(name, attrs):
        if not seen:
            seen.append((name, attrs))

    parser.StartElementHandler = start
    try:
        parser.Parse(s, True)
    except xml.parsers.expat.ExpatError:
        return "bad", None
    if not seen or seen[0][0] != "row":
        return "bad", None
    return "row", seen[0][1]


def row_line(attrs: dict) -> str:
    """A ``row`` element on one line, from which a parser reads exactly these attributes."""
    kept_apart = {'"': "&quot;", "\n": "&#10;", "\r": "&#13;", "\t": "&#9;"}
    return "<row" + "".join(f' {name}="{escape(value, kept_apart)}"' for name, value in attrs.items()) + "/>"


class FileParser:
    """Reads one dump file piece by piece; raises ``ExpatError`` where it is not well-formed XML."""

    def __init__(self):
        self._parser = xml.parsers.expat.ParserCreate()
        # Otherwise the parser may hold back elements it has read until much later.
        self._parser.SetReparseDeferralEnabled(False)
        self._parser.StartElementHandler = self._start
        self._parser.EndElementHandler = self._end
        self._depth, self._begun, self._rows = 0, False, []

    def _start(self, name: str, attrs: dict) -> None:
        self._depth += 1
        if self._depth == 2 and name == "row":
            self._rows.append(attrs)

    def _end(self, name: str) -> None:
        self._depth -= 1

    def feed(self, text: str, last: bool = False) -> list[dict]:
        """Attributes of the direct ``row`` children of the root that begin in this piece.

        White space and a byte-order mark before the content are skipped.
        """
        if not self._begun:
            text = clean_line(text) + ("\n" if text.endswith("\n") else "")
            self._begun = bool(text.strip(_XML_SPACE))
            text = text if self._begun else ""
        self._rows = []
        self._parser.Parse(text, last)
        return self._rows
