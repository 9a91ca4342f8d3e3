"""Fast tokenizing of many texts: each distinct stretch of text is encoded once per task.

Byte-level tokenizers cut a text before every run of white space that follows
another character, whatever else they do. So a text may be taken apart at those
places into *stretches* (white space, then everything up to the next white
space), and the tokens of the text are those of its stretches in order. Common
words repeat all the time, and a dictionary answers for them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

#: Unicode's white space, as tokenizers' split patterns mean it; Python's \\s also takes the separators 1C to 1F.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_STRETCH = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
_BLANKS = [chr(c) for c in range(0x3001) if re.match(f"[{BLANK}]", chr(c))]
_REMEMBERED = 400_000
_CHARS_AT_ONCE = 1 << 20


def stretches(text: str) -> list[str]:
    """The stretches of a text; where no blank stands before a space, cutting before every space does the same faster."""
    if text.endswith(" ") or any(blank + " " in text for blank in _BLANKS):
        return _STRETCH.findall(text)
    return text.replace(" ", "\0 ").split("\0") if "\0" not in text else _STRETCH.findall(text)


class StretchEncoder:
    """Token ids of texts, from a function that turns distinct stretches into their ids as 32-bit little-endian bytes.

    ``cut`` takes a text apart; it may cut finer than ``stretches`` where the
    tokenizer cuts as well.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], cut: Callable[[str], list[str]] = stretches):
        self._encode, self._cut = encode, cut
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as 32-bit integers."""
        out, start = [], 0
        while start < len(texts):
            stop, chars = start, 0
            while stop < len(texts) and chars < _CHARS_AT_ONCE:
                chars += len(texts[stop])
                stop += 1
            out += self._some(texts[start:stop])
            start = stop
        return out

    def _some(self, texts: list[str]) -> list[np.ndarray]:
        cut = [self._cut(text) if text else [] for text in texts]
        distinct, known = set().union(*cut), self._known
        new = list(distinct.difference(known))
        if 2 * len(new) > len(distinct) and len(known) + len(new) > _REMEMBERED:
            known.clear()  # the texts have changed so much that what is remembered no longer helps
            new = list(distinct)
        known.update(zip(new, self._encode(new)))
        ids = [np.frombuffer(b"".join(map(known.__getitem__, one)), "<i4") for one in cut]
        if len(known) > _REMEMBERED:
            # Common stretches came early and stay; the later ones are mostly rare.
            for stretch in new:
                del known[stretch]
        return ids


def slices(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The ids cut at the given ends, each part as 32-bit little-endian bytes."""
    data, at = ids.astype("<i4").tobytes(), [0, *(4 * ends).tolist()]
    return [data[a:b] for a, b in zip(at, at[1:])]
