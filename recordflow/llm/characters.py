"""Counts of character classes in texts, used by the quality operators."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SMALL, LARGE, DIGIT, SPACE, STOP, MARK, OTHER = range(7)
CLASSES = 7
# Marks that are rare in prose and frequent in markup, tables and noise.
MARKS = "#*$%&|<>{}[]=_~^@\\/+`"


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    found = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            found[code] = LARGE if char.isupper() else SMALL
        elif char.isdigit():
            found[code] = DIGIT
        elif char.isspace():
            found[code] = SPACE
    found[[ord(c) for c in ".,;:?!"]] = STOP
    found[[ord(c) for c in MARKS]] = MARK
    return found


def class_counts(text: str, lines: bool = False) -> np.ndarray:
    """Number of characters of each class; with ``lines`` one row per \\n-separated line."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    classes = _classes()[codes]
    if not lines:
        return np.bincount(classes, minlength=CLASSES)
    breaks = codes == 10
    line = np.cumsum(breaks) - breaks
    return np.bincount(line * CLASSES + classes,
                       minlength=CLASSES * (int(breaks.sum()) + 1)).reshape(-1, CLASSES)
