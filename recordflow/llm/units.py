"""Encoding texts unit by unit with a memory of units seen before.

The byte-level tokenizers split a text by a pattern before they merge bytes,
and encode each match on its own.  No match spans a space that follows a
non-space character, so a text can be cut before such spaces and each unit
(a word with its leading space) encoded once and remembered.  Texts in which a
space stands inside or at the end of a longer run of white space, where the
pattern looks across the cut, are encoded whole.  The ids are the same either way.

New words of a text can be encoded in one call, which costs less than a call for each.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from itertools import filterfalse

# A space before white space or the end; only then can a cut be wrong.
_SUSPECT = re.compile(r" (?=\s|\Z)")
_SPACE_IN_RUN = re.compile(r"\s (?=\s|\Z)")


# Punctuation that always starts a match of its own after a letter.
_STOPS = ".,;:!?"


class _Memory(dict):
    """Encoded units by text, emptied when it reaches ``most`` entries."""

    def __init__(self, encode: Callable[[str], bytes], most: int):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self.encode(unit)
        if len(unit) < 200:
            self[unit] = ids
        return ids


class UnitEncoder:
    """Encodes texts to token ids as little-endian unsigned 32-bit integers.

    ``encode_words`` takes words of letters and gives the ids of each with a space before
    it, or ``None`` if it can't tell them apart.
    """

    def __init__(self, encode: Callable[[str], list[int]], most: int = 400_000,
                 encode_words: Callable[[list[str]], list[bytes] | None] | None = None):
        self._encode, self._encode_words = encode, encode_words
        self._first = _Memory(lambda unit: self._parts(unit, "", self._first), most // 2)
        self._spaced = _Memory(lambda unit: self._parts(unit, " ", self._spaced), most)

    def _whole(self, text: str) -> bytes:
        return array("I", self._encode(text)).tobytes()

    def _parts(self, unit: str, prefix: str, memory: _Memory) -> bytes:
        """Encode a unit from remembered parts where the pattern is sure to split it."""
        if "\n" in unit and len(unit) > 1:
            first, *rest = unit.split("\n")
            if first and all(rest) and not any(p[0].isspace() or p[-1].isspace() for p in (first, *rest)):
                return memory[first] + b"".join(self._first["\n"] + self._first[p] for p in rest)
        elif len(unit) > 1 and unit[-1] in _STOPS and unit[-2] < "\u0250" and unit[-2].isalpha():
            return memory[unit[:-1]] + self._first[unit[-1]]
        return self._whole(prefix + unit)

    def _meet(self, units: list[str]) -> None:
        """Remember the new words among ``units``."""
        memory = self._spaced
        bare = {unit.rstrip(_STOPS) for unit in filterfalse(memory.__contains__, units)}
        words = [word for word in bare if word.isalpha() and len(word) < 200 and word not in memory]
        if len(words) > 1 and (found := self._encode_words(words)):
            if len(memory) + len(words) > memory.most:
                memory.clear()
            memory.update(zip(words, found))

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _SUSPECT.search(text) and _SPACE_IN_RUN.search(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        if self._encode_words:
            self._meet(rest)
        return self._first[first] + b"".join(map(self._spaced.__getitem__, rest))
