"""Byte-level BPE encoding by longest matches with backtracking, and decoding.

A sequence of tokens is the one that merging by rank would give exactly when
each two adjacent tokens are compatible, that is, when merging their joined
bytes by rank gives the two tokens again.  The encoder takes the longest token at each
position, shortens it while it is incompatible with the token before, and steps
back when no token fits; positions found to be dead ends are never tried again,
so the work is linear in the text.  An Aho-Corasick automaton over all tokens
finds the longest matches; it works on strings, so bytes are mapped to the
Latin-1 characters of the same numbers.  Compatibility is remembered per pair.
"""

from __future__ import annotations

import base64
import hashlib
from functools import cached_property

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from recordflow.llm.columns import add_columns
from recordflow.llm.units import UnitEncoder

# Split pattern of the byte-level vocabulary; each match is encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NEVER = 1 << 60  # later than any merge


class BacktrackingBpe:
    """Encoder and decoder for a vocabulary of byte strings with merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, pairs: int = 1_000_000):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.pattern = regex.compile(pattern)
        self.most_pairs = pairs
        self._compatible: dict[tuple[str, str], bool] = {}
        self._shorter: dict[str, str] = {}
        self._halves: dict[str, tuple[str, str]] = {}
        self._automaton = ahocorasick.Automaton()
        # A node lists its children in the order they came and searches the list from
        # the start, so the frequent merges go in before the single bytes.
        for token in sorted(self.ranks, key=lambda t: (len(t) == 1, self.ranks[t])):
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()

    def halves(self, token: str) -> tuple[str, str]:
        """The two tokens whose merge gives ``token``, found by merging its characters by rank."""
        known = self._halves.get(token)
        if known is None:
            parts = list(token)
            while len(parts) > 2:
                _, at = min((self.ranks.get(a + b, _NEVER), i)
                            for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            known = self._halves[token] = (parts[0], parts[1])
        return known

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging by rank keeps the boundary between two adjacent tokens.

        Follows the merges at the boundary back in time: while both neighbours
        exist, a merge of the two must not come before either is merged away
        from the boundary (of equal merges, the leftmost comes first).
        """
        known = self._compatible.get((left, right))
        if known is not None:
            return known
        ranks, a, b, a_ends, b_ends = self.ranks, left, right, _NEVER, _NEVER
        while True:
            joined = ranks.get(a + b, _NEVER)
            if joined < a_ends and joined <= b_ends and joined != _NEVER:
                known = False
                break
            if len(a) > 1 and (len(b) == 1 or ranks[a] > ranks[b]):
                a_ends, a = ranks[a], self.halves(a)[1]
            elif len(b) > 1:
                b_ends, b = ranks[b], self.halves(b)[0]
            else:
                known = True
                break
        if len(self._compatible) >= self.most_pairs:
            self._compatible.clear()
        self._compatible[left, right] = known
        return known

    def shorter(self, token: str) -> str:
        """The longest token that is a proper prefix of ``token``, or an empty string."""
        known = self._shorter.get(token)
        if known is None:
            known = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), "")
            self._shorter[token] = known
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one match of the pattern, given as Latin-1 characters."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        longest = [""] * len(piece)
        for end, token in self._automaton.iter(piece):
            longest[end + 1 - len(token)] = token  # later ends are longer
        dead, taken, at, token = set(), [], 0, longest[0]
        while at < len(piece):
            while token and (at + len(token) in dead
                             or taken and not self.compatible(taken[-1], token)):
                token = self.shorter(token)
            if token:
                taken.append(token)
                at += len(token)
                token = longest[at] if at < len(piece) else ""
            elif taken:
                dead.add(at)
                token = taken.pop()
                at -= len(token)
            else:
                raise ValueError("the vocabulary lacks single bytes of the text")
        return [self.ranks[token] for token in taken]

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        ids: list[int] = []
        for piece in self.pattern.findall(text):
            ids += self.encode_piece(piece.encode("utf-8", "replace").decode("latin-1"))
        return ids

    def decode(self, ids) -> bytes:
        """The bytes of a sequence of ids."""
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class TaskEncoder:
    """Encodes texts and decodes ids with the vocabulary in ``content``.

    Every task builds its own encoder when it first needs it.  The units and pairs that
    the encoder remembers so leave the worker process with the task, and don't take memory
    from the jobs that follow.
    """

    def __init__(self, content: bytes):
        self.content = content

    @cached_property
    def bpe(self) -> BacktrackingBpe:
        return BacktrackingBpe(read_ranks(self.content))

    @cached_property
    def encode(self) -> UnitEncoder:
        return UnitEncoder(self.bpe.encode)

    def __getstate__(self) -> dict:
        return {"content": self.content}


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Add the token ids of each text, and what they decode to.

    Adds ``ids`` (binary: little-endian unsigned 32-bit integers), ``n_tokens``,
    ``ids_sha256`` and ``decoded_sha256`` (lower-case hex).  A null or empty text
    has no ids.  The vocabulary file is read once, by the calling process, and
    sent along, so executors need no copy.  Rows are independent: repeated rows
    and ids get equal results, and other columns pass through.
    """
    with open(ranks_file, "rb") as file:
        encoder = TaskEncoder(file.read())

    def compute(texts: list) -> tuple:
        ids = [encoder.encode(text) for text in texts]
        return (ids, [len(x) // 4 for x in ids], [hashlib.sha256(x).hexdigest() for x in ids],
                [hashlib.sha256(encoder.bpe.decode(np.frombuffer(x, "<u4").tolist())).hexdigest() for x in ids])

    return add_columns(docs, {"ids": "binary", "n_tokens": "bigint", "ids_sha256": "string",
                              "decoded_sha256": "string"}, compute)
