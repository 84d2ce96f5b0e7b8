"""Token counts of texts under a SentencePiece BPE model, without producing ids.

A text is cut into units that no piece of the vocabulary crosses: a word with the
spaces before it, or a line break.  The symbols of a unit form a linked list, and a
heap holds the adjacent pairs that are a piece, lowest rank first.  The best pair is
merged until none is left.  Every merge makes one token less, so the count is the
number of symbols at the start minus the number of merges.  Units seen before are
remembered, up to a limit.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from recordflow.llm.columns import add_columns

NORMAL_PIECE, USER_PIECE, UNUSED_PIECE = 1, 4, 5
SPACE = "▁"  # stands for a space in the pieces
UNITS = re.compile(r" *[^ \n]+| +|\n")
REMEMBERED_UNITS = 500_000
LONG_UNIT = 5_000


def piece_ranks(model_file: str) -> dict[str, float]:
    """The rank of every piece that merges can form, lowest first, spaces written as spaces.

    Raises ``ValueError`` for models whose texts can't be cut and counted as above.
    """
    model = model_format.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    rules, training = model.normalizer_spec, model.trainer_spec
    ranks = {p.piece.replace(SPACE, " "): -p.score for p in model.pieces if p.type == NORMAL_PIECE}
    if (training.model_type != training.BPE or not training.byte_fallback or training.treat_whitespace_as_suffix
            or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
            or any(p.type in (USER_PIECE, UNUSED_PIECE) for p in model.pieces)
            or any(re.search(r"[^ ] |\n", p) or not all(c in ranks for c in p) for p in ranks)):
        raise ValueError(f"{model_file} is not a plain BPE model with byte fallback")
    return ranks


class TokenCounter:
    """Counts tokens by merging; ``remembered`` bounds the units it keeps in memory."""

    def __init__(self, ranks: dict[str, float], remembered: int = REMEMBERED_UNITS):
        self.ranks, self.remembered = ranks, remembered
        self.joined = {p[i:i + 2] for p in ranks for i in range(len(p) - 1)}
        self.known: dict[str, int] = {}

    def merges(self, unit: str) -> int:
        """How many pairs of adjacent symbols are merged in a unit."""
        ranks, symbols = self.ranks, list(unit)
        after, before = [*range(1, len(unit)), -1], list(range(-1, len(unit) - 1))
        heap = [(ranks[pair], at, at + 1, 2) for at in range(len(unit) - 1)
                if (pair := unit[at:at + 2]) in ranks]
        heapify(heap)
        merged = 0
        while heap:
            _, left, right, size = heappop(heap)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != size:
                continue  # one of the two has been merged with another symbol
            symbols[left] += symbols[right]
            symbols[right] = ""
            merged += 1
            after[left] = following = after[right]
            if following >= 0:
                before[following] = left
            for a, b in ((before[left], left), (left, following)):
                if a >= 0 and b >= 0 and (pair := symbols[a] + symbols[b]) in ranks:
                    heappush(heap, (ranks[pair], a, b, len(pair)))
        return merged

    def _count(self, unit: str) -> int:
        # A character without a piece is written as the tokens of its bytes.
        start = sum(1 if c in self.ranks else len(c.encode("utf-8", "replace")) for c in unit)
        if len(unit) <= LONG_UNIT:
            return start - self.merges(unit)
        # Cut where no piece has the two characters side by side, so that the heap stays small.
        cuts = [0, *(i for i in range(1, len(unit)) if unit[i - 1:i + 1] not in self.joined), len(unit)]
        return start - sum(self.merges(unit[a:b]) for a, b in zip(cuts, cuts[1:]) if b - a > 1)

    def _learn(self, unit: str) -> int:
        """Count a unit that is not known yet, and remember it."""
        word = unit[:-1]
        if unit[-2:] not in self.joined and word in self.known:  # a known word and a mark after it
            count = self.known[word] + self._count(unit[-1])
        else:
            count = self._count(unit)
        if len(self.known) >= self.remembered:
            self.known.clear()
        if len(unit) < 200:
            self.known[unit] = count
        return count

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        total, known = 0, self.known.get
        for unit in UNITS.findall(" " + text.replace(SPACE, " ")):
            total += known(unit) or self._learn(unit)
        return total


@lru_cache(maxsize=2)
def _counter(ranks: tuple[tuple[str, float], ...], remembered: int) -> TokenCounter:
    """The counter of a worker process, kept between its tasks."""
    return TokenCounter(dict(ranks), remembered)


def count_tokens(docs: DataFrame, model_file: str, limit: int, remembered: int = REMEMBERED_UNITS) -> DataFrame:
    """The size of every text in bytes and tokens: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Counts are those of
    the model in ``model_file`` without begin and end marks; names of special pieces in a
    text are ordinary text.  ``over_limit`` tells whether there are more than ``limit``
    tokens.  Every row gives one row, repeated ones too.  A null or empty text has no bytes
    and no tokens; white space counts like other text.  An empty table gives an empty one.
    """
    ranks = tuple(piece_ranks(model_file).items())

    def count(texts: list) -> tuple:
        counter = _counter(ranks, remembered)
        return ([counter(t) for t in texts],)

    counted = add_columns(docs.select("doc_id", "text"), {"n_tokens": "bigint"}, count)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
