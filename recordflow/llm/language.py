"""Language identification with bit-sliced Bloom filters of character trigrams.

Every language has a Bloom filter of the trigrams typical of it.  The filters are
stored side by side: one array whose entries hold one bit per language, in as many
words as the languages need, so the lookups for a trigram, combined by AND, return
the set of all languages that contain it.  A text is counted once: for each language
the trigrams with its bit set, less those that a filter as full as the language's
would report by chance.  The language with the most is the prediction.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.columns import add_columns, batch_of, labelled_sample

UNKNOWN = "und"
SLOTS = 1 << 20
_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """The character trigrams around the letters of a text in lower case, as numbers.

    Anything that is not a letter counts as a gap, and gaps stand at both ends.
    """
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    codes = (codes * letter).astype(np.uint64)
    middle = codes[1:-1]
    found = (codes[:-2] << np.uint64(42)) | (middle << np.uint64(21)) | codes[2:]
    return found[letter[1:-1]]


class LanguageFilters:
    """Bit-sliced Bloom filters of any number of languages."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = sorted(grams)
        width = next((t for t in (8, 16, 32) if len(grams) <= t), 64)
        self.slots = np.zeros((SLOTS, max(1, -(-len(grams) // width))), f"u{width // 8}")
        # The word of an entry, and the bit in it, that stand for each language.
        self.bits = [(i // width, self.slots.dtype.type(1 << i % width)) for i in range(len(grams))]
        for language, (word, bit) in zip(self.languages, self.bits, strict=True):
            for places in self._places(grams[language]):
                self.slots[places, word] |= bit
        full = np.array([np.count_nonzero(self.slots[:, word] & bit) / SLOTS for word, bit in self.bits])
        self.by_chance = full ** len(_MULTIPLIERS)

    @staticmethod
    def _places(grams: np.ndarray) -> list[np.ndarray]:
        return [((grams * m) >> np.uint64(44)).astype(np.int64) for m in _MULTIPLIERS]

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """For each trigram the entry of all languages that contain it, one bit each."""
        first, *rest = self._places(grams)
        found = self.slots[first]
        for places in rest:
            found &= self.slots[places]
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text, and the share of its trigrams that the language contains."""
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        found = self.containing(grams)
        hits = np.array([np.count_nonzero(found[:, word] & bit) for word, bit in self.bits])
        true = np.maximum(0, (hits / len(grams) - self.by_chance) / (1 - self.by_chance))
        best = int(true.argmax())
        return self.languages[best], float(min(true[best], 1.0))


def learn_languages(docs: DataFrame, keep: Column, limit: int = 5_000, least: int = 5,
                    typical: float = 0.25) -> LanguageFilters:
    """Learn the filters from ``docs`` (``doc_id``, ``text``, ``lang``).

    About ``limit`` documents of each language, or all if it has fewer, are used, of
    those for which ``keep`` is true.  A trigram goes into the filter of a language that has it ``least``
    times, at a rate of at least ``typical`` times the highest rate of any language.
    """
    def count(batches):
        for batch in batches:
            texts: dict[str, list] = {}
            for text, language in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                texts.setdefault(language, []).append(trigrams(text))
            for language, found in texts.items():
                grams, times = np.unique(np.concatenate(found), return_counts=True)
                yield batch_of({"lang": "string", "gram": "bigint", "times": "bigint"},
                               [pa.array([language] * len(grams), pa.string()), grams.astype(np.int64), times])

    sample = labelled_sample(docs, docs.select("doc_id", "lang"), "lang", limit, keep, each=True)
    counts = (sample.mapInArrow(count, "lang string, gram bigint, times bigint")
              .groupBy("lang", "gram").agg(F.sum("times").alias("times")))
    rate = F.col("times") / F.sum("times").over(Window.partitionBy("lang"))
    kept = (counts.withColumn("rate", rate).withColumn("most", F.max("rate").over(Window.partitionBy("gram")))
            .where((F.col("times") >= least) & (F.col("rate") >= F.col("most") * typical)).select("lang", "gram"))
    found = kept.toPandas()
    return LanguageFilters({lang: rows.gram.to_numpy(np.uint64) for lang, rows in found.groupby("lang")})


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from the column ``text``.

    A text that is null or has no letter is ``und`` with score 0, as is every text if
    no language was learned.  Of equally likely languages the first by name is taken.
    Other columns pass through; columns with the names of new ones are replaced.
    """
    def compute(texts: list) -> tuple:
        return tuple(zip(*map(filters.predict, texts), strict=True)) if texts else ([], [])

    return add_columns(docs, {"lang_pred": "string", "score": "double"}, compute)
