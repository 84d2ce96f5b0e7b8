"""Token counts equal the library's, whatever the text."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from recordflow.llm.token_counts import LONG_UNIT, TokenCounter, count_tokens, piece_ranks

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts: nulls, white space, names of special pieces, bytes without a piece, long runs.
TEXTS = [None, "", " ", "\n", "   \n  \n", "a  b", "<s> x </s> <unk> <0x0A>", "▁▁ x▁y", "Grüße, 漢字! \x00 😀\t",
         "ab" * LONG_UNIT, "漢字" * LONG_UNIT, " " * 999, "word. word, word", "x" * 199 + " " + "x" * 201]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_counts_equal_the_library(spark, library):
    rows = [(i, t, "other", 7) for i, t in enumerate(TEXTS)] + [(None, "a b", None, None), (1, "again", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string, _new int")
    found = count_tokens(docs, MODEL, 4).collect()
    key = lambda r: (r[0] is not None, *r[:1] * (r[0] is not None), r[1:])
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "")), n > 4) for i, t, *_ in rows]
    assert sorted(map(tuple, found), key=key) == sorted(want, key=key)
    assert count_tokens(docs.limit(0), MODEL, 4).collect() == []


@pytest.mark.parametrize("remembered", [1, 50, 100_000])
def test_random_texts_with_any_memory(library, remembered):
    chosen, counter = random.Random(3), TokenCounter(piece_ranks(MODEL), remembered)
    for _ in range(3_000):
        text = "".join(chosen.choices(" \n▁aehtn.<s>é漢😀\t", k=chosen.randrange(25)))
        assert counter(text) == len(library.encode(text)), text
