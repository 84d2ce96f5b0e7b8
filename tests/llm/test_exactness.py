"""Corpus operators against plain versions written here, on made-up input."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import embeddings, jaccard, lines, mixing
from recordflow.llm.toxicity import LabelModel


def test_voters_overrule_wrong_annotations():
    rng = np.random.default_rng(3)
    truth = rng.random(4_000) < 0.15
    votes = rng.random((4_000, 9)) < np.where(truth[:, None], 0.5, 0.02)
    votes = np.hstack([votes, votes[:, :3]]).astype(float)  # three voters repeat others
    for share in (0.1, 0.2):
        labels = truth ^ (rng.random(4_000) < share)
        model = LabelModel(votes, labels.astype(int))
        assert ((model.labels > 0.5) != truth).sum() < 0.2 * (labels != truth).sum()
        assert model.trust == pytest.approx(1 - share, abs=0.04)
    model = LabelModel(votes, truth.astype(int))
    assert ((model.labels > 0.5) != truth).sum() <= 2


def test_quotas_equal_a_plain_highest_quotient_loop(spark):
    rng = random.Random(4)
    for case in range(3):
        rows = [(f"s{i}" if i else None, float(rng.choice([0, 1, 3, 7.5, 40, 40, 333.3])), 10_000) for i in range(9)]
        seats = dict.fromkeys((r[0] for r in rows), 0)
        for _ in range(int(sum(r[1] for r in rows) + 0.5)):
            # Ties go to the first source by name, null last.
            best = max(sorted(rows, key=lambda r: (r[0] is None, r[0] or "")), key=lambda r: r[1] / (2 * seats[r[0]] + 1))
            seats[best[0]] += 1
        table = spark.createDataFrame(rows, "source string, share double, blocks long")
        assert {r.source: r.quota for r in mixing.apportioned(table, 2).collect()} == seats, case


def test_taken_texts_keep_columns_with_clashing_names(spark):
    rows = [(i, f"one two three {i}", "s", i, i + 1, i + 2) for i in range(20)] + [(None, "no id here", "s", 0, 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _order int, _words int, _spans int")
    texts = mixing.take_texts(docs, mixing.mix(docs, [1], total_percent=100, block=4))
    assert texts.columns == docs.columns
    assert sorted(map(str, texts.collect())) == sorted(map(str, docs.collect()))


def test_viterbi_finds_the_likeliest_of_all_label_sequences():
    rng = np.random.default_rng(5)
    labeller = lines.LineLabeller([], np.zeros(0, bool))
    for _ in range(200):
        features = rng.normal(size=(rng.integers(1, 8), len(labeller.emission)))
        labeller.emission, labeller.transition = rng.normal(size=labeller.emission.shape), rng.normal(size=(2, 2)) * 3

        def score(labels) -> float:
            own = sum((features[i] @ labeller.emission)[k] for i, k in enumerate(labels))
            return own + sum(labeller.transition[a, b] for a, b in itertools.pairwise(labels))

        best = max(itertools.product((0, 1), repeat=len(features)), key=score)
        assert tuple(labeller.decode(features)) == best


def test_line_and_symbol_counts_equal_a_plain_count(spark):
    texts = ["a b\na b\n\n \na b \nc#*$ %&|<>", None, "", " \n\n", "é 漢字\x85x y\né 漢字", "x\r\nx\r\nx"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in lines.apply_rules(docs, lines.LineLabeller([], np.zeros(0, bool))).collect()}
    for i, text in enumerate(t or "" for t in texts):
        filled = [line for line in text.split("\n") if any(c not in " \t\n\r\v\f" for c in line)]
        again = sum(line in filled[:k] for k, line in enumerate(filled))
        assert (found[i].word_chars, found[i].n_symbols, found[i].n_dup_lines) == (
            sum(c not in " \t\n\r\v\f" for c in text), sum(c in "#*$%&|<>" for c in text), again)


def test_similar_groups_equal_sets_of_words_built_here(spark):
    rng = random.Random(6)
    base = [f"w{rng.randrange(500)}" for _ in range(60)]
    rows = [(0, " ".join(base)), (1, "\t".join(base).upper()), (2, "one two"), (3, "ONE\ntwo"), (4, "one  two three"),
            (5, None), (6, "one two"), (7, "É two"), (8, "é two")]
    rows += [(10 + k, " ".join(base[:-k] + [f"n{k}{i}" for i in range(k)])) for k in range(1, 12)]

    def shingled(text: str | None) -> set:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets, root = {i: shingled(t) for i, t in rows}, {i: i for i, _ in rows}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    found = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}


def test_most_pairs_just_above_the_least_cosine_are_found(spark):
    rng, rows, cosines = np.random.default_rng(7), [], []
    for pair in range(300):
        one, other = rng.normal(size=(2, 64))
        one /= np.linalg.norm(one)
        other -= (other @ one) * one
        cosines.append(rng.uniform(0.91, 0.95))
        near = cosines[-1] * one + np.sqrt(1 - cosines[-1] ** 2) * other / np.linalg.norm(other)
        rows += [(2 * pair, one.tolist(), 1), (2 * pair + 1, (3 * near).tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    linked = {r.vec_id // 2 for r in embeddings.near_vectors(table).where(F.col("n_links") > 0).collect()}
    above = {i for i, c in enumerate(cosines) if c >= 0.93}
    assert linked <= above and len(linked) >= 0.9 * len(above)
