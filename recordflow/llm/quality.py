"""Quality scores learned from pairs of documents (Bradley-Terry).

Every pair of a good and a bad labelled document is a preference.  In the
Bradley-Terry model the chance that one document is preferred to another is the
logistic function of the difference of their scores; with scores linear in a
document's features, learning is logistic regression on feature differences.  Each
statistic of a text enters as the part of its range that it falls in, so a score can
rise and fall along it.

All pairs of all labelled documents count, though none is formed: what a document adds
depends only on its score and on how the scores of the other kind are spread, and that
is a histogram.  Each round of learning adds up the histograms, and then what each
document adds, over the tasks that hold the documents.

A quantile of the learned scores is the threshold: as large a part of the labelled
documents scores below it as is labelled bad.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.characters import DIGIT, LARGE, MARK, OTHER, SMALL, STOP, class_counts
from recordflow.llm.columns import add_columns
from recordflow.llm.whitening import summed
from recordflow.session import stored

PARTS = 10
KEPT_FROM = 0.3
STATISTICS = 11
# Steps of the histograms of scores, from the least to the greatest possible score.
STEPS = 2_000
MOST_ROUNDS = 60
LARGEST = float(np.finfo(np.float16).max)


def statistics(text: str | None) -> list[float]:
    """Statistics of a text, none of which depends on its language or vocabulary.

    They are rounded to half precision, so that each has a bounded number of values,
    however many texts there are.
    """
    words = (text or "").split()
    if not words:
        return [0.0] * STATISTICS
    counts, chars = Counter(words), class_counts(text)
    lines = [line for line in text.split("\n") if line]
    letters = max(chars[SMALL] + chars[LARGE], 1)
    found = [np.log1p(len(words)), len(counts) / len(words), max(counts.values()) / len(words),
             letters / len(words), chars[LARGE] / letters, chars[DIGIT] / len(text), chars[MARK] / len(words),
             chars[STOP] / len(words), chars[OTHER] / len(text), len(set(lines)) / max(len(lines), 1),
             (text.count("!") + text.count("|")) / len(words)]
    return np.minimum(found, LARGEST).astype(np.float16).tolist()


class QualityModel:
    """Scores texts from 0 to 1; the threshold lies at :data:`KEPT_FROM`.

    ``edges`` has, for each statistic, the values at which a new part of its range begins.
    """

    def __init__(self, edges: list[np.ndarray]):
        self.edges = edges
        self.starts = np.cumsum([0, *(len(e) + 1 for e in edges)])
        self.weights, self.threshold = np.zeros(self.starts[-1]), -1.0

    def parts(self, samples: np.ndarray) -> np.ndarray:
        """For each text and statistic, the number of the part it falls in."""
        return np.stack([start + np.searchsorted(edges, samples[:, i], "right")
                         for i, (start, edges) in enumerate(zip(self.starts, self.edges))], axis=1)

    def totals(self, samples: np.ndarray) -> np.ndarray:
        """The learned score of each text, on a scale without bounds."""
        return self.weights[self.parts(samples)].sum(axis=1) if self.edges else np.zeros(len(samples))

    def steps(self) -> np.ndarray:
        """Evenly spaced scores from the least to the greatest that a text can have."""
        low, high = (kind.reduceat(self.weights, self.starts[:-1]).sum() for kind in (np.minimum, np.maximum))
        return np.linspace(low, max(high, low + 1), STEPS)

    def score(self, samples: np.ndarray) -> np.ndarray:
        if not len(samples):
            return np.zeros(0)
        total = self.totals(samples)
        return 1 / (1 + np.exp(-np.clip(total - self.threshold + np.log(KEPT_FROM / (1 - KEPT_FROM)), -50, 50)))


def range_parts(rows: DataFrame) -> list[np.ndarray]:
    """The edges that cut each statistic of good, and of bad, ``rows`` into parts with equally many rows."""
    counts = (rows.select("weight", F.posexplode("statistics").alias("at", "value"))
              .groupBy("at", "weight", "value").count().toPandas().sort_values("value"))
    inner = np.linspace(0, 1, PARTS + 1)[1:-1]
    edges: list[list[np.ndarray]] = [[] for _ in range(STATISTICS)]
    for (at, _), found in counts.groupby(["at", "weight"]):
        below = found["count"].cumsum().to_numpy()
        edges[at].append(found["value"].to_numpy()[np.searchsorted(below, inner * below[-1])])
    # Equal edges leave parts empty; extreme values of either kind get parts of their own.
    return [np.unique(np.concatenate(e)) for e in edges]


def fit_pairs(rows: DataFrame, model: QualityModel, decay: float = 1e-3) -> None:
    """Fit the weights and the threshold of ``model`` to all pairs of a good and a bad row.

    ``rows`` has ``statistics``, ``length`` (their number) and ``weight`` (1: good, 0: bad),
    with rows of both kinds.
    """
    size, step, least = len(model.weights), np.full(len(model.weights), np.inf), np.inf
    for _ in range(MOST_ROUNDS):
        steps = model.steps()

        def spread(_: int, samples: np.ndarray, good: np.ndarray) -> np.ndarray:
            at = np.rint((model.totals(samples) - steps[0]) / (steps[1] - steps[0])).astype(np.int64)
            return np.stack([np.bincount(at[good == kind], minlength=STEPS) for kind in (1, 0)])

        counts = summed(rows, "statistics", spread)[STATISTICS]
        good, bad = counts / counts.sum(axis=1, keepdims=True)
        lead = steps[:, None] - steps
        loss = good @ np.logaddexp(0, -lead) @ bad + decay / 2 * model.weights @ model.weights
        if np.abs(step).max() < 1e-3:
            break
        if loss > least:  # the step went too far
            step = step / 2
            model.weights = model.weights - step
            continue
        least = loss
        wrong = 1 / (1 + np.exp(np.clip(lead, -50, 50)))  # the chance that the bad one is preferred
        unsure = wrong * (1 - wrong)
        # What a row with a given score adds to the slope and to the curvature, by its kind.
        slopes, bends = (good @ wrong, -(wrong @ bad)), (good @ unsure, unsure @ bad)
        shares = 1 / counts.sum(axis=1)[::-1]

        def moments(_: int, samples: np.ndarray, good: np.ndarray) -> np.ndarray:
            total, kind = model.totals(samples), good.astype(np.int64)
            slope, bend = (np.where(kind, *(np.interp(total, steps, of[k]) for k in (1, 0))) * shares[kind]
                           for of in (slopes, bends))
            inside = np.zeros((len(samples), size))
            np.put_along_axis(inside, model.parts(samples), 1, axis=1)
            return np.vstack([slope @ inside, (bend * kind) @ inside, (bend * (1 - kind)) @ inside,
                              (inside * bend[:, None]).T @ inside])

        slope, of_good, of_bad, *square = summed(rows, "statistics", moments)[STATISTICS]
        # Newton's method, with the curvature of a pair taken as the product of what its rows have.
        crossed = np.outer(of_good, of_bad) / max(of_good[:model.starts[1]].sum(), 1e-12)
        step = -np.linalg.solve(np.array(square) - crossed - crossed.T + decay * np.eye(size),
                                slope + decay * model.weights)
        model.weights = model.weights + step
    below = np.searchsorted(counts.sum(axis=0).cumsum(), counts[1].sum())
    model.threshold = float(steps[below] + (steps[1] - steps[0]) / 2)


def learn_quality(docs: DataFrame, labels: DataFrame, keep: Column) -> QualityModel:
    """Learn a model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``).

    All labelled documents for which ``keep`` is true are used.  Without both good and
    bad ones among them, every text is kept.
    """
    known = (labels.where(keep & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg((F.max("quality") > 0).cast("bigint").alias("weight")))
    found = add_columns(docs.select("doc_id", "text"), {"statistics": "array<double>"},
                        lambda texts: ([statistics(t) for t in texts],))
    rows = stored(found.select("doc_id", "statistics").join(known, "doc_id").select(
        F.lit(STATISTICS).cast("bigint").alias("length"), "weight", "statistics"), "statistics")
    kinds = {r.weight for r in rows.select("weight").distinct().collect()}
    model = QualityModel(range_parts(rows) if kinds else [])
    if len(kinds) == 2:
        fit_pairs(rows, model)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.3) to ``docs``, from the column ``text``.

    Null, empty and blank texts have all statistics 0 and get a score like any other.
    Other columns pass through; columns with the names of new ones are replaced.
    """
    def compute(texts: list) -> tuple:
        scores = model.score(np.array([statistics(t) for t in texts]))
        return scores, (scores >= KEPT_FROM).astype(np.int32)

    return add_columns(docs, {"score": "double", "predicted": "int"}, compute)
