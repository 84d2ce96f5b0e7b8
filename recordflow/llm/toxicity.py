"""Toxicity scores by weak supervision.

1. **Voters.**  Terms (words and word beginnings, and in scripts without spaces all
   short runs of characters) that occur far more often in toxic
   than in other labelled documents are grouped by their first letters; each group is
   a lexicon voter.  Pattern voters look at shouting, exclamation marks and the like.
   A voter fires or abstains.
2. **Label model.**  A generative model explains the votes by an unseen class.  It
   estimates how often each voter fires in either class and how voters depend on each
   other: each voter depends on the class and on the one voter it is most correlated
   with, so voters that repeat each other don't count twice.
3. **Classifier.**  A logistic regression on terms and patterns learns the label
   model's posterior labels and scores every document.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.columns import add_columns, batch_of, labelled_sample
from recordflow.session import stored

PATTERNS = {
    "shouted words": re.compile(r"\b[^\W\d_a-z]{4,}\b(?:\W+\b[^\W\d_a-z]{4,}\b){2}"),
    "exclamation marks": re.compile(r"!{2,}"),
    "masked letters": re.compile(r"\b\w[*#@$]{2,}\w?\b"),
    "repeated letters": re.compile(r"([^\W\d_])\1{3}"),
    "question and exclamation": re.compile(r"\?!|!\?"),
}
SHORTEST, LONGEST = 3, 7
# Letters and marks of Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no spaces between words.
UNSPACED = re.compile("[\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ecf\u0edc-\u0edf\u1000-\u103f\u1050-\u108f\u1780-\u17d3"
                      "\u3005-\u3007\u3041-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
                      "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]+")
LONGEST_PART = 5
# Tokens up to this length are remembered, and so many terms are counted before they are passed on.
LONGEST_SEEN, MOST_COUNTED = 64, 500_000
# A term is toxic in at least half of its documents, and not by chance among millions of terms.
LEAST_RATE, LEAST_SURPRISE = 0.5, 15.0


def terms_of(token: str) -> set[str]:
    """The words in a token, each marked as whole, and their beginnings.

    Of a run in a script without spaces, the terms are its parts of up to five
    characters at every position.
    """
    found = set()
    if not token.isascii() and max(token) >= "\u0e01":  # the first of these letters
        for run in UNSPACED.findall(token):
            for n in range(1, LONGEST_PART + 1):
                found.update(run[i:i + n] for i in range(len(run) - n + 1))
        token = UNSPACED.sub(" ", token)
    for word in re.findall(r"\w+", token):
        found.add(f"={word}")
        found.update(word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1))
    return found


class Features:
    """Finds the numbers of known terms and patterns in texts."""

    def __init__(self, terms: list[str]):
        self.numbers = {term: i for i, term in enumerate(terms)}
        self.size = len(terms) + len(PATTERNS)
        self._seen: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str | None) -> list[int]:
        text, seen, found = text or "", self._seen, set()
        for token in set(text.lower().split()):
            known = seen.get(token)
            if known is None:
                known = tuple(self.numbers[t] for t in terms_of(token) if t in self.numbers)
                if len(token) <= LONGEST_SEEN:
                    if len(seen) >= 400_000:
                        seen.clear()
                    seen[token] = known
            if known:
                found.update(known)
        first = len(self.numbers)
        found.update(first + i for i, p in enumerate(PATTERNS.values()) if p.search(text))
        return sorted(found)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_seen": {}}


class LabelModel:
    """Posterior class of documents from the votes of dependent voters."""

    def __init__(self, votes: np.ndarray, labels: np.ndarray, rounds: int = 20):
        """``votes``: documents by voters, 0 or 1; ``labels``: their annotations, 0 or 1.

        The annotation is one more voter, independent of the others; it tells the model
        which of its two classes is which.  How far it can be trusted is estimated from
        documents that the other voters find positive, and taken to hold in both classes.
        Where it is often wrong there, the other voters overrule it.
        """
        marked = labels > 0
        self.parents = np.full(votes.shape[1], -1)
        posterior = self._fit(votes, marked, 0.9, rounds)
        self.parents = self._dependences(votes, posterior)
        posterior = self._fit(votes, marked, 0.9, rounds)
        self.trust = float(np.clip((posterior @ marked + 0.1) / (posterior.sum() + 0.1), 0.6, 0.999))
        self.labels = self._fit(votes, marked, self.trust, rounds)

    def _fit(self, votes: np.ndarray, marked: np.ndarray, trust: float, rounds: int) -> np.ndarray:
        posterior = np.where(marked, trust, 1 - trust)
        given = np.where(marked, 1, -1) * np.log(trust / (1 - trust))
        for _ in range(rounds):
            weights = np.stack([1 - posterior, posterior])
            self.prior = (weights.sum(axis=1) + 1) / (len(votes) + 2)
            # rates[class, state of the parent, voter]: how often the voter fires
            parent = np.where(self.parents >= 0, votes[:, self.parents], 0)
            self.rates = np.empty((2, 2, votes.shape[1]))
            for state in (0, 1):
                at = parent == state
                self.rates[:, state] = (weights @ (votes * at) + 0.1) / (weights @ at + 1)
            posterior = self.posterior(votes, given)
        return posterior

    @staticmethod
    def _dependences(votes: np.ndarray, posterior: np.ndarray) -> np.ndarray:
        """The parent of each voter in the tree of strongest dependences given the class."""
        size = votes.shape[1]
        shared = np.zeros((size, size))
        for weight in (1 - posterior, posterior):
            total = weight.sum() + 1e-9
            both = votes.T @ (votes * weight[:, None]) / total
            one = np.diag(both)
            for joint, left, right in ((both, one, one), (one[:, None] - both, one, 1 - one),
                                       (one - both, 1 - one, one),
                                       (1 - one[:, None] - one + both, 1 - one, 1 - one)):
                joint, apart = np.maximum(joint, 1e-12), np.maximum(np.outer(left, right), 1e-12)
                shared += total / len(votes) * joint * np.log(joint / apart)
        parents, best, by = np.full(size, -1), shared[0].copy(), np.zeros(size, int)
        inside = np.arange(size) == 0
        for _ in range(size - 1):
            new = int(np.where(inside, -np.inf, best).argmax())
            parents[new], inside[new] = by[new], True
            closer = shared[new] > best
            best, by = np.where(closer, shared[new], best), np.where(closer, new, by)
        return parents

    def posterior(self, votes: np.ndarray, given: np.ndarray) -> np.ndarray:
        """The probability of the positive class from votes and other evidence (log odds)."""
        parent = np.where(self.parents >= 0, votes[:, self.parents], 0)
        fired, silent = np.log(self.rates[1] / self.rates[0]), np.log((1 - self.rates[1]) / (1 - self.rates[0]))
        evidence = np.where(votes == 1, np.where(parent == 1, fired[1], fired[0]),
                            np.where(parent == 1, silent[1], silent[0]))
        odds = np.log(self.prior[1] / self.prior[0]) + given + evidence.sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit_logistic(rows: list[list[int]], size: int, labels: np.ndarray, decay: float = 1e-4,
                 steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression on sparse binary features; the last is the constant."""
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    features = np.concatenate([np.asarray(r, np.int64) for r in rows]) if len(owner) else owner
    weights, speed, size_of = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        scores = np.bincount(owner, weights[features], len(rows)) + weights[-1]
        error = 1 / (1 + np.exp(-scores)) - labels
        slope = np.append(np.bincount(features, error[owner], size), error.sum()) / len(rows)
        slope[:-1] += decay * weights[:-1]
        speed, size_of = 0.9 * speed + 0.1 * slope, 0.999 * size_of + 0.001 * slope**2  # Adam
        weights -= 0.1 * speed / (1 - 0.9**step) / (np.sqrt(size_of / (1 - 0.999**step)) + 1e-9)
    return weights


class ToxicityModel:
    """Scores texts from 0 to 1."""

    def __init__(self, features: Features, weights: np.ndarray):
        self.features, self.weights = features, weights

    def score(self, text: str | None) -> float:
        total = self.weights[self.features(text)].sum() + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, keep: Column, limit: int = 20_000,
                   most_terms: int = 3_000, most_voters: int = 60) -> ToxicityModel:
    """Learn a model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most ``limit`` labelled documents for which ``keep`` is true are used.  Without
    any, or without a toxic one, every text gets a score of less than 0.5.

    The model knows the ``most_terms`` most telling terms.  They form up to ``most_voters``
    lexicon voters, and one more of all terms beyond these.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", limit, keep), "toxicity-sample")

    def counted(times: dict[str, list[int]]):
        return batch_of({"term": "string", "clean": "bigint", "toxic": "bigint"},
                        [list(times), [t[0] for t in times.values()], [t[1] for t in times.values()]])

    def count(batches):
        for batch in batches:
            times: dict[str, list[int]] = {}
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                for term in set().union(*map(terms_of, set((text or "").lower().split()))):
                    times.setdefault(term, [0, 0])[toxic > 0] += 1
                if len(times) >= MOST_COUNTED:
                    yield counted(times)
                    times = {}
            yield counted(times)

    share = sample.agg(F.avg((F.col("label") > 0).cast("double"))).first()[0] or 0.0
    share = min(max(share, 1e-6), 1 - 1e-6)
    rate = (F.col("toxic") + 0.01) / (F.col("toxic") + F.col("clean") + 0.02)
    # How surprising a term's toxic share is by chance, in nats.
    surprise = (F.col("toxic") + F.col("clean")) * (rate * F.log(rate / share) + (1 - rate) * F.log((1 - rate) / (1 - share)))
    terms = [row.term for row in (
        sample.mapInArrow(count, "term string, clean bigint, toxic bigint")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((rate > max(share, LEAST_RATE)) & (surprise > LEAST_SURPRISE))
        .orderBy(surprise.desc(), "term").limit(most_terms).collect())]
    features = Features(terms)

    found = add_columns(sample, {"features": "array<bigint>"}, lambda texts: ([features(t) for t in texts],))
    found = found.select("features", "label").collect()  # at most ``limit`` short lists
    rows = [r.features for r in found]
    if not terms:
        return ToxicityModel(features, np.append(np.zeros(features.size), -3.0))

    groups = list(dict.fromkeys(t.lstrip("=")[:SHORTEST] for t in terms))[:most_voters]
    voter = {g: i for i, g in enumerate(groups)}
    voters = [voter.get(t.lstrip("=")[:SHORTEST], len(groups)) for t in terms]
    voters += [len(groups) + 1 + i for i in range(len(PATTERNS))]
    votes = np.zeros((len(rows), len(groups) + 1 + len(PATTERNS)))
    for i, row in enumerate(rows):
        votes[i, [voters[f] for f in row]] = 1
    model = LabelModel(votes, np.array([r.label for r in found]))
    return ToxicityModel(features, fit_logistic(rows, features.size, model.labels))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5) to ``docs``, from the column ``text``.

    Null and empty texts get the score of a text without any known term.  Other
    columns pass through; columns with the names of new ones are replaced.
    """
    def compute(texts: list) -> tuple:
        scores = [model.score(t) for t in texts]
        return scores, [int(s >= 0.5) for s in scores]

    return add_columns(docs, {"score": "double", "predicted": "int"}, compute)
