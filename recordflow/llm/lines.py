"""Quality rules with labelled lines: content or boilerplate.

Counting rules come first: too few words, or too many words in repeated five-word
windows, fail a document.  For the others a linear-chain conditional random field
labels every line as content or boilerplate; its Viterbi decoding takes the
neighbours of a line into account.  The share of words in content lines decides.

The field learns from documents labelled good or bad, whose lines all take the
document's label.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame

from recordflow.llm.characters import DIGIT, LARGE, MARK, SMALL, SPACE, STOP, class_counts
from recordflow.llm.columns import add_columns, labelled_sample

SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
CONTENT_SHARE = 0.5
BLANKS = " \t\n\r\x0b\x0c"


def repeated_words(words: list[bytes]) -> int:
    """The number of words in five-word windows that occur twice or more, first ones included."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    windows = np.zeros(count, np.uint64)
    for place in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[place:place + count]
        windows ^= windows >> np.uint64(32)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    repeated = np.zeros(count, np.int64)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = 1
    covered = np.zeros(len(words) + 1, np.int64)
    covered[:count] += repeated
    covered[WINDOW:] -= repeated
    return int(np.count_nonzero(np.cumsum(covered)[:-1]))


def repeated_lines(lines: list[str]) -> int:
    """The number of lines with a word that equal an earlier line."""
    filled = [line for line in lines if line.strip(BLANKS)]
    return len(filled) - len(set(filled))


def describe(text: str) -> tuple[np.ndarray, np.ndarray]:
    """For the lines with a word, their number of words and their binary features."""
    lines = text.split("\n")
    counts = class_counts(text, lines=True).astype(np.float64)
    words = np.array([len(line.split()) for line in lines])
    filled = np.flatnonzero(words)
    words, counts, lines = words[filled], counts[filled], [lines[i] for i in filled]
    letters = np.maximum(counts[:, SMALL] + counts[:, LARGE], 1)
    length = np.maximum(counts.sum(axis=1) - counts[:, SPACE], 1)
    varied = np.array([len(set(line.split())) for line in lines]) / np.maximum(words, 1)
    seen: dict[str, int] = {}
    again = np.array([seen.setdefault(line, i) != i for i, line in enumerate(lines)], bool)
    large, marks = counts[:, LARGE] / letters, counts[:, MARK] / np.maximum(words, 1)
    stops, digits = counts[:, STOP] / np.maximum(words, 1), counts[:, DIGIT] / length
    features = [np.ones(len(lines), bool), words < 3, words < 8, words > 40, large > 0.3, large > 0.7, marks > 0.1,
                marks > 0.5, digits > 0.1, digits > 0.4, stops == 0, stops > 0.5, stops > 1.2,
                (varied < 0.5) & (words >= 8), (varied < 0.25) & (words >= 8), letters / length < 0.6, again]
    return words, np.stack(features, axis=1).astype(np.float64)


class LineLabeller:
    """A linear-chain conditional random field with the labels boilerplate (0) and content (1)."""

    def __init__(self, documents: list[np.ndarray], good: np.ndarray, steps: int = 150, decay: float = 1e-3):
        size = documents[0].shape[1] if documents else len(describe("")[1].T)
        self.emission, self.transition = np.zeros((size, 2)), np.zeros((2, 2))
        self.emission[0, 1] = 1.0  # content, unless the lines tell otherwise
        pairs = [(d, int(g)) for d, g in zip(documents, good) if len(d)]
        if not pairs or len({g for _, g in pairs}) < 2:
            return
        pairs.sort(key=lambda p: -len(p[0]))
        lengths = np.array([len(d) for d, _ in pairs])
        labels = np.array([g for _, g in pairs])
        # Kinds of document count alike, whatever their numbers.
        weight = 1 / np.bincount(labels)[labels] / 2
        ends = np.cumsum(lengths)
        starts, features = ends - lengths, np.concatenate([d for d, _ in pairs])
        # At each place in the chain, the documents that are at least so long come first.
        active = [int(np.searchsorted(-lengths, -t, "left")) for t in range(lengths[0])]
        each = np.repeat(weight / lengths, lengths)
        target = np.zeros((len(features), 2))
        target[np.arange(len(features)), np.repeat(labels, lengths)] = 1
        moves = np.zeros((2, 2))
        for kind in (0, 1):
            moves[kind, kind] = ((lengths - 1) * weight / lengths)[labels == kind].sum()
        speed, scale = np.zeros((2, size * 2 + 4))
        for step in range(1, steps + 1):
            potentials = features @ self.emission
            expected, expected_moves = self._expected(potentials, starts, active, weight / lengths)
            slope = np.concatenate([(features.T @ ((expected - target) * each[:, None])).ravel(),
                                    (expected_moves - moves).ravel()])
            slope += decay * np.concatenate([self.emission.ravel(), self.transition.ravel()])
            speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2  # Adam
            change = 0.1 * speed / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-9)
            self.emission -= change[:-4].reshape(-1, 2)
            self.transition -= change[-4:].reshape(2, 2)

    def _expected(self, potentials: np.ndarray, starts: np.ndarray, active: list[int],
                  weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of every line, and weighted label changes, by forward-backward."""
        forward, backward = potentials.copy(), np.zeros_like(potentials)
        for t in range(1, len(active)):
            at = starts[:active[t]] + t
            forward[at] += np.logaddexp.reduce(forward[at - 1][:, :, None] + self.transition, axis=1)
        moves = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = starts[:active[t]] + t
            after = (potentials[at] + backward[at])[:, None, :] + self.transition
            backward[at - 1] = np.logaddexp.reduce(after, axis=2)
            joint = forward[at - 1][:, :, None] + after
            joint -= np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None]
            moves += (np.exp(joint) * weight[:active[t], None, None]).sum(axis=0)
        total = forward + backward
        return np.exp(total - np.logaddexp.reduce(total, axis=1)[:, None]), moves

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The likeliest labels of the lines of a document (Viterbi)."""
        if not len(features):
            return np.zeros(0, np.int64)
        (stay0, to1), (to0, stay1) = self.transition.tolist()
        back, (best0, best1) = [], (features[0] @ self.emission).tolist()
        for own0, own1 in (features[1:] @ self.emission).tolist():
            from0, from1 = best1 + to0 > best0 + stay0, best1 + stay1 >= best0 + to1
            back.append((from0, from1))
            best0, best1 = (own0 + (best1 + to0 if from0 else best0 + stay0),
                            own1 + (best1 + stay1 if from1 else best0 + to1))
        labels = [int(best1 >= best0)]
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return np.array(labels[::-1])


def learn_lines(docs: DataFrame, labels: DataFrame, keep: Column, limit: int = 5_000) -> LineLabeller:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``).

    At most ``limit`` labelled documents for which ``keep`` is true are used.  Without
    both good and bad ones among them every line is content.
    """
    sample = labelled_sample(docs, labels, "quality", limit, keep)
    found = add_columns(sample, {"lines": "binary"}, lambda texts: (
        [describe(t or "")[1].astype(np.uint8).tobytes() for t in texts],)).select("lines", "label").collect()
    width = describe("")[1].shape[1]
    return LineLabeller([np.frombuffer(r.lines, np.uint8).reshape(-1, width).astype(np.float64) for r in found],
                        np.array([r.label > 0 for r in found], bool))


def apply_rules(docs: DataFrame, labeller: LineLabeller) -> DataFrame:
    """Add counts and the verdict of the rules to ``docs``, from the column ``text``.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words``,
    ``base_failed``, ``content_share`` (share of words in content lines) and ``kept``.

    Words are runs of characters other than ASCII white space.  A null, empty or blank
    text has no words, fails and has a content share of 0.  Other columns pass through;
    columns with the names of new ones are replaced.
    """
    def judge(text: str | None) -> tuple:
        text = text or ""
        words = text.encode("utf-8", "replace").split()
        repeats = repeated_words(words)
        failed = len(words) < LEAST_WORDS or 100 * repeats > MOST_REPEATED_PERCENT * len(words)
        sizes, features = describe(text)
        share = float(sizes @ labeller.decode(features) / sizes.sum()) if len(sizes) else 0.0
        return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
                repeated_lines(text.split("\n")), repeats, failed, share, not failed and share >= CONTENT_SHARE)

    new = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
           "n_repeat_words": "bigint", "base_failed": "boolean", "content_share": "double", "kept": "boolean"}
    return add_columns(docs, new, lambda texts: list(zip(*map(judge, texts))) or [[]] * len(new))
