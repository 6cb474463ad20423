"""Toxicity scores from positive-unlabelled learning.

A team has confirmed toxic documents and a corpus in which most texts were
never judged. The classifier is trained by the non-negative risk estimator
(Kiryo et al., NeurIPS 2017): unlabelled texts stand for the whole mixture, the
known share of toxic texts in it (the class prior) corrects for the toxic ones
among them, and the corrected negative risk is kept from falling below zero.

Features are stretches of five bytes inside words, with word ends marked, and
whole words, so unseen inflections of an abusive stem count too. Words end at
white space alone: in scripts without it a whole sentence is one word, and all of
its stretches count. Only features
clearly more frequent among the confirmed texts than in the corpus are kept,
which leaves most words of a long clean text without any weight.

Defined cases: a null text scores like an empty one, by the bias alone. Without
a single confirmed example every text scores 0. Repeated rows are scored alike.
Columns other than the id and text pass through unchanged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDGES = b".,;:!?\"'()[]{}<>*_-"
#: Words whose features a task remembers before it starts afresh.
CACHE_WORDS = 500_000
#: Longer words, in bytes, hardly ever come again and are not remembered.
CACHE_WORD_BYTES = 64
MAX_FEATURES = 500


def word_features(word: bytes) -> Iterator[bytes]:
    """The marked word and its stretches of five bytes."""
    marked = b"^" + word.strip(EDGES) + b"$"
    yield marked
    for i in range(len(marked) - 4):
        yield marked[i:i + 5]


def _words(text: bytes) -> set[bytes]:
    return set(text.lower().split())


class Vocabulary:
    """Numbers of the kept features, looked up word by word."""

    def __init__(self, features: list[bytes]):
        self.features = features
        self._number = {f: i for i, f in enumerate(features)}
        self._known: dict[bytes, tuple[int, ...]] = {}

    def of(self, text: bytes) -> set[int]:
        """Numbers of the features that a UTF-8 text contains."""
        found: set[int] = set()
        known = self._known
        if len(known) > CACHE_WORDS:
            known.clear()
        for w in _words(text):
            hit = known.get(w)
            if hit is None:
                hit = tuple({self._number[f] for f in word_features(w) if f in self._number})
                if len(w) <= CACHE_WORD_BYTES:
                    known[w] = hit
            if hit:
                found.update(hit)
        return found

    def matrix(self, texts: list[bytes]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.features)), dtype=np.float32)
        for row, t in enumerate(texts):
            x[row, list(self.of(t))] = 1
        return x


def choose_features(positive: list[bytes], unlabelled: list[bytes]) -> list[bytes]:
    """Features whose share of texts is clearly higher among the confirmed ones."""
    def spread(texts, among=None):
        count: Counter = Counter()
        for t in texts:
            grams = set().union(*map(word_features, _words(t)))
            count.update(grams if among is None else grams & among)
        return count

    common = {f: n for f, n in spread(positive).items() if n >= max(3, 0.005 * len(positive))}
    base = spread(unlabelled, common.keys())
    n_p, n_u = len(positive), max(1, len(unlabelled))
    surplus = {}
    for f, n in common.items():
        share, rest = n / n_p, base[f] / n_u
        pooled = (n + base[f]) / (n_p + n_u)
        z = (share - rest) / np.sqrt(pooled * (1 - pooled) * (1 / n_p + 1 / n_u) + 1e-12)
        if z > 4 and share > 3 * rest:
            surplus[f] = z
    return sorted(surplus, key=lambda f: (-surplus[f], f))[:MAX_FEATURES]


def fit_weights(pos: np.ndarray, unl: np.ndarray, prior: float, steps: int = 1500,
                rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Minimise the non-negative corrected logistic risk by full-batch Adam."""
    x = np.vstack([pos, unl])
    is_p = np.arange(len(x)) < len(pos)
    share = np.where(is_p, 1 / len(pos), 1 / len(unl))
    w = np.zeros(x.shape[1] + 1)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        f = x @ w[:-1].astype(np.float32) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(f, -30, 30)))
        as_negative = np.logaddexp(0, f) * share
        corrected = as_negative[~is_p].sum() - prior * as_negative[is_p].sum()
        slope = np.where(is_p, -prior * p, p) * share
        if corrected >= 0:
            slope += np.where(is_p, prior * (p - 1), 0) * share
        else:
            slope = -slope
        g = np.append(slope.astype(np.float32) @ x, slope.sum()) + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w[:-1], float(w[-1])


def best_cut(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The score that separates judged texts with the highest F1, midway in its gap."""
    order = np.argsort(-scores, kind="stable")
    s, hits = scores[order], np.cumsum(toxic[order])
    ends = np.append(s[1:] < s[:-1], True)
    f1 = np.where(ends, 2 * hits / (np.arange(1, len(s) + 1) + max(1, toxic.sum())), -1)
    k = int(np.argmax(f1))
    return float(s[k] - 1 if k + 1 == len(s) else (s[k] + s[k + 1]) / 2)


def train(judged: list[tuple[bytes, int]], unlabelled: list[bytes], threshold: float, prior: float) -> dict | None:
    """A model whose score reaches ``threshold`` where judged texts separate best.

    ``judged`` holds texts with 1 (toxic) or 0. The zeros serve only to place the
    threshold; the weights come from the confirmed toxic texts, the unlabelled
    ones and ``prior``, the share of toxic texts among the latter.
    """
    positive = [t for t, y in judged if y == 1]
    if not positive:
        return None
    unlabelled = unlabelled or [t for t, _ in judged]
    words = Vocabulary(choose_features(positive, unlabelled))
    w, b = fit_weights(words.matrix(positive), words.matrix(unlabelled), min(0.9, prior))
    model = {"features": words.features, "weights": w, "bias": b, "shift": 0.0}
    raw = np.array([_raw(words, w, b, t) for t, _ in judged])
    cut = best_cut(raw, np.array([y for _, y in judged]))
    return model | {"shift": float(np.log(threshold / (1 - threshold)) - cut)}


def _raw(words: Vocabulary, w: np.ndarray, b: float, text: bytes) -> float:
    return b + float(w[sorted(words.of(text))].sum())


def scorer(model: dict | None) -> Callable[[bytes], float]:
    """A function from a UTF-8 text to its score between 0 and 1."""
    if model is None:
        return lambda text: 0.0
    words = Vocabulary(model["features"])
    return lambda text: float(1 / (1 + np.exp(-np.clip(
        _raw(words, model["weights"], model["bias"], text) + model["shift"], -30, 30))))


def learn(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", judged_rows: int = 3000, unlabelled_rows: int = 6000) -> dict | None:
    """Train on a bounded sample of the given documents and labels.

    At most ``judged_rows`` toxic and as many harmless texts, and
    ``unlabelled_rows`` texts of any kind, come to the driver. Samples are those
    of the smallest id hashes, so a run repeats exactly. Documents with several
    labels count as toxic if any says so.
    """
    share = F.pmod(F.xxhash64(F.col(id_col), F.lit(5)), F.lit(1_000_000)) / 1_000_000
    verdict = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_label"))
    known = verdict.join(docs.select(id_col), id_col, "left_semi")
    counts = {r[0]: r[1] for r in known.groupBy((F.col("_label") == 1).alias("y")).count().collect()}
    wanted = [known.where(((F.col("_label") == 1) == y) & (share <= judged_rows / n)).orderBy(share, id_col).limit(judged_rows)
              for y, n in counts.items()]
    if not counts.get(True):
        return None
    picked = F.broadcast(wanted[0] if len(wanted) == 1 else wanted[0].unionAll(wanted[1]))  # at most 2 * judged_rows ids
    judged = docs.select(id_col, text_col).join(picked, id_col).select(text_col, "_label").collect()
    total = docs.count()
    unlabelled = (docs.where(share <= unlabelled_rows / total).select(id_col, text_col)
                  .orderBy(share, id_col, text_col).limit(unlabelled_rows).select(text_col).collect())
    return train(sorted(((r[0] or "").encode(), int(r[1] == 1)) for r in judged),
                 sorted((r[0] or "").encode() for r in unlabelled), threshold,
                 prior=counts[True] / sum(counts.values()))


def toxicity(text: Column, model: dict | None) -> Column:
    """Score of a text column between 0 and 1; higher means toxic is likelier."""
    @F.arrow_udf(T.DoubleType())
    def run(texts: pa.Array) -> pa.Array:
        score = scorer(model)
        return pa.array([score(t or b"") for t in texts.cast(pa.large_binary()).to_pylist()], pa.float64())

    return run(text)
