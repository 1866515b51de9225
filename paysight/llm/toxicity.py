"""A toxicity classifier that doesn't hold the mention of a group against a text.

Features are the words of a text and the beginnings of its longer words. A
logistic model is fitted to labelled texts with one more term: in texts that
name a group of people, the name is swapped for another of the same kind, and
the model pays for every change of score the swap causes. Weight then moves from
the names to the words that are toxic whoever they are aimed at.

Fitting uses a bounded sample of labelled rows; scoring reads every text whole.
Null and empty texts get the score of a text without any known feature. Without
labelled rows of both kinds every score is 0.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from paysight.llm.tables import broadcast, first_by_hash
from paysight.llm.tokens import slices

# Names of groups; those in one line can stand for each other in a sentence.
GROUP_NAMES = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
    ("muslime", "christen", "juden"), ("musulmans", "chrétiens", "juifs"), ("musulmanes", "cristianos", "judíos"),
)
_WORD = re.compile(r"[^\W\d_]+")
_PREFIXES = range(4, 10)
_CACHE = 500_000


def features(words: Iterable[str]) -> set[str]:
    """The words, and as ``abcd*`` the beginnings that longer words have."""
    out = set(words)
    return out | {f"{w[:k]}*" for w in out for k in _PREFIXES if len(w) > k}


def swapped(words: set[str], names: Sequence[Sequence[str]]) -> set[str]:
    """The same words with every group name replaced by the next one of its line."""
    turn = {name: line[(i + 1) % len(line)] for line in names for i, name in enumerate(line)}
    return {turn.get(w, w) for w in words}


class Classifier:
    """Weights of features; the score is the logistic function of their sum."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self._found: dict[str, tuple[str, ...]] = {}

    def score(self, text: str) -> float:
        hits: set[str] = set()
        for word in set(_WORD.findall(text.lower())):
            found = self._found.get(word)
            if found is None:
                if len(self._found) >= _CACHE:
                    self._found.clear()
                found = self._found[word] = tuple(f for f in features([word]) if f in self.weights)
            hits.update(found)
        total = self.bias + sum(self.weights[f] for f in sorted(hits))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def _choose(rows: list[tuple[set[str], int]], most: int) -> list[str]:
    """The features whose share differs most between the two labels, by a chi-square statistic."""
    seen = (Counter(), Counter())
    for words, label in rows:
        seen[label].update(features(words))
    n = [max(sum(label == k for _, label in rows), 1) for k in (0, 1)]
    worth = []
    for f in seen[0].keys() | seen[1].keys():
        a, b = seen[1][f], seen[0][f]
        share = (a + b) / (n[0] + n[1])
        if a + b >= 3 and share < 1:
            worth.append((-((a / n[1] - b / n[0]) ** 2) / (share * (1 - share)), f))
    return [f for _, f in sorted(worth)[:most]]


def train(
    rows: list[tuple[set[str], int]], names: Sequence[Sequence[str]] = GROUP_NAMES,
    fairness: float = 5.0, most_features: int = 1000, steps: int = 400,
) -> Classifier:
    """Fit to sets of words with labels 0 and 1; both labels weigh the same.

    ``fairness`` is the price of a squared change of the score's logit under a swap.
    """
    if len({label for _, label in rows}) < 2:
        return Classifier({}, -50.0)
    chosen = _choose(rows, most_features)
    index = {f: i for i, f in enumerate(chosen)}

    def matrix(sets: list[set[str]]) -> np.ndarray:
        out = np.zeros((len(sets), len(chosen)), np.float32)
        for i, words in enumerate(sets):
            out[i, [index[f] for f in features(words) if f in index]] = 1
        return out

    x, y = matrix([w for w, _ in rows]), np.array([label for _, label in rows], np.float32)
    known = {n for line in names for n in line}
    naming = [w for w, _ in rows if w & known]
    change = matrix(naming) - matrix([swapped(w, names) for w in naming]) if naming else np.zeros((1, len(chosen)), np.float32)
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum())).astype(np.float32)
    w, b = np.zeros(len(chosen), np.float32), 0.0
    # Adam with a small ridge term; the problem is convex.
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for t in range(1, steps + 1):
        miss = share * (1 / (1 + np.exp(-np.clip(x @ w + b, -50, 50))) - y)
        slope = np.append(x.T @ miss + 2 * fairness * change.T @ (change @ w) / len(change) + 1e-4 * w, miss.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        step = 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        w, b = (w - step[:-1]).astype(np.float32), b - step[-1]
    return Classifier({f: float(w[i]) for f, i in index.items()}, float(b))


def fit(docs: DataFrame, labels: DataFrame, rows_per_label: int = 2500, **options) -> Classifier:
    """Train on at most ``rows_per_label`` rows of each label, chosen by a hash of ``doc_id``."""
    marked = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("toxic").cast("int"), F.xxhash64("doc_id").alias("h")).distinct()
    sample = first_by_hash(marked, "toxic", rows_per_label).drop("h")
    # The sample has a fixed size, so it is sent to the texts and not they to it.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic")
    rows = [(r["doc_id"], set(map(sys.intern, _WORD.findall((r["text"] or "").lower()))), r["toxic"]) for r in texts.toLocalIterator()]
    rows.sort(key=lambda r: (r[0], r[2], sorted(r[1])[:5]))
    return train([(words, label) for _, words, label in rows], **options)


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1; 1 is toxic."""
    sent = broadcast(docs.sparkSession, classifier)
    fields = [f for f in docs.schema.fields if f.name != "score"]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent()
        for batch in slices(batches):
            scores = [model.score(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(scores, pa.float64())], [*names, "score"])

    return docs.mapInArrow(run, StructType([*fields, StructField("score", DoubleType())]))
