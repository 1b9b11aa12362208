"""Quality classifier: logistic regression over hashed word n-grams.

Features are hashes of single words, of word pairs and of runs of three word
shapes (lower, capitalised, upper case, digits, symbols).  A pair of equal words
hashes as one "repeat" feature, so repetition of words never seen in training
counts too.  Each feature weighs its share of the text, which makes scores
independent of length.  Weights are trained with follow-the-regularised-leader
updates and applied as sparse dot products where the text is read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.llm.hashing import MIX, WordHashes, chained

BITS = 18
TRAINING_ROWS = 16_384     # labelled documents that a model is fitted on at most
_TOKEN = re.compile(r"\w+|[^\w\s]+")
_REPEAT = np.uint64(0x51ED270B7F4A7C15)
_SCALE = 30.0


def _shape(token: str) -> str:
    if not token[0].isalnum():
        return token[:4]
    return "9" if token[0].isdigit() else "A" if token.isupper() and len(token) > 1 else "Aa" if token[0].isupper() else "a"


class _Features:
    """Feature numbers of a text; word hashes are remembered between texts."""

    def __init__(self) -> None:
        self.words, self.shapes = WordHashes(), _Shapes()

    def of(self, text: str | None) -> np.ndarray:
        tokens = _TOKEN.findall(text or "")
        words, shapes = self.words.of(tokens), self.shapes.of(tokens)
        parts = [words * MIX]
        if len(words) > 1:
            parts.append(np.where(words[1:] == words[:-1], _REPEAT, chained(words, 2)))
        if len(words) > 2:
            parts.append(chained(shapes, 3) + np.uint64(1))
        return (np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int64)


class _Shapes(WordHashes):
    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = self[word] = WordHashes.__missing__(WordHashes(), _shape(word))
        return code


def follow_the_leader(rows: list[tuple[np.ndarray, int]], passes: int = 3, alpha: float = 0.5, beta: float = 1.0,
                      l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights (the last one is the intercept) from (feature numbers, label) rows.

    Per coordinate, FTRL-proximal keeps the summed adjusted gradients ``z`` and squared
    gradients ``n`` and solves for the weight whenever the coordinate occurs.
    """
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def solve(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    sparse = []
    for features, label in rows:
        at, count = np.unique(features, return_counts=True)
        share = _SCALE * count / max(len(features), 1)
        sparse.append((np.append(at, size - 1), np.append(share, 1.0), label))
    for _ in range(passes):
        for at, value, label in sparse:
            weight = solve(at)
            slope = (1 / (1 + np.exp(-np.clip(weight @ value, -35, 35))) - label) * value
            z[at] += slope - (np.sqrt(n[at] + slope ** 2) - np.sqrt(n[at])) / alpha * weight
            n[at] += slope ** 2
    return solve(slice(None)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit weights on the labelled documents, or on ``rows`` of them drawn by the hash of their id.

    The bound keeps the model's cost fixed.  A document labelled twice counts as good only
    if all its labels say so; labels without a document, null ids and null labels are left
    out.  Without any labelled document every score is 0.5.
    """
    drawn = (labels.where(labels["doc_id"].isNotNull() & labels[label].isNotNull())
             .groupBy("doc_id").agg(F.min(label).alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    lines = texts.select(F.xxhash64("doc_id", F.lit(7)).alias("turn"), "doc_id", "text", "label")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = _Features()
        seen = [(features.of(t), int(y)) for b in batches for t, y in zip(b["text"], b["label"])]
        yield pd.DataFrame({"weights": [follow_the_leader(seen).tobytes()]})

    found = lines.repartition(1).sortWithinPartitions("turn", "doc_id", "text").mapInPandas(fit, "weights binary").first()
    return np.frombuffer(found["weights"], np.float32) if found else np.zeros((1 << BITS) + 1, np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is good; a null or empty text gets the intercept's."""
    table, intercept = weights[:-1], float(weights[-1])

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = _Features()
        for batch in batches:
            sums = []
            for value in batch:
                at = features.of(value)
                sums.append(_SCALE * float(table[at].mean()) if len(at) else 0.0)
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float) + intercept, -35, 35))))

    return score(text)
