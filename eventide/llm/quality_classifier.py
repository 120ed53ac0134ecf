"""Quality scores by a support vector machine on naive Bayes features.

A text is described by which n-grams it has: byte n-grams of its characters with letters
and digits reduced to their kind, words, and pairs of words in which a repeated word is
written as a ditto mark. Each indicator is scaled by the log-count ratio of the two
classes, as naive Bayes would weigh it, and a linear model with hinge loss is fitted on
the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import sample_rows, text_bytes, with_package

BITS = 18
TRAINING_DOCUMENTS = 4_000
PENALTY = 1.0
EPOCHS = 20

#: Character kinds: a for letters, A for capitals, 0 for digits, others as they are.
KINDS = bytes(ord("A") if 65 <= c <= 90 else ord("a") if 97 <= c <= 122 or c >= 128
              else ord("0") if 48 <= c <= 57 else c for c in range(256))
KIND_LENGTHS = (1, 2, 3, 4)
DITTO_SHARES = (0.05, 0.2, 0.5)


def indicators(text: bytes) -> np.ndarray:
    """Sorted hashed places of the n-grams that a text has."""
    found = np.zeros(1 << BITS, dtype=bool)
    codes = np.frombuffer(text.translate(KINDS), dtype=np.uint8)
    for n in KIND_LENGTHS:
        if len(codes) >= n:
            gram = np.full(len(codes) - n + 1, n, dtype=np.uint32)
            for k in range(n):
                gram = gram * np.uint32(0x01000193) ^ codes[k:len(codes) - n + 1 + k]
            found[(gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = True
    words = text.lower().split()
    mask = (1 << BITS) - 1
    found[[xxhash.xxh32_intdigest(w) & mask for w in set(words)]] = True
    same = sum(map(eq, words, words[1:]))
    for share in DITTO_SHARES:
        if words and same > share * len(words):
            found[xxhash.xxh32_intdigest(f"ditto {share}") & mask] = True
    return np.flatnonzero(found)


def packed(places: np.ndarray) -> bytes:
    """Sorted places as numbers, or as one bit for each possible place where that is shorter."""
    if 4 * len(places) < (1 << BITS) // 8:
        return places.astype(np.int32).tobytes()
    bits = np.zeros(1 << BITS, dtype=bool)
    bits[places] = True
    return np.packbits(bits).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The places that ``packed`` was given."""
    if len(data) < (1 << BITS) // 8:
        return np.frombuffer(data, dtype=np.int32)
    return np.flatnonzero(np.unpackbits(np.frombuffer(data, dtype=np.uint8))).astype(np.int32)


class QualityModel:
    """Weights and naive Bayes ratios of the indicators, and a bias.

    A logistic curve turns the distance from the separating plane into a score.
    """

    SLOPE = 3.0

    def __init__(self, weights: np.ndarray | None = None, ratio: np.ndarray | None = None,
                 bias: float = 0.0) -> None:
        none = np.zeros(1 << BITS)
        self.weights = (none if weights is None else weights).astype(np.float32)
        self.squares = (none if ratio is None else ratio ** 2).astype(np.float32)
        self.bias = bias

    @classmethod
    def fit(cls, rows: list[np.ndarray], labels: list[int], penalty: float = PENALTY,
            epochs: int = EPOCHS, seed: int = 5) -> QualityModel:
        """Dual coordinate descent on unit-length rows; both classes weigh the same."""
        truth = np.array(labels, dtype=bool)
        if truth.all() or not truth.any():
            return cls(bias=0.0 if not len(truth) else 1.0 if truth.all() else -1.0)
        counts = np.ones((2, 1 << BITS))
        for row, label in zip(rows, labels):
            counts[int(label), row] += 1
        counts /= counts.sum(axis=1, keepdims=True)
        ratio = np.log(counts[1] / counts[0])
        sizes = np.array([np.sqrt((ratio[r] ** 2).sum()) or 1.0 for r in rows])
        sign = np.where(truth, 1.0, -1.0)
        most = penalty * len(truth) / (2 * np.where(truth, truth.sum(), (~truth).sum()))
        weights, bias, dual = np.zeros(1 << BITS), 0.0, np.zeros(len(rows))
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            for i in rng.permutation(len(rows)):
                values = ratio[rows[i]] / sizes[i]
                slack = sign[i] * (weights[rows[i]] @ values + bias) - 1
                new = min(max(dual[i] - slack / 2, 0.0), most[i])
                weights[rows[i]] += (new - dual[i]) * sign[i] * values
                bias += (new - dual[i]) * sign[i]
                dual[i] = new
        return cls(weights * ratio, ratio, float(bias))

    def score(self, text: bytes) -> float:
        """Between 0 and 1, higher when label 1 is likelier; empty texts score the bias."""
        row = indicators(text)
        size = float(np.sqrt(self.squares[row].sum())) or 1.0
        margin = float(self.weights[row].sum()) / size + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.SLOPE * margin, -30, 30))))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality",
                most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from at most ``most`` labelled documents of any length.

    Half of them come from either label where there are enough. Only hashed indicators
    reach the driver. Without both labels every text gets the same score.
    """
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([packed(indicators(t.as_py())) for t in texts], pa.binary())

    marked = labels.select(F.col(id_col).alias("doc_id"),
                           F.col(label_col).cast("int").alias("label"))
    chosen = [sample_rows(marked.where(F.col("label") == v), "doc_id", most // 2) for v in (0, 1)]
    own = with_package(docs).where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("text"))
    rows = (own.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .select("doc_id", "label", F.arrow_udf(found, "binary")("text")).collect())
    rows.sort(key=lambda r: r[0])
    return QualityModel.fit([unpacked(r[2]) for r in rows], [r[1] for r in rows])


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of a text; null counts as empty."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return F.arrow_udf(score, "double")(text_bytes(text))
