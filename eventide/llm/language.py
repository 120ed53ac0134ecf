"""Language of a text by string kernels on n-grams.

The blended-spectrum presence kernel of two texts counts the byte n-grams of several
lengths that occur in both, divided by the geometric mean of how many each has. A kernel
ridge regression per language is fitted on a bounded sample in the Nyström form: the
kernel is taken against landmark texts only. A text's scores are the matrix product of
its n-gram presence row with the landmarks' presence and the fitted coefficients; the
last two are multiplied once, since they are the same for every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import sample_rows, text_bytes, with_package

DIMENSIONS = 1 << 15
LENGTHS = (2, 3, 4)
LANDMARKS = 200
TRAINING_DOCUMENTS = 2_000
RIDGE = 0.01
UNKNOWN = "und"
BATCH = 64


def presence(text: bytes, out: np.ndarray) -> None:
    """Set ``out`` at the hashed places of the text's n-grams; A-Z are lower-cased."""
    codes = np.frombuffer(text.lower(), dtype=np.uint8)
    for at in range(0, len(codes), 1 << 20):
        part = codes[at:at + (1 << 20) + max(LENGTHS)].astype(np.uint32)
        for n in LENGTHS:
            if len(part) >= n:
                gram = np.full(len(part) - n + 1, n, dtype=np.uint32)
                for k in range(n):
                    gram = gram * np.uint32(0x01000193) ^ part[k:len(part) - n + 1 + k]
                out[(gram * np.uint32(0x9E3779B1)) >> np.uint32(17)] = 1


class LanguageModel:
    """Learned languages and the product of landmarks and coefficients."""

    def __init__(self, languages: list[str], weights: np.ndarray) -> None:
        self.languages = languages
        self.weights = weights

    @classmethod
    def fit(cls, rows: np.ndarray, labels: list[str], landmarks: int = LANDMARKS,
            ridge: float = RIDGE) -> LanguageModel:
        """One-versus-rest ridge regressions on presence rows; landmarks are spread evenly."""
        languages = sorted(set(labels))
        if not languages:
            return cls([], np.zeros((DIMENSIONS, 0), dtype=np.float32))
        rows = rows.astype(np.float32)
        rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
        names = np.array(labels)
        by_language = [np.flatnonzero(names == name) for name in languages]
        share = max(1, landmarks // len(languages))
        marks = rows[np.concatenate([places[:share] for places in by_language])]
        against = (rows @ marks.T).astype(np.float64)
        among = (marks @ marks.T).astype(np.float64)
        sizes = np.array([(names == name).sum() for name in names])
        worth = len(names) / (len(languages) * sizes)
        truth = np.where(names[:, None] == np.array(languages)[None, :], 1.0, -1.0)
        left = (against * worth[:, None]).T @ against + ridge * len(names) * among
        left += 1e-6 * np.trace(left) / len(left) * np.eye(len(left))
        fitted = np.linalg.solve(left, (against * worth[:, None]).T @ truth)
        return cls(languages, (marks.T @ fitted).astype(np.float32))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Regression outputs by text and language; about 1 for the right one, else -1."""
        rows = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
        for row, text in zip(rows, texts):
            presence(text, row)
        return rows @ self.weights / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from at most ``most`` documents of any length.

    Rare languages are taken first, so that each has its share of the sample. Only hashed
    n-gram rows reach the driver. Without labelled texts nothing is learned.
    """
    def packed(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            row = np.zeros(DIMENSIONS, dtype=np.uint8)
            presence(text.as_py(), row)
            out.append(np.packbits(row).tobytes())
        return pa.array(out, pa.binary())

    own = with_package(docs).select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"),
                                    F.col(text_col).alias("text"))
    usable = own.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in usable.groupBy("lang").count().orderBy("count", "lang")
              .limit(most).collect()}
    if not counts:
        return LanguageModel.fit(np.zeros((0, DIMENSIONS)), [])
    share = most // len(counts)
    rate = F.create_map(*[F.lit(x) for lang, n in counts.items()
                          for x in (lang, min(1.0, 1.2 * share / n))])[F.col("lang")]
    drawn = F.pmod(F.xxhash64(F.lit("language"), F.col("doc_id").cast("string")),
                   F.lit(1_000_000)) < rate * 1_000_000
    rows = sample_rows(usable.where(drawn).select(
        "doc_id", "lang", F.arrow_udf(packed, "binary")(text_bytes("text")).alias("grams")),
        "doc_id", most).collect()
    rows.sort(key=lambda r: (r[0], r[1]))
    bits = np.unpackbits(np.array([np.frombuffer(r[2], dtype=np.uint8) for r in rows]), axis=1)
    return LanguageModel.fit(bits, [r[1] for r in rows])


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct with ``lang`` and ``score`` (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0, as is every text when
    no language was learned. Equal scores go to the language first in code-point order.
    """
    letter = regex.compile(r"\p{L}")

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for at in range(0, len(texts), BATCH):
            part = texts[at:at + BATCH].to_pylist()
            found = model.score([t.encode() for t in part]) if model.languages else None
            for i, t in enumerate(part):
                known = found is not None and letter.search(t) is not None
                best = int(found[i].argmax()) if known else 0
                names.append(model.languages[best] if known else UNKNOWN)
                scores.append(float(np.clip((found[i, best] + 1) / 2, 0, 1)) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()),
                                           pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(predict, "struct<lang: string, score: double>")(F.coalesce(text, F.lit("")))
