"""Rule statistics of texts, and a line labeller that tells content from boilerplate.

The labeller is a linear-chain conditional random field over the lines of a text. Each
line has a few measured features; a second set of weights scores each change between
content and boilerplate from one line to the next. Viterbi decoding finds the best
labels of all lines together, and a document stays when enough of its words are in
content lines. Weights are learned from documents with a known verdict, whose lines all
take the verdict of the document, and from good and bad stretches joined into one page.
"""

from __future__ import annotations

from collections.abc import Iterable
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import sample_rows, text_bytes, with_package

MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 1_000
#: Lines that training takes as one chain, and the most chains it takes from a text.
STRETCH = 32
STRETCHES = 4

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\r\x0b\x0c"
NOT_COUNTED = BLANKS + bytes(range(0x80, 0xC0))
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
DIGITS = b"0123456789"
SHOUTS = b"!?"
FEATURES = 10

STATS_TYPE = ("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, "
              "n_dup_lines: bigint, n_repeat_words: bigint, content_share: double>")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    if len(set(zip(words, words[1:], words[2:]))) >= len(words) - 2:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
    _, window, counts = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True,
                                  return_counts=True)
    often = counts[window] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= often
    return int(covered.sum())


def line_features(lines: list[bytes]) -> tuple[np.ndarray, list[int]]:
    """For each line that has a word: what its characters and words look like; its words."""
    rows, sizes, earlier = [], [], set()
    for line in lines:
        words = line.split()
        if not words:
            continue
        size = len(line)
        share = [(size - len(line.translate(None, kind))) / size
                 for kind in (SYMBOLS, UPPER, DIGITS, SHOUTS)]
        n = len(words)
        same = sum(map(eq, words, words[1:])) / n
        rows.append([1.0, min(1.0, 5 * share[0]), float(share[1] > 0.5), min(1.0, 5 * share[2]),
                     min(1.0, 10 * share[3]), float(same > 0.2), float(line in earlier),
                     float(n < 5), 1 - len(set(words)) / n,
                     float(line.rstrip()[-1:] in (b".", b"!", b"?"))])
        sizes.append(n)
        earlier.add(line)
    return np.array(rows, dtype=np.float64).reshape(-1, FEATURES), sizes


def drawn_stretches(features: np.ndarray, most: int = STRETCHES) -> np.ndarray:
    """The lines of a text, or of ``most`` stretches spread evenly from its start to its end."""
    if len(features) <= most * STRETCH:
        return features
    starts = np.linspace(0, len(features) - STRETCH, most).astype(int)
    return np.concatenate([features[at:at + STRETCH] for at in starts])


def training_chains(texts: list[np.ndarray], labels: list[int]
                    ) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Stretches of lines with a label for each line, and their kind.

    Kinds 0 and 1 are stretches of one text with its label. Kind 2 joins half a stretch of a
    good text and half a stretch of a bad one, in turns either first, so that changes between
    the labels are seen too. Without both labels there are no chains.
    """
    parts: list[list[np.ndarray]] = [[], []]
    for x, y in zip(texts, labels):
        parts[y] += [x[i:i + STRETCH] for i in range(0, len(x), STRETCH)]
    if not all(parts):
        return []
    chains = [(x, np.full(len(x), y), y) for y in (0, 1) for x in parts[y]]
    for k in range(max(map(len, parts))):
        halves = [(own[k % len(own)][:STRETCH // 2], y) for y, own in enumerate(parts)]
        halves = halves[::-1] if k % 2 else halves
        chains.append((np.concatenate([x for x, _ in halves]),
                       np.concatenate([np.full(len(x), y) for x, y in halves]), 2))
    return chains


class LineField:
    """A linear-chain field over two labels, 0 for boilerplate and 1 for content.

    ``weights`` score a line as content; ``changes[a, b]`` scores label b after label a.
    Without training all scores are zero and every line counts as content.
    """

    def __init__(self, weights: np.ndarray | None = None, changes: np.ndarray | None = None):
        self.weights = np.zeros(FEATURES) if weights is None else weights
        self.changes = np.zeros((2, 2)) if changes is None else changes

    def decode(self, features: np.ndarray) -> list[int]:
        """The best labels of a text's lines, by Viterbi's algorithm; ties are content."""
        (stay0, to1), (to0, stay1) = self.changes.tolist()
        off, on, back = 0.0, 0.0, []
        for k, score in enumerate((features @ self.weights).tolist()):
            if k:
                a, b, c, d = off + stay0, on + to0, off + to1, on + stay1
                back.append((int(b >= a), int(d >= c)))
                off, on = max(a, b), max(c, d)
            on += score
        if not len(features):
            return []
        labels = [int(on >= off)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def fit(self, texts: list[np.ndarray], labels: list[int], steps: int = 100,
            rate: float = 0.2, decay: float = 1e-3) -> LineField:
        """Maximise the likelihood of the :func:`training_chains` of texts with known labels.

        Each kind of chain counts as much as the others, however rare it is. Gradients come
        from the forward and backward sums over all chains at once.
        """
        known = training_chains(texts, labels)
        if not known:
            return self
        length = max(len(x) for x, _, _ in known)
        rows = np.zeros((len(known), length, FEATURES))
        there = np.zeros((len(known), length))
        truth = np.zeros((len(known), length), dtype=int)
        for i, (x, y, _) in enumerate(known):
            rows[i, :len(x)], truth[i, :len(x)], there[i, :len(x)] = x, y, 1
        kind = np.array([k for _, _, k in known])
        share = np.bincount(kind, minlength=3)
        worth = (1 / (3 * share))[kind] / there.sum(axis=1)
        actual = np.zeros((2, 2))
        np.add.at(actual, (truth[:, :-1], truth[:, 1:]), worth[:, None] * there[:, 1:])
        gains = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
        values = np.zeros(FEATURES + 4)
        for step in range(1, steps + 1):
            weights, changes = values[:FEATURES], values[FEATURES:].reshape(2, 2)
            score = np.stack([np.zeros(there.shape), rows @ weights], axis=2)
            ahead, behind = score.copy(), np.zeros(score.shape)
            for t in range(1, length):
                new = np.logaddexp.reduce(ahead[:, t - 1, :, None] + changes, axis=1) + score[:, t]
                ahead[:, t] = np.where(there[:, t, None] > 0, new, ahead[:, t - 1])
            for t in range(length - 2, -1, -1):
                new = np.logaddexp.reduce(changes + (score + behind)[:, t + 1, None, :], axis=2)
                behind[:, t] = np.where(there[:, t + 1, None] > 0, new, 0)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)
            on = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None])
            slope = np.einsum("it,itf->f", (truth - on) * there * worth[:, None], rows)
            pair = np.exp(ahead[:, :-1, :, None] + changes + (score + behind)[:, 1:, None, :]
                          - total[:, None, None, None]) * there[:, 1:, None, None]
            turn = actual - np.einsum("itab,i->ab", pair, worth)
            gain = np.concatenate([slope, turn.ravel()]) - decay * values
            gains = 0.9 * gains[0] + 0.1 * gain, 0.99 * gains[1] + 0.01 * gain ** 2
            values = values + rate * (gains[0] / (1 - 0.9 ** step)) / (
                np.sqrt(gains[1] / (1 - 0.99 ** step)) + 1e-8)
        return LineField(values[:FEATURES], values[FEATURES:].reshape(2, 2))


def text_stats(text: bytes, field: LineField) -> tuple:
    """The statistics of one text, in the order of ``STATS_TYPE``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    features, sizes = line_features(lines)
    content = sum(size for size, mark in zip(sizes, field.decode(features)) if mark)
    return (len(words), len(text.translate(None, NOT_COUNTED)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), content / len(words) if words else 0.0)


def fit_line_field(docs: DataFrame, verdicts: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", verdict_col: str = "quality",
                   most: int = TRAINING_DOCUMENTS) -> LineField:
    """Learn the line labeller from documents with a verdict of 1 (keep) or 0 (drop).

    At most ``most`` documents of any length are used, half of them from either verdict.
    Only the features of their lines reach the driver, from long texts those of a few
    stretches of lines.
    """
    marked = verdicts.select(F.col(id_col).alias("doc_id"),
                             F.col(verdict_col).cast("int").alias("verdict"))
    chosen = [sample_rows(marked.where(F.col("verdict") == v), "doc_id", most // 2)
              for v in (0, 1)]

    def features(texts: pa.Array) -> pa.Array:
        return pa.array([drawn_stretches(line_features(t.as_py().split(b"\n"))[0]).ravel().tolist()
                         for t in texts], pa.list_(pa.float64()))

    own = with_package(docs).where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("text"))
    rows = (own.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").repartition(8)
            .select("doc_id", "verdict", F.arrow_udf(features, "array<double>")("text")).collect())
    rows.sort(key=lambda r: r[0])
    return LineField().fit([np.array(r[2]).reshape(-1, FEATURES) for r in rows],
                           [r[1] for r in rows])


def quality_stats(text: Column, field: LineField) -> Column:
    """A struct column with the statistics of a text; see ``STATS_TYPE``."""
    def stats(texts: pa.Array) -> pa.Array:
        columns: Iterable = zip(*[text_stats(t.as_py(), field) for t in texts])
        kinds = [pa.int64()] * 5 + [pa.float64()]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "content_share"]
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(list(columns) or [[]] * 6, kinds)], names)

    return F.arrow_udf(stats, STATS_TYPE)(text_bytes(text))


def with_verdict(docs: DataFrame, field: LineField, text_col: str = "text",
                 min_words: int = MIN_WORDS, most_repeated: int = MOST_REPEATED_PERCENT,
                 min_content: float = MIN_CONTENT_SHARE, name: str = "rules") -> DataFrame:
    """``docs`` with a struct column ``name``: the statistics, ``base_failed`` and ``kept``.

    A document fails the base rules with under ``min_words`` words or with over
    ``most_repeated`` percent of its words in repeated windows. It is kept when it passes
    them and at least ``min_content`` of its words are in content lines. A null text
    counts as empty, so it fails.
    """
    out = with_package(docs).withColumn(name, quality_stats(F.col(text_col), field))
    failed = (F.col(f"{name}.n_words") < min_words) | (
        100 * F.col(f"{name}.n_repeat_words") > most_repeated * F.col(f"{name}.n_words"))
    kept = ~failed & (F.col(f"{name}.content_share") >= min_content)
    return out.withColumn(name, F.col(name).withField("base_failed", failed)
                          .withField("kept", kept))
