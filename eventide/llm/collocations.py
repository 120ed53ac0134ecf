"""Collocations: phrases whose words stand together far more often than chance.

Counting runs from the longest phrases down. Every word begins one window of the longest
length, padded where its piece of text ends, and only these windows are counted. Summed
over their last words, one after another, they give the counts of all shorter phrases: a
phrase occurs exactly where a window begins with it.

Most windows occur once, and each repeats words of its neighbours. So that they take little
more room than the text on their way to be summed, tasks count the windows of a stretch of
text and send them in order, many to a row.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import saved, text_bytes, with_package

#: Lower-cases A-Z and makes every end of a piece a full stop.
PLAIN = bytes.maketrans(b",;:!?\n\v\f\r", b"." * 9)
#: Bytes of text whose windows a task counts together.
COUNTED_TOGETHER = 4 << 20
#: Candidates ranked together before the last ranking of a language.
RANKED_TOGETHER = 500_000


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts joined by language, about ``COUNTED_TOGETHER`` bytes at a time; long ones are cut between pieces."""
    waiting, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            text = text.as_py().lower().translate(PLAIN)
            while len(text) > COUNTED_TOGETHER and (end := text.find(b".", COUNTED_TOGETHER)) >= 0:
                yield lang, text[:end]
                text = text[end:]
            waiting.setdefault(lang, []).append(text)
            size += len(text)
            if size > COUNTED_TOGETHER:
                yield from ((k, b".".join(v)) for k, v in waiting.items())
                waiting, size = {}, 0
    yield from ((k, b".".join(v)) for k, v in waiting.items())


def counted_windows(text: bytes, longest: int) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """The different words of a text, its different windows as places in them, and how often each occurs.

    Place 0 holds the empty word, which pads windows.
    """
    found = [b".", *text.replace(b".", b" . ").split(), *[b"."] * longest]
    found = pa.array(found, pa.binary()).dictionary_encode()
    places = found.indices.to_numpy()
    words = pa.concat_arrays([pa.array([b""], pa.binary()), found.dictionary[1:]])
    begins = np.flatnonzero(places)
    columns = [places[begins]]
    for k in range(1, longest):
        columns.append(np.where(columns[-1] > 0, places[begins + k], 0))
    key, values = columns[0].astype(np.int64), len(words)
    for column in columns[1:]:
        if values * len(words) >= 1 << 63:
            different, key = np.unique(key, return_inverse=True)
            values = len(different)
        key, values = key * len(words) + column, values * len(words)
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return words, [c[first] for c in columns], counts


def packed_windows(batches: Iterator[pa.RecordBatch], longest: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Rows of many windows each, one to a line, with their counts.

    Windows with the same first two words share a part.
    """
    for lang, text in stretches(batches):
        words, columns, counts = counted_windows(text, longest)
        if not len(counts):
            continue
        sums = np.fromiter(map(zlib.crc32, words.to_pylist()), np.uint64, len(words))
        part = sum(sums[c] * np.uint64(k) for c, k in zip(columns, (0x9E3779B1, 1)))
        part = (part % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        lines = pc.binary_join_element_wise(*(words.take(pa.array(c[order])) for c in columns), b" ")
        used, begins = np.unique(part[order], return_index=True)
        ends = pa.array(np.append(begins, len(order)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array([lang] * len(used), pa.string()),
             pc.binary_join(pa.ListArray.from_arrays(ends, lines), b"\n"),
             pa.ListArray.from_arrays(ends, pa.array(counts[order].astype(np.int64)))],
            names=["part", "lang", "phrases", "counts"])


def windows(docs: DataFrame, longest: int) -> DataFrame:
    """Windows of ``longest`` words with their counts ``f`` in stretches of text, dealt out by ``part``.

    A window that reaches past the end of its piece is padded with empty words.
    """
    parts = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = with_package(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                                     text_bytes("text").alias("text")))
    packed = texts.mapInArrow(functools.partial(packed_windows, longest=longest, parts=parts),
                              "part int, lang string, phrases binary, counts array<bigint>")
    lines = F.split(F.col("phrases").cast("string"), "\n")
    return packed.repartition("part").select(
        "part", "lang", F.inline(F.arrays_zip(lines, "counts")).alias("phrase", "f"))


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """How often each phrase of 1 to ``longest`` words occurs, if ``least`` times or more.

    A row without a phrase (``size`` 0) holds the number of words of its language.
    """
    counts = windows(docs, longest).withColumn("size", F.lit(longest))
    keys = ["lang", "size", "phrase"]
    for size in range(longest, 0, -1):
        # Phrases of two words or more have all their windows in one part.
        part = ["part"] if size > 1 else []
        counts = counts.groupBy(*part, *keys).agg(F.sum("f").alias("f"))
        same = F.struct("size", "phrase")
        shorter = F.struct(F.lit(size - 1).alias("size"),
                           F.substring_index("phrase", " ", size - 1).alias("phrase"))
        frequent = (F.col("f") >= least) & ~F.endswith("phrase", F.lit(" "))
        counts = counts.select(*part, "lang", "f", F.inline(
            F.when(F.col("size") > size, F.array(same)).when(frequent, F.array(same, shorter))
            .otherwise(F.array(shorter))))
    return counts.groupBy(*keys).agg(F.sum("f").alias("f"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, absorbed_percent: int = 50,
                 most: int = 2000) -> DataFrame:
    """The ``most`` highest-scoring phrases of 2 to ``longest`` words of each language.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the two parts of its
    weakest cut do, ``n`` the number of words of the language and ``score``
    ``floor(1000000 * a * a / (l * r))`` for that cut. A phrase that makes up little more than
    a longer one (``absorbed_percent`` of its occurrences or more lie in that one) is left out.
    Ties go to the more frequent phrase, then to the first in byte order.

    Only A-Z are lower-cased. Null and empty texts have no words, a null language is
    ``und``, and a repeated row counts again. An empty table gives no rows. Arithmetic is exact
    while phrases occur fewer than 10^16 times.
    """
    counts = saved(phrase_counts(docs.select("lang", "text"), longest, least), "phrase_counts")
    phrases = counts.where("size > 0")
    candidates = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))

    def stretch(begin, size):
        return F.array_join(F.slice("words", begin, size), " ")

    k = F.col("k")
    cuts = (candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", F.col("f").alias("a"), "k", stretch(1, k).alias("first"),
                    stretch(k + 1, F.col("size") - k).alias("rest")))
    lefts = phrases.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rights = phrases.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    exact = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in "alr"}
    score = F.expr(f"({exact['a']} * {exact['a']} * 1000000BD) DIV ({exact['l']} * {exact['r']})")
    scored = (cuts.join(lefts, ["lang", "first"]).join(rights, ["lang", "rest"])
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    inner = F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), "
        "b -> array_join(slice(words, b, s), ' '))))"))
    longer = (candidates.where("size > 2").select("lang", inner.alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return (top_ranked(saved(kept, "collocations"), most).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def top_ranked(kept: DataFrame, most: int) -> DataFrame:
    """The best ``most`` phrases of each language with their rank.

    A language is ranked in parts first, as many as keep each part bounded, and then among
    the best of the parts.
    """
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = kept.count() // RANKED_TOGETHER + 1
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    leading = (kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best)))
               .where(F.col("place") <= most))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint")
    return leading.withColumn("rank", rank).where(F.col("rank") <= most).drop("place")
