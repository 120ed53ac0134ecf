"""Mix sources to target weights in fixed-length blocks of words.

The words of a source, in a fixed order of its documents, are packed into blocks of
``block_words`` words. Output shards take a number of blocks from every source, drawn
from a multinomial over what the sources still have to give, so that each source ends at
its target. The k-th block that a source gives is found through a pseudorandom
permutation of its block indexes, a new one for each pass over the source. Block indexes
then join the documents whose words the blocks hold.

A mix names spans of documents, so it is small; ``mixed_texts`` cuts the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import saved, text_bytes, with_package
from eventide.operators.scans import running

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 128
SHARD_BLOCKS = 65_536
#: Shards drawn together by one task, and block slots made by one task.
GROUP_SHARDS = 1024
TASK_SLOTS = 100_000
SEED = 7


def count_words(text: Column) -> Column:
    """Number of white-space separated words."""
    def sizes(texts: pa.Array) -> pa.Array:
        return pa.array([len(t.as_py().split()) for t in texts], pa.int64())

    return F.arrow_udf(sizes, "bigint")(text)


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float,
              most_repeats: float = MOST_REPEATS) -> list[float]:
    """Targets in proportion to the weights, none above ``most_repeats`` times its size.

    What a full source cannot take goes to the others by weight, until none is above.
    """
    targets = [0.0] * len(sizes)
    open_sources = [i for i, size in enumerate(sizes) if size > 0]
    left = float(total)
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if weights[i] * unit > most_repeats * sizes[i]]
        for i in full or open_sources:
            targets[i] = float(most_repeats * sizes[i]) if full else weights[i] * unit
            left -= targets[i]
        open_sources = [i for i in open_sources if i not in set(full)] if full else []
    return targets


def draw_shards(quotas: Sequence[int], shard_blocks: int, seed: int) -> list[tuple[int, int, int, int]]:
    """``(shard, source, first, blocks)``: blocks that each shard takes from each source.

    ``first`` counts the blocks that earlier shards took. The counts of a shard are
    multinomial over the blocks still to give; what a source cannot give is drawn again.
    """
    rng = np.random.default_rng(seed)
    left = np.array(quotas, dtype=np.int64)
    given = np.zeros_like(left)
    rows, shard = [], 0
    while left.sum():
        missing, counts = min(shard_blocks, int(left.sum())), np.zeros_like(left)
        while missing:
            chances = (left - counts) / (left - counts).sum()
            counts = np.minimum(counts + rng.multinomial(missing, chances), left)
            missing = min(shard_blocks, int(left.sum())) - int(counts.sum())
        rows += [(shard, int(s), int(given[s]), int(counts[s])) for s in np.flatnonzero(counts)]
        left, given, shard = left - counts, given + counts, shard + 1
    return rows


def draws_of_groups(groups: Iterator[pa.RecordBatch], shard_blocks: int, seed: int
                    ) -> Iterator[pa.RecordBatch]:
    """Divide the blocks of each group of shards among its shards."""
    for batch in groups:
        for group, sources, firsts, counts in zip(*(c.to_pylist() for c in batch.columns)):
            rows = [(group * GROUP_SHARDS + shard, sources[i], firsts[i] + first, count)
                    for shard, i, first, count in draw_shards(counts, shard_blocks, seed + 1 + group)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                ["shard", "number", "first", "count"])


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of ``0 .. size - 1``, another one for every key.

    A four-round Feistel network permutes the next power of four; results outside the
    range go through it again until they fall inside.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2)
    half = half.astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, m, k, x = half[todo], mask[todo], key[todo].astype(np.uint64), out[todo]
        left, right = x >> h, x & m
        for step in range(4):
            mixed = (right + k + np.uint64(step + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float,
                   most_repeats: float) -> list[tuple]:
    """``(number, source, size, target)`` per source, by code point with null last.

    The list has one row per source and is held by the driver.
    """
    rows = sizes.groupBy("source").agg(F.sum("size")).collect()
    rows = sorted(rows, key=lambda r: (r[0] is None, (r[0] or "").encode()))
    counts = [int(r[1]) for r in rows]
    targets = share_out(counts, [weights[i % len(weights)] for i in range(len(rows))],
                        total_share * sum(counts), most_repeats)
    return [(i, r[0], n, t) for i, (r, n, t) in enumerate(zip(rows, counts, targets))]


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", weights: Sequence[float] = WEIGHTS,
        total_share: float = TOTAL_SHARE, most_repeats: int = MOST_REPEATS,
        block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
        seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the spans that the mix takes.

    The first table has ``doc_id, size, source_size, target``, one row per row of
    ``docs``. The second has one row per document and block taken: ``shard``, ``number`` (of the source), ``slot``
    (place of the block in its source's sequence), ``offset`` (place of the span in the
    block), ``doc_id``, ``first_word`` and ``words``. The sources' weights repeat in their order, null being the last source.
    Null and empty texts have size 0 and are never taken. Equal input gives equal
    output. Other columns are ignored; empty tables give empty results.
    """
    spark = docs.sparkSession
    sizes = saved(with_package(docs).select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        count_words(text_bytes(text_col)).alias("size")), "document_sizes")
    sources = source_targets(sizes, weights, total_share, most_repeats)
    named = spark.createDataFrame(
        sources, "number int, source string, source_size bigint, target double")
    sized = sizes.join(named, sizes.source.eqNullSafe(named.source)).select(
        "doc_id", "number", "size", "source_size", "target")

    spread = max(1, sizes.count() // 1_000)
    order = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 40))
    placed = running(
        sized.where("size > 0").select("number", "doc_id", "size", order.alias("place")),
        ["number"], ["place", "doc_id"], F.floor(F.col("place") * F.lit(spread) / F.lit(1 << 40)),
        {"start": ("sum", F.col("size"))}, inclusive=False).fillna(0, ["start"])
    first = F.floor(F.col("start") / F.lit(block_words))
    last = F.floor((F.col("start") + F.col("size") - 1) / F.lit(block_words))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    packed = placed.select("*", F.explode(F.sequence(first, last)).alias("block")).select(
        "number", "block", "doc_id", (begin - F.col("start")).alias("first_word"),
        (begin - F.col("block") * block_words).alias("offset"), (end - begin).alias("words"))

    blocks = [-(-n // block_words) for _, _, n, _ in sources]
    passes = [int(t // n) if n else 0 for _, _, n, t in sources]
    rest = [int(round(t - p * n)) for p, (_, _, n, t) in zip(passes, sources)]
    quotas = [p * b + -(-r // block_words) for p, b, r in zip(passes, blocks, rest)]
    groups: dict[int, tuple[list, list, list]] = {}
    for group, source, first_block, count in draw_shards(quotas, shard_blocks * GROUP_SHARDS, seed):
        for values, value in zip(groups.setdefault(group, ([], [], [])), (source, first_block, count)):
            values.append(value)
    shards = spark.createDataFrame(
        [(g, *lists) for g, lists in groups.items()],
        "group bigint, sources array<int>, firsts array<bigint>, counts array<bigint>")
    quota_of = spark.createDataFrame(
        [(i, blocks[i], quotas[i], rest[i] % block_words or block_words) for i in range(len(sources))],
        "number int, blocks bigint, quota bigint, last_words bigint")
    drawn = shards.repartition(len(groups) or 1, "group").mapInArrow(
        lambda batches: draws_of_groups(batches, shard_blocks, seed),
        "shard bigint, number int, first bigint, count bigint").join(quota_of, "number")

    def taken_block(slot: pa.Array, size: pa.Array, source: pa.Array) -> pa.Array:
        k, n, s = (a.to_numpy(zero_copy_only=False).astype(np.int64) for a in (slot, size, source))
        key = (s * 1_000_003 + k // n) * 1_000_033 + seed
        return pa.array(permute(k % n, n, key))

    # A shard may take many blocks of one source, so its slots are dealt in stretches.
    stretch = F.explode(F.sequence("first", F.expr("first + count - 1"), F.lit(TASK_SLOTS // 16)))
    end = F.least(F.col("from") + TASK_SLOTS // 16, F.col("first") + F.col("count")) - 1
    slots = (drawn.select("*", stretch.alias("from"))
             .repartition(1 + sum(quotas) // TASK_SLOTS, "shard", "number", "from")
             .select("*", F.explode(F.sequence("from", end)).alias("slot"))
             .select("shard", "number", "slot",
                     F.arrow_udf(taken_block, "bigint")("slot", "blocks", "number").alias("block"),
                     F.when(F.col("slot") == F.col("quota") - 1, F.col("last_words"))
                     .otherwise(F.lit(block_words)).alias("room")))
    # Slots come from few rows, which would pass for a table small enough to broadcast.
    spans = packed.join(slots.hint("merge"), ["number", "block"]).select(
        "shard", "number", "slot", "offset", "doc_id", "first_word",
        F.least("words", F.col("room") - F.col("offset")).alias("words")).where("words > 0")
    return sized.select("doc_id", "size", "source_size", "target"), spans


def mixed_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The mixed documents: ``docs`` with one row, and the text taken, per span.

    Rows come out shard by shard and block by block, the spans of a block in their order, so
    what is written is the mix as a reader should see it. ``docs`` needs columns ``doc_id``
    (unique) and ``text``; its other columns are repeated.
    """
    def cut(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        found = []
        for text, spans_of in zip(texts, wanted):
            body = (text.as_py() or "").encode()
            words = np.frombuffer(body, dtype=np.uint8)
            blank = (words == 32) | ((words >= 9) & (words <= 13))
            starts = np.flatnonzero(~blank & np.append(True, blank[:-1]))
            ends = np.flatnonzero(~blank & np.append(blank[1:], True)) + 1
            found.append([body[starts[s["first_word"]]:ends[s["first_word"] + s["words"] - 1]].decode()
                          for s in spans_of.as_py()])
        return pa.array(found, pa.list_(pa.string()))

    taken = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("shard", "slot", "offset", "number", "first_word", "words")))
        .alias("_spans"))
    pieces = F.arrow_udf(cut, "array<string>")("text", "_spans")
    place = ["_span.shard", "_span.number", "_span.slot", "_span.offset"]
    return (with_package(docs).join(taken, "doc_id")
            .withColumn("_texts", pieces).withColumn("_piece", F.explode(F.arrays_zip("_texts", "_spans")))
            .withColumns({"text": F.col("_piece._texts"), "_span": F.col("_piece._spans")})
            .repartitionByRange(*place).sortWithinPartitions(*place).select(*docs.columns))
