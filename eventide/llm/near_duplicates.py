"""Near duplicates by SimHash fingerprints, with pigeonring filtering of candidates.

A fingerprint has 64 bits; a bit is set when more than half of the document's word
shingles have it set in their hash. Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and linked documents form a group.

Candidates are found by the pigeonring principle. Cut the fingerprint into a ring of
``2 * max_bits + 1`` segments. If two fingerprints differ in at most ``max_bits`` bits,
then some segment starts a chain in which every run of the first L segments differs in
at most L * max_bits / segments bits. The budget of the first ``RUN`` segments is below
one bit, so the two fingerprints agree there: they meet in the bucket of that run's
value. The rest of the chain is checked before the full distance is.

Fingerprints are first reduced to the different ones, so exact copies never meet. A
bucket that still holds many different fingerprints is not compared pair by pair:
each of its fingerprints is listed under itself and its 64 one-bit neighbours instead.
Two fingerprints at most two bits apart share one of these, and no more than 65 share
any, so the links found are the same and no task gets a crowded bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import saved, text_bytes, with_package
from eventide.llm.graph import components

MAX_BITS = 2
SHINGLE_WORDS = 3
SEED = 42
CROWDED = 1024
#: Segments at the start of a chain whose budget is below one bit, for any ``max_bits``.
RUN = 2


def segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each ring segment."""
    edges = np.linspace(0, 64, 2 * max_bits + 2).round().astype(int)
    return [(int(a), int(b - a)) for a, b in zip(edges[:-1], edges[1:])]


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one text, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    hashed = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)],
                      dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashed), 8192):
        bits = np.unpackbits(hashed[i:i + 8192].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashed), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)``, the fingerprint as a signed long."""
    def of(texts: pa.Array) -> pa.Array:
        found = np.array([simhash(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return with_package(docs).select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.arrow_udf(of, "bigint")(text_bytes(text_col)).alias("fingerprint"))


def _segment(col: str, first: int, width: int):
    return F.shiftrightunsigned(F.col(col), first).bitwiseAND(F.lit((1 << width) - 1))


def _ring_buckets(prints: DataFrame, ring: list[tuple[int, int]]) -> DataFrame:
    """A row per fingerprint and chain start, bucketed by the start and the run's value."""
    starts = []
    for i in range(len(ring)):
        value = F.lit(0).cast("bigint")
        for k in range(RUN):
            first, width = ring[(i + k) % len(ring)]
            value = F.shiftleft(value, width).bitwiseOR(_segment("fingerprint", first, width))
        starts.append(value * F.lit(len(ring)) + F.lit(i))
    return prints.select(F.explode(F.array(*starts)).alias("bucket"), "fingerprint", "first_id")


def _link_run(values: np.ndarray, ids: np.ndarray, start: int, ring: list[tuple[int, int]],
              max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of one bucket; at most one per fingerprint."""
    differ = values[:, None] ^ values[None, :]
    near = np.ones(differ.shape, dtype=bool)
    spent = np.zeros(differ.shape, dtype=np.uint8)
    for length in range(RUN + 1, len(ring) + 1):
        first, width = ring[(start + length - 1) % len(ring)]
        spent += np.bitwise_count((differ >> np.uint64(first)) & np.uint64((1 << width) - 1))
        near &= spent <= length * max_bits // len(ring)
    near &= np.bitwise_count(differ) <= max_bits
    own = np.arange(len(values))
    label = own
    while True:
        lower = np.where(near, label[None, :], len(values)).min(axis=1)
        if (lower == label).all():
            moved = label != own
            return ids[moved], ids[label[moved]]
        label = lower


def _link_buckets(ring: list[tuple[int, int]], max_bits: int):
    """Links within the buckets of a partition whose rows are sorted by bucket."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, dtype=np.int64)] * 3
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = [np.concatenate([r, c.to_numpy(zero_copy_only=False)])
                        for r, c in zip(rest, batch.columns)]
            buckets, values, ids = rest
            edges = np.flatnonzero(np.diff(buckets)) + 1
            if batch is None:
                edges = np.append(edges, len(buckets))
            if not len(edges):
                continue
            begins = np.concatenate([[0], edges[:-1]])
            several = edges - begins > 1
            found = [_link_run(values[a:b].view(np.uint64), ids[a:b], int(buckets[a]) % len(ring),
                               ring, max_bits)
                     for a, b in zip(begins[several], edges[several])]
            rest = [c[edges[-1]:] for c in rest]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([f[k] for f in found] or [buckets[:0]]), pa.int64())
                 for k in (0, 1)], ["a", "b"])

    return links


def _link_crowded(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints of crowded buckets, through shared one-bit neighbours.

    At a distance of one bit the shared entry must be one of the fingerprints itself.
    """
    near = F.array(*[F.struct(F.col("fingerprint").bitwiseXOR(F.lit(mask)).alias("value"),
                              F.lit(mask == 0).alias("own"))
                     for mask in [0, *(1 << b for b in range(63)), -(1 << 63)]])
    hub = F.when(F.lit(max_bits > 1) | F.col("near.own"), F.col("first_id"))
    return (prints.select("first_id", F.explode(near).alias("near"))
            .groupBy("near.value").agg(F.min(hub).alias("b"), F.collect_set("first_id").alias("ids"))
            .where("b is not null and size(ids) > 1")
            .select(F.explode("ids").alias("a"), "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    crowded: int = CROWDED) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: the group of every document.

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest id in the group.
    ``max_bits`` is 1 or 2. A text shorter than a shingle is one shingle; null, empty and
    blank texts have fingerprint zero and are linked like any other. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    ring = segments(max_bits)
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    firsts = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                   "different_fingerprints")
    sides = _ring_buckets(firsts, ring)
    full = sides.groupBy("bucket").count().where(F.col("count") > crowded).select("bucket")
    links = (sides.join(full, "bucket", "left_anti").repartition("bucket")
             .sortWithinPartitions("bucket")
             .mapInArrow(_link_buckets(ring, max_bits), "a bigint, b bigint"))
    rest = sides.join(full, "bucket", "left_semi").select("fingerprint", "first_id").distinct()
    groups = components(links.union(_link_crowded(rest, max_bits)))
    named = firsts.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
