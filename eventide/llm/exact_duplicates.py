"""Exact duplicates by an extendible-hash index kept as files in the shared folder.

Texts are equal when identical after lower-casing A-Z. The index is built in steps:

1. Every text gets a 64-bit key and a SHA-256 digest; these small rows are written once.
2. A directory is grown over the leading key bits: it starts as one bucket, and every
   bucket with too many keys is split on its next bit, doubling the directory when the
   bucket already uses all of the directory's bits. A bucket is thus a range of keys.
3. Map tasks fold the copies they see into one entry per text, so a text that makes up
   a large share of the table sends a handful of entries instead of all its copies.
4. Each bucket has one owner task. It reads its entries in key order and chains the
   different texts of one key, comparing whole texts byte by byte. One index row per
   different text is written: who stays, and how many copies there are.
5. Documents look their text up by key and digest. That join has no ordering or
   grouping above it, so adaptive execution can split a key that many documents share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import saved, text_bytes, with_package

BUCKET_KEYS = 512
MOST_BUCKETS = 1 << 16
#: Different texts that a task holds to fold copies into, and entries it sends at a time.
HELD_BYTES = 32 << 20
ENTRY_ROWS = 1_000


def signed_key(text: bytes) -> int:
    """The 64-bit key of a lower-cased text, as a signed long."""
    key = xxhash.xxh64_intdigest(text)
    return key - (1 << 64) if key >> 63 else key


PRINT_TYPE = "struct<key: bigint, digest: binary>"


def fingerprint(texts: pa.Array) -> pa.Array:
    """Key and digest of each lower-cased text."""
    keys, digests = [], []
    for text in texts:
        lowered = text.as_py().lower()
        keys.append(signed_key(lowered))
        digests.append(hashlib.sha256(lowered).digest())
    return pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(digests, pa.binary())],
                                      ["key", "digest"])


def grow_directory(prefix_counts: dict[int, int], bits: int, capacity: int) -> np.ndarray:
    """First key prefix of each bucket, for buckets of at most ``capacity`` keys.

    ``prefix_counts`` holds the number of keys by their leading ``bits`` bits. A bucket
    is split on its next bit while it is overfull; one that is a single prefix stays.
    """
    totals = np.zeros((1 << bits) + 1, dtype=np.int64)
    for prefix, count in prefix_counts.items():
        totals[prefix + 1] = count
    totals = np.cumsum(totals)
    starts, pending = [], [(0, 1 << bits)]
    while pending:
        low, high = pending.pop()
        if totals[high] - totals[low] > capacity and high - low > 1:
            middle = (low + high) // 2
            pending += [(middle, high), (low, middle)]
        else:
            starts.append(low)
    return np.array(starts, dtype=np.int64)


def key_prefix(key: str, bits: int):
    """The leading bits of the key, in unsigned order."""
    return F.shiftrightunsigned(F.col(key), 64 - bits)


def entries(bits: int, starts: np.ndarray):
    """Fold the documents of a task into one entry per different text.

    Texts are held until they fill ``HELD_BYTES``, so a text with many copies leaves a task
    a few times at most, however many rows hold it.
    """
    def packed(seen: dict[bytes, list[int]]) -> Iterator[pa.RecordBatch]:
        keys = np.array([signed_key(t) for t in seen], dtype=np.int64)
        prefixes = (keys.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
        buckets = np.searchsorted(starts, prefixes, side="right") - 1
        texts, kept = list(seen), list(seen.values())
        for at in range(0, len(texts), ENTRY_ROWS):
            some = slice(at, at + ENTRY_ROWS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets[some], pa.int64()), pa.array(keys[some]),
                 pa.array(texts[some], pa.binary()), pa.array([e[0] for e in kept[some]], pa.int64()),
                 pa.array([e[1] for e in kept[some]], pa.int64())],
                ["bucket", "key", "text", "keep_id", "copies"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, list[int]] = {}
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                body = text.as_py().lower()
                entry = seen.get(body)
                if entry is None:
                    entry = seen[body] = [doc_id, 0]
                    held += len(body)
                entry[0] = max(entry[0], doc_id)
                entry[1] += 1
            if held > HELD_BYTES:
                yield from packed(seen)
                seen, held = {}, 0
        yield from packed(seen)
    return fold


def own_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the texts of each key; entries arrive in bucket and key order."""
    current, chain = None, []
    done: list[tuple] = []

    def close() -> None:
        for place, (text, keep_id, copies) in enumerate(chain):
            done.append((*current, place, hashlib.sha256(text).digest(), keep_id, copies))

    def flush() -> pa.RecordBatch:
        names = ["bucket", "key", "place", "digest", "keep_id", "copies"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64()]
        columns = list(zip(*done)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for batch in batches:
        bucket, key, text, keep_id, copies = batch.columns
        for b, k, t, keep, n in zip(bucket.to_pylist(), key.to_pylist(), text,
                                    keep_id.to_pylist(), copies.to_pylist()):
            if (b, k) != current:
                close()
                current, chain = (b, k), []
            body = t.as_py()
            for link in chain:
                if link[0] == body:
                    link[1] = max(link[1], keep)
                    link[2] += n
                    break
            else:
                chain.append([body, keep, n])
        yield flush()
        done.clear()
    close()
    yield flush()


def build_index(docs: DataFrame, prints: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """The index over ``docs`` (doc_id, text bytes); ``prints`` holds their keys.

    A bucket holds ``bucket_keys`` keys, or more once the directory has
    ``MOST_BUCKETS`` buckets, so that the directory stays small at any table size.
    """
    keys = prints.select("key").distinct()
    total = keys.count()
    capacity = max(bucket_keys, total // MOST_BUCKETS)
    bits = min(20, max(1, int(total // capacity).bit_length() + 3))
    counts = {r[0]: r[1] for r in keys.groupBy(key_prefix("key", bits).alias("prefix"))
              .count().collect()}
    starts = grow_directory(counts, bits, capacity)
    inserted = docs.mapInArrow(
        entries(bits, starts),
        "bucket bigint, key bigint, text binary, keep_id bigint, copies bigint")
    owned = inserted.repartition("bucket").sortWithinPartitions("bucket", "key").mapInArrow(
        own_buckets, "bucket bigint, key bigint, place int, digest binary, keep_id bigint, "
                     "copies bigint")
    return saved(owned, "text_index")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which copy of its text stays.

    Returns ``doc_id``, ``keep_id`` (largest id among equal texts), ``group_size``,
    ``kept`` and ``text_sha256`` (hex, of the lower-cased text). Null texts equal empty
    ones. Rows that repeat an id count as copies of each other. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    own = with_package(docs).select(F.col(id_col).cast("bigint").alias("doc_id"),
                                    text_bytes(text_col).alias("text"))
    prints = saved(own.select("doc_id", F.arrow_udf(fingerprint, PRINT_TYPE)("text").alias("print"))
                   .select("doc_id", "print.*"), "text_keys")
    index = build_index(own, prints).select("key", "digest", "keep_id", "copies")
    return prints.join(index, ["key", "digest"], "left").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
