"""The skew-safe scans and patterns against brute force on random small inputs.

Inputs use few keys, coarse times with many ties, and bucket widths much smaller
than the data span, so rows cross many buckets and carries are exercised.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventide.functions.parse import bucket_of
from eventide.operators import patterns, scans

T0 = dt.datetime(2026, 3, 2)
TIES = ["topic_partition", "msg_offset"]
SCHEMA = ("k string, v string, t timestamp, topic_partition int, msg_offset bigint, "
          "x int")


def make_rows(seed: int, n: int = 80):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append((rng.choice(["a", "b", "hot", "hot", "hot"]), rng.choice("PQR"),
                     T0 + dt.timedelta(seconds=rng.randrange(0, 900)),
                     rng.randrange(0, 3), i, rng.randrange(-5, 50)))
    return rows


def order_key(r):
    return (r[2], r[3], r[4])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_running_and_previous(spark, seed):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    b = bucket_of("t", 60)
    r = scans.running(df, ["k"], ["t", *TIES], b,
                      {"n": ("count", F.lit(1)), "s": ("sum", F.col("x")),
                       "m": ("max", F.col("x"))})
    got = {(row.msg_offset): (row.n, row.s, row.m) for row in r.collect()}
    prev = scans.neighbour(df, ["k"], ["t", *TIES], b, ["msg_offset"], name="p")
    got_prev = {row.msg_offset: (row.p.msg_offset if row.p else None)
                for row in prev.collect()}
    nxt = scans.neighbour(df, ["k"], ["t", *TIES], b, ["msg_offset"], name="q",
                          following=True)
    got_next = {row.msg_offset: (row.q.msg_offset if row.q else None)
                for row in nxt.collect()}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=order_key)
        for i, row in enumerate(seq):
            upto = seq[: i + 1]
            assert got[row[4]] == (i + 1, sum(x[5] for x in upto), max(x[5] for x in upto))
            assert got_prev[row[4]] == (seq[i - 1][4] if i else None)
            assert got_next[row[4]] == (seq[i + 1][4] if i + 1 < len(seq) else None)


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_global_running_max_excludes_current(spark, seed):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    r = scans.running(df, [], ["t", *TIES], bucket_of("t", 45),
                      {"m": ("max", F.col("x"))}, inclusive=False)
    got = {row.msg_offset: row.m for row in r.collect()}
    seq = sorted(rows, key=order_key)
    for i, row in enumerate(seq):
        want = max((x[5] for x in seq[:i]), default=None)
        assert got[row[4]] == want


@pytest.mark.parametrize("seed", [7, 8])
def test_next_changed_matches_brute_force(spark, seed):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    hits = patterns.next_changed(df, ["k"], "t", TIES, "v", 30, bucket_seconds=20)
    got = sorted(r.msg_offset for r in hits.collect())
    want = []
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=order_key)
        for a, b in zip(seq, seq[1:]):
            if a[1] != b[1] and (b[2] - a[2]).total_seconds() < 30:
                want.append(b[4])
    assert got == sorted(want)


@pytest.mark.parametrize("seed", [9, 10])
def test_followed_by_matches_brute_force(spark, seed):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    starts, ends = df.where("v = 'P'"), df.where("v = 'Q'")
    m = patterns.followed_by(starts, ends, ["k"], "t", TIES, 40, ["x"], name="e")
    got = {r.msg_offset: (r.e.msg_offset if r.matched else None) for r in m.collect()}
    want = {}
    for s in (r for r in rows if r[1] == "P"):
        later = sorted((r for r in rows if r[0] == s[0] and r[1] == "Q"
                        and order_key(r) > order_key(s)), key=order_key)
        first = later[0] if later else None
        ok = first is not None and (first[2] - s[2]).total_seconds() < 40
        want[s[4]] = first[4] if ok else None
    assert got == want


@pytest.mark.parametrize("seed", [11, 12])
def test_chain_counts_and_triples_match_brute_force(spark, seed):
    rows = make_rows(seed, n=60)
    df = spark.createDataFrame(rows, SCHEMA)
    counts = patterns.followed_by_any_counts(df, ["k"], "t", TIES, 50)
    got = {r.msg_offset: r.match_count for r in counts.collect()}
    triples = patterns.followed_by_any(df, ["k"], "t", TIES, 50, ["x"])
    got_t = sorted((r.first.msg_offset, r.second.msg_offset, r.third.msg_offset)
                   for r in triples.collect())
    want, want_t = {}, []
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=order_key)
        for i, c in enumerate(seq):
            recent = [p for p in seq[:i] if (c[2] - p[2]).total_seconds() < 50]
            m = len(recent)
            if m >= 2:
                want[c[4]] = m * (m - 1) // 2
            for a_i, a in enumerate(recent):
                for b in recent[a_i + 1:]:
                    want_t.append((a[4], b[4], c[4]))
    assert got == want
    assert got_t == sorted(want_t)
    assert sum(got.values()) == len(got_t)


def test_adaptive_buckets_give_the_same_running_values(spark):
    rows = make_rows(13, n=120)
    df = spark.createDataFrame(rows, SCHEMA)
    split = scans.adaptive_bucket(df, ["k"], "t", 300, 7, hot_rows=30)
    assert split.select("k", "_bucket").distinct().count() > df.select("k").distinct().count()
    r = scans.running(split, ["k"], ["t", *TIES], F.col("_bucket"),
                      {"n": ("count", F.lit(1)), "s": ("sum", F.col("x"))})
    got = {row.msg_offset: (row.n, row.s) for row in r.collect()}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=order_key)
        for i, row in enumerate(seq):
            assert got[row[4]] == (i + 1, sum(x[5] for x in seq[: i + 1]))
