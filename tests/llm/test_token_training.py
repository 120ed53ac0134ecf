"""Phrases, fill-in-the-middle texts and token files against plain Python versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import packed_ids, token_files
from eventide.llm.collocations import collocations, phrase_counts
from eventide.llm.common import with_package
from eventide.llm.fill_middle import fill_middle, restored

WORDS = ["New", "york", "CITY", "of", "the", "über", "ñandú", "rain", "漢字", "a"]


@pytest.fixture(scope="module")
def rows():
    """Odd texts and long ones; some columns clash with names used inside."""
    rng = random.Random(11)
    marks = ["<P>", "x<S>\ny", "\n", "\n\n", "a\n", "no break", " \n a    b\t\n\x00c", "<|endoftext|> a"]
    ends = [" ", " ", " ", ", ", ".\n", "\t", "  ", "\r", "   "]
    long = ["".join(rng.choice(WORDS) + rng.choice(ends) for _ in range(400)) for _ in range(30)]
    texts = [None, "", " "] + marks + long + long[:3] + ["word " * 20_000, "z" * 30_000]
    return [(i, t, ["en", "de", None][i % 3], "w1", 5, 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_package(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, w1 string, f int, size int"))


def plain_collocations(rows, longest, least, absorbed, most):
    counts, words_of = {}, Counter()
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            words_of[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for at in range(len(words) - size + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[at:at + size])] += 1
    found = []
    for lang, f in counts.items():
        some = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in some.items():
            longer = [b for q, b in some.items() if len(q) > len(p) and any(
                q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * b >= absorbed * a for b in longer):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, left, right, words_of[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most])]
    return sorted(found)


@pytest.mark.parametrize("longest, most", [(3, 2000), (3, 7), (4, 2000), (2, 2000)])
def test_collocations_match_plain_counts(docs, rows, longest, most):
    found = sorted(tuple(r) for r in collocations(docs, longest=longest, most=most).collect())
    assert found == plain_collocations(rows, longest, 10, 50, most)


def test_collocations_of_an_empty_table(docs):
    assert collocations(docs.limit(0)).count() == 0


def test_counting_phrases_takes_little_disk(spark):
    """Nearly all windows of these texts differ, so none can be summed before they are sent on."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(30_000)]
    texts = [" ".join(rng.choices(words, k=1000)) for _ in range(300)]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string").coalesce(1)
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {f: f.stat().st_size for d in manager.localDirs() for f in Path(str(d)).rglob("shuffle_*.data")}

    before = shuffled()
    counts = phrase_counts(docs, 3, 10)
    assert [r.f for r in counts.collect() if r.size == 0] == [300_000]
    written = sum(size for f, size in shuffled().items() if f not in before)
    assert 0 < written < 5 * sum(map(len, texts))


def test_middles_are_cut_as_drawn_and_come_back(docs, rows):
    moved = docs.select("doc_id", fill_middle(F.col("text"), F.col("doc_id")).alias("m")).select(
        "doc_id", "m.*", restored(F.col("m.output"), F.col("m.form")).alias("back"))
    forms = set()
    for r in moved.collect():
        text = rows[r.doc_id][1] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = hashlib.sha256(f"7:{r.doc_id}".encode()).hexdigest()
        h1, h2, _, h4 = (int(h[i:i + 8], 16) for i in range(0, 32, 8))
        low, high = sorted(x % (len(lines) + 1) for x in (h1, h2))
        p, m, s = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
        wanted = (("plain", None, None, text) if not text or re.search("<[PSM]>", text) else
                  ("spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}") if h4 % 100 < 50 else
                  ("psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) == (
            len(lines), *wanted, text)
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_middles_stay_where_the_share_is_none(docs):
    moved = docs.select("text", fill_middle(F.col("text"), F.lit(None), percent=0).alias("m"))
    assert moved.where("m.form <> 'plain' OR m.output <> coalesce(text, '')").count() == 0
    assert moved.limit(0).count() == 0


@pytest.mark.parametrize("ids", [
    [], [7], [2**32 - 1, 0] * 3000, [5] * 9000, list(range(4096)), [1] * 4000 + [70_000] * 96 + [3]])
def test_packed_ids_come_back(ids):
    packed, index = packed_ids.pack(np.array(ids, np.uint32))
    assert packed_ids.unpack(packed, index, len(ids)).tolist() == ids
    assert len(index) == -(-len(ids) // packed_ids.BLOCK)


def test_few_large_ids_do_not_widen_a_block():
    ids = np.full(packed_ids.BLOCK, 9, np.uint32)
    ids[::3] += 1
    ids[[5, 77]] = 50_000
    packed, index = packed_ids.pack(ids)
    assert (index["width"][0], index["exceptions"][0]) == (1, 2)
    assert len(packed) == packed_ids.BLOCK // 8 + 2 * 6


@pytest.mark.parametrize("file_ids", [1 << 23, 50])
def test_token_files_hold_what_the_tokenizer_gives(spark, docs, rows, tmp_path, monkeypatch, file_ids):
    monkeypatch.setattr(token_files.TokenWriter, "file_ids", file_ids)
    monkeypatch.setattr(token_files, "BATCH_IDS", 5000)
    path = token_files.default_tokenizer_path()
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    twice = docs.unionByName(docs.where("doc_id = 12")).unionByName(
        docs.where("doc_id = 13").withColumn("doc_id", F.lit(None).cast("long")))
    token_files.write_tokens(twice, f"file://{tmp_path}/tokens", path)
    back = token_files.read_tokens(spark, f"file://{tmp_path}/tokens")
    found = sorted(back.collect(), key=lambda r: r.start)
    wanted, start = [], 0
    for i in [None, *sorted([12, *(r[0] for r in rows)])]:
        ids = known.encode(rows[13 if i is None else i][1] or "", add_special_tokens=False).ids + [2]
        wanted.append((i, start, ids))
        start += len(ids)
    assert [tuple(r) for r in found] == wanted


def test_token_files_of_an_empty_table(spark, docs, tmp_path):
    token_files.write_tokens(docs.limit(0), f"file://{tmp_path}/none", token_files.default_tokenizer_path())
    assert token_files.read_tokens(spark, f"file://{tmp_path}/none").count() == 0
