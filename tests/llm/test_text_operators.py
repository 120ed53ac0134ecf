"""The text operators against brute force, round trips and held-out labels.

All texts are made up for these tests.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from eventide.llm import byte_pairs, language, mixing, quality_classifier, quality_rules
from eventide.llm.exact_duplicates import exact_duplicates, grow_directory
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.personal_data import PATTERNS, personal_data
from eventide.llm.url_filter import UrlRules
from eventide.llm.web_archive import derive, derive_records

WORDS = ["stone", "river", "Über", "ñandú", "walks", "slow", "light", "under", "bread", "!!"]
SCHEMA = "doc_id long, text string, lang string, source string, key string, size int, number int"


@pytest.fixture(scope="module")
def rows():
    """Odd texts, copies and near copies; some columns clash with names used inside."""
    rng = random.Random(3)
    long = [" ".join(rng.choices(WORDS, k=300)) for _ in range(12)]
    texts = [None, "", " \n\t", "a", "A", "x" * 5000, "12 " * 2000, " é 漢字"]
    texts += long + long[:4] + [long[0].upper(), long[1].lower()] + [t + " end" for t in long]
    return [(i, t, "en" if i % 2 else None, [None, "a", "b"][i % 3], "k", 1, 2)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def lowered(text):
    return (text or "").encode().lower()


def test_exact_duplicates_match_a_dictionary(docs, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(lowered(text), []).append(i)
    wanted = {i: (max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest())
              for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_duplicates(docs).collect()} == wanted
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_directory_splits_only_overfull_buckets():
    assert grow_directory({0: 3, 1: 3, 6: 1}, 3, 4).tolist() == [0, 1, 2, 4]
    assert grow_directory({5: 100}, 3, 4).tolist() == [0, 4, 5, 6]


def brute_groups(rows, max_bits):
    prints = {}
    for i, text, *_ in rows:
        words = lowered(text).split()
        shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashed = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64)
                        if 2 * sum(h >> b & 1 for h in hashed) > len(hashed)) if hashed else 0
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= max_bits)
    return {i: (f"{prints[i]:016x}", group[i]) for i in prints}


@pytest.mark.parametrize("crowded", [1024, 1])
def test_near_duplicates_match_all_pairs(docs, rows, crowded):
    found = {r[0]: (r[1], r[2]) for r in near_duplicates(docs, crowded=crowded).collect()}
    assert found == brute_groups(rows, 2)


def test_tokens_equal_the_tokenizer_library(spark, docs, rows):
    path = byte_pairs.default_ranks_path()
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=byte_pairs.load_ranks(path))
    ranks = byte_pairs.SharedRanks(spark, path)
    coded = docs.select("doc_id", byte_pairs.encode(F.col("text"), ranks).alias("ids"))
    for i, ids, back in coded.select("*", byte_pairs.decode(F.col("ids"), ranks)).collect():
        text = rows[i][1] or ""
        assert ids == known.encode_ordinary(text)
        assert bytes(back) == text.encode()


def test_tokens_of_white_space_do_not_depend_on_earlier_texts():
    path = os.path.join(os.path.dirname(byte_pairs.default_ranks_path()), "byte_bpe_50k.tiktoken")
    ranks = byte_pairs.load_ranks(path)
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=ranks)
    encoder = byte_pairs.Encoder(ranks)
    for text in ("x \u00a0 y", "a \u00a0 \u00a0 b"):
        assert encoder.encode(pa.array([text])).to_pylist() == [known.encode_ordinary(text)]


def test_mix_reaches_targets_and_repeats_itself(docs, rows):
    sizes, spans = mixing.mix(docs, block_words=64)
    found = {r.doc_id: r for r in sizes.collect()}
    assert {i: len((t or "").split()) for i, t, *_ in rows if t != " é 漢字"}.items() <= {
        i: r.size for i, r in found.items()}.items()
    taken = dict(spans.groupBy("doc_id").agg(F.sum("words")).collect())
    for source in (None, "a", "b"):
        own = [i for i, r in enumerate(rows) if r[3] == source]
        assert abs(sum(taken.get(i, 0) for i in own) - found[own[0]].target) <= 64
        assert all(taken.get(i, 0) <= 2 * found[i].size for i in own)
    again = mixing.mix(docs, block_words=64)[1]
    assert spans.exceptAll(again).count() == 0
    cut = mixing.mixed_texts(docs, spans)
    total = cut.select(F.sum(mixing.count_words(F.col("text").cast("binary")))).first()[0]
    assert total == sum(taken.values())


def test_permutation_hits_every_index_once():
    for n in (1, 2, 5, 64, 1000):
        got = mixing.permute(np.arange(n), np.full(n, n), np.full(n, 9))
        assert sorted(got.tolist()) == list(range(n))


def test_rule_statistics_match_plain_counts(docs, rows):
    judged = quality_rules.with_verdict(docs, quality_rules.LineField()).select("doc_id", "rules.*")
    for r in judged.collect():
        text = rows[r.doc_id][1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {w for w in windows if windows.count(w) > 1} if len(windows) < 400 else set(windows[:1])
        covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(covered))


def test_line_field_learns_and_decodes_the_best_path():
    rng = np.random.default_rng(1)
    labels = [0, 1] * 40
    texts = [np.c_[np.ones(6), rng.normal(2 * y - 1, 1, 6), np.zeros((6, 8))] for y in labels]
    field = quality_rules.LineField().fit(texts, labels)
    assert np.mean([np.mean(field.decode(x)) > 0.5 for x in texts] == np.array(labels, bool)) > 0.95

    def worth(x, path):
        turns = sum(field.changes[a, b] for a, b in zip(path, path[1:]))
        return turns + sum((x @ field.weights)[i] for i, y in enumerate(path) if y)
    every = [[n >> k & 1 for k in range(6)] for n in range(64)]
    for x in texts[:5]:
        assert worth(x, field.decode(x)) == pytest.approx(max(worth(x, p) for p in every))


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(4)
    sets = {"en": "the of and with river stone", "de": "der und nicht mit fluss stein"}
    made = [(i, " ".join(rng.choices(sets[lang].split(), k=30)) + (" ### $$$" if i % 4 > 1 else ""),
             lang, int(i % 4 < 2)) for i in range(200) for lang in [list(sets)[i % 2]]]
    table = spark.createDataFrame(made + [(900, None, None, None), (901, "123", None, None)],
                                  "doc_id long, text string, lang string, quality int")
    model = language.fit_languages(table.where("doc_id < 100"))
    best = quality_classifier.fit_quality(table.where("doc_id < 100"), table.drop("text"))
    got = table.where("doc_id >= 100").select(
        "doc_id", "lang", "quality", language.predict_language(F.col("text"), model)["lang"],
        quality_classifier.quality_score(F.col("text"), best)).collect()
    assert all(r[1] == r[3] and (r[4] >= 0.3) == bool(r[2]) for r in got if r[0] < 900)
    assert [r[3] for r in got if r[0] >= 900] == ["und", "und"]


def test_training_learns_from_long_texts_only(spark):
    """Texts of over 20,000 characters, made up for this test."""
    rng = random.Random(8)
    kinds = [("en", ["the", "house", "which", "with", "thought"], 1),
             ("de", ["das", "zwischen", "über", "nicht", "schön"], 0)]
    texts = [(2 * i + q, "\n".join(" ".join(rng.choices(words, k=9)) + ("." if q else " $$ ## 77 !!")
                                   for _ in range(900)), lang, q)
             for i in range(8) for lang, words, q in kinds]
    assert min(len(t[1]) for t in texts) > 20_000
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, quality int")
    labels = docs.select("doc_id", "quality")
    docs = docs.drop("quality")
    languages = language.fit_languages(docs)
    assert languages.languages == ["de", "en"]
    model = quality_classifier.fit_quality(docs, labels)
    field = quality_rules.fit_line_field(docs, labels)
    for _, text, lang, q in texts:
        assert languages.languages[languages.score([text.encode()])[0].argmax()] == lang
        assert (model.score(text.encode()) > 0.5) == bool(q)
        assert quality_rules.text_stats(text.encode(), field)[-1] == q
    places = np.arange(0, 1 << quality_classifier.BITS, 3)
    for some in (places, places[:5], places[:0]):
        assert quality_classifier.unpacked(quality_classifier.packed(some)).tolist() == some.tolist()


def test_personal_data_matches_the_plain_patterns(spark):
    rng = random.Random(5)
    parts = list("ab1.2@-+ ()é\n") + ["a@b.co", "+1 (729) 555-7725", "4111111111111111", "10.0.0.1"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(400)] + ["", "1" * 5000]
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+){3}"}
    assert set(plain) < set(PATTERNS)
    for r in found.collect():
        wanted = [f"{k}:{m.start()}:{m.end()}" for k, p in plain.items()
                  for m in re.finditer(p, texts[r.doc_id])
                  if k == "email" or all(int(n) <= 255 for n in m[0].split("."))]
        spans = [s for s in r.base_spans.split(",") if s.split(":")[0] in plain]
        assert spans == wanted


def test_contexts_of_seeds_bring_up_identifiers_in_other_layouts(spark):
    """All numbers and addresses are made up for this test."""
    seeds = [f"Please call +1 (017) 555-77{n} soon." for n in range(10, 18)]
    seeds += [f"Our host 10.0.0.{n} is up." for n in range(6)] + [
        f"Please write to a{n}@b.example.org soon." for n in range(6)]
    planted = [("call 555-1234", "phone"), ("Do call 030 1234567 at 5", "phone"),
               ("call (020) 7946 0958, 06 12 34 56 78", "phone"), ("a host fe80::1:2 fell", "ip"),
               ("write to jane@localhost now", "email"), ("write to jo [at] b.org now", "email"),
               ("call 10.0.0.9 030 7654321", "phone"),
               ("invoice 20301234 is due", None), ("host 555-1299", None), ("call AB12345678", None)]
    texts = seeds + [t for t, _ in planted]
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    more = {}
    for r in found.collect():
        base = [s.split(":")[0] for s in r.base_spans.split(",")]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [
            base.count(k) for k in ("email", "ip", "card", "phone")]
        spans = set(r.spans.split(",")) - set(r.base_spans.split(","))
        more[texts[r.doc_id]] = sorted((k, texts[r.doc_id][int(a):int(b)]) for k, a, b in (
            s.split(":") for s in spans if s))
    assert not any(more[t] for t in seeds)
    wanted = ["555-1234", "030 1234567", None, "fe80::1:2", "jane@localhost", "jo [at] b.org", "030 7654321"]
    for (text, kind), span in zip(planted, wanted + [None] * 3):
        if span:
            assert more[text] == [(kind, span)]
    assert more[planted[2][0]] == [("phone", "(020) 7946 0958"), ("phone", "06 12 34 56 78")]
    assert not any(more[t] for t, kind in planted if kind is None)


def test_url_rules(spark):
    rules = UrlRules(spark, [("org", "/", "allow"), ("b.org", "/x", "block")])
    urls = ["http://A.B.org/xy?q", "http://b.org/y", "https://ab.org/x", "b.org/x", None, "http://org"]
    got = spark.createDataFrame([(u,) for u in urls], "url string").select(
        rules.judge(F.col("url")).alias("r")).select("r.*").collect()
    assert [tuple(r) for r in got] == [
        ("a.b.org", "/xy", "b.org/x", "block"), ("b.org", "/y", "org/", "allow"),
        ("ab.org", "/x", "org/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("org", "", None, "allow")]


def test_archive_records_refer_to_their_response(spark):
    record = ("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\n"
              "WARC-Payload-Digest: sha1:AAA\r\n\r\nHTTP/1.1 200 OK\r\n\r\n"
              "<title>T</title><p>a &amp; b<script>no</script><a href='/l'>c</a>").encode()
    rows = derive(spark.createDataFrame([(record,), (None,), (b"junk",)], "record binary")).collect()
    assert [(r.record_type, r.refers_to) for r in rows] == [
        ("metadata", "<urn:x>"), ("conversion", "<urn:x>")]
    assert b"T\na & b c" in bytes(rows[1].record) and b"sha1:AAA" in bytes(rows[1].record)
    assert b'"links": ["/l"]' in bytes(rows[0].record)


def test_archive_records_keep_all_headers_and_unpack_the_body(spark):
    """A response made up for this test: repeated headers, chunks, gzip and links of all kinds."""
    page = "<TITLE>T &amp; U</TITLE><a class=x href=/a>é</a><a href='/b c'>2</a><A\nHREF=\"/d?x&gt;y\">3</a>"
    packed = gzip.compress(page.encode())
    chunks = b"".join(b"%x;n=1\r\n%s\r\n" % (len(c), c) for c in (packed[:9], packed[9:])) + b"0\r\n\r\n"
    record = (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:y>\r\n\r\nHTTP/1.1 200 OK\r\n"
              b"Set-Cookie: a=1\r\nSet-Cookie: b=2\r\nTransfer-Encoding: chunked\r\n"
              b"Content-Encoding: gzip\r\n\r\n" + chunks)
    rows = derive(spark.createDataFrame([(record,)], "record binary")).collect()
    described = json.loads(bytes(rows[0].record).split(b"\r\n\r\n")[1])
    assert [v for k, v in described["http"] if k == "Set-Cookie"] == ["a=1", "b=2"]
    assert described["links"] == ["/a", "/b c", "/d?x>y"] and described["title"] == "T & U"
    assert bytes(rows[1].record).split(b"\r\n\r\n")[1].decode() == "T & U\né23"


@pytest.mark.parametrize("piece", ["<a href ", "<p ", "<title ", "<!-- ", "<script ", "</script ", "<a href = "])
def test_pages_of_unclosed_tags_take_linear_time(piece):
    record = (b"WARC/1.0\r\nWARC-Type: response\r\n\r\nHTTP/1.1 200 OK\r\n\r\n"
              + piece.encode() * (1_000_000 // len(piece)))
    for end in (b"", b">"):
        begin = time.process_time()
        assert len(derive_records(record + end)) == 2
        assert time.process_time() - begin < 2


def test_content_share_of_pages_half_of_boilerplate():
    """Made-up pages: prose lines and menu lines, learned apart and judged together."""
    rng = random.Random(3)
    names = ["river", "market", "window", "letter", "summer", "garden", "engine", "winter"]

    def prose():
        return " ".join(rng.choices(names, k=rng.randint(9, 16))).capitalize() + "."

    def menu():
        return " | ".join(rng.choices(["HOME", "LOGIN", "CART 2", "$ SALE!!", "MORE >"], k=rng.randint(2, 5)))

    def lines(*kinds):
        return "\n".join(kind() for kind in kinds).encode()

    texts = [lines(*[kind] * rng.randint(3, 40)) for kind in [prose, menu] * 30]
    field = quality_rules.LineField().fit(
        [quality_rules.line_features(t.split(b"\n"))[0] for t in texts], [1, 0] * 30)
    off = []
    for turn in range(40):
        good, bad = lines(*[prose] * rng.randint(4, 12)), lines(*[menu] * rng.randint(8, 24))
        page = b"\n".join([good, bad] if turn % 2 else [bad, good])
        share = len(good.split()) / len(page.split())
        off.append(abs(quality_rules.text_stats(page, field)[5] - share))
    assert sum(off) / len(off) < 0.1
    assert quality_rules.LineField().fit([], []).decode(np.zeros((2, quality_rules.FEATURES))) == [1, 1]
