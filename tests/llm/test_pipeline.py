"""The five stages of the corpus pipeline over a small table of odd documents, made up here."""

from __future__ import annotations

import random

import pytest
import tiktoken

import corpus_pipeline
from eventide.llm import byte_pairs

NOUNS = "river stone bread garden window letter winter market doctor village".split()
VERBS = "crosses follows holds leaves meets opens passes reaches sees turns".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(rng, lines=12):
    return "\n".join(" ".join(f"{rng.choice(NOUNS)}{rng.choice(NOUNS)} {rng.choice(VERBS)} the {rng.choice(NOUNS)}{rng.choice(NOUNS)}"
                              for _ in range(rng.randrange(2, 5))) + "." for _ in range(lines))


def menu(rng, lines=12):
    return "\n".join(" | ".join(f"{rng.randrange(9999)} $$ >> #{rng.randrange(9999)}" for _ in range(4))
                     for _ in range(lines))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(6)
    good = [prose(rng) for _ in range(60)]
    texts = good + [good[0], good[1].upper(), good[2] + " end", None, "", " \n", "buy " * 300, "x" * 9000]
    texts += [menu(rng) for _ in range(60)]
    rows = [(i, t, None, ["a", "b", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    labels = [(i, int(i < 63)) for i in range(len(rows))]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    kept = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), name.replace(" ", "_"))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    rules, exact, near, mixed = kept
    assert rules == set(range(63))
    assert exact == rules - {0, 1}
    # Each text of which a near copy was made is left once.
    assert len(near & {2, 62}) == 1 and near <= exact and len(near) >= len(exact) - 5
    assert mixed <= near
    pieces = docs.collect()
    words = sum(len(texts[i].split()) for i in near)
    assert abs(sum(len(r.text.split()) for r in pieces) - 1.5 * words) <= 1024 * 3
    assert all(" ".join(r.text.split()) in " ".join(texts[r.doc_id].split()) for r in pieces)
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=byte_pairs.load_ranks(byte_pairs.default_ranks_path()))
    tokens = corpus_pipeline.encode_tokens(spark, docs, folder)
    assert sorted(known.decode(r.token_ids) for r in tokens.collect()) == sorted(r.text for r in pieces)


def test_an_empty_table_gives_an_empty_result(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
