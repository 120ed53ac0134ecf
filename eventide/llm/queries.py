"""The text operators over the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (byte_pairs, fill_middle, language, mixing, quality_classifier,
                          quality_rules, token_files)
from eventide.llm.collocations import collocations
from eventide.llm.common import with_package
from eventide.llm.exact_duplicates import exact_duplicates
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.personal_data import personal_data
from eventide.llm.url_filter import UrlRules
from eventide.session import run_dir
from eventide.sources.tables import read_table


def in_fold(remainder: int, folds: int) -> Column:
    """Whether a document's checksum falls in one of ``folds`` parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == remainder


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays and how many copies there are."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its SimHash fingerprint and group of near duplicates."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=3, max_bits=2)


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its rule statistics and whether it is kept."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    field = quality_rules.fit_line_field(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.with_verdict(docs, field).select("doc_id", "rules.*")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the number and digest of its tokens and of the decoded bytes."""
    ranks = byte_pairs.SharedRanks(spark, byte_pairs.default_ranks_path())
    docs = read_table(spark, sf_dir, "documents")
    coded = docs.select("doc_id", byte_pairs.encode(F.col("text"), ranks).alias("ids"))
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how many of its words the mix of sources takes."""
    sizes, spans = mixing.mix(read_table(spark, sf_dir, "documents"))
    taken = spans.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "doc_id", "left").fillna(0, ["taken"])


#: Hosts with path prefixes, and what happens to pages below them.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every page, the host and path of its URL and whether the rules allow it."""
    rules = UrlRules(spark, PAGE_RULES)
    pages = read_table(spark, sf_dir, "pages")
    return pages.select("page_id", rules.judge(F.col("url")).alias("url")).select("page_id", "url.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its predicted language; a quarter is held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    model = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language.predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its quality score; a fifth is held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(0, 5)
    model = quality_classifier.fit_quality(
        docs.where(~held_out), read_table(spark, sf_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality_classifier.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its personal data: counts, spans, and a digest of the base spans."""
    found = personal_data(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every language, its 2,000 strongest phrases of two or three words."""
    return collocations(read_table(spark, sf_dir, "documents"))


def fill_middle_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how its middle was moved to the end, and digests of both texts."""
    docs = with_package(read_table(spark, sf_dir, "documents"))
    moved = docs.select("doc_id", fill_middle.fill_middle(F.col("text"), F.col("doc_id")).alias("moved"))
    back = fill_middle.restored(F.col("moved.output"), F.col("moved.form"))
    return moved.select("doc_id", "moved.n", "moved.form", "moved.prefix_chars", "moved.middle_chars",
                        F.sha2("moved.output", 256).alias("output_sha256"),
                        F.sha2(back, 256).alias("restored_sha256"))


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the place, number and checksum of its ids in written token files."""
    path = f"{run_dir(spark, 'token_files')}/tokens"
    token_files.write_tokens(read_table(spark, sf_dir, "documents"), path,
                             token_files.default_tokenizer_path())
    back = token_files.read_tokens(spark, path)
    return back.select("doc_id", "start", F.size("ids").cast("bigint").alias("n_tokens"),
                       token_files.checksum(F.col("ids")).alias("ids_crc32"))
