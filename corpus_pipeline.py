"""Turn raw documents into tokens: filter, de-duplicate, mix sources and encode.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; an empty one gives an empty
one. Document ids must be unique. ``run`` writes every
stage's result as Parquet below the shared folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import byte_pairs, mixing, quality_rules
from eventide.llm.common import saved
from eventide.llm.exact_duplicates import exact_duplicates
from eventide.llm.near_duplicates import near_duplicates
from eventide.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; the line labeller learns from labels.

    Null and empty texts fail. Without usable labels the base rules decide alone.
    """
    field = quality_rules.fit_line_field(docs, read_table(spark, sf_dir, "labels"))
    judged = quality_rules.with_verdict(docs, field, name="_rules")
    return judged.where("_rules.kept").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id; a null text equals an empty one."""
    kept = exact_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    groups = near_duplicates(docs, shingle_words=3, max_bits=2)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources to their target weights.

    One row per stretch of a document in a block of 1,024 words, written block by block and in
    order within a block. Null and empty texts have no words to take.
    """
    _, spans = mixing.mix(docs, block_words=1024)
    mixed = mixing.mixed_texts(docs, spans)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every mixed text; null and empty texts have none."""
    ranks = byte_pairs.SharedRanks(spark, byte_pairs.default_ranks_path())
    return docs.select("doc_id", "source", byte_pairs.encode(F.col("text"), ranks).alias("token_ids"))


STAGES = [
    ("quality rules", keep_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
