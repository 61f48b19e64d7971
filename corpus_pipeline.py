"""Prepare a document table for language-model training, stage by stage.

Every stage gets the documents that the one before it kept, and returns documents with
the same columns; the last returns the packed sequences' pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.llm.decontamination import benchmark_passages
from scorelane.llm.near_duplicates import near_duplicates
from scorelane.llm.packing import pack_documents
from scorelane.llm.privacy import masked
from scorelane.llm.quality import quality_rules
from scorelane.llm.tables import saved
from scorelane.sources.tables import load_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    A document without a doc_id gets one below zero, made from its content, so that this and later stages can find it.
    """
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", -1 - F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 62))))
    return docs.join(quality_rules(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, 80% of the union shared."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return docs.join(benchmark_passages(docs, load_table(spark, data_dir, "benchmark")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data; ``n_chars`` follows the new text."""
    return masked(docs).withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("sequence packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next begins."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
