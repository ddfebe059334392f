"""Prepare a text corpus for training: identify, filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written as Parquet and read
again as the next stage's `docs`. All stages but the last return the columns of `documents`; a
document that one stage drops never reaches the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import contamination, language, packing, repetition, simhash
from starforge.llm.subword import read_vocabulary
from starforge.session import new_run_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language, and those without a letter."""
    return language.keep_identified(docs, language.train_models(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or mostly repeat themselves."""
    return repetition.keep_varied(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    return simhash.keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents left and pack them into training sequences."""
    return packing.pack_documents(docs, read_vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_language),
    ("quality rules", apply_quality_rules),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`, each to what the one before it wrote."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
