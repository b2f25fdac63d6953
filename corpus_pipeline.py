"""Prepares a document corpus for training in stages.

Each stage works on the documents that the one before kept. What it returns is
written as Parquet to the folder that the cluster shares and read again, so a
lost executor repeats one stage at most. Tables that a stage wrote on the way are
removed when its result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.llm import bpe, decontamination, near_duplicates, quality_classifier, secrets
from tagflow.sources.sinks import passing_stages, stage_last
from tagflow.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_classifier.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_overlap(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no run of ten words with a benchmark text."""
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return secrets.redact(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with the token ids of their texts."""
    return bpe.with_token_ids(docs, bpe.vocabulary_path())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_overlap),
    ("secret scan", mask_secrets),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        with passing_stages(spark):
            docs = stage_last(apply(spark, docs, data_dir), spark, name.replace(" ", "-").lower())
    return docs
