"""Prepare a document corpus for training: from raw texts to token ids.

Each stage takes the documents that the stage before kept.  Its result is written as Parquet
in the shared checkpoint folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import bpe, decontamination, near_duplicates, personal_data, quality_classifier
from ledgerflow.llm.common import read_table, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, learned from the labelled ones, rejects."""
    return quality_classifier.drop_low_quality(docs, read_table(spark, folder, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def blank_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and terms that disclose it, inside the texts."""
    return personal_data.remove_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text, packed as 32-bit integers."""
    return bpe.encode_texts(docs, bpe.build_lexicon(docs))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_texts),
    ("personal_data", blank_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
