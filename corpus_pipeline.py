"""Cleaning of a document table for training, from raw text to token ids.

Every stage takes the documents that the previous one kept and the folder of the data set,
and its result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindlewise.llm.byte_bpe import encode_documents
from spindlewise.llm.decontamination import remove_benchmark_text
from spindlewise.llm.exact_dedup import drop_exact_duplicates
from spindlewise.llm.quality_classifier import drop_low_quality, learn_quality
from spindlewise.llm.simhash_dedup import drop_near_duplicates
from spindlewise.session import run_dir
from spindlewise.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, learn_quality(docs, read_table(spark, sf_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return remove_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("exact_duplicates", keep_one_copy),
    ("near_duplicates", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each writes below the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
