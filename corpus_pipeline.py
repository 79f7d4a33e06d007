"""From raw documents to packed training sequences.

Each stage takes what the one before kept, and its result is written as
Parquet and read again, so a stage can be run, inspected and repeated alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, language_id, packing, personal_data, simhash
from cohortlens.sources.workspace import workspace


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a letter and texts that no language learned from the corpus explains."""
    return language_id.in_known_language(docs, language_id.train(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, decontamination.benchmark_indexes(spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind and counts the characters anew."""
    return personal_data.mask(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all remaining documents in training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontaminated),
    ("personal_data", masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; their tables stay in a folder of this run in the workspace."""
    folder = f"{workspace(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
