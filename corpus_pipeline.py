"""Corpus pipeline: language filtering, exact and near deduplication, and sequence packing.

Each stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``. Every stage except the last
returns a subset of the input rows and preserves all columns, including any extra ones. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrends.llm import exact_dedup, language, packing, simhash
from playtrends.llm.queries import read_table, load_training_tokenizer
from playtrends.session import new_run_path, scratch_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labels and keep documents mostly in those languages.

    Unlabeled documents can pass the filter. Null texts and texts with no letters are dropped.
    """
    return language.filter_by_language(docs, language.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, with ties broken by lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash near-duplicate cluster, choosing the lowest id (nulls last)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training batches, splitting long texts into multiple sequences."""
    return packing.pack(docs, load_training_tokenizer(spark))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    output_path = new_run_path(spark, "batches")
    with scratch_folder(spark, "stages") as scratch_dir:
        stage_paths = [f"{scratch_dir}/{name}" for name, _ in STAGES[:-1]] + [
            output_path
        ]
        for (_, stage), stage_path in zip(STAGES, stage_paths):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
            docs = spark.read.parquet(stage_path)
    return docs
