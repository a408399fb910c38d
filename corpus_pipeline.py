"""Turn raw documents into training sequences.

Quality rules, near-duplicate removal, benchmark decontamination, mixing to target weights, token files.
Every stage takes ``(spark, docs, sf_dir)`` and works on all documents the stage before it kept; all but
the last return the columns of ``documents``. ``sf_dir`` holds the other tables, here the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import decontaminate, dedup, line_rules, mixture, token_files
from landfall.llm.tables import read_table, written


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and cut boilerplate lines from the others."""
    return line_rules.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return dedup.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in training order, left out or repeated as their source's target asks."""
    return mixture.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the training order, in which ``docs`` is stored, and return where each
    document's ids lie."""
    return token_files.token_index(docs, in_place=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the snapshot's documents, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
