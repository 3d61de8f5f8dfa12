"""Prepare a text corpus for training: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage
before has kept and ``root`` holds the tables ``labels`` and ``benchmark``.  Its
result is written as Parquet and read again as the next stage's ``docs``.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.llm.classifier import keep_good_documents
from basketflow.llm.decontamination import drop_contaminated
from basketflow.llm.exact import drop_exact_duplicates
from basketflow.llm.mixing import training_order
from basketflow.llm.rows import read_table
from basketflow.llm.simhash import drop_near_duplicates
from basketflow.session import cut_lineage


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good_documents(docs, read_table(spark, root, "labels"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group with equal content."""
    return drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group with close SimHash fingerprints."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training order, with sources mixed to their target weights."""
    return training_order(docs)


STAGES = [
    ("quality classifier", quality),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order, applied to the table ``documents`` below ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root))
    return docs
