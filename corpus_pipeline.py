"""Prepares a training corpus: from raw documents to token files.

Each stage reads all that its predecessor kept, and its result is written before the next begins,
so a lost executor repeats only its own stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.contamination import without_leaks
from tillstar.llm.language import in_known_languages
from tillstar.llm.mixing import mixed_copies
from tillstar.llm.simhash import one_of_each
from tillstar.llm.token_files import tokens_of
from tillstar.sources.folder import read_table
from tillstar.sources.tables import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in no language that the labelled ones teach."""
    return in_known_languages(docs)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return one_of_each(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain an item of the folder's `benchmark` table."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each source by its weight; a document taken more than once is repeated."""
    return mixed_copies(docs)


def token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes the corpus as token files and returns what they hold of each document."""
    return tokens_of(docs)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", without_copies),
    ("benchmark decontamination", decontaminated),
    ("source mixing", mixed),
    ("token files", token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's `documents` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
