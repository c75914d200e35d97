"""Prepares a text corpus for training: filters, removes copies and benchmark passages, and tokenizes.

Each stage takes the session, the documents that the stage before it kept and
the folder of the other tables, and returns the documents that go on, all
columns kept. Each result is written as Parquet and read back, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablero.llm import decontaminate, exact_copies, near_copies, pieces, quality
from tablero.llm.common import in_small_batches, stored
from tablero.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps the documents that the quality classifier accepts."""
    in_small_batches(spark)
    return quality.drop_poor(docs, read_table(spark, base, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    in_small_batches(spark)
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group of near-equal texts."""
    in_small_batches(spark)
    return near_copies.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps the documents without benchmark passages."""
    in_small_batches(spark)
    return decontaminate.drop_contaminated(docs, read_table(spark, base, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Adds the piece ids of every text."""
    in_small_batches(spark)
    return pieces.add_piece_ids(docs)


STAGES = [
    ("drop_poor", drop_poor),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("drop_contaminated", drop_contaminated),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name)
    return docs
