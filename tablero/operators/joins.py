"""Joins that stay safe when Spark misjudges the size of a side."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffled_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """``left`` joined with ``right`` by a sort-merge join, so that neither side is gathered whole and sent to every task.

    Spark judges a side by its compressed files. Texts, and values split into
    many rows, are far larger than that, and would fill the driver.
    """
    return left.join(right.hint("merge"), on, how)
