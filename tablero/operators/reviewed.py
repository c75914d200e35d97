"""Corrections that people made to published rows, applied to the rows they mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.functions import fold, trim_ws


def apply_reviewed(rows: DataFrame, items: DataFrame, fields: list[str]) -> DataFrame:
    """``rows`` with the ``fields`` that a reviewed item has in place of their own, and ``matched_by``.

    Only the latest month of each entity is under review. A row takes the item
    of its entity with the same ``indicator_id``, and only without one the item
    with the same ``name``; case, accents and outer white space don't matter, and
    null or blank keys match nothing. Of several items with one key the one
    with the highest ``item`` number counts. Fields that are null in the item
    keep the row's value. ``matched_by`` is 'id', 'name' or null.
    """
    key = lambda c: F.nullif(fold(trim_ws(F.col(c))), F.lit(""))

    def by(column: str, name: str) -> DataFrame:
        keyed = items.withColumn(f"_{name}", key(column)).where(F.col(f"_{name}").isNotNull())
        return keyed.groupBy("entity", f"_{name}").agg(F.max_by(F.struct(*fields), "item").alias(f"_by_{name}"))

    latest = rows.groupBy("entity").agg(F.max("period").alias("_latest"))
    under_review = F.col("period") == F.col("_latest")
    keyed = rows.join(latest, "entity", "left").withColumns({
        "_id": F.when(under_review, key("indicator_id")), "_name": F.when(under_review, key("name"))})
    found = keyed.join(by("indicator_id", "id"), ["entity", "_id"], "left").join(by("name", "name"), ["entity", "_name"], "left")
    item = F.coalesce("_by_id", "_by_name")
    return found.select(
        *[F.coalesce(item[c], F.col(c)).alias(c) if c in fields else F.col(c) for c in rows.columns],
        F.when(F.col("_by_id").isNotNull(), "id").when(F.col("_by_name").isNotNull(), "name").alias("matched_by"))
