"""Running totals, running counts and latest-period flags.

All windows here run over monthly rows that were aggregated first, so a
partition holds one entity's months (at most a few hundred rows), never the raw
log of a skewed entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_window(keys: list[str], order: str = "period", reset_yearly: bool = False):
    """Frame from the first row of the partition to the current row.

    With ``reset_yearly`` the partition also splits by calendar year, so totals
    restart each January.
    """
    parts = [F.col(k) for k in keys]
    if reset_yearly:
        parts.append(F.year(order))
    return Window.partitionBy(*parts).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_total(df: DataFrame, value: str, out: str, keys: list[str], gate: Column | None = None,
                  order: str = "period", reset_yearly: bool = False) -> DataFrame:
    """Cumulative sum of ``value``; a row whose gate is false adds nothing but keeps its own value."""
    v = F.coalesce(F.col(value), F.lit(0.0))
    if gate is not None:
        v = F.when(gate, v).otherwise(F.lit(0.0))
    return df.withColumn(out, F.sum(v).over(running_window(keys, order, reset_yearly)))


def running_count(df: DataFrame, condition: Column, out: str, keys: list[str],
                  order: str = "period", reset_yearly: bool = False) -> DataFrame:
    """How many rows so far satisfied ``condition``; a miss never resets it."""
    c = F.coalesce(condition, F.lit(False)).cast("long")
    return df.withColumn(out, F.sum(c).over(running_window(keys, order, reset_yearly)))


def flag_latest(df: DataFrame, keys: list[str], out: str = "is_latest", order: str = "period") -> DataFrame:
    """True on every row whose ``order`` value is the greatest of its keys."""
    w = Window.partitionBy(*keys)
    return df.withColumn(out, F.coalesce(F.col(order) == F.max(order).over(w), F.lit(False)))
