"""What all programs did in each municipality, whatever the spelling of its name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.text import q, sql_fold
from tablero.plans import casework, oil, recycling
from tablero.sources.tables import read_table

COUNTS = ["purchase_lines", "oil_trips", "trainings", "assistance", "studies", "waste_plans", "meetings"]
SUMS = ["quantity", "oil_liters"]


def place_name(column: str) -> Column:
    """A place's name without case, accents, spacing and punctuation; null if nothing is left."""
    return F.expr(f"nullif(trim(regexp_replace({sql_fold(q(column))}, '[^a-z0-9]+', ' ')), '')")


def activity(rows: DataFrame, count: str, place: str, year: Column, amount: str | None = None, of: str | None = None) -> DataFrame:
    """Rows of one log as one activity each in a place and year; ``amount`` names the sum that column ``of`` adds to."""
    return rows.select("entity", F.col(place).alias("municipality"), year.alias("year"), F.lit(count).alias("activity"),
                       *[(F.col(of) if c == amount else F.lit(None)).cast("double").alias(c) for c in SUMS])


def dossiers(activities: list[DataFrame]) -> DataFrame:
    """One row per municipality and year over all logs; rows without either are left out.

    The logs are summed by the name as it is written first, so that names are
    compared once for each spelling and not for each row.
    """
    keys = ["entity", "municipality", "year", "activity"]
    spelled = reduce(DataFrame.unionByName, activities).groupBy(*keys).agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in SUMS])
    placed = spelled.withColumn("municipality", place_name("municipality")).where("municipality is not null and year is not null")
    counts = [F.coalesce(F.sum(F.when(F.col("activity") == c, F.col("n"))), F.lit(0)).alias(c) for c in COUNTS]
    sums = [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in SUMS]
    return placed.groupBy("municipality", "year").agg(F.count_distinct("entity").alias("entities"), *counts, *sums).select(
        "municipality", "year", "entities", "purchase_lines", "quantity", "oil_trips", "oil_liters", *COUNTS[2:])


def municipality_dossiers(spark: SparkSession, base: str) -> DataFrame:
    """Purchases, oil trips, trainings, assistance, studies, waste plans and meetings by municipality and year."""
    details = casework.details(spark, base)
    year = F.year("period")
    valid = lambda df: df.where("valid")
    listed = lambda df: valid(df).select("entity", "period", F.explode("municipalities").alias("municipality"))
    return dossiers([
        activity(recycling.purchases(spark, base), "purchase_lines", "municipality", F.col("year"), "quantity", "quantity"),
        activity(valid(oil.type_trips(read_table(spark, base, "oil_trips"))), "oil_trips", "municipality", year, "oil_liters", "oil_liters"),
        activity(listed(details.trainings), "trainings", "municipality", year),
        activity(valid(details.assistance), "assistance", "municipality", year),
        activity(valid(details.studies), "studies", "municipality", year),
        activity(valid(details.pirdes), "waste_plans", "plan_key", year),
        activity(listed(details.meetings), "meetings", "municipality", year),
    ])
