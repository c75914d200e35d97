"""The people the programs reach: a register of oil-collection clients, and how many different ones each entity reached.

Counting different people over months needs them all in one place, or a
sketch. Each export adds one sketch for every entity, kind and month; sketches
merge, so older exports are never read again, and rows sent twice count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions import make_period, slug_form
from tablero.plans import oil, recycling
from tablero.session import run_dir
from tablero.sources.tables import read_table

# Sketches of 2**14 registers: a standard error of 0.8 percent, so five percent are off by chance less than once in a billion.
SKETCH_BITS = 14
REACHES = (1, 3, 12)  # months that a reach looks back over, the current one included
SUMMARIES = "entity string, kind string, period date, people binary"

# The query takes in the logs as two exports: what was landed until then, and what came later.
SECOND_EXPORT = "2026-01-01 00:00:00"


# ---------------------------------------------------------------- register

def register(visits: DataFrame) -> DataFrame:
    """One row per entity and client, whatever the case, accents and spacing of the name.

    ``visits`` is the client log as ``oil.client_visits`` reads it.
    """
    return visits.withColumn("name", F.col("client")).withColumn("client", slug_form("name")).groupBy("entity", "client").agg(
        F.sort_array(F.collect_set("name")).alias("spellings"), F.count("*").alias("visits"), F.count_distinct("trip_code").alias("trips"),
        F.min("visit_date").alias("first_visit"), F.max("visit_date").alias("last_visit"), F.count_distinct("period").alias("months"),
        F.bool_or("from_catalog").alias("in_catalog"))


def client_register(spark: SparkSession, base: str) -> DataFrame:
    """Who the oil program visited, how often, and whether its catalog lacks them."""
    return register(oil.client_visits(read_table(spark, base, "oil_trip_clients")))


# ---------------------------------------------------------------- reach

def clients_seen(log: DataFrame) -> DataFrame:
    return oil.client_visits(log).select("entity", F.lit("clients").alias("kind"), "period", F.col("client").alias("name"))


def collectors_seen(log: DataFrame) -> DataFrame:
    """Collectors of the purchase lines with a month; lines landed twice need not be found, as people count once anyway."""
    lines = recycling.type_purchases(log, once=False).where(F.col("year").between(1, 9999) & F.col("month").between(1, 12))
    return lines.select("entity", F.lit("collectors").alias("kind"), make_period("year", "month").alias("period"), F.col("collector").alias("name"))


def take_in(seen: DataFrame, store: str) -> None:
    """Add the monthly summaries of one export to the store; nothing that is there is read."""
    people = seen.withColumn("person", F.nullif(slug_form("name"), F.lit(""))).where("person is not null")
    people.groupBy("entity", "kind", "period").agg(F.hll_sketch_agg("person", SKETCH_BITS).alias("people")).write.mode("append").parquet(store)


def reach(summaries: DataFrame, months: tuple[int, ...] = REACHES) -> DataFrame:
    """Different people per entity, kind and month in the so many ``months`` that end with it, quiet ones included.

    Only months with a summary of their own have a row.
    """
    ahead = summaries.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(max(months) - 1)))).withColumn("period", F.expr("add_months(period, ahead)"))
    within = [F.expr(f"cast(hll_sketch_estimate(hll_union_agg(people) FILTER (WHERE ahead < {n})) AS double)").alias(f"reach_{n}") for n in months]
    return ahead.groupBy("entity", "kind", "period").agg(F.min("ahead").alias("nearest"), *within).where("nearest = 0").drop("nearest")


def yearly_reach(spark: SparkSession, base: str) -> DataFrame:
    """Clients and collectors reached in the last month, quarter and year, from exports taken in one after another."""
    store = f"{run_dir(spark, 'reach')}/monthly_people"
    for late in (False, True):
        for log, seen in (("oil_trip_clients", clients_seen), ("recycling_purchases", collectors_seen)):
            rows = read_table(spark, base, log)
            since = F.lit(SECOND_EXPORT).cast(rows.schema["loaded_at"].dataType)
            take_in(seen(rows.where(F.col("loaded_at") >= since if late else F.col("loaded_at") < since)), store)
    return reach(spark.read.schema(SUMMARIES).parquet(store))
