"""Audits of the landed raw tables.

Run manifests (row counts and landing windows per table and entity), rows
typed in twice, late rows that restate earlier months, how each raw date cell
was read, and which text columns are really numeric.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions import month_start, with_dates
from tablero.functions.numbers import sql_number
from tablero.functions.text import q, sql_drop_ws
from tablero.sources.tables import LANDING_COLUMNS, RAW_TABLES, read_table, sheet_columns

LATE_AS_OF = "2025-01-01 00:00:00"

# Reference SQL (DuckDB, raw tables as views) for the run manifest.
LANDING_AUDIT_SQL = """
SELECT 'territory_reports' AS source_table, entity, count(*) AS rows, count(DISTINCT row_id) AS distinct_ids, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, max(row_idx) AS max_row_idx FROM territory_reports GROUP BY entity
UNION ALL
SELECT 'recycling_purchases' AS source_table, entity, count(*) AS rows, count(DISTINCT row_id) AS distinct_ids, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, max(row_idx) AS max_row_idx FROM recycling_purchases GROUP BY entity
UNION ALL
SELECT 'oil_trips' AS source_table, entity, count(*) AS rows, count(DISTINCT row_id) AS distinct_ids, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, max(row_idx) AS max_row_idx FROM oil_trips GROUP BY entity
UNION ALL
SELECT 'oil_trip_clients' AS source_table, entity, count(*) AS rows, count(DISTINCT row_id) AS distinct_ids, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, max(row_idx) AS max_row_idx FROM oil_trip_clients GROUP BY entity
UNION ALL
SELECT 'soap_logs' AS source_table, entity, count(*) AS rows, count(DISTINCT row_id) AS distinct_ids, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, max(row_idx) AS max_row_idx FROM soap_logs GROUP BY entity
UNION ALL
SELECT 'school_close' AS source_table, entity, count(*) AS rows, count(DISTINCT row_id) AS distinct_ids, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, max(row_idx) AS max_row_idx FROM school_close GROUP BY entity
UNION ALL
SELECT 'muni_trainings' AS source_table, entity, count(*) AS rows, count(DISTINCT row_id) AS distinct_ids, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, max(row_idx) AS max_row_idx FROM muni_trainings GROUP BY entity
UNION ALL
SELECT 'muni_assistance' AS source_table, entity, count(*) AS rows, count(DISTINCT row_id) AS distinct_ids, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, max(row_idx) AS max_row_idx FROM muni_assistance GROUP BY entity
UNION ALL
SELECT 'muni_casework' AS source_table, entity, count(*) AS rows, count(DISTINCT row_id) AS distinct_ids, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, max(row_idx) AS max_row_idx FROM muni_casework GROUP BY entity
UNION ALL
SELECT 'reforest_close' AS source_table, entity, count(*) AS rows, count(DISTINCT row_id) AS distinct_ids, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, max(row_idx) AS max_row_idx FROM reforest_close GROUP BY entity
UNION ALL
SELECT 'reforest_kpis' AS source_table, entity, count(*) AS rows, count(DISTINCT row_id) AS distinct_ids, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, max(row_idx) AS max_row_idx FROM reforest_kpis GROUP BY entity
"""

# Reference SQL for re-entered oil-trip rows: identical entity and sheet cells.
REENTERED_ROW_GROUPS_SQL = """
WITH g AS (
  SELECT entity, fecha, codigo_jornada, municipio_visitado, inmuebles_atendidos, litros_de_aceite_recolectados,
         litros_de_agua_protegidos, jornada_valida,
         arg_min(row_id, (row_idx, row_id)) AS kept_row_id, count(*) AS copies
  FROM oil_trips
  GROUP BY ALL
  HAVING count(*) > 1
)
SELECT t.row_id, t.entity, g.kept_row_id, t.row_id = g.kept_row_id AS is_kept, g.copies
FROM oil_trips t JOIN g
  ON t.entity IS NOT DISTINCT FROM g.entity AND t.fecha IS NOT DISTINCT FROM g.fecha
 AND t.codigo_jornada IS NOT DISTINCT FROM g.codigo_jornada AND t.municipio_visitado IS NOT DISTINCT FROM g.municipio_visitado
 AND t.inmuebles_atendidos IS NOT DISTINCT FROM g.inmuebles_atendidos
 AND t.litros_de_aceite_recolectados IS NOT DISTINCT FROM g.litros_de_aceite_recolectados
 AND t.litros_de_agua_protegidos IS NOT DISTINCT FROM g.litros_de_agua_protegidos
 AND t.jornada_valida IS NOT DISTINCT FROM g.jornada_valida
"""


def audit(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct landing ids, landing window and last sheet row per entity."""
    return df.groupBy("entity").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("row_id").alias("distinct_ids"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"),
        F.max("row_idx").alias("max_row_idx"),
    ).select(F.lit(table).alias("source_table"), "*")


def landing_audit(spark: SparkSession, base: str) -> DataFrame:
    parts = [audit(read_table(spark, base, t, LANDING_COLUMNS), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def late_restated(trips: DataFrame, as_of: str = LATE_AS_OF) -> DataFrame:
    """Entity-months that rows loaded after ``as_of`` restate: rows whose date
    falls before the month of ``as_of``."""
    t = F.lit(as_of).cast("timestamp_ntz")
    dated = with_dates(trips.select("entity", "loaded_at", "fecha"), {"_ts": "fecha"})
    late = dated.filter((F.col("loaded_at") > t) & (F.col("_ts") < F.date_trunc("month", t)))
    return late.groupBy("entity", month_start("_ts").alias("period")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("loaded_at").alias("last_loaded"))


def late_rows_restated_months(spark: SparkSession, base: str) -> DataFrame:
    return late_restated(read_table(spark, base, "oil_trips"))


def reentered_groups(df: DataFrame) -> DataFrame:
    """Rows typed in twice: same entity and identical sheet cells (nulls equal).

    Groups come from a grouped aggregate (combined map-side, so a huge group
    of copies is never gathered in one task); they are joined back on a
    null-safe key, and only groups with copies return rows."""
    cols = ["entity", *sheet_columns(df)]
    groups = (df.groupBy(*cols)
              .agg(F.min(F.struct("row_idx", "row_id")).alias("_k"), F.count(F.lit(1)).alias("copies"))
              .filter(F.col("copies") > 1))
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in cols], F.col("_k.row_id").alias("kept_row_id"), "copies")
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(g[f"_g_{c}"]) for c in cols])
    return df.join(g, cond, "inner").select(
        "row_id", "entity", "kept_row_id", (F.col("row_id") == F.col("kept_row_id")).alias("is_kept"), "copies")


def reentered_row_groups(spark: SparkSession, base: str) -> DataFrame:
    return reentered_groups(read_table(spark, base, "oil_trips"))


def date_audit(df: DataFrame, col: str = "fecha", month_first: bool = False) -> DataFrame:
    """How each raw date cell was read, counted per entity and reading."""
    dated = with_dates(df.select("entity", col), {"_ts": col}, month_first=month_first, kinds={"_ts": "kind"})
    return dated.groupBy("entity", "kind").agg(
        F.count(F.lit(1)).alias("rows"), F.min("_ts").alias("first"), F.max("_ts").alias("last"))


def date_cell_audit(spark: SparkSession, base: str) -> DataFrame:
    return date_audit(read_table(spark, base, "oil_trips", ["entity", "fecha"]))


def column_types(df: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Which string columns are numeric: a column is numeric when at least
    max(1, floor(rows / 2)) of its cells parse as locale numbers. One
    aggregate pass counts every column."""
    exclude = set(exclude or [])
    cands = [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and f.name not in exclude]
    exprs = [f"count_if(({sql_number(sql_drop_ws(q(c)))}) IS NOT NULL) AS {q(c)}" for c in cands]
    counts = df.selectExpr("count(1) AS __n", *exprs)
    long = counts.unpivot(["__n"], cands, "column_name", "parsed")
    return long.select(
        "column_name", F.col("parsed").cast("long").alias("parsed"), F.col("__n").alias("rows"),
        (F.col("parsed") >= F.greatest(F.lit(1), F.floor(F.col("__n") / 2))).alias("numeric"))


def infer_column_types(spark: SparkSession, base: str) -> DataFrame:
    return column_types(read_table(spark, base, "reforest_kpis"), exclude=["entity"])
