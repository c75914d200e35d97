"""Reforestation program: a monthly closing sheet and a precomputed KPI sheet.

Both sheets are filled by hand with their own dialects: the closing sheet
writes slash dates month-first, ratios either as fractions or as percents,
and status phrases in free text; the KPI sheet already carries values,
cumulative values, targets and a status per sub-indicator and month. The job
conforms both to typed tables, trusting the reported KPI figures rather than
recomputing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.functions import (
    clean_text,
    harmonise_status,
    make_period,
    month_from_name_es,
    parse_flag,
    period_from_key,
    period_key,
    trim_ws,
    with_dates,
    with_numbers,
)
from tablero.operators import scoring
from tablero.operators.windows import running_count
from tablero.session import run_dir
from tablero.sources.publish import publish, write_many
from tablero.sources.tables import read_table

DEFAULT_YEAR = 2026  # year for rows that name only a month and have no dated row to borrow from


def rescale_percent(c: Column) -> Column:
    """Put a ratio-or-percent cell on the percent scale: x100 when |x| <= 1.5."""
    return F.when(F.abs(c) <= 1.5, c * 100.0).otherwise(c)


# ---------------------------------------------------------------- closing sheet

def conform_close(raw: DataFrame, default_year: int = DEFAULT_YEAR) -> DataFrame:
    """Typed monthly close rows.

    The month comes from the cut-off date, else from a month name. A row with
    only a month name takes the year of its entity's first dated row (by sheet
    row), else ``default_year``; rows without a month are dropped.
    """
    typed = with_dates(raw, {"_ts": "fecha_corte"}, month_first=True)
    typed = with_numbers(typed, {
        "hectares": "ha_monitoreadas_kpi", "_pct_ha": "pct_meta_ha", "planted": "plantas_sembradas",
        "alive": "plantas_vivas", "_pct_surv": "pct_sobrevivencia",
    })
    first_year = (typed.filter(F.col("_ts").isNotNull())
                  .groupBy("entity").agg(F.min_by(F.year("_ts"), "row_idx").alias("_first_year")))
    month = F.coalesce(F.month("_ts"), month_from_name_es("mes"))
    year = F.coalesce(F.year("_ts"), F.col("_first_year"), F.lit(default_year))
    return typed.join(first_year, "entity", "left").select(
        "row_id", "entity", "row_idx",
        make_period(year, month).alias("period"),
        "hectares",
        rescale_percent(F.col("_pct_ha")).alias("pct_target_ha"),
        "planted", "alive",
        rescale_percent(F.col("_pct_surv")).alias("pct_survival"),
        harmonise_status("semaforo_ha").alias("status_ha"),
        harmonise_status("semaforo_sobrevivencia").alias("status_survival"),
        parse_flag("monitoreo_activo").alias("active"),
        (F.coalesce(F.col("hectares") > 0, F.lit(False)) | clean_text("logros_del_mes").isNotNull()).alias("has_data"),
    ).filter(F.col("period").isNotNull())


CLOSE_COLUMNS = ["row_id", "entity", "period", "hectares", "pct_target_ha", "planted", "alive", "pct_survival",
                 "status_ha", "status_survival", "active", "has_data"]


def close_rows(spark: SparkSession, base: str) -> DataFrame:
    return conform_close(read_table(spark, base, "reforest_close"))


def reforest_close_conformed(spark: SparkSession, base: str) -> DataFrame:
    """Conformed close rows, written as the monthly totals table."""
    out = run_dir(spark, "reforest_close")
    return publish(spark, close_rows(spark, base).select(*CLOSE_COLUMNS), [f"{out}/total_mes"])


def active_months(close: DataFrame) -> DataFrame:
    """Running count of months with active monitoring, never reset."""
    monthly = close.groupBy("entity", "period").agg(F.bool_or("active").alias("active"))
    return running_count(monthly, F.col("active"), "active_months", ["entity"])


def reforest_active_months(spark: SparkSession, base: str) -> DataFrame:
    return active_months(close_rows(spark, base)).select("entity", "period", "active", "active_months")


# ---------------------------------------------------------------- KPI sheet

def conform_kpis(raw: DataFrame, default_year: int = DEFAULT_YEAR) -> DataFrame:
    """Reported KPI rows in the canonical indicator layout.

    One row per entity, sub-indicator and month (the last entered wins).
    The period comes from the period key, else from the month order or the
    month name in ``default_year``. Display order is the indicator's order
    x 10 plus the sub-indicator's rank of first appearance in the entity.
    """
    typed = with_numbers(raw, {
        "_value": "valor_mes", "_cum": "valor_acumulado", "target_year": "meta_anual",
        "_pct_year": "pct_meta_anual", "_order": "orden_indicador", "_month_order": "mes_orden",
    })
    month = F.coalesce(F.nullif(F.bround("_month_order", 0).try_cast("int"), F.lit(0)), month_from_name_es("mes"))
    key = trim_ws("periodo_clave")
    period = F.when((F.length(key) >= 7) & key.contains("-"), period_from_key("periodo_clave")).otherwise(make_period(F.lit(default_year), month))
    rows = typed.select(
        "entity", "row_idx",
        F.upper(trim_ws("subindicador_id")).alias("indicator_id"),
        period.alias("period"),
        trim_ws("subindicador").alias("name"),
        F.coalesce("_value", F.lit(0.0)).alias("value"),
        F.coalesce("_cum", F.lit(0.0)).alias("cumulative"),
        "target_year", "_pct_year",
        harmonise_status("semaforo").alias("status"),
        parse_flag("activo_mes").alias("active"),
        F.bround("_order", 0).try_cast("int").alias("_order"),
        trim_ws("unidad").alias("unit"),
        clean_text("nota_tecnica").alias("note"),
    ).filter(F.col("period").isNotNull())
    last = (rows.groupBy("entity", "indicator_id", "period")
            .agg(F.max(F.struct("row_idx", *[c for c in rows.columns if c not in ("entity", "indicator_id", "period", "row_idx")])).alias("r")))
    kept = last.select("entity", "indicator_id", "period", "r.*")
    first_seen = rows.groupBy("entity", "indicator_id").agg(F.min("row_idx").alias("_first"))
    nth = first_seen.withColumn("_n", F.dense_rank().over(Window.partitionBy("entity").orderBy("_first")))
    nth = nth.select(F.col("entity").alias("_entity"), F.col("indicator_id").alias("_id"), "_n")
    kept = kept.join(nth, (F.col("entity") == F.col("_entity")) & F.col("indicator_id").eqNullSafe(F.col("_id")), "left")
    pct_year = F.coalesce(F.col("_pct_year"), scoring.ratio(F.col("cumulative"), F.col("target_year")))
    return kept.select(
        "entity", "indicator_id", "period", "name", "value", "cumulative", "target_year",
        pct_year.alias("pct_year"), pct_year.alias("pct_expected"), F.lit(0.0).alias("expected"), "status",
        (F.col("value") > 0).alias("met"),
        (F.col("active") | (F.col("cumulative") > 0)).alias("required"),
        (F.col("_order") * 10 + F.col("_n")).cast("int").alias("sort_order"),
        "active", "unit", "note", "row_idx",
    )


KPI_COLUMNS = ["entity", "indicator_id", "period", "name", "value", "cumulative", "target_year", "pct_year",
               "pct_expected", "expected", "status", "met", "required", "sort_order"]


def kpi_rows(spark: SparkSession, base: str) -> DataFrame:
    return conform_kpis(read_table(spark, base, "reforest_kpis"))


def reforest_kpis_conformed(spark: SparkSession, base: str) -> DataFrame:
    """Conformed KPI rows, published to a processed and a public folder."""
    out = run_dir(spark, "reforest_kpis")
    return publish(spark, kpi_rows(spark, base).select(*KPI_COLUMNS),
                   [f"{out}/processed/indicadores", f"{out}/public/indicadores"])


def publication_metadata(close: DataFrame, kpis: DataFrame) -> DataFrame:
    """One summary per entity with close rows, with its distinct indicators."""
    latest = close.groupBy("entity").agg(F.max("period").alias("_latest"))
    summary = close.join(latest, "entity").groupBy("entity").agg(
        period_key(F.min("period")).alias("first_period"),
        period_key(F.max("period")).alias("latest_period"),
        F.count_distinct("period").alias("periods"),
        F.bool_or(F.col("has_data") & (F.col("period") == F.col("_latest"))).alias("latest_has_data"),
    )
    ind = kpis.groupBy("entity").agg(F.count_distinct("indicator_id").alias("indicators"))
    return summary.join(ind, "entity", "left").select(
        "entity", "first_period", "latest_period", "periods",
        F.coalesce("indicators", F.lit(0)).cast("long").alias("indicators"), "latest_has_data")


def reforest_publication_metadata(spark: SparkSession, base: str) -> DataFrame:
    return publication_metadata(close_rows(spark, base), kpi_rows(spark, base))


def reforest_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole job: monthly totals, the indicator table published to both
    folders, and metadata. Returns the indicator table."""
    out = run_dir(spark, "reforest_report")
    write_many([(close_rows(spark, base).select(*CLOSE_COLUMNS), f"{out}/processed/total_mes", None),
                (kpi_rows(spark, base).select(*KPI_COLUMNS), f"{out}/processed/indicadores", None)])
    close = spark.read.parquet(f"{out}/processed/total_mes")
    kpis = spark.read.parquet(f"{out}/processed/indicadores")
    write_many([(close, f"{out}/public/total_mes", None), (kpis, f"{out}/public/indicadores", None),
                (publication_metadata(close, kpis), f"{out}/metadata", None)])
    return kpis
