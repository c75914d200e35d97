"""School education program: one closing row per school month.

Each entity closes its month on one sheet row: a period key, whether the month
counts toward the school-cycle targets, the month of the cycle, and counts of
teachers, students, centres, field activities, gardens and so on. The job
types those rows, keeps one row per month (the last one entered), and scores
three pacing models:

* recurrent: months that met a monthly standard against cycle months elapsed;
* profiled: the running total of months that count against a seasonal share
  of the annual target;
* milestone: half the target due from June, the whole target from October.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions import clean_text, month_name_es, parse_flag, period_from_key, period_key, with_numbers
from tablero.functions.flags import COUNTING_FLAG_TOKENS
from tablero.operators import scoring
from tablero.operators.windows import flag_latest, running_count, running_total
from tablero.session import run_dir
from tablero.sources.publish import publish, write_many
from tablero.sources.tables import read_table

# Count columns of the closing sheet and their names in the typed table.
COUNT_COLUMNS = {
    "teachers": "docentes_atendidos_este_mes",
    "students": "estudiantes_atendidos_este_mes",
    "centres": "centros_educativos_atendidos",
    "field_activities": "actividades_de_campo_ejecutadas",
    "workshops": "talleres_ejecutados",
    "school_trips": "giras_educativas",
    "school_gardens": "huertos_escolares",
    "materials": "materiales_entregados",
    "training_hours": "horas_de_formacion_docente",
    "volunteers": "voluntarios_activos",
}
TEXT_COLUMNS = ["logros_texto_base_para_informe", "alertas_notas", "fuente_soporte_criterio"]

TEACHER_STANDARD = 121.0  # teachers to reach each month that counts
SCHOOL_CYCLE_MONTHS = 8  # months in the school cycle
FIELD_ACTIVITY_TARGET = 128.0  # field activities per year
GARDEN_TARGET = 8.0  # school gardens per year


@dataclass(frozen=True)
class IndicatorSpec:
    """One scored indicator of the closing sheet."""
    indicator_id: str
    model: str  # recurrent, profiled or milestone
    target: float  # monthly standard (recurrent) or annual target
    measure: str | None = None  # count column; none when the sheet does not carry it


# Published indicators. One without a measure is reported as zero, so its gap shows.
REPORT_INDICATORS = [
    IndicatorSpec("docentes_capacitados", "recurrent", TEACHER_STANDARD, "teachers"),
    IndicatorSpec("centros_cobertura", "recurrent", 50.0, "centres"),
    IndicatorSpec("municipios_actividad_pedagogica", "recurrent", 13.0),
    IndicatorSpec("estudiantes_atendidos", "recurrent", 3514.0, "students"),
    IndicatorSpec("actividades_campo", "profiled", FIELD_ACTIVITY_TARGET, "field_activities"),
    IndicatorSpec("estudiantes_actividades_campo", "profiled", 3514.0),
    IndicatorSpec("act_reforestacion", "profiled", 20.0),
    IndicatorSpec("act_monitoreo_reforestadas", "profiled", 8.0),
    IndicatorSpec("act_tul", "profiled", 10.0),
    IndicatorSpec("act_ferias", "profiled", 16.0),
    IndicatorSpec("act_giras", "profiled", 24.0, "school_trips"),
    IndicatorSpec("act_limpiezas", "profiled", 24.0),
    IndicatorSpec("jovenes_formados_diplomado", "milestone", 120.0),
    IndicatorSpec("propuestas_juveniles", "milestone", 12.0),
    IndicatorSpec("capitales_semilla", "milestone", 4.0),
    IndicatorSpec("act_huertos", "milestone", GARDEN_TARGET, "school_gardens"),
    IndicatorSpec("act_murales", "milestone", 4.0),
    IndicatorSpec("act_centros_acopio", "milestone", 8.0),
    IndicatorSpec("act_proyectos_gestion", "milestone", 2.0),
]


def type_close(raw: DataFrame) -> DataFrame:
    """Typed closing rows; template rows (all counts zero, no text) are dropped.

    Counts use the grouped dialect (every comma groups thousands) and default
    to 0. The cycle month is 0 when blank or unreadable.
    """
    typed = with_numbers(raw, COUNT_COLUMNS, grouped=True, default=0.0)
    typed = with_numbers(typed, {"_cycle": "mes_del_ciclo_escolar"}, grouped=True)
    cycle = F.when(F.col("_cycle") == F.floor("_cycle"), F.col("_cycle").try_cast("int"))
    any_count = F.greatest(*[F.col(c) != 0 for c in COUNT_COLUMNS])
    any_text = F.greatest(*[clean_text(c).isNotNull() for c in TEXT_COLUMNS])
    return typed.select(
        "row_id", "entity", "row_idx",
        period_from_key("mes_clave").alias("period"),
        parse_flag("aporta_a_metas_del_ciclo", COUNTING_FLAG_TOKENS).alias("counts_toward"),
        F.coalesce(cycle, F.lit(0)).alias("cycle_month"),
        *COUNT_COLUMNS.keys(),
        (any_count | any_text).alias("_keep"),
    ).filter("_keep").drop("_keep")


TYPED_COLUMNS = ["row_id", "entity", "period", "counts_toward", "cycle_month", "teachers", "field_activities",
                 "school_gardens", "students"]


def typed_close(spark: SparkSession, base: str) -> DataFrame:
    return type_close(read_table(spark, base, "school_close"))


def school_close_typed(spark: SparkSession, base: str) -> DataFrame:
    return typed_close(spark, base).select(*TYPED_COLUMNS)


def monthly_rows(typed: DataFrame) -> DataFrame:
    """One row per entity and period: the one entered last (largest row_idx).

    A grouped max over a struct keeps this a partial aggregation, so a skewed
    entity is combined map-side before the shuffle.
    """
    cols = ["counts_toward", "cycle_month", *COUNT_COLUMNS.keys()]
    picked = (
        typed.filter(F.col("period").isNotNull())
        .groupBy("entity", "period")
        .agg(F.max(F.struct("row_idx", *cols)).alias("r"))
    )
    return picked.select("entity", "period", *[F.col(f"r.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------- pacing models

def recurrent_pace(cumulative: Column) -> tuple[Column, Column, Column]:
    """Expected, required and status of months met against cycle months elapsed."""
    counts = F.col("counts_toward")
    expected = F.when(counts, F.col("cycle_month").cast("double")).otherwise(F.lit(0.0))
    return expected, counts, F.when(~counts, F.lit(scoring.GREY)).otherwise(scoring.light(scoring.ratio(cumulative, expected)))


def profiled_pace(cumulative: Column, target: Column, shares: list[float] | None = None) -> tuple[Column, Column, Column]:
    """Expected, required and status of a running total against T x share[month]."""
    counts = F.col("counts_toward")
    expected = F.when(counts, target * scoring.season_share(F.month("period"), shares)).otherwise(F.lit(0.0))
    status = (F.when(~counts, F.lit(scoring.GREY)).when(expected == 0, F.lit(scoring.RED))
              .otherwise(scoring.light(scoring.ratio(cumulative, expected))))
    return expected, counts, status


def milestone_pace(cumulative: Column, target: Column) -> tuple[Column, Column, Column]:
    """Expected, required and status when half the target is due June to September and all of it from October."""
    m = F.month("period")
    mid, end = F.col("counts_toward") & m.between(6, 9), F.col("counts_toward") & (m >= 10)
    expected = F.when(mid, target / 2.0).when(end, target).otherwise(F.lit(0.0))
    status = (
        F.when(mid, F.when(cumulative >= expected, F.lit(scoring.GREEN))
               .when(cumulative >= expected * 0.85, F.lit(scoring.YELLOW))
               .otherwise(F.lit(scoring.BLUE)))
        .when(end, scoring.light(scoring.ratio(cumulative, expected)))
        .otherwise(F.lit(scoring.GREY))
    )
    return expected, mid | end, status


def _paced(df: DataFrame, cumulative: Column, pace: tuple[Column, Column, Column]) -> DataFrame:
    expected, required, status = pace
    return df.select("*", expected.alias("expected"), required.alias("required"),
                     scoring.ratio(cumulative, expected).alias("pct_expected"), status.alias("status"))


def score_recurrent(monthly: DataFrame, measure: str, standard: float, cycle: int = SCHOOL_CYCLE_MONTHS) -> DataFrame:
    """Months that met the monthly standard so far, against cycle months elapsed."""
    df = monthly.withColumn("met", F.col("counts_toward") & (F.col(measure) >= standard))
    df = running_count(df, F.col("met"), "months_met", ["entity"])
    months = F.col("months_met").cast("double")
    return _paced(df, months, recurrent_pace(months)).withColumn("pct_year", F.col("months_met") / F.lit(float(cycle)))


def score_profiled(monthly: DataFrame, measure: str, target: float, shares: list[float] | None = None) -> DataFrame:
    """Running total of counting months against T x share[month]."""
    df = running_total(monthly.withColumn("value", F.col(measure).cast("double")), "value", "cumulative", ["entity"],
                       gate=F.col("counts_toward"))
    return _paced(df, F.col("cumulative"), profiled_pace(F.col("cumulative"), F.lit(float(target)), shares))


def score_milestone(monthly: DataFrame, measure: str, target: float) -> DataFrame:
    """Running total of counting months against half the target from June and all of it from October."""
    df = running_total(monthly, measure, "cumulative", ["entity"], gate=F.col("counts_toward"))
    return _paced(df, F.col("cumulative"), milestone_pace(F.col("cumulative"), F.lit(float(target))))


def _monthly(spark: SparkSession, base: str) -> DataFrame:
    return monthly_rows(typed_close(spark, base))


def school_recurrent_score(spark: SparkSession, base: str) -> DataFrame:
    return score_recurrent(_monthly(spark, base), "teachers", TEACHER_STANDARD).select(
        "entity", "period", "met", "months_met", "expected", "pct_expected", "pct_year", "required", "status")


def school_profiled_score(spark: SparkSession, base: str) -> DataFrame:
    return score_profiled(_monthly(spark, base), "field_activities", FIELD_ACTIVITY_TARGET).select(
        "entity", "period", "value", "cumulative", "expected", "pct_expected", "required", "status")


def school_milestone_score(spark: SparkSession, base: str) -> DataFrame:
    return score_milestone(_monthly(spark, base), "school_gardens", GARDEN_TARGET).select(
        "entity", "period", "cumulative", "expected", "pct_expected", "required", "status")


def overall_status(statuses: DataFrame) -> DataFrame:
    """Worst colour per entity and month with a count of each colour.

    ``statuses`` has entity, period, indicator_id, status and a ``met`` flag
    that is only set on recurrent rows.
    """
    counts = [F.count_if(F.col("status") == c).cast("int").alias(f"{c}s") for c in
              [scoring.RED, scoring.YELLOW, scoring.BLUE, scoring.GREEN, scoring.GREY]]
    agg = statuses.groupBy("entity", "period").agg(
        F.collect_set("status").alias("_set"),
        *counts,
        F.max(F.coalesce(F.col("recurrent_met"), F.lit(False)).cast("int")).alias("recurrent_met"),
    )
    return agg.select(
        "entity", "period", scoring.worst_status(F.col("_set")).alias("overall"),
        F.col("reds"), F.col("yellows"), F.col("blues"), F.col("greens"), F.col("greys"), "recurrent_met",
    )


def school_overall_status(spark: SparkSession, base: str) -> DataFrame:
    monthly = _monthly(spark, base)
    rec = score_recurrent(monthly, "teachers", TEACHER_STANDARD).select(
        "entity", "period", "status", F.col("met").alias("recurrent_met"))
    prof = score_profiled(monthly, "field_activities", FIELD_ACTIVITY_TARGET).select(
        "entity", "period", "status", F.lit(None).cast("boolean").alias("recurrent_met"))
    mile = score_milestone(monthly, "school_gardens", GARDEN_TARGET).select(
        "entity", "period", "status", F.lit(None).cast("boolean").alias("recurrent_met"))
    return overall_status(rec.unionByName(prof).unionByName(mile))


def publication_metadata(typed: DataFrame) -> DataFrame:
    """First and latest period, latest month name, period count and list."""
    dated = typed.filter(F.col("period").isNotNull())
    return dated.groupBy("entity").agg(
        period_key(F.min("period")).alias("first_period"),
        period_key(F.max("period")).alias("latest_period"),
        month_name_es(F.month(F.max("period"))).alias("latest_month_name"),
        F.count_distinct("period").alias("periods"),
        F.array_join(F.sort_array(F.collect_set(period_key("period"))), ", ").alias("period_list"),
    )


def school_publication_metadata(spark: SparkSession, base: str) -> DataFrame:
    return publication_metadata(typed_close(spark, base))


def school_latest_month(spark: SparkSession, base: str) -> DataFrame:
    """Each kept row, flagged when its period is the entity's latest.

    The latest period comes from a grouped max joined back, rather than a
    window over raw rows, so a skewed entity is never sorted in one task.
    """
    typed = typed_close(spark, base).filter(F.col("period").isNotNull()).select("row_id", "entity", "period")
    latest = typed.groupBy("entity").agg(F.max("period").alias("_latest"))
    return typed.join(latest, "entity").select(
        "row_id", "entity", "period", (F.col("period") == F.col("_latest")).alias("is_latest"))


REPORT_COLUMNS = ["entity", "period", "indicator_id", "value", "cumulative", "target_year", "expected", "pct_expected",
                  "pct_year", "required", "status"]


def score_indicators(monthly: DataFrame, specs: list[IndicatorSpec] | None = None, cycle: int = SCHOOL_CYCLE_MONTHS) -> DataFrame:
    """Every indicator of ``specs`` per entity and month, scored by its model.

    A recurrent indicator accumulates months that met its standard, and its
    year's target is the ``cycle``; the others accumulate their counts. All are
    stacked first, so one window computes every running total.
    """
    rows = F.explode(F.array(*[
        F.struct(F.lit(s.indicator_id).alias("indicator_id"), F.lit(s.model).alias("model"), F.lit(float(s.target)).alias("target"),
                 (F.col(s.measure).cast("double") if s.measure else F.lit(0.0)).alias("value"))
        for s in specs or REPORT_INDICATORS]))
    long = monthly.select("entity", "period", "counts_toward", "cycle_month", rows.alias("r")).select(
        "entity", "period", "counts_toward", "cycle_month", "r.*")
    model, target, cumulative = F.col("model"), F.col("target"), F.col("cumulative")
    met = (F.col("value") >= target).cast("double")
    long = long.withColumn("step", F.when(model == "recurrent", met).otherwise(F.col("value")))
    long = running_total(long, "step", "cumulative", ["entity", "indicator_id"], gate=F.col("counts_toward"))
    paces = zip(recurrent_pace(cumulative), profiled_pace(cumulative, target), milestone_pace(cumulative, target))
    pace = tuple(F.when(model == "recurrent", r).when(model == "profiled", p).otherwise(m) for r, p, m in paces)
    year = F.when(model == "recurrent", F.lit(float(cycle))).otherwise(target)
    return _paced(long.withColumn("target_year", year), cumulative, pace).withColumn(
        "pct_year", cumulative / F.col("target_year")).select(*REPORT_COLUMNS)


def school_close_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole job: typed monthly totals, scored indicators and metadata,
    written as tables. Returns the indicator table."""
    out = run_dir(spark, "school_report")
    typed = typed_close(spark, base)
    monthly = flag_latest(monthly_rows(typed), ["entity"])
    monthly = publish(spark, monthly, [f"{out}/total_mes"])
    write_many([(score_indicators(monthly), f"{out}/indicadores", None),
                (publication_metadata(typed), f"{out}/metadata", None)])
    return spark.read.parquet(f"{out}/indicadores")
