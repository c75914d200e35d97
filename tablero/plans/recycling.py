"""Recycling program: territory reports and purchase lines.

Territory reports arrive one row per territory and month with head counts,
collected quantities (quintals) and income. They roll up to zone and to the
program total with a rule per column (mean, max or sum), and the total level
is scored against monthly targets. Purchase lines from collectors are typed,
their month recovered from the month cell or the record key, and summed by
month, zone, municipality and material.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.functions import (
    clean_text,
    collapsed_form,
    make_period,
    month_from_abbr_es,
    parse_flag,
    search_form,
    slug_form,
    trim_ws,
    with_numbers,
    with_rejected,
)
from tablero.functions.dates import MONTH_ABBR_ES
from tablero.functions.flags import DATA_FLAG_TOKENS
from tablero.operators import scoring
from tablero.session import run_dir
from tablero.sources.publish import publish, write_many, write_table
from tablero.sources.tables import landed_once, read_table

# Roll-up rule per territory-report column.
MEAN_COLUMNS = ["mujeres_activas", "mujeres_actividades", "mujeres_comercializacion",
                "mujeres_comercializacion_no_inscritas", "ingreso_diario_lideresa"]
MAX_COLUMNS = ["mujeres_inscritas_total"]
SUM_COLUMNS = ["total_materiales_qq", "pet_qq", "vidrio_total_qq", "aluminio_qq", "carton_qq", "chatarra_qq",
               "ingreso_bruto_total", "ingreso_bruto_lideresas", "ingreso_bruto_municipalidad"]
REPORT_MEASURES = MEAN_COLUMNS + MAX_COLUMNS + SUM_COLUMNS

TOTAL = "TOTAL"

# Monthly targets of the program total.
MONTHLY_TARGETS = {
    "total_materiales_qq": 1630.0,
    "pet_qq": 153.0,
    "vidrio_total_qq": 1018.0,
    "ingreso_bruto_total": 40727.0,
    "ingreso_bruto_lideresas": 36655.0,
    "ingreso_bruto_municipalidad": 4073.0,
    "ingreso_diario_lideresa": 135.0,
}

# Published indicators: id, monthly measure or ratio, unit, monthly target.
REPORT_INDICATORS = [
    ("materiales_generales", "total_materiales_qq", "qq", 1630.0),
    ("pet", "pet_qq", "qq", 153.0),
    ("vidrio", "vidrio_total_qq", "qq", 1018.0),
    ("ingreso_bruto_total", "ingreso_bruto_total", "GTQ", 40727.0),
    ("ingreso_bruto_mujeres", "ingreso_bruto_lideresas", "GTQ", 36655.0),
    ("ingreso_bruto_municipalidades", "ingreso_bruto_municipalidad", "GTQ", 4073.0),
    ("ingreso_diario_lideresa", "ingreso_diario_lideresa", "GTQ/día", 135.0),
    ("participacion_actividades", "activity_share", "proporción", 0.75),
    ("participacion_comercializacion", "selling_share", "proporción", 0.60),
]

# Purchase-line number columns and their typed names.
PURCHASE_NUMBERS = {
    "quantity": "cantidad",
    "paid_unit": "pagado_unit_gtq",
    "sold_unit": "precio_vendido_unit_gtq",
    "paid_total": "gtq_total_pagados",
    "sale_total": "ingreso_total_venta",
    "coop_income": "ingreso_cooperativa",
}


def _int_of(c: str) -> Column:
    """Whole number of a parsed double, rounding half to even."""
    return F.bround(F.col(c), 0).try_cast("int")


# ---------------------------------------------------------------- territory reports

def type_reports(raw: DataFrame) -> DataFrame:
    """Typed territory reports, keeping rows flagged as carrying data."""
    kept = raw.filter(parse_flag("has_any_data", DATA_FLAG_TOKENS))
    typed = with_numbers(kept, {**{c: c for c in REPORT_MEASURES}, "_year": "anio", "_month": "mes_num"})
    return typed.select(
        "row_id", "entity", "row_idx",
        _int_of("_year").alias("year"), _int_of("_month").alias("month"),
        trim_ws("zona").alias("zone"), trim_ws("territorio").alias("territory"),
        *REPORT_MEASURES,
    )


TYPED_REPORT_COLUMNS = ["row_id", "entity", "year", "month", "zone", "territory", "mujeres_activas",
                        "mujeres_inscritas_total", "total_materiales_qq", "pet_qq", "vidrio_total_qq",
                        "ingreso_bruto_total"]


def typed_reports(spark: SparkSession, base: str) -> DataFrame:
    return type_reports(read_table(spark, base, "territory_reports"))


def territory_reports_typed(spark: SparkSession, base: str) -> DataFrame:
    return typed_reports(spark, base).select(*TYPED_REPORT_COLUMNS)


def rollup_reports(typed: DataFrame) -> DataFrame:
    """Zone and program-total levels from territory rows, in one grouping-sets
    aggregate (one scan, one shuffle). The total level is labelled 'TOTAL'."""
    terr = typed.filter(F.coalesce(F.col("territory") != TOTAL, F.lit(True)))
    aggs = [F.avg(c).alias(c) for c in MEAN_COLUMNS]
    aggs += [F.max(c).alias(c) for c in MAX_COLUMNS]
    aggs += [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in SUM_COLUMNS]
    aggs += [F.count_distinct("territory").alias("territories"), F.grouping("zone").alias("_total")]
    rolled = terr.groupingSets(
        [["entity", "year", "month", "zone"], ["entity", "year", "month"]], "entity", "year", "month", "zone"
    ).agg(*aggs)
    return rolled.withColumn("zone", F.when(F.col("_total") == 1, F.lit(TOTAL)).otherwise(F.col("zone"))).drop("_total")


ROLLUP_COLUMNS = ["entity", "year", "month", "zone", "territories", "mujeres_activas", "mujeres_actividades",
                  "mujeres_inscritas_total", "ingreso_diario_lideresa", "total_materiales_qq", "pet_qq",
                  "vidrio_total_qq", "ingreso_bruto_total", "ingreso_bruto_lideresas", "ingreso_bruto_municipalidad"]


def territory_zone_rollup(spark: SparkSession, base: str, rolled: DataFrame | None = None) -> DataFrame:
    """The zone and total levels; from ``rolled`` when a job has rolled the reports up already."""
    return (rolled or rollup_reports(typed_reports(spark, base))).select(*ROLLUP_COLUMNS)


def total_level(rolled: DataFrame) -> DataFrame:
    return rolled.filter(F.col("zone") == TOTAL)


def participation_ratios(total: DataFrame) -> DataFrame:
    """Shares of active women taking part in activities and in selling, as
    ratios of means."""
    return total.select("entity", "year", "month", *[c.alias(n) for n, c in participation_shares().items()])


def participation_shares() -> dict[str, Column]:
    active = F.col("mujeres_activas")
    selling = F.col("mujeres_comercializacion") + F.col("mujeres_comercializacion_no_inscritas")
    return {"activity_share": scoring.ratio(F.col("mujeres_actividades"), active), "selling_share": scoring.ratio(selling, active)}


def indicator_rows(total: DataFrame) -> DataFrame:
    """The nine published indicators per entity and month against their monthly targets; one without a value has no row."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("indicator_id"), F.lit(unit).alias("unit"), F.col(m).cast("double").alias("value"), F.lit(t).alias("target"))
        for i, m, unit, t in REPORT_INDICATORS]))
    long = total.withColumns(participation_shares()).select("entity", "year", "month", rows.alias("r")).select("entity", "year", "month", "r.*")
    ratio = F.col("value") / F.col("target")
    return long.filter(F.col("value").isNotNull()).select("*", ratio.alias("ratio"), scoring.light(ratio).alias("status"))


def recycling_indicators(spark: SparkSession, base: str, rolled: DataFrame | None = None) -> DataFrame:
    """The indicator table, written and read back; from ``rolled`` when a job has rolled the reports up already."""
    rows = indicator_rows(total_level(rolled or rollup_reports(typed_reports(spark, base))))
    return publish(spark, rows, [f"{run_dir(spark, 'recycling_indicators')}/indicadores"])


def zone_months(rolled: DataFrame) -> DataFrame:
    """The zone level with a yyyy-mm key and the month's abbreviation, both null without a valid month."""
    zones = rolled.filter(F.coalesce(F.upper("zone") != TOTAL, F.lit(True)))
    known = F.col("year").isNotNull() & F.col("month").between(1, 12)
    names = F.array(*[F.lit(m) for m in MONTH_ABBR_ES])
    return zones.select(
        "entity", "year", "month", F.when(known, F.format_string("%04d-%02d", "year", "month")).alias("month_key"),
        F.when(known, F.get(names, F.col("month") - 1)).alias("month_name"), "zone", "territories", *REPORT_MEASURES)


def recycling_zone_month(spark: SparkSession, base: str) -> DataFrame:
    """The zone table as dashboards read it, written and read back."""
    return publish(spark, zone_months(rollup_reports(typed_reports(spark, base))), [f"{run_dir(spark, 'recycling_zones')}/zona_mes"])


def recycling_participation_ratios(spark: SparkSession, base: str) -> DataFrame:
    return participation_ratios(total_level(rollup_reports(typed_reports(spark, base))))


def monthly_target_scores(total: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """Each total measure against its monthly target with the standard light."""
    targets = targets or MONTHLY_TARGETS
    long = total.select("entity", "year", "month", *[F.col(c).cast("double") for c in targets]).unpivot(
        ["entity", "year", "month"], list(targets), "measure", "value")
    staged = long.select("entity", "year", "month", "measure",
                         F.coalesce(F.col("value"), F.lit(0.0)).alias("value"),
                         scoring.lookup("measure", targets).alias("target"))
    v, t = F.col("value"), F.col("target")
    return staged.select(
        "entity", "year", "month", "measure", "value", "target",
        scoring.ratio(v, t).alias("ratio"),
        F.when(t.isNull() | (t <= 0), F.lit(scoring.GREY)).otherwise(scoring.light(scoring.ratio(v, t))).alias("status"),
        F.coalesce((t > 0) & (v >= t), F.lit(False)).alias("met"),
    )


def monthly_target_status(spark: SparkSession, base: str) -> DataFrame:
    return monthly_target_scores(total_level(rollup_reports(typed_reports(spark, base))))


def previous_month(total: DataFrame, measure: str = "total_materiales_qq") -> DataFrame:
    """Each month against the previous calendar month (a self left join on the
    month before, so December feeds the next January)."""
    cur = total.select("entity", "year", "month", F.col(measure).alias("value"),
                       make_period(F.col("year"), F.col("month")).alias("_p"))
    prev = cur.select(F.col("entity").alias("_e"), F.add_months("_p", 1).alias("_p"), F.col("value").alias("previous"))
    joined = cur.join(prev, (F.col("entity") == F.col("_e")) & (cur["_p"] == prev["_p"]), "left")
    return joined.select(
        "entity", "year", "month", "value", "previous",
        (F.col("value") - F.col("previous")).alias("change"),
        F.when(F.col("previous").isNull(), F.lit("baseline"))
        .when(F.col("value") >= F.col("previous"), F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def compare_previous_month(spark: SparkSession, base: str) -> DataFrame:
    return previous_month(total_level(rollup_reports(typed_reports(spark, base))))


def preferred_rows(typed: DataFrame) -> DataFrame:
    """One report per entity and month: the first TOTAL row, else the first row.

    The minimum of (not-total, row_idx, row_id) picks it in a grouped
    aggregate, which combines map-side."""
    not_total = F.when(F.col("territory") == TOTAL, 0).otherwise(1)
    picked = typed.groupBy("entity", "year", "month").agg(F.min(F.struct(not_total.alias("nt"), "row_idx", "row_id")).alias("p"))
    return picked.select("entity", "year", "month", F.col("p.row_id").alias("chosen_row_id"),
                         (F.col("p.nt") == 0).alias("from_total"))


def preferred_total_row(spark: SparkSession, base: str) -> DataFrame:
    return preferred_rows(typed_reports(spark, base))


def top_contributors(typed: DataFrame) -> DataFrame:
    """Top zone and top eight territories by collected volume per month."""
    terr = typed.filter(F.coalesce(F.col("territory") != TOTAL, F.lit(True)))
    keys = ["entity", "year", "month"]

    def level(dim: str, label: str, k: int) -> DataFrame:
        sums = (terr.filter(F.col(dim).isNotNull()).groupBy(*keys, dim)
                .agg(F.coalesce(F.sum("total_materiales_qq"), F.lit(0.0)).alias("volume"))
                .filter(F.col("volume") > 0))
        w = Window.partitionBy(*keys).orderBy(F.desc("volume"), F.asc(dim))
        return (sums.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                .select(*keys, F.lit(label).alias("level"), F.col(dim).alias("name"), "volume", "rank"))

    return level("zone", "zone", 1).unionByName(level("territory", "territory", 8))


def top_territories(spark: SparkSession, base: str) -> DataFrame:
    return top_contributors(typed_reports(spark, base))


# ---------------------------------------------------------------- purchase lines

def _month_of(text: Column) -> Column:
    """Month number from a number (1-12) or an exact upper-case abbreviation."""
    n = F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))
    return F.coalesce(F.when(n.between(1, 12), n), month_from_abbr_es(text))


# Cells that a typed purchase line is made of.
PURCHASE_CELLS = ["row_id", "entity", "record_key", "anio", "mes", "recolector", "municipio_origen", "zona_codigo", "material",
                  *PURCHASE_NUMBERS.values()]


def type_purchases(raw: DataFrame, once: bool = True) -> DataFrame:
    """Typed purchase lines, one per row_id (re-landed copies collapse) unless ``once`` is off."""
    lines = raw.select(*PURCHASE_CELLS).filter(clean_text("record_key").isNotNull())
    if once:
        lines = landed_once(lines)
    typed = with_numbers(lines, {**PURCHASE_NUMBERS, "_year": "anio"})
    mes = F.upper(trim_ws("mes"))
    from_key = F.upper(trim_ws(F.get(F.split(F.col("record_key"), r"\|"), 1)))
    month_text = F.when(mes.isNull() | (mes == ""), from_key).otherwise(mes)
    return typed.select(
        "row_id", "entity",
        _int_of("_year").alias("year"),
        _month_of(month_text).alias("month"),
        trim_ws("recolector").alias("collector"),
        trim_ws("municipio_origen").alias("municipality"),
        trim_ws("zona_codigo").alias("zone"),
        trim_ws("material").alias("material"),
        *PURCHASE_NUMBERS.keys(),
    )


def purchases(spark: SparkSession, base: str) -> DataFrame:
    return type_purchases(read_table(spark, base, "recycling_purchases"))


def purchases_typed(spark: SparkSession, base: str) -> DataFrame:
    """Typed purchase lines, written as the purchase detail table."""
    out = run_dir(spark, "purchases")
    return publish(spark, purchases(spark, base), [f"{out}/detalle_compras"])


def material_summary(lines: DataFrame) -> DataFrame:
    """Measures summed by month, zone, municipality and material; unit prices
    are summed like quantities, as the program publishes them."""
    return lines.groupBy("entity", "year", "month", "zone", "municipality", "material").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in PURCHASE_NUMBERS],
    )


def purchases_material_summary(spark: SparkSession, base: str) -> DataFrame:
    return material_summary(purchases(spark, base))


def collector_years(lines: DataFrame) -> DataFrame:
    """Yearly statement per collector: lines, active months, sums and the share of the entity's payments.

    Spellings that differ in case, accents or spacing are one collector, and
    lines without a name are one more.
    """
    named = lines.withColumn("collector", F.nullif(slug_form("collector"), F.lit("")))
    sums = named.groupBy("entity", "year", "collector").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("month").alias("active_months"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ["quantity", "paid_total", "sale_total", "coop_income"]])
    paid = F.sum("paid_total").over(Window.partitionBy("entity", "year"))
    return sums.withColumn("paid_share", F.when(paid != 0, F.col("paid_total") / paid))


def collector_year_statement(spark: SparkSession, base: str) -> DataFrame:
    return collector_years(purchases(spark, base))


def material_shares(lines: DataFrame, k: int = 12) -> DataFrame:
    """Each material's share of the month's quantity, top ``k`` per month."""
    keys = ["entity", "year", "month"]
    sums = (lines.filter(F.col("material").isNotNull() & (F.col("material") != ""))
            .groupBy(*keys, "material").agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"))
            .filter(F.col("quantity") > 0))
    month_total = F.sum("quantity").over(Window.partitionBy(*keys))
    w = Window.partitionBy(*keys).orderBy(F.desc("quantity"), F.asc("material"))
    return (sums.withColumn("share", F.col("quantity") / month_total)
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(*keys, "material", "quantity", "share", "rank"))


def material_share_top12(spark: SparkSession, base: str) -> DataFrame:
    return material_shares(purchases(spark, base))


def largest_measure_totals(lines: DataFrame, measures: list[str] | None = None, k: int = 5) -> DataFrame:
    """Per row, the non-zero measure of largest magnitude (earlier measure on
    ties); summed per municipality; the ``k`` largest totals per entity."""
    measures = measures or ["quantity", "paid_total", "sale_total", "coop_income"]
    cands = F.array(*[
        F.when(F.col(m).isNotNull() & (F.col(m) != 0),
               F.struct(F.abs(F.col(m)).alias("a"), F.lit(-i).alias("p"), F.col(m).alias("v")))
        for i, m in enumerate(measures)
    ])
    per_row = lines.filter(F.col("municipality").isNotNull()).select(
        "entity", "municipality", F.array_max(F.array_compact(cands)).getField("v").alias("m"))
    totals = per_row.filter(F.col("m").isNotNull()).groupBy("entity", "municipality").agg(F.sum("m").alias("total"))
    w = Window.partitionBy("entity").orderBy(F.desc(F.abs("total")), F.asc("municipality"))
    return totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_dimensions(spark: SparkSession, base: str) -> DataFrame:
    return largest_measure_totals(purchases(spark, base)).select("entity", "municipality", "total", "rank")


def number_audit(raw: DataFrame) -> DataFrame:
    """Per distinct row_id, the number columns whose non-blank cell failed."""
    return with_rejected(landed_once(raw), list(PURCHASE_NUMBERS.values())).select("row_id", "rejected")


def locale_number_audit(spark: SparkSession, base: str) -> DataFrame:
    return number_audit(read_table(spark, base, "recycling_purchases", ["row_id", *PURCHASE_NUMBERS.values()]))


def text_forms(df: DataFrame, col: str) -> DataFrame:
    """Distinct raw labels with their trimmed, collapsed, slug and search forms."""
    raw = df.select(F.col(col).alias("raw")).filter(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", trim_ws("raw").alias("trimmed"), collapsed_form("raw").alias("collapsed"),
                      slug_form("raw").alias("slug"), search_form("raw").alias("search"))


def clean_text_forms(spark: SparkSession, base: str) -> DataFrame:
    return text_forms(read_table(spark, base, "recycling_purchases", ["municipio_origen"]), "municipio_origen")


def recycling_monthly_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole job: territory, zone and total tables, nine indicators
    (seven measures and two participation ratios), and the purchase
    detail and summary, written as tables. Returns the indicator table."""
    out = run_dir(spark, "recycling_report")
    typed = publish(spark, typed_reports(spark, base), [f"{out}/territorio_mes"])
    rolled = publish(spark, rollup_reports(typed), [f"{out}/zona_total_mes"])
    total = total_level(rolled)
    lines = purchases(spark, base)
    write_many([(indicator_rows(total), f"{out}/indicadores", None), (lines, f"{out}/detalle_compras", None)])
    write_table(material_summary(spark.read.parquet(f"{out}/detalle_compras")), f"{out}/materiales_resumen_mes")
    return spark.read.parquet(f"{out}/indicadores")
