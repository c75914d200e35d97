"""What dashboards and chat read about each entity: briefings of its latest month, and the snapshot of everything published.

Every program has a monthly table of its own. They meet here as (field, value)
lists, so one set of rules picks headlines and totals for all of them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions import clean_collapsed, make_period
from tablero.operators.joins import shuffled_join
from tablero.plans import casework, portfolio, recycling, reforest, school
from tablero.session import run_dir
from tablero.sources.publish import publish_documents
from tablero.sources.tables import read_table

FIGURES = "array<struct<field:string,value:double>>"


@dataclass(frozen=True)
class Headlines:
    """Measures that a briefing always names, and those that fill it up when few of these have a value."""
    configured: tuple[str, ...]
    fillers: tuple[str, ...] = ()


HEADLINES = {
    "rec": Headlines(("total_materiales_qq", "ingreso_bruto_total", "mujeres_activas"), ("pet_qq", "vidrio_total_qq")),
    "oil": Headlines(("oil_liters", "water_liters", "produced", "sold")),
    "edu": Headlines(("teachers", "students", "field_activities")),
    "mun": Headlines(("trainings", "new_assistance"), ("core_participants", "core_themes", "prioritised", "studies", "meetings")),
    "ref": Headlines(("planted", "hectares"), ("alive",)),
}
NOTES = {
    "school_close": ["logros_texto_base_para_informe", "alertas_notas", "fuente_soporte_criterio"],
    "reforest_close": ["logros_del_mes", "estado_reporte"],
}


def figures(columns: list[str] | tuple[str, ...]) -> Column:
    """The columns as a list of (field, value)."""
    return F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("value")) for c in columns]).cast(FIGURES)


def headline_figures(spec: Headlines, least: int = 3, most: int = 4) -> Column:
    """The configured figures that have a value; fewer than ``least`` are filled up with non-zero others to at most ``most``."""
    own = F.filter(figures(spec.configured), lambda x: x.value.isNotNull())
    others = F.filter(figures(spec.fillers), lambda x: x.value != 0)
    return F.when(F.size(own) >= least, own).otherwise(F.slice(F.concat(own, others), 1, most))


def month_facts(rows: DataFrame, spec: Headlines) -> DataFrame:
    """A program's monthly rows as ``entity``, ``period``, ``place`` in the sheet, ``headlines`` and ``totals`` (all its numbers)."""
    keys = {"entity", "period", "year", "month", "cycle_month", "row_idx", "row_id"}
    numbers = [f.name for f in rows.schema.fields if f.name not in keys and f.dataType.typeName() in ("double", "long", "integer")]
    place = [F.col(c) if c in rows.columns else F.lit(None).cast("long").alias(c) for c in ("row_idx", "row_id")]
    return rows.select("entity", "period", F.struct(*place).alias("place"), headline_figures(spec).alias("headlines"), figures(numbers).alias("totals"))


def program_months(spark: SparkSession, base: str, logs: portfolio.ProgramLogs, purchases: bool = False) -> DataFrame:
    """The monthly rows of all five programs as ``month_facts``; with ``purchases``, recycling has those sums too."""
    total = recycling.total_level(recycling.territory_zone_rollup(spark, base, logs.territory))
    if purchases:
        lines = recycling.purchases(spark, base).groupBy("entity", "year", "month").agg(
            F.sum("quantity").alias("purchased_quantity"), F.sum("paid_total").alias("purchases_paid"), F.count("*").alias("purchase_lines"))
        total = total.join(lines, ["entity", "year", "month"], "left")
    tables = {
        "rec": total.withColumn("period", make_period("year", "month")), "oil": logs.oil_months, "edu": school.typed_close(spark, base),
        "mun": casework.monthly_totals(logs.casework, casework.month_spine(logs.casework)), "ref": reforest.close_rows(spark, base),
    }
    return reduce(DataFrame.unionByName, [month_facts(rows, HEADLINES[program]) for program, rows in tables.items()])


def written_notes(spark: SparkSession, base: str) -> DataFrame:
    """What staff wrote in each closing row: ``entity``, ``row_id`` and its distinct texts without blanks."""
    def notes(table: str, columns: list[str]) -> DataFrame:
        texts = F.array_distinct(F.array_compact(F.array(*[clean_collapsed(c) for c in columns])))
        return read_table(spark, base, table, ["entity", "row_id", *columns]).select("entity", "row_id", texts.alias("notes")).where(F.size("notes") > 0)

    return reduce(DataFrame.unionByName, [notes(*item) for item in NOTES.items()])


def latest_briefings(sheets: DataFrame, months: DataFrame, notes: DataFrame) -> DataFrame:
    """Headlines, totals and notes of the latest month of each of ``sheets`` (``program``, ``entity``, ``latest_period``).

    Of several rows of that month the one highest in the sheet counts. An
    entity without such a row, or without notes, has empty lists.
    """
    wanted = sheets.select("program", "entity", "latest_period", F.to_date(F.concat("latest_period", F.lit("-01"))).alias("period"))
    row = months.join(wanted, ["entity", "period"], "left_semi").groupBy("entity").agg(
        F.min_by(F.struct("place", "headlines", "totals"), F.struct("place")).alias("row"))
    found = shuffled_join(wanted.join(row, "entity", "left").withColumn("row_id", F.col("row.place.row_id")), notes, ["entity", "row_id"], "left")
    empty = lambda c, of, kind: F.coalesce(F.col(of), F.array().cast(kind)).alias(c)
    return found.select("program", "entity", "latest_period", empty("headlines", "row.headlines", FIGURES), empty("notes", "notes", "array<string>"),
                        empty("totals", "row.totals", FIGURES))


def latest_month_briefings(spark: SparkSession, base: str) -> DataFrame:
    """The headlines and notes of every entity's latest month, written as JSON documents and read back."""
    logs = portfolio.stored_logs(spark, base)
    sheets = portfolio.fact_sheets(portfolio.program_indicators(spark, base, logs))
    briefs = latest_briefings(sheets, program_months(spark, base, logs), written_notes(spark, base)).drop("totals")
    return publish_documents(briefs, f"{run_dir(spark, 'briefings')}/resumenes")


# ---------------------------------------------------------------- the snapshot of everything

def indicators_by_bucket(scored: DataFrame, sheets: DataFrame) -> DataFrame:
    """The indicators of each entity's latest month as lists ``alert``, ``positive`` and ``neutral``, each with its figures and sentence."""
    latest = sheets.select("entity", F.to_date(F.concat("latest_period", F.lit("-01"))).alias("period"))
    rows = portfolio.describe(scored.join(latest, ["entity", "period"], "left_semi")).withColumn("bucket", portfolio.bucket(F.col("status"), F.col("required")))
    item = F.struct("indicator_id", "name", "value", "cumulative", "expected", "pct_expected", "status", "summary")
    lists = [F.sort_array(F.collect_list(F.when(F.col("bucket") == b, item))).alias(b) for b in ("alert", "positive", "neutral")]
    return rows.groupBy("entity").agg(*lists).select("entity", F.struct("alert", "positive", "neutral").alias("indicators"))


def entity_snapshots(scored: DataFrame, months: DataFrame, notes: DataFrame, cutoff: str) -> DataFrame:
    """One nested document per entity with indicator rows up to the cutoff.

    ``metadata`` tells the months covered and the counts of indicators,
    ``totals`` and ``headlines`` are the latest month's figures, ``notes`` what
    staff wrote about it, ``indicators`` all of that month by bucket, and
    ``narrative`` the sentences made of them.
    """
    sheets = portfolio.fact_sheets(scored, cutoff)
    valid = portfolio.valid_months(scored.select("entity", "period", F.lit(True).alias("has_data")), scored, cutoff)
    told = portfolio.snapshot(scored, valid, cutoff)
    briefs = latest_briefings(sheets, months, notes)
    metadata = F.struct("first_period", "latest_period", "periods", "valid_periods", F.size("figures").alias("indicators"),
                        F.col("n_alerts").alias("alerts"), F.col("n_positives").alias("positives"))
    narrative = F.struct("headline", "first_alerts", "first_positives")
    return (sheets.select("program", "entity", "first_period", "latest_period", "periods", "figures")
            .join(told.select("entity", "valid_periods", "headline", "first_alerts", "first_positives",
                              F.col("alerts").alias("n_alerts"), F.col("positives").alias("n_positives")), "entity")
            .join(briefs.select("entity", "totals", "headlines", "notes"), "entity")
            .join(indicators_by_bucket(scored, sheets), "entity")
            .select("program", "entity", metadata.alias("metadata"), "totals", "headlines", "notes", "indicators", narrative.alias("narrative")))


def portfolio_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The whole cross-program job: a document per entity from everything that the programs publish, and
    the comparison between entities, both written as JSON. Returns the documents."""
    out = run_dir(spark, "portfolio")
    logs = portfolio.stored_logs(spark, base)
    scored = portfolio.fill_status(portfolio.program_indicators(spark, base, logs))
    docs = entity_snapshots(scored, program_months(spark, base, logs, purchases=True), written_notes(spark, base), portfolio.REPORT_CUTOFF)
    valid = portfolio.valid_months(scored.select("entity", "period", F.lit(True).alias("has_data")), scored, portfolio.REPORT_CUTOFF)
    latest = shuffled_join(scored, portfolio.latest_valid(valid), ["entity", "period"]).withColumn("bucket", portfolio.bucket(F.col("status"), F.col("required")))
    with ThreadPoolExecutor(max_workers=2) as pool:
        jobs = [(docs, f"{out}/snapshot"), (portfolio.compare(latest, valid), f"{out}/comparison")]
        return list(pool.map(lambda job: publish_documents(*job), jobs))[0]
