"""Municipal support program: five casework logs.

Trainings, technical assistance, studies, waste-plan (PIRDES) follow-up and
meetings are logged by hand, most with checkbox columns for municipalities,
themes and sectors. The job types and validates each log into a detail table,
breaks trainings and assistance down by label, counts projects and plans once
in the month they are first seen, measures data quality per month, and scores
cumulative figures against a pro-rata share of the annual target.

Every monthly figure is reported on the entity's month spine: the months in
which any log has a dated row, valid or not. Gaps between them stay gaps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions import clean_collapsed, clean_text, fold, month_start, parse_flag, period_key, trim_ws, with_dates, with_numbers
from tablero.functions.numbers import first_parsed
from tablero.functions.text import sql_fold
from tablero.operators import scoring
from tablero.operators.conform import classify_first_match, to_monthly_wide
from tablero.operators.labels import collect_checked, contains_any, join_list, merge_labels, split_list, tag_by_keywords
from tablero.operators.windows import running_total
from tablero.session import run_dir
from tablero.sources.publish import publish, write_many, write_table
from tablero.sources.tables import read_table

# Core themes of municipal training, in rule order, with the keywords that tag
# them (matched as substrings of the lower-cased, accent-free text).
CORE_THEME_RULES = [
    ("SNIP · Sistema Nacional de Inversión Pública", ["snip", "inversion publica"]),
    ("SIG · Sistemas de Información Geográfica",
     ["sig", "informacion geografica", "geografica", "gis", "cartografia", "georrefer"]),
    ("Recolección digital de datos",
     ["recoleccion digital", "levantamiento digital", "captura digital", "kobo", "encuesta digital", "datos digitales"]),
    ("Cumplimiento legal ambiental y saneamiento",
     ["cumplimiento legal", "legal ambiental", "saneamiento ambiental", "agua y saneamiento", "ambiental",
      "normativa ambiental"]),
]

# Sectors and keywords that make a new assistance a water-and-sanitation priority.
PRIORITY_SECTORS = ["agua potable", "alcantarillado", "tratamiento de aguas residuales", "desechos solidos"]
PRIORITY_KEYWORDS = ["agua", "saneamiento", "residuos", "alcantarillado", "tratamiento"]

NO_SECTOR = "Sin sector marcado"
NO_MEETING_TYPE = "Sin tipo"
INCOMPLETE = "INCOMPLETA"

# Annual targets of the cohort-scored indicators.
COHORT_TARGETS = {"pirdes_implementados": 5.0, "municipios_capacitacion_nucleo": 15.0}

LOGS = ["trainings", "assistance", "studies", "pirdes", "meetings"]


def _dated(raw: DataFrame) -> DataFrame:
    """Add the parsed date and its month as ``period``."""
    return with_dates(raw, {"_ts": "fecha"}).withColumn("period", month_start("_ts"))


def _incomplete() -> Column:
    return F.coalesce(F.upper(trim_ws("estado_fila")) == INCOMPLETE, F.lit(False))


def _any_present(*cols: Column) -> Column:
    return F.greatest(*[c.isNotNull() for c in cols])


# ---------------------------------------------------------------- detail tables

def trainings_detail(raw: DataFrame) -> DataFrame:
    """Typed trainings with ticked municipalities and themes and keyword-tagged
    core themes."""
    df = with_numbers(_dated(raw), {"participants": "participantes_totales"}, default=0.0)
    df = with_numbers(df, {"_tec": "n_tecnicos", "_ope": "n_operarios", "_otr": "n_otro_personal"}, default=0.0)
    df = df.select(
        "*",
        collect_checked(raw, "mun_").alias("municipalities"),
        collect_checked(raw, "tema_").alias("themes"),
        clean_text("tipo_de_actividad").alias("_type"),
        clean_text("instituciones_participantes").alias("_inst"),
        clean_text("observaciones").alias("_notes"),
    )
    df = df.withColumn("_text", F.expr(sql_fold("concat_ws(' ', `tipo_de_actividad`, `observaciones`, array_join(`themes`, ' '))")))
    roles = F.col("_tec") + F.col("_ope") + F.col("_otr")
    return df.select(
        "row_id", "entity", "row_idx", "period", "participants", "municipalities", "themes",
        tag_by_keywords("`_text`", CORE_THEME_RULES, folded=True).alias("core_themes"),
        (F.col("_ts").isNotNull() & ((F.col("participants") > 0) | (roles > 0))
         & _any_present(F.col("_type"), F.col("_inst"), F.col("_notes"))).alias("valid"),
        _incomplete().alias("incomplete"),
        F.col("_type").alias("activity_type"),
        F.col("_tec").alias("technicians"), F.col("_ope").alias("operators"), F.col("_otr").alias("other_staff"),
        F.col("observaciones").alias("notes"),
    )


def assistance_detail(raw: DataFrame) -> DataFrame:
    """Typed assistance rows: validity, new and prioritised flags, project key."""
    df = with_numbers(_dated(raw), {"_auto": "nueva_asistencia_auto"})
    codede = [c for c in raw.columns if "codede" in c.lower()]
    sectors = collect_checked(raw, "sector_")
    df = df.select(
        "*",
        clean_text("municipio").alias("municipality"),
        clean_text("codigo_corto_del_proyecto").alias("_code"),
        clean_text("nombre_corto_del_proyecto").alias("_name"),
        clean_text("tipo_de_asistencia_actividad").alias("_type"),
        clean_text("linea_enfoque").alias("_line"),
        clean_text("resultado_o_avance_del_mes").alias("_result"),
        sectors.alias("sectors"),
    )
    df = df.withColumns({"_line_f": fold("_line"), "_type_f": fold("_type")})
    is_new = parse_flag("cuenta_como_nueva_asistencia") | F.coalesce(F.col("_auto") > 0, F.lit(False))
    codede_ticked = parse_flag(codede[0]) if codede else F.lit(False)
    water = F.arrays_overlap(F.col("sectors"), F.array(*[F.lit(s) for s in PRIORITY_SECTORS]))
    topic = contains_any("_line_f", PRIORITY_KEYWORDS, True) | contains_any("_type_f", PRIORITY_KEYWORDS, True)
    df = df.withColumn("is_new", is_new)
    return df.select(
        "row_id", "entity", "row_idx", "period", "municipality",
        F.concat(F.coalesce("_code", F.lit("")), F.lit("|"), F.coalesce("municipality", F.lit(""))).alias("project_key"),
        "sectors",
        (F.col("_ts").isNotNull() & F.col("municipality").isNotNull()
         & _any_present(F.col("_code"), F.col("_name"), F.col("_type"), F.col("_result"))).alias("valid"),
        "is_new",
        (codede_ticked | (F.col("is_new") & (F.coalesce(water, F.lit(False)) | topic))).alias("prioritised"),
        _incomplete().alias("incomplete"),
    )


def studies_detail(casework: DataFrame) -> DataFrame:
    """Typed study rows, flagging finished solid-waste studies for commerce or markets."""
    raw = casework.filter(F.col("hoja") == "estudios")
    df = with_numbers(_dated(raw), {"_auto": "nuevo_estudio_finalizado_auto"})
    df = df.select("*", clean_text("municipio").alias("municipality"), clean_text("tipo_de_estudio").alias("_type"),
                   clean_text("estado_del_estudio").alias("_state"), clean_text("observaciones").alias("_notes"),
                   collect_checked(raw, "sector_").alias("sectors"))
    valid = (F.col("_ts").isNotNull() & F.col("municipality").isNotNull()
             & _any_present(F.col("_type"), F.col("_state"), F.col("_notes")))
    finished = (parse_flag("se_finalizo_este_mes") | F.coalesce(F.col("_auto") > 0, F.lit(False))
                | F.coalesce(F.lower("_state").contains("final"), F.lit(False)))
    commerce = F.arrays_overlap(F.col("sectors"), F.array(F.lit("comercial"), F.lit("mercados")))
    return df.select(
        "row_id", "entity", "row_idx", "period", "municipality", valid.alias("valid"), finished.alias("finished"),
        (valid & finished & contains_any("_type", ["residuos"]) & F.coalesce(commerce, F.lit(False))).alias("counts"),
        "sectors", _incomplete().alias("incomplete"),
        F.concat_ws("\x1f", "municipality", F.coalesce("_type", F.lit("")), F.array_join("sectors", ",")).alias("study_key"),
    )


def waste_plans_detail(casework: DataFrame) -> DataFrame:
    """Typed waste-plan rows, flagging implemented plans."""
    raw = casework.filter(F.col("hoja") == "pirdes")
    df = with_numbers(_dated(raw), {"participants": "participantes_totales"}, default=0.0)
    df = with_numbers(df, {"_auto": "pirdes_implementado_auto"})
    df = df.select("*", clean_text("municipio").alias("municipality"), clean_text("estado_del_pirdes").alias("_state"),
                   clean_text("observaciones").alias("_notes"))
    valid = (F.col("_ts").isNotNull() & F.col("municipality").isNotNull()
             & (F.col("_state").isNotNull() | (F.col("participants") > 0) | F.col("_notes").isNotNull()))
    implemented = (parse_flag("implementado_este_mes") | F.coalesce(F.col("_auto") > 0, F.lit(False))
                   | F.coalesce(F.lower("_state").contains("implement"), F.lit(False)))
    return df.select("row_id", "entity", "row_idx", "period", F.col("municipality").alias("plan_key"), "participants",
                     valid.alias("valid"), implemented.alias("implemented"), _incomplete().alias("incomplete"))


def meetings_detail(casework: DataFrame) -> DataFrame:
    """Typed meeting rows with their normalised type and ticked municipalities."""
    raw = casework.filter(F.col("hoja") == "reuniones")
    df = _dated(raw).select("*", clean_collapsed("tipo_de_reunion_espacio").alias("_type"),
                            clean_collapsed("tema_principal").alias("_topic"),
                            clean_collapsed("instituciones_participantes").alias("_inst"),
                            clean_collapsed("acuerdos_principales").alias("_agree"),
                            collect_checked(raw, "mun_").alias("municipalities"))
    valid = F.col("_ts").isNotNull() & _any_present(F.col("_type"), F.col("_topic"), F.col("_inst"), F.col("_agree"))
    return df.select("row_id", "entity", "row_idx", "period",
                     F.coalesce("_type", F.lit(NO_MEETING_TYPE)).alias("meeting_type"), "municipalities",
                     valid.alias("valid"), _incomplete().alias("incomplete"))


@dataclass
class CaseworkDetails:
    trainings: DataFrame
    assistance: DataFrame
    studies: DataFrame
    pirdes: DataFrame
    meetings: DataFrame

    def by_log(self) -> dict[str, DataFrame]:
        return {"trainings": self.trainings, "assistance": self.assistance, "studies": self.studies,
                "pirdes": self.pirdes, "meetings": self.meetings}


def details(spark: SparkSession, base: str) -> CaseworkDetails:
    casework = read_table(spark, base, "muni_casework")
    return CaseworkDetails(
        trainings=trainings_detail(read_table(spark, base, "muni_trainings")),
        assistance=assistance_detail(read_table(spark, base, "muni_assistance")),
        studies=studies_detail(casework),
        pirdes=waste_plans_detail(casework),
        meetings=meetings_detail(casework),
    )


def muni_trainings_detail(spark: SparkSession, base: str) -> DataFrame:
    """Typed trainings, written as a detail table with lists joined by ' | '."""
    d = trainings_detail(read_table(spark, base, "muni_trainings"))
    out = run_dir(spark, "muni_trainings")
    flat = d.select("row_id", "entity", "period", "participants",
                    join_list(F.col("municipalities")).alias("municipalities"),
                    join_list(F.col("themes")).alias("themes"),
                    join_list(F.col("core_themes")).alias("core_themes"), "valid")
    write_table(flat, f"{out}/detalle_capacitaciones")
    return d.select("row_id", "entity", "period", "participants", "municipalities", "themes", "core_themes", "valid")


TRAININGS_CSV = ("row_id long, entity string, period date, participants double, municipalities string, themes string, "
                 "core_themes string, valid boolean, observaciones string")


def reload_trainings(trainings: DataFrame, path: str) -> DataFrame:
    """Training details written as CSV with joined lists, and read back with their types.

    Every cell is quoted and quotes are doubled, so line breaks, outer white
    space and backslashes in notes survive. A missing note comes back as ''.
    """
    lists = ["municipalities", "themes", "core_themes"]
    flat = trainings.withColumn("observaciones", F.coalesce("notes", F.lit(""))).withColumns({c: join_list(F.col(c)) for c in lists})
    layout = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    flat.select(*[c.split()[0] for c in TRAININGS_CSV.split(", ")]).write.options(**layout, quoteAll=True).csv(path)
    back = flat.sparkSession.read.schema(TRAININGS_CSV).options(**layout, multiLine=True).csv(path)
    return back.withColumns({c: F.coalesce(split_list(F.col(c)), F.array().cast("array<string>")) for c in lists}
                            | {"observaciones": F.coalesce("observaciones", F.lit(""))})


def published_trainings_reload(spark: SparkSession, base: str) -> DataFrame:
    """The training details as readers of the published CSV see them."""
    return reload_trainings(trainings_detail(read_table(spark, base, "muni_trainings")), f"{run_dir(spark, 'trainings_csv')}/detalle_capacitaciones")


def muni_assistance_detail(spark: SparkSession, base: str) -> DataFrame:
    return assistance_detail(read_table(spark, base, "muni_assistance")).select(
        "row_id", "entity", "period", "municipality", "project_key", "sectors", "valid", "is_new", "prioritised")


def muni_studies_detail(spark: SparkSession, base: str) -> DataFrame:
    return studies_detail(read_table(spark, base, "muni_casework")).select(
        "row_id", "entity", "period", "municipality", "valid", "finished", "counts")


def muni_waste_plans_detail(spark: SparkSession, base: str) -> DataFrame:
    return waste_plans_detail(read_table(spark, base, "muni_casework")).select(
        "row_id", "entity", "period", "plan_key", "participants", "valid", "implemented")


def muni_meetings_detail(spark: SparkSession, base: str) -> DataFrame:
    return meetings_detail(read_table(spark, base, "muni_casework")).select(
        "row_id", "entity", "period", "meeting_type", "municipalities", "valid")


def muni_dashboard_themes(spark: SparkSession, base: str) -> DataFrame:
    """Inferred core themes then ticked themes per training, falling back to
    the activity type when both are empty."""
    d = trainings_detail(read_table(spark, base, "muni_trainings"))
    shown = merge_labels(F.col("core_themes"), F.col("themes"), F.col("activity_type"))
    return d.select("row_id", shown.alias("themes_shown")).withColumn("joined", join_list(F.col("themes_shown")))


def coalesce_participants(spark: SparkSession, base: str) -> DataFrame:
    """Participants from the first candidate column that parses (zero counts)."""
    raw = read_table(spark, base, "muni_trainings", ["row_id", "participantes_totales", "subtotal_categorias"])
    return first_parsed(raw, ["participantes_totales", "subtotal_categorias"], "participants", "source").select(
        "row_id", "participants", "source")


# ---------------------------------------------------------------- breakdowns

def breakdown_by_label(d: CaseworkDetails) -> DataFrame:
    """Trainings per municipality and per core theme, assistance per sector.
    Each label gets the whole row, so labels do not add up to the total."""
    tr = d.trainings.filter(F.col("valid") & F.col("period").isNotNull())
    by_mun = tr.select("entity", "period", F.lit("municipio").alias("dimension"),
                       F.explode("municipalities").alias("label"), "participants")
    by_theme = tr.select("entity", "period", F.lit("tema").alias("dimension"),
                         F.explode("core_themes").alias("label"), "participants")
    asst = d.assistance.filter(F.col("valid") & F.col("period").isNotNull())
    sectors = F.when(F.size("sectors") > 0, F.col("sectors")).otherwise(F.array(F.lit(NO_SECTOR)))
    by_sector = asst.select("entity", "period", F.lit("sector").alias("dimension"),
                            F.explode(sectors).alias("label"), F.lit(0.0).alias("participants"))
    return (by_mun.unionByName(by_theme).unionByName(by_sector)
            .groupBy("entity", "period", "dimension", "label")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("participants").alias("participants")))


def muni_breakdown_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Label breakdowns, each dimension written as its own table."""
    out = run_dir(spark, "muni_breakdowns")
    b = publish(spark, breakdown_by_label(details(spark, base)), [f"{out}/breakdowns"], partition_by=["dimension"])
    for dim in ["municipio", "tema", "sector"]:
        write_table(b.filter(F.col("dimension") == dim), f"{out}/{dim}_mes")
    return b.select("entity", "period", "dimension", "label", "rows", "participants")


def meetings_by_type(meetings: DataFrame) -> DataFrame:
    return (meetings.filter(F.col("valid") & F.col("period").isNotNull())
            .groupBy("entity", "period", "meeting_type").agg(F.count(F.lit(1)).alias("meetings")))


def muni_meetings_by_type(spark: SparkSession, base: str) -> DataFrame:
    return meetings_by_type(meetings_detail(read_table(spark, base, "muni_casework")))


# ---------------------------------------------------------------- spine and monthly figures

def month_spine(d: CaseworkDetails) -> DataFrame:
    """Per entity, the months of any dated row of any log, valid or not."""
    parts = [df.select("entity", "period").filter(F.col("period").isNotNull()) for df in d.by_log().values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def count_first_seen(keys: DataFrame, spine: DataFrame, measure: str) -> DataFrame:
    """Keys counted once, in the month first seen, on the spine: new and running total.

    ``keys`` holds (entity, key, period) of qualifying rows. The first month
    per key is a grouped min, so no fact table is sorted.
    """
    first = keys.groupBy("entity", "key").agg(F.min("period").alias("period"))
    per_month = first.groupBy("entity", "period").agg(F.count(F.lit(1)).alias("new"))
    on_spine = spine.join(per_month, ["entity", "period"], "left").withColumn("new", F.coalesce("new", F.lit(0)).cast("long"))
    on_spine = running_total(on_spine, "new", "total", ["entity"]).withColumn("total", F.col("total").cast("long"))
    return on_spine.select("entity", "period", F.lit(measure).alias("measure"), "new", "total")


def first_seen_counts(d: CaseworkDetails, spine: DataFrame) -> DataFrame:
    plans = d.pirdes.filter("valid and implemented").select("entity", F.col("plan_key").alias("key"), "period")
    projects = d.assistance.filter("valid and is_new").select("entity", F.col("project_key").alias("key"), "period")
    return count_first_seen(plans, spine, "pirdes").unionByName(count_first_seen(projects, spine, "proyectos"))


def muni_first_seen_counts(spark: SparkSession, base: str) -> DataFrame:
    d = details(spark, base)
    return first_seen_counts(d, month_spine(d))


def core_training_municipalities(d: CaseworkDetails, spine: DataFrame) -> DataFrame:
    """Municipalities reached by valid core-theme trainings: distinct in the
    month, and distinct so far (each name counted in its first month)."""
    reached = (d.trainings.filter(F.col("valid") & F.col("period").isNotNull() & (F.size("core_themes") > 0))
               .select("entity", "period", F.explode("municipalities").alias("name")))
    month = reached.groupBy("entity", "period").agg(F.count_distinct("name").alias("month_count"))
    so_far = count_first_seen(reached.withColumnRenamed("name", "key"), spine, "m").select(
        "entity", "period", F.col("total").alias("so_far"))
    return (so_far.join(month, ["entity", "period"], "left")
            .select("entity", "period", F.coalesce("month_count", F.lit(0)).cast("long").alias("month_count"), "so_far"))


def muni_cumulative_municipalities(spark: SparkSession, base: str) -> DataFrame:
    d = details(spark, base)
    return core_training_municipalities(d, month_spine(d))


def quality_matrix(d: CaseworkDetails, spine: DataFrame) -> DataFrame:
    """Dated, valid, incomplete and missing-municipality rows per month and
    log; quiet months give zeros, a log an entity never used gives no rows."""
    parts = []
    for log, df in d.by_log().items():
        no_mun = (F.col("valid") & (F.size("core_themes") > 0) & (F.size("municipalities") == 0)) if log == "trainings" else F.lit(False)
        parts.append(df.select("entity", "period", F.lit(log).alias("log"), "valid", "incomplete", no_mun.alias("no_mun")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    logs_used = rows.select("entity", "log").distinct()
    counts = rows.filter(F.col("period").isNotNull()).groupBy("entity", "period", "log").agg(
        F.count(F.lit(1)).alias("dated"), F.count_if("valid").alias("valid"),
        F.count_if("incomplete").alias("incomplete"), F.count_if("no_mun").alias("no_municipality"))
    grid = spine.join(logs_used, "entity")
    out = grid.join(counts, ["entity", "period", "log"], "left")
    return out.select("entity", "period", "log",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["dated", "valid", "incomplete", "no_municipality"]])


def muni_quality_matrix(spark: SparkSession, base: str) -> DataFrame:
    """The quality table, written and read back."""
    d = details(spark, base)
    out = run_dir(spark, "muni_quality")
    return publish(spark, quality_matrix(d, month_spine(d)), [f"{out}/calidad_datos_mes"])


MONTHLY_MEASURES = ["core_participants", "core_themes", "trainings", "new_assistance", "prioritised", "studies", "meetings"]


def monthly_totals(d: CaseworkDetails, spine: DataFrame) -> DataFrame:
    """Conditional monthly totals of the valid rows of the five logs, on the spine."""
    def valid(df: DataFrame) -> DataFrame:
        return df.filter(F.col("valid") & F.col("period").isNotNull())

    tr = valid(d.trainings).groupBy("entity", "period").agg(
        F.sum(F.when(F.size("core_themes") > 0, F.col("participants"))).alias("core_participants"),
        sum(F.bool_or(F.array_contains("core_themes", label)).cast("long") for label, _ in CORE_THEME_RULES).alias("core_themes"),
        F.count(F.lit(1)).alias("trainings"))
    asst = valid(d.assistance).groupBy("entity", "period").agg(
        F.count_if("is_new").alias("new_assistance"), F.count_if("prioritised").alias("prioritised"))
    st = valid(d.studies).groupBy("entity", "period").agg(F.count_if("counts").alias("studies"))
    mt = valid(d.meetings).groupBy("entity", "period").agg(F.count(F.lit(1)).alias("meetings"))
    out = spine
    for part in [tr, asst, st, mt]:
        out = out.join(part, ["entity", "period"], "left")
    return out.select(
        "entity", "period", F.coalesce("core_participants", F.lit(0.0)).alias("core_participants"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in MONTHLY_MEASURES[1:]])


def muni_monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    """The monthly totals table, written and read back."""
    d = details(spark, base)
    out = run_dir(spark, "muni_totals")
    return publish(spark, monthly_totals(d, month_spine(d)), [f"{out}/total_mes"])


def cohort_scores(first_seen: DataFrame, reached: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """Cumulative figures against T x m / 12; a missing or zero ratio is muted."""
    targets = targets or COHORT_TARGETS
    plans = first_seen.filter(F.col("measure") == "pirdes").select(
        "entity", "period", F.lit("pirdes_implementados").alias("indicator_id"), F.col("total").cast("double").alias("cumulative"))
    muns = reached.select("entity", "period", F.lit("municipios_capacitacion_nucleo").alias("indicator_id"),
                          F.col("so_far").cast("double").alias("cumulative"))
    df = plans.unionByName(muns).withColumn("target_year", scoring.lookup("indicator_id", targets))
    return pro_rata(df).select("entity", "period", "indicator_id", "cumulative", "expected", "pct_expected", "pct_year", "status")


def pro_rata(df: DataFrame) -> DataFrame:
    """Adds ``cumulative`` against T x m / 12 of ``target_year``; all is null without a target."""
    t = F.col("target_year")
    df = df.withColumn("expected", scoring.linear_expected(t, F.month("period")))
    df = df.withColumn("pct_expected", scoring.ratio(F.col("cumulative"), F.col("expected")))
    df = df.withColumn("pct_year", scoring.ratio(F.col("cumulative"), t))
    status = F.when(F.col("pct_expected").isNull() | (F.col("pct_expected") == 0), F.lit(scoring.MUTED)).otherwise(
        scoring.light(F.col("pct_expected")))
    return df.withColumn("status", F.when(t.isNotNull(), status))


def muni_cohort_scores(spark: SparkSession, base: str) -> DataFrame:
    d = details(spark, base)
    spine = month_spine(d)
    return cohort_scores(first_seen_counts(d, spine), core_training_municipalities(d, spine))


def publication_metadata(spine: DataFrame) -> DataFrame:
    return spine.groupBy("entity").agg(
        period_key(F.min("period")).alias("first_period"), period_key(F.max("period")).alias("latest_period"),
        F.count_distinct("period").alias("periods"),
        F.array_join(F.sort_array(F.collect_set(period_key("period"))), ", ").alias("period_list"))


def studies_by_sector(studies: DataFrame) -> DataFrame:
    v = studies.filter(F.col("valid") & F.col("period").isNotNull())
    sectors = F.when(F.size("sectors") > 0, F.col("sectors")).otherwise(F.array(F.lit(NO_SECTOR)))
    return (v.select("entity", "period", F.explode(sectors).alias("sector"), "finished", "counts")
            .groupBy("entity", "period", "sector").agg(F.count(F.lit(1)).alias("studies"), F.count_if("finished").alias("finished"),
                                                       F.count_if("counts").alias("waste_studies")))


def muni_studies_by_sector(spark: SparkSession, base: str) -> DataFrame:
    """Studies per sector and month, written and read back."""
    rows = studies_by_sector(studies_detail(read_table(spark, base, "muni_casework")))
    return publish(spark, rows, [f"{run_dir(spark, 'muni_studies')}/estudios_sector_mes"])


# Published indicators and, for the primary ones, their annual targets.
REPORT_INDICATORS = {
    "municipios_capacitacion_nucleo": 15.0, "personas_capacitadas_nucleo": 75.0, "personas_capacitadas_total": None,
    "tecnicos_capacitados_total": None, "operarios_capacitados_total": None, "otro_personal_capacitado_total": None,
    "eventos_capacitacion_total": None, "asistencias_nuevas_total": None, "reuniones_totales": None,
    "reuniones_codema": 10.0, "mesas_tecnicas_departamentales": 2.0, "mesas_tecnicas_municipales": None,
    "asistencias_priorizadas_proxy": 3.0, "pirdes_implementados": 5.0, "estudios_rs_comercial_mercados": 2.0,
    "estudios_finalizados_total": None,
}
# Meeting classes by a text in the meeting type; the first that fits counts.
MEETING_CLASSES = [
    ("codema", "reuniones_codema"), ("mesa tecnica departamental", "mesas_tecnicas_departamentales"),
    ("mesa tecnica municipal", "mesas_tecnicas_municipales"), ("reunion tecnica con municipio", "mesas_tecnicas_municipales"),
]


def indicator_rows(d: CaseworkDetails, spine: DataFrame) -> DataFrame:
    """Every published indicator on every spine month, with running totals; those with a target are scored pro rata.

    Each log adds rows of (indicator, value, step), where ``step`` feeds the
    running total. They differ for municipalities reached: the value counts
    those of the month, the step those reached for the first time.
    """
    keys = ["entity", "period"]
    ids = "indicator_id"

    def by_column(df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
        sums = df.filter("valid").groupBy(*keys).agg(*[F.coalesce(c, F.lit(0)).cast("double").alias(i) for i, c in aggs.items()])
        return sums.unpivot(keys, list(aggs), ids, "value").withColumn("step", F.col("value"))

    def seen(df: DataFrame, rule: str, key: str, indicator: str) -> DataFrame:
        return df.filter("valid").filter(rule).select("entity", "period", F.lit(indicator).alias(ids), F.col(key).alias("key"))

    core = F.size("core_themes") > 0
    trainings = by_column(d.trainings, {
        "personas_capacitadas_nucleo": F.sum(F.when(core, F.col("participants"))), "personas_capacitadas_total": F.sum("participants"),
        "tecnicos_capacitados_total": F.sum("technicians"), "operarios_capacitados_total": F.sum("operators"),
        "otro_personal_capacitado_total": F.sum("other_staff"), "eventos_capacitacion_total": F.count(F.lit(1))})
    assistance = by_column(d.assistance, {"asistencias_nuevas_total": F.count_if("is_new")})
    classed = d.meetings.withColumn("class", classify_first_match("meeting_type", MEETING_CLASSES, None))
    meetings = by_column(classed, {"reuniones_totales": F.count(F.lit(1))} | {
        i: F.count_if(F.col("class") == i) for i in dict.fromkeys(i for _, i in MEETING_CLASSES)})
    reached = d.trainings.filter(core).select("*", F.explode("municipalities").alias("name"))
    named = seen(reached, "true", "name", "municipios_capacitacion_nucleo")
    first = (named.unionByName(seen(d.assistance, "prioritised", "project_key", "asistencias_priorizadas_proxy"))
             .unionByName(seen(d.pirdes, "implemented", "plan_key", "pirdes_implementados"))
             .unionByName(seen(d.studies, "counts", "study_key", "estudios_rs_comercial_mercados"))
             .unionByName(seen(d.studies, "finished", "study_key", "estudios_finalizados_total"))
             .groupBy("entity", ids, "key").agg(F.min("period").alias("period"))
             .groupBy(*keys, ids).agg(F.count(F.lit(1)).cast("double").alias("step")))
    first = first.withColumn("value", F.when(F.col(ids) == "municipios_capacitacion_nucleo", F.lit(0.0)).otherwise(F.col("step")))
    in_month = named.groupBy(*keys, ids).agg(F.count_distinct("key").cast("double").alias("value")).withColumn("step", F.lit(0.0))
    quiet = spine.select(*keys, F.explode(F.array(*[F.lit(i) for i in REPORT_INDICATORS])).alias(ids), F.lit(0.0).alias("value"), F.lit(0.0).alias("step"))
    rows = quiet
    for part in [trainings, assistance, meetings, first, in_month]:
        rows = rows.unionByName(part)
    rows = rows.groupBy(*keys, ids).agg(F.sum("value").alias("value"), F.sum("step").alias("step"))
    rows = running_total(rows, "step", "cumulative", ["entity", ids])
    return pro_rata(rows.withColumn("target_year", scoring.lookup(ids, {i: t for i, t in REPORT_INDICATORS.items() if t}))).select(
        *keys, ids, "value", "cumulative", "target_year", "expected", "pct_expected", "pct_year", "status")


def stored_details(spark: SparkSession, base: str, out: str) -> CaseworkDetails:
    """The typed logs, written under ``out`` and read back, so that each log is parsed a single time."""
    write_many([(df, f"{out}/typed_{log}", None) for log, df in details(spark, base).by_log().items()])
    return CaseworkDetails(**{log: spark.read.parquet(f"{out}/typed_{log}") for log in LOGS})


def municipal_indicators(spark: SparkSession, base: str, stored: CaseworkDetails | None = None) -> DataFrame:
    """The indicator table, written and read back; from ``stored`` when a job has typed the logs already."""
    out = run_dir(spark, "muni_indicators")
    d = stored or stored_details(spark, base, out)
    return publish(spark, indicator_rows(d, month_spine(d)), [f"{out}/indicadores"])


def casework_indicators_wide(spark: SparkSession, base: str) -> DataFrame:
    """The indicator table pivoted to one row per entity and month, with a
    monthly and a cumulative column per indicator."""
    return to_monthly_wide(municipal_indicators(spark, base), list(REPORT_INDICATORS))


def casework_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole job: five detail tables, five breakdowns, the quality matrix,
    monthly totals, the indicator table and metadata, all written. Returns the
    indicator table."""
    out = run_dir(spark, "casework_report")
    d = stored_details(spark, base, out)
    spine = month_spine(d)
    b = breakdown_by_label(d)
    totals = monthly_totals(d, spine)
    jobs = []
    for log, df in d.by_log().items():
        arrays = [f.name for f in df.schema.fields if f.dataType.typeName() == "array"]
        flat = df.select(*[join_list(F.col(c)).alias(c) if c in arrays else F.col(c) for c in df.columns])
        jobs.append((flat, f"{out}/detalle_{log}", None))
    jobs += [(b.filter(F.col("dimension") == dim), f"{out}/{dim}_mes", None) for dim in ["municipio", "tema", "sector"]]
    jobs += [(meetings_by_type(d.meetings), f"{out}/reuniones_tipo_mes", None),
             (studies_by_sector(d.studies), f"{out}/estudios_sector_mes", None),
             (quality_matrix(d, spine), f"{out}/calidad_datos_mes", None),
             (totals, f"{out}/total_mes", None),
             (publication_metadata(spine), f"{out}/metadata", None)]
    jobs.append((indicator_rows(d, spine), f"{out}/indicadores", None))
    write_many(jobs)
    return spark.read.parquet(f"{out}/indicadores")
