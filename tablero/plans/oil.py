"""Used-oil collection and soap program.

Six hand-filled logs (collection trips, clients served per trip, and the soap
workshop's production, sales, posts and trials tabs) become one monthly table
aligned on the months the logs observed, sixteen scored indicators and a
publication summary.

Each log is aggregated to (entity, month) before anything is joined, so the
joins and windows only ever see monthly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions import clean_text, month_start, period_key, trim_ws, with_dates, with_numbers
from tablero.operators import scoring
from tablero.operators.conform import attach_catalog, catalog_frame
from tablero.operators.windows import flag_latest, running_count, running_total
from tablero.session import run_dir
from tablero.sources.publish import publish, write_many, write_table
from tablero.sources.tables import read_table, sheet_columns

# Annual targets of the linearly paced indicators.
LINEAR_TARGETS = {
    "oil_liters": 80000.0,
    "water_liters": 80000000.0,
    "produced": 65040.0,
    "sold": 51600.0,
}
# Published indicators in display order: id, monthly measure, annual target (none: informative), label, unit.
REPORT_INDICATORS = [
    ("jornadas_recoleccion_ciclo", "any_trip", 12.0, "Meses con jornada de recolección", "meses"),
    ("litros_aceite_recolectados", "oil_liters", 80000.0, "Litros de aceite recolectados", "litros"),
    ("litros_agua_protegidos", "water_liters", 80000000.0, "Litros de agua protegidos", "litros"),
    ("jabones_producidos", "produced", 65040.0, "Jabones producidos", "jabones"),
    ("jabones_vendidos", "sold", 51600.0, "Jabones vendidos", "jabones"),
    ("municipios_visitados", "municipalities", None, "Municipios visitados", "municipios"),
    ("inmuebles_atendidos", "properties", None, "Inmuebles atendidos", "inmuebles"),
    ("jornadas_codigos_unicos", "trip_codes", None, "Jornadas con código", "jornadas"),
    ("clientes_recurrentes_atendidos", "clients", None, "Clientes recurrentes atendidos", "clientes"),
    ("jabones_hotel_producidos", "produced_hotel", None, "Jabones de hotel producidos", "jabones"),
    ("jabones_tocador_producidos", "produced_toilet", None, "Jabones de tocador producidos", "jabones"),
    ("jabones_hotel_vendidos", "sold_hotel", None, "Jabones de hotel vendidos", "jabones"),
    ("jabones_tocador_vendidos", "sold_toilet", None, "Jabones de tocador vendidos", "jabones"),
    ("ingresos_ventas_q", "revenue", None, "Ingresos por ventas", "GTQ"),
    ("publicaciones_redes", "posts", None, "Publicaciones en redes", "publicaciones"),
    ("pruebas_jabon_liquido", "trials", None, "Pruebas de jabón líquido", "pruebas"),
]

# Months in the collection cycle scored by the one-trip-a-month standard.
TRIP_CYCLE_MONTHS = 12

TRIP_COLUMNS = ["row_id", "entity", "trip_ts", "period", "trip_code", "municipality",
                "properties", "oil_liters", "water_liters"]


# ---------------------------------------------------------------- collection log

def type_trips(raw: DataFrame) -> DataFrame:
    """Typed collection trips with a ``valid`` flag.

    Valid when the date parsed, the trip code is there and oil > 0, or when
    the override column holds any text at all. Protected water is the
    reported figure when positive, else oil x 1000.
    """
    typed = with_dates(raw, {"trip_ts": "fecha"})
    typed = with_numbers(typed, {"properties": "inmuebles_atendidos", "oil_liters": "litros_de_aceite_recolectados"}, default=0.0)
    typed = with_numbers(typed, {"_water": "litros_de_agua_protegidos"})
    typed = typed.select(
        "row_id", "entity", "row_idx", "loaded_at", "trip_ts",
        month_start("trip_ts").alias("period"),
        clean_text("codigo_jornada").alias("trip_code"),
        clean_text("municipio_visitado").alias("municipality"),
        "properties", "oil_liters", "_water",
        clean_text("jornada_valida").alias("_override"),
    )
    return typed.select(
        "row_id", "entity", "row_idx", "loaded_at", "trip_ts", "period",
        "trip_code", "municipality", "properties", "oil_liters",
        F.when(F.col("_water") > 0, F.col("_water")).otherwise(F.col("oil_liters") * 1000.0).alias("water_liters"),
        (
            (F.col("trip_ts").isNotNull() & F.col("trip_code").isNotNull() & (F.col("oil_liters") > 0))
            | F.col("_override").isNotNull()
        ).alias("valid"),
    )


def oil_trips_valid(spark: SparkSession, base: str) -> DataFrame:
    """Valid trips, written partitioned by year; invalid rows go to a
    quarantine table with their raw cells."""
    raw = read_table(spark, base, "oil_trips")
    typed = type_trips(raw).cache()
    out = run_dir(spark, "oil_trips")
    valid = typed.filter("valid").select(*TRIP_COLUMNS).withColumn("year", F.year("period"))
    write_table(valid, f"{out}/trips", partition_by=["year"])
    cells = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in sheet_columns(raw)])
    quarantine = (raw.withColumn("cells", cells).select("row_id", "entity", "row_idx", "loaded_at", "cells")
                  .join(typed.filter(~F.col("valid")).select("row_id"), "row_id", "left_semi"))
    write_table(quarantine, f"{out}/quarantine")
    typed.unpersist()
    return spark.read.schema(valid.schema).parquet(f"{out}/trips").select(*TRIP_COLUMNS)


def monthly_collection(trips: DataFrame) -> DataFrame:
    """Monthly collection totals from valid, dated trips."""
    return (
        trips.filter(F.col("valid") & F.col("period").isNotNull())
        .groupBy("entity", "period")
        .agg(
            F.count(F.lit(1)).alias("valid_rows"),
            F.count_distinct("trip_code").alias("trip_codes"),
            F.count_distinct("municipality").alias("municipalities"),
            F.sum("properties").alias("properties"),
            F.sum("oil_liters").alias("oil_liters"),
            F.sum("water_liters").alias("water_liters"),
        )
        .withColumn("any_trip", F.lit(1))
    )


def oil_monthly_collection(spark: SparkSession, base: str) -> DataFrame:
    return monthly_collection(type_trips(read_table(spark, base, "oil_trips")))


def cumulative_municipalities(collection: DataFrame) -> DataFrame:
    """Distinct municipalities per month, and their running sum as published
    (a municipality visited in two months counts twice)."""
    m = collection.select("entity", "period", F.col("municipalities").alias("month_count"))
    return running_total(m, "month_count", "so_far", ["entity"]).withColumn("so_far", F.col("so_far").cast("long"))


def oil_cumulative_municipalities(spark: SparkSession, base: str) -> DataFrame:
    return cumulative_municipalities(oil_monthly_collection(spark, base))


# ---------------------------------------------------------------- clients log

def client_visits(raw: DataFrame) -> DataFrame:
    """Valid rows of the client log with their date, month, trip code and client, and whether the catalog has the client.

    The client is the catalog name unless it is blank or 'No', else the
    new-client name; a row needs a date, a trip code and a client.
    """
    catalog = clean_text("cliente_recurrente_catalogo")
    typed_in = catalog.isNull() | (F.lower(catalog) == "no")
    client = F.when(typed_in, clean_text("cliente_nuevo_no_listado")).otherwise(catalog)
    rows = with_dates(raw, {"_ts": "fecha"}).select(
        "entity",
        F.to_date("_ts").alias("visit_date"),
        month_start("_ts").alias("period"),
        clean_text("codigo_jornada").alias("trip_code"),
        client.alias("client"),
        (~typed_in).alias("from_catalog"),
    )
    return rows.filter(F.col("period").isNotNull() & F.col("trip_code").isNotNull() & F.col("client").isNotNull())


def monthly_clients(raw: DataFrame) -> DataFrame:
    """Distinct recurrent clients and valid client rows per month."""
    return (
        client_visits(raw).groupBy("entity", "period")
        .agg(F.count_distinct("client").alias("clients"), F.count(F.lit(1)).alias("client_rows"))
    )


def reconcile_trips(trips: DataFrame, visits: DataFrame) -> DataFrame:
    """Trips and client visits that name the same trip code of an entity.

    Each side is summed per code before they meet, so litres are never
    multiplied by visits. A code found on one side only has zeros on the other.
    """
    keys = ["entity", "trip_code"]
    t = trips.filter(F.col("trip_code").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trip_rows"), F.sum("oil_liters").alias("oil_liters"), F.collect_set("period").alias("_trip_months"))
    v = visits.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("visit_rows"), F.count_distinct("client").alias("clients"), F.collect_set("period").alias("_visit_months"))
    both = t.join(v, keys, "full")
    status = F.when(F.col("visit_rows").isNull(), "no_visits").when(F.col("trip_rows").isNull(), "no_trip").otherwise("matched")
    return both.select(
        *keys, *[F.coalesce(c, F.lit(0)).alias(c) for c in ["trip_rows"]], F.coalesce("oil_liters", F.lit(0.0)).alias("oil_liters"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ["visit_rows", "clients"]], status.alias("status"),
        F.arrays_overlap("_trip_months", "_visit_months").alias("same_month"))


def trip_client_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Litres and clients per trip code, with codes that only one log knows."""
    trips = type_trips(read_table(spark, base, "oil_trips")).filter("valid")
    return reconcile_trips(trips, client_visits(read_table(spark, base, "oil_trip_clients")))


def oil_monthly_clients(spark: SparkSession, base: str) -> DataFrame:
    return monthly_clients(read_table(spark, base, "oil_trip_clients"))


# ---------------------------------------------------------------- soap tabs

def monthly_soap(raw: DataFrame) -> DataFrame:
    """Monthly production, sales, posts and trials from the stacked soap tabs.

    Each tab has its own validity rule and only its own measures are summed.
    """
    num_cols = {
        "ph": "jabones_de_hotel_producidos", "pt": "jabones_de_tocador_producidos", "ptot": "total_producido",
        "sh": "jabones_de_hotel_vendidos", "st": "jabones_de_tocador_vendidos", "rev": "total_venta_q",
        "posts_n": "cantidad_de_publicaciones", "trials_n": "cantidad_de_pruebas",
    }
    typed = with_numbers(with_dates(raw, {"_ts": "fecha"}), num_cols, default=0.0)
    typed = typed.withColumn("_tab", F.lower(trim_ws(F.col("hoja"))))
    ph, pt, ptot = F.col("ph"), F.col("pt"), F.col("ptot")
    sh, st, rev = F.col("sh"), F.col("st"), F.col("rev")
    posts, trials, tab = F.col("posts_n"), F.col("trials_n"), F.col("_tab")
    prod = (tab == "produccion") & ((ph > 0) | (pt > 0) | (ptot > 0))
    sale = (tab == "ventas") & ((sh > 0) | (st > 0) | (rev > 0))
    post = (tab == "publicaciones") & (posts > 0)
    trial = (tab == "pruebas") & (trials > 0)
    rows = typed.select(
        "entity",
        month_start("_ts").alias("period"),
        (F.col("_ts").isNotNull() & (prod | sale | post | trial)).alias("valid"),
        F.when(prod, ph).alias("produced_hotel"),
        F.when(prod, pt).alias("produced_toilet"),
        F.when(prod, F.when(ptot > 0, ptot).otherwise(ph + pt)).alias("produced"),
        F.when(sale, sh).alias("sold_hotel"),
        F.when(sale, st).alias("sold_toilet"),
        F.when(sale, sh + st).alias("sold"),
        F.when(sale, rev).alias("revenue"),
        F.when(post, posts).alias("posts"),
        F.when(trial, trials).alias("trials"),
    )
    measures = ["produced_hotel", "produced_toilet", "produced", "sold_hotel", "sold_toilet", "sold",
                "revenue", "posts", "trials"]
    return (
        rows.filter("valid")
        .groupBy("entity", "period")
        .agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in measures])
    )


def soap_monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    return monthly_soap(read_table(spark, base, "soap_logs"))


# ---------------------------------------------------------------- monthly table

WIDE_COUNTS = ["valid_rows", "trip_codes", "municipalities", "clients", "client_rows"]
SOAP_KINDS = ["produced_hotel", "produced_toilet", "sold_hotel", "sold_toilet"]
WIDE_MEASURES = ["properties", "oil_liters", "water_liters", "produced", "sold", "revenue", "posts", "trials"]


def align_monthly(collection: DataFrame, clients: DataFrame, soap: DataFrame) -> DataFrame:
    """Align the three monthly summaries on the months any of them observed.

    Written as a union and one aggregate rather than a chain of outer joins:
    each input contributes its own columns and the rest are null, so one
    shuffle on (entity, period) lines them up. Gaps become zero.
    """
    def part(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.select("entity", "period", *cols)

    stacked = (
        part(collection, ["valid_rows", "trip_codes", "municipalities", "properties", "oil_liters", "water_liters", "any_trip"])
        .unionByName(part(clients, ["clients", "client_rows"]), allowMissingColumns=True)
        .unionByName(part(soap, ["produced", "sold", "revenue", "posts", "trials", *SOAP_KINDS]), allowMissingColumns=True)
    )
    aggs = [F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in WIDE_COUNTS]
    aggs += [F.coalesce(F.max(c), F.lit(0.0)).cast("double").alias(c) for c in [*WIDE_MEASURES, *SOAP_KINDS]]
    aggs.append(F.coalesce(F.max("any_trip"), F.lit(0)).cast("int").alias("any_trip"))
    wide = stacked.groupBy("entity", "period").agg(*aggs)
    activity = (F.col("any_trip") + F.col("oil_liters") + F.col("water_liters") + F.col("produced")
                + F.col("sold") + F.col("posts") + F.col("trials"))
    wide = wide.withColumn("has_data", activity > 0)
    wide = flag_latest(wide, ["entity"])
    return wide.select(*WIDE_COLUMNS, *SOAP_KINDS)


WIDE_COLUMNS = ["entity", "period", "valid_rows", "trip_codes", "municipalities", "properties", "oil_liters",
                "water_liters", "any_trip", "clients", "client_rows", "produced", "sold", "revenue", "posts",
                "trials", "has_data", "is_latest"]


def monthly_wide(spark: SparkSession, base: str, loaded_until: str | None = None) -> DataFrame:
    """The monthly table; with ``loaded_until``, as it was when only rows loaded up to then had arrived."""
    def log(name: str) -> DataFrame:
        raw = read_table(spark, base, name)
        if loaded_until is None:
            return raw
        return raw.filter(F.col("loaded_at") <= F.lit(loaded_until).cast(raw.schema["loaded_at"].dataType))

    return align_monthly(monthly_collection(type_trips(log("oil_trips"))), monthly_clients(log("oil_trip_clients")),
                         monthly_soap(log("soap_logs")))


RESTATED_MEASURES = ["municipalities", "properties", "oil_liters", "water_liters", "clients", "produced", "sold",
                     "revenue", "posts", "trials"]


def restatements(first: DataFrame, second: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Figures of the second monthly table that are new or differ from the first."""
    def figures(wide: DataFrame, name: str) -> DataFrame:
        return wide.select("entity", "period", *[F.col(m).cast("double") for m in RESTATED_MEASURES]).unpivot(
            ["entity", "period"], RESTATED_MEASURES, "measure", name)

    both = figures(second, "after").join(figures(first, "before"), ["entity", "period", "measure"], "left")
    change = F.col("after") - F.col("before")
    return both.filter(F.col("before").isNull() | (F.abs(change) > tolerance)).select(
        "entity", "period", "measure", F.when(F.col("before").isNull(), "new").otherwise("restated").alias("kind"),
        "before", "after", change.alias("change"))


def publication_restatements(spark: SparkSession, base: str, first_run: str = "2026-01-01 00:00:00",
                             second_run: str = "2026-07-01 00:00:00") -> DataFrame:
    """What late rows changed between two publications of the monthly table."""
    return restatements(monthly_wide(spark, base, first_run), monthly_wide(spark, base, second_run))


def oil_soap_monthly_wide(spark: SparkSession, base: str) -> DataFrame:
    """The monthly table, written and read back."""
    out = run_dir(spark, "oil_monthly")
    return publish(spark, monthly_wide(spark, base).select(*WIDE_COLUMNS), [f"{out}/total_mes"])


# ---------------------------------------------------------------- scoring

def linear_pacing(wide: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """Each measure's running total (never reset) against T * m / 12."""
    targets = targets or LINEAR_TARGETS
    long = wide.select("entity", "period", *targets.keys()).unpivot(
        ["entity", "period"], list(targets.keys()), "indicator_id", "value"
    )
    long = running_total(long, "value", "cumulative", ["entity", "indicator_id"])
    t = scoring.lookup("indicator_id", targets)
    expected = scoring.linear_expected(t, F.month("period"))
    pct = scoring.ratio(F.col("cumulative"), expected)
    return long.select(
        "entity", "period", "indicator_id", "value", "cumulative", expected.alias("expected"),
        pct.alias("pct_expected"), scoring.ratio(F.col("cumulative"), t).alias("pct_year"),
        scoring.light(pct).alias("status"), F.lit(True).alias("required"),
    )


def oil_linear_pacing_scores(spark: SparkSession, base: str) -> DataFrame:
    return linear_pacing(monthly_wide(spark, base))


def recurrent_trips(wide: DataFrame, cycle: int = TRIP_CYCLE_MONTHS) -> DataFrame:
    """Months that met the one-trip standard so far, against months elapsed."""
    m = wide.select("entity", "period", F.when(F.col("any_trip") >= 1, 1).otherwise(0).alias("met"))
    m = running_count(m, F.col("met") == 1, "months_met", ["entity"])
    month = F.month("period").cast("double")
    return (
        m.withColumn("expected", month)
        .withColumn("pct_expected", scoring.ratio(F.col("months_met").cast("double"), F.col("expected")))
        .withColumn("pct_year", F.col("months_met") / F.lit(float(cycle)))
        .withColumn("status", scoring.light(F.col("pct_expected")))
        .select("entity", "period", "met", "months_met", "expected", "pct_expected", "pct_year", "status")
    )


def oil_recurrent_trip_score(spark: SparkSession, base: str) -> DataFrame:
    return recurrent_trips(monthly_wide(spark, base))


def publication_metadata(wide: DataFrame) -> DataFrame:
    """First and latest month, month count and the month list per entity."""
    return wide.groupBy("entity").agg(
        period_key(F.min("period")).alias("first_period"),
        period_key(F.max("period")).alias("latest_period"),
        F.count_distinct("period").alias("periods"),
        F.array_join(F.sort_array(F.collect_set(period_key("period"))), ", ").alias("period_list"),
    )


def indicator_rows(wide: DataFrame) -> DataFrame:
    """The sixteen published indicators per entity and month.

    Those with an annual target are paced on a straight line over the year;
    the others are informative: zero expectations and a grey light.
    """
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("indicator_id"), F.lit(n).alias("sort_order"), F.col(m).cast("double").alias("value"),
                 F.lit(t or 0.0).alias("target_year"))
        for n, (i, m, t, _, _) in enumerate(REPORT_INDICATORS, 1)]))
    long = wide.select("entity", "period", rows.alias("r")).select("entity", "period", "r.*")
    long = running_total(long, "value", "cumulative", ["entity", "indicator_id"])
    target, cumulative, required = F.col("target_year"), F.col("cumulative"), F.col("target_year") > 0
    expected = scoring.linear_expected(target, F.month("period"))
    pct = F.coalesce(scoring.ratio(cumulative, expected), F.lit(0.0))
    return long.select(
        "entity", "period", "indicator_id", "sort_order", "value", "cumulative", "target_year", expected.alias("expected"),
        pct.alias("pct_expected"), F.coalesce(scoring.ratio(cumulative, target), F.lit(0.0)).alias("pct_year"),
        required.alias("required"), F.when(required, scoring.light(pct)).otherwise(F.lit(scoring.GREY)).alias("status"))


def oil_soap_indicators(spark: SparkSession, base: str, wide: DataFrame | None = None) -> DataFrame:
    """The indicator table, written and read back; from ``wide`` when a job has the monthly table already."""
    return publish(spark, indicator_rows(wide or monthly_wide(spark, base)), [f"{run_dir(spark, 'oil_indicators')}/indicadores"])


def oil_soap_monthly_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole job: monthly table, sixteen indicators per month with their
    labels and units, and the publication summary, written as tables. Returns
    the indicator table."""
    out = run_dir(spark, "oil_report")
    wide = publish(spark, monthly_wide(spark, base), [f"{out}/total_mes"])
    catalog = catalog_frame(spark, [(i, label, unit) for i, _, _, label, unit in REPORT_INDICATORS], ["indicator_id", "name", "unit"])
    indicators = attach_catalog(indicator_rows(wide), catalog, ["indicator_id"])
    write_many([(indicators, f"{out}/indicadores", None), (publication_metadata(wide), f"{out}/metadata", None)])
    return spark.read.parquet(f"{out}/indicadores")
