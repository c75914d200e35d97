"""The tables that the five programs publish together, and the catalog of what readers find in them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions import make_period
from tablero.plans import casework, oil, recycling, reforest, school
from tablero.session import run_dir
from tablero.sources.publish import publish
from tablero.sources.releases import Dataset, read_release, release

_SCORED = ("entity string, period date, indicator_id string, value double, cumulative double, target_year double, expected double, "
           "pct_expected double, pct_year double")

PUBLISHED = {
    "recycling_zone_month": Dataset("rec", (
        "entity string, year int, month int, month_key string, month_name string, zone string, territories long, mujeres_activas double, "
        "mujeres_actividades double, mujeres_comercializacion double, mujeres_comercializacion_no_inscritas double, ingreso_diario_lideresa double, "
        "mujeres_inscritas_total double, total_materiales_qq double, pet_qq double, vidrio_total_qq double, aluminio_qq double, carton_qq double, "
        "chatarra_qq double, ingreso_bruto_total double, ingreso_bruto_lideresas double, ingreso_bruto_municipalidad double")),
    "purchases_material_summary": Dataset("rec", (
        "entity string, year int, month int, zone string, municipality string, material string, lines long, quantity double, paid_unit double, "
        "sold_unit double, paid_total double, sale_total double, coop_income double")),
    "recycling_indicators": Dataset("rec", (
        "entity string, year int, month int, indicator_id string, unit string, value double, target double, ratio double, status string")),
    "recycling_publication_metadata": Dataset("rec", "entity string, first_period string, latest_period string, periods long", required=False),
    "oil_soap_monthly_wide": Dataset("oil", (
        "entity string, period date, valid_rows long, trip_codes long, municipalities long, properties double, oil_liters double, water_liters double, "
        "any_trip int, clients long, client_rows long, produced double, sold double, revenue double, posts double, trials double, has_data boolean, "
        "is_latest boolean")),
    "oil_soap_indicators": Dataset("oil", f"{_SCORED}, sort_order int, required boolean, status string"),
    "school_close_typed": Dataset("edu", (
        "row_id long, entity string, period date, counts_toward boolean, cycle_month int, teachers double, field_activities double, "
        "school_gardens double, students double")),
    "school_close_report": Dataset("edu", f"{_SCORED}, required boolean, status string"),
    "school_publication_metadata": Dataset("edu", (
        "entity string, first_period string, latest_period string, latest_month_name string, periods long, period_list string")),
    "muni_monthly_totals": Dataset("mun", (
        "entity string, period date, core_participants double, core_themes long, trainings long, new_assistance long, prioritised long, studies long, "
        "meetings long")),
    "muni_quality_matrix": Dataset("mun", "entity string, period date, log string, dated long, valid long, incomplete long, no_municipality long"),
    "municipal_indicators": Dataset("mun", f"{_SCORED}, status string"),
    "reforest_close_conformed": Dataset("ref", (
        "row_id long, entity string, period date, hectares double, pct_target_ha double, planted double, alive double, pct_survival double, "
        "status_ha string, status_survival string, active boolean, has_data boolean")),
    "reforest_kpis_conformed": Dataset("ref", f"{_SCORED}, name string, status string, met boolean, required boolean, sort_order int"),
    "reforest_publication_metadata": Dataset("ref", (
        "entity string, first_period string, latest_period string, periods long, indicators long, latest_has_data boolean")),
}


def catalog(tables: dict[str, DataFrame], registry: dict[str, Dataset]) -> DataFrame:
    """Per table its rows, entities and months.

    A row's month is its ``period``, or its ``year`` and ``month`` where these
    make one. Tables without such columns have no months.
    """
    def entry(name: str, df: DataFrame) -> DataFrame:
        if "period" in df.columns:
            month = F.trunc("period", "month")
        elif {"year", "month"} <= set(df.columns):
            month = F.when(F.col("year").between(1, 9999) & F.col("month").between(1, 12), make_period("year", "month"))
        else:
            month = F.lit(None).cast("date")
        return df.select("entity", month.alias("month")).agg(
            F.count("*").alias("rows"), F.count_distinct("entity").alias("entities"), F.count_distinct("month").alias("periods"),
            F.min("month").alias("first_period"), F.max("month").alias("latest_period"),
        ).select(F.lit(name).alias("dataset"), F.lit(registry[name].program).alias("program"), "*")

    return reduce(DataFrame.unionByName, [entry(name, df) for name, df in tables.items()])


def program_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The rows of every table that the programs publish.

    Several tables of a program are made of the same logs. These are typed a
    single time and written, and all such tables start from what was written.
    """
    out = run_dir(spark, "program_tables")
    details = casework.stored_details(spark, base, out)
    spine = casework.month_spine(details)
    wide = publish(spark, oil.monthly_wide(spark, base), [f"{out}/oil_months"])
    rolled = publish(spark, recycling.rollup_reports(recycling.typed_reports(spark, base)), [f"{out}/territory_levels"])
    shared = {
        "recycling_zone_month": recycling.zone_months(rolled),
        "recycling_indicators": recycling.indicator_rows(recycling.total_level(rolled)),
        "oil_soap_monthly_wide": wide.select(*oil.WIDE_COLUMNS),
        "oil_soap_indicators": oil.indicator_rows(wide),
        "muni_monthly_totals": casework.monthly_totals(details, spine),
        "muni_quality_matrix": casework.quality_matrix(details, spine),
        "municipal_indicators": casework.indicator_rows(details, spine),
    }
    jobs = [
        recycling.purchases_material_summary,
        school.school_close_typed, school.school_close_report, school.school_publication_metadata,
        reforest.reforest_close_conformed, reforest.reforest_kpis_conformed, reforest.reforest_publication_metadata,
    ]
    return shared | {job.__name__: job(spark, base) for job in jobs}


def publish_all_programs(spark: SparkSession, base: str) -> DataFrame:
    """All programs' tables as one release, and the catalog of what readers find in it.

    Lines that cannot be read are written to a table of their own beside the release.
    """
    root = run_dir(spark, "published")
    release(spark, program_tables(spark, base), PUBLISHED, root)
    tables, broken = read_release(spark, PUBLISHED, root)
    broken.write.parquet(f"{root}/broken_lines")
    return catalog(tables, PUBLISHED)
