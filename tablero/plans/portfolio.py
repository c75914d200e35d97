"""Cross-program layer: one indicator table for every program and what is
built on it.

The programs publish indicators in different dialects. Here they are stacked
into one canonical table (entity, indicator, month, value, cumulative,
expected, ratios, required, status), cut at a reporting month, and used for
valid months, latest rows, alert and positive buckets, rankings, trends,
search and the per-program snapshot with its narratives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.functions import clean_text, fold, make_period, period_key, search_form, trim_ws
from tablero.operators import scoring
from tablero.operators.conform import audit_tables
from tablero.operators.joins import shuffled_join
from tablero.plans import casework, oil, recycling, reforest, school
from tablero.session import run_dir
from tablero.sources.publish import publish, publish_json
from tablero.sources.tables import read_table

REPORT_CUTOFF = "2026-06"
CUTOFF_TIME_ZONE = "America/Guatemala"

# Reference SQL (DuckDB, raw tables as views) for the last 200 rows per entity and log.
BOUNDED_EXTRACT_SQL = """
SELECT * FROM (
  SELECT source_table, entity, row_id,
         CAST(row_number() OVER (PARTITION BY source_table, entity ORDER BY row_idx DESC, row_id DESC) AS INTEGER) AS rank
  FROM (SELECT 'oil_trips' AS source_table, entity, row_id, row_idx FROM oil_trips
        UNION ALL SELECT 'muni_trainings', entity, row_id, row_idx FROM muni_trainings
        UNION ALL SELECT 'muni_assistance', entity, row_id, row_idx FROM muni_assistance)
) WHERE rank <= 200
"""

# Reference SQL for distinct indicators per entity labelled from their first row.
DIMENSION_VALUES_SQL = """
WITH r AS (
  SELECT entity, row_idx, upper(regexp_replace(subindicador_id, '^\\s+|\\s+$', '', 'g')) AS indicator_id,
         regexp_replace(subindicador, '^\\s+|\\s+$', '', 'g') AS label,
         regexp_replace(unidad, '^\\s+|\\s+$', '', 'g') AS unit
  FROM reforest_kpis
)
SELECT entity, indicator_id, arg_min(label, row_idx) AS label, arg_min(unit, row_idx) AS unit, count(*) AS rows
FROM r WHERE indicator_id IS NOT NULL AND indicator_id <> ''
GROUP BY entity, indicator_id
"""

CANONICAL = ["program", "entity", "indicator_id", "period", "value", "cumulative", "expected", "pct_expected",
             "pct_year", "required", "status"]


def program_of(entity: Column) -> Column:
    """Program code: the entity's prefix before the first '-'."""
    return F.substring_index(entity, "-", 1)


def conform(df: DataFrame, indicator_id: str | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Canonical columns, then ``extra`` ones; absent measures are null, absent ``required`` is true."""
    cols = []
    for c in CANONICAL:
        if c == "program":
            cols.append(program_of(F.col("entity")).alias("program"))
        elif c == "indicator_id" and indicator_id is not None:
            cols.append(F.lit(indicator_id).alias("indicator_id"))
        elif c in df.columns:
            cols.append(F.col(c).cast("boolean" if c == "required" else "string" if c in ("status", "indicator_id", "entity") else "date" if c == "period" else "double").alias(c))
        elif c == "required":
            cols.append(F.lit(True).alias("required"))
        else:
            cols.append(F.lit(None).cast("string" if c == "status" else "double").alias(c))
    return df.select(*cols, *extra)


def unified(spark: SparkSession, base: str) -> DataFrame:
    """Scored rows of the oil, school and reforestation programs in one table."""
    wide = oil.monthly_wide(spark, base)
    monthly = school.monthly_rows(school.typed_close(spark, base))
    parts = [
        conform(oil.linear_pacing(wide)),
        conform(oil.recurrent_trips(wide).withColumns({"value": F.col("met").cast("double"),
                                                       "cumulative": F.col("months_met").cast("double")}), "trips"),
        conform(school.score_recurrent(monthly, "teachers", school.TEACHER_STANDARD).withColumns(
            {"value": F.col("met").cast("int").cast("double"), "cumulative": F.col("months_met").cast("double")}), "teachers"),
        conform(school.score_profiled(monthly, "field_activities", school.FIELD_ACTIVITY_TARGET), "field_activities"),
        conform(school.score_milestone(monthly, "school_gardens", school.GARDEN_TARGET), "school_gardens"),
        conform(reforest.kpi_rows(spark, base)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unify_indicators(spark: SparkSession, base: str) -> DataFrame:
    return unified(spark, base)


@dataclass(frozen=True)
class ProgramLogs:
    """What several tables of a program start from. Where one is missing, each table types its logs itself."""
    territory: DataFrame | None = None
    oil_months: DataFrame | None = None
    casework: casework.CaseworkDetails | None = None


def stored_logs(spark: SparkSession, base: str) -> ProgramLogs:
    """The logs typed and written a single time, for jobs that make several tables of them."""
    out = run_dir(spark, "program_logs")
    return ProgramLogs(
        territory=publish(spark, recycling.rollup_reports(recycling.typed_reports(spark, base)), [f"{out}/territory_levels"]),
        oil_months=publish(spark, oil.monthly_wide(spark, base), [f"{out}/oil_months"]),
        casework=casework.stored_details(spark, base, out))


def program_indicators(spark: SparkSession, base: str, logs: ProgramLogs = ProgramLogs()) -> DataFrame:
    """The published indicators of all five programs in one canonical table with display names, written once and read back.

    Rows without a valid month are left out. A municipal indicator is required when it has a target.
    """
    rec = recycling.recycling_indicators(spark, base, logs.territory).select(
        "entity", "indicator_id", make_period("year", "month").alias("period"), "value", F.col("target").alias("expected"),
        F.col("ratio").alias("pct_expected"), "status")
    muni = casework.municipal_indicators(spark, base, logs.casework).withColumn("required", F.col("target_year").isNotNull())
    parts = [rec, oil.oil_soap_indicators(spark, base, logs.oil_months), school.school_close_report(spark, base), muni]
    rows = conform(reforest.kpi_rows(spark, base), extra=("name",))
    for p in parts:
        rows = rows.unionByName(conform(p).withColumn("name", F.translate("indicator_id", "_", " ")))
    return publish(spark, rows.filter(F.col("period").isNotNull()), [f"{run_dir(spark, 'program_indicators')}/indicadores"])


FACT_SHEET = ("program string, entity string, first_period string, latest_period string, periods bigint, alerts array<string>, "
              "positives array<string>, neutral array<string>, figures array<struct<indicator_id:string,value:double>>")


def fact_sheets(indicators: DataFrame, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """One row per entity: its months up to the cutoff, and the indicators of the latest one by bucket and with their values.

    Only the latest month is gathered, which holds each indicator of a program once.
    """
    rows = fill_status(apply_cutoff(indicators, cutoff)).withColumn("bucket", bucket(F.col("status"), F.col("required")))
    months = rows.groupBy("entity").agg(
        period_key(F.min("period")).alias("first_period"), F.max("period").alias("period"), F.count_distinct("period").alias("periods"))

    def ids(name: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("bucket") == name, F.col("indicator_id"))))

    known = F.col("indicator_id").isNotNull()
    latest = shuffled_join(rows, months, ["entity", "period"]).groupBy("entity", "first_period", "period", "periods").agg(
        ids("alert").alias("alerts"), ids("positive").alias("positives"), ids("neutral").alias("neutral"),
        F.sort_array(F.collect_list(F.when(known, F.struct("indicator_id", "value")))).alias("figures"))
    return latest.select(program_of(F.col("entity")).alias("program"), "entity", "first_period", period_key("period").alias("latest_period"),
                         "periods", "alerts", "positives", "neutral", "figures")


def entity_fact_sheets(spark: SparkSession, base: str) -> DataFrame:
    """The fact sheets of all programs, written as JSON documents and read back."""
    path = publish_json(fact_sheets(program_indicators(spark, base)), f"{run_dir(spark, 'fact_sheets')}/fichas")
    return spark.read.schema(FACT_SHEET).json(path)


# ---------------------------------------------------------------- cutoff and valid months

def default_cutoff() -> Column:
    """The month before the current month in the reporting time zone."""
    now = F.from_utc_timestamp(F.current_timestamp(), CUTOFF_TIME_ZONE)
    return F.date_format(F.add_months(F.to_date(now), -1), "yyyy-MM")


def apply_cutoff(df: DataFrame, cutoff: str | None = None) -> DataFrame:
    """Rows whose month, as yyyy-MM, is not after the cutoff."""
    c = F.lit(cutoff) if cutoff else default_cutoff()
    return df.filter(period_key("period") <= c)


def apply_report_cutoff(spark: SparkSession, base: str) -> DataFrame:
    return apply_cutoff(reforest.kpi_rows(spark, base), REPORT_CUTOFF).select(
        "entity", "indicator_id", "period", "value", "status")


def valid_months(totals: DataFrame, indicators: DataFrame, cutoff: str | None = REPORT_CUTOFF,
                 all_entities: str = "*") -> DataFrame:
    """Months each entity may report: months whose total has data, united with
    months with indicator rows, up to the cutoff; plus one row per month valid
    for any entity under ``all_entities``."""
    t = totals.filter("has_data").select("entity", "period", F.lit(True).alias("t"), F.lit(False).alias("i"))
    i = indicators.select("entity", "period", F.lit(False).alias("t"), F.lit(True).alias("i"))
    both = apply_cutoff(t.unionByName(i), cutoff)
    per_entity = both.groupBy("entity", "period").agg(F.bool_or("t").alias("from_total"), F.bool_or("i").alias("from_indicators"))
    any_entity = per_entity.groupBy("period").agg(F.bool_or("from_total").alias("from_total"),
                                                  F.bool_or("from_indicators").alias("from_indicators"))
    return per_entity.unionByName(any_entity.withColumn("entity", F.lit(all_entities)))


def _reforest_valid(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    close = reforest.close_rows(spark, base)
    kpis = reforest.kpi_rows(spark, base)
    return valid_months(close, kpis), kpis


def valid_periods(spark: SparkSession, base: str) -> DataFrame:
    return _reforest_valid(spark, base)[0]


def latest_valid(valid: DataFrame, all_entities: str = "*") -> DataFrame:
    return valid.filter(F.col("entity") != all_entities).groupBy("entity").agg(F.max("period").alias("period"))


def latest_rows(spark: SparkSession, base: str) -> DataFrame:
    valid, kpis = _reforest_valid(spark, base)
    return kpis.join(latest_valid(valid), ["entity", "period"], "left_semi").select(
        "entity", "indicator_id", "period", "value", "pct_expected", "status", "sort_order")


def keep_valid_periods(spark: SparkSession, base: str) -> DataFrame:
    """Indicator rows of known entities (those with a close sheet) in months
    valid for them."""
    valid, kpis = _reforest_valid(spark, base)
    known = read_table(spark, base, "reforest_close", ["entity"]).distinct()
    return (kpis.join(known, "entity", "left_semi").join(valid.select("entity", "period"), ["entity", "period"], "left_semi")
            .select("entity", "indicator_id", "period", "value", "status"))


def resolve_requests(requests: DataFrame, valid: DataFrame, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """Resolve (entity, requested yyyy-MM or null) to an available month.

    A valid request stands; a null request gives the latest valid month; any
    other gives the latest with ``invalid``. Without valid months the cutoff
    stands in as the latest."""
    v = valid.select("entity", period_key("period").alias("requested"), F.lit(True).alias("_ok"))
    latest = latest_valid(valid).select("entity", period_key("period").alias("_latest"))
    r = requests.join(v, ["entity", "requested"], "left").join(latest, "entity", "left")
    latest_or_cut = F.coalesce("_latest", F.lit(cutoff))
    return r.select(
        "entity", "requested",
        F.when(F.col("_ok"), F.col("requested")).otherwise(latest_or_cut).alias("resolved"),
        (F.col("requested").isNotNull() & F.col("_ok").isNull()).alias("invalid"),
    )


def asof_with_data(candidates: DataFrame, data_months: DataFrame) -> DataFrame:
    """For each (entity, candidate month), the latest month with data at or
    before it; the candidate itself, flagged, when there is none.

    Candidates and data months are stacked and a running ``last`` per entity
    carries the latest data month forward; each entity holds at most one row
    per month, so partitions stay small."""
    c = candidates.select("entity", F.col("candidate").alias("m"), F.lit(1).alias("_c"), F.lit(None).cast("date").alias("_d"))
    d = data_months.select("entity", F.col("period").alias("m"), F.lit(0).alias("_c"), F.col("period").alias("_d"))
    w = Window.partitionBy("entity").orderBy("m", "_c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = c.unionByName(d).withColumn("_asof", F.last("_d", ignorenulls=True).over(w)).filter("_c = 1")
    return s.select("entity", F.col("m").alias("candidate"), F.coalesce("_asof", "m").alias("asof"),
                    F.col("_asof").isNull().alias("fallback"))


def data_months(close: DataFrame) -> DataFrame:
    return close.groupBy("entity", "period").agg(F.bool_or("has_data").alias("h")).filter("h").select("entity", "period")


# ---------------------------------------------------------------- series and dimensions

def series(kpis: DataFrame) -> DataFrame:
    """Value and target per indicator and month of each entity, null where the
    month has no row for that indicator."""
    periods = kpis.select("entity", "period").distinct()
    ids = kpis.select("entity", "indicator_id").distinct()
    grid = ids.join(periods, "entity")
    rows = kpis.select(F.col("entity").alias("_entity"), F.col("indicator_id").alias("_id"), F.col("period").alias("_period"), "value", "target_year")
    same = (F.col("entity") == F.col("_entity")) & F.col("indicator_id").eqNullSafe(F.col("_id")) & (F.col("period") == F.col("_period"))
    return grid.join(rows, same, "left").drop("_entity", "_id", "_period").withColumn(
        "active_12", F.coalesce(F.col("value") >= 1, F.lit(False)))


def indicator_series(spark: SparkSession, base: str) -> DataFrame:
    return series(reforest.kpi_rows(spark, base)).select(
        "entity", "indicator_id", "period", "value", "target_year", "active_12")


def dimension_table(raw_kpis: DataFrame) -> DataFrame:
    """Distinct indicators per entity, labelled from their first row."""
    rows = raw_kpis.select("entity", "row_idx", F.upper(trim_ws("subindicador_id")).alias("indicator_id"),
                           trim_ws("subindicador").alias("label"), trim_ws("unidad").alias("unit"))
    rows = rows.filter(F.col("indicator_id").isNotNull() & (F.col("indicator_id") != ""))
    return rows.groupBy("entity", "indicator_id").agg(
        F.min_by(F.struct("label", "unit"), "row_idx").alias("f"), F.count(F.lit(1)).alias("rows")
    ).select("entity", "indicator_id", "f.label", "f.unit", "rows")


def dimension_values(spark: SparkSession, base: str) -> DataFrame:
    return dimension_table(read_table(spark, base, "reforest_kpis",
                                      ["entity", "row_idx", "subindicador_id", "subindicador", "unidad"]))


def last_rows(df: DataFrame, table: str, n: int = 200) -> DataFrame:
    """The ``n`` rows with the largest row_idx per entity.

    ``row_number() <= n`` is planned as a window group limit, so each task keeps
    only its local top ``n`` per entity before the shuffle; a skewed entity
    sends at most ``n`` rows per task."""
    w = Window.partitionBy("entity").orderBy(F.desc("row_idx"), F.desc("row_id"))
    return (df.select("entity", "row_id", "row_idx").withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n).select(F.lit(table).alias("source_table"), "entity", "row_id", "rank"))


def bounded_extract(spark: SparkSession, base: str) -> DataFrame:
    parts = [last_rows(read_table(spark, base, t, ["entity", "row_id", "row_idx"]), t)
             for t in ["oil_trips", "muni_trainings", "muni_assistance"]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- status, buckets, gaps

def fill_status(df: DataFrame) -> DataFrame:
    """Keep a reported status; else grey when not required, else the light on
    pct_expected, else grey."""
    given = F.when(trim_ws("status") != "", F.col("status"))
    inferred = (F.when(~F.coalesce(F.col("required"), F.lit(True)), F.lit(scoring.GREY))
                .when(F.col("pct_expected").isNotNull(), scoring.light(F.col("pct_expected")))
                .otherwise(F.lit(scoring.GREY)))
    return df.withColumns({"filled": given.isNull(), "status": F.coalesce(given, inferred)})


def infer_missing_status(spark: SparkSession, base: str) -> DataFrame:
    return fill_status(unified(spark, base)).select("entity", "indicator_id", "period", "status", "filled")


def bucket(status: Column, required: Column) -> Column:
    """alert for red or yellow, positive for green or blue, neutral otherwise
    or when not required."""
    return (F.when(~F.coalesce(required, F.lit(True)), F.lit("neutral"))
            .when(status.isin(scoring.RED, scoring.YELLOW), F.lit("alert"))
            .when(status.isin(scoring.GREEN, scoring.BLUE), F.lit("positive"))
            .otherwise(F.lit("neutral")))


def bucket_indicators(spark: SparkSession, base: str) -> DataFrame:
    return fill_status(unified(spark, base)).select(
        "entity", "indicator_id", "period", bucket(F.col("status"), F.col("required")).alias("bucket"))


def gaps(scored: DataFrame, cap: float = 140.0) -> DataFrame:
    """Signed gap to expected, capped progress and a banded light."""
    gap = F.col("cumulative") - F.col("expected")
    progress = F.when(F.col("pct_expected").isNotNull(), F.least(F.greatest(F.col("pct_expected") * 100.0, F.lit(0.0)), F.lit(cap)))
    band = F.when(gap >= 0, F.lit(scoring.GREEN)).when(-gap < 0.2 * F.col("expected"), F.lit(scoring.YELLOW)).otherwise(F.lit(scoring.RED))
    return scored.select("entity", "indicator_id", "period", gap.alias("gap"), progress.alias("progress"), band.alias("band"))


def gap_to_target(spark: SparkSession, base: str) -> DataFrame:
    return gaps(oil.linear_pacing(oil.monthly_wide(spark, base)))


def composite(scores: DataFrame) -> DataFrame:
    """Mean of clamped scores per entity and month, itself clamped to [0, 1.2]."""
    s = F.least(F.greatest(F.coalesce(F.col("score"), F.lit(0.0)), F.lit(0.0)), F.lit(1.25))
    return scores.groupBy("entity", "period").agg(
        F.least(F.greatest(F.avg(s), F.lit(0.0)), F.lit(1.2)).alias("composite"), F.count(F.lit(1)).cast("int").alias("indicators"))


def composite_score(spark: SparkSession, base: str) -> DataFrame:
    wide = oil.monthly_wide(spark, base)
    lin = oil.linear_pacing(wide).select("entity", "period", F.col("pct_expected").alias("score"))
    rec = oil.recurrent_trips(wide).select(
        "entity", "period", (F.col("months_met") / F.greatest(F.lit(1), F.month("period"))).alias("score"))
    return composite(lin.unionByName(rec))


def compare(latest: DataFrame, valid: DataFrame) -> DataFrame:
    """Alert and positive counts per entity in its latest valid month, with
    attention and stability ranks across entities. An entity without indicator
    rows in that month has zero of both.

    The ranks order one row per entity, a table that grows with the number of
    entities, not with the facts."""
    counts = latest.groupBy("entity").agg(
        F.count_if(F.col("bucket") == "alert").alias("alerts"),
        F.count_if(F.col("bucket") == "positive").alias("positives"))
    months = valid.filter(F.col("entity") != "*").groupBy("entity").agg(
        F.max("period").alias("latest_period"), F.count(F.lit(1)).alias("valid_periods"))
    c = months.join(counts, "entity", "left").fillna(0, ["alerts", "positives"])
    att = Window.orderBy(F.desc("alerts"), F.asc("positives"), F.asc("entity"))
    stab = Window.orderBy(F.asc("alerts"), F.desc("positives"), F.asc("entity"))
    return c.select("entity", "latest_period", "alerts", "positives", "valid_periods",
                    F.row_number().over(att).alias("attention_rank"), F.row_number().over(stab).alias("stability_rank"))


def compare_entities(spark: SparkSession, base: str) -> DataFrame:
    valid, kpis = _reforest_valid(spark, base)
    latest = kpis.join(latest_valid(valid), ["entity", "period"], "inner")
    latest = fill_status(latest).withColumn("bucket", bucket(F.col("status"), F.col("required")))
    return compare(latest, valid)


def alert_ranks(kpis: DataFrame, alerts: int = 3, positives: int = 2) -> DataFrame:
    """Worst alerts and best positives per entity and month."""
    r = F.coalesce("pct_expected", "pct_year")
    base = kpis.withColumn("ratio", r)
    keys = ["entity", "period"]
    a = base.filter(F.col("status").isin(scoring.RED, scoring.YELLOW) | (F.col("ratio") < 1))
    p = base.filter((F.col("status") == scoring.GREEN) | (F.col("ratio") >= 1))
    wa = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("ratio"), F.asc_nulls_last("sort_order"), "indicator_id")
    wp = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("ratio"), F.asc_nulls_last("sort_order"), "indicator_id")
    a = a.withColumn("rank", F.row_number().over(wa)).filter(F.col("rank") <= alerts).withColumn("side", F.lit("alert"))
    p = p.withColumn("rank", F.row_number().over(wp)).filter(F.col("rank") <= positives).withColumn("side", F.lit("positive"))
    return a.unionByName(p).select("entity", "period", "side", "rank", "indicator_id", "ratio")


def rank_alerts(spark: SparkSession, base: str) -> DataFrame:
    return alert_ranks(reforest.kpi_rows(spark, base))


def best_worst(scored: DataFrame) -> DataFrame:
    """Highest and lowest ratio per entity and month; ties to the smaller id."""
    r = F.coalesce("pct_expected", F.lit(0.0))
    agg = scored.groupBy("entity", "period").agg(
        F.min(F.struct((-r).alias("k"), F.col("indicator_id").alias("id"), r.alias("r"))).alias("b"),
        F.min(F.struct(r.alias("k"), F.col("indicator_id").alias("id"), r.alias("r"))).alias("w"))
    return agg.select("entity", "period", F.col("b.id").alias("best_id"), F.col("b.r").alias("best_ratio"),
                      F.col("w.id").alias("worst_id"), F.col("w.r").alias("worst_ratio"))


def best_and_worst(spark: SparkSession, base: str) -> DataFrame:
    return best_worst(oil.linear_pacing(oil.monthly_wide(spark, base)))


TREND_MEASURES = ["oil_liters", "water_liters", "produced", "sold", "revenue", "posts", "trials"]


def movers(wide: DataFrame, measures: list[str] | None = None, k: int = 4) -> DataFrame:
    """Change from the previous available month per measure; the ``k`` largest
    absolute changes per entity and month."""
    measures = measures or TREND_MEASURES
    long = wide.select("entity", "period", *[F.col(m).cast("double") for m in measures]).unpivot(
        ["entity", "period"], measures, "measure", "value")
    w = Window.partitionBy("entity", "measure").orderBy("period")
    long = long.withColumn("previous", F.lag("value").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    ch = long.filter(~F.col("_first") & F.col("value").isNotNull() & F.col("previous").isNotNull())
    ch = ch.withColumn("change", F.col("value") - F.col("previous")).withColumn(
        "direction", F.when(F.col("change") > 0, "up").when(F.col("change") < 0, "down").otherwise("flat"))
    wr = Window.partitionBy("entity", "period").orderBy(F.desc(F.abs("change")), "measure")
    return (ch.withColumn("rank", F.row_number().over(wr)).filter(F.col("rank") <= k)
            .select("entity", "period", "measure", "value", "previous", "change", "direction", "rank"))


def top_movers(spark: SparkSession, base: str) -> DataFrame:
    return movers(oil.monthly_wide(spark, base))


HEADLINE_FIELDS = [
    ("oil_liters", "Litros de aceite"),
    ("water_liters", "Litros de agua protegidos"),
    ("produced", "Jabones producidos"),
    ("sold", "Jabones vendidos"),
]


def headlines(wide: DataFrame, fields: list[tuple[str, str]] | None = None) -> DataFrame:
    """Configured measures of each entity's latest month as (field, label, value)."""
    fields = fields or HEADLINE_FIELDS
    latest = wide.filter("is_latest")
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("field"), F.lit(lbl).alias("label"),
                 F.col(f).cast("double").alias("value")) for i, (f, lbl) in enumerate(fields)]))
    return latest.select("entity", stacked.alias("h")).select("entity", "h.*")


def headline_metrics(spark: SparkSession, base: str) -> DataFrame:
    return headlines(oil.monthly_wide(spark, base))


PRIORITY_INDICATORS = ["KPI1.1", "KPI2.1"]


def report_order(kpis: DataFrame, priority: list[str] | None = None) -> DataFrame:
    """Display position per entity and month: listed ids first, then display
    order, then name (binary comparison), then id."""
    priority = priority or PRIORITY_INDICATORS
    pos = F.array_position(F.array(*[F.lit(p) for p in priority]), F.col("indicator_id"))
    listed = F.when(pos > 0, pos)
    w = Window.partitionBy("entity", "period").orderBy(F.asc_nulls_last(listed), F.asc_nulls_last("sort_order"),
                                                      F.asc_nulls_last("name"), "indicator_id")
    return kpis.select("entity", "period", "indicator_id", F.row_number().over(w).alias("position"))


def order_report(spark: SparkSession, base: str) -> DataFrame:
    return report_order(reforest.kpi_rows(spark, base))


def select_rows(df: DataFrame, program: str | None = None, year: int | None = None,
                indicator: str | None = None, latest_only: bool = False) -> DataFrame:
    """Optional equality filters; with ``latest_only`` only each entity's
    latest passing month is kept."""
    out = df
    if program is not None:
        out = out.filter(F.col("program") == program)
    if year is not None:
        out = out.filter(F.year("period") == year)
    if indicator is not None:
        out = out.filter(fold(trim_ws("indicator_id")) == indicator.strip().lower())
    if latest_only:
        latest = out.groupBy("entity").agg(F.max("period").alias("period"))
        out = out.join(latest, ["entity", "period"], "left_semi")
    return out


def select_indicator_rows(spark: SparkSession, base: str) -> DataFrame:
    return select_rows(unified(spark, base), program="ref", year=2025, indicator="kpi1.1", latest_only=True).select(
        "program", "entity", "indicator_id", "period", "value", "status")


# ---------------------------------------------------------------- search and matching

def terms_in_words(terms: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs of a ``term`` and a ``word`` that holds it, from two tables of any size.

    They meet on the term's first three characters, sought among all runs of
    up to three characters of the word, so no word is tried with every term.
    """
    t = terms.select("term").distinct().withColumn("_key", F.substring("term", 1, 3))
    runs = F.expr("array_distinct(flatten(transform(sequence(1, length(word)), i -> "
                  "array(substring(word, i, 1), substring(word, i, 2), substring(word, i, 3)))))")
    w = words.select("word").filter(F.col("word") != "").distinct().select("word", F.explode(runs).alias("_key"))
    return t.join(w, "_key").filter(F.col("word").contains(F.col("term"))).select("term", "word")


def search(records: DataFrame, queries: DataFrame, k: int = 25, latest_bonus: int = 12) -> DataFrame:
    """Score records against a batch of text queries and keep the top ``k`` per query.

    ``records`` has entity, indicator_id, period, name, ``is_latest`` and may
    have a note; ``queries`` has one ``query`` column. Each query term found
    in any of the texts adds 3, in the entity 4 and in the name 5; rows of
    the entity's latest month start at ``latest_bonus``. A term has no white
    space, so it is sought in single words, and records are found by their
    words. Latest-month rows without hits are the same for every query, so
    their top ``k`` is computed once."""
    terms = (queries.select("query", F.explode(F.split(F.trim(fold(F.col("query"))), r"\s+")).alias("term"))
             .filter(F.col("term") != ""))
    record = ["entity", "indicator_id", "period", "is_latest"]

    def words_of(c: str) -> Column:
        text = F.split(fold(F.coalesce(F.col(c), F.lit(""))), r"\s+")
        return F.transform(text, lambda w: F.struct(w.alias("word"), F.lit(c == "entity").alias("ent"), F.lit(c == "name").alias("named")))

    texts = [c for c in ["entity", "indicator_id", "name", "note"] if c in records.columns]
    words = records.select(*record, F.explode(F.array_distinct(F.concat(*[words_of(c) for c in texts]))).alias("w")).select(*record, "w.*")
    hits = words.join(terms_in_words(terms, words), "word").groupBy(*record, "term").agg(F.bool_or("ent").alias("ent"), F.bool_or("named").alias("named"))
    pts = F.lit(3) + F.when(F.col("ent"), 4).otherwise(0) + F.when(F.col("named"), 5).otherwise(0)
    keys = ["query", "entity", "indicator_id", "period"]
    matched = hits.join(terms, "term").groupBy(*keys, "is_latest").agg(F.sum(pts).alias("_pts")).select(
        *keys, (F.col("_pts") + F.when(F.col("is_latest"), latest_bonus).otherwise(0)).cast("int").alias("score"))
    order = [F.desc("score"), F.desc("period"), F.asc_nulls_last("entity"), F.asc_nulls_last("indicator_id")]
    quiet = records.filter("is_latest").select("entity", "indicator_id", "period", F.lit(latest_bonus).alias("score"))
    # At most k rows, so pairing them with each query is bounded.
    bonus = terms.select("query").distinct().crossJoin(F.broadcast(quiet.orderBy(*order).limit(k)))
    best = matched.unionByName(bonus.select(*keys, "score")).groupBy(*keys).agg(F.max("score").alias("score"))
    w = Window.partitionBy("query").orderBy(*order)
    return (best.filter(F.col("score") > 0).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("query", "rank", "entity", "indicator_id", "period", "score"))


def flag_latest_records(rows: DataFrame) -> DataFrame:
    """Adds ``is_latest``: the row belongs to its entity's latest month."""
    latest = rows.groupBy("entity").agg(F.max("period").alias("_latest"))
    return rows.join(latest, "entity").withColumn("is_latest", F.col("period") == F.col("_latest")).drop("_latest")


@dataclass(frozen=True)
class RowRequest:
    """A dashboard's request for published rows; an empty filter passes every row."""
    name: str
    dataset: str | None = None
    month_key: str | None = None
    zone: str | None = None
    material: str | None = None
    limit: int | None = None

    def passes(self) -> Column:
        ok = F.lit(True)
        for c in ["dataset", "month_key"]:
            if getattr(self, c) is not None:
                ok = ok & (F.col(c) == getattr(self, c))
        for c in ["zone", "material"]:
            if getattr(self, c) is not None:
                ok = ok & (fold(trim_ws(c)) == fold(trim_ws(F.lit(getattr(self, c)))))
        return ok


def recycling_records(spark: SparkSession, base: str) -> DataFrame:
    """Published zone and material months under one layout, for rows with a valid month."""
    zones = recycling.recycling_zone_month(spark, base).filter(F.col("month_key").isNotNull()).select(
        F.lit("zone_month").alias("dataset"), "entity", "month_key", "zone", F.lit(None).cast("string").alias("municipality"),
        F.lit(None).cast("string").alias("material"), F.col("total_materiales_qq").alias("value"))
    lines = recycling.purchases_material_summary(spark, base).filter(F.col("year").isNotNull() & F.col("month").between(1, 12))
    materials = lines.select(
        F.lit("material_month").alias("dataset"), "entity", F.format_string("%04d-%02d", "year", "month").alias("month_key"),
        "zone", "municipality", "material", F.col("quantity").alias("value"))
    return publish(spark, zones.unionByName(materials), [f"{run_dir(spark, 'recycling_records')}/filas"])


def answer_requests(records: DataFrame, requests: list[RowRequest]) -> DataFrame:
    """One row per request and passing record; a limit keeps the latest months first, then by place and material."""
    named = F.array_compact(F.array(*[F.when(r.passes(), F.lit(r.name)) for r in requests]))
    found = records.select(F.explode(named).alias("request"), "*")
    order = [F.desc("month_key"), *[F.asc_nulls_last(c) for c in ["entity", "zone", "municipality", "material"]]]
    limited = [r for r in requests if r.limit is not None]
    out = found.filter(~F.col("request").isin([r.name for r in limited])) if limited else found
    for r in limited:
        out = out.unionByName(found.filter(F.col("request") == r.name).orderBy(*order).limit(r.limit))
    return out


def search_records_table(spark: SparkSession, base: str) -> DataFrame:
    """Reforestation KPI rows as searchable records, flagged when in their
    entity's latest month."""
    return flag_latest_records(reforest.kpi_rows(spark, base)).select(
        "entity", "indicator_id", "period", "name", "note", "is_latest")


def match_texts(texts: DataFrame, indicators: DataFrame) -> DataFrame:
    """Best indicator per text: 2 points per text term (3+ characters) found
    in the indicator's label or id; ties to the smaller id; no points, no row.

    An indicator with several labels counts with the best of them. Terms are
    sought in the distinct words of labels and ids, then joined back to the
    texts, so no text is paired with every indicator."""
    blank = r"(?U)\s+"
    words = texts.select("row_id", F.explode(F.split(fold(F.col("text")), blank)).alias("term")).filter(F.length("term") >= 3)
    per_text = words.groupBy("row_id", "term").agg(F.count(F.lit(1)).alias("n"))
    names = indicators.select("indicator_id", fold(F.coalesce("label", F.lit(""))).alias("label")).distinct()
    ind_words = names.select("*", F.explode(F.split(F.concat_ws(" ", "label", fold(F.col("indicator_id"))), blank)).alias("word"))
    found = ind_words.join(terms_in_words(per_text, ind_words), "word").select("term", "indicator_id", "label").distinct()
    scored = shuffled_join(per_text, found, "term").groupBy("row_id", "indicator_id", "label").agg((F.sum("n") * 2).cast("int").alias("score"))
    best = scored.groupBy("row_id").agg(F.min(F.struct((-F.col("score")).alias("k"), "indicator_id", "score")).alias("b"))
    return best.select("row_id", "b.indicator_id", "b.score")


def match_indicators(spark: SparkSession, base: str) -> DataFrame:
    texts = read_table(spark, base, "muni_trainings", ["row_id", "observaciones"]).select(
        "row_id", clean_text("observaciones").alias("text")).filter(F.col("text").isNotNull())
    ind = dimension_values(spark, base).select("indicator_id", "label")
    return match_texts(texts, ind)


# ---------------------------------------------------------------- envelopes, sentences, snapshots

def envelope(df: DataFrame, dataset: str, id_cols: list[str], dims: list[str], period: str | None = "period",
             indicator: str | None = None, name: str | None = None, status: str | None = None) -> DataFrame:
    """A common header for a row of any table: id, dataset, program, entity,
    period, indicator, status, primary dimension (first non-blank candidate),
    the row's values as ordered (key, value) pairs, and its search text."""
    values = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").alias("value")) for c in df.columns])
    prim = F.coalesce(*[clean_text(F.col(c).cast("string")) for c in dims]) if dims else F.lit(None).cast("string")
    text = search_form(F.concat_ws(" ", *[F.col(c).cast("string") for c in df.columns]))
    return df.select(
        F.concat_ws(":", F.lit(dataset), *[F.col(c).cast("string") for c in id_cols]).alias("id"),
        F.lit(dataset).alias("dataset"), program_of(F.col("entity")).alias("program"), "entity",
        (F.col(period).cast("date") if period else F.lit(None).cast("date")).alias("period"),
        (F.col(indicator) if indicator else F.lit(None).cast("string")).alias("indicator_id"),
        (F.col(name) if name else F.lit(None).cast("string")).alias("indicator_name"),
        (F.col(status) if status else F.lit(None).cast("string")).alias("status"),
        prim.alias("primary_dimension"), values.alias("values"), text.alias("search_text"))


def record_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Envelopes over trips, casework details and reforestation KPIs, stacked."""
    trips = oil.type_trips(read_table(spark, base, "oil_trips")).filter("valid").drop("valid", "loaded_at")
    d = casework.details(spark, base)
    kpis = reforest.kpi_rows(spark, base).select(*reforest.KPI_COLUMNS)
    parts = [
        envelope(trips, "oil_trips", ["row_id"], ["municipality", "trip_code"]),
        envelope(d.trainings.select("row_id", "entity", "period", "participants", "activity_type", "valid"),
                 "muni_trainings", ["row_id"], ["activity_type"]),
        envelope(d.assistance.select("row_id", "entity", "period", "municipality", "project_key", "valid"),
                 "muni_assistance", ["row_id"], ["municipality", "project_key"]),
        envelope(d.studies.select("row_id", "entity", "period", "municipality", "valid", "finished"),
                 "muni_studies", ["row_id"], ["municipality"]),
        envelope(kpis, "reforest_kpis", ["entity", "indicator_id", "period"], ["name"], indicator="indicator_id",
                 name="name", status="status"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spanish_number(c: Column, decimals: int = 2) -> Column:
    """Number text in Spanish style: '.' groups thousands and ',' marks decimals."""
    return F.translate(F.format_number(c, decimals), ",.", ".,")


def describe(scored: DataFrame) -> DataFrame:
    """A plain-language sentence per scored row, from the first case that
    applies: not due, behind pace, on pace, alert against target, share of the
    annual target, or no signal."""
    pct = spanish_number(F.coalesce("pct_expected", F.lit(0.0)) * 100.0, 0)
    reached = spanish_number(F.coalesce("cumulative", "value", F.lit(0.0)))  # monthly targets have no running total
    sentence = (
        F.when(~F.coalesce("required", F.lit(True)), F.lit("No exigible este mes."))
        .when(F.col("expected") > 0,
              F.when(F.col("pct_expected") >= 1,
                     F.concat(F.lit("Al ritmo: "), reached, F.lit(" de "),
                              spanish_number(F.col("expected")), F.lit(" esperado ("), pct, F.lit("%).")))
              .otherwise(F.concat(F.lit("Por debajo del ritmo: "), reached, F.lit(" de "),
                                  spanish_number(F.col("expected")), F.lit(" esperado ("), pct, F.lit("%)."))))
        .when(F.col("status").isin(scoring.RED, scoring.YELLOW), F.lit("En alerta frente a la meta."))
        .when(F.col("pct_year").isNotNull(),
              F.concat(F.lit("Lleva "), spanish_number(F.col("pct_year") * 100.0, 0), F.lit("% de la meta anual.")))
        .otherwise(F.lit("Sin señal para este mes.")))
    return scored.withColumn("summary", sentence)


def describe_indicators(spark: SparkSession, base: str) -> DataFrame:
    return describe(fill_status(unified(spark, base)).filter(F.col("program").isin("oil", "ref")))


def narratives(scored: DataFrame, positives: int = 3, alerts: int = 4, notes: int = 4) -> DataFrame:
    """Per entity, from its latest month: a headline, the first positives, the
    first alerts and its distinct notes.

    Each list is cut with a per-entity window limit before it is collected, so
    no group is gathered whole."""
    latest = scored.groupBy("entity").agg(F.max("period").alias("period"))
    rows = scored.join(latest, ["entity", "period"], "left_semi")
    rows = describe(rows).withColumn("bucket", bucket(F.col("status"), F.col("required")))
    w = Window.partitionBy("entity", "bucket").orderBy("indicator_id")
    top = rows.withColumn("_r", F.row_number().over(w))
    lists = top.groupBy("entity").agg(
        F.max("period").alias("period"),
        F.count_if(F.col("bucket") == "alert").alias("alerts"),
        F.count_if(F.col("bucket") == "positive").alias("positives"),
        F.sort_array(F.collect_list(F.when((F.col("bucket") == "positive") & (F.col("_r") <= positives),
                                           F.struct("indicator_id", "summary")))).alias("first_positives"),
        F.sort_array(F.collect_list(F.when((F.col("bucket") == "alert") & (F.col("_r") <= alerts),
                                           F.struct("indicator_id", "summary")))).alias("first_alerts"),
    )
    headline = (F.when(F.col("alerts") > 0, F.concat(F.lit("Hay "), F.col("alerts").cast("string"), F.lit(" indicadores en alerta.")))
                .when(F.col("positives") > 0, F.lit("Resultados favorables en el último mes."))
                .otherwise(F.lit("Sin información concluyente.")))
    return lists.withColumn("headline", headline)


def summarise_entities(spark: SparkSession, base: str) -> DataFrame:
    scored = fill_status(unified(spark, base)).filter(F.col("program").isin("oil", "ref"))
    n = narratives(scored)
    kpis = reforest.kpi_rows(spark, base)
    notes = (kpis.filter(F.col("note").isNotNull()).select("entity", "note").distinct()
             .withColumn("_r", F.row_number().over(Window.partitionBy("entity").orderBy("note"))).filter("_r <= 4")
             .groupBy("entity").agg(F.sort_array(F.collect_list("note")).alias("notes")))
    return n.join(notes, "entity", "left").withColumn("notes", F.coalesce("notes", F.array().cast("array<string>")))


def overlay(monthly: DataFrame, snapshot: DataFrame, narr: DataFrame) -> DataFrame:
    """Fields present in the entity's latest snapshot override its monthly
    row of that month, which is added when missing; narratives are attached."""
    s = snapshot.select("entity", "period", *[F.col(c).alias(f"_s_{c}") for c in snapshot.columns if c not in ("entity", "period")])
    joined = monthly.join(s, ["entity", "period"], "full")
    over = {c: F.coalesce(F.col(f"_s_{c}"), F.col(c)) for c in monthly.columns if f"_s_{c}" in joined.columns}
    out = joined.withColumns(over).drop(*[c for c in joined.columns if c.startswith("_s_")])
    return out.join(narr.select("entity", "headline", "first_alerts", "first_positives"), "entity", "left")


def overlay_snapshot(spark: SparkSession, base: str) -> DataFrame:
    close = reforest.close_rows(spark, base).groupBy("entity", "period").agg(
        F.max(F.struct("row_idx", "row_id", "hectares", "pct_target_ha", "status_ha", "has_data")).alias("last")).select(
        "entity", "period", "last.hectares", "last.pct_target_ha", "last.status_ha", "last.has_data")
    kpis = fill_status(conform(reforest.kpi_rows(spark, base)))
    latest_kpi = kpis.groupBy("entity").agg(F.max("period").alias("period"))
    snap = (kpis.join(latest_kpi, ["entity", "period"], "left_semi").groupBy("entity", "period")
            .agg(F.max(F.when(F.col("indicator_id") == "KPI1.1", F.col("status"))).alias("status_ha")))
    return overlay(close, snap, narratives(kpis))


def snapshot(scored: DataFrame, valid: DataFrame, cutoff: str) -> DataFrame:
    """One nested row per entity at the cutoff: valid months, latest month,
    indicators by bucket with sentences, narratives and counts."""
    cut = apply_cutoff(scored, cutoff)
    n = narratives(cut)
    v = valid.filter(F.col("entity") != "*").groupBy("entity").agg(
        F.sort_array(F.collect_list(period_key("period"))).alias("valid_periods"))
    return n.join(v, "entity", "left").select(
        "entity", program_of(F.col("entity")).alias("program"), period_key("period").alias("latest_period"),
        "headline", "alerts", "positives", "first_alerts", "first_positives",
        F.coalesce("valid_periods", F.array().cast("array<string>")).alias("valid_periods"))


def indicator_table_audit(spark: SparkSession, base: str) -> DataFrame:
    """Run manifest of the unified indicator table, one row per program:
    rows, months, entities, latest month and program codes."""
    u = unified(spark, base)
    return audit_tables({p: u.filter(F.col("program") == p) for p in ["oil", "edu", "ref"]})
