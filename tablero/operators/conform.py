"""Conforming tables to declared layouts: period columns, column specs,
catalogs, entity aliases, first-match classes and the monthly wide layout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions import month_name_es, period_key
from tablero.functions.text import lit, sql_fold


def add_period(df: DataFrame, date_col: str, prefix: str = "") -> DataFrame:
    """Year, month number, yyyy-MM key, Spanish month name and the month's
    first and last day of a date or timestamp column."""
    d = F.to_date(F.col(date_col))
    return df.withColumns({
        f"{prefix}year": F.year(d), f"{prefix}month": F.month(d), f"{prefix}period_key": period_key(d),
        f"{prefix}month_name": month_name_es(F.month(d)), f"{prefix}month_start": F.trunc(d, "month"),
        f"{prefix}month_end": F.last_day(d),
    })


@dataclass(frozen=True)
class ColumnSpec:
    """Target column: its name, type, the source columns to try in order, and
    the value when none is present."""
    name: str
    dtype: str
    sources: tuple[str, ...] = ()
    default: object = None


def conform_columns(df: DataFrame, spec: list[ColumnSpec], constants: dict[str, object] | None = None) -> DataFrame:
    """One select that renames, types and orders columns by ``spec``. A
    target whose sources are all absent gets its default; ``constants`` stamp
    fixed values such as a program id."""
    present = set(df.columns)
    cols = []
    for s in spec:
        found = [F.col(c) for c in s.sources if c in present]
        value = F.coalesce(*found, F.lit(s.default)) if found else F.lit(s.default)
        cols.append(value.cast(s.dtype).alias(s.name))
    for k, v in (constants or {}).items():
        cols.append(F.lit(v).alias(k))
    return df.select(*cols)


def catalog_frame(spark: SparkSession, rows: list[tuple], columns: list[str]) -> DataFrame:
    """A small constant dimension table (an indicator catalog, an alias list)."""
    return spark.createDataFrame(rows, columns)


def attach_catalog(df: DataFrame, catalog: DataFrame, keys: list[str]) -> DataFrame:
    """Add catalog attributes (label, unit, category, order, targets) by key.

    The catalog is a fixed list of indicators, so broadcasting it is bounded
    by construction; unknown keys keep null attributes."""
    return df.join(F.broadcast(catalog), keys, "left")


def resolve_entities(df: DataFrame, text_col: str, aliases: DataFrame, rules: list[tuple[str, str]],
                     fallback: Column | None = None) -> DataFrame:
    """Canonical entity id for free text: an exact alias match (on the
    lower-cased, accent-free text), else the first substring rule, else the
    fallback. ``aliases`` has columns alias and entity_id."""
    key = F.expr(sql_fold(f"trim(`{text_col}`)"))
    a = aliases.select(F.expr(sql_fold("trim(alias)")).alias("_alias"), F.col("entity_id").alias("_by_alias"))
    # The alias list has no proven size bound, so the join strategy is left to
    # AQE, which broadcasts it at run time only when it is small.
    j = df.withColumn("_key", key).join(a, F.col("_key") == F.col("_alias"), "left")
    rule = classify_first_match("_key", rules, None, folded=True)
    out = F.coalesce(F.col("_by_alias"), rule, fallback if fallback is not None else F.lit(None).cast("string"))
    return j.withColumn("entity_id", out).drop("_key", "_alias", "_by_alias")


def classify_first_match(col: str, rules: list[tuple[str, str]], default: str | None, folded: bool = False) -> Column:
    """The label of the first rule (keyword, label) whose keyword is a
    substring of the lower-cased, accent-free text; else ``default`` (null
    when None)."""
    t = f"`{col}`" if folded else sql_fold(f"`{col}`")
    cases = " ".join(f"WHEN contains({t}, {lit(k)}) THEN {lit(label)}" for k, label in rules)
    other = lit(default) if default is not None else "NULL"
    return F.expr(f"CASE {cases} ELSE {other} END")


def to_monthly_wide(long: DataFrame, ids: list[str], keys: list[str] | None = None) -> DataFrame:
    """Long indicator rows to one row per entity and month with a ``<id>_mes``
    and a ``<id>_acum`` column per indicator (the ids are listed, so the pivot
    needs no extra pass to find them)."""
    keys = keys or ["entity", "period"]
    wide = long.groupBy(*keys).pivot("indicator_id", ids).agg(
        F.max("value").alias("mes"), F.max("cumulative").alias("acum"))
    return wide


def audit_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Per published table: rows, distinct periods and entities, the latest
    period and the sorted list of programs."""
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("period").alias("periods"),
            F.count_distinct("entity").alias("entities"), period_key(F.max("period")).alias("latest_period"),
            F.sort_array(F.collect_set(F.substring_index("entity", "-", 1))).alias("programs"),
        ).select(F.lit(name).alias("dataset"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
