"""Casework, cross-program, grid, audit and streaming operators on rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tablero.operators.labels import merge_labels, tag_by_keywords
from tablero.plans import casework, landing, oil, portfolio

D = dt.date


def test_first_seen_and_cohort_example(spark):
    spine = spark.createDataFrame([("m", D(2025, m, 1)) for m in range(1, 5)], "entity string, period date")
    keys = spark.createDataFrame([("m", "A", D(2025, 1, 1)), ("m", "A", D(2025, 3, 1)), ("m", "B", D(2025, 2, 1)),
                                  ("m", "B", D(2025, 2, 1))], "entity string, key string, period date")
    fs = casework.count_first_seen(keys, spine, "pirdes")
    got = {r.period: (r.new, r.total) for r in fs.collect()}
    assert [got[D(2025, m, 1)] for m in range(1, 5)] == [(1, 1), (1, 2), (0, 2), (0, 2)]
    reached = spine.withColumn("so_far", F.lit(0).cast("long"))
    scores = {(r.indicator_id, r.period): r for r in casework.cohort_scores(fs, reached).collect()}
    pct = [scores[("pirdes_implementados", D(2025, m, 1))].pct_expected for m in range(1, 5)]
    assert pct == pytest.approx([2.4, 2.4, 1.6, 1.2])
    assert scores[("municipios_capacitacion_nucleo", D(2025, 1, 1))].status == "muted"


def test_keyword_tags_match_inside_words(spark):
    df = spark.createDataFrame([("Asignación de SNIP",), ("registro catastral",), ("nada",)], "t string")
    got = [r.tags for r in df.select(tag_by_keywords("`t`", casework.CORE_THEME_RULES).alias("tags")).collect()]
    assert got[0] == [casework.CORE_THEME_RULES[0][0], casework.CORE_THEME_RULES[1][0]]  # 'sig' inside 'asignacion'
    assert got[1] == [casework.CORE_THEME_RULES[1][0]]  # 'gis' inside 'registro'
    assert got[2] == []


def test_merge_labels(spark):
    df = spark.createDataFrame([(["A"], [" a  b ", "A", ""], "x"), ([], [], " Tipo "), ([], [], "")],
                               "c array<string>, t array<string>, f string")
    got = [r.m for r in df.select(merge_labels(F.col("c"), F.col("t"), F.trim("f")).alias("m")).collect()]
    assert got == [["A", "a b"], ["Tipo"], []]


def test_resolve_requests_and_asof(spark):
    valid = spark.createDataFrame([("e", D(2026, 3, 1)), ("e", D(2026, 5, 1)), ("*", D(2026, 5, 1))],
                                  "entity string, period date")
    req = spark.createDataFrame([("e", "2026-03"), ("e", "2031-01"), ("e", None), ("z", None)], "entity string, requested string")
    got = {(r.entity, r.requested): (r.resolved, r.invalid) for r in portfolio.resolve_requests(req, valid).collect()}
    assert got == {("e", "2026-03"): ("2026-03", False), ("e", "2031-01"): ("2026-05", True),
                   ("e", None): ("2026-05", False), ("z", None): ("2026-06", False)}
    cands = spark.createDataFrame([("e", D(2026, m, 1)) for m in (2, 3, 4, 6)], "entity string, candidate date")
    data = spark.createDataFrame([("e", D(2026, 3, 1)), ("e", D(2026, 5, 1))], "entity string, period date")
    asof = {r.candidate: (r.asof, r.fallback) for r in portfolio.asof_with_data(cands, data).collect()}
    assert asof == {D(2026, 2, 1): (D(2026, 2, 1), True), D(2026, 3, 1): (D(2026, 3, 1), False),
                    D(2026, 4, 1): (D(2026, 3, 1), False), D(2026, 6, 1): (D(2026, 5, 1), False)}


def test_status_buckets_and_composite(spark):
    df = spark.createDataFrame([("e", "a", D(2025, 1, 1), None, True, 1.2), ("e", "b", D(2025, 1, 1), " ", False, 0.1),
                                ("e", "c", D(2025, 1, 1), "yellow", True, None)],
                               "entity string, indicator_id string, period date, status string, required boolean, pct_expected double")
    got = {r.indicator_id: (r.status, r.filled, r.b) for r in
           portfolio.fill_status(df).withColumn("b", portfolio.bucket(F.col("status"), F.col("required"))).collect()}
    assert got == {"a": ("green", True, "positive"), "b": ("grey", True, "neutral"), "c": ("yellow", False, "alert")}
    scores = spark.createDataFrame([("e", D(2025, 1, 1), 2.0), ("e", D(2025, 1, 1), 0.5)], "entity string, period date, score double")
    r = portfolio.composite(scores).collect()[0]
    assert r.composite == pytest.approx(0.875) and r.indicators == 2


def test_search_and_matching(spark):
    recs = spark.createDataFrame([
        ("ref-1", "KPI1.1", D(2026, 1, 1), "Superficie restaurada", None, False),
        ("ref-1", "KPI2.1", D(2026, 2, 1), "Sobrevivencia de plantas", "monitoreo", True),
        ("ref-1", "KPI3.1", D(2026, 2, 1), "Viveros", None, True),
    ], "entity string, indicator_id string, period date, name string, note string, is_latest boolean")
    qs = spark.createDataFrame([("superficie",), ("plantas",), ("",)], "query string")
    got = sorted((r.query, r.rank, r.indicator_id, r.score) for r in portfolio.search(recs, qs).collect())
    # latest-month rows start at 12 even without a hit, so they outrank an older hit
    assert [g for g in got if g[0] == "superficie"] == [("superficie", 1, "KPI2.1", 12), ("superficie", 2, "KPI3.1", 12),
                                                       ("superficie", 3, "KPI1.1", 8)]
    assert ("plantas", 1, "KPI2.1", 20) in got   # 12 for the latest month + 3 + 5
    assert not [g for g in got if g[0] == ""]
    texts = spark.createDataFrame([(1, "las plantas de vivero"), (2, "sin relación"), (3, "kpi1 kpi1")], "row_id long, text string")
    ind = spark.createDataFrame([("KPI1.1", "Superficie"), ("KPI2.1", "Sobrevivencia de plantas")], "indicator_id string, label string")
    m = {r.row_id: (r.indicator_id, r.score) for r in portfolio.match_texts(texts, ind).collect()}
    assert m == {1: ("KPI2.1", 2), 3: ("KPI1.1", 4)}


def test_reentered_groups_with_nulls(spark):
    df = spark.createDataFrame([(1, "e", 5, "x", None), (2, "e", 3, "x", None), (3, "e", 9, "x", "y"), (4, "f", 1, "x", None)],
                               "row_id long, entity string, row_idx long, a string, b string")
    got = {r.row_id: (r.kept_row_id, r.is_kept, r.copies) for r in landing.reentered_groups(df).collect()}
    assert got == {1: (2, False, 2), 2: (2, True, 2)}


def test_column_types(spark):
    df = spark.createDataFrame([("1,5", "a", "e"), ("2", "b", "e"), ("x", "3", "e")], "n string, t string, entity string")
    got = {r.column_name: (r.parsed, r.numeric) for r in landing.column_types(df, ["entity"]).collect()}
    assert got == {"n": (2, True), "t": (1, True)}


def test_conform_operators(spark, tmp_path):
    from tablero.operators.conform import (ColumnSpec, add_period, classify_first_match, conform_columns,
                                           resolve_entities, to_monthly_wide)
    from tablero.sources.tables import scan_raw_csv

    # made-up sheet export with a doubled quote and a missing cell
    csv = tmp_path / "raw.csv"
    csv.write_text(' Fecha , Nota\n2025-01-02,"dijo ""sí"""\n2025-02-03,\n', encoding="utf-8")
    raw = scan_raw_csv(spark, str(csv))
    assert raw.columns == ["Fecha", "Nota"]
    assert sorted(tuple(r) for r in raw.collect()) == [("2025-01-02", 'dijo "sí"'), ("2025-02-03", "")]
    assert scan_raw_csv(spark, str(tmp_path / "missing.csv"), required=False).count() == 0

    df = spark.createDataFrame([("a", "1")], "x string, y string")
    spec = [ColumnSpec("n", "double", ("missing", "y")), ColumnSpec("flag", "boolean", (), False)]
    assert conform_columns(df, spec, {"program": "p"}).collect()[0].asDict() == {"n": 1.0, "flag": False, "program": "p"}

    p = add_period(spark.createDataFrame([(D(2024, 2, 10),)], "d date"), "d").collect()[0]
    assert (p.year, p.month, p.period_key, p.month_name, p.month_end) == (2024, 2, "2024-02", "febrero", D(2024, 2, 29))

    texts = spark.createDataFrame([("Reunión COMUDE",), ("mesa técnica",), ("otra",)], "t string")
    rules = [("comude", "Consejo"), ("mesa tecnica", "Mesa técnica")]
    got = [r.c for r in texts.select(classify_first_match("t", rules, "Otra").alias("c")).collect()]
    assert got == ["Consejo", "Mesa técnica", "Otra"]

    aliases = spark.createDataFrame([("Reforestación", "ref")], "alias string, entity_id string")
    names = spark.createDataFrame([(" reforestacion ",), ("el programa de aceite",), ("x",)], "name string")
    ent = {r.name: r.entity_id for r in resolve_entities(names, "name", aliases, [("aceite", "oil")]).collect()}
    assert ent == {" reforestacion ": "ref", "el programa de aceite": "oil", "x": None}

    long = spark.createDataFrame([("e", D(2025, 1, 1), "a", 1.0, 1.0), ("e", D(2025, 1, 1), "b", 2.0, 5.0)],
                                 "entity string, period date, indicator_id string, value double, cumulative double")
    w = to_monthly_wide(long, ["a", "b", "c"]).collect()[0].asDict()
    assert (w["a_mes"], w["b_acum"], w["c_mes"]) == (1.0, 5.0, None)


def test_first_seen_counts_match_brute_force(spark, odd):
    d = casework.details(spark, odd)
    spine = casework.month_spine(d)
    got = {(r.entity, r.period, r.measure): (r.new, r.total) for r in casework.first_seen_counts(d, spine).collect()}
    plans = d.pirdes.filter("valid and implemented").select("entity", "plan_key", "period").toPandas()
    months = sorted({(r.entity, r.period) for r in spine.collect()})
    first = plans.groupby(["entity", "plan_key"])["period"].min().reset_index()
    for ent, per in months:
        new = int(((first.entity == ent) & (first.period == per)).sum())
        total = int(((first.entity == ent) & (first.period <= per)).sum())
        assert got[(ent, per, "pirdes")] == (new, total)
    assert len([k for k in got if k[2] == "pirdes"]) == len(months)
