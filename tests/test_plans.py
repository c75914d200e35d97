"""Physical plans: native expressions only, pruned scans, bounded top-k."""

from __future__ import annotations

import re

import pytest

from tablero.functions import with_dates
from tablero.plans import briefings, casework, catalog, landing, oil, portfolio, recycling, reforest, school
from tablero.sources.tables import landed_once, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    oil.oil_monthly_collection, oil.oil_linear_pacing_scores, school.school_overall_status,
    recycling.territory_zone_rollup, recycling.purchases_material_summary, casework.muni_monthly_totals,
    portfolio.unify_indicators, portfolio.top_movers, landing.date_cell_audit,
])
def test_no_python_udfs(spark, small, build):
    plan = _plan(build(spark, small))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(portfolio.dimension_values(spark, small))
    assert "ReadSchema: struct<entity:string,row_idx:bigint,subindicador_id:string,subindicador:string,unidad:string>" in \
        portfolio.dimension_values(spark, small)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "valor_mes" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, small):
    formatted = portfolio.bounded_extract(spark, small)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "WindowGroupLimit" in formatted


def test_rollup_is_one_aggregate(spark, small):
    formatted = recycling.territory_zone_rollup(spark, small)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "Expand" in formatted  # both levels from one grouping-sets aggregate


def test_only_purchases_landed_twice_are_shuffled(spark, odd):
    raw = read_table(spark, odd, "recycling_purchases")
    once = landed_once(raw)
    plan = once._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftAnti") == 1 and plan.count("Aggregate") == 1
    assert plan.index("Aggregate") > plan.index("Join LeftAnti")  # the aggregate stands over the repeated rows alone
    want = sorted(map(str, raw.dropDuplicates(["row_id"]).select("row_id").collect()))
    assert sorted(map(str, once.select("row_id").collect())) == want and len(want) < raw.count()
    assert sorted(map(str, landed_once(raw, most=0).select("row_id").collect())) == want


def test_terms_of_all_texts_are_never_broadcast(spark, small):
    assert re.search(r"SortMergeJoin \[term#\d+\], \[term#", _plan(portfolio.match_indicators(spark, small)))


def _stored_indicators(spark, path):
    spark.range(3).selectExpr(
        "'edu' AS program", "concat('edu-', id) AS entity", "'i1' AS indicator_id", "DATE'2026-01-01' AS period", "1D AS value", "1D AS cumulative",
        "2D AS expected", "0.5D AS pct_expected", "0.5D AS pct_year", "true AS required", "'red' AS status", "'one' AS name").write.parquet(path)
    return spark.read.parquet(path)


def test_indicator_rows_and_notes_are_never_broadcast(spark, small, tmp_path):
    sheets = portfolio.fact_sheets(_stored_indicators(spark, f"{tmp_path}/indicators"))
    assert re.search(r"SortMergeJoin \[entity#\d+, period#\d+\]", _plan(sheets))
    months = briefings.month_facts(school.typed_close(spark, small), briefings.HEADLINES["edu"])
    plan = _plan(briefings.latest_briefings(sheets, months, briefings.written_notes(spark, small)))
    assert re.search(r"SortMergeJoin \[entity#\d+, row_id#\d+L\]", plan)
    assert sheets.count() == 3


def test_filter_on_dates_does_not_parse_them_again(spark):
    dated = with_dates(spark.createDataFrame([("15/02/2021",), ("none",)], "cell string"), {"ts": "cell"})
    known = dated.filter("ts is not null and month(ts) = 2")
    assert known._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    assert known.count() == 1


def test_month_and_status_cells_are_trimmed_few_times(spark, small):
    plan = reforest.kpi_rows(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    trims = {c: len(re.findall(rf"regexp_replace\({c}#", plan)) for c in ["periodo_clave", "semaforo"]}
    assert trims["periodo_clave"] <= 24 and trims["semaforo"] == 1  # the month is read for two branches, each with its filter


def test_published_tables_share_their_typed_logs(spark, small, monkeypatch):
    calls = []
    for module, name in ((casework, "details"), (oil, "type_trips"), (recycling, "type_reports")):
        monkeypatch.setattr(module, name, lambda *args, _own=getattr(module, name), _name=name: calls.append(_name) or _own(*args))
    catalog.program_tables(spark, small)
    assert sorted(calls) == ["details", "type_reports", "type_trips"]


def test_briefings_and_indicators_share_their_typed_logs(spark, small, monkeypatch):
    calls = []
    for module, name in ((casework, "details"), (oil, "type_trips"), (recycling, "type_reports")):
        monkeypatch.setattr(module, name, lambda *args, _own=getattr(module, name), _name=name: calls.append(_name) or _own(*args))
    briefings.latest_month_briefings(spark, small)
    assert sorted(calls) == ["details", "type_reports", "type_trips"]
