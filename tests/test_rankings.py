"""Recycling totals and shares, and rankings, cutoffs and sentences over all programs, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablero.plans import portfolio, recycling

D = dt.date
MARCH, APRIL, MAY = D(2025, 3, 1), D(2025, 4, 1), D(2025, 5, 1)


@pytest.fixture(scope="module")
def total(spark):
    """The program total of two months; the second has no active women and no daily income."""
    schema = "entity string, year int, month int, zone string, territories long, " + ", ".join(f"{c} double" for c in recycling.REPORT_MEASURES)
    march = {"mujeres_activas": 40.0, "mujeres_actividades": 30.0, "mujeres_comercializacion": 10.0, "mujeres_comercializacion_no_inscritas": 10.0,
             "ingreso_diario_lideresa": 135.0, "total_materiales_qq": 1467.0, "pet_qq": 76.5}
    april = {"mujeres_activas": 0.0, "mujeres_actividades": 3.0, "total_materiales_qq": 1630.0}
    rows = [("rec-1", 2025, m, "TOTAL", 3, *[v.get(c, 0.0 if c in recycling.SUM_COLUMNS else None) for c in recycling.REPORT_MEASURES])
            for m, v in ((3, march), (4, april))]
    return spark.createDataFrame(rows, schema)


def test_participation_and_monthly_targets(total):
    shares = {r.month: (r.activity_share, r.selling_share) for r in recycling.participation_ratios(total).collect()}
    assert shares == {3: (0.75, 0.5), 4: (None, None)}
    scores = {(r.month, r.measure): r for r in recycling.monthly_target_scores(total).collect()}
    assert len(scores) == 2 * len(recycling.MONTHLY_TARGETS)
    found = {k: (scores[k].status, scores[k].met) for k in [(3, "total_materiales_qq"), (4, "total_materiales_qq"), (3, "pet_qq"), (4, "ingreso_diario_lideresa")]}
    assert list(found.values()) == [("yellow", False), ("green", True), ("red", False), ("red", False)]
    assert scores[(4, "ingreso_diario_lideresa")].value == 0.0


def test_published_recycling_indicators(total):
    rows = {(r.month, r.indicator_id): r for r in recycling.indicator_rows(total).collect()}
    assert {i for m, i in rows if m == 3} == {i for i, *_ in recycling.REPORT_INDICATORS}
    assert {i for m, i in rows if m == 4} == {i for i, *_ in recycling.REPORT_INDICATORS[:6]}  # the others have no value
    assert (rows[(3, "participacion_actividades")].ratio, rows[(3, "participacion_actividades")].status) == (1.0, "green")
    assert rows[(3, "participacion_comercializacion")].status == "red"


def test_zone_months_name_only_real_months(total):
    zones = total.withColumn("zone", F.lit("Z1")).withColumn("month", F.when(F.col("month") == 3, 3).otherwise(13)).unionByName(total)
    got = {r.month: (r.month_key, r.month_name is None) for r in recycling.zone_months(zones).collect()}
    assert got == {3: ("2025-03", False), 13: (None, True)}


def test_preferred_rows_and_contributors(spark):
    typed = spark.createDataFrame([
        (1, "rec-1", 5, 2025, 3, "Z1", "T1", 4.0), (2, "rec-1", 9, 2025, 3, None, "TOTAL", 90.0), (3, "rec-1", 7, 2025, 3, None, "TOTAL", 80.0),
        (4, "rec-1", 2, 2025, 4, "Z2", "T2", 1.0), (5, "rec-1", 1, 2025, 4, "Z2", None, 2.0), (6, "rec-1", 8, 2025, 3, "Z2", "T3", 4.0),
        (7, "rec-1", 3, 2025, 3, "Z2", "T0", 0.0),
    ], "row_id long, entity string, row_idx long, year int, month int, zone string, territory string, total_materiales_qq double")
    assert {r.month: (r.chosen_row_id, r.from_total) for r in recycling.preferred_rows(typed).collect()} == {3: (3, True), 4: (5, False)}
    top = {(r.month, r.level, r["rank"]): (r.name, r.volume) for r in recycling.top_contributors(typed).collect()}
    assert top == {(3, "zone", 1): ("Z1", 4.0), (3, "territory", 1): ("T1", 4.0), (3, "territory", 2): ("T3", 4.0),
                   (4, "zone", 1): ("Z2", 3.0), (4, "territory", 1): ("T2", 1.0)}


def test_purchase_sums_shares_and_largest_measures(spark):
    names = list(recycling.PURCHASE_NUMBERS)
    lines = spark.createDataFrame([
        ("rec-1", 2025, 3, "Z", "A", "PET", 3.0, 2.0, None, 6.0, -9.0, None), ("rec-1", 2025, 3, "Z", "A", "PET", None, 1.0, None, 1.0, None, None),
        ("rec-1", 2025, 3, "Z", "B", "vidrio", 1.0, None, None, None, None, 1.0), ("rec-1", 2025, 3, "Z", None, "", 5.0, None, None, None, None, None),
        ("rec-1", 2025, 3, "Z", "C", "lata", 0.0, None, None, 0.0, None, None),
    ], "entity string, year int, month int, zone string, municipality string, material string, " + ", ".join(f"{c} double" for c in names))
    sums = {(r.municipality, r.material): (r.lines, r.quantity, r.paid_unit, r.sold_unit) for r in recycling.material_summary(lines).collect()}
    assert sums[("A", "PET")] == (2, 3.0, 3.0, 0.0) and len(sums) == 4
    assert {r.material: (r.quantity, r.share, r["rank"]) for r in recycling.material_shares(lines).collect()} == {"PET": (3.0, 0.75, 1), "vidrio": (1.0, 0.25, 2)}
    # A's rows give -9 and 1; B's two measures are equal, so the first counts; C has none.
    assert {r.municipality: (r.total, r["rank"]) for r in recycling.largest_measure_totals(lines).collect()} == {"A": (-8.0, 1), "B": (1.0, 2)}


def test_cutoff_valid_months_and_latest(spark):
    totals = spark.createDataFrame([("a", MARCH, True), ("a", APRIL, False), ("b", MAY, True)], "entity string, period date, has_data boolean")
    rows = spark.createDataFrame([("a", MARCH), ("a", APRIL), ("c", MARCH), ("c", D(2031, 1, 1))], "entity string, period date")
    assert portfolio.apply_cutoff(rows, "2025-03").count() == 2
    valid = portfolio.valid_months(totals, rows, "2025-12")
    assert {(r.entity, r.period.month): (r.from_total, r.from_indicators) for r in valid.collect()} == {
        ("a", 3): (True, True), ("a", 4): (False, True), ("b", 5): (True, False), ("c", 3): (False, True),
        ("*", 3): (True, True), ("*", 4): (False, True), ("*", 5): (True, False)}
    assert {r.entity: r.period for r in portfolio.latest_valid(valid).collect()} == {"a": APRIL, "b": MAY, "c": MARCH}


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([
        ("ref-1", "KPI2.1", MARCH, "b", 30, 8.0, 10.0, 0.8, 0.2, "red", True), ("ref-1", "KPI3.1", MARCH, "a", 10, 9.0, 10.0, 0.9, 0.3, "yellow", True),
        ("ref-1", "KPI4.1", MARCH, "a", 10, 20.0, 10.0, 2.0, 0.5, "green", True), ("ref-1", "KPI1.1", MARCH, None, None, 0.0, 0.0, None, None, "blue", None),
        ("ref-1", "KPI5.1", MARCH, "c", 10, 1.0, 0.0, None, 0.25, "grey", True), ("ref-1", "KPI6.1", MARCH, "c", 20, 1.0, 10.0, 0.1, 0.1, "red", False),
        ("ref-1", "KPI2.1", D(2025, 2, 1), "b", 30, 0.0, 10.0, 0.0, 0.0, "red", True),
    ], "entity string, indicator_id string, period date, name string, sort_order int, cumulative double, expected double, "
       "pct_expected double, pct_year double, status string, required boolean").withColumn("value", F.col("cumulative"))


def _march(df):
    return df.where(F.col("period") == F.lit(MARCH)).collect()


def test_gaps_and_report_order(scored):
    gaps = {r.indicator_id: (r.gap, r.progress, r.band) for r in _march(portfolio.gaps(scored))}
    assert gaps["KPI2.1"] == (-2.0, 80.0, "red")  # exactly a fifth behind is no longer yellow
    assert gaps["KPI3.1"] == (-1.0, 90.0, "yellow") and gaps["KPI4.1"] == (10.0, 140.0, "green") and gaps["KPI1.1"] == (0.0, None, "green")
    order = {r.position: r.indicator_id for r in _march(portfolio.report_order(scored))}
    assert [order[i] for i in range(1, 7)] == ["KPI1.1", "KPI2.1", "KPI3.1", "KPI4.1", "KPI5.1", "KPI6.1"]


def test_alerts_positives_best_and_worst(scored):
    ranks = {(r.side, r["rank"]): r.indicator_id for r in _march(portfolio.alert_ranks(scored))}
    assert ranks == {("alert", 1): "KPI6.1", ("alert", 2): "KPI5.1", ("alert", 3): "KPI2.1", ("positive", 1): "KPI4.1"}
    best = _march(portfolio.best_worst(scored))[0]
    assert (best.best_id, best.best_ratio, best.worst_id, best.worst_ratio) == ("KPI4.1", 2.0, "KPI1.1", 0.0)


def test_sentences_and_entity_summaries(scored):
    said = {r.indicator_id: r.summary for r in _march(portfolio.describe(scored))}
    assert said == {
        "KPI2.1": "Por debajo del ritmo: 8,00 de 10,00 esperado (80%).", "KPI3.1": "Por debajo del ritmo: 9,00 de 10,00 esperado (90%).",
        "KPI4.1": "Al ritmo: 20,00 de 10,00 esperado (200%).", "KPI1.1": "Sin señal para este mes.", "KPI5.1": "Lleva 25% de la meta anual.",
        "KPI6.1": "No exigible este mes."}
    told = portfolio.narratives(scored, positives=1).collect()[0]
    assert (told.period, told.alerts, told.positives, told.headline) == (MARCH, 2, 2, "Hay 2 indicadores en alerta.")
    assert [x.indicator_id for x in told.first_positives] == ["KPI1.1"] and [x.indicator_id for x in told.first_alerts] == ["KPI2.1", "KPI3.1"]


def test_snapshot_fields_override_only_where_present(spark, scored):
    monthly = spark.createDataFrame([("ref-1", MARCH, 5.0, "grey"), ("ref-1", APRIL, 6.0, "blue")], "entity string, period date, hectares double, status_ha string")
    snap = spark.createDataFrame([("ref-1", MARCH, "green"), ("ref-1", APRIL, None), ("ref-2", MAY, "red")], "entity string, period date, status_ha string")
    got = {(r.entity, r.period.month): (r.hectares, r.status_ha, r.headline is None) for r in portfolio.overlay(monthly, snap, portfolio.narratives(scored)).collect()}
    assert got == {("ref-1", 3): (5.0, "green", False), ("ref-1", 4): (6.0, "blue", False), ("ref-2", 5): (None, "red", True)}


def test_headlines_and_envelopes(spark):
    wide = spark.createDataFrame([("oil-1", MARCH, 1.0, True), ("oil-1", D(2025, 2, 1), 9.0, False)], "entity string, period date, oil_liters double, is_latest boolean")
    assert [tuple(r) for r in portfolio.headlines(wide, [("oil_liters", "Litros")]).collect()] == [("oil-1", 1, "oil_liters", "Litros", 1.0)]
    trips = spark.createDataFrame([(7, "oil-1", MARCH, " ", "Sololá")], "row_id long, entity string, period date, place string, code string")
    got = portfolio.envelope(trips, "trips", ["row_id"], ["place", "code"]).collect()[0]
    assert (got.id, got.program, got.period, got.primary_dimension, got.status) == ("trips:7", "oil", MARCH, "Sololá", None)
    assert [tuple(v) for v in got["values"]] == [("row_id", "7"), ("entity", "oil-1"), ("period", "2025-03-01"), ("place", " "), ("code", "Sololá")]
    assert "solola" in got.search_text
