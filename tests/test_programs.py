"""Program jobs on rows built here, with odd cells, checked by hand or by brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablero.plans import oil, recycling, school
from tablero.operators import scoring

D = dt.date

TRIP_SCHEMA = ("row_id long, entity string, row_idx long, loaded_at timestamp_ntz, fecha string, codigo_jornada string, "
               "municipio_visitado string, inmuebles_atendidos string, litros_de_aceite_recolectados string, "
               "litros_de_agua_protegidos string, jornada_valida string")


def _trips(spark, rows):
    ts = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, e, i, ts, *r) for i, (e, *r) in enumerate(rows)], TRIP_SCHEMA)


def test_trip_validity_and_water(spark):
    rows = [
        ("oil-1", "05/03/2025", "J1", " Muni A ", "3", "10,5", "", ""),      # valid, water = oil x 1000
        ("oil-1", "06/03/2025", "J2", "Muni A", "", "2", "2.500,5", ""),      # valid, reported water
        ("oil-1", "06/03/2025", "", "Muni B", "1", "4", "", ""),              # no code: invalid
        ("oil-1", "", "", "", "", "", "", "No"),                            # override text: valid, no date
        ("oil-1", "31/02/2025", "J3", "Muni B", "1", "4", "", ""),            # impossible date: invalid
        ("oil-1", "07/03/2025", "J4", "Muni B", "1", "0", "", "  "),          # no oil: invalid
    ]
    t = {r.row_id: r for r in oil.type_trips(_trips(spark, rows)).collect()}
    assert [t[i].valid for i in range(6)] == [True, True, False, True, False, False]
    assert t[0].water_liters == 10500.0 and t[1].water_liters == 2500.5
    assert t[0].municipality == "Muni A" and t[0].period == D(2025, 3, 1)
    assert t[3].period is None and t[3].oil_liters == 0.0
    m = oil.monthly_collection(oil.type_trips(_trips(spark, rows))).collect()
    assert len(m) == 1
    r = m[0]
    assert (r.valid_rows, r.trip_codes, r.municipalities, r.any_trip) == (2, 2, 1, 1)
    assert r.oil_liters == pytest.approx(12.5)


def test_monthly_collection_matches_brute_force(spark, odd):
    raw = spark.read.parquet(f"{odd}/oil_trips.parquet")
    typed = oil.type_trips(raw).toPandas()
    v = typed[typed.valid & typed.period.notna()]
    want = v.groupby(["entity", "period"]).agg(
        valid_rows=("row_id", "size"), trip_codes=("trip_code", "nunique"), municipalities=("municipality", "nunique"),
        oil_liters=("oil_liters", "sum"), water_liters=("water_liters", "sum")).reset_index()
    got = oil.monthly_collection(oil.type_trips(raw)).toPandas()
    merged = want.merge(got, on=["entity", "period"], suffixes=("_w", "_g"))
    assert len(merged) == len(want) == len(got)
    for c in ["valid_rows", "trip_codes", "municipalities"]:
        assert (merged[f"{c}_w"] == merged[f"{c}_g"]).all()
    for c in ["oil_liters", "water_liters"]:
        assert ((merged[f"{c}_w"] - merged[f"{c}_g"]).abs() < 1e-6).all()


def test_result_does_not_depend_on_partitioning(spark, odd):
    # Sums of doubles may differ in the last bits with the order of addition.
    raw = spark.read.parquet(f"{odd}/oil_trips.parquet")

    def rounded(df):
        return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())

    a = rounded(oil.monthly_collection(oil.type_trips(raw)))
    b = rounded(oil.monthly_collection(oil.type_trips(raw.repartition(7, "row_id"))))
    assert a == b


def test_linear_pacing_and_running_total(spark):
    wide = spark.createDataFrame(
        [("oil-1", D(2025, 1, 1), 100.0, 1), ("oil-1", D(2025, 2, 1), 50.0, 0), ("oil-1", D(2026, 1, 1), 10.0, 1)],
        "entity string, period date, oil_liters double, any_trip int")
    lin = {r.period: r for r in oil.linear_pacing(wide, {"oil_liters": 1200.0}).collect()}
    assert lin[D(2025, 2, 1)].cumulative == 150.0
    assert lin[D(2025, 2, 1)].expected == pytest.approx(200.0)
    assert lin[D(2025, 2, 1)].status == "red"
    assert lin[D(2026, 1, 1)].cumulative == 160.0  # never reset across years
    assert lin[D(2026, 1, 1)].status == "green"
    rec = {r.period: r for r in oil.recurrent_trips(wide).collect()}
    assert [rec[p].months_met for p in sorted(rec)] == [1, 1, 2]
    assert rec[D(2025, 2, 1)].pct_expected == 0.5 and rec[D(2025, 2, 1)].status == "red"


def test_school_models(spark):
    monthly = spark.createDataFrame([
        ("edu-1", D(2025, 2, 1), False, 0, 130.0, 10.0, 3.0),
        ("edu-1", D(2025, 3, 1), True, 1, 121.0, 20.0, 2.0),
        ("edu-1", D(2025, 6, 1), True, 2, 90.0, 0.0, 1.0),
        ("edu-1", D(2025, 10, 1), True, 3, 125.0, 100.0, 5.0),
    ], "entity string, period date, counts_toward boolean, cycle_month int, teachers double, "
       "field_activities double, school_gardens double")
    rec = {r.period: r for r in school.score_recurrent(monthly, "teachers", 121.0).collect()}
    assert [rec[p].months_met for p in sorted(rec)] == [0, 1, 1, 2]
    assert rec[D(2025, 2, 1)].status == "grey" and rec[D(2025, 6, 1)].status == "red"
    assert rec[D(2025, 10, 1)].pct_expected == pytest.approx(2 / 3)
    prof = {r.period: r for r in school.score_profiled(monthly, "field_activities", 128.0).collect()}
    assert prof[D(2025, 2, 1)].cumulative == 0.0  # a month that does not count adds nothing
    assert prof[D(2025, 3, 1)].expected == pytest.approx(128 * 0.08)
    assert prof[D(2025, 10, 1)].cumulative == 120.0
    mile = {r.period: r for r in school.score_milestone(monthly, "school_gardens", 8.0).collect()}
    assert mile[D(2025, 3, 1)].status == "grey" and not mile[D(2025, 3, 1)].required
    assert mile[D(2025, 6, 1)].expected == 4.0 and mile[D(2025, 6, 1)].status == "blue"
    assert mile[D(2025, 10, 1)].cumulative == 8.0 and mile[D(2025, 10, 1)].status == "green"


def test_overall_status_order(spark):
    rows = spark.createDataFrame([("e", D(2025, 1, 1), "green", True), ("e", D(2025, 1, 1), "blue", None),
                                  ("e", D(2025, 1, 1), "grey", None), ("f", D(2025, 1, 1), "grey", False)],
                                 "entity string, period date, status string, recurrent_met boolean")
    got = {r.entity: r for r in school.overall_status(rows).collect()}
    assert got["e"].overall == "blue" and got["e"].recurrent_met == 1 and got["e"].greens == 1
    assert got["f"].overall == "grey" and got["f"].recurrent_met == 0


def test_rollup_levels_and_null_rules(spark):
    cols = ["row_id", "entity", "row_idx", "year", "month", "zone", "territory", *recycling.REPORT_MEASURES]
    base = {c: None for c in recycling.REPORT_MEASURES}

    def row(i, zone, terr, **vals):
        r = {**base, **vals}
        return (i, "rec-1", i, 2025, 1, zone, terr, *[r[c] for c in recycling.REPORT_MEASURES])

    schema = "row_id long, entity string, row_idx long, year int, month int, zone string, territory string, " + \
             ", ".join(f"{c} double" for c in recycling.REPORT_MEASURES)
    df = spark.createDataFrame([
        row(1, "Z1", "T1", mujeres_activas=10.0, mujeres_inscritas_total=5.0, total_materiales_qq=1.0),
        row(2, "Z1", "T2", mujeres_activas=20.0, mujeres_inscritas_total=7.0, total_materiales_qq=2.0),
        row(3, None, "T3", total_materiales_qq=4.0),
        row(4, "Z1", "TOTAL", total_materiales_qq=100.0),
    ], schema).select(*cols)
    got = {r.zone: r for r in recycling.rollup_reports(df).collect()}
    assert set(got) == {"Z1", None, "TOTAL"}
    assert got["Z1"].mujeres_activas == 15.0 and got["Z1"].mujeres_inscritas_total == 7.0
    assert got["Z1"].territories == 2 and got["Z1"].pet_qq == 0.0
    assert got[None].mujeres_activas is None and got[None].total_materiales_qq == 4.0
    assert got["TOTAL"].total_materiales_qq == 7.0 and got["TOTAL"].territories == 3


def test_previous_calendar_month_across_year_end(spark):
    total = spark.createDataFrame([("r", 2024, 12, 5.0), ("r", 2025, 1, 5.0), ("r", 2025, 3, 1.0)],
                                  "entity string, year int, month int, total_materiales_qq double")
    got = {(r.year, r.month): r for r in recycling.previous_month(total).collect()}
    assert got[(2024, 12)].direction == "baseline"
    assert got[(2025, 1)].previous == 5.0 and got[(2025, 1)].direction == "up"  # equal counts as up
    assert got[(2025, 3)].direction == "baseline"  # February is missing


def test_purchase_month_recovery(spark):
    raw = spark.createDataFrame([
        (1, "rec-1", 1, "2024|feb|7", "2024", "", "c", "m", "z", "PET", "1,5", None, None, None, None, None),
        (2, "rec-1", 2, "2024|mar|8", "2024", " Abr ", "c", "m", "z", "PET", "2", None, None, None, None, None),
        (3, "rec-1", 3, "2024|x|8", "2024", "abril", "c", "m", "z", "PET", "2", None, None, None, None, None),
        (3, "rec-1", 3, "2024|x|8", "2024", "abril", "c", "m", "z", "PET", "2", None, None, None, None, None),
        (4, "rec-1", 4, "  ", "2024", "5", "c", "m", "z", "PET", "2", None, None, None, None, None),
    ], "row_id long, entity string, row_idx long, record_key string, anio string, mes string, recolector string, "
       "municipio_origen string, zona_codigo string, material string, cantidad string, pagado_unit_gtq string, "
       "precio_vendido_unit_gtq string, gtq_total_pagados string, ingreso_total_venta string, ingreso_cooperativa string")
    got = {r.row_id: r for r in recycling.type_purchases(raw).collect()}
    assert set(got) == {1, 2, 3}  # exact re-landing collapses, blank key dropped
    assert got[1].month == 2 and got[2].month == 4 and got[3].month is None
    assert got[1].quantity == 1.5


def test_light_and_ratio(spark):
    df = spark.createDataFrame([(1.0,), (0.85,), (0.5,), (None,)], "r double")
    got = [r.s for r in df.select(scoring.light(F.col("r")).alias("s")).collect()]
    assert got == ["green", "yellow", "red", "red"]


def test_top_movers_match_brute_force(spark, odd):
    from tablero.plans import portfolio

    wide = oil.monthly_wide(spark, odd)
    got = {(r.entity, r.period, r.measure): (r.change, r.rank) for r in portfolio.movers(wide).collect()}
    pdf = wide.toPandas().sort_values(["entity", "period"])
    want = {}
    for ent, g in pdf.groupby("entity"):
        g = g.reset_index(drop=True)
        for i in range(1, len(g)):
            changes = []
            for m in portfolio.TREND_MEASURES:
                changes.append((-abs(g.loc[i, m] - g.loc[i - 1, m]), m, g.loc[i, m] - g.loc[i - 1, m]))
            for rank, (_, m, ch) in enumerate(sorted(changes)[:4], start=1):
                want[(ent, g.loc[i, "period"], m)] = (ch, rank)
    assert set(got) == set(want)
    for k, (ch, rank) in want.items():
        assert got[k][1] == rank and got[k][0] == pytest.approx(ch)
