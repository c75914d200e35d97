"""Published indicator tables and the jobs on them, on rows built here with results worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from tablero.plans import casework, oil, portfolio, recycling, school


def test_school_indicators_follow_their_models(spark):
    months = [(2025, 3, True, 1, 121.0, 12.0, 3.0), (2025, 4, False, 2, 500.0, 90.0, 9.0), (2025, 6, True, 4, 120.0, 30.0, 1.0)]
    zeros = [c for c in school.COUNT_COLUMNS if c not in ("teachers", "field_activities", "school_gardens")]
    monthly = spark.createDataFrame([("e", date(y, m, 1), *rest, *[0.0] * len(zeros)) for y, m, *rest in months],
                                    "entity string, period date, counts_toward boolean, cycle_month int, teachers double, field_activities double, "
                                    "school_gardens double, " + ", ".join(f"{c} double" for c in zeros))
    found = {(r.indicator_id, r.period.month): r for r in school.score_indicators(monthly).collect()}
    assert len(found) == 19 * 3
    r = found["docentes_capacitados", 6]
    assert (r.value, r.cumulative, r.target_year, r.expected, r.pct_expected, r.pct_year, r.required, r.status) == (120, 1, 8, 4, 0.25, 0.125, True, "red")
    r = found["actividades_campo", 6]  # April does not count
    assert (r.cumulative, r.target_year, r.required) == (42, 128, True) and r.expected == pytest.approx(128 * 0.47)
    assert (found["actividades_campo", 4].value, found["actividades_campo", 4].status) == (90, "grey")
    r = found["act_huertos", 6]
    assert (r.cumulative, r.expected, r.status) == (4, 4, "green")
    assert (found["act_huertos", 3].required, found["act_huertos", 3].pct_expected) == (False, None)
    assert (found["act_murales", 6].value, found["act_murales", 6].status) == (0, "blue")


def test_oil_indicators_and_restatements(spark):
    measures = sorted({m for _, m, *_ in oil.REPORT_INDICATORS})
    wide = lambda rows: spark.createDataFrame([("e", date(*d, 1), *[v.get(m, 0.0) for m in measures]) for d, v in rows],
                                              "entity string, period date, " + ", ".join(f"{m} double" for m in measures))
    second = wide([((2024, 12), {"oil_liters": 80000.0}), ((2025, 6), {"oil_liters": 100.0, "sold_hotel": 7.0})])
    found = {(r.indicator_id, r.period.month): r for r in oil.indicator_rows(second).collect()}
    assert len(found) == 32
    r = found["litros_aceite_recolectados", 6]
    assert (r.sort_order, r.value, r.cumulative, r.expected, r.required, r.status) == (2, 100, 80100, 40000, True, "green")
    r = found["jabones_hotel_vendidos", 6]
    assert (r.value, r.target_year, r.expected, r.pct_expected, r.pct_year, r.required, r.status) == (7, 0, 0, 0, 0, False, "grey")
    changes = oil.restatements(wide([((2024, 12), {"oil_liters": 79000.0})]), second).collect()
    assert [(r.measure, r.before, r.after, r.change) for r in changes if r.kind == "restated"] == [("oil_liters", 79000, 80000, 1000)]
    assert {r.measure for r in changes if r.kind == "new"} == set(oil.RESTATED_MEASURES)
    assert oil.restatements(second, second).count() == 0


def test_trips_and_visits_meet_without_multiplying_litres(spark):
    trips = spark.createDataFrame([("e", "a", 5.0, date(2025, 1, 1)), ("e", "a", 6.0, None), ("e", "b", 1.0, None), ("e", None, 9.0, None)],
                                  "entity string, trip_code string, oil_liters double, period date")
    visits = spark.createDataFrame([("e", "a", "x", date(2025, 1, 1)), ("e", "a", "x", date(2025, 2, 1)), ("e", "b", "y", date(2025, 1, 1)), ("f", "a", "x", date(2025, 1, 1))],
                                   "entity string, trip_code string, client string, period date")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in oil.reconcile_trips(trips, visits).collect()}
    assert found == {("e", "a"): (2, 11.0, 2, 1, "matched", True), ("e", "b"): (1, 1.0, 1, 1, "matched", False), ("f", "a"): (0, 0.0, 1, 1, "no_trip", None)}


def test_spellings_of_a_collector_are_one(spark):
    rows = [("Acopio  Central", 1, 30.0), (" acopio céntral", 1, 10.0), ("", 2, 60.0), (None, None, None)]
    lines = spark.createDataFrame([("e", 2025, m, c, 1.0, p, 0.0, 0.0) for c, m, p in rows],
                                  "entity string, year int, month int, collector string, quantity double, paid_total double, sale_total double, coop_income double")
    found = {r.collector: (r.lines, r.active_months, r.paid_total, r.paid_share) for r in recycling.collector_years(lines).collect()}
    assert found == {"acopio central": (2, 1, 40.0, 0.4), None: (2, 1, 60.0, 0.6)}


def test_municipal_indicators(spark):
    jan, feb = date(2025, 1, 1), date(2025, 2, 1)
    d = casework.CaseworkDetails(
        trainings=spark.createDataFrame(
            [("e", jan, True, 10.0, 1.0, 2.0, 3.0, ["sig"], ["a", "b"]), ("e", feb, True, 5.0, 0.0, 0.0, 0.0, ["sig"], ["b"]), ("e", feb, True, 7.0, 0.0, 0.0, 0.0, [], ["c"])],
            "entity string, period date, valid boolean, participants double, technicians double, operators double, other_staff double, core_themes array<string>, municipalities array<string>"),
        assistance=spark.createDataFrame([("e", jan, True, True, True, "p"), ("e", feb, True, False, True, "p")],
                                         "entity string, period date, valid boolean, is_new boolean, prioritised boolean, project_key string"),
        studies=spark.createDataFrame([("e", feb, True, True, False, "s"), ("e", feb, False, True, True, "t")],
                                      "entity string, period date, valid boolean, finished boolean, counts boolean, study_key string"),
        pirdes=spark.createDataFrame([("e", jan, True, True, "m")], "entity string, period date, valid boolean, implemented boolean, plan_key string"),
        meetings=spark.createDataFrame([("e", jan, True, "Reunión CODEMA y mesa técnica municipal"), ("e", jan, True, "Mesa Técnica Municipal"), ("e", feb, True, "Otra")],
                                       "entity string, period date, valid boolean, meeting_type string"))
    found = {(r.indicator_id, r.period.month): r for r in casework.indicator_rows(d, casework.month_spine(d)).collect()}
    assert len(found) == 32
    pair = lambda i: [(found[i, m].value, found[i, m].cumulative) for m in (1, 2)]
    assert pair("municipios_capacitacion_nucleo") == [(2, 2), (1, 2)]
    assert pair("personas_capacitadas_nucleo") == [(10, 10), (5, 15)] and pair("personas_capacitadas_total") == [(10, 10), (12, 22)]
    assert pair("operarios_capacitados_total") == [(2, 2), (0, 2)]
    assert pair("asistencias_priorizadas_proxy") == [(1, 1), (0, 1)] and pair("asistencias_nuevas_total") == [(1, 1), (0, 1)]
    assert pair("reuniones_codema") == [(1, 1), (0, 1)] and pair("mesas_tecnicas_municipales") == [(1, 1), (0, 1)] and pair("reuniones_totales") == [(2, 2), (1, 3)]
    assert pair("estudios_finalizados_total") == [(0, 0), (1, 1)] and pair("estudios_rs_comercial_mercados") == [(0, 0), (0, 0)]
    r = found["pirdes_implementados", 1]
    assert (r.expected, r.pct_expected, r.pct_year, r.status) == (pytest.approx(5 / 12), pytest.approx(2.4), 0.2, "green")
    assert (found["reuniones_totales", 1].status, found["estudios_rs_comercial_mercados", 1].status) == (None, "muted")


def test_trainings_come_back_from_csv_as_they_were(spark, tmp_path):
    # Notes made up to strain the format.
    notes = ['a "b", c\r\n d\\', "\\", ' \t outer ', '""', "\n", "NA", "0012", "TRUE", "ñ á #", "", None, "a\rb", "it's, \\\"x\\\""]
    rows = [(i, "e", date(2025, 1, 1) if i % 2 else None, i / 3, ["san a", "b"] if i % 2 else [], [], ["SIG · x"], i % 2 == 0, n) for i, n in enumerate(notes)]
    schema = ("row_id long, entity string, period date, participants double, municipalities array<string>, themes array<string>, "
              "core_themes array<string>, valid boolean, notes string")
    back = casework.reload_trainings(spark.createDataFrame(rows, schema), str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect())) == [(*r[:-1], r[-1] or "") for r in rows]


def test_terms_are_found_in_words_like_by_trying_all(spark):
    terms, words = ["a", "ab", "abc", "abcd", "cab", "zz", "é"], ["a", "xabcdy", "cabab", "é", "bb", "ab", ""]
    frame = lambda c, v: spark.createDataFrame([(x,) for x in v], f"{c} string")
    found = sorted(map(tuple, portfolio.terms_in_words(frame("term", terms), frame("word", words)).collect()))
    assert found == sorted((t, w) for t in terms for w in words if t in w)


def test_labels_of_an_indicator_do_not_add_up(spark):
    texts = spark.createDataFrame([(1, "plantas vivas")], "row_id long, text string")
    labels = spark.createDataFrame([("K1", "Plantas"), ("K1", "plantas nuevas"), ("K2", None)], "indicator_id string, label string")
    assert [tuple(r) for r in portfolio.match_texts(texts, labels).collect()] == [(1, "K1", 2)]


def test_requests_filter_and_limit(spark):
    rows = [("m", "e", "2025-01", "Z1", None, "PET", 1.0), ("m", "e", "2025-02", " z1", None, "pet", 2.0), ("z", "e", "2025-02", None, None, None, 3.0)]
    records = spark.createDataFrame(rows, "dataset string, entity string, month_key string, zone string, municipality string, material string, value double")
    ask = [portfolio.RowRequest("zone", zone="Z1"), portfolio.RowRequest("month", month_key="2025-02"), portfolio.RowRequest("one", material="pet", limit=1)]
    found = sorted((r.request, r.value) for r in portfolio.answer_requests(records, ask).collect())
    assert found == [("month", 2.0), ("month", 3.0), ("one", 2.0), ("zone", 1.0), ("zone", 2.0)]


def test_fact_sheets_sort_the_latest_month_into_buckets(spark):
    old, new, late = date(2026, 4, 1), date(2026, 5, 1), date(2026, 7, 1)
    rows = [("oil-1", "a", old, 1.0, True, "red"), ("oil-1", "b", new, 2.0, True, "green"), ("oil-1", "a", new, 3.0, True, "yellow"),
            ("oil-1", "c", new, None, False, None), ("oil-1", None, new, 5.0, True, "red"), ("oil-1", "a", late, 1.0, True, "red")]
    scored = spark.createDataFrame([(*r, None) for r in rows], "entity string, indicator_id string, period date, value double, required boolean, status string, pct_expected double")
    (r,) = portfolio.fact_sheets(scored, "2026-06").collect()
    assert tuple(r)[:8] == ("oil", "oil-1", "2026-04", "2026-05", 2, ["a"], ["b"], ["c"])
    assert [tuple(f) for f in r.figures] == [("a", 3.0), ("b", 2.0), ("c", None)]
