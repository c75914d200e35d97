"""Headlines, notes, snapshot documents and reviewed items on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablero.operators.reviewed import apply_reviewed
from tablero.plans import briefings as job
from tablero.sources.publish import publish_documents
from tests.conftest import rows

JAN, FEB = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
SCORED = ("program string, entity string, indicator_id string, period date, value double, cumulative double, expected double, "
          "pct_expected double, pct_year double, required boolean, status string, name string")


def pairs(column):
    return [(x.field, x.value) for x in column]


def test_headlines_are_filled_up_only_when_few_have_a_value(spark):
    spec = job.Headlines(("a", "b", "c"), ("d", "e", "f"))
    found = spark.createDataFrame([
        (1, 0.0, 1.0, 2.0, 9.0, 9.0, 9.0), (2, 0.0, None, 2.0, 0.0, 8.0, 9.0), (3, None, None, None, 7.0, None, 9.0),
        (4, None, None, 1.0, 5.0, 6.0, 7.0), (5, None, None, None, 0.0, None, 0.0),
    ], "i int, a double, b double, c double, d double, e double, f double").select("i", job.headline_figures(spec).alias("h"))
    assert {r.i: pairs(r.h) for r in found.collect()} == {
        1: [("a", 0.0), ("b", 1.0), ("c", 2.0)], 2: [("a", 0.0), ("c", 2.0), ("e", 8.0), ("f", 9.0)], 3: [("d", 7.0), ("f", 9.0)],
        4: [("c", 1.0), ("d", 5.0), ("e", 6.0), ("f", 7.0)], 5: []}


def months(spark):
    closes = spark.createDataFrame([
        (12, "edu-1", 5, FEB, 50.0, 4), (11, "edu-1", 2, FEB, 20.0, 3), (10, "edu-1", 1, JAN, 10.0, 2), (13, "edu-2", 1, JAN, None, 1),
    ], "row_id long, entity string, row_idx long, period date, teachers double, visits int")
    return job.month_facts(closes, job.Headlines(("teachers",), ("visits",)))


def notes(spark):
    return spark.createDataFrame([("edu-1", 11, ["well done"]), ("edu-1", 12, ["not this row"]), ("edu-9", 11, ["other entity"])],
                                 "entity string, row_id long, notes array<string>")


def test_briefings_take_the_row_highest_in_the_sheet(spark):
    sheets = spark.createDataFrame([("edu", "edu-1", "2026-02"), ("edu", "edu-2", "2026-01"), ("edu", "edu-3", "2026-01")],
                                   "program string, entity string, latest_period string")
    found = {r.entity: r for r in job.latest_briefings(sheets, months(spark), notes(spark)).collect()}
    assert pairs(found["edu-1"].headlines) == [("teachers", 20.0), ("visits", 3.0)] == pairs(found["edu-1"].totals)
    assert found["edu-1"].notes == ["well done"] and found["edu-2"].notes == []
    assert pairs(found["edu-2"].headlines) == [("visits", 1.0)] and pairs(found["edu-2"].totals) == [("teachers", None), ("visits", 1.0)]
    assert found["edu-3"].headlines == found["edu-3"].totals == found["edu-3"].notes == []


def test_notes_are_distinct_and_never_blank(spark, tmp_path):
    school = [("e", 1, " a  b ", "a b", " "), ("e", 2, None, "", "\t")]
    spark.createDataFrame(school, f"entity string, row_id long, {', '.join(c + ' string' for c in job.NOTES['school_close'])}").write.parquet(f"{tmp_path}/school_close.parquet")
    spark.createDataFrame([("r", 3, "x", "y")], f"entity string, row_id long, {', '.join(c + ' string' for c in job.NOTES['reforest_close'])}").write.parquet(f"{tmp_path}/reforest_close.parquet")
    assert rows(job.written_notes(spark, str(tmp_path))) == [("e", 1, ["a b"]), ("r", 3, ["x", "y"])]


def test_snapshot_document(spark, tmp_path):
    scored = spark.createDataFrame([
        ("edu", "edu-1", "i1", JAN, 1.0, 1.0, 2.0, 0.5, 0.1, True, "red", "one"),
        ("edu", "edu-1", "i1", FEB, 2.0, 3.0, 4.0, 0.75, 0.2, True, "red", "one"),
        ("edu", "edu-1", "i2", FEB, float("nan"), 3.0, 3.0, 1.0, 0.2, True, "green", "two"),
        ("edu", "edu-1", "i3", FEB, 1.0, 1.0, None, None, None, False, "grey", "three"),
        ("edu", "edu-1", "i4", dt.date(2026, 9, 1), 1.0, 1.0, None, None, None, True, "red", "too late"),
    ], SCORED)
    docs = publish_documents(job.entity_snapshots(scored, months(spark), notes(spark), "2026-06"), f"{tmp_path}/docs")
    (doc,) = docs.collect()
    assert (doc.program, doc.metadata.latest_period, doc.metadata.periods, doc.metadata.indicators) == ("edu", "2026-02", 2, 3)
    assert doc.metadata.valid_periods == ["2026-01", "2026-02"] and doc.notes == ["well done"]
    assert [[i.indicator_id for i in bucket] for bucket in doc.indicators] == [["i1"], ["i2"], ["i3"]]
    assert doc.indicators.positive[0].value is None and doc.indicators.alert[0].cumulative == 3.0 and doc.indicators.alert[0].summary
    assert doc.narrative.headline == "Hay 1 indicadores en alerta."
    empty = publish_documents(job.entity_snapshots(scored.limit(0), months(spark), notes(spark), "2026-06"), f"{tmp_path}/none")
    assert empty.collect() == [] and empty.schema == docs.schema


def test_nested_values_are_safe_for_json(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    row = spark.range(0, 1, 1, 1).select(  # one partition, so one file
        F.lit(nan).alias("top"), F.array(F.lit(1.23456789), F.lit(inf)).alias("list"), F.create_map(F.lit("k"), F.lit(-inf)).alias("map"),
        F.array(F.struct(F.lit(nan).alias("x"), F.lit("2026-02-03 04:05:06").cast("timestamp_ntz").alias("at"))).alias("deep"),
        F.lit(None).cast("struct<x:double>").alias("none"))
    (line,) = [r.value for r in spark.read.text(publish_documents(row, f"{tmp_path}/safe").inputFiles()[0]).collect()]
    assert line == '{"top":null,"list":[1.234568,null],"map":{"k":null},"deep":[{"x":null,"at":"2026-02-03T04:05:06"}],"none":null}'


def test_reviewed_items_match_by_id_then_by_name(spark):
    table = spark.createDataFrame([
        ("e", "K1", JAN, "Árbol", 1.0, "red"), ("e", "K1", FEB, "Árbol", 2.0, "red"), ("e", "K2", FEB, " Agua ", 3.0, "red"),
        ("e", None, FEB, "Suelo", 4.0, "red"), ("e", " ", FEB, None, 5.0, "red"), ("f", "K1", FEB, "Árbol", 6.0, "red"),
    ], "entity string, indicator_id string, period date, name string, value double, status string")
    items = spark.createDataFrame([
        ("e", 1, " k1 ", None, 10.0, "green"), ("e", 2, "K1", None, 11.0, None), ("e", 3, None, "arbol", 12.0, "blue"),
        ("e", 4, None, "AGUA", None, "green"), ("e", 5, "", "", 13.0, "blue"), ("e", 6, "zz", "suelo", 14.0, None),
    ], "entity string, item int, indicator_id string, name string, value double, status string")
    found = apply_reviewed(table, items, ["value", "status"])
    assert {(r.entity, r.indicator_id, r.period.month): (r.value, r.status, r.matched_by) for r in found.collect()} == {
        ("e", "K1", 1): (1.0, "red", None), ("e", "K1", 2): (11.0, "red", "id"), ("e", "K2", 2): (3.0, "green", "name"),
        ("e", None, 2): (14.0, "red", "name"), ("e", " ", 2): (5.0, "red", None), ("f", "K1", 2): (6.0, "red", None)}
