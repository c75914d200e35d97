"""Cell cleaning expressions on hand-written cells, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablero.functions import (
    clean_text,
    collapsed_form,
    first_parsed,
    harmonise_status,
    month_from_name_es,
    parse_flag,
    period_from_key,
    search_form,
    slug_form,
    with_dates,
    with_numbers,
    with_rejected,
)


def _one_col(spark, values, name="c"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {name} string")


def test_locale_numbers(spark):
    cells = ["1234", "1234,5", "1234.5", "1.234,56", "1,234.56", "", "NA", "-", "n/d", "12 kg", "Q12",
             "1,234", "1,234,567", " 7 ", " 12,5 ", "-3.5", "+2", "NaN", "inf", "1d", None, "1 234,5"]
    df = with_numbers(_one_col(spark, cells), {"v": "c"})
    got = {r.i: r.v for r in df.collect()}
    want = [1234.0, 1234.5, 1234.5, 1234.56, 1234.56, None, None, None, None, None, None,
            1.234, None, 7.0, 12.5, -3.5, 2.0, None, None, None, None, 1234.5]
    assert [got[i] for i in range(len(cells))] == want


def test_grouped_numbers_and_default(spark):
    df = with_numbers(_one_col(spark, ["2,580", "1,234,567", "", "x"]), {"v": "c"}, grouped=True, default=0.0)
    assert [r.v for r in df.orderBy("i").collect()] == [2580.0, 1234567.0, 0.0, 0.0]


def test_rejected_cells(spark):
    df = spark.createDataFrame([(1, "12", "Q1", " "), (2, None, "1,5", "abc")], "i int, a string, b string, c string")
    got = {r.i: r.rejected for r in with_rejected(df, ["a", "b", "c"]).collect()}
    assert got == {1: ["b"], 2: ["c"]}


def test_first_parsed_zero_counts(spark):
    df = spark.createDataFrame([(1, "0", "5"), (2, "", "5"), (3, "x", None)], "i int, a string, b string")
    got = {r.i: (r.v, r.src) for r in first_parsed(df, ["a", "b"], "v", "src").collect()}
    assert got == {1: (0.0, "a"), 2: (5.0, "b"), 3: (0.0, None)}


def test_dates_day_first(spark):
    cells = ["2024-05-06", "2022-05-23 00:00:00", "04/12/2024", "16/2/2024", "44398", "46048.5",
             "31/02/2025", "pendiente", "", None, "12/31/2024", "2024-5-6T10:30", "  05/01/2025 "]
    df = with_dates(_one_col(spark, cells), {"d": "c"}, kinds={"d": "k"})
    got = {r.i: (r.d, r.k) for r in df.collect()}
    want = [
        (dt.datetime(2024, 5, 6), "iso"),
        (dt.datetime(2022, 5, 23), "iso"),
        (dt.datetime(2024, 12, 4), "day_first"),
        (dt.datetime(2024, 2, 16), "day_first"),
        (dt.datetime(2021, 7, 21), "serial"),
        (dt.datetime(2026, 1, 26, 12, 0), "serial"),
        (None, "failed"),
        (None, "failed"),
        (None, "blank"),
        (None, "blank"),
        (dt.datetime(2024, 12, 31), "month_first"),
        (dt.datetime(2024, 5, 6, 10, 30), "iso"),
        (dt.datetime(2025, 1, 5), "day_first"),
    ]
    assert [got[i] for i in range(len(cells))] == want


def test_dates_month_first(spark):
    df = with_dates(_one_col(spark, ["03/04/2026", "13/04/2026"]), {"d": "c"}, month_first=True)
    assert [r.d for r in df.orderBy("i").collect()] == [dt.datetime(2026, 3, 4), dt.datetime(2026, 4, 13)]


def test_flags(spark):
    cells = ["TRUE", "Sí", " SÍ ", "x", "si", "1", "yes", "FALSE", "No", "0", "1.0", "", None, "verdadero", "Y"]
    df = _one_col(spark, cells).select("i", parse_flag("c").alias("f"))
    got = [r.f for r in df.orderBy("i").collect()]
    assert got == [True, True, True, True, True, True, True, False, False, False, False, False, False, True, True]


def test_text_forms(spark):
    df = _one_col(spark, ["  San  Críspulo\tla Laguna ", "NAN", "Ñandú / Ajú", None]).select(
        "i", clean_text("c").alias("t"), collapsed_form("c").alias("co"), slug_form("c").alias("s"),
        search_form("c").alias("q"))
    got = {r.i: (r.t, r.co, r.s, r.q) for r in df.collect()}
    assert got[0] == ("San  Críspulo\tla Laguna", "San Críspulo la Laguna", "san crispulo la laguna", "san crispulo la laguna")
    assert got[1] == ("NAN", "", "", "")
    assert got[2][2:] == ("nandu / aju", "nandu aju")
    assert got[3] == (None, None, None, None)


def test_status_and_months(spark):
    df = _one_col(spark, ["Cumplida", " en ruta ", "Atención", "", None, "algo nuevo", "SIN DATOS"]).select(
        "i", harmonise_status("c").alias("s"))
    assert [r.s for r in df.orderBy("i").collect()] == ["green", "yellow", "red", "grey", "grey", "blue", "grey"]
    m = _one_col(spark, [" Marzo", "diciembre", "mar"]).select("i", month_from_name_es("c").alias("m"))
    assert [r.m for r in m.orderBy("i").collect()] == [3, 12, None]


def test_period_from_key(spark):
    df = _one_col(spark, ["2025-03", "2025-3", "03/2025", "", "2025-03-15"]).select("i", period_from_key("c").alias("p"))
    got = [r.p for r in df.orderBy("i").collect()]
    assert got == [dt.date(2025, 3, 1), None, None, None, dt.date(2025, 3, 1)]


def test_odd_period_keys(spark):
    keys = {"\u00a02025-03 ": dt.date(2025, 3, 1), "2025\n-04": dt.date(2025, 4, 1), "2025-5\n1": dt.date(2025, 5, 1), "02025-6": dt.date(2025, 6, 1),
            "2025-1-3": None, "-2025-03": None, "2025-13": None, "2025--3": None, "20x5-03": None, "99999999999-01": None, None: None}
    df = _one_col(spark, [*keys]).select("i", period_from_key("c").alias("p"))
    assert [r.p for r in df.orderBy("i").collect()] == [*keys.values()]


def test_no_python_udf_in_parsing(spark):
    df = with_dates(with_numbers(_one_col(spark, ["1"]), {"n": "c"}), {"d": "c"})
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert F is not None
