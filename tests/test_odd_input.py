"""Input that is late, missing or out of range: nothing is lost and no job stops."""

from __future__ import annotations

from datetime import date, datetime

from tablero.functions.dates import with_dates
from tablero.plans.portfolio import compare, series


def test_a_phone_number_in_a_date_cell_is_no_date(spark):
    cells = spark.createDataFrame([("50212345678",), ("46048",)], "cell string")
    assert [r.day is None for r in with_dates(cells, {"day": "cell"}).collect()] == [True, False]


def test_values_of_an_indicator_without_id_are_kept(spark):
    kpis = spark.createDataFrame([("e", None, date(2024, 1, 1), 3.0, 9.0), ("e", "a", date(2024, 2, 1), 1.0, 5.0)],
                                 "entity string, indicator_id string, period date, value double, target_year double")
    found = {(r.indicator_id, r.period.month): r.value for r in series(kpis).collect()}
    assert found == {(None, 1): 3.0, (None, 2): None, ("a", 1): None, ("a", 2): 1.0}


def test_an_entity_without_indicator_rows_is_compared(spark):
    latest = spark.createDataFrame([("a", date(2024, 1, 1), "alert")], "entity string, period date, bucket string")
    valid = spark.createDataFrame([("a", date(2024, 1, 1)), ("b", date(2024, 1, 1)), ("b", date(2024, 2, 1))], "entity string, period date")
    found = {r.entity: (r.latest_period.month, r.alerts, r.positives, r.valid_periods, r.attention_rank) for r in compare(latest, valid).collect()}
    assert found == {"a": (1, 1, 0, 1, 1), "b": (2, 0, 0, 2, 2)}
