"""Client register, reach from merged exports, and municipality dossiers."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from tablero.plans import casework, oil, people, places, recycling
from tests.conftest import rows

VISITS = "entity string, visit_date date, period date, trip_code string, client string, from_catalog boolean"


def folded(text):
    return "".join(c for c in unicodedata.normalize("NFKD", text.lower()) if not unicodedata.combining(c))


def test_register_joins_spellings(spark):
    day = dt.date
    visits = spark.createDataFrame([
        ("a", day(2026, 1, 5), day(2026, 1, 1), "J1", "Café  Sol", False), ("a", day(2026, 1, 9), day(2026, 1, 1), "J1", "CAFE SOL", True),
        ("a", day(2026, 3, 1), day(2026, 3, 1), "j1", "Café  Sol", False), ("b", day(2025, 3, 1), day(2025, 3, 1), "J1", "café sol", False),
    ], VISITS)
    assert rows(people.register(visits)) == [
        ("a", "cafe sol", ["CAFE SOL", "Café  Sol"], 3, 2, day(2026, 1, 5), day(2026, 3, 1), 2, True),
        ("b", "cafe sol", ["café sol"], 1, 1, day(2025, 3, 1), day(2025, 3, 1), 1, False)]


def test_register_counts_every_valid_visit(spark, odd):
    log = spark.read.parquet(f"{odd}/oil_trip_clients.parquet")
    assert people.register(oil.client_visits(log)).agg(F.sum("visits")).first()[0] == oil.monthly_clients(log).agg(F.sum("client_rows")).first()[0]


@pytest.mark.parametrize("exports", [1, 4])
def test_reach_is_near_the_exact_number_however_rows_arrive(spark, tmp_path, exports):
    rng = random.Random(exports)
    months = [dt.date(2024 + i // 12, i % 12 + 1, 1) for i in range(20) if i % 7 != 3]
    seen = [("e", "clients", m, f"Persona {rng.randrange(40_000)}") for m in months for _ in range(6000)]
    seen += [("e", "clients", months[0], name) for name in ("", " ", None)] + [("f", "clients", months[0], "Ñandú"), ("f", "clients", months[2], " ñandu ")]
    table = spark.createDataFrame(seen, "entity string, kind string, period date, name string").withColumn("part", F.abs(F.hash("name")) % exports)
    for part in [*range(exports), 0]:  # the first export is sent twice
        people.take_in(table.where(F.coalesce("part", F.lit(0)) == part).drop("part"), f"{tmp_path}/store")
    found = {(r.entity, r.period): r for r in people.reach(spark.read.schema(people.SUMMARIES).parquet(f"{tmp_path}/store")).collect()}
    assert len(found) == len(months) + 2 and tuple(found["f", months[2]])[3:] == (1.0, 1.0, 1.0)
    index = lambda m: m.year * 12 + m.month
    for month in months:
        for n in people.REACHES:
            exact = len({p for e, _, m, p in seen if e == "e" and p and p.strip() and 0 <= index(month) - index(m) < n})
            assert abs(found["e", month][f"reach_{n}"] - exact) <= 0.05 * exact


def test_dossiers_equal_plain_sums(spark, odd):
    """On the odd tables, from the detail rows as the programs publish them."""
    d = casework.details(spark, odd)
    trips = oil.type_trips(spark.read.parquet(f"{odd}/oil_trips.parquet"))
    sources = {
        "purchase_lines": recycling.purchases(spark, odd).selectExpr("entity", "municipality", "year", "quantity as amount"),
        "oil_trips": trips.where("valid").selectExpr("entity", "municipality", "year(period)", "oil_liters"),
        "trainings": d.trainings.where("valid").selectExpr("entity", "explode(municipalities)", "year(period)", "0d"),
        "assistance": d.assistance.where("valid").selectExpr("entity", "municipality", "year(period)", "0d"),
        "studies": d.studies.where("valid").selectExpr("entity", "municipality", "year(period)", "0d"),
        "waste_plans": d.pirdes.where("valid").selectExpr("entity", "plan_key", "year(period)", "0d"),
        "meetings": d.meetings.where("valid").selectExpr("entity", "explode(municipalities)", "year(period)", "0d"),
    }
    expected = {}
    for name, df in sources.items():
        for row in df.collect():
            entity, place, year, amount = row
            place = re.sub("[^a-z0-9]+", " ", folded(place or "")).strip()
            if place and year is not None:
                own = expected.setdefault((place, year), {"entities": set(), "amount": {}})
                own["entities"].add(entity)
                own[name] = own.get(name, 0) + 1
                own["amount"][name] = own["amount"].get(name, 0.0) + (amount or 0.0)
    found = places.municipality_dossiers(spark, odd).collect()
    assert len(found) == len(expected) > 0
    for r in found:
        own = expected[r.municipality, r.year]
        assert r.entities == len(own["entities"]) and all(r[c] == own.get(c, 0) for c in places.COUNTS)
        assert r.quantity == pytest.approx(own["amount"].get("purchase_lines", 0.0)) and r.oil_liters == pytest.approx(own["amount"].get("oil_trips", 0.0))
