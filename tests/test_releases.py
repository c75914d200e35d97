"""Releases: readers see all old or all new tables, broken lines cost no others."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablero.plans.catalog import catalog
from tablero.sources.releases import Dataset, read_release, release
from tests.conftest import rows

REGISTRY = {
    "months": Dataset("oil", "entity string, period date, litres double, note string"),
    "years": Dataset("rec", "entity string, year int, month int"),
    "extras": Dataset("rec", "entity string, first_period string", required=False),
}


def tables(spark, litres):
    months = [("a", dt.date(2026, 1, 15), litres, 'line\n "quoted" \\ end'), ("a", dt.date(2026, 1, 31), float("nan"), ""), ("b", None, None, None), (None, None, None, None)]
    years = [("a", 2025, 12), ("a", 2025, 13), ("b", 0, 1), ("c", 2024, 2)]
    return {"months": spark.createDataFrame(months, REGISTRY["months"].schema), "years": spark.createDataFrame(years, REGISTRY["years"].schema)}


def test_values_and_types_come_back(spark, tmp_path):
    own = tables(spark, 0.1 + 0.2)
    assert release(spark, own, REGISTRY, str(tmp_path)) == 1
    found, broken = read_release(spark, REGISTRY, str(tmp_path))
    assert broken.count() == 0
    for name, df in own.items():
        assert found[name].schema == df.schema and sorted(map(str, found[name].collect())) == sorted(map(str, df.collect()))
    assert found["extras"].columns == ["entity", "first_period"] and found["extras"].collect() == []


def test_a_run_that_stops_leaves_the_old_tables(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_release(spark, REGISTRY, root)
    release(spark, tables(spark, 1.0), REGISTRY, root)
    stops = tables(spark, 2.0)
    stops["years"] = stops["years"].withColumn("month", F.raise_error(F.lit("stopped half way")).cast("int"))
    with pytest.raises(Exception, match="stopped half way"):
        release(spark, stops, REGISTRY, root)
    litres = lambda: read_release(spark, REGISTRY, root)[0]["months"].agg(F.max(F.nanvl("litres", F.lit(0.0)))).first()[0]
    assert litres() == 1.0
    assert release(spark, tables(spark, 3.0), REGISTRY, root) == 2 and litres() == 3.0


def test_broken_lines_are_set_aside(spark, tmp_path):
    """The lines added here are damaged on purpose."""
    root = str(tmp_path)
    release(spark, tables(spark, 1.0), REGISTRY, root)
    folder = next((tmp_path / "tables").iterdir()) / "years"
    (folder / "part-damaged.json").write_text('{"entity":"d","year":2026,"month":1}\n{"entity":"e","ye\n\nno document\n{"entity":"f","year":"many","month":1}\n')
    found, broken = read_release(spark, REGISTRY, root)
    assert found["years"].count() == 5 and found["years"].where("entity = 'd'").count() == 1
    assert rows(broken) == [("years", line) for line in sorted(['{"entity":"e","ye', "no document", '{"entity":"f","year":"many","month":1}'])]


def test_unregistered_and_missing_tables_stop_the_run(spark, tmp_path):
    own = tables(spark, 1.0)
    for wrong in ({"months": own["months"]}, {**own, "more": own["years"]}):
        with pytest.raises(ValueError):
            release(spark, wrong, REGISTRY, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_catalog_counts_months(spark, tmp_path):
    release(spark, tables(spark, 1.0), REGISTRY, str(tmp_path))
    found = catalog(read_release(spark, REGISTRY, str(tmp_path))[0], REGISTRY)
    assert {r.dataset: tuple(r)[1:] for r in found.collect()} == {
        "months": ("oil", 4, 2, 1, dt.date(2026, 1, 1), dt.date(2026, 1, 1)),
        "years": ("rec", 4, 3, 2, dt.date(2024, 2, 1), dt.date(2025, 12, 1)), "extras": ("rec", 0, 0, 0, None, None)}
