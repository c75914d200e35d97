"""Scoring indicators against targets.

The pacing models differ only in how the expected-to-date value is computed:

* monthly target: the month's value against a fixed monthly target;
* recurrent: months that met a monthly standard against months elapsed;
* linear: the running total against ``T * m / 12``;
* profiled: the gated running total against ``T * share[m]``;
* milestone: half the target from June, the whole target from October;
* cohort: like linear, but a missing or zero ratio is 'muted' rather than red.

Status colours use English names (green, yellow, red, blue, grey, muted).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GREEN, YELLOW, RED, BLUE, GREY, MUTED = "green", "yellow", "red", "blue", "grey", "muted"

# Order used to pick the worst status of a group: the first present wins.
SEVERITY_ORDER = [RED, YELLOW, BLUE, GREEN, GREY]

# Cumulative share of the annual target due by each month of the school year,
# January first.
SCHOOL_SEASON_SHARES = [0.0, 0.0, 0.08, 0.19, 0.32, 0.47, 0.62, 0.76, 0.89, 1.0, 1.0, 1.0]


def light(ratio: Column, below: str = RED) -> Column:
    """Standard light: green at >= 1, yellow at >= 0.85, else ``below`` (also for null)."""
    return F.when(ratio >= 1, F.lit(GREEN)).when(ratio >= 0.85, F.lit(YELLOW)).otherwise(F.lit(below))


def ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is not positive or either side is null."""
    return F.when(den > 0, num / den)


def linear_expected(target: Column | float, month: Column) -> Column:
    """Expected to date on a straight line: T * m / 12 (in that order of operations)."""
    t = target if isinstance(target, Column) else F.lit(float(target))
    return t * month.cast("double") / F.lit(12.0)


def season_share(month: Column, shares: list[float] | None = None) -> Column:
    """Share of the annual target due by ``month`` from a 12-value profile."""
    prof = F.array(*[F.lit(float(s)) for s in (shares or SCHOOL_SEASON_SHARES)])
    return F.coalesce(F.try_element_at(prof, month.cast("int")), F.lit(0.0))


def lookup(key: str, table: dict[str, float]) -> Column:
    """A constant per key (targets by indicator), null for unknown keys."""
    cases = " ".join(f"WHEN '{k}' THEN CAST({float(v)!r} AS DOUBLE)" for k, v in table.items())
    return F.expr(f"CASE `{key}` {cases} END")


def worst_status(statuses: Column) -> Column:
    """First colour of SEVERITY_ORDER present in an array of statuses, else grey."""
    picks = [F.when(F.array_contains(statuses, s), F.lit(s)) for s in SEVERITY_ORDER]
    return F.coalesce(*picks, F.lit(GREY))
