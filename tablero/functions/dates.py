"""Date parsing and period helpers.

Sheet dates come as day serials (days since 1899-12-30, the fraction being the
time of day), ISO dates with an optional time, and slash dates. The slash order
is a dialect: most programs read day-first and fall back to month-first;
reforestation reads month-first first. Dates are built from the cell's digit
groups with ``try_make_timestamp_ntz`` so that impossible dates (31/02) are null
and the session time zone never shifts a wall-clock value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.functions.numbers import sql_number
from tablero.functions.text import _col, q, sql_drop_ws, sql_trim, trim_ws

SERIAL_THRESHOLD = 20000
SERIAL_EPOCH = "1899-12-30 00:00:00"

# Spanish month names, January first; used for labels and for reading a month
# written as a name.
MONTH_NAMES_ES = [
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
]
# Three-letter Spanish month abbreviations, January first.
MONTH_ABBR_ES = ["ENE", "FEB", "MAR", "ABR", "MAY", "JUN", "JUL", "AGO", "SEP", "OCT", "NOV", "DIC"]

# Serial of the day after 9999-12-31; larger numbers, such as phone numbers, are no dates.
SERIAL_END = 2958466

_ISO = r"^\d{4}-\d{1,2}-\d{1,2}(?:[ T]\d{1,2}:\d{2}(?::\d{2})?)?$"
_SLASH = r"^\d{1,2}/\d{1,2}/\d{4}$"


def _readings(s: str, n: str, v: str) -> dict[str, str]:
    """SQL for each reading of trimmed text ``s`` with digit groups ``n`` and
    number value ``v``; null where the reading does not apply."""
    def at(i: int) -> str:
        return f"get({n}, {i})"
    serial = (f"CASE WHEN {v} > {SERIAL_THRESHOLD} AND {v} < {SERIAL_END} THEN timestampadd(MICROSECOND, "
              f"CAST(round({v} * 86400000000D) AS BIGINT), TIMESTAMP_NTZ'{SERIAL_EPOCH}') END")
    iso = (f"CASE WHEN {s} rlike r'{_ISO}' THEN try_make_timestamp_ntz({at(0)}, {at(1)}, {at(2)}, "
           f"coalesce({at(3)}, 0), coalesce({at(4)}, 0), coalesce({at(5)}, 0)) END")
    day_first = f"CASE WHEN {s} rlike r'{_SLASH}' THEN try_make_timestamp_ntz({at(2)}, {at(1)}, {at(0)}, 0, 0, 0) END"
    month_first = f"CASE WHEN {s} rlike r'{_SLASH}' THEN try_make_timestamp_ntz({at(2)}, {at(0)}, {at(1)}, 0, 0, 0) END"
    return {"serial": serial, "iso": iso, "day_first": day_first, "month_first": month_first}


def _order(month_first: bool) -> list[str]:
    return ["serial", "iso", "month_first", "day_first"] if month_first else ["serial", "iso", "day_first", "month_first"]


def with_dates(df: DataFrame, cols: dict[str, str], month_first: bool = False,
               kinds: dict[str, str] | None = None) -> DataFrame:
    """Add parsed timestamp (NTZ) columns ``{out: source column}``.

    The chain is: a number above 20000 is days since 1899-12-30 with the
    fraction as time of day; else ISO ``yyyy-mm-dd`` with an optional time;
    else ``d/m/yyyy`` then ``m/d/yyyy`` (``month_first`` swaps the two).
    Impossible dates (31/02) are null. ``kinds`` maps an output to a column
    that receives which reading applied: serial, iso, day_first,
    month_first, blank or failed.

    Work is staged so the trimmed text, its digit groups and its number value
    are each computed once. The dates come out of a generator of one row, since
    a later filter on them would else be pushed below and parse every cell again.
    """
    kinds = kinds or {}
    st = {o: (f"__ds_{o}", f"__dn_{o}", f"__dv_{o}") for o in cols}
    df = df.selectExpr("*", *[f"{sql_trim(q(src))} AS {q(st[o][0])}" for o, src in cols.items()])
    stage2 = []
    for o, (s, n, v) in st.items():
        stage2.append(f"try_cast(regexp_extract_all({q(s)}, r'(\\d+)', 1) AS array<int>) AS {q(n)}")
        stage2.append(f"{sql_number(sql_drop_ws(q(s)))} AS {q(v)}")
    df = df.selectExpr("*", *stage2)
    out = []
    for o, (s, n, v) in st.items():
        r = _readings(q(s), q(n), q(v))
        out.append("coalesce(" + ", ".join(r[k] for k in _order(month_first)) + f") AS {q(o)}")
        if o in kinds:
            k = f"CASE WHEN {q(s)} IS NULL OR {q(s)} = '' THEN 'blank' " + " ".join(
                f"WHEN ({r[name]}) IS NOT NULL THEN '{name}'" for name in _order(month_first)) + " ELSE 'failed' END"
            out.append(f"{k} AS {q(kinds[o])}")
    temps = {x for t in st.values() for x in t}
    keep = [q(c) for c in df.columns if c not in temps and c not in cols and c not in kinds.values()]
    return df.selectExpr(*keep, f"inline(array(struct({', '.join(out)})))")


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def period_key(d: Column | str) -> Column:
    """yyyy-MM text of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def month_name_es(month: Column | str) -> Column:
    """Lower-case Spanish month name of a month number (null when out of range)."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES_ES])
    return F.try_element_at(names, _col(month).cast("int"))


def month_from_name_es(c: Column | str) -> Column:
    """Month number from a Spanish month name in any case and spacing."""
    key = F.lower(trim_ws(_col(c)))
    m = F.create_map(*[x for i, n in enumerate(MONTH_NAMES_ES) for x in (F.lit(n), F.lit(i + 1))])
    return F.try_element_at(m, key)


def month_from_abbr_es(c: Column | str) -> Column:
    """Month number from an exact upper-case three-letter abbreviation."""
    m = F.create_map(*[x for i, n in enumerate(MONTH_ABBR_ES) for x in (F.lit(n), F.lit(i + 1))])
    return F.try_element_at(m, _col(c))


def period_from_key(c: Column | str) -> Column:
    """Date of a 'yyyy-MM' key (text of 7+ characters containing '-'): the year
    before the first '-', the month from the next two characters."""
    s = trim_ws(_col(c))
    # One pattern per part: every further mention of ``s`` trims the cell again. A line break may end either part.
    year = F.regexp_extract(s, r"^(\d+(?:\r?\n|\r)?)-", 1)
    month = F.regexp_extract(s, r"^[^-]*-(\d\d|\d(?![^\r\n]))", 1)
    return F.when(F.length(s) >= 7, make_period(year.try_cast("int"), month.try_cast("int")))


def make_period(year: Column | str, month: Column | str) -> Column:
    """First-of-month date, null when either part is missing or out of range."""
    z = F.lit(0)
    return F.try_make_timestamp_ntz(_col(year), _col(month), F.lit(1), z, z, z).cast("date")
