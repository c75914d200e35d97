"""Number parsing for hand-typed sheet cells.

Two dialects exist in the programs' sheets:

* locale numbers: the decimal mark may be ',' or '.'. With both present the
  later one is the decimal mark and the other is a grouping mark; a lone ','
  is a decimal mark. ``1.234,56`` and ``1,234.56`` are 1234.56, ``1,234`` is
  1.234, and ``1,234,567`` does not parse.
* grouped numbers (school closing sheet): every ',' groups thousands, so
  ``2,580`` is 2580.

White space is dropped first. What remains must be an optional sign, digits
and at most one decimal point, else the cell is null. The guard matters: a
bare ``try_cast`` would accept ``NaN``, ``inf`` or ``1d``.

``with_numbers`` parses many columns in staged projections: the compacted
text is computed once in its own projection and the parse reads it, which
keeps generated code small (inlining the whole chain at every use overflows
the JVM's 64 KB method limit on wide tables).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.functions.text import q, sql_drop_ws


def sql_number(s: str, grouped: bool = False) -> str:
    """SQL for a double from white-space-free text ``s``, null when not a number."""
    if grouped:
        t = f"translate({s}, ',', '')"
        return f"CASE WHEN {t} rlike r'^[+-]?[0-9.]+$' THEN try_cast({t} AS double) END"
    canon = (f"CASE WHEN regexp_extract({s}, r'([.,])[^.,]*$', 1) = ',' THEN translate({s}, ',.', '.') "
             f"ELSE translate({s}, ',', '') END")
    return f"CASE WHEN {s} rlike r'^[+-]?[0-9.,]+$' THEN try_cast({canon} AS double) END"


def number_from_compact(s: Column | str, grouped: bool = False) -> Column:
    """Double from white-space-free text (a column name), null when it is not a number."""
    return F.expr(sql_number(q(s) if isinstance(s, str) else s, grouped))


def parse_locale_number(c: str) -> Column:
    """Locale number as double, null when blank or unreadable (single column use)."""
    return F.expr(sql_number(sql_drop_ws(q(c))))


def parse_grouped_number(c: str) -> Column:
    """Number whose commas all group thousands, as double; null when unreadable."""
    return F.expr(sql_number(sql_drop_ws(q(c)), grouped=True))


def with_numbers(df: DataFrame, cols: dict[str, str], grouped: bool = False,
                 default: float | None = None) -> DataFrame:
    """Add parsed number columns ``{out: source column}``; ``default`` fills nulls.

    The compacted text is computed in its own projection so the parse reads
    it instead of repeating the white-space removal."""
    tmp = {o: f"__ws_{o}" for o in cols}
    df = df.selectExpr("*", *[f"{sql_drop_ws(q(src))} AS {q(tmp[o])}" for o, src in cols.items()])
    out = []
    for o in cols:
        v = sql_number(q(tmp[o]), grouped)
        if default is not None:
            v = f"coalesce({v}, CAST({float(default)} AS double))"
        out.append(f"{v} AS {q(o)}")
    keep = [q(c) for c in df.columns if c not in tmp.values() and c not in cols]
    return df.selectExpr(*keep, *out)


def with_rejected(df: DataFrame, cols: list[str], out: str = "rejected") -> DataFrame:
    """Add an array naming, in column order, the non-blank cells that do not
    parse as locale numbers."""
    tmp = {c: f"__ws_{c}" for c in cols}
    df = df.selectExpr("*", *[f"{sql_drop_ws(q(c))} AS {q(t)}" for c, t in tmp.items()])
    flags = [f"CASE WHEN {q(t)} != '' AND ({sql_number(q(t))}) IS NULL THEN '{c}' END" for c, t in tmp.items()]
    keep = [q(c) for c in df.columns if c not in tmp.values()]
    return df.selectExpr(*keep, f"array_compact(array({', '.join(flags)})) AS {q(out)}")


def first_parsed(df: DataFrame, candidates: list[str], value: str, source: str,
                 default: float | None = 0.0) -> DataFrame:
    """First candidate column that parses (zero counts as an answer).

    ``value`` gets the number (``default`` when none parses) and ``source``
    names the column used, or null.
    """
    tmp = {f"__fp_{c}": c for c in candidates}
    df = with_numbers(df, tmp)
    v = "coalesce(" + ", ".join(q(t) for t in tmp) + ")"
    if default is not None:
        v = f"coalesce({v}, CAST({float(default)} AS double))"
    src = "coalesce(" + ", ".join(f"CASE WHEN {q(t)} IS NOT NULL THEN '{c}' END" for t, c in tmp.items()) + ")"
    keep = [q(c) for c in df.columns if c not in tmp]
    return df.selectExpr(*keep, f"{v} AS {q(value)}", f"{src} AS {q(source)}")
