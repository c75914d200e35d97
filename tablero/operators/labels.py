"""Labels from checkbox columns and free text.

Sheets record multi-valued answers as one checkbox column per option
(``mun_<municipality>``, ``tema_<theme>``, ``sector_<sector>``) and leave
other classifications to free text. These builders turn both into
``array<string>`` columns with native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.functions import collapse_ws
from tablero.functions.flags import sql_flag
from tablero.functions.text import lit, q, sql_fold


def option_label(column: str, prefix: str) -> str:
    """The option a checkbox column stands for: the name after the prefix,
    underscores read as spaces."""
    return column[len(prefix):].replace("_", " ")


def collect_checked(df: DataFrame, prefix: str, tokens: list[str] | None = None) -> Column:
    """Labels of the ticked checkbox columns with ``prefix``, in column order."""
    cols = [c for c in df.columns if c.startswith(prefix)]
    if not cols:
        return F.expr("CAST(array() AS array<string>)")
    items = ", ".join(f"CASE WHEN {sql_flag(q(c), tokens)} THEN {lit(option_label(c, prefix))} END" for c in cols)
    return F.expr(f"array_compact(array({items}))")


def sql_contains_any(text: str, keywords: list[str], folded: bool = False) -> str:
    """SQL: the lower-cased, accent-free ``text`` holds any keyword (never null).
    With ``folded`` the text is already lower-cased and accent-free."""
    t = text if folded else sql_fold(text)
    return "coalesce(" + " OR ".join(f"contains({t}, {lit(k)})" for k in keywords) + ", false)"


def tag_by_keywords(text: str, rules: list[tuple[str, list[str]]], folded: bool = False) -> Column:
    """Every label, in rule order, with a keyword that is a substring of the
    lower-cased, accent-free ``text`` (a SQL expression). Keywords match
    inside words. Fold the text once in an earlier projection and pass
    ``folded`` when many rules read it."""
    items = ", ".join(f"CASE WHEN {sql_contains_any(text, kws, folded)} THEN {lit(label)} END" for label, kws in rules)
    return F.expr(f"array_compact(array({items}))")


def contains_any(text: str, keywords: list[str], folded: bool = False) -> Column:
    """True when the lower-cased, accent-free text (a column name) holds any keyword."""
    return F.expr(sql_contains_any(q(text), keywords, folded))


def merge_labels(first: Column, second: Column, fallback: Column) -> Column:
    """``first`` then ``second`` (trimmed, collapsed, blanks dropped), each
    label once with its first occurrence kept; if both are empty, a
    one-element list with a non-blank ``fallback``, else an empty list."""
    cleaned = F.filter(F.transform(second, lambda x: collapse_ws(x)), lambda x: x != "")
    merged = F.array_distinct(F.concat(first, cleaned))
    fb = F.when(fallback.isNotNull() & (fallback != ""), F.array(fallback)).otherwise(F.array().cast("array<string>"))
    return F.when(F.size(merged) > 0, merged).otherwise(fb)


def join_list(arr: Column, sep: str = " | ") -> Column:
    """A list as one text cell, items joined by ``sep``."""
    return F.array_join(arr, sep)


def split_list(text: Column, sep: str = "|") -> Column:
    """A joined text cell back to a list: split, trim items, drop blanks."""
    parts = F.transform(F.split(text, "\\" + sep if sep in "|.^$*+?()[]{}" else sep), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != "")
