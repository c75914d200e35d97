"""Text cleaning expressions.

Sheets are hand-filled, so labels arrive with stray outer and inner white space
(including tabs and no-break spaces), case variants and accents. The builders
here write Spark SQL expression text (``sql_*``) and wrap it as a ``Column``;
one SQL expression per cleaned column keeps plan construction cheap and the
work inside whole-stage codegen on the executors.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with UNICODE_CHARACTER_CLASS: \s also matches no-break and other
# Unicode spaces, as Python's str.strip() and str.split() do.
_WS = r"(?U)\s"


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def lit(s: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _expr(c: Column | str, sql_of) -> Column:
    """Apply a SQL template to a column name, or fall back to Column code."""
    if isinstance(c, str):
        return F.expr(sql_of(q(c)))
    raise TypeError("pass a column name")


def sql_trim(x: str) -> str:
    return rf"regexp_replace({x}, r'^{_WS}+|{_WS}+$', '')"


def sql_drop_ws(x: str) -> str:
    return rf"regexp_replace({x}, r'{_WS}+', '')"


def sql_collapse(x: str) -> str:
    return rf"regexp_replace({sql_trim(x)}, r'{_WS}+', ' ')"


def sql_blank_null(x: str) -> str:
    return f"nullif({x}, '')"


def trim_ws(c: Column | str) -> Column:
    """Remove outer white space of any Unicode kind (Spark's trim only drops ' ')."""
    if isinstance(c, str):
        return F.expr(sql_trim(q(c)))
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def drop_ws(c: Column | str) -> Column:
    """Remove every white-space character."""
    if isinstance(c, str):
        return F.expr(sql_drop_ws(q(c)))
    return F.regexp_replace(c, rf"{_WS}+", "")


def collapse_ws(c: Column | str) -> Column:
    """Trim, then turn inner runs of white space into one space."""
    if isinstance(c, str):
        return F.expr(sql_collapse(q(c)))
    return F.regexp_replace(trim_ws(c), rf"{_WS}+", " ")


def blank_to_null(c: Column | str) -> Column:
    """Null when the value is empty (callers trim first)."""
    c = _col(c)
    return F.when(c != "", c)


def clean_text(c: Column | str) -> Column:
    """Trimmed text; blank becomes null."""
    if isinstance(c, str):
        return F.expr(sql_blank_null(sql_trim(q(c))))
    return blank_to_null(trim_ws(c))


def clean_collapsed(c: Column | str) -> Column:
    """Trimmed text with inner white space collapsed; blank becomes null."""
    if isinstance(c, str):
        return F.expr(sql_blank_null(sql_collapse(q(c))))
    return blank_to_null(collapse_ws(c))


def _accent_table() -> tuple[str, str]:
    """Map each precomposed Latin letter to its base ASCII letter.

    Generated from Unicode decomposition data for the Latin-1 Supplement and
    Latin Extended-A/B blocks rather than listed by hand. Characters that do
    not decompose to an ASCII letter plus marks are left alone.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x0250):
        ch = chr(cp)
        base = unicodedata.normalize("NFKD", ch)
        stripped = "".join(x for x in base if not unicodedata.combining(x))
        if len(stripped) == 1 and stripped.isascii() and stripped.isalpha() and stripped != ch:
            src.append(ch)
            dst.append(stripped)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def sql_strip_accents(x: str) -> str:
    return rf"regexp_replace(translate({x}, {lit(ACCENTED)}, {lit(UNACCENTED)}), r'\p{{M}}+', '')"


def sql_fold(x: str) -> str:
    return sql_strip_accents(f"lower({x})")


def strip_accents(c: Column | str) -> Column:
    """Drop accents and diacritics: precomposed letters via translate, then
    any remaining combining marks. Narrower than full NFKD folding."""
    if isinstance(c, str):
        return F.expr(sql_strip_accents(q(c)))
    return F.regexp_replace(F.translate(c, ACCENTED, UNACCENTED), r"\p{M}+", "")


def fold(c: Column | str) -> Column:
    """Lower-case and accent-free, for keyword and term matching."""
    if isinstance(c, str):
        return F.expr(sql_fold(q(c)))
    return strip_accents(F.lower(c))


def sql_collapsed_form(x: str) -> str:
    c = sql_collapse(x)
    return f"CASE WHEN lower({c}) = 'nan' THEN '' ELSE {c} END"


def sql_slug(x: str) -> str:
    return sql_fold(sql_collapsed_form(x))


def sql_search(x: str) -> str:
    return sql_trim(rf"regexp_replace({sql_slug(x)}, r'[^a-z0-9.\-]+', ' ')")


def collapsed_form(c: str) -> Column:
    """Collapsed text; a literal 'nan' in any case becomes ''."""
    return _expr(c, sql_collapsed_form)


def slug_form(c: str) -> Column:
    """Collapsed, lower-cased, accent-free."""
    return _expr(c, sql_slug)


def search_form(c: Column | str) -> Column:
    """Slug with every run outside a-z, 0-9, '.', '-' turned into one space, trimmed."""
    if isinstance(c, str):
        return F.expr(sql_search(q(c)))
    s = strip_accents(F.lower(F.regexp_replace(trim_ws(c), rf"{_WS}+", " ")))
    return trim_ws(F.regexp_replace(s, r"[^a-z0-9.\-]+", " "))


def first_non_blank(*cols: str) -> Column:
    """First candidate that is non-null and non-blank after trimming."""
    return F.expr("coalesce(" + ", ".join(sql_blank_null(sql_trim(q(c))) for c in cols) + ")")
