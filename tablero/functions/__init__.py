"""Column-expression builders for cleaning hand-filled sheet cells.

Every function returns a native Spark ``Column`` so that cleaning runs inside
whole-stage codegen on the executors; nothing here runs Python per row.
"""

from tablero.functions.dates import (
    make_period,
    month_from_abbr_es,
    month_from_name_es,
    month_name_es,
    month_start,
    period_from_key,
    period_key,
    with_dates,
)
from tablero.functions.flags import harmonise_status, parse_flag
from tablero.functions.numbers import (
    first_parsed,
    number_from_compact,
    parse_grouped_number,
    parse_locale_number,
    with_numbers,
    with_rejected,
)
from tablero.functions.text import (
    blank_to_null,
    clean_collapsed,
    clean_text,
    collapse_ws,
    collapsed_form,
    fold,
    search_form,
    slug_form,
    strip_accents,
    trim_ws,
)

__all__ = [
    "blank_to_null", "clean_collapsed", "clean_text", "collapse_ws", "collapsed_form", "first_parsed",
    "fold", "harmonise_status", "make_period", "month_from_abbr_es", "month_from_name_es", "month_name_es",
    "month_start", "number_from_compact", "parse_flag", "parse_grouped_number", "parse_locale_number",
    "period_from_key", "period_key", "search_form", "slug_form", "strip_accents", "trim_ws", "with_dates",
    "with_numbers", "with_rejected",
]
