"""Checkbox and yes/no cells, and traffic-light statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablero.functions.text import lit, q, sql_trim, trim_ws

# Tokens read as "ticked" / "yes" after trimming and lower-casing.
TRUE_TOKENS = ["sí", "si", "true", "1", "yes", "y", "x", "verdadero"]
# The territory reports' has-data flag omits 'y' and 'x'.
DATA_FLAG_TOKENS = ["true", "1", "yes", "si", "sí", "verdadero"]
# The school closing sheet's counting flag omits 'verdadero'.
COUNTING_FLAG_TOKENS = ["sí", "si", "true", "1", "yes", "y", "x"]


def sql_flag(x: str, tokens: list[str] | None = None) -> str:
    toks = TRUE_TOKENS if tokens is None else tokens
    return f"coalesce(lower({sql_trim(x)}) IN ({', '.join(lit(t) for t in toks)}), false)"


def parse_flag(c: Column | str, tokens: list[str] | None = None) -> Column:
    """Non-null boolean: true when the trimmed, lower-cased cell is a token."""
    if isinstance(c, str):
        return F.expr(sql_flag(q(c), tokens))
    toks = TRUE_TOKENS if tokens is None else tokens
    return F.coalesce(F.lower(trim_ws(c)).isin(toks), F.lit(False))


# Reported status phrases (trimmed, lower-cased) and their colour.
STATUS_PHRASES = {
    "cumplida": "green",
    "logrado": "green",
    "en ruta": "yellow",
    "atención": "red",
    "atencion": "red",
    "sin avance": "red",
    "inicial": "blue",
    "en proceso": "blue",
    "activo": "blue",
    "con movimiento": "blue",
    "no inicia": "grey",
    "sin datos": "grey",
    "sin movimiento": "grey",
}

BLUE, GREY = "blue", "grey"


def harmonise_status(c: Column | str, phrases: dict[str, str] | None = None, unknown: str = BLUE, blank: str = GREY) -> Column:
    """Colour of a reported status phrase: exact phrase lookup, blank is grey,
    any other text is blue."""
    table = {**(STATUS_PHRASES if phrases is None else phrases), "": blank}
    cell = q(c) if isinstance(c, str) else c
    colours = "map(" + ", ".join(f"{lit(k)}, {lit(v)}" for k, v in table.items()) + ")"
    return F.expr(f"CASE WHEN {cell} IS NULL THEN {lit(blank)} ELSE coalesce(try_element_at({colours}, lower({sql_trim(cell)})), {lit(unknown)}) END")
