"""Exact copies against a plain grouping of normalised texts, and the fingerprint code's round trip."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tablero.llm.exact_copies import drop_exact_copies, exact_copies, golomb_decode, golomb_encode

SCHEMA = "doc_id long, text string, mark string, row int"
ROWS = [
    (5, "a  b", "x", 1), (3, "a\tb", "y", 2), (9, "a b", None, 3), (4, " a b", "z", 4),
    (7, None, "n", 5), (6, "", "e", 6), (8, "only one", "o", 7), (11, "A b", "c", 8),
    (None, "no id", "i", 9), (20, "no id", "i", 10), (None, "lone row without id", "l", 11),
    (30, "same row", "s", 12), (30, "same row", "s", 13), (31, "same row", "s", 14), (40, "long " * 40_000, "g", 15), (41, "long\n" * 40_000, "g", 16),
]


def expected(rows):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    for r in rows:
        groups.setdefault(norm(r[1]), []).append(r[0])
    out = []
    for r in rows:
        ids = groups[norm(r[1])]
        keep = min((i for i in ids if i is not None), default=None)
        out.append((r[0], keep, len(ids), r[0] == keep, hashlib.sha256(norm(r[1]).encode()).hexdigest()))
    return sorted(out, key=repr)


def test_groups_equal_a_plain_grouping(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    assert sorted((tuple(r) for r in exact_copies(docs).collect()), key=repr) == expected(ROWS)


def test_one_row_of_each_group_stays_with_all_columns(spark):
    kept = drop_exact_copies(spark.createDataFrame(ROWS, SCHEMA).repartition(3))
    assert kept.columns == ["doc_id", "text", "mark", "row"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [3, 4, 6, 8, 11, 20, None, 30, 40]))


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_copies(none).collect() == [] and drop_exact_copies(none).collect() == []


@given(st.sets(st.integers(0, 2**50), min_size=1), st.integers(38, 45))
def test_golomb_code_round_trip(values, low_bits):
    values = np.array(sorted(values), np.int64)
    assert golomb_decode(len(values), low_bits, *golomb_encode(values, low_bits)).tolist() == values.tolist()
