"""Benchmark passages against a direct search over word lists."""

from __future__ import annotations

import re

import pytest

from tablero.llm import decontaminate
from tablero.llm.decontaminate import contaminated, drop_contaminated, find_passages

WORDS = [f"w{i}" for i in range(40)]
ITEMS = [("a", " ".join(WORDS[:15])), ("b", "Short one!"), ("c", None), ("d", "?!"), ("e", " ".join(WORDS[1:14])), (None, "é ß"), ("a", "again a")]
DOCS = [
    (1, "x, y; " + ", ".join(w.upper() for w in WORDS[:20]) + " end", "p"), (2, "nothing here", "q"), (3, None, "r"), (4, "", "s"),
    (5, "a short ONE short one", "t"), (5, "shortone é ß", "u"), (None, " ".join(WORDS[1:14]), "v"), (6, "filler " * 60_000 + "short-one", "w"),
    (7, " ".join(WORDS[:12]), None),
]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(text):
    own, hit, ids = words(text), set(), set()
    for item, item_text in ITEMS:
        w = words(item_text)
        for k in range(max(1, len(w) - 12) if w else 0):
            part = w[k : k + 13]
            for i in range(len(own) - len(part) + 1):
                if own[i : i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    ids |= {item} - {None}
    return len(own), len(hit), sorted(ids)


@pytest.mark.parametrize("chars", [4_000_000, 60])
def test_hits_equal_a_direct_search(spark, monkeypatch, chars):
    monkeypatch.setattr(decontaminate, "AUTOMATON_CHARS", chars)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, found string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    rows = find_passages(docs, items).select("row.text", "found.*", contaminated().alias("bad")).collect()
    assert len(rows) == len(DOCS)
    for r in rows:
        n, hit, ids = expected(r.text)
        assert (r.n_words, r.n_hit, r.item_ids, r.bad) == (n, hit, ids, hit > 0 and 20 * hit >= n)
        assert sum(len(words(r.text[s.start : s.stop])) for s in r.spans) == hit


def test_contaminated_rows_go_and_columns_stay(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, found string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == ["doc_id", "text", "found"]
    assert sorted(r.found or "" for r in kept.collect()) == ["", "q", "r", "s", "w"]
    assert drop_contaminated(docs.limit(0), items).count() == 0 and drop_contaminated(docs, items.limit(0)).count() == len(DOCS)
