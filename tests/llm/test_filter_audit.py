"""Filter steps against filters run one after another in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from tablero.llm.filter_audit import audit_filters, failed_filters, neighbour_swaps, report_filter_steps
from tests.conftest import rows

LABELS = "doc_id long, quality int, toxic int"
DOCS = "doc_id long, text string, lang string, part string, fails string"


def made_up_documents():
    """Short and long, repeating, shouting and junk texts, with copies over languages; made up for the test."""
    rng = random.Random(3)
    texts = [None, "", " \t", "AB cd", "x" * 50_000, "C# " * 120]
    for size in (5, 99, 100, 101, 150):
        for spread in (20, 100_000):
            words = [f"w{rng.randrange(spread)}" for _ in range(size)]
            texts += [" ".join(words), " ".join(words).upper(), "\n".join(words) + " 5%", "é" * 40 + " ".join(words)]
    docs = [(i, rng.choice(texts), rng.choice(["de", "en", "en", None, ""]), "x", "y") for i in rng.sample(range(900), 200)]
    docs += docs[:5] + [(None, "C# " * 120, "en", "x", "y")] * 2
    labels = [(d[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for d in docs[:120]] + [(None, 1, 1), (5000, 1, 1)]
    return docs, labels


def failures(docs):
    first = {}
    order = lambda d: float("inf") if d[0] is None else d[0]
    for d in docs:
        first[d[1] or ""] = min(first.get(d[1] or "", float("inf")), order(d))
    for d in docs:
        text = d[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
               "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < order(d)}


def expected(docs, labels):
    marks = {}
    for doc_id, *own in labels:
        marks[doc_id] = [max(a or 0, b or 0) for a, b in zip(own, marks.get(doc_id, (0, 0)))]
    parts = {}
    for d, fails in zip(docs, failures(docs)):
        good, toxic = marks.get(d[0], (0, 0)) if d[0] is not None else (0, 0)
        parts.setdefault(d[2] or "", []).append((fails, good == 1, toxic == 1))
    out = []
    for part, own in parts.items():
        steps, removals = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for i, name in enumerate(order):
                gone, stay = [d for d in left if d[0][name]], [d for d in left if not d[0][name]]
                removals[name] += len(gone)
                steps.append((part, "".join(order), i + 1, len(stay), len(gone), sum(d[0][name] for d in own) - len(gone),
                              sum(d[0][name] and sum(d[0].values()) == 1 for d in own), sum(d[1] for d in gone), sum(d[2] for d in gone)))
                left = stay
        out += [(*s, removals[s[1][s[2] - 1]]) for s in steps]
    return sorted(out)


def test_steps_equal_filters_run_one_after_another(spark):
    docs, labels = made_up_documents()
    found = audit_filters(failed_filters(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(labels, LABELS)), "ABCDE", ["good", "toxic"])
    assert found.columns[:4] == ["part", "filter_order", "step", "kept"] and found.columns[-1] == "shapley"
    assert rows(found) == expected(docs, labels)


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert audit_filters(failed_filters(docs, labels), "ABCDE", ["good", "toxic"]).collect() == []
    one = audit_filters(failed_filters(spark.createDataFrame([(1, "a", "en", "", "")], DOCS), labels), "ABCDE", ["good", "toxic"])
    assert one.count() == 600


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6])
def test_neighbour_swaps_reach_every_order_once(n):
    order = list(range(n))
    seen = {tuple(order)}
    for at in neighbour_swaps(n):
        order[at], order[at + 1] = order[at + 1], order[at]
        seen.add(tuple(order))
    assert len(seen) == len(neighbour_swaps(n)) + 1 == len(set(permutations(range(n))))


def test_every_document_is_counted_in_every_order(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet").count()
    first = report_filter_steps(spark, small).where("step = 1").selectExpr("filter_order", "kept + removed as n").groupBy("filter_order").sum("n")
    assert {r[1] for r in first.collect()} == {documents}
