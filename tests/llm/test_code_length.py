"""Context tree scores against a recursive definition, word statistics against plain counts, and held-out gain."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tablero.llm import code_length as job

SCHEMA = "doc_id long, text string, lang string, row string"
TEXTS = ["the cat  sat on\tthe mat", "The dog sat", None, "", "é ß ÉÉ the", "a" * 3000, "the " * 20_000]


def recursive_cost(asked, training):
    """Log10 probability of a text by context tree weighting over explicit dictionaries."""
    counts = Counter()

    def steps(text):
        data = b"\0" * job.DEPTH + text
        for i in range(job.DEPTH, len(data)):
            for k in range(8):
                yield [(data[i - d : i], (data[i] | 256) >> (8 - k)) for d in range(job.DEPTH + 1)], data[i] >> (7 - k) & 1

    for text, n in training.items():
        for path, bit in steps(text):
            for node in path:
                counts[node, bit] += n
    nodes = {node for node, _ in counts}
    estimate = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
    children = {}
    for context, prefix in nodes:
        if context:
            children.setdefault((context[1:], prefix), []).append((context, prefix))
    evidence, stop = {}, {}
    for node in sorted(nodes, key=lambda n: -len(n[0])):
        own = estimate(counts[node, 0], counts[node, 1])
        if len(node[0]) == job.DEPTH:
            evidence[node], stop[node] = own, 1.0
        else:
            evidence[node] = np.logaddexp(own, sum(evidence[c] for c in children[node])) - math.log(2)
            stop[node] = math.exp(own - math.log(2) - evidence[node])

    def one(path):
        if not path or path[0] not in nodes:
            return 0.5
        a, b = counts[path[0], 0], counts[path[0], 1]
        return stop[path[0]] * (b + 0.5) / (a + b + 1) + (1 - stop[path[0]]) * one(path[1:])

    return sum(math.log10(p if bit else 1 - p) for p, bit in ((one(path), bit) for path, bit in steps(asked)))


@pytest.mark.parametrize("frequent", [1_000_000, 2])
def test_costs_equal_the_recursive_definition(spark, monkeypatch, frequent):
    monkeypatch.setattr(job, "FREQUENT_WINDOWS", frequent)
    training = {"the cat": 9, "then that": 2, "a cat sat on the mat": 3, "": 4}
    asked = ["the cat", "cat the", "thus the zebra sat", "\u00e9 that", ""]
    docs = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'a' lang")
    spelled = lambda t: (t + " " if t else "").encode() + b"\n"
    found = {r.doc_id: r.score for r in job.score_texts(docs(asked), docs([t for t, n in training.items() for _ in range(n)])).collect()}
    counts = {spelled(t): n for t, n in training.items()}
    assert [found[i] for i in range(len(asked))] == pytest.approx([recursive_cost(spelled(t), counts) for t in asked], abs=1e-3)


def test_windows_stay_off_the_driver(spark, monkeypatch):
    letters = np.random.default_rng(1).integers(97, 123, (40, 1000), dtype=np.uint8)
    docs = spark.createDataFrame([(i, row.tobytes().decode(), "a") for i, row in enumerate(letters)], "doc_id long, text string, lang string")
    fetched, to_arrow = [], type(docs).toArrow
    monkeypatch.setattr(type(docs), "toArrow", lambda df: fetched.append(to_arrow(df)) or fetched[-1])
    assert job.score_texts(docs, docs).count() == len(letters)
    assert max(t.num_rows for t in fetched) < 1000  # of about 40,000 different windows


def test_word_order_counts(spark):
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(["red fox runs"] * 20 + ["runs red fox"])], "doc_id long, text string, lang string")
    found = {r.doc_id: r.score for r in job.score_texts(docs, docs.where("doc_id < 20")).collect()}
    assert found[0] > found[20] + 1


@pytest.mark.parametrize("frequent", [1_000_000, 2])
def test_word_statistics_equal_plain_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(job, "FREQUENT_WORDS", frequent)
    rows = [(i, t, "a" if i else None, "x") for i, t in enumerate(TEXTS)] + [(0, "again the", "a", "x"), (None, "unseen cat", "b", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    tokens = lambda t: [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + [""]
    counts = Counter(w for i, t, *_ in rows if i in (0, 1, 2) for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((len(w), sum(x in counts for x in w), total, round(sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (distinct + 1))) for x in w), 6))
                      for w in (tokens(t) for _, t, *_ in rows))
    found = job.score_texts(docs, docs.where("doc_id in (0, 1, 2)")).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)
    assert job.score_texts(docs.limit(0), docs).collect() == [] and job.score_texts(docs, docs.limit(0)).count() == len(rows)


def test_held_out_texts_cost_less_than_under_word_counts(spark, data_dir):
    found = job.report_code_lengths(spark, f"{data_dir}/sf0.01").where("held_out")
    score, base = found.selectExpr("sum(score)", "sum(base_score)").first()
    assert 0 > score > base
