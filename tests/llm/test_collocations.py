"""Phrases against plain counting, and the guarantee of the summaries."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablero.llm import collocations as job
from tests.conftest import rows

SCHEMA = "doc_id long, text string, lang string, phrase string, a long"


def made_up_texts():
    """Sentences from a few words with fixed expressions, in several languages; made up for the test."""
    rng = random.Random(5)
    out = [(None, None, "en", "x", 1), (1, "", None, "x", 1), (2, ". , ;\t\n", "de", "x", 1), (3, "Lone", "fr", "x", 1)]
    for i in range(400):
        words = []
        for _ in range(rng.randrange(1, 60)):
            words += rng.choice([["New", "York"], ["as", "soon", "as", "possible"], ["año", "Nuevo"], [rng.choice("abcdefgh")], [f"w{rng.randrange(300)}"]])
            words.append(rng.choice(["", "", "", ".", ", ", "\t", "\n", "\x0b"]))
        out.append((i, " ".join(words), rng.choice(["en", "en", "de", None, "und"]), "x", 1))
    return out + out[10:40]


def expected(docs, threshold, best):
    counts, total = {}, Counter()
    for _, text, lang, *_ in docs:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= threshold}
        rated = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            inside = any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items())
            if not inside:
                rated.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rated)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("threshold, best", [(30, 2000), (6, 40)])
def test_phrases_equal_plain_counting(spark, threshold, best):
    docs = made_up_texts()
    found = rows(job.collocations(spark.createDataFrame(docs, SCHEMA).repartition(5), threshold, best))
    assert found == expected(docs, threshold, best) and len({r[0] for r in found}) == 3


def test_no_phrases(spark):
    assert job.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert job.collocations(spark.createDataFrame([(1, "too few words", "en", "", 1)], SCHEMA)).collect() == []


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9)), max_size=200), st.integers(2, 12), st.integers(1, 9))
def test_every_frequent_value_keeps_its_counter(values, threshold, step):
    exact = Counter()
    for value, n in values:
        exact[value] += n
    summary = job.Summary(sum(exact.values()), threshold)
    for i in range(0, len(values), step):
        own, n = (np.array(c) for c in zip(*values[i : i + step]))
        summary.add(own.astype(np.uint32), n.astype(np.int64))
        summary.merge()
        assert len(summary.prints) <= summary.capacity
    assert {v for v, n in exact.items() if n >= threshold} <= set(summary.frequent().tolist())
    assert summary.lowered < threshold
