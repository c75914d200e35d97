"""MinHash groups against a comparison of all pairs of texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tablero.llm import minhash_copies as job
from tablero.llm.common import shingle_sets, text_slices

SCHEMA = "doc_id long, text string, component_id string"


def made_up_texts():
    """Texts of many sizes with copies that drift apart, and some built on one template; made up for the test."""
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(4000)}"
    texts = [None, "", " \t\n", "one", "One", "one two", "two one", "a b c", "A b\tc", "a b c d", "a b c d", "a b c d e"]
    for size in (4, 5, 8, 12, 20, 45, 110, 600):
        for _ in range(3):
            base = [word() for _ in range(size)]
            for _ in range(10):
                texts.append(" ".join(base))
                for _ in range(max(1, size // 80)):
                    base[rng.randrange(size)] = word()
            texts.append(" ".join(base + [word() for _ in range(size // 7)]))
    template = [word() for _ in range(60)]
    texts += [" ".join(template + [word() for _ in range(rng.randrange(4, 12))]) for _ in range(60)]
    return [(i * 7 % 1009, t, "x") for i, t in enumerate(texts)]


def expected(rows):
    sets = {}
    for doc_id, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((d, len(sets[d]), find(d), find(d) == d) for d in ids)


@pytest.mark.parametrize("small_group, block", [(8, 1 << 20), (2, 900)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, small_group, block):
    monkeypatch.setattr(job, "_SMALL_GROUP", small_group)
    monkeypatch.setattr(job, "_BLOCK", block)
    rows = made_up_texts()
    found = job.minhash_copies(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_odd_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text, "a"), (2, text + " more", "b"), (None, text, "c"), (5, "other", "d"), (5, None, "e"), (9, text, "f"), (9, text, "f")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((tuple(r) for r in job.minhash_copies(docs).collect()), key=str)
    assert found == [(2, 98, 2, True), (3, 97, 2, False), (5, 0, 5, True), (5, 1, 5, True), (9, 97, 2, False), (9, 97, 2, False), (None, 97, None, False)]
    assert job.minhash_copies(docs.limit(0)).collect() == []


def test_half_keys_of_both_collections_meet_in_every_table():
    texts = pa.array([" ".join(f"w{i}" for i in range(50)), "a b c d"])
    signatures = job.minhashes(*shingle_sets(texts, 4))
    mixed_up = signatures[:1].copy()
    mixed_up[0, job.MINHASHES :] += 1  # leaves the first half key of the first collection
    mixed_up[0, -job.MINHASHES :] = signatures[0, -job.MINHASHES :]  # and the last one of the second
    same = job.table_keys(signatures[:1]) == job.table_keys(mixed_up)
    assert np.flatnonzero(same[0]).tolist() == [job.HALVES - 1]


def test_slices_hold_all_rows_and_few_bytes():
    texts = pa.array(["aaaa", None, "", "b" * 50, "cc", "dd", None])
    assert list(text_slices(texts, 5)) == [(0, 3), (3, 4), (4, 7)]
    assert list(text_slices(texts.slice(7), 5)) == []
