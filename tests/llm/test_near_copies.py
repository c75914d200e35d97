"""Near-copy groups against a comparison of all pairs of texts."""

from __future__ import annotations

import random
import re

import pytest

from tablero.llm import near_copies as job

SCHEMA = "doc_id long, text string, component_id string"


def made_up_texts():
    """Texts of many sizes with copies that differ in more and more words, and a passage that many share."""
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(4000)}"
    passage = [word() for _ in range(25)]
    texts = [None, "", " \t\n", "one", "One", "one two", "two one", "a b c d", "A b\tc  D", "a b c d e", "a b c d e"]
    for size in (5, 6, 9, 13, 20, 33, 60, 110, 400):
        for _ in range(3):
            base = [word() for _ in range(size)]
            for _ in range(9):
                texts.append(" ".join(base))
                for _ in range(max(1, size // 60)):
                    base[rng.randrange(size)] = word()
            texts.append(" ".join(base + [word() for _ in range(size // 6)]))
    texts += [" ".join([word() for _ in range(30)] + passage + [word() for _ in range(20)]) for _ in range(40)]
    return [(i * 7 % 1009, t, "x") for i, t in enumerate(texts)]


def expected(rows):
    sets = {}
    for doc_id, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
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
    return sorted((d, len(sets[d]), find(d)) for d in ids)


@pytest.mark.parametrize("small_group", [8, 2])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, small_group):
    monkeypatch.setattr(job, "_SMALL_GROUP", small_group)
    rows = made_up_texts()
    found = job.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_pairs_across_size_bands_are_found_from_separate_partitions(spark):
    text = lambda name, shingles: " ".join(f"{name}{i}" for i in range(shingles + 4))
    sizes = [(5, 6), (8, 9), (2300, 2450), (39_000, 41_000)]
    rows = [(2 * k + i, text("abcd"[k], n), "x") for k, pair in enumerate(sizes) for i, n in enumerate(pair)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), SCHEMA)
    assert sorted(tuple(r) for r in job.near_copies(docs).collect()) == expected(rows)


def test_smallest_id_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text, "a"), (2, text + " more", "b"), (None, text, "c"), (5, "other", "d"), (5, None, "e"), (9, text, "f")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = job.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.component_id for r in kept.collect()) == ["b", "c", "d", "e"]
    assert job.drop_near_copies(docs.limit(0)).collect() == []
