"""Quality: co-training against a plain loop, held-out accuracy, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tablero.llm import quality
from tablero.llm.common import held_out
from tablero.llm.quality import THRESHOLD, add_quality, drop_poor, learn_quality


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    model = learn_quality(docs, labels.where(~held_out(2, 4)))
    found = add_quality(docs, model).select("row.doc_id", "found.*").join(labels.where(held_out(2, 4)), "doc_id")
    kept, poor, good, n_poor, n_good = found.selectExpr(
        f"sum(int(score >= {THRESHOLD} and quality = 1))", f"sum(int(score < {THRESHOLD} and quality = 0))", "1", "sum(1 - quality)", "sum(quality)").first()
    assert kept >= 0.98 * n_good and poor >= 0.85 * n_poor


def test_odd_rows(spark):
    rows = [(i, "fine words here" if i % 3 else "$$$ ### $$$", "en", "s", "x") for i in range(90)] + [
        (100, None, None, None, "y"), (None, "", "en", None, "y"), (1, "fine words here", "en", "s", "z"), (101, "fine words " * 50_000, "en", "s", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(5, None), (None, 1)], "doc_id long, quality int")
    kept = drop_poor(docs, labels)
    assert kept.columns == docs.columns
    assert sum(r.score != "y" for r in kept.collect()) == 62
    assert drop_poor(docs, labels.limit(0)).count() == len(rows) and drop_poor(docs.limit(0), labels).count() == 0


def test_rounds_equal_a_plain_loop(spark):
    rng = random.Random(5)
    word = lambda good: "".join(rng.choices("abcdefgh" if good else "efghijkl$#", k=5))
    rows = [(i, " ".join(word(i % 3) for _ in range(rng.randint(3, 30))), "en", "abc"[i % 3 if rng.random() < 0.7 else 0]) for i in range(400)]
    labels = {i: int(i % 3 > 0) for i in range(0, 400, 4)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(5)
    found = learn_quality(docs, spark.createDataFrame(list(labels.items()), "doc_id long, quality int"))

    text, lang, source = (pa.array([r[k] for r in rows]) for k in (1, 2, 3))
    features = np.hstack([quality.content(text), quality.metadata(lang, source, text)]).astype(np.float32)
    split = quality.content(text).shape[1]
    known, pool = np.array(sorted(labels)), np.array([i for i in range(400) if i not in labels])
    good = np.mean([labels[i] for i in known])
    given = []  # document, label, the view that learns from it
    for k in range(quality.ROUNDS + 1):
        chosen = sorted([(i, -1, labels[i]) for i in known] + [(i, view, label) for i, label, view in given])
        ids, learner, label = map(np.array, zip(*chosen))
        model = quality.fit_views(features[ids], label, learner)
        given = []
        for view, columns, other in ((0, slice(0, split), 1), (1, slice(split, None), 0)):
            own = quality.logit(features[pool][:, columns], model[view])
            ranked, share = np.sort(own), 0.05 * (k + 1)
            at = lambda p: ranked[max(0, int(np.ceil(p * len(pool))) - 1)]
            given += [(i, 1, other) for i in pool[own >= at(1 - share * good)]] + [(i, 0, other) for i in pool[own <= at(share * (1 - good))]]
    for ours, plain in zip(found, model):
        assert np.allclose(ours, plain, rtol=1e-4, atol=1e-4)
