"""Toxicity: features against a plain listing, odd rows, and held-out precision and recall."""

from __future__ import annotations

import pyarrow as pa

from tablero.llm.toxicity import THRESHOLD, features, learn_toxicity, report_toxicity, toxicity


def test_features_are_words_pairs_and_skips_within_a_text():
    alone, both, other = features(pa.array(["a b c", "A, b; c!", "b"]))
    assert len(alone) == 3 * 5 + 2 + 1 and alone.tolist() == both.tolist() and set(other) < set(alone)
    assert [len(f) for f in features(pa.array([None, "", "?", "x"]))] == [0, 0, 0, 5]


def test_odd_rows_get_a_score(spark):
    rows = [(i, f"w{i} w{i + 1} " + "rude" * (i % 4 == 0), "x") for i in range(200)] + [(900, None, None), (None, "rude", "y"), (901, "", "z"), (902, "w1 " * 50_000 + "rude", "v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(0, None), (4, 1), (None, 1)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    scores = {r.toxic: r.score for r in docs.select("toxic", toxicity(docs, model).alias("score")).collect()}
    assert scores["y"] > THRESHOLD > scores["z"] and scores["v"] > scores["z"] == scores[None]
    nothing = learn_toxicity(docs, labels.limit(0))
    assert {r.score for r in docs.select(toxicity(docs, nothing).alias("score")).collect()} == {0.5}


def test_held_out_precision_and_recall(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    found = report_toxicity(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out")
    both, toxic, predicted = found.selectExpr("sum(predicted * toxic)", "sum(toxic)", "sum(predicted)").first()
    assert both >= 0.9 * toxic and both >= 0.9 * predicted
