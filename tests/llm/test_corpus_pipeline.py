"""The whole pipeline on a small corpus: which documents stay, and that their tokens give the texts back."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablero.llm.common import BATCH_ROWS
from tablero.llm.pieces import default_model, piece_text


def test_stages_keep_clean_documents_once(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    out = corpus_pipeline.run(spark, small)
    assert out.columns == [*docs.columns, "piece_ids"]
    kept, n = out.count(), docs.count()
    assert 0.5 * n < kept < n and out.select("doc_id").distinct().count() == kept
    assert out.where(piece_text(default_model(), "piece_ids") != F.col("text")).count() == 0


@pytest.mark.parametrize("before, most", [(10_000, BATCH_ROWS), (0, BATCH_ROWS), (300, 300)])
def test_stages_hand_over_few_texts_at_a_time(spark, small, before, most):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    size = F.arrow_udf(lambda ids: pa.array([len(ids)] * len(ids), pa.int64()), "long")
    spark.conf.set(setting, before)
    try:
        corpus_pipeline.tokenize(spark, spark.read.parquet(f"{small}/documents.parquet"), small)
        assert spark.range(0, 5_000, 1, 1).select(F.max(size("id"))).first()[0] == most
    finally:
        spark.conf.unset(setting)
