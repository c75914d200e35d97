"""Piece encoding against the public library's own Viterbi, and an exact round trip."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tablero.llm.pieces import PieceModel, _model, add_piece_ids, default_model, piece_text

TEXTS = ["Hello  world", "étionment the nation's 語 x\n y", " leading and trailing ", "▁sign ▁▁ it self", "   ", "a" * 50, "tab\tand\x00null 😀", ""]


@pytest.fixture(scope="module")
def model():
    return PieceModel(default_model())


def test_best_segmentation_equals_the_library(model, data_dir):
    """The library runs its own Viterbi once the same pieces are declared a unigram model."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(default_model(), "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    library = SentencePieceProcessor(model_proto=proto.SerializeToString())
    scores = {i: library.get_score(i) for i in range(library.vocab_size())}
    for text in ["Hello  world", "Thestthe ndre onation, eréeuxment.", "unbelievably long segmentations of entstellung"]:
        ours, theirs = model.encode(text).tolist(), library.encode(text)
        assert sum(scores[i] for i in ours) == sum(scores[i] for i in theirs) and len(ours) == len(theirs)


def test_words_of_known_characters_take_the_short_way(model):
    """Both ways give the same ids; without ``characters`` every word takes the long one."""
    words = [" the", "nation", " unbelievably", "  entstellung", " x" + "ab" * 40, "été"]
    short = [model._best_of_pieces(w) for w in words]
    assert all(model.characters.issuperset(w) for w in words)
    known, model.characters = model.characters, set()
    try:
        assert [model.best(w) for w in words] == short
    finally:
        model.characters = known


def test_new_words_of_many_texts_are_segmented_together(monkeypatch):
    own = PieceModel(default_model())
    calls, together = [], own.together.best
    monkeypatch.setattr(own.together, "best", lambda words: calls.append(len(words)) or together(words))
    monkeypatch.setattr(own, "best", lambda word: pytest.fail(f"{word!r} was segmented on its own"))
    ids = own.encode_all([f"word{i} and others.\nNext {i}" for i in range(300)])
    assert [own.decode(i.tolist()) for i in ids] == [f"word{i} and others.\nNext {i}" for i in range(300)]
    assert len(calls) == 1 and calls[0] > 300


@settings(deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), min_size=1) | st.text("then io.é²▁\n😀", min_size=1), min_size=1))
def test_words_segmented_together_get_the_ids_of_each(model, words):
    assert [np.frombuffer(i, np.int32).tolist() for i in model.together.best([w.encode() for w in words])] == [model.best(w) for w in words]


def test_lists_decoded_together(model):
    lists = pa.array([None, *(model.encode(t).tolist() for t in TEXTS), None, []], pa.list_(pa.int32()))
    assert model.decode_all(lists).to_pylist() == [None, *TEXTS, None, ""]
    assert model.decode_all(lists.slice(2, 3)).to_pylist() == TEXTS[1:4]
    with pytest.raises(ValueError):
        model.decode_all(pa.array([[1]], pa.list_(pa.int32())))


def test_a_task_frees_its_words(spark):
    """Python processes outlive their tasks, so what they keep is missing in later ones."""
    held = F.arrow_udf(lambda texts: pa.array([len(_model(default_model()).words)] * len(texts), pa.int64()), "long").asNondeterministic()
    docs = spark.createDataFrame([(i, f"some words {i}") for i in range(50)], "doc_id long, text string").coalesce(1)
    for _ in range(3):
        add_piece_ids(docs).write.format("noop").mode("overwrite").save()
        assert {r.n for r in docs.select(held("text").alias("n")).collect()} == {0}


@settings(deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"])) | st.sampled_from(TEXTS))
def test_round_trip(model, text):
    assert model.decode(model.encode(text).tolist()) == text


def test_columns_stay_and_null_texts_have_no_ids(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, None, "long text " * 30_000])], "doc_id long, text string, piece_ids string")
    out = add_piece_ids(docs)
    assert out.columns == [*docs.columns, "piece_ids_2"]
    rows = out.select("text", "piece_ids_2", piece_text(default_model(), "piece_ids_2").alias("back")).collect()
    assert all(r.back == (r.text or "") for r in rows) and len(rows) == 10
    assert add_piece_ids(docs.limit(0)).collect() == []
