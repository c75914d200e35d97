"""Token records: checksums against known values, an exact round trip, and damage noticed."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablero.llm import records as job
from tablero.llm.records import masked_crc32c, read_records, word_encoder, write_records

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = [(4, "Hello  World's\tend", 1), (1, None, 2), (2, "", 3), (None, "no id", 4), (9, "one\x1ctwo\x85three four ΑΣ é", 5),
        (4, "same id again", 6), (7, "a long text, " * 30_000, 7)]


def slow_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_checksums_equal_the_bitwise_definition():
    assert slow_crc32c(b"123456789") == 0xE3069283
    data = [bytes(range(256)) * k + b"tail" for k in (0, 1, 2, 5, 9)] + [b"\0" * 512, b"123456789"]
    masked = [((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF for c in map(slow_crc32c, data)]
    assert masked_crc32c(data).tolist() == masked


def test_records_hold_the_ids_of_whole_texts_in_order(spark, tmp_path):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, start int").repartition(3)
    manifest = write_records(docs, str(tmp_path / "records"), VOCABULARY)
    rows = sorted(read_records(manifest, str(tmp_path / "records")).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for _, t, i in DOCS}
    expected = sorted((d if d is not None else -1, len(ids[i]), zlib.crc32(ids[i].tobytes())) for d, _, i in DOCS)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_tokens, r.ids_crc32) for r in rows) == expected
    assert [r.doc_id for r in rows] == [None, 1, 2, 4, 4, 7, 9]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]


@pytest.fixture(scope="module")
def encoders():
    return word_encoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.text("aEéİıßΣσǅﬁ²½1٣.,;!'’-() \u0307\u0301 \t\n") | st.text(st.characters(exclude_categories=["Cs"])), min_size=1, max_size=5))
def test_word_by_word_ids_equal_the_library(encoders, texts):
    ours, library = encoders
    for text, ids in zip([*texts, "İ. aİ, İ"], ours([*texts, "İ. aİ, İ"])):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_spellings_of_a_latin_word_are_encoded_once(monkeypatch):
    given = []

    class Noted:
        def __init__(self, path):
            self.own, self.encode = Tokenizer.from_file(path), Tokenizer.from_file(path).encode

        def encode_batch_fast(self, texts, **options):
            given.extend(w for t in texts for w in t.split() if w.isalpha())
            return self.own.encode_batch_fast(texts, **options)

        from_file = classmethod(lambda cls, path: cls(path))

    monkeypatch.setattr(job, "Tokenizer", Noted)
    text = "Étude, étude ÉTUDE. Word word"
    assert word_encoder.__wrapped__(VOCABULARY)([text])[0].tolist() == Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids
    assert sorted(given) == ["word", "étude"]


def test_words_of_many_texts_are_looked_up_together(monkeypatch):
    calls = []

    class Counted:
        def __init__(self, path):
            self.own, self.encode = Tokenizer.from_file(path), Tokenizer.from_file(path).encode

        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return self.own.encode_batch_fast(texts, **options)

        from_file = classmethod(lambda cls, path: cls(path))

    monkeypatch.setattr(job, "Tokenizer", Counted)
    texts = [f"word{chr(97 + i % 26)} and {chr(97 + i // 26) * 3}, too" for i in range(300)]
    ids = word_encoder.__wrapped__(VOCABULARY)(texts)
    assert [i.tolist() for i in ids] == [e.ids for e in Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)]
    assert len(calls) < 10


def test_damaged_record_is_noticed(spark, tmp_path):
    manifest = write_records(spark.createDataFrame(DOCS[:1], "doc_id long, text string, n int"), str(tmp_path / "r"), VOCABULARY)
    path = f"{manifest.where('n_records > 0').first().path}.records"
    data = bytearray(open(path, "rb").read())
    data[20] ^= 1  # deliberate damage, made up for this test
    open(path, "wb").write(data)
    with pytest.raises(Exception, match="damaged record"):
        read_records(manifest, str(tmp_path / "r")).collect()


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert read_records(write_records(none, str(tmp_path / "r"), VOCABULARY), str(tmp_path / "r")).collect() == []
