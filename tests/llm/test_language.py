"""Language scores against a sum over all listed segmentations, and held-out accuracy."""

from __future__ import annotations

import os
import random

import numpy as np


from tablero.llm.language import Pieces, add_language, expected_uses, learn_languages, report_languages, word_scores

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentations(word, pieces):
    """All ways to cut a word into pieces, as lists of piece numbers."""
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        (_, found), *_ = pieces.runs([word[:n]])
        if n <= len(found) and found[n - 1, 0]:
            for rest in segmentations(word[n:], pieces):
                yield [found[n - 1, 0], *rest]


def random_chances(pieces):
    chances = np.random.default_rng(1).random((pieces.size, 2))
    chances[0] = 0
    return chances


WORDS = ["the", "nation", "語語", "étionment", "x", "international"]


def test_scores_sum_all_segmentations():
    pieces = Pieces(VOCABULARY)
    chances = random_chances(pieces)
    listed = [sum(chances[cut].prod(0) for cut in segmentations(w, pieces)) for w in WORDS]
    assert np.allclose(np.exp(word_scores(WORDS, chances, pieces)), listed)


def test_expected_uses_weigh_all_segmentations():
    pieces = Pieces(VOCABULARY)
    chances = random_chances(pieces)
    times, lang = np.array([3.0, 1, 2, 5, 1, 4]), np.array([0, 1, 1, 0, 0, 1])
    uses = np.zeros(chances.shape)
    for word, n, k in zip(WORDS, times, lang):
        cuts = list(segmentations(word, pieces))
        shares = np.array([chances[cut, k].prod() for cut in cuts])
        for cut, share in zip(cuts, n * shares / shares.sum()):
            np.add.at(uses, (cut, k), share)
    assert np.allclose(expected_uses(WORDS, times, lang, chances, pieces), uses)


def test_long_pieces_and_long_words_are_whole():
    pieces = Pieces(VOCABULARY)
    chances = np.full((pieces.size, 1), 1e-7)
    chances[0] = 0
    (_, found), *_ = pieces.runs(["international"])
    assert found[12, 0] > 1  # more than ten characters and a piece
    chances[found[12, 0]] = 0.5
    repeats = 40_000
    score = word_scores(["international" * repeats], chances, pieces)[0, 0]
    assert np.isclose(score, repeats * np.log(0.5), rtol=1e-5)


def test_rare_language_is_learned(spark):
    rows = [(i, "the thing whing " * 3, "en") for i in range(3000)] + [(5000 + i, "quear ción arque", "es") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    langs, chances = learn_languages(docs, VOCABULARY, most=20)
    assert langs == ["en", "es"]
    asked = spark.createDataFrame([(1, "ción quear")], "doc_id long, text string")
    assert add_language(asked, langs, chances, VOCABULARY).first().found.lang_pred == "es"


def test_predictions_on_odd_rows(spark):
    rng = random.Random(3)
    text = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    rows = [(i, text(["the", "ing", "wh"]) if i % 2 else text(["ción", "que", "ar"]), "en" if i % 2 else "es", "x") for i in range(60)]
    odd = [(100, None, "en", "n"), (101, "12 _ %", "en", "n"), (102, "", None, "n"), (104, "² ½ ³", "de", "n"), (None, "thewhing", None, "en"), (103, "quearción" * 9000, None, "es")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, found string")
    model = learn_languages(docs, VOCABULARY)
    found = [r for r in add_language(docs, *model, VOCABULARY).select("row.*", "found.lang_pred", "found.score").collect()]
    assert len(found) == len(docs.collect())
    for r in found:
        assert r.lang_pred == {"x": r.lang, "n": "und"}.get(r.found, r.found) and 0 <= r.score <= 1
    none = learn_languages(docs.limit(0), VOCABULARY)
    assert {r.lang_pred for r in add_language(docs, *none, VOCABULARY).select("found.*").collect()} == {"und"}


def test_held_out_accuracy(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    found = report_languages(spark, base).join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id").where("held_out and lang_pred != 'und'")
    right, n = found.selectExpr("sum(int(lang = lang_pred))", "count(*)").first()
    assert n > 200 and right >= 0.97 * n
