"""Language of a text by unigram piece models, summed over all segmentations.

Every language gives each piece of a fixed public vocabulary a probability.
A word's probability is the sum over all its segmentations into pieces, which
the forward algorithm computes without listing them. Expectation maximisation
learns the probabilities from labelled words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablero.llm.common import held_out, mixed, sampled, stored
from tablero.sources.tables import read_table

TRAINING_DOCS = 5_000  # the most labelled documents of each language to learn from
ROUNDS = 3
_FLOOR = 1e-7  # least probability of a character or piece
_CACHED_CHARS = 4_000_000  # of words whose scores a task keeps
_BLOCK_CHARS = 200_000  # of words scored at a time, which bounds the temporary arrays
_WORD = re.compile(r"[^\W\d_]+")


class Pieces:
    """The vocabulary as a table from hashed character runs to piece numbers.

    Number 0 stands for no piece, 1 for any character that is no piece itself.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        texts = {model.id_to_piece(i).strip("▁").lower() for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        texts = sorted(t for t in texts if _WORD.fullmatch(t))
        self.longest = max(map(len, texts))
        hashes = np.zeros(len(texts), np.uint64)
        for k in range(self.longest):
            longer = np.array([len(t) > k for t in texts])
            hashes[longer] = self.longer(hashes[longer], np.array([ord(t[k]) for t in texts if len(t) > k], np.uint64))
        order = np.argsort(hashes)
        self.hashes, self.size = hashes[order], len(texts) + 2
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True

    @staticmethod
    def longer(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        return mixed(hashes * np.uint64(31) + chars + np.uint64(1))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        out = np.zeros(hashes.shape, np.int32)
        maybe = self.maybe[hashes >> np.uint64(44)]
        asked = hashes[maybe]
        at = np.minimum(np.searchsorted(self.hashes, asked), len(self.hashes) - 1)
        out[maybe] = np.where(self.hashes[at] == asked, at + 2, 0)
        return out

    def runs(self, words: list[str], backward: bool = False) -> Iterator[tuple[int, np.ndarray]]:
        """For words of one length: every start with the piece numbers of the runs from there, by length and word."""
        size = len(words[0])
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), size).T.astype(np.uint64)
        step = max(1, _BLOCK_CHARS // len(words))
        stretches = range(0, size, step)
        for lo in reversed(stretches) if backward else stretches:
            hi = min(size, lo + step)
            found = np.zeros((hi - lo, min(self.longest, size), len(words)), np.int32)
            hashes = np.zeros((hi - lo, len(words)), np.uint64)
            for k in range(min(self.longest, size - lo)):
                n = min(hi, size - k) - lo
                hashes = self.longer(hashes[:n], chars[lo + k : lo + k + n])
                found[:n, k] = self.numbers(hashes)
            found[:, 0] = np.maximum(found[:, 0], 1)
            for start in range(hi - 1, lo - 1, -1) if backward else range(lo, hi):
                yield start, found[start - lo]


@lru_cache(maxsize=1)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


def forward(pieces: Pieces, words: list[str], chance: Callable[[np.ndarray], np.ndarray]) -> Iterator[np.ndarray]:
    """Log-probability of the first 1, 2, ... characters of words of one length, summed over all segmentations.

    ``chance`` gives the probability of pieces by number, 0 for number 0. Sums
    are kept relative to the beginning before them, so words of any length keep their precision.
    """
    log, ahead = 0.0, None
    for _, found in pieces.runs(words):
        own = chance(found)
        if ahead is not None:
            own[:-1] += ahead[1:] / ahead[0]
        ahead = own
        log = log + np.log(ahead[0])
        yield log


def words_of(text: str | None) -> list[str]:
    """Lower-case words with a letter; signs like ² and ½ alone are none."""
    return [w for w in _WORD.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]


def _by_length(words: list[str]) -> Iterator[list[int]]:
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        for block in np.array_split(own, -(-len(own) * size // _BLOCK_CHARS) if size < _BLOCK_CHARS else len(own)):
            yield block.tolist()


def word_scores(words: list[str], chances: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Log-probability of each word in each language; ``chances`` is by piece and language, 0 for piece 0."""
    out = np.zeros((len(words), chances.shape[1]))
    for block in _by_length(words):
        for log in forward(pieces, [words[i] for i in block], chances.__getitem__):
            pass
        out[block] = log
    return out


def expected_uses(words: list[str], times: np.ndarray, lang: np.ndarray, chances: np.ndarray, pieces: Pieces) -> np.ndarray:
    """How often counted words use each piece, by piece and language, over all their segmentations."""
    uses = np.zeros(chances.shape)
    for block in _by_length(words):
        own, langs = [words[i] for i in block], lang[block]
        chance = lambda found: chances[found, langs]
        logs = np.stack([np.zeros(len(own)), *forward(pieces, own, chance)])
        ending = np.zeros(logs.shape)  # how often a piece starts at each place, or the word ends there
        ending[-1] = times[block]
        for start, found in pieces.runs(own, backward=True):
            after = slice(start + 1, start + 1 + len(found))
            found = found[: len(logs) - start - 1]
            share = ending[after] * chance(found) * np.exp(logs[start] - logs[after])
            np.add.at(uses, (found, np.broadcast_to(langs, found.shape)), share)
            ending[start] = share.sum(0)
    return uses


def _even(pieces: int, langs: int) -> np.ndarray:
    chances = np.full((pieces, langs), 1 / pieces)
    chances[0] = 0
    return chances


def _expected(path: str, langs: list[str], chances: np.ndarray | None):
    """Expected uses of each piece in counted words of each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(path)
        own = chances if chances is not None else _even(pieces.size, len(langs))
        uses = np.zeros(own.shape)
        for batch in batches:
            of_lang, words, times = (c.to_pylist() for c in batch.columns)
            uses += expected_uses(words, np.array(times, float), np.array([langs.index(x) for x in of_lang], int), own, pieces)
        piece, lang = np.nonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int32()), pa.array(lang, pa.int32()), pa.array(uses[piece, lang])], names=["piece", "lang", "n"])

    return count


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[tuple[str, str], int] = {}
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            for word in words_of(text):
                counts[lang, word] = counts.get((lang, word), 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()), pa.array(counts.values(), pa.int64())], names=["lang", "word", "n"])


def learn_languages(docs: DataFrame, vocabulary: str, most: int = TRAINING_DOCS) -> tuple[list[str], np.ndarray]:
    """Language names and the probability of each piece in each, from ``text`` and non-null ``lang``.

    About ``most`` documents of each language are read, so a rare one is learned as well as a common one.
    """
    labelled = sampled(docs.where("lang is not null and text is not null").select("doc_id", "lang", "text"), most, "lang")
    words = stored(labelled.select("lang", "text").mapInArrow(_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "language_words")
    langs = [r.lang for r in words.select("lang").distinct().orderBy("lang").collect()]
    chances = None
    for _ in range(ROUNDS if langs else 0):
        uses = words.mapInArrow(_expected(vocabulary, langs, chances), "piece int, lang int, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow()
        chances = np.zeros((_pieces(vocabulary).size, len(langs)))
        chances[uses["piece"].to_numpy(), uses["lang"].to_numpy()] = uses["n"].to_numpy()
        chances = np.maximum(chances / chances.sum(0), _FLOOR)
        chances[0] = 0
    return langs, chances if langs else np.zeros((1, 0))


def add_language(docs: DataFrame, langs: list[str], chances: np.ndarray, vocabulary: str) -> DataFrame:
    """``row`` (the document as a struct) and ``found``: its likeliest language and that one's share of the probability.

    Texts that are null or have no letter get ``und`` with score 0, as does
    every text when no language was learned. Of equally likely languages the first by name is taken.
    """
    model = docs.sparkSession.sparkContext.broadcast(chances)
    known: dict[str, int] = {}
    scores, held = [np.zeros((0, len(langs)))], [0]

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        out = []
        texts = texts.to_pylist()
        for lo in range(0, len(texts), 500):
            words = [words_of(text) for text in texts[lo : lo + 500]]
            if held[0] > _CACHED_CHARS:
                known.clear()
                scores[0], held[0] = scores[0][:0], 0
            new = list({w for own in words for w in own if w not in known}) if langs else []
            known.update(zip(new, range(len(known), len(known) + len(new))))
            if new:
                held[0] += sum(map(len, new))
                scores[0] = np.concatenate([scores[0], word_scores(new, model.value, _pieces(vocabulary))])
            for own in words:
                if not own or not langs:
                    out.append({"lang_pred": "und", "score": 0.0})
                    continue
                total = scores[0][[known[w] for w in own]].sum(0)
                best = int(total.argmax())
                out.append({"lang_pred": langs[best], "score": float(1 / np.exp(total - total[best]).sum())})
        return pa.array(out, pa.struct({"lang_pred": pa.string(), "score": pa.float64()}))

    return docs.select(F.struct("*").alias("row"), predict.asNondeterministic()(F.col("text")).alias("found"))


def report_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of the documents table, learned from three quarters of it."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, base, "documents")
    langs, chances = learn_languages(docs.where(~held_out(2, 4)), vocabulary)
    return add_language(docs.select("doc_id", "text"), langs, chances, vocabulary).select(
        "row.doc_id", "found.*").select("doc_id", held_out(2, 4).alias("held_out"), "lang_pred", "score")
