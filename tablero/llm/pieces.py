"""SentencePiece encoding by one Aho-Corasick pass, and decoding.

One automaton holds all pieces of a public model. Scanning a word reports
every piece that ends at each character; each report relaxes the best score up
to there, so one pass finds the best segmentation (Viterbi). Characters without
a piece fall back to byte pieces, so decoding gives every text back exactly.
The new words of many texts go through the automaton side by side.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablero.llm.common import SMALL_SLICE, text_slices
from tablero.sources.tables import read_table

SPACE = "▁"  # stands for a space in pieces
_BYTE_PENALTY = 10.0  # below the worst piece, for each character written as bytes
_CACHED_BYTES = 14 << 20  # of recent words, each with about 200 bytes of its own; as many older ones are kept
_DECODED_ROWS = 200  # at a time
_DECODED_IDS = 1 << 16  # at a time, which bounds the temporary arrays
_LONG = 64  # bytes of a word that is segmented on its own
_WORD = re.compile(" ( *[^ ]+| *)")  # without its first space, which every word has


class ByteAutomaton:
    """An Aho-Corasick automaton over UTF-8 bytes as arrays, through which many words step together."""

    def __init__(self, pieces: dict[bytes, tuple[float, int]]):
        children: list[dict[int, int]] = [{}]
        ends = {}
        for piece in pieces:
            at = 0
            for b in piece:
                if b not in children[at]:
                    children[at][b] = len(children)
                    children.append({})
                at = children[at][b]
            ends[at] = piece
        self.size, self.score, self.piece = (np.array(c) for c in zip((0, 0.0, 0), *((len(p), *own) for p, own in pieces.items())))
        self.size, self.piece = self.size.astype(np.intp), self.piece.astype(np.int32)
        number = {p: i for i, p in enumerate(pieces, 1)}
        self.next = np.zeros((len(children), 256), np.min_scalar_type(len(children)))
        self.longest = np.zeros(len(children), np.intp)  # piece that ends in each state; 0 for none
        self.shorter = np.zeros(len(number) + 1, np.intp)  # the next shorter piece that ends where this one does
        for b, child in children[0].items():
            self.next[0, b] = child
        queue = [(child, 0) for child in children[0].values()]
        for state, back in queue:  # grows; parents come first
            self.longest[state] = self.longest[back]
            if state in ends:
                own = number[ends[state]]
                self.shorter[own], self.longest[state] = self.longest[back], own
            self.next[state] = self.next[back]
            for b, child in children[state].items():
                queue.append((child, int(self.next[back, b])))
                self.next[state, b] = child

    def best(self, words: list[bytes]) -> list[bytes]:
        """Ids, as 32-bit integers, of the best segmentation of each word; of equal ones, that with the longest last piece."""
        if not words:
            return []
        sizes = np.array([len(w) for w in words])
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        data = np.frombuffer(b"".join(words), np.uint8)
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max() + 1), "right")  # words of at least so many bytes
        rows = np.cumsum(active) - active  # of the cells for each number of bytes read
        scores, pieces = np.zeros(active.sum()), np.zeros(active.sum(), np.intp)
        states = np.zeros(len(words), self.next.dtype)
        for k, n in enumerate(active[1:].tolist(), 1):
            states = self.next[states[:n], data[starts[:n] + k - 1]]
            word, found = np.arange(n), self.longest[states]
            top, chosen = scores[rows[k] : rows[k] + n], pieces[rows[k] : rows[k] + n]
            top[:] = -inf
            while len(word):
                score = scores[rows[k - self.size[found]] + word] + self.score[found]
                better = score > top[word]
                top[word[better]], chosen[word[better]] = score[better], found[better]
                found = self.shorter[found]
                word, found = word[found > 0], found[found > 0]
        ids, last = np.zeros(len(data), np.int32), np.zeros(len(data), bool)
        word, at = np.arange(len(words)), sizes[order]
        while len(word):
            found = pieces[rows[at] + word]
            if not found.all():
                raise ValueError("a character has no piece, and the model has none for bytes")
            ids[starts[word] + at - 1], last[starts[word] + at - 1] = self.piece[found], True
            at = at - self.size[found]
            word, at = word[at > 0], at[at > 0]
        raw = ids[last].tobytes()
        cuts = [0, *(4 * np.cumsum(last)[np.cumsum(sizes) - 1]).tolist()]
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]


class PieceModel:
    """Pieces with their scores, the automaton over them, and the words encoded so far."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        numbers = range(model.vocab_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in numbers if model.is_byte(i)}
        usual = [i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.text = {i: model.id_to_piece(i).replace(SPACE, " ").encode() for i in usual} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.automaton = ahocorasick.Automaton()
        for i in usual:
            piece = model.id_to_piece(i).replace(SPACE, " ")
            self.automaton.add_word(piece, (len(piece), model.get_score(i), i))
        self.automaton.make_automaton()
        self.characters = {p for p in self.automaton if len(p) == 1}
        self.fallback = min(model.get_score(i) for i in usual) - _BYTE_PENALTY
        # Pieces hold spaces only in front, so words are encoded one by one.
        if any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in usual):
            raise ValueError("the model has pieces that reach over words")
        self.forget()

    def forget(self) -> None:
        """Frees the memory of the words encoded so far."""
        self.words: dict[str, bytes] = {}  # by the word without its first space
        self.older: dict[str, bytes] = {}
        self.cached = 0

    @cached_property
    def together(self) -> ByteAutomaton:
        """The automaton for many words; pieces whose own text is better written by others are in no best segmentation."""
        live = {piece.encode(): (score, i) for piece, (_, score, i) in self.automaton.items() if self.best(piece) == [i]}
        byte = min(self.fallback, 2 * self.fallback)  # a character's bytes never score better than its piece
        return ByteAutomaton({bytes([b]): (byte, i) for b, i in self.bytes.items()} | live)

    @cached_property
    def joined(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all pieces in a row, and by id where each starts and its size, -1 for ids without a text."""
        sizes = np.full(max(self.text) + 1, -1)
        sizes[list(self.text)] = [len(t) for t in self.text.values()]
        starts = np.zeros_like(sizes)
        starts[list(self.text)] = np.cumsum([0, *map(len, self.text.values())])[:-1]
        return np.frombuffer(b"".join(self.text.values()), np.uint8), starts, sizes

    def best(self, word: str) -> list[int]:
        """Ids of the segmentation with the highest summed score; of equal ones, that with the longest last piece."""
        if self.characters.issuperset(word):
            return self._best_of_pieces(word)
        scores, backs = [0.0], [(0, 0)]
        found = self.automaton.iter(word)
        end, value = next(found, (len(word), None))
        for at in range(len(word)):
            score, back = scores[at] + self.fallback, (1, -1)
            while end == at:
                size, own, piece = value
                if scores[at + 1 - size] + own > score:
                    score, back = scores[at + 1 - size] + own, (size, piece)
                end, value = next(found, (len(word), None))
            scores.append(score)
            backs.append(back)
        ids, at = [], len(word)
        while at:
            size, piece = backs[at]
            ids += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(word[at - 1].encode())]
            at -= size
        return ids[::-1]

    def _best_of_pieces(self, word: str) -> list[int]:
        """``best`` of a word whose characters are all pieces themselves, so that none is ever written as bytes."""
        scores = [-inf] * len(word) + [0.0]  # up to each character; the last one is that before the first
        backs: list[tuple] = [()] * len(word)
        for end, value in self.automaton.iter(word):
            score = scores[end - value[0]] + value[1]
            if score > scores[end]:
                scores[end] = score
                backs[end] = value
        ids, at = [], len(word) - 1
        while at >= 0:
            size, _, piece = backs[at]
            ids.append(piece)
            at -= size
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, with a space put before it as the model expects.

        The sign that stands for a space is written as bytes where a text has it itself.
        """
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """``encode`` of many texts, whose new words are segmented together."""
        split = [self._split(text) if text else [] for text in texts]
        if self.cached > _CACHED_BYTES:  # forgets the words that were not seen for long
            self.older, self.words, self.cached = self.words, {}, 0
        new = set().union(*split).difference(self.words)
        self._keep({word: self.older[word] for word in new if word in self.older})
        new = [word for word in new if word not in self.words]
        raw = {word: f" {word}".encode() for word in new}
        short = [word for word in new if len(raw[word]) <= _LONG]
        self._keep(dict(zip(short, self.together.best([raw[word] for word in short]))))
        if len(short) < len(new):
            self._keep({word: array("i", self.best(f" {word}")).tobytes() for word in new if len(raw[word]) > _LONG})
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]

    @staticmethod
    def _split(text: str) -> list[str]:
        """Words without their first space; further spaces belong to the word after them."""
        return _WORD.findall(f" {text}") if text[0] == " " or "  " in text else text.split(" ")

    def _keep(self, words: dict[str, bytes]) -> None:
        self.words.update(words)
        self.cached += 200 * len(words) + sum(map(len, words)) + sum(map(len, words.values()))

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode`` was given."""
        return b"".join([self.text[i] for i in ids])[1:].decode()

    def decode_all(self, lists: pa.ListArray) -> pa.Array:
        """``decode`` of many lists together; null for null."""
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        pieces, starts, own = self.joined
        sizes = own[ids]
        if (sizes < 0).any():
            raise ValueError("ids of pieces without a text")
        first = (np.cumsum(counts) - counts)[counts > 0]
        starts = starts[ids]
        starts[first] += 1  # leaves out the space before each text
        sizes[first] -= 1
        raw = []
        for lo in range(0, len(ids), _DECODED_IDS):
            part = sizes[lo : lo + _DECODED_IDS]
            moved = np.repeat(starts[lo : lo + _DECODED_IDS] - np.cumsum(part) + part, part)
            raw.append(pieces[moved + np.arange(len(moved))].tobytes())
        bounds = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(counts)))]
        texts = pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(b"".join(raw)))
        texts.validate(full=True)
        return pc.if_else(lists.is_valid(), texts, None).cast(pa.string())


@lru_cache(maxsize=1)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(model: str, text: str = "text") -> Column:
    """Piece ids of each whole text; none for a null or empty one."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _model(model)
        try:
            for texts in batches:
                for lo, hi in text_slices(texts, SMALL_SLICE):
                    ids = pieces.encode_all([text or "" for text in texts.slice(lo, hi - lo).to_pylist()])
                    bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    yield pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))
        finally:
            pieces.forget()  # Spark keeps the process for later tasks, which may need the memory

    return encode.asNondeterministic()(F.col(text))


def piece_text(model: str, ids: str = "ids") -> Column:
    """The text that each list of piece ids was made from; null for null."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            for lo in range(0, len(lists), _DECODED_ROWS):
                yield _model(model).decode_all(lists.slice(lo, _DECODED_ROWS))

    return decode.asNondeterministic()(F.col(ids))


def add_piece_ids(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with the ids of each text in a further column ``piece_ids``, or ``piece_ids_2`` and so on where that name is taken."""
    name, n = "piece_ids", 1
    while name.lower() in map(str.lower, docs.columns):
        n += 1
        name = f"piece_ids_{n}"
    return docs.select("*", piece_ids(model or default_model()).alias(name))


def report_pieces(spark: SparkSession, base: str) -> DataFrame:
    """The documents table encoded and decoded: ids, their number, and whether each text came back exactly."""
    model = default_model()
    encoded = read_table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("*", piece_ids(model).alias("ids"))
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), (piece_text(model) == F.col("text")).alias("exact"), "ids")
