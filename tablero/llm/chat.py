"""Conversations as token ids with a loss mask, assembled from separately encoded segments.

A turn becomes ``<|role|>`` role ``<|text|>`` text ``<|end|>``, where the three
marks are reserved ids that no text can encode to. Texts that spell a mark, or
a control string of another common template, are escaped, so that decoded
training data read back without doubt.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE, TEXT, END = 50256, 50257, 50258
MARKS = {ROLE: "<|role|>", TEXT: "<|text|>", END: "<|end|>"}

# Split pattern of the public vocabulary's pre-tokenizer.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# First character and rest of the control strings: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
# A backslash between the two breaks the string; each escape adds one, each unescape takes one away.
_REST = r"(?=\||/?s>|</?SYS>>|/?INST\])"
_CONTROL = re.compile(rf"([<\[])(\\*){_REST}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_REST}")


def escape(text: str) -> str:
    """The text without any control string; ``unescape`` gives the text back."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@lru_cache(maxsize=1)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _turn_ids(vocabulary: str) -> Column:
    @F.arrow_udf("struct<ids: array<int>, role_tokens: int, text_tokens: int>")
    def ids(roles: pa.Array, texts: pa.Array) -> pa.Array:
        encode, out = _encoding(vocabulary).encode_ordinary, []
        for role, text in zip(roles.to_pylist(), texts.to_pylist()):
            r, t = encode(escape(role or "")), encode(escape(text or ""))
            out.append({"ids": [ROLE, *r, TEXT, *t, END], "role_tokens": len(r), "text_tokens": len(t)})
        return pa.array(out, pa.struct({"ids": pa.list_(pa.int32()), "role_tokens": pa.int32(), "text_tokens": pa.int32()}))

    return ids.asNondeterministic()(F.col("role"), F.col("text"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant", vocabulary: str | None = None) -> DataFrame:
    """One row per turn: ``conv_id``, ``start``, ``ids``, ``loss_start``, ``loss_stop``.

    The ids of a conversation's rows in the order of ``start``, put together,
    are its training sequence; positions count tokens from its first one. The
    loss covers positions from ``loss_start`` to before ``loss_stop``: the
    texts of ``learned_role``. Rows are ordered by turn, equal turns by role
    and text. Null roles and texts count as empty, rows without a conversation
    form one of their own, and extra columns are ignored.
    """
    rows = turns.select("conv_id", "turn", "role", "text", _turn_ids(vocabulary or default_vocabulary()).alias("own"))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.size("own.ids")).over(before), F.lit(0)).alias("start")
    first = F.col("start") + F.col("own.role_tokens") + 2
    learned = F.when(F.col("role") == learned_role, F.col("own.text_tokens")).otherwise(0)
    return (rows.select("conv_id", "role", "own", start)
            .select("conv_id", "start", "own.ids", first.alias("loss_start"), (first + learned).alias("loss_stop")))


def _read_turns(vocabulary: str) -> Column:
    kind = pa.struct({"role": pa.string(), "text": pa.string(), "learned": pa.string(), "formatted_chars": pa.int64()})

    @F.arrow_udf("struct<role: string, text: string, learned: string, formatted_chars: long>")
    def read(ids: pa.Array, loss_from: pa.Array, loss_to: pa.Array) -> pa.Array:
        decode, out = _encoding(vocabulary).decode, []
        for own, lo, hi in zip(ids.to_pylist(), loss_from.to_pylist(), loss_to.to_pylist()):
            middle = own.index(TEXT)
            role, text = decode(own[1:middle]), decode(own[middle + 1 : -1])
            chars = len(role) + len(text) + sum(map(len, MARKS.values()))
            out.append({"role": unescape(role), "text": unescape(text), "learned": unescape(decode(own[lo:hi])), "formatted_chars": chars})
        return pa.array(out, kind)

    return read.asNondeterministic()(F.col("ids"), F.col("loss_start") - F.col("start"), F.col("loss_stop") - F.col("start"))


def read_conversations(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The turns that ``format_conversations`` wrote: ``conv_id``, ``start``, ``role``, ``text``, ``learned``, ``formatted_chars``.

    ``learned`` is the text under the loss mask.
    """
    return formatted.select("conv_id", "start", _read_turns(vocabulary or default_vocabulary()).alias("own")).select("conv_id", "start", "own.*")


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of equal ``conv_id``; only the running hashes are held."""
    done, conv, state = [], None, None

    def ended():
        return (conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])

    for batch in batches:
        for conv_id, role, text, learned, chars in zip(*(c.to_pylist() for c in batch.columns)):
            if state is None or conv_id != conv:
                if state:
                    done.append(ended())
                conv, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += chars
    if state:
        done.append(ended())
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = zip(*done) if done else [[]] * 6
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in DIGESTS.split(", ")])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: turns, hash of all turns, learned characters and their hash, formatted characters.

    A SHA-256 needs a conversation's texts in order, so each one streams
    through a single task, which holds only the running hashes.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "start")
    return ordered.select("conv_id", "role", "text", "learned", "formatted_chars").mapInArrow(_digest, DIGESTS)
