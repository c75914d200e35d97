"""Exact copies, found by exchanging compressed fingerprints instead of texts.

Every partition sorts the short fingerprints of its texts and sends them,
Golomb-coded, to the owner of their value range. The owner answers with one
bit per fingerprint: seen elsewhere or not. Only texts whose bit is set are
shuffled whole, and compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm.common import join_keys, stored
from tablero.sources.tables import read_table

OWNED = 1 << 20  # fingerprints that one owner is meant to hold
SPARE_BITS = 12  # bits beyond log2(texts); one different text in 4,096 is suspected without cause

LISTS = "sender int, owner long, n int, low_bits int, quotients binary, remainders binary, again binary"


def normalised(text: str = "text"):
    """The text with each run of blanks as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def golomb_encode(values: np.ndarray, low_bits: int) -> tuple[bytes, bytes]:
    """Golomb-Rice code of ascending distinct numbers: unary quotients and packed remainders of their gaps."""
    gaps = np.diff(values, prepend=0)
    quotients = gaps >> low_bits
    ones = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    ones[np.cumsum(quotients + 1) - 1] = 1
    remainders = (gaps[:, None] >> np.arange(low_bits)) & 1
    return np.packbits(ones).tobytes(), np.packbits(remainders.astype(np.uint8)).tobytes()


def golomb_decode(n: int, low_bits: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The numbers that ``golomb_encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    high = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=n * low_bits).reshape(n, low_bits)
    return np.cumsum((high << low_bits) + bits.astype(np.int64) @ (1 << np.arange(low_bits, dtype=np.int64)))


def _send(owner_shift: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b.column(0).to_numpy(zero_copy_only=False) for b in batches]
        values, counts = np.unique(np.concatenate(parts or [np.empty(0, np.int64)]), return_counts=True)
        owners = values >> owner_shift
        cuts = np.flatnonzero(np.diff(owners, prepend=-1, append=-1)) if len(owners) else [0]
        rows = []
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            own = values[lo:hi] - (owners[lo] << owner_shift)
            low_bits = max(0, int(log2(max(1, int(own[-1]) // len(own)))))
            rows.append((TaskContext.get().partitionId(), int(owners[lo]), len(own), low_bits,
                         *golomb_encode(own, low_bits), np.packbits(counts[lo:hi] > 1).tobytes()))
        types = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        names = [c.split()[0] for c in LISTS.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], names=names)

    return send


def _answer(lists: pd.DataFrame) -> pd.DataFrame:
    """For one owner: a bitmap per sender of the fingerprints that occur more than once over all senders."""
    own = [golomb_decode(r.n, r.low_bits, r.quotients, r.remainders) for r in lists.itertuples()]
    twice = [np.unpackbits(np.frombuffer(r.again, np.uint8), count=r.n).astype(bool) for r in lists.itertuples()]
    values, counts = np.unique(np.concatenate(own), return_counts=True)
    repeated = np.union1d(values[counts > 1], np.concatenate([v[t] for v, t in zip(own, twice)]))
    return pd.DataFrame({"sender": lists["sender"], "owner": lists["owner"],
                         "bitmap": [np.packbits(np.isin(v, repeated)).tobytes() for v in own]})


def _read_answers(owner_shift: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                marked = np.unpackbits(np.frombuffer(r["bitmap"], np.uint8), count=r["n"]).astype(bool)
                own = golomb_decode(r["n"], r["low_bits"], r["quotients"], r["remainders"])[marked]
                yield pa.RecordBatch.from_arrays([pa.array(own + (r["owner"] << owner_shift), pa.int64())], names=["mark"])

    return read


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group of every document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when their ``normalised`` forms are; a null text is an
    empty one, and all empty texts are copies of each other. The smallest
    non-null id of a group stays. A row without an id stays only when no row
    of its group has one; rows repeated with id and text all count as kept.
    Extra columns are ignored, an empty table gives an empty result.
    """
    texts = docs.select("doc_id", normalised().alias("words"))
    prints = stored(texts.select("doc_id", F.sha2("words", 256).alias("text_sha256"), F.xxhash64("words").alias("mark")), "fingerprints")
    n = prints.count()
    bits = min(62, ceil(log2(n + 1)) + SPARE_BITS)
    owner_shift = bits - ceil(log2(n / OWNED)) if n > OWNED else bits
    mark = F.shiftrightunsigned("mark", 64 - bits).alias("mark")

    lists = stored(prints.select(mark).mapInArrow(_send(owner_shift), LISTS), "fingerprint_lists")
    answers = lists.groupBy("owner").applyInPandas(_answer, "sender int, owner long, bitmap binary")
    suspects = stored(lists.join(answers, ["sender", "owner"]).mapInArrow(_read_answers(owner_shift), "mark long").distinct(), "suspect_marks")

    suspected = join_keys(texts.select("doc_id", "words", F.shiftrightunsigned(F.xxhash64("words"), 64 - bits).alias("mark")), suspects, "mark")
    groups = stored(
        suspected.groupBy("words").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1").select(F.sha2("words", 256).alias("text_sha256"), "keep_id", "group_size"), "copy_groups")
    found = join_keys(prints, groups, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Rows that repeat both id and text leave one of them.
    """
    key = F.concat_ws(" ", "doc_id", "text_sha256")
    groups = stored(exact_copies(docs).where("group_size > 1").select(key.alias("key"), "kept"), "copies")
    repeated = stored(groups.where("kept").groupBy("key").count().where("count > 1").select("key"), "repeated_rows")
    dropped = stored(groups.where("not kept").select("key").distinct(), "copies_to_drop")

    rows = docs.select(F.struct("*").alias("row"), F.concat_ws(" ", "doc_id", F.sha2(normalised(), 256)).alias("key"))
    once = join_keys(rows, repeated, "key").dropDuplicates(["key"])
    out = join_keys(join_keys(rows, dropped, "key", "left_anti"), repeated, "key", "left_anti")
    return out.unionByName(once).select("row.*")


def report_exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """``exact_copies`` of the documents table."""
    return exact_copies(read_table(spark, base, "documents"))
