"""Helpers shared by the corpus jobs: stored tables, joins against id lists and vectorised word hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.session import run_dir

# A list of keys is sent to every executor only when it has at most this many
# rows (8 to 40 bytes each); a longer one takes part in a shuffled join.
BROADCAST_ROWS = 2_000_000

BATCH_ROWS = 2_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Marks the bytes that part words: blank and the control characters tab to return.
BLANKS = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_BLOCK = 1 << 18  # bytes hashed at a time, which bounds the temporary arrays (eight bytes for each)
_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[65:91] = _LETTERS[97:123]  # A-Z count as a-z
_POWERS: dict[str, np.ndarray] = {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` written to a fresh table in the shared folder and read back.

    This cuts the lineage: what follows survives the loss of executors, and
    several readers share one computation. The schema is kept, so an empty
    table reads back as an empty table.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_batches(folder: str, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """A table in the shared folder, read inside a task in small pieces, so that it never passes through the driver."""
    store, path = fs.FileSystem.from_uri(folder)
    for file in store.get_file_info(fs.FileSelector(path)):
        if file.path.endswith(".parquet"):
            with store.open_input_file(file.path) as data:
                yield from pq.ParquetFile(data).iter_batches(1 << 16, columns=columns, use_threads=False)


def in_small_batches(spark: SparkSession) -> None:
    """Has the session hand Python at most ``BATCH_ROWS`` rows at a time.

    Spark's own 10,000 are meant for short cells. So many whole texts fill
    buffers on both sides that the processes then keep. A smaller setting stays.
    """
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)


def join_keys(df: DataFrame, keys: DataFrame, on, how: str = "left_semi") -> DataFrame:
    """``df`` joined with a stored list of keys, broadcast only when the list is proven short."""
    short = keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return df.join(F.broadcast(keys) if short else keys, on, how)


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """The columns of sorted batches, cut so that no cell is split."""
    rest = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if rest:
            columns = [np.concatenate(c) for c in zip(rest, columns)]
        if len(columns[0]):
            last = int(np.searchsorted(columns[0], columns[0][-1]))
            if last:
                yield [c[:last] for c in columns]
            rest = [c[last:] for c in columns]
    if rest:
        yield rest


SMALL_SLICE = 1 << 19  # bytes of text at a time where much is made of every byte


def text_slices(texts: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges with at most about ``size`` bytes of text each, so that what is made of them stays small.

    A longer text has a range of its own.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    lo, before = 0, 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(ends, before + size, "right")))
        yield lo, hi
        lo, before = hi, int(ends[hi - 1])


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the n + 1 bounds between them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, bounds - bounds[0]


def word_spans(raw: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; ``separators`` marks the 256 byte values that part words."""
    inside = ~separators[raw]
    first = np.zeros(len(raw) + 1, bool)
    first[bounds] = True
    before, after = np.ones(len(raw), bool), np.ones(len(raw), bool)
    before[1:] = ~inside[:-1] | first[1:-1]
    after[:-1] = ~inside[1:] | first[1:-1]
    return np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1


def hashed_words(texts: pa.Array, separators: np.ndarray = BLANKS, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """A 64-bit hash of every word (A-Z as a-z) and the n + 1 bounds of the texts among them.

    For each size in ``stems`` follows one more array: hashes of the words' first so many bytes, or of the whole word.

    The hash is a polynomial of the word's bytes, read off running sums over
    the bytes, so the cost is a few array operations however many words there are.
    """
    raw, bounds = text_bytes(texts)
    starts, ends = word_spans(raw, bounds, separators)
    out = np.empty((1 + len(stems), len(starts)), np.uint64)
    at = 0
    while at < len(starts):
        lo = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, lo + _BLOCK, "right")))
        up, down = _powers(int(ends[to - 1] - lo))
        sums = np.zeros(ends[to - 1] - lo + 1, np.uint64)
        np.cumsum(_LETTERS[raw[lo : ends[to - 1]]] * up[: len(sums) - 1], out=sums[1:])
        s = starts[at:to] - lo
        e = ends[at:to] - lo
        for own, last in zip(out, [e, *(np.minimum(e, s + size) for size in stems)]):
            own[at:to] = mixed((sums[last] - sums[s]) * down[s])
        at = to
    return out[0], np.searchsorted(starts, bounds), *out[1:]



# Marks all ASCII characters but letters and digits.
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def held_out(part: int, parts: int):
    """Whether a row's id falls in the part of ``parts`` that no model learns from; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def sampled(df: DataFrame, rows: int, by: str | None = None) -> DataFrame:
    """About ``rows`` rows of a larger table, and all of a smaller one, chosen by a hash of the id.

    With ``by``, that holds for the rows of each value. It must be a column of few distinct values, like
    languages: their sizes are sent to all tasks, so that no text moves.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 11) / F.lit(float(1 << 53))
    if by is None:
        return df.where(place < rows / max(1, df.count()))
    sizes = df.groupBy(by).agg(F.count("*").alias("_rows"))
    return df.join(F.broadcast(sizes), by).where(place < rows / F.col("_rows")).drop("_rows")


_TURN = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed word shingles of every text, text after text, and the n + 1 bounds between them.

    A text with fewer words than a shingle, but at least one, has its whole
    sequence as the only one; a text without words has none.
    """
    words, bounds = hashed_words(texts)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for j in range(width):
        rolled = rolled * _TURN + words[j : j + len(rolled)]
    rolled = mixed(rolled)
    sets = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if hi - lo >= width:
            sets.append(np.unique(rolled[lo : hi - width + 1]))
        elif hi > lo:
            whole = np.bitwise_xor.reduce(_powers(width)[0][: hi - lo] * words[lo:hi], keepdims=True)
            sets.append(mixed(whole + np.uint64(hi - lo)))
        else:
            sets.append(np.empty(0, np.uint64))
    return np.concatenate(sets or [np.empty(0, np.uint64)]), np.cumsum([0, *map(len, sets)])
