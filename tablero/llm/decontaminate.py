"""Passages of benchmark items in documents, found by one Aho-Corasick automaton.

The windows of all questions and answers form one automaton. Each text is
normalised and scanned once; the words it hits are mapped back to character
offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm.common import SMALL_SLICE, stored, text_bytes, text_slices, word_spans
from tablero.sources.tables import read_table

WINDOW = 13  # words
LEAST_SHARE = 0.05  # of a document's words, from which it counts as contaminated

# An automaton holds windows of at most this many characters (about 50 bytes
# each); a larger benchmark is cut into several that scan one after another.
AUTOMATON_CHARS = 4_000_000

# Letters (A-Z as a-z), digits and all non-ASCII bytes make words; the rest parts them.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_PARTS = np.frombuffer(_FOLD, np.uint8) == 32

FOUND = "n_words: long, n_hit: long, item_ids: array<string>, spans: array<struct<start: long, stop: long>>"


def _padded(text: str) -> tuple[str, int]:
    """The words of a text with one space around each, and their number."""
    words = text.encode("utf-8", "replace").translate(_FOLD).split()
    return (b" " + b" ".join(words) + b" ").decode("latin-1"), len(words)


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every distinct window of the items with the ids it belongs to.

    An item with fewer words than a window, but at least one, is one window.
    Null texts have none; an item without an id is found but not listed.
    """
    words = F.filter(F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i, window), " "))).alias("window"))
            .groupBy("window").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))


@lru_cache(maxsize=1)
def _automaton(windows: Broadcast) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for window, ids in windows.value:
        padded, n = _padded(window)
        found.add_word(padded, (n, ids))
    found.make_automaton()
    return found


def _hits(padded: str, found: ahocorasick.Automaton) -> list[tuple[int, int, list[str]]]:
    """Every occurrence of a window: its last character, its words and its items."""
    return [(end, *hit) for end, hit in found.iter(padded)] if len(found) else []


def _summary(text: str, hits: list[tuple[int, int, list[str]]]) -> dict:
    """Hit words as a count and as character spans of the original text."""
    padded, n = _padded(text)
    if not hits:
        return {"n_words": n, "n_hit": 0, "item_ids": [], "spans": []}
    spaces = np.flatnonzero(np.frombuffer(padded.encode("latin-1"), np.uint8) == 32)
    stops = np.searchsorted(spaces, [end for end, _, _ in hits])
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, stops, -1)
    np.add.at(edges, stops - [k for _, k, _ in hits], 1)
    hit = np.cumsum(edges)[:n] > 0
    turns = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
    raw, bounds = text_bytes(pa.array([text]))
    starts, ends = word_spans(raw, bounds, _PARTS)
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return {"n_words": n, "n_hit": int(hit.sum()), "item_ids": sorted({i for _, _, ids in hits for i in ids}),
            "spans": [{"start": int(chars[starts[a]]), "stop": int(chars[ends[b - 1]])} for a, b in zip(turns[::2], turns[1::2])]}


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``row`` (the document as a struct) and ``found`` for every document.

    ``found`` holds the words of the text, the words inside any window of an
    item, the ids of those items, and the hit passages as character spans of
    the original text. A null or empty text has no words and no hits.
    """
    windows = stored(item_windows(items, window), "item_windows")
    chars = windows.agg(F.coalesce(F.sum(F.length("window")), F.lit(0))).first()[0]
    n = chars // AUTOMATON_CHARS + 1
    part = F.pmod(F.xxhash64("window"), F.lit(n))
    send = docs.sparkSession.sparkContext.broadcast
    blocks = [send([tuple(r) for r in windows.where(part == i).collect()]) for i in range(n)]
    kind = pa.struct({"n_words": pa.int64(), "n_hit": pa.int64(), "item_ids": pa.list_(pa.string()),
                      "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))})

    @F.arrow_udf(f"struct<{FOUND}>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            hits = [[] for _ in range(len(batch))]
            for block in blocks:
                found = _automaton(block)
                for text, own in zip(batch, hits):
                    own.extend(_hits(_padded(text.as_py() or "")[0], found))
            for lo, hi in text_slices(batch, SMALL_SLICE):
                texts = [t or "" for t in batch.slice(lo, hi - lo).to_pylist()]
                yield pa.array(map(_summary, texts, hits[lo:hi]), kind)

    return docs.select(F.struct("*").alias("row"), find.asNondeterministic()(F.col("text")).alias("found"))


def contaminated(found: str = "found", least_share: float = LEAST_SHARE) -> Column:
    """Whether hit words make up at least this share of a text's words."""
    hit, words = F.col(f"{found}.n_hit"), F.col(f"{found}.n_words")
    return (hit > 0) & (hit >= F.ceil(words * F.lit(str(least_share)).cast("decimal(9,6)")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold benchmark passages, all columns kept."""
    return find_passages(docs, items).where(~contaminated()).select("row.*")


def report_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark words and items in every document of the documents table."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    items = F.col("found.item_ids")
    return find_passages(docs, read_table(spark, base, "benchmark")).select(
        "row.doc_id", "found.n_words", "found.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "found.spans")
