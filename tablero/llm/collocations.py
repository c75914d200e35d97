"""Phrases whose words occur together far more often than apart, for each language.

The first pass finds which word sequences may be frequent. Their fingerprints
are dealt to hash partitions, and each partition keeps a Misra-Gries summary:
counters for more sequences than its mass divided by the threshold, all
lowered whenever there are too many. So memory stays bounded, and every
sequence that reaches the threshold keeps a counter. The second pass counts
those that remain exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.llm.common import hashed_words, mixed, stored, text_bytes, text_slices, word_spans
from tablero.sources.tables import read_table

LONGEST = 4  # words in a phrase
THRESHOLD = 30  # occurrences that make a phrase a candidate
CONTAINED = 80  # percent of a phrase's occurrences inside a longer one that make it part of that one
BEST = 2000  # phrases reported for each language

_COUNTERS = 1 << 20  # the most that one summary should need; more text means more hash partitions
_BITS = 28  # of the map that marks possibly frequent sequences: 32 MB, sent to every executor

# Marks that part words, and those among them that no phrase reaches over.
_BREAKS = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
_SEPARATORS = _BREAKS | np.isin(np.arange(256), [*b" \t"])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_TURN = np.uint64(0xA24BAED4963EE407)


class Phrases:
    """All word sequences of some texts that lie within a piece, by hash; ``seeds`` keeps the languages apart."""

    def __init__(self, texts: pa.Array, seeds: np.ndarray):
        raw, bounds = text_bytes(texts)
        self.raw = raw
        self.starts, self.ends = word_spans(raw, bounds, _SEPARATORS)
        self.words, at = hashed_words(texts, _SEPARATORS)
        self.text = np.repeat(np.arange(len(texts)), np.diff(at))
        self.seeds = seeds.view(np.uint64)
        self.piece = np.cumsum(_BREAKS[raw], dtype=np.int32)[self.starts] + self.text

    def keys(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the first word of every sequence and a 64-bit key of it."""
        rolled = np.zeros(len(self.words), np.uint64)
        for size in range(1, LONGEST + 1):
            n = max(0, len(self.words) - size + 1)
            rolled = rolled[:n] * _TURN + self.words[size - 1 :]
            first = np.flatnonzero(self.piece[:n] == self.piece[size - 1 :])
            yield size, first, mixed(rolled[first] + self.seeds[self.text[first]] * np.uint64(2 * size + 1))

    def spelled(self, first: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """The sequences as text: lower-case words with one space between."""
        lengths = self.ends - self.starts + 1
        clean = _LOWER[np.append(self.raw, 32)[_runs(self.starts, lengths)]]
        places = np.concatenate([[0], np.cumsum(lengths)])
        clean[places[1:] - 1] = 32
        lengths = places[first + sizes] - 1 - places[first]
        chars = clean[_runs(places[first], lengths)]
        bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(chars)).cast(pa.string())


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of several runs, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _dealt(keys: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash partition and 32-bit fingerprint of each key; ascending keys have ascending partitions."""
    return ((keys >> np.uint64(32)) * np.uint64(partitions)) >> np.uint64(32), keys.astype(np.uint32)


class Summary:
    """Misra-Gries counters of one hash partition; summaries of parts merge into one of the whole."""

    def __init__(self, mass: int, threshold: int):
        self.capacity = mass // threshold + 1
        self.threshold = threshold
        self.prints, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.lowered = 0  # by how much at most a count is too low
        self.held: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, prints: np.ndarray, counts: np.ndarray) -> None:
        self.held.append((prints, counts))
        self.waiting += len(prints)
        if self.waiting > max(self.capacity, 1 << 19):
            self.merge()

    def merge(self) -> None:
        prints, counts = (np.concatenate(c) for c in zip((self.prints, self.counts), *self.held))
        self.held, self.waiting = [], 0
        order = np.argsort(prints, kind="stable")
        prints, counts = prints[order], counts[order]
        first = np.flatnonzero(np.diff(prints, prepend=~prints[:1]))
        prints, counts = prints[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(prints) > self.capacity:
            least = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            prints, counts = prints[counts > least], counts[counts > least] - least
            self.lowered += int(least)
        self.prints, self.counts = prints, counts

    def frequent(self) -> np.ndarray:
        """Fingerprints that may have reached the threshold, and all that did."""
        self.merge()
        return self.prints[self.counts + self.lowered >= self.threshold]


def _send(partitions: int):
    """Fingerprints and counts for each hash partition, after a row that only tells their mass."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_slices(batch.column(1)):
                seeds, texts = (c.slice(lo, hi - lo) for c in batch.columns)
                keys = np.concatenate([k for _, _, k in Phrases(texts, seeds.to_numpy()).keys()])
                keys, counts = np.unique(keys, return_counts=True)
                parts, prints = _dealt(keys, partitions)
                cuts = np.searchsorted(parts, np.arange(partitions + 1, dtype=np.uint64))
                rows = []
                for part in np.flatnonzero(np.diff(cuts)):
                    own, n = prints[cuts[part] : cuts[part + 1]], counts[cuts[part] : cuts[part + 1]]
                    several = n > 1  # come first, as only they need a count
                    rows += [(part, int(n.sum()), None, None),
                             (part, None, np.concatenate([own[several], own[~several]]).tobytes(), n[several].astype(np.uint32).tobytes())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, [pa.int32(), pa.int64(), pa.binary(), pa.binary()])],
                                                 names=["part", "mass", "prints", "counts"])

    return send


def _places(parts: np.ndarray | int, prints: np.ndarray, bits: int) -> np.ndarray:
    """Where a fingerprint is marked in the map."""
    return mixed(prints.astype(np.uint64) + np.asarray(parts).astype(np.uint64) * _TURN) >> np.uint64(64 - bits)


def _summarise(threshold: int, bits: int):
    """Map places of the sequences that each hash partition finds frequent; its mass rows come first."""
    def places(part: int, summary: Summary) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(_places(part, summary.frequent(), bits).astype(np.int64))], names=["place"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None
        for batch in batches:
            for own, n, prints, counts in zip(*batch.columns):
                if own.as_py() != part:
                    if summary:
                        yield places(part, summary)
                    part, mass, summary = own.as_py(), 0, None
                if n.is_valid:
                    mass += n.as_py()
                    continue
                summary = summary or Summary(mass, threshold)
                several, prints = np.frombuffer(counts.as_buffer(), np.uint32), np.frombuffer(prints.as_buffer(), np.uint32)
                summary.add(prints.copy(), np.concatenate([several.astype(np.int64), np.ones(len(prints) - len(several), np.int64)]))
        if summary:
            yield places(part, summary)

    return summarise


def _count(partitions: int, bits: int, marks):
    """Counts of the marked sequences of each slice of texts; a row without phrase counts all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = marks.value
        for batch in batches:
            for lo, hi in text_slices(batch.column(1)):
                seeds, texts, langs = (c.slice(lo, hi - lo) for c in batch.columns)
                phrases = Phrases(texts, seeds.to_numpy())
                found = []
                for size, first, keys in phrases.keys():
                    at = _places(*_dealt(keys, partitions), bits)
                    near = np.flatnonzero(marked[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1))
                    _, one, n = np.unique(keys[near], return_index=True, return_counts=True)
                    found.append((first[near[one]], np.full(len(one), size), n))
                first, sizes, n = (np.concatenate(c) for c in zip(*found))
                yield _counted(langs.take(pa.array(phrases.text[first])), phrases.spelled(first, sizes), n)
                yield _counted(langs, pa.nulls(len(langs), pa.string()), np.bincount(phrases.text, minlength=len(langs)))

    return count


def _counted(langs: pa.Array, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([langs, phrases, pa.array(n.astype(np.int64))], names=["lang", "phrase", "a"])


def frequent_phrases(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``lang``, ``phrase``, ``a``: exact counts of all sequences of 1 to 4 words that occur ``threshold`` times.

    A row without phrase has the number of all words of its language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").select(F.xxhash64("lang").alias("seed"), "text", "lang")
    # A word takes two characters or more with what parts it, which bounds the sequences.
    most = LONGEST * (texts.agg(F.sum(F.length("text") + 1)).first()[0] or 0) // 2
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(most / (threshold * _COUNTERS)))
    sent = texts.select("seed", "text").mapInArrow(_send(partitions), "part int, mass long, prints binary, counts binary")
    places = sent.repartition("part").sortWithinPartitions("part", F.col("mass").isNull()).mapInArrow(_summarise(threshold, _BITS), "place long")
    words = places.groupBy((F.col("place") / 64).cast("long").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toArrow()
    marked = np.zeros(1 << _BITS - 6, np.uint64)
    marked[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    counts = texts.mapInArrow(_count(partitions, _BITS, spark.sparkContext.broadcast(marked)), "lang string, phrase string, a long")
    return counts.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where(F.col("phrase").isNull() | (F.col("a") >= threshold))


def collocations(docs: DataFrame, threshold: int = THRESHOLD, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase of 2 to 4 words that occurs ``a`` times is cut where its parts,
    which occur ``l`` and ``r`` times, speak least for it; its score is two
    million times ``a / (l + r)``. ``n`` is the number of words. A phrase that mostly
    occurs inside a longer one is left out. A null language counts as ``und``,
    a null text as empty. Repeated rows count again. Languages without frequent
    phrases have no rows.
    """
    found = stored(frequent_phrases(docs, threshold), "phrase_counts")
    counts = found.where("phrase is not null")
    phrases = counts.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")
    joined = lambda start, size: f"array_join(slice(words, {start}, {size}), ' ')"
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).select(
        "lang", "phrase", "a", "k", F.expr(joined("1", "k")).alias("first"), F.expr(joined("k + 1", "size(words)")).alias("rest"))
    side = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))
    # Decimals, as the product passes 64 bits on very large corpora.
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    lowest = (cuts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    inner = F.expr(f"flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> {joined('i', 'm')})))")
    longer = phrases.where("size(words) > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    apart = lowest.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {CONTAINED} * a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = apart.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    totals = found.where("phrase is null").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def report_collocations(spark: SparkSession, base: str) -> DataFrame:
    """``collocations`` of the documents table."""
    return collocations(read_table(spark, base, "documents"))
