"""Groups of near-equal documents by MinHash tables whose keys are pairs of half keys.

A document is its set of four-word shingles. Finding nearly all similar pairs
takes many tables, each keyed by several minhashes. Here the keys are tensored:
two collections of half keys are made, and each table joins one half of either.
So 144 tables need 24 half keys of two minhashes, 48 minhashes and not 576.
Every pair found is verified on the whole sets.

Sets of similarity 0.8 share a half key with probability 0.64, and meet in no
table only if one of the collections has no common half: once in 100,000 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm.common import join_keys, mixed, shingle_sets, stored, text_slices, whole_cells
from tablero.llm.graph import connected
from tablero.sources.tables import read_table

WORDS = 4
PERCENT = 80  # of the union that the intersection must reach

HALVES = 12  # half keys in each of the two collections
MINHASHES = 2  # in a half key

_SMALL_GROUP = 8  # sets under one key whose pairs are all listed at once
_BLOCK = 1 << 20  # shingles of a large group that one task compares with as many others

_TURNS = np.random.default_rng(12).integers(0, 2**63, (2, 2 * HALVES * MINHASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SIGNED = "doc_id long, n_shingles long, set_id long, minhashes binary"


def set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set of shingles, the same for equal sets."""
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mixed(shingles ^ np.uint64(WORDS)), out=sums[1:])
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def minhashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of 32-bit minhashes for each set; an empty set has zeros."""
    out = np.zeros((len(bounds) - 1, _TURNS.shape[1]), np.uint32)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        for i, (flip, turn) in enumerate(_TURNS.T):
            out[filled, i] = np.minimum.reduceat((shingles ^ flip) * turn, bounds[filled]) >> np.uint64(32)
    return out


def table_keys(signatures: np.ndarray) -> np.ndarray:
    """Per signature, a key for every pair of half keys, one from each collection."""
    halves = signatures.reshape(len(signatures), 2, HALVES, MINHASHES).astype(np.uint64)
    own = np.zeros(halves.shape[:3], np.uint64)
    for i in range(MINHASHES):
        own = mixed(own + halves[..., i] + np.uint64(1))
    tables = np.arange(HALVES * HALVES, dtype=np.uint64).reshape(HALVES, HALVES)
    return mixed(own[:, 0, :, None] + np.uint64(3) * own[:, 1, None, :] + tables).reshape(len(signatures), -1)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi in text_slices(batch.column(1)):
            ids, texts = (c.slice(lo, hi - lo) for c in batch.columns)
            shingles, bounds = shingle_sets(texts, WORDS)
            signatures = [row.tobytes() for row in minhashes(shingles, bounds)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(bounds)), pa.array(set_ids(shingles, bounds)), pa.array(signatures, pa.binary())],
                                             names=["doc_id", "n_shingles", "set_id", "minhashes"])


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, _TURNS.shape[1])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, len(batch), 1000):
            ids, signatures = (c.slice(lo, 1000) for c in batch.columns)
            keys = table_keys(_signatures(signatures))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(ids.to_numpy(), keys.shape[1]))],
                                             names=["key", "set_id"])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of small groups; for larger ones each set with the first, and their key."""
    for keys, sets in whole_cells(batches):
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[0]))
        sizes = np.diff(starts, append=len(keys))
        group = np.repeat(np.arange(len(starts)), sizes)
        place = np.arange(len(keys)) - starts[group]
        small = sizes[group] <= _SMALL_GROUP
        first = np.flatnonzero(~small & (place > 0))
        found = [(keys[first], sets[starts[group[first]]], sets[first])]
        for step in range(1, _SMALL_GROUP):
            later = np.flatnonzero(small & (place >= step))
            found.append((np.zeros(len(later), np.int64), sets[later - step], sets[later]))
        rows = np.unique(np.stack([np.concatenate(c) for c in zip(*found)], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], names=["key", "a", "b"])


def _own_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi in text_slices(batch.column(0)):
            shingles, bounds = shingle_sets(batch.column(0).slice(lo, hi - lo), WORDS)
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(set_ids(shingles, bounds)), lists], names=["set_id", "shingles"])


def _whole_sets(named: DataFrame, docs: DataFrame) -> DataFrame:
    """The shingles of every set in ``named``, read from the document that it names."""
    # Rows that repeat an id may have another text, so sets are named anew and once.
    texts = join_keys(docs.select("doc_id", "text"), named.select("doc_id").distinct(), "doc_id").select("text")
    return stored(texts.mapInArrow(_own_sets, "set_id long, shingles array<long>").dropDuplicates(["set_id"]), "minhash_sets")


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    pairs = stored(pairs.distinct(), "minhash_pairs")
    involved = stored(sets.join(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "set_id").select("set_id", "doc_id"), "minhash_involved")
    whole = _whole_sets(involved, docs)
    side = lambda name: whole.select(F.col("set_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    close = 100 * both >= PERCENT * (F.size("of_a") + F.size("of_b") - both)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(close).select("a", "b")


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every seeking set of a cell, one similar set of each other component in it.

    An index from shingles to the cell's sets gives the intersections with all of them at once.
    """
    for cells, seeking, ids, roots, shingles in whole_cells(batches):
        found = []
        for lo, hi in pairwise([*np.flatnonzero(np.diff(cells, prepend=~cells[0])), len(cells)]):
            cut = lo + int(np.searchsorted(seeking[lo:hi], 1))
            sizes = np.array([len(s) for s in shingles[lo:cut]], np.int64)
            values = np.concatenate([np.empty(0, np.int64), *shingles[lo:cut]])
            order = np.argsort(values)
            values, owner = values[order], np.repeat(np.arange(cut - lo), sizes)[order]
            for i in range(cut, hi):
                first, last = (np.searchsorted(values, shingles[i], side) for side in ("left", "right"))
                both = np.bincount(np.concatenate([np.empty(0, np.int64), *(owner[a:b] for a, b in zip(first, last))]), minlength=cut - lo)
                near = np.flatnonzero((100 * both >= PERCENT * (sizes + len(shingles[i]) - both)) & (roots[lo:cut] != roots[i]))
                near = near[np.unique(roots[lo:cut][near], return_index=True)[1]]
                found += [(ids[i], other) for other in ids[lo:cut][near]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[], []])], names=["a", "b"])


def _links_left(pairs: DataFrame, groups: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between components of sets that met in large groups.

    Sets outside the largest component of those that met seek among all of them.
    Both sides are dealt to blocks of bounded size, so each pair of blocks is a task's work.
    """
    met = stored(connected(pairs.where("key != 0").select("a", "b")).select(F.col("node").alias("set_id"), F.col("root").alias("met")), "minhash_met")
    own = stored(met.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").join(sets.select("set_id", "doc_id", "n_shingles"), "set_id")
                 .withColumn("root", F.coalesce("root", "set_id")), "minhash_members")
    sizes = own.groupBy("met", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("mass"))
    blocks = lambda mass: F.ceil(mass / _BLOCK).cast("int")
    split = stored(sizes.groupBy("met").agg(F.max(F.struct("n", "root", "mass")).alias("largest"), F.sum("mass").alias("mass"), F.count("*").alias("roots"))
                   .where("roots > 1").select("met", F.col("largest.root").alias("largest"), blocks(F.col("mass")).alias("blocks"),
                                              blocks(F.col("mass") - F.col("largest.mass")).alias("seeking_blocks")), "minhash_split")
    apart = stored(own.join(split, "met"), "minhash_apart")
    whole = apart.join(_whole_sets(apart, docs), "set_id")
    block = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sought = whole.withColumn("own", block("blocks")).withColumn("other", every("seeking_blocks")).withColumn("seeking", F.lit(0))
    seeking = whole.where("root != largest").withColumn("other", block("seeking_blocks")).withColumn("own", every("blocks")).withColumn("seeking", F.lit(1))
    cells = sought.unionByName(seeking).select(F.xxhash64("met", "own", "other").alias("cell"), "seeking", "set_id", "root", "shingles")
    return cells.repartition("cell").sortWithinPartitions("cell", "seeking").mapInArrow(_matches, "a long, b long")


def minhash_copies(docs: DataFrame) -> DataFrame:
    """Group of every document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents link when the intersection of their shingle sets is at
    least 80 percent of the union; ``component_id`` is the smallest id that
    links reach, and ``kept`` tells whether it is the row's own. A text with
    fewer than four words has its whole sequence as one shingle. Null, empty
    and blank texts have no shingles and link with nothing. A row without an id
    belongs to no group and is not kept. Repeated rows link like any equal
    texts. Extra columns are ignored.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(_sign, SIGNED), "minhash_signatures")
    sets = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("minhashes").alias("minhashes")), "minhash_first")
    keys = sets.select("set_id", "minhashes").mapInArrow(_keys, "key long, set_id long")
    pairs = stored(keys.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(_pairs, "key long, a long, b long"), "minhash_candidates")
    links = stored(_similar(pairs.select("a", "b"), sets, docs), "minhash_links")
    groups = stored(connected(links), "minhash_groups")

    # Large groups were compared with one set only; those that this left apart are compared by an index of their shingles.
    links = stored(links.unionByName(_links_left(pairs, groups, sets, docs)), "minhash_links")
    groups = stored(connected(links), "minhash_groups")

    named = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = stored(named.join(smallest, "root").select("set_id", "component_id"), "minhash_labels")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.select("doc_id", "n_shingles", "set_id").join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(False)).alias("kept"))


def report_minhash_copies(spark: SparkSession, base: str) -> DataFrame:
    """``minhash_copies`` of the documents table."""
    return minhash_copies(read_table(spark, base, "documents"))
