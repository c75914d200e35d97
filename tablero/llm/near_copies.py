"""Groups of near-equal documents by a join of parity sketches.

A document is its set of five-word shingles. Its sketch deals the shingles to
cells and XORs their hashes in each cell, so two sketches differ in at most as
many cells as the sets differ in shingles. Sets of Jaccard similarity 0.8
differ in at most a ninth of their summed sizes; with more cells than that,
some cells must be equal. Equal cells are joined within bands of similar size,
and every pair found is verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm.common import SMALL_SLICE, join_keys, mixed, shingle_sets, stored, text_slices, whole_cells
from tablero.llm.graph import connected
from tablero.sources.tables import read_table

WORDS = 5
PERCENT = 80  # of the union that the intersection must reach

SKETCHES = "doc_id long, n_shingles long, set_id long, cells array<long>, bits binary"

_GROWTH = 1.6  # of sizes from one band to the next
_SPARE = 0.5  # cells beyond the necessary ones, as a share; that many common cells need no comparison
_SMALL_GROUP = 8  # sets under one cell whose pairs are all listed at once
_COMMON_ROWS = 500_000  # bound of the list of common shingles (8 bytes each)
_COMMON_DOCS = 100  # documents that make a shingle common


def size_bands(most: int) -> np.ndarray:
    """Lower bounds of the size bands up to the second one above ``most``; a band is the same for every ``most``."""
    bounds = [1, 2]
    while bounds[-2] <= most:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * _GROWTH)))
    return np.array(bounds, np.int64)


def cell_keys(shingles: np.ndarray, bounds: np.ndarray, common: np.ndarray, up: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sketch cells to join on, and the set that each belongs to.

    ``up`` is 0 for the size band of each set and 1 for the next one, which
    only sets with possible partners there take part in. If sets of P cells
    differ in at most D, they share P - D of them; so among the first D + 1
    cells of either, in any common order, one is shared. Cells with many
    uncommon shingles come first.
    """
    sizes = np.diff(bounds)
    bands = size_bands(int(sizes.max(initial=0)))
    band = np.searchsorted(bands, sizes, "right") - 1 + up
    largest = sizes * 100 // PERCENT
    joins = (sizes > 0) & (largest >= bands[np.maximum(band, 0)])
    top = bands[band + 1] - 1
    share = lambda total: total * (100 - PERCENT) // (100 + PERCENT)
    cells = np.where(joins, share(2 * top) + np.ceil(_SPARE * share(2 * top)).astype(np.int64) + 1, 0)
    needed = share(sizes + np.minimum(top, largest)) + 1

    at = np.concatenate([[0], np.cumsum(cells)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = joins[owner]
    owner, own = owner[inside], shingles[inside]
    cell = at[owner] + (own % cells[owner].astype(np.uint64)).astype(np.int64)
    order = np.argsort(cell, kind="stable")
    cell, own = cell[order], own[order]
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    parity, uncommon = np.zeros(at[-1], np.uint64), np.zeros(at[-1], np.int64)
    if len(first):
        where = np.minimum(np.searchsorted(common, own), len(common) - 1)
        parity[cell[first]] = np.bitwise_xor.reduceat(mixed(own + np.uint64(1)), first)
        uncommon[cell[first]] = np.add.reduceat((common[where] != own).astype(np.int64), first)

    owner = np.repeat(np.arange(len(sizes)), cells)
    place = (band[owner] << 40) + np.arange(at[-1]) - at[owner]
    keys = mixed(parity ^ mixed(place.astype(np.uint64)))
    order = np.lexsort((keys, -uncommon, owner))
    taken = np.arange(at[-1]) - at[owner] < needed[owner]
    return keys[order][taken], owner[taken]


def _slices(batches: Iterator[pa.RecordBatch], size: int = SMALL_SLICE) -> Iterator[pa.RecordBatch]:
    """Parts of the batches, whose last column is the text, with at most about ``size`` bytes of it each."""
    return (batch.slice(lo, hi - lo) for batch in batches for lo, hi in text_slices(batch.columns[-1], size))


def parity_bits(shingles: np.ndarray) -> bytes:
    """A bit sketch of at least two bits a shingle, each shingle flipping one."""
    size = 1 << max(6, int(2 * len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (size - 1), minlength=size) & 1).tobytes()


def _near_sketches(own: int, start: int, sizes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Which sets from ``start`` on may be similar, closest first: differing bits are at most the differing shingles."""
    low, high = np.minimum(sizes[start:], sizes[own]), np.maximum(sizes[start:], sizes[own])
    differing = np.bitwise_count(sketches[start:] ^ sketches[own]).sum(1, dtype=np.int64)
    near = np.flatnonzero((100 * low >= PERCENT * high) & ((100 + PERCENT) * differing <= (100 - PERCENT) * (low + high)))
    return start + near[np.argsort(differing[near], kind="stable")]


def _folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches XOR-folded to the length of the shortest."""
    width = min(map(len, sketches)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width), 0) for s in sketches])


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several documents of a slice share, with their count; larger slices find more of them."""
    for part in _slices(batches, 4 * SMALL_SLICE):
        values, counts = np.unique(shingle_sets(part.column(0), WORDS)[0], return_counts=True)
        several = counts > 2
        yield pa.RecordBatch.from_arrays([pa.array(values[several].view(np.int64)), pa.array(counts[several])], names=["shingle", "n"])


def _sketch(common: np.ndarray):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in _slices(batches):
            shingles, bounds = shingle_sets(part.column(1), WORDS)
            sizes = np.diff(bounds)
            sums = np.concatenate([[0], np.cumsum(mixed(shingles ^ np.uint64(WORDS)), dtype=np.uint64)]).astype(np.uint64)
            ids = mixed(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)).view(np.int64)
            new = np.zeros(len(ids), bool)
            new[np.unique(ids, return_index=True)[1]] = True
            new &= ~np.isin(ids, np.fromiter(seen, np.int64, len(seen))) & (sizes > 0)
            if len(seen) < 1_000_000:
                seen.update(ids[new].tolist())
            own = np.concatenate([[0], np.cumsum(sizes * new)])
            new_shingles = shingles[np.repeat(new, sizes)]
            found = [cell_keys(new_shingles, own, common, up) for up in (0, 1)]
            owner = np.concatenate([o for _, o in found])
            order = np.argsort(owner, kind="stable")
            ends = np.searchsorted(owner[order], np.arange(len(ids) + 1)).astype(np.int32)
            keys = pa.array(np.concatenate([k for k, _ in found])[order].view(np.int64))
            bits = [parity_bits(shingles[lo:hi]) if is_new else None for lo, hi, is_new in zip(bounds[:-1], bounds[1:], new)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), pa.array(ids), pa.ListArray.from_arrays(pa.array(ends), keys), pa.array(bits, pa.binary())],
                                             names=["doc_id", "n_shingles", "set_id", "cells", "bits"])

    return sketch


def _pair_rows(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Batches of (cell, a, b) rows, each pair with the smaller set first and once a batch."""
    held, n = [], 0

    def batch() -> pa.RecordBatch:
        cell, a, b = (np.concatenate(c) if held else np.empty(0, np.int64) for c in (zip(*held) if held else [()] * 3))
        rows = np.unique(np.stack([cell, np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(rows[:, i])) for i in range(3)], names=["cell", "a", "b"])

    for rows in found:
        held.append(rows)
        n += len(rows[0])
        if n > 200_000:
            yield batch()
            held, n = [], 0
    yield batch()


def _first_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of small groups (cell 0); for larger ones each member with the first, marked by their cell."""
    def found():
        for cells, sets in whole_cells(batches):
            other = (np.diff(cells, prepend=~cells[0]) != 0) | (np.diff(sets, prepend=~sets[0]) != 0)
            cells, sets = cells[other], sets[other]
            starts = np.flatnonzero(np.diff(cells, prepend=~cells[0]))
            sizes = np.diff(starts, append=len(cells))
            left = np.repeat(starts + sizes, sizes) - np.arange(len(cells)) - 1
            small = np.repeat((sizes > 1) & (sizes <= _SMALL_GROUP), sizes)
            for step in range(1, _SMALL_GROUP):
                i = np.flatnonzero(small & (left >= step))
                yield np.zeros(len(i), np.int64), sets[i], sets[i + step]
            for k in np.flatnonzero(sizes > _SMALL_GROUP):
                own = sets[starts[k] : starts[k] + sizes[k]]
                yield np.full(len(own) - 1, cells[starts[k]]), np.full(len(own) - 1, own[0]), own[1:]

    return _pair_rows(found())


def _remaining_pairs(most: int | None):
    """Pairs of sets under one cell that are in different groups so far and whose sketches are close.

    ``most`` keeps that many closest ones of each set; None keeps all.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for cells, roots, sets, sizes, bits in whole_cells(batches):
            starts = np.flatnonzero(np.diff(cells, prepend=~cells[0]))
            for lo, hi in zip(starts, [*starts[1:], len(cells)]):
                own, own_sizes, sketches = sets[lo:hi], sizes[lo:hi], _folded(bits[lo:hi])
                for i, end in enumerate(np.searchsorted(roots[lo:hi], roots[lo:hi], "right")):
                    rest = own[_near_sketches(i, end, own_sizes, sketches)[:most]]
                    yield np.zeros(len(rest), np.int64), np.full(len(rest), own[i]), rest

    return lambda batches: _pair_rows(found(batches))


def _own_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _slices(batches):
        shingles, bounds = shingle_sets(part.column(1), WORDS)
        yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))],
                                         names=["set_id", "shingles"])


def _verified(pairs: DataFrame, first: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    pairs = stored(pairs.select("a", "b").distinct(), "candidate_pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    named = stored(first.join(involved, "set_id"), "sets_to_compare")
    texts = join_keys(docs.select("doc_id", "text"), named, "doc_id", "inner").select("set_id", "text")
    sets = stored(texts.mapInArrow(_own_shingles, "set_id long, shingles array<long>"), "compared_shingles")
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    total = F.size("of_a") + F.size("of_b")
    similar = 100 * both >= PERCENT * (total - both)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar).select("a", "b")


def near_copies(docs: DataFrame) -> DataFrame:
    """Group of every document: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents link when the intersection of their shingle sets is at
    least 80 percent of the union; ``component_id`` is the smallest id that
    links reach. Null, empty and blank texts have no shingles and link with
    nothing. A row without an id belongs to no group: its ``component_id`` is
    null. Repeated rows link like any equal texts. Extra columns are ignored.
    """
    common = (docs.select("text").mapInArrow(_common, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= _COMMON_DOCS).orderBy(F.desc("n"), "shingle").limit(_COMMON_ROWS).select("shingle").toArrow())
    common = np.sort(common["shingle"].to_numpy().view(np.uint64)) if len(common) else np.zeros(1, np.uint64)
    sets = stored(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        _sketch(common), SKETCHES), "sketches")
    first = stored(sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "first_of_sets")

    cells = sets.select(F.explode("cells").alias("cell"), "set_id").repartition("cell").sortWithinPartitions("cell", "set_id")
    pairs = stored(cells.mapInArrow(_first_pairs, "cell long, a long, b long"), "sketch_pairs")
    links = stored(_verified(pairs, first, docs), "links")
    groups = connected(links)

    # Large cells compared their sets with one of them only. Comparing each set
    # with the closest one of another group joins most groups that belong
    # together, which leaves few pairs for the comparison of all.
    members = stored(pairs.where("cell != 0").select("cell", F.explode(F.array("a", "b")).alias("node")).distinct(), "large_cells")
    sketches = sets.where("bits is not null").select(F.col("set_id").alias("node"), "n_shingles", "bits").dropDuplicates(["node"])
    for most in (1, None):
        large = stored(members.join(groups, "node", "left").select("cell", F.coalesce("root", "node").alias("root"), "node"), "large_groups")
        split = large.groupBy("cell").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("cell")
        open_cells = large.join(split, "cell").join(sketches, "node").select("cell", "root", "node", "n_shingles", "bits")
        rest = open_cells.repartition("cell").sortWithinPartitions("cell", "root").mapInArrow(_remaining_pairs(most), "cell long, a long, b long")
        links = stored(links.unionByName(_verified(rest, first, docs)), "links")
        groups = stored(connected(links), "set_groups")

    named = first.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = stored(named.join(smallest, "root").select("set_id", "component_id"), "set_labels")
    found = sets.select("doc_id", "n_shingles", "set_id").join(labels, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    unnamed = docs.where("doc_id is null").select("doc_id", "text").mapInArrow(_sketch(common), sets.schema)
    return found.unionByName(unnamed.select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest id of each group of near copies, all columns kept.

    Rows without an id stay, as do all rows of an id that stays.
    """
    found = stored(near_copies(docs).where("doc_id is not null").select("doc_id", "component_id"), "near_copy_groups")
    dropped = found.groupBy("doc_id").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("high < doc_id")
    rows = docs.select(F.struct("*").alias("row"), "doc_id")
    return join_keys(rows, stored(dropped.select("doc_id"), "near_copies_to_drop"), "doc_id", "left_anti").select("row.*")


def report_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """``near_copies`` of the documents table."""
    return near_copies(read_table(spark, base, "documents"))
