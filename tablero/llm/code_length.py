"""Code length of texts under a context tree model of their bytes.

Every byte is eight binary choices. Each choice is estimated by
Krichevsky-Trofimov counts after the last 0, 1, 2 ... bytes of the text, and
context tree weighting mixes the estimates of all depths by how well each
would have coded the training texts. A window is a byte with the bytes before
it, so each distinct window is learned and weighed once. Every language has its
own tree: a text's code first names the tree, then spells the text with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm.common import BLANKS, hashed_words, held_out, mixed, stored, stored_batches, text_bytes, whole_cells
from tablero.session import run_dir
from tablero.sources.tables import read_table

DEPTH = 5  # bytes of context, at most 7
COMMON_WORDS = 20_000  # by which a text chooses its tree
FREQUENT_WORDS = 500_000  # word counts sent to every executor; the others are joined
FREQUENT_WINDOWS = 2_000_000  # window costs that every executor reads; the others are joined

_TOP = 3  # contexts of fewer bytes are weighed in one place, longer ones where their last so many bytes are
_END = 10  # the byte that ends every text
_SLOT_BITS = 22
_PROBES = 16
_ROWS = 1500
_SALTS = np.random.default_rng(9).integers(1, 2**62, _PROBES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLD = np.array([32 if BLANKS[c] else c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def text_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The window of every byte, the byte itself lowest, and the n + 1 bounds of the texts among them.

    A text is its words, A-Z as a-z, with one blank after each, and an end.
    Before its first byte there are zeros.
    """
    raw, bounds = text_bytes(texts)
    ends = bounds[1:] + 2 * np.arange(len(texts))
    flat = np.empty(len(raw) + 2 * len(texts), np.uint8)
    own = np.ones(len(flat), bool)
    own[ends] = own[ends + 1] = False
    flat[own], flat[ends], flat[ends + 1] = _FOLD[raw], 32, _END
    before = np.concatenate([np.array([_END], np.uint8), flat[:-1]])
    flat = flat[(flat != 32) | ((before != 32) & (before != _END))]
    bounds = np.concatenate([[0], np.flatnonzero(flat == _END) + 1])
    windows = flat.astype(np.uint64)
    for k in range(1, DEPTH + 1):
        windows[k:] |= flat[:-k].astype(np.uint64) << np.uint64(8 * k)
    for k in range(DEPTH):
        at = bounds[:-1] + k
        windows[at[at < bounds[1:]]] &= np.uint64((1 << 8 * (k + 1)) - 1)
    return windows, bounds


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(lo, _ROWS) for b in batches for lo in range(0, len(b), _ROWS))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and each window stands in the texts of each tree."""
    for part in _slices(batches):
        marks = part.column(1).to_numpy(zero_copy_only=False)
        for mark in np.unique(marks):
            texts = part.column(0).filter(pa.array(marks == mark))
            for is_word, keys in ((True, hashed_words(texts)[0]), (False, text_windows(texts)[0])):
                keys, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), is_word)), pa.array(np.full(len(keys), mark)), pa.array(keys.view(np.int64)), pa.array(n)], names=["is_word", "tree", "key", "n"])


def count_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``tree``, ``n`` and ``hash`` of every distinct word, and the same with ``window`` of every distinct window."""
    found = docs.select("text", "tree").mapInArrow(_count, "is_word boolean, tree long, key long, n long")
    counts = stored(found.groupBy("is_word", "tree", "key").agg(F.sum("n").alias("n")), "text_counts")
    return tuple(counts.where(F.col("is_word") == is_word).select("tree", F.col("key").alias(name), "n") for is_word, name in ((True, "hash"), (False, "window")))


def _nodes(tree: np.ndarray, window: np.ndarray, depth: int) -> np.ndarray:
    """The nodes of each byte's eight choices: its tree, its context and the bits already told."""
    context = (window >> np.uint64(8) & np.uint64((1 << 8 * depth) - 1)) << np.uint64(8)
    told = window & np.uint64(255) | np.uint64(256)
    return np.concatenate([mixed(context | told >> np.uint64(8 - place)) ^ tree for place in range(8)])


def _bits(window: np.ndarray) -> np.ndarray:
    return np.concatenate([window >> np.uint64(7 - place) & np.uint64(1) for place in range(8)]).astype(bool)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series for the logarithm of the gamma function, after a shift by four."""
    y = x + 4
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))


class Level(NamedTuple):
    """The nodes of one depth."""

    nodes: np.ndarray
    first: np.ndarray  # a choice that each node stands for
    places: np.ndarray  # the node of each choice
    one: np.ndarray  # each node's own estimate of a one
    evidence: np.ndarray  # log-probability of the counted choices, all deeper nodes mixed in
    stops: np.ndarray  # the share of its own estimate


def weigh(tree: np.ndarray, window: np.ndarray, n: np.ndarray, depths: range, deeper: np.ndarray | None = None) -> list[Level]:
    """The levels of counted windows; ``deeper`` is the evidence below each node of the last one, in their order.

    From the leaves up, a node's evidence is the mean of its own estimate's and
    its children's. Windows counted 0 times change nothing.
    """
    bits, times, levels = _bits(window), np.tile(n, 8), []
    for depth in reversed(depths):
        nodes, first, places = np.unique(_nodes(tree, window, depth), return_index=True, return_inverse=True)
        zeros, ones = (np.bincount(places, times * (bits == b), len(nodes)) for b in (False, True))
        own = np.where(zeros + ones > 0, _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi), 0)
        if levels:
            deeper = np.bincount(places[levels[-1].first], levels[-1].evidence, len(nodes))
        evidence = own if deeper is None else np.logaddexp(own, deeper) - np.log(2)
        stops = np.ones(len(nodes)) if deeper is None else np.exp(own - np.log(2) - evidence)
        levels.append(Level(nodes, first, places, (ones + 0.5) / (zeros + ones + 1), evidence, stops))
    return levels[::-1]


def share_out(levels: list[Level], told: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per choice, the chance of a one told by all levels so far and the share left to deeper ones, from the root down."""
    for level in levels:
        told, left = told + left * (level.stops * level.one)[level.places], left * (1 - level.stops)[level.places]
    return told, left


def _at(depth: int):
    """The place where the windows of a tree meet that share their last ``depth`` bytes of context."""
    return F.xxhash64("tree", F.shiftright("window", 8).bitwiseAND((1 << 8 * depth) - 1)).alias("cell")


def _cells(windows: DataFrame, depth: int, deeper: DataFrame | None = None) -> DataFrame:
    """Counted windows by place, with the evidence handed up to their lowest nodes."""
    rows = windows.select(_at(depth), F.lit(False).alias("is_node"), "tree", "window", F.col("n").cast("double").alias("amount"))
    if deeper is not None:
        rows = rows.unionByName(deeper.select("cell", F.lit(True).alias("is_node"), F.lit(0).cast("long").alias("tree"), F.col("node").alias("window"), F.col("evidence").alias("amount")))
    return rows.repartition("cell").sortWithinPartitions("cell")


def _parts(cells: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]:
    """Tree, window and count of the windows in some places, and the evidence below their lowest nodes, in the order of these."""
    is_node, tree, window, amount = cells[1].astype(bool), cells[2].view(np.uint64), cells[3].view(np.uint64), cells[4]
    deeper = amount[is_node][np.argsort(window[is_node])] if is_node.any() else None
    return tree[~is_node], window[~is_node], amount[~is_node], deeper


def _evidence(depths: range):
    """Weighs places; gives the evidence of their uppermost nodes, by the node above them."""
    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in whole_cells(batches):
            tree, window, n, deeper = _parts(cells)
            level = weigh(tree, window, n, depths, deeper)[0]
            first = level.first % len(tree)
            above = _nodes(tree, window, depths[0] - 1)[level.first]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (tree[first].view(np.int64), window[first].view(np.int64), above.view(np.int64), level.evidence)],
                                             names=["tree", "window", "node", "evidence"])

    return evidence


def _hand_up(cells: DataFrame, depths: range, to: int) -> DataFrame:
    """The summed evidence below each node above ``depths``, at the place of ``to`` bytes where that node is weighed."""
    found = cells.mapInArrow(_evidence(depths), "tree long, window long, node long, evidence double")
    return found.groupBy(_at(to), "node").agg(F.sum("evidence").alias("evidence"))


def _hand_down(top: Broadcast, depths: range):
    """What all levels down to the last of ``depths`` tell about each of its nodes."""
    def hand_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, told, left = top.value
        for cells in whole_cells(batches):
            tree, window, n, deeper = _parts(cells)
            above = np.searchsorted(nodes, _nodes(tree, window, depths[0] - 1))
            levels = weigh(tree, window, n, depths, deeper)
            told_here, left_here = share_out(levels, told[above], left[above])
            last = levels[-1]
            yield pa.RecordBatch.from_arrays([pa.array(last.nodes.view(np.int64)), pa.array(told_here[last.first]), pa.array(left_here[last.first])], names=["node", "told", "left"])

    return hand_down


@lru_cache(maxsize=1)
def _handed_down(folder: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes in a stored table, in order, with what is told about them."""
    parts = [[c.to_numpy() for c in batch.columns] for batch in stored_batches(folder, ["node", "told", "left"])]
    nodes, told, left = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(nodes.view(np.uint64))
    return nodes.view(np.uint64)[order], told[order], left[order]


def _costs(folder: str):
    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in whole_cells(batches):
            nodes, told, left = _handed_down(folder)
            tree, window, n, _ = _parts(cells)
            above = np.searchsorted(nodes, _nodes(tree, window, _TOP - 1))
            one = share_out(weigh(tree, window, n, range(_TOP, DEPTH + 1)), told[above], left[above])[0]
            cost = -np.log10(np.where(_bits(window), one, 1 - one)).reshape(8, -1).sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (tree.view(np.int64), window.view(np.int64), n.astype(np.int64), cost)], names=["tree", "window", "n", "cost"])

    return costs


def window_costs(windows: DataFrame) -> DataFrame:
    """``windows`` (``tree``, ``window``, ``n``) with ``cost``, minus the log10 probability of the byte after its context.

    Windows counted 0 times get their cost, too, and change no other's. Long
    contexts are weighed where their last three bytes meet, those of one and
    two bytes where their last byte does, and only the single bytes of each
    tree on the driver. What these tell is then handed down the same way.
    """
    spark = windows.sparkSession
    shorter = lambda df, size: df.groupBy("tree", F.col("window").bitwiseAND((1 << 8 * size) - 1).alias("window")).agg(F.sum("n").alias("n"))
    short = stored(shorter(windows, _TOP), "short_windows")
    long_cells, upper = _cells(windows, _TOP), range(1, _TOP)
    short_cells = _cells(short, 1, stored(_hand_up(long_cells, range(_TOP, DEPTH + 1), 1), "long_evidence"))

    deeper, single = _hand_up(short_cells, upper, 0).toArrow(), shorter(short, 1).toArrow()
    order = np.argsort(deeper["node"].to_numpy().view(np.uint64))
    tree, window, n = (single[c].to_numpy() for c in ("tree", "window", "n"))
    levels = weigh(tree.view(np.uint64), window.view(np.uint64), n.astype(float), range(1), deeper["evidence"].to_numpy()[order])
    told, left = share_out(levels, np.zeros(8 * len(n)), np.ones(8 * len(n)))
    top = spark.sparkContext.broadcast((levels[-1].nodes, told[levels[-1].first], left[levels[-1].first]))

    folder = run_dir(spark, "handed_down")
    short_cells.mapInArrow(_hand_down(top, upper), "node long, told double, left double").write.parquet(folder)
    return long_cells.mapInArrow(_costs(folder), "tree long, window long, n long, cost double")


class Costs:
    """Costs by window and tree, in a hash table with a few places for each; what finds no place is unknown."""

    def __init__(self):
        self.keys, self.costs = np.zeros(1 << _SLOT_BITS, np.uint64), np.zeros(1 << _SLOT_BITS, np.float32)

    def add(self, keys: np.ndarray, costs: np.ndarray) -> None:
        """Takes in keys that are not there yet."""
        for probe in range(_PROBES):
            slots = self.slots(keys, probe)
            free = np.flatnonzero(self.costs[slots] == 0)
            taken = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[taken]], self.costs[slots[taken]] = keys[taken], costs[taken]
            keys, costs = np.delete(keys, taken), np.delete(costs, taken)

    @staticmethod
    def slots(keys: np.ndarray, probe: int) -> np.ndarray:
        return ((keys * _SALTS[probe]) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The cost of each key, 0 where it is unknown."""
        out, open_ = np.zeros(len(keys)), np.arange(len(keys))
        for probe in range(_PROBES):
            slots = self.slots(keys[open_], probe)
            costs = self.costs[slots]
            same = self.keys[slots] == keys[open_]
            out[open_[same]] = costs[same]
            open_ = open_[~same & (costs > 0)]
            if not len(open_):
                break
        return out


class Chooser(NamedTuple):
    """Log10 chances of common words in each tree's texts, by which a text chooses its tree."""

    marks: np.ndarray
    shares: np.ndarray
    hashes: np.ndarray
    chances: np.ndarray

    def choose(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The number of each text's tree."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        own = np.where((self.hashes[at] == hashes)[:, None], self.chances[at], 0)
        sums = np.concatenate([np.zeros((1, len(self.marks))), np.cumsum(own, 0)])[bounds]
        return (np.diff(sums, axis=0) + self.shares).argmax(1)


def learn_chooser(words: DataFrame, texts: dict[int, int]) -> Chooser:
    """``texts`` holds the number of training texts of each tree."""
    marks = np.array(sorted(texts) or [1], np.int64)
    counts = np.array([texts.get(int(m), 1) for m in marks], float)
    common = words.groupBy("hash").agg(F.sum("n").alias("all")).orderBy(F.desc("all"), "hash").limit(COMMON_WORDS).select("hash")
    found = words.join(common, "hash").select("hash", "tree", "n").toArrow()
    hashes, at = np.unique(np.append(found["hash"].to_numpy().view(np.uint64), np.uint64(0)), return_inverse=True)
    times = np.full((len(hashes), len(marks)), 0.5)
    np.add.at(times, (at[:-1], np.searchsorted(marks, found["tree"].to_numpy())), found["n"].to_numpy())
    return Chooser(marks.view(np.uint64), np.log10(counts / counts.sum()), hashes, np.log10(times / times.sum(0)))


@lru_cache(maxsize=1)
def _frequent_costs(folder: str) -> Costs:
    """The stored costs of frequent windows, taken in piece by piece."""
    known = Costs()
    for batch in stored_batches(folder, ["tree", "window", "cost"]):
        tree, window, cost = (c.to_numpy() for c in batch.columns)
        known.add(mixed(window.view(np.uint64)) ^ tree.view(np.uint64), cost)
    return known


def least_count(windows: DataFrame, rows: int) -> int:
    """The least ``n`` such that at most ``rows`` windows are counted as often or more."""
    sizes = windows.groupBy("n").agg(F.count("*").alias("windows")).toArrow().sort_by([("n", "descending")])
    fit = int((np.cumsum(sizes["windows"].to_numpy()) <= rows).sum())
    return sizes["n"][fit - 1].as_py() if fit else np.iinfo(np.int64).max


SCORED = "doc_id long, row long, tree long, n_tokens long, n_known long, base_score double, score double, rare array<long>, rare_windows array<long>"


def _lists(keys: np.ndarray, rare: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The rare keys of each text."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)])[bounds].astype(np.int32)), pa.array(keys[rare].view(np.int64)))


def _score(folder: str, model: Broadcast, ends: int, total: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = _frequent_costs(folder)
        chooser, frequent, times = model.value
        end_base = np.log10(ends + 0.5) - total
        for part in _slices(batches):
            hashes, bounds = hashed_words(part.column(2))
            own = chooser.choose(hashes, bounds)
            distinct, places = np.unique(hashes.view(np.int64), return_inverse=True)
            at = np.minimum(np.searchsorted(frequent, distinct), max(0, len(frequent) - 1))
            found = frequent[at] == distinct if len(frequent) else np.zeros(len(distinct), bool)
            n = np.where(found, times[at] if len(frequent) else 0, 0)
            sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x[places])])[bounds])
            known, base = sums(found.astype(np.int64)), sums(np.where(found, np.log10(n + 0.5) - total, 0))

            windows, edges = text_windows(part.column(2))
            cost = costs.look_up(mixed(windows) ^ np.repeat(chooser.marks[own], np.diff(edges)))
            spelled = np.add.reduceat(cost, edges[:-1]) if len(part) else np.empty(0)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(chooser.marks[own].view(np.int64)), pa.array(np.diff(bounds) + 1), pa.array(known + (ends > 0)), pa.array(base + end_base),
                                              pa.array(chooser.shares[own] - spelled), _lists(hashes, ~found[places], bounds), _lists(windows, cost == 0, edges)],
                                             names=[c.split()[0] for c in SCORED.split(", ")])

    return score


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Per document: ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are the words, A-Z as a-z, and one end. ``base_score`` is the log10
    probability under smoothed word counts, ``score`` that under the context
    tree. Null texts count as empty, so they hold the end alone; repeated rows
    are scored each; extra columns are ignored. ``lang`` of the training texts, null counting as a
    language, says which tree learns from them; it plays no part in scoring. Without training texts every
    bit costs one bit.
    """
    training = training.select("text", F.xxhash64(F.coalesce(F.col("lang"), F.lit(""))).alias("tree"))
    by_tree, windows = count_texts(training)
    words = stored(by_tree.groupBy("hash").agg(F.sum("n").alias("n")), "word_counts")
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = {r.tree: r["count"] for r in training.groupBy("tree").count().collect()}
    ends = sum(texts.values())
    train_tokens, distinct = n_words + ends, distinct + (ends > 0)
    total = float(np.log10(train_tokens + 0.5 * (distinct + 1)))
    frequent = words.orderBy(F.desc("n"), "hash").limit(FREQUENT_WORDS).select("hash", "n").toArrow().sort_by("hash")
    folder = run_dir(docs.sparkSession, "frequent_windows")
    window_costs(windows).where(F.col("n") >= least_count(windows, FREQUENT_WINDOWS)).select("tree", "window", "cost").write.parquet(folder)
    model = docs.sparkSession.sparkContext.broadcast((learn_chooser(by_tree, texts), frequent["hash"].to_numpy(), frequent["n"].to_numpy()))

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    scored = stored(rows.mapInArrow(_score(folder, model, ends, total), SCORED), "scored_texts")
    rare = (scored.select("row", F.explode("rare").alias("hash")).join(words, "hash", "left").groupBy("row")
            .agg(F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5) - total).alias("more_base")))
    unknown = stored(scored.select("row", "tree", F.explode("rare_windows").alias("window")).groupBy("row", "tree", "window").agg(F.count("*").alias("times")), "rare_windows")
    asked = unknown.select("tree", "window").distinct().withColumn("n", F.lit(0).cast("long"))
    more = unknown.join(window_costs(windows.unionByName(asked)).where("n = 0").drop("n"), ["tree", "window"]).groupBy("row").agg(F.sum(F.col("times") * F.col("cost")).alias("more_cost"))
    zero = F.lit(0)
    return scored.join(rare, "row", "left").join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("score") - F.coalesce("more_cost", zero)).alias("score"))


def report_code_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the documents table, learned from four fifths of it."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    found = score_texts(docs, docs.where(~held_out(1, 5)))
    return found.select("doc_id", held_out(1, 5).alias("held_out"), *found.columns[1:])
