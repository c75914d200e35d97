"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

FTRL-proximal gives every coordinate its own learning rate and an L1 penalty
that keeps most weights at zero, so the model is a short list of weights that
every executor can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm.common import NOT_ALPHANUMERIC, hashed_words, held_out, mixed, sampled, stored, text_slices
from tablero.sources.tables import read_table

TRAINING_DOCS = 12_000  # the most labelled documents to learn from
THRESHOLD = 0.3

# First bytes of a word that stand for its inflected forms.
STEMS = (5, 6, 7, 8)

_BITS = 20  # of the feature table, which bounds the model to 2**20 weights
_EPOCHS = 4
_ALPHA, _BETA = 1.0, 1.0
_L1 = 0.3  # for one example; the penalty grows with their root, as the sums of unrelated features do


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the distinct slots of its words, their stems, word pairs and pairs with one word between."""
    for lo, hi in text_slices(texts):
        yield from _slice_features(texts.slice(lo, hi - lo))


def _slice_features(texts: pa.Array) -> Iterator[np.ndarray]:
    words, bounds, *stems = hashed_words(texts, NOT_ALPHANUMERIC, STEMS)
    slot = lambda h: (h >> np.uint64(64 - _BITS)).astype(np.int64)
    pairs = slot(mixed(words[:-1] * np.uint64(3) + words[1:]))
    skips = slot(mixed(words[:-2] * np.uint64(5) + words[2:]))
    words = np.stack([slot(words), *(slot(mixed(s + np.uint64(size))) for s, size in zip(stems, STEMS))], 1)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        yield np.unique(np.concatenate([words[lo:hi].ravel(), pairs[lo : max(lo, hi - 1)], skips[lo : max(lo, hi - 2)]]))


def chance(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


class Ftrl:
    """Weights of an FTRL-proximal logistic regression; the last slot is the intercept, which has no penalty."""

    def __init__(self, examples: int):
        self.z, self.n = np.zeros((2, (1 << _BITS) + 1))
        self.penalty = _L1 * examples**0.5

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        l1 = np.full(len(z), self.penalty)
        l1[-1] = 0
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / (_BETA + np.sqrt(n)) * _ALPHA

    def learn(self, slots: np.ndarray, label: int) -> None:
        at = np.append(slots, 1 << _BITS)
        weights = self.weights(at)
        slope = chance(weights.sum()) - label
        self.z[at] += slope - (np.sqrt(self.n[at] + slope**2) - np.sqrt(self.n[at])) / _ALPHA * weights
        self.n[at] += slope**2


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        rows += zip((f.astype(np.int32) for f in features(batch.column(0))), batch.column(1).to_pylist())
    model = Ftrl(len(rows))
    for epoch in range(_EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            model.learn(*rows[i])
    weights = model.weights()
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["slot", "weight"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights learned from the texts with a non-null ``toxic`` label.

    At most about ``most`` labelled documents are used, by one task. Without any, there are
    no weights, and every text scores one half.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    rows = stored(sampled(docs.select("doc_id", "text").join(known, "doc_id"), most), "toxicity_examples")
    total = rows.select("text", "_toxic", "doc_id").repartition(1).sortWithinPartitions("doc_id", "text").mapInArrow(_fit, "slot long, weight double").toArrow()
    return total["slot"].to_numpy(), total["weight"].to_numpy()


def toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]):
    """A column with the probability that ``text`` is toxic; null and empty texts score by the intercept."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    dense: list[np.ndarray] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not dense:
            dense.append(np.zeros((1 << _BITS) + 1))
            dense[0][sent.value[0]] = sent.value[1]
        return pa.array([chance(dense[0][f].sum() + dense[0][-1]) for f in features(texts)], pa.float64())

    return score.asNondeterministic()(F.col("text"))


def report_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of the documents table, learned from the labelled ones among three quarters of it."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = learn_toxicity(docs.where(~held_out(2, 4)), read_table(spark, base, "labels"))
    return docs.select("doc_id", held_out(2, 4).alias("held_out"), toxicity(docs, model).alias("score")).select(
        "*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
