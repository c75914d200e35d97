"""Quality of documents from two views that teach each other.

One classifier sees a document's content, the other its metadata and layout.
Over some rounds each scores all unlabelled documents and gives those it is
most sure of to the other as training rows. Both are then calibrated on labelled rows that neither
learned from, and combined into one score for every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm.common import NOT_ALPHANUMERIC, SMALL_SLICE, hashed_words, join_keys, sampled, stored, text_bytes, text_slices
from tablero.sources.tables import read_table

LABELLED_DOCS = 12_000  # the most labelled documents to learn from
PSEUDO_DOCS = 2_000  # the most documents that one view labels for the other in a round
ROUNDS = 3
THRESHOLD = 0.5  # least score of a document worth keeping

_TRIGRAMS = 256  # slots for hashed byte trigrams
_NAMES = 16  # slots for hashed sources, and as many for languages
_TAKEN = 0.05  # share of all unlabelled documents that a view labels in the first round; each round adds as much
_CHECKED = 0.25  # share of the labelled rows kept for calibration


def content(texts: pa.Array) -> np.ndarray:
    """Per text: the root of each byte trigram slot's share, and the share of words that repeat the one before."""
    raw, bounds = text_bytes(texts)
    words, ends = hashed_words(texts)
    low = np.zeros(len(raw), np.uint32)
    low[: max(0, len(raw) - 2)] = raw[:-2].astype(np.uint32) * 65536 + raw[1:-1].astype(np.uint32) * 256 + raw[2:]
    slots = (low * np.uint32(2654435761)) >> np.uint32(24)
    same = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])
    out = np.zeros((len(texts), _TRIGRAMS + 1))
    for i, (lo, hi, a, b) in enumerate(zip(bounds[:-1], bounds[1:], ends[:-1], ends[1:])):
        out[i, :_TRIGRAMS] = np.sqrt(np.bincount(slots[lo : max(lo, hi - 2)], minlength=_TRIGRAMS) / max(1, hi - lo))
        out[i, _TRIGRAMS] = (same[b] - same[a + 1]) / (b - a) if b > a else 0
    return out


def metadata(langs: pa.Array, sources: pa.Array, texts: pa.Array) -> np.ndarray:
    """Per document: language, source, size, and the shares of lines, marks, digits, capitals and distinct words."""
    raw, bounds = text_bytes(texts)
    words, ends = hashed_words(texts)
    size = np.diff(bounds)
    n_words = np.diff(ends)
    share = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds]) / np.maximum(1, size)
    blank = raw <= 32
    out = [share(raw == 10), share(NOT_ALPHANUMERIC[raw] & ~blank), share((raw >= 48) & (raw < 58)), share((raw >= 65) & (raw < 91)),
           n_words / np.maximum(1, size), np.log1p(size), size == 0,
           np.array([len(np.unique(words[a:b])) for a, b in zip(ends[:-1], ends[1:])]) / np.maximum(1, n_words)]
    for names in (langs, sources):
        hashed = hashed_words(pa.array([(n or "").replace(" ", "_") or "-" for n in names.to_pylist()], pa.string()))[0] >> np.uint64(60)
        out += list((hashed == slot) for slot in range(_NAMES))
    return np.stack(out, 1).astype(float)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression, the last one the intercept, by Newton's method on scaled columns."""
    mean, scale = x.mean(0), x.std(0) + 1e-6
    rows = np.ones((len(x), x.shape[1] + 1))  # filled in place, as the tables take most of a worker's memory
    np.subtract(x, mean, out=rows[:, :-1])
    rows[:, :-1] /= scale
    weights, penalty = np.zeros(rows.shape[1]), np.full(rows.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (y - p) - penalty * weights
        step = np.linalg.solve((rows * (p * (1 - p) + 1e-6)[:, None]).T @ rows + np.diag(penalty), slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return np.append(weights[:-1] / scale, weights[-1] - (mean / scale * weights[:-1]).sum())


def logit(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(x @ weights[:-1] + weights[-1], -30, 30)


def fit_views(features: np.ndarray, labels: np.ndarray, learner: np.ndarray) -> list[np.ndarray]:
    """Weights of both views and of their combination.

    ``learner`` is the view that a pseudo-label is for, 0 or 1, or -1 for true labels, which both learn from.
    """
    views, known = (features[:, : _TRIGRAMS + 1], features[:, _TRIGRAMS + 1 :]), np.flatnonzero(learner < 0)
    if len(np.unique(labels[known])) < 2:  # nothing to tell apart
        one = 30.0 if not len(known) or labels[known[0]] else -30.0
        return [np.zeros(v.shape[1] + 1) for v in views] + [np.array([0, 0, one])]
    order = np.random.default_rng(0).permutation(known)
    checked, known = np.split(order, [int(len(order) * _CHECKED)])
    if len(np.unique(labels[checked])) < 2 or len(np.unique(labels[known])) < 2:  # too few rows to set some aside
        checked = known = order
    models = []
    for k, view in enumerate(views):
        rows = np.concatenate([known, np.flatnonzero(learner == k)])
        models.append(fit_logistic(view[rows], labels[rows].astype(float)))
    logits = np.stack([logit(view[checked], model) for view, model in zip(views, models)], 1)
    return [*models, fit_logistic(logits, labels[checked].astype(float))]


def _views(langs: pa.Array, sources: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return content(texts), metadata(langs, sources, texts)


def _features(langs: pa.Array, sources: pa.Array, texts: pa.Array) -> pa.Array:
    """Both views of each document side by side, as 32-bit floats."""
    out = []
    for lo, hi in text_slices(texts, SMALL_SLICE):
        out += [row.tobytes() for row in np.hstack(_views(*(c.slice(lo, hi - lo) for c in (langs, sources, texts)))).astype(np.float32)]
    return pa.array(out, pa.binary())


def _matrix(features: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(features.to_pylist()), np.float32).reshape(len(features), -1)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [(_matrix(b.column(0)), *(c.to_numpy() for c in b.columns[1:])) for b in batches if len(b)]
    if parts:
        rows = [np.concatenate(p) for p in zip(*parts)]
        parts.clear()
        yield pa.RecordBatch.from_arrays([pa.array([m.tolist() for m in fit_views(*rows)], pa.list_(pa.float64()))], names=["weights"])


def _judged(features: DataFrame, model: list[np.ndarray]) -> DataFrame:
    """``doc_id`` and each view's own logit, ``view0`` and ``view1``."""
    @F.arrow_udf("struct<view0: double, view1: double>")
    def judge(rows: pa.Array) -> pa.Array:
        found = _matrix(rows) if len(rows) else np.empty((0, len(model[0]) + len(model[1]) - 2), np.float32)
        own = logit(found[:, : _TRIGRAMS + 1], model[0]), logit(found[:, _TRIGRAMS + 1 :], model[1])
        return pa.StructArray.from_arrays([pa.array(x) for x in own], ["view0", "view1"])

    return features.select("doc_id", judge.asNondeterministic()("features").alias("own")).select("doc_id", "own.*")


def surest(judged: DataFrame, share: float, good: float) -> list[DataFrame]:
    """Per view, the ``share`` of all documents that it is most sure of: ``doc_id``, ``label`` and ``learner``, the other view.

    ``good`` is the share of good documents among the labelled ones, which the labels given keep to.
    """
    ends = [share * (1 - good), 1 - share * good]
    cuts = judged.agg(*(F.percentile_approx(view, ends, 100_000) for view in ("view0", "view1"))).first()
    out = []
    for view, cut, other in zip(("view0", "view1"), cuts, (1, 0)):
        low, high = cut or (0.0, 0.0)  # none without documents
        label = F.when(F.col(view) >= high, 1).when(F.col(view) <= low, 0)
        out.append(judged.select("doc_id", label.alias("label"), F.lit(other).alias("learner")).where("label is not null"))
    return out


def learn_quality(docs: DataFrame, labels: DataFrame) -> list[np.ndarray]:
    """Both views' weights and their combination, learned from non-null ``quality`` labels and all unlabelled documents.

    In each round both views judge every unlabelled document. One task then
    fits them on at most about ``LABELLED_DOCS`` true labels and
    ``PSEUDO_DOCS`` labels from each view. Without labels of both kinds every
    document is kept, or none if all are labelled poor. Rows without an id are not learned from.
    """
    features = stored(docs.where("doc_id is not null").select("doc_id", F.arrow_udf(_features, "binary").asNondeterministic()("lang", "source", "text").alias("features")), "quality_features")
    known = stored(labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label")), "quality_labels")
    labelled = features.select("doc_id").distinct().join(known, "doc_id").withColumn("learner", F.lit(-1))
    chosen = stored(sampled(labelled, LABELLED_DOCS), "quality_rows")
    good = chosen.agg(F.avg("label")).first()[0]

    def fit(rows: DataFrame) -> list[np.ndarray]:
        found = features.join(F.broadcast(rows), "doc_id").repartition(1).sortWithinPartitions("doc_id", "learner", "features")
        weights = [np.array(r.weights) for r in found.select("features", "label", "learner").mapInArrow(_fit, "weights array<double>").collect()]
        return weights or fit_views(np.hstack(_views(*[pa.array([], pa.string())] * 3)), np.empty(0), np.empty(0))

    model = fit(chosen)
    for k in range(ROUNDS if good not in (None, 0, 1) else 0):
        judged = stored(join_keys(_judged(features, model), known, "doc_id", "left_anti"), "quality_judged")
        rows = chosen
        for given in surest(judged, _TAKEN * (k + 1), good):
            rows = rows.unionByName(sampled(given, PSEUDO_DOCS))
        model = fit(rows)
    return model


def add_quality(docs: DataFrame, model: list[np.ndarray]) -> DataFrame:
    """``row`` (the document as a struct) and ``found``: its score, 1 for the best, and each view's own.

    Null columns count as empty; an empty text is scored like any other.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<score: double, content_score: double, metadata_score: double>")
    def score(langs: pa.Array, sources: pa.Array, texts: pa.Array) -> pa.Array:
        out = []
        for lo, hi in text_slices(texts, SMALL_SLICE):
            views = _views(*(c.slice(lo, hi - lo) for c in (langs, sources, texts)))
            logits = np.stack([logit(v, m) for v, m in zip(views, sent.value)], 1)
            out.append(1 / (1 + np.exp(-np.column_stack([logit(logits, sent.value[2]), logits]))))
        columns = np.concatenate([np.empty((0, 3)), *out]).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["score", "content_score", "metadata_score"])

    return docs.select(F.struct("*").alias("row"), score.asNondeterministic()(F.col("lang"), F.col("source"), F.col("text")).alias("found"))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score below ``THRESHOLD``, all columns kept.

    Null and empty texts are scored like others; an empty table stays empty.
    """
    return add_quality(docs, learn_quality(docs, labels)).where(F.col("found.score") >= THRESHOLD).select("row.*")


def report_quality(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the whole documents table."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang", "source")
    found = add_quality(docs, learn_quality(docs, read_table(spark, base, "labels")))
    return found.select("row.doc_id", "found.*").select("*", (F.col("score") >= THRESHOLD).alias("kept"))
