"""A text quality classifier on random-indexing word vectors.

Words (runs of letters, digits or symbols, case kept) are hashed into a fixed
number of buckets. Each bucket has a sparse random index vector, and its word
vector adds up the index vectors of the words that stand around it. A document
is the mean of its word vectors, which a network of two layers turns into the
probability of label 1. A temperature, fitted on rows that the network hasn't
seen, calibrates it.

The model is fitted on a bounded sample of the labelled rows; every text is
scored in full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.llm.text import Texts, letter_runs, slices

BUCKETS = 1 << 14
DIMENSIONS = 48
REACH = 2
#: Labelled rows that are used at most: those with the smallest hashes.
SAMPLE_ROWS = 20_000
#: Tasks that gather word vectors, each of which returns one table of them.
TABLES = 6
HIDDEN = 32
_POOL_BYTES = 1 << 19

_SCORES = "_id long, score double"


@dataclass
class QualityModel:
    """Word vectors, network weights and temperature."""

    vectors: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def score(self, pooled: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1."""
        return _sigmoid(_forward(self.layers, pooled)[1] / self.temperature)


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Rows that are never learned from: the CRC-32 of the id as text leaves no
    remainder. Rows without an id count as held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(True))


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> QualityModel:
    """Learn from the rows that aren't held out. Of the labelled ids, the
    ``SAMPLE_ROWS`` with the smallest hashes are used; null labels are left out,
    and an id with several labels has the highest. If only one label occurs, or
    none, every text gets the share of label 1 (one half without labels)."""
    known = labels.select(F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("int").alias("_label"))
    known = known.where(~held_out("_id") & F.col("_label").isNotNull()).groupBy("_id").agg(F.max("_label").alias("_label"))
    known = known.orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_ROWS)
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    sample = texts.join(F.broadcast(known), "_id").select("_id", "_text", "_label")

    tables = sample.select("_id", "_text").repartition(TABLES, "_id").mapInArrow(_neighbours, "table binary")
    summed = np.zeros((BUCKETS, DIMENSIONS))
    for row in tables.toLocalIterator():
        summed += np.frombuffer(zlib.decompress(row["table"]), dtype=np.float32).reshape(summed.shape)
    vectors = (_unit(summed) + _unit(_index_vectors())).astype(np.float32)

    rows = sample.mapInArrow(_pooler(vectors), "_id long, label int, pooled binary").collect()
    rows = sorted(rows, key=lambda r: (zlib.crc32(str(r["_id"]).encode()), r["pooled"]))
    if not rows:
        return _constant(vectors, 0.5)
    x = np.stack([np.frombuffer(r["pooled"], dtype=np.float32) for r in rows]).astype(np.float64)
    y = np.array([r["label"] for r in rows], dtype=np.float64)
    if y.min() == y.max():
        return _constant(vectors, y.mean())
    last = np.arange(len(y)) % 5 == 4 if len(y) >= 50 else np.ones(len(y), dtype=bool)
    learn = ~last if len(y) >= 50 else last
    layers = _train(x[learn], y[learn])
    return QualityModel(vectors, layers, _temperature(_forward(layers, x[last])[1], y[last]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every row. Null and empty texts are
    scored as texts without words. Other columns are ignored."""
    source = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    return source.mapInArrow(_scorer(model), _SCORES).withColumnRenamed("_id", id_col)


def keep_good(docs: DataFrame, model: QualityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows, all columns as they are, whose text scores ``threshold`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.concatenate([np.zeros(0), *[model.score(_pool(t, model.vectors)) for t in _parts(batch.column(text_col))]])
            yield batch.filter(pa.array(good >= threshold))

    return docs.mapInArrow(run, docs.schema)


def _parts(column: pa.Array) -> Iterator[Texts]:
    return slices(column, _POOL_BYTES)


def _index_vectors() -> np.ndarray:
    """Sparse random vectors of zeros, ones and minus ones, always the same."""
    return np.random.default_rng(1).choice([-1, 0, 1], size=(BUCKETS, DIMENSIONS), p=[0.1, 0.8, 0.1]).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the index vectors around each bucket's words, over a whole task."""
    index, table = _index_vectors(), np.zeros((BUCKETS, DIMENSIONS), dtype=np.float32)
    for batch in batches:
        for texts in _parts(batch.column(1)):
            found = letter_runs(texts, symbols=True)
            if not len(found.hashes):
                continue
            buckets = (found.hashes % np.uint64(BUCKETS)).astype(np.int64)
            row = np.repeat(np.arange(len(texts)), np.diff(found.rows))
            around = np.zeros((len(buckets), DIMENSIONS), dtype=np.float32)
            for step in range(1, REACH + 1):
                same = (row[step:] == row[:-step])[:, None]
                around[step:] += index[buckets[:-step]] * same
                around[:-step] += index[buckets[step:]] * same
            order = np.argsort(buckets, kind="stable")
            own, first = np.unique(buckets[order], return_index=True)
            table[own] += np.add.reduceat(around[order], first)
    yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(table.tobytes(), 1)])], names=["table"])


def _pool(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text, that mean's length, and one if the text
    has any word."""
    found = letter_runs(texts, symbols=True)
    counts = np.diff(found.rows)
    pooled = np.zeros((len(texts), DIMENSIONS + 2), dtype=np.float32)
    full = np.flatnonzero(counts)
    if len(full):
        own = vectors[(found.hashes % np.uint64(BUCKETS)).astype(np.int64)]
        pooled[full, :DIMENSIONS] = np.add.reduceat(own, found.rows[:-1][full]) / counts[full, None]
        pooled[full, DIMENSIONS] = np.linalg.norm(pooled[full, :DIMENSIONS], axis=1)
        pooled[full, DIMENSIONS + 1] = 1
    return pooled


def _pooler(vectors: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _parts(batch.column(1)):
                part = batch.slice(texts.first, len(texts))
                pooled = pa.array([p.tobytes() for p in _pool(texts, vectors)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pooled], names=["_id", "label", "pooled"])

    return run


def _scorer(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _parts(batch.column(1)):
                scores = model.score(_pool(texts, model.vectors)).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(scores)], names=["_id", "score"]
                )

    return run


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _forward(layers: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden activations and logits."""
    mean, spread, w1, b1, w2, b2 = layers
    hidden = np.maximum((x - mean) / spread @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def _constant(vectors: np.ndarray, share: float) -> QualityModel:
    share = min(max(share, 1e-6), 1 - 1e-6)
    size = DIMENSIONS + 2
    empty = (np.zeros(size), np.ones(size), np.zeros((size, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share)))
    return QualityModel(vectors, empty, 1.0)


def _train(x: np.ndarray, y: np.ndarray, epochs: int = 60, size: int = 256) -> tuple[np.ndarray, ...]:
    """Fit the two layers by Adam on mini-batches; always the same result."""
    rng = np.random.default_rng(2)
    mean, spread = x.mean(0), x.std(0) + 1e-3
    weights = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, HIDDEN), np.zeros(1)]
    first, second, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), size):
            rows = order[at : at + size]
            hidden, logits = _forward((mean, spread, *weights), x[rows])
            error = (_sigmoid(logits) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (hidden > 0)
            slopes = [((x[rows] - mean) / spread).T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                weights[i] = weights[i] - 0.003 * (first[i] / (1 - 0.9**step)) / ((second[i] / (1 - 0.999**step)) ** 0.5 + 1e-8)
    return (mean, spread, *weights)


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the smallest log loss."""
    choices = np.geomspace(0.25, 8, 61)
    losses = [np.logaddexp(0, np.where(y > 0, -logits, logits) / t).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])
