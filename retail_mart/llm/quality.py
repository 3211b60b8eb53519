"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features are shares of kinds of characters, repetition and length, of the line and of both its
neighbours; a learned 2 x 2 table ties the labels of neighbouring lines. A document's score is the mean
probability of its lines to be good, by forward-backward, weighted by their lengths. The model learns
from at most ``SAMPLE`` labelled documents, whose lines all take the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm.common import read_table

SAMPLE = 4000
ROUNDS = 200
KEEP_FROM = 0.3
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-?", b"!#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256)))
OTHERS = [bytes(set(range(256)) - set(kind)) for kind in KINDS]
FEATURES = len(KINDS) + 4


def line_features(text: bytes) -> list[tuple[float, ...]]:
    """One row for each line; an empty text is one empty line. The first feature is the line's length in bytes."""
    rows = []
    for line in text.split(b"\n"):
        words, size = line.split(), max(len(line), 1)
        rows.append((len(line), len(words) / size, len(set(words)) / max(len(words), 1), np.log1p(len(words)),
                     *(len(line.translate(None, other)) / size for other in OTHERS)))
    return rows


@dataclass
class LineField:
    """Weights of the field: ``weights`` of the features of a line and its neighbours, and ``ties`` between labels."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    ties: np.ndarray

    def inputs(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Scaled features of each line, the one before and the one after (zero at the ends), and a constant."""
        own = (np.column_stack([np.log1p(rows[:, 0]), rows[:, 1:]]) - self.mean) / self.spread
        ends = np.cumsum(sizes)
        before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
        before[ends - sizes], after[ends - 1] = 0, 0
        return np.column_stack([own, before, after, np.ones(len(own))])

    def marginals(self, inputs: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every line to be good, and the expected number of each pair of neighbouring labels.

        All documents are walked at once, longest first, so that those still open are always the first ones.
        """
        push = np.exp(np.clip(inputs @ self.weights, -30, 30) / 2)
        emit = np.column_stack([1 / push, push])
        table = np.exp(self.ties)
        order = np.argsort(-sizes, kind="stable")
        starts, lengths = (np.cumsum(sizes) - sizes)[order], sizes[order]
        open_ = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        for t, n in enumerate(open_):
            at = starts[:n] + t
            now = emit[at] * (ahead[at - 1] @ table if t else 1)
            ahead[at] = now / now.sum(axis=1, keepdims=True)
        for t in range(len(open_) - 2, -1, -1):
            at = starts[:open_[t + 1]] + t
            now = (emit[at + 1] * behind[at + 1]) @ table.T
            behind[at] = now / now.sum(axis=1, keepdims=True)
        good = ahead * behind
        good = good[:, 1] / good.sum(axis=1)
        follows = np.ones(len(emit), dtype=bool)
        follows[starts] = False
        at = np.flatnonzero(follows)
        pairs = ahead[at - 1][:, :, None] * table * (emit[at] * behind[at])[:, None, :]
        return good, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def scores(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        good, _ = self.marginals(self.inputs(rows, sizes), sizes)
        weight, starts = rows[:, 0] + 1, np.cumsum(sizes) - sizes
        return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)


def fit(rows: np.ndarray, sizes: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, decay: float = 1e-3) -> LineField:
    """Maximise the likelihood of the labels (Adam steps). Without any labelled document every score is one half."""
    field = LineField(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(3 * FEATURES + 1), np.zeros((2, 2)))
    if not len(sizes):
        return field
    own = np.column_stack([np.log1p(rows[:, 0]), rows[:, 1:]])
    field.mean, field.spread = own.mean(axis=0), own.std(axis=0) + 1e-6
    inputs, wanted = field.inputs(rows, sizes), np.repeat(labels, sizes)
    kept = np.array([[(sizes - 1)[labels == 0].sum(), 0], [0, (sizes - 1)[labels == 1].sum()]], dtype=float)
    values = np.zeros(inputs.shape[1] + 4)
    speed, size = np.zeros_like(values), np.zeros_like(values)
    for k in range(1, rounds + 1):
        good, pairs = field.marginals(inputs, sizes)
        slope = np.concatenate([inputs.T @ (wanted - good), (kept - pairs).ravel()]) / len(wanted) - decay * values
        speed, size = 0.9 * speed + 0.1 * slope, 0.999 * size + 0.001 * slope ** 2
        values += 0.05 * (speed / (1 - 0.9 ** k)) / (np.sqrt(size / (1 - 0.999 ** k)) + 1e-8)
        field.weights, field.ties = values[:-4], values[-4:].reshape(2, 2)
    return field


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = [line_features(text.as_py() or b"") for text in texts]
    return np.array([x for row in rows for x in row], dtype=float), np.array([len(row) for row in rows])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineField:
    """Learn from the ``sample`` labelled documents that come first by a hash of their id (``labels``: ``doc_id``, ``quality``)."""
    chosen = labels.where("quality IS NOT NULL").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(line_features(text.as_py() or b"")).tobytes() for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "quality": batch["quality"], "rows": pa.array(rows, pa.binary())})

    texts = docs.join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int"), F.col("text").cast("binary").alias("text"))
    found = sorted(texts.mapInArrow(run, "doc_id long, quality int, rows binary").collect())
    rows = [np.frombuffer(r["rows"]).reshape(-1, FEATURES) for r in found]
    return fit(np.concatenate([np.zeros((0, FEATURES)), *rows]), np.array([len(r) for r in rows], dtype=int), np.array([r["quality"] for r in found]))


def score_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text; a missing or empty text is one empty line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": field.scores(*_features(batch["text"]))})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double")


def good_documents(docs: DataFrame, field: LineField, least: float = KEEP_FROM) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.filter(pa.array(field.scores(*_features(batch["text"].cast(pa.binary()))) >= least))

    return docs.mapInArrow(run, docs.schema)


def remainder(doc_id: Column, parts: int) -> Column:
    """Which of ``parts`` folds a document is in: the CRC-32 of its id written as text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that never saw the labels of the fifth held out."""
    docs, held_out = read_table(spark, folder, "documents"), remainder(F.col("doc_id"), 5) == 0
    field = train(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_documents(docs, field).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
