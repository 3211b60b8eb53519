"""Hard negatives for training an embedding: rows of another label that come close to, but not too close to, a positive.

Scores are exact whole numbers. The matrix of inner products is computed modulo several small primes, each in 32-bit
floating point, where products of the small remainders add up without rounding; the Chinese remainder theorem puts the signed
scores together. Anchors and rows meet in blocks: every block keeps its best few per anchor, and windows choose among those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_mart.llm.common import store

POSITIVES = 5
NEGATIVES = 3
SCALE = 256
ANCHOR_BLOCK = 16_384  # anchors that share a task
ROW_BLOCK = 8_192  # rows that they meet there
TILE = 256  # anchors scored at once
MOST_TASKS = 20_000
NONE = np.iinfo(np.int64).min


def moduli(width: int, largest: int) -> list[int]:
    """Primes for inner products of ``width`` numbers that are at most ``largest`` in size.

    Remainders reach half a prime, so ``width`` of their products stay below 2 ** 24, up to where 32-bit floats hold every whole number.
    """
    candidate, found = 2 * isqrt((1 << 24) // max(width, 1)), []
    while prod(found) <= 2 * largest:
        if candidate < 3:
            raise ValueError(f"no primes for vectors of {width} numbers with scores up to {largest}")
        if all(candidate % k for k in range(2, isqrt(candidate) + 1)):
            found.append(candidate)
        candidate -= 1
    return found


def remainders(matrix: np.ndarray, prime: int) -> np.ndarray:
    """``matrix`` modulo ``prime``, nearest to zero."""
    return ((matrix + prime // 2) % prime - prime // 2).astype(np.float32)


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of two matrices, given as their remainders by each prime."""
    scores, step = np.zeros((len(left[0]), len(right[0])), dtype=np.int64), 1
    for a, b, prime in zip(left, right, primes):
        # Add the multiple of the primes so far that makes the remainder by this one right too.
        missing = ((a @ b.T).astype(np.int64) - scores) % prime
        scores += missing * pow(step, -1, prime) % prime * step
        step *= prime
    scores[scores > step // 2] -= step
    return scores


def best(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``count`` highest scores of each row, as row, column and score; of equal ones the first. ``scores`` is used up."""
    rows = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        columns = scores.argmax(axis=1)
        found = scores[rows, columns]
        yield rows[found != NONE], columns[found != NONE], found[found != NONE]
        scores[rows, columns] = NONE


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _in_blocks(anchors: DataFrame, rows: DataFrame, primes: list[int], choose: Callable, schema: str) -> DataFrame:
    """``choose(scores, anchors, rows)`` for every block of anchors with every block of rows."""
    anchor_blocks, row_blocks = (max(1, -(-df.count() // size)) for df, size in ((anchors, ANCHOR_BLOCK), (rows, ROW_BLOCK)))

    tasks = min(2 * anchor_blocks * row_blocks, MOST_TASKS)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Rows with their own block, once for each block of the other side."""
        copies = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own), copies.alias(other)).repartition(
            tasks, "anchor_block", "row_block").groupBy("anchor_block", "row_block")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        names = [part.split()[0] for part in schema.split(", ")]
        found: list[list[np.ndarray]] = [[np.zeros(0, dtype=np.int64)] for _ in names]
        if len(left) and len(right):
            right = right.sort_by("vec_id")  # so that the first of equal scores has the smallest id
            matrix = _matrix(right)
            others = [remainders(matrix, p) for p in primes]
            for at in range(0, len(left), TILE):
                part = left.slice(at, TILE)
                matrix = _matrix(part)
                scores = exact_products([remainders(matrix, p) for p in primes], others, primes)
                for columns in choose(scores, part, right):
                    for held, column in zip(found, columns):
                        held.append(column)
        return pa.table({name: np.concatenate(held) for name, held in zip(names, found)})

    left = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    right = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)
    return left.cogroup(right).applyInArrow(run, schema)


def _positives(scores: np.ndarray, anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    ids, row_ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    fits = (anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()) & (ids[:, None] != row_ids)
    for row, column, score in best(np.where(fits, scores, NONE), POSITIVES):
        yield ids[row], row_ids[column], score


def _negatives(least: int, most: int) -> Callable:
    def choose(scores: np.ndarray, anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        ids, row_ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        scores = np.where(anchors["label"].to_numpy()[:, None] != rows["label"].to_numpy(), scores, NONE)
        positives = anchors["positives"].combine_chunks()
        first, counts = positives.offsets.to_numpy()[:-1] - positives.offsets[0].as_py(), positives.value_lengths().to_numpy()
        positive_ids, positive_scores = (positives.flatten().field(k).to_numpy() for k in (1, 0))
        for k in range(int(counts.max(initial=0))):
            with_k = np.flatnonzero(counts > k)
            at = first[with_k] + k
            # Whole numbers from least to most hundredths of the positive's score; none if that is negative.
            low, high = -(-positive_scores[at] * least // 100), positive_scores[at] * most // 100
            near = scores[with_k]
            near[(near < low[:, None]) | (near > high[:, None])] = NONE
            for row, column, score in best(near, NEGATIVES):
                yield ids[with_k][row], positive_ids[at][row], positive_scores[at][row], row_ids[column], score

    return choose


def _ranked(found: DataFrame, keys: list[str], score: str, partner: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), partner)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, the embedding in steps of 1 / ``SCALE``, of the rows that can be scored."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    return (usable.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def hard_negatives(rows: DataFrame, every: int = 50, least: int = 50, most: int = 95) -> DataFrame:
    """The hardest negatives for each anchor and positive, from rows of ``vec_id``, ``label`` and ``embedding``.

    Anchors are the rows whose id is divisible by ``every``; all rows are searched. An anchor's positives are the ``POSITIVES`` other
    rows of its label with the highest scores; a positive's negatives are the ``NEGATIVES`` highest-scoring rows of other labels
    that reach ``least`` to ``most`` hundredths of its score. Of equal scores the smaller id comes first.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``. Rows that lack an id,
    a label, an embedding or a finite number in it take no part. Of rows that repeat an id, the one with the smallest label, then
    embedding, does. Shorter vectors are filled up with zeros. Scores beyond 62 bits raise an error. An empty table gives
    an empty result.
    """
    vectors = store(whole_vectors(rows), "whole-vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    bounds = vectors.agg(F.max(squares).alias("largest"), F.max(F.size("vector")).alias("width")).first()
    width, largest = bounds["width"] or 1, bounds["largest"] or 0.0
    if largest >= 2.0 ** 61:
        raise ValueError("the embeddings are too large for scores of 62 bits")
    # No score is larger than the largest square of a vector; one more per million for its rounding.
    primes = moduli(width, int(largest * (1 + 1e-6)) + 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    vectors = vectors.select("vec_id", "label", F.transform(filled, lambda x: x.cast("long")).alias("vector"))
    anchors = vectors.where(F.col("vec_id") % every == 0)

    near = _in_blocks(anchors, vectors, primes, _positives, "anchor_id long, positive_id long, positive_score long")
    positives = store(_ranked(near, ["anchor_id"], "positive_score", "positive_id", POSITIVES).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_score", "positive_id")).alias("positives")), "positives")
    judged = anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = _in_blocks(store(judged, "judged-anchors"), vectors, primes, _negatives(least, most),
                       "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
