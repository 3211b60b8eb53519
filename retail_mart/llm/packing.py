"""Packing documents into training sequences whose sources keep their proportions.

The documents of each source form a queue. The queues are cut at the same fractions of their lengths into
parts of about ``WINDOWS`` sequences. Within a part, deficit round-robin serves the queues: in every round a
source earns its share of one sequence, and spends it once it can pay for the whole document at the head of its queue; until
then it saves up. So documents stay whole but for those that meet the end of a sequence or part. The fraction of a token
lost at a cut is carried to the next part. The parts follow each other without gaps, so only the very last sequence is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_mart import settings
from retail_mart.llm.common import read_table, small_side, store
from retail_mart.llm.tokens import tokenizer_path, word_tokenizer

LENGTH = 2048
WINDOWS = 1024  # sequences in a part
LEAST = LENGTH  # a source saves up for the rest of its next document, or for so many tokens of a longer one
END = 1


def tokenize(docs: DataFrame, path: str, end: int = END) -> DataFrame:
    """Ids (16 bits each) of every text with the end id, and where they stand among their task's tokens of the source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, before = word_tokenizer(path, "H", False), TaskContext.get().partitionId(), {}
        last = np.array([end], dtype="<u2").tobytes()
        for batch in batches:
            ids = [x + last for x in tokenizer.encode(batch["text"])]
            sources, at = batch["source"].to_pylist(), []
            for source, x in zip(sources, ids):
                at.append(before.get(source, 0))
                before[source] = at[-1] + len(x) // 2
            yield pa.record_batch({"doc_id": batch["doc_id"], "source": batch["source"], "ids": pa.array(ids, pa.binary()),
                                   "doc_tokens": pa.array([len(x) // 2 for x in ids], pa.int64()),
                                   "before": pa.array(at, pa.int64()), "task": pa.array([task] * len(ids), pa.int32())})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, source string, ids binary, doc_tokens long, before long, task int")


def _deal(parts: int):
    """Cut documents where their queue is cut; ``earned`` is the fraction of a token the cut left over."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {k: [] for k in ("part", "source", "earned", "at", "doc_id", "start", "doc_tokens", "ids")}
            columns = (batch[k].to_pylist() for k in ("doc_id", "source", "ids", "doc_tokens", "at", "total"))
            for doc_id, source, ids, n, at, total in zip(*columns):
                start = 0
                while start < n:
                    part = -(-(at + start + 1) * parts // total) - 1
                    stop = min(n, total * (part + 1) // parts - at)
                    for k, v in zip(rows, (part, source, total * part % parts / parts, at + start, doc_id, start, n, ids[2 * start:2 * stop])):
                        rows[k].append(v)
                    start = stop
            yield pa.record_batch({k: pa.array(v, {"source": pa.string(), "ids": pa.binary(), "earned": pa.float64()}.get(k, pa.int64())) for k, v in rows.items()})

    return run


def serve(queues: list[list[tuple[int, int]]], earned: list[float], length: int, least: int) -> Iterator[tuple[int, int, int, int]]:
    """Deficit round-robin: ``(queue, entry, start, tokens)`` in the order of service.

    Each queue is a list of ``(entry, tokens)``. In a round it earns its share of ``length`` tokens.
    """
    left = [sum(n for _, n in queue) for queue in queues]
    every = sum(left)
    shares = [length * n / max(every, 1) for n in left]
    deficit, heads, used = list(earned), [0] * len(queues), [0] * len(queues)
    open_ = [k for k, n in enumerate(left) if n]
    while open_:
        for k in open_:
            deficit[k] += shares[k]
            while left[k]:
                entry, n = queues[k][heads[k]]
                take = min(n - used[k], least)
                if deficit[k] < take:
                    break
                yield k, entry, used[k], take
                deficit[k] -= take
                left[k] -= take
                used[k] += take
                if used[k] == n:
                    heads[k], used[k] = heads[k] + 1, 0
        open_ = [k for k in open_ if left[k]]


def _fill(length: int, least: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("source", "ascending"), ("at", "ascending"), ("doc_id", "ascending")])
        names = ("source", "earned", "doc_id", "start", "doc_tokens", "ids")
        sources, earned, doc_ids, starts, totals, ids = (table[k].to_pylist() for k in names)
        queues: dict[str | None, list[tuple[int, int]]] = {}
        first: dict[str | None, float] = {}
        for k, source in enumerate(sources):
            queues.setdefault(source, []).append((k, len(ids[k]) // 2))
            first.setdefault(source, earned[k])
        at = table["position"][0].as_py()
        out: list[tuple] = []
        for _, k, used, n in serve(list(queues.values()), list(first.values()), length, least):
            while n:
                take = min(n, length - at % length)
                piece = ids[k][2 * used:2 * (used + take)]
                if out and out[-1][0] == k and out[-1][3] == at // length:
                    out[-1] = (k, out[-1][1], out[-1][2] + piece, *out[-1][3:])
                else:
                    out.append((k, used, piece, at // length, at % length))
                used, n, at = used + take, n - take, at + take
        return pa.table({
            "doc_id": pa.array([doc_ids[x[0]] for x in out], pa.int64()), "source": pa.array([sources[x[0]] for x in out], pa.string()),
            "start": pa.array([starts[x[0]] + x[1] for x in out], pa.int64()), "ids": pa.array([np.frombuffer(x[2], dtype="<u2").astype("<u4").tobytes() for x in out], pa.binary()),
            "doc_tokens": pa.array([totals[x[0]] for x in out], pa.int64()),
            "sequence_id": pa.array([x[3] for x in out], pa.int64()), "offset": pa.array([x[4] for x in out], pa.int64())})

    return run


def pack_documents(docs: DataFrame, path: str, length: int = LENGTH, windows: int = WINDOWS, least: int = LEAST) -> DataFrame:
    """Pieces of documents with their place in sequences of ``length`` tokens.

    Returns ``doc_id``, ``source``, ``start`` (ids of the document before the piece), ``ids`` (little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset``. Every id of every document is in exactly one
    piece. A missing or empty text has its end id alone; the missing source is a source; repeated rows are packed
    each. An empty table gives an empty result.
    """
    settings.ensure_checkpoint_dir(docs.sparkSession)
    tokens = store(tokenize(docs, path), "tokens")
    tasks = tokens.groupBy("source", "task").agg(F.sum("doc_tokens").alias("n"))
    queue = Window.partitionBy("source")
    ahead = F.coalesce(F.sum("n").over(queue.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = tasks.select(F.col("source").alias("of"), F.col("task").alias("by"), ahead.alias("ahead"), F.sum("n").over(queue).alias("total")).checkpoint()
    every = tokens.agg(F.sum("doc_tokens")).first()[0] or 0
    parts = max(1, -(-every // (length * windows)))
    queued = (tokens.join(small_side(tasks), F.col("source").eqNullSafe(F.col("of")) & (F.col("task") == F.col("by")))
              .select("doc_id", "source", "ids", "doc_tokens", (F.col("ahead") + F.col("before")).alias("at"), "total"))
    dealt = queued.mapInArrow(_deal(parts), "part long, source string, earned double, at long, doc_id long, start long, doc_tokens long, ids binary")
    # Where each part begins follows from the lengths of the cut queues alone: one row for each part.
    totals = tasks.select("of", "total").distinct()
    cut = lambda k: F.floor(F.col("total").cast("decimal(20,0)") * k / parts)
    begins = (totals.select("total", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
              .groupBy("part").agg(F.sum(cut(F.col("part"))).cast("long").alias("position"))).checkpoint()
    placed = dealt.join(small_side(begins), "part")
    return placed.groupBy("part").applyInArrow(
        _fill(length, least), "doc_id long, source string, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in the packed sequences."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "source")
