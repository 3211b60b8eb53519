"""Scoring texts with a backoff automaton of smoothed word pairs.

States are words. A word pair seen in training is an arc from its first word, with the pair's smoothed probability; for
any other next word the state's failure arc leads, at its own weight, to the common state, whose arcs are single words
and one for all unknown words. Reading a text from left to right takes one arc, or a failure arc and one arc, per token.

Counts grow with the corpus, so no task holds the model. Texts are dealt into blocks; each block sends its distinct words
and pairs with their local counts to the places that add them up, and gets back the totals of just these:
the part of the automaton that its texts can reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from retail_mart.llm.common import read_table, store
from retail_mart.llm.quality import remainder

PRIOR = 500.0  # how many times a word must have been seen for its own pairs to weigh as much as single words
BLOCK = 6 << 20  # bytes of text that a task counts or scores at once
END = b"\n"  # no word has a line feed
MIX = np.uint64(0x9E3779B97F4A7C15)


class Block:
    """The tokens of a block of texts, as places in the sorted distinct hashes of its words and pairs."""

    def __init__(self, table: pa.Table):
        expand, known, codes = ZstdDecompressor(), {}, []
        self.sizes = np.zeros(len(table), dtype=np.int64)
        for k, packed in enumerate(table["text"]):
            tokens = expand.decompress(packed.as_py()).lower().split()
            tokens.append(END)
            known.update((word, xxh3_64_intdigest(word)) for word in set(tokens) if word not in known)
            codes.append(np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens)))
            self.sizes[k] = len(tokens)
        hashes = np.concatenate(codes)
        before = np.roll(hashes, 1)
        self.starts = np.cumsum(self.sizes) - self.sizes
        before[self.starts] = xxh3_64_intdigest(END)  # a text begins where another has ended
        pairs = (before ^ (before >> np.uint64(31))) * MIX + hashes
        pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        self.words, self.word = np.unique(hashes, return_inverse=True)
        self.pairs, self.pair = np.unique(pairs ^ (pairs >> np.uint64(32)), return_inverse=True)
        self.before = np.roll(self.word, 1)
        self.before[self.starts] = np.searchsorted(self.words, np.uint64(xxh3_64_intdigest(END)))
        self.learn = np.repeat(table["learn"].to_numpy(zero_copy_only=False), self.sizes)


def _count(parts: int):
    """Distinct words and pairs of a block with their counts in training texts, one row for each range of hashes."""

    def run(table: pa.Table) -> pa.Table:
        block, rows = Block(table), []
        edges = np.array([k * (1 << 64) // parts for k in range(1, parts)], dtype=np.uint64)
        for kind, keys, places in ((1, block.words, block.word), (2, block.pairs, block.pair)):
            counts = np.bincount(places[block.learn], minlength=len(keys)).astype("<u4")
            cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
            rows += [(kind, part, table["block"][0].as_py(), keys[a:b].tobytes(), counts[a:b].tobytes())
                     for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
            (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["kind", "part", "block", "keys", "counts"])

    return run


def _total(table: pa.Table) -> pa.Table:
    """Add up the counts of a range of hashes; every block gets the totals of the keys it sent, in its own order."""
    table = table.sort_by("block")
    sent = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["keys"]]
    counts = np.concatenate([np.frombuffer(x.as_buffer(), dtype="<u4") for x in table["counts"]])
    _, place = np.unique(np.concatenate(sent), return_inverse=True)
    totals = np.bincount(place, weights=counts).astype("<i8")
    back, cuts = totals[place], np.cumsum([0, *map(len, sent)])
    single = table["kind"][0].as_py() == 1
    facts = [int(x) if single else 0 for x in (totals.sum(), (totals > 0).sum(), (totals == 1).sum(), (totals == 2).sum())]
    rest = [0] * (len(sent) - 1)
    return pa.table({"kind": table["kind"], "part": table["part"], "block": table["block"],
                     "totals": pa.array([back[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                     **{name: pa.array([value, *rest], pa.int64()) for name, value in zip(("tokens", "types", "once", "twice"), facts)}})


def _score(tokens: int, types: int, once: int, twice: int, prior: float):
    """Walk the automaton: the arcs of the words before, where a pair has one, else their failure arcs and single words."""
    discount = once / (once + 2 * twice) if once and twice else 0.5

    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(texts)
        found = found.sort_by([("kind", "ascending"), ("part", "ascending")])
        totals = np.concatenate([np.frombuffer(x.as_buffer(), dtype="<i8") for x in found["totals"]])
        word_count, pair_count = totals[:len(block.words)], totals[len(block.words):]
        n = max(tokens, 1)
        unknown = discount * types / n if types else 1.0
        single = np.where(word_count > 0, (word_count - discount) / n, unknown)
        seen = word_count[block.before]
        arc = pair_count[block.pair]
        here = single[block.word]
        steps = np.where(arc > 0, np.log10((arc + prior * here) / (seen + prior)), np.log10(prior / (seen + prior)) + np.log10(here))
        count = word_count[block.word]
        base = np.log10((count + 1) / (tokens + types + 1))
        add = lambda values: np.add.reduceat(values, block.starts)
        return pa.table({"doc_id": texts["doc_id"], "learn": texts["learn"], "n_tokens": block.sizes, "n_known": add((count > 0).astype(np.int64)),
                         "train_tokens": np.full(len(block.sizes), tokens), "base_score": add(base), "score": add(steps)})

    return run


def _pack(batches):
    squeeze = ZstdCompressor(level=3)
    for batch in batches:
        yield pa.record_batch({"block": batch["block"], "doc_id": batch["doc_id"], "learn": batch["learn"],
                               "text": pa.array([squeeze.compress(x.as_py()) for x in batch["text"]], pa.binary())})


def score_texts(docs: DataFrame, prior: float = PRIOR, block: int = BLOCK) -> DataFrame:
    """Score every text with a model of those whose column ``learn`` is true.

    Returns ``doc_id``, ``learn``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one single words) and ``score`` (the automaton), both log10 probabilities in which all unknown words
    are one token. A missing text is empty: an end alone. A missing ``learn`` is false. One row per input row. Without
    training texts all tokens are unknown. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    blocks = -(-(docs.agg(F.sum(F.octet_length(text))).first()[0] or 1) // block)
    rows = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), F.col("doc_id").cast("long"),
                       F.coalesce("learn", F.lit(False)).alias("learn"), text.alias("text"))
    packed = rows.mapInArrow(_pack, "block int, doc_id long, learn boolean, text binary")
    counts = packed.groupBy("block").applyInArrow(_count(blocks), "kind int, part int, block int, keys binary, counts binary")
    totals = store(counts.groupBy("kind", "part").applyInArrow(
        _total, "kind int, part int, block int, totals binary, tokens long, types long, once long, twice long"), "model-totals")
    facts = [x or 0 for x in totals.agg(*map(F.sum, ("tokens", "types", "once", "twice"))).first()]
    return packed.groupBy("block").cogroup(totals.select("kind", "part", "block", "totals").groupBy("block")).applyInArrow(
        _score(*facts, prior), "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document by a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents").withColumn("learn", remainder(F.col("doc_id"), 7) != 2)
    return score_texts(docs).select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
