"""Removing passages that repeat anywhere in the corpus, to the byte.

Every string of ``LENGTH`` bytes chooses an anchor among the shorter strings in it, by their hashes alone, so equal
strings choose equal anchors at the same offset. Neighbouring strings share an anchor and together cover a region: where
equal regions meet under an anchor, all their strings repeat. Only where different regions share an anchor (at the
edges of repeated passages) are the strings compared one by one. Under an anchor with many different regions, such as a phrase
that is common in other contexts, each string goes its own way by its hash, so that no task compares them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from retail_mart.llm.common import read_table, store
from retail_mart.llm.substrings import anchors, window_hashes

LENGTH = 200
CHUNK = 1 << 20  # bytes of short texts that are hashed together
CROWD = 4096  # different regions under one anchor that are still compared in one task


REGION = "gram long, region long, key long, start long, more array<long>, strings long"


def _regions(keys: list[int], texts: list[bytes], length: int) -> dict[str, np.ndarray | pa.Array]:
    """The regions of some texts: anchor hash, region hash, key of the text, first string and number of strings.

    A region that a text holds several times, as where a line is repeated over and over, is one row, with its later places in ``more``.
    """
    joined = b"".join(texts)
    sizes = np.array([len(x) for x in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    places, grams = anchors(np.frombuffer(joined, dtype=np.uint8), length // 4, length)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(places)]
    whole = np.arange(len(places)) + length <= ends[owner]
    run = np.where(whole, places, -1 - owner)  # strings that reach into the next text belong to none
    first = np.flatnonzero(np.r_[True, run[1:] != run[:-1]]) if len(run) else np.zeros(0, dtype=np.int64)
    count = np.diff(np.r_[first, len(run)])
    first, count = first[whole[first]], count[whole[first]]
    hashes = [xxh3_64_intdigest(joined[a:b]) for a, b in zip(first.tolist(), (first + count - 1 + length).tolist())]
    region, of = np.array(hashes, dtype=np.uint64).view(np.int64), owner[first]
    order = np.lexsort((first, region, of))
    new = np.r_[True, (np.diff(region[order]) != 0) | (np.diff(of[order]) != 0)] if len(order) else np.zeros(0, dtype=bool)
    once, start = order[new], first - (ends - sizes)[of]
    later = np.diff(np.r_[np.flatnonzero(new), len(order)]) - 1
    more = pa.ListArray.from_arrays(np.r_[0, np.cumsum(later)].astype(np.int32), start[order[~new]], mask=pa.array(later == 0))
    return {"gram": grams[places[first[once]]].view(np.int64), "region": region[once], "key": np.array(keys, dtype=np.int64)[of[once]],
            "start": start[once], "more": more, "strings": count[once]}


def _find_regions(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, held = [], [], 0
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                if len(text := text.as_py()) >= length:
                    keys.append(key)
                    texts.append(text)
                    held += len(text)
                if held >= CHUNK:
                    yield pa.record_batch(_regions(keys, texts, length))
                    keys, texts, held = [], [], 0
            if texts:
                yield pa.record_batch(_regions(keys, texts, length))

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    squeeze = ZstdCompressor(level=1)
    for batch in batches:
        yield pa.record_batch({"doc_id": batch["doc_id"], "key": batch["key"],
                               "text": pa.array([squeeze.compress(x.as_py()) for x in batch["text"]], pa.binary())})


CUT = "gram long, key long, start long, alone boolean, text binary"


def _spread(rows: list[tuple], length: int) -> Iterator[pa.RecordBatch]:
    """Regions to compare under their anchor and, of crowded anchors, a row without text for every string, under its own hash."""
    names, kinds = ["gram", "key", "start", "alone", "text"], (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
    few = [r for r in rows if not r[5]]
    yield pa.record_batch([pa.array([r[k] for r in few], kind) for k, kind in enumerate(kinds)], names=names)
    many = [r for r in rows if r[5]]
    for at in range(0, len(many), 1024):
        part = many[at:at + 1024]
        hashes = [window_hashes(np.frombuffer(r[4], dtype=np.uint8), length) for r in part]
        count = [len(h) for h in hashes]
        start = np.concatenate([r[2] + np.arange(n) for r, n in zip(part, count)])
        yield pa.record_batch([np.concatenate(hashes).view(np.int64), np.repeat([r[1] for r in part], count), start,
                               pa.array(np.repeat([r[3] for r in part], count)), pa.nulls(len(start), pa.binary())], names=names)


def _cut_regions(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = ZstdDecompressor()
        for batch in batches:
            rows: list[tuple] = []
            for key, packed, parts in zip(batch["key"].to_pylist(), batch["text"], batch["parts"].to_pylist()):
                text = expand.decompress(packed.as_py())
                rows += [(p["gram"], key, p["start"], p["alone"], text[p["start"]:p["start"] + p["strings"] - 1 + length], p["crowded"]) for p in parts]
            yield from _spread(rows, length)

    return run


def _repeated_strings(table: pa.Table, length: int) -> pa.RecordBatch:
    """Byte spans of the strings that are in more than one of the regions; regions that aren't ``alone`` are marked already."""
    table = table.filter(table["text"].is_valid())
    texts = table["text"].to_pylist()
    sizes = np.array([len(x) for x in texts], dtype=np.int64)
    hashes = window_hashes(np.frombuffer(b"".join(texts), dtype=np.uint8), length)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(hashes)]
    begins = np.cumsum(sizes) - sizes
    inside = np.flatnonzero(np.arange(len(hashes)) + length <= (begins + sizes)[owner])
    _, which, count = np.unique(hashes[inside], return_inverse=True, return_counts=True)
    found = inside[(count[which] > 1) & table["alone"].to_numpy()[owner[inside]]]
    cut = np.r_[True, (np.diff(found) != 1) | (np.diff(owner[found]) != 0)] if len(found) else np.zeros(0, dtype=bool)
    first = found[cut]
    last = found[np.r_[np.flatnonzero(cut)[1:], len(found)] - 1] if len(found) else first
    of = owner[first]
    start = table["start"].to_numpy()[of] + first - begins[of]
    return pa.record_batch({"key": table["key"].to_numpy()[of], "start": start, "stop": start + (last - first) + length})


def _repeated_hashes(table: pa.Table, length: int) -> pa.RecordBatch:
    """Byte spans of the strings, given by their hashes only, that are there more than once."""
    table = table.filter(table["text"].is_null())
    _, which, count = np.unique(table["gram"].to_numpy(), return_inverse=True, return_counts=True)
    found = table.filter(pa.array((count[which] > 1) & table["alone"].to_numpy()))
    start = found["start"].to_numpy()
    return pa.record_batch({"key": found["key"].to_numpy(), "start": start, "stop": start + length})


def _compare_strings(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.nbytes for x in held) > 8 * CHUNK:
                table = pa.Table.from_batches(held)
                grams = table["gram"].to_numpy()
                whole = int(np.searchsorted(grams, grams[-1]))  # rows before the last, still open anchor
                if whole:
                    yield _repeated_strings(table.slice(0, whole), length)
                    yield _repeated_hashes(table.slice(0, whole), length)
                    held = table.slice(whole).to_batches()
        if held:
            yield _repeated_strings(pa.Table.from_batches(held), length)
            yield _repeated_hashes(pa.Table.from_batches(held), length)

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    expand = ZstdDecompressor()
    for batch in batches:
        kept, removed = [], []
        for packed, spans in zip(batch["text"], batch["spans"].to_pylist()):
            text, at, parts, cuts = expand.decompress(packed.as_py()), 0, [], []
            for span in sorted(spans or (), key=lambda s: s["start"]):
                if cuts and span["start"] <= cuts[-1]["stop"]:
                    cuts[-1]["stop"] = max(cuts[-1]["stop"], span["stop"])
                else:
                    cuts.append(dict(span))
            for cut in cuts:
                parts.append(text[at:cut["start"]])
                at = cut["stop"]
            kept.append(b"".join([*parts, text[at:]]))
            removed.append(cuts)
        yield pa.record_batch({"doc_id": batch["doc_id"], "kept": pa.array(kept, pa.binary()),
                               "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))})


def remove_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    Returns ``doc_id``, ``kept`` (the remaining UTF-8 bytes) and ``removed`` (maximal spans, as byte offsets ``start`` and
    ``stop``). Strings never run over the end of a text, may overlap, and are judged on the input: all copies of a passage
    go, the first one too. Missing texts and texts under ``length`` bytes are kept whole. One row per input
    row, repeated ids and rows included; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("key"), text.alias("text"))
    regions = rows.select("key", "text").mapInArrow(_find_regions(length), REGION)
    same = Window.partitionBy("gram", "region").orderBy("key", "start")
    gram = Window.partitionBy("gram")
    ranked = regions.repartition("gram").select("*", F.row_number().over(same).alias("place"), F.lead("key").over(same).isNull().alias("end"))
    marked = ranked.select("*", ((F.col("place") == 1) & F.col("end") & F.col("more").isNull()).alias("alone"),
                           (F.min("region").over(gram) != F.max("region").over(gram)).alias("mixed"),
                           (F.count_if(F.col("place") == 1).over(gram) > crowd).alias("crowded"))
    shared = store(marked.where("mixed OR NOT alone").drop("region", "end"), "shared-regions")

    packed = rows.mapInArrow(_pack, "doc_id long, key long, text binary")
    edges = (shared.where("mixed AND place = 1").groupBy("key")
             .agg(F.collect_set(F.struct("gram", "start", "strings", "alone", "crowded")).alias("parts")))
    once = packed.join(edges, "key").select("key", "text", "parts").mapInArrow(_cut_regions(length), CUT)
    partly = (once.repartition("gram").sortWithinPartitions("gram")
              .mapInArrow(_compare_strings(length), "key long, start long, stop long"))
    starts = F.concat(F.array("start"), F.coalesce("more", F.array().cast("array<long>")))
    whole = (shared.where("NOT alone").select("key", "strings", F.explode(starts).alias("start"))
             .select("key", "start", (F.col("start") + F.col("strings") - 1 + length).alias("stop")))
    spans = whole.union(partly).groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return packed.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, kept binary, removed array<struct<start: long, stop: long>>")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and what is left of it."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return left.select("doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
