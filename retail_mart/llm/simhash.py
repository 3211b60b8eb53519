"""Near-duplicates by SimHash fingerprints, compared bit-sliced.

Two fingerprints that differ in at most ``RADIUS`` bits agree on at least ``AGREE`` of ``RADIUS + AGREE``
blocks of bits, so only fingerprints that agree on some pair of blocks are compared. Within such a bucket
the fingerprints stand as bit planes, 64 of them to a machine word; one pass over the planes counts the
differences of all of them from one fingerprint in bitwise counters, and a stretch of words is
left as soon as all its counters are over the radius. A bucket yields a spanning forest of its links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from retail_mart.llm.common import ROW_KEY, read_table, row_key, store, text_or_empty
from retail_mart.llm.components import connected_components

SHINGLE = 4
RADIUS = 4
AGREE = 2
SEED = 42
TILE = 1 << 16  # fingerprints that one task compares with each other at once
STRETCH = 1 << 10  # words of a bit plane that are counted, and left, together
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles; zero if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[shingle - 1:] or [len(joined)]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)], dtype="<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint as a signed 64-bit number, of every whole text. Row keys are passed on."""
    key = row_key(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(x.as_py(), shingle) for x in batch["text"]], dtype=np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "code": codes.view(np.int64), **{c: batch[c] for c in key}})

    texts = docs.select(F.col("doc_id").cast("long"), *key, F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, ", ".join(f"{c} long" for c in ("doc_id", "code", *key)))


def bit_planes(codes: np.ndarray) -> np.ndarray:
    """64 rows, one for each bit; bit i of a row belongs to ``codes[i]``."""
    bits = np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)


def near(planes: np.ndarray, code: int, left: np.ndarray, radius: int) -> np.ndarray:
    """Mask of the codes in ``left`` that differ from ``code`` in at most ``radius`` bits."""
    width = (radius + 1).bit_length()
    start = (1 << width) - 1 - radius  # so that a counter runs over at the first bit too many
    flips = [np.uint64(0xFFFFFFFFFFFFFFFF if code >> k & 1 else 0) for k in range(64)]
    found = np.zeros_like(left)
    for at in range(0, len(left), STRETCH):
        part = slice(at, at + STRETCH)
        open_ = left[part].copy()
        counter = [np.full_like(open_, 0xFFFFFFFFFFFFFFFF if start >> i & 1 else 0) for i in range(width)]
        for k in range(64):
            carry = planes[k, part] ^ flips[k]
            for i in range(width):
                counter[i], carry = counter[i] ^ carry, counter[i] & carry
            open_ &= ~carry
            if k % 8 == 7 and not open_.any():
                break
        found[part] = open_
    return found


def forest(codes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the codes as far as steps of at most ``radius`` bits do, one for each code reached."""
    planes = bit_planes(codes)
    left = np.packbits(np.ones(len(codes), dtype=np.uint8), bitorder="little")
    left = np.pad(left, (0, -len(left) % 8)).view(np.uint64)
    values, links = codes.tolist(), []
    seen = np.zeros(len(codes), dtype=bool)
    for seed in range(len(codes)):
        if seen[seed]:
            continue
        seen[seed] = True
        left[seed >> 6] &= ~np.uint64(1 << (seed & 63))
        reached = [seed]
        while reached:
            now = values[reached.pop()]
            hits = near(planes, now, left, radius)
            if hits.any():
                left &= ~hits
                new = np.flatnonzero(np.unpackbits(hits.view(np.uint8), bitorder="little")).tolist()
                seen[new] = True
                links += [(values[seed], values[k]) for k in new]
                reached += new
    return links


def _bucket_links(keys: np.ndarray, codes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within the buckets, which are runs of equal keys."""
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    sizes = np.diff(cuts)
    links: list[tuple[int, int]] = []
    pairs = cuts[:-1][sizes == 2]  # most buckets: both codes of all of them are compared in one pass
    if len(pairs):
        apart = codes[pairs] ^ codes[pairs + 1]
        planes = bit_planes(apart)
        every = np.full(planes.shape[1], 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
        hits = np.unpackbits(near(planes, 0, every, radius).view(np.uint8), bitorder="little")[:len(pairs)]
        links += [(int(codes[p]), int(codes[p + 1])) for p in pairs[hits == 1]]
    for at, size in zip(cuts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        links += forest(codes[at:at + size], radius)
    return links


def links_within(codes: DataFrame, radius: int = RADIUS, agree: int = AGREE) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``code`` values that connect all those within ``radius`` bits."""
    cuts = [round(64 * i / (radius + agree)) for i in range(radius + agree + 1)]
    blocks = [sum(1 << k for k in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(pair) for pair in combinations(blocks, agree)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = codes.select("code", F.explode(F.array(*[
        F.struct(F.lit(i).alias("band"), F.col("code").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(signed)])).alias("key")).select("code", F.xxhash64("key.band", "key.bits").alias("key"))
    # A bucket beyond one task's size is cut into tiles, and every two tiles meet in a bucket of their own.
    large = keyed.groupBy("key").count().where(F.col("count") > TILE).withColumn(
        "tiles", F.ceil(F.col("count") / TILE).cast("int")).select("key", "tiles").checkpoint()
    if not large.isEmpty():
        tile = F.pmod(F.xxhash64("code"), F.col("tiles")).cast("int")
        meets = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.xxhash64("key", F.least(t, tile), F.greatest(t, tile)))
        keyed = keyed.join(large, "key", "left").select("code", F.explode(
            F.when(F.col("tiles").isNull(), F.array("key")).otherwise(meets)).alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            found = np.array(_bucket_links(keys, values.view(np.uint64), radius), dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pa.record_batch({"a": found[:, 0], "b": found[:, 1]})

        keys, values, held = [], [], 0
        for batch in batches:
            keys.append(batch["key"].to_numpy())
            values.append(batch["code"].to_numpy())
            held += len(batch)
            if held >= 1 << 20:
                k, v = np.concatenate(keys), np.concatenate(values)
                whole = int(np.searchsorted(np.cumsum(k[::-1] != k[-1]), 1))  # rows of the last bucket, still open
                if whole < len(k):
                    cut = len(k) - whole
                    yield rows(k[:cut], v[:cut])
                    k, v = k[cut:], v[cut:]
                keys, values, held = [k], [v], 0
        if keys:
            yield rows(np.concatenate(keys), np.concatenate(values))

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def _grouped(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The fingerprints with ``group``, which tells groups of near-duplicates apart, and ``component_id``, the group's smallest id."""
    coded = store(fingerprints(docs, shingle), "fingerprints")
    codes = store(coded.groupBy("code").agg(F.min("doc_id").alias("least")), "codes")
    found = connected_components(links_within(codes.select("code"), radius))
    # The smallest code of a component has no row there; it stands for itself.
    groups = codes.join(found.withColumnRenamed("node", "code"), "code", "left").withColumn("group", F.coalesce("component", "code"))
    least = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    return coded.join(groups.select("code", "group").join(least, "group"), "code")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; ``component_id`` is the smallest
    ``doc_id`` reachable over links, the document's own included. One row per input row. Texts
    without words have fingerprint zero and are linked like any others; a missing id is never the smallest unless alone.
    """
    return _grouped(docs, shingle, radius).select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Row keys of the documents to keep: of each group of near-duplicates the one with the smallest id.

    Of rows in a group that repeat this id, the one with the longest text stays. ``docs`` must have row keys.
    """
    first = _grouped(docs).where("doc_id <=> component_id").select(ROW_KEY, "group")
    text = text_or_empty()
    order = docs.select(ROW_KEY, F.struct((-F.char_length(text)).alias("less"), F.xxhash64(text).alias("hash"), ROW_KEY).alias("best"))
    return first.join(order, ROW_KEY).groupBy("group").agg(F.min("best").alias("best")).select(f"best.{ROW_KEY}")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same word sequences."""
    return near_duplicates(read_table(spark, folder, "documents"))
