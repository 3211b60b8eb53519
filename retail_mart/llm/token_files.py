"""Token counts of documents in flat token files.

A token file is nothing but ids: the documents one after another, each followed by an end id, with no index.
The scan cuts files into blocks, finds the end ids of a block with one vector comparison, and stitches documents
that run over block boundaries by a prefix scan over the blocks of a file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_mart import settings
from retail_mart.llm.common import read_table
from retail_mart.llm.tokens import tokenizer_path, word_tokenizer

WORDS_HELD = 125_000  # fewer than the tokenizer's own bound: texts wait in memory for Spark to write them
END = 49407  # the tokenizer's <|endoftext|>, which no text yields
BLOCK = 1 << 18
ROWS = 1000
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
FILE = r"part-(\d+)[^/]*$"


def write_token_files(docs: DataFrame, folder: str, path: str, end: int = END) -> None:
    """Write the texts as flat files of little-endian 16-bit ids below the new ``folder``, one for each partition of ``docs``.

    Spark's text writer puts the end id, as its line separator, after each document. A missing or empty text is an end
    id alone. The same task writes the texts to ``content=tokens`` and, under the same file number, each document's place
    and ``doc_id`` to ``content=names``, so both have one order, however the input is split or a task repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, place = word_tokenizer(path, "H", True, WORDS_HELD), 0
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.slice(at, ROWS)
                places = pa.array(range(place, place + len(rows))).cast(pa.string())
                place += len(rows)
                names = pc.binary_join_element_wise(places, rows["doc_id"].cast(pa.string()), " ", null_handling="skip")
                for content, lines in (("tokens", pa.array(tokenizer.encode(rows["text"]), pa.binary())), ("names", names.cast(pa.binary()))):
                    yield pa.record_batch({"content": pa.array([content] * len(rows)), "line": lines})

    spark = docs.sparkSession
    lines = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("binary").alias("text")).mapInArrow(run, "content string, line binary")
    separator = end.to_bytes(2, "little").decode("latin-1")
    # With a writer open for each folder, Spark leaves the rows in their order; else it would sort them by folder.
    before = spark.conf.get(WRITERS)
    spark.conf.set(WRITERS, "2")
    try:
        (lines.select("content", F.col("line").cast("string")).write.partitionBy("content").option("maxRecordsPerFile", 0)
         .option("encoding", "ISO-8859-1").option("lineSep", separator).text(folder))
    finally:
        spark.conf.set(WRITERS, before)


def find_documents(spark: SparkSession, folder: str, end: int = END, block: int = BLOCK) -> DataFrame:
    """``file`` (the number in its name), ``place`` (0 for its first document) and ``n_tokens`` (without the end id) of all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"]):
                ids = np.frombuffer(content.as_buffer(), dtype="<u2")
                ends = [np.flatnonzero(ids[at:at + block] == end) + at for at in range(0, len(ids), block)]
                yield pa.record_batch({"file": pa.array([file.as_py()] * len(ends), pa.int32()), "block": pa.array(range(len(ends)), pa.int32()),
                                       "ends": pa.array(ends, pa.list_(pa.int64()))})

    contents = spark.read.format("binaryFile").load(f"{folder}/content=tokens").select(
        F.regexp_extract("path", FILE, 1).cast("int").alias("file"), "content")
    blocks = contents.mapInArrow(run, "file int, block int, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.select("file", "ends", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("found"),
                             F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)).alias("last"))
    one = stitched.select("file", "found", "last", "ends", F.posexplode("ends").alias("k", "stop"))
    before = F.when(F.col("k") == 0, F.col("last")).otherwise(F.get("ends", F.col("k") - 1))
    return one.select("file", (F.col("found") + F.col("k")).alias("place"), (F.col("stop") - before - 1).alias("n_tokens"))


def find_names(spark: SparkSession, folder: str, end: int = END) -> DataFrame:
    """``file``, ``place`` and ``doc_id`` (as text) of all documents in the token files of ``folder``."""
    lines = spark.read.option("encoding", "ISO-8859-1").option("lineSep", end.to_bytes(2, "little").decode("latin-1")).text(f"{folder}/content=names")
    parts = F.split("value", " ", 2)
    return lines.select(F.regexp_extract("_metadata.file_path", FILE, 1).cast("int").alias("file"),
                        F.get(parts, F.lit(0)).cast("long").alias("place"), F.get(parts, F.lit(1)).alias("doc_id"))


def token_counts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document, counted in the token files written for them.

    One row per input row, repeated and missing ids included. An empty table gives an empty result. A document without a
    count, or a count without a document, is an error.
    """
    spark = docs.sparkSession
    if docs.isEmpty():
        return docs.select("doc_id", F.lit(0).cast("long").alias("n_tokens"))
    folder = settings.run_scratch(spark, "token-files")
    write_token_files(docs, folder, path)
    names = find_names(spark, folder).withColumn("named", F.lit(True))
    both = names.join(find_documents(spark, folder), ["file", "place"], "full")
    lost = F.raise_error(F.lit("token files and document names do not match")).cast("long")
    return both.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType),
                       F.when(F.col("named") & F.col("n_tokens").isNotNull(), F.col("n_tokens")).otherwise(lost).alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, by scanning the corpus as flat token files."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_path())
