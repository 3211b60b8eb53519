"""Shared pieces of the streaming jobs: stream sources, state folders and run helpers."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from retail_mart.functions.dates import utc_date
from retail_mart.settings import shared_dir
from retail_mart.sources.schema import require_sources
from retail_mart.sources.store import path_exists
from retail_mart.sources.tables import SOURCE_FILES, source_path

# Layout version of stream checkpoints and keyed state tables. A change to a stream's state schema
# or output layout bumps it, so a new build starts fresh state instead of resuming incompatible state.
STATE_LAYOUT = "v4"

# Source files that a micro-batch takes at once. Every batch has costs of its own, such as reading the tables that it is joined
# with and the stored table that it is merged into, so a long history is read in few large batches.
BATCH_BYTES = 1 << 30
ONE_FILE = 1


def stream_source(spark: SparkSession, root: str, name: str, schema, batch_bytes: int | None = None) -> DataFrame:
    """A source table read as a file stream in file order, in micro-batches of about ``batch_bytes`` (``BATCH_BYTES``) and at least one file.

    The path is given as a glob so that a single-file table and a folder of files both work. A source that lacks a column
    staging reads, or has it mistyped, stops the job before its stream starts.
    """
    if path_exists(spark, source_path(root, name)):
        require_sources(spark, root, (name,))
    stem = SOURCE_FILES.get(name, name)
    path = f"{root.rstrip('/')}/{stem}.parque[t]"
    return (spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", batch_bytes or BATCH_BYTES)
            .parquet(path))


def gather_days(source: DataFrame, at: str) -> DataFrame:
    """Rows of a stream source brought together by the UTC date of ``at``, so that a batch writes few files a day, by many tasks.

    Tasks get about equally many rows, in the order of their dates: small days share a task and a large day is split by ``id``.
    A batch so writes no more files than it has days and tasks together.
    """
    tasks = int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return source.repartitionByRange(tasks, utc_date(F.col(at)), F.xxhash64("id"))


def state_root(spark: SparkSession, root: str, warehouse: str | None = None) -> str:
    """Folder for a stream's stored tables and checkpoints, tied to the source folder it reads.

    Streams are stateful across runs: a table built from one source must never receive rows from
    another, so the folder name carries a digest of the source path.
    """
    base = warehouse or f"{shared_dir(spark)}/retail_mart/streams"
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base}/{STATE_LAYOUT}/{digest}"


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None):
    """Start ``writer`` with the available-now trigger, wait for it to finish and return the query."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    return query
