"""Stored tables: whole-table replacement that never exposes a half-written table.

A table is a folder. Each full write goes into a new version folder ``v=<millis>-<id>`` inside it, and
Spark's job commit drops a ``_SUCCESS`` marker there only once every task has committed. Readers take
the newest version that carries the marker, so:

* a build that stops before its write completes leaves the previous version as the table;
* a job can rebuild a table it is reading, because the write never touches the version being read;
* a rerun simply commits a newer version.

Superseded versions are left in place (point-in-time reads stay possible); retention is the
operator's choice. Timestamps are written as ``TIMESTAMP_MICROS`` so Parquet filters can use them.

Tables that are updated by key (merges, upserts) store only changed partitions anew. A small stored
table beside them lists the partition folders in use, so a merge shows at once or not at all; see
``merge_by_key``. Per-day backfills replace single partitions of a plain folder; see ``replace_partitions``.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_mart.functions.dates import utc_date
from retail_mart.settings import ensure_checkpoint_dir, run_scratch

SUCCESS_MARKER = "_SUCCESS"
PARTITION_DATE = "created_date"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a missing partition value
FILES_PER_PARTITION = 16  # tasks that share the rows of one partition in a merge


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file, e.g. a record of a completed step."""
    p, fs = _hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed versions of a table, oldest first."""
    versions = [n for n in list_children(spark, path) if n.startswith("v=")]
    return [v for v in versions if path_exists(spark, f"{path}/{v}/{SUCCESS_MARKER}")]


def current_version(spark: SparkSession, path: str) -> str | None:
    versions = table_versions(spark, path)
    return f"{path}/{versions[-1]}" if versions else None


def _prepare(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def layout(df: DataFrame, partition_date: str | None = None, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Add the date partition column and co-locate rows by the cluster keys.

    Range partitioning on ``(date, keys)`` keeps each output file's rows sorted and close together
    while splitting a large day (or a hot key) over many tasks, so no single task writes a whole day
    and no day gets a file from every task. Without keys, a hash of the first column splits large days.
    """
    spark = df.sparkSession
    if not partition_date:
        return df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by) if cluster_by else df
    columns = df.columns
    df = df.withColumn(PARTITION_DATE, utc_date(F.col(partition_date)))
    keys = [PARTITION_DATE, *cluster_by]
    spread = [] if cluster_by else [F.xxhash64(columns[0])]
    # A set number of tasks: opening a file a day takes longer than writing few rows, so small tables gain by it too.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(tasks, *keys, *spread).sortWithinPartitions(*keys)


def write_table(
    df: DataFrame,
    path: str,
    partition_date: str | None = None,
    cluster_by: Sequence[str] = (),
    accept: Callable[[DataFrame], None] | None = None,
) -> str:
    """Replace the table at ``path`` with ``df`` and return the committed version folder.

    ``partition_date`` names a timestamp column whose UTC date becomes the ``created_date``
    partition; ``cluster_by`` co-locates rows by key inside each partition. ``accept`` gets the written
    rows before readers can see them; if it raises, the table stays as it was.
    """
    spark = df.sparkSession
    _prepare(spark)
    version = f"{path.rstrip('/')}/v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    rows = layout(df, partition_date, cluster_by)
    writer = rows.write.mode("errorifexists")
    if accept:
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    if partition_date:
        writer = writer.partitionBy(PARTITION_DATE)
    writer.parquet(version)
    if partition_date and not any(n.startswith(PARTITION_DATE) for n in list_children(spark, version)):
        # No rows, so no partition and no file: one empty file keeps the columns readable.
        writer = spark.createDataFrame([], rows.schema).write.mode("append")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", str(not accept).lower()).parquet(version)
    if accept:
        accept(read_version(spark, version))
        write_marker(spark, f"{version}/{SUCCESS_MARKER}")
    return version


def read_version(spark: SparkSession, version: str, dates: tuple | None = None) -> DataFrame:
    """Read one committed version; ``dates=(first, last)`` prunes date partitions."""
    # Spark lists a table's folders, one a day, in a task each by default; for local or near storage that takes longest.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
    df = spark.read.parquet(version)
    if PARTITION_DATE in df.columns:
        if dates is not None:
            first, last = dates
            df = df.where(F.col(PARTITION_DATE).between(F.lit(first), F.lit(last)))
        df = df.drop(PARTITION_DATE)
    return df


def read_table(spark: SparkSession, path: str, dates: tuple | None = None) -> DataFrame:
    """Read the newest committed version of a stored table."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed table at {path}")
    return read_version(spark, version, dates)


def scratch_table(df: DataFrame, label: str) -> DataFrame:
    """Store rows that one run reads several times, in a new folder of the shared storage, and read them back."""
    folder = run_scratch(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model to SQL under ``name`` without storing rows (a temporary view)."""
    df.createOrReplaceTempView(name)
    return df


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` into a partitioned folder, replacing only the partitions present in ``df``.

    The caller must not be reading ``path`` in the plan of ``df``, or the overwrite would consume its own input.
    """
    spark = df.sparkSession
    _prepare(spark)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Rows equal in ``columns``; missing values are equal to each other."""
    return reduce(and_, (left[c].eqNullSafe(right[c]) for c in columns))


def _parts(spark: SparkSession, path: str) -> tuple[StructType, list[str]] | None:
    """Columns and partition folders of a keyed table; ``None`` before its first merge is complete."""
    version = current_version(spark, f"{path}/parts")
    if version is None:
        return None
    # One row per partition and one without a folder, which holds the columns of an empty table.
    rows = spark.read.parquet(version).collect()
    return StructType.fromJson(json.loads(rows[0]["columns"])), [r["folder"] for r in rows if r["folder"]]


def _read_parts(spark: SparkSession, path: str, columns: StructType, folders: Sequence[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], columns)
    found = spark.read.schema(columns).option("basePath", f"{path}/rows").parquet(*(f"{path}/rows/{f}" for f in folders))
    return found.select(*columns.fieldNames())


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of a table that ``merge_by_key`` maintains; ``None`` before its first merge is complete."""
    parts = _parts(spark, path)
    return parts and _read_parts(spark, path, *parts)


def merge_by_key(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    partition_expr: Column,
    deletes: DataFrame | None = None,
) -> int:
    """Upsert ``updates`` into the keyed table at ``path``; optionally delete the keys in ``deletes``.

    ``updates`` has each key once. ``partition_expr`` maps a row to its partition, a date or whole number. If a
    key's partition changes, its old row goes. Only partitions with a changed row are stored anew, in a new
    folder; listing that folder is the last step, so a merge that stops halfway leaves the table as it
    was. Merging the same rows again stores nothing. Returns the number of partitions changed.
    """
    ensure_checkpoint_dir(spark)
    _prepare(spark)
    # Computed once; the steps below read it several times.
    updates = updates.withColumn(partition_col, partition_expr).checkpoint()
    columns, folders = _parts(spark, path) or (updates.schema, [])
    # Partitions are few (months, hash buckets), so their names fit the driver.
    name = F.concat(F.lit(f"{partition_col}="), F.coalesce(F.col(partition_col).cast("string"), F.lit(NULL_PARTITION)))
    if folders:
        current = _read_parts(spark, path, columns, folders)
        changed = updates.join(current, _same(updates, current, updates.columns), "left_anti").checkpoint()
        leaving = changed.select(*keys)
        if deletes is not None:
            leaving = leaving.unionByName(deletes.select(*keys))
        leaving = leaving.distinct().checkpoint()
        stale = current.join(leaving, _same(current, leaving, keys), "left_semi")
        names = {r[0] for r in changed.select(name).union(stale.select(name)).distinct().collect()}
        if not names:
            return 0
        old = _read_parts(spark, path, columns, [f for f in folders if f.split("/")[1] in names])
        merged = old.join(leaving, _same(old, leaving, keys), "left_anti").unionByName(changed)
    else:  # nothing stored to compare with
        names = {r[0] for r in updates.select(name).distinct().collect()}
        merged = updates
    folder = f"merge={uuid.uuid4().hex}"
    merged.repartition(partition_col, F.pmod(F.xxhash64(*keys), F.lit(FILES_PER_PARTITION))).write.partitionBy(
        partition_col).parquet(f"{path}/rows/{folder}")
    written = [n for n in list_children(spark, f"{path}/rows/{folder}") if n.startswith(f"{partition_col}=")]
    in_use = [f for f in folders if f.split("/")[1] not in names] + [f"{folder}/{n}" for n in written]
    listing = [(f, updates.schema.json()) for f in (None, *in_use)]
    write_table(spark.createDataFrame(listing, "folder string, columns string").coalesce(1), f"{path}/parts")
    return len(names)
