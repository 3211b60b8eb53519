"""Run parameters and session-level settings shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

# The first instant of the ingested slice: facts created before it are not copied.
DEFAULT_CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)
# The run's reference instant ("today" of the shop). Rows created at or after it are future-dated
# defects and staging drops them. Live runs pass ``now_utc()`` once per run instead.
DEFAULT_AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)

# The five order and line statuses the business defines; compared exactly (case and spaces matter).
ALLOWED_STATUSES = ("Shipped", "Complete", "Returned", "Cancelled", "Processing")


def now_utc() -> datetime:
    """The current instant, read once so that every model of a run sees the same clock."""
    return datetime.now(timezone.utc)


def as_utc(value: datetime | date | str) -> datetime:
    """Normalise a cutoff or as-of value to an aware UTC datetime.

    Naive datetimes and ISO strings without an offset are taken as UTC; dates mean midnight UTC.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, datetime):
        if value.tzinfo is None:
            return value.replace(tzinfo=timezone.utc)
        return value.astimezone(timezone.utc)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    raise TypeError(f"not a timestamp: {value!r}")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and stored tables.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
    fresh folder of its own under the system temporary directory; a cluster session without it
    is an error, since a machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="retail-mart-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write into the shared folder and return that folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
    return folder


def warehouse_root(spark: SparkSession, name: str = "warehouse") -> str:
    """Default root for the tables a job stores: a ``name`` folder inside the shared folder."""
    return f"{shared_dir(spark)}/retail_mart/{name}"


def run_scratch(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder inside the shared folder for one run's private outputs."""
    return f"{shared_dir(spark)}/retail_mart/runs/{label}-{uuid.uuid4().hex[:12]}"


def use_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC, the zone every date in the warehouse is defined in."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
