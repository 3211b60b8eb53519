"""Ingestion jobs: copy bounded slices of the facts and whole dimensions into raw tables.

Raw tables are faithful copies: no renames, casts or cleaning, every source column passed through.
Fact tables are partitioned by the UTC date of ``created_at`` and clustered by their usual join key;
each table is replaced whole by committing a new version (see ``retail_mart.sources.store``).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.functions.dates import utc_date
from retail_mart.plans.models import Models, raw_slices, staged_from_raw
from retail_mart.settings import DEFAULT_AS_OF, DEFAULT_CUTOFF, warehouse_root
from retail_mart.sources import store
from retail_mart.sources.schema import assert_sources_match, require_sources, source_schema_report
from retail_mart.sources.tables import RAW_TABLES, read_source

# How each raw table is laid out: (timestamp column whose UTC date partitions it, cluster keys).
RAW_LAYOUT: dict[str, tuple[str | None, tuple[str, ...]]] = {
    "orders": ("created_at", ("user_id",)),
    "order_items": ("created_at", ("order_id",)),
    "inventory_items": ("created_at", ()),
    "events": ("created_at", ("user_id",)),
    "users": (None, ("id",)),
    "products": (None, ()),
    "distribution_centers": (None, ()),
}


def raw_table_path(warehouse: str, name: str) -> str:
    return f"{warehouse}/raw/{name}"


def fact_path(warehouse: str) -> str:
    return f"{warehouse}/marts/fct_order_items"


def store_raw(df: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Replace raw table ``name`` with ``df`` and return the stored copy read back."""
    partition_date, cluster_by = RAW_LAYOUT[name]
    version = store.write_table(df, raw_table_path(warehouse, name), partition_date, cluster_by)
    return store.read_version(df.sparkSession, version)


def read_raw(spark: SparkSession, warehouse: str, dates: tuple[date, date] | None = None) -> Models:
    """The raw tables as the last ingestion stored them, each opened when first used.

    With ``dates``, a first and a last day, of the tables that are partitioned by day only those partitions are read: orders,
    lines, stock units and events created (UTC) on those days. A line may be created some days after its order.
    """
    def opened(name: str) -> Callable[[], DataFrame]:
        dated = RAW_LAYOUT[name][0] is not None
        return lambda: store.read_table(spark, raw_table_path(warehouse, name), dates if dated else None)

    return Models({name: opened(name) for name in RAW_TABLES})


def stored_models(spark: SparkSession, warehouse: str, as_of=DEFAULT_AS_OF, dates: tuple[date, date] | None = None) -> Models:
    """Staged models over the stored raw tables, and the stored order-line fact.

    Every report, test and audit that takes a source folder takes these in its place, and then neither reads sources nor
    computes the fact again. ``dates`` bounds the raw tables as in ``read_raw``, not the fact.
    """
    staged = staged_from_raw(read_raw(spark, warehouse, dates), as_of)
    fact = {"fct_order_items": lambda: store.read_table(spark, fact_path(warehouse))}
    return Models({name: (lambda name=name: staged[name]) for name in staged} | fact)


def _ingest(spark: SparkSession, root: str, name: str, warehouse: str | None, cutoff) -> DataFrame:
    # Lines are sliced by their orders, so those are read too.
    require_sources(spark, root, ("orders", name) if name == "order_items" else (name,))
    warehouse = warehouse or warehouse_root(spark)
    return store_raw(raw_slices(spark, root, cutoff)[name], warehouse, name)


def ingest_orders(spark, root, warehouse=None, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Orders created on or after ``cutoff``, unchanged, into the raw orders table."""
    return _ingest(spark, root, "orders", warehouse, cutoff)


def ingest_order_items(spark, root, warehouse=None, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Lines whose parent order is in the slice (whatever the line's own date) into raw order lines."""
    return _ingest(spark, root, "order_items", warehouse, cutoff)


def ingest_inventory_items(spark, root, warehouse=None, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Stock received on or after ``cutoff`` (unsold units kept) into the raw inventory table."""
    return _ingest(spark, root, "inventory_items", warehouse, cutoff)


def ingest_events(spark, root, warehouse=None, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Clickstream rows stamped on or after ``cutoff``, personal data included, into raw events."""
    return _ingest(spark, root, "events", warehouse, cutoff)


def ingest_users(spark, root, warehouse=None, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The whole customer dimension, clustered by id."""
    return _ingest(spark, root, "users", warehouse, cutoff)


def ingest_products(spark, root, warehouse=None, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The whole product catalogue."""
    return _ingest(spark, root, "products", warehouse, cutoff)


def ingest_distribution_centers(spark, root, warehouse=None, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The whole distribution-centre dimension."""
    return _ingest(spark, root, "distribution_centers", warehouse, cutoff)


def raw_ingestion_run(spark: SparkSession, root: str, warehouse: str | None = None,
                      cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Check source schemas, build all seven raw tables, and report each stored table's row count.

    Stops before writing anything when a source lacks a column staging reads or has it mistyped.
    Every table is committed as a new version, so a rerun after a stop replaces partial output and
    the same inputs give the same tables and counts.
    """
    warehouse = warehouse or warehouse_root(spark)
    assert_sources_match(source_schema_report(spark, root))
    slices = raw_slices(spark, root, cutoff)
    counts = []
    for name in RAW_TABLES:
        stored = store_raw(slices[name], warehouse, name)
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return report


def raw_backfill_by_day(spark: SparkSession, root: str, warehouse: str | None = None,
                        first_day: date = date(2024, 1, 1), last_day: date = date(2025, 12, 31),
                        days_per_step: int = 1, parallel_steps: int = 8) -> DataFrame:
    """Load raw events one UTC day at a time into a day-partitioned table, resumably.

    Each step replaces only its own day partitions (dynamic partition overwrite) and then records
    the day as done; a rerun skips recorded days and resumes at the first one not completed, and a
    day loaded twice is replaced, never appended. Steps touch disjoint partitions, so up to
    ``parallel_steps`` of them run as concurrent Spark jobs. Returns the stored table.
    """
    from retail_mart.streaming.common import state_root

    require_sources(spark, root, ("events",))
    # Progress is tied to the source folder, so two sources never share a backfilled table.
    base = state_root(spark, root, f"{warehouse or warehouse_root(spark)}/backfill")
    table = f"{base}/events"
    done_dir = f"{base}/_events_days_done"
    done = set(store.list_children(spark, done_dir))
    events = read_source(spark, root, "events")
    days = [first_day + timedelta(n) for n in range((last_day - first_day).days + 1)]
    pending = [d for d in days if d.isoformat() not in done]
    steps = [pending[i:i + days_per_step] for i in range(0, len(pending), days_per_step)]
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")

    def load(step: list[date]) -> None:
        lo = F.lit(_midnight(step[0]))
        hi = F.lit(_midnight(step[-1] + timedelta(1)))
        rows = (events.where((F.col("created_at") >= lo) & (F.col("created_at") < hi))
                      .withColumn(store.PARTITION_DATE, utc_date(F.col("created_at"))))
        store.replace_partitions(rows, table, [store.PARTITION_DATE])
        for d in step:
            store.write_marker(spark, f"{done_dir}/{d.isoformat()}", "done")

    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel_steps)) as pool:
        for finished in pool.map(load, steps):
            del finished
    stored = spark.read.parquet(table) if store.path_exists(spark, table) else None
    if stored is None:
        return events.limit(0)
    return stored.drop(store.PARTITION_DATE).select(*events.columns)


def _midnight(d: date):
    from retail_mart.settings import as_utc

    return as_utc(d)
