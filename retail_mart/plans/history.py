"""History of changing rows: what daily snapshots of the orders saw, kept as versions with the days they held.

A stored history is extended by later snapshots. A snapshot opens a version where an order looks different from its
current version and closes the one it replaces; only the months that hold such versions are written anew.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.functions.dates import month_start, utc_date
from retail_mart.plans import models as mdl
from retail_mart.settings import DEFAULT_AS_OF, DEFAULT_CUTOFF, as_utc, warehouse_root
from retail_mart.sources import store
from retail_mart.streaming.common import state_root

STEPS = ("shipped_at", "delivered_at", "returned_at")
COLUMNS = ("order_id", "customer_id", *STEPS, "valid_from", "valid_to")
MONTH = "valid_month"


def _seen_from(time: Column) -> Column:
    """The first snapshot, taken at 00:00 UTC of its day, that something of ``time`` lies before."""
    return F.date_add(utc_date(time), 1)


def _same_steps(a: Column, b: Column) -> Column:
    same = [a[c].eqNullSafe(b[c]) for c in STEPS]
    return same[0] & same[1] & same[2]


def changes_seen(orders: DataFrame, current: DataFrame, first: date, last: date) -> DataFrame:
    """What the snapshots of the days ``first`` to ``last`` change: versions they open, and current ones they close.

    ``orders`` are staged orders, each id once; ``current`` holds the versions that are open before ``first``. A snapshot sees the
    orders placed before it; a step at or after it is seen as missing. All days are worked out in one pass:
    between the first day and the days when a step comes into view, an order looks the same.
    """
    placed = F.greatest(_seen_from(F.col("ordered_at")), F.lit(first))
    days = F.array_sort(F.array_distinct(F.filter(
        F.array(placed, *(F.greatest(_seen_from(F.col(c)), placed) for c in STEPS)), lambda d: d.isNotNull() & (d <= F.lit(last)))))

    def look(day: Column) -> Column:
        return F.struct(*(F.when(_seen_from(F.col(c)) <= day, F.col(c)).alias(c) for c in STEPS), day.alias("valid_from"))

    held = current.select("order_id", F.struct("customer_id", *STEPS, "valid_from").alias("held"))
    seen = (orders.where(F.col("ordered_at").isNotNull()).select("order_id", "customer_id", F.transform(days, look).alias("looks"))
            .where(F.size("looks") > 0).join(held, "order_id", "left"))
    # The first of these days changes nothing if the order still looks like its current version.
    still = F.col("held").isNotNull() & _same_steps(F.col("looks")[0], F.col("held"))
    seen = seen.withColumn("looks", F.when(still, F.slice("looks", F.lit(2), F.size("looks") - 1)).otherwise(F.col("looks"))).where(F.size("looks") > 0)
    next_days = F.concat(F.slice("looks.valid_from", F.lit(2), F.size("looks") - 1), F.array(F.lit(None).cast("date")))
    opened = seen.select("order_id", "customer_id", F.explode(F.arrays_zip("looks", next_days.alias("until"))).alias("version")).select(
        "order_id", "customer_id", "version.looks.*", F.col("version.until").alias("valid_to"))
    closed = seen.where(F.col("held").isNotNull()).select("order_id", "held.*", F.col("looks")[0]["valid_from"].alias("valid_to"))
    return opened.select(*COLUMNS).unionByName(closed.select(*COLUMNS))


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored history; ``None`` before its first snapshot."""
    stored = store.read_keyed(spark, f"{path}/versions")
    return stored and stored.select(*COLUMNS)


def last_snapshot(spark: SparkSession, path: str) -> date | None:
    """The day of the latest snapshot that the stored history has."""
    days = [n.removeprefix("day=") for n in store.list_children(spark, f"{path}/days") if n.startswith("day=")]
    return date.fromisoformat(max(days)) if days else None


def add_snapshots(orders: DataFrame, path: str, last: date, first: date = date.min) -> DataFrame:
    """Extend the history at ``path`` by all daily snapshots up to that of ``last`` which it lacks; returns the stored history.

    A new history begins with the snapshot of ``first``. Days it has are not looked at again, so repeating them changes nothing. The
    new versions show all at once; if the job stops before its last day is noted, the next run finds them in place and goes on.
    """
    spark = orders.sparkSession
    done = last_snapshot(spark, path)
    start = first if done is None else done + timedelta(1)
    if start <= last:
        stored = read_history(spark, path)
        current = spark.createDataFrame([], _history_schema(orders)) if stored is None else stored.where("valid_to IS NULL")
        store.merge_by_key(spark, f"{path}/versions", changes_seen(orders, current, start, last), ["order_id", "valid_from"],
                           MONTH, month_start(F.col("valid_from")))
        store.write_marker(spark, f"{path}/days/day={last.isoformat()}")
    return read_history(spark, path)


def _history_schema(orders: DataFrame):
    days = F.lit(None).cast("date")
    return orders.select("order_id", "customer_id", *STEPS, days.alias("valid_from"), days.alias("valid_to")).schema


def order_status_history(spark: SparkSession, root: str, warehouse: str | None = None, cutoff=DEFAULT_CUTOFF,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every order's fulfilment as the daily snapshots from the day after ``cutoff`` to ``as_of`` saw it.

    The stored history belongs to its source folder. A later ``as_of`` adds the days since.
    """
    path = f"{state_root(spark, root, warehouse or warehouse_root(spark))}/order_status_history"
    orders = mdl.staged_models(spark, root, cutoff, as_of)["stg_orders"]
    return add_snapshots(orders, path, as_utc(as_of).date(), as_utc(cutoff).date() + timedelta(1))


def orders_as_of(history: DataFrame, day: date) -> DataFrame:
    """Each order's version that held at the snapshot of ``day``."""
    return history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
