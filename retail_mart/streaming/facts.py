"""Order-line streams and incremental maintenance of the stored fact.

Order lines arrive as a stream; orders and stock are read as tables. Each arriving line is staged,
costed and dated exactly as the batch fact defines it, through stream-static joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.functions.dates import month_start
from retail_mart.functions.money import MONEY_DECIMAL
from retail_mart.operators import facts, slicing, staging
from retail_mart.plans import models as mdl
from retail_mart.settings import DEFAULT_AS_OF, DEFAULT_CUTOFF, as_utc, warehouse_root
from retail_mart.sources import store
from retail_mart.sources.tables import ORDER_ITEMS_SCHEMA, read_source
from retail_mart.streaming.common import run_available, state_root, stream_source

FIRST_AS_OF = as_utc("2025-07-01T00:00:00")


def fact_of_lines(spark: SparkSession, root: str, lines: DataFrame, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fact rows of the given source order lines (lines without a staged parent order drop out)."""
    orders_src = read_source(spark, root, "orders")
    order_slice = slicing.slice_since(orders_src, "created_at", cutoff)
    lines = slicing.slice_by_parent(lines, order_slice, "order_id")
    staged_lines = staging.stg_order_items(lines, as_of)
    stock = staging.stg_inventory_items(
        slicing.slice_since(read_source(spark, root, "inventory_items"), "created_at", cutoff))
    orders = staging.stg_orders(order_slice, as_of)
    return facts.fct_order_items(facts.cost_items(staged_lines, stock), orders)


def fact_stream(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fact rows for order lines as they arrive."""
    return fact_of_lines(spark, root, stream_source(spark, root, "order_items", ORDER_ITEMS_SCHEMA), cutoff, as_of)


def latest_lines(lines: DataFrame) -> DataFrame:
    """Of each line id the version that arrived last: in the newest file, there the last row."""
    columns = [c for c in lines.columns if c != "arrived"]
    newest = lines.groupBy("id").agg(F.max_by(F.struct(*columns), "arrived").alias("line"))
    return newest.select("line.*")


def _month_bucket() -> F.Column:
    return month_start(F.col("order_date"))


def stream_fact_upsert(spark: SparkSession, root: str, warehouse: str | None = None,
                       cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Upsert each arriving line into the stored fact by ``order_item_id``.

    The stored fact is partitioned by order month; a micro-batch rewrites only the months whose
    rows it actually changes, and replaying a batch after a restart changes nothing.
    """
    base = state_root(spark, root, warehouse)
    table = f"{base}/fct_order_items_upserted"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = collapse_repeats(fact_of_lines(spark, root, latest_lines(batch), cutoff, as_of))
        store.merge_by_key(spark, table, latest, ["order_item_id"], "order_month", _month_bucket())

    arrived = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    lines = stream_source(spark, root, "order_items", ORDER_ITEMS_SCHEMA).select("*", arrived.alias("arrived"))
    writer = lines.writeStream.foreachBatch(upsert)
    run_available(writer, f"{base}/_checkpoints/fct_order_items_upserted")
    stored = store.read_keyed(spark, table)
    if stored is None:
        return mdl.fact(spark, root, cutoff, as_of).limit(0)
    return stored.select(*facts.FACT_COLUMNS)


def stream_revenue_daily(spark: SparkSession, root: str, warehouse: str | None = None,
                         cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily items, revenue, profit and returns kept current as order lines stream in.

    A streaming aggregation by order date keeps one running row per day in the checkpointed state
    store (money summed as exact decimals); each micro-batch's changed days are upserted into the
    stored daily table, so a restart replays into the same values instead of double counting.
    """
    base = state_root(spark, root, warehouse)
    table = f"{base}/revenue_daily"
    daily = fact_stream(spark, root, cutoff, as_of).groupBy(F.col("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.sum(F.col("sale_price").cast(MONEY_DECIMAL)).alias("rev"),
        F.sum(F.col("gross_profit").cast(MONEY_DECIMAL)).alias("profit"),
        F.count_if(F.col("is_returned")).alias("returned_items"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("day", "items_sold", F.col("rev").cast("double").alias("gross_revenue"),
                            F.col("profit").cast("double").alias("gross_profit"), "returned_items")
        store.merge_by_key(spark, table, rows, ["day"], "month", month_start(F.col("day")))

    writer = daily.writeStream.outputMode("update").foreachBatch(upsert)
    run_available(writer, f"{base}/_checkpoints/revenue_daily")
    cols = ["day", "items_sold", "gross_revenue", "gross_profit", "returned_items"]
    stored = store.read_keyed(spark, table)
    if stored is None:
        return spark.createDataFrame([], "day date, items_sold bigint, gross_revenue double, "
                                         "gross_profit double, returned_items bigint")
    return stored.select(*cols)


def collapse_repeats(fact: DataFrame) -> DataFrame:
    """One row per order line id (repeated copies of a line are identical)."""
    return fact.dropDuplicates(["order_item_id"])


def incremental_fact_merge(spark: SparkSession, root: str, warehouse: str | None = None,
                           cutoff=DEFAULT_CUTOFF, first_as_of=FIRST_AS_OF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bring a fact stored at ``first_as_of`` up to ``as_of`` by merging instead of rebuilding.

    The first run stores the fact (repeats collapsed) partitioned by order month. The second run
    merges the fact at ``as_of`` by ``order_item_id``: new ids are inserted, changed rows replaced,
    ids no longer present deleted; only months with a change are rewritten, and running the merge
    again rewrites nothing. Returns the stored table after the merge.
    """
    base = f"{warehouse or warehouse_root(spark)}/incremental"
    table = f"{state_root(spark, root, base)}/fct_order_items"
    first = collapse_repeats(mdl.fact(spark, root, cutoff, first_as_of))
    if store.read_keyed(spark, table) is None:
        store.merge_by_key(spark, table, first, ["order_item_id"], "order_month", _month_bucket())
    later = collapse_repeats(mdl.fact(spark, root, cutoff, as_of))
    later = later.checkpoint()
    current = store.read_keyed(spark, table).select("order_item_id")
    gone = current.join(later.select("order_item_id"), "order_item_id", "left_anti")
    store.merge_by_key(spark, table, later, ["order_item_id"], "order_month", _month_bucket(), deletes=gone)
    return store.read_keyed(spark, table).select(*facts.FACT_COLUMNS)
