"""The reporting mart: sums by day, country and channel from which every dictionary metric follows.

The build goes layer by layer: sources to stored raw tables, staged models over those, the stored order-line fact, and the
mart from the stored fact. Each layer reads the stored one before, so the fact is computed once however many
reports read it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.functions.measures import kept
from retail_mart.functions.metrics import METRICS
from retail_mart.functions.money import MONEY_DECIMAL, msum, ratio
from retail_mart.operators.joins import left_join_spreading_nulls
from retail_mart.plans import ingestion, models as mdl
from retail_mart.plans.warehouse import store_fact
from retail_mart.settings import DEFAULT_AS_OF, DEFAULT_CUTOFF, warehouse_root
from retail_mart.sources import store
from retail_mart.sources.schema import require_sources

GRAIN = ("order_date", "country", "traffic_source")
LAYERS = ("orders", "order_items", "inventory_items", "users")


class MartTotalsError(RuntimeError):
    """The mart's sums differ from those over the fact."""


def _measures() -> tuple[dict[str, Column], dict[str, Column], dict[str, Column]]:
    """What the mart adds up over fact rows: amounts of money, counted rows, and days."""
    keep = kept(F.col("is_returned"), F.col("is_cancelled"))
    price, profit, shipped, delivered = (F.col(c) for c in ("sale_price", "gross_profit", "days_to_ship", "days_to_deliver"))
    money = {"gross_revenue": price, "gross_profit": profit, "net_revenue": F.when(keep, price), "net_profit": F.when(keep, profit),
             "return_cost": F.when(F.col("is_returned"), profit)}
    counted = {"items_sold": F.lit(1), "returned_items": F.when(F.col("is_returned"), 1), "cancelled_items": F.when(F.col("is_cancelled"), 1),
               "shipped_items": shipped, "delivered_items": delivered,
               "shipped_items_kept": F.when(keep, shipped), "delivered_items_kept": F.when(keep, delivered)}
    days = {"ship_days": shipped, "deliver_days": delivered, "ship_days_kept": F.when(keep, shipped), "deliver_days_kept": F.when(keep, delivered)}
    return money, counted, days


# Every sum of the mart, in column order.
SUMS = ("items_sold", "orders", "gross_revenue", "gross_profit", "net_revenue", "net_profit", "return_cost", "returned_items",
        "cancelled_items", "shipped_items", "ship_days", "delivered_items", "deliver_days", "shipped_items_kept", "ship_days_kept",
        "delivered_items_kept", "deliver_days_kept")


def mart_rows(fact: DataFrame, users: DataFrame) -> DataFrame:
    """The mart from the order-line fact and staged customers.

    An order has one date and one customer, so lines are first added up per order; that counts orders
    without a distinct count, and only orders, not lines, go through the join with the customers.
    """
    money, counted, days = _measures()
    per_order = fact.groupBy("order_id", "order_date", "customer_id").agg(
        *(F.sum(c.cast(MONEY_DECIMAL)).alias(n) for n, c in money.items()),
        *(F.count(c).alias(n) for n, c in counted.items()), *(F.sum(c).alias(n) for n, c in days.items()))
    located = left_join_spreading_nulls(per_order, users.select("customer_id", "country", "traffic_source"), "customer_id")
    sums = located.groupBy(*GRAIN).agg(F.count("order_id").alias("orders"), *(F.sum(n).alias(n) for n in (*money, *counted, *days)))
    return sums.select(*GRAIN, *(F.col(n).cast("double" if n in money else "long").alias(n) for n in SUMS))


def check_totals(mart: DataFrame, fact: DataFrame) -> None:
    """Raise ``MartTotalsError`` unless each column adds up to its total over the fact."""
    money, counted, days = _measures()
    over_fact = fact.agg(F.count_distinct("order_id").alias("orders"), *(msum(c).alias(n) for n, c in money.items()),
                         *(F.count(c).alias(n) for n, c in counted.items()), *(F.sum(c).alias(n) for n, c in days.items())).first()
    over_mart = mart.agg(*((msum(F.col(n)) if n in money else F.sum(n)).alias(n) for n in SUMS)).first()
    wrong = [f"{n}: {over_mart[n]} instead of {over_fact[n]}" for n in SUMS
             if not math.isclose(over_mart[n] or 0, over_fact[n] or 0, rel_tol=1e-9, abs_tol=1e-6)]
    if wrong:
        raise MartTotalsError("the mart does not add up to the fact: " + ", ".join(wrong))


def mart_path(warehouse: str) -> str:
    return f"{warehouse}/marts/reporting_mart"


def publish_mart(fact: DataFrame, users: DataFrame, warehouse: str) -> DataFrame:
    """Store the mart as a whole, but let readers see it only once its totals are right; returns the stored copy.

    If the job stops or a total is wrong, the mart stored before remains.
    """
    version = store.write_table(mart_rows(fact, users), mart_path(warehouse), accept=lambda rows: check_totals(rows, fact))
    return store.read_version(fact.sparkSession, version)


def reporting_mart(spark: SparkSession, root: str, warehouse: str | None = None, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build raw tables, fact and mart from the sources, each from the stored layer before; returns the stored mart.

    Declared data tests are not part of it (see ``warehouse.warehouse_build``).
    """
    require_sources(spark, root, LAYERS)
    warehouse = warehouse or warehouse_root(spark)
    slices = mdl.raw_slices(spark, root, cutoff)
    raw = {name: ingestion.store_raw(slices[name], warehouse, name) for name in LAYERS}
    staged = mdl.staged_from_raw(raw, as_of)
    return publish_mart(store_fact(staged, warehouse), staged["stg_users"], warehouse)


def stored_mart(spark: SparkSession, warehouse: str | None = None) -> DataFrame:
    """The mart as last published."""
    return store.read_table(spark, mart_path(warehouse or warehouse_root(spark)))


def metrics_from_mart(mart: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """All dictionary metrics, overall or per group, from the mart's sums alone.

    ``by`` takes columns of the mart's grain or expressions over them, such as the month of ``order_date``.
    """
    money, _, _ = _measures()
    total = {n: msum(F.col(n)) if n in money else F.sum(n) for n in SUMS}
    derived = {
        "gross_margin": ratio(total["gross_profit"], total["gross_revenue"]),
        "return_rate": ratio(total["returned_items"], total["items_sold"]),
        "cancellation_rate": ratio(total["cancelled_items"], total["items_sold"]),
        "aov": ratio(total["gross_revenue"], total["orders"]),
        "avg_days_to_ship": ratio(total["ship_days"], total["shipped_items"]),
        "avg_days_to_ship_kept": ratio(total["ship_days_kept"], total["shipped_items_kept"]),
        "avg_days_to_deliver": ratio(total["deliver_days"], total["delivered_items"]),
        "avg_days_to_deliver_kept": ratio(total["deliver_days_kept"], total["delivered_items_kept"]),
    }
    return mart.groupBy(*by).agg(*((total | derived)[n].alias(n) for n in METRICS))
