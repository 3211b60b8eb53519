"""The costed order lines and the order-line revenue fact.

``cost_items`` attaches the unit cost of the stock unit each line sold (a LEFT join, so unmatched
lines survive with an unknown cost that stays visible); ``attach_order`` takes customer and date from
the parent order (an INNER join, justified by the staging relationship test); ``fct_order_items``
adds profit, margin, outcome flags and fulfilment durations. Both joins are equi-joins on keys that
grow with the data, so neither side is broadcast by hint: adaptive execution picks broadcast only
when a side is measured small at run time, and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_mart.functions import measures as m
from retail_mart.operators.joins import left_join_spreading_nulls

COSTED_COLUMNS = [
    "order_item_id", "order_id", "product_id", "inventory_item_id", "status", "sale_price",
    "product_cost", "item_created_at", "shipped_at", "delivered_at", "returned_at",
]

FACT_COLUMNS = [
    "order_item_id", "order_id", "customer_id", "product_id", "order_date", "status",
    "sale_price", "product_cost", "gross_profit", "margin_pct", "is_returned", "is_cancelled",
    "days_to_ship", "days_to_deliver",
]


def cost_items(items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Staged lines LEFT JOIN staged stock on ``inventory_item_id``; ``cost`` becomes ``product_cost``.

    A line with a NULL or unmatched stock id appears once with a NULL cost; a stock id stored twice
    yields two rows (the grain audit reports it). A missing cost is never filled in.
    """
    lines = items.select(
        "order_item_id", "order_id", "product_id", "inventory_item_id", "status", "sale_price",
        F.col("ordered_at").alias("item_created_at"), "shipped_at", "delivered_at", "returned_at",
    )
    stock = inventory.select("inventory_item_id", F.col("cost").alias("product_cost"))
    return left_join_spreading_nulls(lines, stock, "inventory_item_id").select(*COSTED_COLUMNS)


def attach_order(costed: DataFrame, orders: DataFrame) -> DataFrame:
    """Costed lines INNER JOIN staged orders: customer and order date come from the order."""
    parent = orders.select("order_id", "customer_id", "ordered_at")
    return costed.join(parent, "order_id", "inner")


def fct_order_items(costed: DataFrame, orders: DataFrame) -> DataFrame:
    """The 14-column order-line fact from costed lines and staged orders."""
    joined = attach_order(costed, orders)
    day = m.order_date(F.col("ordered_at"))
    profit = m.gross_profit(F.col("sale_price"), F.col("product_cost"))
    return joined.select(
        "order_item_id", "order_id", "customer_id", "product_id",
        day.alias("order_date"), "status", "sale_price", "product_cost",
        profit.alias("gross_profit"),
        m.margin(profit, F.col("sale_price")).alias("margin_pct"),
        m.is_returned(F.col("returned_at")).alias("is_returned"),
        m.is_cancelled(F.col("status")).alias("is_cancelled"),
        m.days_since_order(F.col("shipped_at"), day).alias("days_to_ship"),
        m.days_since_order(F.col("delivered_at"), day).alias("days_to_deliver"),
    )
