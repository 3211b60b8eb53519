"""The metric dictionary: named aggregates over the order-line fact.

Every metric is an aggregate ``Column`` over fact rows, so one ``groupBy(...).agg(...)`` computes any
set of them at any grain in a single pass with map-side partial aggregation. Ratios are ratios of
sums recomputed inside each group, never averages of row ratios, and are NULL on a zero divisor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from retail_mart.functions.measures import kept
from retail_mart.functions.money import msum, ratio


def _keep() -> Column:
    # A row whose keep flag is NULL (NULL status) is not kept: when() treats NULL as false.
    return kept(F.col("is_returned"), F.col("is_cancelled"))


def gross_revenue() -> Column:
    return msum(F.col("sale_price"))


def gross_profit() -> Column:
    return msum(F.col("gross_profit"))


def gross_margin() -> Column:
    return ratio(gross_profit(), gross_revenue())


def items_sold() -> Column:
    return F.count(F.lit(1))


def return_rate() -> Column:
    return ratio(F.count_if(F.col("is_returned")), items_sold())


def cancellation_rate() -> Column:
    return ratio(F.count_if(F.col("is_cancelled")), items_sold())


def net_revenue() -> Column:
    return msum(F.when(_keep(), F.col("sale_price")))


def net_profit() -> Column:
    return msum(F.when(_keep(), F.col("gross_profit")))


def return_cost() -> Column:
    """Profit of returned lines (the profit the returns take away), not their cost."""
    return msum(F.when(F.col("is_returned"), F.col("gross_profit")))


def orders() -> Column:
    """Exact distinct non-NULL orders."""
    return F.count_distinct(F.col("order_id"))


def aov() -> Column:
    return ratio(gross_revenue(), orders())


def avg_days_to_ship() -> Column:
    return F.avg(F.col("days_to_ship"))


def avg_days_to_ship_kept() -> Column:
    return F.avg(F.when(_keep(), F.col("days_to_ship")))


def avg_days_to_deliver() -> Column:
    return F.avg(F.col("days_to_deliver"))


def avg_days_to_deliver_kept() -> Column:
    return F.avg(F.when(_keep(), F.col("days_to_deliver")))


# Output column name -> aggregate, in report column order.
METRICS: dict[str, Callable[[], Column]] = {
    "gross_revenue": gross_revenue,
    "gross_profit": gross_profit,
    "gross_margin": gross_margin,
    "return_rate": return_rate,
    "cancellation_rate": cancellation_rate,
    "net_revenue": net_revenue,
    "net_profit": net_profit,
    "return_cost": return_cost,
    "items_sold": items_sold,
    "orders": orders,
    "aov": aov,
    "avg_days_to_ship": avg_days_to_ship,
    "avg_days_to_ship_kept": avg_days_to_ship_kept,
    "avg_days_to_deliver": avg_days_to_deliver,
    "avg_days_to_deliver_kept": avg_days_to_deliver_kept,
}


def metric_columns(names=None) -> list[Column]:
    """Aliased aggregate columns for ``names`` (all metrics by default), in dictionary order."""
    chosen = list(METRICS) if names is None else list(names)
    unknown = [n for n in chosen if n not in METRICS]
    if unknown:
        raise KeyError(f"unknown metrics: {unknown}")
    return [METRICS[n]().alias(n) for n in chosen]
