"""Row-level measures of the order-line fact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retail_mart.functions.dates import days_between, utc_date


def order_date(ordered_at: Column) -> Column:
    """UTC calendar date of the parent order."""
    return utc_date(ordered_at)


def gross_profit(sale_price: Column, product_cost: Column) -> Column:
    """Sale price minus unit cost; NULL when either is unknown (never filled with 0)."""
    return sale_price - product_cost


def margin(profit: Column, sale_price: Column) -> Column:
    """Profit as a fraction of price; NULL on a zero or NULL price."""
    return F.try_divide(profit, sale_price)


def is_returned(returned_at: Column) -> Column:
    """A line is returned when it has a return time, whatever its status; never NULL."""
    return returned_at.isNotNull()


def is_cancelled(status: Column) -> Column:
    """Exact, case- and space-sensitive status test; NULL status gives NULL."""
    return status == F.lit("Cancelled")


def days_since_order(ts: Column, order_day: Column) -> Column:
    """Calendar days from the order date to the UTC date of ``ts`` (23:59 to 00:01 is one day).

    NULL while the step has not happened; negative values are kept as they are.
    """
    return days_between(utc_date(ts), order_day)


def kept(returned: Column, cancelled: Column) -> Column:
    """Three-valued "kept" flag: neither returned nor cancelled. NULL means not kept."""
    return ~returned & ~cancelled
