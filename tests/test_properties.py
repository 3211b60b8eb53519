"""Properties checked on random inputs against brute force.

The slice by parent never orphans a line and keeps exactly the lines a nested loop keeps; costing
against stock with unique ids keeps the line count; grouped sums add up to the total.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retail_mart.functions.metrics import metric_columns
from retail_mart.operators import facts, slicing

BASE = datetime(2023, 12, 25, tzinfo=timezone.utc)
CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)

orders_st = st.lists(st.tuples(st.integers(1, 8), st.integers(0, 14 * 24)), max_size=12)
lines_st = st.lists(st.tuples(st.integers(1, 40), st.one_of(st.none(), st.integers(1, 10)),
                              st.one_of(st.none(), st.integers(1, 6)), st.integers(0, 14 * 24)), max_size=25)
FAST = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(orders=orders_st, lines=lines_st)
def test_slice_by_parent_matches_nested_loop(spark, orders, lines):
    o = spark.createDataFrame([(oid, BASE + timedelta(hours=h)) for oid, h in orders],
                              "order_id long, created_at timestamp")
    li = spark.createDataFrame([(i, oid, inv, BASE + timedelta(hours=h)) for i, oid, inv, h in lines],
                               "id long, order_id long, inventory_item_id long, created_at timestamp")
    got = sorted(tuple(r) for r in slicing.slice_by_parent(li, slicing.slice_since(o, "created_at", CUTOFF),
                                                           "order_id").collect())
    in_slice = {oid for oid, h in orders if BASE + timedelta(hours=h) >= CUTOFF}
    want = sorted((i, oid, inv, BASE + timedelta(hours=h)) for i, oid, inv, h in lines if oid in in_slice)
    assert [r[:3] for r in got] == [r[:3] for r in want]


@FAST
@given(lines=lines_st, costs=st.dictionaries(st.integers(1, 6), st.floats(0, 100, allow_nan=False), max_size=6))
def test_costing_keeps_lines_and_cost(spark, lines, costs):
    items = spark.createDataFrame(
        [(i, oid, 1, inv, "Complete", 10.0, BASE, None, None, None) for i, oid, inv, _ in lines],
        "order_item_id long, order_id long, product_id long, inventory_item_id long, status string, "
        "sale_price double, ordered_at timestamp, shipped_at timestamp, delivered_at timestamp, "
        "returned_at timestamp")
    stock = spark.createDataFrame([(k, v) for k, v in costs.items()], "inventory_item_id long, cost double")
    def order(row):
        return tuple((v is None, v or 0) for v in row)

    got = sorted(((r.order_item_id, r.inventory_item_id, r.product_cost)
                  for r in facts.cost_items(items, stock).collect()), key=order)
    want = sorted(((i, inv, costs.get(inv) if inv is not None else None) for i, _, inv, _ in lines), key=order)
    assert got == want


def test_grouped_sums_add_up(spark):
    from conftest import folder

    from retail_mart.plans import models as mdl

    fact = mdl.fact(spark, folder("odd"))
    total = fact.agg(*metric_columns(["gross_revenue", "items_sold"])).collect()[0]
    by_month = fact.groupBy(F.trunc("order_date", "month")).agg(*metric_columns(["gross_revenue", "items_sold"]))
    sums = by_month.agg(F.sum(F.col("gross_revenue").cast("decimal(18,6)")).cast("double"), F.sum("items_sold")).collect()[0]
    assert sums[0] == total.gross_revenue and sums[1] == total.items_sold
