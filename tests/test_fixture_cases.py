"""Hand-worked cases: slice boundaries, NULLs, durations across midnight, and every metric.

The rows below are made up for the test; users 1 and 2 exist and every line is product 1.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from retail_mart.functions.metrics import metric_columns
from retail_mart.operators import facts, quality, slicing, staging

UTC = timezone.utc
CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)
AS_OF = datetime(2024, 6, 1, tzinfo=UTC)


def ts(y, m, d, hh=0, mm=0):
    return datetime(y, m, d, hh, mm, tzinfo=UTC)


ORDERS = [  # order_id, user_id, status, gender, created_at, returned_at, shipped_at, delivered_at, num_of_item
    (1, 1, "Processing", "F", ts(2023, 12, 30, 10), None, None, None, 1),
    (2, 1, "Complete", "F", ts(2024, 1, 1), None, None, None, 2),
    (3, 2, "Shipped", "M", ts(2024, 3, 1, 23, 59), None, None, None, 5),
    (4, 2, "Processing", "M", ts(2024, 6, 1), None, None, None, 1),
]
ORDERS_DDL = ("order_id long, user_id long, status string, gender string, created_at timestamp, "
              "returned_at timestamp, shipped_at timestamp, delivered_at timestamp, num_of_item long")
INVENTORY = [(101, 1, ts(2023, 12, 15), None, 10.0), (102, 1, ts(2024, 1, 1), None, 40.0),
             (103, 1, ts(2024, 2, 1), None, 20.0), (104, 1, ts(2024, 2, 1), None, 5.0),
             (105, 1, ts(2024, 2, 1), None, 10.0), (106, 1, ts(2024, 2, 1), None, 8.0)]
INVENTORY_DDL = "id long, product_id long, created_at timestamp, sold_at timestamp, cost double"
ITEMS = [  # id, order, user, inventory, status, price, created, shipped, delivered, returned
    (1, 1, 1, 107, "Processing", 30.0, ts(2024, 1, 2), None, None, None),
    (2, 2, 1, 101, "Complete", 50.0, ts(2023, 12, 31, 23), ts(2024, 1, 2), ts(2024, 1, 5), None),
    (3, 2, 1, 102, "Returned", 100.0, ts(2024, 1, 1, 1), ts(2024, 1, 4), ts(2024, 1, 7), ts(2024, 1, 10)),
    (4, 3, 1, 103, "Shipped", 80.0, ts(2024, 3, 1, 23, 59), ts(2024, 3, 2, 0, 1), None, None),
    (5, 3, 2, 104, "Cancelled", 20.0, ts(2024, 3, 2), None, None, None),
    (6, 3, 2, 105, "Processing", 0.0, ts(2024, 3, 2), None, None, None),
    (7, 3, 2, 106, None, 10.0, ts(2024, 3, 2), None, None, None),
    (8, 4, 2, 108, "Processing", 70.0, ts(2024, 5, 31, 23), None, None, None),
    (9, 3, 2, 109, "Processing", 60.0, ts(2024, 6, 2), None, None, None),
]


@pytest.fixture
def models(spark):
    orders = spark.createDataFrame(ORDERS, ORDERS_DDL)
    items = spark.createDataFrame(
        [(i, o, u, 1, inv, st, c, s, d, r, p) for i, o, u, inv, st, p, c, s, d, r in ITEMS],
        "id long, order_id long, user_id long, product_id long, inventory_item_id long, status string, "
        "created_at timestamp, shipped_at timestamp, delivered_at timestamp, returned_at timestamp, "
        "sale_price double")
    inventory = spark.createDataFrame(INVENTORY, INVENTORY_DDL)
    order_slice = slicing.slice_since(orders, "created_at", CUTOFF)
    return {
        "raw_orders": order_slice,
        "raw_items": slicing.slice_by_parent(items, order_slice, "order_id"),
        "stg_orders": staging.stg_orders(order_slice, AS_OF),
        "stg_order_items": staging.stg_order_items(slicing.slice_by_parent(items, order_slice, "order_id"), AS_OF),
        "stg_inventory_items": staging.stg_inventory_items(slicing.slice_since(inventory, "created_at", CUTOFF)),
    }


def build_fact(m):
    return facts.fct_order_items(facts.cost_items(m["stg_order_items"], m["stg_inventory_items"]), m["stg_orders"])


def test_slices_keep_lines_with_their_parent(models):
    assert sorted(r.order_id for r in models["raw_orders"].collect()) == [2, 3, 4]
    assert sorted(r.id for r in models["raw_items"].collect()) == [2, 3, 4, 5, 6, 7, 8, 9]
    assert sorted(r.order_item_id for r in models["stg_order_items"].collect()) == [2, 3, 4, 5, 6, 7, 8]


def test_fact_rows(models):
    got = {r.order_item_id: r for r in build_fact(models).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6, 7]
    expected = {  # customer, order_date, cost, profit, margin, returned, cancelled, ship, deliver
        2: (1, date(2024, 1, 1), None, None, None, False, False, 1, 4),
        3: (1, date(2024, 1, 1), 40.0, 60.0, 0.6, True, False, 3, 6),
        4: (2, date(2024, 3, 1), 20.0, 60.0, 0.75, False, False, 1, None),
        5: (2, date(2024, 3, 1), 5.0, 15.0, 0.75, False, True, None, None),
        6: (2, date(2024, 3, 1), 10.0, -10.0, None, False, False, None, None),
        7: (2, date(2024, 3, 1), 8.0, 2.0, 0.2, False, None, None, None),
    }
    for k, e in expected.items():
        r = got[k]
        assert (r.customer_id, r.order_date, r.product_cost, r.gross_profit) == e[:4]
        assert (r.margin_pct is None and e[4] is None) or r.margin_pct == pytest.approx(e[4])
        assert (r.is_returned, r.is_cancelled, r.days_to_ship, r.days_to_deliver) == e[5:]


def test_metrics(models):
    m = build_fact(models).agg(*metric_columns()).collect()[0].asDict()
    assert m["gross_revenue"] == 260.0 and m["gross_profit"] == 127.0
    assert m["gross_margin"] == pytest.approx(127 / 260)
    assert m["return_rate"] == pytest.approx(1 / 6) and m["cancellation_rate"] == pytest.approx(1 / 6)
    assert (m["net_revenue"], m["net_profit"], m["return_cost"]) == (130.0, 50.0, 60.0)
    assert (m["items_sold"], m["orders"], m["aov"]) == (6, 2, 130.0)
    assert m["avg_days_to_ship"] == pytest.approx(5 / 3) and m["avg_days_to_ship_kept"] == 1.0
    assert m["avg_days_to_deliver"] == 5.0 and m["avg_days_to_deliver_kept"] == 4.0


def test_exactly_one_staging_check_fails(spark, models):
    users = spark.createDataFrame([(1,), (2,)], "customer_id long")
    products = spark.createDataFrame([(1,)], "product_id long")
    m = {**models, "stg_users": users, "stg_products": products}
    checks = [c for c in quality.STAGING_CHECKS if c.model in ("stg_order_items", "stg_orders")]
    failing = [(r.model, r.column, r.test) for r in quality.run_checks(m, checks).collect() if not r.passed]
    assert failing == [("stg_order_items", "order_id", "relationships")]
    orphans = quality.relationship_violations(m, checks).collect()
    assert [(r.value, r.child_key) for r in orphans] == [(4, 8)]


def test_repeated_stock_row_breaks_uniqueness_and_grain(spark, models):
    inv = models["stg_inventory_items"]
    doubled = inv.unionByName(inv.where(F.col("inventory_item_id") == 102))
    m = {**models, "stg_inventory_items": doubled}
    fact = build_fact(m)
    assert quality.unique(doubled, "inventory_item_id").collect()[0]["value"] == 102
    assert quality.unique(fact, "order_item_id").collect()[0]["value"] == 3
    assert fact.count() == build_fact(models).count() + 1


def test_accepted_values_is_exact_and_ignores_null(spark):
    df = spark.createDataFrame([("Shipped",), ("Shipped ",), ("complete",), (None,)], "status string")
    got = sorted((r.value, r.n) for r in quality.accepted_values(df, "status", ["Shipped", "Complete"]).collect())
    assert got == [("Shipped ", 1), ("complete", 1)]


def test_email_hash(spark):
    # Made-up addresses for the test.
    raw = spark.createDataFrame(
        [(1, "a@example.com"), (2, "A@example.com"), (3, None)],
        "id long, email string").select(
        "id", "email", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("gender", "string"), ("age", "long"), ("city", "string"), ("state", "string"),
            ("country", "string"), ("postal_code", "string"), ("latitude", "double"),
            ("longitude", "double"), ("traffic_source", "string"), ("created_at", "timestamp")]])
    got = {r.customer_id: r.email_hash for r in staging.stg_users(raw).collect()}
    assert got[1] == "08168cd80dfd534ab0f10af10f1303fe00af2d43ab5c1432360d137f8197e17a"
    assert got[2] != got[1] and len(got[2]) == 64
    assert got[3] is None


def test_basket_pairs_are_exact_when_baskets_are_split(spark):
    from itertools import combinations

    from retail_mart.plans.reports import basket_pairs

    # Made-up baskets: order 1 is large enough to be split over a grid with block=3.
    rows = [(1, p) for p in range(1, 12)] + [(2, 3), (2, 5), (3, 7)]
    baskets = spark.createDataFrame(rows, "order_id long, product_id long")
    got = sorted(tuple(r) for r in basket_pairs(baskets, block=3).collect())
    expected = sorted((o, a, b) for o in (1, 2, 3)
                      for a, b in combinations(sorted(p for oo, p in rows if oo == o), 2))
    assert got == expected


def test_next_row_across_blocks_matches_a_plain_window(spark):
    from pyspark.sql import Window

    from retail_mart.operators.sequences import with_next

    # Made-up sequences: group "a" spans several blocks of 3 positions, with a gap and a tie on position.
    rows = [("a", p, p * 10 + e, f"t{p}") for p, e in [(1, 0), (2, 0), (3, 0), (3, 1), (4, 0), (9, 0), (10, 0)]]
    rows += [("b", 5, 1, "x"), ("c", 1, 1, "y"), ("c", 2, 2, "z")]
    df = spark.createDataFrame(rows, "g string, pos long, id long, v string")
    got = with_next(df, "g", ["pos", "id"], F.floor(F.col("pos") / 3), ["v"])
    w = Window.partitionBy("g").orderBy("pos", "id")
    want = df.withColumn("next_v", F.lead("v").over(w))
    assert sorted((r.g, r.id, r.next_v) for r in got.collect()) == sorted((r.g, r.id, r.next_v) for r in want.collect())
