"""As-of joins, running sums and stock gaps against nested loops over made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from retail_mart.operators.sequences import with_latest_before, with_running_sum
from retail_mart.plans import clickstream, inventory

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
END = START + timedelta(days=60)


def hours(n):
    return None if n is None else START + timedelta(hours=n)


def utc(t):
    return t and t.astimezone(timezone.utc)


def test_last_touch_equals_a_nested_loop(spark):
    rng = random.Random(4)
    # Customer 17 has most events; hours are few, so that many events share an instant with others and with orders.
    events = [(rng.choice([17] * 8 + [1, 2, 3, None]), hours(rng.randint(0, 1500)), k, f"s{k % 40}", rng.choice(["Email", None])) for k in range(600)]
    events += events[:30]
    orders = [(k, rng.choice([17, 17, 1, 2, 4, None]), 1.5 * k, hours(rng.choice([0, rng.randint(0, 1500)]))) for k in range(150)]
    expected = []
    for order, customer, revenue, placed in orders:
        seen = [e for e in events if customer is not None and e[0] == customer and e[1] <= placed]
        last = max(seen, key=lambda e: (e[1], e[2]), default=(None,) * 5)
        expected.append((order, customer, revenue, last[1], last[3], last[4]))
    frame = spark.createDataFrame(events, "customer_id long, event_at timestamp, event_id long, session_id string, traffic_source string")
    got = clickstream.credit_last_touch(
        spark.createDataFrame(orders, "order_id long, customer_id long, gross_revenue double, ordered_at timestamp"), frame).drop("ordered_at")
    assert sorted((*r[:3], utc(r[3]), *r[4:]) for r in got.collect()) == expected
    assert clickstream.credit_last_touch(spark.createDataFrame(
        orders[:2], "order_id long, customer_id long, gross_revenue double, ordered_at timestamp"), frame.where("false")).where("session_id IS NOT NULL").isEmpty()


def test_a_heavy_key_is_sorted_in_blocks(spark):
    """No task's window takes a whole key: the sort is by key and block of time."""
    events = spark.range(10).select(F.lit(17).alias("k"), F.timestamp_seconds("id").alias("t"), "id")
    joined = with_latest_before(events.withColumnRenamed("id", "row"), events.withColumnRenamed("id", "other"), "k", "t", "t", "other", ["other"], 2)
    assert all(r.row == r.other for r in joined.collect())
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    # The only window over a key alone sees one row for each block.
    assert plan.count("Window") == 2 and "[key#" in plan and "block#" in plan


def test_running_sums(spark):
    rows = [(k % 3, k * 7 % 50, k % 5 - 2) for k in range(50)]
    got = with_running_sum(spark.createDataFrame(rows, "g long, at long, v long"), "g", "at", F.floor(F.col("at") / 6), "v", "total")
    for r in got.collect():
        assert r.total == sum(v for g, at, v in rows if g == r.g and at <= r.at)


def test_missed_demand_equals_looking_at_every_hour(spark):
    rng = random.Random(9)
    last = 60 * 24
    units = []
    for k in range(90):
        received = rng.randint(-300, last + 50)
        units.append((k, k % 11 + 1, hours(received), hours(rng.choice([None, received, received - 5, *(received + rng.randint(1, 400) for _ in range(5))]))))
    units += [(900, 50, hours(30), hours(30)), (901, 50, hours(90), hours(80)), (902, 51, hours(last), None)]  # never on hand, and too late
    pages = ["/product/{}", "/product/{}?ref=mail", "/product/{}/", "/Product/{}", "/product/0{}"]
    events = []
    for k in range(700):
        kind, page = rng.choice(["product", "product", "cart"]), rng.choice(pages[:2] * 3 + pages[2:])
        events.append((k, f"s{rng.randrange(60)}", kind, page.format(rng.choice([*range(1, 13), 50])), hours(rng.randint(0, last - 1))))
    events += events[:50]

    def on_hand(product, hour):
        return any(p == product and a <= hours(hour) and (b is None or hours(hour) < b) for _, p, a, b in units)

    expected = []
    for product in sorted({u[1] for u in units}):
        first = min(u[2] for u in units if u[1] == product)
        out = [h for h in range(last) if hours(h) >= first and not on_hand(product, h)]
        for start in (h for h in out if h - 1 not in out):
            stop = next(h for h in range(start, last + 1) if h not in out)
            views = {(e[0], e[1]) for e in events if e[2] == "product" and e[3].split("?")[0] == f"/product/{product}" and hours(start) <= e[4] < hours(stop)}
            expected.append((product, hours(start), None if stop == last else hours(stop), len(views), len({s for _, s in views})))
    stock = spark.createDataFrame(units, "inventory_item_id long, product_id long, received_at timestamp, sold_at timestamp")
    spans = inventory.out_of_stock(stock, START, END)
    got = inventory.count_missed_views(spans, spark.createDataFrame(
        events, "event_id long, session_id string, event_type string, uri string, event_at timestamp"))
    assert sorted((r[0], utc(r[1]), utc(r[2]), *r[3:]) for r in got.collect()) == expected
    assert sum(e[3] for e in expected) > 20 and any(e[0] == 50 for e in expected)
