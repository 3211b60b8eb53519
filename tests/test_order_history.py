"""The stored order history equals one built by taking every daily snapshot in turn."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from retail_mart.plans import history

SCHEMA = "order_id long, customer_id long, ordered_at timestamp, shipped_at timestamp, delivered_at timestamp, returned_at timestamp"
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def made_up_orders(seed: int) -> list[tuple]:
    """Steps on random instants, some exactly at midnight, some before the order, some missing."""
    rng = random.Random(seed)

    def instant(low, high):
        t = START + timedelta(hours=rng.randint(low * 24, high * 24))
        return None if rng.random() < 0.3 else t if rng.random() < 0.8 else t.replace(hour=0)

    return [(k, rng.choice([None, 1, 2]), START + timedelta(hours=rng.randint(0, 100)), *(instant(0, 7) for _ in range(3))) for k in range(120)]


def snapshots(days: list[tuple[date, list[tuple]]]) -> set[tuple]:
    """Versions kept by looking at all orders once a day."""
    versions: dict[int, list[list]] = {}
    for day, orders in days:
        midnight = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        for order, customer, placed, *steps in orders:
            if placed < midnight:
                seen = [t if t and t < midnight else None for t in steps]
                own = versions.setdefault(order, [])
                if not own or own[-1][2:5] != seen:
                    if own:
                        own[-1][6] = day
                    own.append([order, customer, *seen, day, None])
    return {tuple(v) for own in versions.values() for v in own}


def stored(df) -> set[tuple]:
    return {(r[0], r[1], *(t and t.astimezone(timezone.utc) for t in r[2:5]), *r[5:]) for r in df.collect()}


def test_snapshots_day_by_day_all_at_once_and_with_gaps(spark, scratch):
    orders = made_up_orders(1)
    frame = spark.createDataFrame(orders, SCHEMA)
    first, last = date(2024, 1, 2), date(2024, 1, 9)
    expected = snapshots([(first + timedelta(k), orders) for k in range(8)])
    assert stored(history.add_snapshots(frame, f"{scratch}/once", last, first)) == expected
    for step in (2, 5):
        for k in range(0, 8, step):
            history.add_snapshots(frame, f"{scratch}/by{step}", min(first + timedelta(k), last), first)
        assert stored(history.add_snapshots(frame, f"{scratch}/by{step}", last, first)) == expected


def test_steps_that_come_in_late_and_change(spark, scratch):
    """A step that reaches the source after its day shows from the snapshot that first sees it; a corrected one opens a version."""
    before, after = made_up_orders(2), made_up_orders(2)
    for k in range(0, 120, 3):
        after[k] = (*after[k][:3], START + timedelta(days=1, hours=k), *after[k][4:])
    first, change, last = date(2024, 1, 2), date(2024, 1, 4), date(2024, 1, 9)
    days = [first + timedelta(k) for k in range(8)]
    expected = snapshots([(day, before if day <= change else after) for day in days])
    history.add_snapshots(spark.createDataFrame(before, SCHEMA), scratch, change, first)
    changed = spark.createDataFrame(after, SCHEMA)
    got = history.add_snapshots(changed, scratch, last, first)
    assert stored(got) == expected
    # Repeating a day changes nothing, and neither does a run that stopped before it noted its last day.
    assert stored(history.add_snapshots(changed, scratch, change, first)) == expected
    assert history.changes_seen(changed, got.where("valid_to IS NULL"), last, last).isEmpty()


def test_a_past_day_can_be_reported(spark, scratch):
    orders = made_up_orders(3)
    day = date(2024, 1, 4)
    kept = history.add_snapshots(spark.createDataFrame(orders, SCHEMA), scratch, date(2024, 1, 9), date(2024, 1, 2))
    held = history.orders_as_of(kept, day).collect()
    assert len(held) == len({r.order_id for r in held}) == sum(o[2] < datetime(2024, 1, 4, tzinfo=timezone.utc) for o in orders)
    assert kept.where("valid_to IS NULL").count() == len(orders)
