"""Streams give the batch result however the input is split into files and however often they restart."""

from __future__ import annotations

import os
import random
import time
from datetime import datetime, timedelta, timezone

import pytest
from conftest import folder, same_rows
from pyspark.sql import functions as F

from retail_mart.plans import clickstream, ingestion
from retail_mart.plans import models as mdl
from retail_mart.sources import store
from retail_mart.streaming import common
from retail_mart.streaming import events as se
from retail_mart.streaming import facts as sf
from retail_mart.streaming.common import run_available, state_root


def split_source(spark, src_root: str, dst_root: str, table: str, pieces: int) -> None:
    """Write ``table`` as a folder of ``pieces`` files in source order (one micro-batch each)."""
    df = spark.read.parquet(f"{src_root}/{table}.parquet")
    n = df.count()
    ordered = df.withColumn("__pos", F.monotonically_increasing_id())
    w = ordered.withColumn("__piece", (F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("__pos")) - 1) * pieces / max(n, 1))
    for p in range(pieces):
        part = w.where(F.floor("__piece") == p).drop("__pos", "__piece")
        # Appended one after another: each piece is one file, newer than the previous one.
        part.coalesce(1).write.mode("append").parquet(f"{dst_root}/{table}.parquet")


@pytest.fixture
def file_by_file(monkeypatch):
    monkeypatch.setattr(common, "BATCH_BYTES", common.ONE_FILE)


@pytest.mark.usefixtures("file_by_file")
def test_events_stream_restart_equals_batch(spark, scratch):
    src = folder("odd")
    root = os.path.join(scratch, "src")
    split_source(spark, src, root, "web_events", 4)
    for t in ("shop_orders", "order_items", "inventory_items", "shop_users", "products", "distribution_centers"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    first = se.stream_ingest_events(spark, root, warehouse=scratch).count()
    again = se.stream_ingest_events(spark, root, warehouse=scratch)  # a restart with nothing new
    batch = mdl.raw_slices(spark, root)["events"]
    assert first == again.count() == batch.count()
    ok, msg = same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in batch.collect()])
    assert ok, msg
    sessions = se.stream_session_summary(spark, root, warehouse=scratch)
    expected = clickstream.summarise_sessions(clickstream.dedup_events(mdl.staged_models(spark, root)["stg_events"]))
    ok, msg = same_rows([tuple(r) for r in sessions.collect()], [tuple(r) for r in expected.collect()])
    assert ok, msg


@pytest.mark.usefixtures("file_by_file")
def test_fact_upsert_over_several_batches(spark, scratch):
    src = folder("odd")
    root = os.path.join(scratch, "src")
    split_source(spark, src, root, "order_items", 3)
    for t in ("shop_orders", "inventory_items", "products", "shop_users", "web_events", "distribution_centers"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    upserted = sf.stream_fact_upsert(spark, root, warehouse=scratch)
    expected = sf.collapse_repeats(mdl.fact(spark, root))
    ok, msg = same_rows([tuple(r) for r in upserted.collect()], [tuple(r) for r in expected.collect()])
    assert ok, msg
    daily = sf.stream_revenue_daily(spark, root, warehouse=scratch)
    fact = mdl.fact(spark, root)
    assert daily.agg(F.sum("items_sold")).collect()[0][0] == fact.count()


def test_backfill_resumes_and_replaces(spark, scratch):
    root = folder("sf0.001")
    from datetime import date

    part = ingestion.raw_backfill_by_day(spark, root, warehouse=scratch, first_day=date(2024, 1, 1),
                                         last_day=date(2024, 3, 31))
    n_part = part.count()
    full = ingestion.raw_backfill_by_day(spark, root, warehouse=scratch, first_day=date(2024, 1, 1),
                                         last_day=date(2025, 12, 31))
    expected = (spark.read.parquet(f"{root}/web_events.parquet")
                .where((F.col("created_at") >= "2024-01-01") & (F.col("created_at") < "2026-01-01")))
    assert 0 < n_part < full.count() == expected.count()


def test_hourly_counts_forget_closed_hours_during_a_run(spark, scratch):
    """Made-up events of 40 days in ten files: state shrinks while the run goes on, and no count is lost."""
    root = os.path.join(scratch, "src")
    rows = spark.range(4000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("user_id"), F.lit(1).cast("long").alias("sequence_number"),
        F.concat(F.lit("s"), F.floor(F.col("id") / 4)).alias("session_id"),
        # Every seventh event arrives up to two days late.
        F.timestamp_seconds(1735689600 + F.col("id") * 864 - F.when(F.col("id") % 7 == 0, F.col("id") % 48).otherwise(0) * 3600).alias("created_at"),
        *[F.lit("x").alias(c) for c in ("ip_address", "city", "state", "postal_code", "browser", "traffic_source", "uri")],
        F.when(F.col("id") % 5 == 0, "cart").otherwise("product").alias("event_type"))
    for k in range(10):
        part = rows.where(F.floor(F.col("id") / 400) == k)
        part.unionByName(part.limit(20)).coalesce(1).write.mode("append").parquet(f"{root}/web_events.parquet")
    counts = se.hourly_counts_stream(se.staged_events_stream(spark, root))
    query = run_available(counts.writeStream.format("parquet").outputMode("append"), f"{scratch}/checkpoint", f"{scratch}/counts")
    held = [sum(s.numRowsTotal for s in p.stateOperators) for p in query.recentProgress]
    assert len(held) >= 10 and max(held) < 2500 and held[-1] < max(held)
    whole = se.stream_event_counts_hourly(spark, root, warehouse=scratch)
    expected = se.hourly_counts(mdl.staged_models(spark, root)["stg_events"])
    ok, message = same_rows([tuple(r) for r in whole.collect()], [tuple(r) for r in expected.collect()])
    assert ok, message


def test_abandoned_carts_are_reported_once_however_events_arrive(spark, scratch):
    """Made-up events in three deliveries: each run equals a plain search over what has arrived, and stored carts stay as they are."""
    rng = random.Random(3)
    start = datetime(2025, 3, 1, tzinfo=timezone.utc)
    events = []
    for session in range(240):
        customer, at = rng.choice([17, 17, 1, 2, 3, None]), start + timedelta(minutes=session * 150)
        for step in range(rng.randint(1, 6)):
            kind = rng.choice(["product", "product", "cart", "purchase"] if session % 3 else ["product", "cart"])
            page = f"/product/{rng.randint(1, 9)}" + rng.choice(["", "?ref=mail", "/"]) if kind == "product" else f"/{kind}"
            events.append((len(events), customer, step, f"s{session}", at + timedelta(minutes=step), kind, page))
    columns = "id long, user_id long, sequence_number long, session_id string, created_at timestamp, event_type string, uri string"
    root = os.path.join(scratch, "src")
    spark.range(1, 8).selectExpr("id", *[f"'x' AS {c}" for c in ("name", "brand", "category", "department", "sku")], "1.0D AS cost",
                                 "1.0D AS retail_price", "1L AS distribution_center_id").write.parquet(f"{root}/products.parquet")
    arrived, stored = [], set()
    for part in (events[:300], events[290:570] + events[590:600], events[570:590] + events[600:]):  # copies, and events up to a day late
        arrived += part
        (spark.createDataFrame(part, columns).select("*", *[F.lit("x").alias(c) for c in ("ip_address", "city", "state", "postal_code", "browser", "traffic_source")])
         .coalesce(1).write.mode("append").parquet(f"{root}/web_events.parquet"))
        expected = set()
        for session, customer in {(e[3], e[1]) for e in arrived if e[5] == "cart" and e[1]}:
            carted = max(e[4] for e in arrived if e[3] == session and e[5] == "cart")
            if not any(e[1] == customer and e[5] == "purchase" and carted <= e[4] < carted + timedelta(days=1) for e in arrived):
                pages = {e[6].split("?")[0] for e in arrived if e[3] == session and e[5] == "product" and e[4] <= carted}
                expected.add((session, customer, carted, tuple(p for p in range(1, 8) if f"/product/{p}" in pages)))
        found = [(r[0], r[1], r[2].astimezone(timezone.utc), tuple(r[3])) for r in se.stream_abandoned_carts(spark, root, warehouse=scratch).collect()]
        assert len(found) == len(set(found)) and set(found) == expected
        kept = {r[0] for r in store.read_keyed(spark, f"{state_root(spark, root, scratch)}/abandoned_carts").select("session_id").collect()}
        assert stored < kept < {f[0] for f in found}
        stored = kept


def test_hours_that_get_events_after_closing_are_counted_again(spark, scratch):
    """Made-up events of 40 days in four files, the oldest of which arrives last: no hour lacks them."""
    root = os.path.join(scratch, "src")
    rows = spark.range(4000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("user_id"), F.lit(1).cast("long").alias("sequence_number"),
        F.concat(F.lit("s"), F.floor(F.col("id") / 4)).alias("session_id"), F.timestamp_seconds(1735689600 + F.col("id") * 864).alias("created_at"),
        *[F.lit("x").alias(c) for c in ("ip_address", "city", "state", "postal_code", "browser", "traffic_source", "uri")],
        F.when(F.col("id") % 5 == 0, "cart").otherwise("product").alias("event_type"))
    for k in (1, 2, 3, 0):
        rows.where(F.floor(F.col("id") / 1000) == k).coalesce(1).write.mode("append").parquet(f"{root}/web_events.parquet")
        time.sleep(0.01)  # a later file has a later time
    counts = se.stream_event_counts_hourly(spark, root, warehouse=scratch, batch_bytes=1)
    assert counts.agg(F.sum("events")).first()[0] == 4000
    expected = se.hourly_counts(mdl.staged_models(spark, root)["stg_events"])
    ok, message = same_rows([tuple(r) for r in counts.collect()], [tuple(r) for r in expected.collect()])
    assert ok, message


def made_up_shop(spark, root: str, files: int = 4) -> None:
    """A made-up shop with one order line and two events a day, both delivered in several files."""
    day = F.timestamp_seconds(1735689600 + F.col("id") * 86400)
    ids = spark.range(1, 41)
    none = F.lit(None).cast("timestamp")
    ids.select(F.col("id").alias("order_id"), F.col("id").alias("user_id"), F.lit("Complete").alias("status"), F.lit("F").alias("gender"),
               day.alias("created_at"), *[none.alias(c) for c in ("returned_at", "shipped_at", "delivered_at")],
               F.lit(1).cast("long").alias("num_of_item")).write.parquet(f"{root}/shop_orders.parquet")
    ids.select("id", F.lit(1).cast("long").alias("product_id"), day.alias("created_at"), none.alias("sold_at"),
               F.lit(2.0).alias("cost")).write.parquet(f"{root}/inventory_items.parquet")
    ids.limit(1).selectExpr("id", *[f"'x' AS {c}" for c in ("name", "brand", "category", "department", "sku")], "1.0D AS cost",
                            "1.0D AS retail_price", "1L AS distribution_center_id").write.parquet(f"{root}/products.parquet")
    lines = ids.select("id", F.col("id").alias("order_id"), F.col("id").alias("user_id"), F.lit(1).cast("long").alias("product_id"),
                       F.col("id").alias("inventory_item_id"), F.lit("Complete").alias("status"), day.alias("created_at"),
                       *[none.alias(c) for c in ("shipped_at", "delivered_at", "returned_at")], F.lit(5.0).alias("sale_price"))
    events = ids.select(F.explode(F.array(F.col("id") * 2, F.col("id") * 2 + 1)).alias("event"), "id").select(
        F.col("event").alias("id"), F.col("id").alias("user_id"), (F.col("event") % 2).alias("sequence_number"),
        F.concat(F.lit("s"), "id").alias("session_id"), day.alias("created_at"), *[F.lit("x").alias(c) for c in (
            "ip_address", "city", "state", "postal_code", "browser", "traffic_source", "uri")], F.lit("cart").alias("event_type"))
    lines.repartition(files, "id").write.parquet(f"{root}/order_items.parquet")
    events.repartition(files, "id").write.parquet(f"{root}/web_events.parquet")


@pytest.mark.parametrize(("job", "rows", "log"), [
    (sf.stream_revenue_daily, 40, "revenue_daily/parts"),
    (sf.stream_fact_upsert, 40, "fct_order_items_upserted/parts"),
    (se.stream_stg_events, 80, "stg_events/_spark_metadata"),
    (se.stream_session_summary, 40, "stg_events/_spark_metadata"),
    (se.stream_abandoned_carts, 40, "stg_events/_spark_metadata"),
    (se.stream_ingest_events, 80, "raw_events/_spark_metadata"),
])
def test_small_files_of_a_history_are_taken_together(spark, scratch, job, rows, log):
    root = os.path.join(scratch, "src")
    made_up_shop(spark, root)
    assert job(spark, root, warehouse=scratch).count() == rows
    assert len(store.list_children(spark, f"{state_root(spark, root, scratch)}/{log}")) == 1  # a batch adds an entry


@pytest.mark.parametrize(("job", "table"), [(se.stream_session_summary, "stg_events"), (se.stream_ingest_events, "raw_events")])
def test_a_batch_writes_no_more_files_than_days_and_tasks(spark, scratch, job, table):
    root = os.path.join(scratch, "src")
    made_up_shop(spark, root)
    job(spark, root, warehouse=scratch)
    stored = spark.read.parquet(f"{state_root(spark, root, scratch)}/{table}")
    assert stored.count() == 80
    assert len(stored.inputFiles()) <= 40 + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_abandoned_carts_are_stored_by_month(spark, scratch):
    root = os.path.join(scratch, "src")
    made_up_shop(spark, root)
    se.stream_abandoned_carts(spark, root, warehouse=scratch)
    files = store.read_keyed(spark, f"{state_root(spark, root, scratch)}/abandoned_carts").inputFiles()
    assert len({os.path.dirname(f) for f in files}) == 2  # the shop's 40 days lie in two months
