"""Clickstream streams: raw ingestion, staging, hourly counts, session summaries and abandoned carts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.functions.dates import month_start, utc_date, utc_hour
from retail_mart.operators.staging import stg_events
from retail_mart.plans.clickstream import abandoned_carts, dedup_events, summarise_sessions
from retail_mart.plans.models import staged_models
from retail_mart.settings import DEFAULT_AS_OF, DEFAULT_CUTOFF, as_utc, ensure_checkpoint_dir
from retail_mart.sources import store
from retail_mart.sources.tables import EVENTS_SCHEMA
from retail_mart.streaming.common import ONE_FILE, gather_days, run_available, state_root, stream_source

STAGED_COLUMNS = [
    "event_id", "customer_id", "session_id", "sequence_number", "event_type", "uri", "browser",
    "traffic_source", "city", "state", "postal_code", "event_at",
]


def stream_ingest_events(spark: SparkSession, root: str, warehouse: str | None = None,
                         cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Append arriving clickstream rows stamped on or after ``cutoff`` to the raw events table.

    The Parquet file sink commits each micro-batch exactly once through its metadata log, and the
    checkpoint records which source files were consumed, so stops and restarts neither lose nor
    double rows. Late rows are never dropped (there is no watermark here). Returns the table.
    """
    base = state_root(spark, root, warehouse)
    table = f"{base}/raw_events"
    arriving = stream_source(spark, root, "events", EVENTS_SCHEMA)
    rows = gather_days(arriving.where(F.col("created_at") >= F.lit(as_utc(cutoff))), "created_at").withColumn(store.PARTITION_DATE, utc_date(F.col("created_at")))
    writer = rows.writeStream.format("parquet").partitionBy(store.PARTITION_DATE).outputMode("append")
    run_available(writer, f"{base}/_checkpoints/raw_events", table)
    return spark.read.parquet(table).select(*EVENTS_SCHEMA.fieldNames())


def staged_events_stream(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF, batch_bytes: int = ONE_FILE) -> DataFrame:
    """The clickstream staged as it arrives, a file at a time by default; ``as_of`` is fixed for the whole run."""
    source = stream_source(spark, root, "events", EVENTS_SCHEMA, batch_bytes)
    return stg_events(source.where(F.col("created_at") >= F.lit(as_utc(cutoff))), as_of)


def _staged_table(spark, root, warehouse, cutoff, as_of) -> str:
    base = state_root(spark, root, warehouse)
    table = f"{base}/stg_events"
    source = stream_source(spark, root, "events", EVENTS_SCHEMA)
    arriving = gather_days(source.where(F.col("created_at").between(F.lit(as_utc(cutoff)), F.lit(as_utc(as_of)))), "created_at")
    rows = stg_events(arriving, as_of).withColumn(store.PARTITION_DATE, utc_date(F.col("event_at")))
    writer = rows.writeStream.format("parquet").partitionBy(store.PARTITION_DATE).outputMode("append")
    run_available(writer, f"{base}/_checkpoints/stg_events", table)
    return table


def stream_stg_events(spark: SparkSession, root: str, warehouse: str | None = None,
                      cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Keep a stored staged-events table current as the clickstream arrives; returns the table."""
    table = _staged_table(spark, root, warehouse, cutoff, as_of)
    return spark.read.parquet(table).select(*STAGED_COLUMNS)


def _staged_as_stream(spark: SparkSession, table: str) -> DataFrame:
    """The stored staged-events table (a file-sink folder) read back as a stream.

    Each micro-batch takes every file committed since the last one, so one upstream batch (which
    writes one file per date partition it touches) becomes one downstream batch.
    """
    schema = spark.read.parquet(table).schema
    return spark.readStream.schema(schema).parquet(table)


def hourly_counts(events: DataFrame) -> DataFrame:
    """Batch form of the hourly counts over staged events; copies of an event count once."""
    once = events.groupBy(utc_hour(F.col("event_at")).alias("window_start"), "event_type", "session_id", "event_id").agg(
        F.max(F.col("customer_id").isNotNull()).alias("signed"))
    per_session = once.groupBy("window_start", "event_type", "session_id").agg(
        F.count("event_id").alias("n"), F.count_if(F.col("signed") & F.col("event_id").isNotNull()).alias("signed"))
    return per_session.groupBy("window_start", "event_type").agg(
        F.sum("n").alias("events"), F.count("session_id").alias("sessions"), F.sum("signed").alias("signed_in_events"))


def hourly_counts_stream(events: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Hourly counts over a stream of staged events, each hour once its lateness allowance has passed.

    A watermark of ``lateness`` bounds all state: redelivered copies are dropped with a
    deduplication keyed on (event_id, event_at), rows are reduced to one per (hour, type, session),
    and a second aggregation counts sessions per (hour, type).
    """
    once = events.withWatermark("event_at", lateness).dropDuplicates(["event_id", "event_at"])
    per_session = once.groupBy(F.window("event_at", "1 hour"), "event_type", "session_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("customer_id").isNotNull()).alias("signed"))
    per_hour = per_session.groupBy("window", "event_type").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("sessions"), F.sum("signed").alias("signed_in_events"))
    return per_hour.select(F.col("window.start").alias("window_start"), "event_type", "events", "sessions", "signed_in_events")


def stream_event_counts_hourly(spark: SparkSession, root: str, warehouse: str | None = None,
                               cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF,
                               lateness: str = "3 days", batch_bytes: int = 128 << 20) -> DataFrame:
    """Hourly event, session and signed-in counts per event type over the staged clickstream stream.

    Events are taken in batches as they arrived, so that hours close, and their state goes, while a long history is still
    being read. In append mode each hour is written once, after its lateness allowance has passed. Hours still inside the allowance
    when the input runs out are reported from the stored staged events. So are days that got events after their hours had closed, as when
    an older file is delivered again or late: they are known by having more staged events than were counted.
    """
    base = state_root(spark, root, warehouse)
    table = f"{base}/event_counts_hourly"
    counts = hourly_counts_stream(staged_events_stream(spark, root, cutoff, as_of, batch_bytes), lateness)
    run_available(counts.writeStream.format("parquet").outputMode("append"), f"{base}/_checkpoints/event_counts_hourly", table)
    # Staged afterwards, so that it has all that the counts have seen.
    staged = spark.read.parquet(_staged_table(spark, root, warehouse, cutoff, as_of))
    closed = spark.read.parquet(table) if store.path_exists(spark, table) else None
    last_closed = None if closed is None else closed.agg(F.max("window_start")).collect()[0][0]
    if last_closed is None:
        return hourly_counts(staged)
    # Open hours: everything after the last hour the stream has finalised.
    tail_start = F.lit(last_closed) + F.expr("INTERVAL 1 HOUR")
    day = F.col(store.PARTITION_DATE)
    counted = closed.groupBy(utc_date(F.col("window_start")).alias("day")).agg(F.sum("events").alias("counted"))
    present = (staged.where((day <= utc_date(tail_start)) & (F.col("event_at") < tail_start)).select(day.alias("day"), "event_id").distinct()
               .groupBy("day").agg(F.count("event_id").alias("present")))
    behind = [r[0] for r in present.join(counted, "day", "left").where(~F.col("present").eqNullSafe(F.col("counted"))).select("day").collect()]
    # Conditions on the date prune the staged table's day partitions.
    again = staged.where(((day >= utc_date(tail_start)) & (F.col("event_at") >= tail_start)) | day.isin(behind))
    columns = ["window_start", "event_type", "events", "sessions", "signed_in_events"]
    final = closed.where(~utc_date(F.col("window_start")).isin(behind))
    return final.select(*columns).unionByName(hourly_counts(again).select(*columns))


def stream_session_summary(spark: SparkSession, root: str, warehouse: str | None = None,
                           cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF, buckets: int = 64) -> DataFrame:
    """Keep per-session summaries current as staged events arrive, upserting by session.

    Each micro-batch names the sessions that got events. They are summarised anew from all their staged events,
    found in the days between their first and last known event, and merged into the stored table by
    ``session_id`` (partitioned by a hash bucket of the id). So the result depends neither on how
    events fall into batches nor on their order, and a batch replayed after a restart changes nothing.
    """
    base = state_root(spark, root, warehouse)
    staged_table = _staged_table(spark, root, warehouse, cutoff, as_of)
    summary_table = f"{base}/session_summary"
    bucket = F.pmod(F.xxhash64("session_id"), F.lit(buckets)).cast("int")

    def touched_again(batch: DataFrame, stored: DataFrame) -> DataFrame | None:
        spans = batch.groupBy(F.col("session_id").alias("touched")).agg(
            F.min("event_at").alias("first"), F.max("event_at").alias("last")).checkpoint()
        known = spans.select("first", "last").union(
            stored.join(spans, F.col("session_id").eqNullSafe(F.col("touched")), "left_semi").select("started_at", "ended_at"))
        first, last = known.agg(utc_date(F.min("first")), utc_date(F.max("last"))).first()
        if first is None:
            return None
        return (spark.read.parquet(staged_table).where(F.col(store.PARTITION_DATE).between(F.lit(first), F.lit(last)))
                .join(spans, F.col("session_id").eqNullSafe(F.col("touched")), "left_semi"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        stored = store.read_keyed(spark, summary_table)
        # Before the first merge every staged session is new, so none has to be looked up.
        events = spark.read.parquet(staged_table) if stored is None else touched_again(batch, stored)
        if events is not None:
            summaries = summarise_sessions(dedup_events(events.select(*STAGED_COLUMNS)))
            store.merge_by_key(spark, summary_table, summaries, ["session_id"], "bucket", bucket)

    ensure_checkpoint_dir(spark)
    run_available(_staged_as_stream(spark, staged_table).writeStream.foreachBatch(upsert), f"{base}/_checkpoints/session_summary")
    summaries = store.read_keyed(spark, summary_table)
    if summaries is None:
        return summarise_sessions(spark.read.parquet(staged_table).select(*STAGED_COLUMNS).limit(0))
    return summaries.drop("bucket")


def stream_abandoned_carts(spark: SparkSession, root: str, warehouse: str | None = None, cutoff=DEFAULT_CUTOFF,
                           as_of=DEFAULT_AS_OF, lateness_days: int = 3, session_days: int = 7) -> DataFrame:
    """Customers who filled a cart and bought nothing within a day, with the products they viewed, found as events arrive.

    A cart is judged once its 24 hours and ``lateness_days`` more for late events have passed, and is then stored for good: no later
    run reports it again, and a batch repeated after a restart adds nothing. Each batch reads the staged events from
    ``session_days`` before the last stored cart on; older ones are never looked at again, so a session must not last longer.
    Carts still waiting when the input runs out are reported too, by what is known then, but not stored: the next run judges them. Carts
    of the last 24 hours before ``as_of`` are left out.
    """
    base = state_root(spark, root, warehouse)
    staged_table, table = _staged_table(spark, root, warehouse, cutoff, as_of), f"{base}/abandoned_carts"
    products = staged_models(spark, root, cutoff, as_of)["stg_products"]
    last = F.lit(as_utc(as_of)) - F.expr("INTERVAL 24 HOURS")

    def unreported(until: Column) -> DataFrame:
        events, decided = spark.read.parquet(staged_table), F.col("carted_at") <= until
        stored = store.read_keyed(spark, table)
        newest = None if stored is None else stored.agg(F.unix_micros(F.max("carted_at"))).first()[0]
        if newest is None:
            return abandoned_carts(events, products, decided)
        since = F.timestamp_micros(F.lit(newest))
        recent = events.where(F.col(store.PARTITION_DATE) >= F.date_sub(utc_date(since), session_days))
        return abandoned_carts(recent, products, decided & (F.col("carted_at") > since)).join(stored, ["session_id", "customer_id"], "left_anti")

    def judge(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.unix_micros(F.max("event_at"))).first()[0]
        if newest is not None:
            passed = F.timestamp_micros(F.lit(newest)) - F.expr(f"INTERVAL {24 * (lateness_days + 1)} HOURS")
            # By month: carts are few, and files for every day would take longer to write than to find them.
            store.merge_by_key(spark, table, unreported(F.least(passed, last)), ["session_id", "customer_id"], "carted_month",
                               month_start(utc_date(F.col("carted_at"))))

    ensure_checkpoint_dir(spark)
    run_available(_staged_as_stream(spark, staged_table).writeStream.foreachBatch(judge), f"{base}/_checkpoints/abandoned_carts")
    waiting, stored = unreported(last), store.read_keyed(spark, table)
    return waiting if stored is None else stored.select(*waiting.columns).unionByName(waiting)
