"""Clickstream jobs: deduplication, sessions, funnels, navigation paths, lateness and privacy scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_mart.functions.dates import utc_date
from retail_mart.functions.money import ratio
from retail_mart.operators.sequences import with_latest_before, with_next
from retail_mart.plans import models as mdl
from retail_mart.plans.warehouse import orders_from_fact
from retail_mart.settings import DEFAULT_AS_OF, DEFAULT_CUTOFF, warehouse_root
from retail_mart.sources import store
from retail_mart.sources.tables import read_source


def _staged_events(spark, root, cutoff, as_of) -> DataFrame:
    return mdl.staged_models(spark, root, cutoff, as_of)["stg_events"]


def dedup_events(events: DataFrame) -> DataFrame:
    """Each event id once. Copies of an id are identical, so any copy may be kept.

    ``dropDuplicates`` on the key aggregates map-side first, so many copies of one id collapse
    before the shuffle.
    """
    return events.dropDuplicates(["event_id"])


def events_dedup(spark, root, warehouse=None, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged clickstream with redelivered copies removed, stored partitioned by UTC event date."""
    warehouse = warehouse or warehouse_root(spark)
    events = dedup_events(_staged_events(spark, root, cutoff, as_of))
    version = store.write_table(events, f"{warehouse}/marts/events_dedup", partition_date="event_at")
    return store.read_version(spark, version)


def summarise_sessions(events: DataFrame) -> DataFrame:
    """One row per session from deduplicated staged events.

    Events arrive with each id once, so counting ids counts distinct events; distinct pages are
    counted by first reducing to one row per (session, uri). Everything else is a plain aggregate
    (a min over a struct picks the landing event), so there is a single distinct-free pass with
    map-side partial aggregation and no per-session sort.
    """
    first = F.min(F.struct("event_at", "event_id", "traffic_source", "browser"))
    per_uri = events.groupBy("session_id", "uri").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("event_at").alias("started_at"),
        F.max("event_at").alias("ended_at"),
        F.count("event_id").alias("events"),
        first.alias("first"),
        F.max(F.col("event_type") == "purchase").alias("converted"),
        F.max(F.col("event_type") == "cart").alias("carted"))
    return (per_uri.groupBy("session_id")
            .agg(F.min("customer_id").alias("customer_id"),
                 F.min("started_at").alias("started_at"),
                 F.max("ended_at").alias("ended_at"),
                 F.sum("events").alias("events"),
                 F.count("uri").alias("pages"),
                 F.min("first").alias("first"),
                 F.max("converted").alias("converted"),
                 F.max("carted").alias("carted"))
            .select("session_id", "customer_id", "started_at", "ended_at",
                    F.col("events").cast("long").alias("events"), F.col("pages").cast("long").alias("pages"),
                    F.col("first.traffic_source").alias("traffic_source"),
                    F.col("first.browser").alias("browser"),
                    F.coalesce("converted", F.lit(False)).alias("converted"),
                    F.coalesce("carted", F.lit(False)).alias("carted")))


def session_summary(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per labelled browsing session: customer, span, events, pages, landing source, outcome."""
    return summarise_sessions(dedup_events(_staged_events(spark, root, cutoff, as_of)))


def conversion_by_traffic_source(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily session conversion per landing traffic source."""
    sessions = session_summary(spark, root, cutoff, as_of)
    return (sessions.groupBy(utc_date(F.col("started_at")).alias("day"), "traffic_source")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("converted")).alias("converted_sessions"),
                 F.count_if(F.col("customer_id").isNotNull()).alias("signed_in_sessions"))
            .select("day", "traffic_source", "sessions", "converted_sessions",
                    ratio(F.col("converted_sessions"), F.col("sessions")).alias("conversion_rate"),
                    "signed_in_sessions"))


def event_funnel_by_day(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per UTC day: sessions, and sessions that viewed a product, carted and purchased; events.

    Sessions are first reduced to one row per (day, session) carrying three flags, and events to one
    row per id; both are then counted per day. This replaces five distinct aggregates (which Spark
    would evaluate by copying every event row five times before the shuffle) with plain ones.
    """
    events = _staged_events(spark, root, cutoff, as_of).withColumn("day", utc_date(F.col("event_at")))
    t = F.col("event_type")
    per_session = (events.groupBy("day", "session_id")
                   .agg(F.max(t == "product").alias("p"), F.max(t == "cart").alias("c"),
                        F.max(t == "purchase").alias("b"))
                   .groupBy("day")
                   .agg(F.count(F.lit(1)).alias("sessions"),
                        F.count_if(F.col("p")).alias("product_sessions"),
                        F.count_if(F.col("c")).alias("cart_sessions"),
                        F.count_if(F.col("b")).alias("purchase_sessions")))
    # An event id has one timestamp, so its copies fall on the same day.
    per_day_events = (events.select("day", "event_id").where(F.col("event_id").isNotNull()).distinct()
                      .groupBy("day").agg(F.count(F.lit(1)).alias("events")))
    return (per_session.join(per_day_events, "day", "left")
            .select("day", "sessions", "product_sessions", "cart_sessions", "purchase_sessions",
                    F.coalesce("events", F.lit(0)).cast("long").alias("events")))


# Consecutive sequence numbers handled together when finding each event's successor.
SEQUENCE_BLOCK = 10_000


def page_transitions(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Counts of consecutive event-type steps within sessions.

    Events are ordered by sequence number, time and id within a session. The successor of each
    event is found block by block of ``SEQUENCE_BLOCK`` sequence numbers (see
    ``retail_mart.operators.sequences.with_next``), so even a very long session is never sorted in
    one task.
    """
    events = dedup_events(_staged_events(spark, root, cutoff, as_of)).select(
        "session_id", "sequence_number", "event_at", "event_id", "event_type")
    block = F.floor(F.col("sequence_number") / F.lit(SEQUENCE_BLOCK))
    steps = with_next(events, "session_id", ["sequence_number", "event_at", "event_id"], block, ["event_type"])
    return (steps.where(F.col("next_exists"))
            .groupBy(F.col("event_type").alias("from_event_type"), F.col("next_event_type").alias("to_event_type"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("session_id").alias("sessions")))


def approx_distinct_sessions_by_day(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF,
                                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct sessions and signed-in customers per day; exact events."""
    events = _staged_events(spark, root, cutoff, as_of)
    return events.groupBy(utc_date(F.col("event_at")).alias("day")).agg(
        F.approx_count_distinct("session_id", rsd).cast("double").alias("sessions_est"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est"),
        F.count(F.lit(1)).alias("events"))


def approx_top_uris(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF,
                    support: float = 0.001) -> DataFrame:
    """Heavy-hitter pages: every uri with at least ``support`` of all rows, with its count.

    Pass one counts rows per 64-bit hash of the uri instead of per uri, so the shuffle carries
    8-byte keys (map-side combined) rather than long uris with query strings. A hash's count is at
    least the count of each uri behind it, so no heavy uri is missed, and at most ``1 / support``
    hashes can reach the threshold: that bounded set is broadcast. Pass two counts exactly the uris
    whose hash survived, so the reported counts carry no error.
    """
    events = _staged_events(spark, root, cutoff, as_of).select("uri", F.xxhash64("uri").alias("h"))
    per_hash = events.groupBy("h").agg(F.count(F.lit(1)).alias("n"))
    total = per_hash.agg(F.sum("n")).collect()[0][0] or 0
    threshold = support * total
    heavy = per_hash.where(F.col("n") >= F.lit(threshold)).select("h")
    candidates = events.join(F.broadcast(heavy), "h", "left_semi")
    counts = candidates.groupBy("uri").agg(F.count(F.lit(1)).alias("count_est"))
    return counts.where(F.col("count_est") >= F.lit(threshold))


def late_events_report(spark, root, block_rows: int = 1_000_000) -> DataFrame:
    """How late clickstream rows arrive relative to rows already received, per UTC day.

    Arrival order is file order: each file is its own sequence, ordered by the row's position in
    the file (Parquet's ``row_index``). A row's lateness is the largest ``created_at`` among earlier
    rows of its file minus its own (0 if none is larger); a row is late beyond ten minutes.

    The running maximum is computed as a distributed prefix scan, so no file is ever sorted in one
    task: rows are cut into blocks of ``block_rows`` consecutive positions; a window within each
    block gives the running maximum there, and a second window over the per-block maxima (one row
    per block) gives the maximum of all earlier blocks, which is joined back by block.
    """
    raw = read_source(spark, root, "events").select(
        "created_at", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("pos"))
    blocked = raw.withColumn("block", F.floor(F.col("pos") / F.lit(block_rows)).cast("long"))
    in_block = Window.partitionBy("file", "block").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("local_prev", F.max("created_at").over(in_block))
    block_max = blocked.groupBy("file", "block").agg(F.max("created_at").alias("block_max"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("file", "block", F.max("block_max").over(earlier).alias("before_block"))
    with_prev = local.join(prefix, ["file", "block"], "left").withColumn(
        "prev_max", F.greatest("local_prev", "before_block"))
    lateness = F.greatest(
        F.lit(0).cast("long"),
        F.coalesce(F.unix_micros("prev_max") - F.unix_micros("created_at"), F.lit(0).cast("long")))
    rows = with_prev.select(utc_date(F.col("created_at")).alias("day"), lateness.alias("late_us"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("late_us") > 600 * 1_000_000).alias("late_rows"),
        F.coalesce(F.max(F.floor(F.col("late_us") / 1_000_000)), F.lit(0)).cast("long").alias("max_lateness_seconds"))


# A substring of the form non-space '@' non-space '.' non-space, and a whole (trimmed) dotted quad.
EMAIL_PATTERN = r"\S@\S+\.\S"
IPV4_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


class PersonalDataLeak(RuntimeError):
    """A staged output exposes an email address or IP address."""


def scan_text_columns(df: DataFrame, model: str) -> DataFrame:
    """Rows per string column that look like an email address or an IPv4 address, in one pass."""
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).rlike(EMAIL_PATTERN)).alias(f"e_{c}"))
        aggs.append(F.count_if(F.trim(F.col(c)).rlike(IPV4_PATTERN)).alias(f"i_{c}"))
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(c).alias("column"),
                 F.col(f"e_{c}").alias("email_like"), F.col(f"i_{c}").alias("ipv4_like"))
        for c in cols]))
    return wide.select(stacked.alias("r")).select("r.*")


def pii_leak_scan(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF, fail_on_leak: bool = True) -> DataFrame:
    """Email- and IP-like values in every text column of staged customers and events.

    With ``fail_on_leak`` the run raises ``PersonalDataLeak`` when any count is above zero.
    """
    models = mdl.staged_models(spark, root, cutoff, as_of)
    report = scan_text_columns(models["stg_users"], "stg_users").unionByName(
        scan_text_columns(models["stg_events"], "stg_events"))
    if fail_on_leak:
        leaks = report.where((F.col("email_like") > 0) | (F.col("ipv4_like") > 0)).collect()
        if leaks:
            raise PersonalDataLeak(", ".join(f"{r.model}.{r.column}" for r in leaks))
    return report


def credit_last_touch(orders: DataFrame, events: DataFrame) -> DataFrame:
    """``orders`` with ``touched_at``, ``session_id`` and ``traffic_source`` of the customer's last event at or before ``ordered_at``.

    However long ago it was, it counts. An order without a customer has no touch: events of guests match no order. Copies
    of an event change nothing.
    """
    touches = events.select("customer_id", "event_at", "event_id", F.col("event_at").alias("touched_at"), "session_id", "traffic_source")
    return with_latest_before(orders, touches, "customer_id", "ordered_at", "event_at", "event_id",
                              ["touched_at", "session_id", "traffic_source"])


def order_last_touch(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each order's revenue with the visit that came last before it, for reports by traffic source."""
    models = mdl.staged_models(spark, root, cutoff, as_of)
    orders = orders_from_fact(mdl.fact_lines(models)).select("order_id", "customer_id", "gross_revenue")
    timed = orders.join(models["stg_orders"].select("order_id", "ordered_at"), "order_id")
    return credit_last_touch(timed, models["stg_events"]).drop("ordered_at")


def product_views(events: DataFrame) -> DataFrame:
    """Views of product pages: ``product_id``, ``event_at``, ``event_id``, ``session_id``.

    A page is ``/product/`` and the product's id, whatever query string follows.
    """
    page = F.substring_index("uri", "?", 1)
    product = F.regexp_extract(page, "^/product/([0-9]+)$", 1).try_cast("long")
    return (events.where("event_type = 'product'").select(product.alias("product_id"), page.alias("page"), "event_at", "event_id", "session_id")
            .where(F.col("page") == F.concat(F.lit("/product/"), F.col("product_id").cast("string"))).drop("page"))


def abandoned_carts(events: DataFrame, products: DataFrame, decided: Column) -> DataFrame:
    """Sessions in which a signed-in customer filled a cart and then bought nothing for 24 hours, in any session.

    ``carted_at`` is the customer's last cart event of the session; ``decided`` is a condition on it that says which carts to judge.
    ``product_ids`` are the known products viewed in the session until then, in order and without repeats. Copies of an event change nothing.
    """
    signed_in = events.where("customer_id IS NOT NULL")
    carts = signed_in.where("event_type = 'cart'").groupBy("session_id", "customer_id").agg(F.max("event_at").alias("carted_at")).where(decided)
    bought = signed_in.where("event_type = 'purchase'").select("customer_id", "event_at", "event_id", F.col("event_at").alias("bought_at"))
    # The last purchase before the day is over is the only one to look at: it was made either after the cart or before it.
    judged = with_latest_before(carts.withColumn("until", F.col("carted_at") + F.expr("INTERVAL '23:59:59.999999' HOUR TO SECOND")), bought,
                                "customer_id", "until", "event_at", "event_id", ["bought_at"])
    left = judged.where("bought_at IS NULL OR bought_at < carted_at").drop("bought_at", "until")
    views = product_views(events).join(products.select("product_id"), "product_id", "left_semi").select(
        F.col("session_id").alias("viewed_in"), "product_id", F.col("event_at").alias("viewed_at"))
    seen = left.join(views, (F.col("session_id") == F.col("viewed_in")) & (F.col("viewed_at") <= F.col("carted_at")), "left")
    return seen.groupBy("session_id", "customer_id", "carted_at").agg(F.sort_array(F.collect_set("product_id")).alias("product_ids"))
