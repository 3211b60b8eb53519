"""Stock jobs: ageing of unsold stock, daily stock on hand, sell-through, demand missed while out of stock, and where to hold stock."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_mart.functions.dates import days_between, utc_date
from retail_mart.functions.money import msum, ratio
from retail_mart.operators.sequences import with_latest_before, with_next, with_running_sum
from retail_mart.operators.staging import stg_inventory_items
from retail_mart.plans import models as mdl
from retail_mart.plans.clickstream import product_views
from retail_mart.settings import DEFAULT_AS_OF, DEFAULT_CUTOFF, as_utc
from retail_mart.sources.tables import read_source

# Age bands of unsold stock, as (label, first day, last day) with the last band open-ended.
AGE_BANDS = (("0-30", 0, 30), ("31-90", 31, 90), ("91-180", 91, 180), ("181-365", 181, 365), ("366+", 366, None))
EARTH_RADIUS_KM = 6371.0


def distinct_units(inventory: DataFrame) -> DataFrame:
    """Each stock unit once. Copies of a unit id are identical in the source; any is kept."""
    return inventory.dropDuplicates(["inventory_item_id"])


def _units_with_centre(spark, root, cutoff, as_of) -> DataFrame:
    models = mdl.staged_models(spark, root, cutoff, as_of)
    products = models["stg_products"].select("product_id", "distribution_center_id")
    return distinct_units(models["stg_inventory_items"]).join(products, "product_id", "left")


def age_band(age_days):
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = age_days >= lo if hi is None else age_days.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def inventory_aging(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unsold stock on hand at ``as_of`` by distribution centre and age band, with its cost."""
    t = F.lit(as_utc(as_of))
    units = _units_with_centre(spark, root, cutoff, as_of)
    on_hand = units.where((F.col("received_at") < t) & (F.col("sold_at").isNull() | (F.col("sold_at") >= t)))
    age = days_between(F.lit(as_utc(as_of).date()), utc_date(F.col("received_at")))
    return (on_hand.withColumn("age_band", age_band(age))
            .groupBy("distribution_center_id", "age_band")
            .agg(F.count(F.lit(1)).alias("units"), msum(F.col("cost")).alias("cost_on_hand")))


def stock_on_hand_daily(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF,
                        first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    """End-of-day units on hand per centre for every day of the period, with receipts and sales.

    Each unit becomes at most four movement rows - +1 on hand from the later of its receipt day and
    the first day, -1 from the later of its receipt, sale and first day, a receipt count and a sale
    count - plus one zero row per centre and day. One group-by sums them per (centre, day) and a
    running sum over those rows gives the balance: the window sees one row per centre and day, never
    the units themselves, and a NULL centre is an ordinary group key (no join on it).
    """
    first = first_day or as_utc(cutoff).date()
    last = last_day or (as_utc(as_of).date() - timedelta(days=1))
    lo, hi = F.lit(first), F.lit(last)
    units = _units_with_centre(spark, root, cutoff, as_of).select(
        "distribution_center_id", utc_date(F.col("received_at")).alias("rd"), utc_date(F.col("sold_at")).alias("sd"))
    in_day = F.greatest(F.col("rd"), lo)
    out_day = F.greatest(F.col("rd"), F.col("sd"), lo)

    def move(day, delta, recv, sold, cond):
        return F.when(cond, F.struct(day.alias("day"), F.lit(delta).alias("delta"),
                                     F.lit(recv).alias("recv"), F.lit(sold).alias("sold")))

    moves = units.select("distribution_center_id", F.explode(F.array(
        move(in_day, 1, 0, 0, F.col("rd") <= hi),
        move(out_day, -1, 0, 0, F.col("sd").isNotNull() & (F.greatest(F.col("rd"), F.col("sd")) <= hi)),
        move(F.col("rd"), 0, 1, 0, F.col("rd").between(lo, hi)),
        move(F.col("sd"), 0, 0, 1, F.col("sd").between(lo, hi)),
    )).alias("m")).where(F.col("m").isNotNull()).select("distribution_center_id", "m.*")
    spine = (units.select("distribution_center_id").distinct()
             .select("distribution_center_id",
                     F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("day"),
                     F.lit(0).alias("delta"), F.lit(0).alias("recv"), F.lit(0).alias("sold")))
    daily = (moves.unionByName(spine).groupBy("distribution_center_id", "day")
             .agg(F.sum("delta").alias("delta"), F.sum("recv").alias("received"), F.sum("sold").alias("sold")))
    w = (Window.partitionBy("distribution_center_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "day", "distribution_center_id",
        F.sum("delta").over(w).cast("long").alias("units_on_hand"),
        F.col("received").cast("long").alias("received"),
        F.col("sold").cast("long").alias("sold"))


def sell_through_by_product(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of stock received in the period that had sold by ``as_of``, per product."""
    t = F.lit(as_utc(as_of))
    inventory = mdl.staged_models(spark, root, cutoff, as_of)["stg_inventory_items"]
    sold_flag = F.col("sold_at").isNotNull() & (F.col("sold_at") < t)
    # Copies of a unit that disagree count as sold when any copy qualifies: reduce per unit first.
    units = inventory.groupBy("product_id", "inventory_item_id").agg(F.max(sold_flag).alias("sold"))
    return (units.groupBy("product_id")
            .agg(F.count_distinct("inventory_item_id").alias("units_received"),
                 F.count_if(F.col("sold")).alias("units_sold"))
            .select("product_id", "units_received", "units_sold",
                    ratio(F.col("units_sold"), F.col("units_received")).alias("sell_through"),
                    (F.col("units_received") - F.col("units_sold")).alias("units_on_hand")))


def sell_through_by_category(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sell-through and unsold stock cost per department and category, for buying decisions.

    Each distinct stock unit received in the period counts once (sold when any copy sold before
    ``as_of``); department and category come from the catalogue (NULL when the product is unknown).
    """
    t = F.lit(as_utc(as_of))
    models = mdl.staged_models(spark, root, cutoff, as_of)
    sold_flag = F.col("sold_at").isNotNull() & (F.col("sold_at") < t)
    units = (models["stg_inventory_items"].groupBy("inventory_item_id")
             .agg(F.max("product_id").alias("product_id"), F.max(sold_flag).alias("sold"), F.max("cost").alias("cost")))
    products = models["stg_products"].select("product_id", "department", "category")
    return (units.join(products, "product_id", "left")
            .groupBy("department", "category")
            .agg(F.count(F.lit(1)).alias("units_received"),
                 F.count_if(F.col("sold")).alias("units_sold"),
                 msum(F.when(~F.col("sold"), F.col("cost"))).alias("unsold_cost"))
            .select("department", "category", "units_received", "units_sold",
                    ratio(F.col("units_sold"), F.col("units_received")).alias("sell_through"), "unsold_cost"))


def out_of_stock(units: DataFrame, first, last) -> DataFrame:
    """Spans without any unit on hand: ``product_id``, ``out_from`` and ``out_until`` (excluded; NULL if it reaches ``last``).

    ``units`` has each stock unit once. A unit is on hand from ``received_at`` until just before ``sold_at``, for good if that is NULL, and
    never if it is not after ``received_at``. Spans lie between the instants ``first`` and ``last`` and begin with the
    product's first receipt at the earliest. Receipts and sales are added up per product and instant, all those before ``first``
    as one, and the running sum is taken in blocks of months, so a best-seller's units are not sorted in one task.
    """
    first, last = F.lit(as_utc(first)), F.lit(as_utc(last))
    stays = F.col("sold_at").isNull() | (F.col("sold_at") > F.col("received_at"))
    moves = F.array(F.struct(F.col("received_at").alias("at"), stays.cast("int").alias("delta")),
                    F.struct(F.when(stays, F.col("sold_at")).alias("at"), F.lit(-1).alias("delta")))
    changes = (units.where(F.col("received_at").isNotNull()).select("product_id", F.explode(moves).alias("move"))
               .where(F.col("move.at").isNotNull() & (F.col("move.at") < last))
               .select("product_id", F.greatest("move.at", first).alias("at"), "move.delta")
               .groupBy("product_id", "at").agg(F.sum("delta").alias("delta")))
    # Where as many units come as go, nothing changes; but a product's first instant begins a span if no unit stays.
    begins = changes.groupBy("product_id").agg(F.min("at").alias("at")).withColumn("delta", F.lit(0).cast("long"))
    steps = changes.where("delta <> 0").unionByName(begins).groupBy("product_id", "at").agg(F.sum("delta").alias("delta"))
    month = F.year("at") * 12 + F.month("at")
    on_hand = with_running_sum(steps, "product_id", "at", month, "delta", "on_hand").withColumn("until", F.col("at"))
    return with_next(on_hand, "product_id", ["at"], month, ["until"]).where("on_hand = 0").select(
        "product_id", F.col("at").alias("out_from"), F.col("next_until").alias("out_until"))


def count_missed_views(spans: DataFrame, events: DataFrame) -> DataFrame:
    """``spans`` with ``missed_views`` and ``missed_sessions``: distinct views of the product's page meanwhile, and their sessions.

    A view belongs to the product's latest span that
    began before it, if that has not ended.
    """
    placed = with_latest_before(product_views(events), spans, "product_id", "event_at", "out_from", "out_from", ["out_from", "out_until"])
    missed = placed.where(F.col("out_from").isNotNull() & (F.col("out_until").isNull() | (F.col("event_at") < F.col("out_until"))))
    per_session = missed.groupBy("product_id", "out_from", "session_id").agg(F.count_distinct("event_id").alias("views"))
    counts = per_session.groupBy("product_id", "out_from").agg(F.sum("views").alias("views"), F.count("session_id").alias("sessions"))
    return spans.join(counts, ["product_id", "out_from"], "left").select(
        "product_id", "out_from", "out_until", F.coalesce("views", F.lit(0)).alias("missed_views"),
        F.coalesce("sessions", F.lit(0)).alias("missed_sessions"))


def stockout_missed_demand(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """When each product was out of stock from ``cutoff`` to ``as_of``, and who looked at it meanwhile.

    Reads all stock units from the sources, since units received before the cutoff may still have been on the shelf.
    """
    units = stg_inventory_items(read_source(spark, root, "inventory_items")).select(
        "inventory_item_id", "product_id", "received_at", "sold_at").distinct()
    events = mdl.staged_models(spark, root, cutoff, as_of)["stg_events"]
    return count_missed_views(out_of_stock(units, cutoff, as_of), events)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two places in degrees."""
    half = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2) + (
        F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2))
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def nearest_centres(lines: DataFrame, customers: DataFrame, products: DataFrame, centres: DataFrame) -> DataFrame:
    """For each product sold, how far its buyers are from its own centre, and which centre is nearest to them all.

    Each of ``lines`` (``product_id``, ``customer_id``) counts once; those without a product or without a customer of known place are left out. A
    product's own centre is NULL if the catalogue has none or one that is not in ``centres``. Every line meets every centre, of
    which a shop has few; sums are taken in each task before any shuffle, as decimals, so equal runs give equal results.
    """
    places = customers.where("latitude IS NOT NULL AND longitude IS NOT NULL").select("customer_id", "latitude", "longitude")
    sites = centres.select(F.col("distribution_center_id").alias("site"), F.col("latitude").alias("site_lat"), F.col("longitude").alias("site_lon"))
    km = distance_km(F.col("latitude"), F.col("longitude"), F.col("site_lat"), F.col("site_lon"))
    sums = (lines.where("product_id IS NOT NULL").select("product_id", "customer_id").join(places, "customer_id").crossJoin(sites)
            .groupBy("product_id", "site").agg(F.count(F.lit(1)).alias("items"), F.sum(km.cast("decimal(18,9)")).cast("double").alias("km")))
    own = F.col("site") == F.col("distribution_center_id")
    return (sums.join(products.select("product_id", "distribution_center_id"), "product_id", "left")
            .groupBy("product_id").agg(
                F.max("items").alias("items"), F.max(F.when(own, F.col("site"))).alias("distribution_center_id"),
                F.max(F.when(own, F.col("km"))).alias("km"), F.min(F.struct("km", "site")).alias("best"))
            .select("product_id", "items", "distribution_center_id", "km", F.col("best.site").alias("best_center_id"), F.col("best.km").alias("best_km")))


def stock_placement(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The distribution centre nearest to the buyers of each product, by its shipped lines, to decide where to hold its stock."""
    models = mdl.staged_models(spark, root, cutoff, as_of)
    shipped = mdl.fact_lines(models).where("days_to_ship IS NOT NULL")
    return nearest_centres(shipped, models["stg_users"], models["stg_products"], models["stg_distribution_centers"])
