"""Reports over the order-line fact: the metric dictionary at several grains, revenue breakdowns,
customer behaviour and product analyses.

Every report recomputes its ratios, averages and distinct counts from fact rows inside each group;
nothing is derived by adding up other groups' ratios.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_mart.functions.dates import days_between, month_start, months_between_dates, utc_date
from retail_mart.functions.metrics import METRICS, metric_columns
from retail_mart.functions.money import msum, ratio
from retail_mart.plans import models as mdl
from retail_mart.settings import DEFAULT_AS_OF, DEFAULT_CUTOFF, as_utc

METRIC_NAMES = list(METRICS)


def metrics(fact: DataFrame, by=(), names=None) -> DataFrame:
    """Any of the dictionary metrics, overall (``by=()``) or per group of ``by`` columns."""
    cols = metric_columns(names)
    if not by:
        return fact.agg(*cols)
    return fact.groupBy(*by).agg(*cols)


def _fact(spark, root, cutoff, as_of):
    return mdl.fact(spark, root, cutoff, as_of)


def metrics_overall(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The thirteen dictionary metrics plus kept-only duration averages, as one row."""
    return metrics(_fact(spark, root, cutoff, as_of))


def metrics_by_order(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics(_fact(spark, root, cutoff, as_of), ["order_id"])


def metrics_by_customer(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics(_fact(spark, root, cutoff, as_of), ["customer_id"])


def metrics_by_product(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics(_fact(spark, root, cutoff, as_of), ["product_id"])


def metrics_by_month(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    fact = _fact(spark, root, cutoff, as_of).withColumn("month", month_start(F.col("order_date")))
    return metrics(fact, ["month"])


def _fact_with_products(spark, root, cutoff, as_of, columns) -> DataFrame:
    models = mdl.staged_models(spark, root, cutoff, as_of)
    products = models["stg_products"].select("product_id", *columns)
    return mdl.fact_lines(models).join(products, "product_id", "left")


def metrics_by_category(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    fact = _fact_with_products(spark, root, cutoff, as_of, ["department", "category"])
    return metrics(fact, ["department", "category"])


def metrics_by_distribution_center(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Metrics by the centre stocking each sold product; the centre name joins after aggregation."""
    models = mdl.staged_models(spark, root, cutoff, as_of)
    products = models["stg_products"].select("product_id", "distribution_center_id")
    fact = mdl.fact_lines(models).join(products, "product_id", "left")
    per_dc = metrics(fact, ["distribution_center_id"])
    names = models["stg_distribution_centers"].select("distribution_center_id", "distribution_center_name")
    return (per_dc.join(names, "distribution_center_id", "left")
                  .select("distribution_center_id", "distribution_center_name", *METRIC_NAMES))


def _fact_with_customers(spark, root, cutoff, as_of, columns) -> DataFrame:
    models = mdl.staged_models(spark, root, cutoff, as_of)
    users = models["stg_users"].select("customer_id", *columns)
    return mdl.fact_lines(models).join(users, "customer_id", "left")


def revenue_by_customer_attribute(fact: DataFrame, attribute: str) -> DataFrame:
    """Customers, orders, items, revenue, margin and return rate per value of a customer attribute.

    An order belongs to one customer, so distinct orders and customers are counted by aggregating
    in three plain levels - (attribute, customer, order), (attribute, customer), attribute - with
    exact decimal sums carried up. That avoids evaluating two distinct counts at once, which Spark
    does by copying every fact row once per distinct count before the shuffle.
    """
    keep = ~F.col("is_returned") & ~F.col("is_cancelled")
    dec = "decimal(18,6)"
    per_order = fact.groupBy(attribute, "customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("sale_price").cast(dec)).alias("rev"),
        F.sum(F.when(keep, F.col("sale_price")).cast(dec)).alias("net"),
        F.sum(F.col("gross_profit").cast(dec)).alias("profit"),
        F.count_if(F.col("is_returned")).alias("returned"))
    per_customer = per_order.groupBy(attribute, "customer_id").agg(
        F.count("order_id").alias("orders"), F.sum("items").alias("items"), F.sum("rev").alias("rev"),
        F.sum("net").alias("net"), F.sum("profit").alias("profit"), F.sum("returned").alias("returned"))
    return (per_customer.groupBy(attribute)
            .agg(F.count("customer_id").alias("customers"), F.sum("orders").alias("orders"),
                 F.sum("items").alias("items_sold"), F.sum("rev").cast("double").alias("gross_revenue"),
                 F.sum("net").cast("double").alias("net_revenue"),
                 F.sum("profit").cast("double").alias("gross_profit"), F.sum("returned").alias("returned"))
            .select(attribute, "customers", F.col("orders").cast("long").alias("orders"),
                    F.col("items_sold").cast("long").alias("items_sold"), "gross_revenue", "net_revenue",
                    ratio(F.col("gross_profit"), F.col("gross_revenue")).alias("gross_margin"),
                    ratio(F.col("returned"), F.col("items_sold")).alias("return_rate")))


def revenue_by_acquisition_channel(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue, margin and returns by the channel through which each ordering customer was acquired."""
    fact = _fact_with_customers(spark, root, cutoff, as_of, ["traffic_source"])
    return revenue_by_customer_attribute(fact, "traffic_source")


def revenue_by_country(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue, margin and return rate by the ordering customer's country."""
    fact = _fact_with_customers(spark, root, cutoff, as_of, ["country"])
    return revenue_by_customer_attribute(fact, "country").drop("net_revenue")


def revenue_rollup_month_category(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue, profit and items at four nested levels in one ROLLUP pass.

    ``grouping_id`` tells a rolled-up NULL from a genuine NULL department or category.
    """
    fact = (_fact_with_products(spark, root, cutoff, as_of, ["department", "category"])
            .withColumn("month", month_start(F.col("order_date"))))
    rolled = fact.rollup("month", "department", "category").agg(
        F.grouping_id().alias("gid"),
        msum(F.col("sale_price")).alias("gross_revenue"),
        msum(F.col("gross_profit")).alias("gross_profit"),
        F.count(F.lit(1)).alias("items_sold"),
    )
    # grouping_id bits (month, department, category): 0b111 -> level 0, 0b011 -> 1, 0b001 -> 2, 0 -> 3.
    level = (F.when(F.col("gid") == 7, 0).when(F.col("gid") == 3, 1)
              .when(F.col("gid") == 1, 2).otherwise(3)).cast("int")
    return rolled.select(level.alias("level"), "month", "department", "category",
                         "gross_revenue", "gross_profit", "items_sold")


def discount_depth_by_category(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How far sale prices fall below list prices, per department and category."""
    models = mdl.staged_models(spark, root, cutoff, as_of)
    products = models["stg_products"].select("product_id", "department", "category", "retail_price")
    lines = (mdl.fact_lines(models).join(products, "product_id", "inner")
             .where(F.col("sale_price").isNotNull() & (F.col("retail_price") > 0)))
    agg = lines.groupBy("department", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        msum(F.col("retail_price")).alias("list_revenue"),
        msum(F.col("sale_price")).alias("sale_revenue"),
        F.count_if(F.col("sale_price") < F.col("retail_price")).alias("discounted_lines"),
    )
    return agg.select("department", "category", "lines", "list_revenue", "sale_revenue",
                      (F.lit(1.0) - ratio(F.col("sale_revenue"), F.col("list_revenue"))).alias("discount_depth"),
                      "discounted_lines")


def top_products_by_month(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF, top_n: int = 10) -> DataFrame:
    """The ``top_n`` products by gross revenue in each month (ties: smaller product id first).

    Products are aggregated per month first, so the ranking window sees one row per product and
    month, not the fact's lines.
    """
    fact = _fact(spark, root, cutoff, as_of).where(F.col("product_id").isNotNull())
    per_product = (fact.withColumn("month", month_start(F.col("order_date")))
                       .groupBy("month", "product_id")
                       .agg(msum(F.col("sale_price")).alias("gross_revenue"),
                            F.count(F.lit(1)).alias("items_sold")))
    w = Window.partitionBy("month").orderBy(F.col("gross_revenue").desc_nulls_last(), F.col("product_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top_n).select("month", "rank", "product_id", "gross_revenue", "items_sold")


def _calendar(spark: SparkSession, first: date, last: date) -> DataFrame:
    """One row per day from ``first`` to ``last``; its size depends on the period only."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day"))


def running_revenue_daily(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily revenue over the period with its running total and trailing seven-day average.

    The fact is reduced to one row per day before the (single-partition) running window, so the
    window's input is bounded by the number of days in the period, not by the data.
    """
    first = as_utc(cutoff).date()
    last = as_utc(as_of).date() - timedelta(days=1)
    daily = (_fact(spark, root, cutoff, as_of).groupBy(F.col("order_date").alias("day"))
             .agg(F.sum(F.col("sale_price").cast("decimal(18,6)")).alias("rev"),
                  F.count(F.lit(1)).alias("items")))
    days = _calendar(spark, first, last).join(daily, "day", "left").select(
        "day", F.coalesce("rev", F.lit(0).cast("decimal(18,6)")).alias("rev"),
        F.coalesce("items", F.lit(0)).alias("items"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last7 = Window.orderBy("day").rowsBetween(-6, Window.currentRow)
    return days.select(
        "day",
        F.col("rev").cast("double").alias("daily_revenue"),
        F.sum("rev").over(upto).cast("double").alias("cumulative_revenue"),
        (F.sum("rev").over(last7).cast("double") / F.lit(7.0)).alias("avg7_revenue"),
        F.col("items").cast("long").alias("items"),
    )


def customer_cohort_retention(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly retention of customers grouped by the month of their first order."""
    fact = _fact(spark, root, cutoff, as_of).where(F.col("customer_id").isNotNull())
    active = fact.select("customer_id", month_start(F.col("order_date")).alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(cohorts, "customer_id")
              .select("cohort_month", months_between_dates(F.col("month"), F.col("cohort_month")).alias("months_since"))
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention")))


def customer_rfm(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per ordering customer as of the run date."""
    fact = _fact(spark, root, cutoff, as_of).where(F.col("customer_id").isNotNull())
    keep = ~F.col("is_returned") & ~F.col("is_cancelled")
    run_day = F.lit(as_utc(as_of).date())
    return (fact.groupBy("customer_id")
            .agg(F.max("order_date").alias("last_order_date"),
                 F.count_distinct("order_id").alias("frequency"),
                 msum(F.when(keep, F.col("sale_price"))).alias("monetary"),
                 msum(F.col("sale_price")).alias("gross_revenue"))
            .select("customer_id", "last_order_date",
                    days_between(run_day, F.col("last_order_date")).alias("recency_days"),
                    "frequency", "monetary", "gross_revenue"))


def repeat_purchase_rate(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of ordering customers with two or more orders, per acquisition channel."""
    models = mdl.staged_models(spark, root, cutoff, as_of)
    fact = mdl.fact_lines(models).where(F.col("customer_id").isNotNull())
    per_customer = fact.groupBy("customer_id").agg(F.count_distinct("order_id").alias("n_orders"))
    users = models["stg_users"].select("customer_id", "traffic_source")
    return (per_customer.join(users, "customer_id", "left")
            .groupBy("traffic_source")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("n_orders") >= 2).alias("repeat_customers"))
            .withColumn("repeat_rate", ratio(F.col("repeat_customers"), F.col("customers"))))


def delivery_times_by_dc(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact delivery-time distribution per centre: count, mean, median, p90 and maximum.

    Quantiles are taken from a histogram of (centre, days) counts: the smallest value whose running
    count reaches the quantile's share of the group. The histogram is bounded by the number of
    distinct day values, so no group's raw values are ever gathered in one place.
    """
    models = mdl.staged_models(spark, root, cutoff, as_of)
    products = models["stg_products"].select("product_id", "distribution_center_id")
    delivered = (mdl.fact_lines(models).where(F.col("days_to_deliver").isNotNull())
                 .join(products, "product_id", "left"))
    return exact_quantiles(delivered, "distribution_center_id", "days_to_deliver").select(
        "distribution_center_id", "delivered_items", "avg_days", "p50_days", "p90_days", "max_days")


def exact_quantiles(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per ``group``: count, mean, p50, p90 (smallest v with at least that share of values <= v), max."""
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("s"))
    w_total = Window.partitionBy(group)
    w_cum = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (hist.withColumn("total", F.sum("n").over(w_total))
                  .withColumn("cum", F.sum("n").over(w_cum)))
    return ranked.groupBy(group).agg(
        F.max("total").alias("delivered_items"),
        (F.sum("s") / F.sum("n")).alias("avg_days"),
        F.min(F.when(F.col("cum") >= F.col("total") * 0.5, F.col(value))).cast("long").alias("p50_days"),
        F.min(F.when(F.col("cum") >= F.col("total") * 0.9, F.col(value))).cast("long").alias("p90_days"),
        F.max(value).cast("long").alias("max_days"),
    )


# Baskets with more distinct products than this are split into a grid of join keys.
PAIR_BLOCK = 2000


def basket_pairs(baskets: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Every unordered pair of distinct products within each order, produced exactly once.

    ``baskets`` holds distinct ``(order_id, product_id)``. A basket of k products is joined with
    itself on ``(order_id, bucket_a, bucket_b)``, where a product's bucket is a hash modulo
    ``s = ceil(k / block)``: the left copy of product a carries its own bucket and every value for
    the other, the right copy of b the reverse, so the pair (a, b) meets in exactly one key. Ordinary
    baskets have s = 1 (one key, no copies); a huge basket is spread over s * s tasks of at most
    about ``block`` by ``block`` products instead of one task doing all k * k comparisons.
    """
    sized = baskets.join(baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("k")), "order_id")
    spread = F.greatest(F.lit(1), F.ceil(F.col("k") / F.lit(block))).cast("int")
    bucket = F.pmod(F.xxhash64("product_id"), spread).cast("int")
    every = F.explode(F.sequence(F.lit(0), spread - 1))
    left = sized.select("order_id", F.col("product_id").alias("product_a"),
                        bucket.alias("bucket_a"), every.alias("bucket_b"))
    right = sized.select("order_id", F.col("product_id").alias("product_b"),
                         every.alias("bucket_a"), bucket.alias("bucket_b"))
    return (left.join(right, ["order_id", "bucket_a", "bucket_b"])
            .where(F.col("product_a") < F.col("product_b"))
            .select("order_id", "product_a", "product_b"))


def product_pairs_in_orders(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF, min_orders: int = 2) -> DataFrame:
    """How many orders contain both products of a pair; pairs seen in at least ``min_orders`` orders.

    Each order contributes its set of distinct products once, so repeated lines or several units of
    a product never add pairs.
    """
    fact = _fact(spark, root, cutoff, as_of)
    baskets = (fact.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
               .select("order_id", "product_id").distinct())
    return (basket_pairs(baskets).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


def inter_order_days(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distribution of calendar days between a customer's consecutive orders.

    Gaps are whole UTC days, so consecutive orders on the same day form ``n - 1`` pairs of gap 0 and
    the first order of each later active day pairs with the customer's previous active day. The
    orders are therefore reduced to one row per (customer, day) before the only window, which runs
    over a customer's active days: its size is bounded by the length of the period, however many
    orders a heavy customer places.
    """
    orders = mdl.staged_models(spark, root, cutoff, as_of)["stg_orders"].where(F.col("customer_id").isNotNull())
    days = (orders.groupBy("customer_id", utc_date(F.col("ordered_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n")))
    same_day = days.where(F.col("n") > 1).select("customer_id", F.lit(0).cast("long").alias("gap_days"),
                                                 (F.col("n") - 1).alias("pairs"))
    w = Window.partitionBy("customer_id").orderBy("day")
    later = (days.withColumn("prev_day", F.lag("day").over(w)).where(F.col("prev_day").isNotNull())
             .select("customer_id", days_between(F.col("day"), F.col("prev_day")).alias("gap_days"),
                     F.lit(1).cast("long").alias("pairs")))
    return (same_day.unionByName(later).groupBy("gap_days")
            .agg(F.sum("pairs").cast("long").alias("pairs"),
                 F.count_distinct("customer_id").alias("customers")))


def approx_distinct_customers_by_month(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF,
                                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month (relative error ``rsd``)."""
    fact = _fact(spark, root, cutoff, as_of).withColumn("month", month_start(F.col("order_date")))
    return fact.groupBy("month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est"),
        F.count(F.lit(1)).alias("items_sold"))


def approx_delivery_quantiles_by_dc(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate median and p90 days to deliver per centre (Greenwald-Khanna sketch).

    ``percentile_approx`` with ``accuracy`` 10000 has rank error at most 1/10000 of the group, well
    inside a 1% tolerance, and returns values that occur in the data.
    """
    models = mdl.staged_models(spark, root, cutoff, as_of)
    products = models["stg_products"].select("product_id", "distribution_center_id")
    delivered = (mdl.fact_lines(models).where(F.col("days_to_deliver").isNotNull())
                 .join(products, "product_id", "left"))
    q = F.percentile_approx("days_to_deliver", [0.5, 0.9], accuracy)
    return (delivered.groupBy("distribution_center_id")
            .agg(F.count(F.lit(1)).alias("delivered_items"), q.alias("q"))
            .select("distribution_center_id", "delivered_items",
                    F.col("q")[0].cast("long").alias("p50_days"), F.col("q")[1].cast("long").alias("p90_days")))


def basket_size_distribution(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders by their number of lines, with the revenue each basket size brings.

    One row per ``lines`` value (lines per order in the fact, repeats counted): ``orders``,
    ``gross_revenue`` (exact), ``avg_order_revenue`` and ``avg_distinct_products``.
    """
    per_order = (_fact(spark, root, cutoff, as_of).where(F.col("order_id").isNotNull())
                 .groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.count_distinct("product_id").alias("products"),
                      F.sum(F.col("sale_price").cast("decimal(18,6)")).alias("rev")))
    return (per_order.groupBy("lines")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("rev").cast("double").alias("gross_revenue"),
                 F.avg("products").alias("avg_distinct_products"))
            .select("lines", "orders", "gross_revenue",
                    ratio(F.col("gross_revenue"), F.col("orders")).alias("avg_order_revenue"),
                    "avg_distinct_products"))
