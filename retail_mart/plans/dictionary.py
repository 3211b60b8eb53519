"""One job per dictionary metric and per building block of the build, over the whole tables.

Each metric job returns one row with that metric over the order-line fact; the building-block jobs
expose single steps of the build (the order join, the future-row filter, personal-data
minimisation, the combined test report, the grain audit and raw row counts) as runnable queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.functions.metrics import metric_columns
from retail_mart.operators import facts, quality, staging
from retail_mart.plans import models as mdl
from retail_mart.settings import DEFAULT_AS_OF, DEFAULT_CUTOFF


def _metric(spark: SparkSession, root: str, name: str, cutoff, as_of) -> DataFrame:
    return mdl.fact(spark, root, cutoff, as_of).agg(*metric_columns([name]))


def metric_gross_revenue(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _metric(spark, root, "gross_revenue", cutoff, as_of)


def metric_gross_profit(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _metric(spark, root, "gross_profit", cutoff, as_of)


def metric_gross_margin(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _metric(spark, root, "gross_margin", cutoff, as_of)


def metric_return_rate(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _metric(spark, root, "return_rate", cutoff, as_of)


def metric_cancellation_rate(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _metric(spark, root, "cancellation_rate", cutoff, as_of)


def metric_net_revenue(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _metric(spark, root, "net_revenue", cutoff, as_of)


def metric_net_profit(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _metric(spark, root, "net_profit", cutoff, as_of)


def metric_return_cost(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _metric(spark, root, "return_cost", cutoff, as_of)


def metric_items_sold(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _metric(spark, root, "items_sold", cutoff, as_of)


def metric_orders(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _metric(spark, root, "orders", cutoff, as_of)


def metric_aov(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _metric(spark, root, "aov", cutoff, as_of)


def metric_avg_days_to_ship(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean days to ship over shipped lines, and over kept lines only."""
    fact = mdl.fact(spark, root, cutoff, as_of)
    return fact.agg(*metric_columns(["avg_days_to_ship", "avg_days_to_ship_kept"]))


def metric_avg_days_to_deliver(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean days to deliver over delivered lines, and over kept lines only."""
    fact = mdl.fact(spark, root, cutoff, as_of)
    return fact.agg(*metric_columns(["avg_days_to_deliver", "avg_days_to_deliver_kept"]))


def items_with_order_context(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Costed lines joined to their staged order: customer and order time come from the order."""
    models = mdl.staged_models(spark, root, cutoff, as_of)
    return facts.attach_order(mdl.costed_lines(models), models["stg_orders"])


def drop_future_rows(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw order lines created strictly before ``as_of`` (NULL timestamps dropped), source columns kept."""
    return staging.drop_future(mdl.raw_slices(spark, root, cutoff)["order_items"], "created_at", as_of)


def minimise_pii(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw customers with only non-identifying columns kept and the email replaced by its SHA-256."""
    users = mdl.raw_slices(spark, root, cutoff)["users"]
    keep = ["id", "gender", "age", "city", "state", "country", "postal_code", "latitude", "longitude",
            "traffic_source", "created_at"]
    return staging.minimise_pii(users, keep, {"email_hash": "email"})


def check_suite(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All twenty-nine declared tests over the staged models and the (computed) fact, as one report."""
    models = mdl.staged_models(spark, root, cutoff, as_of)
    both = {**models, "fct_order_items": mdl.fact_lines(models)}
    return quality.run_checks(both, quality.STAGING_CHECKS + quality.FACT_CHECKS)


def audit_grain(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Did building the fact keep the line grain? Lines in, fact rows out, distinct fact keys."""
    models = mdl.staged_models(spark, root, cutoff, as_of)
    before = models["stg_order_items"].select(F.lit(True).alias("is_in"), F.lit(None).cast("long").alias("k"))
    after = mdl.fact_lines(models).select(F.lit(False).alias("is_in"), F.col("order_item_id").alias("k"))
    counts = before.unionByName(after).agg(
        F.count_if(F.col("is_in")).alias("rows_in"), F.count_if(~F.col("is_in")).alias("rows_out"),
        F.count_distinct(F.col("k")).alias("distinct_keys"))
    return counts.withColumn(
        "passed", (F.col("rows_in") == F.col("rows_out")) & (F.col("rows_out") == F.col("distinct_keys")))


def audit_row_counts(spark, root, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Row count of each raw slice an ingestion run would store, counted without storing."""
    raw = mdl.raw_slices(spark, root, cutoff)
    frames = [raw[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name in raw]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
