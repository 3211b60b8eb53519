"""The calendar dimension, and returns by the days they took."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_mart.functions.dates import days_between, utc_date
from retail_mart.functions.money import msum
from retail_mart.plans import models as mdl
from retail_mart.settings import DEFAULT_AS_OF, DEFAULT_CUTOFF, as_utc, warehouse_root
from retail_mart.sources import store


def dim_date(spark, root, warehouse=None, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per day from the cutoff to the day before ``as_of``, with its periods and the countries on holiday.

    Stored as a whole table; joining the fact to it on ``order_date`` keeps the fact's rows.
    """
    first, last = as_utc(cutoff).date(), as_utc(as_of).date() - timedelta(days=1)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("order_date"))
    holidays = (spark.read.parquet(f"{root}/holidays.parquet").groupBy("holiday_date")
                .agg(F.array_sort(F.collect_set("country")).alias("countries")))
    joined = days.join(holidays, F.col("order_date") == F.col("holiday_date"), "left")
    period = {unit: F.date_trunc(unit, "order_date").cast("date").alias(unit) for unit in ("week", "month", "quarter")}
    table = joined.select("order_date", *period.values(), F.year("order_date").alias("year"),
                          F.col("holiday_date").isNotNull().alias("is_holiday"),
                          F.coalesce("countries", F.array().cast("array<string>")).alias("holiday_countries"))
    version = store.write_table(table, f"{warehouse or warehouse_root(spark)}/marts/dim_date")
    return store.read_version(spark, version)


def returns_by_reason_window(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Returned items, return rate and lost profit by days since delivery, and for all windows up to that length.

    Rates are shares of all delivered lines. The running totals go over one row per distinct number of days.
    """
    models = mdl.staged_models(spark, root, cutoff, as_of)
    lines = mdl.costed_lines(models).join(models["stg_orders"].select("order_id"), "order_id").where("delivered_at IS NOT NULL")
    days = days_between(utc_date(F.col("returned_at")), utc_date(F.col("delivered_at"))).cast("long")
    profit = F.col("sale_price") - F.col("product_cost")
    by_days = lines.groupBy(days.alias("days_since_delivery")).agg(F.count(F.lit(1)).alias("items"), msum(profit).alias("return_cost"))
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = by_days.withColumn("delivered", F.sum("items").over(every)).where("days_since_delivery IS NOT NULL")
    within = Window.orderBy("days_since_delivery")
    items_within = F.sum("items").over(within)
    return counted.select("days_since_delivery", F.col("items").alias("returned_items"), (F.col("items") / F.col("delivered")).alias("return_rate"),
                          "return_cost", items_within.alias("returned_items_within"), (items_within / F.col("delivered")).alias("return_rate_within"),
                          F.sum(F.col("return_cost").cast("decimal(28,6)")).over(within).cast("double").alias("return_cost_within"))
