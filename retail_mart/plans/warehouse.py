"""Warehouse jobs: staged views, the stored fact, declared data tests, audits and derived marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_mart.functions.money import msum, ratio
from retail_mart.operators import quality
from retail_mart.operators.slicing import slice_since
from retail_mart.plans import models as mdl
from retail_mart.plans.ingestion import fact_path
from retail_mart.settings import ALLOWED_STATUSES, DEFAULT_AS_OF, DEFAULT_CUTOFF, warehouse_root
from retail_mart.sources import store
from retail_mart.sources.tables import read_source

# --------------------------------------------------------------------------- staged views


def _staged_view(spark, root, name, cutoff, as_of) -> DataFrame:
    model = mdl.staged_models(spark, root, cutoff, as_of)[name]
    return store.publish_view(model, name)


def stg_orders(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged order headers, published as the ``stg_orders`` view."""
    return _staged_view(spark, root, "stg_orders", cutoff, as_of)


def stg_order_items(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged order lines (the revenue grain), published as the ``stg_order_items`` view."""
    return _staged_view(spark, root, "stg_order_items", cutoff, as_of)


def stg_events(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged clickstream without IP addresses, published as the ``stg_events`` view."""
    return _staged_view(spark, root, "stg_events", cutoff, as_of)


def stg_users(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged customers with personal data minimised, published as the ``stg_users`` view."""
    return _staged_view(spark, root, "stg_users", cutoff, as_of)


def stg_products(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _staged_view(spark, root, "stg_products", cutoff, as_of)


def stg_inventory_items(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _staged_view(spark, root, "stg_inventory_items", cutoff, as_of)


def stg_distribution_centers(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _staged_view(spark, root, "stg_distribution_centers", cutoff, as_of)


def publish_staging_views(models: Mapping[str, DataFrame]) -> None:
    for name, df in models.items():
        store.publish_view(df, name)


def int_order_items_costed(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged lines with the unit cost of the stock unit each sold (never stored)."""
    return mdl.costed_lines(mdl.staged_models(spark, root, cutoff, as_of))


# --------------------------------------------------------------------------- the stored fact


def store_fact(models: Mapping[str, DataFrame], warehouse: str) -> DataFrame:
    """Build the fact, commit it as a new version of the stored table, and read that version back."""
    spark = models["stg_orders"].sparkSession
    version = store.write_table(mdl.fact_lines(models), fact_path(warehouse))
    return store.read_version(spark, version)


def fct_order_items(spark: SparkSession, root: str, warehouse: str | None = None,
                    cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build and store the order-line revenue fact; returns the stored copy.

    If the job stops before the write commits, the previously stored fact remains the table.
    """
    models = mdl.staged_models(spark, root, cutoff, as_of)
    return store_fact(models, warehouse or warehouse_root(spark))


# --------------------------------------------------------------------------- data tests


def staging_tests(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The twenty declared tests on the staged models: ``(model, column, test, failures, passed)``."""
    return quality.run_checks(mdl.staged_models(spark, root, cutoff, as_of), quality.STAGING_CHECKS)


def _fact_checks(models: Mapping[str, DataFrame], stored_fact: DataFrame) -> DataFrame:
    return quality.run_checks({**models, "fct_order_items": stored_fact}, quality.FACT_CHECKS)


def fact_tests(spark, root, warehouse=None, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build and store the fact, then run its nine declared tests on the stored copy."""
    models = mdl.staged_models(spark, root, cutoff, as_of)
    stored = store_fact(models, warehouse or warehouse_root(spark))
    return _fact_checks(models, stored)


BUILD_REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("test", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("outcome", T.StringType()),
])


def warehouse_build(spark: SparkSession, root: str, warehouse: str | None = None,
                    cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The whole build: publish staging views, run their twenty tests, build and store the fact only
    if all pass, then run the nine fact tests on the stored copy.

    Returns one row per test: ``(model, column, test, failures, outcome)`` with outcome ``pass``,
    ``fail`` or ``skipped`` (fact tests when a staging test failed; failures NULL). When the fact is
    skipped, the previously stored fact is left as it was.
    """
    warehouse = warehouse or warehouse_root(spark)
    models = mdl.staged_models(spark, root, cutoff, as_of)
    publish_staging_views(models)
    staged = quality.run_checks(models, quality.STAGING_CHECKS).collect()  # twenty rows
    rows = [(r.model, r.column, r.test, r.failures, "pass" if r.passed else "fail") for r in staged]
    if all(r.passed for r in staged):
        stored = store_fact(models, warehouse)
        fact_rows = _fact_checks(models, stored).collect()  # nine rows
        rows += [(r.model, r.column, r.test, r.failures, "pass" if r.passed else "fail") for r in fact_rows]
    else:
        rows += [(c.model, c.column, c.test, None, "skipped") for c in quality.FACT_CHECKS]
    return spark.createDataFrame(rows, BUILD_REPORT_SCHEMA)


def _models_with_fact(spark, root, cutoff, as_of) -> Mapping[str, DataFrame]:
    models = mdl.staged_models(spark, root, cutoff, as_of)
    return {**models, "fct_order_items": mdl.fact_lines(models)}


ALL_CHECKS = quality.STAGING_CHECKS + quality.FACT_CHECKS


def check_unique_violations(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every key value seen more than once, for the eight uniqueness tests."""
    return quality.unique_violations(_models_with_fact(spark, root, cutoff, as_of), ALL_CHECKS)


def check_not_null_violations(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every row breaking one of the thirteen not-null tests."""
    return quality.not_null_violations(_models_with_fact(spark, root, cutoff, as_of), ALL_CHECKS)


def check_accepted_values_violations(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Status values outside the five allowed ones, with row counts, for staged lines and the fact."""
    return quality.accepted_values_violations(_models_with_fact(spark, root, cutoff, as_of), ALL_CHECKS)


def check_relationships_violations(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every child row whose foreign key has no parent, for the six relationship tests."""
    return quality.relationship_violations(_models_with_fact(spark, root, cutoff, as_of), ALL_CHECKS)


# --------------------------------------------------------------------------- audits


def audit_grain_costed_join(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Did costing keep the line grain? ``rows_in``, ``rows_out``, ``distinct_keys``, ``passed``.

    Both sides are tagged and counted in one aggregation pass (no join of the two counts).
    """
    models = mdl.staged_models(spark, root, cutoff, as_of)
    before = models["stg_order_items"].select(F.lit(True).alias("is_in"), F.lit(None).cast("long").alias("k"))
    after = mdl.costed_lines(models).select(F.lit(False).alias("is_in"), F.col("order_item_id").alias("k"))
    counts = before.unionByName(after).agg(
        F.count_if(F.col("is_in")).alias("rows_in"),
        F.count_if(~F.col("is_in")).alias("rows_out"),
        F.count_distinct(F.col("k")).alias("distinct_keys"),
    )
    return counts.withColumn(
        "passed", (F.col("rows_in") == F.col("rows_out")) & (F.col("rows_out") == F.col("distinct_keys")))


def audit_future_rows(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per raw fact table: all rows, rows staging drops as future-dated, rows with no timestamp."""
    from retail_mart.settings import as_utc

    raw = mdl.raw_slices(spark, root, cutoff)
    limit = F.lit(as_utc(as_of))
    frames = [
        raw[name].agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("created_at") >= limit).alias("future_rows"),
            F.count_if(F.col("created_at").isNull()).alias("null_rows"),
        ).select(F.lit(name).alias("table"), "rows", "future_rows", "null_rows")
        for name in ("orders", "order_items", "events")
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def audit_boundary_orphans(spark, root, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Lines that slicing on their own timestamp would bring in without their parent order."""
    orders = read_source(spark, root, "orders")
    lines = slice_since(read_source(spark, root, "order_items"), "created_at", cutoff)
    order_slice = slice_since(orders, "created_at", cutoff).select("order_id")
    orphans = (lines.where(F.col("order_id").isNotNull())
                    .join(order_slice, "order_id", "left_anti")
                    .select(F.col("id").alias("order_item_id"), "order_id",
                            F.col("created_at").alias("item_created_at")))
    parent_time = orders.select("order_id", F.col("created_at").alias("order_created_at"))
    return orphans.join(parent_time, "order_id", "left").select(
        "order_item_id", "order_id", "item_created_at", "order_created_at")


def audit_missing_cost(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fact lines without a unit cost, their revenue and its share of all revenue."""
    fact = mdl.fact(spark, root, cutoff, as_of)
    missing = F.col("product_cost").isNull()
    return fact.agg(
        F.count_if(missing).alias("items"),
        msum(F.when(missing, F.col("sale_price"))).alias("revenue"),
        ratio(msum(F.when(missing, F.col("sale_price"))), msum(F.col("sale_price"))).alias("share"),
        F.count(F.lit(1)).alias("items_total"),
    )


# --------------------------------------------------------------------------- derived marts


def orders_from_fact(fact: DataFrame) -> DataFrame:
    """Order grain: one row per non-NULL order_id with its customer, date, line counts and money."""
    keep = ~F.col("is_returned") & ~F.col("is_cancelled")
    return (fact.where(F.col("order_id").isNotNull())
                .groupBy("order_id")
                .agg(F.max("customer_id").alias("customer_id"),
                     F.max("order_date").alias("order_date"),
                     F.count(F.lit(1)).alias("items"),
                     msum(F.col("sale_price")).alias("gross_revenue"),
                     msum(F.col("gross_profit")).alias("gross_profit"),
                     msum(F.when(keep, F.col("sale_price"))).alias("net_revenue"),
                     F.count_if(F.col("is_returned")).alias("returned_items"),
                     F.count_if(F.col("is_cancelled")).alias("cancelled_items")))


def fct_orders(spark, root, warehouse=None, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build and store the order-grain fact from the order-line fact."""
    warehouse = warehouse or warehouse_root(spark)
    version = store.write_table(orders_from_fact(mdl.fact(spark, root, cutoff, as_of)),
                                f"{warehouse}/marts/fct_orders")
    return store.read_version(spark, version)


def customers_with_orders(users: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged customers with first/last order dates, order and line counts and revenue."""
    per_customer = (fact.where(F.col("customer_id").isNotNull())
                        .groupBy("customer_id")
                        .agg(F.min("order_date").alias("first_order_date"),
                             F.max("order_date").alias("last_order_date"),
                             F.count_distinct("order_id").alias("orders"),
                             F.count(F.lit(1)).alias("items"),
                             msum(F.col("sale_price")).alias("gross_revenue")))
    return (users.select("customer_id", "gender", "age", "country", "traffic_source",
                         "customer_since", "email_hash")
                 .join(per_customer, "customer_id", "left")
                 .select("customer_id", "gender", "age", "country", "traffic_source",
                         "customer_since", "email_hash", "first_order_date", "last_order_date",
                         F.coalesce("orders", F.lit(0)).alias("orders"),
                         F.coalesce("items", F.lit(0)).alias("items"),
                         "gross_revenue"))


def dim_customers(spark, root, warehouse=None, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build and store the customer dimension (no names, addresses or raw emails)."""
    warehouse = warehouse or warehouse_root(spark)
    models = mdl.staged_models(spark, root, cutoff, as_of)
    dim = customers_with_orders(models["stg_users"], mdl.fact_lines(models))
    version = store.write_table(dim, f"{warehouse}/marts/dim_customers")
    return store.read_version(spark, version)


def order_line_reconciliation(spark, root, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged orders whose stated item count disagrees with the staged lines present."""
    models = mdl.staged_models(spark, root, cutoff, as_of)
    lines = (models["stg_order_items"].where(F.col("order_id").isNotNull())
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("line_rows"),
                  F.count_distinct("order_item_id").alias("distinct_lines")))
    joined = (models["stg_orders"].select("order_id", "item_count")
              .join(lines, "order_id", "left")
              .select("order_id", "item_count",
                      F.coalesce("line_rows", F.lit(0)).alias("line_rows"),
                      F.coalesce("distinct_lines", F.lit(0)).alias("distinct_lines")))
    bad = (F.col("item_count").isNull() | (F.col("item_count") != F.col("line_rows"))
           | (F.col("line_rows") != F.col("distinct_lines")))
    return joined.where(bad)


# --------------------------------------------------------------------------- quarantine


def classify_lines(lines: DataFrame, orders: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Every staged line once, with the first failing test as ``reason`` (NULL when clean).

    Order of reasons: null_key, duplicate, bad_status, orphan_order, orphan_product,
    orphan_customer. Of k identical copies of a line, k-1 are duplicates; when copies of an id
    differ, all of them are. Copies are counted with a group-by on the whole row, not a window, so a
    line repeated many times never lands in one task as a sorted group.
    """
    cols = lines.columns
    null_key = F.col("order_item_id").isNull() | F.col("order_id").isNull()
    keyed = lines.where(~null_key)
    versions = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    per_id = versions.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("__versions"))
    flagged = (versions.join(per_id, "order_item_id")
               .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
               .withColumn("__dup", (F.col("__versions") > 1) | (F.col("__copy") > 1)))

    def has_parent(df, col, parent, field, flag):
        keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
        return df.join(keys.withColumn(flag, F.lit(True)), col, "left")

    flagged = has_parent(flagged, "order_id", orders, "order_id", "__has_order")
    flagged = has_parent(flagged, "product_id", products, "product_id", "__has_product")
    flagged = has_parent(flagged, "customer_id", users, "customer_id", "__has_customer")
    reason = (F.when(F.col("__dup"), "duplicate")
               .when(F.col("status").isNotNull() & ~F.col("status").isin(list(ALLOWED_STATUSES)), "bad_status")
               .when(F.col("__has_order").isNull(), "orphan_order")
               .when(F.col("product_id").isNotNull() & F.col("__has_product").isNull(), "orphan_product")
               .when(F.col("customer_id").isNotNull() & F.col("__has_customer").isNull(), "orphan_customer"))
    classified = flagged.select(*cols, reason.alias("reason"))
    nulls = lines.where(null_key).withColumn("reason", F.lit("null_key"))
    return classified.unionByName(nulls)


def quarantine_order_lines(spark, root, warehouse=None, cutoff=DEFAULT_CUTOFF,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Split staged lines into a stored clean table and a stored quarantine table with reasons.

    Returns ``(order_item_id, order_id, reason)`` for every staged line, read back from both tables.
    """
    warehouse = warehouse or warehouse_root(spark)
    models = mdl.staged_models(spark, root, cutoff, as_of)
    classified = classify_lines(models["stg_order_items"], models["stg_orders"],
                                models["stg_products"], models["stg_users"])
    from retail_mart.settings import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    classified = classified.checkpoint(eager=True)  # computed once, written twice
    clean_v = store.write_table(classified.where(F.col("reason").isNull()).drop("reason"),
                                f"{warehouse}/quality/order_lines_clean")
    bad_v = store.write_table(classified.where(F.col("reason").isNotNull()),
                              f"{warehouse}/quality/order_lines_quarantine")
    clean = store.read_version(spark, clean_v).select(
        "order_item_id", "order_id", F.lit(None).cast("string").alias("reason"))
    bad = store.read_version(spark, bad_v).select("order_item_id", "order_id", "reason")
    return clean.unionByName(bad)


def source_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Each source's columns and types against what staging reads: ok, missing, type_mismatch, extra.

    Run it before ingestion; ``retail_mart.sources.schema.assert_sources_match`` stops a run on any
    missing or mistyped column (``raw_ingestion_run`` does so itself).
    """
    from retail_mart.sources.schema import source_schema_report

    return source_schema_report(spark, root)
