"""Declared data tests: uniqueness, not-null, accepted values and referential integrity.

Each test has two forms: a violation listing (which rows or values break it) and a failure count.
A suite runs many tests as one union of small aggregates, so Spark plans them together and each
test reads only the columns it needs. NULLs are reported only by not-null tests: they are never
duplicates, never unaccepted values, and never orphans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_mart.settings import ALLOWED_STATUSES


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur in two or more rows: ``(value, n)``."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1))


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact comparison) with their row counts: ``(value, n)``."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
              .groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no ``field`` value in ``parent`` (an anti-join)."""
    parents = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
                 .join(parents, F.col(column) == F.col("__parent_key"), "left_anti"))


@dataclass(frozen=True)
class Check:
    """One declared test on ``model.column``."""

    model: str
    column: str
    test: str  # unique | not_null | accepted_values | relationships
    parent_model: str | None = None
    parent_column: str | None = None
    values: tuple[str, ...] = ALLOWED_STATUSES


def _both(model: str, column: str) -> list[Check]:
    return [Check(model, column, "unique"), Check(model, column, "not_null")]


# The twenty tests declared on the staged models.
STAGING_CHECKS: tuple[Check, ...] = (
    *_both("stg_order_items", "order_item_id"),
    Check("stg_order_items", "status", "accepted_values"),
    Check("stg_order_items", "order_id", "not_null"),
    Check("stg_order_items", "order_id", "relationships", "stg_orders", "order_id"),
    Check("stg_order_items", "product_id", "relationships", "stg_products", "product_id"),
    Check("stg_order_items", "customer_id", "relationships", "stg_users", "customer_id"),
    *_both("stg_orders", "order_id"),
    Check("stg_orders", "customer_id", "relationships", "stg_users", "customer_id"),
    *_both("stg_products", "product_id"),
    *_both("stg_users", "customer_id"),
    *_both("stg_inventory_items", "inventory_item_id"),
    *_both("stg_events", "event_id"),
    *_both("stg_distribution_centers", "distribution_center_id"),
)

# The nine tests declared on the order-line fact.
FACT_CHECKS: tuple[Check, ...] = (
    *_both("fct_order_items", "order_item_id"),
    Check("fct_order_items", "order_id", "not_null"),
    Check("fct_order_items", "customer_id", "not_null"),
    Check("fct_order_items", "customer_id", "relationships", "stg_users", "customer_id"),
    Check("fct_order_items", "product_id", "not_null"),
    Check("fct_order_items", "product_id", "relationships", "stg_products", "product_id"),
    Check("fct_order_items", "order_date", "not_null"),
    Check("fct_order_items", "status", "accepted_values"),
)

# The key column of each model, used to identify offending rows.
MODEL_KEYS = {
    "stg_order_items": "order_item_id",
    "stg_orders": "order_id",
    "stg_products": "product_id",
    "stg_users": "customer_id",
    "stg_inventory_items": "inventory_item_id",
    "stg_events": "event_id",
    "stg_distribution_centers": "distribution_center_id",
    "fct_order_items": "order_item_id",
}


def failures(check: Check, models: Mapping[str, DataFrame]) -> DataFrame:
    """One row ``(model, column, test, failures)`` for ``check``.

    unique: distinct values seen more than once; not_null: NULL rows; accepted_values: distinct
    unaccepted values; relationships: orphaned child rows.
    """
    df = models[check.model]
    col = check.column
    if check.test == "unique":
        counted = unique(df, col).agg(F.count(F.lit(1)).alias("failures"))
    elif check.test == "not_null":
        counted = df.agg(F.count_if(F.col(col).isNull()).alias("failures"))
    elif check.test == "accepted_values":
        counted = accepted_values(df, col, check.values).agg(F.count(F.lit(1)).alias("failures"))
    elif check.test == "relationships":
        parent = models[check.parent_model]
        counted = relationships(df, col, parent, check.parent_column).agg(
            F.count(F.lit(1)).alias("failures"))
    else:
        raise ValueError(f"unknown test {check.test}")
    return counted.select(
        F.lit(check.model).alias("model"), F.lit(col).alias("column"),
        F.lit(check.test).alias("test"), F.col("failures").cast("long").alias("failures"),
    )


def _not_null_counts(model: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """All not-null tests of one model in a single pass: one row per tested column."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(c).alias("column"), F.lit("not_null").alias("test"),
                 F.col(f"n{i}").cast("long").alias("failures"))
        for i, c in enumerate(columns)]))
    return wide.select(rows.alias("r")).select("r.*")


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """All ``checks`` as one report ``(model, column, test, failures, passed)``.

    Not-null tests of the same model share one scan; the other tests each need their own
    aggregation or anti-join.
    """
    not_null_by_model: dict[str, list[str]] = {}
    parts = []
    for c in checks:
        if c.test == "not_null":
            not_null_by_model.setdefault(c.model, []).append(c.column)
        else:
            parts.append(failures(c, models))
    parts += [_not_null_counts(m, models[m], cols) for m, cols in not_null_by_model.items()]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unique_violations(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Every duplicated key value of the uniqueness tests: ``(model, column, value, n)``."""
    return _union([
        unique(models[c.model], c.column).select(
            F.lit(c.model).alias("model"), F.lit(c.column).alias("column"),
            F.col("value").cast("long").alias("value"), "n")
        for c in checks if c.test == "unique"
    ])


def not_null_violations(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Every row breaking a not-null test: ``(model, column, row_key)``; NULL key when the key is tested."""
    frames = []
    for c in checks:
        if c.test != "not_null":
            continue
        key = MODEL_KEYS[c.model]
        row_key = F.lit(None).cast("long") if key == c.column else F.col(key).cast("long")
        frames.append(not_null(models[c.model], c.column).select(
            F.lit(c.model).alias("model"), F.lit(c.column).alias("column"), row_key.alias("row_key")))
    return _union(frames)


def accepted_values_violations(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Unaccepted values with row counts: ``(model, column, value, n)``."""
    return _union([
        accepted_values(models[c.model], c.column, c.values).select(
            F.lit(c.model).alias("model"), F.lit(c.column).alias("column"),
            F.col("value").cast("string").alias("value"), "n")
        for c in checks if c.test == "accepted_values"
    ])


def relationship_violations(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Orphaned child rows: ``(model, column, value, child_key)``."""
    frames = []
    for c in checks:
        if c.test != "relationships":
            continue
        key = MODEL_KEYS[c.model]
        orphans = relationships(models[c.model], c.column, models[c.parent_model], c.parent_column)
        frames.append(orphans.select(
            F.lit(c.model).alias("model"), F.lit(c.column).alias("column"),
            F.col(c.column).cast("long").alias("value"), F.col(key).cast("long").alias("child_key")))
    return _union(frames)
