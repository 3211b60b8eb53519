"""Staging: business column names, future-dated rows removed, personal data minimised.

Staged models keep the grain of their raw table: no joins, no aggregation, repeats stay repeated.
Each is a lazy projection and filter over the raw slice, so Catalyst folds it into whatever reads it
and pushes the time filter down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_mart.settings import as_utc


def drop_future(df: DataFrame, ts_col: str, as_of) -> DataFrame:
    """Keep rows created strictly before ``as_of``; a NULL timestamp is dropped too."""
    return df.where(F.col(ts_col) < F.lit(as_utc(as_of)))


def minimise_pii(df: DataFrame, keep: list, hashed: dict[str, str]) -> DataFrame:
    """Keep an allow-list of columns and replace each ``hashed`` source column by its SHA-256.

    The hash is the lower-case hex SHA-256 of the value's UTF-8 bytes exactly as stored (no trimming
    or case folding); NULL stays NULL. This is pseudonymisation: a guessed value can be confirmed.
    """
    return df.select(*keep, *[F.sha2(F.col(src), 256).alias(out) for out, src in hashed.items()])


def _renamed(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(src).alias(out) for out, src in columns])


def stg_orders(raw: DataFrame, as_of) -> DataFrame:
    return _renamed(drop_future(raw, "created_at", as_of), [
        ("order_id", "order_id"), ("customer_id", "user_id"), ("status", "status"),
        ("gender", "gender"), ("ordered_at", "created_at"), ("shipped_at", "shipped_at"),
        ("delivered_at", "delivered_at"), ("returned_at", "returned_at"),
        ("item_count", "num_of_item"),
    ])


def stg_order_items(raw: DataFrame, as_of) -> DataFrame:
    return _renamed(drop_future(raw, "created_at", as_of), [
        ("order_item_id", "id"), ("order_id", "order_id"), ("customer_id", "user_id"),
        ("product_id", "product_id"), ("inventory_item_id", "inventory_item_id"),
        ("status", "status"), ("sale_price", "sale_price"), ("ordered_at", "created_at"),
        ("shipped_at", "shipped_at"), ("delivered_at", "delivered_at"),
        ("returned_at", "returned_at"),
    ])


def stg_events(raw: DataFrame, as_of) -> DataFrame:
    """Clickstream without the IP address (personal data)."""
    return _renamed(drop_future(raw, "created_at", as_of), [
        ("event_id", "id"), ("customer_id", "user_id"), ("session_id", "session_id"),
        ("sequence_number", "sequence_number"), ("event_type", "event_type"), ("uri", "uri"),
        ("browser", "browser"), ("traffic_source", "traffic_source"), ("city", "city"),
        ("state", "state"), ("postal_code", "postal_code"), ("event_at", "created_at"),
    ])


def stg_users(raw: DataFrame) -> DataFrame:
    """Customers without names, street address or raw email; the email becomes ``email_hash``."""
    keep = [
        F.col("id").alias("customer_id"), "gender", "age", "city", "state", "country",
        "postal_code", "latitude", "longitude", "traffic_source",
        F.col("created_at").alias("customer_since"),
    ]
    return minimise_pii(raw, keep, {"email_hash": "email"})


def stg_products(raw: DataFrame) -> DataFrame:
    return _renamed(raw, [
        ("product_id", "id"), ("product_name", "name"), ("brand", "brand"),
        ("category", "category"), ("department", "department"), ("sku", "sku"),
        ("cost", "cost"), ("retail_price", "retail_price"),
        ("distribution_center_id", "distribution_center_id"),
    ])


def stg_inventory_items(raw: DataFrame) -> DataFrame:
    """Stock units without the denormalised product attributes; no time filter."""
    return _renamed(raw, [
        ("inventory_item_id", "id"), ("product_id", "product_id"), ("received_at", "created_at"),
        ("sold_at", "sold_at"), ("cost", "cost"),
    ])


def stg_distribution_centers(raw: DataFrame) -> DataFrame:
    return _renamed(raw, [
        ("distribution_center_id", "id"), ("distribution_center_name", "name"),
        ("latitude", "latitude"), ("longitude", "longitude"),
    ])
