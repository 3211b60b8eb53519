"""Lazy model graph: sources -> raw slices -> staged models -> costed lines -> fact.

Nothing here runs a Spark job. Each function returns DataFrames whose plans Catalyst optimises as a
whole, so a report that needs three columns of the fact reads three columns of each source, and the
time bounds reach the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from retail_mart.operators import facts, slicing, staging
from retail_mart.settings import DEFAULT_AS_OF, DEFAULT_CUTOFF
from retail_mart.sources.tables import read_source


class Models(Mapping):
    """A name -> DataFrame mapping whose entries are built on first access and then reused.

    A job that needs two models opens only the sources behind them (opening a Parquet source lists
    its files and reads a footer).
    """

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def raw_slices(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> Models:
    """The seven raw tables an ingestion run stores, as lazy DataFrames over the sources."""
    def src(name):
        return read_source(spark, root, name)

    raw: Models

    def order_slice():
        return slicing.slice_since(src("orders"), "created_at", cutoff)

    def order_items():
        # Lines are matched against the source orders, never the stored raw orders.
        return slicing.slice_by_parent(src("order_items"), raw["orders"], "order_id")

    raw = Models({
        "orders": order_slice,
        "order_items": order_items,
        "inventory_items": lambda: slicing.slice_since(src("inventory_items"), "created_at", cutoff),
        "events": lambda: slicing.slice_since(src("events"), "created_at", cutoff),
        "users": lambda: slicing.copy_dimension(src("users")),
        "products": lambda: slicing.copy_dimension(src("products")),
        "distribution_centers": lambda: slicing.copy_dimension(src("distribution_centers")),
    })
    return raw


def staged_from_raw(raw: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF) -> Models:
    """The seven staged models from raw tables (stored or lazy), each built when first used."""
    return Models({
        "stg_orders": lambda: staging.stg_orders(raw["orders"], as_of),
        "stg_order_items": lambda: staging.stg_order_items(raw["order_items"], as_of),
        "stg_events": lambda: staging.stg_events(raw["events"], as_of),
        "stg_users": lambda: staging.stg_users(raw["users"]),
        "stg_products": lambda: staging.stg_products(raw["products"]),
        "stg_inventory_items": lambda: staging.stg_inventory_items(raw["inventory_items"]),
        "stg_distribution_centers": lambda: staging.stg_distribution_centers(raw["distribution_centers"]),
    })


def staged_models(spark: SparkSession, root: str | Mapping[str, DataFrame], cutoff=DEFAULT_CUTOFF,
                  as_of=DEFAULT_AS_OF) -> Mapping[str, DataFrame]:
    """The staged models over a folder of sources.

    Jobs that take a source folder also take models in its place, such as those of
    ``retail_mart.plans.ingestion.stored_models``; they then read stored tables, and the bounds are those of the stored run.
    """
    return root if isinstance(root, Mapping) else staged_from_raw(raw_slices(spark, root, cutoff), as_of)


def costed_lines(models: Mapping[str, DataFrame]) -> DataFrame:
    return facts.cost_items(models["stg_order_items"], models["stg_inventory_items"])


def fact_lines(models: Mapping[str, DataFrame]) -> DataFrame:
    """The order-line fact: the stored one if ``models`` has it, else computed from the staged models."""
    if "fct_order_items" in models:
        return models["fct_order_items"]
    return facts.fct_order_items(costed_lines(models), models["stg_orders"])


def fact(spark: SparkSession, root: str | Mapping[str, DataFrame], cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return fact_lines(staged_models(spark, root, cutoff, as_of))


# Reference SQL (DuckDB dialect) for the same model graph, over the source tables registered as views
# under their file names. Queries that have reference SQL append their own SELECT to these CTEs.
STAGED_MODELS_SQL = """
WITH
raw_orders AS (
    SELECT * FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'),
raw_order_items AS (
    SELECT * FROM order_items i
    WHERE EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)),
raw_inventory_items AS (
    SELECT * FROM inventory_items WHERE created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'),
raw_events AS (
    SELECT * FROM web_events WHERE created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'),
stg_orders AS (
    SELECT order_id, user_id AS customer_id, status, gender, created_at AS ordered_at,
           shipped_at, delivered_at, returned_at, num_of_item AS item_count
    FROM raw_orders WHERE created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
stg_order_items AS (
    SELECT id AS order_item_id, order_id, user_id AS customer_id, product_id, inventory_item_id,
           status, sale_price, created_at AS ordered_at, shipped_at, delivered_at, returned_at
    FROM raw_order_items WHERE created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
stg_events AS (
    SELECT id AS event_id, user_id AS customer_id, session_id, sequence_number, event_type, uri,
           browser, traffic_source, city, state, postal_code, created_at AS event_at
    FROM raw_events WHERE created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
stg_users AS (
    SELECT id AS customer_id, gender, age, city, state, country, postal_code, latitude, longitude,
           traffic_source, created_at AS customer_since, sha256(email) AS email_hash
    FROM shop_users),
stg_products AS (
    SELECT id AS product_id, name AS product_name, brand, category, department, sku, cost,
           retail_price, distribution_center_id
    FROM products),
stg_inventory_items AS (
    SELECT id AS inventory_item_id, product_id, created_at AS received_at, sold_at, cost
    FROM raw_inventory_items),
stg_distribution_centers AS (
    SELECT id AS distribution_center_id, name AS distribution_center_name, latitude, longitude
    FROM distribution_centers),
int_order_items_costed AS (
    SELECT i.order_item_id, i.order_id, i.product_id, i.inventory_item_id, i.status, i.sale_price,
           v.cost AS product_cost, i.ordered_at AS item_created_at, i.shipped_at, i.delivered_at,
           i.returned_at
    FROM stg_order_items i LEFT JOIN stg_inventory_items v
      ON i.inventory_item_id = v.inventory_item_id),
fct_order_items AS (
    SELECT c.order_item_id, c.order_id, o.customer_id, c.product_id,
           CAST(timezone('UTC', o.ordered_at) AS DATE) AS order_date, c.status, c.sale_price,
           c.product_cost, c.sale_price - c.product_cost AS gross_profit,
           (c.sale_price - c.product_cost) / NULLIF(c.sale_price, 0) AS margin_pct,
           c.returned_at IS NOT NULL AS is_returned,
           c.status = 'Cancelled' AS is_cancelled,
           CAST(CAST(timezone('UTC', c.shipped_at) AS DATE)
                - CAST(timezone('UTC', o.ordered_at) AS DATE) AS BIGINT) AS days_to_ship,
           CAST(CAST(timezone('UTC', c.delivered_at) AS DATE)
                - CAST(timezone('UTC', o.ordered_at) AS DATE) AS BIGINT) AS days_to_deliver
    FROM int_order_items_costed c JOIN stg_orders o ON c.order_id = o.order_id)
"""
