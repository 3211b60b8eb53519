"""The seven shop source tables and how to read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Logical source name -> file stem in a source folder (one Parquet file or folder per table).
SOURCE_FILES = {
    "orders": "shop_orders",
    "order_items": "order_items",
    "inventory_items": "inventory_items",
    "events": "web_events",
    "users": "shop_users",
    "products": "products",
    "distribution_centers": "distribution_centers",
}

# Logical name of each raw table, in the order an ingestion run reports them.
RAW_TABLES = tuple(SOURCE_FILES)

# Fact tables are sliced by date at ingestion; dimensions are copied whole.
FACT_SOURCES = ("orders", "order_items", "inventory_items", "events")

# The columns staging reads from each source, with their types. Extra source columns are allowed.
EXPECTED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "orders": [
        ("order_id", "bigint"), ("user_id", "bigint"), ("status", "string"), ("gender", "string"),
        ("created_at", "timestamp"), ("shipped_at", "timestamp"), ("delivered_at", "timestamp"),
        ("returned_at", "timestamp"), ("num_of_item", "bigint"),
    ],
    "order_items": [
        ("id", "bigint"), ("order_id", "bigint"), ("user_id", "bigint"), ("product_id", "bigint"),
        ("inventory_item_id", "bigint"), ("status", "string"), ("sale_price", "double"),
        ("created_at", "timestamp"), ("shipped_at", "timestamp"), ("delivered_at", "timestamp"),
        ("returned_at", "timestamp"),
    ],
    "inventory_items": [
        ("id", "bigint"), ("product_id", "bigint"), ("created_at", "timestamp"),
        ("sold_at", "timestamp"), ("cost", "double"),
    ],
    "events": [
        ("id", "bigint"), ("user_id", "bigint"), ("session_id", "string"),
        ("sequence_number", "bigint"), ("event_type", "string"), ("uri", "string"),
        ("browser", "string"), ("traffic_source", "string"), ("city", "string"),
        ("state", "string"), ("postal_code", "string"), ("created_at", "timestamp"),
    ],
    "users": [
        ("id", "bigint"), ("gender", "string"), ("age", "bigint"), ("city", "string"),
        ("state", "string"), ("country", "string"), ("postal_code", "string"),
        ("latitude", "double"), ("longitude", "double"), ("traffic_source", "string"),
        ("created_at", "timestamp"), ("email", "string"),
    ],
    "products": [
        ("id", "bigint"), ("name", "string"), ("brand", "string"), ("category", "string"),
        ("department", "string"), ("sku", "string"), ("cost", "double"),
        ("retail_price", "double"), ("distribution_center_id", "bigint"),
    ],
    "distribution_centers": [
        ("id", "bigint"), ("name", "string"), ("latitude", "double"), ("longitude", "double"),
    ],
}

# Full clickstream schema in source column order, fixed before a stream sees its first row.
EVENTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("sequence_number", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("event_type", T.StringType()),
])

# Full order-line schema in source column order, for streaming reads.
ORDER_ITEMS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("inventory_item_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("shipped_at", T.TimestampType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("returned_at", T.TimestampType()),
    T.StructField("sale_price", T.DoubleType()),
])


def source_path(root: str, name: str) -> str:
    """Path of source ``name`` (a logical name or a file stem) under ``root``."""
    return f"{root.rstrip('/')}/{SOURCE_FILES.get(name, name)}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table by logical name, with the schema its Parquet footer declares.

    The schema is not forced: a missing column then fails loudly at staging's ``select`` instead of
    turning into silent NULLs, and extra columns pass through to the raw copy.
    """
    return spark.read.parquet(source_path(root, name))


def read_sources(spark: SparkSession, root: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """Read several sources at once; the result maps logical name to DataFrame."""
    return {name: read_source(spark, root, name) for name in names}
