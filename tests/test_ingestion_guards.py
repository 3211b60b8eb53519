"""Ingestion stops before it writes when a source does not have the columns staging reads."""

from __future__ import annotations

import os

import pytest
from conftest import folder
from pyspark.sql import functions as F

from retail_mart.plans import ingestion, mart
from retail_mart.sources.schema import SourceSchemaError
from retail_mart.streaming import events as stream_events


@pytest.mark.parametrize("job, table, change", [
    (ingestion.ingest_orders, "shop_orders", lambda df: df.withColumn("user_id", F.col("user_id").cast("string"))),
    (ingestion.ingest_order_items, "shop_orders", lambda df: df.drop("created_at")),
    (ingestion.raw_backfill_by_day, "web_events", lambda df: df.drop("uri")),
    (stream_events.stream_ingest_events, "web_events", lambda df: df.withColumn("id", F.col("id").cast("int"))),
    (mart.reporting_mart, "shop_users", lambda df: df.drop("country")),
])
def test_a_misfitting_source_stops_the_job(spark, scratch, job, table, change):
    source, where = os.path.join(scratch, "source"), os.path.join(scratch, "warehouse")
    for name in ("shop_orders", "order_items", "inventory_items", "web_events", "shop_users"):
        df = spark.read.parquet(f"{folder('sf0.001')}/{name}.parquet")
        (change(df) if name == table else df).write.parquet(f"{source}/{name}.parquet")
    with pytest.raises(SourceSchemaError, match=table):
        job(spark, source, warehouse=where)
    assert not os.path.exists(where)
