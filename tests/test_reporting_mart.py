"""The reporting mart: its layers, its sums, and what happens when a build fails."""

from __future__ import annotations

from datetime import date

import pytest
from conftest import folder, same_rows
from pyspark.sql import functions as F

from retail_mart.plans import ingestion, mart, reports, warehouse
from retail_mart.sources import store


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """A warehouse built once from the small tables with missing values and repeated rows."""
    where = str(tmp_path_factory.mktemp("warehouse"))
    mart.reporting_mart(spark, folder("odd"), warehouse=where)
    ingestion.ingest_products(spark, folder("odd"), warehouse=where)
    return where


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_every_metric_follows_from_the_sums(spark, built):
    stored, root = mart.stored_mart(spark, built), folder("odd")
    month = F.trunc("order_date", "month").alias("month")
    for by, report in (((), reports.metrics_overall), ((month,), reports.metrics_by_month)):
        ok, message = same_rows(rows(mart.metrics_from_mart(stored, by)), rows(report(spark, root)))
        assert ok, message


def test_reports_read_the_stored_fact(spark, built):
    models = ingestion.stored_models(spark, built)
    for report in (reports.metrics_by_month, reports.metrics_by_category, warehouse.audit_missing_cost):
        ok, message = same_rows(rows(report(spark, models)), rows(report(spark, folder("odd"))))
        assert ok, message
    plan = reports.metrics_by_month(spark, models)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_staging_reads_only_the_days_asked_for(spark, built):
    first, last = date(2025, 3, 1), date(2025, 3, 31)
    some = ingestion.stored_models(spark, built, dates=(first, last))["stg_orders"]
    whole = ingestion.stored_models(spark, built)["stg_orders"]
    march = whole.where("ordered_at >= '2025-03-01' AND ordered_at < '2025-04-01'")
    assert rows(some.orderBy("order_id")) == rows(march.orderBy("order_id")) and march.count() > 0
    files = {f.split("created_date=")[1][:10] for f in some.select(F.input_file_name().alias("f")).distinct().toPandas()["f"]}
    assert files and all("2025-03-01" <= day <= "2025-03-31" for day in files)


def test_wrong_totals_keep_the_old_mart(spark, built, monkeypatch):
    before = rows(mart.stored_mart(spark, built))
    models = ingestion.stored_models(spark, built)
    right = mart.mart_rows
    monkeypatch.setattr(mart, "mart_rows", lambda fact, users: right(fact, users).where("country IS NOT NULL"))
    with pytest.raises(mart.MartTotalsError, match="items_sold"):
        mart.publish_mart(models["fct_order_items"], models["stg_users"], built)
    assert same_rows(rows(mart.stored_mart(spark, built)), before)[0]
    monkeypatch.undo()
    mart.publish_mart(models["fct_order_items"], models["stg_users"], built)
    assert len(store.table_versions(spark, mart.mart_path(built))) == 2


def test_hand_worked_sums(spark):
    """Made-up lines: order 1 has a returned and a kept line, order 2 has no known customer, order 3 a line without status."""
    day = date(2024, 5, 1)
    lines = [(1, 1, 10, 100.0, 40.0, True, False, 2, 5), (2, 1, 10, 50.0, None, False, False, 1, None), (3, 2, None, 30.0, 3.0, False, True, None, None),
             (4, 3, 11, 20.0, 5.0, False, None, 4, 6)]
    fact = spark.createDataFrame([(*r[:3], day, *r[3:]) for r in lines], (
        "order_item_id long, order_id long, customer_id long, order_date date, sale_price double, gross_profit double, is_returned boolean, "
        "is_cancelled boolean, days_to_ship long, days_to_deliver long"))
    users = spark.createDataFrame([(10, "Spain", "Email"), (11, "Spain", "Email")], "customer_id long, country string, traffic_source string")
    built = mart.mart_rows(fact, users)
    mart.check_totals(built, fact)
    got = {r.country: r.asDict() for r in built.collect()}
    assert list(got["Spain"].values())[3:] == [3, 2, 170.0, 45.0, 50.0, None, 40.0, 1, 0, 3, 7, 2, 11, 1, 1, 0, None]
    assert list(got[None].values())[3:] == [1, 1, 30.0, 3.0, None, None, None, 0, 1, 0, None, 0, None, 0, None, 0, None]
