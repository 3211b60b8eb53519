"""The calendar, returns by window, empty slices, and models that use all of the data."""

from __future__ import annotations

from datetime import date, datetime, timezone

from conftest import folder

from retail_mart.plans import calendar, ingestion, reports


def test_calendar_covers_every_order_day_once(spark, scratch):
    rows = calendar.dim_date(spark, folder("sf0.001"), warehouse=scratch).collect()
    days = {r.order_date: r for r in rows}
    assert len(rows) == len(days) == 731 and min(days) == date(2024, 1, 1) and max(days) == date(2025, 12, 31)
    assert days[date(2025, 1, 1)].week == date(2024, 12, 30) and days[date(2025, 5, 7)].quarter == date(2025, 4, 1)
    assert all(r.is_holiday == bool(r.holiday_countries) and r.holiday_countries == sorted(set(r.holiday_countries)) for r in rows)
    assert any(r.is_holiday for r in rows)


def test_last_return_window_holds_all_returns(spark):
    rows = sorted(calendar.returns_by_reason_window(spark, folder("sf0.01")).collect())
    fact = reports.mdl.fact(spark, folder("sf0.01"))
    assert rows and sum(r.returned_items for r in rows) == rows[-1].returned_items_within <= fact.where("is_returned").count()
    assert abs(sum(r.return_rate for r in rows) - rows[-1].return_rate_within) < 1e-9


def test_slice_without_rows_keeps_its_columns(spark, scratch):
    empty = ingestion.ingest_orders(spark, folder("sf0.001"), warehouse=scratch, cutoff=datetime(2100, 1, 1, tzinfo=timezone.utc))
    assert empty.count() == 0 and "order_id" in empty.columns
