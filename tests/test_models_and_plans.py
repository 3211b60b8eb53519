"""Model quality on held-out periods, approximate answers within their bounds, and plan shape."""

from __future__ import annotations

from datetime import date

from conftest import folder
from pyspark.sql import functions as F
from retail_mart.plans import clickstream, models as mdl, reports


def roc_area(pairs):
    """Exact ROC area by ranks (ties share their mean rank)."""
    pairs = sorted(pairs)
    ranks, i = [0.0] * len(pairs), 0
    while i < len(pairs):
        j = i
        while j + 1 < len(pairs) and pairs[j + 1][0] == pairs[i][0]:
            j += 1
        for k in range(i, j + 1):
            ranks[k] = (i + j) / 2 + 1
        i = j + 1
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum = sum(r for r, (_, y) in zip(ranks, pairs) if y == 1)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg), pos, neg


def test_approximate_counts_within_bounds(spark):
    root = folder("sf0.01")
    fact = mdl.fact(spark, root).withColumn("month", F.trunc("order_date", "month"))
    exact = {r.month: r.n for r in fact.groupBy("month").agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in reports.approx_distinct_customers_by_month(spark, root).collect():
        assert abs(r.customers_est - exact[r.month]) <= 0.05 * exact[r.month]
    events = mdl.staged_models(spark, root)["stg_events"]
    n = events.count()
    counts = {r.uri: r.n for r in events.groupBy("uri").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.uri: r.count_est for r in clickstream.approx_top_uris(spark, root).collect()}
    assert {u for u, c in counts.items() if c >= 0.001 * n} <= set(got)
    assert all(counts[u] >= 0.0009 * n and abs(c - counts[u]) <= 0.0001 * n for u, c in got.items())


def test_approximate_quantiles_within_rank_error(spark):
    root = folder("sf0.01")
    approx = {r.distribution_center_id: r for r in reports.approx_delivery_quantiles_by_dc(spark, root).collect()}
    models = mdl.staged_models(spark, root)
    products = models["stg_products"].select("product_id", "distribution_center_id")
    rows = (mdl.fact_lines(models).where(F.col("days_to_deliver").isNotNull())
            .join(products, "product_id", "left").select("distribution_center_id", "days_to_deliver").collect())
    groups = {}
    for r in rows:
        groups.setdefault(r.distribution_center_id, []).append(r.days_to_deliver)
    for dc, values in groups.items():
        values.sort()
        n = len(values)
        for q, got in ((0.5, approx[dc].p50_days), (0.9, approx[dc].p90_days)):
            slack = max(1, int(0.01 * n))
            target = q * n
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= slack + 1


def test_fact_plan_pushes_filters_and_has_no_python(spark):
    plan = mdl.fact(spark, folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    from conftest import same_rows

    root = folder("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    jobs = (reports.metrics_by_category, reports.metrics_overall, reports.customer_cohort_retention)
    results = {}
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            for job in jobs:
                results[(job.__name__, n)] = [tuple(r) for r in job(spark, root).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for job in jobs:
        ok, msg = same_rows(results[(job.__name__, "1")], results[(job.__name__, "7")], rel=0.0)
        assert ok, msg


def test_reports_do_not_copy_rows_for_distinct_counts(spark):
    """Reports with several distinct counts are written as plain aggregation levels: no Expand."""
    root = folder("sf0.001")
    for job in (reports.metrics_by_customer, reports.revenue_by_acquisition_channel,
                clickstream.event_funnel_by_day, clickstream.session_summary):
        plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "Expand" not in plan, job.__name__
        assert "EvalPython" not in plan, job.__name__
