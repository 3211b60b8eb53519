"""The library's query functions by name, as the tests address them."""

from retail_mart.plans import clickstream, dictionary, history, ingestion, inventory, mart, reports, warehouse
from retail_mart.streaming import events as stream_events
from retail_mart.streaming import facts as stream_facts

QUERIES = {
    "ingest_orders": ingestion.ingest_orders,
    "ingest_order_items": ingestion.ingest_order_items,
    "ingest_inventory_items": ingestion.ingest_inventory_items,
    "ingest_events": ingestion.ingest_events,
    "ingest_users": ingestion.ingest_users,
    "ingest_products": ingestion.ingest_products,
    "ingest_distribution_centers": ingestion.ingest_distribution_centers,
    "raw_ingestion_run": ingestion.raw_ingestion_run,
    "raw_backfill_by_day": ingestion.raw_backfill_by_day,
    "stg_orders": warehouse.stg_orders,
    "stg_order_items": warehouse.stg_order_items,
    "stg_events": warehouse.stg_events,
    "stg_users": warehouse.stg_users,
    "stg_products": warehouse.stg_products,
    "stg_inventory_items": warehouse.stg_inventory_items,
    "stg_distribution_centers": warehouse.stg_distribution_centers,
    "int_order_items_costed": warehouse.int_order_items_costed,
    "fct_order_items": warehouse.fct_order_items,
    "staging_tests": warehouse.staging_tests,
    "fact_tests": warehouse.fact_tests,
    "check_unique_violations": warehouse.check_unique_violations,
    "check_not_null_violations": warehouse.check_not_null_violations,
    "check_accepted_values_violations": warehouse.check_accepted_values_violations,
    "check_relationships_violations": warehouse.check_relationships_violations,
    "audit_grain_costed_join": warehouse.audit_grain_costed_join,
    "audit_future_rows": warehouse.audit_future_rows,
    "audit_boundary_orphans": warehouse.audit_boundary_orphans,
    "audit_missing_cost": warehouse.audit_missing_cost,
    "fct_orders": warehouse.fct_orders,
    "dim_customers": warehouse.dim_customers,
    "order_line_reconciliation": warehouse.order_line_reconciliation,
    "metrics_overall": reports.metrics_overall,
    "metrics_by_order": reports.metrics_by_order,
    "metrics_by_customer": reports.metrics_by_customer,
    "metrics_by_product": reports.metrics_by_product,
    "metrics_by_month": reports.metrics_by_month,
    "metrics_by_category": reports.metrics_by_category,
    "metrics_by_distribution_center": reports.metrics_by_distribution_center,
    "revenue_by_acquisition_channel": reports.revenue_by_acquisition_channel,
    "revenue_by_country": reports.revenue_by_country,
    "revenue_rollup_month_category": reports.revenue_rollup_month_category,
    "discount_depth_by_category": reports.discount_depth_by_category,
    "top_products_by_month": reports.top_products_by_month,
    "running_revenue_daily": reports.running_revenue_daily,
    "customer_cohort_retention": reports.customer_cohort_retention,
    "customer_rfm": reports.customer_rfm,
    "repeat_purchase_rate": reports.repeat_purchase_rate,
    "delivery_times_by_dc": reports.delivery_times_by_dc,
    "product_pairs_in_orders": reports.product_pairs_in_orders,
    "inter_order_days": reports.inter_order_days,
    "events_dedup": clickstream.events_dedup,
    "session_summary": clickstream.session_summary,
    "conversion_by_traffic_source": clickstream.conversion_by_traffic_source,
    "event_funnel_by_day": clickstream.event_funnel_by_day,
    "page_transitions": clickstream.page_transitions,
    "pii_leak_scan": clickstream.pii_leak_scan,
    "inventory_aging": inventory.inventory_aging,
    "stock_on_hand_daily": inventory.stock_on_hand_daily,
    "sell_through_by_product": inventory.sell_through_by_product,
    "sell_through_by_category": inventory.sell_through_by_category,
    "reporting_mart": mart.reporting_mart,
    "order_last_touch": clickstream.order_last_touch,
    "order_status_history": history.order_status_history,
    "stockout_missed_demand": inventory.stockout_missed_demand,
    "stock_placement": inventory.stock_placement,
    "basket_size_distribution": reports.basket_size_distribution,
    "stream_ingest_events": stream_events.stream_ingest_events,
    "stream_stg_events": stream_events.stream_stg_events,
    "stream_event_counts_hourly": stream_events.stream_event_counts_hourly,
    "stream_session_summary": stream_events.stream_session_summary,
    "stream_abandoned_carts": stream_events.stream_abandoned_carts,
    "stream_revenue_daily": stream_facts.stream_revenue_daily,
    "stream_fact_upsert": stream_facts.stream_fact_upsert,
    "incremental_fact_merge": stream_facts.incremental_fact_merge,
    "metric_gross_revenue": dictionary.metric_gross_revenue,
    "metric_gross_profit": dictionary.metric_gross_profit,
    "metric_gross_margin": dictionary.metric_gross_margin,
    "metric_return_rate": dictionary.metric_return_rate,
    "metric_cancellation_rate": dictionary.metric_cancellation_rate,
    "metric_net_revenue": dictionary.metric_net_revenue,
    "metric_net_profit": dictionary.metric_net_profit,
    "metric_return_cost": dictionary.metric_return_cost,
    "metric_items_sold": dictionary.metric_items_sold,
    "metric_orders": dictionary.metric_orders,
    "metric_aov": dictionary.metric_aov,
    "metric_avg_days_to_ship": dictionary.metric_avg_days_to_ship,
    "metric_avg_days_to_deliver": dictionary.metric_avg_days_to_deliver,
    "items_with_order_context": dictionary.items_with_order_context,
    "drop_future_rows": dictionary.drop_future_rows,
    "minimise_pii": dictionary.minimise_pii,
    "check_suite": dictionary.check_suite,
    "audit_grain": dictionary.audit_grain,
    "audit_row_counts": dictionary.audit_row_counts,
}

# Jobs that store tables or stream state take a ``warehouse`` folder; tests give each a fresh one.
STORING = {
    "ingest_orders", "ingest_order_items", "ingest_inventory_items", "ingest_events", "ingest_users",
    "ingest_products", "ingest_distribution_centers", "raw_ingestion_run", "raw_backfill_by_day",
    "fct_order_items", "fact_tests", "fct_orders", "dim_customers", "events_dedup",
    "stream_ingest_events", "stream_stg_events", "stream_event_counts_hourly", "stream_session_summary",
    "stream_revenue_daily", "stream_fact_upsert", "incremental_fact_merge",
    "reporting_mart", "order_status_history", "stream_abandoned_carts",
}
