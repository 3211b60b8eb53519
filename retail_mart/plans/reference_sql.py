"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state, keyed by query name.

Each statement runs over the source tables registered as views under their file names
(``shop_orders``, ``order_items``, ...). The shared model CTEs come from
``retail_mart.plans.models.STAGED_MODELS_SQL``. Money sums use DECIMAL(18,6) like the Spark jobs, so
totals agree exactly; counts are BIGINT and ratios DOUBLE. Tests compare each query with its SQL.
"""

from __future__ import annotations

from retail_mart.plans.models import STAGED_MODELS_SQL as W

CUTOFF = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"
AS_OF = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"


def _msum(x: str) -> str:
    return f"CAST(SUM(CAST({x} AS DECIMAL(18,6))) AS DOUBLE)"


def _msum_if(x: str, cond: str) -> str:
    return f"CAST(SUM(CAST({x} AS DECIMAL(18,6))) FILTER (WHERE {cond}) AS DOUBLE)"


def _count_if(cond: str) -> str:
    return f"CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT)"


KEEP = "NOT is_returned AND NOT is_cancelled"

# The fifteen metric columns, in report order, as (name, expression).
METRIC_SQL_PARTS = [
    ("gross_revenue", _msum('sale_price')),
    ("gross_profit", _msum('gross_profit')),
    ("gross_margin", f"{_msum('gross_profit')} / NULLIF({_msum('sale_price')}, 0)"),
    ("return_rate", f"CAST({_count_if('is_returned')} AS DOUBLE) / NULLIF(COUNT(*), 0)"),
    ("cancellation_rate", f"CAST({_count_if('is_cancelled')} AS DOUBLE) / NULLIF(COUNT(*), 0)"),
    ("net_revenue", _msum_if('sale_price', KEEP)),
    ("net_profit", _msum_if('gross_profit', KEEP)),
    ("return_cost", _msum_if('gross_profit', 'is_returned')),
    ("items_sold", "CAST(COUNT(*) AS BIGINT)"),
    ("orders", "CAST(COUNT(DISTINCT order_id) AS BIGINT)"),
    ("aov", f"{_msum('sale_price')} / NULLIF(CAST(COUNT(DISTINCT order_id) AS DOUBLE), 0)"),
    ("avg_days_to_ship", "AVG(days_to_ship)"),
    ("avg_days_to_ship_kept", f"AVG(days_to_ship) FILTER (WHERE {KEEP})"),
    ("avg_days_to_deliver", "AVG(days_to_deliver)"),
    ("avg_days_to_deliver_kept", f"AVG(days_to_deliver) FILTER (WHERE {KEEP})"),
]
METRICS_SQL = ",\n".join(f"{expr} AS {name}" for name, expr in METRIC_SQL_PARTS)


def _metric_sql(*names: str) -> str:
    parts = dict(METRIC_SQL_PARTS)
    return W + "SELECT " + ", ".join(f"{parts[n]} AS {n}" for n in names) + " FROM fct_order_items"


def _utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def _month(d: str) -> str:
    return f"CAST(date_trunc('month', {d}) AS DATE)"


INGEST_ORDERS_SQL = f"SELECT * FROM shop_orders WHERE created_at >= {CUTOFF}"
INGEST_ORDER_ITEMS_SQL = W + "SELECT * FROM raw_order_items"
INGEST_INVENTORY_ITEMS_SQL = f"SELECT * FROM inventory_items WHERE created_at >= {CUTOFF}"
INGEST_EVENTS_SQL = f"SELECT * FROM web_events WHERE created_at >= {CUTOFF}"
INGEST_USERS_SQL = "SELECT * FROM shop_users"
INGEST_PRODUCTS_SQL = "SELECT * FROM products"
INGEST_DISTRIBUTION_CENTERS_SQL = "SELECT * FROM distribution_centers"

RAW_INGESTION_RUN_SQL = W + """
SELECT 'orders' AS "table", CAST(COUNT(*) AS BIGINT) AS "rows" FROM raw_orders
UNION ALL SELECT 'order_items', CAST(COUNT(*) AS BIGINT) FROM raw_order_items
UNION ALL SELECT 'inventory_items', CAST(COUNT(*) AS BIGINT) FROM raw_inventory_items
UNION ALL SELECT 'events', CAST(COUNT(*) AS BIGINT) FROM raw_events
UNION ALL SELECT 'users', CAST(COUNT(*) AS BIGINT) FROM shop_users
UNION ALL SELECT 'products', CAST(COUNT(*) AS BIGINT) FROM products
UNION ALL SELECT 'distribution_centers', CAST(COUNT(*) AS BIGINT) FROM distribution_centers
"""

RAW_BACKFILL_BY_DAY_SQL = (f"SELECT * FROM web_events WHERE created_at >= {CUTOFF} "
                           f"AND created_at < {AS_OF}")


def _select_model(name: str) -> str:
    return W + f"SELECT * FROM {name}"


FCT_ORDER_ITEMS_SQL = _select_model("fct_order_items")
INT_ORDER_ITEMS_COSTED_SQL = _select_model("int_order_items_costed")

METRICS_OVERALL_SQL = W + f"SELECT {METRICS_SQL} FROM fct_order_items"
METRICS_BY_ORDER_SQL = W + f"SELECT order_id, {METRICS_SQL} FROM fct_order_items GROUP BY order_id"
METRICS_BY_CUSTOMER_SQL = W + f"SELECT customer_id, {METRICS_SQL} FROM fct_order_items GROUP BY customer_id"
METRICS_BY_PRODUCT_SQL = W + f"SELECT product_id, {METRICS_SQL} FROM fct_order_items GROUP BY product_id"
METRICS_BY_MONTH_SQL = W + f"""
SELECT {_month('order_date')} AS month, {METRICS_SQL} FROM fct_order_items GROUP BY 1"""
METRICS_BY_CATEGORY_SQL = W + f"""
SELECT p.department, p.category, {METRICS_SQL}
FROM fct_order_items f LEFT JOIN stg_products p USING (product_id)
GROUP BY p.department, p.category"""
METRICS_BY_DISTRIBUTION_CENTER_SQL = W + f"""
SELECT g.distribution_center_id, d.distribution_center_name, g.* EXCLUDE (distribution_center_id)
FROM (SELECT p.distribution_center_id, {METRICS_SQL}
      FROM fct_order_items f LEFT JOIN stg_products p USING (product_id)
      GROUP BY p.distribution_center_id) g
LEFT JOIN stg_distribution_centers d USING (distribution_center_id)"""

REVENUE_BY_ACQUISITION_CHANNEL_SQL = W + f"""
SELECT u.traffic_source, CAST(COUNT(DISTINCT f.customer_id) AS BIGINT) AS customers,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS items_sold,
       {_msum('sale_price')} AS gross_revenue, {_msum_if('sale_price', KEEP)} AS net_revenue,
       {_msum('gross_profit')} / NULLIF({_msum('sale_price')}, 0) AS gross_margin,
       CAST({_count_if('is_returned')} AS DOUBLE) / NULLIF(COUNT(*), 0) AS return_rate
FROM fct_order_items f LEFT JOIN stg_users u USING (customer_id)
GROUP BY u.traffic_source"""

REVENUE_BY_COUNTRY_SQL = W + f"""
SELECT u.country, CAST(COUNT(DISTINCT f.customer_id) AS BIGINT) AS customers,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS items_sold,
       {_msum('sale_price')} AS gross_revenue,
       {_msum('gross_profit')} / NULLIF({_msum('sale_price')}, 0) AS gross_margin,
       CAST({_count_if('is_returned')} AS DOUBLE) / NULLIF(COUNT(*), 0) AS return_rate
FROM fct_order_items f LEFT JOIN stg_users u USING (customer_id)
GROUP BY u.country"""

REVENUE_ROLLUP_MONTH_CATEGORY_SQL = W + f"""
, x AS (SELECT {_month('order_date')} AS month, p.department, p.category, f.sale_price, f.gross_profit
        FROM fct_order_items f LEFT JOIN stg_products p USING (product_id))
SELECT CAST(CASE GROUPING(month, department, category) WHEN 7 THEN 0 WHEN 3 THEN 1 WHEN 1 THEN 2 ELSE 3 END AS INTEGER)
         AS level,
       month, department, category,
       {_msum('sale_price')} AS gross_revenue, {_msum('gross_profit')} AS gross_profit,
       CAST(COUNT(*) AS BIGINT) AS items_sold
FROM x GROUP BY ROLLUP (month, department, category)"""

DISCOUNT_DEPTH_BY_CATEGORY_SQL = W + f"""
, x AS (SELECT p.department, p.category, f.sale_price, p.retail_price
        FROM fct_order_items f JOIN stg_products p USING (product_id)
        WHERE f.sale_price IS NOT NULL AND p.retail_price > 0)
SELECT department, category, CAST(COUNT(*) AS BIGINT) AS lines,
       {_msum('retail_price')} AS list_revenue, {_msum('sale_price')} AS sale_revenue,
       1.0 - {_msum('sale_price')} / NULLIF({_msum('retail_price')}, 0) AS discount_depth,
       {_count_if('sale_price < retail_price')} AS discounted_lines
FROM x GROUP BY department, category"""

TOP_PRODUCTS_BY_MONTH_SQL = W + f"""
, p AS (SELECT {_month('order_date')} AS month, product_id, {_msum('sale_price')} AS gross_revenue,
               CAST(COUNT(*) AS BIGINT) AS items_sold
        FROM fct_order_items WHERE product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY gross_revenue DESC NULLS LAST, product_id)
                     AS INTEGER) AS rank FROM p)
SELECT month, rank, product_id, gross_revenue, items_sold FROM r WHERE rank <= 10"""

RUNNING_REVENUE_DAILY_SQL = W + """
, days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT order_date AS day, SUM(CAST(sale_price AS DECIMAL(18,6))) AS rev, COUNT(*) AS items
          FROM fct_order_items GROUP BY 1),
x AS (SELECT days.day, COALESCE(rev, 0) AS rev, COALESCE(items, 0) AS items FROM days LEFT JOIN daily USING (day))
SELECT day, CAST(rev AS DOUBLE) AS daily_revenue,
       CAST(SUM(rev) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_revenue,
       CAST(SUM(rev) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / 7.0 AS avg7_revenue,
       CAST(items AS BIGINT) AS items
FROM x"""

CUSTOMER_COHORT_RETENTION_SQL = W + f"""
, a AS (SELECT DISTINCT customer_id, {_month('order_date')} AS month FROM fct_order_items WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
m AS (SELECT c.cohort_month,
             CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER)
               AS months_since,
             COUNT(*) AS active_customers
      FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT m.cohort_month, months_since, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(active_customers AS BIGINT) AS active_customers,
       CAST(active_customers AS DOUBLE) / cohort_size AS retention
FROM m JOIN s USING (cohort_month)"""

CUSTOMER_RFM_SQL = W + f"""
SELECT customer_id, MAX(order_date) AS last_order_date,
       CAST(DATE '2026-01-01' - MAX(order_date) AS BIGINT) AS recency_days,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS frequency,
       {_msum_if('sale_price', KEEP)} AS monetary, {_msum('sale_price')} AS gross_revenue
FROM fct_order_items WHERE customer_id IS NOT NULL GROUP BY customer_id"""

REPEAT_PURCHASE_RATE_SQL = W + """
, c AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM fct_order_items
        WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT u.traffic_source, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM c LEFT JOIN stg_users u USING (customer_id) GROUP BY u.traffic_source"""

DELIVERY_TIMES_BY_DC_SQL = W + """
, x AS (SELECT p.distribution_center_id, f.days_to_deliver AS v
        FROM fct_order_items f LEFT JOIN stg_products p USING (product_id)
        WHERE f.days_to_deliver IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY distribution_center_id ORDER BY v) AS rn,
             COUNT(*) OVER (PARTITION BY distribution_center_id) AS n FROM x)
SELECT distribution_center_id, CAST(MAX(n) AS BIGINT) AS delivered_items, AVG(v) AS avg_days,
       CAST(MIN(v) FILTER (WHERE rn >= 0.5 * n) AS BIGINT) AS p50_days,
       CAST(MIN(v) FILTER (WHERE rn >= 0.9 * n) AS BIGINT) AS p90_days,
       CAST(MAX(v) AS BIGINT) AS max_days
FROM r GROUP BY distribution_center_id"""

PRODUCT_PAIRS_IN_ORDERS_SQL = W + """
, b AS (SELECT DISTINCT order_id, product_id FROM fct_order_items
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 2"""

INTER_ORDER_DAYS_SQL = W + f"""
, o AS (SELECT customer_id, {_utc_date('ordered_at')} AS d,
               lag({_utc_date('ordered_at')}) OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id) AS prev
        FROM stg_orders WHERE customer_id IS NOT NULL)
SELECT CAST(d - prev AS BIGINT) AS gap_days, CAST(COUNT(*) AS BIGINT) AS pairs,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM o WHERE prev IS NOT NULL GROUP BY 1"""

FCT_ORDERS_SQL = W + f"""
SELECT order_id, MAX(customer_id) AS customer_id, MAX(order_date) AS order_date, CAST(COUNT(*) AS BIGINT) AS items,
       {_msum('sale_price')} AS gross_revenue, {_msum('gross_profit')} AS gross_profit,
       {_msum_if('sale_price', KEEP)} AS net_revenue,
       {_count_if('is_returned')} AS returned_items, {_count_if('is_cancelled')} AS cancelled_items
FROM fct_order_items WHERE order_id IS NOT NULL GROUP BY order_id"""

DIM_CUSTOMERS_SQL = W + f"""
, c AS (SELECT customer_id, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
               COUNT(DISTINCT order_id) AS orders, COUNT(*) AS items, {_msum('sale_price')} AS gross_revenue
        FROM fct_order_items WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT u.customer_id, u.gender, u.age, u.country, u.traffic_source, u.customer_since, u.email_hash,
       c.first_order_date, c.last_order_date, CAST(COALESCE(c.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(c.items, 0) AS BIGINT) AS items, c.gross_revenue
FROM stg_users u LEFT JOIN c USING (customer_id)"""

ORDER_LINE_RECONCILIATION_SQL = W + """
, l AS (SELECT order_id, COUNT(*) AS line_rows, COUNT(DISTINCT order_item_id) AS distinct_lines
        FROM stg_order_items WHERE order_id IS NOT NULL GROUP BY 1)
SELECT o.order_id, o.item_count, CAST(COALESCE(line_rows, 0) AS BIGINT) AS line_rows,
       CAST(COALESCE(distinct_lines, 0) AS BIGINT) AS distinct_lines
FROM stg_orders o LEFT JOIN l USING (order_id)
WHERE o.item_count IS NULL OR o.item_count <> COALESCE(line_rows, 0)
   OR COALESCE(line_rows, 0) <> COALESCE(distinct_lines, 0)"""

AUDIT_GRAIN_COSTED_JOIN_SQL = W + """
SELECT CAST((SELECT COUNT(*) FROM stg_order_items) AS BIGINT) AS rows_in,
       CAST((SELECT COUNT(*) FROM int_order_items_costed) AS BIGINT) AS rows_out,
       CAST((SELECT COUNT(DISTINCT order_item_id) FROM int_order_items_costed) AS BIGINT) AS distinct_keys,
       (SELECT COUNT(*) FROM stg_order_items) = (SELECT COUNT(*) FROM int_order_items_costed)
       AND (SELECT COUNT(*) FROM int_order_items_costed)
           = (SELECT COUNT(DISTINCT order_item_id) FROM int_order_items_costed) AS passed"""

AUDIT_FUTURE_ROWS_SQL = W + f"""
SELECT 'orders' AS "table", CAST(COUNT(*) AS BIGINT) AS "rows",
       {_count_if('created_at >= ' + AS_OF)} AS future_rows, {_count_if('created_at IS NULL')} AS null_rows
FROM raw_orders
UNION ALL SELECT 'order_items', CAST(COUNT(*) AS BIGINT), {_count_if('created_at >= ' + AS_OF)},
       {_count_if('created_at IS NULL')} FROM raw_order_items
UNION ALL SELECT 'events', CAST(COUNT(*) AS BIGINT), {_count_if('created_at >= ' + AS_OF)},
       {_count_if('created_at IS NULL')} FROM raw_events"""

AUDIT_BOUNDARY_ORPHANS_SQL = f"""
SELECT i.id AS order_item_id, i.order_id, i.created_at AS item_created_at, o.created_at AS order_created_at
FROM order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id
WHERE i.created_at >= {CUTOFF} AND i.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders s WHERE s.order_id = i.order_id AND s.created_at >= {CUTOFF})"""

AUDIT_MISSING_COST_SQL = W + f"""
SELECT {_count_if('product_cost IS NULL')} AS items, {_msum_if('sale_price', 'product_cost IS NULL')} AS revenue,
       {_msum_if('sale_price', 'product_cost IS NULL')} / NULLIF({_msum('sale_price')}, 0) AS share,
       CAST(COUNT(*) AS BIGINT) AS items_total
FROM fct_order_items"""

STATUSES = "('Shipped', 'Complete', 'Returned', 'Cancelled', 'Processing')"

CHECK_ACCEPTED_VALUES_VIOLATIONS_SQL = W + f"""
SELECT 'stg_order_items' AS model, 'status' AS "column", status AS value, CAST(COUNT(*) AS BIGINT) AS n
FROM stg_order_items WHERE status IS NOT NULL AND status NOT IN {STATUSES} GROUP BY status
UNION ALL
SELECT 'fct_order_items', 'status', status, CAST(COUNT(*) AS BIGINT)
FROM fct_order_items WHERE status IS NOT NULL AND status NOT IN {STATUSES} GROUP BY status"""


def _unique(model: str, col: str) -> str:
    return (f"SELECT '{model}' AS model, '{col}' AS \"column\", CAST({col} AS BIGINT) AS value, "
            f"CAST(COUNT(*) AS BIGINT) AS n FROM {model} WHERE {col} IS NOT NULL GROUP BY {col} HAVING COUNT(*) > 1")


CHECK_UNIQUE_VIOLATIONS_SQL = W + "\nUNION ALL\n".join([
    _unique("stg_order_items", "order_item_id"), _unique("stg_orders", "order_id"),
    _unique("stg_products", "product_id"), _unique("stg_users", "customer_id"),
    _unique("stg_inventory_items", "inventory_item_id"), _unique("stg_events", "event_id"),
    _unique("stg_distribution_centers", "distribution_center_id"), _unique("fct_order_items", "order_item_id"),
])


def _not_null(model: str, col: str, key: str) -> str:
    row_key = "CAST(NULL AS BIGINT)" if col == key else f"CAST({key} AS BIGINT)"
    return f"SELECT '{model}' AS model, '{col}' AS \"column\", {row_key} AS row_key FROM {model} WHERE {col} IS NULL"


CHECK_NOT_NULL_VIOLATIONS_SQL = W + "\nUNION ALL\n".join([
    _not_null("stg_order_items", "order_item_id", "order_item_id"),
    _not_null("stg_order_items", "order_id", "order_item_id"),
    _not_null("stg_orders", "order_id", "order_id"),
    _not_null("stg_products", "product_id", "product_id"),
    _not_null("stg_users", "customer_id", "customer_id"),
    _not_null("stg_inventory_items", "inventory_item_id", "inventory_item_id"),
    _not_null("stg_events", "event_id", "event_id"),
    _not_null("stg_distribution_centers", "distribution_center_id", "distribution_center_id"),
    _not_null("fct_order_items", "order_item_id", "order_item_id"),
    _not_null("fct_order_items", "order_id", "order_item_id"),
    _not_null("fct_order_items", "customer_id", "order_item_id"),
    _not_null("fct_order_items", "product_id", "order_item_id"),
    _not_null("fct_order_items", "order_date", "order_item_id"),
])


def _orphans(model: str, col: str, parent: str, field: str, key: str) -> str:
    return (f"SELECT '{model}' AS model, '{col}' AS \"column\", CAST(c.{col} AS BIGINT) AS value, "
            f"CAST(c.{key} AS BIGINT) AS child_key FROM {model} c WHERE c.{col} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{field} = c.{col})")


CHECK_RELATIONSHIPS_VIOLATIONS_SQL = W + "\nUNION ALL\n".join([
    _orphans("stg_order_items", "order_id", "stg_orders", "order_id", "order_item_id"),
    _orphans("stg_order_items", "product_id", "stg_products", "product_id", "order_item_id"),
    _orphans("stg_order_items", "customer_id", "stg_users", "customer_id", "order_item_id"),
    _orphans("stg_orders", "customer_id", "stg_users", "customer_id", "order_id"),
    _orphans("fct_order_items", "customer_id", "stg_users", "customer_id", "order_item_id"),
    _orphans("fct_order_items", "product_id", "stg_products", "product_id", "order_item_id"),
])


def _test_count(model: str, col: str, test: str, parent: str = "", field: str = "") -> str:
    if test == "unique":
        body = f"(SELECT COUNT(*) FROM (SELECT {col} FROM {model} WHERE {col} IS NOT NULL GROUP BY {col} HAVING COUNT(*) > 1))"
    elif test == "not_null":
        body = f"(SELECT COUNT(*) FROM {model} WHERE {col} IS NULL)"
    elif test == "accepted_values":
        body = f"(SELECT COUNT(DISTINCT {col}) FROM {model} WHERE {col} IS NOT NULL AND {col} NOT IN {STATUSES})"
    else:
        body = (f"(SELECT COUNT(*) FROM {model} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {parent} p WHERE p.{field} = c.{col}))")
    return (f"SELECT '{model}' AS model, '{col}' AS \"column\", '{test}' AS test, "
            f"CAST({body} AS BIGINT) AS failures, {body} = 0 AS passed")


STAGING_TEST_SPECS = [
    ("stg_order_items", "order_item_id", "unique"), ("stg_order_items", "order_item_id", "not_null"),
    ("stg_order_items", "status", "accepted_values"), ("stg_order_items", "order_id", "not_null"),
    ("stg_order_items", "order_id", "relationships", "stg_orders", "order_id"),
    ("stg_order_items", "product_id", "relationships", "stg_products", "product_id"),
    ("stg_order_items", "customer_id", "relationships", "stg_users", "customer_id"),
    ("stg_orders", "order_id", "unique"), ("stg_orders", "order_id", "not_null"),
    ("stg_orders", "customer_id", "relationships", "stg_users", "customer_id"),
    ("stg_products", "product_id", "unique"), ("stg_products", "product_id", "not_null"),
    ("stg_users", "customer_id", "unique"), ("stg_users", "customer_id", "not_null"),
    ("stg_inventory_items", "inventory_item_id", "unique"), ("stg_inventory_items", "inventory_item_id", "not_null"),
    ("stg_events", "event_id", "unique"), ("stg_events", "event_id", "not_null"),
    ("stg_distribution_centers", "distribution_center_id", "unique"),
    ("stg_distribution_centers", "distribution_center_id", "not_null"),
]
FACT_TEST_SPECS = [
    ("fct_order_items", "order_item_id", "unique"), ("fct_order_items", "order_item_id", "not_null"),
    ("fct_order_items", "order_id", "not_null"), ("fct_order_items", "customer_id", "not_null"),
    ("fct_order_items", "customer_id", "relationships", "stg_users", "customer_id"),
    ("fct_order_items", "product_id", "not_null"),
    ("fct_order_items", "product_id", "relationships", "stg_products", "product_id"),
    ("fct_order_items", "order_date", "not_null"), ("fct_order_items", "status", "accepted_values"),
]

STAGING_TESTS_SQL = W + "\nUNION ALL\n".join(_test_count(*s) for s in STAGING_TEST_SPECS)
FACT_TESTS_SQL = W + "\nUNION ALL\n".join(_test_count(*s) for s in FACT_TEST_SPECS)

SESSION_SUMMARY_SQL = W + """
, e AS (SELECT DISTINCT ON (event_id) * FROM stg_events),
s AS (SELECT session_id, MIN(customer_id) AS customer_id, MIN(event_at) AS started_at, MAX(event_at) AS ended_at,
             CAST(COUNT(DISTINCT event_id) AS BIGINT) AS events, CAST(COUNT(DISTINCT uri) AS BIGINT) AS pages,
             arg_min_null(traffic_source, (event_at, event_id)) AS traffic_source,
             arg_min_null(browser, (event_at, event_id)) AS browser,
             COALESCE(bool_or(event_type = 'purchase'), false) AS converted,
             COALESCE(bool_or(event_type = 'cart'), false) AS carted
      FROM e GROUP BY session_id)
"""

SESSION_SUMMARY_SELECT_SQL = SESSION_SUMMARY_SQL + "SELECT * FROM s"

CONVERSION_BY_TRAFFIC_SOURCE_SQL = SESSION_SUMMARY_SQL + f"""
SELECT {_utc_date('started_at')} AS day, traffic_source, CAST(COUNT(*) AS BIGINT) AS sessions,
       {_count_if('converted')} AS converted_sessions,
       CAST({_count_if('converted')} AS DOUBLE) / COUNT(*) AS conversion_rate,
       {_count_if('customer_id IS NOT NULL')} AS signed_in_sessions
FROM s GROUP BY 1, 2"""

EVENT_FUNNEL_BY_DAY_SQL = W + f"""
SELECT {_utc_date('event_at')} AS day, CAST(COUNT(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(COUNT(DISTINCT session_id) FILTER (WHERE event_type = 'product') AS BIGINT) AS product_sessions,
       CAST(COUNT(DISTINCT session_id) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart_sessions,
       CAST(COUNT(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase_sessions,
       CAST(COUNT(DISTINCT event_id) AS BIGINT) AS events
FROM stg_events GROUP BY 1"""

PAGE_TRANSITIONS_SQL = W + """
, e AS (SELECT DISTINCT ON (event_id) * FROM stg_events),
t AS (SELECT session_id, event_type AS from_event_type,
             lead(event_type) OVER w AS to_event_type, lead(event_id) OVER w AS next_id
      FROM e WINDOW w AS (PARTITION BY session_id ORDER BY sequence_number, event_at, event_id))
SELECT from_event_type, to_event_type, CAST(COUNT(*) AS BIGINT) AS transitions,
       CAST(COUNT(DISTINCT session_id) AS BIGINT) AS sessions
FROM t WHERE next_id IS NOT NULL GROUP BY 1, 2"""

EVENTS_DEDUP_SQL = W + "SELECT DISTINCT ON (event_id) * FROM stg_events"

PII_LEAK_SCAN_SQL = W + """
, u AS (UNPIVOT (SELECT gender, city, state, country, postal_code, traffic_source, email_hash FROM stg_users)
        ON COLUMNS(*) INTO NAME "column" VALUE v),
ev AS (UNPIVOT (SELECT session_id, event_type, uri, browser, traffic_source, city, state, postal_code FROM stg_events)
       ON COLUMNS(*) INTO NAME "column" VALUE v),
x AS (SELECT 'stg_users' AS model, "column", v FROM u UNION ALL SELECT 'stg_events', "column", v FROM ev)
SELECT model, "column",
       CAST(COUNT(*) FILTER (WHERE regexp_matches(v, '[^\\s]+@[^\\s]+\\.[^\\s]+')) AS BIGINT) AS email_like,
       CAST(COUNT(*) FILTER (WHERE regexp_full_match(trim(v), '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}'))
            AS BIGINT) AS ipv4_like
FROM x GROUP BY 1, 2"""

INVENTORY_AGING_SQL = W + f"""
, u AS (SELECT DISTINCT ON (inventory_item_id) * FROM stg_inventory_items),
h AS (SELECT p.distribution_center_id, u.cost,
             CAST(DATE '2026-01-01' - {_utc_date('u.received_at')} AS BIGINT) AS age
      FROM u LEFT JOIN stg_products p USING (product_id)
      WHERE u.received_at < {AS_OF} AND (u.sold_at IS NULL OR u.sold_at >= {AS_OF}))
SELECT distribution_center_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
            WHEN age <= 365 THEN '181-365' ELSE '366+' END AS age_band,
       CAST(COUNT(*) AS BIGINT) AS units, {_msum('cost')} AS cost_on_hand
FROM h GROUP BY 1, 2"""

STOCK_ON_HAND_DAILY_SQL = W + f"""
, u AS (SELECT DISTINCT ON (inventory_item_id) u.*, p.distribution_center_id
        FROM stg_inventory_items u LEFT JOIN stg_products p USING (product_id)),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
dc AS (SELECT DISTINCT distribution_center_id FROM u),
g AS (SELECT day, distribution_center_id FROM days, dc)
SELECT g.day, g.distribution_center_id,
       CAST((SELECT COUNT(*) FROM u WHERE u.distribution_center_id IS NOT DISTINCT FROM g.distribution_center_id
             AND u.received_at < CAST(g.day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
             AND (u.sold_at IS NULL OR u.sold_at >= CAST(g.day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC')) AS BIGINT)
         AS units_on_hand,
       CAST((SELECT COUNT(*) FROM u WHERE u.distribution_center_id IS NOT DISTINCT FROM g.distribution_center_id
             AND {_utc_date('u.received_at')} = g.day) AS BIGINT) AS received,
       CAST((SELECT COUNT(*) FROM u WHERE u.distribution_center_id IS NOT DISTINCT FROM g.distribution_center_id
             AND {_utc_date('u.sold_at')} = g.day) AS BIGINT) AS sold
FROM g"""

SELL_THROUGH_BY_PRODUCT_SQL = W + f"""
, u AS (SELECT product_id, inventory_item_id,
               bool_or(sold_at IS NOT NULL AND sold_at < {AS_OF}) AS sold
        FROM stg_inventory_items GROUP BY 1, 2)
SELECT product_id, CAST(COUNT(DISTINCT inventory_item_id) AS BIGINT) AS units_received,
       CAST(COUNT(*) FILTER (WHERE sold) AS BIGINT) AS units_sold,
       CAST(COUNT(*) FILTER (WHERE sold) AS DOUBLE) / NULLIF(COUNT(DISTINCT inventory_item_id), 0) AS sell_through,
       CAST(COUNT(DISTINCT inventory_item_id) - COUNT(*) FILTER (WHERE sold) AS BIGINT) AS units_on_hand
FROM u GROUP BY product_id"""

STREAM_EVENT_COUNTS_HOURLY_SQL = W + """
SELECT date_trunc('hour', timezone('UTC', event_at)) AT TIME ZONE 'UTC' AS window_start, event_type,
       CAST(COUNT(DISTINCT event_id) AS BIGINT) AS events, CAST(COUNT(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(COUNT(DISTINCT event_id) FILTER (WHERE customer_id IS NOT NULL) AS BIGINT) AS signed_in_events
FROM stg_events GROUP BY 1, 2"""

STREAM_REVENUE_DAILY_SQL = W + f"""
SELECT order_date AS day, CAST(COUNT(*) AS BIGINT) AS items_sold, {_msum('sale_price')} AS gross_revenue,
       {_msum('gross_profit')} AS gross_profit, {_count_if('is_returned')} AS returned_items
FROM fct_order_items GROUP BY order_date"""

FACT_REPEATS_COLLAPSED_SQL = W + "SELECT DISTINCT ON (order_item_id) * FROM fct_order_items"

BASKET_SIZE_DISTRIBUTION_SQL = W + """
, o AS (SELECT order_id, COUNT(*) AS lines, COUNT(DISTINCT product_id) AS products,
               SUM(CAST(sale_price AS DECIMAL(18,6))) AS rev
        FROM fct_order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT CAST(lines AS BIGINT) AS lines, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(rev) AS DOUBLE) AS gross_revenue,
       CAST(SUM(rev) AS DOUBLE) / COUNT(*) AS avg_order_revenue, AVG(products) AS avg_distinct_products
FROM o GROUP BY lines"""

SELL_THROUGH_BY_CATEGORY_SQL = W + f"""
, u AS (SELECT inventory_item_id, MAX(product_id) AS product_id,
               bool_or(sold_at IS NOT NULL AND sold_at < {AS_OF}) AS sold, MAX(cost) AS cost
        FROM stg_inventory_items GROUP BY inventory_item_id)
SELECT p.department, p.category, CAST(COUNT(*) AS BIGINT) AS units_received,
       CAST(COUNT(*) FILTER (WHERE sold) AS BIGINT) AS units_sold,
       CAST(COUNT(*) FILTER (WHERE sold) AS DOUBLE) / COUNT(*) AS sell_through,
       {_msum_if('u.cost', 'NOT sold')} AS unsold_cost
FROM u LEFT JOIN stg_products p USING (product_id) GROUP BY p.department, p.category"""

# Query name -> reference SQL.
REPORTING_MART_SQL = W + f"""
SELECT order_date, country, traffic_source, CAST(COUNT(*) AS BIGINT) AS items_sold, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       {_msum('sale_price')} AS gross_revenue, {_msum('gross_profit')} AS gross_profit, {_msum_if('sale_price', KEEP)} AS net_revenue,
       {_msum_if('gross_profit', KEEP)} AS net_profit, {_msum_if('gross_profit', 'is_returned')} AS return_cost,
       {_count_if('is_returned')} AS returned_items, {_count_if('is_cancelled')} AS cancelled_items,
       CAST(COUNT(days_to_ship) AS BIGINT) AS shipped_items, CAST(SUM(days_to_ship) AS BIGINT) AS ship_days,
       CAST(COUNT(days_to_deliver) AS BIGINT) AS delivered_items, CAST(SUM(days_to_deliver) AS BIGINT) AS deliver_days,
       CAST(COUNT(days_to_ship) FILTER (WHERE {KEEP}) AS BIGINT) AS shipped_items_kept,
       CAST(SUM(days_to_ship) FILTER (WHERE {KEEP}) AS BIGINT) AS ship_days_kept,
       CAST(COUNT(days_to_deliver) FILTER (WHERE {KEEP}) AS BIGINT) AS delivered_items_kept,
       CAST(SUM(days_to_deliver) FILTER (WHERE {KEEP}) AS BIGINT) AS deliver_days_kept
FROM fct_order_items LEFT JOIN (SELECT customer_id, country, traffic_source FROM stg_users) USING (customer_id)
GROUP BY order_date, country, traffic_source
"""

ORDER_LAST_TOUCH_SQL = W + f"""
SELECT o.order_id, o.customer_id, o.gross_revenue, t.event_at AS touched_at, t.session_id, t.traffic_source
FROM (SELECT order_id, MAX(customer_id) AS customer_id, {_msum('sale_price')} AS gross_revenue FROM fct_order_items GROUP BY order_id) o
JOIN stg_orders s ON s.order_id = o.order_id
LEFT JOIN LATERAL (
    SELECT event_at, session_id, traffic_source FROM stg_events e
    WHERE e.customer_id = o.customer_id AND e.event_at <= s.ordered_at
    ORDER BY event_at DESC, event_id DESC LIMIT 1) t ON TRUE
"""

# An order looks different from the day after one of its steps on, and is first seen the day after it was placed.
ORDER_STATUS_HISTORY_SQL = W + f"""
, days AS (
    SELECT DISTINCT order_id, customer_id, shipped_at, delivered_at, returned_at,
           GREATEST({_utc_date('ordered_at')}, {_utc_date('step')}) + 1 AS day
    FROM (SELECT *, UNNEST([ordered_at, shipped_at, delivered_at, returned_at]) AS step FROM stg_orders))
SELECT order_id, customer_id, CASE WHEN {_utc_date('shipped_at')} < day THEN shipped_at END AS shipped_at,
       CASE WHEN {_utc_date('delivered_at')} < day THEN delivered_at END AS delivered_at,
       CASE WHEN {_utc_date('returned_at')} < day THEN returned_at END AS returned_at,
       day AS valid_from, LEAD(day) OVER (PARTITION BY order_id ORDER BY day) AS valid_to
FROM days WHERE day <= DATE '2026-01-01'
"""

# Where a unit comes in after all earlier ones have been sold, the product was out of stock in between. An empty
# span at the start and one at the end of the period stand for its bounds.
STOCKOUT_MISSED_DEMAND_SQL = W + f"""
, units AS (SELECT DISTINCT id, product_id, created_at, sold_at FROM inventory_items),
begins AS (SELECT product_id, GREATEST(MIN(created_at), {CUTOFF}) AS b FROM units GROUP BY product_id HAVING MIN(created_at) < {AS_OF}),
stocked AS (
    SELECT product_id, created_at AS s, COALESCE(sold_at, {AS_OF}) AS e FROM units JOIN begins USING (product_id)
    WHERE (sold_at IS NULL OR (sold_at > created_at AND sold_at > b)) AND created_at < {AS_OF}
    UNION ALL SELECT product_id, b, b FROM begins
    UNION ALL SELECT product_id, {AS_OF}, {AS_OF} FROM begins),
spans AS (
    SELECT product_id, s, MAX(e) OVER (PARTITION BY product_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS f
    FROM stocked)
SELECT p.product_id, f AS out_from, CASE WHEN s < {AS_OF} THEN s END AS out_until,
       CAST(COUNT(DISTINCT event_id) AS BIGINT) AS missed_views, CAST(COUNT(DISTINCT session_id) AS BIGINT) AS missed_sessions
FROM (SELECT * FROM spans WHERE f < s) p LEFT JOIN stg_events v
  ON event_type = 'product' AND split_part(uri, '?', 1) = '/product/' || p.product_id AND event_at >= f AND event_at < s
GROUP BY p.product_id, f, s
"""

ABANDONED_CARTS_SQL = W + f"""
, carts AS (
    SELECT session_id, customer_id, MAX(event_at) AS carted_at FROM stg_events
    WHERE event_type = 'cart' AND customer_id IS NOT NULL GROUP BY ALL HAVING MAX(event_at) <= {AS_OF} - INTERVAL 24 HOURS)
SELECT session_id, customer_id, carted_at, COALESCE((
    SELECT LIST(DISTINCT product_id ORDER BY product_id) FROM stg_events v JOIN stg_products p ON split_part(v.uri, '?', 1) = '/product/' || p.product_id
    WHERE v.session_id = c.session_id AND v.event_type = 'product' AND v.event_at <= c.carted_at), []) AS product_ids
FROM carts c WHERE NOT EXISTS (
    SELECT 1 FROM stg_events b WHERE b.customer_id = c.customer_id AND b.event_type = 'purchase'
    AND b.event_at >= c.carted_at AND b.event_at < c.carted_at + INTERVAL 24 HOURS)
"""

STOCK_PLACEMENT_SQL = W + """
, sums AS (
    SELECT f.product_id, c.distribution_center_id AS site, COUNT(*) AS items,
           SUM(2 * 6371 * ASIN(LEAST(1, SQRT(
               POW(SIN(RADIANS(c.latitude - u.latitude) / 2), 2)
               + COS(RADIANS(u.latitude)) * COS(RADIANS(c.latitude)) * POW(SIN(RADIANS(c.longitude - u.longitude) / 2), 2))))) AS km
    FROM fct_order_items f JOIN stg_users u USING (customer_id) CROSS JOIN stg_distribution_centers c
    WHERE f.product_id IS NOT NULL AND f.days_to_ship IS NOT NULL AND u.latitude IS NOT NULL AND u.longitude IS NOT NULL
    GROUP BY ALL),
best AS (SELECT * FROM sums QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY km, site) = 1)
SELECT b.product_id, b.items, o.site AS distribution_center_id, o.km, b.site AS best_center_id, b.km AS best_km
FROM best b LEFT JOIN stg_products p USING (product_id)
LEFT JOIN sums o ON o.product_id = b.product_id AND o.site = p.distribution_center_id
"""

REFERENCE_SQL: dict[str, str] = {
    "ingest_orders": INGEST_ORDERS_SQL,
    "ingest_order_items": INGEST_ORDER_ITEMS_SQL,
    "ingest_inventory_items": INGEST_INVENTORY_ITEMS_SQL,
    "ingest_events": INGEST_EVENTS_SQL,
    "ingest_users": INGEST_USERS_SQL,
    "ingest_products": INGEST_PRODUCTS_SQL,
    "ingest_distribution_centers": INGEST_DISTRIBUTION_CENTERS_SQL,
    "raw_ingestion_run": RAW_INGESTION_RUN_SQL,
    "raw_backfill_by_day": RAW_BACKFILL_BY_DAY_SQL,
    "stg_orders": _select_model("stg_orders"),
    "stg_order_items": _select_model("stg_order_items"),
    "stg_events": _select_model("stg_events"),
    "stg_users": _select_model("stg_users"),
    "stg_products": _select_model("stg_products"),
    "stg_inventory_items": _select_model("stg_inventory_items"),
    "stg_distribution_centers": _select_model("stg_distribution_centers"),
    "int_order_items_costed": INT_ORDER_ITEMS_COSTED_SQL,
    "fct_order_items": FCT_ORDER_ITEMS_SQL,
    "staging_tests": STAGING_TESTS_SQL,
    "fact_tests": FACT_TESTS_SQL,
    "check_unique_violations": CHECK_UNIQUE_VIOLATIONS_SQL,
    "check_not_null_violations": CHECK_NOT_NULL_VIOLATIONS_SQL,
    "check_accepted_values_violations": CHECK_ACCEPTED_VALUES_VIOLATIONS_SQL,
    "check_relationships_violations": CHECK_RELATIONSHIPS_VIOLATIONS_SQL,
    "audit_grain_costed_join": AUDIT_GRAIN_COSTED_JOIN_SQL,
    "audit_future_rows": AUDIT_FUTURE_ROWS_SQL,
    "audit_boundary_orphans": AUDIT_BOUNDARY_ORPHANS_SQL,
    "audit_missing_cost": AUDIT_MISSING_COST_SQL,
    "fct_orders": FCT_ORDERS_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "order_line_reconciliation": ORDER_LINE_RECONCILIATION_SQL,
    "metrics_overall": METRICS_OVERALL_SQL,
    "metrics_by_order": METRICS_BY_ORDER_SQL,
    "metrics_by_customer": METRICS_BY_CUSTOMER_SQL,
    "metrics_by_product": METRICS_BY_PRODUCT_SQL,
    "metrics_by_month": METRICS_BY_MONTH_SQL,
    "metrics_by_category": METRICS_BY_CATEGORY_SQL,
    "metrics_by_distribution_center": METRICS_BY_DISTRIBUTION_CENTER_SQL,
    "revenue_by_acquisition_channel": REVENUE_BY_ACQUISITION_CHANNEL_SQL,
    "revenue_by_country": REVENUE_BY_COUNTRY_SQL,
    "revenue_rollup_month_category": REVENUE_ROLLUP_MONTH_CATEGORY_SQL,
    "discount_depth_by_category": DISCOUNT_DEPTH_BY_CATEGORY_SQL,
    "top_products_by_month": TOP_PRODUCTS_BY_MONTH_SQL,
    "running_revenue_daily": RUNNING_REVENUE_DAILY_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE_SQL,
    "delivery_times_by_dc": DELIVERY_TIMES_BY_DC_SQL,
    "product_pairs_in_orders": PRODUCT_PAIRS_IN_ORDERS_SQL,
    "inter_order_days": INTER_ORDER_DAYS_SQL,
    "events_dedup": EVENTS_DEDUP_SQL,
    "session_summary": SESSION_SUMMARY_SELECT_SQL,
    "conversion_by_traffic_source": CONVERSION_BY_TRAFFIC_SOURCE_SQL,
    "event_funnel_by_day": EVENT_FUNNEL_BY_DAY_SQL,
    "page_transitions": PAGE_TRANSITIONS_SQL,
    "pii_leak_scan": PII_LEAK_SCAN_SQL,
    "inventory_aging": INVENTORY_AGING_SQL,
    "stock_on_hand_daily": STOCK_ON_HAND_DAILY_SQL,
    "sell_through_by_product": SELL_THROUGH_BY_PRODUCT_SQL,
    "stream_ingest_events": INGEST_EVENTS_SQL,
    "stream_stg_events": _select_model("stg_events"),
    "stream_event_counts_hourly": STREAM_EVENT_COUNTS_HOURLY_SQL,
    "stream_session_summary": SESSION_SUMMARY_SELECT_SQL,
    "stream_abandoned_carts": ABANDONED_CARTS_SQL,
    "stream_revenue_daily": STREAM_REVENUE_DAILY_SQL,
    "stream_fact_upsert": FACT_REPEATS_COLLAPSED_SQL,
    "incremental_fact_merge": FACT_REPEATS_COLLAPSED_SQL,
    "reporting_mart": REPORTING_MART_SQL,
    "order_last_touch": ORDER_LAST_TOUCH_SQL,
    "order_status_history": ORDER_STATUS_HISTORY_SQL,
    "stockout_missed_demand": STOCKOUT_MISSED_DEMAND_SQL,
    "stock_placement": STOCK_PLACEMENT_SQL,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
    "sell_through_by_category": SELL_THROUGH_BY_CATEGORY_SQL,
    "metric_gross_revenue": _metric_sql("gross_revenue"),
    "metric_gross_profit": _metric_sql("gross_profit"),
    "metric_gross_margin": _metric_sql("gross_margin"),
    "metric_return_rate": _metric_sql("return_rate"),
    "metric_cancellation_rate": _metric_sql("cancellation_rate"),
    "metric_net_revenue": _metric_sql("net_revenue"),
    "metric_net_profit": _metric_sql("net_profit"),
    "metric_return_cost": _metric_sql("return_cost"),
    "metric_items_sold": _metric_sql("items_sold"),
    "metric_orders": _metric_sql("orders"),
    "metric_aov": _metric_sql("aov"),
    "metric_avg_days_to_ship": _metric_sql("avg_days_to_ship", "avg_days_to_ship_kept"),
    "metric_avg_days_to_deliver": _metric_sql("avg_days_to_deliver", "avg_days_to_deliver_kept"),
    "check_suite": W + "\nUNION ALL\n".join(_test_count(*t) for t in STAGING_TEST_SPECS + FACT_TEST_SPECS),
}
