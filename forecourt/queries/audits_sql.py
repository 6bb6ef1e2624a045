"""DuckDB reference SQL for the audits and drill-down queries, using the tables defined in `layers_sql`."""

from forecourt.queries.defaults import EARLIER_LOAD
from forecourt.queries.layers_sql import as_of, normalize_whitespace_sql


def _orphan_sales_sql(parent: str) -> str:
    return f"""
SELECT sale_id, {parent}_id, sold_at FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM silver_{parent}s p WHERE p.{parent}_id = s.{parent}_id)"""


AUDIT_ORPHAN_CUSTOMER = _orphan_sales_sql("customer")
AUDIT_ORPHAN_DEALERSHIP = _orphan_sales_sql("dealership")
AUDIT_ORPHAN_VEHICLE = _orphan_sales_sql("vehicle")
AUDIT_ORPHAN_SELLER = _orphan_sales_sql("seller")

AUDIT_CUSTOMER_COUNTS = """
SELECT *, abs(warehouse_count - control_count) AS difference
FROM (
    SELECT unnest(['customer_totals', 'dealership_customers']) AS compared,
        (SELECT count(*) FROM silver_customers) AS warehouse_count,
        unnest([count(*), count(DISTINCT dealership || '|' || customer)]) AS control_count
    FROM customer_totals
)
WHERE difference > 0"""

AUDIT_SALES_TOTALS = """
SELECT *, abs(warehouse_total - control_total) AS difference
FROM (
    SELECT 'purchase_list' AS compared,
        (SELECT count(*) FROM silver_sales) AS warehouse_count, count(*) AS control_count,
        (SELECT sum(amount_paid) FROM silver_sales) AS warehouse_total, sum(amount_paid) AS control_total
    FROM purchase_list
)
WHERE warehouse_count <> control_count OR difference > 0.01"""

AUDIT_CUSTOMER_SPEND = """
SELECT customer_id, actual_total, total AS reported_total,
    abs(coalesce(actual_total, 0) - coalesce(total, 0)) AS difference
FROM (SELECT customer_id, sum(amount_paid) AS actual_total FROM silver_sales GROUP BY ALL)
FULL JOIN customer_totals USING (customer_id)
WHERE difference > 0.01"""

AUDIT_VEHICLE_MAX_PRICE = """
SELECT a.vehicle, actual_max, reported_max, abs(actual_max - reported_max) AS difference
FROM (
    SELECT vehicle, max(amount_paid) AS actual_max
    FROM silver_vehicles LEFT JOIN silver_sales USING (vehicle_id) GROUP BY ALL
) a
LEFT JOIN (SELECT vehicle, max(amount_paid) AS reported_max FROM purchase_list GROUP BY ALL) r ON a.vehicle = r.vehicle
WHERE r.vehicle IS NULL OR difference > 0.01"""

AUDITS = {
    "audit_orphan_customer": AUDIT_ORPHAN_CUSTOMER,
    "audit_orphan_dealership": AUDIT_ORPHAN_DEALERSHIP,
    "audit_orphan_vehicle": AUDIT_ORPHAN_VEHICLE,
    "audit_orphan_seller": AUDIT_ORPHAN_SELLER,
    "audit_customer_counts": AUDIT_CUSTOMER_COUNTS,
    "audit_sales_totals": AUDIT_SALES_TOTALS,
    "audit_customer_spend": AUDIT_CUSTOMER_SPEND,
    "audit_vehicle_max_price": AUDIT_VEHICLE_MAX_PRICE,
}

RECONCILE_MONTHLY_REVENUE = f"""
SELECT month, fact_revenue, revenue AS mart_revenue
FROM (SELECT month, sum(amount_paid) AS fact_revenue FROM fact_sales GROUP BY ALL)
JOIN ({as_of("SELECT month, revenue FROM mart_monthly_summary", EARLIER_LOAD)}) USING (month)
WHERE abs(fact_revenue - revenue) > 0.01"""

RECONCILE_SALES_BY_MONTH = """
SELECT coalesce(w.month, c.month) AS month, coalesce(w.n, 0) AS warehouse_count, coalesce(c.n, 0) AS control_count,
    w.total AS warehouse_total, c.total AS control_total, abs(w.total - c.total) AS difference
FROM (SELECT month, count(*) AS n, sum(amount_paid) AS total FROM silver_sales GROUP BY ALL) w
FULL JOIN (
    SELECT strftime(sold_on, '%Y-%m') AS month, count(*) AS n, sum(amount_paid) AS total FROM purchase_list GROUP BY ALL
) c ON w.month IS NOT DISTINCT FROM c.month
WHERE warehouse_count <> control_count OR difference > 0.01"""

RECONCILE_SALES_BY_ID = """
SELECT sale_id,
    CASE WHEN c.n IS NULL THEN 'not_in_control'
        WHEN s.modified_at IS NULL THEN 'not_in_warehouse'
        WHEN c.n > 1 THEN 'repeated'
        WHEN abs(coalesce(amount_paid, 0) - coalesce(control_amount, 0)) > 0.01 THEN 'amount'
    END AS problem,
    amount_paid, coalesce(c.n, 0) AS control_rows, control_amount
FROM silver_sales s
FULL JOIN (
    SELECT sale_id, count(*) AS n, sum(amount_paid) AS control_amount
    FROM purchase_list WHERE sale_id IS NOT NULL GROUP BY ALL
) c USING (sale_id)
WHERE problem IS NOT NULL"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE versions AS (
    SELECT customer_id, upper({normalize_whitespace_sql("customer")}) AS name, upper({normalize_whitespace_sql("address")}) AS address, dealership_id
    FROM customers WHERE customer_id IS NOT NULL
), links AS (
    SELECT a.customer_id AS here, b.customer_id AS there FROM versions a JOIN versions b USING (name, address)
    UNION
    SELECT a.customer_id, b.customer_id FROM versions a JOIN versions b USING (name, dealership_id)
), reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM versions
    UNION
    SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE origin < there
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)"""
