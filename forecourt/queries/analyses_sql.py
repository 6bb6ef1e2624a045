"""DuckDB reference SQL for the analyses with exact results, using the tables defined in `layers_sql`."""

from forecourt.queries.layers_sql import MODIFIED_AT, latest_first_order_sql, ratio_sql
from forecourt.sources.schemas import VEHICLES


def _segment_sql(price: str, published_at: str) -> str:
    return f"""(
        SELECT first(b.segment ORDER BY b.segment_order, b.segment) FROM price_bands b
        WHERE b.published_at = {published_at} AND {price} BETWEEN min_price AND coalesce(max_price, {price})
    )"""


TOP_SELLERS_LATEST_MONTH = """
SELECT month, seller_id, seller, state, revenue, revenue_rank FROM mart_sales_by_seller
QUALIFY month = max(month) OVER () AND revenue_rank <= 3
ORDER BY revenue_rank"""

SELLER_DAILY_SALES = """
SELECT *, sum(revenue) OVER (PARTITION BY seller_id, date_trunc('month', sold_on) ORDER BY sold_on) AS month_to_date
FROM (
    SELECT seller_id, sold_at::DATE AS sold_on, seller, count(*) AS sales_count, sum(amount_paid) AS revenue
    FROM silver_sales LEFT JOIN silver_sellers USING (seller_id) WHERE sold_at IS NOT NULL GROUP BY ALL
)"""

SEGMENT_CONTRIBUTIONS = f"""
WITH steps AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS month_before
    FROM (SELECT DISTINCT month FROM fact_sales WHERE month IS NOT NULL) QUALIFY month_before IS NOT NULL
)
SELECT *, revenue - previous_revenue AS change,
    {ratio_sql("revenue - previous_revenue", "sum(previous_revenue) OVER (PARTITION BY month)")} AS contribution
FROM (
    SELECT s.month, segment, coalesce(sum(amount_paid) FILTER (f.month = s.month), 0) AS revenue,
        coalesce(sum(amount_paid) FILTER (f.month = month_before), 0) AS previous_revenue
    FROM steps s JOIN fact_sales f ON f.month IN (s.month, month_before) GROUP BY ALL
)"""

WEAKEST_REGION_BY_MONTH = """
WITH named AS (SELECT * FROM mart_sales_by_region WHERE month IS NOT NULL AND region IS NOT NULL)
SELECT month, 'revenue' AS measure, region, revenue, revenue_share, growth
FROM named QUALIFY revenue = min(revenue) OVER (PARTITION BY month)
UNION ALL
SELECT month, 'growth', region, revenue, revenue_share, growth
FROM named QUALIFY growth = min(growth) OVER (PARTITION BY month)"""

DISCOUNT_BY_DEALERSHIP = f"""
SELECT *, {ratio_sql("discount_total", "list_total")} AS discount_rate,
    {ratio_sql("sum(discount_total) OVER network", "sum(list_total) OVER network")} AS network_rate
FROM (
    SELECT month, dealership_id, segment, dealership, count(*) AS sales_count, sum(list_price) AS list_total,
        sum(discount_amount) AS discount_total
    FROM fact_sales LEFT JOIN silver_dealerships USING (dealership_id) GROUP BY ALL
) WINDOW network AS (PARTITION BY month, segment)"""

DISCOUNT_OUTLIER_SELLERS = f"""
SELECT *, avg(discount_rate) OVER peers AS peer_mean, stddev_samp(discount_rate) OVER peers AS peer_stddev
FROM (
    SELECT year(sold_at)::INT AS year, segment, seller_id, count(*) AS sales_count,
        {ratio_sql("sum(discount_amount)", "sum(list_price)")} AS discount_rate
    FROM fact_sales f
    WHERE month IS NOT NULL AND list_price > 0 AND f.discount_rate > -1 AND f.discount_rate < 1
        AND seller_id IS NOT NULL AND segment IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 5
) WINDOW peers AS (PARTITION BY year, segment)
QUALIFY count(DISTINCT discount_rate) OVER peers > 1 AND discount_rate > peer_mean + 2 * peer_stddev"""

SALES_PRICED_AT_SALE_TIME = f"""
WITH prices AS (
    SELECT vehicle_id, {MODIFIED_AT} AS since,
        first(round(list_price, 2) ORDER BY {latest_first_order_sql(VEHICLES)}) AS price_then
    FROM vehicles GROUP BY vehicle_id, since
), dated AS (
    SELECT sale_id, price_then, {_segment_sql("price_then", "e.published_at")} AS segment_then
    FROM silver_sales s
    ASOF JOIN prices p ON s.vehicle_id = p.vehicle_id AND sold_at >= since
    ASOF LEFT JOIN (SELECT DISTINCT published_at FROM price_bands) e ON sold_at >= e.published_at
)
SELECT sale_id, sold_at, amount_paid, price_then, segment_then, price_then - amount_paid AS discount_then,
    list_price AS price_now, segment AS segment_now
FROM fact_sales LEFT JOIN dated USING (sale_id)"""

BAND_EDITION_IMPACT = f"""
WITH revisions AS (
    SELECT published_at, lag(published_at) OVER (ORDER BY published_at) AS replaces
    FROM (SELECT DISTINCT published_at FROM price_bands)
), moves AS (
    SELECT r.published_at, vehicle_id, {_segment_sql("list_price", "replaces")} AS old_segment,
        {_segment_sql("list_price", "r.published_at")} AS new_segment
    FROM silver_vehicles JOIN revisions r ON replaces IS NOT NULL
)
SELECT published_at, old_segment, new_segment, count(DISTINCT vehicle_id) AS vehicles,
    count(sale_id) AS sales_count, sum(amount_paid) AS revenue
FROM moves LEFT JOIN silver_sales USING (vehicle_id) GROUP BY ALL"""
