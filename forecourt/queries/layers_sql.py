"""DuckDB reference SQL for the silver and gold tables.

A statement may read the source tables and any table defined above it. `with_ctes` prepends those definitions
as common table expressions, so only the source tables have to exist.
"""

import re
from collections.abc import Mapping
from datetime import datetime

from forecourt.sources.schemas import (
    CITIES,
    CUSTOMERS,
    DEALERSHIPS,
    SALES,
    SELLERS,
    SOURCE_TABLES,
    STATES,
    VEHICLES,
    Entity,
)

MIN_TIMESTAMP = "TIMESTAMP '1900-01-01'"
MODIFIED_AT = f"greatest(coalesce(created_at, {MIN_TIMESTAMP}), coalesce(updated_at, {MIN_TIMESTAMP}))"


def normalize_whitespace_sql(column: str) -> str:
    """Return SQL that collapses and trims whitespace in a column, converting empty strings to null."""
    return (
        rf"nullif(trim(regexp_replace({column}, '[\x09-\x0D ]+', ' ', 'g'), ' '), '')"
    )


def latest_first_order_sql(entity: Entity) -> str:
    """Return ORDER BY expressions that sort an entity's records latest first, breaking ties on its columns."""
    return ", ".join(
        [f"{MODIFIED_AT} DESC", *(f"{column} NULLS LAST" for column in entity.columns)]
    )


def latest_records_sql(entity: Entity) -> str:
    """Return a subquery that selects the latest raw record for each non-null entity key."""
    return f"""(
    SELECT *, {MODIFIED_AT} AS modified_at FROM {entity.source} WHERE {entity.key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {entity.key} ORDER BY {latest_first_order_sql(entity)}) = 1)"""


def ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL that divides two amounts after converting them to cents. A zero denominator yields null."""
    return f"(({numerator}) * 100)::HUGEINT::DOUBLE / nullif((({denominator}) * 100)::HUGEINT::DOUBLE, 0)"


def _growth_sql(partition_clause: str = "") -> str:
    previous_revenue = (
        f"lag(revenue) OVER ({partition_clause} ORDER BY month NULLS LAST)"
    )
    return f"{ratio_sql(f'revenue - {previous_revenue}', previous_revenue)} AS growth"


_TIMESTAMP_COLUMNS = "created_at, updated_at, modified_at"
_SALES_METRICS = "count(*) AS sales_count, sum(amount_paid) AS revenue, sum(amount_paid)::DOUBLE / count(*) AS avg_ticket"
_CORE_METRICS = f"{_SALES_METRICS}, avg(discount_amount) AS avg_discount"
_REVENUE_SHARE = (
    f"{ratio_sql('revenue', 'sum(revenue) OVER (PARTITION BY month)')} AS revenue_share"
)
_REVENUE_RANK = (
    "rank() OVER (PARTITION BY month ORDER BY revenue DESC NULLS FIRST) AS revenue_rank"
)

BANDS_IN_FORCE = "SELECT * FROM price_bands WHERE published_at = (SELECT max(published_at) FROM price_bands)"

SILVER_STATES = f"""
SELECT state_id, s.state, state_code, region, region_order, {_TIMESTAMP_COLUMNS}
FROM (
    SELECT state_id, {normalize_whitespace_sql("state")} AS state, upper({normalize_whitespace_sql("state_code")}) AS state_code, {_TIMESTAMP_COLUMNS}
    FROM {latest_records_sql(STATES)}
) s LEFT JOIN state_regions USING (state_code)"""

SILVER_CITIES = f"SELECT city_id, {normalize_whitespace_sql('city')} AS city, state_id, {_TIMESTAMP_COLUMNS} FROM {latest_records_sql(CITIES)}"

SILVER_DEALERSHIPS = f"""
SELECT dealership_id, {normalize_whitespace_sql("dealership")} AS dealership, city_id, {_TIMESTAMP_COLUMNS} FROM {latest_records_sql(DEALERSHIPS)}"""

SILVER_SELLERS = f"SELECT seller_id, {normalize_whitespace_sql('seller')} AS seller, dealership_id, {_TIMESTAMP_COLUMNS} FROM {latest_records_sql(SELLERS)}"

SILVER_CUSTOMERS = f"""
SELECT customer_id, {normalize_whitespace_sql("customer")} AS customer, nullif(trim(address, ' '), '') AS address, dealership_id, {_TIMESTAMP_COLUMNS}
FROM {latest_records_sql(CUSTOMERS)}"""

SILVER_VEHICLES = f"""
SELECT vehicle_id, {normalize_whitespace_sql("vehicle")} AS vehicle, upper({normalize_whitespace_sql("vehicle_type")}) AS vehicle_type,
    round(list_price, 2) AS list_price, {_TIMESTAMP_COLUMNS}
FROM {latest_records_sql(VEHICLES)}"""

SILVER_SALES = f"""
SELECT sale_id, vehicle_id, dealership_id, seller_id, customer_id, round(amount_paid, 2) AS amount_paid,
    sold_at, strftime(sold_at, '%Y-%m') AS month, {_TIMESTAMP_COLUMNS}
FROM {latest_records_sql(SALES)}"""

DIM_STATE = """
SELECT md5(state_id::TEXT) AS state_key, state_id, state, state_code, region, region_order FROM silver_states"""

DIM_CITY = """
SELECT md5(city_id::TEXT) AS city_key, city_id, city, state, state_code, region
FROM silver_cities LEFT JOIN silver_states USING (state_id)"""

DIM_DEALERSHIP = """
SELECT md5(dealership_id::TEXT) AS dealership_key, dealership_id, dealership, city, state, state_code, region
FROM silver_dealerships LEFT JOIN dim_city USING (city_id)"""

DIM_CUSTOMER = """
SELECT md5(customer_id::TEXT) AS customer_key, customer_id, customer, address, dealership
FROM silver_customers LEFT JOIN silver_dealerships USING (dealership_id)"""

DIM_SELLER = """
SELECT md5(seller_id::TEXT) AS seller_key, seller_id, seller, dealership_id, dealership
FROM silver_sellers LEFT JOIN silver_dealerships USING (dealership_id)"""

DIM_VEHICLE = """
SELECT md5(vehicle_id::TEXT) AS vehicle_key, vehicle_id, vehicle, vehicle_type,
    coalesce(t.standard_type, vehicle_type) AS standard_type, coalesce(t.category, 'Other') AS category,
    list_price, segment, segment_order
FROM silver_vehicles
LEFT JOIN type_synonyms t ON source_type = vehicle_type
LEFT JOIN bands_in_force ON list_price BETWEEN min_price AND coalesce(max_price, list_price)
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY segment_order, segment) = 1"""

DIM_REGION = """
SELECT DISTINCT md5(region_order::TEXT) AS region_key, region_order AS region_id, region FROM state_regions"""

DIM_SEGMENT = """
SELECT DISTINCT md5(segment_order::TEXT) AS segment_key, segment_order AS segment_id, segment FROM bands_in_force"""

FACT_SALES = f"""
SELECT sale_id, vehicle_id, seller_id, customer_id, dealership_id, city_id, state_id,
    region_order AS region_id, region, 1 AS quantity, list_price, amount_paid,
    list_price - amount_paid AS discount_amount, {ratio_sql("list_price - amount_paid", "list_price")} AS discount_rate,
    CASE WHEN amount_paid < list_price THEN 'discount' WHEN amount_paid > list_price THEN 'surcharge'
        WHEN list_price IS NOT NULL THEN 'none' END AS discount_class,
    segment_order AS segment_id, segment, standard_type, sold_at, month, s.created_at, s.updated_at, s.modified_at
FROM silver_sales s
LEFT JOIN dim_vehicle USING (vehicle_id)
LEFT JOIN silver_dealerships USING (dealership_id)
LEFT JOIN silver_cities USING (city_id)
LEFT JOIN silver_states USING (state_id)"""

MART_SALES_BY_SELLER = f"""
SELECT month, seller_id, seller, s.dealership, state, state_code, sales_count, revenue, avg_ticket, avg_discount,
    m.customers, {_REVENUE_RANK}, {_growth_sql("PARTITION BY seller_id")}
FROM (SELECT month, seller_id, {_CORE_METRICS}, count(DISTINCT customer_id) AS customers FROM fact_sales GROUP BY ALL) m
LEFT JOIN dim_seller s USING (seller_id)
LEFT JOIN dim_dealership USING (dealership_id)"""

MART_SALES_BY_DEALERSHIP = f"""
SELECT *, {_REVENUE_SHARE}, {_REVENUE_RANK}, {_growth_sql("PARTITION BY dealership_id")}
FROM (
    SELECT month, dealership_id, dealership, city, state, state_code, d.region, {_CORE_METRICS},
        count(DISTINCT customer_id) AS customers, count(DISTINCT seller_id) AS sellers
    FROM fact_sales LEFT JOIN dim_dealership d USING (dealership_id) GROUP BY ALL
)"""

MART_SALES_BY_REGION = f"""
SELECT *, {_REVENUE_SHARE}, {_REVENUE_RANK}, {_growth_sql("PARTITION BY region")}
FROM (
    SELECT month, d.region, {_CORE_METRICS}, count(DISTINCT dealership_id) AS dealerships,
        count(DISTINCT seller_id) AS sellers, count(DISTINCT customer_id) AS customers
    FROM fact_sales LEFT JOIN dim_dealership d USING (dealership_id) GROUP BY ALL
)"""

MART_DISCOUNT_BY_SELLER = f"""
SELECT *, rank() OVER (PARTITION BY month ORDER BY discount_rate DESC NULLS FIRST) AS discount_rank
FROM (
    SELECT month, seller_id, seller, dealership, segment, count(*) AS sales_count, sum(list_price) AS list_total,
        sum(amount_paid) AS revenue, sum(discount_amount) AS discount_total,
        {ratio_sql("sum(discount_amount)", "sum(list_price)")} AS discount_rate,
        count(*) FILTER (discount_class = 'discount') AS discount_count,
        count(*) FILTER (discount_class = 'none') AS none_count,
        count(*) FILTER (discount_class = 'surcharge') AS surcharge_count
    FROM fact_sales LEFT JOIN dim_seller USING (seller_id) GROUP BY ALL
)"""

MART_PRODUCT_MIX = f"""
SELECT *, {_REVENUE_SHARE} FROM (SELECT month, segment, standard_type, {_SALES_METRICS} FROM fact_sales GROUP BY ALL)"""

MART_MONTHLY_SUMMARY = f"""
SELECT *, {_growth_sql()},
    (SELECT vehicle FROM fact_sales f LEFT JOIN dim_vehicle USING (vehicle_id) WHERE f.month = m.month
     GROUP BY vehicle ORDER BY count(*) DESC, vehicle NULLS LAST LIMIT 1) AS top_vehicle,
    (SELECT seller FROM fact_sales f LEFT JOIN dim_seller USING (seller_id) WHERE f.month = m.month
     GROUP BY seller ORDER BY sum(amount_paid) DESC NULLS FIRST, seller NULLS LAST LIMIT 1) AS top_seller
FROM (
    SELECT month, {_CORE_METRICS}, count(DISTINCT seller_id) AS sellers, count(DISTINCT dealership_id) AS dealerships
    FROM fact_sales GROUP BY month
) m"""

COMPOSITE_SURROGATE_KEY = """
SELECT DISTINCT month, seller_id, segment,
    md5(coalesce(month, '_null_') || '-' || coalesce(seller_id::TEXT, '_null_') || '-' || coalesce(segment, '_null_'))
        AS row_key
FROM fact_sales"""

TABLES = {
    "bands_in_force": BANDS_IN_FORCE,
    "silver_states": SILVER_STATES,
    "silver_cities": SILVER_CITIES,
    "silver_dealerships": SILVER_DEALERSHIPS,
    "silver_sellers": SILVER_SELLERS,
    "silver_customers": SILVER_CUSTOMERS,
    "silver_vehicles": SILVER_VEHICLES,
    "silver_sales": SILVER_SALES,
    "dim_state": DIM_STATE,
    "dim_city": DIM_CITY,
    "dim_dealership": DIM_DEALERSHIP,
    "dim_customer": DIM_CUSTOMER,
    "dim_seller": DIM_SELLER,
    "dim_vehicle": DIM_VEHICLE,
    "dim_region": DIM_REGION,
    "dim_segment": DIM_SEGMENT,
    "fact_sales": FACT_SALES,
    "mart_sales_by_seller": MART_SALES_BY_SELLER,
    "mart_sales_by_dealership": MART_SALES_BY_DEALERSHIP,
    "mart_sales_by_region": MART_SALES_BY_REGION,
    "mart_discount_by_seller": MART_DISCOUNT_BY_SELLER,
    "mart_product_mix": MART_PRODUCT_MIX,
    "mart_monthly_summary": MART_MONTHLY_SUMMARY,
}


def with_ctes(statement: str, tables: Mapping[str, str] = TABLES) -> str:
    """Prepend CTEs for the ``tables`` that the statement depends on, directly or transitively."""
    ctes: list[str] = []
    for name, definition in reversed(list(tables.items())):
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes)):
            ctes.insert(0, f"{name} AS ({definition})")
    return f"WITH {', '.join(ctes)} SELECT * FROM ({statement})" if ctes else statement


def as_of(statement: str, cutoff: datetime) -> str:
    """Apply `with_ctes`, limiting the source tables to rows that arrived or were published before ``cutoff``."""
    time_cols = {
        **dict.fromkeys(SOURCE_TABLES, "arrived_at"),
        "price_bands": "published_at",
    }
    snapshots = {
        name: f"SELECT * FROM {name} WHERE {col} < TIMESTAMP '{cutoff}'"
        for name, col in time_cols.items()
    }
    return with_ctes(statement, {**snapshots, **TABLES})
