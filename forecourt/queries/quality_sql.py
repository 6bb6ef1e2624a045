"""DuckDB SQL for the data quality reports and violation lists, with a separate query for each check."""

from collections.abc import Iterable

from forecourt.analytics.timeliness import LOOKBACK_OPTIONS_MINUTES
from forecourt.queries.audits_sql import AUDITS
from forecourt.queries.defaults import BUSINESS_DAY
from forecourt.queries.layers_sql import MIN_TIMESTAMP, MODIFIED_AT
from forecourt.sources.schemas import ENTITIES

_REGIONS = "('North', 'Northeast', 'Central-West', 'Southeast', 'South')"
_SEGMENTS = "('Standard', 'Premium', 'Luxury')"
_TOMORROW = f"TIMESTAMP '{BUSINESS_DAY}' + INTERVAL 1 DAY"
_RELATIONSHIPS = [(child, parent) for child in ENTITIES for parent in child.parents]
_DIMENSIONS = (
    "state",
    "city",
    "dealership",
    "customer",
    "seller",
    "vehicle",
    "region",
    "segment",
)
_SALE_PARENTS = ("vehicle", "dealership", "seller", "customer")
_GRAINS = {
    "mart_sales_by_seller": ("seller_id",),
    "mart_sales_by_dealership": ("dealership_id",),
    "mart_sales_by_region": ("region",),
    "mart_discount_by_seller": ("seller_id", "segment"),
    "mart_product_mix": ("segment", "standard_type"),
}


def union_all_sql(queries: Iterable[str]) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def _count(table: str, column: str, rule: str, violations_sql: str) -> str:
    labels = f"'{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule"
    return f"SELECT {labels}, count(*) AS failures FROM ({violations_sql})"


def _rows(table: str, column: str, rule: str, condition: str) -> str:
    return _count(
        table, column, rule, f"SELECT 1 FROM {table} WHERE {column} {condition}"
    )


def _not_null(table: str, *columns: str) -> str:
    return union_all_sql(
        _rows(table, column, "not_null", "IS NULL") for column in columns
    )


def _key(table: str, column: str) -> str:
    duplicates_sql = (
        f"SELECT 1 FROM {table} GROUP BY {column} HAVING count({column}) > 1"
    )
    return union_all_sql(
        [_not_null(table, column), _count(table, column, "unique", duplicates_sql)]
    )


def _foreign_key(table: str, column: str, parent_table: str) -> str:
    orphans_sql = f"SELECT 1 FROM {table} ANTI JOIN {parent_table} USING ({column}) WHERE {column} IS NOT NULL"
    return _count(table, column, "relationships", orphans_sql)


def _positive_amount(table: str, column: str) -> str:
    return union_all_sql(
        [_not_null(table, column), _rows(table, column, "positive", "<= 0")]
    )


def _accepted_values(table: str, column: str, values: str) -> str:
    invalid_values_sql = (
        f"SELECT DISTINCT {column} FROM {table} WHERE {column} NOT IN {values}"
    )
    return _count(table, column, "accepted_values", invalid_values_sql)


def _unique_combination(table: str, columns: Iterable[str]) -> str:
    duplicates_sql = f"SELECT 1 FROM {table} GROUP BY month, {', '.join(columns)} HAVING count(*) > 1"
    return _count(table, "key", "unique_combination", duplicates_sql)


def _check_report_sql(*count_queries: str, only_warns: str = "false") -> str:
    status_expr = f"CASE WHEN failures = 0 THEN 'pass' WHEN {only_warns} THEN 'warn' ELSE 'fail' END"
    return f"SELECT *, {status_expr} AS status FROM ({union_all_sql(count_queries)})"


CHECKS_BRONZE = _check_report_sql(
    *(_key(entity.source, entity.key) for entity in ENTITIES),
    *(_not_null(child.source, parent.key) for child, parent in _RELATIONSHIPS),
    *(
        _foreign_key(child.source, parent.key, parent.source)
        for child, parent in _RELATIONSHIPS
    ),
    _positive_amount("vehicles", "list_price"),
    _positive_amount("vehicle_sales", "amount_paid"),
    only_warns="table_name = 'states' AND rule = 'unique'",
)

CHECKS_LOOKUPS = (
    "WITH price_bands AS (SELECT * FROM bands_in_force) "
    + _check_report_sql(
        _key("state_regions", "state_code"),
        _not_null("state_regions", "state", "region", "region_order"),
        _accepted_values("state_regions", "region", _REGIONS),
        _key("price_bands", "segment"),
        _key("price_bands", "segment_order"),
        _not_null("price_bands", "min_price"),
        _key("type_synonyms", "source_type"),
        _not_null("type_synonyms", "standard_type", "category"),
    )
)

CHECKS_SILVER = _check_report_sql(
    *(_key(entity.silver, entity.key) for entity in ENTITIES),
    *(_not_null(child.silver, parent.key) for child, parent in _RELATIONSHIPS),
    *(
        _foreign_key(child.silver, parent.key, parent.silver)
        for child, parent in _RELATIONSHIPS
    ),
    *(
        _rows(entity.silver, "updated_at", "not_before", "< created_at")
        for entity in ENTITIES
    ),
    _positive_amount("silver_vehicles", "list_price"),
    _positive_amount("silver_sales", "amount_paid"),
    _not_null("silver_states", "state_code", "updated_at"),
    _not_null("silver_cities", "city"),
    _not_null("silver_dealerships", "dealership"),
    _not_null("silver_customers", "customer"),
    _not_null("silver_sellers", "seller"),
    _not_null("silver_sales", "sold_at"),
    _accepted_values("silver_states", "region", _REGIONS),
    _rows("silver_sales", "sold_at", "not_far_future", f"> {_TOMORROW}"),
)

CHECKS_STAR = _check_report_sql(
    *(
        _key(f"dim_{name}", f"{name}_{suffix}")
        for name in _DIMENSIONS
        for suffix in ("key", "id")
    ),
    _key("dim_region", "region"),
    _key("dim_segment", "segment"),
    _key("fact_sales", "sale_id"),
    _accepted_values("dim_region", "region", _REGIONS),
    _accepted_values("dim_segment", "segment", _SEGMENTS),
    _accepted_values("dim_vehicle", "segment", _SEGMENTS),
    _accepted_values(
        "fact_sales", "discount_class", "('discount', 'none', 'surcharge')"
    ),
    *(_not_null("fact_sales", f"{name}_id") for name in _SALE_PARENTS),
    *(
        _foreign_key("fact_sales", f"{name}_id", f"dim_{name}")
        for name in (*_SALE_PARENTS, "region", "segment")
    ),
    _positive_amount("fact_sales", "amount_paid"),
    _rows("fact_sales", "discount_rate", "range", "NOT BETWEEN -1 AND 1"),
)

CHECKS_MARTS = _check_report_sql(
    *(_unique_combination(mart, columns) for mart, columns in _GRAINS.items()),
    *(
        _not_null(mart, "month", "revenue", columns[0])
        for mart, columns in _GRAINS.items()
    ),
    _key("mart_monthly_summary", "month"),
    _not_null("mart_monthly_summary", "revenue"),
    _rows(
        "mart_sales_by_dealership", "revenue_share", "range", "NOT BETWEEN 0 AND 1.0001"
    ),
    _rows("mart_sales_by_region", "revenue_share", "range", "NOT BETWEEN 0 AND 1.0001"),
    _rows("mart_discount_by_seller", "discount_rate", "range", "NOT BETWEEN -1 AND 1"),
)

CHECKS_AUDITS = f"""
SELECT audit, if(audit LIKE 'audit_orphan%', 'error', 'warn') AS severity, failures,
    CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM ({union_all_sql(f"SELECT '{name}' AS audit, count(*) AS failures FROM ({sql})" for name, sql in AUDITS.items())})"""

WARNING_GATE = f"""
SELECT concat_ws('.', table_name, column_name, rule) AS check_name, failures, true AS blocks
FROM ({CHECKS_BRONZE}) WHERE status = 'warn'
UNION ALL
SELECT audit, failures, false FROM ({CHECKS_AUDITS}) WHERE status = 'warn'"""

CHECK_SALE_ROWS = union_all_sql(
    f"SELECT sale_id, '{column}' AS column_name, '{rule}' AS rule FROM silver_sales WHERE {column} {condition}"
    for column, rule, condition in (
        *((f"{name}_id", "not_null", "IS NULL") for name in _SALE_PARENTS),
        ("amount_paid", "not_null", "IS NULL"),
        ("sold_at", "not_null", "IS NULL"),
        ("amount_paid", "positive", "<= 0"),
        ("updated_at", "not_before", "< created_at"),
        ("sold_at", "not_far_future", f"> {_TOMORROW}"),
    )
)

CHECK_UNIQUE_IDS = union_all_sql(
    f"""SELECT '{entity.source}' AS table_name, {entity.key} AS id, count({entity.key}) AS row_count
    FROM {entity.source} GROUP BY id HAVING row_count > 1"""
    for entity in ENTITIES
)

CHECK_UNIQUE_COMBINATION = """
SELECT vehicle_id, dealership_id, customer_id, sold_at, count(*) AS sales_count
FROM silver_sales GROUP BY ALL HAVING sales_count > 1"""

CHECK_ACCEPTED_VALUES = """
SELECT column_name, value, count(*) AS row_count
FROM (
    SELECT 'vehicle_type' AS column_name, vehicle_type AS value
    FROM silver_vehicles ANTI JOIN type_synonyms ON source_type = vehicle_type
    UNION ALL
    SELECT 'state_code', state_code FROM silver_states ANTI JOIN state_regions USING (state_code)
)
WHERE value IS NOT NULL GROUP BY ALL"""

CHECK_RELATIONSHIPS = union_all_sql(
    f"""SELECT '{child.source}' AS table_name, {child.key} AS id, '{parent.key}' AS column_name,
        {parent.key} AS missing_id
    FROM {child.silver} ANTI JOIN {parent.source} USING ({parent.key}) WHERE missing_id IS NOT NULL"""
    for child, parent in _RELATIONSHIPS
)

CHECK_DISCOUNT_RANGE = """
SELECT 'inclusive' AS bounds, sale_id, discount_rate FROM fact_sales WHERE abs(discount_rate) > 1
UNION ALL
SELECT 'exclusive', sale_id, discount_rate FROM fact_sales WHERE abs(discount_rate) >= 1"""

SOURCE_FRESHNESS = union_all_sql(
    f"""SELECT '{entity.source}' AS table_name, max(arrived_at) AS last_arrival,
        (DATE '{BUSINESS_DAY}' - last_arrival::DATE)::INT AS silent_days,
        max({MODIFIED_AT}) FILTER ({entity.key} IS NOT NULL) AS high_water_mark,
        count({entity.key}) FILTER ({MODIFIED_AT} >= {_TOMORROW}) AS future_rows
    FROM {entity.source}""" for entity in ENTITIES
)

LOOKBACK_COVERAGE = union_all_sql(f"""WITH versions AS (
        SELECT arrived_at::DATE AS arrived_on, {MODIFIED_AT} AS modified_at,
            row_number() OVER (PARTITION BY {", ".join(entity.columns)} ORDER BY arrived_at) AS delivery
        FROM {entity.source} WHERE {entity.key} IS NOT NULL
    )
    SELECT '{entity.source}' AS table_name, lookback_minutes,
        count(*) FILTER (modified_at < mark - to_minutes(lookback_minutes) AND delivery = 1) AS lost_versions,
        count(*) FILTER (modified_at < mark - to_minutes(lookback_minutes) AND delivery > 1) AS skipped_resends,
        count(*) AS row_count
    FROM (
        SELECT modified_at, delivery, unnest({list(LOOKBACK_OPTIONS_MINUTES)}) AS lookback_minutes,
            (SELECT coalesce(max(e.modified_at), {MIN_TIMESTAMP}) FROM versions e WHERE e.arrived_on < v.arrived_on) AS mark
        FROM versions v
    ) GROUP BY ALL""" for entity in ENTITIES)
