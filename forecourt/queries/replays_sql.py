"""DuckDB SQL for the warehouse state after successive loads, built on the tables in `layers_sql`."""

from datetime import datetime

from forecourt.queries.defaults import (
    BUSINESS_DAY,
    EARLIER_LOAD,
    RECENT_LOAD,
    SNAPSHOT_TIMES,
)
from forecourt.queries.layers_sql import (
    MIN_TIMESTAMP,
    TABLES,
    as_of,
    latest_first_order_sql,
    with_ctes,
)
from forecourt.queries.loads_sql import BUILD_WAREHOUSE
from forecourt.queries.quality_sql import (
    CHECK_RELATIONSHIPS,
    CHECK_SALE_ROWS,
    CHECKS_BRONZE,
    union_all_sql,
)
from forecourt.sources.schemas import CONTROL_TABLES, ENTITIES, SALES, SOURCE_TABLES

INCREMENTAL_CUTOFF = f"(SELECT coalesce(max(modified_at), {MIN_TIMESTAMP}) - INTERVAL 5 MINUTE FROM first_load)"


def incremental_load_sql(
    table: str, key: str, batch_filter: str = "true", first: datetime = EARLIER_LOAD
) -> str:
    """Build SQL for a table after an initial load and an incremental upsert limited by ``batch_filter``."""
    return f"""
WITH first_load AS ({as_of(f"SELECT * FROM {table}", first)}),
    batch AS (SELECT * FROM ({TABLES[table]}) WHERE modified_at >= {INCREMENTAL_CUTOFF} AND {batch_filter})
SELECT * FROM first_load ANTI JOIN batch USING ({key}) UNION ALL SELECT * FROM batch"""


INGEST_BRONZE = union_all_sql(
    f"""SELECT '{"control" if name in CONTROL_TABLES else "bronze"}' AS layer, '{name}' AS table_name,
        count(*) AS row_count,
        (SELECT string_agg(column_name, ',') || ',_loaded_at' FROM (DESCRIBE {name})) AS column_names,
        coalesce(sum(list_sum(nulls)), 0)::BIGINT AS null_cells
    FROM (SELECT list_value(*COLUMNS(*)) AS nulls FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM {name}))"""
    for name in (*SOURCE_TABLES, *CONTROL_TABLES)
)

_FAILURE_RATES = f"""
SELECT concat_ws('.', table_name, column_name, rule) AS check_name, failures, failures / nullif(size, 0) AS rate, status
FROM ({CHECKS_BRONZE})
JOIN ({union_all_sql(f"SELECT '{name}' AS table_name, count(*) AS size FROM {name}" for name in SOURCE_TABLES)})
    USING (table_name)"""

CHECK_REGRESSIONS = f"""
SELECT check_name, a.failures AS earlier_failures, b.failures, a.rate AS earlier_rate, b.rate, b.status
FROM ({as_of(_FAILURE_RATES, EARLIER_LOAD)}) a JOIN ({_FAILURE_RATES}) b USING (check_name)
WHERE b.rate > coalesce(a.rate, 0)"""

INCREMENTAL_SILVER_SALES = incremental_load_sql("silver_sales", "sale_id")

INCREMENTAL_FACT_SALES = incremental_load_sql("fact_sales", "sale_id")

_REPORTED_COLUMNS = ("amount_paid", "list_price", "segment", "region", "month")

FACT_FULL_REFRESH = f"""
SELECT n.sale_id, if(o.sale_id IS NULL, 'added', 'restated') AS change,
    {", ".join(f"o.{name} AS old_{name}, n.{name} AS new_{name}" for name in _REPORTED_COLUMNS)}
FROM fact_sales n LEFT JOIN ({INCREMENTAL_FACT_SALES}) o ON o.sale_id = n.sale_id
WHERE o.sale_id IS NULL OR {" OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in _REPORTED_COLUMNS)}"""

WATERMARK_MISSED_ROWS = union_all_sql(
    f"""WITH first_load AS ({as_of(f"SELECT * FROM {entity.silver}", EARLIER_LOAD)})
    SELECT * FROM (
        SELECT '{entity.source}' AS table_name, {entity.key} AS id,
            if(f.modified_at IS NULL, 'missing', 'stale') AS problem,
            f.modified_at AS stored_modified_at, s.modified_at AS source_modified_at, {INCREMENTAL_CUTOFF} AS load_limit
        FROM {entity.silver} s LEFT JOIN first_load f USING ({entity.key})
    ) WHERE source_modified_at < load_limit AND stored_modified_at IS DISTINCT FROM source_modified_at"""
    for entity in ENTITIES
)


def _table_sql_after_two_runs(first: datetime) -> dict[str, str]:
    merge_keys = {entity.silver: entity.key for entity in ENTITIES} | {
        "fact_sales": "sale_id"
    }
    return TABLES | {
        name: incremental_load_sql(name, key, first=first)
        for name, key in merge_keys.items()
    }


TABLES_AFTER_SECOND_RUN = _table_sql_after_two_runs(EARLIER_LOAD)

WAREHOUSE_SECOND_RUN = with_ctes(
    "SELECT * FROM mart_sales_by_seller", TABLES_AFTER_SECOND_RUN
)

_ALL_MARTS = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS mart, * FROM {name}"
    for name in TABLES
    if name.startswith("mart_")
)

INCREMENTAL_MARTS = f"""
WITH old AS ({as_of(_ALL_MARTS, RECENT_LOAD)}), new AS ({with_ctes(_ALL_MARTS, _table_sql_after_two_runs(RECENT_LOAD))})
SELECT *, EXISTS (
    FROM ((FROM old EXCEPT FROM new) UNION ALL (FROM new EXCEPT FROM old)) changed
    WHERE changed.mart = new.mart AND changed.month IS NOT DISTINCT FROM new.month
) AS rewritten
FROM new"""

REBUILD_AFTER_SCHEMA_CHANGE = with_ctes(
    f"""SELECT * FROM fact_sales JOIN (
        SELECT sale_id, first(arrived_at ORDER BY {latest_first_order_sql(SALES)}, arrived_at) AS arrived_at
        FROM vehicle_sales GROUP BY ALL
    ) USING (sale_id)""",
    TABLES_AFTER_SECOND_RUN
    | {name: TABLES[name] for name in ("silver_sales", "fact_sales")},
)

_GOLD_AND_AUDIT_SUMMARY = (
    f"SELECT * FROM ({BUILD_WAREHOUSE}) WHERE layer IN ('gold', 'audit')"
)

QUERY_WAREHOUSE_BY_NAME = f"""
SELECT 1 AS run_no, * FROM ({as_of(_GOLD_AND_AUDIT_SUMMARY, EARLIER_LOAD)})
UNION ALL
SELECT 2, * FROM ({with_ctes(_GOLD_AND_AUDIT_SUMMARY, TABLES_AFTER_SECOND_RUN)})"""

_FAILURE_REASONS = f"""
SELECT sale_id, string_agg(column_name || '.' || rule, ',' ORDER BY column_name, rule) AS reasons
FROM (
    ({CHECK_SALE_ROWS})
    UNION ALL SELECT id, column_name, 'relationships' FROM ({CHECK_RELATIONSHIPS}) WHERE table_name = 'vehicle_sales'
    UNION ALL SELECT sale_id, 'discount_rate', 'range' FROM fact_sales WHERE abs(discount_rate) > 1
) GROUP BY ALL"""

QUARANTINE_BAD_SALES = f"""
SELECT sale_id, if(b.reasons IS NULL, 'released', 'held') AS status, a.reasons AS first_reasons, b.reasons,
    month, amount_paid
FROM ({as_of(_FAILURE_REASONS, EARLIER_LOAD)}) a FULL JOIN ({_FAILURE_REASONS}) b USING (sale_id) JOIN silver_sales USING (sale_id)"""

_VALIDATED_SALES = f"sale_id, amount_paid, reasons FROM silver_sales LEFT JOIN ({_FAILURE_REASONS}) USING (sale_id)"

_VALIDATED_SALES_BY_DAY = union_all_sql(
    [
        *(
            as_of(f"SELECT DATE '{ts.date()}' AS day, {_VALIDATED_SALES}", ts)
            for ts in (EARLIER_LOAD, RECENT_LOAD)
        ),
        f"SELECT DATE '{BUSINESS_DAY}', {_VALIDATED_SALES}",
    ]
)

QUARANTINE_AGEING = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (reasons IS NULL) OVER (PARTITION BY sale_id ORDER BY day DESC) AS hold
    FROM ({_VALIDATED_SALES_BY_DAY})
), holds AS (
    SELECT if(bool_or(reasons IS NULL), 'released', 'held') AS status, max(day) - min(day) AS days,
        coalesce(last(reasons ORDER BY day), first(reasons ORDER BY day)) AS listed,
        last(amount_paid ORDER BY day) AS amount
    FROM numbered GROUP BY sale_id, hold
)
SELECT reason, status,
    CASE WHEN days >= 90 THEN 90 WHEN days >= 30 THEN 30 WHEN days >= 7 THEN 7 ELSE 0 END AS min_days,
    count(*) AS sales_count, sum(amount) AS revenue, avg(days) AS avg_days, max(days) AS max_days
FROM (SELECT *, unnest(string_split(listed, ',')) AS reason FROM holds) GROUP BY ALL"""

_NOT_REFRESHED = ("silver_states", "silver_cities", "silver_dealerships", "dim_vehicle")

REFRESH_SALES_AND_DEPENDANTS = with_ctes(
    "SELECT * FROM mart_product_mix",
    {
        **TABLES_AFTER_SECOND_RUN,
        **{
            name: as_of(f"SELECT * FROM {name}", EARLIER_LOAD)
            for name in _NOT_REFRESHED
        },
    },
)

_CUSTOMER_SNAPSHOTS = union_all_sql(
    [
        *(
            as_of(f"SELECT *, TIMESTAMP '{ts}' AS valid_from FROM silver_customers", ts)
            for ts in SNAPSHOT_TIMES[:-1]
        ),
        f"SELECT *, TIMESTAMP '{SNAPSHOT_TIMES[-1]}' FROM silver_customers",
    ]
)

SNAPSHOT_CUSTOMERS = f"""
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    customer, address, dealership_id
FROM (
    SELECT * FROM ({_CUSTOMER_SNAPSHOTS})
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY row_number() OVER in_order = 1
        OR address IS DISTINCT FROM lag(address) OVER in_order
        OR dealership_id IS DISTINCT FROM lag(dealership_id) OVER in_order
)"""
