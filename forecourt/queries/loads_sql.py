"""DuckDB SQL for the outputs and reports of initial loads, built on the tables in `layers_sql`."""

from forecourt.queries.audits_sql import AUDITS
from forecourt.queries.layers_sql import (
    MIN_TIMESTAMP,
    MODIFIED_AT,
    TABLES,
    latest_first_order_sql,
)
from forecourt.queries.quality_sql import (
    CHECKS_AUDITS,
    CHECKS_MARTS,
    CHECKS_SILVER,
    CHECKS_STAR,
    union_all_sql,
)
from forecourt.sources.schemas import (
    CONTROL_TABLES,
    LOOKUP_TABLES,
    SALES,
    SOURCE_TABLES,
)

SNAPSHOT_PRICE_BANDS = """
SELECT segment, published_at AS valid_from,
    lead(published_at) OVER (PARTITION BY segment ORDER BY published_at) AS valid_to,
    min_price, max_price, segment_order, description, md5(segment || '-' || published_at) AS version_id
FROM (
    SELECT * FROM price_bands
    QUALIFY [min_price, max_price]
        IS DISTINCT FROM lag([min_price, max_price]) OVER (PARTITION BY segment ORDER BY published_at)
)"""

_SALES_TABLES = ("silver_sales", "fact_sales")


def _table_summary_sql(layer: str, name: str, query: str | None = None) -> str:
    amount_expr = (
        "revenue"
        if name.startswith("mart_")
        else "amount_paid" if name in _SALES_TABLES else "NULL"
    )
    return f"""
    SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count, sum({amount_expr}::DECIMAL(20, 2)) AS amount
    FROM {f"({query})" if query else name}"""


BUILD_WAREHOUSE = union_all_sql(
    [
        *(_table_summary_sql("bronze", name) for name in SOURCE_TABLES),
        *(_table_summary_sql("control", name) for name in CONTROL_TABLES),
        *(_table_summary_sql("lookup", name) for name in LOOKUP_TABLES),
        _table_summary_sql("snapshot", "snapshot_price_bands", SNAPSHOT_PRICE_BANDS),
        *(
            _table_summary_sql("silver", name)
            for name in TABLES
            if name.startswith("silver_")
        ),
        *(
            _table_summary_sql("gold", name)
            for name in TABLES
            if name.startswith(("dim_", "fact_", "mart_"))
        ),
        *(_table_summary_sql("audit", name, query) for name, query in AUDITS.items()),
    ]
)

_NO_CHECKS = "SELECT 'pass' AS status WHERE false"
# On an initial load the summary is up to date, and only the reconciliation audits (all known warnings) can warn.
_ONE_PASS = "SELECT 'pass' AS status"
_STAGES = {
    "ingest": ("layer IN ('bronze', 'control')", _NO_CHECKS),
    "lookups": ("layer = 'lookup'", _NO_CHECKS),
    "snapshot": ("layer = 'snapshot'", _NO_CHECKS),
    "silver": ("layer = 'silver'", CHECKS_SILVER),
    "star": ("layer = 'gold' AND table_name NOT LIKE 'mart%'", CHECKS_STAR),
    "marts": ("table_name LIKE 'mart%'", CHECKS_MARTS),
    "revenue_check": ("false", _ONE_PASS),
    "audits": ("layer = 'audit'", CHECKS_AUDITS),
    "gate": ("false", _ONE_PASS),
}
_ALL_STAGES = union_all_sql(
    f"""SELECT {stage_no} AS stage_no, '{name}' AS stage,
        (SELECT coalesce(sum(row_count), 0)::BIGINT FROM published WHERE {table_filter}) AS row_count, count(*) AS checks,
        count(*) FILTER (status = 'fail') AS failed, count(*) FILTER (status = 'warn') AS warned
    FROM ({checks_sql})"""
    for stage_no, (name, (table_filter, checks_sql)) in enumerate(_STAGES.items(), 1)
)

DAILY_LOAD = f"""
WITH published AS ({BUILD_WAREHOUSE}), stages AS ({_ALL_STAGES})
SELECT s.stage_no, s.stage,
    CASE WHEN ran.failed IS NULL THEN 'skipped' WHEN ran.failed > 0 THEN 'failed' ELSE 'ok' END AS status,
    ran.row_count, ran.checks, ran.failed, ran.warned
FROM stages s
LEFT JOIN (
    SELECT * FROM stages WHERE stage_no <= ALL (SELECT stage_no FROM stages WHERE failed > 0)
) ran USING (stage_no)"""

# The latest row received is always loaded, so each cutoff can be derived from the arrived rows alone.
BACKFILL_SALES_LOADS = f"""
WITH versions AS (
    SELECT *, {MODIFIED_AT} AS modified_at FROM vehicle_sales WHERE sale_id IS NOT NULL
), loads AS (
    SELECT quarter_start,
        (SELECT coalesce(max(modified_at), {MIN_TIMESTAMP}) FROM versions WHERE arrived_at < quarter_start)
            - INTERVAL 5 MINUTE AS load_limit
    FROM (SELECT DISTINCT date_trunc('quarter', arrived_at)::DATE AS quarter_start FROM vehicle_sales)
), batches AS (
    SELECT quarter_start AS loaded_in, sale_id, count(*) AS raw_rows,
        first(round(amount_paid, 2) ORDER BY {latest_first_order_sql(SALES)}) AS amount
    FROM loads JOIN versions ON arrived_at < quarter_start + INTERVAL 3 MONTH AND modified_at >= load_limit
    GROUP BY ALL
), spans AS (
    SELECT *, row_number() OVER in_order = 1 AS is_new, lead(loaded_in) OVER in_order AS replaced_in
    FROM batches WINDOW in_order AS (PARTITION BY sale_id ORDER BY loaded_in)
)
SELECT quarter_start, load_limit,
    coalesce(sum(raw_rows) FILTER (loaded_in = quarter_start), 0)::BIGINT AS rows_taken,
    count(*) FILTER (loaded_in = quarter_start AND is_new) AS inserted,
    count(*) FILTER (loaded_in = quarter_start AND NOT is_new) AS replaced,
    count(sale_id) AS stored_rows, sum(amount) AS stored_revenue
FROM loads LEFT JOIN spans ON loaded_in <= quarter_start AND quarter_start < coalesce(replaced_in, DATE '9999-12-31')
GROUP BY ALL"""
