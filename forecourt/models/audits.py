"""Audit views that return one row per discrepancy. An audit passes when its view is empty.

A view created from a DataFrame would be pinned to the files that existed at creation time. Each audit is therefore
a Spark SQL query over relations (table names or parenthesized subqueries) and reflects their current data when read.
"""

from collections.abc import Callable, Iterable, Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import AMOUNT_TYPE, TOTAL_TYPE, money_sum
from forecourt.functions.times import MIN_TIMESTAMP
from forecourt.operators.reconcile import (
    reconcile_by_key_sql,
    reconcile_by_key,
    reconcile_totals_sql,
)
from forecourt.sources.schemas import Entity

# Controls that no source system provides, mapped to (source control table, SQL template).
DERIVED_CONTROLS = {
    "dealership_customers": (
        "customer_totals",
        "(SELECT DISTINCT dealership || '|' || customer FROM {} WHERE dealership IS NOT NULL AND customer IS NOT NULL)",
    ),
}


def orphan_sales(sales: str, parents: str, key: str) -> str:
    """Build SQL for sales whose foreign ``key`` is null or unmatched. Unlike a relationship check, nulls fail."""
    # As in `operators.joins`, a computed key stops Spark reusing the parents' partitioning, so skew can be split.
    return f"""
    SELECT sale_id, {key}, sold_at
    FROM {sales} s ANTI JOIN {parents} p ON s.{key} = greatest(p.{key}, p.{key})"""


def customer_counts(customers: str, customer_totals: str) -> str:
    """Build SQL that reconciles the customer count with billing's row count and distinct (dealership, name) count."""
    controls = control_relations(
        ["customer_totals", "dealership_customers"], lambda _: customer_totals
    )
    return f"""
    SELECT compared, warehouse_count, control_count, count_difference AS difference
    FROM ({reconcile_totals_sql(customers, controls, None, Decimal(0))})"""


def sales_totals(sales: str, purchase_list: str, tolerance: Decimal) -> str:
    """Build SQL that reconciles the sales count and total amount with the purchase list."""
    return f"""
    SELECT compared, warehouse_count, control_count, warehouse_total, control_total, total_difference AS difference
    FROM ({reconcile_totals_sql(sales, {"purchase_list": purchase_list}, "amount_paid", tolerance)})"""


def all_control_mismatches(
    customers: str,
    customer_controls: Mapping[str, str],
    sales: str,
    sales_controls: Mapping[str, str],
    tolerance: Decimal,
) -> str:
    """Build SQL that lists every control that does not match the customer count, sales count or sales total."""
    return f"""
    SELECT subject, compared, warehouse_count, control_count, count_difference,
        warehouse_total, control_total, total_difference
    FROM (
        SELECT 'customers' AS subject, * FROM ({reconcile_totals_sql(customers, customer_controls, None, tolerance)})
        UNION ALL
        SELECT 'sales', * FROM ({reconcile_totals_sql(sales, sales_controls, "amount_paid", tolerance)})
    )"""


def customer_spend(sales: str, customer_totals: str, tolerance: Decimal) -> str:
    """Build SQL that reconciles each customer's spend with the billing total, treating missing values as zero."""
    actual = f"(SELECT customer_id, CAST(sum(amount_paid) AS {TOTAL_TYPE}) AS actual_total FROM {sales} GROUP BY ALL)"
    reported = f"(SELECT customer_id, total AS reported_total FROM {customer_totals})"
    return reconcile_by_key_sql(
        actual,
        reported,
        "customer_id",
        ("actual_total", "reported_total"),
        tolerance,
        "zero",
    )


def vehicle_max_price(
    vehicles: str, sales: str, purchase_list: str, tolerance: Decimal
) -> str:
    """Build SQL that reconciles the maximum paid per vehicle name with the purchase list, flagging missing names."""
    actual = f"""(
        SELECT vehicle, max(highest) AS actual_max
        FROM {vehicles}
        LEFT JOIN (SELECT vehicle_id, max(amount_paid) AS highest FROM {sales} GROUP BY ALL) USING (vehicle_id)
        GROUP BY ALL)"""
    reported = f"(SELECT vehicle, max(amount_paid) AS reported_max FROM {purchase_list} GROUP BY ALL)"
    return reconcile_by_key_sql(
        actual, reported, "vehicle", ("actual_max", "reported_max"), tolerance, "flag"
    )


def monthly_revenue(
    fact: DataFrame, monthly_summary: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Return the months whose revenue differs between the fact table and the published summary."""
    actual_df = fact.groupBy("month").agg(
        money_sum("amount_paid").alias("fact_revenue")
    )
    published_df = monthly_summary.select(
        "month", F.col("revenue").alias("mart_revenue")
    )
    return reconcile_by_key(
        actual_df, published_df, "month", tolerance, missing="ignore"
    ).drop("difference")


def control_table(control: str) -> str:
    """Return a control's table name, or its source table name if the control is derived."""
    return DERIVED_CONTROLS.get(control, (control,))[0]


def control_relations(
    controls: Iterable[str], resolve_relation: Callable[[str], str]
) -> dict[str, str]:
    """Map each control name to its SQL relation, looking up control tables with ``resolve_relation``."""
    definitions = {name: DERIVED_CONTROLS.get(name, (name, "{}")) for name in controls}
    return {
        name: template.format(resolve_relation(table))
        for name, (table, template) in definitions.items()
    }


def audited_columns(entity: Entity, raw_relation: str) -> str:
    """Build a subquery that derives an entity's audited silver columns from raw data, for use without a warehouse."""
    min_ts = f"TIMESTAMP_NTZ '{MIN_TIMESTAMP}'"
    latest_first_key = f"{min_ts} - greatest(coalesce(created_at, {min_ts}), coalesce(updated_at, {min_ts}))"
    sort_keys = ", ".join(
        [latest_first_key, *(f"{name} IS NULL, {name}" for name in entity.columns[1:])]
    )
    cleaning_exprs = {
        **{
            name: f"version.{name}"
            for name in ("sold_at", *(parent.key for parent in entity.parents))
        },
        "amount_paid": f"CAST(version.amount_paid AS {AMOUNT_TYPE})",
        "vehicle": r"nullif(trim(regexp_replace(version.vehicle, r'\s+', ' ')), '')",
    }
    columns = [
        entity.key,
        *(
            f"{cleaning_exprs[name]} AS {name}"
            for name in entity.fields
            if name in cleaning_exprs
        ),
    ]
    return f"""(
    SELECT {", ".join(columns)} FROM (
        SELECT {entity.key}, min(struct({sort_keys})) AS version FROM {raw_relation} WHERE {entity.key} IS NOT NULL GROUP BY ALL
    ))"""
