"""Drill-downs for diagnosing reconciliation failures by month, sale and customer."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import exceeds_tolerance, to_money
from forecourt.functions.text import normalize_upper
from forecourt.functions.times import month_key
from forecourt.operators.components import connected_components, edges_by_shared_value
from forecourt.operators.reconcile import reconcile_totals, compare_totals
from forecourt.operators.versions import drop_null_keys
from forecourt.settings import DEFAULTS
from forecourt.storage.scratch import materialize


def sales_by_month(
    sales: DataFrame, purchase_list: DataFrame, tolerance: Decimal = DEFAULTS.tolerance
) -> DataFrame:
    """Return the months whose sales count or total amount does not match the purchase list."""
    purchases = purchase_list.withColumn("month", month_key("sold_on"))
    mismatches = reconcile_totals(
        sales, {"purchase_list": purchases}, "amount_paid", tolerance, by=["month"]
    )
    return mismatches.drop("compared", "count_difference").withColumnRenamed(
        "total_difference", "difference"
    )


def sales_by_id(
    sales: DataFrame, purchase_list: DataFrame, tolerance: Decimal = DEFAULTS.tolerance
) -> DataFrame:
    """Return sales that are missing from either side, duplicated in the purchase list or mismatched on amount."""
    problem = (
        F.when(F.col("control_count") == 0, "not_in_control")
        .when(F.col("warehouse_count") == 0, "not_in_warehouse")
        .when(F.col("control_count") > 1, "repeated")
        .when(
            exceeds_tolerance(
                "warehouse_total", "control_total", tolerance, null_as_zero=True
            ),
            "amount",
        )
    )
    comparison = compare_totals(sales, purchase_list, "amount_paid", by=["sale_id"])
    return comparison.where(F.isnotnull("sale_id") & problem.isNotNull()).select(
        "sale_id",
        problem.alias("problem"),
        to_money("warehouse_total").alias("amount_paid"),
        F.col("control_count").alias("control_rows"),
        F.col("control_total").alias("control_amount"),
    )


def resolve_customer_identities(raw_customers: DataFrame) -> DataFrame:
    """Group customer ids that likely belong to the same buyer, using the smallest id as the group id.

    Two ids match if any of their versions share the name and either the address or the
    dealership. Matching is transitive, so a buyer is tracked across address and name changes.
    """
    versions = materialize(
        drop_null_keys(raw_customers, ["customer_id"]).select(
            "customer_id",
            normalize_upper("customer").alias("name"),
            normalize_upper("address").alias("address"),
            "dealership_id",
        )
    )
    address_edges, dealership_edges = (
        edges_by_shared_value(versions, "customer_id", ["name", column])
        for column in ("address", "dealership_id")
    )
    components = connected_components(
        address_edges.union(dealership_edges)
    ).withColumnRenamed("node", "customer_id")
    customer_ids = versions.select("customer_id").distinct()
    return customer_ids.join(components, "customer_id", "left").select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
