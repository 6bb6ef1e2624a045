"""The sales fact table: one row per sale, including sales with null or unmatched foreign keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import discount_measures
from forecourt.models.silver import CHANGE_TIME_COLUMNS
from forecourt.operators.joins import flatten_hierarchy, lookup_join

COLUMNS = (
    "sale_id",
    "vehicle_id",
    "seller_id",
    "customer_id",
    "dealership_id",
    "city_id",
    "state_id",
    "region_id",
    "region",
    "quantity",
    "list_price",
    "amount_paid",
    "discount_amount",
    "discount_rate",
    "discount_class",
    "segment_id",
    "segment",
    "standard_type",
    "sold_at",
    "month",
    *CHANGE_TIME_COLUMNS,
)

# The vehicle dimension columns that the fact table depends on.
VEHICLE_COLUMNS = (
    "vehicle_id",
    "list_price",
    "standard_type",
    "segment",
    "segment_order",
)


def sales(
    silver_sales: DataFrame,
    dim_vehicle: DataFrame,
    dealerships: DataFrame,
    cities: DataFrame,
    states: DataFrame,
    extra_sales_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the sales fact table with each sale's geography, list price, discount and segment.

    Price and geography are captured at load time. An incremental load updates only changed sales,
    so the rest keep their existing values until a full refresh.
    """
    return enrich_sales(silver_sales, dim_vehicle, dealerships, cities, states).select(
        *COLUMNS, *extra_sales_columns
    )


def enrich_sales(
    silver_sales: DataFrame,
    dim_vehicle: DataFrame,
    dealerships: DataFrame,
    cities: DataFrame,
    states: DataFrame,
) -> DataFrame:
    """Add the fact table's columns to cleaned sales, preserving any extra columns.

    The geography tables are joined one at a time so that Spark can broadcast each based on its file size.
    If they were pre-joined, Spark would shuffle all sales before it knew the size of the joined result.
    """
    enriched_df = flatten_hierarchy(
        add_vehicle_pricing(silver_sales, dim_vehicle),
        (dealerships, "dealership_id", ["city_id"]),
        (cities, "city_id", ["state_id"]),
        (states, "state_id", ["region", "region_order"]),
    )
    return enriched_df.withColumnRenamed("region_order", "region_id").withColumn(
        "quantity", F.lit(1)
    )


def add_vehicle_pricing(silver_sales: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Add the fact columns derived from the vehicle dimension: list price, discount, segment and type."""
    lookup_df = dim_vehicle.withColumnRenamed("segment_order", "segment_id")
    priced_df = lookup_join(
        silver_sales,
        lookup_df,
        "vehicle_id",
        ["list_price", "standard_type", "segment", "segment_id"],
    )
    return priced_df.withColumns(discount_measures("list_price", "amount_paid"))
