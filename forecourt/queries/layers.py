"""Queries that build individual silver and gold tables.

Each query computes one table from the extracts, writes it with run metadata as a regular load would, and
returns the stored rows without the metadata columns. The transformations are in `forecourt.models`.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.frames import TableProvider
from forecourt.functions.keys import surrogate_key
from forecourt.plans.run import RunContext, drop_run_metadata
from forecourt.plans.warehouse import Warehouse
from forecourt.queries.defaults import derive_tables, priced_sales


def silver_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest cleaned record for each state, with its region."""
    return _publish(spark, "silver_states", derive_tables(spark, source_dir))


def silver_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest cleaned record for each city."""
    return _publish(spark, "silver_cities", derive_tables(spark, source_dir))


def silver_dealerships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest cleaned record for each dealership."""
    return _publish(spark, "silver_dealerships", derive_tables(spark, source_dir))


def silver_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest cleaned record for each seller."""
    return _publish(spark, "silver_sellers", derive_tables(spark, source_dir))


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest record for each customer, with a cleaned name and address."""
    return _publish(spark, "silver_customers", derive_tables(spark, source_dir))


def silver_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest name, body type and list price for each vehicle in the catalogue."""
    return _publish(spark, "silver_vehicles", derive_tables(spark, source_dir))


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest record for each sale, with its month and the amount rounded to cents."""
    return _publish(spark, "silver_sales", derive_tables(spark, source_dir))


def dim_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the state dimension, with regions."""
    return _publish(spark, "dim_state", derive_tables(spark, source_dir))


def dim_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the city dimension, with state and region."""
    return _publish(spark, "dim_city", derive_tables(spark, source_dir))


def dim_dealership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the dealership dimension, with city, state and region."""
    return _publish(spark, "dim_dealership", derive_tables(spark, source_dir))


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension, with each account's dealership."""
    return _publish(spark, "dim_customer", derive_tables(spark, source_dir))


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the seller dimension, with each seller's home dealership."""
    return _publish(spark, "dim_seller", derive_tables(spark, source_dir))


def dim_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the vehicle dimension, with standard type, category and price segment."""
    return _publish(spark, "dim_vehicle", derive_tables(spark, source_dir))


def dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the region dimension from the state lookup table."""
    return _publish(spark, "dim_region", derive_tables(spark, source_dir))


def dim_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the segment dimension from the current price bands."""
    return _publish(spark, "dim_segment", derive_tables(spark, source_dir))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales fact table, with each sale's geography, list price, discount and segment."""
    return _publish(spark, "fact_sales", derive_tables(spark, source_dir))


def mart_sales_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly sales, distinct customer count, rank and growth by seller."""
    return _publish(
        spark, "mart_sales_by_seller", _with_materialized_sales(spark, source_dir)
    )


def mart_sales_by_dealership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly sales, distinct customer and seller counts, revenue share, rank and growth by dealership."""
    return _publish(
        spark, "mart_sales_by_dealership", _with_materialized_sales(spark, source_dir)
    )


def mart_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly sales, dealership, seller and customer counts, revenue share, rank and growth by region."""
    return _publish(
        spark, "mart_sales_by_region", _with_materialized_sales(spark, source_dir)
    )


def mart_discount_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly discounts by seller and segment, ranked by weighted discount rate."""
    return _publish(
        spark,
        "mart_discount_by_seller",
        derive_tables(spark, source_dir).without_geography(),
    )


def mart_product_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly sales and revenue share by price segment and body type."""
    return _publish(
        spark, "mart_product_mix", derive_tables(spark, source_dir).without_geography()
    )


def mart_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return network-wide monthly revenue and growth, with the best-selling vehicle and the top seller."""
    return _publish(
        spark,
        "mart_monthly_summary",
        derive_tables(spark, source_dir).without_geography(),
    )


def composite_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a deterministic surrogate key per discount mart row, for tools that only support single-column joins."""
    grain = ("month", "seller_id", "segment")
    return (
        priced_sales(spark, source_dir)
        .select(*grain)
        .distinct()
        .withColumn("row_key", surrogate_key(*grain))
    )


def _with_materialized_sales(spark: SparkSession, source_dir: str) -> TableProvider:
    """Return inputs with the fact table materialized, for marts that scan it twice (sums and distinct counts)."""
    columns = (
        "month",
        "seller_id",
        "customer_id",
        "dealership_id",
        "amount_paid",
        "discount_amount",
    )
    return (
        derive_tables(spark, source_dir)
        .without_geography()
        .sharing("fact_sales", columns=columns)
    )


def _publish(spark: SparkSession, name: str, inputs: TableProvider) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    warehouse.load(name, RunContext(), inputs)
    return drop_run_metadata(warehouse[name])
