"""Analytical queries for sales management, implemented in `forecourt.analytics`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.analytics import discounts, forecast, pricing, revenue
from forecourt.analytics.discount_model import DiscountModel
from forecourt.functions.times import timestamp_ntz_lit
from forecourt.models import marts
from forecourt.queries.defaults import (
    FIRST_FORECAST_MONTH,
    FIRST_SCORED_DAY,
    derive_tables,
    priced_sales,
)
from forecourt.storage.scratch import materialize


def top_sellers_latest_month(
    spark: SparkSession, source_dir: str, *, k: int = 3
) -> DataFrame:
    """Return the top ``k`` sellers by revenue in the latest month."""
    tables = derive_tables(spark, source_dir)
    return revenue.top_sellers(
        tables["silver_sales"], tables["dim_seller"], tables["dim_dealership"], k
    )


def seller_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily sales and month-to-date revenue for each seller."""
    tables = derive_tables(spark, source_dir)
    return revenue.seller_daily_sales(tables["silver_sales"], tables["silver_sellers"])


def segment_contributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each price segment's contribution to the month-over-month change in revenue."""
    return revenue.segment_contributions(priced_sales(spark, source_dir))


def weakest_region_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the regions with the lowest revenue and the lowest growth in each month."""
    return revenue.weakest_regions(_region_revenue(spark, source_dir))


def approx_region_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate distinct counts of active customers and sellers per region: monthly, yearly and overall."""
    tables = derive_tables(spark, source_dir)
    return revenue.approx_region_reach(tables["silver_sales"], tables["dim_dealership"])


def region_revenue_forecast(
    spark: SparkSession,
    source_dir: str,
    *,
    first_month: date = FIRST_FORECAST_MONTH,
    months: int = 6
) -> DataFrame:
    """Forecast each region's revenue from trend and seasonality, and return it alongside the actuals."""
    return forecast.forecast_region_revenue(
        _region_revenue(spark, source_dir), first_month, months
    )


def discount_by_dealership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each dealership's discount rate with the network-wide rate, by month and segment."""
    tables = derive_tables(spark, source_dir).without_geography()
    return discounts.discount_rates_by_dealership(
        tables["fact_sales"], tables["silver_dealerships"]
    )


def discount_outlier_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sellers whose discount rates are high outliers among peers in the same year and segment."""
    return discounts.find_outlier_sellers(priced_sales(spark, source_dir))


def approx_discount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of the discount rate by month and segment."""
    return discounts.approx_percentiles(priced_sales(spark, source_dir))


def expected_discount_model(
    spark: SparkSession, source_dir: str, *, since: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the discount rate of each sale on or after ``since``, using a model trained on earlier sales."""
    sales = discounts.filter_plausible_sales(priced_sales(spark, source_dir))
    sales = materialize(sales.select("sale_id", "discount_rate", *DiscountModel.INPUTS))
    in_scoring_period = F.col("sold_at") >= timestamp_ntz_lit(since)
    model = DiscountModel.fit(sales.where(~in_scoring_period))
    return model.predict(sales.where(in_scoring_period)).select(
        "sale_id", "discount_rate", "expected_rate"
    )


def sales_priced_at_sale_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sale with its point-in-time list price, segment and discount."""
    tables = derive_tables(spark, source_dir)
    return pricing.add_point_in_time_prices(
        tables["silver_sales"],
        tables["dim_vehicle"],
        tables["vehicles"],
        tables["price_bands"],
    )


def band_edition_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return vehicle counts, sales counts and revenue by old and new segment for each price band revision."""
    tables = derive_tables(spark, source_dir)
    return pricing.band_revision_impact(
        tables["silver_vehicles"], tables["silver_sales"], tables["price_bands"]
    )


def _region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = derive_tables(spark, source_dir)
    return marts.region_revenue(tables["silver_sales"], tables["dim_dealership"])
