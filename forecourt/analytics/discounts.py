"""Discount governance: baseline rates, percentiles and outlier detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import money_ratio, money_sum
from forecourt.models.marts import weighted_discount_rate
from forecourt.operators.joins import lookup_join
from forecourt.storage.scratch import materialize

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000


def filter_plausible_sales(fact: DataFrame) -> DataFrame:
    """Keep dated sales with a plausible discount, excluding likely data entry errors in the price or amount."""
    return fact.where(
        F.isnotnull("month") & (F.col("list_price") > 0) & (F.abs("discount_rate") < 1)
    )


def discount_rates_by_dealership(fact: DataFrame, dealerships: DataFrame) -> DataFrame:
    """Return each dealership's weighted discount rate by month and segment, along with the network-wide rate."""
    dealership_rates = materialize(
        fact.groupBy("month", "dealership_id", "segment").agg(
            F.count("*").alias("sales_count"),
            money_sum("list_price").alias("list_total"),
            money_sum("discount_amount").alias("discount_total"),
            weighted_discount_rate().alias("discount_rate"),
        )
    )
    network_rates = dealership_rates.groupBy("month", "segment").agg(
        money_ratio(F.sum("discount_total"), F.sum("list_total")).alias("network_rate")
    )
    joined = lookup_join(
        dealership_rates, network_rates, ["month", "segment"], match_nulls=True
    )
    measures = (
        "sales_count",
        "list_total",
        "discount_total",
        "discount_rate",
        "network_rate",
    )
    return lookup_join(joined, dealerships, "dealership_id", ["dealership"]).select(
        "month", "dealership_id", "segment", "dealership", *measures
    )


def find_outlier_sellers(
    fact: DataFrame, min_sales: int = 5, z_threshold: float = 2.0
) -> DataFrame:
    """Find sellers whose discount rate is more than ``z_threshold`` standard deviations above the peer mean.

    Peers are grouped by year and segment. Sellers with fewer than ``min_sales`` sales in a group are excluded from
    both its results and its peer statistics.
    """
    seller_rates = materialize(
        filter_plausible_sales(fact)
        .where(F.isnotnull("seller_id") & F.isnotnull("segment"))
        .groupBy(F.year("sold_at").alias("year"), "segment", "seller_id")
        .agg(
            F.count("*").alias("sales_count"),
            weighted_discount_rate().alias("discount_rate"),
        )
        .where(F.col("sales_count") >= min_sales)
    )
    peer_stats = seller_rates.groupBy("year", "segment").agg(
        F.avg("discount_rate").alias("peer_mean"),
        F.stddev_samp("discount_rate").alias("peer_stddev"),
        (F.min("discount_rate") < F.max("discount_rate")).alias("varied"),
    )
    # Skip groups with identical rates, where floating-point error in the mean could flag every seller as an outlier.
    joined = lookup_join(
        seller_rates,
        peer_stats.where("varied"),
        ["year", "segment"],
        ["peer_mean", "peer_stddev"],
    )
    return joined.where(
        F.col("discount_rate") - F.col("peer_mean") > z_threshold * F.col("peer_stddev")
    )


def approx_percentiles(
    fact: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the discount rate for each month and segment, in columns such as ``p90``."""
    estimates = F.percentile_approx(
        "discount_rate", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    return (
        fact.where(F.isnotnull("discount_rate"))
        .groupBy("month", "segment")
        .agg(
            F.count("*").alias("sales_count"),
            *(
                estimates[index].alias(f"p{pct}")
                for index, pct in enumerate(percentiles)
            ),
        )
    )
