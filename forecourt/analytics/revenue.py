"""Revenue breakdowns by seller, segment and region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.money import TOTAL_TYPE, money_ratio, money_sum
from forecourt.models.marts import sales_volume, with_region
from forecourt.operators.joins import flatten_hierarchy
from forecourt.operators.periods import filter_latest_period, previous_period_value
from forecourt.operators.ranking import top_k_with_ties
from forecourt.storage.scratch import materialize

# 2 ** 14 registers give distinct counts a standard error of about 0.8%, in sketches of at most 16 KB.
SKETCH_BITS = 14


def top_sellers(
    sales: DataFrame, dim_seller: DataFrame, dim_dealership: DataFrame, k: int = 3
) -> DataFrame:
    """Return the latest month's top ``k`` sellers in rank order, including ties. Ranks match the seller mart."""
    latest = (
        filter_latest_period(sales, "month")
        .groupBy("month", "seller_id")
        .agg(money_sum("amount_paid").alias("revenue"))
    )
    enriched = flatten_hierarchy(
        top_k_with_ties(latest, ["month"], "revenue", k, "revenue_rank"),
        (dim_seller, "seller_id", ["seller", "dealership_id"]),
        (dim_dealership, "dealership_id", ["state"]),
    )
    columns = ("month", "seller_id", "seller", "state", "revenue", "revenue_rank")
    return enriched.select(*columns).orderBy("revenue_rank", "seller_id")


def seller_daily_sales(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return each seller's daily sales count, daily revenue and month-to-date revenue."""
    daily = (
        sales.where(F.isnotnull("sold_at"))
        .groupBy("seller_id", F.col("sold_at").cast("date").alias("sold_on"))
        .agg(*sales_volume())
    )
    month_to_date_window = Window.partitionBy(
        "seller_id", F.trunc("sold_on", "month")
    ).orderBy("sold_on")
    month_to_date = (
        F.sum("revenue")
        .over(month_to_date_window)
        .cast(TOTAL_TYPE)
        .alias("month_to_date")
    )
    # Each seller has at most one row per day, which limits skew, so the join and the window can share one shuffle.
    enriched = daily.join(sellers, "seller_id", "left")
    return enriched.select(
        "seller_id", "sold_on", "seller", "sales_count", "revenue", month_to_date
    )


def segment_contributions(fact: DataFrame) -> DataFrame:
    """Break down each month's revenue change by price segment. Contributions sum to the month's growth rate."""
    dated = fact.where(F.isnotnull("month"))
    totals = materialize(
        dated.groupBy("month", "segment").agg(money_sum("amount_paid").alias("amount"))
    )
    month_pairs = (
        totals.groupBy("month")
        .agg(F.sum("amount").alias("total"))
        .select(
            "month",
            previous_period_value("month", "month").alias("before"),
            previous_period_value("total", "month").alias("base"),
        )
        .where(F.isnotnull("before"))
    )
    current = totals.withColumnRenamed("amount", "revenue").join(month_pairs, "month")
    previous = totals.withColumnsRenamed(
        {"month": "before", "amount": "previous_revenue"}
    ).join(month_pairs, "before")
    change = F.col("revenue") - F.col("previous_revenue")
    return (
        current.unionByName(previous, allowMissingColumns=True)
        .groupBy("month", "segment", "base")
        .agg(
            *(
                money_sum(F.zeroifnull(name)).alias(name)
                for name in ("revenue", "previous_revenue")
            )
        )
        .withColumns({"change": change, "contribution": money_ratio(change, "base")})
        .drop("base")
    )


def weakest_regions(sales_by_region: DataFrame) -> DataFrame:
    """Return the regions with the lowest revenue or the lowest growth in each month, including ties."""
    # Each month has only one row per region in the lookup table, so a plain window is sufficient.
    window = Window.partitionBy("month")
    min_labels = [
        F.when(F.col(measure) == F.min(measure).over(window), measure)
        for measure in ("revenue", "growth")
    ]
    return (
        sales_by_region.where(F.isnotnull("month") & F.isnotnull("region"))
        .withColumn("measures", F.array_compact(F.array(*min_labels)))
        .select(
            "month",
            F.explode("measures").alias("measure"),
            "region",
            "revenue",
            "revenue_share",
            "growth",
        )
    )


def approx_region_reach(sales: DataFrame, dim_dealership: DataFrame) -> DataFrame:
    """Estimate each region's distinct customer and seller counts by month, by year and over ``all`` time.

    Sales are scanned once to build monthly HyperLogLog sketches, which are merged for longer periods.
    """
    id_columns = {"customers": "customer_id", "sellers": "seller_id"}
    sales_with_region = with_region(sales.where(F.isnotnull("month")), dim_dealership)
    monthly_sketches = sales_with_region.groupBy("region", "month").agg(
        F.count("*").alias("sales_count"),
        *(
            F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
            for name, column in id_columns.items()
        ),
    )
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("region", "period")
        .agg(
            F.sum("sales_count").alias("sales_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
    )
