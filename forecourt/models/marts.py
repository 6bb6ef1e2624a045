"""Monthly data marts for dashboards.

Each mart aggregates the fact table first, so label lookups and window functions run on one row per month and id
rather than on individual sales. Null and unmatched ids are kept as groups, so total revenue is the same in every
mart. A mart that reuses its aggregate eagerly materializes it to scratch storage when its function is called.
Only ``growth`` depends on data from other months.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.money import (
    DISCOUNT_CLASSES,
    money_mean,
    money_ratio,
    money_sum,
    safe_divide,
)
from forecourt.operators.joins import has_only_broadcast_joins, lookup_join
from forecourt.operators.periods import growth, share_of_total
from forecourt.operators.ranking import rank_within_groups, top_label
from forecourt.storage import scratch

materialize = partial(scratch.materialize, compression=scratch.COMPACT_CODEC)

# The fact table columns that the marts depend on.
FACT_COLUMNS = (
    *(
        "month",
        "vehicle_id",
        "seller_id",
        "customer_id",
        "dealership_id",
        "segment",
        "standard_type",
    ),
    *("list_price", "amount_paid", "discount_amount", "discount_class"),
)
DEALERSHIP_LABEL_COLUMNS = ("dealership", "city", "state", "state_code", "region")
SELLER_LABEL_COLUMNS = ("seller", "dealership")

_CORE_MEASURES = ("sales_count", "revenue", "avg_ticket", "avg_discount")
_VEHICLE, _SELLER, _DEALERSHIP = range(3)


def sales_by_seller(
    fact: DataFrame, dim_seller: DataFrame, dim_dealership: DataFrame
) -> DataFrame:
    """Compute monthly sales, customer count, rank and growth per seller. The state comes from the home dealership."""
    monthly_df = _monthly_with_distinct_counts(fact, "seller_id", ["customer"])
    monthly_df = monthly_df.withColumn(
        "growth", growth("revenue", "month", ["seller_id"])
    )
    labels_df = materialize(sellers_with_dealership(dim_seller, dim_dealership))
    ranked_df = _rank_sellers(
        monthly_df,
        labels_df,
        lambda df: rank_within_groups(df, ["month"], "revenue", "revenue_rank"),
    )
    return ranked_df.select(
        "month",
        *labels_df.columns,
        *_CORE_MEASURES,
        "customers",
        "revenue_rank",
        "growth",
    )


def sellers_with_dealership(
    dim_seller: DataFrame, dim_dealership: DataFrame
) -> DataFrame:
    """Return each seller's id and name with their home dealership and its state."""
    enriched_df = lookup_join(
        dim_seller, dim_dealership, "dealership_id", ["state", "state_code"]
    )
    return enriched_df.select("seller_id", *SELLER_LABEL_COLUMNS, "state", "state_code")


def sales_by_dealership(fact: DataFrame, dim_dealership: DataFrame) -> DataFrame:
    """Compute monthly sales, customer and seller counts, revenue share, rank and growth per dealership."""
    monthly_df = _monthly_with_distinct_counts(
        fact, "dealership_id", ["customer", "seller"]
    )
    monthly_df = materialize(
        monthly_df.withColumn("growth", growth("revenue", "month", ["dealership_id"]))
    )
    ranked_df = rank_within_groups(monthly_df, ["month"], "revenue", "revenue_rank")
    totals_df = materialize(
        monthly_df.groupBy("month").agg(F.sum("revenue").alias("revenue"))
    )
    shares_df = share_of_total(
        ranked_df, "month", "revenue", "revenue_share", totals_from=totals_df
    )
    metric_cols = ("revenue_share", "revenue_rank", "growth")
    return lookup_join(
        shares_df, dim_dealership, "dealership_id", DEALERSHIP_LABEL_COLUMNS
    ).select(
        "month",
        "dealership_id",
        *DEALERSHIP_LABEL_COLUMNS,
        *_CORE_MEASURES,
        "customers",
        "sellers",
        *metric_cols,
    )


def sales_by_region(fact: DataFrame, dim_dealership: DataFrame) -> DataFrame:
    """Compute monthly sales, dealership, seller and customer counts, revenue share, rank and growth per region.

    Sales are attributed to the dealership's current region, not the region recorded at load time.
    """
    sales_df = with_region(fact, dim_dealership)
    return _add_region_metrics(
        _monthly_with_distinct_counts(
            sales_df, "region", ["dealership", "seller", "customer"]
        )
    )


def region_revenue(sales_df: DataFrame, dim_dealership: DataFrame) -> DataFrame:
    """Compute the region mart's monthly volume, revenue share, rank and growth, none of which need list prices."""
    dealership_totals_df = sales_df.groupBy("month", "dealership_id").agg(
        *sales_volume()
    )
    return _add_region_metrics(
        lookup_join(dealership_totals_df, dim_dealership, "dealership_id", ["region"])
        .groupBy("month", "region")
        .agg(
            F.sum("sales_count").alias("sales_count"),
            money_sum("revenue").alias("revenue"),
        )
    )


def with_region(sales_df: DataFrame, dim_dealership: DataFrame) -> DataFrame:
    """Set each sale's region to its dealership's current region.

    The lookup is materialized first so that Spark knows its size and can broadcast it. This avoids shuffling all
    sales on ``dealership_id``, which is heavily skewed by the web store.
    """
    regions_df = materialize(dim_dealership.select("dealership_id", "region"))
    return lookup_join(sales_df.drop("region"), regions_df, "dealership_id")


def discount_by_seller(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Compute discounts per seller and segment, ranked within each month by the list-price-weighted discount rate."""
    class_counts = {
        f"{name}_count": F.count_if(F.col("discount_class") == name)
        for name in DISCOUNT_CLASSES
    }
    measures = {
        "sales_count": F.count("*"),
        "list_total": money_sum("list_price"),
        "revenue": money_sum("amount_paid"),
        "discount_total": money_sum("discount_amount"),
        "discount_rate": weighted_discount_rate(),
        **class_counts,
    }
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    monthly_df = (
        fact.groupBy("month", "seller_id", "segment")
        .agg(*agg_exprs)
        .drop("discount_rate")
    )

    def add_rank(df: DataFrame) -> DataFrame:
        rates_df = df.withColumn(
            "discount_rate", money_ratio("discount_total", "list_total")
        )
        return rank_within_groups(rates_df, ["month"], "discount_rate", "discount_rank")

    return _rank_sellers(
        monthly_df,
        materialize(dim_seller.select("seller_id", *SELLER_LABEL_COLUMNS)),
        add_rank,
    ).select(
        "month",
        "seller_id",
        *SELLER_LABEL_COLUMNS,
        "segment",
        *measures,
        "discount_rank",
    )


def product_mix(fact: DataFrame) -> DataFrame:
    """Compute monthly sales and revenue share by price segment and body type."""
    monthly_df = fact.groupBy("month", "segment", "standard_type").agg(
        *sales_volume(), _avg_ticket()
    )
    return share_of_total(materialize(monthly_df), "month", "revenue", "revenue_share")


def monthly_summary(
    fact: DataFrame, dim_vehicle: DataFrame, dim_seller: DataFrame
) -> DataFrame:
    """Summarize each month across all dealerships: revenue, growth, best-selling vehicle and top seller."""
    subtotals_df = materialize(_subtotals(fact))
    entity = F.col("entity")
    sales_count = F.sum(F.when(entity == _DEALERSHIP, F.col("sales")))
    amount_paid = F.when(entity == _SELLER, F.col("amount"))
    discount_total = F.sum(F.when(entity == _DEALERSHIP, F.col("amount")))
    monthly_df = subtotals_df.groupBy("month").agg(
        sales_count.alias("sales_count"),
        money_sum(amount_paid).alias("revenue"),
        safe_divide(F.sum(amount_paid), sales_count).alias("avg_ticket"),
        safe_divide(discount_total, F.sum("discounts")).alias("avg_discount"),
        F.count(F.when(entity == _SELLER, F.col("id"))).alias("sellers"),
        F.count(F.when(entity == _DEALERSHIP, F.col("id"))).alias("dealerships"),
    )
    return (
        monthly_df.withColumn("growth", growth("revenue", "month"))
        .join(
            _monthly_top_performer(
                subtotals_df.where(entity == _VEHICLE), dim_vehicle, "vehicle", "sales"
            ),
            "month",
            "left",
        )
        .join(
            _monthly_top_performer(
                subtotals_df.where(entity == _SELLER), dim_seller, "seller", "amount"
            ),
            "month",
            "left",
        )
    )


def weighted_discount_rate() -> Column:
    """Return total discount divided by total list price, which gives expensive vehicles more weight."""
    return money_ratio(F.sum("discount_amount"), F.sum("list_price"))


def sales_volume() -> list[Column]:
    """Return the ``sales_count`` and ``revenue`` aggregates. The count includes sales with a null amount."""
    return [
        F.count("*").alias("sales_count"),
        money_sum("amount_paid").alias("revenue"),
    ]


def _avg_ticket() -> Column:
    return safe_divide(F.sum("amount_paid"), F.count("*")).alias("avg_ticket")


def _rank_sellers(
    monthly_df: DataFrame,
    labels_df: DataFrame,
    rank_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Materialize the monthly seller rows, rank them with ``rank_fn`` and join the materialized ``labels_df``.

    Ranking clusters rows by month, so it must be the last shuffle: labels that cannot be broadcast are joined first.
    Each seller has only a few rows per month, so that join needs no skew handling.
    """
    if has_only_broadcast_joins(
        lookup_join(labels_df.select("seller_id"), labels_df, "seller_id")
    ):
        return lookup_join(rank_fn(materialize(monthly_df)), labels_df, "seller_id")
    return rank_fn(materialize(monthly_df.join(labels_df, "seller_id", "left")))


def _monthly_with_distinct_counts(
    fact: DataFrame, group_col: str, entities: Sequence[str]
) -> DataFrame:
    """Aggregate the core measures and each entity's distinct id count by month and ``group_col``.

    A distinct count is the number of non-null ids minus the duplicates, which are counted in a separate pass.
    Counting distinct ids in the same aggregation as the sums would shuffle all partial sums for every id.
    """
    id_cols = [f"{entity}_id" for entity in entities]
    ids_df = fact.select(
        "month", group_col, F.posexplode(F.array(*id_cols)).alias("entity", "id")
    ).where(F.isnotnull("id"))
    duplicates_df = (
        ids_df.groupBy(*ids_df.columns)
        .agg((F.count("*") - 1).alias("repeats"))
        .where("repeats > 0")
        .drop("id")
    )
    sales_df = fact.select(
        "month", group_col, *id_cols, "amount_paid", "discount_amount"
    )
    sales_count = F.count_if(F.isnull("entity"))

    def count_distinct_ids(index: int) -> Column:
        has_id = F.isnotnull(id_cols[index]).cast("int")
        return F.zeroifnull(
            F.sum(F.when(F.col("entity") == index, -F.col("repeats")).otherwise(has_id))
        )

    return (
        sales_df.unionByName(duplicates_df, allowMissingColumns=True)
        .groupBy("month", group_col)
        .agg(
            sales_count.alias("sales_count"),
            money_sum("amount_paid").alias("revenue"),
            safe_divide(F.sum("amount_paid"), sales_count).alias("avg_ticket"),
            money_mean("discount_amount").alias("avg_discount"),
            *(
                count_distinct_ids(index).alias(f"{entity}s")
                for index, entity in enumerate(entities)
            ),
        )
    )


def _distinct_counts(*entities: str) -> list[Column]:
    return [F.count_distinct(f"{entity}_id").alias(f"{entity}s") for entity in entities]


def _subtotals(fact: DataFrame) -> DataFrame:
    """Compute monthly ``sales`` counts and amounts per vehicle, seller and dealership in one pass, in long format.

    For sellers, ``amount`` is the total paid. For dealerships, it is the total discount and ``discounts`` is the
    number of non-null discounts.
    """
    ids = F.array("vehicle_id", "seller_id", "dealership_id")
    amounts = F.array(F.lit(None), "amount_paid", "discount_amount")
    return (
        fact.select(
            "month", amounts.alias("amounts"), F.posexplode(ids).alias("entity", "id")
        )
        .withColumn("amount", F.get("amounts", "entity"))
        .groupBy("month", "entity", "id")
        .agg(
            F.count("*").alias("sales"),
            F.sum("amount").alias("amount"),
            F.count(F.when(F.col("entity") == _DEALERSHIP, F.col("amount"))).alias(
                "discounts"
            ),
        )
    )


def _add_region_metrics(monthly_df: DataFrame) -> DataFrame:
    # Each month has only one row per region in the lookup table, so plain window functions are sufficient.
    month_window = Window.partitionBy("month")
    return monthly_df.withColumns(
        {
            "revenue_share": money_ratio(
                "revenue", F.sum("revenue").over(month_window)
            ),
            "revenue_rank": F.rank()
            .over(month_window.orderBy(F.desc_nulls_first("revenue")))
            .cast("long"),
            "growth": growth("revenue", "month", ["region"]),
        }
    )


def _monthly_top_performer(
    subtotals_df: DataFrame, dim_df: DataFrame, entity: str, score_col: str
) -> DataFrame:
    """Return the top-scoring name per month. Ids that share a name are grouped together, as are all unnamed ids."""
    labeled_df = lookup_join(
        subtotals_df.withColumnRenamed("id", f"{entity}_id"),
        dim_df,
        f"{entity}_id",
        [entity],
    )
    return top_label(labeled_df, ["month"], entity, score_col, into=f"top_{entity}")
