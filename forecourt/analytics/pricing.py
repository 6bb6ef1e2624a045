"""Impact of list price and price band changes on the sales fact table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.money import money_sum, to_money
from forecourt.functions.times import timestamp_ntz_lit, modified_at
from forecourt.operators.as_of import as_of_join
from forecourt.operators.bands import band_join, add_matching_bands
from forecourt.operators.joins import lookup_join
from forecourt.operators.versions import dedup_latest
from forecourt.sources.schemas import VEHICLES


def add_point_in_time_prices(
    sales: DataFrame,
    dim_vehicle: DataFrame,
    raw_vehicles: DataFrame,
    price_bands: DataFrame,
) -> DataFrame:
    """Return each sale with its list price and segment at the time of sale, along with the current values.

    ``raw_vehicles`` is required because it is the only table that retains historical prices.
    """
    # Attach the current values to every historical price, and to a sentinel row with the minimum timestamp
    # and no historical price. A single as-of join then returns both historical and current values.
    min_ts = timestamp_ntz_lit(datetime.min)
    current = dim_vehicle.select("vehicle_id", "list_price", "segment").toDF(
        "vehicle_id", "price_now", "segment_now"
    )
    history = lookup_join(
        _price_history(raw_vehicles), current, "vehicle_id"
    ).unionByName(current.withColumn("since", min_ts), allowMissingColumns=True)
    dated = sales.select(
        "sale_id",
        "vehicle_id",
        "sold_at",
        "amount_paid",
        F.coalesce("sold_at", min_ts).alias("at"),
    )
    priced = as_of_join(
        dated,
        history,
        ["vehicle_id"],
        "at",
        "since",
        ["price_then", "price_now", "segment_now"],
    )

    def is_valid_at_sale(band: Column) -> Column:
        sold_at = F.col("sold_at")
        return (band.published_at <= sold_at) & (
            band.superseded_at.isNull() | (sold_at < band.superseded_at)
        )

    segmented = band_join(
        priced,
        lookup_join(
            price_bands, _edition_validity_periods(price_bands), "published_at"
        ),
        "price_then",
        "min_price",
        "max_price",
        priority="segment_order",
        columns=["segment"],
        applies=is_valid_at_sale,
    )
    return segmented.select(
        "sale_id",
        "sold_at",
        "amount_paid",
        "price_then",
        F.col("segment").alias("segment_then"),
        (F.col("price_then") - F.col("amount_paid")).alias("discount_then"),
        "price_now",
        "segment_now",
    )


def band_revision_impact(
    vehicles: DataFrame, sales: DataFrame, price_bands: DataFrame
) -> DataFrame:
    """Aggregate vehicles, sales and revenue by old and new segment for each price band revision.

    Vehicles that match the same bands in every edition are pre-aggregated, so revisions are
    compared over a few groups instead of the full catalogue.
    """
    sales_agg = sales.groupBy("vehicle_id").agg(
        F.count("*").alias("sales_count"), F.sum("amount_paid").alias("revenue")
    )
    catalogue = vehicles.withColumn("vehicles", F.lit(1)).join(
        sales_agg, "vehicle_id", "left"
    )
    bands = price_bands.select(
        "segment_order", "segment", "published_at", "min_price", "max_price"
    )
    agg_exprs = [
        F.sum("vehicles").alias("vehicles"),
        F.zeroifnull(F.sum("sales_count")).alias("sales_count"),
        money_sum("revenue").alias("revenue"),
    ]
    classified = add_matching_bands(
        catalogue, bands, "list_price", "min_price", "max_price", into="bands"
    )
    band_groups = classified.groupBy("bands").agg(*agg_exprs)

    def get_segment(edition_col: str) -> Column:
        return F.get(
            F.filter("bands", lambda band: band.published_at == F.col(edition_col)), 0
        ).segment

    revisions = (
        _edition_validity_periods(price_bands)
        .dropna()
        .agg(F.collect_list(F.struct("*")))
        .scalar()
    )
    return (
        band_groups.withColumn("revisions", revisions)
        .select("*", F.inline("revisions").alias("old_edition", "new_edition"))
        .withColumns(
            {
                "old_segment": get_segment("old_edition"),
                "new_segment": get_segment("new_edition"),
            }
        )
        .groupBy(
            F.col("new_edition").alias("published_at"), "old_segment", "new_segment"
        )
        .agg(*agg_exprs)
    )


def _price_history(raw_vehicles: DataFrame) -> DataFrame:
    """Return each vehicle's prices with their effective time, ``since``. Ties are broken as in the silver layer."""
    versions = raw_vehicles.select(*VEHICLES.columns, modified_at().alias("since"))
    deduplicated = dedup_latest(versions, ["vehicle_id", "since"], modified="since")
    return deduplicated.select(
        "vehicle_id", "since", to_money("list_price").alias("price_then")
    )


def _edition_validity_periods(price_bands: DataFrame) -> DataFrame:
    """Return when each price band edition was published and superseded.

    Editions are maintained by hand, so there are few enough for an unpartitioned window.
    """
    next_published_at = F.lead("published_at").over(Window.orderBy("published_at"))
    return (
        price_bands.select("published_at")
        .distinct()
        .withColumn("superseded_at", next_published_at)
    )
