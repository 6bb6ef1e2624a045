"""Denormalized star schema dimensions without history. Each starts with a hashed surrogate key and its natural key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.keys import surrogate_key
from forecourt.operators.bands import band_join
from forecourt.operators.joins import flatten_hierarchy, lookup_join, map_with_fallback
from forecourt.operators.periods import filter_latest_period

DEFAULT_CATEGORY = "Other"

_STATE_COLUMNS = ("state", "state_code", "region")


def state(states: DataFrame) -> DataFrame:
    """Build the state dimension with each state's region."""
    return _build_dimension(states, "state", "state_code", "region", "region_order")


def city(cities: DataFrame, states: DataFrame) -> DataFrame:
    """Build the city dimension with each city's state and region."""
    return _build_dimension(
        lookup_join(cities, states, "state_id", _STATE_COLUMNS), "city", *_STATE_COLUMNS
    )


def dealership(
    dealerships: DataFrame, cities: DataFrame, states: DataFrame
) -> DataFrame:
    """Build the dealership dimension with each dealership's city, state and region."""
    enriched_df = flatten_hierarchy(
        dealerships,
        (cities, "city_id", ["city", "state_id"]),
        (states, "state_id", _STATE_COLUMNS),
    )
    return _build_dimension(enriched_df, "dealership", "city", *_STATE_COLUMNS)


def customer(customers: DataFrame, dealerships: DataFrame) -> DataFrame:
    """Build the customer dimension with the name of the dealership that manages each account."""
    enriched_df = lookup_join(customers, dealerships, "dealership_id", ["dealership"])
    return _build_dimension(enriched_df, "customer", "address", "dealership")


def seller(sellers: DataFrame, dealerships: DataFrame) -> DataFrame:
    """Build the seller dimension with each seller's home dealership."""
    enriched_df = lookup_join(sellers, dealerships, "dealership_id", ["dealership"])
    return _build_dimension(enriched_df, "seller", "dealership_id", "dealership")


def vehicle(
    vehicles: DataFrame, type_synonyms: DataFrame, price_bands: DataFrame
) -> DataFrame:
    """Build the vehicle dimension with each vehicle's standard type, category and price segment.

    A body type missing from ``type_synonyms`` is left unchanged and assigned `DEFAULT_CATEGORY`.
    """
    standardized_df = map_with_fallback(
        vehicles,
        type_synonyms.withColumnRenamed("source_type", "vehicle_type"),
        "vehicle_type",
        {"standard_type": F.col("vehicle_type"), "category": F.lit(DEFAULT_CATEGORY)},
    )
    segmented_df = band_join(
        standardized_df,
        bands_in_force(price_bands),
        "list_price",
        "min_price",
        "max_price",
        priority="segment_order",
        columns=["segment", "segment_order"],
    )
    return _build_dimension(
        segmented_df,
        "vehicle",
        "vehicle_type",
        "standard_type",
        "category",
        "list_price",
        "segment",
        "segment_order",
    )


def region(state_regions: DataFrame) -> DataFrame:
    """Build the region dimension from the state lookup, using ``region_order`` as the id."""
    return _build_dimension(
        state_regions.select(
            F.col("region_order").alias("region_id"), "region"
        ).distinct(),
        "region",
    )


def segment(price_bands: DataFrame) -> DataFrame:
    """Build the segment dimension from the current price bands, using ``segment_order`` as the id."""
    segments_df = bands_in_force(price_bands).select(
        F.col("segment_order").alias("segment_id"), "segment"
    )
    return _build_dimension(segments_df.distinct(), "segment")


def bands_in_force(price_bands: DataFrame) -> DataFrame:
    """Return the most recently published price bands."""
    return filter_latest_period(price_bands, "published_at")


def _build_dimension(df: DataFrame, entity: str, *attributes: str) -> DataFrame:
    return df.select(
        surrogate_key(f"{entity}_id").alias(f"{entity}_key"),
        f"{entity}_id",
        entity,
        *attributes,
    )
