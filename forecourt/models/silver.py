"""The silver layer: the latest cleaned record for each entity, before any business rules are applied.

Records are deduplicated on their raw values, and only the latest version is cleaned. If the raw ids are known to be
``unique``, deduplication and its shuffle are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forecourt.functions.money import to_money
from forecourt.functions.text import normalize_text, normalize_upper, safe_trim
from forecourt.functions.times import modified_at, month_key
from forecourt.operators.joins import lookup_join
from forecourt.operators.versions import dedup_latest, drop_null_keys
from forecourt.sources.schemas import (
    CITIES,
    CUSTOMERS,
    DEALERSHIPS,
    SALES,
    SELLERS,
    STATES,
    VEHICLES,
    Entity,
)

CHANGE_TIME_COLUMNS = ("created_at", "updated_at", "modified_at")
SALES_COLUMNS = (*SALES.fields, "month", *CHANGE_TIME_COLUMNS)


def get_latest_versions(
    raw: DataFrame,
    entity: Entity,
    extra_cols: Sequence[str] = (),
    *,
    unique: bool = False
) -> DataFrame:
    """Return the latest raw record per key with its ``modified_at``. ``extra_cols`` are the final tiebreakers."""
    versions_df = raw.select(
        *entity.columns, modified_at().alias("modified_at"), *extra_cols
    )
    return (
        drop_null_keys(versions_df, [entity.key])
        if unique
        else dedup_latest(versions_df, [entity.key])
    )


def states(
    raw: DataFrame, state_regions: DataFrame, *, unique: bool = False
) -> DataFrame:
    """Deduplicate states, normalize their names, uppercase their codes and look up each code's region."""
    cleaned_df = get_latest_versions(raw, STATES, unique=unique).withColumns(
        {"state": normalize_text("state"), "state_code": normalize_upper("state_code")}
    )
    region_cols = ("region", "region_order")
    return lookup_join(cleaned_df, state_regions, "state_code", region_cols).select(
        *STATES.fields, *region_cols, *CHANGE_TIME_COLUMNS
    )


def cities(raw: DataFrame, *, unique: bool = False) -> DataFrame:
    """Deduplicate cities and normalize their names."""
    return get_latest_versions(raw, CITIES, unique=unique).withColumn(
        "city", normalize_text("city")
    )


def dealerships(raw: DataFrame, *, unique: bool = False) -> DataFrame:
    """Deduplicate dealerships and normalize their names."""
    return get_latest_versions(raw, DEALERSHIPS, unique=unique).withColumn(
        "dealership", normalize_text("dealership")
    )


def sellers(raw: DataFrame, *, unique: bool = False) -> DataFrame:
    """Deduplicate sellers and normalize their names."""
    return get_latest_versions(raw, SELLERS, unique=unique).withColumn(
        "seller", normalize_text("seller")
    )


def customers(raw: DataFrame, *, unique: bool = False) -> DataFrame:
    """Deduplicate customers and normalize their names. Addresses are only trimmed, as line breaks are significant."""
    return get_latest_versions(raw, CUSTOMERS, unique=unique).withColumns(
        {"customer": normalize_text("customer"), "address": safe_trim("address")}
    )


def vehicles(raw: DataFrame, *, unique: bool = False) -> DataFrame:
    """Deduplicate vehicles, normalize their names, uppercase body types and round prices to cents."""
    return get_latest_versions(raw, VEHICLES, unique=unique).withColumns(
        {
            "vehicle": normalize_text("vehicle"),
            "vehicle_type": normalize_upper("vehicle_type"),
            "list_price": to_money("list_price"),
        }
    )


def sales(
    raw: DataFrame, extra_sales_columns: Sequence[str] = (), *, unique: bool = False
) -> DataFrame:
    """Deduplicate sales, round amounts to cents and add the month of sale."""
    latest_df = get_latest_versions(raw, SALES, extra_sales_columns, unique=unique)
    return clean_sales(latest_df).select(*SALES_COLUMNS, *extra_sales_columns)


def clean_sales(sales_df: DataFrame) -> DataFrame:
    """Clean already deduplicated sales, preserving any extra columns."""
    return sales_df.withColumns(
        {"amount_paid": to_money("amount_paid"), "month": month_key("sold_at")}
    )
