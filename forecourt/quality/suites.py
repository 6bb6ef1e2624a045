"""Data quality check suites for each warehouse layer."""

from collections.abc import Callable
from datetime import date

from forecourt.functions.money import DISCOUNT_CLASSES
from forecourt.models.catalog import (
    DIMENSIONS,
    FACT,
    MARTS,
    ORPHAN_AUDITS,
    RECONCILIATIONS,
    REVENUE_GAPS,
)
from forecourt.quality.checks import (
    Check,
    accepted_values,
    in_range,
    must_be_empty,
    not_before,
    not_far_future,
    not_null,
    positive,
    relationships,
    unique,
    unique_combination,
)
from forecourt.settings import DEFAULTS, Settings
from forecourt.sources.schemas import ENTITIES, Entity

# Slightly above 1 to allow for floating-point error.
MAX_SHARE = 1.0001


def bronze_checks() -> list[Check]:
    """Return primary key, foreign key and amount checks for the raw tables. Duplicate state IDs only warn."""
    checks = [
        check
        for entity in ENTITIES
        for check in _entity_checks(entity, lambda e: e.source)
    ]
    return [
        check.as_warning() if check.name == "states.state_id.unique" else check
        for check in checks
    ]


def lookup_checks(settings: Settings = DEFAULTS) -> list[Check]:
    """Return completeness and uniqueness checks for the lookup tables. Only the latest price bands are checked."""
    band_checks = [
        *_key("price_bands", "segment"),
        *_key("price_bands", "segment_order"),
        not_null("price_bands", "min_price"),
    ]
    return [
        *_key("state_regions", "state_code"),
        *(
            not_null("state_regions", column)
            for column in ("state", "region", "region_order")
        ),
        accepted_values("state_regions", "region", settings.regions),
        *(check.in_latest("published_at") for check in band_checks),
        *_key("type_synonyms", "source_type"),
        not_null("type_synonyms", "standard_type"),
        not_null("type_synonyms", "category"),
    ]


def silver_checks(today: date, settings: Settings = DEFAULTS) -> list[Check]:
    """Return primary key, foreign key, not-null, amount and date checks for the silver tables."""
    return [
        *(
            check
            for entity in ENTITIES
            for check in _entity_checks(entity, lambda e: e.silver)
        ),
        *(not_before(entity.silver, "updated_at", "created_at") for entity in ENTITIES),
        not_null("silver_states", "state_code"),
        not_null("silver_states", "updated_at"),
        accepted_values("silver_states", "region", settings.regions),
        not_null("silver_cities", "city"),
        not_null("silver_dealerships", "dealership"),
        not_null("silver_customers", "customer"),
        not_null("silver_sellers", "seller"),
        not_null("silver_sales", "sold_at"),
        not_far_future("silver_sales", "sold_at", today),
    ]


def star_checks(settings: Settings = DEFAULTS) -> list[Check]:
    """Return checks for the dimension keys and the fact table's foreign keys, amounts and discounts."""
    checks = []
    for dimension in DIMENSIONS:
        name = dimension.name.removeprefix("dim_")
        checks += [
            *_key(dimension.name, f"{name}_key"),
            *_key(dimension.name, f"{name}_id"),
        ]
    for name in ("vehicle", "seller", "customer", "dealership"):
        checks += _foreign_key_checks(FACT.name, f"{name}_id", f"dim_{name}")
    return [
        *checks,
        *_key("dim_region", "region"),
        *_key("dim_segment", "segment"),
        accepted_values("dim_region", "region", settings.regions),
        accepted_values("dim_segment", "segment", settings.segments),
        accepted_values("dim_vehicle", "segment", settings.segments),
        *_key(FACT.name, "sale_id"),
        relationships(FACT.name, "region_id", "dim_region"),
        relationships(FACT.name, "segment_id", "dim_segment"),
        *_amount_checks(FACT.name, "amount_paid"),
        discount_range(FACT.name, settings),
        accepted_values(FACT.name, "discount_class", DISCOUNT_CLASSES),
    ]


def mart_checks(settings: Settings = DEFAULTS) -> list[Check]:
    """Return grain uniqueness, not-null and ratio range checks for the marts."""
    return [
        *(
            unique_combination(mart.name, ("month", *mart.grain))
            for mart in MARTS
            if mart.grain
        ),
        unique("mart_monthly_summary", "month"),
        *(
            not_null(mart.name, column)
            for mart in MARTS
            for column in ("month", "revenue")
        ),
        not_null("mart_sales_by_seller", "seller_id"),
        not_null("mart_sales_by_dealership", "dealership_id"),
        not_null("mart_sales_by_region", "region"),
        not_null("mart_discount_by_seller", "seller_id"),
        not_null("mart_product_mix", "segment"),
        in_range("mart_sales_by_dealership", "revenue_share", 0, MAX_SHARE),
        in_range("mart_sales_by_region", "revenue_share", 0, MAX_SHARE),
        discount_range("mart_discount_by_seller", settings),
    ]


def revenue_checks() -> list[Check]:
    """Return the check that reconciles the monthly summary with the fact table."""
    return [must_be_empty(REVENUE_GAPS.name)]


def audit_checks() -> list[Check]:
    """Return checks that every audit is empty. Control tables are known to drift, so reconciliations only warn."""
    return [
        *(must_be_empty(audit.name) for audit in ORPHAN_AUDITS),
        *(must_be_empty(audit.name).as_warning() for audit in RECONCILIATIONS),
    ]


def discount_range(
    table: str, settings: Settings = DEFAULTS, *, inclusive: bool = True
) -> Check:
    """Return a check that the table's discount rates are within the configured bounds."""
    return in_range(
        table,
        "discount_rate",
        settings.min_discount_rate,
        settings.max_discount_rate,
        inclusive=inclusive,
    )


def _entity_checks(
    entity: Entity, get_table_name: Callable[[Entity], str]
) -> list[Check]:
    table = get_table_name(entity)
    checks = _key(table, entity.key)
    for parent in entity.parents:
        checks += _foreign_key_checks(table, parent.key, get_table_name(parent))
    if entity.amount:
        checks += _amount_checks(table, entity.amount)
    return checks


def _key(table: str, column: str) -> list[Check]:
    return [unique(table, column), not_null(table, column)]


def _foreign_key_checks(table: str, column: str, parent_table: str) -> list[Check]:
    return [not_null(table, column), relationships(table, column, parent_table)]


def _amount_checks(table: str, column: str) -> list[Check]:
    return [not_null(table, column), positive(table, column)]
