"""Schemas and relationships of the warehouse's source tables."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Entity:
    """A table in the operational system. Each row is one version of an entity, so ids are not unique.

    Attributes:
        source: The table name in the source system and the bronze layer.
        silver: The name of the cleaned table in the silver layer.
        fields: Names and types of the business columns in table order, starting with the key.
        parents: The entities it references. Each foreign key has the same name as its parent's key.
        amount: The monetary column, if any.
    """

    source: str
    silver: str
    fields: Mapping[str, str]
    parents: tuple["Entity", ...] = ()
    amount: str | None = None

    @property
    def key(self) -> str:
        return next(iter(self.fields))

    @property
    def columns(self) -> list[str]:
        """The columns of a record version. Other source columns are not propagated past the bronze layer."""
        return [*self.fields, "created_at", "updated_at"]

    @property
    def schema(self) -> str:
        """The DDL schema of an extract, including each row's arrival timestamp."""
        timestamp_fields = dict.fromkeys(
            ("created_at", "updated_at", "arrived_at"), "timestamp_ntz"
        )
        return ", ".join(
            f"{name} {dtype}"
            for name, dtype in {**self.fields, **timestamp_fields}.items()
        )


STATES = Entity(
    source="states",
    silver="silver_states",
    fields={"state_id": "bigint", "state": "string", "state_code": "string"},
)
CITIES = Entity(
    source="cities",
    silver="silver_cities",
    fields={"city_id": "bigint", "city": "string", "state_id": "bigint"},
    parents=(STATES,),
)
DEALERSHIPS = Entity(
    source="dealerships",
    silver="silver_dealerships",
    fields={"dealership_id": "bigint", "dealership": "string", "city_id": "bigint"},
    parents=(CITIES,),
)
CUSTOMERS = Entity(
    source="customers",
    silver="silver_customers",
    fields={
        "customer_id": "bigint",
        "customer": "string",
        "address": "string",
        "dealership_id": "bigint",
    },
    parents=(DEALERSHIPS,),
)
SELLERS = Entity(
    source="sellers",
    silver="silver_sellers",
    fields={"seller_id": "bigint", "seller": "string", "dealership_id": "bigint"},
    parents=(DEALERSHIPS,),
)
VEHICLES = Entity(
    source="vehicles",
    silver="silver_vehicles",
    fields={
        "vehicle_id": "bigint",
        "vehicle": "string",
        "vehicle_type": "string",
        "list_price": "decimal(10,3)",
    },
    amount="list_price",
)
SALES = Entity(
    source="vehicle_sales",
    silver="silver_sales",
    fields={
        "sale_id": "bigint",
        "vehicle_id": "bigint",
        "dealership_id": "bigint",
        "seller_id": "bigint",
        "customer_id": "bigint",
        "amount_paid": "decimal(10,3)",
        "sold_at": "timestamp_ntz",
    },
    parents=(VEHICLES, DEALERSHIPS, SELLERS, CUSTOMERS),
    amount="amount_paid",
)

ENTITIES = (STATES, CITIES, DEALERSHIPS, CUSTOMERS, SELLERS, VEHICLES, SALES)
SOURCE_TABLES = tuple(entity.source for entity in ENTITIES)

# Redundant copies maintained by other systems. Only the audits read them.
CONTROL_TABLES = ("customer_totals", "purchase_list")

# Small, manually maintained tables. Price band rows with the same published_at form one version.
LOOKUP_SCHEMAS = {
    "state_regions": "state_code string, state string, region string, region_order int",
    "type_synonyms": "source_type string, standard_type string, category string, type_order int",
    "price_bands": (
        "segment string, min_price decimal(10,2), max_price decimal(10,2), segment_order int, "
        "description string, published_at timestamp_ntz"
    ),
}
LOOKUP_TABLES = tuple(LOOKUP_SCHEMAS)
