"""Test data builders. All names, addresses and data quality issues are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.sources import schemas

TODAY = date(2025, 6, 1)
START = datetime(2025, 1, 1)
FIRST_SALE = datetime(2025, 1, 10)
LAST_SALE = datetime(2025, 2, 10)

PURCHASES_SCHEMA = "sale_id bigint, customer string, vehicle string, amount_paid decimal(10,2), sold_on date"
TOTALS_SCHEMA = (
    "customer_id bigint, customer string, dealership string, total decimal(20,2)"
)


def version(*values, at=START):
    """Build a source row with the same creation, update and arrival timestamp."""
    return (*values, at, at, at or START)


def sale(
    sale_id,
    amount,
    sold_at=START,
    *,
    vehicle=1,
    dealership=1,
    seller=1,
    customer=1,
    at=START,
):
    """Build a raw vehicle_sales row."""
    amount = None if amount is None else Decimal(amount)
    return version(
        sale_id, vehicle, dealership, seller, customer, amount, sold_at, at=at
    )


def make_source_tables(frame, **overrides):
    """Build small source tables that pass every check. Keyword arguments override a table's rows."""
    rows_by_table = {
        "states": [version(1, "Alto", "al"), version(2, "Baixo", "BX")],
        "cities": [version(1, "Porto Alto", 1), version(2, "Vila Baixa", 2)],
        "dealerships": [version(1, "Harbour Cars", 1), version(2, "Valley Cars", 2)],
        "sellers": [version(1, "Ana", 1), version(2, "Bruno", 2)],
        "customers": [
            version(1, "Carla", "1 Quay Road", 1),
            version(2, "Davi", "2 Hill Lane", 2),
        ],
        "vehicles": [
            version(1, "Comet", "hatch", Decimal(100)),
            version(2, "Titan", "van", Decimal(900)),
        ],
        "vehicle_sales": [
            sale(1, 90, FIRST_SALE, at=FIRST_SALE),
            sale(
                2,
                900,
                LAST_SALE,
                vehicle=2,
                dealership=2,
                seller=2,
                customer=2,
                at=LAST_SALE,
            ),
        ],
        "customer_totals": [
            (1, "Carla", "Harbour Cars", Decimal(90)),
            (2, "Davi", "Valley Cars", Decimal(900)),
        ],
        "purchase_list": [
            (1, "Carla", "Comet", Decimal(90), date(2025, 1, 10)),
            (2, "Davi", "Titan", Decimal(900), date(2025, 2, 10)),
        ],
        "state_regions": [("AL", "Alto", "North", 1), ("BX", "Baixo", "South", 2)],
        "type_synonyms": [("HATCH", "Hatchback", "Passenger", 1)],
        "price_bands": [
            ("Standard", Decimal(0), Decimal(500), 1, None, START),
            ("Premium", Decimal("500.01"), None, 2, None, START),
        ],
        **overrides,
    }
    schema_by_table = {
        **{entity.source: entity.schema for entity in schemas.ENTITIES},
        **schemas.LOOKUP_SCHEMAS,
        "customer_totals": TOTALS_SCHEMA,
        "purchase_list": PURCHASES_SCHEMA,
    }
    return {
        name: frame(schema_by_table[name], *rows)
        for name, rows in rows_by_table.items()
    }


def write_dirty_extract(source: Path, target: Path) -> None:
    """Copy an extract and inject rare cases: nulls, tied versions, hot keys and edge-case price bands."""
    rng = random.Random(7)
    for name in (
        *schemas.SOURCE_TABLES,
        *schemas.CONTROL_TABLES,
        *schemas.LOOKUP_TABLES,
    ):
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        if name == "price_bands":
            rows += _edge_case_bands(rows)
        elif name not in schemas.LOOKUP_TABLES:
            rows += _edge_case_versions(rows, rng)
        if name == "vehicle_sales":
            rows += _duplicate_sales(rows)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def _edge_case_versions(rows, rng):
    columns = [column for column in rows[0] if column != "arrived_at"]
    id_column, extra_rows = columns[0], []
    for row in rng.sample(rows, len(rows) // 6):
        column = rng.choice(columns)
        extra_rows += [
            row,
            {**row, rng.choice(columns): None},
            {**row, column: rng.choice(rows)[column]},
            {**row, id_column: rows[0][id_column]},
        ]
        if row.get("updated_at") and rng.random() < 0.3:
            next_updated_at = row["updated_at"] + timedelta(microseconds=1)
            extra_rows.append(
                {**row, rng.choice(columns): None, "updated_at": next_updated_at}
            )
    return extra_rows


def _duplicate_sales(sales):
    template = next(
        row for row in sales if all(value is not None for value in row.values())
    )
    return [{**template, "sale_id": -i, "seller_id": -(i % 9)} for i in range(1, 200)]


def _edge_case_bands(bands):
    latest_ts = max(band["published_at"] for band in bands)
    edge_cases = [
        ("Overlap", 150_000, 200_000, 0),
        ("Upside down", 900_000, 5, 3),
        ("Refund", -900_000, -1, 9),
    ]
    return [
        dict(
            segment=name,
            min_price=Decimal(low),
            max_price=Decimal(high),
            segment_order=order,
            published_at=latest_ts,
        )
        for name, low, high, order in edge_cases
    ]
