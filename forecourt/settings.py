"""Business rules that can be configured without changing code."""

import tomllib
from dataclasses import dataclass, fields
from datetime import timedelta
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    """Configuration for loads, data quality checks and audits.

    Attributes:
        lookback: How far before a table's high-water mark an incremental load starts reading.
        tolerance: Maximum difference at which two amounts are still considered equal.
        min_discount_rate: Minimum valid discount rate; -1 means twice the list price was paid.
        max_discount_rate: Maximum valid discount rate; 1 means nothing was paid.
        regions: Region names accepted by the checks.
        segments: Price segments accepted by the checks.
        known_warnings: Checks that may warn without blocking a run.
        concurrent_tables: Maximum number of independent tables written concurrently.
        incremental_marts: Whether to overwrite only a mart's changed months instead of the whole table.
        extra_sales_columns: Additional raw sales columns passed through to silver sales and the fact table.
        customer_controls: Control tables whose row counts should match the customer count.
        sales_controls: Control tables whose row counts and ``amount_paid`` totals should reconcile with sales.
        max_deleted_share: Fraction of a table's rows that may be deleted before the extract is treated as invalid.
    """

    lookback: timedelta = timedelta(minutes=5)
    tolerance: Decimal = Decimal("0.01")
    min_discount_rate: float = -1.0
    max_discount_rate: float = 1.0
    regions: tuple[str, ...] = (
        "North",
        "Northeast",
        "Central-West",
        "Southeast",
        "South",
    )
    segments: tuple[str, ...] = ("Standard", "Premium", "Luxury")
    known_warnings: tuple[str, ...] = (
        "audit_customer_counts",
        "audit_sales_totals",
        "audit_customer_spend",
        "audit_vehicle_max_price",
    )
    concurrent_tables: int = 8
    incremental_marts: bool = False
    extra_sales_columns: tuple[str, ...] = ()
    customer_controls: tuple[str, ...] = ("customer_totals", "dealership_customers")
    sales_controls: tuple[str, ...] = ("purchase_list",)
    max_deleted_share: float = 0.1

    @classmethod
    def from_toml(cls, text: str) -> "Settings":
        """Parse settings from a TOML string. The lookback is specified as ``lookback_minutes``."""
        raw_config = tomllib.loads(text)
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in raw_config.items()
        }
        if "lookback_minutes" in values:
            values["lookback"] = timedelta(minutes=values.pop("lookback_minutes"))
        if "tolerance" in values:
            values["tolerance"] = Decimal(str(values["tolerance"]))
        if unknown_keys := values.keys() - {field.name for field in fields(cls)}:
            raise ValueError(f"Unknown settings: {', '.join(sorted(unknown_keys))}")
        return cls(**values)


DEFAULTS = Settings()
