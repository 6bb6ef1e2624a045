"""Publish a selection of warehouse tables in dependency order."""

from collections.abc import Collection, Iterable

from forecourt.frames import TableProvider
from forecourt.models.catalog import (
    AUDITS,
    DIMENSIONS,
    FACT,
    MARTS,
    MODELS,
    SILVER_MODELS,
    model_names,
)
from forecourt.plans.ingest import EXTRACTED_TABLES, copy_table
from forecourt.plans.mart_refresh import refresh_mart
from forecourt.plans.run import RunContext
from forecourt.plans.snapshots import snapshot_price_bands
from forecourt.plans.warehouse import BAND_HISTORY, LAYER_BY_TABLE, Warehouse
from forecourt.sources.schemas import LOOKUP_TABLES

# Tables depend only on earlier levels, so those within a level are written concurrently.
DEPENDENCY_LEVELS = (
    (*EXTRACTED_TABLES, *LOOKUP_TABLES),
    (*model_names(SILVER_MODELS), BAND_HISTORY),
    model_names(DIMENSIONS),
    (FACT.name,),
    (*model_names(MARTS), *model_names(AUDITS)),
)
ALL_TABLES = tuple(name for level in DEPENDENCY_LEVELS for name in level)

_TABLE_INPUTS = {
    BAND_HISTORY: ("price_bands",),
    **{name: model.inputs for name, model in MODELS.items()},
}


def publish(
    source: TableProvider,
    warehouse: Warehouse,
    run: RunContext,
    names: Collection[str] = ALL_TABLES,
) -> None:
    """Copy, load or create a view for each named table. Raw tables are read from ``source``."""

    def publish_table(name: str) -> None:
        match LAYER_BY_TABLE[name]:
            case "bronze" | "control" | "lookup":
                copy_table(source, warehouse, run, name)
            case "snapshot":
                snapshot_price_bands(warehouse.table(name), warehouse["price_bands"])
            case "audit":
                warehouse.publish_audit(name)
            case "gold" if (
                warehouse.settings.incremental_marts and MODELS[name] in MARTS
            ):
                refresh_mart(warehouse, MODELS[name], run)
            case _:
                warehouse.load(name, run)

    if unknown := set(names) - set(ALL_TABLES):
        raise ValueError(f"Unknown tables: {', '.join(sorted(unknown))}")
    for level in DEPENDENCY_LEVELS:
        warehouse.for_each([name for name in level if name in names], publish_table)


def with_downstream_tables(names: Iterable[str]) -> set[str]:
    """Return the given tables and all their direct and transitive dependents."""
    selected = set(names)
    for name in ALL_TABLES:
        if selected.intersection(_TABLE_INPUTS.get(name, ())):
            selected.add(name)
    return selected


def with_upstream_tables(names: Iterable[str]) -> set[str]:
    """Return the given tables and all their upstream dependencies, including raw tables."""
    selected = set(names)
    for name in reversed(ALL_TABLES):
        if name in selected:
            selected.update(_TABLE_INPUTS.get(name, ()))
    return selected
