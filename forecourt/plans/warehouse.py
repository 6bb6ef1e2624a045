"""Warehouse storage, with one subfolder per layer, and loading of individual models."""

import logging
import re
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.frames import TableNotFoundError, TableProvider
from forecourt.models.audits import control_table
from forecourt.models.catalog import (
    AUDITS,
    FACT,
    GOLD_MODELS,
    MODELS,
    REVENUE_GAPS,
    SILVER_MODELS,
    Model,
    Silver,
    model_names,
)
from forecourt.models.fact import VEHICLE_COLUMNS
from forecourt.operators.incremental import load_limit, modified_since
from forecourt.operators.joins import has_only_broadcast_joins
from forecourt.operators.membership import might_match_keys
from forecourt.operators.versions import find_duplicate_keys
from forecourt.plans.run import RunContext
from forecourt.session import run_concurrently, warn_if_skew_undetectable
from forecourt.settings import DEFAULTS, Settings
from forecourt.sources.schemas import CONTROL_TABLES, LOOKUP_TABLES, SOURCE_TABLES
from forecourt.storage.folder import Folder
from forecourt.storage.log import AppendOnlyLog
from forecourt.storage.scratch import COMPACT_CODEC, materialize, create_scratch_folder
from forecourt.storage.table import Table, rebalance_by, is_colocated
from forecourt.storage.views import GLOBAL_TEMP_DATABASE, publish_view

log = logging.getLogger(__name__)

BAND_HISTORY = "snapshot_price_bands"
CUSTOMER_HISTORY = "snapshot_customers"
ACCEPTED_SALES = "accepted_sales"
HELD_SALES = "held_sales"
RELEASED_SALES = "released_sales"
DELETED_IDS = "deleted_ids"

# Metadata key for the input versions that a table was built from.
INPUT_VERSIONS = "input_versions"

LAYERS = {
    "bronze": SOURCE_TABLES,
    "control": CONTROL_TABLES,
    "lookup": LOOKUP_TABLES,
    "snapshot": (BAND_HISTORY, CUSTOMER_HISTORY),
    "silver": model_names(SILVER_MODELS),
    "gold": model_names(GOLD_MODELS),
    "audit": model_names(AUDITS),
    "quarantine": (ACCEPTED_SALES, HELD_SALES, RELEASED_SALES),
    "deletions": (DELETED_IDS,),
    "records": ("run_log", "check_results"),
}
LAYER_BY_TABLE = {name: layer for layer, names in LAYERS.items() for name in names}
STORED_TABLES = tuple(
    name for name, layer in LAYER_BY_TABLE.items() if layer not in ("audit", "records")
)

_LAYERS_WITH_VIEWS = ("control", "silver", "gold", "quarantine", "deletions")
_PARTITION_COLUMNS = {
    "snapshot": "valid_to",
    "quarantine": "month",
    "deletions": "table_name",
}
_NON_MATERIALIZED_MODELS = model_names([*AUDITS, REVENUE_GAPS])


class Warehouse:
    """The tables under one location. All state is persisted, so any session can resume another's work.

    ``warehouse[name]`` reads a table, or computes an audit from the current tables.
    Other sessions query the same data through `view_name`. The warehouse ``name`` defaults to its
    folder name and appears in view names and the run log.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        settings: Settings = DEFAULTS,
        name: str | None = None,
    ):
        self.spark = spark
        self.settings = settings
        self._folder = Folder(spark, location)
        self.name = name or re.sub(
            r"\W", "_", self.location.rpartition("/")[2], flags=re.ASCII
        )
        self.named_controls = {
            *map(control_table, (*settings.customer_controls, *settings.sales_controls))
        }
        self._layer_of = dict.fromkeys(self.named_controls, "control") | LAYER_BY_TABLE
        self._is_temporary = False
        self._tables: dict[str, Table] = {}
        warn_if_skew_undetectable(spark)

    @classmethod
    def temporary(
        cls, spark: SparkSession, settings: Settings = DEFAULTS
    ) -> "Warehouse":
        """Create an empty warehouse in cluster scratch space. It and its views last until the application ends."""
        warehouse = cls(spark, create_scratch_folder(spark, "warehouse"), settings)
        warehouse._is_temporary = True
        return warehouse

    @classmethod
    def reopened(
        cls, existing: "Warehouse", settings: Settings | None = None
    ) -> "Warehouse":
        """Reopen a warehouse from its persisted state, as a new session would."""
        warehouse = cls(
            existing.spark,
            existing.location,
            settings or existing.settings,
            existing.name,
        )
        warehouse._is_temporary = existing._is_temporary
        return warehouse

    @property
    def location(self) -> str:
        return self._folder.location

    def __getitem__(self, name: str) -> DataFrame:
        if name in _NON_MATERIALIZED_MODELS:
            return MODELS[name].build(self, self.settings)
        return self._storage(name).read()

    def __contains__(self, name: str) -> bool:
        if name in _NON_MATERIALIZED_MODELS:
            return all(table in self for table in MODELS[name].inputs)
        return name in self._layer_of and self._storage(name).exists()

    def table(self, name: str) -> Table:
        """Return a table's storage handle, whether or not it has been written yet."""
        if name not in (*STORED_TABLES, *self.named_controls):
            raise TableNotFoundError(name)
        if name not in self._tables:
            layer = self._layer_of[name]
            view = self.view_name(name) if layer in _LAYERS_WITH_VIEWS else None
            self._tables[name] = Table(
                self.spark,
                f"{self.location}/{layer}/{name}",
                view=view,
                **_get_storage_layout(name, layer),
            )
        return self._tables[name]

    def log(self, name: str) -> AppendOnlyLog:
        """Return the named append-only log in the records layer."""
        return AppendOnlyLog(self.spark, f"{self.location}/records/{name}")

    def confirm_reachable(self) -> None:
        """Fail fast if the location cannot be reached or created."""
        self._folder.create()

    def load(
        self, name: str, run: RunContext, source: TableProvider | None = None
    ) -> None:
        """Build a model from ``source`` (this warehouse by default) and write it with run metadata.

        If the model has a key and its table exists, only rows changed since the high-water mark are
        upserted. Source deletions are not propagated. A full refresh overwrites the table instead.
        """
        model, table = MODELS[name], self.table(name)
        inputs = {
            input_name: (self if source is None else source)[input_name]
            for input_name in model.inputs
        }
        if model.key and table.exists() and not run.rebuilds(name):
            cutoff = load_limit(table.high_water_mark(), self.settings.lookback)
            log.info("Loading %s with the rows changed since %s", name, cutoff)
            inputs[model.inputs[0]] = modified_since(inputs[model.inputs[0]], cutoff)
            table.upsert(run.stamp(model.build(inputs, self.settings)), [model.key])
        else:
            log.info("Building %s in full", name)
            metadata = self.input_notes(model) if source is None else {}
            df = (
                self._from_storage(model, inputs)
                if source is None
                else model.build(inputs, self.settings)
            )
            if source is not None and model is FACT and has_only_broadcast_joins(df):
                # External input may be unclustered, and is cheaper to rebalance before the lookups add columns.
                inputs[model.inputs[0]] = rebalance_by(
                    inputs[model.inputs[0]], model.partition_by
                )
                df = model.build(inputs, self.settings)
            table.replace(run.stamp(df), metadata, gathered=model.gathered)

    def input_notes(self, model: Model) -> dict:
        """Return lineage metadata with the current versions of a model's stored inputs."""
        return {
            INPUT_VERSIONS: {
                name: self.table(name).version().number for name in model.inputs
            }
        }

    def for_each(self, names: Iterable[str], action: Callable[[str], object]) -> None:
        """Apply an action to the named tables concurrently."""
        run_concurrently(
            self.spark,
            [partial(action, name) for name in names],
            self.settings.concurrent_tables,
        )

    def view_name(self, name: str, layer: str | None = None) -> str:
        """Return the SQL name of a table or audit, such as ``sales_gold.fact_sales`` in a warehouse named sales."""
        database = f"{self.name}_{layer or self._layer_of[name]}"
        return (
            f"{GLOBAL_TEMP_DATABASE}.{database}_{name}"
            if self._is_temporary
            else f"{database}.{name}"
        )

    def publish_audit(self, name: str) -> None:
        """Create an audit view over its input views, so that it reflects every subsequent load."""
        for table in MODELS[name].inputs:
            self.ensure_view(table)
        publish_view(
            self.spark,
            self.view_name(name),
            MODELS[name].statement(self.view_name, self.settings),
        )

    def ensure_view(self, name: str) -> None:
        """Register a stored table's view if it is missing from the catalog."""
        if not self.spark.catalog.tableExists(self.view_name(name)):
            self.table(name).register()

    def _from_storage(self, model: Model, inputs: dict[str, DataFrame]) -> DataFrame:
        """Build a model in full from stored inputs, which are cheap to scan more than once."""
        if isinstance(model, Silver):
            return self._cleaned(model, inputs)
        df = model.build(inputs, self.settings)
        if model is FACT and not has_only_broadcast_joins(df):
            # Spark overestimates the size of a projection of a wide table. Materializing it may allow a broadcast.
            prices = materialize(
                inputs["dim_vehicle"].select(*VEHICLE_COLUMNS), COMPACT_CODEC
            )
            return model.build(inputs | {"dim_vehicle": prices}, self.settings)
        return df

    def _cleaned(self, model: Silver, inputs: dict[str, DataFrame]) -> DataFrame:
        """Build a full silver table from stored inputs, clustered by its partition column.

        A row is shuffled only if its key may be duplicated, or if its task has few rows of its partition.
        """
        name = model.inputs[0]
        raw_df = inputs[name]
        maybe_duplicate = might_match_keys(
            find_duplicate_keys(raw_df, model.key), raw_df.count()
        )
        unique_df = model.build_unique(
            inputs | {name: raw_df.where(~maybe_duplicate)}, self.settings
        )
        deduped_df = model.build(
            inputs | {name: raw_df.where(maybe_duplicate)}, self.settings
        )
        if not model.partition_by:
            return deduped_df.unionByName(unique_df)
        colocated = is_colocated(unique_df, model.partition_by)
        return rebalance_by(
            deduped_df.unionByName(unique_df.where(~colocated)), model.partition_by
        ).unionByName(unique_df.where(colocated))

    def _storage(self, name: str) -> Table | AppendOnlyLog:
        return self.log(name) if name in LAYERS["records"] else self.table(name)


def _get_storage_layout(name: str, layer: str) -> dict:
    """Return a table's storage layout as keyword arguments for `Table`."""
    model = MODELS.get(name)
    if model and model.key:
        return {
            "partition_by": model.partition_by,
            "sort_by": [model.key],
            "change_time": "modified_at",
        }
    return {
        "partition_by": model.partition_by if model else _PARTITION_COLUMNS.get(layer)
    }
