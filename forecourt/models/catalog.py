"""Model definitions for each layer: names, inputs and storage layout."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from forecourt.frames import TableProvider, run_sql
from forecourt.models import audits, dimensions, fact, marts, silver
from forecourt.settings import DEFAULTS, Settings
from forecourt.storage.scratch import materialize


@dataclass(frozen=True)
class Model:
    """A warehouse table or view.

    Attributes:
        name: The table or view name.
        transform: The function that computes the model.
        inputs: The tables passed to ``transform``, in order.
        key: The upsert key. If set, the table is loaded incrementally: recently changed rows of the first input
            are transformed and upserted on this column. Otherwise every load overwrites the table.
        partition_by: The partition column.
        options: The settings passed to ``transform`` as keyword arguments.
        gathered: Whether the output is already clustered by the partition column when built from stored inputs.
    """

    name: str
    transform: Callable
    inputs: tuple[str, ...]
    key: str | None = None
    partition_by: str | None = None
    options: tuple[str, ...] = ()
    gathered: bool = False

    def build(self, tables: TableProvider, settings: Settings = DEFAULTS) -> DataFrame:
        """Build the model from its input tables."""
        return self._apply([tables[name] for name in self.inputs], settings)

    def _apply(self, inputs: Iterable, settings: Settings, **kwargs):
        return self.transform(
            *inputs,
            **{name: getattr(settings, name) for name in self.options},
            **kwargs,
        )


class Silver(Model):
    """A model that holds the latest cleaned record for each id in its first input."""

    def build_unique(
        self, tables: TableProvider, settings: Settings = DEFAULTS
    ) -> DataFrame:
        """Like `build`, but skip the deduplication shuffle. The first input must have unique ids."""
        return self._apply(
            [tables[name] for name in self.inputs], settings, unique=True
        )


@dataclass(frozen=True)
class Mart(Model):
    """A monthly aggregate of the fact table, which is its first input.

    Attributes:
        grain: The columns that uniquely identify a row within a month.
        labels: Selectors for all dimension attributes the mart uses. Each returns a fact foreign key and its labels.
    """

    partition_by: str | None = "month"
    grain: tuple[str, ...] = ()
    labels: tuple[Callable[[TableProvider], DataFrame], ...] = ()

    @property
    def dimensions(self) -> tuple[str, ...]:
        return self.inputs[1:]


class Audit(Model):
    """An audit view. Its ``transform`` takes the SQL relations of its inputs and returns a SQL statement."""

    def statement(
        self, resolve_relation: Callable[[str], str], settings: Settings = DEFAULTS
    ) -> str:
        """Return the audit's Spark SQL statement, resolving each input name with ``resolve_relation``."""
        return self._apply(map(resolve_relation, self.inputs), settings)

    def build(self, tables: TableProvider, settings: Settings = DEFAULTS) -> DataFrame:
        statement = self.statement(lambda name: f"{{{name}}}", settings)
        return run_sql(statement, {name: tables[name] for name in self.inputs})


def _make_orphan_audit(parent: str) -> Audit:
    transform = partial(audits.orphan_sales, key=f"{parent}_id")
    return Audit(
        f"audit_orphan_{parent}", transform, ("silver_sales", f"silver_{parent}s")
    )


def _make_amount_audit(name: str, transform: Callable[..., str], *inputs: str) -> Audit:
    return Audit(name, transform, inputs, options=("tolerance",))


def _make_label_selector(
    entity: str, *columns: str
) -> Callable[[TableProvider], DataFrame]:
    return lambda tables: tables[f"dim_{entity}"].select(f"{entity}_id", *columns)


_SALES_MODEL_KWARGS = {
    "key": "sale_id",
    "partition_by": "month",
    "options": ("extra_sales_columns",),
}

SILVER_MODELS = (
    Silver("silver_states", silver.states, ("states", "state_regions"), key="state_id"),
    Silver("silver_cities", silver.cities, ("cities",), key="city_id"),
    Silver(
        "silver_dealerships", silver.dealerships, ("dealerships",), key="dealership_id"
    ),
    Silver("silver_customers", silver.customers, ("customers",), key="customer_id"),
    Silver("silver_sellers", silver.sellers, ("sellers",), key="seller_id"),
    Silver("silver_vehicles", silver.vehicles, ("vehicles",), key="vehicle_id"),
    Silver(
        "silver_sales",
        silver.sales,
        ("vehicle_sales",),
        gathered=True,
        **_SALES_MODEL_KWARGS,
    ),
)

DIMENSIONS = (
    Model("dim_state", dimensions.state, ("silver_states",)),
    Model("dim_city", dimensions.city, ("silver_cities", "silver_states")),
    Model(
        "dim_dealership",
        dimensions.dealership,
        ("silver_dealerships", "silver_cities", "silver_states"),
    ),
    Model(
        "dim_customer", dimensions.customer, ("silver_customers", "silver_dealerships")
    ),
    Model("dim_seller", dimensions.seller, ("silver_sellers", "silver_dealerships")),
    Model(
        "dim_vehicle",
        dimensions.vehicle,
        ("silver_vehicles", "type_synonyms", "price_bands"),
    ),
    Model("dim_region", dimensions.region, ("state_regions",)),
    Model("dim_segment", dimensions.segment, ("price_bands",)),
)

FACT = Model(
    "fact_sales",
    fact.sales,
    (
        "silver_sales",
        "dim_vehicle",
        "silver_dealerships",
        "silver_cities",
        "silver_states",
    ),
    gathered=True,
    **_SALES_MODEL_KWARGS,
)

MARTS = (
    Mart(
        "mart_sales_by_seller",
        marts.sales_by_seller,
        ("fact_sales", "dim_seller", "dim_dealership"),
        gathered=True,
        grain=("seller_id",),
        labels=(
            lambda tables: marts.sellers_with_dealership(
                tables["dim_seller"], tables["dim_dealership"]
            ),
        ),
    ),
    Mart(
        "mart_sales_by_dealership",
        marts.sales_by_dealership,
        ("fact_sales", "dim_dealership"),
        gathered=True,
        grain=("dealership_id",),
        labels=(_make_label_selector("dealership", *marts.DEALERSHIP_LABEL_COLUMNS),),
    ),
    Mart(
        "mart_sales_by_region",
        marts.sales_by_region,
        ("fact_sales", "dim_dealership"),
        grain=("region",),
        labels=(_make_label_selector("dealership", "region"),),
    ),
    Mart(
        "mart_discount_by_seller",
        marts.discount_by_seller,
        ("fact_sales", "dim_seller"),
        gathered=True,
        grain=("seller_id", "segment"),
        labels=(_make_label_selector("seller", *marts.SELLER_LABEL_COLUMNS),),
    ),
    Mart(
        "mart_product_mix",
        marts.product_mix,
        ("fact_sales",),
        grain=("segment", "standard_type"),
    ),
    Mart(
        "mart_monthly_summary",
        marts.monthly_summary,
        ("fact_sales", "dim_vehicle", "dim_seller"),
        labels=(
            _make_label_selector("vehicle", "vehicle"),
            _make_label_selector("seller", "seller"),
        ),
    ),
)

ORPHAN_AUDITS = tuple(
    _make_orphan_audit(parent)
    for parent in ("customer", "dealership", "vehicle", "seller")
)

RECONCILIATIONS = (
    Audit(
        "audit_customer_counts",
        audits.customer_counts,
        ("silver_customers", "customer_totals"),
    ),
    _make_amount_audit(
        "audit_sales_totals", audits.sales_totals, "silver_sales", "purchase_list"
    ),
    _make_amount_audit(
        "audit_customer_spend", audits.customer_spend, "silver_sales", "customer_totals"
    ),
    _make_amount_audit(
        "audit_vehicle_max_price",
        audits.vehicle_max_price,
        "silver_vehicles",
        "silver_sales",
        "purchase_list",
    ),
)

# Computed only for its data quality check and never published.
REVENUE_GAPS = Model(
    "revenue_gaps",
    audits.monthly_revenue,
    ("fact_sales", "mart_monthly_summary"),
    options=("tolerance",),
)

GOLD_MODELS = (*DIMENSIONS, FACT, *MARTS)
AUDITS = (*ORPHAN_AUDITS, *RECONCILIATIONS)
MODELS = {
    model.name: model for model in (*SILVER_MODELS, *GOLD_MODELS, *AUDITS, REVENUE_GAPS)
}


def model_names(models: Iterable[Model]) -> tuple[str, ...]:
    """Return the model names in order."""
    return tuple(model.name for model in models)


class DerivedTables:
    """A table provider that builds warehouse tables on demand, directly from a source.

    Use it to run a one-off query without loading a warehouse.
    """

    def __init__(self, source: TableProvider, settings: Settings = DEFAULTS):
        self._source = source
        self._settings = settings
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = (
                MODELS[name].build(self, self._settings)
                if name in MODELS
                else self._source[name]
            )
        return self._frames[name]

    def without_geography(self) -> "DerivedTables":
        """Omit the fact table's geography columns to save three joins. No mart or analysis reads them."""
        self._frames[FACT.name] = fact.add_vehicle_pricing(
            self["silver_sales"], self["dim_vehicle"]
        )
        return self

    def sharing(
        self,
        *names: str,
        columns: Sequence[str] = ("*",),
        compression: str | None = None,
    ) -> "DerivedTables":
        """Eagerly materialize ``columns`` of the named tables so that downstream models do not recompute them."""
        for name in names:
            self._frames[name] = materialize(self[name].select(*columns), compression)
        return self
