"""Registry of streaming jobs, each with its own tables in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt.frames import TableProvider
from forecourt.plans.run import RunContext
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.schemas import CUSTOMERS, SALES, Entity
from forecourt.storage.table import Table
from forecourt.streaming import monitoring, orphans, revenue, sales
from forecourt.streaming.arrivals import read_arrivals

_SALES_LAYOUT = {"partition_by": "month", "sort_by": [SALES.key]}

# The result and state tables backing each live table, with their partitioning and sort order.
LIVE_TABLES = {
    "live_silver_sales": {"result": _SALES_LAYOUT},
    "live_fact_sales": {"result": _SALES_LAYOUT},
    "live_dealership_revenue": {
        "sales": _SALES_LAYOUT,
        "result": {"partition_by": "month"},
    },
    "live_arrival_checks": {"result": {}},
    "live_orphan_sales": {
        "sales": _SALES_LAYOUT,
        "customer_ids": {"partition_by": "arrived_in", "sort_by": [CUSTOMERS.key]},
        "result": {},
    },
}


class LiveTable:
    """A table from `LIVE_TABLES`, stored with its state and checkpoint in the warehouse's ``live`` folder.

    Batch loads never write to that folder, so batch and streaming jobs can run concurrently.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name
        self._location = f"{warehouse.location}/live/{name}"
        self.parts = {
            part: Table(warehouse.spark, f"{self._location}/{part}", **layout)
            for part, layout in LIVE_TABLES[name].items()
        }

    def read(self) -> DataFrame:
        """Read the result as of the last completed batch, excluding internal columns."""
        df = self.parts["result"].read()
        return df.drop(*(column for column in df.columns if column.startswith("_")))

    def start(
        self,
        landing_dir: str,
        run: RunContext,
        *,
        every: str | None = None,
        files_per_batch: int | None = None,
        dimensions: TableProvider | None = None,
    ) -> StreamingQuery:
        """Start the streaming job, resuming from its checkpoint.

        Args:
            landing_dir: The landing folder, with a subfolder for each source table.
            run: The run context whose id is added to the written rows.
            every: The trigger interval. If omitted, the job processes the available files and stops.
            files_per_batch: The maximum number of files per micro-batch.
            dimensions: The source of prices and geography for the fact table. Defaults to the warehouse.
        """

        def read_stream(entity: Entity) -> DataFrame:
            return read_arrivals(
                self.warehouse.spark,
                f"{landing_dir}/{entity.source}",
                entity,
                files_per_batch,
            )

        stream = read_stream(SALES)
        parts = self.parts
        result = self.parts["result"]
        match self.name:
            case "live_silver_sales":
                job = sales.upsert_sales(stream, result, run.run_id)
            case "live_fact_sales":
                job = sales.upsert_fact(
                    stream, dimensions or self.warehouse, result, run.run_id
                )
            case "live_dealership_revenue":
                job = revenue.dealership_revenue(stream, parts["sales"], result)
            case "live_arrival_checks":
                job = monitoring.arrival_checks(
                    stream, result, self.warehouse.settings.lookback
                )
            case "live_orphan_sales":
                customers = read_stream(CUSTOMERS)
                job = orphans.sales_without_customer(
                    stream, customers, parts["sales"], parts["customer_ids"], result
                )
        return job.start(f"{self._location}/checkpoint", every)
