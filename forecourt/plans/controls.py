"""Reconciliation of customers and sales against any number of control tables from external systems."""

from forecourt.frames import TableProvider
from forecourt.models import audits
from forecourt.plans.ingest import ingest
from forecourt.plans.records import RunRecord
from forecourt.plans.run import RunContext
from forecourt.plans.warehouse import Warehouse
from forecourt.quality.checks import must_be_empty
from forecourt.storage.views import publish_view

ALL_CONTROLS_VIEW = "audit_all_controls"


def reconcile_controls(
    source: TableProvider, warehouse: Warehouse, run: RunContext
) -> str:
    """Ingest the control tables named in the warehouse settings, and reconcile silver customers and sales with them.

    Return the name of a view with a row for each mismatched control. Mismatches are recorded as a warning
    and do not fail the run. A control missing from the source raises `IngestError` with its name.
    """
    settings = warehouse.settings
    view_name = warehouse.view_name(ALL_CONTROLS_VIEW, "audit")
    with RunRecord(warehouse, run) as run_record:
        ingest(source, warehouse, run, warehouse.named_controls)
        for name in ("silver_customers", "silver_sales"):
            warehouse.ensure_view(name)
        statement = audits.all_control_mismatches(
            warehouse.view_name("silver_customers"),
            audits.control_relations(settings.customer_controls, warehouse.view_name),
            warehouse.view_name("silver_sales"),
            audits.control_relations(settings.sales_controls, warehouse.view_name),
            settings.tolerance,
        )
        publish_view(warehouse.spark, view_name, statement)
        mismatch_check = must_be_empty(ALL_CONTROLS_VIEW).as_warning()
        run_record.check(
            {"audits": [mismatch_check]},
            {ALL_CONTROLS_VIEW: warehouse.spark.table(view_name)},
        )
    return view_name
