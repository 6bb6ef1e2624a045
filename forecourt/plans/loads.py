"""Jobs that load and validate a warehouse. Each job is logged as a run.

Every table is committed independently, and every step reads its state from storage. The steps are
idempotent, so a failed job can safely be rerun.
"""

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import timedelta

from forecourt.frames import TableProvider
from forecourt.models.catalog import REVENUE_GAPS
from forecourt.plans.inventory import audit_row_counts, count_rows
from forecourt.plans.publishing import ALL_TABLES, publish, with_downstream_tables
from forecourt.plans.records import RunRecord
from forecourt.plans.run import RunContext, utc_now
from forecourt.plans.stages import (
    QUALITY_GATE_STAGE,
    STAGE_TABLES,
    LoadOutcome,
    StageFailedError,
    StageOutcome,
    all_checks,
    model_checks,
)
from forecourt.plans.warehouse import Warehouse
from forecourt.quality.evaluation import CheckResult, QualityError
from forecourt.quality.gate import blocking_warnings, gate_result
from forecourt.storage.table import SchemaMismatchError

log = logging.getLogger(__name__)


def daily_load(
    source: TableProvider, warehouse: Warehouse, run: RunContext
) -> LoadOutcome:
    """Publish and validate each stage in order, raising `StageFailedError` before bad data reaches the next layer.

    The raw tables are not validated, because they are expected to contain bad data that the silver layer cleans up.
    """
    outcome = LoadOutcome()
    checks_by_stage = model_checks(run, warehouse.settings)
    with RunRecord(warehouse, run) as run_record:
        for stage, table_names in STAGE_TABLES.items():
            publish(source, warehouse, run, table_names)
            if stage == QUALITY_GATE_STAGE:
                failed_checks = _evaluate_quality_gate(run_record)
                results = [gate_result(failed_checks)]
            else:
                results = run_record.check(
                    {stage: checks_by_stage.get(stage, [])}, warehouse
                )
                failed_checks = [
                    result.check_name for result in results if result.failed
                ]
            outcome.stages[stage] = StageOutcome(
                _count_published_rows(warehouse, table_names, results), results
            )
            log.info(
                "Stage %s has published %d rows", stage, outcome.stages[stage].row_count
            )
            if failed_checks:
                raise StageFailedError(stage, failed_checks, outcome)
    return outcome


def build(
    source: TableProvider,
    warehouse: Warehouse,
    run: RunContext,
    table_names: Collection[str] = ALL_TABLES,
) -> list[CheckResult]:
    """Publish the named tables (by default all), then run their checks. Failed checks are recorded, not raised."""
    with RunRecord(warehouse, run) as run_record:
        publish(source, warehouse, run, table_names)
        return _check_tables(run_record, table_names)


def rebuild(
    source: TableProvider,
    warehouse: Warehouse,
    run: RunContext,
    changed_tables: Collection[str],
) -> list[CheckResult]:
    """Run `build` on all tables, with a full refresh of only ``changed_tables`` and their downstream tables.

    Use this to recover when an upsert is rejected because a column was added to or removed from a model.
    """
    return build(
        source,
        warehouse,
        replace(run, refreshed=frozenset(with_downstream_tables(changed_tables))),
    )


def refresh(
    source: TableProvider,
    warehouse: Warehouse,
    run: RunContext,
    table_names: Collection[str],
) -> set[str]:
    """Publish the named tables and their downstream tables, and return the names of all tables published."""
    stale_tables = with_downstream_tables(table_names)
    with RunRecord(warehouse, run):
        publish(source, warehouse, run, stale_tables)
    return stale_tables


def check(
    warehouse: Warehouse, run: RunContext, table_names: Collection[str] = ALL_TABLES
) -> list[CheckResult]:
    """Run the checks for the named tables (by default all) against the stored data."""
    with RunRecord(warehouse, run) as run_record:
        return _check_tables(run_record, table_names)


def with_retries[T](
    job: Callable[[RunContext], T],
    run: RunContext,
    max_retries: int = 2,
    pause: timedelta = timedelta(minutes=5),
) -> T:
    """Run a job, retrying up to ``max_retries`` times. Data quality and schema mismatch errors are not retried."""
    for attempt in range(1, max_retries + 1):
        try:
            return job(run)
        except (QualityError, SchemaMismatchError):
            raise
        except Exception as error:
            log.warning(
                "Attempt %d of run %s failed, trying again in %s: %s",
                attempt,
                run.run_id,
                pause,
                error,
            )
        time.sleep(pause.total_seconds())
        run = replace(run, started_at=utc_now())
    return job(run)


def _check_tables(
    run_record: RunRecord, table_names: Collection[str]
) -> list[CheckResult]:
    warehouse = run_record.warehouse
    checks_by_stage = all_checks(run_record.run, warehouse.settings)
    selected_tables = set(table_names)
    if selected_tables.issuperset(REVENUE_GAPS.inputs):
        selected_tables.add(REVENUE_GAPS.name)
    selected_checks = {
        stage: [c for c in checks if c.table in selected_tables]
        for stage, checks in checks_by_stage.items()
    }
    run_record.check(selected_checks, warehouse)
    if run_record.results:
        _evaluate_quality_gate(run_record)
    return run_record.results


def _evaluate_quality_gate(run_record: RunRecord) -> list[str]:
    """Record the quality gate result, and return the run's stored warnings that are not in ``known_warnings``."""
    unexpected_warnings = blocking_warnings(
        run_record.report(), run_record.warehouse.settings.known_warnings
    )
    run_record.store({QUALITY_GATE_STAGE: [gate_result(unexpected_warnings)]})
    return unexpected_warnings


def _count_published_rows(
    warehouse: Warehouse, table_names: Collection[str], results: list[CheckResult]
) -> int:
    audit_counts = audit_row_counts(results)
    tables_to_count = [name for name in table_names if name not in audit_counts]
    return count_rows(warehouse, tables_to_count) + sum(
        audit_counts.get(name, 0) for name in table_names
    )
