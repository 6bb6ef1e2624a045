"""Append-only logging of run start and end events and check results."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from itertools import chain, islice

from pyspark.sql import DataFrame

from forecourt import __version__
from forecourt.frames import TableProvider, from_records
from forecourt.plans.run import RunContext, utc_now
from forecourt.plans.warehouse import Warehouse
from forecourt.quality.checks import Check
from forecourt.quality.evaluation import (
    REPORT_SCHEMA,
    CheckResult,
    QualityError,
    Status,
    run_checks,
)

LOG_SCHEMA = (
    "run_id string, event string, occurred_at timestamp_ntz, target string, version string, "
    "steps bigint, errors bigint, failures bigint, warnings bigint"
)


class RunRecord:
    """Records the events and check results of one run attempt.

    As a context manager, it logs the start and end of the run, even if an exception is raised. The end event
    summarizes the run's checks; an exception other than `QualityError` counts as an extra step with error status.
    """

    def __init__(self, warehouse: Warehouse, run: RunContext):
        self.warehouse = warehouse
        self.run = run
        self.results: list[CheckResult] = []

    def __enter__(self) -> "RunRecord":
        self.warehouse.confirm_reachable()
        self._log("start")
        return self

    def __exit__(self, kind, error, traceback) -> None:
        status_counts = Counter(result.status for result in self.results)
        if error is not None and not isinstance(error, QualityError):
            status_counts[Status.ERROR] += 1
        self._log(
            "end",
            steps=status_counts.total(),
            errors=status_counts[Status.ERROR],
            failures=status_counts[Status.FAIL],
            warnings=status_counts[Status.WARN],
        )

    def check(
        self, checks_by_stage: Mapping[str, Sequence[Check]], tables: TableProvider
    ) -> list[CheckResult]:
        """Evaluate the checks of one or more stages in a single batch and store their results."""
        results = run_checks(list(chain(*checks_by_stage.values())), tables)
        remaining = iter(results)
        self.store(
            {
                stage: list(islice(remaining, len(checks)))
                for stage, checks in checks_by_stage.items()
            }
        )
        return results

    def store(self, results_by_stage: Mapping[str, Sequence[CheckResult]]) -> None:
        """Append results to the ``check_results`` log, tagged with their stage and this run's metadata."""
        rows = [
            {"stage": stage, **asdict(result)}
            for stage, results in results_by_stage.items()
            for result in results
        ]
        if rows:
            report = from_records(
                self.warehouse.spark, rows, f"stage string, {REPORT_SCHEMA}"
            )
            self.warehouse.log("check_results").append(self.run.stamp(report))
            self.results += chain(*results_by_stage.values())

    def report(self) -> DataFrame:
        """Return this attempt's stored check results, excluding other runs and earlier attempts."""
        return self.warehouse["check_results"].where(self.run.own_rows())

    def _log(self, event: str, **summary: int) -> None:
        row = {
            "run_id": self.run.run_id,
            "event": event,
            "occurred_at": utc_now().replace(tzinfo=None),
            "target": self.warehouse.name,
            "version": __version__,
            **summary,
        }
        self.warehouse.log("run_log").append(
            from_records(self.warehouse.spark, [row], LOG_SCHEMA)
        )
