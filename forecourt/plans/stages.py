"""Load stages and their tables, checks and outcomes."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from forecourt.frames import from_records
from forecourt.models.catalog import (
    AUDITS,
    DIMENSIONS,
    FACT,
    MARTS,
    SILVER_MODELS,
    model_names,
)
from forecourt.plans.ingest import EXTRACTED_TABLES
from forecourt.plans.run import RunContext
from forecourt.plans.warehouse import BAND_HISTORY
from forecourt.quality import suites
from forecourt.quality.checks import Check
from forecourt.quality.evaluation import CheckResult, QualityError, Status
from forecourt.settings import Settings
from forecourt.sources.schemas import LOOKUP_TABLES

QUALITY_GATE_STAGE = "gate"

STAGE_TABLES = {
    "ingest": EXTRACTED_TABLES,
    "lookups": LOOKUP_TABLES,
    "snapshot": (BAND_HISTORY,),
    "silver": model_names(SILVER_MODELS),
    "star": model_names([*DIMENSIONS, FACT]),
    "marts": model_names(MARTS),
    "revenue_check": (),
    "audits": model_names(AUDITS),
    QUALITY_GATE_STAGE: (),
}


def all_checks(run: RunContext, settings: Settings) -> dict[str, list[Check]]:
    """Return the checks for raw tables and models, keyed by stage."""
    return {
        "ingest": suites.bronze_checks(),
        "lookups": suites.lookup_checks(settings),
        **model_checks(run, settings),
    }


def model_checks(run: RunContext, settings: Settings) -> dict[str, list[Check]]:
    """Return the checks for all warehouse models, keyed by stage."""
    return {
        "silver": suites.silver_checks(run.today, settings),
        "star": suites.star_checks(settings),
        "marts": suites.mart_checks(settings),
        "revenue_check": suites.revenue_checks(),
        "audits": suites.audit_checks(),
    }


@dataclass(frozen=True)
class StageOutcome:
    """The row count of a stage's published tables and the results of its checks."""

    row_count: int
    results: list[CheckResult]


@dataclass(frozen=True)
class LoadOutcome:
    """Stage outcomes keyed by stage name. Stages without an entry were skipped."""

    stages: dict[str, StageOutcome] = field(default_factory=dict)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a summary with one row per load stage."""
        rows = [
            {"stage_no": stage_no, "stage": name, **self._summary(name)}
            for stage_no, name in enumerate(STAGE_TABLES, 1)
        ]
        counts_schema = "row_count bigint, checks bigint, failed bigint, warned bigint"
        return from_records(
            spark, rows, f"stage_no int, stage string, status string, {counts_schema}"
        )

    def _summary(self, name: str) -> dict:
        if name not in self.stages:
            return {"status": "skipped"}
        results = self.stages[name].results
        failed_count = sum(result.failed for result in results)
        return {
            "status": "failed" if failed_count else "ok",
            "row_count": self.stages[name].row_count,
            "checks": len(results),
            "failed": failed_count,
            "warned": sum(result.status is Status.WARN for result in results),
        }


class StageFailedError(QualityError):
    """Raised when the checks in ``culprits`` stop a load at ``stage``. ``outcome`` holds the results so far."""

    def __init__(self, stage: str, blocking_checks: list[str], outcome: LoadOutcome):
        super().__init__(
            f"The load stopped at stage {stage} because of {', '.join(blocking_checks)}"
        )
        self.stage = stage
        self.culprits = blocking_checks
        self.outcome = outcome
