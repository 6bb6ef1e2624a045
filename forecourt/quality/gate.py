"""End-of-run quality gate that blocks on unexpected warnings, so they are not missed among known ones."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import safe_divide
from forecourt.quality.checks import must_be_empty
from forecourt.quality.evaluation import CheckResult, Status, build_check_result


def list_warnings(report: DataFrame, known: Collection[str]) -> DataFrame:
    """Return a report's warnings with a ``blocks`` flag, set only when the check name is not in ``known``."""
    warnings = report.where(F.col("status") == Status.WARN.value)
    return warnings.select(
        "check_name",
        "failures",
        (~F.col("check_name").isin(list(known))).alias("blocks"),
    )


def blocking_warnings(report: DataFrame, known: Collection[str]) -> list[str]:
    """Return the sorted names of checks in one run's report that warned and are not in ``known``."""
    return sorted(
        row.check_name for row in list_warnings(report, known).where("blocks").collect()
    )


def find_regressions(baseline_report: DataFrame, report: DataFrame) -> DataFrame:
    """Return checks that regressed since a baseline run, including known warnings, which the gate ignores.

    Failures are compared as a per-row ``rate`` to account for table growth. A non-passing check is also
    included if it is new, or could not be evaluated in either run.
    """
    rate = safe_divide("failures", "table_rows")
    baseline_df = baseline_report.select("check_name", "failures", rate)
    return (
        report.where(F.col("status") != Status.PASS.value)
        .join(
            baseline_df.toDF("check_name", "earlier_failures", "earlier_rate"),
            "check_name",
            "left",
        )
        .select(
            "check_name",
            "earlier_failures",
            "failures",
            "earlier_rate",
            rate.alias("rate"),
            "status",
        )
        .where(F.coalesce(F.col("rate") > F.col("earlier_rate"), F.lit(True)))
    )


def gate_result(blocking_checks: Collection[str]) -> CheckResult:
    """Build the check result for the quality gate itself."""
    return build_check_result(
        must_be_empty("unexpected_warnings"), len(blocking_checks)
    )
