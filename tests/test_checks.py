"""Tests that data quality checks list and count exactly the injected violations."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from forecourt.plans.records import RunRecord
from forecourt.plans.run import RunContext
from forecourt.plans.warehouse import Warehouse
from forecourt.quality import checks, suites
from forecourt.quality.evaluation import Status, run_checks
from forecourt.quality.gate import blocking_warnings
from tests.comparison import sorted_rows

TODAY = date(2025, 1, 10)
MIDNIGHT = datetime(2025, 1, 11)
JUST_AFTER = datetime(2025, 1, 11, microsecond=1)


@pytest.fixture
def tables(frame):
    return {
        "t": frame(
            "n int, id bigint, kind string, rate double, made timestamp_ntz, changed timestamp_ntz",
            (1, 1, "a", 0.0, MIDNIGHT, MIDNIGHT),
            (2, 2, "x", 1.0, JUST_AFTER, MIDNIGHT),
            (3, 2, "x", -1.0, MIDNIGHT, None),
            (4, None, None, None, None, None),
            (5, None, None, None, None, None),
            (6, None, "", 0.5, None, MIDNIGHT),
        ),
        "parent": frame(
            "id bigint, kind string", (1, "a"), (1, "a"), (3, ""), (None, None)
        ),
        "nothing": frame("id bigint"),
    }


def test_failure_counts_match_violation_rows(tables):
    expected = {
        checks.not_null("t", "id"): 3,
        checks.unique("t", "id"): 1,
        checks.unique("t", "n"): 0,
        checks.unique_combination("t", ["id", "kind"]): 2,
        checks.unique_combination("t", ["id", "made"]): 1,
        checks.unique_combination("t", ["id"]): 2,
        checks.accepted_values("t", "kind", ["a"]): 2,
        checks.accepted_values_from_lookup("t", "kind", "parent", "kind"): 1,
        checks.relationships("t", "id", "parent"): 2,
        checks.relationships("t", "id", "nothing"): 3,
        checks.relationships("t", "n", "t", "id"): 4,
        checks.positive("t", "rate"): 2,
        checks.in_range("t", "rate", 0, 1): 1,
        checks.in_range("t", "rate", 0, 1, inclusive=False): 3,
        checks.in_range("t", "rate", high=0): 2,
        checks.in_range("t", "rate"): 0,
        checks.not_before("t", "changed", "made"): 1,
        checks.not_far_future("t", "made", TODAY): 1,
        checks.not_null("t", "id").where(F.col("kind") == ""): 1,
        checks.not_null("t", "rate").in_latest("made"): 0,
        checks.must_be_empty("parent"): 4,
        checks.must_be_empty("nothing"): 0,
    }
    assert [result.failures for result in run_checks(list(expected), tables)] == list(
        expected.values()
    )
    assert [check.violations(tables).count() for check in expected] == list(
        expected.values()
    )


def test_missing_table_or_column_errors_only_affected_checks(tables):
    suite = [
        checks.unique("t", "n"),
        checks.not_null("absent", "id"),
        checks.unique("t", "id"),
        checks.not_null("t", "absent"),
        checks.unique("t", "id").as_warning(),
        checks.relationships("t", "n", "parent"),
    ]
    statuses = [result.status for result in run_checks(suite, tables)]
    assert statuses == [
        Status.PASS,
        Status.ERROR,
        Status.FAIL,
        Status.ERROR,
        Status.WARN,
        Status.ERROR,
    ]


def test_read_failure_is_raised_without_retry(spark, executed_plans):
    failing_df = spark.range(3).where(F.raise_error("disk on fire").isNull())
    with pytest.raises(Exception, match="disk on fire"):
        run_checks(
            [
                checks.not_null("t", "id"),
                checks.unique("t", "id"),
                checks.positive("t", "x"),
            ],
            {"t": failing_df},
        )
    assert len(executed_plans) == 1


def test_row_is_reported_once_per_violated_rule(tables):
    rules = [checks.positive("t", "rate"), checks.not_null("t", "changed")]
    assert sorted_rows(
        checks.find_row_violations(tables["t"].where("n < 4"), rules, "n")
    ) == [
        (1, "rate", "positive"),
        (3, "changed", "not_null"),
        (3, "rate", "positive"),
    ]
    with pytest.raises(ValueError, match="t.id.unique"):
        checks.find_row_violations(tables["t"], [checks.unique("t", "id")], "n")


def test_quality_gate_blocks_only_unknown_warnings_from_current_attempt(
    spark, tables, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    RunRecord(warehouse, RunContext("daily")).check(
        {"silver": [checks.unique("t", "kind").as_warning()]}, tables
    )
    record = RunRecord(warehouse, RunContext("daily"))
    stages = {
        "silver": [checks.unique("t", "id").as_warning(), checks.not_null("t", "id")],
        "audits": [checks.must_be_empty("parent").as_warning()],
    }
    record.check(stages, tables)
    assert sorted_rows(record.report(), "stage", "status") == [
        ("audits", "warn"),
        ("silver", "fail"),
        ("silver", "warn"),
    ]
    assert blocking_warnings(record.report(), known=["parent"]) == ["t.id.unique"]


@pytest.mark.usefixtures("spark")
def test_suites_have_expected_check_counts():
    all_suites = (
        suites.bronze_checks(),
        suites.lookup_checks(),
        suites.silver_checks(TODAY),
        suites.star_checks(),
        suites.mart_checks(),
        suites.revenue_checks(),
        suites.audit_checks(),
    )
    assert [len({check.name for check in suite}) for suite in all_suites] == [
        34,
        15,
        50,
        55,
        26,
        1,
        8,
    ]
