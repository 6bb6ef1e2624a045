"""End-to-end tests for the CLI, from argument parsing to exit codes."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt import cli
from forecourt.plans.warehouse import Warehouse
from forecourt.settings import Settings
from tests.comparison import sorted_rows


@pytest.fixture
def forecourt(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command against the test's temporary warehouse."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command, *args: cli.main([command, "--target", str(tmp_path), *args])


def test_partial_build_can_be_listed_and_queried(forecourt, rough_dir, capsys):
    assert (
        forecourt("build", "--source", rough_dir, "--run-id", "by-hand", "dim_region")
        == 0
    )
    assert forecourt("status") == 0
    assert forecourt("sql", "SELECT region, _run_id FROM dim_region") == 0
    stdout = capsys.readouterr().out
    assert all(word in stdout for word in ("state_regions", "Northeast", "by-hand"))
    assert "vehicle_sales" not in stdout


def test_failed_checks_return_bad_data_exit_code_and_expose_violations(
    forecourt, rough_dir, caplog, capsys
):
    assert forecourt("build", "--source", rough_dir, "states") == cli.EXIT_BAD_DATA
    assert "states.state_id.unique" in caplog.text
    assert forecourt("violations", "states.state_id.unique") == 0
    assert "|state_id|row_count|" in capsys.readouterr().out


def test_outage_during_checks_retries_twice_and_returns_failure_exit_code(
    spark, forecourt, tmp_path, monkeypatch
):
    failing_df = spark.range(1).select(F.raise_error("executor lost"), "id")
    monkeypatch.setattr("forecourt.plans.loads.STAGE_TABLES", {"silver": ()})
    monkeypatch.setattr(
        "forecourt.quality.evaluation.count_failures", lambda checks, tables: failing_df
    )
    assert (
        forecourt("daily", "--source", str(tmp_path), "--retry-pause", "0")
        == cli.EXIT_FAILURE
    )
    end_events = Warehouse(spark, str(tmp_path))["run_log"].where("event = 'end'")
    assert sorted_rows(end_events, "errors", "failures") == [(1, 0)] * 3


def test_quarantined_rows_appear_in_ageing_report(forecourt, rough_dir, capsys):
    assert forecourt("quarantine", "--source", rough_dir) == 0
    capsys.readouterr()
    assert forecourt("ageing") == 0
    assert "seller_id.not_null" in capsys.readouterr().out


@pytest.mark.usefixtures("forecourt")
def test_query_writes_results_to_output_directory(spark, rough_dir, tmp_path):
    output_dir = str(tmp_path / "regions")
    assert (
        cli.main(["query", "dim_region", "--source", rough_dir, "--output", output_dir])
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 5


def test_rejects_unknown_table(forecourt):
    with pytest.raises(SystemExit):
        forecourt("check", "silver_boats")


def test_settings_are_read_from_toml():
    settings = Settings.from_toml(
        'lookback_minutes = 90\ntolerance = 0.05\nregions = ["Isles"]'
    )
    assert settings == Settings(
        lookback=timedelta(minutes=90), tolerance=Decimal("0.05"), regions=("Isles",)
    )
