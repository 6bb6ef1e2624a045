"""Command-line interface. Exits with 0 on success, `EXIT_BAD_DATA` on failed checks and `EXIT_FAILURE` otherwise."""

import logging
import os
import re
import tomllib
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections import ChainMap
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics.ageing import quarantine_ageing
from forecourt.frames import TableProvider
from forecourt.models.catalog import DerivedTables
from forecourt.plans import loads
from forecourt.plans.backfill import backfill_sales
from forecourt.plans.controls import reconcile_controls
from forecourt.plans.deletions import propagate_deletions
from forecourt.plans.inventory import build_inventory
from forecourt.plans.publishing import ALL_TABLES, with_upstream_tables
from forecourt.plans.quarantine import load_with_quarantine
from forecourt.plans.run import RunContext, utc_now
from forecourt.plans.snapshots import snapshot_customers
from forecourt.plans.stages import StageFailedError, all_checks
from forecourt.plans.warehouse import (
    CUSTOMER_HISTORY,
    HELD_SALES,
    RELEASED_SALES,
    STORED_TABLES,
    Warehouse,
)
from forecourt.quality.evaluation import CheckResult, QualityError, Status
from forecourt.queries.index import QUERIES
from forecourt.session import build_session
from forecourt.settings import DEFAULTS, Settings
from forecourt.sources.database import DatabaseSource
from forecourt.sources.extracts import ParquetSource, SourceAsOf
from forecourt.sources.lookup_files import LookupFiles
from forecourt.sources.renaming import RenamedSource
from forecourt.storage.table import Table
from forecourt.streaming.jobs import LIVE_TABLES, LiveTable

log = logging.getLogger(__name__)

EXIT_FAILURE, EXIT_BAD_DATA = 1, 3

# Read credentials from the environment to keep them out of process lists and shell history.
CREDENTIAL_VARIABLES = {
    "user": "FORECOURT_DB_USER",
    "password": "FORECOURT_DB_PASSWORD",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    spark = build_session()
    try:
        args.command(
            args,
            Warehouse(spark, args.target, args.settings) if "target" in args else spark,
        )
    except QualityError as error:
        log.error("%s", error)
        return EXIT_BAD_DATA
    except Exception:
        log.exception("The command failed")
        return EXIT_FAILURE
    return 0


def _cmd_daily(args: Namespace, warehouse: Warehouse) -> None:
    """Run the daily load, stopping at the first stage whose checks fail."""
    job = partial(loads.daily_load, _source(args, warehouse), warehouse)
    try:
        outcome = loads.with_retries(
            job,
            _run_context_from_args(args),
            args.retries,
            timedelta(seconds=args.retry_pause),
        )
    except StageFailedError as error:
        _show(error.outcome.to_frame(warehouse.spark), args)
        raise
    _show(outcome.to_frame(warehouse.spark), args)


def _cmd_build(args: Namespace, warehouse: Warehouse) -> None:
    """Publish tables and their upstream dependencies, then run their checks."""
    table_names = with_upstream_tables(args.tables or ALL_TABLES)
    _report_check_results(
        loads.build(
            _source(args, warehouse),
            warehouse,
            _run_context_from_args(args),
            table_names,
        )
    )


def _cmd_refresh(args: Namespace, warehouse: Warehouse) -> None:
    """Publish only the selected tables and their downstream tables."""
    refreshed = loads.refresh(
        _source(args, warehouse),
        warehouse,
        _run_context_from_args(args),
        args.tables or ALL_TABLES,
    )
    log.info("Refreshed %s", ", ".join(sorted(refreshed)))


def _cmd_rebuild(args: Namespace, warehouse: Warehouse) -> None:
    """Load all tables, fully refreshing those with schema changes and their downstream tables."""
    _report_check_results(
        loads.rebuild(
            _source(args, warehouse),
            warehouse,
            _run_context_from_args(args),
            args.tables or ALL_TABLES,
        )
    )


def _cmd_reconcile(args: Namespace, warehouse: Warehouse) -> None:
    """Reconcile stored customers and sales against every configured control table."""
    _show(
        warehouse.spark.table(
            reconcile_controls(
                _source(args, warehouse), warehouse, _run_context_from_args(args)
            )
        ),
        args,
    )


def _cmd_quarantine(args: Namespace, warehouse: Warehouse) -> None:
    """Publish valid sales, quarantine invalid ones with their failure reasons, and release corrected ones."""
    load_with_quarantine(
        DerivedTables(_source(args, warehouse), warehouse.settings),
        warehouse,
        _run_context_from_args(args),
    )
    _show(
        warehouse[HELD_SALES]
        .groupBy("reasons")
        .count()
        .orderBy("count", ascending=False),
        args,
    )


def _cmd_ageing(args: Namespace, warehouse: Warehouse) -> None:
    """Show time in quarantine and affected sales revenue by failure reason."""
    report_df = quarantine_ageing(
        warehouse[HELD_SALES], warehouse[RELEASED_SALES], utc_now().date()
    )
    _show(report_df.orderBy("status", "revenue", ascending=[True, False]), args)


def _cmd_propagate_deletions(args: Namespace, warehouse: Warehouse) -> None:
    """Delete silver and gold rows that are missing from the latest extract."""
    log.info(
        "Deleted %d rows in all",
        sum(propagate_deletions(warehouse, _run_context_from_args(args)).values()),
    )


def _cmd_check(args: Namespace, warehouse: Warehouse) -> None:
    """Run data quality checks on stored tables."""
    _report_check_results(
        loads.check(warehouse, _run_context_from_args(args), args.tables or ALL_TABLES)
    )


def _cmd_violations(args: Namespace, warehouse: Warehouse) -> None:
    """Show the rows or values that violate a check."""
    checks = {
        check.name: check
        for stage in all_checks(
            _run_context_from_args(args), warehouse.settings
        ).values()
        for check in stage
    }
    if args.check not in checks:
        raise SystemExit(f"Unknown check: {args.check}")
    _show(checks[args.check].violations(warehouse), args)


def _cmd_backfill(args: Namespace, warehouse: Warehouse) -> None:
    """Backfill silver sales in quarterly batches by arrival time."""
    _show(
        backfill_sales(
            _source(args, warehouse), warehouse, _run_context_from_args(args)
        ),
        args,
    )


def _cmd_snapshot(args: Namespace, warehouse: Warehouse) -> None:
    """Snapshot the stored silver customers into the customer history table."""
    snapshot_customers(
        warehouse.table(CUSTOMER_HISTORY),
        warehouse["silver_customers"],
        args.at or datetime.now(),
    )


def _cmd_stream(args: Namespace, warehouse: Warehouse) -> None:
    """Stream incoming files into a live table."""
    live_table = LiveTable(warehouse, args.table)
    live_table.start(
        args.landing,
        _run_context_from_args(args),
        every=args.every,
        files_per_batch=args.files_per_batch,
    ).awaitTermination()


def _cmd_status(args: Namespace, warehouse: Warehouse) -> None:
    """List the published tables and views with their row counts and revenue."""
    _show(build_inventory(warehouse).orderBy("layer", "table_name"), args)


def _sql(args: Namespace, warehouse: Warehouse) -> None:
    """Run a Spark SQL statement that references tables and audits by unqualified name."""
    for token in set(re.findall(r"\w+", args.statement.lower())):
        if token in LIVE_TABLES:
            LiveTable(warehouse, token).read().createOrReplaceTempView(token)
        elif token in warehouse:
            warehouse[token].createOrReplaceTempView(token)
    _show(warehouse.spark.sql(args.statement), args)


def _cmd_query(args: Namespace, spark: SparkSession) -> None:
    """Run a predefined query directly against a folder of extracts."""
    result_df = QUERIES[args.name](spark, args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df, args)


def _cmd_unused_folders(args: Namespace, warehouse: Warehouse) -> None:
    """Print the folders that a table no longer uses. Nothing is deleted."""
    for table in _get_backing_tables(args.table, warehouse):
        for folder in table.unused_folders():
            print(folder)


def _get_backing_tables(name: str, warehouse: Warehouse) -> list[Table]:
    return (
        list(LiveTable(warehouse, name).parts.values())
        if name in LIVE_TABLES
        else [warehouse.table(name)]
    )


def _source(args: Namespace, warehouse: Warehouse) -> TableProvider:
    if args.source.startswith("jdbc:"):
        credentials = {
            key: os.environ[env_var]
            for key, env_var in CREDENTIAL_VARIABLES.items()
            if env_var in os.environ
        }
        source = DatabaseSource(
            warehouse.spark, args.source, credentials, args.connections
        )
    else:
        source = ParquetSource(warehouse.spark, args.source)
    if args.names:
        source = RenamedSource(source, tomllib.loads(args.names.read_text()))
    if args.lookups:
        source = ChainMap(LookupFiles(warehouse.spark, args.lookups), source)
    return SourceAsOf(source, args.as_of) if args.as_of else source


def _settings(path: str) -> Settings:
    try:
        return Settings.from_toml(Path(path).read_text())
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def _run_context_from_args(args: Namespace) -> RunContext:
    overrides = {
        name: value
        for name in ("run_id", "today", "full_refresh")
        if (value := getattr(args, name, None))
    }
    return RunContext(**overrides)


def _show(rows: DataFrame, args: Namespace) -> None:
    rows.show(args.show, truncate=False)


def _report_check_results(results: Sequence[CheckResult]) -> None:
    for result in results:
        if result.status is not Status.PASS:
            log.warning(
                "%s %s: %s", result.status.name, result.check_name, result.failures
            )
    if failed_count := sum(result.failed for result in results):
        raise QualityError(f"{failed_count} of {len(results)} checks failed")
    log.info("None of %d checks failed", len(results))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="forecourt", description="The sales warehouse of a dealership network."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--show",
            type=int,
            default=100,
            metavar="ROWS",
            help="how many rows to print",
        )
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    load_options = (_add_target_options, _add_source_options, _add_run_options)
    daily_parser = add_command("daily", _cmd_daily, *load_options, _add_refresh_option)
    daily_parser.add_argument(
        "--retries",
        type=int,
        default=2,
        help="further attempts after a technical failure",
    )
    daily_parser.add_argument(
        "--retry-pause",
        type=float,
        default=300,
        metavar="SECONDS",
        help="the wait before each",
    )
    add_command(
        "build", _cmd_build, *load_options, _add_refresh_option, _add_tables_argument
    )
    add_command(
        "refresh",
        _cmd_refresh,
        *load_options,
        _add_refresh_option,
        _add_tables_argument,
    )
    add_command("rebuild", _cmd_rebuild, *load_options, _add_tables_argument)
    add_command("reconcile", _cmd_reconcile, *load_options)
    add_command("quarantine", _cmd_quarantine, *load_options)
    add_command("ageing", _cmd_ageing, _add_target_options)
    add_command(
        "propagate-deletions",
        _cmd_propagate_deletions,
        _add_target_options,
        _add_run_options,
    )
    add_command(
        "check", _cmd_check, _add_target_options, _add_run_options, _add_tables_argument
    )
    add_command("backfill", _cmd_backfill, *load_options)

    violations_parser = add_command(
        "violations", _cmd_violations, _add_target_options, _add_run_options
    )
    violations_parser.add_argument(
        "check",
        help="a check's name as reported, such as silver_sales.amount_paid.positive",
    )

    snapshot_parser = add_command(
        "snapshot-customers", _cmd_snapshot, _add_target_options
    )
    snapshot_parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="the time of the snapshot; by default now",
    )

    stream_parser = add_command(
        "stream", _cmd_stream, _add_target_options, _add_run_options
    )
    stream_parser.add_argument("table", choices=LIVE_TABLES)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="the folder with a subfolder of files for each table",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files that one batch takes"
    )
    stream_parser.add_argument(
        "--every", help='keep running and look for files this often, such as "1 minute"'
    )

    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--source", required=True, help="a folder of Parquet extracts"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder to write the whole result to, instead of printing it",
    )

    add_command("status", _cmd_status, _add_target_options)
    add_command("sql", _sql, _add_target_options).add_argument("statement")
    unused_folders_parser = add_command(
        "unused-folders", _cmd_unused_folders, _add_target_options
    )
    unused_folders_parser.add_argument(
        "table", choices=[*STORED_TABLES, *LIVE_TABLES], metavar="TABLE"
    )
    return parser


def _add_target_options(parser: ArgumentParser) -> None:
    parser.add_argument("--target", required=True, help="the warehouse's folder")
    parser.add_argument(
        "--settings",
        type=_settings,
        default=DEFAULTS,
        help="a TOML file that overrides settings",
    )


def _add_source_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help="a folder of Parquet extracts, or a JDBC address",
    )
    parser.add_argument(
        "--names",
        type=Path,
        help="a TOML file with the source's own table and column names",
    )
    parser.add_argument(
        "--lookups",
        help="a folder of lookup CSV files, if the source has no lookup tables",
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="database connections for each table"
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="ignore rows that arrived at or after this time",
    )


def _add_run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-id", help="the run's name in stamps and records; random by default"
    )
    parser.add_argument(
        "--today",
        type=date.fromisoformat,
        help="the business day; by default the clock's",
    )


def _add_refresh_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild incremental tables from scratch",
    )


def _add_tables_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "tables",
        nargs="*",
        choices=ALL_TABLES,
        metavar="TABLE",
        help="by default all tables",
    )
