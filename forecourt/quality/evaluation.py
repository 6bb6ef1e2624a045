"""Batch evaluation of data quality checks.

One query per check would scan a large table dozens of times. Instead, row-level checks run as conditional
counts in a single pass over their table. For checks that compare rows, a second pass emits each row's
comparison keys. One aggregation counts them by check and key, and another reduces those counts to
failure totals. No join is needed, regardless of the number of checks, and partial aggregation reduces a
hot key to a single count per task.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from forecourt.frames import TableProvider, union_all
from forecourt.quality.checks import Check, Severity, Unit, must_be_empty

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "check_name string, table_name string, column_name string, rule string, "
    "severity string, failures bigint, status string, table_rows bigint"
)

# Spark error classes raised when a check does not match its table's schema.
_SCHEMA_ERROR_CLASSES = ("UNRESOLVED_COLUMN", "DATATYPE_MISMATCH")

# Integer keys that differ only in this many low bits are counted in one block and shuffled as a single row.
_BLOCK_BITS = 4

_HASHED_KEY_PATTERN = r"\A[0-9a-f]{32}\z"


class Status(StrEnum):
    """The outcome of a check. ``ERROR`` means that it could not be evaluated."""

    PASS = "pass"
    WARN = "warn"
    FAIL = "fail"
    ERROR = "error"


@dataclass(frozen=True)
class CheckResult:
    """One row of a check report. Both counts are None if the check could not be evaluated."""

    check_name: str
    table_name: str
    column_name: str
    rule: str
    severity: Severity
    failures: int | None
    status: Status
    table_rows: int | None = None

    @property
    def failed(self) -> bool:
        return self.status in (Status.FAIL, Status.ERROR)


class QualityError(RuntimeError):
    """Raised when data fails quality checks. Unlike a transient failure, this cannot be fixed by retrying."""


def run_checks(checks: Sequence[Check], tables: TableProvider) -> list[CheckResult]:
    """Evaluate the checks and return one result for each.

    A missing table or column is detected during planning, and only the affected checks get ``ERROR`` status.
    Execution failures say nothing about data quality, so they are raised.
    """
    if not checks:
        return []
    table_names = list(dict.fromkeys(check.table for check in checks))
    try:
        # Every row violates `must_be_empty`, so its failure count is the table's row count.
        failures_df = count_failures(
            [*checks, *map(must_be_empty, table_names)], tables
        )
    except (KeyError, AnalysisException):
        resolvable = [check for check in checks if _is_resolvable(check, tables)]
        if len(resolvable) == len(checks):
            raise
        results = dict(zip(resolvable, run_checks(resolvable, tables), strict=True))
        return [
            results.get(check) or build_check_result(check, None) for check in checks
        ]
    counts = defaultdict(int, failures_df.collect())
    row_counts = {
        table: counts[index] for index, table in enumerate(table_names, len(checks))
    }
    return [
        build_check_result(check, counts[index], row_counts[check.table])
        for index, check in enumerate(checks)
    ]


def count_failures(checks: Sequence[Check], tables: TableProvider) -> DataFrame:
    """Return one row per check with violations, containing its index in ``checks`` and its failure count."""
    names = [check.table for check in checks] + [
        check.parent[0] for check in checks if check.parent
    ]
    frames = {name: tables[name] for name in dict.fromkeys(names)}
    checks_by_method = defaultdict(dict)
    for index, check in enumerate(checks):
        checks_by_method[
            _count_comparison_failures if check.by else _count_row_failures
        ][index] = check
    return union_all(
        count_fn(batch, frames) for count_fn, batch in checks_by_method.items()
    )


def build_check_result(
    check: Check, failures: int | None, table_rows: int | None = None
) -> CheckResult:
    """Build a check result, deriving its status from the failure count and severity."""
    if failures is None:
        status = Status.ERROR
    elif failures == 0:
        status = Status.PASS
    else:
        status = Status.WARN if check.severity is Severity.WARN else Status.FAIL
    return CheckResult(
        check.name,
        check.table,
        check.column,
        check.rule,
        check.severity,
        failures,
        status,
        table_rows,
    )


def _is_resolvable(check: Check, tables: TableProvider) -> bool:
    """Return whether the check's tables and columns can be resolved, without reading any rows."""
    try:
        check.violations(tables)
    except (KeyError, AnalysisException) as error:
        if isinstance(error, AnalysisException) and not str(
            error.getCondition()
        ).startswith(_SCHEMA_ERROR_CLASSES):
            raise
        log.error("Cannot evaluate %s: %s", check.name, error)
        return False
    return True


def _count_row_failures(
    checks: Mapping[int, Check], frames: Mapping[str, DataFrame]
) -> DataFrame:
    """Count failures for row-level checks. The n-th check of every table shares the n-th flag column."""
    indices_by_table = defaultdict(list)
    for index, check in checks.items():
        indices_by_table[check.table].append(index)
    flag_columns = [
        f"broken_{i}" for i in range(max(map(len, indices_by_table.values())))
    ]

    def flag_violations(table_index: int, table: str) -> DataFrame:
        flags = [checks[index].suspects_in(frames) for index in indices_by_table[table]]
        padding = [F.lit(False)] * (len(flag_columns) - len(flags))
        return (
            frames[table]
            .select(F.lit(table_index), *flags, *padding)
            .toDF("table", *flag_columns)
        )

    check_indices = F.from_json(
        F.lit(str(list(indices_by_table.values()))), "array<array<int>>"
    )[F.col("table")]
    return (
        union_all(
            flag_violations(table_index, table)
            for table_index, table in enumerate(indices_by_table)
        )
        .groupBy("table")
        .agg(F.array(*map(F.count_if, flag_columns)).alias("failures"))
        .select(
            F.inline(F.arrays_zip(check_indices, "failures")).alias("check", "failures")
        )
        .where("failures > 0")
    )


def _count_comparison_failures(
    checks: Mapping[int, Check], frames: Mapping[str, DataFrame]
) -> DataFrame:
    """Count failures for checks that compare keys across rows or against a parent table."""

    def has_unit(unit: Unit) -> Column:
        return F.col("check").isin(
            [index for index, check in checks.items() if check.unit is unit]
        )

    offsets = range(1 << _BLOCK_BITS)
    block = F.shiftright("number", _BLOCK_BITS)
    offset = F.zeroifnull(F.pmod("number", len(offsets))).cast("int")
    key_counts = (
        _build_comparison_rows(checks, frames)
        .withColumns(
            {"block": block, "bit": F.call_function("shiftleft", F.lit(1), offset)}
        )
        .withColumn("suspect", F.when(~F.col("from_parent"), F.col("bit")).otherwise(0))
        .groupBy("check", "block", "text")
        .agg(
            F.array(*(F.count_if(F.col("suspect") == 1 << i) for i in offsets)).alias(
                "counts"
            ),
            F.bit_or(F.col("bit") - F.col("suspect")).alias("parents"),
        )
        .select("check", "parents", F.posexplode("counts").alias("place", "rows"))
        .where("rows > 0")
        .withColumn("has_parent", F.getbit("parents", "place") == 1)
    )
    return (
        key_counts.where(
            ~F.col("has_parent")
            & (~has_unit(Unit.REPEATED_VALUE) | (F.col("rows") > 1))
        )
        .groupBy("check")
        .agg(
            F.sum(F.when(has_unit(Unit.ROW), F.col("rows")).otherwise(1)).alias(
                "failures"
            )
        )
    )


def _build_comparison_rows(
    checks: Mapping[int, Check], frames: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the encoded comparison key of every candidate row and parent row for each check."""
    entries_by_table = defaultdict(list)
    for index, check in checks.items():
        integer_index = _find_integer_column_index(check, frames)
        encoded_key = _encode_comparison_key(check.by, integer_index)
        entries_by_table[check.table].append(
            (F.when(check.suspects_in(frames), index), False, *encoded_key)
        )
        if check.parent:
            table, column = check.parent
            entries_by_table[table].append(
                (index, True, *_encode_comparison_key([column], integer_index))
            )

    def stack_entries(table: str) -> DataFrame:
        values = [F.lit(value) for entry in entries_by_table[table] for value in entry]
        stacked = F.stack(F.lit(len(entries_by_table[table])), *values)
        return frames[table].select(
            stacked.alias("check", "from_parent", "number", "text")
        )

    return union_all(map(stack_entries, entries_by_table)).where(F.isnotnull("check"))


def _find_integer_column_index(check: Check, tables: TableProvider) -> int | None:
    """Return the index of the first integer ``by`` column, or None. Any parent column must be an integer too."""
    for index, name in enumerate(check.by):
        sides = filter(None, [(check.table, name), check.parent])
        if all(
            isinstance(tables[table].select(column).schema[0].dataType, IntegralType)
            for table, column in sides
        ):
            return index
    return None


def _encode_comparison_key(
    columns: Sequence[str], integer_index: int | None
) -> tuple[Column, Column]:
    """Encode columns as a ``(number, text)`` pair. Two pairs are equal if and only if all their columns are.

    The column at ``integer_index`` becomes ``number``: most keys are IDs, and integers are far cheaper to aggregate.
    Without one, ``number`` flags whether ``text`` is a hashed key, whose hex digits are then packed two per byte.
    """
    strings = [
        F.col(name).cast("string")
        for index, name in enumerate(columns)
        if index != integer_index
    ] or [F.lit("")]
    text = strings[0] if len(strings) == 1 else F.to_json(F.array(*strings))
    if integer_index is not None:
        return F.col(columns[integer_index]).cast("bigint"), text.cast("binary")
    is_hash = text.rlike(_HASHED_KEY_PATTERN)
    return F.when(is_hash, 1).otherwise(0).cast("bigint"), F.when(
        is_hash, F.unhex(text)
    ).otherwise(text.cast("binary"))
