"""Data quality check definitions. A check passes when it has no violations.

Nulls fail `not_null` and are compared in `unique_combination`; all other rules ignore them.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from enum import Enum, StrEnum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.frames import TableProvider
from forecourt.functions.times import timestamp_ntz_lit
from forecourt.operators.joins import lookup_join, orphans
from forecourt.operators.periods import is_latest_period


class Severity(StrEnum):
    """Whether violations fail a run or are only reported."""

    ERROR = "error"
    WARN = "warn"


class Unit(Enum):
    """What counts as one violation among the candidate rows."""

    ROW = auto()
    VALUE = auto()
    REPEATED_VALUE = auto()


@dataclass(frozen=True, eq=False)
class Check:
    """A rule applied to a table. This module provides factory functions for common checks.

    Attributes:
        table: The table to check.
        column: The column name shown in reports.
        rule: The name of the rule.
        suspects: A predicate that selects candidate violations.
        unit: What counts as one violation.
        by: The key columns compared across rows or against the parent table.
        parent: The referenced table and column; candidates with a matching value there are valid.
        severity: Whether violations fail the run or only warn.
        scope: A function that takes the table and returns a predicate for the rows to check.
    """

    table: str
    column: str
    rule: str
    suspects: Column
    unit: Unit = Unit.ROW
    by: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None
    severity: Severity = Severity.ERROR
    scope: Callable[[DataFrame], Column] | None = None

    @property
    def name(self) -> str:
        """``table.column.rule``, or just the table name for a table-level check."""
        return f"{self.table}.{self.column}.{self.rule}" if self.column else self.table

    def where(self, condition: Column) -> "Check":
        """Return a copy of this check restricted to rows matching ``condition``."""
        return replace(self, suspects=condition & self.suspects)

    def in_latest(self, period: str) -> "Check":
        """Return a copy of this check restricted to the table's latest ``period``."""
        return replace(self, scope=lambda df: is_latest_period(df, period))

    def as_warning(self) -> "Check":
        """Return a copy of this check that warns instead of failing."""
        return replace(self, severity=Severity.WARN)

    def suspects_in(self, tables: TableProvider) -> Column:
        """Return a predicate for candidate violations within the check's scope."""
        return (
            self.suspects & self.scope(tables[self.table])
            if self.scope
            else self.suspects
        )

    def violations(self, tables: TableProvider) -> DataFrame:
        """Return one row per violation: the failing row, or the failing value with its ``row_count``."""
        violations_df = tables[self.table].where(self.suspects_in(tables))
        if self.unit is not Unit.ROW:
            violations_df = violations_df.groupBy(*self.by).agg(
                F.count("*").alias("row_count")
            )
        if self.unit is Unit.REPEATED_VALUE:
            violations_df = violations_df.where(F.col("row_count") > 1)
        if self.parent:
            table, column = self.parent
            violations_df = orphans(
                violations_df,
                tables[table].select(column).distinct().toDF(*self.by),
                self.by,
            )
        return violations_df


def not_null(table: str, column: str) -> Check:
    """Check that the column has no nulls."""
    return Check(table, column, "not_null", F.isnull(column))


def unique(table: str, column: str) -> Check:
    """Check that the column has no duplicate values."""
    return Check(
        table, column, "unique", F.isnotnull(column), Unit.REPEATED_VALUE, (column,)
    )


def unique_combination(table: str, columns: Sequence[str], name: str = "key") -> Check:
    """Check that the columns form a unique composite key, treating nulls as equal."""
    return Check(
        table,
        name,
        "unique_combination",
        F.lit(True),
        Unit.REPEATED_VALUE,
        tuple(columns),
    )


def accepted_values(table: str, column: str, values: Collection) -> Check:
    """Check that every value is in ``values``."""
    is_invalid = F.isnotnull(column) & ~F.col(column).isin(list(values))
    return Check(table, column, "accepted_values", is_invalid, Unit.VALUE, (column,))


def accepted_values_from_lookup(
    table: str, column: str, lookup: str, lookup_column: str
) -> Check:
    """Like `accepted_values`, but read the allowed values from a lookup table."""
    return Check(
        table,
        column,
        "accepted_values",
        F.isnotnull(column),
        Unit.VALUE,
        (column,),
        (lookup, lookup_column),
    )


def relationships(
    table: str, column: str, parent: str, parent_column: str | None = None
) -> Check:
    """Check referential integrity against the parent table. ``parent_column`` defaults to ``column``."""
    target = (parent, parent_column or column)
    return Check(
        table, column, "relationships", F.isnotnull(column), Unit.ROW, (column,), target
    )


def positive(table: str, column: str) -> Check:
    """Check that every value is greater than zero."""
    return Check(table, column, "positive", F.col(column) <= 0)


def in_range(
    table: str,
    column: str,
    low: float | None = None,
    high: float | None = None,
    *,
    inclusive: bool = True,
) -> Check:
    """Check that every value is within the given bounds."""
    value, out_of_range = F.col(column), F.lit(False)
    if low is not None:
        out_of_range |= value < low if inclusive else value <= low
    if high is not None:
        out_of_range |= value > high if inclusive else value >= high
    return Check(table, column, "range", out_of_range)


def not_before(table: str, column: str, other_column: str) -> Check:
    """Check that ``column`` is not earlier than ``other_column`` in the same row."""
    return Check(table, column, "not_before", F.col(column) < F.col(other_column))


def not_far_future(table: str, column: str, today: date, days_ahead: int = 1) -> Check:
    """Check that no timestamp is later than the start of the day ``days_ahead`` days after ``today``."""
    return Check(
        table,
        column,
        "not_far_future",
        F.col(column) > timestamp_ntz_lit(today + timedelta(days=days_ahead)),
    )


def must_be_empty(table: str) -> Check:
    """Check that the table has no rows. This turns any query for discrepancies into a check."""
    return Check(table, "", "empty", F.lit(True))


def find_row_violations(df: DataFrame, checks: Sequence[Check], key: str) -> DataFrame:
    """Return ``key``, ``column_name`` and ``rule`` for every check that a row fails, in a single pass.

    Only row-level checks, meaning those without ``by`` columns, are supported.
    """
    if unsupported := [check.name for check in checks if check.by]:
        raise ValueError(
            f"These checks compare rows with other rows: {', '.join(unsupported)}"
        )
    violations = [
        F.when(
            check.suspects_in({check.table: df}),
            F.struct(F.lit(check.column), F.lit(check.rule)),
        )
        for check in checks
    ]
    invalid_df = df.where(F.coalesce(*violations).isNotNull())
    return invalid_df.select(
        key,
        F.inline(F.array_compact(F.array(*violations))).alias("column_name", "rule"),
    )


def with_failure_reasons(
    df: DataFrame, checks: Sequence[Check], tables: TableProvider
) -> DataFrame:
    """Add ``reasons``: the sorted, comma-separated ``column.rule`` names of a row's failed checks, or null if none.

    Only checks with `Unit.ROW` are supported. Parent tables are looked up in ``tables``.
    """
    if unsupported := [check.name for check in checks if check.unit is not Unit.ROW]:
        raise ValueError(
            f"These checks do not judge single rows: {', '.join(unsupported)}"
        )
    joined_df, conditions = df, {}
    for index, check in enumerate(checks):
        is_invalid = check.suspects_in({check.table: df})
        if check.parent:
            (table, column), match_flag = check.parent, f"_known_{index}"
            parent_keys = (
                tables[table]
                .select(column)
                .distinct()
                .toDF(*check.by)
                .withColumn(match_flag, F.lit(True))
            )
            joined_df = lookup_join(joined_df, parent_keys, check.by)
            is_invalid = is_invalid & F.isnull(match_flag)
        conditions[f"{check.column}.{check.rule}"] = is_invalid
    reasons = F.concat_ws(
        ",", *(F.when(conditions[name], name) for name in sorted(conditions))
    )
    return joined_df.select(*df.columns, F.nullif(reasons, F.lit("")).alias("reasons"))
