"""Incremental mart refresh that recomputes only the months affected since the last write.

A mart records the versions of its inputs in the same commit as its rows. The next refresh therefore picks up
every change since then, however many loads have failed or been skipped in between.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.frames import TableNotFoundError
from forecourt.models.catalog import FACT, Mart
from forecourt.operators.joins import (
    has_only_broadcast_joins,
    lookup_join,
    semi_join_keys,
)
from forecourt.operators.periods import growth
from forecourt.plans.run import RunContext, drop_run_metadata
from forecourt.plans.warehouse import INPUT_VERSIONS, Warehouse
from forecourt.storage.scratch import COMPACT_CODEC, materialize
from forecourt.storage.table import Partition, Table

log = logging.getLogger(__name__)


def refresh_mart(warehouse: Warehouse, mart: Mart, run: RunContext) -> None:
    """Overwrite the month partitions that differ from a full rebuild. The others keep their files and run metadata.

    The mart is rebuilt in full if it is new, if the run requests it, or if the dimension versions it was built
    from are no longer available for comparison.
    """
    table = warehouse.table(mart.name)
    fact_table = warehouse.table(FACT.name)
    months = None if run.rebuilds(mart.name) else _find_affected_months(warehouse, mart)
    if months is None:
        warehouse.load(mart.name, run)
        return
    inputs = {name: warehouse[name] for name in mart.dimensions} | {
        FACT.name: fact_table.read_partitions(months)
    }
    mart_df = mart.build(inputs, warehouse.settings)
    recomputed_df = materialize(mart_df, COMPACT_CODEC)
    is_clustered = mart.gathered and has_only_broadcast_joins(mart_df)
    if "growth" in recomputed_df.columns:
        recomputed_df, months = _recompute_growth(recomputed_df, months, table, mart)
    changed_months = find_changed_months(
        table, recomputed_df, drop_run_metadata(table.read_partitions(months))
    )
    log.info(
        "Of %s, %d months were recomputed and %d have changed",
        mart.name,
        len(months),
        len(changed_months),
    )
    changed_df = run.stamp(recomputed_df.where(table.lies_in(changed_months)))
    table.replace_partitions(
        changed_months, changed_df, warehouse.input_notes(mart), gathered=is_clustered
    )


def find_changed_months(
    table: Table, recomputed_df: DataFrame, stored_df: DataFrame
) -> set[Partition]:
    """Return the months in which the recomputed and stored rows of a mart differ.

    A checksum mismatch proves a change without shuffling the rows. Checksums can collide, so months with
    matching checksums are compared row by row.
    """
    checksum = F.bit_xor(F.xxhash64(*recomputed_df.columns)).alias("checksum")
    mismatched_months = table.partitions_of(
        _symmetric_difference(
            *(df.groupBy("month").agg(checksum) for df in (recomputed_df, stored_df))
        )
    )
    checksum_matches = ~table.lies_in(mismatched_months)
    return mismatched_months | table.partitions_of(
        _symmetric_difference(
            recomputed_df.where(checksum_matches), stored_df.where(checksum_matches)
        )
    )


def _find_affected_months(warehouse: Warehouse, mart: Mart) -> set[Partition] | None:
    """Return the months whose sales were rewritten or reference changed dimension labels; None if unknown."""
    input_versions = warehouse.table(mart.name).version().notes.get(INPUT_VERSIONS)
    fact_table = warehouse.table(FACT.name)
    if not input_versions:
        return None
    try:
        previous_dimensions = {
            name: warehouse.table(name).read_version(input_versions[name])
            for name in mart.dimensions
        }
    except TableNotFoundError:
        return None
    months = fact_table.rewritten_since(input_versions[FACT.name])
    for get_labels in mart.labels:
        changed_labels_df = _symmetric_difference(
            get_labels(previous_dimensions), get_labels(warehouse)
        )
        changed_keys_df = materialize(
            changed_labels_df.select(changed_labels_df.columns[0])
        )
        months |= fact_table.partitions_of(
            semi_join_keys(fact_table.read(), changed_keys_df)
        )
    return months


def _recompute_growth(
    recomputed_df: DataFrame, months: set[Partition], table: Table, mart: Mart
) -> tuple[DataFrame, set[Partition]]:
    """Recompute growth over the full history, and extend the rows and months to stored months whose growth changes."""
    keys = ["month", *mart.grain]
    unaffected_df = table.read().where(~table.lies_in(months))
    corrections_df = materialize(
        recomputed_df.unionByName(drop_run_metadata(unaffected_df))
        .withColumn(
            "right", F.struct(growth("revenue", "month", mart.grain).alias("growth"))
        )
        .where(~F.col("right.growth").eqNullSafe(F.col("growth")))
        .select(*keys, "right")
    )
    dependent_months = table.partitions_of(corrections_df) - months
    candidates_df = recomputed_df.unionByName(
        drop_run_metadata(table.read_partitions(dependent_months))
    )
    joined_df = lookup_join(candidates_df, corrections_df, keys, match_nulls=True)
    corrected_growth = F.when(F.isnull("right"), F.col("growth")).otherwise(
        F.col("right.growth")
    )
    return (
        joined_df.withColumn("growth", corrected_growth).drop("right"),
        months | dependent_months,
    )


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows found in exactly one of two duplicate-free DataFrames. Nulls compare as equal."""
    return (
        left.unionByName(right)
        .groupBy(*left.columns)
        .count()
        .where("count = 1")
        .drop("count")
    )
