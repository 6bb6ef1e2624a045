"""Source freshness and late-arriving data metrics, used to assess whether incremental loads are reliable."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.frames import TableProvider, union_all
from forecourt.functions.times import MIN_TIMESTAMP, timestamp_ntz_lit, modified_at
from forecourt.operators.joins import lookup_join
from forecourt.sources.schemas import ENTITIES, Entity
from forecourt.storage.scratch import materialize

# Candidate lookback windows in minutes: none, five minutes, an hour, and 1, 7, 30, 90 and 180 days.
LOOKBACK_OPTIONS_MINUTES = (0, 5, 60, 1_440, 10_080, 43_200, 129_600, 259_200)


def change_times(source: TableProvider) -> DataFrame:
    """Return the modification and arrival timestamps of each entity version across all source tables."""
    versions = union_all(
        source[entity.source].select(
            F.lit(entity.source).alias("table_name"),
            F.col(entity.key).alias("id"),
            modified_at().alias("modified_at"),
            "arrived_at",
        )
        for entity in ENTITIES
    )
    return versions.where(F.isnotnull("id"))


def source_freshness(source: TableProvider, today: date) -> DataFrame:
    """Return the days since the last arrival and the number of future-dated rows for each source table.

    Every row counts as an arrival, and empty tables are reported with nulls. Only rows with an id are loaded, so
    only those can advance the high-water mark into the future, which stalls the table's incremental loads.
    """

    def compute_freshness(entity: Entity) -> DataFrame:
        loadable_modified_at = F.when(F.isnotnull(entity.key), modified_at())
        return source[entity.source].agg(
            F.lit(entity.source).alias("table_name"),
            F.max("arrived_at").alias("last_arrival"),
            F.date_diff(F.lit(today), F.max("arrived_at").cast("date")).alias(
                "silent_days"
            ),
            F.max(loadable_modified_at).alias("high_water_mark"),
            F.count_if(
                loadable_modified_at >= timestamp_ntz_lit(today + timedelta(days=1))
            ).alias("future_rows"),
        )

    return union_all(map(compute_freshness, ENTITIES))


def lookback_coverage(
    source: TableProvider, lookback_minutes: Sequence[int] = LOOKBACK_OPTIONS_MINUTES
) -> DataFrame:
    """Count the late rows that daily loads would have skipped, per table with entities and per lookback window.

    A skipped row counts towards ``lost_versions`` if it is the first delivery of its values, and otherwise towards
    the harmless ``skipped_resends``. A daily load always includes the latest row, so its high-water mark depends only
    on earlier extracts. All loads and lookbacks can therefore be evaluated at once, without replaying any load.
    """
    first_deliveries = {
        entity.source: source[entity.source]
        .groupBy(*entity.columns)
        .agg(F.min("arrived_at").alias("arrived_at"))
        for entity in ENTITIES
    }
    all_rows, distinct_versions = (
        change_times(tables).withColumns(
            {"arrived_on": F.col("arrived_at").cast("date"), "is_row": F.lit(is_row)}
        )
        for tables, is_row in ((source, True), (first_deliveries, False))
    )
    preceding_days = (
        Window.partitionBy("table_name")
        .orderBy("arrived_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = materialize(
        all_rows.groupBy("table_name", "arrived_on")
        .agg(F.max("modified_at").alias("newest"))
        .withColumn(
            "mark",
            F.coalesce(
                F.max("newest").over(preceding_days), timestamp_ntz_lit(MIN_TIMESTAMP)
            ),
        )
    )

    def count_skipped(minutes: int) -> Column:
        is_skipped = F.col("mark") - F.col("modified_at") > F.lit(
            timedelta(minutes=minutes)
        )
        lost_count = F.count_if(is_skipped & ~F.col("is_row"))
        return F.struct(
            F.lit(minutes),
            lost_count,
            F.count_if(is_skipped & F.col("is_row")) - lost_count,
        )

    skipped_counts = F.inline("outcomes").alias(
        "lookback_minutes", "lost_versions", "skipped_resends"
    )
    return (
        lookup_join(
            all_rows.union(distinct_versions),
            watermarks,
            ["table_name", "arrived_on"],
            ["mark"],
        )
        .groupBy("table_name")
        .agg(
            F.count_if("is_row").alias("row_count"),
            F.array(*map(count_skipped, lookback_minutes)).alias("outcomes"),
        )
        .select("table_name", skipped_counts, "row_count")
    )
