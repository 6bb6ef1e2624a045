"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from forecourt.models.catalog import MODELS
from forecourt.operators.incremental import modified_since
from forecourt.operators.joins import full_outer_join, lookup_join, orphans
from forecourt.operators.ranking import rank_within_groups
from forecourt.quality.evaluation import count_failures
from forecourt.quality.suites import bronze_checks
from forecourt.queries import analyses, layers, quality
from forecourt.queries.defaults import derive_tables
from forecourt.sources.schemas import SOURCE_TABLES
from forecourt.storage.table import Table
from tests.comparison import explain_plan

# Makes a few thousand rows behave like a table that is too large to broadcast and heavily skewed.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))
    return spark.range(30_000, numPartitions=8).select(
        key.alias("key"), F.sha1(F.col("id").cast("string")).alias("id")
    )


def test_models_avoid_cross_joins_python_udfs_and_broadcast_hints(
    spark, rough_dir, monkeypatch
):
    monkeypatch.setattr("forecourt.models.marts.materialize", lambda df: df)
    tables = derive_tables(spark, rough_dir)
    for name in MODELS:
        plan = explain_plan(tables[name], "extended")
        assert not re.search(
            "CartesianProduct|NestedLoop|EvalPython|strategy=broadcast", plan
        ), name


@pytest.mark.parametrize("join", [lookup_join, orphans, full_outer_join])
def test_skew_join_optimization_applies_between_aggregations_on_join_key(
    skewed, configure, join
):
    configure(LARGE_SCALE_CONF)
    joined_df = join(skewed, skewed.where("key < 1000").groupBy("key").count(), "key")
    joined_df = joined_df.groupBy("key").agg(F.max(F.xxhash64(*joined_df.columns)))
    joined_df.collect()
    assert "skew=true" in explain_plan(joined_df)


def test_skew_is_detected_with_thousands_of_shuffle_partitions(skewed, configure):
    configure(LARGE_SCALE_CONF)
    configure(
        {
            "spark.sql.shuffle.partitions": "2500",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    joined_df = lookup_join(
        skewed, skewed.where("key < 1000").groupBy("key").count(), "key"
    )
    joined_df.collect()
    assert "skew=true" in explain_plan(joined_df)


def test_ranking_distributes_single_group_and_hot_value_across_partitions(
    skewed, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = skewed.withColumn("month", F.when(F.col("key") >= 0, "2024-01"))
    ranked_df = rank_within_groups(df, ["month"], "key", "rank", rows_per_task=200)
    partition_stats_df = ranked_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("rank")
    )
    assert max(row.rows for row in partition_stats_df.collect()) < 30_000 / 6


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, rough_dir):
    plan = explain_plan(derive_tables(spark, rough_dir)["silver_sales"])
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_min")


def test_watermark_filter_is_pushed_down_to_scan(spark, rough_dir):
    recent_df = modified_since(
        derive_tables(spark, rough_dir)["vehicle_sales"], datetime(2025, 7, 1)
    )
    assert "PushedFilters: [Or(GreaterThanOrEqual(created_at" in explain_plan(
        recent_df, "formatted"
    )


def test_month_filter_prunes_partitions_of_table_and_view(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), "month", view="global_temp.pruned")
    table.replace(frame("id int, month string", (1, "2024-01"), (2, "2024-02")))
    for df in (table.read(), spark.table(table.view)):
        assert re.search(
            r"PartitionFilters: .*= 2024-02",
            explain_plan(df.where("month = '2024-02'"), "formatted"),
        )


@pytest.mark.parametrize(("comparing", "shuffles"), [(False, 1), (True, 2)])
def test_each_check_type_scans_each_table_once(spark, rough_dir, comparing, shuffles):
    checks = [check for check in bronze_checks() if bool(check.by) == comparing]
    plan = explain_plan(count_failures(checks, derive_tables(spark, rough_dir)))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        len(SOURCE_TABLES),
        shuffles,
        0,
    )
    assert ("stack" in plan) == comparing


@pytest.mark.parametrize(
    "query",
    [
        layers.mart_sales_by_region,
        analyses.weakest_region_by_month,
        analyses.approx_region_reach,
    ],
)
def test_unaggregated_sales_are_not_shuffled_by_dealership(
    spark, data_dir, executed_plans, query
):
    query(spark, str(data_dir / "sf0.01")).collect()
    shuffle_input_pattern = (
        r"Exchange hashpartitioning\((?:greatest\()?dealership_id.*\n(.*)"
    )
    for child_node in re.findall(shuffle_input_pattern, "".join(executed_plans)):
        assert "Aggregate" in child_node or "month" not in child_node


def test_monthly_summary_scans_sales_once_and_materializes_only_subtotals(
    spark, rough_dir, executed_plans
):
    layers.mart_monthly_summary(spark, rough_dir)
    (plan,) = (plan for plan in executed_plans if "vehicle_sales" in plan)
    assert plan.count("vehicle_sales") == 1
    assert "HashAggregate" in plan.splitlines()[2]


def test_large_upsert_with_few_updates_does_not_shuffle_existing_rows_by_key(
    spark, tmp_path, configure, executed_plans
):
    def make_sales(start, end):
        return spark.range(start, end).select(
            "id", (F.col("id") % 2).alias("month"), F.lit("sold").alias("note")
        )

    table = Table(spark, str(tmp_path), "month")
    table.replace(make_sales(0, 50_000))
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    table.upsert(make_sales(49_990, 100_000), ["id"])
    (plan,) = (plan for plan in executed_plans if "LeftAnti" in plan)
    assert re.search("BroadcastHashJoin.*LeftAnti", plan)
    assert table.read().agg(F.count("*"), F.count_distinct("id")).first() == (
        100_000,
        100_000,
    )


def test_star_checks_precompute_fact_table_lookups(spark, rough_dir, executed_plans):
    quality.checks_star(spark, rough_dir)
    (plan,) = (plan for plan in executed_plans if "vehicle_sales.parquet" in plan)
    assert not re.search(r"/(vehicles|dealerships|cities|states)\.parquet", plan)
