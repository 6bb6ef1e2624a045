"""Loads avoid unnecessary shuffles and output files."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from forecourt.models import marts
from forecourt.models.catalog import FACT, MODELS
from forecourt.plans.mart_refresh import find_changed_months
from forecourt.plans.publishing import publish, with_upstream_tables
from forecourt.plans.run import RunContext, drop_run_metadata
from forecourt.plans.warehouse import Warehouse
from forecourt.quality import checks
from forecourt.quality.evaluation import run_checks
from forecourt.queries import replays
from forecourt.sources.extracts import ParquetSource
from forecourt.storage.table import Table
from tests.comparison import sorted_rows

ROWS = 40_000
MONTHS = {"2024-01", "2024-02"}


@pytest.fixture
def sales(spark):
    month = F.concat(F.lit("2024-0"), F.col("id") % 2 + 1)
    return spark.range(ROWS, numPartitions=2).select(
        "id", month.alias("month"), F.sha1(F.hex("id")).alias("note")
    )


@pytest.fixture(scope="module")
def warehouse(spark, rough_dir):
    loaded_warehouse = Warehouse.temporary(spark)
    publish(
        ParquetSource(spark, rough_dir),
        loaded_warehouse,
        RunContext(),
        with_upstream_tables([FACT.name, "dim_seller", "dim_dealership"]),
    )
    return loaded_warehouse


def test_months_with_different_checksums_skip_row_comparison(
    spark, sales, tmp_path, shuffled
):
    table = Table(spark, str(tmp_path), "month")
    changed_months = set()
    table.replace(sales)
    assert (
        shuffled(
            lambda: changed_months.update(
                find_changed_months(table, sales.where("id > 1"), table.read())
            )
        ).rows
        < 100
    )
    assert changed_months == MONTHS


def test_changed_months_are_detected_despite_checksum_collision(spark, frame, tmp_path):
    # The hash skips nulls, so (1, NULL) and (NULL, 1) have the same checksum.
    table = Table(spark, str(tmp_path), "month")
    schema = "month string, a int, b int"
    table.replace(frame(schema, (None, 1, None), ("2024-01", 1, None)))
    assert find_changed_months(
        table, frame(schema, (None, None, 1), ("2024-01", 1, None)), table.read()
    ) == {None}


def test_fact_full_refresh_does_not_shuffle_stored_sales(warehouse, shuffled):
    shuffle_metrics = shuffled(
        lambda: warehouse.load(FACT.name, RunContext(full_refresh=True))
    )
    assert shuffle_metrics.rows < warehouse[FACT.name].count() / 4
    assert len(warehouse[FACT.name].inputFiles()) == len(
        warehouse.table(FACT.name).version().folders
    )


def test_write_repartitions_rows_after_shuffle_join(spark, sales, tmp_path, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    table = Table(spark, str(tmp_path), "month")
    table.replace(
        sales.repartition("month").join(spark.range(ROWS), "id"), gathered=True
    )
    assert len(table.read().inputFiles()) == len(MONTHS)


def test_checks_bucket_adjacent_ids_to_reduce_shuffle_rows(sales, shuffled):
    rules = [checks.unique("t", "id"), checks.unique_combination("t", ["month", "id"])]
    assert shuffled(lambda: run_checks(rules, {"t": sales})).rows < ROWS / 4


def test_checks_distinguish_adjacent_ids(frame):
    ids = [
        None,
        None,
        0,
        1,
        1,
        15,
        16,
        16,
        16,
        -1,
        -1,
        -16,
        -17,
        2**63 - 1,
        2**63 - 1,
        -(2**63),
    ]
    tables = {
        "t": frame(
            "id bigint, kind string",
            *((row_id, None) for row_id in ids),
            (0, ""),
            (1, "a"),
            (None, "a"),
        ),
        "parent": frame("id int", (None,), (1,), (1,), (17,), (-16,)),
    }
    rules = [
        checks.unique("t", "id"),
        checks.unique_combination("t", ["kind", "id"]),
        checks.relationships("t", "id", "parent"),
    ]
    assert [result.failures for result in run_checks(rules, tables)] == [5, 5, 12]


def test_unchanged_rows_are_rewritten_without_shuffle(spark, sales, tmp_path, shuffled):
    sales = sales.withColumn("month", F.when(F.col("id") % 2 == 0, "a/b: 100%"))
    table = Table(spark, str(tmp_path), "month", sort_by=["id"])
    table.replace(sales)
    assert shuffled(lambda: table.delete(sales.where("id < 10"), ["id"])).rows < 100
    for key in (10, 12, 14):
        updates_df = sales.where(F.col("id") == key).withColumn("note", F.lit("new"))
        assert shuffled(partial(table.upsert, updates_df, ["id"])).rows < 100
    expected_note = F.when(F.col("id").isin(10, 12, 14), "new").otherwise(F.col("note"))
    assert sorted_rows(table.read()) == sorted_rows(
        sales.where("id >= 10").withColumn("note", expected_note)
    )
    assert len(table.read().inputFiles()) == 3


@pytest.mark.parametrize(
    "mart",
    ["mart_sales_by_seller", "mart_sales_by_dealership", "mart_discount_by_seller"],
)
def test_ranked_mart_is_not_rebalanced_after_joining_names(
    warehouse, configure, executed_plans, mart
):
    configure(
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    warehouse.load(mart, RunContext())
    assert "REBALANCE" not in executed_plans[-1]
    assert (
        len(warehouse[mart].inputFiles())
        < len(warehouse.table(mart).version().folders) + 4
    )


def test_mart_shuffles_distinct_ids_without_partial_sums(sales, frame, shuffled):
    amount_expr = "CAST(pmod(xxhash64(id), 99999999) / 100 AS decimal(10,2))"
    id_exprs = ("1L dealership_id", "id % 10 seller_id", "nullif(id, 0) customer_id")
    fact_df = sales.selectExpr(
        "month",
        *id_exprs,
        f"{amount_expr} amount_paid",
        f"-{amount_expr} discount_amount",
    )
    mart_df = marts.sales_by_region(
        fact_df, frame("dealership_id bigint, region string", (1, "North"))
    )
    assert shuffled(mart_df.collect).bytes < 12 * ROWS
    assert sorted_rows(
        mart_df, "month", "sales_count", "dealerships", "sellers", "customers"
    ) == [
        ("2024-01", ROWS // 2, 1, 5, ROWS // 2 - 1),
        ("2024-02", ROWS // 2, 1, 5, ROWS // 2),
    ]


def test_sales_from_extract_are_rebalanced_before_enrichment(
    spark, rough_dir, executed_plans
):
    replays.fact_full_refresh(spark, rough_dir)
    *_, plan = (plan for plan in executed_plans if "REBALANCE" in plan)
    assert plan.rindex("BroadcastHashJoin") < plan.index("REBALANCE")


def test_full_silver_load_shuffles_only_duplicate_keys_and_small_partitions(
    spark, shuffled
):
    start_expr = "TIMESTAMP_NTZ '2024-01-01 00:00:00'"
    raw_df = spark.range(ROWS, numPartitions=2).selectExpr(
        f"nullif(id % {ROWS - 101}, 7) sale_id",
        *(f"id {name}_id" for name in ("vehicle", "dealership", "seller", "customer")),
        "CAST(id / 8 AS decimal(10,3)) amount_paid",
        f"CASE WHEN id % 1000 = 0 THEN {start_expr} + INTERVAL 1 MONTH WHEN id % 2 = 0 THEN {start_expr} END sold_at",
        f"{start_expr} created_at",
        f"timestampadd(HOUR, nullif(id % 3, 0), {start_expr}) updated_at",
    )
    warehouse = Warehouse.temporary(spark)
    warehouse.table("vehicle_sales").replace(raw_df)
    assert (
        shuffled(lambda: warehouse.load("silver_sales", RunContext())).rows < ROWS / 5
    )
    stored_df = warehouse["silver_sales"]
    assert sorted_rows(drop_run_metadata(stored_df)) == sorted_rows(
        MODELS["silver_sales"].build({"vehicle_sales": raw_df})
    )
    assert sum("month=2024-02" in file for file in stored_df.inputFiles()) == 1


@pytest.mark.parametrize("mart", ["mart_sales_by_seller", "mart_discount_by_seller"])
def test_dimension_too_large_to_broadcast_is_joined_before_ranking(
    warehouse, configure, executed_plans, mart
):
    expected = sorted_rows(MODELS[mart].build(warehouse))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert sorted_rows(MODELS[mart].build(warehouse)) == expected
    assert not any(
        "Join" in line and "seller_id" in line
        for line in executed_plans[-1].splitlines()
    )


def test_fact_load_does_not_shuffle_sales_when_vehicle_names_are_long(
    spark, warehouse, configure, shuffled
):
    long_name_warehouse = Warehouse.temporary(spark)
    long_name = F.expr(
        "concat_ws('', transform(sequence(1, 500), part -> sha1(vehicle_id || '-' || part)))"
    )
    for table_name in FACT.inputs:
        df = warehouse[table_name]
        long_name_warehouse.table(table_name).replace(
            df.withColumn("vehicle", long_name) if table_name == "dim_vehicle" else df
        )
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    assert (
        shuffled(lambda: long_name_warehouse.load(FACT.name, RunContext())).rows
        < warehouse[FACT.name].count() / 4
    )
    assert sorted_rows(
        drop_run_metadata(long_name_warehouse[FACT.name])
    ) == sorted_rows(drop_run_metadata(warehouse[FACT.name]))


def test_checks_pack_hashed_keys_to_reduce_shuffle_bytes(sales, shuffled):
    tables = {
        "t": sales.select(
            F.md5("note").alias("key"), F.upper(F.md5("note")).alias("text")
        )
    }
    key_bytes, text_bytes = (
        shuffled(partial(run_checks, [checks.unique("t", column)], tables)).bytes
        for column in ("key", "text")
    )
    assert key_bytes < 0.8 * text_bytes


def test_packed_keys_do_not_collide_with_other_strings(frame):
    key = "6a" * 16
    values = [key, key, "j" * 16, key.upper(), f"{key}\n", f"0{key}", "", None]
    tables = {
        "t": frame("key string", *((value,) for value in values)),
        "parent": frame("key string", (key,)),
    }
    rules = [checks.unique("t", "key"), checks.relationships("t", "key", "parent")]
    assert [result.failures for result in run_checks(rules, tables)] == [1, 5]


def test_mart_shuffles_unique_ids_only_once(sales, frame, configure, shuffled):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    id_exprs = ("1L dealership_id", "1L seller_id", "id customer_id")
    fact_df = sales.selectExpr(
        "string(id DIV 20) month",
        *id_exprs,
        "1.0BD amount_paid",
        "0.0BD discount_amount",
    )
    mart_df = marts.sales_by_region(
        fact_df, frame("dealership_id bigint, region string", (1, "North"))
    )
    assert shuffled(mart_df.collect).rows < 1.5 * ROWS
