"""Audit views are published once and reflect later changes to their inputs in every session."""

from datetime import datetime

import pytest
from forecourt.plans.publishing import publish, with_upstream_tables
from forecourt.plans.run import RunContext
from forecourt.plans.warehouse import LAYERS, Warehouse
from forecourt.queries.index import QUERIES
from tests.samples import make_source_tables, sale, version

MARCH = datetime(2025, 3, 1)
AUDITS = LAYERS["audit"]

# Sale 3 has orphaned foreign keys, sale 4 sets a new maximum price, and the new customer is missing from billing.
INVALID_ROWS = {
    "vehicle_sales": [
        sale(3, 90, vehicle=9, dealership=9, seller=9, customer=9, at=MARCH),
        sale(4, 99, at=MARCH),
    ],
    "customers": [version(3, "Eva", None, 1, at=MARCH)],
}
EXPECTED_FAILURE_COUNTS = dict.fromkeys(AUDITS, 1) | {
    "audit_customer_counts": 2,
    "audit_customer_spend": 2,
}


def test_warehouse_audit_views_reflect_loads_from_another_session(
    spark, frame, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    sessions = [spark, spark.newSession()]

    def count_failures(session):
        return {
            name: session.sql(f"SELECT * FROM {tmp_path.name}_audit.{name}").count()
            for name in AUDITS
        }

    publish(
        make_source_tables(frame), warehouse, RunContext(), with_upstream_tables(AUDITS)
    )
    assert [count_failures(session) for session in sessions] == [
        dict.fromkeys(AUDITS, 0)
    ] * 2
    publish(
        make_source_tables(frame, **INVALID_ROWS), warehouse, RunContext(), INVALID_ROWS
    )
    for name in ("silver_sales", "silver_customers"):
        Warehouse(spark.newSession(), str(tmp_path)).load(name, RunContext())
    assert [count_failures(session) for session in sessions] == [
        EXPECTED_FAILURE_COUNTS
    ] * 2


def test_audit_query_views_reflect_appended_extract_files(spark, frame, tmp_path):
    other_session = spark.newSession()

    def count_failures():
        return {
            name: other_session.table(f"global_temp.{name}").count() for name in AUDITS
        }

    for name, df in make_source_tables(frame).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    for name in AUDITS:
        QUERIES[name](spark, str(tmp_path))
    assert count_failures() == dict.fromkeys(AUDITS, 0)
    for name in INVALID_ROWS:
        make_source_tables(frame, **INVALID_ROWS)[name].write.mode("append").parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert count_failures() == EXPECTED_FAILURE_COUNTS
