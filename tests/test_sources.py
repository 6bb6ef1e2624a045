"""Tests for reading extracts, lookup files and a database, and ingesting them into a warehouse."""

from collections import ChainMap
from datetime import datetime
from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.errors import SparkRuntimeException

from forecourt.frames import TableNotFoundError
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.extracts import ParquetSource, SourceAsOf
from forecourt.sources.lookup_files import LookupFiles, read_lookup_file
from forecourt.sources.renaming import RenamedSource
from forecourt.sources.schemas import SALES
from tests.comparison import sorted_rows
from tests.samples import START, sale

SYNONYMS_HEADER = "source_type,standard_type,category,type_order\n"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of an embedded in-memory Derby database, which opens no network port."""
    spark.sparkContext._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:test_{uuid4().hex};create=true"


def test_missing_extract_error_includes_table_name(spark, tmp_path):
    with pytest.raises(TableNotFoundError, match="cities"):
        ParquetSource(spark, str(tmp_path))["cities"]


def test_source_as_of_cutoff_is_exclusive(frame):
    source = {
        "vehicle_sales": frame(
            SALES.schema, sale(1, 1, at=datetime(2024, 12, 31)), sale(2, 1, at=START)
        )
    }
    assert sorted_rows(SourceAsOf(source, START)["vehicle_sales"], "sale_id") == [(1,)]


def test_lookup_files_preserve_whitespace_and_special_characters(spark, tmp_path):
    lines = [
        SYNONYMS_HEADER.strip(),
        'COUPÉ, Coupé ,"a, ""b"" \\",',
        '"x\ny","","p\r\nq",2',
        "#1,NULL,\\N,3",
    ]
    (tmp_path / "type_synonyms.csv").write_bytes("\n".join(lines).encode())
    assert sorted_rows(LookupFiles(spark, str(tmp_path))["type_synonyms"]) == [
        ("#1", "NULL", "\\N", 3),
        ("COUPÉ", " Coupé ", 'a, "b" \\', None),
        ("x\ny", None, "p\r\nq", 2),
    ]


def test_lookup_files_support_crlf_line_endings(spark, tmp_path):
    content = SYNONYMS_HEADER + 'VAN,"two\nlines",Cargo,1\n'
    (tmp_path / "type_synonyms.csv").write_text(content, newline="\r\n")
    assert sorted_rows(LookupFiles(spark, str(tmp_path))["type_synonyms"]) == [
        ("VAN", "two\nlines", "Cargo", 1)
    ]


@pytest.mark.parametrize("amount", ['"1,5"', "1.005", "123456789.00"])
def test_lookup_files_reject_invalid_or_lossy_decimal_casts(spark, tmp_path, amount):
    (tmp_path / "good.csv").write_text("id,amount\n1,1.500\n2,\n")
    (tmp_path / "bad.csv").write_text(f"id,amount\n1,{amount}\n")
    schema = "id int, amount decimal(10,2)"
    assert sorted_rows(read_lookup_file(spark, str(tmp_path / "good.csv"), schema)) == [
        (1, Decimal("1.50")),
        (2, None),
    ]
    with pytest.raises(SparkRuntimeException, match="in column amount"):
        read_lookup_file(spark, str(tmp_path / "bad.csv"), schema).collect()


def test_sources_can_be_combined(spark, frame, tmp_path):
    cities_df = frame("city_id int")
    assert (
        ChainMap(LookupFiles(spark, str(tmp_path)), {"cities": cities_df})["cities"]
        is cities_df
    )


def test_renamed_source_maps_table_and_column_names(frame):
    source = {
        "staff": frame("staff_no bigint, seller string"),
        "cities": frame("city_id bigint"),
    }
    renamed = RenamedSource(
        source, {"sellers": {"table": "staff", "columns": {"seller_id": "staff_no"}}}
    )
    assert (renamed["sellers"].columns, renamed["cities"].columns) == (
        ["seller_id", "seller"],
        ["city_id"],
    )
