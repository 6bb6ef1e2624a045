"""Manually maintained lookup tables stored as CSV files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from forecourt.frames import TableNotFoundError
from forecourt.sources.schemas import LOOKUP_SCHEMAS


def read_lookup_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a UTF-8 CSV file with a header row, treating empty fields as null.

    Quoted fields may contain commas, line breaks and doubled quotes. A header that does not match the
    schema, or a value that is invalid for its type, fails the job that evaluates the DataFrame. In files
    with CRLF line endings, line breaks inside fields are normalized to LF.
    """
    declared = StructType.fromDDL(schema)
    decimals = {
        field.name: field.dataType
        for field in declared
        if isinstance(field.dataType, DecimalType)
    }
    read_fields = [
        StructField(field.name, StringType()) if field.name in decimals else field
        for field in declared
    ]
    df = spark.read.csv(
        path,
        schema=StructType(read_fields),
        header=True,
        enforceSchema=False,
        encoding="UTF-8",
        multiLine=True,
        escape='"',
        mode="FAILFAST",
    )
    return df.withColumns(
        {name: _parse_exact_decimal(name, dtype) for name, dtype in decimals.items()}
    )


@dataclass(frozen=True)
class LookupFiles:
    """Reads each lookup table from a ``<table>.csv`` file in a folder."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        if name not in LOOKUP_SCHEMAS:
            raise TableNotFoundError(f"{name} in {self.folder}")
        return read_lookup_file(
            self.spark, f"{self.folder}/{name}.csv", LOOKUP_SCHEMAS[name]
        )


def _parse_exact_decimal(name: str, dtype: DecimalType) -> Column:
    """Cast a string column to decimal losslessly, or fail. The CSV reader would parse 1,5 as 15 and 1.005 as 1.01."""
    raw = F.col(name)
    parsed = raw.try_cast(dtype)
    is_valid = raw.isNull() | (
        parsed == raw.try_cast(DecimalType(38, 38 - dtype.precision + dtype.scale))
    )
    error_message = F.concat(
        F.lit(f"Not a {dtype.simpleString()} in column {name}: "), raw
    )
    return F.when(is_valid, parsed).otherwise(F.raise_error(error_message))
