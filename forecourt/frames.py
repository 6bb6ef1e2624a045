"""Shared DataFrame types and helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ColumnOrName = Column | str


class TableProvider(Protocol):
    """Protocol for looking up tables by name, implemented by sources, warehouses and plain dicts."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class TableNotFoundError(KeyError):
    """Raised when a requested table does not exist."""

    def __str__(self) -> str:
        return f"Table not found: {self.args[0]}"


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def union_all(dfs: Iterable[DataFrame], *, pad: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With ``pad``, fill missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def run_sql(statement: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Run a Spark SQL statement, binding each ``{name}`` placeholder to the matching DataFrame in ``dfs``."""
    return next(iter(dfs.values())).sparkSession.sql(statement, **dfs)


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small set of metadata records, filling missing fields with null.

    Converting through Arrow produces a local relation, which avoids starting a Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
