"""Parquet extracts from the operational system."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.frames import TableNotFoundError, TableProvider
from forecourt.functions.times import timestamp_ntz_lit
from forecourt.sources.schemas import SOURCE_TABLES

# The timestamp column recording when each row became available. Other tables have no such column.
_AS_OF_COLUMNS = {
    **dict.fromkeys(SOURCE_TABLES, "arrived_at"),
    "price_bands": "published_at",
}


@dataclass(frozen=True)
class ParquetSource:
    """Reads each table from a ``<table>.parquet`` file or subfolder, inferring the schema from the files."""

    spark: SparkSession
    folder: str

    def path_of(self, name: str) -> str:
        """Return the path of a table's extract."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path_of(name))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise TableNotFoundError(f"{name} in {self.folder}") from error
            raise


@dataclass(frozen=True)
class SourceAsOf:
    """A point-in-time view of a source, with only the rows and price bands available strictly before ``moment``."""

    source: TableProvider
    moment: datetime | date

    def __getitem__(self, name: str) -> DataFrame:
        df = self.source[name]
        if name not in _AS_OF_COLUMNS:
            return df
        return df.where(F.col(_AS_OF_COLUMNS[name]) < timestamp_ntz_lit(self.moment))
