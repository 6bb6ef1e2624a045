"""An append-only table for operational metadata."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.frames import TableNotFoundError
from forecourt.storage.folder import Folder


class AppendOnlyLog:
    """A log stored as a plain Parquet folder. Each append writes a single file, so it is atomic for readers."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def exists(self) -> bool:
        """Return whether anything has been appended."""
        return self._folder.exists("")

    def read(self) -> DataFrame:
        """Read all records in the log."""
        if not self.exists():
            raise TableNotFoundError(self._folder.location)
        return self._spark.read.parquet(self._folder.location)

    def append(self, df: DataFrame) -> None:
        """Append a small batch of records from one step as a single file."""
        df.coalesce(1).write.mode("append").parquet(self._folder.location)
