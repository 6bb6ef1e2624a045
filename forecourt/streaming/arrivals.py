"""Streaming file ingestion and micro-batch processing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.sources.schemas import Entity


def read_arrivals(
    spark: SparkSession, folder: str, entity: Entity, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders using the entity's declared schema."""
    reader = spark.readStream.schema(entity.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    ``apply`` must be idempotent, because Spark replays a batch if the job stops before that batch is
    committed to the checkpoint.
    """

    stream: DataFrame
    apply: Callable[[DataFrame], None]

    def start(self, checkpoint_dir: str, every: str | None = None) -> StreamingQuery:
        """Start or resume the query from ``checkpoint_dir``, which must be accessible to all executors.

        ``every`` is the trigger interval at which to poll for new files, such as ``"1 minute"``. If omitted,
        the job processes the available files and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.foreachBatch(lambda batch, _: self.apply(batch))
            .outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
