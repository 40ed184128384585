"""Base class for streaming jobs, which read a Parquet landing path and store state and output in one directory."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plaudit.sources import files
from plaudit.sources.tables import SCHEMAS


class StreamJob(ABC):
    """A streaming job that resumes from the checkpoint in ``folder`` on restart."""

    source_table: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, source_path: str, interval: str | None = None, files_per_batch: int = 1000
    ) -> StreamingQuery:
        """Poll for new files every ``interval``, or process the available files and stop if it is None."""
        if files.is_file(self.spark, source_path):
            # The file source accepts a directory or a glob but not a single file, so convert the path to a glob.
            source_path = f"{source_path[:-1]}[{source_path[-1]}]"
        reader = self.spark.readStream.schema(SCHEMAS[self.source_table]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        writer = self._writer(reader.parquet(source_path)).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, source_path: str, files_per_batch: int = 1000) -> DataFrame:
        """Process all available files and return the job's result."""
        self.start(source_path, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has stored so far."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the input stream and return a writer configured with the job's sink."""
