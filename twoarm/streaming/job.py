"""Base class for streaming jobs, providing a storage root, checkpointing and triggers."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root``.

    Restarting with the same root resumes from the checkpoint. Inputs are raw logs as streaming
    DataFrames, from files or any other source.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(self, *logs: DataFrame, every: str = "15 minutes") -> StreamingQuery:
        """Start a long-running query that processes new rows at the given trigger interval."""
        return self._resumable(*logs).trigger(processingTime=every).start()

    def catch_up(self, *logs: DataFrame) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self._resumable(*logs).trigger(availableNow=True).start().awaitTermination()
        return self

    @abstractmethod
    def writer(self, *logs: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink."""

    def _resumable(self, *logs: DataFrame) -> DataStreamWriter:
        return self.writer(*logs).option("checkpointLocation", f"{self.root}/progress")
