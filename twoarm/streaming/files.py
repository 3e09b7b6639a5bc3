"""Streaming job that discovers new raw daily files and ingests the affected days into the store."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from twoarm.jobs.ingestion import LogStore
from twoarm.sources.daily_files import RawLogs
from twoarm.streaming.job import StreamingJob


class FileIngest(StreamingJob):
    """Ingests ``logs.arrivals()`` into a store, discovering audiences and days automatically.

    The checkpoint under ``root`` tracks processed files, and the store's ledger makes batch replays
    idempotent. A new part file in a day's folder reloads that day. The stream does not detect files
    overwritten in place; use ``LogStore.ingest`` with ``refresh`` for those.
    """

    def __init__(self, logs: RawLogs, store: LogStore, root: str):
        super().__init__(store.spark, root)
        self.logs = logs
        self.store = store

    def writer(self, file_stream: DataFrame) -> DataStreamWriter:
        def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
            files = self.logs.with_versions(batch_df.distinct())
            self.store.ingest(self.logs, files, refresh=True)

        return file_stream.writeStream.foreachBatch(ingest_batch)
