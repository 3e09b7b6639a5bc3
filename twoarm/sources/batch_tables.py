"""Parquet tables written in numbered batches with exactly-once semantics.

Each write attempt uses its own directory, ``attempt=<number>-<kind>-<id>``, and is committed once
Spark writes the ``_SUCCESS`` marker. Writing an already committed batch is a no-op, so an
interrupted job or stream can safely retry its last batch.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from twoarm.frames import create_local_df
from twoarm.functions.literals import is_in
from twoarm.functions.times import WEEK, period
from twoarm.sources.day_store import day_partitioned_writer, read_partitions
from twoarm.sources.filesystem import FileSystem, literal_path

FULL_BATCH = "whole"
INCREMENTAL_BATCH = "partial"
NUM_SHARDS = 2**16
ROWS_PER_ROW_GROUP = 50_000


class Batch(NamedTuple):
    """The directory of one write attempt; ``kind`` is ``FULL_BATCH`` or ``INCREMENTAL_BATCH``."""

    number: int
    kind: str
    path: str


class BatchDirectories:
    """The batch directories under ``root``. A ``FULL_BATCH`` supersedes all earlier batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = FileSystem(spark, root)

    def batches(self, before: int | None = None) -> list[Batch]:
        """Return the table's active batches, optionally as they were ``before`` a batch id."""
        active_batches = []
        for marker in self._files.find(self.root, "attempt=*/_SUCCESS"):
            batch = self._batch_in(marker.partition("/")[0])
            if before is None or batch.number < before:
                if batch.kind == FULL_BATCH:
                    active_batches.clear()
                active_batches.append(batch)
        return active_batches

    def latest(self) -> Batch:
        """Return the latest committed batch."""
        batches = self.batches()
        if not batches:
            raise FileNotFoundError(f"nothing complete has been written to {self.root}")
        return batches[-1]

    def last_number(self) -> int:
        """Return the id of the latest committed batch, or -1 if there is none."""
        return max((batch.number for batch in self.batches()), default=-1)

    def unused_folders(self) -> list[str]:
        """List directories of superseded batches and failed attempts for a retention job to delete.

        Excludes writes that may be in progress and data that a retry of the last batch would read.
        """
        last_id = self.last_number()
        in_use = {*self.batches(), *self.batches(before=last_id)}
        attempts = map(self._batch_in, self._files.find(self.root, "attempt=*"))
        return [
            batch.path
            for batch in attempts
            if batch.number <= last_id and batch not in in_use
        ]

    def save(
        self,
        batch_id: int,
        kind: str,
        writer: DataFrameWriter,
        file_format: str = "parquet",
    ) -> str:
        """Save ``writer``'s output to a new directory for this batch and return its path."""
        path = f"{self.root}/attempt={batch_id:012d}-{kind}-{uuid.uuid4().hex[:8]}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            path, file_format
        )
        return path

    def _batch_in(self, dir_name: str) -> Batch:
        batch_id, kind, _ = dir_name.removeprefix("attempt=").split("-")
        return Batch(int(batch_id), kind, f"{self.root}/{dir_name}")

    def _scan(self, batches: Sequence[Batch], schema: str) -> DataFrame:
        if not batches:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(literal_path(b.path) for b in batches)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write


class BatchTable(BatchDirectories):
    """A table that each batch either appends to or overwrites."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        super().__init__(spark, root)
        self.schema = schema

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        if batch_id > self.last_number():
            self.save(batch_id, INCREMENTAL_BATCH, self._writer(df))
        return self._scan(
            [b for b in self.batches() if b.number == batch_id], self.schema
        )

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with a batch, unless that batch is already committed."""
        if batch_id > self.last_number():
            self.save(batch_id, FULL_BATCH, self._writer(df))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as it was ``before`` a batch id."""
        return self._scan(self.batches(before), self.schema)


class DailyBatchTable(BatchTable):
    """A ``BatchTable`` whose batches are partitioned by audience and file day."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return day_partitioned_writer(df)

    def _scan(self, batches: Sequence[Batch], schema: str) -> DataFrame:
        return read_partitions(
            self.spark, self.root, [batch.path for batch in batches], schema
        )


class AppendOnlyTable(BatchDirectories):
    """An append-only Parquet table partitioned by batch and by the ``week`` of ``ts``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        super().__init__(spark, root)
        self._stored_schema = f"{schema}, week bigint"

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        if batch_id > self.last_number():
            with_week_df = df.selectExpr("*", f"{period('ts', WEEK)} AS week")
            self.save(
                batch_id,
                INCREMENTAL_BATCH,
                with_week_df.hint("rebalance", "week").write.partitionBy("week"),
            )
        return self._rows(
            [batch for batch in self.batches() if batch.number == batch_id], "true"
        )

    def read(self, week_filter: str = "true", before: int | None = None) -> DataFrame:
        """Read the rows matching a predicate on ``week``, pruning all other partitions."""
        return self._rows(self.batches(before), week_filter)

    def _rows(self, batches: Sequence[Batch], week_filter: str) -> DataFrame:
        paths = [batch.path for batch in batches]
        df = read_partitions(self.spark, self.root, paths, self._stored_schema)
        return df.filter(week_filter).drop("week")


class KeyedTable(BatchDirectories):
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    A batch writes only its changes, and readers select the latest row per key. The table is
    compacted every ``rewrite_every`` batches to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        rewrite_every: int = 16,
    ):
        super().__init__(spark, root)
        self.keys = list(keys)
        self._stored_schema = f"{schema}, deleted boolean, batch bigint"
        self._rewrite_every = rewrite_every

    def merge(
        self, batch_id: int, changes_df: DataFrame, deleted: str = "false"
    ) -> None:
        """Upsert one row per changed key; rows matching ``deleted`` are written as tombstones."""
        active_batches = self.batches()
        if active_batches and batch_id <= active_batches[-1].number:
            return
        batch_df = changes_df.selectExpr(
            "*", f"{deleted} AS deleted", f"{batch_id}L AS batch"
        )
        if len(active_batches) < self._rewrite_every:
            self.save(batch_id, INCREMENTAL_BATCH, self._writer(batch_df))
        else:
            existing_df = self._scan(active_batches, self._stored_schema)
            self.save(
                batch_id,
                FULL_BATCH,
                self._writer(self._latest(existing_df.unionByName(batch_df))),
            )

    def follow(self, aggregate_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts a streaming aggregate's updates into the table."""

        def merge_batch(changes_df: DataFrame, batch_id: int) -> None:
            if batch_id > self.last_number():
                self.merge(batch_id, changes_df)
            else:
                # A replayed batch must still be evaluated so that Spark commits its state.
                changes_df.write.format("noop").mode("append").save()

        return aggregate_df.writeStream.outputMode("update").foreachBatch(merge_batch)

    def read(self) -> DataFrame:
        """Return the latest row per key, excluding deleted keys."""
        return self.records().filter("NOT deleted").drop("deleted", "batch")

    def records(
        self, among: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest record per key, including tombstones, with ``deleted`` and ``batch``.

        ``among`` filters to the given keys before deduplication and must not contain null keys.
        """
        active_batches = self.batches(before)
        if among is None:
            df = self._scan(active_batches, self._stored_schema)
        else:
            df = self._scan_for(among, active_batches).join(
                among, self.keys, "left_semi"
            )
        return self._latest(df) if len(active_batches) > 1 else df

    def changes(self, batch_id: int) -> DataFrame:
        """Return the records changed by ``batch_id``, which must be the latest batch."""
        matching_batches = [
            batch for batch in self.batches() if batch.number == batch_id
        ]
        return self._scan(matching_batches, self._stored_schema).filter(
            f"batch = {batch_id}"
        )

    def _scan_for(self, keys: DataFrame, batches: Sequence[Batch]) -> DataFrame:
        """Return a superset of the stored rows matching ``keys``."""
        return self._scan(batches, self._stored_schema)

    def _latest(self, df: DataFrame) -> DataFrame:
        is_latest = f"batch = max(batch) OVER (PARTITION BY {', '.join(self.keys)}) AS is_latest"
        return df.selectExpr("*", is_latest).filter("is_latest").drop("is_latest")


class LookupTable(KeyedTable):
    """A ``KeyedTable`` whose ``records`` method supports point lookups without a full scan.

    Rows are clustered by ``shard``, a hash of the key. The shard filter is pushed down to the
    scan, where Parquet dictionary filtering skips row groups with none of the requested shards.
    A lookup therefore reads about one row group per key and batch, regardless of table size.
    """

    rows_per_row_group = ROWS_PER_ROW_GROUP

    @property
    def _shard(self) -> str:
        return f"pmod(xxhash64({', '.join(self.keys)}), {NUM_SHARDS}L) AS shard"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sharded_df = (
            df.selectExpr("*", self._shard)
            .repartition("shard")
            .sortWithinPartitions("shard")
        )
        return sharded_df.write.option(
            "parquet.block.row.count.limit", self.rows_per_row_group
        )

    def _scan_for(self, keys: DataFrame, batches: Sequence[Batch]) -> DataFrame:
        df = self._scan(batches, f"{self._stored_schema}, shard bigint")
        # The hash depends on the data type, so cast the lookup keys to the stored key types.
        shard_ids_df = (
            keys.to(df.select(self.keys).schema).selectExpr(self._shard).distinct()
        )
        shards = [shard for (shard,) in shard_ids_df.collect()] if batches else []
        # Above this threshold, the filter would skip almost no row groups.
        if len(shards) <= NUM_SHARDS // 4:
            # Rows written by a plain ``KeyedTable`` have a null shard and are always read. Scan
            # them separately: Parquet cannot use dictionary filtering if nulls may match.
            df = df.filter(is_in("shard", shards)).union(df.filter("shard IS NULL"))
        return df.drop("shard")


def publish(df: DataFrame, root: str) -> DataFrame:
    """Atomically overwrite the table at ``root`` with ``df`` and return the stored rows."""
    table = BatchTable(df.sparkSession, root, df.schema.toNullable().toDDL())
    table.replace(table.last_number() + 1, df)
    return table.read()


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest published version of the table at ``root``."""
    return spark.read.parquet(literal_path(BatchDirectories(spark, root).latest().path))
