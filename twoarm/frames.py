"""DataFrame utilities, including size guards for collects and broadcasts."""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, GroupedData, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twoarm.scratch import materialize

SMALL_TABLE_ROWS = 200_000
ROWS_PER_WAVE = 10_000
TASKS_PER_LANE = 512

_CONCURRENT_JOBS = 4
_METRICS_TIMEOUT_SECONDS = 60

Item = TypeVar("Item")
Result = TypeVar("Result")


def named(**exprs: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]


def projection_barrier(**exprs: str) -> Column:
    """Like ``named``, but prevent the optimizer from collapsing adjacent projections.

    Each expression is evaluated once per row, however often downstream filters and projections
    reference it, and gets its own generated code. Collapsed projections can exceed the JVM's
    8,000-byte method limit for JIT compilation and run interpreted.
    """
    return inline(array(struct(*named(**exprs))))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return named(**{column: f"sum({column})" for column in columns})


def group_by_salted(df: DataFrame, *keys: str) -> GroupedData:
    """Group by salted keys for a two-stage aggregation, so no single task merges every sketch."""
    salted_df = df.selectExpr("*", f"spark_partition_id() DIV {TASKS_PER_LANE} AS lane")
    return salted_df.groupBy(*keys, "lane")


def with_summary_columns(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Eagerly evaluate a single-row ``summary`` and add its values to ``df`` as literal columns."""
    field_values = zip(summary.schema, summary.first(), strict=True)
    constants = {
        field.name: lit(value).cast(field.dataType) for field, value in field_values
    }
    return df.withColumns(constants)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from Python rows. Spark knows its size and reads it without a job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, to repartition small but CPU-heavy inputs."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate. Use it only for performance tuning."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def collect_small(
    df: DataFrame, description: str, max_rows: int = SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect a small DataFrame, such as settings or a summary; raise if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"more than {max_rows:,} {description}; split the work into several runs"
        )
    return rows


def collect_in_batches(
    df: DataFrame, order_by: Sequence[str], batch_size: int = ROWS_PER_WAVE
) -> Iterator[list[Row]]:
    """Collect a DataFrame of any size, such as a file listing, about ``batch_size`` rows at a time.

    Batches are range-partitioned on ``order_by``, so rows with equal keys are in the same batch.
    """
    batches = [df.take(batch_size + 1)]
    if len(batches[0]) > batch_size:
        # Range boundaries are sampled, so target smaller batches and materialize before collecting.
        num_batches = 5 * df.count() // (4 * batch_size) + 1
        partitioned_df = df.repartitionByRange(num_batches, *order_by)
        batched_df = materialize(
            partitioned_df.selectExpr("*", "spark_partition_id() AS wave")
        )
        batches = (
            batched_df.where(f"wave = {i}").drop("wave").collect()
            for i in range(num_batches)
        )
    return filter(None, batches)


def iter_sorted_rows(df: DataFrame) -> Iterator[Row]:
    """Iterate over rows in ascending order via ``collect_in_batches``. Nulls are not supported."""
    return chain.from_iterable(map(sorted, collect_in_batches(df, df.columns)))


class Tally:
    """Aggregate metrics collected through an ``Observation`` by the first job that reads ``rows``.

    A retried stage may be double-counted, unless it is the job's final stage.
    """

    def __init__(self, df: DataFrame, **aggregates: str):
        self._observation = Observation()
        self._source = df
        self._columns = named(**aggregates)
        self.rows = df.observe(self._observation, *self._columns)

    def result(self) -> dict[str, Any]:
        """Return the observed metrics. Call this after the job has finished.

        Falls back to a separate aggregation job if Spark pruned the observation because its input
        was empty, or if a full event queue dropped the metrics.
        """
        java_observation = self._observation._jo
        deadline = time.monotonic() + _METRICS_TIMEOUT_SECONDS
        while (
            not (completed := java_observation.future().isCompleted())
            and time.monotonic() < deadline
        ):
            time.sleep(0.005)
        if completed and java_observation.getRow().length():
            return self._observation.get
        return self._source.agg(*self._columns).first().asDict()


def is_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> bool:
    """Return whether ``df`` has at most ``max_rows`` rows, without a full count."""
    return df.offset(max_rows).isEmpty()


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if it is small; larger ones use a shuffle join."""
    return broadcast(df) if is_small(df, max_rows) else df


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently to make use of idle executor slots."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        # Wrap each job separately, because calls to the same wrapper share their local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
