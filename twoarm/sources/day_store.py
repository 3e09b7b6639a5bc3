"""Parquet store of cleaned log rows, partitioned by audience and day. Days are replaced in full.

    <root>/load=<number>-<variant>-<id>/audience=<audience>/file_day=<day>/*.parquet
    <root>/ledger/load=<number>-<variant>-<id>/*.parquet

Each write creates a new ``load`` directory and then commits its days to the ledger, a plain table
in which the latest entry per day is current. As a result, interrupted writes are never visible,
empty days can be stored like any other, and files being read by a running report stay in place.

A variant represents one way of filtering the raw rows and is isolated from other variants. Only
upgraded days, whose raw files no longer exist, are shared. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from twoarm.frames import (
    ROWS_PER_WAVE,
    broadcast_if_small,
    iter_sorted_rows,
    estimated_bytes,
    create_local_df,
    named,
    shuffle_partitions,
)
from twoarm.functions.literals import is_in
from twoarm.operators.cleaning import (
    EXPOSURE_LOG,
    EXPOSURE_SCHEMA,
    OUTCOME_LOG,
    OUTCOME_SCHEMA,
    filter_by_source_files,
)
from twoarm.sources.daily_files import DAY_KEYS, VERSION_TYPE
from twoarm.sources.filesystem import (
    FileSystem,
    list_files,
    literal_path,
    decode_name,
    encode_name,
)

UNFILTERED_VARIANT = "all"
UPGRADED_VARIANT = "upgraded"
# Identifies one stored copy of a day: its partition within a load.
LOAD_DAY_KEYS = ["load", *DAY_KEYS]
# Non-key columns are null unless the day came from a raw file. The last three are also null unless
# that file's timestamp format was detected.
LEDGER_SCHEMA = f"""audience string, file_day date, version {VERSION_TYPE}, time_format string,
    ambiguous boolean, records bigint"""
IS_UPGRADED = f"split_part(load, '-', 2) = '{UPGRADED_VARIANT}'"

_SMALL_WRITE_BYTES = 8 * 1024**2
_LOAD_DAY_ID_EXPR = "concat_ws('/', load, file_day, audience)"

# Spark writes an empty partition value under this name and reads it back as null.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
AUDIENCE_FROM_PARTITION = "coalesce(audience, '') AS audience"

# Load directories written by this process. Deletes are restricted to these.
_own_loads: set[str] = set()


def day_partitioned_writer(
    df: DataFrame, *extra_partition_columns: str
) -> DataFrameWriter:
    """Return a writer that partitions by audience and day into few files, splitting large days."""
    columns = ("audience", "file_day", *extra_partition_columns)
    if estimated_bytes(df) < _SMALL_WRITE_BYTES:
        # Rebalancing would coalesce this little data into one task that writes all files serially.
        repartitioned = df.repartition(shuffle_partitions(df), *columns)
    else:
        repartitioned = df.hint("rebalance", *columns)
    return repartitioned.write.partitionBy(*columns)


def read_partitions(
    spark: SparkSession, root: str, folders: Sequence[str], schema: str
) -> DataFrame:
    """Read ``<root>/<name>=<value>`` directories and their subpartitions using ``schema``."""
    if not folders:
        return create_local_df(spark, [], schema)
    df = (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(*map(literal_path, folders))
    )
    columns = StructType.fromDDL(schema).names
    return df.selectExpr(
        *(
            AUDIENCE_FROM_PARTITION if column == "audience" else column
            for column in columns
        )
    )


class DayStore:
    """Stores one variant of a log under ``root``; ``schema`` includes ``audience`` and ``file_day``.

    Returned DataFrames are snapshots and are not affected by later writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        variant: str = UNFILTERED_VARIANT,
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.variant = variant
        self._files = FileSystem(spark, root)

    @classmethod
    def of_exposures(cls, spark: SparkSession, root: str) -> "DayStore":
        """Return the exposure log store under a customer's ``root``."""
        return cls(spark, f"{root}/{EXPOSURE_LOG}", EXPOSURE_SCHEMA)

    @classmethod
    def of_outcomes(
        cls, spark: SparkSession, root: str, revenue_event: str
    ) -> "DayStore":
        """Return the outcome store for a revenue event under a customer's ``root``."""
        return cls(
            spark,
            f"{root}/{OUTCOME_LOG}/event={encode_name(revenue_event)}",
            OUTCOME_SCHEMA,
        )

    def as_variant(self, variant: str) -> "DayStore":
        """Return the store for another variant of this log. The name must be alphanumeric."""
        return DayStore(self.spark, self.root, self.schema, variant)

    def variants(self) -> list["DayStore"]:
        """Return a store for each variant that has a committed load of its own."""
        return list(
            map(
                self.as_variant,
                sorted({*map(_parse_load_variant, self._complete_loads())}),
            )
        )

    def loads(self) -> list[str]:
        """Return the committed loads visible to this variant, oldest first."""
        visible_variants = (self.variant, UPGRADED_VARIANT)
        return [
            load
            for load in self._complete_loads()
            if _parse_load_variant(load) in visible_variants
        ]

    def days(self) -> DataFrame:
        """Return every stored day, even if empty, as ``LEDGER_SCHEMA``, ``load`` and ``copies``."""
        return self._entries(self.loads()).filter("is_current").drop("is_current")

    def own_days(self) -> DataFrame:
        """Return only the ``days`` written under this variant."""
        return self.days().filter(is_in("split_part(load, '-', 2)", [self.variant]))

    def write(
        self, df: DataFrame, days: DataFrame | None = None, regroup: bool = True
    ) -> None:
        """Replace the given days, leaving others untouched. Upgraded days always take precedence.

        ``days`` has one row per day, including empty days, with any ``LEDGER_SCHEMA`` columns.
        It defaults to the days in ``df``. Data read from daily files is already grouped by day, so
        pass ``regroup=False`` to skip the shuffle.
        """
        load_number = max(map(_parse_load_number, self._begun_loads()), default=0) + 1
        load = f"{load_number:09d}-{self.variant}-{uuid.uuid4().hex[:8]}"
        (
            day_partitioned_writer(df) if regroup else df.write.partitionBy(*DAY_KEYS)
        ).parquet(self._folder_of(load))
        _own_loads.add(self._folder_of(load))
        empty_ledger = create_local_df(self.spark, [], LEDGER_SCHEMA)
        written_days = self.folders([load]) if days is None else days
        entries = empty_ledger.unionByName(
            written_days, allowMissingColumns=True
        ).select(empty_ledger.columns)
        writer = entries.hint("rebalance").write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self.root}/ledger/load={load}")

    def read(
        self,
        audiences: Collection[str] | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally pruning partitions by audience and day."""
        loads = self.loads()
        if len(loads) > 1:
            df = self._read_current(
                filter_by_source_files(self._entries(loads), audiences, days)
            )
        else:
            df = self._read(loads)
        return filter_by_source_files(df, audiences, days).drop("load")

    def read_days(self, days: DataFrame) -> DataFrame:
        """Read the current rows for a DataFrame of distinct ``audience`` and ``file_day`` pairs."""
        requested = days.selectExpr(*DAY_KEYS, "true AS is_wanted")
        entries = self._entries(self.loads()).join(requested, DAY_KEYS, "left")
        selected = entries.select(
            *LOAD_DAY_KEYS, *named(is_current="is_current AND is_wanted IS TRUE")
        )
        return self._read_current(selected).drop("load")

    def read_loads(self, loads: Collection[str]) -> DataFrame:
        """Read the current rows of the given loads, including the ``load`` column."""
        return self._read_current(
            self._entries(self.loads()).filter(is_in("load", loads))
        )

    def still_current(self, snapshot: DataFrame) -> DataFrame:
        """Filter a snapshot of ``read_loads`` to the days that have not since been superseded."""
        return self._read_current(self._entries(self.loads()), snapshot).drop("load")

    def read_every_load(self) -> DataFrame:
        """Read the rows of all variants with their ``load``, even if superseded or uncommitted."""
        return self._read(self._begun_loads())

    def folders(self, loads: Sequence[str]) -> DataFrame:
        """List each non-empty partition's ``LOAD_DAY_KEYS`` and ``folder`` without reading data."""
        files = list_files(self.spark, map(self._folder_of, loads), "*.parquet")
        partition_value = "url_decode(replace(regexp_extract(path, '.*/{}=([^/]*)/'), '+', '%2B'))".format
        columns = named(
            load=partition_value("load"),
            audience=f"coalesce(nullif({partition_value('audience')}, '{EMPTY_PARTITION}'), '')",
            file_day=f"date({partition_value('file_day')})",
            folder="regexp_replace(path, '/[^/]*$', '')",
        )
        return files.select(*columns).distinct()

    def discard(self, partitions: DataFrame) -> list[str]:
        """Delete the given partitions if they are superseded and were written by this process.

        Returns the paths of the superseded partitions that were kept because another process
        wrote them.
        """
        for variant in self.variants():
            partitions = partitions.join(variant.days(), LOAD_DAY_KEYS, "left_anti")
        superseded = self.folders(self._begun_loads()).join(
            partitions, LOAD_DAY_KEYS, "left_semi"
        )
        retained = []
        for load, folder in iter_sorted_rows(superseded.select("load", "folder")):
            path = "/".join(
                [self._folder_of(load), *folder.split("/")[-len(DAY_KEYS) :]]
            )
            if self._folder_of(load) in _own_loads:
                self._files.delete_folder(path)
            else:
                retained.append(path)
        return retained

    def unused_folders(self) -> list[str]:
        """List load directories that no variant references, for a retention job to delete.

        Excludes the last committed load and any later ones, which may still be in progress.
        """
        last_committed = max(map(_parse_load_number, self._complete_loads()), default=0)
        current_loads = (
            variant.days().select("load").distinct() for variant in self.variants()
        )
        in_use = {
            load for loads in current_loads for (load,) in iter_sorted_rows(loads)
        }
        unused = (load for load in self._begun_loads() if load not in in_use)
        return [
            self._folder_of(load)
            for load in unused
            if _parse_load_number(load) < last_committed
        ]

    def _entries(self, loads: Sequence[str]) -> DataFrame:
        """Read these loads' ledger entries, adding per-day ``copies`` and an ``is_current`` flag."""
        ledger_path = f"{self.root}/ledger"
        folders = [f"{ledger_path}/load={load}" for load in loads]
        entries = read_partitions(
            self.spark, ledger_path, folders, f"{LEDGER_SCHEMA}, load string"
        )
        if len(loads) <= 1:
            return entries.select("*", *named(copies="1L", is_current="true"))
        day_window = "OVER (PARTITION BY audience, file_day)"
        is_current = f"load = max_by(load, struct({IS_UPGRADED}, load)) {day_window}"
        return entries.select(
            "*", *named(copies=f"count(*) {day_window}", is_current=is_current)
        )

    def _read_current(
        self, entries: DataFrame, snapshot: DataFrame | None = None
    ) -> DataFrame:
        """Read the loads that have a current entry, excluding their non-current days.

        Uses partition pruning if few days are excluded and an anti join otherwise. Rows come from
        ``snapshot`` if given, or else from the store's files.
        """
        counts = named(
            current="count_if(is_current)", others="count_if(NOT is_current)"
        )
        by_load = entries.groupBy("load").agg(*counts).filter("current > 0")
        excluded_counts = dict(iter_sorted_rows(by_load.select("load", "others")))
        df = (
            self._read(excluded_counts)
            if snapshot is None
            else snapshot.filter(is_in("load", excluded_counts))
        )
        excluded = entries.filter(
            f"NOT is_current AND {is_in('load', excluded_counts)}"
        ).select(*LOAD_DAY_KEYS)
        if sum(excluded_counts.values()) > ROWS_PER_WAVE:
            return df.join(
                broadcast_if_small(excluded), LOAD_DAY_KEYS, "left_anti"
            ).select(df.columns)
        excluded_keys = (
            excluded.selectExpr(_LOAD_DAY_ID_EXPR).collect()
            if any(excluded_counts.values())
            else []
        )
        return df.filter(
            f"NOT ({is_in(_LOAD_DAY_ID_EXPR, (key for (key,) in excluded_keys))})"
        )

    def _read(self, loads: Iterable[str]) -> DataFrame:
        folders = sorted(map(self._folder_of, loads))
        return read_partitions(
            self.spark, self.root, folders, f"{self.schema}, load string"
        )

    def _complete_loads(self) -> list[str]:
        markers = set(self._files.find(f"{self.root}/ledger", "load=*/_SUCCESS"))
        return [
            load for load in self._begun_loads() if f"load={load}/_SUCCESS" in markers
        ]

    def _begun_loads(self) -> list[str]:
        return [
            folder.removeprefix("load=")
            for folder in self._files.find(self.root, "load=*")
        ]

    def _folder_of(self, load: str) -> str:
        return f"{self.root}/load={load}"


def find_outcome_stores(spark: SparkSession, root: str) -> dict[str, DayStore]:
    """Return the outcome stores under a customer's ``root``, keyed by revenue event."""
    folders = FileSystem(spark, root).find(f"{root}/{OUTCOME_LOG}", "event=*")
    events = (decode_name(folder.removeprefix("event=")) for folder in folders)
    return {event: DayStore.of_outcomes(spark, root, event) for event in events}


def _parse_load_number(load: str) -> int:
    return int(load.split("-")[0])


def _parse_load_variant(load: str) -> str:
    return load.split("-")[1]
