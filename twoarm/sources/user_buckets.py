"""Store both logs co-bucketed by user, so that repeated reports avoid shuffling them.

    <root>/by_user/<stores>-<number>-<id>/exposures
    <root>/by_user/<stores>-<number>-<id>/outcomes
    <root>/by_user/<stores>-<number>-<id>/layout.json    written last, as the step's commit marker

The copy is updated in incremental steps. Each step buckets only the days loaded since the previous
one and forms one partition of both tables. Rows from superseded days are filtered out on read.

To prevent hot keys from skewing a bucket, exposures are compacted first and a hot user's outcomes
are salted across buckets. That user's few exposure rows are replicated for each salt (``part``).
"""

import json
import uuid
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from twoarm.frames import run_in_parallel, shuffle_partitions
from twoarm.functions.literals import literal
from twoarm.operators.cleaning import IS_USABLE
from twoarm.operators.enrolment import compact_exposures
from twoarm.operators.skew import HotKeys
from twoarm.sources.daily_files import DAY_KEYS
from twoarm.sources.day_store import LOAD_DAY_KEYS, DayStore
from twoarm.sources.filesystem import FileSystem, literal_path

MAX_STEPS_PER_COPY = 32

_OUTCOME_COLUMNS = ("user_key", "ts", "revenue_micros", "upstream_deduped")
# Split hot keys more finely, since salts that collide in a bucket would slow every later report.
_PARTITION_SPLIT_FACTOR = 4
# Spark only preserves bucketing across a union of two tables if their columns are renamed.
_STORED_COLUMN_NAMES = {"user_key": "bucket_key", "part": "bucket_part"}
_LAYOUT, _RETIRED = "layout.json", "retired"


@dataclass(frozen=True)
class UserBuckets:
    """Two bucketed catalog tables and the hot keys (``hot``) needed to compute metrics on them.

    Both retain ``audience`` and ``file_day``, so reports can select any subset of days.
    """

    exposures: DataFrame
    outcomes: DataFrame
    hot: HotKeys


@dataclass(frozen=True)
class _Layout:
    """Manifest of a copy: its bucket spec, ``steps`` folders and the store ``loads`` they cover."""

    buckets: int
    parts: list[tuple[int, int]]
    steps: list[str] = field(default_factory=list)
    loads: list[str] = field(default_factory=list)
    schemas: dict[str, str] = field(default_factory=dict)

    @property
    def hot(self) -> HotKeys:
        return HotKeys("user_key", dict(self.parts))

    @property
    def columns(self) -> list[str]:
        return [
            _STORED_COLUMN_NAMES[column] for column in self.hot.with_part(["user_key"])
        ]


class BucketedCopy:
    """Maintains a user-bucketed copy of an exposure store and an outcome store under ``root``."""

    def __init__(
        self,
        root: str,
        exposures: DayStore,
        outcomes: DayStore,
        max_steps: int = MAX_STEPS_PER_COPY,
    ):
        self.spark = exposures.spark
        self._stores = {"exposures": exposures, "outcomes": outcomes}
        self._max_steps = max_steps
        self._files = FileSystem(self.spark, root)
        # Use a full URI, since the catalog resolves relative paths against its warehouse directory.
        self._folder = f"{unquote(self._files.uri(root))}/by_user"
        event = outcomes.root.rpartition("/")[2]
        self._name = _deterministic_name(
            f"{exposures.variant}/{outcomes.variant}/{event}"
        )

    def catch_up(self, num_buckets: int | None = None) -> UserBuckets:
        """Bucket any newly loaded days and return both logs, in sync with their stores.

        The copy is fully rebuilt if ``num_buckets`` changes, if the new outcomes contain a new hot
        key, or after ``max_steps`` steps. ``num_buckets`` sets the task count of later reports. It
        defaults to the current bucket count, or to the number of shuffle partitions for a new copy.
        """
        layout = self._latest()
        if layout is None or num_buckets not in (None, layout.buckets):
            layout = self._start(num_buckets)
        elif not set(self._loads()) <= set(layout.loads):
            layout = self._extend(layout)
        logs = (
            store.still_current(self._table(layout, log))
            for log, store in self._stores.items()
        )
        return UserBuckets(*logs, replace(layout.hot, is_stored=True))

    def unused_folders(self) -> list[str]:
        """Return step folders that new reports no longer read, for a retention job to delete.

        Steps after the last committed one are excluded, since they may still be in progress.
        """
        active_steps = layout.steps if (layout := self._latest()) else [""]
        unused = (
            step
            for step in self._steps()
            if step < active_steps[-1] and step not in active_steps
        )
        return [f"{self._folder}/{step}" for step in unused]

    def _start(self, num_buckets: int | None) -> _Layout:
        exposures, outcomes = self._rows(self._loads())
        salt_counts = [
            (key, _PARTITION_SPLIT_FACTOR * n)
            for key, n in HotKeys.find(outcomes, "user_key").parts.items()
        ]
        layout = _Layout(num_buckets or shuffle_partitions(outcomes), salt_counts)
        return self._add_step(layout, exposures, outcomes)

    def _extend(self, layout: _Layout) -> _Layout:
        if len(layout.steps) < self._max_steps:
            exposures, outcomes = self._rows(
                sorted(set(self._loads()) - set(layout.loads))
            )
            if (
                HotKeys.find(outcomes, "user_key").parts.keys()
                <= layout.hot.parts.keys()
            ):
                return self._add_step(layout, exposures, outcomes)
        return self._start(layout.buckets)

    def _add_step(
        self, layout: _Layout, exposures: DataFrame, outcomes: DataFrame
    ) -> _Layout:
        """Write the given rows to a new step folder, with one shuffle and one file per bucket."""
        step_number = (
            max((int(step.split("-")[1]) for step in self._steps()), default=0) + 1
        )
        step = f"{self._name}-{step_number:09d}-{uuid.uuid4().hex}"
        logs = {
            "exposures": layout.hot.replicate(
                compact_exposures(exposures, *LOAD_DAY_KEYS, "user_key")
            ),
            "outcomes": layout.hot.scatter(
                outcomes.select(*LOAD_DAY_KEYS, *_OUTCOME_COLUMNS)
            ),
        }
        logs = {
            log: df.withColumnsRenamed(_STORED_COLUMN_NAMES) for log, df in logs.items()
        }

        def write_buckets(log: str) -> None:
            # Bucketed writes require a table. It is external, so dropping it keeps the files.
            table = f"new_{log}_{_deterministic_name(step)}"
            bucket_spec = (layout.buckets, *layout.columns)
            writer = (
                logs[log]
                .repartition(*bucket_spec)
                .write.bucketBy(*bucket_spec)
                .sortBy(*DAY_KEYS)
            )
            writer.option("path", f"{self._folder}/{step}/{log}").saveAsTable(
                table, "parquet"
            )
            self.spark.sql(f"DROP TABLE {table}")

        run_in_parallel(self.spark, write_buckets, logs)
        schemas = {log: df.schema.toNullable().toDDL() for log, df in logs.items()}
        layout = replace(
            layout, steps=[*layout.steps, step], loads=self._loads(), schemas=schemas
        )
        self._files.publish_text(
            f"{self._folder}/{step}/{_LAYOUT}", json.dumps(asdict(layout))
        )
        return layout

    def _table(self, layout: _Layout, log: str) -> DataFrame:
        """Read one log across all steps, registering its table in the catalog if it is missing."""
        location = f"{self._folder}/{layout.steps[-1]}"
        table = f"{log}_by_user_{_deterministic_name(location)}"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({layout.schemas[log]}, step int) USING parquet
            PARTITIONED BY (step) CLUSTERED BY ({", ".join(layout.columns)})
            INTO {layout.buckets} BUCKETS LOCATION {literal(location)}"""
        )
        partitions = (
            f"PARTITION (step = {index}) LOCATION {literal(f'{self._folder}/{step}/{log}')}"
            for index, step in enumerate(layout.steps)
        )
        self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partitions)}")
        # Spark only looks up the actual file sizes when there is a partition filter.
        df = self.spark.table(table).filter("step >= 0").drop("step")
        return df.withColumnsRenamed(
            {stored: name for name, stored in _STORED_COLUMN_NAMES.items()}
        )

    def _latest(self) -> _Layout | None:
        """Return the latest layout whose steps are all committed, present and not invalidated."""
        valid_steps = set(self._steps(f"/{_LAYOUT}")) - set(self._steps(f"/{_RETIRED}"))
        for step in sorted(valid_steps, reverse=True):
            layout_json = self._files.read_text(f"{self._folder}/{step}/{_LAYOUT}")
            layout = _Layout(**json.loads(layout_json))
            if valid_steps.issuperset(layout.steps):
                return layout
        return None

    def _steps(self, suffix: str = "") -> list[str]:
        paths = self._files.find(self._folder, f"{self._name}-*{suffix}")
        return [path.partition("/")[0] for path in paths]

    def _loads(self) -> list[str]:
        return [load for store in self._stores.values() for load in store.loads()]

    def _rows(self, loads: list[str]) -> list[DataFrame]:
        return [
            store.read_loads(loads).filter(IS_USABLE) for store in self._stores.values()
        ]


def read_bucketed_copies(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read ``user_key`` and ``ts`` from every step folder, including stale and uncommitted ones."""
    reader = spark.read.schema(f"{_STORED_COLUMN_NAMES['user_key']} bigint, ts bigint")
    reader.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    folders = (
        f"{root}/{name}" for name in FileSystem(spark, root).find(root, "by_user/*")
    )
    return {
        path: reader.parquet(literal_path(path)).toDF("user_key", "ts")
        for path in folders
    }


def invalidate_copy(spark: SparkSession, folder: str) -> None:
    """Mark a step folder as invalid, so that later reports skip it and it can be safely deleted."""
    fs = FileSystem(spark, folder)
    if not fs.exists(f"{folder}/{_RETIRED}"):
        fs.publish_text(f"{folder}/{_RETIRED}", "")


def _deterministic_name(text: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, text).hex
