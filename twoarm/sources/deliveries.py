"""The delivery archive: every received version of each daily file, stored in two tables.

``files`` has one row per delivery, and ``lines`` holds its text lines, excluding the header. A later
delivery for the same audience, log and day supersedes the earlier one.
"""

import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from twoarm.frames import collect_in_batches, create_local_df, named, shuffle_partitions
from twoarm.functions.literals import array_literal, is_in, lookup
from twoarm.operators.cleaning import LOG_NAMES, filter_by_source_files
from twoarm.sources.daily_files import FILE_KEYS, VERSION_TYPE, daily_path_from_row
from twoarm.sources.filesystem import FileSystem, for_each_file

LINES_PER_PART = 100_000


@dataclass(frozen=True)
class DeliveryArchive:
    """Selects deliveries and writes them as daily files, with ``file_id`` as the version number."""

    files: DataFrame
    lines: DataFrame

    def before(self, cutoff: datetime) -> "DeliveryArchive":
        """Filter the archive to deliveries received strictly before ``cutoff``."""
        return replace(self, files=self.files.filter(col("delivered_at") < cutoff))

    def of_log(self, log_name: str) -> "DeliveryArchive":
        """Filter the archive to deliveries of the given log."""
        return replace(self, files=self.files.filter(is_in("log_name", [log_name])))

    def find(
        self,
        log_name: str,
        audiences: Collection[str] | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Return a log's ``latest`` deliveries, optionally filtered by audience and day."""
        return filter_by_source_files(self.of_log(log_name).latest(), audiences, days)

    def latest(self) -> DataFrame:
        """Return the latest delivery for each audience, log and day, as ``FILE_SCHEMA``."""
        return self._one_per_day("max")

    def earliest(self) -> DataFrame:
        """Return the earliest delivery for each audience, log and day, as ``FILE_SCHEMA``."""
        return self._one_per_day("min")

    def missing(
        self, days: Iterable[date], audiences: Collection[str] | None = None
    ) -> DataFrame:
        """Return the daily files never delivered. Defaults to all audiences in the archive."""
        if audiences is None:
            expected_audiences = self.files.selectExpr("audience").distinct()
        else:
            rows = ((audience,) for audience in set(audiences))
            expected_audiences = create_local_df(
                self.files.sparkSession, rows, "audience string"
            )
        path = "concat(audience, '/', log_name, '/', replace(string(file_day), '-'), '.csv.gz')"
        return (
            expected_audiences.selectExpr(
                "*", f"explode({array_literal(LOG_NAMES, 'string')}) AS log_name"
            )
            .selectExpr("*", f"explode({array_literal(days, 'date')}) AS file_day")
            .join(self.files, FILE_KEYS, "left_anti")
            .selectExpr("*", f"{path} AS path")
        )

    def lay_out(
        self,
        deliveries: DataFrame,
        root: str,
        lines_per_part: int | None = LINES_PER_PART,
    ) -> None:
        """Write ``deliveries`` as gzip files under ``root``. The target paths must not exist yet.

        Each delivery becomes a directory of part files of about ``lines_per_part`` lines, so that
        no day is too large for a task. If it is None, each delivery becomes a single file instead.
        An optional ``folder`` column sets each delivery's subdirectory under ``root``.
        """
        if "folder" not in deliveries.columns:
            deliveries = deliveries.withColumn("folder", lit("."))
        for batch in collect_in_batches(deliveries, ["version"]):
            self._lay_out_wave(batch, root, lines_per_part)

    def _lay_out_wave(
        self, batch: Sequence[Row], root: str, lines_per_part: int | None
    ) -> None:
        targets = {
            file.version.number: f"{root}/{file.folder}/{daily_path_from_row(file)}"
            for file in batch
        }
        staging_dir = f"{root}/_incoming-{uuid.uuid4().hex[:8]}"
        self._write_parts(
            is_in("file_id", sorted(targets)), lines_per_part, staging_dir
        )
        file_system = FileSystem(self.files.sparkSession, staging_dir)

        def move_to_target(file_id: int) -> None:
            staged_path = f"{staging_dir}/file_id={file_id}"
            if lines_per_part is None:
                (part_file,) = file_system.find(staged_path, "*.gz")
                staged_path = f"{staged_path}/{part_file}"
            file_system.rename(staged_path, targets[file_id])

        for folder in {target.rpartition("/")[0] for target in targets.values()}:
            file_system.make_folder(folder)
        for_each_file(move_to_target, targets)

    def _one_per_day(self, agg_func: str) -> DataFrame:
        version = f"{agg_func}(CAST(struct(unix_micros(delivered_at), file_id) AS {VERSION_TYPE}))"
        log_files = self.files.filter(is_in("log_name", LOG_NAMES))
        return log_files.groupBy(*FILE_KEYS).agg(*named(version=version))

    def _write_parts(
        self, file_filter: str, lines_per_part: int | None, folder: str
    ) -> None:
        lines = self.lines.filter(file_filter)
        part_counts = {}
        if lines_per_part is not None:
            sizes = lines.groupBy("file_id").agg(
                *named(parts=f"ceil(count(*) / {lines_per_part})")
            )
            part_counts = dict(sizes.filter("parts > 1").collect())
        num_parts = lookup("file_id", part_counts, default=1)
        headers = self.files.filter(file_filter).selectExpr(
            "file_id",
            f"explode(sequence(0, {num_parts} - 1)) AS part",
            "bigint(NULL) AS line_id",
            "header_text AS line_text",
        )
        body = lines.selectExpr(
            "file_id", f"pmod(hash(line_id), {num_parts})", "line_id", "line_text"
        )
        (
            headers.union(body)
            .repartition(shuffle_partitions(body), "file_id", "part")
            .sortWithinPartitions("file_id", "part", "line_id")
            .drop("part", "line_id")
            .write.partitionBy("file_id")
            .option("maxRecordsPerFile", 0)
            .option("zlib.compress.level", "BEST_SPEED")
            .text(folder, compression="gzip")
        )
