"""Raw daily log files: ``<root>/<audience>/<log name>/<YYYYMMDD>.csv.gz``.

Each file is a CSV with a header, standard quoting and backslash as the escape character. Since
gzip is not splittable, a large day may instead be a directory of the same name containing several
gzip part files, each with its own header.

File sets are represented as DataFrames with ``FILE_SCHEMA``. Their paths are collected in batches.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Iterator
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr

from twoarm.frames import (
    SMALL_TABLE_ROWS,
    broadcast_if_small,
    collect_in_batches,
    create_local_df,
    named,
    projection_barrier,
    shuffle_partitions,
    sum_columns,
)
from twoarm.functions.literals import array_literal, is_in
from twoarm.functions.parsing import (
    unquote_field,
    is_fully_split,
    parse_day,
    parse_flag,
    parse_integer,
    parse_time,
    split_record,
)
from twoarm.operators.cleaning import (
    EXPOSURE_LOG,
    LOG_NAMES,
    OUTCOME_LOG,
    filter_by_source_files,
)
from twoarm.scratch import materialize
from twoarm.sources.filesystem import (
    LISTING_SCHEMA,
    FileSystem,
    list_files,
    literal_path,
    decode_uri_segment_expr,
    decode_name,
    encode_name,
)
from twoarm.sources.records import merge_multiline_records, profile_files, read_lines
from twoarm.sources.time_formats import parse_detected_time

logger = logging.getLogger(__name__)

# The columns read from each log, mapped to their parsers. All other columns are ignored.
COLUMN_PARSERS = {
    EXPOSURE_LOG: {
        "ts": parse_time,
        "user_id": str,
        "ab_test_group": str,
        "campaign_id": parse_integer,
        "cost_eur": parse_integer,
        "event_type": str,
    },
    OUTCOME_LOG: {
        "ts": parse_time,
        "user_id": str,
        "partner_event": str,
        "revenue_eur": parse_integer,
        "appsflyer_deduplicated": parse_flag,
    },
}
OPTIONAL_COLUMN = "appsflyer_deduplicated"
# Placeholder column name used when an entire record could not be split into fields.
WHOLE_RECORD_LABEL = "(record)"
IS_DATA_ROW = "header_of IS NULL"

DAY_KEYS = ["audience", "file_day"]
FILE_KEYS = ["audience", "log_name", "file_day"]
# A version orders the deliveries of a daily file by timestamp (epoch microseconds), then by ID.
# Files listed from a directory use their modification time and size instead.
VERSION_TYPE = "struct<delivered_at: bigint, number: bigint>"
FILE_SCHEMA = f"audience string, log_name string, file_day date, version {VERSION_TYPE}"

_FOLDERS_PER_LISTING = 100
_MIN_SPLIT_SIZE = 5000
_MAX_DISPLAY_CHARS = 1000
_RECORDS_WITH_HEADER_SCHEMA = """record string, header_of bigint, width int, places array<int>,
    audience string, file_day date"""
# The URI-encoded ``daily_path`` of a row's source file, or of its directory of part files.
_DAILY_URI_EXPR = """if(endswith(substring_index(substring_index(path, '/', -2), '/', 1), '.csv.gz'),
    substring_index(substring_index(path, '/', -4), '/', 3), substring_index(path, '/', -3))"""
_FILE_KEY_EXPRS = {
    "audience": decode_uri_segment_expr("split_part(uri, '/', 1)"),
    "log_name": "split_part(uri, '/', 2)",
    "file_day": parse_day(r"regexp_extract(uri, r'/(\d{8})\.csv\.gz\z')"),
}


def daily_path(audience: str, log_name: str, day: date) -> str:
    """Return the path of a daily file relative to the root."""
    return f"{encode_name(audience)}/{log_name}/{_daily_file_name(day)}"


def daily_path_from_row(row: Row) -> str:
    """Return the ``daily_path`` for a row containing the ``FILE_KEYS``."""
    return daily_path(row.audience, row.log_name, row.file_day)


class RawLogs:
    """Discovers and reads the daily files under ``root``.

    Empty lines are skipped. A record is malformed if it has more fields than the header or has
    invalid quoting, which affects only its own line. No records are dropped on read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def find(
        self,
        log_name: str,
        audiences: Collection[str] | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """List a log's existing files, optionally filtered by audience and day.

        Directories are listed in batches of 100, and each listing is checkpointed.
        """
        audience_folders = self._folders(log_name)
        selected = (
            audience_folders.keys()
            if audiences is None
            else audience_folders.keys() & {*audiences}
        )
        folders = sorted(audience_folders[audience] for audience in selected)
        starts = range(0, len(folders), _FOLDERS_PER_LISTING)
        files = self._versions(
            folders[start : start + _FOLDERS_PER_LISTING] for start in starts
        )
        return filter_by_source_files(files, days=days)

    def arrivals(self) -> DataFrame:
        """Stream the ``FILE_KEYS`` of each newly discovered file or part, regardless of its age."""
        listing = self.spark.readStream.load(
            f"{literal_path(self.root)}/*/{{{','.join(LOG_NAMES)}}}",
            "binaryFile",
            LISTING_SCHEMA,
            recursiveFileLookup=True,
            pathGlobFilter="*.gz",
            maxFileAge="36500d",
        )
        return _extract_file_keys(listing).select(*FILE_KEYS)

    def with_versions(self, files: DataFrame) -> DataFrame:
        """Look up the current versions for these distinct ``FILE_KEYS``. All files must exist."""
        return self._versions(
            paths for name in LOG_NAMES for paths in self._paths(name, files)
        )

    def records(self, log_name: str, files: DataFrame) -> DataFrame:
        """Read every ``record`` in a log's ``files``, with an ``is_malformed`` flag.

        Known columns are resolved against each file's header and returned as strings, alongside
        ``audience`` and ``file_day``. The known columns are null for malformed records. Header rows,
        including repeated ones, are included with the ID of their file or part in ``header_of``.

        The files are profiled eagerly to log missing columns and malformed records.
        """
        batches = self._paths(log_name, files)
        dfs = [df for paths in batches for df in self._headed(log_name, paths)]
        columns = COLUMN_PARSERS[log_name]
        passthrough = [*DAY_KEYS, "record", "header_of", "is_malformed"]
        is_valid = (
            f"array_size(fields) <= width AND {is_fully_split('record', 'fields')}"
        )
        raw_fields = {
            name: f"get(fields, if(is_malformed, -1, places[{index}]))"
            for index, name in enumerate(columns)
        }
        return (
            reduce(
                DataFrame.union,
                dfs or [create_local_df(self.spark, [], _RECORDS_WITH_HEADER_SCHEMA)],
            )
            .select("*", projection_barrier(fields=split_record("record")))
            .selectExpr("*", f"({is_valid}) IS NOT TRUE AS is_malformed")
            .select(projection_barrier(**raw_fields), *passthrough)
            .select(
                projection_barrier(**{name: unquote_field(name) for name in columns}),
                *passthrough,
            )
        )

    def read(self, log_name: str, files: DataFrame) -> DataFrame:
        """Read the ``files`` belonging to a log into typed rows with the parsed log's schema.

        Missing, empty and unparseable fields become null. Repeated headers are skipped.
        """
        return parse_typed_rows(
            self.records(log_name, files).filter(IS_DATA_ROW), log_name
        )

    def unreadable_fields(self, log_name: str, files: DataFrame) -> DataFrame:
        """Count the unparseable values that ``read`` converts to null, per daily file and column.

        Rows with an unparseable amount or campaign are kept, so this loss is otherwise silent.
        Malformed records are counted under ``WHOLE_RECORD_LABEL``.
        """
        checks = [
            f"'{name}', {name}, ({parser(name)}) IS NULL"
            for name, parser in COLUMN_PARSERS[log_name].items()
        ]
        checks.append(f"'{WHOLE_RECORD_LABEL}', record, is_malformed")
        stack_expr = (
            f"stack({len(checks)}, {', '.join(checks)}) AS (column_name, text, is_lost)"
        )
        return (
            self.records(log_name, files)
            .filter(IS_DATA_ROW)
            .selectExpr("*", f"'{log_name}' AS log_name", stack_expr)
            .filter("is_lost AND text IS NOT NULL")
            .groupBy(*FILE_KEYS, "column_name")
            .agg(*named(unreadable="count(*)", example="min(text)"))
        )

    def _folders(self, log_name: str) -> dict[str, str]:
        """Map each audience to its log directory. Senders might not follow ``encode_name``."""
        folders = FileSystem(self.spark, self.root).find(self.root, f"*/{log_name}")
        return {decode_name(folder.partition("/")[0]): folder for folder in folders}

    def _paths(self, log_name: str, files: DataFrame) -> Iterator[set[str]]:
        """Yield the relative paths of a log's files in batches."""
        folders = self._folders(log_name)
        for batch in collect_in_batches(
            files.filter(is_in("log_name", [log_name])), DAY_KEYS
        ):
            if missing := [file for file in batch if file.audience not in folders]:
                raise FileNotFoundError(
                    f"{self.root}/{daily_path_from_row(missing[0])}"
                )
            yield {
                f"{folders[file.audience]}/{_daily_file_name(file.file_day)}"
                for file in batch
            }

    def _versions(self, path_batches: Iterable[Collection[str]]) -> DataFrame:
        """List the daily files at or under each batch of relative paths, with their versions."""
        version = f"CAST(struct(max(unix_micros(modificationTime)), sum(length)) AS {VERSION_TYPE})"
        all_files = create_local_df(self.spark, [], FILE_SCHEMA)
        for paths in path_batches:
            listing = list_files(
                self.spark, [f"{self.root}/{path}" for path in paths], "*.gz"
            )
            files = (
                _extract_file_keys(listing)
                .groupBy(*FILE_KEYS)
                .agg(*named(version=version))
            )
            all_files = all_files.union(materialize(files))
        return all_files

    def _headed(
        self, log_name: str, paths: set[str], joined: bool = False
    ) -> Iterator[DataFrame]:
        """Yield a batch as ``_RECORDS_WITH_HEADER_SCHEMA``, reading multiline files separately."""
        records = (
            materialize(merge_multiline_records(self._lines(paths)))
            if joined
            else self._lines(paths)
        )
        profiles = materialize(_with_column_positions(profile_files(records), log_name))
        file_stats = {
            unquote(stats.uri): stats
            for stats in _aggregate_by_daily_file(profiles).collect()
        }
        if not joined and (
            unsplit_paths := {
                path for path, stats in file_stats.items() if stats.unsplit
            }
        ):
            yield from self._headed(log_name, unsplit_paths, joined=True)
            file_stats = {
                path: stats
                for path, stats in file_stats.items()
                if path not in unsplit_paths
            }
            records = self._lines(file_stats) if file_stats else records
        if file_stats:
            _log_file_issues(log_name, file_stats)
            yield _join_headers(records, profiles, file_stats.values())

    def _lines(self, paths: Iterable[str]) -> DataFrame:
        return read_lines(self.spark, (f"{self.root}/{path}" for path in sorted(paths)))


def cast_known_columns(
    records: DataFrame, log_name: str, time_parser: Callable[[str], str] = parse_time
) -> DataFrame:
    """Cast a log's known columns. Downstream filters on string columns are still pushed down."""
    parsers = COLUMN_PARSERS[log_name] | {"ts": time_parser}
    casts = {
        name: parser(name) for name, parser in parsers.items() if parser is not str
    }
    passthrough = (column for column in records.columns if column not in casts)
    return records.select(projection_barrier(**casts), *passthrough).select(
        records.columns
    )


def parse_typed_rows(
    records: DataFrame, log_name: str, formats: DataFrame | None = None
) -> DataFrame:
    """Parse the known columns. Timestamps are ISO 8601 unless per-day ``formats`` are given."""
    time_parser = parse_time
    if formats is not None:
        records = records.join(broadcast_if_small(formats), DAY_KEYS)
        time_parser = parse_detected_time
    return cast_known_columns(records, log_name, time_parser).select(
        *COLUMN_PARSERS[log_name], *DAY_KEYS
    )


def _daily_file_name(day: date) -> str:
    return f"{day.year:04d}{day:%m%d}.csv.gz"


def _extract_file_keys(listing: DataFrame) -> DataFrame:
    """Extract the ``FILE_KEYS`` from each path, dropping files that are not named like logs."""
    return (
        listing.selectExpr("length", "modificationTime", "_metadata.file_path AS path")
        .select("*", *named(uri=_DAILY_URI_EXPR))
        .select("*", *named(**_FILE_KEY_EXPRS))
        .filter(f"file_day IS NOT NULL AND {is_in('log_name', LOG_NAMES)}")
    )


def _with_column_positions(profiles: DataFrame, log_name: str) -> DataFrame:
    """Add the index of each known column in a part file's header, or -1 if it is missing."""
    known = array_literal(COLUMN_PARSERS[log_name], "string")
    required = array_literal(
        sorted(COLUMN_PARSERS[log_name].keys() - {OPTIONAL_COLUMN}), "string"
    )
    header_names = (
        f"transform({split_record('header')}, field -> {unquote_field('field')})"
    )
    return profiles.select("*", *named(uri=_DAILY_URI_EXPR, names=header_names)).select(
        "uri",
        "width",
        "records",
        "unsplit",
        "malformed",
        *named(
            **_FILE_KEY_EXPRS,
            part="xxhash64(path)",
            header_digest="xxhash64(header)",
            shown=f"left(header, {_MAX_DISPLAY_CHARS})",
            places=f"transform({known}, name -> int(array_position(names, name)) - 1)",
            absent=f"array_join(array_except({required}, names), ', ')",
        ),
    )


def _aggregate_by_daily_file(profiles: DataFrame) -> DataFrame:
    aggregates = named(
        parts="count(*)", largest="max(records)", lack="max(struct(absent, shown))"
    )
    return profiles.groupBy("uri").agg(
        *sum_columns("records", "unsplit", "malformed"), *aggregates
    )


def _join_headers(
    records: DataFrame, profiles: DataFrame, file_stats: Collection[Row]
) -> DataFrame:
    """Join records to their header metadata, repartitioning oversized parts to avoid skew."""
    records = records.filter("record <> ''").selectExpr(
        "xxhash64(path) AS part", "place", "record"
    )
    if sum(stats.parts for stats in file_stats) <= SMALL_TABLE_ROWS:
        profiles = broadcast(profiles)
    with_headers = records.join(profiles, "part")
    num_partitions = shuffle_partitions(records)
    cores = records.sparkSession.sparkContext.defaultParallelism
    split_size = max(
        sum(stats.records for stats in file_stats) // cores, _MIN_SPLIT_SIZE
    )
    if max(stats.largest for stats in file_stats) > split_size:
        partition_id = f"int(pmod(hash(part) + place % ceil(records / {split_size}), {num_partitions}))"
        with_headers = with_headers.repartitionById(num_partitions, expr(partition_id))
    header_of = "if(xxhash64(record) = header_digest, part, NULL) AS header_of"
    return with_headers.selectExpr("record", header_of, "width", "places", *DAY_KEYS)


def _log_file_issues(log_name: str, file_stats: dict[str, Row]) -> None:
    for missing, header in sorted(
        {stats.lack for stats in file_stats.values() if stats.lack.absent}
    ):
        logger.warning("Some %s files lack %s; header: %s", log_name, missing, header)
    for path in sorted(path for path, stats in file_stats.items() if stats.malformed):
        logger.warning("%d malformed records in %s", file_stats[path].malformed, path)
