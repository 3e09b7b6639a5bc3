"""Ingest log rows from raw files or parsed tables into the store of cleaned daily data."""

import hashlib
import logging
import uuid
from collections import Counter
from collections.abc import Collection, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from twoarm.frames import (
    ROWS_PER_WAVE,
    Tally,
    iter_sorted_rows,
    run_in_parallel,
    collect_in_batches,
    create_local_df,
    named,
)
from twoarm.functions.literals import array_literal
from twoarm.operators.cleaning import (
    EXPOSURE_LOG,
    LOG_NAMES,
    MONEY_COLUMNS,
    OUTCOME_LOG,
    PURCHASE,
    clean_exposures,
    clean_outcomes,
    filter_by_source_files,
    is_event,
    validity_checks,
    with_validation_result,
)
from twoarm.operators.filters import RawFilter, apply_filter, get_filter_fingerprint
from twoarm.scratch import scratch_folder
from twoarm.sources.catalog_tables import publish_table, refresh_tables
from twoarm.sources.daily_files import (
    DAY_KEYS,
    FILE_KEYS,
    FILE_SCHEMA,
    IS_DATA_ROW,
    RawLogs,
    daily_path_from_row,
    parse_typed_rows,
)
from twoarm.sources.day_store import IS_UPGRADED, UNFILTERED_VARIANT, DayStore
from twoarm.sources.deliveries import DeliveryArchive
from twoarm.sources.tables import SCHEMAS
from twoarm.sources.time_formats import detect_time_formats
from twoarm.sources.user_buckets import BucketedCopy, UserBuckets

logger = logging.getLogger(__name__)

Source = RawLogs | DeliveryArchive


class LogStore:
    """Cleaned daily data for both logs under ``root``, for one revenue event and load configuration.

    Multiple instances can share a root. Days are stored separately by event, filter and
    ``detect_times``, and are reused by any instance with the same configuration. Migrated days are
    shared and never filtered.

    Args:
        keep: Filters to apply to raw rows before validation, keyed by log name. If a filter has no
            fingerprint (see ``get_filter_fingerprint``), only this instance reuses its days.
        detect_times: Detect each raw file's timestamp format instead of assuming ISO 8601.
        files_per_load: Approximate number of raw files per batch. Completed batches survive a
            restart.

    Attributes:
        counts: Number of rows this instance has loaded, by log name and validation result.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        revenue_event: str = PURCHASE,
        keep: Mapping[str, RawFilter] | None = None,
        detect_times: bool = False,
        files_per_load: int = ROWS_PER_WAVE,
    ):
        self.spark = spark
        self.root = root
        self.revenue_event = revenue_event
        self.counts = {log_name: Counter() for log_name in LOG_NAMES}
        self._keep = dict(keep or {})
        self._detect_times = detect_times
        self._files_per_load = files_per_load
        if unknown_logs := self._keep.keys() - {*LOG_NAMES}:
            raise ValueError(
                f"filters are given for unknown logs: {sorted(unknown_logs)}"
            )
        outcome_store = DayStore.of_outcomes(spark, root, revenue_event)
        self.exposures = DayStore.of_exposures(spark, root).as_variant(
            self._variant(EXPOSURE_LOG)
        )
        self.outcomes = outcome_store.as_variant(self._variant(OUTCOME_LOG))
        self._stores = {EXPOSURE_LOG: self.exposures, OUTCOME_LOG: self.outcomes}

    def days(self) -> DataFrame:
        """Return the manifest entry of every stored day in both logs, with its ``log_name``."""
        manifests = (
            self._stores[log].days().withColumn("log_name", lit(log))
            for log in LOG_NAMES
        )
        return reduce(DataFrame.union, manifests)

    def pending(self, files: DataFrame, refresh: bool = False) -> DataFrame:
        """Return files whose day is not stored or, with ``refresh``, came from an older delivery."""
        join_conditions = [f"file.{key} = held.{key}" for key in FILE_KEYS]
        if refresh:
            join_conditions.append(f"({IS_UPGRADED} OR held.version >= file.version)")
        stored_days = self.days().alias("held")
        return files.alias("file").join(
            stored_days, expr(" AND ".join(join_conditions)), "left_anti"
        )

    def ingest(
        self, source: Source, files: DataFrame, refresh: bool = False
    ) -> DataFrame:
        """Parse, clean and store the ``pending`` subset of ``files``, and return that subset.

        Progress is tracked in the store itself, so rerunning resumes an interrupted run.
        Deliveries from an archive are first staged as files.
        """
        pending_files = self.pending(files, refresh)
        for batch in collect_in_batches(
            pending_files, ["file_day", "audience"], self._files_per_load
        ):
            raw_logs = source
            batch_df = create_local_df(self.spark, batch, FILE_SCHEMA)
            if isinstance(source, DeliveryArchive):
                raw_logs = RawLogs(self.spark, scratch_folder(self.spark, "files"))
                source.lay_out(batch_df, raw_logs.root)
            log_names = {file.log_name for file in batch}
            run_in_parallel(
                self.spark, partial(self._store_files, raw_logs, batch_df), log_names
            )
            logger.info("Parsed %d daily files", len(batch))
        for store in self._stores.values():
            refresh_tables(store)
        return pending_files

    def ingest_days(
        self,
        source: Source,
        audiences: Collection[str],
        days: Collection[date],
        outcome_days: Collection[date],
        refresh: bool = False,
    ) -> DataFrame:
        """Ingest the files or latest deliveries for the given audiences and days.

        Days missing from both the source and the store are logged and skipped.
        """
        days_by_log = {EXPOSURE_LOG: days, OUTCOME_LOG: outcome_days}.items()
        files = reduce(
            DataFrame.union,
            (source.find(log, audiences, dates) for log, dates in days_by_log),
        )
        requested_days = reduce(
            DataFrame.union,
            (self._grid(log, audiences, dates) for log, dates in days_by_log),
        )
        available_days = files.select(*FILE_KEYS).union(self.days().select(*FILE_KEYS))

        def log_missing_files() -> None:
            for file in iter_sorted_rows(
                requested_days.join(available_days, FILE_KEYS, "left_anti")
            ):
                logger.warning("Missing file, skipped: %s", daily_path_from_row(file))

        tasks = partial(self.ingest, source, files, refresh), log_missing_files
        return run_in_parallel(self.spark, lambda task: task(), tasks)[0]

    def ingest_deliveries(
        self, archive: DeliveryArchive, refresh: bool = False
    ) -> DataFrame:
        """Ingest the latest delivery of every file in the archive."""
        return self.ingest(archive, archive.latest(), refresh)

    def load(
        self,
        log_name: str,
        parsed_df: DataFrame,
        audiences: Collection[str] | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Clean, store and read back the given audiences and days of a parsed log (default: all)."""
        requested_days = None
        if audiences is not None and days is not None:
            requested_days = self._grid(log_name, audiences, days)
        self._store(
            log_name,
            filter_by_source_files(parsed_df, audiences, days),
            requested_days,
            regroup=True,
        )
        refresh_tables(self._stores[log_name])
        return self._stores[log_name].read(audiences, days)

    def publish(self, exposure_table: str, outcome_table: str) -> None:
        """Register both logs as tables in the session catalog. Later writes refresh the tables."""
        publish_table(self.exposures, exposure_table)
        publish_table(self.outcomes, outcome_table)

    def by_user(self, buckets: int | None = None) -> UserBuckets:
        """Return all stored days bucketed by user, copying only those loaded since the last call."""
        return BucketedCopy(self.root, self.exposures, self.outcomes).catch_up(buckets)

    def inventory(self) -> DataFrame:
        """Return ``days`` with each day's current ``stored_rows`` and ``stored_micros``."""
        exposures, outcomes = (
            store.read().selectExpr(
                "audience",
                f"'{name}' AS log_name",
                "file_day",
                f"{MONEY_COLUMNS[name]} AS micros",
            )
            for name, store in self._stores.items()
        )
        total_aggs = named(stored_rows="count(*)", stored_micros="sum(micros)")
        day_totals = exposures.union(outcomes).groupBy(*FILE_KEYS).agg(*total_aggs)
        return (
            self.days()
            .join(day_totals, FILE_KEYS, "left")
            .fillna(0, day_totals.columns)
        )

    def time_formats(self, log_name: str) -> DataFrame:
        """Return each day's detected timestamp format, row counts and timestamp statistics."""
        store = self._stores[log_name]
        stat_aggs = named(
            kept="count(*)", first_ts="min(ts)", last_ts="max(ts)", ts_sum="sum(ts)"
        )
        count_columns = named(
            stored_rows="coalesce(kept, 0)", rejected_rows="records - coalesce(kept, 0)"
        )
        day_stats = store.own_days().join(
            store.read().groupBy(*DAY_KEYS).agg(*stat_aggs), DAY_KEYS, "left"
        )
        return day_stats.select(
            *DAY_KEYS,
            "time_format",
            "ambiguous",
            *count_columns,
            "first_ts",
            "last_ts",
            "ts_sum",
        )

    def _store_files(self, raw_logs: RawLogs, files: DataFrame, log_name: str) -> None:
        records = raw_logs.records(log_name, files).filter(IS_DATA_ROW)
        formats = None
        days = files.filter(col("log_name") == log_name)
        if self._detect_times:
            formats = detect_time_formats(records)
            days = days.join(formats, DAY_KEYS, "left").fillna(
                {"ambiguous": False, "records": 0}
            )
        self._store(
            log_name, parse_typed_rows(records, log_name, formats), days, regroup=False
        )

    def _store(
        self, log_name: str, raw_df: DataFrame, days: DataFrame | None, regroup: bool
    ) -> None:
        """Filter, validate and write raw rows, counting validation results in the same pass."""
        filtered_df = apply_filter(raw_df, self._keep.get(log_name))
        clean_fn = clean_exposures
        if log_name == OUTCOME_LOG:
            filtered_df = filtered_df.filter(is_event(self.revenue_event))
            clean_fn = partial(clean_outcomes, revenue_event=self.revenue_event)
        statuses = ("valid", *validity_checks(log_name))
        count_exprs = {status: f"count_if(verdict = '{status}')" for status in statuses}
        metrics = Tally(with_validation_result(filtered_df, log_name), **count_exprs)
        self._stores[log_name].write(clean_fn(metrics.rows), days, regroup)
        counts = metrics.result()
        self.counts[log_name].update(counts)
        summary = ", ".join(f"{count} {status}" for status, count in counts.items())
        level = logging.INFO if counts["valid"] else logging.WARNING
        logger.log(level, "Loaded %s rows: %s", log_name, summary)

    def _variant(self, log_name: str) -> str:
        """Build a variant ID from the options that determine which rows are stored, except the event."""
        options = ["detected times"] if self._detect_times else []
        if (row_filter := self._keep.get(log_name)) is not None:
            fingerprint = get_filter_fingerprint(
                row_filter, create_local_df(self.spark, [], SCHEMAS[log_name])
            )
            if fingerprint is None:
                logger.warning(
                    "Name the filter on %s, so that its days can be reused", log_name
                )
            options.append(fingerprint or uuid.uuid4().hex)
        return _digest(*options) if options else UNFILTERED_VARIANT

    def _grid(
        self, log_name: str, audiences: Collection[str], days: Collection[date]
    ) -> DataFrame:
        audiences_df = create_local_df(
            self.spark, ([name] for name in set(audiences)), "audience string"
        )
        file_day_expr = f"explode({array_literal(set(days), 'date')}) AS file_day"
        return audiences_df.selectExpr("*", f"'{log_name}' AS log_name", file_day_expr)


def _digest(*parts: str) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]
