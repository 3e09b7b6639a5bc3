"""Build an end-to-end lift report from raw files, cleaned logs or stored days."""

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twoarm.frames import broadcast_if_small, run_in_parallel
from twoarm.jobs.ingestion import LogStore
from twoarm.jobs.upgrade import migrate_days, union_layouts
from twoarm.operators.cleaning import (
    IS_USABLE,
    OUTCOME_LOG,
    filter_by_source_files,
    filter_revenue_events,
)
from twoarm.operators.dedup import DEDUP_STRATEGIES
from twoarm.operators.filters import RawFilter
from twoarm.operators.prefilter import bloom_filter_outcomes
from twoarm.operators.report import lift_report
from twoarm.operators.segments import Segments
from twoarm.operators.skew import HotKeys
from twoarm.scratch import materialize
from twoarm.settings import ReportSettings
from twoarm.sources.daily_files import RawLogs
from twoarm.sources.deliveries import DeliveryArchive
from twoarm.sources.exports import report_file_name, write_arm_lists, write_report
from twoarm.sources.user_buckets import UserBuckets


def report_from_files(
    spark: SparkSession,
    settings: ReportSettings,
    files: str | DeliveryArchive,
    store_root: str,
    export_folder: str,
    refresh: bool = False,
    keep: Mapping[str, RawFilter] | None = None,
    old_tables: Mapping[str, Iterable[DataFrame]] | None = None,
    detect_times: bool = False,
    by_user: bool = False,
) -> DataFrame:
    """Run the full pipeline on one customer's raw daily files and return the report.

    Days that are neither stored nor delivered are logged and skipped. Cleaned days are persisted
    under ``store_root``, so later or restarted runs parse only new days.

    Args:
        files: Root path of the raw daily files, or an archive of their deliveries.
        refresh: Also reprocess files that have changed since their day was stored.
        keep: Filters to apply to raw rows, keyed by log name. See ``LogStore``.
        old_tables: Days stored with legacy schemas, keyed by log name. The days that the report
            needs are migrated to the store, where they take precedence over raw files.
        detect_times: Detect each raw file's timestamp format instead of assuming ISO 8601.
        by_user: Read from a copy of the store bucketed by user, which speeds up reports after the
            first. Only days missing from the copy are bucketed.
    """
    audiences = settings.audiences

    def migrate_legacy_tables(log_name: str) -> None:
        legacy_df = union_layouts(old_tables[log_name], log_name)
        days = settings.days
        if log_name == OUTCOME_LOG:
            legacy_df = legacy_df.filter(col("revenue_event") == settings.revenue_event)
            days = settings.outcome_days
        migrate_days(
            [filter_by_source_files(legacy_df, audiences, days)], store_root, log_name
        )

    run_in_parallel(spark, migrate_legacy_tables, old_tables or {})
    store = LogStore(spark, store_root, settings.revenue_event, keep, detect_times)
    source = files if isinstance(files, DeliveryArchive) else RawLogs(spark, files)
    store.ingest_days(source, audiences, settings.days, settings.outcome_days, refresh)
    if settings.export_user_ids:
        write_arm_lists(
            store.exposures.read(audiences, settings.days), f"{export_folder}/user_ids"
        )
    if by_user:
        return report_from_buckets(settings, store.by_user(), export_folder)
    exposures = store.exposures.read(audiences, settings.days).filter(IS_USABLE)
    outcomes = store.outcomes.read(audiences, settings.outcome_days).filter(IS_USABLE)
    return _measure_and_export(settings, exposures, outcomes, export_folder)


def report_from_logs(
    settings: ReportSettings,
    exposures: DataFrame,
    events: DataFrame,
    export_folder: str,
) -> DataFrame:
    """Build a report from cleaned logs that cover all audiences, days and app events."""
    exposures = filter_by_source_files(exposures, settings.audiences, settings.days)
    events = filter_by_source_files(events, settings.audiences, settings.outcome_days)
    if settings.export_user_ids:
        write_arm_lists(exposures, f"{export_folder}/user_ids")
    outcomes = filter_revenue_events(events, settings.revenue_event)
    return _measure_and_export(settings, exposures, outcomes, export_folder)


def report_from_buckets(
    settings: ReportSettings, buckets: UserBuckets, export_folder: str
) -> DataFrame:
    """Build a report from logs bucketed by user, for the revenue event they contain.

    Neither log is shuffled, except for the outcomes when deduplication is enabled.
    """
    exposures = filter_by_source_files(
        buckets.exposures, settings.audiences, settings.days
    )
    outcomes = filter_by_source_files(
        buckets.outcomes, settings.audiences, settings.outcome_days
    )
    return _measure_and_export(
        settings, exposures, outcomes, export_folder, buckets.hot
    )


def report_from_stored_days(
    exposure_dfs: Iterable[DataFrame], outcomes: DataFrame
) -> DataFrame:
    """Build a report from stored exposures of any schema version and their audiences' outcomes."""
    exposures = union_layouts(exposure_dfs).filter(IS_USABLE)
    audiences_df = broadcast_if_small(
        materialize(exposures.selectExpr("audience").distinct())
    )
    audience_outcomes = outcomes.join(audiences_df, "audience", "left_semi")
    return lift_report(
        exposures, audience_outcomes, hot=HotKeys.find(outcomes, "user_key")
    )


def _measure_and_export(
    settings: ReportSettings,
    exposures: DataFrame,
    outcomes: DataFrame,
    export_folder: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    if hot_keys is None:
        hot_keys = HotKeys.find(outcomes, "user_key")
        outcomes = bloom_filter_outcomes(outcomes, exposures)
    if settings.deduplication:
        outcomes = DEDUP_STRATEGIES[settings.deduplication](outcomes)
        if hot_keys.is_stored:
            outcomes = replace(hot_keys, is_stored=False).scatter(outcomes)
    segments = Segments.of(
        exposures.sparkSession, settings.groups, settings.per_campaign
    )
    report = lift_report(
        exposures,
        outcomes,
        segments,
        use_converters=settings.use_converters,
        remove_contaminated=settings.remove_contaminated,
        alpha=settings.alpha,
        hot=hot_keys,
        prefilter=False,
        unmeasured_root=f"{export_folder}/unmeasured_segments",
    )
    report = materialize(segments.with_places(report))
    write_report(
        report, f"{export_folder}/{report_file_name(settings.customer, settings.days)}"
    )
    return report.drop("group_place")
