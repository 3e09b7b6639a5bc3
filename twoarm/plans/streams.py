"""Streaming jobs that run until all available exposure and outcome log files are processed."""

from pyspark.sql import DataFrame, SparkSession

from twoarm.jobs.ingestion import LogStore
from twoarm.operators.cleaning import EXPOSURE_LOG, OUTCOME_LOG
from twoarm.scratch import scratch_folder
from twoarm.sources.daily_files import FILE_KEYS, RawLogs
from twoarm.sources.tables import TableReader
from twoarm.streaming.exposures import (
    ControlLeakDetector,
    EnrolmentRegistry,
    ExposureIngest,
    HourlySpendAggregator,
)
from twoarm.streaming.files import FileIngest
from twoarm.streaming.monitor import LiftMonitor
from twoarm.streaming.purchases import PurchaseDeduplicator, TouchMatcher


def stream_ingest_exposures(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean and ingest incoming exposures exactly once, and return a summary per daily file."""
    job = ExposureIngest(spark, work_dir or scratch_folder(spark, "ingest"))
    return job.catch_up(
        TableReader(spark, data_dir).stream(EXPOSURE_LOG)
    ).daily_summary()


def stream_ingest_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Watch a directory for raw daily files, ingest each once and return daily totals."""
    archive = TableReader(spark, data_dir).deliveries()
    root = work_dir or scratch_folder(spark, "watch")
    logs = RawLogs(spark, f"{root}/files")
    store = LogStore(spark, f"{root}/store")
    existing_files = logs.find(EXPOSURE_LOG).union(logs.find(OUTCOME_LOG))
    archive.lay_out(
        archive.latest().join(existing_files, FILE_KEYS, "left_anti"), logs.root
    )
    FileIngest(logs, store, root).catch_up(logs.arrivals())
    return store.inventory().select(*FILE_KEYS, "stored_rows", "stored_micros")


def stream_enrolment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track each user's first mark and arm, flagging users seen in both arms."""
    job = EnrolmentRegistry(spark, work_dir or scratch_folder(spark, "register"))
    return job.catch_up(TableReader(spark, data_dir).stream(EXPOSURE_LOG)).users()


def stream_hourly_spend(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate test-arm ad spend by campaign and hour from the exposure stream."""
    job = HourlySpendAggregator(spark, work_dir or scratch_folder(spark, "spend"))
    return job.catch_up(TableReader(spark, data_dir).stream(EXPOSURE_LOG)).hours()


def stream_control_leaks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return alerts for control users who were served paid ads after enrolment."""
    job = ControlLeakDetector(spark, work_dir or scratch_folder(spark, "leaks"))
    return job.catch_up(TableReader(spark, data_dir).stream(EXPOSURE_LOG)).alerts()


def stream_dedup_outcomes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the purchase stream and return daily totals of retained and duplicate rows."""
    job = PurchaseDeduplicator(spark, work_dir or scratch_folder(spark, "dedup"))
    return job.catch_up(TableReader(spark, data_dir).stream(OUTCOME_LOG)).daily_totals()


def stream_touch_conversions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join the two log streams to find purchases made within a day after a paid touch."""
    tables = TableReader(spark, data_dir)
    job = TouchMatcher(spark, work_dir or scratch_folder(spark, "touches"))
    return job.catch_up(
        tables.stream(EXPOSURE_LOG), tables.stream(OUTCOME_LOG)
    ).matches()


def stream_lift_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the total report, updated incrementally from both log streams."""
    tables = TableReader(spark, data_dir)
    job = LiftMonitor(spark, work_dir or scratch_folder(spark, "monitor"))
    return job.catch_up(
        tables.stream(EXPOSURE_LOG), tables.stream(OUTCOME_LOG)
    ).report()
