"""Log ingestion plans: parsing, cleaning, storage and deduplication."""

import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from twoarm.frames import run_in_parallel, create_local_df
from twoarm.functions.literals import is_in
from twoarm.functions.times import utc_date
from twoarm.jobs import erasure
from twoarm.jobs.ingestion import LogStore
from twoarm.jobs.quarantine import audit_records, quarantine
from twoarm.jobs.reconciliation import reconcile_outcomes
from twoarm.jobs.upgrade import migrate_days, union_layouts, upgrade_store
from twoarm.operators.cleaning import (
    EXPOSURE_LOG,
    LOG_NAMES,
    MONEY_COLUMNS,
    OUTCOME_LOG,
    PURCHASE,
    clean_events,
)
from twoarm.operators.dedup import collapse_repeats, drop_close_repeats
from twoarm.operators.enrolment import filter_to_marked_users
from twoarm.scratch import materialize, scratch_folder
from twoarm.settings import DayRange
from twoarm.sources.daily_files import FILE_KEYS, RawLogs
from twoarm.sources.deliveries import DeliveryArchive
from twoarm.sources.tables import TableReader

TEST_PERIOD = DayRange(date(2020, 9, 1), date(2020, 9, 28))
FIRST_RUN_AT = datetime(2020, 9, 15, tzinfo=UTC)
ERASED_AUDIENCE = "dormant_90d"


def scan_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest raw exposure files as typed, unvalidated records for inspection."""
    logs, files = _get_latest_files(
        spark, TableReader(spark, data_dir).deliveries().of_log(EXPOSURE_LOG)
    )
    return logs.read(EXPOSURE_LOG, files).selectExpr(
        "audience",
        "file_day",
        "unix_seconds(ts) AS ts",
        "* EXCEPT (audience, file_day, ts)",
    )


def unreadable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable records, timestamps, amounts, campaigns and flags in the latest files."""
    logs, files = _get_latest_files(spark, TableReader(spark, data_dir).deliveries())
    exposure_errors, outcome_errors = (
        logs.unreadable_fields(log_name, files) for log_name in LOG_NAMES
    )
    return exposure_errors.union(outcome_errors)


def audit_raw_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count records in the latest raw files by validation verdict and quarantine invalid ones."""
    logs, files = _get_latest_files(spark, TableReader(spark, data_dir).deliveries())
    return audit_records(logs, files, work_dir or scratch_folder(spark, "quarantine"))


def ingest_exposure_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse, clean and store the latest raw exposure files, allowing for differing headers."""
    store = LogStore(spark, work_dir or scratch_folder(spark, "store"))
    store.ingest_deliveries(
        TableReader(spark, data_dir).deliveries().of_log(EXPOSURE_LOG), refresh=True
    )
    return store.exposures.read()


def ingest_outcome_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse the latest raw app-event files and store the typed, cleaned purchases."""
    store = LogStore(spark, work_dir or scratch_folder(spark, "store"))
    store.ingest_deliveries(
        TableReader(spark, data_dir).deliveries().of_log(OUTCOME_LOG), refresh=True
    )
    return store.outcomes.read()


def resume_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest files delivered before ``FIRST_RUN_AT``, then incrementally load missing days."""
    return _ingest_twice(spark, data_dir, work_dir, refresh=False).selectExpr(
        *FILE_KEYS,
        "version.number AS file_id",
        "if(previous_version IS NULL, 2, 1) AS stored_in_run",
        "stored_rows",
        "stored_micros",
    )


def refresh_redelivered_days(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest up to ``FIRST_RUN_AT``, then add new partitions and overwrite redelivered ones."""
    return _ingest_twice(spark, data_dir, work_dir, refresh=True).selectExpr(
        *FILE_KEYS,
        "version.number AS file_id",
        """CASE WHEN previous_version IS NULL THEN 'added'
                WHEN previous_version = version THEN 'kept'
                ELSE 'replaced' END AS action""",
        "previous_rows",
        "stored_rows",
        "stored_micros",
    )


def pending_daily_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest files delivered before ``FIRST_RUN_AT``, then list the files a refresh would load."""
    archive = TableReader(spark, data_dir).deliveries()
    store = LogStore(spark, work_dir or scratch_folder(spark, "store"))
    store.ingest_deliveries(archive.before(FIRST_RUN_AT))
    pending_files = store.pending(archive.latest(), refresh=True)
    stored_files = store.days().selectExpr(
        *FILE_KEYS, "version.number AS stored_file_id"
    )
    return pending_files.selectExpr(*FILE_KEYS, "version.number AS file_id").join(
        stored_files, FILE_KEYS, "left"
    )


def publish_store_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the store as two tables and query them with Spark SQL before and after a refresh."""
    archive = TableReader(spark, data_dir).deliveries()
    root = work_dir or scratch_folder(spark, "store")
    table_names = {
        log: f"{log}_{uuid.uuid5(uuid.NAMESPACE_URL, root).hex[:12]}"
        for log in LOG_NAMES
    }

    def summarize_by_event_day(run_number: int) -> DataFrame:
        queries = (
            f"""SELECT {run_number} AS after_run, '{log_name}' AS log_name, audience,
                {utc_date("ts")} AS event_day, count(*) AS row_count,
                count(DISTINCT file_day) AS file_days, count(DISTINCT user_id) AS users,
                coalesce(sum({MONEY_COLUMNS[log_name]}), 0) AS micros
            FROM {table_name} GROUP BY audience, event_day"""
            for log_name, table_name in table_names.items()
        )
        return materialize(spark.sql(" UNION ALL ".join(queries)))

    LogStore(spark, root).ingest_deliveries(archive.before(FIRST_RUN_AT), refresh=True)
    LogStore(spark, root).publish(*table_names.values())
    before_refresh = summarize_by_event_day(run_number=1)
    LogStore(spark, root).ingest_deliveries(archive, refresh=True)
    return before_refresh.union(summarize_by_event_day(run_number=2))


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily files in ``TEST_PERIOD`` that were never delivered."""
    return TableReader(spark, data_dir).deliveries().missing(TEST_PERIOD)


def load_exposures(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    audiences: Sequence[str] | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Clean and store the parsed exposure log, for all audiences and days by default."""
    parsed = TableReader(spark, data_dir).read(EXPOSURE_LOG)
    store = LogStore(spark, work_dir or scratch_folder(spark, "store"))
    return store.load(EXPOSURE_LOG, parsed, audiences, days)


def load_outcomes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    revenue_event: str = PURCHASE,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Store all users' cleaned revenue events and return those of users marked in any audience."""
    tables = TableReader(spark, data_dir)
    store = LogStore(spark, work_dir or scratch_folder(spark, "store"), revenue_event)
    stored = store.load(OUTCOME_LOG, tables.read(OUTCOME_LOG), days=days)
    return filter_to_marked_users(stored, tables.exposures(), "user_id")


def load_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load exposures and purchases and return the per-verdict row counts recorded by the load."""
    store = LogStore(spark, work_dir or scratch_folder(spark, "store"))
    run_in_parallel(
        spark, lambda log: store.load(*log), TableReader(spark, data_dir).logs().items()
    )
    counts = (
        (log, *entry) for log in LOG_NAMES for entry in (+store.counts[log]).items()
    )
    return create_local_df(
        spark, counts, "log_name string, verdict string, row_count bigint"
    )


def load_with_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load purchases and subscriptions with positive revenue using a custom loader filter."""

    def filter_paid_events(raw_df: DataFrame) -> DataFrame:
        return raw_df.filter(
            "partner_event IN ('purchase', 'subscribe') AND revenue_eur > 0"
        )

    events = clean_events(
        TableReader(spark, data_dir).read(OUTCOME_LOG), keep=filter_paid_events
    )
    return events.drop("user_key", "upstream_deduped")


def upgrade_stored_days(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Migrate exposure partitions from both layouts into one store with the compact schema."""
    stored = TableReader(spark, data_dir).stored(EXPOSURE_LOG)
    return upgrade_store(stored, work_dir or scratch_folder(spark, "store"))


def upgrade_stored_outcomes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Migrate outcome partitions from all four layouts into one store with the compact schema."""
    stored = TableReader(spark, data_dir).stored(OUTCOME_LOG)
    return upgrade_store(
        stored, work_dir or scratch_folder(spark, "store"), OUTCOME_LOG
    )


def reconcile_stored_outcomes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile each stored outcome partition with the source log and write the unmatched rows."""
    tables = TableReader(spark, data_dir)
    stored = union_layouts(tables.stored(OUTCOME_LOG), OUTCOME_LOG)
    root = work_dir or scratch_folder(spark, "unpaired")
    return reconcile_outcomes(stored, tables.read(OUTCOME_LOG), root)


def erase_devices(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    audience: str = ERASED_AUDIENCE,
) -> DataFrame:
    """Erase an audience's devices from all migrated partitions and return row counts for each."""
    tables = TableReader(spark, data_dir)
    root = work_dir or scratch_folder(spark, "store")
    run_in_parallel(
        spark,
        lambda log_name: migrate_days(tables.stored(log_name), root, log_name),
        LOG_NAMES,
    )
    devices_to_erase = tables.read("audience_members").filter(
        is_in("audience", [audience])
    )
    return erasure.erase_devices(root, devices_to_erase).confirmed()


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that fail validation and count all rows by daily file and verdict."""
    logs = TableReader(spark, data_dir).logs()
    return quarantine(logs, work_dir or scratch_folder(spark, "quarantine"))


def dedup_outcomes_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate purchases by dropping those resent within a minute."""
    return drop_close_repeats(TableReader(spark, data_dir).purchases(), ["user_id"])


def dedup_outcomes_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate purchases by keeping the first per user and amount."""
    return collapse_repeats(TableReader(spark, data_dir).purchases(), ["user_id"])


def _get_latest_files(
    spark: SparkSession, archive: DeliveryArchive
) -> tuple[RawLogs, DataFrame]:
    logs = RawLogs(spark, scratch_folder(spark, "files"))
    files = archive.latest()
    archive.lay_out(files, logs.root)
    return logs, files


def _ingest_twice(
    spark: SparkSession, data_dir: str, work_dir: str | None, refresh: bool
) -> DataFrame:
    """Run ingestion twice and return the final inventory joined to the first run's inventory.

    The two runs share no state other than the store directory.
    """
    archive = TableReader(spark, data_dir).deliveries()
    root = work_dir or scratch_folder(spark, "store")

    first_run = LogStore(spark, root)
    first_run.ingest_deliveries(archive.before(FIRST_RUN_AT), refresh)
    previous_inventory = first_run.inventory().selectExpr(
        *FILE_KEYS, "version AS previous_version", "stored_rows AS previous_rows"
    )

    second_run = LogStore(spark, root)
    second_run.ingest_deliveries(archive, refresh)
    return second_run.inventory().join(previous_inventory, FILE_KEYS, "left")
