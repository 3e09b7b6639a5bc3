"""Data quality checks to run before relying on a report."""

from pyspark.sql import DataFrame, SparkSession

from twoarm.analysis import data_quality
from twoarm.jobs.quarantine import set_aside_contaminated
from twoarm.operators.cleaning import EXPOSURE_LOG
from twoarm.scratch import scratch_folder
from twoarm.sources.tables import TableReader


def contaminated_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report users marked in both arms with their row counts and spend, and store the rest."""
    root = work_dir or scratch_folder(spark, "uncontaminated")
    return set_aside_contaminated(
        TableReader(spark, data_dir).exposures(), root
    ).removed_users


def contamination_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of users marked in both arms and count the cases within one audience."""
    return data_quality.contamination_rate(TableReader(spark, data_dir).exposures())


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between logged and reported spend for each campaign."""
    return data_quality.reconcile_spend(TableReader(spark, data_dir).read(EXPOSURE_LOG))


def cross_audience_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchases that are double-counted when two audiences are pooled in one report."""
    return data_quality.cross_audience_duplicates(
        TableReader(spark, data_dir).purchases()
    )


def file_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag in the daily files so that date ranges can cover late-arriving rows."""
    return data_quality.file_lateness(TableReader(spark, data_dir).logs())


def heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder IDs and bots that pass the length check and make up over 0.1% of a log."""
    return data_quality.find_heavy_hitter_devices(TableReader(spark, data_dir).logs())


def pre_mark_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the balance between arms for each event type in the two weeks before enrolment."""
    tables = TableReader(spark, data_dir)
    return data_quality.pre_mark_balance(tables.exposures(), tables.events())


def cleaning_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how deduplicating purchases and removing contaminated users affect the results."""
    tables = TableReader(spark, data_dir)
    return data_quality.cleaning_sensitivity(tables.exposures(), tables.purchases())
