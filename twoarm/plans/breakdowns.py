"""Lift breakdowns by day, audience, event, time since enrolment and user type."""

from pyspark.sql import DataFrame, SparkSession

from twoarm.analysis import breakdowns, history
from twoarm.sources.tables import TableReader


def cumulative_daily_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative lift report as of the end of each file day."""
    tables = TableReader(spark, data_dir)
    logs = tables.logs().values()
    return history.report_by_file_day(tables.exposures(), tables.purchases(), logs)


def sequential_lift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sequential test to check whether early stopping was valid on each file day."""
    tables = TableReader(spark, data_dir)
    logs = tables.logs().values()
    daily_totals = history.totals_by_file_day(
        tables.exposures(), tables.purchases(), logs
    )
    return history.sequential_test(daily_totals)


def lift_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift per audience, treating each as a separate experiment."""
    tables = TableReader(spark, data_dir)
    return breakdowns.by_audience(tables.exposures(), tables.purchases())


def lift_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for every app event type, such as opens and purchases."""
    tables = TableReader(spark, data_dir)
    return breakdowns.by_event(tables.exposures(), tables.events())


def lift_by_conversion_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for conversion windows of 1, 7, 14 and 28 days after enrolment."""
    tables = TableReader(spark, data_dir)
    return breakdowns.by_conversion_window(tables.exposures(), tables.purchases())


def lift_by_enrolment_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incremental conversions and revenue by weekly enrolment cohort and cohort age."""
    tables = TableReader(spark, data_dir)
    return breakdowns.by_enrolment_week(tables.exposures(), tables.purchases())


def lift_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift by user recency at enrolment: recently active, lapsed or never seen."""
    tables = TableReader(spark, data_dir)
    return breakdowns.by_recency(tables.exposures(), tables.events())


def frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate test users' spend and conversions by number of paid touches."""
    tables = TableReader(spark, data_dir)
    return breakdowns.metrics_by_touch_count(tables.exposures(), tables.purchases())


def top_revenue_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arm's top 100 users by revenue, who can skew the revenue lift."""
    tables = TableReader(spark, data_dir)
    return breakdowns.top_spenders(tables.exposures(), tables.purchases())
