"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from twoarm.analysis import approximations
from twoarm.operators.cleaning import PURCHASE, filter_revenue_events
from twoarm.scratch import scratch_folder
from twoarm.sources.tables import TableReader


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct marked users per audience and arm over the last seven file days."""
    sketches = approximations.ReachSketches(
        spark, work_dir or scratch_folder(spark, "reach")
    )
    sketches.update(TableReader(spark, data_dir).exposures())
    return sketches.rolling(days=7)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the device overlap of each pair of audiences before they are tested together."""
    return approximations.audience_overlap(
        TableReader(spark, data_dir).read("audience_members")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles for each arm."""
    tables = TableReader(spark, data_dir)
    return approximations.order_value_quantiles(tables.exposures(), tables.purchases())


def sampled_lift_preview(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Preview lift from a stored 10% user sample that retains each user's full history."""
    tables = TableReader(spark, data_dir)
    root = work_dir or scratch_folder(spark, "sample")
    exposures, events = approximations.write_user_sample(
        tables.exposures(), tables.events(), root
    )
    rates = approximations.converter_rates(
        exposures, filter_revenue_events(events, PURCHASE)
    )
    return rates.withColumnRenamed("users", "sampled_users")
