"""Lift inference: confidence intervals, adjusted estimates, hypothesis tests and power analysis."""

from pyspark.sql import DataFrame, SparkSession

from twoarm.analysis import estimates, resampling, significance
from twoarm.sources.tables import TableReader


def lift_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for incremental conversions, converters and revenue."""
    tables = TableReader(spark, data_dir)
    return estimates.confidence_intervals(tables.exposures(), tables.purchases())


def variance_reduced_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue lift with CUPED, using pre-enrolment revenue to reduce variance."""
    tables = TableReader(spark, data_dir)
    return estimates.cuped_lift(tables.exposures(), tables.purchases())


def winsorized_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental revenue with top spenders capped, to check sensitivity to outliers."""
    tables = TableReader(spark, data_dir)
    return estimates.winsorized(tables.exposures(), tables.purchases())


def stratified_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate overall lift, stratified by audience to correct for differing control shares."""
    tables = TableReader(spark, data_dir)
    return estimates.stratified(tables.exposures(), tables.purchases())


def raked_control_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lift after raking the control arm to the test arm's audience and recency margins."""
    tables = TableReader(spark, data_dir)
    return estimates.raked_lift(tables.exposures(), tables.events())


def reached_user_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect per user reached by ads, since many test users are never served one."""
    tables = TableReader(spark, data_dir)
    return estimates.lift_per_reached_user(tables.exposures(), tables.purchases())


def time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to first purchase per arm, using Kaplan-Meier to handle right-censoring."""
    tables = TableReader(spark, data_dir)
    return estimates.time_to_conversion(tables.exposures(), tables.events())


def minimum_detectable_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each audience's minimum detectable lift at several control shares."""
    tables = TableReader(spark, data_dir)
    return estimates.detectable_lift(tables.exposures(), tables.purchases())


def revenue_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user revenue between arms with a Mann-Whitney U test, which is robust to outliers."""
    tables = TableReader(spark, data_dir)
    return significance.revenue_rank_test(tables.exposures(), tables.purchases())


def placebo_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run placebo (A/A) tests on 100 splits of the control arm, where the true effect is zero."""
    tables = TableReader(spark, data_dir)
    return significance.run_placebo_tests(tables.exposures(), tables.purchases())


def bootstrap_iroas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% CI for incremental return on ad spend (iROAS) from 500 user resamples."""
    tables = TableReader(spark, data_dir)
    return resampling.bootstrap_iroas(tables.exposures(), tables.purchases())


def revenue_randomisation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each audience's revenue lift by randomly reassigning users to arms."""
    tables = TableReader(spark, data_dir)
    return resampling.revenue_randomisation_test(tables.exposures(), tables.purchases())
