"""User targeting and budget allocation queries based on experiment results."""

from pyspark.sql import DataFrame, SparkSession

from twoarm.models import budget, clusters, conversion
from twoarm.scratch import scratch_folder
from twoarm.sources.tables import TableReader


def adjusted_odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of ads on conversion odds, controlling for prior activity."""
    tables = TableReader(spark, data_dir)
    return conversion.adjusted_odds_ratios(tables.exposures(), tables.events())


def conversion_propensity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict each user's conversion probability without ads, training on other control users."""
    tables = TableReader(spark, data_dir)
    model_path = work_dir or scratch_folder(spark, "model")
    return conversion.propensity_scores(tables.exposures(), tables.events(), model_path)


def individual_lift_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict each user's lift in conversion probability from ads, training on other users."""
    tables = TableReader(spark, data_dir)
    model_path = work_dir or scratch_folder(spark, "model")
    return conversion.lift_scores(tables.exposures(), tables.events(), model_path)


def targeting_gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental converters when targeting only users with the highest lift scores."""
    return conversion.gain_curve(individual_lift_scores(spark, data_dir))


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by pre-enrolment behaviour and compute the lift in each cluster."""
    tables = TableReader(spark, data_dir)
    return clusters.cluster_users_by_behaviour(tables.exposures(), tables.events())


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate the existing budget based on how each campaign's lift responds to spend."""
    tables = TableReader(spark, data_dir)
    return budget.reallocate_budget(tables.exposures(), tables.purchases())


def trial_budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate the budget of the trials, in which spend per device was randomised."""
    tables = TableReader(spark, data_dir)
    trials = tables.read("spend_trials")
    purchases = tables.read("trial_purchases")
    return budget.reallocate_trial_budget(trials, purchases)
