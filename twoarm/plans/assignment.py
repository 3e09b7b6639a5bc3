"""Queries that assign devices to arms and validate the logs against the assignment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from twoarm.analysis import assignment_checks
from twoarm.analysis.intent_to_treat import lift_by_setting
from twoarm.operators import assignment
from twoarm.scratch import scratch_folder
from twoarm.sources import exports
from twoarm.sources.tables import TableReader

CONTROL_SHARE = 0.2
RESHUFFLE_DATE = date(2020, 10, 25)
NEXT_TEST_START = date(2020, 10, 15)


def assign_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listed device a score and arm using ``CONTROL_SHARE`` and ``RESHUFFLE_DATE``."""
    members = TableReader(spark, data_dir).read("audience_members")
    return assignment.assign_arms(members, CONTROL_SHARE, RESHUFFLE_DATE)


def assign_arms_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign members to arms under each valid audience setting, and log invalid settings."""
    return assignment.assign_by_setting(*_read_members_and_settings(spark, data_dir))


def reshuffle_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members who switch arms after an audience reshuffle or a control share change."""
    return assignment_checks.arm_transitions(
        *_read_members_and_settings(spark, data_dir)
    )


def assignment_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each salt's maximum deviation between any target control share and the actual one."""
    return assignment_checks.score_uniformity(
        *_read_members_and_settings(spark, data_dir)
    )


def assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marks per daily file whose logged arm differs from the hash-assigned arm."""
    tables = TableReader(spark, data_dir)
    return assignment_checks.audit_marks(
        tables.exposures(), tables.read("audience_settings")
    )


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each setting's marked users for sample ratio mismatch (SRM)."""
    tables = TableReader(spark, data_dir)
    return assignment_checks.check_sample_ratios(
        tables.exposures(), tables.read("audience_settings")
    )


def intent_to_treat_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift per setting period using all members' hash-assigned arms instead of marks."""
    logs = TableReader(spark, data_dir).logs().values()
    return lift_by_setting(*_read_members_and_settings(spark, data_dir), *logs)


def export_arm_user_lists(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the distinct test and control IDs per audience and day, and read them back."""
    root = work_dir or scratch_folder(spark, "lists")
    exports.write_arm_lists(TableReader(spark, data_dir).exposures(), root)
    return exports.read_arm_lists(spark, root)


def export_suppression_lists(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: date = NEXT_TEST_START,
) -> DataFrame:
    """Export each audience's test devices held out by another audience, and read them back."""
    root = work_dir or scratch_folder(spark, "lists")
    suppressed = assignment.suppressed_devices(
        *_read_members_and_settings(spark, data_dir), start
    )
    exports.write_suppression_lists(suppressed, root)
    return exports.read_suppression_lists(spark, root)


def _read_members_and_settings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = TableReader(spark, data_dir)
    return tables.read("audience_members"), tables.read("audience_settings")
