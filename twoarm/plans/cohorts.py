"""Row-level queries for the users and conversions underlying the report."""

from pyspark.sql import DataFrame, SparkSession

from twoarm.jobs.user_ledger import UserLedger, merge_weeks, weekly_users
from twoarm.operators import conversions, enrolment
from twoarm.operators.cleaning import ARM_NAME, IS_MARK
from twoarm.operators.segments import Segments, get_segment_members
from twoarm.scratch import scratch_folder
from twoarm.sources.tables import TableReader

_ENROLMENT = ("user_id", f"{ARM_NAME} AS arm", "mark_ts")


def first_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each marked user's first mark and its arm, flagging users marked in both arms."""
    users = enrolment.first_marks(TableReader(spark, data_dir).exposures(), "user_id")
    return users.selectExpr(*_ENROLMENT, "contaminated")


def drop_contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned exposure log, excluding all rows of users marked in both arms."""
    return enrolment.drop_contaminated(
        TableReader(spark, data_dir).exposures(), "user_id"
    )


def segment_first_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrolled user's arm and first mark per segment (total, group and campaign)."""
    tables = TableReader(spark, data_dir)
    segments = Segments(tables.read("campaign_groups"), per_campaign=True)
    members = get_segment_members(tables.exposures(), segments, "user_id")
    return members.selectExpr("segment_kind", "segment", *_ENROLMENT)


def post_mark_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases counted as conversions, each with its user's arm and first mark."""
    tables = TableReader(spark, data_dir)
    conversions_df = conversions.conversion_rows(
        tables.exposures(), tables.purchases(), "user_id"
    )
    return conversions_df.selectExpr(*_ENROLMENT, "ts", "audience", "revenue_micros")


def user_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrolled user's arm, first mark, conversions, revenue and spend."""
    tables = TableReader(spark, data_dir)
    users = conversions.user_outcomes(tables.exposures(), tables.purchases(), "user_id")
    return users.selectExpr(
        *_ENROLMENT, "conversions", "revenue_micros", "spend_micros"
    )


def merge_user_outcomes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert weekly batches into the user table and return it with insert and update weeks."""
    tables = TableReader(spark, data_dir)
    ledger = UserLedger(spark, work_dir or scratch_folder(spark, "ledger"))
    merge_weeks(ledger, tables.exposures().filter(IS_MARK), tables.purchases())
    return weekly_users(ledger).selectExpr(
        *_ENROLMENT, "conversions", "revenue_micros", "added_week", "changed_week"
    )
