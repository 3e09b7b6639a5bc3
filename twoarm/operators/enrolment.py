"""Determine which users are enrolled in the test, their arm and their enrolment time.

All operations start with a single aggregation by user, so a hot key is reduced to one row per task
before the shuffle. ``user`` names the id column: the compact ``user_key`` by default, or
``user_id`` when the output needs the original id. ``scope`` lists additional grouping columns, such
as ``audience``, within which each user is evaluated independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from twoarm.frames import named
from twoarm.operators.cleaning import IS_MARK, IS_SPEND, IS_TOUCH
from twoarm.operators.prefilter import bloom_filter_outcomes
from twoarm.operators.skew import join_to_users

# Aggregates for summarizing exposure rows and for merging summaries of the same user.
EXPOSURE_SUMMARY_AGGS = {
    "first_test_ts": f"min(ts) FILTER (WHERE {IS_MARK} AND is_test)",
    "first_control_ts": f"min(ts) FILTER (WHERE {IS_MARK} AND NOT is_test)",
    "spend_micros": f"coalesce(sum(cost_micros) FILTER (WHERE {IS_SPEND}), 0)",
}
MERGE_SUMMARY_AGGS = {
    "first_test_ts": "min(first_test_ts)",
    "first_control_ts": "min(first_control_ts)",
    "spend_micros": "coalesce(sum(spend_micros), 0)",
}

MARK_TS = "least(first_test_ts, first_control_ts)"
IN_BOTH_ARMS = "(first_test_ts IS NOT NULL AND first_control_ts IS NOT NULL)"
FIRST_MARK_IS_TEST = f"""CASE WHEN first_control_ts = {MARK_TS} THEN false
                              WHEN first_test_ts IS NOT NULL THEN true END"""
FIRST_AUDIENCE = f"(min(struct(ts, audience)) FILTER (WHERE {IS_MARK})).audience"


def with_enrolment_status(summaries: DataFrame) -> DataFrame:
    """Add ``mark_ts``, ``is_test`` and ``contaminated`` to exposure summaries.

    The first mark determines the arm; ties go to control. Unmarked users get a null time and arm.
    """
    status_columns = named(
        mark_ts=MARK_TS, is_test=FIRST_MARK_IS_TEST, contaminated=IN_BOTH_ARMS
    )
    return summaries.select("*", *status_columns)


def compact_exposures(exposures: DataFrame, *keys: str) -> DataFrame:
    """Aggregate to the first mark and total spend per key, campaign and arm, preserving reports."""
    event_type = named(event_type=f"if({IS_MARK} OR {IS_SPEND}, event_type, NULL)")
    aggregates = named(
        ts="min(ts)", cost_micros=f"sum(cost_micros) FILTER (WHERE {IS_SPEND})"
    )
    return exposures.groupBy(*keys, "campaign_id", "is_test", *event_type).agg(
        *aggregates
    )


def summarize_users(
    exposures: DataFrame,
    user: str = "user_key",
    scope: Sequence[str] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Aggregate exposures to one row per user: summary, enrolment status and any ``extra_aggs``."""
    return with_enrolment_status(
        exposures.groupBy(*scope, user).agg(
            *named(**EXPOSURE_SUMMARY_AGGS, **extra_aggs)
        )
    )


def first_marks(exposures: DataFrame, user: str = "user_key") -> DataFrame:
    """Return the arm and time of each user's first mark, including users marked in both arms."""
    marked_users = summarize_users(exposures.filter(IS_MARK), user)
    return marked_users.selectExpr(user, "is_test", "mark_ts", "contaminated")


def get_enrolled_users(
    exposures: DataFrame,
    user: str = "user_key",
    scope: Sequence[str] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Return users marked in exactly one arm, with ``extra_aggs`` computed over their marks."""
    marked_users = summarize_users(exposures.filter(IS_MARK), user, scope, **extra_aggs)
    return marked_users.filter("NOT contaminated").selectExpr(
        *scope, user, "is_test", "mark_ts", *extra_aggs
    )


def get_users_with_spend(
    exposures: DataFrame,
    user: str = "user_key",
    scope: Sequence[str] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Return spend for enrolled users and for unmarked users (null arm), whose spend also counts.

    ``extra_aggs`` are computed over each user's marks and paid touches.
    """
    summaries = summarize_users(
        exposures.filter(f"{IS_MARK} OR {IS_TOUCH}"), user, scope, **extra_aggs
    )
    return summaries.filter("NOT contaminated").selectExpr(
        *scope, user, "is_test", "mark_ts", "spend_micros", *extra_aggs
    )


def find_contaminated_users(exposures: DataFrame, user: str = "user_key") -> DataFrame:
    """Return users marked in both arms, with the row count and spend excluded from reports."""
    return (
        summarize_users(exposures, user, removed_rows="count(*)")
        .filter("contaminated")
        .selectExpr(
            user,
            "first_test_ts",
            "first_control_ts",
            "removed_rows",
            "spend_micros AS removed_spend_micros",
        )
    )


def exclude_users(df: DataFrame, users: DataFrame, user: str = "user_key") -> DataFrame:
    """Remove all rows for the given users from a cleaned log."""
    return join_to_users(df, users.selectExpr(user), user, "left_anti").selectExpr(
        *df.columns
    )


def drop_contaminated(exposures: DataFrame, user: str = "user_key") -> DataFrame:
    """Remove all exposure rows, including spend, for users marked in both arms."""
    return exclude_users(
        exposures, first_marks(exposures, user).filter("contaminated"), user
    )


def filter_to_marked_users(
    outcomes: DataFrame, exposures: DataFrame, user: str = "user_key"
) -> DataFrame:
    """Filter outcomes to users with a mark in either arm, at any time."""
    marked_users = exposures.filter(IS_MARK).selectExpr(user).distinct()
    prefiltered = bloom_filter_outcomes(outcomes, exposures, user)
    return join_to_users(prefiltered, marked_users, user, "left_semi").selectExpr(
        *outcomes.columns
    )
