"""Detect data quality issues in the logs and measure their impact on the report."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from twoarm.frames import group_by_salted, named, with_summary_columns
from twoarm.functions.hashing import user_key
from twoarm.functions.statistics import to_decimal
from twoarm.functions.times import utc_date
from twoarm.operators.cleaning import (
    EXPOSURE_LOG,
    IS_TOUCH,
    USER_ID_LENGTH,
    clean_exposures,
    is_valid,
)
from twoarm.operators.conversions import (
    BASELINE_DAYS,
    in_days_before_mark,
    with_conversion_variants,
)
from twoarm.operators.dedup import DEDUP_STRATEGIES
from twoarm.operators.enrolment import (
    MERGE_SUMMARY_AGGS,
    IN_BOTH_ARMS,
    get_enrolled_users,
    first_marks,
    summarize_users,
)
from twoarm.operators.metrics import (
    ARM_SIZE_AGGS,
    HAS_BOTH_ARMS,
    HEADLINE_METRICS,
    compute_arm_totals,
    compute_lift_metrics,
    sum_by_arm,
)
from twoarm.operators.skew import HotKeys, join_to_users
from twoarm.scratch import materialize


def contamination_rate(exposures: DataFrame) -> DataFrame:
    """Return the share of users marked in both arms, and the count of those within one audience.

    The others are contaminated only because audiences with different assignments are pooled.
    """
    return (
        summarize_users(exposures, scope=["audience"])
        .groupBy("user_key")
        .agg(*named(**MERGE_SUMMARY_AGGS, in_one_audience="any(contaminated)"))
        .selectExpr(
            "count(*) AS users",
            f"count_if({IN_BOTH_ARMS}) AS contaminated",
            "count_if(in_one_audience) AS within_audience",
        )
        .selectExpr(
            "*", "100 * contaminated / greatest(users, 1) AS contaminated_percent"
        )
    )


def reconcile_spend(raw_exposures: DataFrame) -> DataFrame:
    """Classify each campaign's logged spend as included in the report or by exclusion reason.

    The report includes the classes ``marked`` and ``unmarked``.
    """
    touches = (
        raw_exposures.filter(IS_TOUCH)
        .selectExpr(
            f"if({is_valid(EXPOSURE_LOG)}, {user_key('user_id')}, NULL) AS user_key",
            "ab_test_group = 'control' AS logged_as_control",
            "campaign_id",
            "cost_eur",
        )
        .groupBy("user_key", "logged_as_control", "campaign_id")
        .agg(*named(touches="count(*)", cost_micros="sum(cost_eur)"))
    )
    spend_class = """CASE WHEN user_key IS NULL THEN 'invalid'
                          WHEN contaminated THEN 'contaminated'
                          WHEN logged_as_control THEN 'control_arm'
                          WHEN mark_ts IS NULL THEN 'unmarked'
                          ELSE 'marked' END"""
    return (
        touches.join(first_marks(clean_exposures(raw_exposures)), "user_key", "left")
        .groupBy("campaign_id", *named(spend_class=spend_class))
        .agg(
            *named(touches="sum(touches)", cost_micros="coalesce(sum(cost_micros), 0)")
        )
    )


def cross_audience_duplicates(outcomes: DataFrame) -> DataFrame:
    """Count the purchases duplicated across each pair of audiences, which pooling double-counts.

    A purchase is identified by user, second and amount. Its audiences are collected into a set
    first, so the number of pairs per purchase depends only on the number of audiences.
    """
    return (
        outcomes.groupBy("user_key", "ts", "revenue_micros")
        .agg(*named(audiences="sort_array(collect_set(audience))"))
        .filter("size(audiences) > 1")
        .selectExpr("*", "posexplode(audiences) AS (place, audience_a)")
        .selectExpr(
            "*", "explode(slice(audiences, place + 2, size(audiences))) AS audience_b"
        )
        .groupBy("audience_a", "audience_b")
        .agg(
            *named(
                shared_purchases="count(*)",
                shared_users="count(DISTINCT user_key)",
                revenue_micros="coalesce(sum(revenue_micros), 0)",
            )
        )
    )


def file_lateness(raw_logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distribution of days between event date and file day, per log and audience."""
    days_late = f"datediff(file_day, {utc_date('unix_seconds(ts)')})"
    feed_window = "PARTITION BY log_name, audience"
    return (
        _union_with_label(raw_logs, "audience", "file_day", "ts")
        .filter("ts IS NOT NULL")
        .groupBy("log_name", "audience", *named(days_late=days_late))
        .agg(*named(row_count="count(*)"))
        .selectExpr(
            "*",
            f"""sum(row_count) OVER ({feed_window} ORDER BY days_late) / sum(row_count) OVER ({feed_window})
                AS cumulative_share""",
        )
    )


def find_heavy_hitter_devices(
    raw_logs: Mapping[str, DataFrame], one_in: int = 1000
) -> DataFrame:
    """Find the valid-length ids that account for more than ``1 / one_in`` of a log's rows.

    A frequent-items sketch avoids shuffling the ids. It has no false negatives and overestimates
    counts by less than half the threshold, so no id below half the threshold is reported.
    """
    max_items_tracked = 12 * one_in
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {2 * one_in})"
    user_ids = _union_with_label(raw_logs, "user_id").filter(
        f"length(user_id) = {USER_ID_LENGTH}"
    )
    return (
        group_by_salted(user_ids, "log_name")
        .agg(
            *named(
                row_count="count(*)",
                sketch=f"approx_top_k_accumulate(user_id, {max_items_tracked})",
            )
        )
        .groupBy("log_name")
        .agg(*named(frequent=top_k_expr, log_rows="sum(row_count)"))
        .selectExpr(
            "log_name", "inline(frequent) AS (user_id, estimated_rows)", "log_rows"
        )
        .filter(f"estimated_rows * {one_in} > log_rows")
    )


def pre_mark_balance(
    exposures: DataFrame, events: DataFrame, days: int = BASELINE_DAYS
) -> DataFrame:
    """Compare the arms' per-user frequency of each app event in the ``days`` before enrolment.

    Ads cannot affect the pre-period, so a large ``std_difference`` indicates biased arms.
    """
    users = materialize(get_enrolled_users(exposures))
    named_events = events.filter("partner_event IS NOT NULL")
    event_totals = (
        join_to_users(named_events, users)
        .filter(in_days_before_mark(days))
        .groupBy("user_key", "is_test", "partner_event")
        .agg(*named(times="count(*)"))
        .groupBy("partner_event")
        .agg(
            *named(
                **sum_by_arm(total="times", squares=f"{to_decimal('times')} * times")
            )
        )
    )
    pooled_stddev = (
        f"sqrt(({_sample_variance('test')} + {_sample_variance('control')}) / 2)"
    )
    return with_summary_columns(
        event_totals, users.agg(*named(**ARM_SIZE_AGGS))
    ).selectExpr(
        "partner_event",
        "try_divide(test_total, test_users) AS test_mean",
        "try_divide(control_total, control_users) AS control_mean",
        f"try_divide(test_mean - control_mean, {pooled_stddev}) AS std_difference",
    )


def cleaning_sensitivity(exposures: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute headline metrics per deduplication strategy, with and without contaminated users."""
    outcomes = materialize(
        outcomes.select("user_key", "ts", "revenue_micros", "upstream_deduped")
    )
    variants = {"none": outcomes} | {
        name: deduplicate(outcomes) for name, deduplicate in DEDUP_STRATEGIES.items()
    }
    tagged_outcomes = _union_with_label(
        variants, "user_key", "ts", "revenue_micros", label="version"
    )
    mode_conditions = {mode: f"version = '{mode}'" for mode in variants}
    group_keys = ("dedup_mode", "both_arm_users")
    hot_keys = HotKeys.find(outcomes, "user_key")
    users = (
        with_conversion_variants(
            summarize_users(exposures),
            tagged_outcomes,
            "dedup_mode",
            mode_conditions,
            hot_keys,
        )
        .selectExpr("*", "explode(array('kept', 'removed')) AS both_arm_users")
        .filter("both_arm_users = 'kept' OR NOT contaminated")
    )
    return compute_lift_metrics(
        compute_arm_totals(users, group_keys).filter(HAS_BOTH_ARMS),
        group_keys,
        HEADLINE_METRICS,
    )


def _sample_variance(arm: str) -> str:
    """Build the SQL for an arm's sample variance from its sum and sum of squares.

    The numerator uses integer arithmetic so that constant values give exactly 0.
    """
    users = f"{arm}_users"
    total = f"{arm}_total"
    squares = f"{arm}_squares"
    numerator = f"double({squares} * {users} - {to_decimal(total)} * {total})"
    return f"try_divide({numerator}, double({users}) * ({users} - 1))"


def _union_with_label(
    dfs: Mapping[str, DataFrame], *columns: str, label: str = "log_name"
) -> DataFrame:
    labelled_dfs = (
        df.selectExpr(f"'{name}' AS {label}", *columns) for name, df in dfs.items()
    )
    return reduce(DataFrame.union, labelled_dfs)
