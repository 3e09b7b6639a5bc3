"""Intent-to-treat lift analysis that does not rely on logged marks.

Every audience member is assigned to an arm by hash, whether or not they were ever marked. This
dilutes the per-user effect, but missing or misrouted marks cannot bias it, so the incremental
metrics serve as a cross-check of the main report.
"""

from pyspark.sql import DataFrame

from twoarm.frames import broadcast_if_small, sum_columns
from twoarm.functions.times import utc_date
from twoarm.operators.assignment import (
    deduplicate_members,
    salted_score_expr,
    filter_valid_settings,
)
from twoarm.operators.cleaning import IS_TOUCH, PURCHASE, USER_ID_LENGTH, is_event
from twoarm.operators.metrics import (
    HAS_BOTH_ARMS,
    HEADLINE_METRICS,
    compute_arm_totals,
    compute_lift_metrics,
)

# Placeholder id reported by all devices that have opted out of tracking.
OPTED_OUT_ID = "00000000-0000-0000-0000-000000000000"

_PERIOD_COLUMNS = ("setting_id", "audience", "valid_from", "valid_until")
_IS_VALID_DEVICE_ID = (
    f"length(user_id) = {USER_ID_LENGTH} AND user_id <> '{OPTED_OUT_ID}'"
)


def lift_by_setting(
    members: DataFrame,
    settings: DataFrame,
    exposure_log: DataFrame,
    outcome_log: DataFrame,
    revenue_event: str = PURCHASE,
) -> DataFrame:
    """Compute the headline metrics for each valid setting with members in both arms.

    A setting applies from UTC midnight on ``valid_from`` until ``valid_until``, the start of the
    audience's next valid setting. This period may be empty or open-ended. A raw log row is included
    if it matches the audience and a member id and falls within the period. Spend is the cost of the
    test members' paid touches, regardless of the arm that was logged.
    """
    next_valid_from = (
        "lead(valid_from) OVER (PARTITION BY audience ORDER BY valid_from, setting_id)"
    )
    periods = filter_valid_settings(settings).selectExpr(
        "*", f"{next_valid_from} AS valid_until"
    )
    periods = broadcast_if_small(periods)
    users = deduplicate_members(members.filter(_IS_VALID_DEVICE_ID)).join(
        periods, "audience"
    )

    common_columns = ("audience", "user_id", f"{utc_date('unix_seconds(ts)')} AS day")
    purchases = outcome_log.filter(is_event(revenue_event)).selectExpr(
        *common_columns,
        "1 AS conversions",
        "revenue_eur AS revenue_micros",
        "0L AS cost_micros",
    )
    activity = (
        purchases.union(
            exposure_log.filter(IS_TOUCH).selectExpr(
                *common_columns, "0", "0L", "cost_eur"
            )
        )
        .filter(_IS_VALID_DEVICE_ID)
        .join(periods, "audience")
        .filter("day >= valid_from AND (day >= valid_until) IS NOT TRUE")
        .groupBy("setting_id", "user_id")
        .agg(*sum_columns("conversions", "revenue_micros", "cost_micros"))
    )
    assigned_users = users.join(activity, ["setting_id", "user_id"], "left").selectExpr(
        "*",
        f"{salted_score_expr('salt')} > control_share AS is_test",
        "if(is_test, cost_micros, 0) AS spend_micros",
    )
    totals = compute_arm_totals(assigned_users, _PERIOD_COLUMNS).filter(HAS_BOTH_ARMS)
    return compute_lift_metrics(totals, _PERIOD_COLUMNS, HEADLINE_METRICS)
