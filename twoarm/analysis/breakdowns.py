"""Lift breakdowns by audience, app event, time since enrolment and user segment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from twoarm.frames import named, with_summary_columns
from twoarm.functions.times import DAY, WEEK, utc_date, week_start
from twoarm.operators.cleaning import ARM_NAME, IS_SPEND, PURCHASE, is_event
from twoarm.operators.conversions import (
    AFTER_MARK,
    BEFORE_MARK,
    aggregate_events,
    conversion_totals,
    with_conversion_variants,
    with_conversions,
)
from twoarm.operators.enrolment import get_enrolled_users, get_users_with_spend
from twoarm.operators.metrics import (
    ARM_COUNTS,
    ARM_OUTCOME_AGGS,
    ARM_SIZE_AGGS,
    ARM_CONDITIONS,
    HAS_BOTH_ARMS,
    HEADLINE_METRICS,
    INCREMENTAL_COLUMNS,
    TOTAL_SPEND_AGG,
    compute_arm_totals,
    compute_lift_metrics,
    sum_micros_by_arm,
    split_aggs_by_arm,
)
from twoarm.operators.skew import join_to_users
from twoarm.scratch import materialize


def by_audience(exposures: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute headline metrics per audience as separate tests, each using only its own log rows."""
    scope = ["audience"]
    users = with_conversions(
        get_users_with_spend(exposures, scope=scope), outcomes, scope=scope
    )
    return compute_lift_metrics(
        compute_arm_totals(users, scope).filter(HAS_BOTH_ARMS), scope, HEADLINE_METRICS
    )


def by_event(exposures: DataFrame, events: DataFrame) -> DataFrame:
    """Compute headline metrics with each app event as the conversion, as one family of tests."""
    users = materialize(get_users_with_spend(exposures))
    named_events = events.filter("partner_event IS NOT NULL")
    # Non-conversion events get a null converter; they are kept only so every event name has a row.
    event_totals = materialize(
        join_to_users(named_events, users, how="left")
        .groupBy(
            "partner_event",
            "is_test",
            *named(converter=f"if({AFTER_MARK}, user_key, NULL)"),
        )
        .agg(*named(**conversion_totals()))
        .groupBy("partner_event")
        .agg(*named(**ARM_OUTCOME_AGGS))
    )
    global_totals = users.agg(
        *named(
            **ARM_SIZE_AGGS, **TOTAL_SPEND_AGG, hypotheses=f"{event_totals.count()}L"
        )
    )
    return compute_lift_metrics(
        with_summary_columns(event_totals, global_totals).filter(HAS_BOTH_ARMS),
        ["partner_event", "hypotheses"],
        [*HEADLINE_METRICS, "significant"],
    )


def by_conversion_window(
    exposures: DataFrame, outcomes: DataFrame, windows: Sequence[int] = (1, 7, 14, 28)
) -> DataFrame:
    """Compute headline metrics for each conversion window, given in days from the first mark."""
    window_conditions = {days: f"ts <= mark_ts + {days * DAY}" for days in windows}
    users = with_conversion_variants(
        get_users_with_spend(exposures), outcomes, "days", window_conditions
    )
    totals = compute_arm_totals(users, ["days"]).selectExpr(
        "*", "int(days) AS window_days"
    )
    return compute_lift_metrics(
        totals.filter(HAS_BOTH_ARMS), ["window_days"], HEADLINE_METRICS
    )


def by_enrolment_week(exposures: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute incremental conversions and revenue by weekly cohort and weeks since enrolment."""
    cohort_expr = f"{week_start(utc_date('mark_ts'))} AS cohort_week"
    users = materialize(get_enrolled_users(exposures).selectExpr("*", cohort_expr))
    return (
        join_to_users(outcomes, users)
        .filter(AFTER_MARK)
        .groupBy("cohort_week", *named(age_weeks=f"int((ts - mark_ts) DIV {WEEK})"))
        .agg(*named(**split_aggs_by_arm(conversions="count(*)"), **sum_micros_by_arm()))
        .join(users.groupBy("cohort_week").agg(*named(**ARM_SIZE_AGGS)), "cohort_week")
        .selectExpr("cohort_week", "age_weeks", *ARM_COUNTS, *INCREMENTAL_COLUMNS)
    )


def with_recency(
    users: DataFrame, events: DataFrame, revenue_event: str = PURCHASE
) -> DataFrame:
    """Add each user's conversions and a ``recency`` bucket for their last pre-enrolment event."""
    aggs = conversion_totals(f"{AFTER_MARK} AND {is_event(revenue_event)}")
    aggs["idle_seconds"] = f"mark_ts - max(ts) FILTER (WHERE {BEFORE_MARK})"
    return aggregate_events(users, events, aggs).selectExpr(
        "*",
        f"""CASE WHEN idle_seconds <= {DAY} THEN 'day' WHEN idle_seconds <= {WEEK} THEN 'week'
                 WHEN idle_seconds IS NOT NULL THEN 'older' ELSE 'never' END AS recency""",
    )


def by_recency(
    exposures: DataFrame, events: DataFrame, revenue_event: str = PURCHASE
) -> DataFrame:
    """Compute the lift by last activity before enrolment: within a day, a week, older or never."""
    users = with_recency(get_enrolled_users(exposures), events, revenue_event)
    return compute_arm_totals(users, ["recency"]).selectExpr(
        "recency", *ARM_COUNTS, *INCREMENTAL_COLUMNS
    )


def metrics_by_touch_count(
    exposures: DataFrame, outcomes: DataFrame, max_touches: int = 10
) -> DataFrame:
    """Aggregate test users' spend and conversions by paid touch count, capped at ``max_touches``."""
    users = get_users_with_spend(
        exposures, touches=f"int(least(count_if({IS_SPEND}), {max_touches}))"
    )
    return (
        with_conversions(users.filter("is_test"), outcomes)
        .groupBy("touches")
        .agg(
            *named(
                users="count(*)",
                converters="count_if(conversions > 0)",
                conversions="sum(conversions)",
                revenue_micros="sum(revenue_micros)",
                spend_micros="sum(spend_micros)",
            )
        )
    )


def top_spenders(
    exposures: DataFrame, outcomes: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return each arm's ``top_n`` converters by revenue, with their share of the arm's revenue."""
    users = with_conversions(
        get_enrolled_users(exposures, "user_id"), outcomes, "user_id"
    )
    converters = materialize(users.filter("conversions > 0"))
    sort_order = (col("revenue_micros").desc(), "user_id")
    top_test, top_control = (
        converters.filter(condition).orderBy(*sort_order).limit(top_n)
        for condition in ARM_CONDITIONS.values()
    )
    arm_revenue = converters.agg(*named(**sum_micros_by_arm()))
    return with_summary_columns(top_test.union(top_control), arm_revenue).selectExpr(
        f"{ARM_NAME} AS arm",
        """row_number() OVER (PARTITION BY is_test ORDER BY revenue_micros DESC, user_id)
           AS position""",
        "user_id",
        "conversions",
        "revenue_micros",
        """try_divide(revenue_micros, double(if(is_test, test_micros, control_micros)))
           AS revenue_share""",
    )
