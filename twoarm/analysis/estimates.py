"""Lift estimates with confidence intervals, variance reduction and bias corrections."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from twoarm.analysis.breakdowns import with_recency
from twoarm.frames import (
    collect_small,
    create_local_df,
    named,
    sum_columns,
    with_summary_columns,
)
from twoarm.functions.literals import array_literal, literal, lookup
from twoarm.functions.money import micros_to_units
from twoarm.functions.times import DAY
from twoarm.operators.cleaning import (
    ARM_NAME,
    IS_TOUCH,
    PURCHASE,
    filter_revenue_events,
)
from twoarm.operators.conversions import (
    AFTER_MARK,
    BASELINE_DAYS,
    aggregate_events,
    conversion_totals,
    in_days_before_mark,
    with_conversions,
)
from twoarm.operators.enrolment import (
    FIRST_AUDIENCE,
    get_enrolled_users,
    get_users_with_spend,
)
from twoarm.operators.metrics import (
    ARM_SIZE_AGGS,
    ARM_CONDITIONS,
    HAS_BOTH_ARMS,
    INCREMENTAL_COLUMNS,
    INCREMENTAL_METRICS,
    TOTAL_COLUMNS,
    scaled_mean_difference,
    compute_arm_totals,
    incremental,
    split_aggs_by_arm,
    sum_by_arm,
    build_histogram_total_aggs,
)
from twoarm.operators.ordering import Ordered, RunningAggregate

Z_95 = 1.96
# Normal quantiles for a two-sided test at the 5% level (1.96) plus 80% power (0.84).
Z_DETECTABLE = 2.8

_HAS_VARIANCES = "test_users > 1 AND control_users > 1"
_RAKED_SCHEMA = """test_cvr double, control_cvr double, weighted_control_cvr double,
    weighted_cvr_lift double, effective_control_users double"""


def confidence_intervals(
    exposures: DataFrame, outcomes: DataFrame, z: float = Z_95
) -> DataFrame:
    """Compute normal confidence intervals for incremental conversions, converters and revenue.

    The default ``z`` gives a 95% confidence level.
    """
    unpivot_expr = f"""stack(3, 'conversions', double(conversions), 'converters', double(conversions > 0),
                          'revenue', {micros_to_units("revenue_micros")}) AS (metric, value)"""
    return (
        with_conversions(get_enrolled_users(exposures), outcomes)
        .selectExpr("is_test", unpivot_expr)
        .groupBy("metric")
        .agg(
            *named(
                **ARM_SIZE_AGGS,
                **split_aggs_by_arm(mean="avg(value)", variance="var_samp(value)"),
            )
        )
        .where(_HAS_VARIANCES)
        .selectExpr(
            "metric",
            "test_mean - control_mean AS difference",
            "sqrt(test_variance / test_users + control_variance / control_users) AS std_error",
            "difference * test_users AS incremental",
            f"(difference - {literal(z)} * std_error) * test_users AS incremental_low",
            f"(difference + {literal(z)} * std_error) * test_users AS incremental_high",
        )
    )


def cuped_lift(
    exposures: DataFrame, outcomes: DataFrame, days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute the revenue lift per user, both unadjusted and adjusted for pre-enrolment revenue.

    Pre-period revenue is independent of the arm, so using it as a covariate reduces variance
    without introducing bias (CUPED; Deng et al., 2013).
    """
    aggs = conversion_totals() | conversion_totals(in_days_before_mark(days), "_before")
    moments = split_aggs_by_arm(
        after="avg(after)",
        before="avg(before)",
        after_variance="var_samp(after)",
        before_variance="var_samp(before)",
        covariance="covar_samp(before, after)",
    )
    slope = "if(min(before) < max(before), regr_slope(after, before), 0D)"
    variance_terms = (
        f"""greatest({arm}_after_variance - 2 * theta * {arm}_covariance
                     + theta * theta * {arm}_before_variance, 0D) / {arm}_users"""
        for arm in ARM_CONDITIONS
    )
    return (
        aggregate_events(get_enrolled_users(exposures), outcomes, aggs)
        .selectExpr(
            "is_test",
            f"{micros_to_units('revenue_micros')} AS after",
            f"{micros_to_units('revenue_micros_before')} AS before",
        )
        .agg(*named(**ARM_SIZE_AGGS, **moments, slope=slope))
        .where(_HAS_VARIANCES)
        .selectExpr("*", "stack(2, 'plain', 0D, 'adjusted', slope) AS (method, theta)")
        .selectExpr(
            "method",
            "theta",
            "test_after - control_after - theta * (test_before - control_before) AS difference",
            f"sqrt({' + '.join(variance_terms)}) AS std_error",
        )
    )


def revenue_distribution(exposures: DataFrame, outcomes: DataFrame) -> Ordered:
    """Count each arm's users per distinct conversion revenue amount, in ascending order."""
    users = with_conversions(get_enrolled_users(exposures), outcomes)
    return Ordered.by(
        users.groupBy("revenue_micros").agg(*named(**ARM_SIZE_AGGS)), "revenue_micros"
    )


def winsorized(
    exposures: DataFrame,
    outcomes: DataFrame,
    per_mille: Sequence[int] = (950, 990, 999),
) -> DataFrame:
    """Compute incremental revenue, capping user revenue at exact quantiles of positive amounts."""
    histogram = revenue_distribution(exposures, outcomes)
    caps = _positive_quantiles(histogram, per_mille)
    users_above_cap = (
        "sum(if(revenue_micros > cap_micros, test_users + control_users, 0))"
    )
    capped_aggs = build_histogram_total_aggs("least(revenue_micros, cap_micros)")
    return (
        histogram.rows.selectExpr(
            "*", f"explode({array_literal(caps, 'int')}) AS per_mille"
        )
        .select("*", *named(cap_micros=lookup("per_mille", caps, default=0)))
        .groupBy("per_mille", "cap_micros")
        .agg(*named(capped_users=users_above_cap, **capped_aggs))
        .where(HAS_BOTH_ARMS)
        .selectExpr(
            "per_mille",
            "cap_micros",
            "capped_users",
            f"{micros_to_units('test_micros')} AS test_revenue",
            f"{micros_to_units('control_micros')} AS control_revenue",
            f"{micros_to_units(incremental('micros'))} AS incremental_revenue",
        )
    )


def _positive_quantiles(histogram: Ordered, per_mille: Sequence[int]) -> dict[int, int]:
    """Map each ``per_mille`` level to its nearest-rank revenue quantile among paying users."""
    payers = "if(revenue_micros > 0, test_users + control_users, 0)"
    quantiles = (
        histogram.with_running(
            so_far=RunningAggregate("sum", payers),
            everyone=RunningAggregate("sum", payers, "all"),
        )
        .rows.selectExpr(
            "*", f"explode({array_literal(per_mille, 'int')}) AS per_mille"
        )
        .where("revenue_micros > 0 AND 1000 * so_far >= per_mille * everyone")
        .groupBy("per_mille")
        .min("revenue_micros")
    )
    return dict(collect_small(quantiles, "quantiles"))


def stratified(exposures: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the lift stratified by audience, alongside the pooled lift of the same users.

    Pooling is biased when audiences differ in both conversion rate and holdout share. A user
    belongs to the audience of their first mark; audiences missing an arm are excluded.
    """
    users = with_conversions(
        get_enrolled_users(exposures, stratum=FIRST_AUDIENCE), outcomes
    )
    return (
        compute_arm_totals(users, ["stratum"])
        .where(HAS_BOTH_ARMS)
        .selectExpr("*", *INCREMENTAL_COLUMNS)
        .agg(
            *named(strata="count(*)"),
            *sum_columns(*TOTAL_COLUMNS, *INCREMENTAL_METRICS),
        )
        .where("strata > 0")
        .selectExpr(
            "strata",
            "test_users + control_users AS users",
            *INCREMENTAL_METRICS,
            f"{incremental('conversions')} AS pooled_incremental_conversions",
            f"{micros_to_units(incremental('micros'))} AS pooled_incremental_revenue",
        )
    )


def raked_lift(
    exposures: DataFrame,
    events: DataFrame,
    revenue_event: str = PURCHASE,
    num_iterations: int = 20,
) -> DataFrame:
    """Compute conversion lift with control reweighted to the test arm's audience and recency mix.

    Users with the same audience and recency share a weight. Spark aggregates them into cells,
    four per audience, and iterative proportional fitting runs on that small table on the driver.
    """
    margins = ["stratum", "recency"]
    users = with_recency(
        get_enrolled_users(exposures, stratum=FIRST_AUDIENCE), events, revenue_event
    )
    totals = compute_arm_totals(users, margins)
    cells = pd.DataFrame(collect_small(totals, "raking cells"), columns=totals.columns)

    # Each cell's weighted count is the sum of its control users' weights.
    weighted_counts = cells.control_users.astype(float)
    for margin in margins * num_iterations:
        target = cells.test_users.groupby(cells[margin]).transform("sum")
        current = weighted_counts.groupby(cells[margin]).transform("sum")
        weighted_counts = (weighted_counts * target / current).where(current > 0, 0.0)

    result_rows = []
    if weighted_counts.sum() > 0:
        user_weights = weighted_counts / np.maximum(cells.control_users, 1)
        test_cvr = cells.test_conversions.sum() / cells.test_users.sum()
        control_cvr = cells.control_conversions.sum() / cells.control_users.sum()
        weighted_cvr = (
            user_weights.dot(cells.control_conversions) / weighted_counts.sum()
        )
        lift = test_cvr / weighted_cvr - 1 if weighted_cvr else 0.0
        effective_sample_size = weighted_counts.sum() ** 2 / user_weights.dot(
            weighted_counts
        )
        result_rows.append(
            (test_cvr, control_cvr, weighted_cvr, lift, effective_sample_size)
        )
    return create_local_df(exposures.sparkSession, result_rows, _RAKED_SCHEMA)


def lift_per_reached_user(exposures: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Estimate the effect per user reached by ads: the lift divided by the difference in reach."""
    enrolled_users = get_users_with_spend(
        exposures, last_touch_ts=f"max(ts) FILTER (WHERE {IS_TOUCH})"
    )
    users = with_conversions(enrolled_users.drop("spend_micros"), outcomes)
    reach_diff = scaled_mean_difference("reached")
    return (
        compute_arm_totals(users, **sum_by_arm(reached="int(last_touch_ts >= mark_ts)"))
        .where(HAS_BOTH_ARMS)
        .selectExpr(
            *(f"{arm}_reached / {arm}_users AS {arm}_reach" for arm in ARM_CONDITIONS),
            f"try_divide({scaled_mean_difference('conversions')}, {reach_diff}) AS conversions_per_reached",
            f"try_divide({micros_to_units(scaled_mean_difference('micros'))}, {reach_diff}) AS revenue_per_reached",
        )
    )


def time_to_conversion(
    exposures: DataFrame, events: DataFrame, revenue_event: str = PURCHASE
) -> DataFrame:
    """Compute each arm's Kaplan-Meier curve of days from the first mark to the first conversion.

    Users who have not converted by the end of the logs are right-censored, not counted as failures.
    """
    first_conversion_agg = {"converted_ts": f"min(ts) FILTER (WHERE {AFTER_MARK})"}
    users = aggregate_events(
        get_enrolled_users(exposures),
        filter_revenue_events(events, revenue_event),
        first_conversion_agg,
    )
    timestamps = exposures.selectExpr("ts").union(events.selectExpr("ts"))
    elapsed_days = f"int((coalesce(converted_ts, end_ts) - mark_ts) DIV {DAY})"
    day_window = "PARTITION BY arm ORDER BY elapsed_days"
    survival_expr = f"exp(sum(ln(1 - converted / at_risk)) OVER ({day_window}))"
    return (
        with_summary_columns(users, timestamps.selectExpr("max(ts) AS end_ts"))
        .groupBy(*named(arm=ARM_NAME, elapsed_days=elapsed_days))
        .agg(
            *named(
                converted="count(converted_ts)",
                censored="count_if(converted_ts IS NULL)",
            )
        )
        .selectExpr(
            "arm",
            "elapsed_days",
            f"sum(converted + censored) OVER ({day_window} DESC) AS at_risk",
            "converted",
            "censored",
        )
        .selectExpr(
            "*", f"if(converted = at_risk, 1D, 1 - {survival_expr}) AS converted_share"
        )
    )


def detectable_lift(
    exposures: DataFrame,
    outcomes: DataFrame,
    control_percents: Sequence[int] = (5, 10, 20, 50),
) -> DataFrame:
    """Compute the minimum detectable relative lift in converters per audience and holdout size."""
    scope = ["audience"]
    users = with_conversions(
        get_enrolled_users(exposures, scope=scope), outcomes, scope=scope
    )
    allocation_factor = "control_percent / 100 * (1 - control_percent / 100)"
    return (
        compute_arm_totals(users, scope)
        .where("control_users > 0")
        .selectExpr(
            "audience",
            f"explode({array_literal(control_percents, 'int')}) AS control_percent",
            "test_users + control_users AS users",
            "control_converters / control_users AS base_rate",
        )
        .selectExpr(
            "*",
            f"""{Z_DETECTABLE}D * sqrt(try_divide(1 - base_rate, base_rate * users * {allocation_factor}))
                AS detectable_lift""",
        )
    )
