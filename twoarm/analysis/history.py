"""Point-in-time report metrics as of the end of each file day.

Totals are computed incrementally rather than recomputed per day. A user's state changes on only a
few days, so their contributions are recorded as deltas, and a cumulative sum gives the daily totals.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest

from twoarm.frames import named
from twoarm.functions.literals import literal
from twoarm.functions.money import sum_micros
from twoarm.operators.cleaning import IS_MARK, IS_SPEND
from twoarm.operators.conversions import AFTER_MARK
from twoarm.operators.enrolment import EXPOSURE_SUMMARY_AGGS, with_enrolment_status
from twoarm.operators.metrics import (
    DEFAULT_ALPHA,
    HAS_BOTH_ARMS,
    HEADLINE_METRICS,
    TOTAL_COLUMNS,
    incremental,
    compute_lift_metrics,
    sum_micros_by_arm,
    sum_by_arm,
    with_p_value,
)
from twoarm.operators.skew import join_to_users
from twoarm.scratch import materialize


def report_by_file_day(
    exposures: DataFrame, outcomes: DataFrame, logs: Iterable[DataFrame] = ()
) -> DataFrame:
    """Compute the headline metrics for each day in ``totals_by_file_day``."""
    totals = totals_by_file_day(exposures, outcomes, logs)
    return compute_lift_metrics(totals, ["as_of_day"], HEADLINE_METRICS)


def sequential_test(
    daily_totals: DataFrame, expected_effect: float = 0.02, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Compute an always-valid p-value for the difference in converter share between the arms.

    Stopping as soon as the fixed-horizon p-value is significant inflates the false positive rate.
    This is the mixture sequential probability ratio test (Johari et al., 2017), which is most
    sensitive to differences near ``expected_effect``. Choose that value before the test starts.
    """
    pooled_rate = (
        "(test_converters + control_converters) / (test_users + control_users)"
    )
    prior_var = literal(expected_effect**2)
    log_likelihood_ratio = f"""if(variance > 0, (gap * gap * {prior_var} / (variance * (variance + {prior_var}))
                                         - log1p({prior_var} / variance)) / 2, 0D)"""
    running_max = f"max(greatest({log_likelihood_ratio}, 0D)) OVER (ORDER BY as_of_day)"
    return (
        with_p_value(daily_totals, use_converters=True)
        .selectExpr(
            "as_of_day",
            "p_value",
            f"{incremental('converters')} / test_users AS gap",
            f"{pooled_rate} * (1 - {pooled_rate}) * (1 / test_users + 1 / control_users) AS variance",
        )
        .selectExpr(
            "as_of_day",
            "gap AS converter_share_gap",
            "p_value AS single_look_p",
            f"exp(-{running_max}) AS always_valid_p",
        )
        .selectExpr("*", f"always_valid_p < {literal(alpha)} AS may_stop")
    )


def totals_by_file_day(
    exposures: DataFrame, outcomes: DataFrame, logs: Iterable[DataFrame] = ()
) -> DataFrame:
    """Compute arm totals using only files up to each ``as_of_day``, for days with both arms.

    A user is counted until a mark in the other arm arrives, and a late-arriving row can change
    their first mark. Every file day in ``logs`` gets a row, even if nothing changed that day.
    """
    state_changes = materialize(_user_state_changes(exposures))
    enrolments = state_changes.filter("starts_enrolment").selectExpr(
        "user_key",
        "is_test",
        "mark_ts",
        "file_day AS first_day",
        "enrolled_until AS end_day",
    )
    spend = state_changes.filter("spend_micros <> 0").selectExpr(
        "file_day AS first_day", "contaminated_on AS end_day", "spend_micros"
    )
    contributions = [
        enrolments.selectExpr("is_test", "first_day", "end_day", "1 AS users"),
        _conversions(enrolments, outcomes),
        spend,
        *(log.selectExpr("file_day AS first_day").distinct() for log in logs),
    ]
    daily_deltas = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), contributions)
        .selectExpr("*", "stack(2, first_day, 1, end_day, -1) AS (as_of_day, sign)")
        .filter("as_of_day IS NOT NULL")
        .groupBy("as_of_day")
        .agg(
            *named(
                **sum_by_arm(
                    users="sign * users",
                    conversions="sign * conversions",
                    converters="sign * converters",
                ),
                **sum_micros_by_arm("sign * revenue_micros"),
                spend_micros=sum_micros("sign * spend_micros"),
            )
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    running_totals = (
        f"sum({column}) OVER (ORDER BY as_of_day) AS {column}"
        for column in TOTAL_COLUMNS
    )
    return daily_deltas.selectExpr("as_of_day", *running_totals).filter(HAS_BOTH_ARMS)


def _user_state_changes(exposures: DataFrame) -> DataFrame:
    """Return the days on which a not yet contaminated user has spend or a new first mark."""
    user_window = "PARTITION BY user_key ORDER BY file_day"
    over_later_days = (
        f"OVER ({user_window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    daily_state = (
        exposures.filter(f"{IS_MARK} OR {IS_SPEND}")
        .groupBy("user_key", "file_day")
        .agg(*named(**EXPOSURE_SUMMARY_AGGS))
        .selectExpr(
            "user_key",
            "file_day",
            "spend_micros",
            f"min(first_test_ts) OVER ({user_window}) AS first_test_ts",
            f"min(first_control_ts) OVER ({user_window}) AS first_control_ts",
        )
    )
    return (
        with_enrolment_status(daily_state)
        .selectExpr(
            "*",
            f"mark_ts IS DISTINCT FROM lag(mark_ts) OVER ({user_window}) starts_enrolment",
        )
        .selectExpr(
            "*",
            f"min(if(contaminated, file_day, NULL)) {over_later_days} AS contaminated_on",
            f"min(if(contaminated OR starts_enrolment, file_day, NULL)) {over_later_days} AS enrolled_until",
        )
        .filter("NOT contaminated AND (starts_enrolment OR spend_micros <> 0)")
        .drop("first_test_ts", "first_control_ts", "contaminated")
    )


def _conversions(enrolments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Aggregate conversions per enrolment and day, once both conversion and mark have arrived."""
    is_first_conversion_day = (
        "first_day = min(first_day) OVER (PARTITION BY user_key, end_day)"
    )
    return (
        join_to_users(outcomes, enrolments)
        .filter(f"{AFTER_MARK} AND (file_day >= end_day) IS NOT TRUE")
        .withColumn("first_day", greatest("first_day", "file_day"))
        .groupBy("user_key", "is_test", "first_day", "end_day")
        .agg(*named(conversions="count(*)", revenue_micros="sum(revenue_micros)"))
        .selectExpr(
            "* EXCEPT (user_key)", f"int({is_first_conversion_day}) AS converters"
        )
    )
