"""Validate that the split of users between the arms matches the assignment settings."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from twoarm.frames import broadcast_if_small, collect_in_batches, named
from twoarm.functions.literals import array_literal, literal
from twoarm.functions.statistics import chi2_tail
from twoarm.functions.times import utc_date
from twoarm.operators.assignment import (
    deduplicate_members,
    salted_score_expr,
    filter_valid_settings,
    with_id_state,
)
from twoarm.operators.cleaning import IS_MARK
from twoarm.operators.enrolment import summarize_users
from twoarm.operators.metrics import ARM_SIZE_AGGS, DEFAULT_ALPHA
from twoarm.scratch import materialize

_SETTINGS_WINDOW = "OVER (PARTITION BY audience ORDER BY valid_from, setting_id)"


def join_active_setting(exposures: DataFrame, settings: DataFrame) -> DataFrame:
    """Left join each mark to the valid setting active for its audience on its UTC date."""
    setting_periods = filter_valid_settings(settings).selectExpr(
        "* EXCEPT (audience)",
        "audience AS governed_audience",
        f"lead(valid_from) {_SETTINGS_WINDOW} AS replaced_on",
    )
    join_condition = """audience = governed_audience AND mark_day >= valid_from
                  AND (mark_day >= replaced_on) IS NOT TRUE"""
    marks = exposures.filter(IS_MARK).selectExpr("*", f"{utc_date('ts')} AS mark_day")
    return marks.join(broadcast_if_small(setting_periods), expr(join_condition), "left")


def audit_marks(exposures: DataFrame, settings: DataFrame) -> DataFrame:
    """Recompute each mark's arm from its user id and count mismatches per audience and file day."""
    hashed_marks = with_id_state(join_active_setting(exposures, settings))
    return (
        hashed_marks.selectExpr(
            "*", f"is_test = ({salted_score_expr('salt')} <= control_share) AS is_wrong"
        )
        .groupBy("audience", "file_day")
        .agg(
            *named(
                marks="count(*)",
                unchecked_marks="count_if(setting_id IS NULL)",
                wrong_marks="count_if(is_wrong)",
                wrong_users="count(DISTINCT if(is_wrong, user_id, NULL))",
            )
        )
    )


def check_sample_ratios(
    exposures: DataFrame, settings: DataFrame, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Test each setting's marked users for sample ratio mismatch (SRM) against its control share.

    A ``mismatch`` indicates lost or misrouted marks, which bias every metric in the report.
    """
    matched_marks = join_active_setting(exposures, settings).filter(
        "setting_id IS NOT NULL"
    )
    setting_columns = ("setting_id", "audience", "control_share")
    total_users = "(test_users + control_users)"
    expected_control = f"({total_users} * control_share)"
    return (
        summarize_users(matched_marks, scope=setting_columns)
        .groupBy(*setting_columns)
        .agg(*named(**ARM_SIZE_AGGS))
        .selectExpr(
            "*",
            f"control_users / {total_users} AS observed_share",
            f"""try_divide(pow(control_users - {expected_control}, 2), {expected_control} * (1 - control_share))
                AS chi2""",
        )
        .selectExpr("*", f"{chi2_tail('chi2')} AS p_value")
        .selectExpr("*", f"p_value < {literal(alpha)} / count(*) OVER () AS mismatch")
    )


def arm_transitions(members: DataFrame, settings: DataFrame) -> DataFrame:
    """Count the audience members who stay in or switch arms between consecutive settings."""
    setting_changes = (
        filter_valid_settings(settings)
        .selectExpr(
            "*",
            *(
                f"lag({column}) {_SETTINGS_WINDOW} AS previous_{column}"
                for column in ("setting_id", "control_share", "salt")
            ),
        )
        .filter("previous_setting_id IS NOT NULL")
    )
    return (
        deduplicate_members(members)
        .join(broadcast_if_small(setting_changes), "audience")
        .selectExpr(
            "*",
            f"{salted_score_expr('previous_salt')} > previous_control_share AS was_test",
            f"{salted_score_expr('salt')} > control_share AS is_test",
        )
        .groupBy("setting_id", "previous_setting_id", "audience")
        .agg(
            *named(
                stay_test="count_if(was_test AND is_test)",
                stay_control="count_if(NOT was_test AND NOT is_test)",
                test_to_control="count_if(was_test AND NOT is_test)",
                control_to_test="count_if(NOT was_test AND is_test)",
            )
        )
    )


def score_uniformity(
    members: DataFrame, settings: DataFrame, salts_per_pass: int = 1000
) -> DataFrame:
    """Compute, per salt, the largest gap between any nominal control share and the actual share.

    This is the Kolmogorov-Smirnov distance between the scores and a uniform distribution. It is
    exact without a full sort: a histogram bounds the gap within each cell, and only the few cells
    that could contain the maximum are ranked. Salts are processed in batches of about
    ``salts_per_pass``; the batch size does not affect the result.
    """
    salts = filter_valid_settings(settings).select("salt").distinct()
    user_ids = members.selectExpr("user_id").dropna().distinct()
    id_states = materialize(with_id_state(user_ids).selectExpr("id_state"))
    num_users = id_states.count()
    batches = collect_in_batches(salts, ["salt"], salts_per_pass)
    distances = [
        _compute_ks_distances(id_states, num_users, [salt for (salt,) in batch])
        for batch in batches
    ]
    return (
        reduce(DataFrame.union, distances)
        if distances
        else _compute_ks_distances(id_states, num_users, [])
    )


def _compute_ks_distances(
    id_states: DataFrame, num_users: int, salts: list[int]
) -> DataFrame:
    salted_states = id_states.selectExpr(
        "*", f"explode({array_literal(salts, 'bigint')}) AS salt"
    )
    scores = salted_states.selectExpr(
        "salt",
        f"{salted_score_expr('salt')} AS score",
        f"int(score * {8 * math.isqrt(num_users)}) AS cell",
    )
    candidate_cells = materialize(_find_ks_candidate_cells(scores, num_users))
    rank_expr = (
        "in_lower_cells + row_number() OVER (PARTITION BY salt, cell ORDER BY score)"
    )
    gap_expr = (
        f"greatest(place / {num_users} - score, score - (place - 1) / {num_users})"
    )
    return (
        scores.join(broadcast_if_small(candidate_cells), ["salt", "cell"])
        .selectExpr("*", f"{rank_expr} AS place")
        .groupBy("salt")
        .agg(
            *named(
                users=literal(num_users),
                mean_score="max(mean_score)",
                max_gap=f"max({gap_expr})",
            )
        )
    )


def _find_ks_candidate_cells(scores: DataFrame, num_users: int) -> DataFrame:
    """Return the cells whose upper bound on the gap reaches the largest gap at any cell edge."""
    cdf_start = f"in_lower_cells / {num_users}"
    cdf_end = f"(in_lower_cells + size) / {num_users}"
    lower_bound = f"greatest({cdf_end} - high, low - {cdf_start})"
    upper_bound = f"greatest({cdf_end} - low, high - {cdf_start})"
    cumulative_count = "sum(size) OVER (PARTITION BY salt ORDER BY cell)"
    salt_window = "OVER (PARTITION BY salt)"
    return (
        scores.groupBy("salt", "cell")
        .agg(
            *named(
                size="count(*)", total="sum(score)", low="min(score)", high="max(score)"
            )
        )
        .selectExpr("*", f"{cumulative_count} - size AS in_lower_cells")
        .selectExpr(
            "salt",
            "cell",
            "in_lower_cells",
            f"sum(total) {salt_window} / {num_users} AS mean_score",
            f"{upper_bound} >= max({lower_bound}) {salt_window} AS is_contender",
        )
        .filter("is_contender")
    )
