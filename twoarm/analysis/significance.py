"""Additional significance tests, and A/A tests of the report's false positive rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from twoarm.analysis.estimates import revenue_distribution
from twoarm.frames import named
from twoarm.functions.literals import array_literal, literal
from twoarm.functions.statistics import chi2_tail
from twoarm.operators.assignment import salted_score_expr, with_id_state
from twoarm.operators.conversions import with_conversions
from twoarm.operators.enrolment import get_enrolled_users
from twoarm.operators.metrics import HAS_BOTH_ARMS, compute_arm_totals, with_p_value
from twoarm.operators.ordering import RunningAggregate


def with_both_p_values(totals: DataFrame) -> DataFrame:
    """Add the report's default p-value and its converter-based p-value to the arm totals.

    ``default_basis`` indicates whether the default test counts conversions or converters.
    """
    default_results = with_p_value(totals).selectExpr(
        *totals.columns,
        "if(on_converters, 'converters', 'conversions') AS default_basis",
        "p_value AS p_default",
    )
    return with_p_value(default_results, use_converters=True).selectExpr(
        *default_results.columns, "p_value AS p_converters"
    )


def revenue_rank_test(exposures: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Run a tie-corrected Mann-Whitney U test on revenue per user, which is robust to outliers.

    ``superiority`` is the probability that a test user outspends a control user; ties count as half.
    """
    tie_size = "double(test_users + control_users)"
    num_pairs = "(double(test_users) * control_users)"
    variance = f"{num_pairs} / 12 * (users + 1 - tie_term / (users * (users - 1)))"
    return (
        revenue_distribution(exposures, outcomes)
        .with_running(control_so_far=RunningAggregate("sum", "control_users"))
        .rows.agg(
            *named(
                u_statistic="sum(test_users * (control_so_far - control_users / 2))",
                tie_term=f"sum(pow({tie_size}, 3) - {tie_size})",
                users=f"sum({tie_size})",
                amounts="count(*)",
                test_users="sum(test_users)",
                control_users="sum(control_users)",
            )
        )
        .filter(HAS_BOTH_ARMS)
        .selectExpr(
            "test_users",
            "control_users",
            "u_statistic",
            f"u_statistic / {num_pairs} AS superiority",
            f"if(amounts > 1, (u_statistic - {num_pairs} / 2) / sqrt({variance}), NULL) AS z_score",
        )
        .selectExpr("*", f"{chi2_tail('(z_score * z_score)')} AS p_value")
    )


def run_placebo_tests(
    exposures: DataFrame,
    outcomes: DataFrame,
    salts: Sequence[int] = range(1, 101),
    control_share: float = 0.2,
) -> DataFrame:
    """Run one A/A test per salt by splitting the control arm into groups ``a`` and ``b``.

    Neither group saw ads, so about 5% of the p-values should fall below 0.05. A higher rate for
    ``p_default`` means that repeat buyers make the conversion-based test overstate significance.
    """
    control_users = get_enrolled_users(exposures, "user_id").filter("NOT is_test")
    placebo_assignments = (
        with_id_state(with_conversions(control_users, outcomes, "user_id"))
        .selectExpr("*", f"explode({array_literal(salts, 'bigint')}) AS salt")
        .selectExpr(
            "* EXCEPT (is_test)",
            f"{salted_score_expr('salt')} > {literal(control_share)} AS is_test",
        )
    )
    totals = compute_arm_totals(placebo_assignments, ["salt"]).filter(HAS_BOTH_ARMS)
    return with_both_p_values(totals).selectExpr(
        "salt",
        *(
            f"{arm}_{metric} AS {group}_{metric}"
            for metric in ("users", "conversions", "converters")
            for group, arm in (("a", "control"), ("b", "test"))
        ),
        "p_default",
        "p_converters",
    )
