"""Join app events to users and aggregate them relative to enrolment time.

A conversion is a revenue event strictly after the user's first mark, at one-second resolution.
There is no upper time limit, and it counts whether its revenue is positive, zero, negative or null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from twoarm.frames import named
from twoarm.functions.literals import Value, literal
from twoarm.functions.times import DAY
from twoarm.operators.enrolment import get_enrolled_users, get_users_with_spend
from twoarm.operators.prefilter import bloom_filter_outcomes
from twoarm.operators.skew import HotKeys, join_to_users

AFTER_MARK = "ts > mark_ts"
BEFORE_MARK = "ts < mark_ts"
BASELINE_DAYS = 14


def in_days_before_mark(days: int = BASELINE_DAYS) -> str:
    """Build a predicate for events in the ``days`` before the mark, excluding the mark's second."""
    return f"ts >= mark_ts - {days * DAY} AND {BEFORE_MARK}"


def conversion_totals(condition: str = AFTER_MARK, suffix: str = "") -> dict[str, str]:
    """Build ``conversions`` and ``revenue_micros`` aggregates for events matching ``condition``."""
    return {
        f"conversions{suffix}": f"count_if({condition})",
        f"revenue_micros{suffix}": f"coalesce(sum(revenue_micros) FILTER (WHERE {condition}), 0)",
    }


def aggregate_events(
    users: DataFrame,
    events: DataFrame,
    measures: dict[str, str],
    user: str = "user_key",
    scope: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add per-user event aggregates to ``users``, retaining users without events.

    ``measures`` may reference columns of both tables. Events with hot keys are salted, partially
    aggregated and then merged. Pass ``hot`` if known, or cheaper to find upstream of ``events``.
    """
    hot = hot or HotKeys.find(events, user)
    joined = hot.replicate(users).join(
        hot.scatter(events), hot.with_part([*scope, user]), "left"
    )
    return joined.groupBy(*users.columns).agg(*named(**measures))


def with_conversions(
    users: DataFrame,
    outcomes: DataFrame,
    user: str = "user_key",
    scope: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``conversions`` and ``revenue_micros`` to a table with one ``mark_ts`` per user."""
    return aggregate_events(users, outcomes, conversion_totals(), user, scope, hot)


def with_conversion_variants(
    users: DataFrame,
    outcomes: DataFrame,
    variant_column: str,
    conditions: Mapping[Value, str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute ``with_conversions`` for each additional condition using a single join.

    Returns one row per user and condition, with the condition's key in ``variant_column``.
    """
    measures, stack_args = {}, []
    for index, (key, condition) in enumerate(conditions.items()):
        totals = conversion_totals(f"{AFTER_MARK} AND {condition}", f"_{index}")
        measures |= totals
        stack_args += [literal(key), *totals]
    stack_expr = f"stack({len(conditions)}, {', '.join(stack_args)})"
    return aggregate_events(users, outcomes, measures, hot=hot).selectExpr(
        *users.columns,
        f"{stack_expr} AS ({variant_column}, conversions, revenue_micros)",
    )


def user_outcomes(
    exposures: DataFrame, outcomes: DataFrame, user: str = "user_key"
) -> DataFrame:
    """Build the report's base table: arm, first mark, spend and conversions per enrolled user."""
    enrolled = get_users_with_spend(exposures, user).filter("mark_ts IS NOT NULL")
    return with_conversions(
        enrolled, bloom_filter_outcomes(outcomes, exposures, user), user
    )


def conversion_rows(
    exposures: DataFrame, outcomes: DataFrame, user: str = "user_key"
) -> DataFrame:
    """Return the outcomes counted in the report, with each user's ``is_test`` and ``mark_ts``."""
    prefiltered = bloom_filter_outcomes(outcomes, exposures, user)
    return join_to_users(prefiltered, get_enrolled_users(exposures, user), user).filter(
        AFTER_MARK
    )
