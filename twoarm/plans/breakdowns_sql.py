"""DuckDB SQL equivalents of the ``breakdowns`` queries."""

from twoarm.plans.shared_sql import (
    ARM,
    ARM_COMPARISON_AGGS,
    EVENTS,
    EXPOSURES,
    HEADLINE_COLUMNS,
    PURCHASES,
    TOUCHES,
    USERS,
    date_from_epoch,
    metrics,
    uncontaminated,
)


def _exposures_per_part(parts_query: str, predicate: str = "true") -> str:
    """Build SQL that replicates exposures per part, excluding users in both arms of that part."""
    replicated = f"(FROM ({parts_query}) parts(part), {EXPOSURES} WHERE {predicate})"
    return uncontaminated(replicated, "part, user_id")


_FILE_DAYS = (
    "SELECT file_day FROM marks_and_spend UNION SELECT file_day FROM attributions"
)
_CUMULATIVE_METRICS_ARGS = (
    _exposures_per_part(_FILE_DAYS, "file_day <= part"),
    PURCHASES,
    "p.file_day <= part",
)

CUMULATIVE_DAILY_LIFT = f"SELECT part AS as_of_day, {HEADLINE_COLUMNS} FROM {metrics(*_CUMULATIVE_METRICS_ARGS)}"

# The likelihood ratio is the density of the difference under the null hypothesis divided by its
# density under the mixture.
SEQUENTIAL_LIFT_TEST = f"""
    SELECT part AS as_of_day, gap AS converter_share_gap, p_value AS single_look_p,
           min(least(ratio, 1)) OVER (ORDER BY part) AS always_valid_p,
           always_valid_p < 0.05 AS may_stop
    FROM (SELECT *, test_converters / test_users - control_converters / control_users AS gap,
                 (test_converters + control_converters) / (test_users + control_users) AS pooled,
                 nullif(pooled * (1 - pooled) * (1 / test_users + 1 / control_users), 0) AS v,
                 v + 0.0004 AS mixed,
                 sqrt(mixed / v) * exp(gap * gap / 2 * (1 / mixed - 1 / v)) AS ratio
          FROM {metrics(*_CUMULATIVE_METRICS_ARGS, on_converters="true")})"""

_AUDIENCES = "SELECT DISTINCT audience FROM marks_and_spend"

LIFT_BY_AUDIENCE = f"""
    SELECT part AS audience, {HEADLINE_COLUMNS}
    FROM {metrics(_exposures_per_part(_AUDIENCES, "audience = part"), PURCHASES, "p.audience = part")}"""

_EVENT_NAMES = (
    f"SELECT DISTINCT partner_event FROM {EVENTS} WHERE partner_event IS NOT NULL"
)

LIFT_BY_EVENT = f"""
    SELECT part AS partner_event, count(*) OVER () AS hypotheses, {HEADLINE_COLUMNS},
           p_value < 0.05 / hypotheses AS significant
    FROM {metrics(_exposures_per_part(_EVENT_NAMES), EVENTS, "p.partner_event = part")}"""

_EXPOSURES_BY_WINDOW = _exposures_per_part("VALUES (1), (7), (14), (28)")

LIFT_BY_CONVERSION_WINDOW = f"""
    SELECT part AS window_days, {HEADLINE_COLUMNS}
    FROM {metrics(_EXPOSURES_BY_WINDOW, PURCHASES, "p.ts - m.ts <= part * 86400")}"""

LIFT_BY_ENROLMENT_WEEK = f"""
    WITH users AS (
        SELECT user_id, is_test, mark_ts, date_trunc('week', {date_from_epoch("mark_ts")})::DATE cohort_week
        FROM {USERS}),
    aged AS (
        SELECT user_id, cohort_week, ((ts - mark_ts) // 604800)::INT AS age_weeks,
               count(*) AS bought, sum(revenue_micros) AS paid
        FROM users JOIN {PURCHASES} USING (user_id) WHERE ts > mark_ts GROUP BY ALL)
    SELECT cohort_week, age_weeks, {ARM_COMPARISON_AGGS}
    FROM (SELECT *, coalesce(bought, 0) AS conversions, coalesce(paid, 0) AS revenue_micros
          FROM users
          JOIN (SELECT DISTINCT cohort_week, age_weeks FROM aged) USING (cohort_week)
          LEFT JOIN aged USING (user_id, cohort_week, age_weeks))
    GROUP BY cohort_week, age_weeks"""

USERS_WITH_RECENCY = f"""(
    SELECT *, CASE WHEN idle IS NULL THEN 'never' WHEN idle <= 86400 THEN 'day'
                   WHEN idle <= 604800 THEN 'week' ELSE 'older' END AS recency
    FROM (SELECT *, (SELECT min(mark_ts - ts) FROM {EVENTS} e
                     WHERE e.user_id = u.user_id AND ts < mark_ts) AS idle
          FROM {USERS} u))"""

LIFT_BY_RECENCY = (
    f"SELECT recency, {ARM_COMPARISON_AGGS} FROM {USERS_WITH_RECENCY} GROUP BY recency"
)

FREQUENCY_RESPONSE = f"""
    SELECT least(coalesce(n, 0), 10)::INT AS touches, count(*) AS users,
           count(*) FILTER (u.conversions > 0) AS converters,
           sum(u.conversions)::BIGINT AS conversions, sum(revenue_micros)::BIGINT AS revenue_micros,
           coalesce(sum(cost), 0)::BIGINT AS spend_micros
    FROM {USERS} u
    LEFT JOIN (SELECT user_id, count(*) AS n, sum(cost_micros) AS cost FROM {TOUCHES}
               WHERE is_test GROUP BY user_id) USING (user_id)
    WHERE is_test GROUP BY 1"""

TOP_REVENUE_USERS = f"""
    SELECT {ARM} AS arm,
           row_number() OVER (PARTITION BY is_test ORDER BY revenue_micros DESC, user_id)::INT
               AS position,
           user_id, conversions, revenue_micros,
           revenue_micros / nullif(sum(revenue_micros) OVER (PARTITION BY is_test), 0) revenue_share
    FROM {USERS} WHERE conversions > 0 QUALIFY position <= 100"""
