"""DuckDB SQL equivalents of the ``inference`` queries, except those that use random sampling."""

from twoarm.plans.breakdowns_sql import USERS_WITH_RECENCY
from twoarm.plans.hashes_sql import with_score
from twoarm.plans.shared_sql import (
    ARM,
    ARM_COMPARISON_AGGS,
    EVENTS,
    EXPOSURES,
    MARKS,
    PURCHASES,
    TOUCHES,
    USERS,
    chi2_p_value,
    metrics,
    users,
)


def _mean_difference(column: str) -> str:
    return f"(avg({column}) FILTER (is_test) - avg({column}) FILTER (NOT is_test))"


_DIFFERENCE_AND_STD_ERROR = f"""
    {_mean_difference("value")} AS difference,
    sqrt(var_samp(value) FILTER (is_test) / count(*) FILTER (is_test)
         + var_samp(value) FILTER (NOT is_test) / count(*) FILTER (NOT is_test)) AS std_error"""

LIFT_CONFIDENCE_INTERVALS = f"""
    SELECT metric, {_DIFFERENCE_AND_STD_ERROR},
           difference * count(*) FILTER (is_test) AS incremental,
           (difference - 1.96 * std_error) * count(*) FILTER (is_test) AS incremental_low,
           (difference + 1.96 * std_error) * count(*) FILTER (is_test) AS incremental_high
    FROM (SELECT is_test, unnest(['conversions', 'converters', 'revenue']) AS metric,
                 unnest([conversions, sign(conversions), revenue_micros / 1e6]) AS value
          FROM {USERS})
    GROUP BY metric HAVING std_error IS NOT NULL"""

VARIANCE_REDUCED_LIFT = f"""
    WITH revenues AS (
        SELECT is_test, revenue_micros / 1e6 AS y,
               (SELECT coalesce(sum(p.revenue_micros), 0) / 1e6 FROM {PURCHASES} p
                WHERE p.user_id = u.user_id AND mark_ts - ts BETWEEN 1 AND 14 * 86400) AS x
        FROM {USERS} u),
    methods AS (
        SELECT 'adjusted' AS method, if(min(x) = max(x), 0, covar_pop(x, y) / var_pop(x)) AS theta
        FROM revenues
        UNION ALL SELECT 'plain', 0)
    SELECT method, theta, {_DIFFERENCE_AND_STD_ERROR}
    FROM (SELECT *, y - theta * x AS value FROM revenues, methods)
    GROUP BY method, theta HAVING std_error IS NOT NULL"""

WINSORIZED_LIFT = f"""
    WITH users AS {USERS},
    caps AS (
        SELECT per_mille, amounts[(len(amounts) * per_mille + 999) // 1000] AS cap_micros
        FROM (SELECT list(revenue_micros ORDER BY revenue_micros) AS amounts FROM users
              WHERE revenue_micros > 0), (VALUES (950), (990), (999)) levels(per_mille))
    SELECT per_mille, cap_micros, count(*) FILTER (revenue_micros > cap_micros) AS capped_users,
           sum(capped) FILTER (is_test) / 1e6 AS test_revenue,
           sum(capped) FILTER (NOT is_test) / 1e6 AS control_revenue,
           {_mean_difference("capped")} * count(*) FILTER (is_test) / 1e6 AS incremental_revenue
    FROM (SELECT *, least(revenue_micros, cap_micros) AS capped FROM users, caps)
    WHERE cap_micros IS NOT NULL
    GROUP BY per_mille, cap_micros HAVING incremental_revenue IS NOT NULL"""

_STRATA = f"(SELECT user_id, first(audience ORDER BY ts, audience) stratum FROM {MARKS} GROUP BY 1)"

STRATIFIED_LIFT = f"""
    WITH kept AS (
        FROM {USERS} JOIN {_STRATA} USING (user_id)
        QUALIFY count(DISTINCT is_test) OVER (PARTITION BY stratum) = 2)
    SELECT count(*) AS strata, pooled.test_users + pooled.control_users AS users,
           sum(s.incremental_conversions) AS incremental_conversions,
           sum(s.incremental_revenue) AS incremental_revenue,
           pooled.incremental_conversions AS pooled_incremental_conversions,
           pooled.incremental_revenue AS pooled_incremental_revenue
    FROM (SELECT {ARM_COMPARISON_AGGS} FROM kept GROUP BY stratum) s,
         (SELECT {ARM_COMPARISON_AGGS} FROM kept) pooled
    GROUP BY ALL"""

RAKED_CONTROL_LIFT = f"""
    WITH RECURSIVE weighted AS (
        SELECT 0 AS step, is_test, stratum, recency, conversions, (NOT is_test)::DOUBLE AS weight
        FROM {USERS_WITH_RECENCY} JOIN {_STRATA} USING (user_id)
        UNION ALL
        SELECT step + 1, is_test, stratum, recency, conversions,
               coalesce(weight * sum(is_test::INT) OVER margin
                        / nullif(sum(weight) OVER margin, 0), 0)
        FROM weighted WHERE step < 40
        WINDOW margin AS (PARTITION BY if(step % 2 = 0, stratum, recency)))
    SELECT avg(conversions) FILTER (is_test) AS test_cvr,
           avg(conversions) FILTER (NOT is_test) AS control_cvr,
           sum(weight * conversions) / sum(weight) AS weighted_control_cvr,
           coalesce(test_cvr / nullif(weighted_control_cvr, 0) - 1, 0) AS weighted_cvr_lift,
           pow(sum(weight), 2) / sum(weight * weight) AS effective_control_users
    FROM weighted WHERE step = 40 HAVING sum(weight) > 0"""

REACHED_USER_LIFT = f"""
    SELECT avg(reached) FILTER (is_test) AS test_reach,
           avg(reached) FILTER (NOT is_test) AS control_reach,
           {_mean_difference("conversions")} / nullif(test_reach - control_reach, 0)
               AS conversions_per_reached,
           {_mean_difference("revenue_micros")} / 1e6 / nullif(test_reach - control_reach, 0)
               AS revenue_per_reached
    FROM (SELECT *, (EXISTS (FROM {TOUCHES} t WHERE t.user_id = u.user_id AND ts >= mark_ts))::INT
                        AS reached
          FROM {USERS} u)
    HAVING count(DISTINCT is_test) = 2"""

TIME_TO_CONVERSION = f"""
    WITH observed AS (
        SELECT *, (SELECT min(ts) FROM {PURCHASES} p WHERE p.user_id = u.user_id AND ts > mark_ts)
                      AS bought_ts,
               (SELECT max(ts) FROM (FROM {EXPOSURES} UNION ALL BY NAME FROM {EVENTS})) AS end_ts
        FROM {USERS} u),
    exits AS (
        SELECT {ARM} AS arm,
               ((coalesce(bought_ts, end_ts) - mark_ts) // 86400)::INT AS elapsed_days,
               sum(count(*)) OVER (PARTITION BY arm ORDER BY elapsed_days DESC)::BIGINT AS at_risk,
               count(bought_ts) AS converted, count(*) - count(bought_ts) AS censored
        FROM observed GROUP BY 1, 2)
    SELECT *, 1 - product(1 - converted / at_risk) OVER (PARTITION BY arm ORDER BY elapsed_days)
                  AS converted_share
    FROM exits"""

MINIMUM_DETECTABLE_LIFT = f"""
    SELECT audience, control_percent, count(*) AS users,
           avg(sign(conversions)) FILTER (NOT is_test) AS base_rate,
           2.8 * sqrt((1 - base_rate) / nullif(
               base_rate * users * control_percent * (100 - control_percent) / 1e4, 0))
               AS detectable_lift
    FROM {users("audience, user_id")}, (VALUES (5), (10), (20), (50)) shares(control_percent)
    GROUP BY audience, control_percent HAVING base_rate IS NOT NULL"""

REVENUE_RANK_TEST = f"""
    WITH ranked AS (
        SELECT is_test, count(*) OVER (PARTITION BY revenue_micros) AS tied,
               rank() OVER (ORDER BY revenue_micros) + (tied - 1) / 2 AS middle_rank
        FROM {USERS}),
    test AS (
        SELECT count(*) FILTER (is_test) AS test_users, count(*) FILTER (NOT is_test) control_users,
               sum(middle_rank) FILTER (is_test) - test_users * (test_users + 1) / 2 AS u_statistic,
               u_statistic / (test_users * control_users) AS superiority,
               CASE WHEN max(tied) < count(*) THEN (u_statistic - test_users * control_users / 2)
                   / sqrt(test_users * control_users / 12
                          * (count(*) + 1 - sum(tied * tied - 1) / (count(*) * (count(*) - 1))))
               END AS z_score
        FROM ranked HAVING count(DISTINCT is_test) = 2)
    SELECT *, {chi2_p_value("pow(z_score, 2)")} AS p_value FROM test"""

_CONTROL_BY_SALT = f"(FROM {USERS}, range(1, 101) salts(salt) WHERE NOT is_test)"

PLACEBO_SPLITS = f"""
    WITH sides AS MATERIALIZED (
        SELECT salt AS part, user_id, mark_ts AS ts, score <= 0.2 AS is_test, 'mark' AS event_type,
               0 AS cost_micros
        FROM {with_score(_CONTROL_BY_SALT)})
    SELECT part AS salt, d.test_users AS a_users, d.control_users AS b_users,
           d.test_conversions AS a_conversions, d.control_conversions AS b_conversions,
           d.test_converters AS a_converters, d.control_converters AS b_converters,
           d.p_value AS p_default, c.p_value AS p_converters
    FROM {metrics("sides", PURCHASES)} d
    JOIN {metrics("sides", PURCHASES, on_converters="true")} c USING (part)"""
