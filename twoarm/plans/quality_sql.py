"""DuckDB SQL equivalents of the plans in ``quality``."""

from twoarm.plans.shared_sql import (
    EVENTS,
    EXPOSURES,
    HEADLINE_COLUMNS,
    MARKS,
    PURCHASES,
    USERS,
    date_from_epoch,
    metrics,
    seconds,
    uncontaminated,
    with_dedup_flags,
)

_CONTAMINATED_USER_IDS = (
    f"(SELECT user_id FROM {MARKS} GROUP BY ALL HAVING count(DISTINCT is_test) = 2)"
)

CONTAMINATED_USERS = f"""
    SELECT user_id, min(ts) FILTER (event_type = 'mark' AND is_test) AS first_test_ts,
           min(ts) FILTER (event_type = 'mark' AND NOT is_test) AS first_control_ts,
           count(*) AS removed_rows,
           coalesce(sum(cost_micros) FILTER (event_type = 'buying_conversion' AND is_test), 0)
               ::BIGINT AS removed_spend_micros
    FROM {EXPOSURES} WHERE user_id IN {_CONTAMINATED_USER_IDS} GROUP BY user_id"""

CONTAMINATION_RATE = f"""
    SELECT *, if(users = 0, 0, 100 * contaminated / users) AS contaminated_percent
    FROM (SELECT count(DISTINCT user_id) AS users FROM {EXPOSURES}),
         (SELECT count(*) AS contaminated FROM {_CONTAMINATED_USER_IDS}),
         (SELECT count(DISTINCT user_id) AS within_audience
          FROM (SELECT user_id, audience FROM {MARKS}
                GROUP BY ALL HAVING count(DISTINCT is_test) = 2))"""

SPEND_RECONCILIATION = f"""
    SELECT campaign_id,
           CASE WHEN ts IS NULL OR coalesce(length(user_id), 0) <> 36
                     OR coalesce(ab_test_group, '') NOT IN ('test', 'control') THEN 'invalid'
                WHEN user_id IN {_CONTAMINATED_USER_IDS} THEN 'contaminated'
                WHEN ab_test_group = 'control' THEN 'control_arm'
                WHEN user_id IN (SELECT user_id FROM {MARKS}) THEN 'marked'
                ELSE 'unmarked' END AS spend_class,
           count(*) AS touches, coalesce(sum(cost_eur), 0)::BIGINT AS cost_micros
    FROM marks_and_spend WHERE event_type = 'buying_conversion' GROUP BY 1, 2"""

CROSS_AUDIENCE_DUPLICATES = f"""
    WITH received AS (SELECT DISTINCT audience, user_id, ts, revenue_micros FROM {PURCHASES})
    SELECT a.audience AS audience_a, b.audience AS audience_b, count(*) AS shared_purchases,
           count(DISTINCT user_id) AS shared_users,
           coalesce(sum(a.revenue_micros), 0)::BIGINT AS revenue_micros
    FROM received a JOIN received b USING (user_id, ts)
    WHERE a.audience < b.audience AND a.revenue_micros IS NOT DISTINCT FROM b.revenue_micros
    GROUP BY ALL"""

FILE_LATENESS = f"""
    SELECT log_name, audience, days_late, count(*) AS row_count, max(share) AS cumulative_share
    FROM (SELECT *, (file_day - {date_from_epoch(seconds("ts"))})::INT AS days_late,
                 cume_dist() OVER (PARTITION BY log_name, audience ORDER BY days_late) AS share
          FROM (SELECT 'marks_and_spend' AS log_name, audience, file_day, ts FROM marks_and_spend
                UNION ALL SELECT 'attributions', audience, file_day, ts FROM attributions)
          WHERE ts IS NOT NULL)
    GROUP BY ALL"""

PRE_MARK_BALANCE = f"""
    WITH users AS {USERS},
    earlier AS (
        SELECT user_id, partner_event, count(*) AS times FROM users JOIN {EVENTS} USING (user_id)
        WHERE ts BETWEEN mark_ts - 14 * 86400 AND mark_ts - 1 AND partner_event IS NOT NULL
        GROUP BY ALL),
    counts AS (
        SELECT partner_event, is_test, coalesce(times, 0) AS n
        FROM (FROM users, (SELECT DISTINCT partner_event FROM earlier))
        LEFT JOIN earlier USING (user_id, partner_event))
    SELECT partner_event, avg(n) FILTER (is_test) AS test_mean,
           avg(n) FILTER (NOT is_test) AS control_mean,
           (test_mean - control_mean) / nullif(sqrt(
               (var_samp(n) FILTER (is_test) + var_samp(n) FILTER (NOT is_test)) / 2), 0)
               AS std_difference
    FROM counts GROUP BY partner_event"""

_EXPOSURES_BY_CLEANING_MODE = f"""(
    SELECT [dedup_mode, both_arm_users] AS part, *
    FROM unnest(['none', 'gap', 'collapse']) modes(dedup_mode),
         (SELECT 'kept' AS both_arm_users, * FROM {EXPOSURES}
          UNION ALL SELECT 'removed', * FROM {uncontaminated(EXPOSURES)}))"""
_KEPT_BY_DEDUP_MODE = """CASE part[1] WHEN 'gap' THEN kept_by_gap WHEN 'collapse' THEN kept_by_collapse
                            ELSE true END"""

CLEANING_SENSITIVITY = f"""
    SELECT part[1] AS dedup_mode, part[2] AS both_arm_users, {HEADLINE_COLUMNS}
    FROM {metrics(_EXPOSURES_BY_CLEANING_MODE, with_dedup_flags(PURCHASES), _KEPT_BY_DEDUP_MODE)}"""
