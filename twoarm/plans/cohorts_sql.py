"""DuckDB SQL equivalents of the ``cohorts`` queries."""

from twoarm.plans.loading_sql import LOAD_EXPOSURES
from twoarm.plans.shared_sql import (
    ARM,
    MARKS,
    PURCHASES,
    TOUCHES,
    USERS,
    uncontaminated,
)

FIRST_MARKS = f"""
    SELECT user_id, first({ARM} ORDER BY ts, is_test) AS arm, min(ts) AS mark_ts,
           count(DISTINCT is_test) = 2 AS contaminated
    FROM {MARKS} GROUP BY user_id"""

DROP_CONTAMINATED = f"FROM {uncontaminated(f'({LOAD_EXPOSURES})')}"

SEGMENT_FIRST_MARKS = f"""
    WITH marks AS {uncontaminated(MARKS)}
    SELECT segment_kind, segment, user_id, {ARM} AS arm, min(ts) AS mark_ts
    FROM (SELECT 'total' AS segment_kind, 'total' AS segment, * FROM marks
          UNION ALL
          SELECT 'group', group_name, marks.* FROM marks JOIN campaign_groups USING (campaign_id)
          UNION ALL
          SELECT 'campaign', 'c_' || campaign_id, * FROM marks WHERE campaign_id IS NOT NULL)
    GROUP BY ALL"""

POST_MARK_CONVERSIONS = f"""
    SELECT user_id, {ARM} AS arm, mark_ts, ts, audience, p.revenue_micros
    FROM {USERS} JOIN {PURCHASES} p USING (user_id) WHERE ts > mark_ts"""

USER_OUTCOMES = f"""
    SELECT user_id, {ARM} AS arm, mark_ts, conversions, revenue_micros,
           (SELECT coalesce(sum(cost_micros), 0)::BIGINT FROM {TOUCHES} t
            WHERE t.user_id = u.user_id AND t.is_test) AS spend_micros
    FROM {USERS} u"""

MERGE_USER_OUTCOMES = f"""
    WITH weeks AS (
        SELECT date_trunc('week', file_day)::DATE AS week FROM marks_and_spend
        UNION SELECT date_trunc('week', file_day)::DATE FROM attributions),
    enrolled AS (
        SELECT week, user_id, min(ts) AS mark_ts FROM weeks JOIN {MARKS} ON file_day < week + 7
        GROUP BY ALL),
    weekly AS (
        SELECT week, e.user_id, mark_ts, count(p.ts) AS conversions
        FROM enrolled e
        LEFT JOIN {PURCHASES} p ON p.user_id = e.user_id AND ts > mark_ts AND file_day < week + 7
        GROUP BY ALL)
    SELECT user_id, {ARM} AS arm, u.mark_ts, u.conversions, revenue_micros, min(week) AS added_week,
           min(week) FILTER (w.mark_ts = u.mark_ts AND w.conversions = u.conversions) changed_week
    FROM {USERS} u JOIN weekly w USING (user_id) GROUP BY ALL"""
