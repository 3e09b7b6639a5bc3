"""DuckDB reference queries for the final results of ``streams``, run in batch on the full logs."""

from twoarm.plans.loading_sql import REFRESH_REDELIVERED_DAYS
from twoarm.plans.shared_sql import (
    ARM,
    MARKS,
    PURCHASES,
    TOUCHES,
    date_from_epoch,
    total_report,
    with_dedup_flags,
)

STREAM_INGEST_EXPOSURES = """
    SELECT audience, file_day, count(*) FILTER (stored) AS stored_rows,
           count(*) - stored_rows AS rejected_rows,
           count(DISTINCT user_id) FILTER (stored) AS users,
           coalesce(sum(cost_eur) FILTER (stored), 0)::BIGINT AS cost_micros
    FROM (SELECT *, ts IS NOT NULL AND length(user_id) = 36
                    AND ab_test_group IN ('test', 'control') AS stored
          FROM marks_and_spend)
    GROUP BY audience, file_day"""

STREAM_INGEST_FILES = f"""
    SELECT audience, log_name, file_day, stored_rows, stored_micros
    FROM ({REFRESH_REDELIVERED_DAYS})"""

STREAM_ENROLMENT = f"""
    SELECT user_id, if(count(DISTINCT is_test) = 2, 'both', any_value({ARM})) AS status,
           min(ts) AS mark_ts, count(*) AS marks
    FROM {MARKS} GROUP BY user_id"""

STREAM_HOURLY_SPEND = f"""
    SELECT campaign_id, floor(ts / 3600)::BIGINT * 3600 AS hour_ts, count(*) AS touches,
           coalesce(sum(cost_micros), 0)::BIGINT AS spend_micros
    FROM {TOUCHES} WHERE is_test GROUP BY ALL"""

STREAM_CONTROL_LEAKS = f"""
    SELECT user_id, control_ts, min(ts) AS first_leak_ts, count(*) AS leaks,
           coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros
    FROM (SELECT user_id, min(ts) AS control_ts FROM {MARKS} WHERE NOT is_test GROUP BY user_id)
    JOIN {TOUCHES} USING (user_id)
    WHERE ts > control_ts GROUP BY ALL"""

STREAM_DEDUP_OUTCOMES = f"""
    SELECT {date_from_epoch("ts")} AS event_day, count(*) FILTER (kept_by_gap) AS kept_rows,
           count(*) FILTER (NOT kept_by_gap) AS dropped_rows,
           coalesce(sum(revenue_micros) FILTER (kept_by_gap), 0)::BIGINT AS kept_micros,
           coalesce(sum(revenue_micros) FILTER (NOT kept_by_gap), 0)::BIGINT AS dropped_micros
    FROM {with_dedup_flags(PURCHASES)} GROUP BY ALL"""

STREAM_TOUCH_CONVERSIONS = f"""
    FROM (SELECT user_id, ts, revenue_micros,
                 (SELECT max(t.ts) FROM {TOUCHES} t
                  WHERE t.user_id = p.user_id AND is_test AND p.ts - t.ts BETWEEN 1 AND 86400)
                     AS touch_ts
          FROM {PURCHASES} p)
    WHERE touch_ts IS NOT NULL"""

STREAM_LIFT_MONITOR = total_report()
