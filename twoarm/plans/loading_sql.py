"""DuckDB SQL equivalents of the plans in ``loading``."""

from twoarm.plans.hashes_sql import with_user_key
from twoarm.plans.shared_sql import (
    EVENTS,
    EXPOSURES,
    MARKS,
    PURCHASES,
    date_from_epoch,
    deliveries,
    field_text,
    file_exposures,
    file_purchases,
    file_records,
    integer_from_text,
    raw_file_exposures,
    seconds_from_text,
    with_dedup_flags,
)

_EXPOSURE_COLUMNS = """audience, file_day, ts, user_id, user_key, is_test, campaign_id,
    cost_micros, event_type"""
_OUTCOME_COLUMNS = (
    "audience, file_day, ts, user_id, user_key, revenue_micros, upstream_deduped"
)

SCAN_DAILY_CSV = f"SELECT * EXCLUDE file_id FROM {raw_file_exposures(deliveries())}"

UNREADABLE_FIELDS = f"""
    SELECT audience, log_name, file_day, column_name, count(*) AS unreadable, min(text) AS example
    FROM (SELECT file_id, unnest(names) AS column_name, unnest(fields) AS text
          FROM (FROM {file_records(deliveries(), "marks_and_spend")}
                UNION ALL FROM {file_records(deliveries(), "attributions")}))
    JOIN log_files USING (file_id)
    WHERE text IS NOT NULL AND CASE
        WHEN column_name = 'ts' THEN {seconds_from_text("text")} IS NULL
        WHEN column_name = 'appsflyer_deduplicated' THEN lower(text) NOT IN ('true', 'false')
        WHEN column_name IN ('campaign_id', 'cost_eur', 'revenue_eur')
            THEN {integer_from_text("text")} IS NULL END
    GROUP BY ALL"""


def _count_records_by_verdict(
    log_name: str, amount_column: str, valid_arm_condition: str
) -> str:
    return f"""
        SELECT '{log_name}' AS log_name, audience, file_day,
               CASE WHEN is_malformed THEN 'malformed'
                    WHEN ({valid_arm_condition}) IS NOT TRUE THEN 'bad_arm'
                    WHEN length({field_text("user_id")}) IS DISTINCT FROM 36 THEN 'bad_user_id'
                    WHEN {seconds_from_text(field_text("ts"))} IS NULL THEN 'no_time'
                    ELSE 'valid' END AS verdict,
               count(*) AS records,
               coalesce(sum({integer_from_text(field_text(amount_column))}), 0)::BIGINT AS micros
        FROM {file_records(deliveries(), log_name, skipped="''")} GROUP BY ALL"""


_HAS_ARM = f"{field_text('ab_test_group')} IN ('test', 'control')"

AUDIT_RAW_RECORDS = f"""{_count_records_by_verdict("marks_and_spend", "cost_eur", _HAS_ARM)}
    UNION ALL {_count_records_by_verdict("attributions", "revenue_eur", "true")}"""

INGEST_EXPOSURE_FILES = f"""
    SELECT {_EXPOSURE_COLUMNS} FROM {with_user_key(file_exposures(deliveries()))}"""

INGEST_OUTCOME_FILES = f"""
    SELECT {_OUTCOME_COLUMNS} FROM {with_user_key(file_purchases(deliveries()))}"""

_EARLY_DELIVERIES = deliveries(condition="delivered_at < '2020-09-15 00:00:00+00'")

_TWO_RUN_CTES = f"""
    WITH kept_lines AS (
        SELECT file_id, ts, cost_micros AS micros FROM {file_exposures("log_files")}
        UNION ALL SELECT file_id, ts, revenue_micros FROM {file_purchases("log_files")}),
    sizes AS (
        SELECT file_id, count(ts) AS stored_rows, coalesce(sum(micros), 0)::BIGINT AS stored_micros
        FROM log_files LEFT JOIN kept_lines USING (file_id) GROUP BY file_id),
    days AS (
        SELECT audience, log_name, file_day, early.file_id AS early_id, late.file_id AS late_id
        FROM {deliveries()} late
        LEFT JOIN {_EARLY_DELIVERIES} early USING (audience, log_name, file_day))"""

RESUME_INGEST = f"""{_TWO_RUN_CTES}
    SELECT audience, log_name, file_day, file_id, if(early_id IS NULL, 2, 1) AS stored_in_run,
           stored_rows, stored_micros
    FROM days JOIN sizes ON file_id = coalesce(early_id, late_id)"""

REFRESH_REDELIVERED_DAYS = f"""{_TWO_RUN_CTES}
    SELECT audience, log_name, file_day, late_id AS file_id,
           CASE early_id = late_id WHEN true THEN 'kept' WHEN false THEN 'replaced' ELSE 'added' END
               AS action,
           previous.stored_rows AS previous_rows, held.stored_rows, held.stored_micros
    FROM days
    JOIN sizes held ON held.file_id = late_id
    LEFT JOIN sizes previous ON previous.file_id = early_id"""

PENDING_DAILY_FILES = f"""{_TWO_RUN_CTES}
    SELECT audience, log_name, file_day, late_id AS file_id, early_id AS stored_file_id
    FROM days WHERE late_id IS DISTINCT FROM early_id"""


def _summarize_by_event_day(run_number: int, files: str) -> str:
    return f"""
        SELECT {run_number} AS after_run, log_name, audience, {date_from_epoch("ts")} AS event_day,
               count(*) AS row_count, count(DISTINCT file_day) AS file_days,
               count(DISTINCT user_id) AS users,
               sum(coalesce(cost_micros, revenue_micros, 0))::BIGINT AS micros
        FROM (SELECT 'marks_and_spend' AS log_name, * FROM {file_exposures(files)}
              UNION ALL BY NAME SELECT 'attributions' AS log_name, * FROM {file_purchases(files)})
        GROUP BY log_name, audience, event_day"""


PUBLISH_STORE_TABLES = f"""
    {_summarize_by_event_day(1, _EARLY_DELIVERIES)} UNION ALL {_summarize_by_event_day(2, deliveries())}"""

MISSING_DAYS = """
    SELECT *, audience || '/' || log_name || strftime(file_day, '/%Y%m%d.csv.gz') AS path
    FROM (SELECT audience, name AS log_name, DATE '2020-09-01' + later::INT AS file_day
          FROM log_files, unnest(['marks_and_spend', 'attributions']) logs(name),
               range(28) days(later)
          EXCEPT SELECT audience, log_name, file_day FROM log_files)"""

LOAD_EXPOSURES = f"SELECT {_EXPOSURE_COLUMNS} FROM {with_user_key(EXPOSURES)}"

LOAD_OUTCOMES = f"""
    SELECT {_OUTCOME_COLUMNS} FROM {with_user_key(PURCHASES)}
    WHERE user_id IN (SELECT user_id FROM {MARKS})"""

LOAD_WITH_FILTER = f"""
    SELECT * EXCLUDE upstream_deduped FROM {EVENTS}
    WHERE partner_event IN ('purchase', 'subscribe') AND revenue_micros > 0"""

UPGRADE_STORED_DAYS = f"""
    SELECT audience, file_day, {seconds_from_text("ts")} AS ts, user_key,
           coalesce(ab_test_group = 'test', false) AS is_test, campaign_id,
           cost_eur AS cost_micros, event_type
    FROM {with_user_key("stored_marks_old")}
    UNION ALL
    SELECT audience, file_day, ts, user_hash, ab_test_group, campaign_id, cost_eur, event_type
    FROM stored_marks"""

_OLD_OUTCOMES = (
    "(FROM stored_outcomes_old UNION ALL BY NAME FROM stored_outcomes_old_noflag)"
)

UPGRADE_STORED_OUTCOMES = f"""
    SELECT audience, file_day, revenue_event, {seconds_from_text("ts")} AS ts, user_key,
           revenue_eur AS revenue_micros, appsflyer_deduplicated IS TRUE AS upstream_deduped
    FROM {with_user_key(_OLD_OUTCOMES)}
    UNION ALL
    SELECT audience, file_day, revenue_event, ts, user_hash, revenue_eur,
           appsflyer_deduplicated IS TRUE
    FROM (FROM stored_outcomes UNION ALL BY NAME FROM stored_outcomes_noflag)"""

_ROW_MATCH_COLUMNS = (
    "audience, file_day, revenue_event, ts, user_key, revenue_micros, upstream_deduped"
)

RECONCILE_STORED_OUTCOMES = f"""
    WITH upgraded AS MATERIALIZED ({UPGRADE_STORED_OUTCOMES}),
    stored AS (FROM upgraded WHERE ts IS NOT NULL AND user_key IS NOT NULL),
    source AS MATERIALIZED (
        SELECT {_ROW_MATCH_COLUMNS}
        FROM (SELECT *, partner_event AS revenue_event FROM {with_user_key(EVENTS)})),
    entries AS (
        SELECT 'stored' AS kind, * FROM stored
        UNION ALL SELECT 'source', * FROM source
        UNION ALL SELECT 'missing', * FROM (FROM source EXCEPT ALL FROM stored)
        UNION ALL SELECT 'surplus', * FROM (FROM stored EXCEPT ALL FROM source))
    SELECT audience, file_day, revenue_event,
           CASE WHEN (audience, file_day) NOT IN (SELECT (audience, file_day) FROM attributions)
                    THEN 'no_source'
                WHEN bool_or(kind IN ('missing', 'surplus')) THEN 'stale' ELSE 'current' END status,
           count(*) FILTER (kind = 'stored') AS stored_rows,
           count(*) FILTER (kind = 'source') AS source_rows,
           count(*) FILTER (kind = 'missing') AS missing_rows,
           count(*) FILTER (kind = 'surplus') AS surplus_rows,
           coalesce(sum(revenue_micros * CASE kind WHEN 'source' THEN 1 WHEN 'stored' THEN -1 END),
                    0)::BIGINT AS gap_micros
    FROM (SELECT DISTINCT audience, file_day, revenue_event FROM upgraded)
    LEFT JOIN entries USING (audience, file_day, revenue_event)
    GROUP BY audience, file_day, revenue_event"""

_USERS_TO_ERASE = (
    "(FROM audience_members WHERE audience = 'dormant_90d' AND user_id IS NOT NULL)"
)

ERASE_DEVICES = f"""
    SELECT log_name, audience, file_day, count(*) FILTER (goes) AS erased_rows,
           count(DISTINCT user_key) FILTER (goes) AS erased_users,
           count(*) FILTER (NOT goes) AS kept_rows,
           coalesce(sum(micros) FILTER (NOT goes), 0)::BIGINT AS kept_micros
    FROM (SELECT *, (user_key IN (SELECT user_key FROM {with_user_key(_USERS_TO_ERASE)})) IS TRUE AS goes
          FROM (SELECT 'marks_and_spend' AS log_name, audience, file_day, user_key,
                       cost_micros AS micros
                FROM ({UPGRADE_STORED_DAYS})
                UNION ALL SELECT 'attributions', audience, file_day, user_key, revenue_micros
                FROM ({UPGRADE_STORED_OUTCOMES})))
    GROUP BY ALL"""

QUARANTINE_INVALID_ROWS = """
    SELECT log_name, audience, file_day,
           CASE WHEN NOT has_arm THEN 'bad_arm'
                WHEN coalesce(length(user_id), 0) <> 36 THEN 'bad_user_id'
                WHEN ts IS NULL THEN 'no_time' ELSE 'valid' END AS verdict,
           count(*) AS row_count, coalesce(sum(money), 0)::BIGINT AS micros
    FROM (SELECT 'marks_and_spend' AS log_name, audience, file_day, user_id, ts, cost_eur AS money,
                 coalesce(ab_test_group, '') IN ('test', 'control') AS has_arm
          FROM marks_and_spend
          UNION ALL
          SELECT 'attributions', audience, file_day, user_id, ts, revenue_eur, true
          FROM attributions)
    GROUP BY ALL"""

LOAD_COUNTS = f"""
    WITH attributions AS (FROM main.attributions WHERE partner_event = 'purchase')
    SELECT log_name, verdict, sum(row_count)::BIGINT AS row_count
    FROM ({QUARANTINE_INVALID_ROWS}) GROUP BY ALL"""

_PURCHASES_WITH_DEDUP_FLAGS = f"""
    SELECT user_id, ts, revenue_micros, upstream_deduped FROM {with_dedup_flags(PURCHASES)}"""

DEDUP_OUTCOMES_GAP = f"{_PURCHASES_WITH_DEDUP_FLAGS} WHERE kept_by_gap"

DEDUP_OUTCOMES_COLLAPSE = f"{_PURCHASES_WITH_DEDUP_FLAGS} WHERE kept_by_collapse"
