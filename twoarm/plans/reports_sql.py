"""DuckDB SQL equivalents of the plans in ``reports``."""

from twoarm.operators.metrics import METRICS
from twoarm.plans.hashes_sql import with_user_key
from twoarm.plans.loading_sql import UPGRADE_STORED_DAYS, UPGRADE_STORED_OUTCOMES
from twoarm.plans.shared_sql import (
    EVENTS,
    EXPOSURES,
    PURCHASES,
    deliveries,
    file_exposures,
    file_purchases,
    full_report,
    segment_reports,
    total_report,
    uncontaminated,
    with_dedup_flags,
)

LIFT_REPORT_TOTAL = total_report()

LIFT_REPORT_PREFILTERED = LIFT_REPORT_TOTAL

LIFT_REPORT_BY_GROUP = f"""
    SELECT * EXCLUDE segment_kind FROM {full_report()} WHERE segment_kind = 'group'"""

LIFT_REPORT_BY_CAMPAIGN = f"""
    SELECT segment, TRY_CAST(segment[3:] AS BIGINT) AS campaign_id,
           * EXCLUDE (segment_kind, segment)
    FROM {full_report()} WHERE segment_kind = 'campaign'"""

LIFT_REPORT_ALL_SEGMENTS = f"FROM {full_report()}"

LIFT_REPORT_FROM_BUCKETS = LIFT_REPORT_ALL_SEGMENTS

SEGMENT_ARM_TOTALS = f"""
    WITH kept AS {uncontaminated(EXPOSURES)},
    segment_rows AS (
        SELECT 'total' AS segment_kind, 'total' AS segment, * FROM kept
        UNION ALL BY NAME SELECT 'total' AS segment_kind, 'total' AS segment FROM {EXPOSURES}
        UNION ALL SELECT 'group', group_name, kept.*
                  FROM (SELECT DISTINCT * FROM campaign_groups) g
                  LEFT JOIN kept ON g.campaign_id = kept.campaign_id
        UNION ALL SELECT 'campaign', 'c_' || campaign_id, * FROM kept),
    users AS (
        SELECT segment_kind, segment, user_id, is_test,
               min(ts) FILTER (event_type = 'mark') AS mark_ts,
               sum(cost_micros) FILTER (event_type = 'buying_conversion' AND is_test) AS cost
        FROM segment_rows WHERE segment IS NOT NULL GROUP BY ALL),
    credited AS (
        SELECT users.*, count(ts) AS k, sum(revenue_micros) AS r
        FROM users LEFT JOIN {PURCHASES} p ON p.user_id = users.user_id AND ts > mark_ts
        GROUP BY ALL)
    SELECT segment_kind, segment,
           count(mark_ts) FILTER (is_test) AS test_users,
           count(mark_ts) FILTER (NOT is_test) AS control_users,
           coalesce(sum(k) FILTER (is_test), 0)::BIGINT AS test_conversions,
           count(*) FILTER (is_test AND k > 0) AS test_converters,
           coalesce(sum(k) FILTER (NOT is_test), 0)::BIGINT AS control_conversions,
           count(*) FILTER (NOT is_test AND k > 0) AS control_converters,
           coalesce(sum(r) FILTER (is_test), 0)::BIGINT AS test_micros,
           coalesce(sum(r) FILTER (NOT is_test), 0)::BIGINT AS control_micros,
           coalesce(sum(cost), 0)::BIGINT AS spend_micros
    FROM credited GROUP BY ALL"""

SIGNIFICANCE_BY_BASIS = f"""
    SELECT segment_kind, segment,
           if(greatest(d.test_cvr, d.control_cvr) > 1, 'converters', 'conversions') default_basis,
           d.p_value AS p_default, c.p_value AS p_converters
    FROM {full_report()} d JOIN {full_report(use_converters=True)} c USING (segment_kind, segment)
    WHERE d.p_value IS NOT NULL"""

_RUNS = """(
    SELECT run_id, group_names, coalesce(per_campaign_results, false) AS per_campaign,
           coalesce(use_converters_for_significance, false) AS use_converters
    FROM report_runs)"""
_RUN_EXPOSURES = f"""(
    SELECT run_id, e.* FROM report_runs, {EXPOSURES} e
    WHERE list_contains(audiences, audience) AND file_day BETWEEN first_date AND last_date)"""
_RUN_OUTCOMES = f"""(
    SELECT run_id, use_deduplication, e.* FROM report_runs, {EVENTS} e
    WHERE list_contains(audiences, audience) AND partner_event = revenue_event
      AND file_day BETWEEN coalesce(outcome_first_date, first_date)
                       AND coalesce(outcome_last_date, last_date))"""
_DEDUPED_RUN_OUTCOMES = f"""(
    FROM {with_dedup_flags(_RUN_OUTCOMES, "run_id, user_id")}
    WHERE kept_by_gap OR NOT coalesce(use_deduplication, false))"""

LIFT_REPORTS_FOR_RUNS = (
    f"FROM {segment_reports(_RUNS, _RUN_EXPOSURES, _DEDUPED_RUN_OUTCOMES)}"
)

LIFT_REPORT_FROM_FILES = f"""
    FROM {full_report(file_exposures(deliveries()), file_purchases(deliveries()))}"""

_REQUESTS = """(
    SELECT range AS run_id, (SELECT list(group_name) FROM campaign_groups) AS group_names,
           false AS per_campaign, false AS use_converters
    FROM range(1, 5))"""
_REQUEST_EXPOSURES = f"""(
    SELECT range AS run_id, e.* FROM range(1, 5), {file_exposures(deliveries())} e
    WHERE range <> 2 OR campaign_id IS NOT NULL)"""
_REQUEST_PURCHASES = f"""(
    SELECT range AS run_id, p.* FROM range(1, 5), {file_purchases(deliveries())} p
    WHERE range = 3 OR revenue_micros >= if(range = 2, 1, 10000000))"""

LIFT_REPORTS_SHARED_STORE = f"""
    SELECT run_id::INT AS request_id,
           row_number() OVER (PARTITION BY run_id ORDER BY segment_kind DESC, segment DESC)::INT
               AS position,
           * EXCLUDE run_id
    FROM {segment_reports(_REQUESTS, _REQUEST_EXPOSURES, _REQUEST_PURCHASES)}"""


def _union_stored_and_raw(stored_table: str, raw_table: str, end_date: str) -> str:
    return f"""(
        SELECT * REPLACE (user_key AS user_id)
        FROM (FROM {stored_table} UNION ALL BY NAME
              FROM {with_user_key(raw_table)} ANTI JOIN {stored_table} USING (audience, file_day))
        WHERE ts IS NOT NULL AND user_key IS NOT NULL
          AND file_day BETWEEN '2020-09-03' AND '{end_date}')"""


_PURCHASES_WITHOUT_REFUNDS = (
    f"(FROM {file_purchases(deliveries())} WHERE coalesce(revenue_micros, 0) >= 0)"
)

LIFT_REPORT_FROM_ARCHIVE = f"""
    WITH old_exposures AS MATERIALIZED ({UPGRADE_STORED_DAYS}),
    old_purchases AS MATERIALIZED (
        FROM ({UPGRADE_STORED_OUTCOMES}) WHERE revenue_event = 'purchase'),
    all_exposures AS MATERIALIZED
        {_union_stored_and_raw("old_exposures", file_exposures(deliveries()), "2020-09-26")},
    pooled AS {_union_stored_and_raw("old_purchases", _PURCHASES_WITHOUT_REFUNDS, "2020-09-30")},
    all_purchases AS MATERIALIZED (FROM {with_dedup_flags("pooled")} WHERE kept_by_gap)
    FROM {full_report("all_exposures", "all_purchases")}"""

_STORED_PURCHASES = f"""(
    SELECT user_key AS user_id, ts, revenue_micros FROM {with_user_key(PURCHASES)}
    WHERE audience IN (SELECT audience FROM stored))"""

LIFT_REPORT_FROM_STORE = f"""
    WITH stored AS MATERIALIZED (
        SELECT user_key AS user_id, * FROM ({UPGRADE_STORED_DAYS})
        WHERE ts IS NOT NULL AND user_key IS NOT NULL)
    {total_report("stored", _STORED_PURCHASES)}"""

_METRIC_VALUES = f"[{', '.join(f'{metric}::DOUBLE' for metric in METRICS)}]"
_METRIC_NAMES = f"""(
    SELECT unnest(generate_series(1, {len(METRICS)}))::INT AS position,
           unnest({list(METRICS)}) AS metric)"""

EXPORT_REPORT_MATRIX = f"""
    SELECT position, metric, segment, {_METRIC_VALUES}[position] AS metric_value
    FROM {full_report()}, {_METRIC_NAMES}
    WHERE segment_kind = 'total' OR (segment_kind = 'group' AND segment <> 'total')"""

REPORT_MATRIX = f"""
    SELECT position, metric, segment_kind, segment, {_METRIC_VALUES}[position] AS metric_value
    FROM {full_report()}, {_METRIC_NAMES} WHERE segment_kind <> 'campaign'"""


def _total_metric_values(files: str) -> str:
    report_sql = total_report(file_exposures(files), file_purchases(files))
    return f"(SELECT {_METRIC_VALUES} FROM ({report_sql}))"


REPORT_RESTATEMENT = f"""
    SELECT *, restated - reported AS difference
    FROM (SELECT metric, {_total_metric_values(deliveries(newest=False))}[position] AS reported,
                 {_total_metric_values(deliveries())}[position] AS restated
          FROM {_METRIC_NAMES})"""
