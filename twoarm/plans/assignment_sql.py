"""DuckDB SQL equivalents of the ``assignment`` queries."""

from twoarm.plans.hashes_sql import with_score
from twoarm.plans.shared_sql import (
    ARM,
    EXPOSURES,
    HEADLINE_COLUMNS,
    MARKS,
    PURCHASES,
    chi2_p_value,
    date_from_epoch,
    metrics,
    seconds,
)

_SETTINGS = """(
    FROM (SELECT setting_id, audience, valid_from, control_share,
                 coalesce(given.salt, epoch(reshuffle_date)::HUGEINT * 1000000000) AS salt
          FROM audience_settings given
          WHERE control_share BETWEEN 0 AND 1 AND NOT isnan(control_share)
            AND (given.salt IS NULL) <> (reshuffle_date IS NULL))
    WHERE salt BETWEEN 0 AND 18446744073709551615)"""

_MEMBERS = "(SELECT DISTINCT * FROM audience_members WHERE user_id IS NOT NULL)"

_MARKS_WITH_SETTINGS = f"""(
    FROM {MARKS} m LEFT JOIN LATERAL (
        SELECT setting_id, control_share, salt FROM {_SETTINGS} s
        WHERE s.audience = m.audience AND valid_from <= {date_from_epoch("m.ts")}
        ORDER BY valid_from DESC, setting_id DESC LIMIT 1) ON true)"""

ASSIGN_ARMS = f"""
    SELECT user_id, audience, score,
           CASE score <= 0.2 WHEN true THEN 'control' WHEN false THEN 'test' END AS arm
    FROM {with_score("(SELECT *, epoch_ns(DATE '2020-10-25') AS salt FROM audience_members)")}"""

ASSIGN_ARMS_BY_SETTING = f"""
    SELECT setting_id, audience, user_id, score,
           if(score <= control_share, 'control', 'test') AS arm
    FROM {with_score(f"(FROM {_SETTINGS} JOIN {_MEMBERS} USING (audience))")}"""

RESHUFFLE_TRANSITIONS = f"""
    WITH moves AS (
        SELECT setting_id, audience, arm, lag(arm) OVER in_turn AS previous_arm,
               lag(setting_id) OVER in_turn AS previous_setting_id
        FROM ({ASSIGN_ARMS_BY_SETTING}) JOIN audience_settings USING (setting_id, audience)
        WINDOW in_turn AS (PARTITION BY audience, user_id ORDER BY valid_from, setting_id))
    SELECT setting_id, previous_setting_id, audience,
           count(*) FILTER (previous_arm = 'test' AND arm = 'test') AS stay_test,
           count(*) FILTER (previous_arm = 'control' AND arm = 'control') AS stay_control,
           count(*) FILTER (previous_arm = 'test' AND arm = 'control') AS test_to_control,
           count(*) FILTER (previous_arm = 'control' AND arm = 'test') AS control_to_test
    FROM moves WHERE previous_setting_id IS NOT NULL GROUP BY ALL"""

_USER_SALT_PAIRS = f"(SELECT DISTINCT user_id, salt FROM {_MEMBERS}, {_SETTINGS})"

ASSIGNMENT_UNIFORMITY = f"""
    SELECT (salt - (salt >> 63 << 64))::BIGINT AS salt, users, avg(score) AS mean_score,
           max(greatest(place / users - score, score - (place - 1) / users)) AS max_gap
    FROM (SELECT *, count(*) OVER (PARTITION BY salt) AS users,
                 row_number() OVER (PARTITION BY salt ORDER BY score) AS place
          FROM {with_score(_USER_SALT_PAIRS)})
    GROUP BY ALL"""

ASSIGNMENT_AUDIT = f"""
    SELECT audience, file_day, count(*) AS marks,
           count(*) FILTER (setting_id IS NULL) AS unchecked_marks,
           count(*) FILTER (is_test <> (score > control_share)) AS wrong_marks,
           count(DISTINCT user_id) FILTER (is_test <> (score > control_share)) AS wrong_users
    FROM {with_score(_MARKS_WITH_SETTINGS)} GROUP BY ALL"""

SAMPLE_RATIO_CHECK = f"""
    WITH first_marks AS (
        FROM {_MARKS_WITH_SETTINGS} WHERE setting_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY setting_id, user_id ORDER BY ts, is_test) = 1),
    splits AS (
        SELECT setting_id, audience, control_share, count(*) FILTER (is_test) AS test_users,
               count(*) FILTER (NOT is_test) AS control_users,
               control_users / count(*) AS observed_share,
               pow(control_users - count(*) * control_share, 2)
                   / nullif(count(*) * control_share * (1 - control_share), 0) AS chi2
        FROM first_marks GROUP BY setting_id, audience, control_share)
    SELECT *, p_value < 0.05 / count(*) OVER () AS mismatch
    FROM (SELECT *, {chi2_p_value("chi2")} AS p_value FROM splits)"""

_MARKED_BY_HASH = f"""(
    SELECT part, user_id, is_test, 0 AS ts, 'mark' AS event_type, NULL AS cost_micros FROM arms
    UNION ALL SELECT part, user_id, is_test, 0, event_type, cost_eur
    FROM arms JOIN marks_and_spend USING (audience, user_id)
    WHERE event_type = 'buying_conversion' AND {date_from_epoch(seconds("ts"))} >= valid_from
      AND ({date_from_epoch(seconds("ts"))} >= valid_until) IS NOT TRUE)"""
_PURCHASES_IN_PERIOD = f"""(
    SELECT part, user_id, 1 AS ts, revenue_micros
    FROM arms JOIN {PURCHASES} p USING (audience, user_id)
    WHERE {date_from_epoch("p.ts")} >= valid_from AND ({date_from_epoch("p.ts")} >= valid_until) IS NOT TRUE)"""

INTENT_TO_TREAT_LIFT = f"""
    WITH periods AS (
        SELECT setting_id, audience, valid_from,
               lead(valid_from) OVER (PARTITION BY audience ORDER BY valid_from, setting_id)
                   AS valid_until
        FROM {_SETTINGS}),
    arms AS MATERIALIZED (
        SELECT *, setting_id AS part, arm = 'test' AS is_test
        FROM ({ASSIGN_ARMS_BY_SETTING}) JOIN periods USING (setting_id, audience)
        WHERE length(user_id) = 36 AND user_id <> '00000000-0000-0000-0000-000000000000')
    SELECT periods.*, {HEADLINE_COLUMNS}
    FROM periods JOIN {metrics(_MARKED_BY_HASH, _PURCHASES_IN_PERIOD, "p.part = m.part")}
        ON part = setting_id"""

EXPORT_ARM_USER_LISTS = f"""
    SELECT DISTINCT audience, file_day, {ARM} AS arm, user_id FROM {EXPOSURES}"""

EXPORT_SUPPRESSION_LISTS = f"""
    WITH arms AS MATERIALIZED (
        FROM ({ASSIGN_ARMS_BY_SETTING}) WHERE setting_id IN (
            SELECT DISTINCT ON (audience) setting_id FROM {_SETTINGS}
            WHERE valid_from <= '2020-10-15' ORDER BY valid_from DESC, setting_id DESC))
    SELECT t.audience, user_id, count(*) AS control_audiences, min(c.audience) AS held_out_by
    FROM arms t JOIN arms c USING (user_id) WHERE t.arm = 'test' AND c.arm = 'control'
    GROUP BY ALL"""
