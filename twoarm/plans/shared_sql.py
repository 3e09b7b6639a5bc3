"""Shared DuckDB SQL fragments that the ``*_sql`` modules use to define expected query results.

The SQL favours readability over performance and shares no code with the Spark jobs, so it serves
as an independent reference implementation in tests.
"""


def seconds(timestamp: str) -> str:
    return f"floor(epoch_us({timestamp}) / 1000000)::BIGINT"


def date_from_epoch(epoch_seconds: str) -> str:
    return f"(DATE '1970-01-01' + floor({epoch_seconds} / 86400)::INT)"


def seconds_from_text(text: str) -> str:
    text = rf"regexp_replace({text}, '^(.{{16}})($|[Z+-])', '\1:00\2')"
    naive_pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
    tz_pattern = rf"{naive_pattern}(Z|[+-]\d\d(:?\d\d)?)"
    return seconds(
        f"""TRY_CAST(CASE WHEN regexp_full_match({text}, '{naive_pattern}') THEN {text} || 'Z'
                          WHEN regexp_full_match({text}, '{tz_pattern}') THEN {text}
                     END AS TIMESTAMPTZ)"""
    )


def chi2_p_value(chi2: str) -> str:
    """Compute the p-value with the incomplete gamma series, or Craig's integral for large chi2."""
    return f"""CASE
        WHEN {chi2} < 2 THEN 1 - exp(-{chi2} / 2) * list_sum(
            [pow({chi2} / 2, k + 0.5) / gamma(k + 1.5) FOR k IN range(40)])
        ELSE list_avg([exp(-{chi2} / 2 / pow(sin((k + 0.5) * pi() / 800), 2)) FOR k IN range(400)])
    END"""


ARM = "CASE WHEN is_test THEN 'test' ELSE 'control' END"

EXPOSURES = f"""(
    SELECT audience, file_day, {seconds("ts")} AS ts, user_id, ab_test_group = 'test' AS is_test,
           campaign_id, cost_eur AS cost_micros, event_type
    FROM marks_and_spend raw
    WHERE raw.ts IS NOT NULL AND length(user_id) = 36 AND ab_test_group IN ('test', 'control'))"""

EVENTS = f"""(
    SELECT audience, file_day, {seconds("ts")} AS ts, user_id, partner_event,
           revenue_eur AS revenue_micros, appsflyer_deduplicated IS TRUE AS upstream_deduped
    FROM attributions raw
    WHERE raw.ts IS NOT NULL AND length(user_id) = 36)"""

PURCHASES = (
    f"(SELECT * EXCLUDE partner_event FROM {EVENTS} WHERE partner_event = 'purchase')"
)
MARKS = f"(FROM {EXPOSURES} WHERE event_type = 'mark')"
TOUCHES = f"(FROM {EXPOSURES} WHERE event_type = 'buying_conversion')"


def users(keys: str = "user_id") -> str:
    """Select users marked in exactly one arm, with their conversions."""
    return f"""(
        SELECT {keys}, is_test, mark_ts, count(*) FILTER (ts > mark_ts) AS conversions,
               coalesce(sum(revenue_micros) FILTER (ts > mark_ts), 0)::BIGINT AS revenue_micros
        FROM (SELECT {keys}, bool_or(is_test) AS is_test, min(ts) AS mark_ts FROM {MARKS} marks
              GROUP BY {keys} HAVING count(DISTINCT marks.is_test) = 1)
        LEFT JOIN {PURCHASES} USING ({keys})
        GROUP BY ALL)"""


USERS = users()


def uncontaminated(exposures: str, keys: str = "user_id") -> str:
    return f"""(
        FROM {exposures}
        QUALIFY count(DISTINCT is_test) FILTER (event_type = 'mark')
                    OVER (PARTITION BY {keys}) < 2)"""


def with_dedup_flags(purchases: str, keys: str = "user_id") -> str:
    """Add the ``kept_by_gap`` and ``kept_by_collapse`` deduplication flags."""
    return f"""(
        SELECT *, ts - lag(ts) OVER (PARTITION BY {keys}, revenue_micros
                                     ORDER BY ts, upstream_deduped DESC) AS gap,
               upstream_deduped OR revenue_micros IS NULL OR gap IS NULL AS kept_by_collapse,
               kept_by_collapse OR gap > 60 OR ts >= epoch(DATE '2020-09-17') AS kept_by_gap
        FROM {purchases})"""


def metrics(
    exposures: str,
    purchases: str,
    join_condition: str = "true",
    on_converters: str = "false",
) -> str:
    """Compute all metrics except ``significant`` for each exposure ``part`` that has both arms.

    A purchase ``p`` is attributed to a first mark ``m`` if it is later and ``join_condition`` holds.
    """
    return f"""(
        WITH seen AS MATERIALIZED (FROM {exposures}),
        first_marks AS (
            FROM seen WHERE event_type = 'mark'
            QUALIFY row_number() OVER (PARTITION BY part, user_id ORDER BY ts, is_test) = 1),
        arms AS (
            SELECT m.part, m.is_test, count(DISTINCT m.user_id) AS n, count(p.ts) AS k,
                   count(DISTINCT p.user_id) AS u, coalesce(sum(p.revenue_micros), 0) AS r
            FROM first_marks m
            LEFT JOIN {purchases} p ON p.user_id = m.user_id AND p.ts > m.ts AND {join_condition}
            GROUP BY ALL),
        spend AS (
            SELECT part, sum(cost_micros) FILTER (event_type = 'buying_conversion' AND is_test) cost
            FROM seen GROUP BY part),
        figures AS (
            SELECT part, coalesce(cost, 0) / 1e6 AS ad_spend, (t.r + c.r) / 1e6 AS total_revenue,
                   t.n AS test_users, t.k AS test_conversions, t.u AS test_converters,
                   t.r / 1e6 AS test_revenue,
                   c.n AS control_users, c.k AS control_conversions, c.u AS control_converters,
                   c.r / 1e6 AS control_revenue,
                   t.n / c.n AS arm_ratio,
                   c.k * arm_ratio AS scaled_control_conversions,
                   control_revenue * arm_ratio AS scaled_control_revenue,
                   (t.k * c.n - c.k * t.n) / c.n AS incremental_conversions,
                   (t.u * c.n - c.u * t.n) / c.n AS incremental_converters,
                   (t.r * c.n - c.r * t.n) / c.n / 1e6 AS incremental_revenue,
                   if(t.k = 0, 0, test_revenue / t.k) AS test_revenue_per_conversion,
                   if(c.k = 0, 0, control_revenue / c.k) AS control_revenue_per_conversion,
                   t.k / t.n AS test_cvr, c.k / c.n AS control_cvr,
                   if(c.k = 0, 0, test_cvr / control_cvr - 1) AS cvr_lift,
                   incremental_revenue / nullif(ad_spend, 0) AS iroas,
                   ad_spend / nullif(incremental_converters, 0) AS cost_per_incremental_converter,
                   ad_spend / nullif(incremental_conversions, 0) AS icpa,
                   if({on_converters} OR t.k > t.n OR c.k > c.n, [t.u, c.u], [t.k, c.k]) AS hits,
                   (hits[1] + hits[2]) / (t.n + c.n) AS rate,
                   if(rate IN (0, 1), 0, pow(hits[1] / t.n - hits[2] / c.n, 2)
                                         / (rate * (1 - rate) * (1 / t.n + 1 / c.n))) AS chi2
            FROM arms t JOIN arms c USING (part) JOIN spend USING (part)
            WHERE t.is_test AND NOT c.is_test)
        SELECT * EXCLUDE (hits, rate), {chi2_p_value("chi2")} AS p_value FROM figures)"""


HEADLINE_COLUMNS = """test_users, control_users, test_conversions, control_conversions, ad_spend,
    incremental_conversions, incremental_revenue, cvr_lift, iroas, p_value"""

# Aggregations over ``users``: size and conversions per arm, plus the two incremental metrics.
ARM_COMPARISON_AGGS = """
    count(*) FILTER (is_test) AS test_users,
    count(*) FILTER (NOT is_test) AS control_users,
    sum(if(is_test, conversions, 0))::BIGINT AS test_conversions,
    sum(if(is_test, 0, conversions))::BIGINT AS control_conversions,
    (avg(conversions) FILTER (is_test) - avg(conversions) FILTER (NOT is_test))
        * test_users AS incremental_conversions,
    (avg(revenue_micros) FILTER (is_test) - avg(revenue_micros) FILTER (NOT is_test))
        * test_users / 1e6 AS incremental_revenue"""


def total_report(exposures: str = EXPOSURES, purchases: str = PURCHASES) -> str:
    pooled = f"(SELECT 0 AS part, * FROM {uncontaminated(exposures)})"
    return f"SELECT * EXCLUDE part, p_value < 0.05 AS significant FROM {metrics(pooled, purchases)}"


def segment_reports(runs: str, exposures: str, purchases: str) -> str:
    """Compute metrics for every segment of each run. Both logs must have a ``run_id`` column."""
    join_condition = "p.run_id = m.part.run_id"
    return f"""(
        WITH runs AS {runs},
        kept AS MATERIALIZED {uncontaminated(exposures, "run_id, user_id")},
        segments AS (
            SELECT run_id, use_converters, 'total' AS segment_kind, 'total' AS segment FROM runs
            UNION SELECT run_id, use_converters, 'group', name
                  FROM runs, unnest(group_names) listed(name) WHERE name IS NOT NULL
            UNION SELECT run_id, use_converters, 'campaign', 'c_' || campaign_id
                  FROM runs JOIN kept USING (run_id) WHERE per_campaign),
        segment_rows AS (
            SELECT segments AS part, kept.* FROM segments JOIN kept USING (run_id)
            WHERE CASE segment_kind
                WHEN 'total' THEN true
                WHEN 'campaign' THEN segment = 'c_' || campaign_id
                ELSE EXISTS (FROM campaign_groups g
                             WHERE group_name = segment AND g.campaign_id = kept.campaign_id) END),
        measured AS MATERIALIZED
            {metrics("segment_rows", purchases, join_condition, "part.use_converters")}
        SELECT run_id, segment_kind, segment,
               count(*) OVER (PARTITION BY run_id, segment_kind) AS hypotheses,
               measured.* EXCLUDE part, p_value < 0.05 / hypotheses AS significant
        FROM segments LEFT JOIN measured ON part = segments
        WHERE run_id IN (SELECT part.run_id FROM measured WHERE part.segment_kind = 'total')
        QUALIFY segment IS NOT NULL)"""


def full_report(
    exposures: str = EXPOSURES, purchases: str = PURCHASES, use_converters: bool = False
) -> str:
    """Compute metrics for the total, every group and every campaign."""
    single_run = f"""(SELECT 0 AS run_id, list(group_name) AS group_names, true AS per_campaign,
                          {use_converters} AS use_converters FROM campaign_groups)"""
    with_run_id = "(SELECT 0 AS run_id, * FROM {})".format
    reports = segment_reports(
        single_run, with_run_id(exposures), with_run_id(purchases)
    )
    return f"(SELECT * EXCLUDE run_id FROM {reports})"


def deliveries(newest: bool = True, condition: str = "true") -> str:
    """Select each daily file's latest or earliest delivery among those matching ``condition``."""
    direction = "DESC" if newest else "ASC"
    return f"""(
        FROM log_files WHERE log_name IN ('marks_and_spend', 'attributions') AND {condition}
        QUALIFY row_number() OVER (PARTITION BY audience, log_name, file_day
                                   ORDER BY delivered_at {direction}, file_id {direction}) = 1)"""


def file_records(files: str, log_name: str, skipped: str = "'', header_text") -> str:
    field_pattern = r'("(?:[^"\\]|\\.|"")*"|(?:[^",\\]|\\.)(?:[^,\\]|\\.)*|),'
    return rf"""(
        SELECT audience, file_day, file_id, line_text, header_text,
               string_split(header_text, ',') AS names,
               regexp_extract_all(line_text || ',', '(?s){field_pattern}', 1) AS written,
               len(written) > len(names)
                   OR NOT regexp_full_match(line_text || ',', '(?s)({field_pattern})*') AS is_malformed,
               [nullif(if(f LIKE '"%', regexp_replace(f[2:-2], '(?s)[\\"](.)', '\1', 'g'),
                          regexp_replace(f, '(?s)\\(.)', '\1', 'g')), '')
                FOR f IN written IF NOT is_malformed] AS fields
        FROM {files} JOIN log_lines USING (file_id)
        WHERE log_name = '{log_name}' AND line_text NOT IN ({skipped}))"""


def field_text(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def integer_from_text(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({text}, '^([+-]?\d+)(\.0+)?$', 1) AS BIGINT)"


def _integer_field(name: str) -> str:
    return integer_from_text(field_text(name))


def raw_file_exposures(files: str) -> str:
    return f"""(
        SELECT file_id, audience, file_day, {seconds_from_text(field_text("ts"))} AS ts,
               {field_text("user_id")} AS user_id, {field_text("ab_test_group")} AS ab_test_group,
               {_integer_field("campaign_id")} AS campaign_id, {_integer_field("cost_eur")} AS cost_eur,
               {field_text("event_type")} AS event_type
        FROM {file_records(files, "marks_and_spend")})"""


def file_exposures(files: str) -> str:
    return f"""(
        SELECT file_id, audience, file_day, ts, user_id, ab_test_group = 'test' AS is_test,
               campaign_id, cost_eur AS cost_micros, event_type
        FROM {raw_file_exposures(files)}
        WHERE ts IS NOT NULL AND length(user_id) = 36 AND ab_test_group IN ('test', 'control'))"""


def file_purchases(files: str) -> str:
    return f"""(
        SELECT file_id, audience, file_day, {seconds_from_text(field_text("ts"))} AS ts,
               {field_text("user_id")} AS user_id, {_integer_field("revenue_eur")} AS revenue_micros,
               (lower({field_text("appsflyer_deduplicated")}) = 'true') IS TRUE AS upstream_deduped
        FROM {file_records(files, "attributions")}
        WHERE ts IS NOT NULL AND length(user_id) = 36
          AND {field_text("partner_event")} = 'purchase')"""
