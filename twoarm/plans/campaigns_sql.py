"""DuckDB SQL equivalents of the ``campaigns`` queries."""

from twoarm.plans.cohorts_sql import POST_MARK_CONVERSIONS
from twoarm.plans.reports_sql import LIFT_REPORT_BY_CAMPAIGN
from twoarm.plans.shared_sql import MARKS, TOUCHES, uncontaminated

_MEMBERS = f"""(
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS size
    FROM (SELECT DISTINCT campaign_id, user_id FROM {uncontaminated(MARKS)}
          WHERE campaign_id IS NOT NULL))"""

CAMPAIGN_OVERLAP = f"""
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.size AS users_a,
           b.size AS users_b, count(*) AS shared_users,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM {_MEMBERS} a JOIN {_MEMBERS} b USING (user_id)
    WHERE a.campaign_id < b.campaign_id GROUP BY 1, 2, 3, 4"""

CAMPAIGN_CLUSTERS = f"""
    WITH RECURSIVE members AS {_MEMBERS},
    links AS MATERIALIZED (
        SELECT unnest([campaign_a, campaign_b]) AS here, unnest([campaign_b, campaign_a]) AS there
        FROM ({CAMPAIGN_OVERLAP}) WHERE 10 * shared_users >= users_a + users_b - shared_users),
    reachable AS (
        SELECT campaign_id, campaign_id AS here FROM members
        UNION SELECT campaign_id, there FROM reachable JOIN links USING (here)),
    labels AS (SELECT campaign_id, min(here) AS cluster_id FROM reachable GROUP BY campaign_id)
    SELECT campaign_id, cluster_id, cluster_campaigns, cluster_users
    FROM labels JOIN (SELECT cluster_id, count(DISTINCT campaign_id) AS cluster_campaigns,
                             count(DISTINCT user_id) AS cluster_users
                      FROM labels JOIN members USING (campaign_id) GROUP BY cluster_id)
        USING (cluster_id)"""

CAMPAIGN_FALSE_DISCOVERY = f"""
    SELECT campaign_id, p_value, least(m * p_value, 1) AS bonferroni_p,
           least(max((m - i + 1) * p_value) OVER (ORDER BY i), 1) AS holm_p,
           least(min(m * p_value / i) OVER (ORDER BY i DESC), 1) AS fdr_q
    FROM (SELECT campaign_id, p_value, hypotheses AS m, row_number() OVER (ORDER BY p_value) AS i
          FROM ({LIFT_REPORT_BY_CAMPAIGN}) WHERE p_value IS NOT NULL)"""

# Solve for the between-campaign variance by bisection. Lifts are in [-1, 1], so it is below 4.
SHRUNK_CAMPAIGN_LIFT = f"""
    WITH RECURSIVE lifts AS MATERIALIZED (
        SELECT campaign_id, test_converters / test_users - control_converters / control_users AS d,
               (test_converters + control_converters) / (test_users + control_users) AS p,
               p * (1 - p) * (1 / test_users + 1 / control_users) AS v
        FROM ({LIFT_REPORT_BY_CAMPAIGN}) WHERE p > 0 AND p < 1),
    search(t, stride) AS (
        SELECT 0::DOUBLE, 2::DOUBLE
        UNION ALL
        SELECT if(count(*) > 1 AND sum(w * d * d) - pow(sum(w * d), 2) / sum(w) > count(*) - 1,
                  t + stride, t), stride / 2
        FROM (SELECT *, 1 / (v + t + stride) AS w FROM search, lifts WHERE stride > 1e-18)
        GROUP BY t, stride)
    SELECT campaign_id, d AS raw_lift, t AS between_variance,
           sum(d / (v + t)) OVER () / sum(1 / (v + t)) OVER () AS common_lift,
           common_lift + (d - common_lift) * t / (t + v) AS shrunk_lift
    FROM lifts, (SELECT max(t) AS t FROM search)"""

LAST_TOUCH_VS_INCREMENTAL = f"""
    WITH credits AS (
        SELECT revenue_micros,
               (SELECT campaign_id FROM {TOUCHES} t
                WHERE t.user_id = c.user_id AND is_test AND campaign_id IS NOT NULL
                  AND c.ts - t.ts BETWEEN 1 AND 604800
                ORDER BY t.ts DESC, campaign_id LIMIT 1) AS credited_to
        FROM ({POST_MARK_CONVERSIONS}) c WHERE arm = 'test')
    SELECT campaign_id, count(credited_to) AS credited_conversions,
           coalesce(sum(revenue_micros), 0) / 1e6 AS credited_revenue, incremental_revenue,
           incremental_revenue / nullif(credited_revenue, 0) AS incremental_share
    FROM ({LIFT_REPORT_BY_CAMPAIGN}) LEFT JOIN credits ON credited_to = campaign_id
    GROUP BY campaign_id, incremental_revenue"""
