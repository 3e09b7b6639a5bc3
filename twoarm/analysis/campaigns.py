"""Cross-campaign comparisons. Campaign count is unbounded, so none are collected to the driver."""

from fractions import Fraction

from pyspark.sql import DataFrame

from twoarm.frames import broadcast_if_small, named
from twoarm.functions.money import micros_to_units, sum_micros
from twoarm.functions.times import WEEK
from twoarm.models.shrinkage import shrink_estimates
from twoarm.operators.cleaning import IS_SPEND
from twoarm.operators.components import connected_components
from twoarm.operators.conversions import conversion_rows
from twoarm.operators.ordering import Ordered, RunningAggregate
from twoarm.operators.overlaps import find_similar_pairs, overlaps
from twoarm.operators.report import build_campaign_report
from twoarm.operators.segments import get_campaign_members
from twoarm.operators.touches import with_last_touch
from twoarm.scratch import materialize


def shared_users(exposures: DataFrame) -> DataFrame:
    """Return the shared user count and Jaccard similarity of each overlapping campaign pair."""
    return overlaps(_campaign_members(exposures)).selectExpr(
        "item_a AS campaign_a",
        "item_b AS campaign_b",
        "users_a",
        "users_b",
        "shared AS shared_users",
        "shared / (users_a + users_b - shared) AS jaccard",
    )


def linked_clusters(
    exposures: DataFrame, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Cluster campaigns into connected components by user overlap, to be reported as one group.

    Two campaigns are linked if the Jaccard similarity of their users is at least ``min_jaccard``.
    """
    members = materialize(_campaign_members(exposures))
    edges = find_similar_pairs(members, min_jaccard).selectExpr("item_a", "item_b")
    components = connected_components(edges).selectExpr("node AS item", "component")
    campaigns = materialize(
        members.selectExpr("item")
        .distinct()
        .join(components, "item", "left")
        .selectExpr("item", "coalesce(component, item) AS cluster_id")
    )
    campaign_counts = campaigns.groupBy("cluster_id").agg(
        *named(cluster_campaigns="count(*)")
    )
    user_counts = (
        members.join(broadcast_if_small(campaigns), "item")
        .groupBy("cluster_id")
        .agg(*named(cluster_users="count(DISTINCT user_key)"))
    )
    return campaigns.join(
        campaign_counts.join(user_counts, "cluster_id"), "cluster_id"
    ).selectExpr(
        "item AS campaign_id", "cluster_id", "cluster_campaigns", "cluster_users"
    )


def adjust_p_values(report: DataFrame) -> DataFrame:
    """Apply Bonferroni, Holm and Benjamini-Hochberg corrections to a campaign report's p-values."""
    p_values = report.filter("p_value IS NOT NULL").selectExpr(
        "campaign_id", "p_value", "hypotheses"
    )
    return (
        Ordered.by(p_values, "p_value", "campaign_id")
        .with_running(place=RunningAggregate("sum", "1"))
        .with_running(
            holm=RunningAggregate("max", "(hypotheses - place + 1) * p_value"),
            fdr=RunningAggregate("min", "hypotheses * p_value / place", "onward"),
        )
        .rows.selectExpr(
            "campaign_id",
            "p_value",
            "least(hypotheses * p_value, 1D) AS bonferroni_p",
            "least(holm, 1D) AS holm_p",
            "least(fdr, 1D) AS fdr_q",
        )
    )


def shrink_lifts(report: DataFrame) -> DataFrame:
    """Shrink a campaign report's lifts towards the common lift; high-variance ones shrink most."""
    lifts = report.selectExpr(
        "campaign_id",
        "(test_converters + control_converters) / (test_users + control_users) AS pooled",
        "test_converters / test_users - control_converters / control_users AS estimate",
        "pooled * (1 - pooled) * (1 / test_users + 1 / control_users) AS variance",
    )
    return shrink_estimates(lifts.filter("variance > 0")).selectExpr(
        "campaign_id",
        "estimate AS raw_lift",
        "between_variance",
        "common AS common_lift",
        "shrunk AS shrunk_lift",
    )


def compare_last_touch_attribution(
    exposures: DataFrame, outcomes: DataFrame, lookback_seconds: int = WEEK
) -> DataFrame:
    """Compare last-touch attributed revenue with incremental revenue for each campaign.

    Each test-arm conversion is credited to at most one campaign, that of the latest paid touch.
    """
    exposure_columns = (
        "user_key",
        "ts",
        "is_test",
        "campaign_id",
        "cost_micros",
        "event_type",
    )
    exposures = materialize(exposures.select(*exposure_columns))
    outcomes = materialize(outcomes.select("user_key", "ts", "revenue_micros"))
    conversions = (
        conversion_rows(exposures, outcomes)
        .filter("is_test")
        .groupBy("user_key", "ts")
        .agg(*named(conversions="count(*)", revenue_micros="sum(revenue_micros)"))
    )
    touches = exposures.filter(f"{IS_SPEND} AND campaign_id IS NOT NULL")
    attributed_totals = (
        with_last_touch(conversions, touches, lookback_seconds, details=["campaign_id"])
        .groupBy("campaign_id")
        .agg(
            *named(conversions="sum(conversions)", micros=sum_micros("revenue_micros"))
        )
    )
    return (
        build_campaign_report(exposures, outcomes)
        .join(attributed_totals, "campaign_id", "left")
        .selectExpr(
            "campaign_id",
            "coalesce(conversions, 0) AS credited_conversions",
            f"{micros_to_units('coalesce(micros, 0)')} AS credited_revenue",
            "incremental_revenue",
            "try_divide(incremental_revenue, credited_revenue) AS incremental_share",
        )
    )


def _campaign_members(exposures: DataFrame) -> DataFrame:
    members = get_campaign_members(exposures).filter("campaign_id IS NOT NULL")
    return members.selectExpr("user_key", "campaign_id AS item")
