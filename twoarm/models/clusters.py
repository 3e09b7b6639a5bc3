"""Cluster users by pre-enrolment behaviour and measure the lift in each cluster."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from twoarm.frames import collect_small, named
from twoarm.models.conversion import BROWSING_EVENTS
from twoarm.operators.cleaning import ARM_NAME, PURCHASE, is_event
from twoarm.operators.conversions import (
    AFTER_MARK,
    aggregate_events,
    in_days_before_mark,
)
from twoarm.operators.enrolment import get_enrolled_users
from twoarm.operators.metrics import split_aggs_by_arm
from twoarm.scratch import materialize

_CONVERGENCE_TOLERANCE = 0.005


def cluster_users_by_behaviour(
    exposures: DataFrame,
    events: DataFrame,
    revenue_event: str = PURCHASE,
    num_clusters: int = 5,
) -> DataFrame:
    """Assign every enrolled user a ``cluster_id`` and that cluster's conversion rate lift.

    The features are log counts of browsing and purchase events in the two weeks before enrolment.
    The clustering uses neither arm nor outcome, so it does not bias the lifts.
    """
    features = {
        f"axis_{index}": f"log1p(count_if({in_days_before_mark()} AND {is_event(event)}))"
        for index, event in enumerate((*BROWSING_EVENTS, revenue_event))
    }
    converted = f"int(count_if({AFTER_MARK} AND {is_event(revenue_event)}) > 0)"
    enrolled = get_enrolled_users(exposures, "user_id")
    aggs = features | {"converted": converted}
    users = materialize(aggregate_events(enrolled, events, aggs, "user_id"))

    event_count = f"rint({' + '.join(f'expm1({col})' for col in features)})"
    cluster_expr = k_means(
        users, list(features), start=f"int(least({event_count}, {num_clusters - 1}))"
    )
    clustered = users.selectExpr("*", f"{cluster_expr} AS cluster_id")

    conversion_rates = clustered.groupBy("cluster_id").agg(
        *named(**split_aggs_by_arm(share="avg(converted)"))
    )
    lifts = conversion_rates.selectExpr(
        "cluster_id", "test_share - control_share AS cluster_lift"
    )
    # Safe to broadcast: there are at most ``num_clusters`` rows.
    return clustered.join(broadcast(lifts), "cluster_id").selectExpr(
        "user_id", f"{ARM_NAME} AS arm", "cluster_id", "cluster_lift"
    )


def k_means(
    df: DataFrame, feature_cols: Sequence[str], start: str, max_passes: int = 1000
) -> str:
    """Run Lloyd's algorithm from the assignment ``start`` and return the final assignment as SQL.

    Duplicate points are first merged into weighted points. Initializing from a given assignment
    instead of random centroids makes the result deterministic and never worse than that assignment.
    Raises ArithmeticError if the clusters do not converge within ``max_passes``.
    """
    points = materialize(df.groupBy(*feature_cols).agg(*named(weight="count(*)")))
    centroid_expr = f"array({', '.join(f'sum({col} * weight) / sum(weight)' for col in feature_cols)})"
    aggs = named(
        centre=centroid_expr, size="sum(weight)", joined="sum(if(stayed, 0, weight))"
    )
    previous, current = "NULL", start
    for _ in range(max_passes):
        assigned = points.select(
            "*", *named(cluster=current, stayed=f"cluster <=> {previous}")
        )
        clusters = collect_small(assigned.groupBy("cluster").agg(*aggs), "clusters")
        if not clusters:
            return current
        # Reassigned points are those not nearest to their own centroid in the previous assignment.
        if sum(c.joined for c in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            c.size for c in clusters
        ):
            return previous
        previous = current
        current = _nearest_centroid_expr(
            {c.cluster: c.centre for c in clusters}, feature_cols
        )
    raise ArithmeticError(f"the clusters did not settle in {max_passes} passes")


def _nearest_centroid_expr(
    centroids: Mapping[int, Sequence[float]], feature_cols: Sequence[str]
) -> str:
    def squared_distance(centroid: Sequence[float]) -> str:
        # Round to ten significant digits so that summation order does not change results on reruns.
        squares = (
            f"pow({col} - {value:.9e}, 2)"
            for col, value in zip(feature_cols, centroid, strict=True)
        )
        return " + ".join(squares)

    candidates = (
        f"struct({squared_distance(centroid)} AS distance, {cluster_id} AS id)"
        for cluster_id, centroid in centroids.items()
    )
    return f"array_min(array({', '.join(candidates)})).id"
