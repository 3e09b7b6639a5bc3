"""Compute enrolment and conversions for the total, named campaign groups and single campaigns.

First marks are computed per segment, and purchases are not tied to a campaign. A purchase can
therefore count in several segments, so segments do not sum to the total.

The logs are joined once, regardless of the number of segments. Exposures are aggregated by user and
campaign, conversions are attributed to those rows, and only then are they exploded into segments.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from twoarm.frames import broadcast_if_small, is_small, create_local_df, named
from twoarm.functions.money import sum_micros
from twoarm.operators.cleaning import IS_MARK
from twoarm.operators.conversions import with_conversions
from twoarm.operators.enrolment import (
    MERGE_SUMMARY_AGGS,
    EXPOSURE_SUMMARY_AGGS,
    FIRST_MARK_IS_TEST,
    MARK_TS,
    summarize_users,
)
from twoarm.operators.metrics import compute_arm_totals, sum_by_arm
from twoarm.operators.skew import HotKeys

GROUP_SCHEMA = "group_name string, campaign_id bigint, group_place int"
SEGMENT_KINDS = ("total", "group", "campaign")

_SEGMENT_KEYS = ("segment_kind", "group_name", "campaign_id")
_SEGMENT_NAME = """CASE segment_kind WHEN 'total' THEN 'total' WHEN 'group' THEN group_name
                                     ELSE concat('c_', campaign_id) END"""


def group_entries(
    groups: Mapping[str, Sequence[int]],
) -> list[tuple[str, int | None, int]]:
    """Flatten groups into ``GROUP_SCHEMA`` rows; an empty group gets one row with a null ID."""
    indexed_groups = enumerate(groups.items(), 1)
    return [
        (name, id_, index)
        for index, (name, ids) in indexed_groups
        for id_ in list(ids) or [None]
    ]


@dataclass(frozen=True)
class Segments:
    """The segments to report in addition to the total.

    Attributes:
        groups: ``GROUP_SCHEMA`` rows, plus any scope columns. Groups may overlap, and a row
            with a null ID declares a group without adding a campaign. ``group_place`` sets the
            sort order of groups in a sheet; without that column they are sorted by name.
        per_campaign: Whether every campaign is a segment, or a SQL predicate on the scope columns.
    """

    groups: DataFrame | None = None
    per_campaign: bool | str = False

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        groups: Mapping[str, Sequence[int]] | DataFrame,
        per_campaign: bool = False,
    ) -> "Segments":
        """Build from a mapping of group names to campaign IDs, or a DataFrame of group entries."""
        if isinstance(groups, DataFrame):
            return cls(groups, per_campaign)
        entries = (
            create_local_df(spark, group_entries(groups), GROUP_SCHEMA)
            if groups
            else None
        )
        return cls(entries, per_campaign)

    @property
    def only_total(self) -> bool:
        return self.groups is None and not self.per_campaign

    def with_places(self, report: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Add the ``group_place`` sort key to a report, if defined; null for non-group rows."""
        if self.groups is None or "group_place" not in self.groups.columns:
            return report
        segment_keys = named(segment_kind="'group'", segment="group_name")
        positions = self.groups.groupBy(*scope, *segment_keys).agg(
            *named(group_place="min(group_place)")
        )
        joined = report.join(
            broadcast_if_small(positions), positions.columns[:-1], "left"
        )
        return joined.select(*report.columns, "group_place")

    def expand(self, df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Explode each row into one row per segment that contains its ``campaign_id``.

        A segment is identified by ``segment_kind``, ``group_name`` and ``campaign_id``. The last
        two are populated only for group and campaign segments, respectively.
        """
        campaign_segment = _segment_struct("campaign", campaign="campaign_id")
        segment_arrays = [
            f"array({_segment_struct('total')})",
            f"if({self.per_campaign}, array({campaign_segment}), array())",
        ]
        if self.groups is not None:
            groups_by_campaign = self.groups.groupBy(*scope, "campaign_id").agg(
                *named(
                    in_groups=f"collect_set({_segment_struct('group', name='group_name')})"
                )
            )
            # Each array grows with its campaign's group count, so check the unaggregated size.
            if is_small(self.groups):
                groups_by_campaign = broadcast(groups_by_campaign)
            df = df.join(groups_by_campaign, [*scope, "campaign_id"], "left")
            segment_arrays.append("coalesce(in_groups, array())")
        explode_expr = f"inline(concat({', '.join(segment_arrays)}))"
        return df.selectExpr("* EXCEPT (campaign_id)", explode_expr).drop("in_groups")


def get_campaign_members(exposures: DataFrame, user_col: str = "user_key") -> DataFrame:
    """Return one row per enrolled user and campaign that marked them, including null campaigns."""
    return (
        _summarize_by_campaign(exposures.filter(IS_MARK), [user_col])
        .selectExpr(
            "*", f"{_in_both_arms(f'OVER (PARTITION BY {user_col})')} AS contaminated"
        )
        .filter("NOT contaminated")
        .select(
            user_col, "campaign_id", *named(is_test=FIRST_MARK_IS_TEST, mark_ts=MARK_TS)
        )
    )


def get_segment_members(
    exposures: DataFrame, segments: Segments, user_col: str = "user_key"
) -> DataFrame:
    """Return one row per segment and enrolled user, with their arm and first mark in it."""
    return (
        segments.expand(get_campaign_members(exposures, user_col))
        .groupBy(user_col, "is_test", *_SEGMENT_KEYS)
        .agg(*named(mark_ts="min(mark_ts)"))
        .selectExpr(
            "segment_kind",
            f"{_SEGMENT_NAME} AS segment",
            user_col,
            "is_test",
            "mark_ts",
        )
        .filter("segment IS NOT NULL")
    )


def compute_segment_totals(
    exposures: DataFrame,
    outcomes: DataFrame,
    segments: Segments,
    remove_contaminated: bool | str = True,
    scope: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute arm totals for every segment, including those with an empty arm or no rows.

    Rows without a campaign form a campaign whose ``segment`` is null. The total segment also
    counts all users (``seen_users``) and those dropped for being in both arms (``removed_users``).
    """
    hot_keys = hot_keys or HotKeys.find(outcomes, "user_key")
    if segments.only_total:
        partials = _summarize_total_by_user(exposures, outcomes, scope, hot_keys)
    else:
        partials = _summarize_segments_by_user(
            exposures, outcomes, segments, scope, hot_keys
        )
    users = (
        _merge_partial_summaries(partials, scope, hot_keys)
        if hot_keys.parts
        else _as_single_user_counts(partials)
    )
    user_counts = users.selectExpr(
        *scope,
        *_SEGMENT_KEYS,
        "users",
        "conversions",
        "revenue_micros",
        f"contaminated AND ({remove_contaminated}) AS removed",
        "if(removed, NULL, is_test) AS is_test",
        "if(removed, 0, spend_micros) AS spend_micros",
    ).filter("NOT removed OR segment_kind = 'total'")
    if segments.groups is not None:
        declared_groups = segments.groups.selectExpr(
            *scope, "'group' AS segment_kind", "group_name"
        )
        user_counts = user_counts.unionByName(declared_groups, allowMissingColumns=True)
    totals = compute_arm_totals(
        user_counts,
        [*scope, *_SEGMENT_KEYS],
        **sum_by_arm(users="users", converters="if(conversions > 0, users, 0)"),
        seen_users="sum(users)",
        removed_users="sum(if(removed, users, 0))",
    )
    return totals.selectExpr("* EXCEPT (group_name)", f"{_SEGMENT_NAME} AS segment")


def _summarize_total_by_user(
    exposures: DataFrame, outcomes: DataFrame, scope: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Summarize exposures and conversions in the total by user, and by salt for hot users."""
    summaries = hot_keys.replicate(
        summarize_users(exposures, scope=hot_keys.with_stored_part(scope))
    )
    no_salting = HotKeys("user_key", {})
    attributed = with_conversions(
        summaries,
        hot_keys.scatter(outcomes),
        scope=hot_keys.with_part(scope),
        hot=no_salting,
    )
    return attributed.selectExpr(
        "* EXCEPT (spend_micros, is_test)",
        f"if({hot_keys.is_first_part()}, spend_micros, 0) AS spend_micros",
        f"inline(array({_segment_struct('total')}))",
    )


def _summarize_segments_by_user(
    exposures: DataFrame,
    outcomes: DataFrame,
    segments: Segments,
    scope: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Summarize exposures and conversions by segment and user, and by salt for hot users."""
    return (
        segments.expand(
            _summarize_with_conversions(exposures, outcomes, scope, hot_keys), scope
        )
        .groupBy(
            *hot_keys.with_part([*scope, "user_key"]), "contaminated", *_SEGMENT_KEYS
        )
        .agg(
            *named(
                **MERGE_SUMMARY_AGGS,
                conversions=f"min_by(conversions, {MARK_TS})",
                revenue_micros=f"min_by(revenue_micros, {MARK_TS})",
            )
        )
    )


def _as_single_user_counts(users: DataFrame) -> DataFrame:
    return users.select("*", *named(is_test=FIRST_MARK_IS_TEST, users="1"))


def _merge_partial_summaries(
    partials: DataFrame, scope: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Aggregate each segment into ``users`` counts, keeping converters and non-converters apart.

    An unsalted user's rows are in one partition and can be aggregated map-side. Only hot users'
    partial summaries must be merged to determine whether they converted, so the shuffle is small.
    """
    is_salted = hot_keys.is_hot()
    return partials.groupBy(
        *scope,
        "contaminated",
        *_SEGMENT_KEYS,
        *named(
            is_test=FIRST_MARK_IS_TEST,
            split_user=f"if({is_salted}, user_key, NULL)",
            converted=f"if({is_salted}, NULL, conversions > 0)",
        ),
    ).agg(
        *named(
            users=f"count_if({hot_keys.is_first_part()})",
            conversions="sum(conversions)",
            revenue_micros=sum_micros("revenue_micros"),
            spend_micros=sum_micros("spend_micros"),
        )
    )


def _summarize_with_conversions(
    exposures: DataFrame, outcomes: DataFrame, scope: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Summarize exposures by user and campaign, with the conversions after the first mark.

    A join would fan out to every campaign-purchase pair for a user. Instead, both are unioned and
    sorted by descending timestamp, so a running sum gives each mark its subsequent purchases. Hot
    users get one window partition per salt, and their spend and conversions are additive across
    salts. ``contaminated`` is evaluated over the user's marks in all campaigns.
    """
    user_keys = [*scope, "user_key"]
    input_keys = hot_keys.with_stored_part(user_keys)
    summaries = _summarize_by_campaign(exposures, input_keys).selectExpr(
        "*", f"{MARK_TS} AS ts"
    )
    purchases = outcomes.selectExpr(
        *input_keys, "ts", "revenue_micros", "true AS is_outcome"
    )
    timeline = hot_keys.replicate(summaries).unionByName(
        hot_keys.scatter(purchases), allowMissingColumns=True
    )
    window_spec = f"PARTITION BY {', '.join(hot_keys.with_part(user_keys))} ORDER BY ts DESC, is_outcome"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    full_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return timeline.selectExpr(
        *hot_keys.with_part(user_keys),
        "campaign_id",
        "first_test_ts",
        "first_control_ts",
        "is_outcome",
        f"if({hot_keys.is_first_part()}, spend_micros, 0) AS spend_micros",
        f"count(is_outcome) {running_window} AS conversions",
        f"sum(revenue_micros) {running_window} AS revenue_micros",
        f"{_in_both_arms(full_window)} AS contaminated",
    ).filter("is_outcome IS NULL")


def _summarize_by_campaign(exposures: DataFrame, user_keys: Sequence[str]) -> DataFrame:
    return exposures.groupBy(*user_keys, "campaign_id").agg(
        *named(**EXPOSURE_SUMMARY_AGGS)
    )


def _in_both_arms(window: str) -> str:
    return f"count(first_test_ts) {window} > 0 AND count(first_control_ts) {window} > 0"


def _segment_struct(kind: str, name: str = "NULL", campaign: str = "NULL") -> str:
    return f"""named_struct('segment_kind', '{kind}', 'group_name', string({name}),
                            'campaign_id', bigint({campaign}))"""
