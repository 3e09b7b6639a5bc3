"""Deduplicate revenue events that the tracking partner sent more than once.

Events have no id, so duplicates are identified by user and amount. Events that the partner
flagged as already deduplicated and events with a null amount are always kept. When timestamps
tie, a flagged event is ordered first.

Both strategies use aggregations rather than windows, so hot keys and large runs of identical rows
are combined before the shuffle and never sorted in one task. They return the ``keys`` that identify
a user, ``ts``, ``revenue_micros`` and ``upstream_deduped``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from twoarm.frames import named
from twoarm.functions.times import period

# The tracking partner deduplicates events upstream from this time onwards.
PARTNER_DEDUP_START = datetime(2020, 9, 17, tzinfo=UTC)

_FIRST_TS_AGGREGATES = {
    "ts": "min(ts) FILTER (WHERE NOT upstream_deduped)",
    "first_flagged_ts": "min(ts) FILTER (WHERE upstream_deduped)",
}
_BEFORE_FIRST_FLAGGED = "ts IS NOT NULL AND (first_flagged_ts <= ts) IS NOT TRUE"


@dataclass(frozen=True)
class GapRule:
    """An event is a duplicate if the previous match, kept or not, is at most ``seconds`` earlier.

    Events are bucketed into time slots of that length. Within a slot, only the first event can be
    far enough from its predecessor, so it is compared with the last event of the previous slot.
    """

    seconds: int = 60
    cutoff: datetime | None = PARTNER_DEDUP_START

    def __post_init__(self) -> None:
        if self.seconds < 1:
            raise ValueError("the gap must be at least one second")
        if self.cutoff is not None and self.cutoff.tzinfo is None:
            raise ValueError("the cutoff needs a time zone")

    @property
    def is_compared(self) -> str:
        """Predicate for events that can be a duplicate or cause another event to be one."""
        before_cutoff = (
            f" AND ts < {int(self.cutoff.timestamp())}" if self.cutoff else ""
        )
        return f"(revenue_micros IS NOT NULL{before_cutoff})"

    @property
    def is_exempt(self) -> str:
        """Predicate for events that are kept regardless of earlier events."""
        return f"(upstream_deduped OR NOT {self.is_compared})"

    def slot_entries(self, outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Emit each compared event twice: in its own slot, and as a predecessor in the next."""
        slot = period("ts", self.seconds)
        return outcomes.filter(self.is_compared).selectExpr(
            *keys,
            "revenue_micros",
            f"""stack(2, {slot}, ts, upstream_deduped, NULL, {slot} + 1, NULL, NULL, ts)
                AS (slot, ts, upstream_deduped, previous_ts)""",
        )

    def judge_slots(
        self, entries: DataFrame, keys: Sequence[str], **extra_aggs: str
    ) -> DataFrame:
        """Return each slot's first unflagged ``ts``, with ``stays`` true if that event is kept."""
        within_gap = f"ts - previous_ts <= {self.seconds}"
        is_retained = f"{_BEFORE_FIRST_FLAGGED} AND ({within_gap}) IS NOT TRUE"
        return (
            entries.groupBy(*keys, "revenue_micros", "slot")
            .agg(
                *named(
                    **_FIRST_TS_AGGREGATES, previous_ts="max(previous_ts)", **extra_aggs
                )
            )
            .selectExpr("*", f"{is_retained} AS stays")
        )


def drop_close_repeats(
    outcomes: DataFrame,
    keys: Sequence[str] = ("user_key",),
    rule: GapRule | None = None,
) -> DataFrame:
    """Drop events that follow a matching event within the rule's gap (one minute by default)."""
    rule = rule or GapRule()
    first_events = rule.judge_slots(rule.slot_entries(outcomes, keys), keys).filter(
        "stays"
    )
    return _union_retained_rows(outcomes.filter(rule.is_exempt), first_events, keys)


def collapse_repeats(
    outcomes: DataFrame, keys: Sequence[str] = ("user_key",)
) -> DataFrame:
    """Keep only the first event per user and amount, regardless of the time between events.

    This also drops genuine repeat purchases; it exists to reproduce results computed that way.
    """
    first_events = (
        outcomes.filter("revenue_micros IS NOT NULL")
        .groupBy(*keys, "revenue_micros")
        .agg(*named(**_FIRST_TS_AGGREGATES))
        .filter(_BEFORE_FIRST_FLAGGED)
    )
    return _union_retained_rows(
        outcomes.filter("upstream_deduped OR revenue_micros IS NULL"),
        first_events,
        keys,
    )


DEDUP_STRATEGIES = {"gap": drop_close_repeats, "collapse": collapse_repeats}


def _union_retained_rows(
    exempt: DataFrame, first_events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return exempt.selectExpr(*keys, "ts", "revenue_micros", "upstream_deduped").union(
        first_events.selectExpr(
            *keys, "ts", "revenue_micros", "false AS upstream_deduped"
        )
    )
