"""Streaming jobs for purchase deduplication and last-touch attribution to paid touches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import DataStreamWriter

from twoarm.frames import collect_small, is_small, named
from twoarm.functions.literals import is_in
from twoarm.functions.times import DAY, WEEK, period, utc_date
from twoarm.operators.cleaning import (
    IS_SPEND,
    PURCHASE,
    clean_exposures,
    clean_outcomes,
)
from twoarm.operators.dedup import GapRule
from twoarm.operators.skew import join_to_users, repeat_rows
from twoarm.operators.touches import with_last_touch
from twoarm.scratch import materialize
from twoarm.sources.batch_tables import AppendOnlyTable, KeyedTable
from twoarm.streaming.job import StreamingJob


class PurchaseDeduplicator(StreamingJob):
    """Deduplicate purchases using the gap rule, allowing late data to replace a retained row.

    The rule needs only a few minima and maxima per time slot, so it runs as a standard streaming
    aggregation. Exempt purchases are appended directly because later data cannot displace them.
    Purchases that are never compared add no aggregation state.
    """

    _SLOT = ("user_id", "revenue_micros", "slot")
    _SLOT_SCHEMA = """user_id string, revenue_micros bigint, slot bigint, ts bigint, kept bigint,
        dropped bigint"""
    _PURCHASE = ("user_id", "ts", "revenue_micros", "upstream_deduped")
    _PURCHASE_SCHEMA = (
        "user_id string, ts bigint, revenue_micros bigint, upstream_deduped boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        root_path: str,
        revenue_event: str = PURCHASE,
        rule: GapRule | None = None,
    ):
        super().__init__(spark, root_path)
        self.revenue_event = revenue_event
        self.rule = rule or GapRule()
        if DAY % self.rule.seconds:
            raise ValueError(
                "the gap must divide a day, so that no slot spans two days"
            )
        self._slots = KeyedTable(
            spark, f"{root_path}/slots", self._SLOT_SCHEMA, self._SLOT
        )
        self._exempt = AppendOnlyTable(
            spark, f"{root_path}/exempt", self._PURCHASE_SCHEMA
        )

    def writer(self, outcome_log: DataFrame) -> DataStreamWriter:
        purchases = clean_outcomes(outcome_log, self.revenue_event)
        slot_entries = self.rule.slot_entries(purchases, ["user_id"])
        slot_updates = (
            self.rule.judge_slots(
                slot_entries, ["user_id"], contested="count_if(NOT upstream_deduped)"
            )
            .filter("contested > 0")
            .selectExpr(
                *self._SLOT,
                "ts",
                "bigint(stays) AS kept",
                "contested - kept AS dropped",
            )
        )
        exempt_purchases = purchases.filter(self.rule.is_exempt).select(*self._PURCHASE)
        updates = slot_updates.unionByName(exempt_purchases, allowMissingColumns=True)
        return updates.writeStream.outputMode("update").foreachBatch(self._store)

    def kept_purchases(self) -> DataFrame:
        """Return one row per retained purchase, matching the output of ``drop_close_repeats``."""
        return self._counted().filter("kept > 0").select(*self._PURCHASE)

    def daily_totals(self) -> DataFrame:
        """Return the count and revenue of kept and dropped purchases by UTC event date."""
        return (
            self._counted()
            .groupBy(*named(event_day=utc_date("ts")))
            .agg(
                *named(
                    kept_rows="sum(kept)",
                    dropped_rows="sum(dropped)",
                    kept_micros="coalesce(sum(kept * revenue_micros), 0)",
                    dropped_micros="coalesce(sum(dropped * revenue_micros), 0)",
                )
            )
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a micro-batch commits its state, so materialize it once, even on replay.
        batch_df = materialize(batch_df)
        self._exempt.append(
            batch_id, batch_df.filter("slot IS NULL").select(*self._PURCHASE)
        )
        self._slots.merge(
            batch_id, batch_df.filter("slot IS NOT NULL").drop("upstream_deduped")
        )

    def _counted(self) -> DataFrame:
        exempt_counts = self._exempt.read().selectExpr(
            "*", "1L AS kept", "0L AS dropped"
        )
        slot_counts = self._slots.read().selectExpr(
            "* EXCEPT (slot)", "false AS upstream_deduped"
        )
        return exempt_counts.unionByName(slot_counts)


class TouchMatcher(StreamingJob):
    """Match each purchase to its latest paid touch within ``lookback_seconds``.

    Unmatched purchases are excluded from the output. A stream-stream join would produce every
    touch-purchase pair for a hot key. Instead, this job stores both streams aggregated by second
    and recomputes the as-of join for the periods affected by each micro-batch.
    """

    _PURCHASE = ("user_id", "ts", "revenue_micros")
    _PURCHASE_SCHEMA = "user_id string, ts bigint, revenue_micros bigint, copies bigint"

    def __init__(
        self,
        spark: SparkSession,
        root_path: str,
        revenue_event: str = PURCHASE,
        lookback_seconds: int = DAY,
    ):
        super().__init__(spark, root_path)
        self.revenue_event = revenue_event
        self.lookback_seconds = lookback_seconds
        self._feed = AppendOnlyTable(
            spark, f"{root_path}/feed", f"{self._PURCHASE_SCHEMA}, is_touch boolean"
        )
        self._matches = KeyedTable(
            spark,
            f"{root_path}/matches",
            f"{self._PURCHASE_SCHEMA}, touch_ts bigint",
            self._PURCHASE,
        )

    def writer(
        self, exposure_log: DataFrame, outcome_log: DataFrame
    ) -> DataStreamWriter:
        purchases = clean_outcomes(outcome_log, self.revenue_event)
        touches = clean_exposures(exposure_log).filter(IS_SPEND)
        events = purchases.selectExpr(*self._PURCHASE, "false AS is_touch").union(
            touches.selectExpr("user_id", "ts", "NULL", "true")
        )
        return events.writeStream.foreachBatch(self._match)

    def matches(self) -> DataFrame:
        """Return one row per matched purchase, with the ``touch_ts`` of its latest touch."""
        return repeat_rows(self._matches.read(), "copies")

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        event_counts = batch_df.groupBy(*self._PURCHASE, "is_touch").agg(
            *named(copies="count(*)")
        )
        new_events = self._feed.append(batch_id, event_counts)
        purchases = new_events.filter("NOT is_touch")
        touches = new_events.filter("is_touch")
        if self._feed.batches(before=batch_id):
            purchases, touches = self._affected_by(new_events)
        purchase_times = purchases.selectExpr("user_id", "ts").distinct()
        last_touches = with_last_touch(
            purchase_times, touches, self.lookback_seconds, "user_id"
        )
        self._matches.merge(
            batch_id, purchases.drop("is_touch").join(last_touches, ["user_id", "ts"])
        )

    def _affected_by(self, new_events: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all purchases whose match ``new_events`` may change, and their candidate touches."""
        period_seconds = self.lookback_seconds
        period_expr = period("ts", period_seconds)

        def read_affected_events(is_touch: bool, lookback_periods: int) -> DataFrame:
            period_range = f"sequence({period_expr} - {lookback_periods}, {period_expr} + int(is_touch))"
            user_periods = new_events.selectExpr(
                "user_id", f"explode({period_range}) AS period"
            )
            affected_keys = materialize(user_periods.distinct())
            first_week, last_week = (
                period(f"(period * {period_seconds} + {offset})", WEEK)
                for offset in (0, period_seconds - 1)
            )
            weeks = affected_keys.selectExpr(
                f"explode(sequence({first_week}, {last_week}))"
            ).distinct()
            events = (
                self._feed.read(
                    is_in("week", (week for (week,) in collect_small(weeks, "weeks")))
                )
                .filter(f"is_touch = {is_touch}")
                .selectExpr("*", f"{period_expr} AS period")
            )
            if is_small(affected_keys):
                return events.join(
                    broadcast(affected_keys), affected_keys.columns, "left_semi"
                )
            return join_to_users(
                events, affected_keys, "user_id", "left_semi", scope=["period"]
            )

        grouped_purchases = read_affected_events(
            is_touch=False, lookback_periods=0
        ).groupBy(*self._PURCHASE)
        return grouped_purchases.agg(
            *named(copies="sum(copies)")
        ), read_affected_events(is_touch=True, lookback_periods=1)
