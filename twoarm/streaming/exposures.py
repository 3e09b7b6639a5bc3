"""Streaming jobs that consume only the exposure log."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from twoarm.frames import named
from twoarm.functions.times import HOUR
from twoarm.jobs.user_ledger import UserLedger
from twoarm.operators.cleaning import (
    ARM_NAME,
    EXPOSURE_LOG,
    EXPOSURE_SCHEMA,
    IS_MARK,
    IS_SPEND,
    IS_TOUCH,
    clean_exposures,
    with_validation_result,
)
from twoarm.operators.enrolment import summarize_users
from twoarm.sources.batch_tables import BatchTable, DailyBatchTable, KeyedTable
from twoarm.sources.tables import SCHEMAS
from twoarm.streaming.job import StreamingJob


class ExposureIngest(StreamingJob):
    """Cleans incoming exposures, stores them by audience and day, and quarantines invalid rows."""

    def writer(self, exposure_log: DataFrame) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._cleaned.append(batch_id, clean_exposures(batch_df))
            validated = with_validation_result(batch_df, EXPOSURE_LOG)
            self._rejected.append(batch_id, validated.filter("verdict <> 'valid'"))

        return exposure_log.writeStream.foreachBatch(write_batch)

    def exposures(self) -> DataFrame:
        """Return the cleaned rows, stored exactly once per arrival (source duplicates are kept)."""
        return self._cleaned.read()

    def rejected(self) -> DataFrame:
        """Return the raw rows that failed validation, with the rejection reason in ``verdict``."""
        return self._rejected.read()

    def daily_summary(self) -> DataFrame:
        """Summarize stored and rejected rows per audience and file day."""
        stored = self.exposures().selectExpr(
            "audience", "file_day", "user_id", "cost_micros"
        )
        return (
            stored.union(
                self.rejected().selectExpr("audience", "file_day", "NULL", "NULL")
            )
            .groupBy("audience", "file_day")
            .agg(
                *named(
                    stored_rows="count(user_id)",
                    rejected_rows="count_if(user_id IS NULL)",
                    users="count(DISTINCT user_id)",
                    cost_micros="coalesce(sum(cost_micros), 0)",
                )
            )
        )

    @cached_property
    def _cleaned(self) -> DailyBatchTable:
        return DailyBatchTable(self.spark, f"{self.root}/exposures", EXPOSURE_SCHEMA)

    @cached_property
    def _rejected(self) -> BatchTable:
        schema = f"{SCHEMAS[EXPOSURE_LOG]}, verdict string"
        return BatchTable(self.spark, f"{self.root}/rejected", schema)


class EnrolmentRegistry(StreamingJob):
    """Tracks each marked user's first mark and arm. ``status`` is ``both`` if the arms conflict."""

    def writer(self, exposure_log: DataFrame) -> DataStreamWriter:
        marks = clean_exposures(exposure_log).filter(IS_MARK)
        users = summarize_users(marks, "user_id", marks="count(*)").selectExpr(
            "user_id",
            f"if(contaminated, 'both', {ARM_NAME}) AS status",
            "mark_ts",
            "marks",
        )
        return self._table.follow(users)

    def users(self) -> DataFrame:
        """Return the enrolled users as of the latest batch."""
        return self._table.read()

    @cached_property
    def _table(self) -> KeyedTable:
        schema = "user_id string, status string, mark_ts bigint, marks bigint"
        return KeyedTable(self.spark, f"{self.root}/register", schema, ["user_id"])


class HourlySpendAggregator(StreamingJob):
    """Aggregates test-arm spend by campaign and UTC hour. Late rows update their event hour."""

    def writer(self, exposure_log: DataFrame) -> DataStreamWriter:
        hourly_spend = (
            clean_exposures(exposure_log)
            .filter(IS_SPEND)
            .groupBy("campaign_id", *named(hour_ts=f"ts - pmod(ts, {HOUR})"))
            .agg(
                *named(touches="count(*)", spend_micros="coalesce(sum(cost_micros), 0)")
            )
        )
        return self._table.follow(hourly_spend)

    def hours(self) -> DataFrame:
        """Return touch counts and spend per campaign and hour, as of the latest batch."""
        return self._table.read()

    @cached_property
    def _table(self) -> KeyedTable:
        schema = (
            "campaign_id bigint, hour_ts bigint, touches bigint, spend_micros bigint"
        )
        return KeyedTable(
            self.spark, f"{self.root}/hours", schema, ["campaign_id", "hour_ts"]
        )


class ControlLeakDetector(StreamingJob):
    """Records an alert for each user who receives paid touches after being marked as control.

    These leaks reduce the measured lift. Detection reuses the ``UserLedger`` conversion logic,
    passing it only control marks, with paid touches in place of purchases.
    """

    def writer(self, exposure_log: DataFrame) -> DataStreamWriter:
        is_control_mark = f"{IS_MARK} AND NOT is_test"

        def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
            touches = batch_df.filter(IS_TOUCH).selectExpr(
                "*", "cost_micros AS revenue_micros"
            )
            ledger = UserLedger(batch_df.sparkSession, f"{self.root}/ledger")
            ledger.merge(batch_id, batch_df.filter(is_control_mark), touches)
            changed_users = ledger.users_written_in(batch_id).filter(
                f"changed_in = {batch_id}"
            )
            leaked_users = changed_users.filter("conversions > 0")
            alerts = leaked_users.selectExpr(
                "user_id",
                "mark_ts AS control_ts",
                "first_conversion_ts AS first_leak_ts",
                "conversions AS leaks",
                "revenue_micros AS cost_micros",
            )
            self._table.merge(batch_id, alerts)

        filtered = clean_exposures(exposure_log).filter(
            f"{is_control_mark} OR {IS_TOUCH}"
        )
        events = filtered.selectExpr(
            "user_id", "ts", "is_test", "event_type", "cost_micros"
        )
        return events.writeStream.foreachBatch(upsert_alerts)

    def alerts(self) -> DataFrame:
        """Return the first leak time, touch count and total cost for each affected user."""
        return self._table.read()

    @cached_property
    def _table(self) -> KeyedTable:
        schema = """user_id string, control_ts bigint, first_leak_ts bigint, leaks bigint,
            cost_micros bigint"""
        return KeyedTable(self.spark, f"{self.root}/alerts", schema, ["user_id"])
