"""Incrementally update the overall lift report from the exposure and outcome streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from twoarm.frames import sum_columns
from twoarm.jobs.user_ledger import UserLedger
from twoarm.operators.cleaning import (
    IS_MARK,
    IS_SPEND,
    PURCHASE,
    clean_exposures,
    clean_outcomes,
)
from twoarm.operators.metrics import (
    HAS_BOTH_ARMS,
    METRICS_SCHEMA,
    TOTAL_COLUMNS,
    TOTALS_SCHEMA,
    compute_arm_totals,
    compute_lift_metrics,
)
from twoarm.sources.batch_tables import BatchTable
from twoarm.streaming.job import StreamingJob


class LiftMonitor(StreamingJob):
    """Merges each micro-batch into a ``UserLedger`` and applies the deltas to the stored report.

    Events may be out of order: a purchase may arrive before its user's mark, and a late mark may
    change the first mark time. A mark in the other arm retracts the user, along with their
    conversions and spend.
    """

    def __init__(self, spark: SparkSession, root: str, revenue_event: str = PURCHASE):
        super().__init__(spark, root)
        self.revenue_event = revenue_event
        self._ledger = UserLedger(spark, f"{root}/ledger")
        self._totals = BatchTable(spark, f"{root}/totals", TOTALS_SCHEMA)
        self._report = BatchTable(spark, f"{root}/report", METRICS_SCHEMA)

    def writer(
        self, exposure_log: DataFrame, outcome_log: DataFrame
    ) -> DataStreamWriter:
        exposures = (
            clean_exposures(exposure_log)
            .filter(f"{IS_MARK} OR {IS_SPEND}")
            .selectExpr("user_id", "ts", "is_test", "event_type", "cost_micros")
        )
        outcomes = clean_outcomes(outcome_log, self.revenue_event)
        events = exposures.unionByName(
            outcomes.selectExpr("user_id", "ts", "revenue_micros"),
            allowMissingColumns=True,
        )
        return events.writeStream.foreachBatch(self._refresh)

    def report(self) -> DataFrame:
        """Return the latest report: one row of 27 metrics, or no rows if either arm is empty."""
        return self._report.read()

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ledger.merge(batch_id, batch_df, batch_df.filter("event_type IS NULL"))
        added = compute_arm_totals(self._ledger.users_written_in(batch_id))
        retracted = compute_arm_totals(self._ledger.users_replaced_in(batch_id))
        totals_with_deltas = (
            self._totals.read(before=batch_id)
            .unionByName(added)
            .unionByName(
                retracted.selectExpr(*(f"-{name} AS {name}" for name in TOTAL_COLUMNS))
            )
        )
        self._totals.replace(
            batch_id, totals_with_deltas.agg(*sum_columns(*TOTAL_COLUMNS))
        )
        self._report.replace(
            batch_id, compute_lift_metrics(self._totals.read().filter(HAS_BOTH_ARMS))
        )
