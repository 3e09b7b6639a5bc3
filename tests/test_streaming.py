"""Streaming results must match the batch results regardless of arrival order or restarts."""

import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import COLUMNS
from tests.support import (
    DAY,
    EURO,
    assert_same_table,
    make_device_id,
    to_epoch_seconds,
    make_event,
    make_exposures,
    mark,
    make_purchases,
    rows_of,
    run_sql,
    snapshot_mtimes,
    touch,
)
from twoarm.jobs import user_ledger
from twoarm.jobs.user_ledger import UserLedger, merge_weeks, weekly_users
from twoarm.operators.cleaning import EXPOSURE_LOG, LOG_NAMES, OUTCOME_LOG
from twoarm.plans import loading_sql, streams_sql
from twoarm.sources.batch_tables import BatchDirectories, KeyedTable
from twoarm.sources.tables import TableReader
from twoarm.streaming.exposures import (
    ControlLeakDetector,
    EnrolmentRegistry,
    ExposureIngest,
    HourlySpendAggregator,
)
from twoarm.streaming.monitor import LiftMonitor
from twoarm.streaming.purchases import PurchaseDeduplicator, TouchMatcher

# Maps each job class to its input logs and the reference SQL for each of its outputs.
JOBS = {
    ExposureIngest: (
        [EXPOSURE_LOG],
        {
            "daily_summary": streams_sql.STREAM_INGEST_EXPOSURES,
            "exposures": loading_sql.LOAD_EXPOSURES,
        },
    ),
    EnrolmentRegistry: ([EXPOSURE_LOG], {"users": streams_sql.STREAM_ENROLMENT}),
    HourlySpendAggregator: ([EXPOSURE_LOG], {"hours": streams_sql.STREAM_HOURLY_SPEND}),
    ControlLeakDetector: ([EXPOSURE_LOG], {"alerts": streams_sql.STREAM_CONTROL_LEAKS}),
    PurchaseDeduplicator: (
        [OUTCOME_LOG],
        {
            "daily_totals": streams_sql.STREAM_DEDUP_OUTCOMES,
            "kept_purchases": loading_sql.DEDUP_OUTCOMES_GAP,
        },
    ),
    TouchMatcher: (LOG_NAMES, {"matches": streams_sql.STREAM_TOUCH_CONVERSIONS}),
    LiftMonitor: (LOG_NAMES, {"report": streams_sql.STREAM_LIFT_MONITOR}),
}


class StreamHarness:
    """Write log files to source directories and restart the streaming job for each run."""

    def __init__(self, spark, folder, job_class):
        self.spark = spark
        self.folder = folder
        self.job_class = job_class
        for name in LOG_NAMES:
            (folder / f"{name}.parquet").mkdir()

    def deliver(self, log_name, table):
        if isinstance(table, list):
            records = [dict(zip(COLUMNS[log_name], row)) for row in table]
            table = pa.Table.from_pylist(records, pa.schema(COLUMNS[log_name]))
        log_dir = self.folder / f"{log_name}.parquet"
        pq.write_table(table, log_dir / "_arriving")
        (log_dir / "_arriving").rename(
            log_dir / f"{len(list(log_dir.iterdir()))}.parquet"
        )

    def job(self):
        return self.job_class(self.spark, str(self.folder / "job"))

    def streams(self):
        log_names, _ = JOBS[self.job_class]
        return [
            TableReader(self.spark, str(self.folder)).stream(name) for name in log_names
        ]

    def run(self, exposures=None, events=None):
        for name, rows in zip(LOG_NAMES, (exposures, events)):
            if rows is not None:
                self.deliver(name, rows)
        return self.job().catch_up(*self.streams())


def split_into_random_thirds(path):
    table = pq.read_table(path)
    indices = random.Random(path.rsplit("/")[-1]).sample(range(len(table)), len(table))
    return [table.take(indices[start::3]) for start in range(3)]


@pytest.mark.parametrize("job_class", JOBS)
def test_stream_matches_batch_after_out_of_order_data_restarts_and_crash(
    strained_spark, awkward_dir, tmp_path, monkeypatch, job_class
):
    exposures, events = (
        split_into_random_thirds(f"{awkward_dir}/{name}.parquet") for name in LOG_NAMES
    )
    harness = StreamHarness(strained_spark, tmp_path, job_class)
    harness.run(exposures[0], events[0])

    original_save = BatchDirectories.save

    def crash_after_saving(*args):
        original_save(*args)
        raise RuntimeError("crashed before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(BatchDirectories, "save", crash_after_saving)
        harness.run(exposures[1], events[1])
    job = harness.run(exposures[2], events[2])

    for output_name, sql in JOBS[job_class][1].items():
        assert_same_table(
            getattr(job, output_name)().toArrow(), run_sql(awkward_dir, sql)
        )


def test_monitor_handles_early_purchases_late_marks_and_contaminated_users(
    spark, tmp_path
):
    def get_metrics(job):
        return rows_of(job.report(), "test_users", "test_conversions", "ad_spend")

    harness = StreamHarness(spark, tmp_path, LiftMonitor)
    assert (
        get_metrics(harness.run(events=[make_event(1, 50), make_event(1, 150)])) == []
    )

    marks = [mark(1, "test", 100), mark(2, "control"), mark(3, "test")]
    assert get_metrics(harness.run([*marks, touch(1, "test", 120, EURO)])) == [
        (2, 1, 1.0)
    ]
    assert get_metrics(harness.run([mark(1, "test", 10)])) == [(2, 2, 1.0)]
    assert get_metrics(harness.run([mark(1, "control", 500)])) == [(1, 0, 0.0)]
    assert get_metrics(harness.run([mark(1, "test", 5)], [make_event(1, 900)])) == [
        (1, 0, 0.0)
    ]


def test_late_arriving_earlier_purchase_replaces_retained_duplicate(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, PurchaseDeduplicator)
    assert rows_of(harness.run(events=[make_event(1, 70)]).kept_purchases(), "ts") == [
        (to_epoch_seconds(70),)
    ]
    assert rows_of(harness.run(events=[make_event(1, 10)]).kept_purchases(), "ts") == [
        (to_epoch_seconds(10),)
    ]


def test_purchases_exempt_from_deduplication_add_no_state(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, PurchaseDeduplicator)
    after_cutoff = [make_event(1, 700 * DAY + second) for second in range(50)]
    harness.deliver(
        OUTCOME_LOG, [*after_cutoff, make_event(1, 0, None), make_event(1, 0)]
    )
    query = harness.job().start(*harness.streams(), every="100 milliseconds")
    try:
        query.processAllAvailable()
        (state,) = query.recentProgress[0].stateOperators
    finally:
        query.stop()
    assert state.numRowsTotal == 2 and "rocksdbGetCount" in state.customMetrics
    assert harness.job().kept_purchases().count() == 52


def test_batch_with_single_hot_key_does_not_reprocess_other_users(
    spark, tmp_path, monkeypatch
):
    def make_logs(num_rows, user_expr, mark_ts):
        base_df = spark.range(num_rows).selectExpr(
            f"string({user_expr}) AS user_id", "1L AS revenue_micros"
        )
        mark_exprs = ("true AS is_test", "'mark' AS event_type", "0L AS cost_micros")
        return base_df.selectExpr(
            "*", f"{mark_ts}L AS ts", *mark_exprs
        ), base_df.selectExpr("*", "9L AS ts")

    ledger = UserLedger(spark, str(tmp_path))
    ledger.merge(0, *make_logs(5000, "id", mark_ts=10))
    ledger.merge(1, *make_logs(5000, "id", mark_ts=10))
    other_user_row_counts = []

    def spy_on(func, arg_index):
        def wrapper(*args, **kwargs):
            other_user_row_counts.append(
                args[arg_index].filter("user_id <> '7'").count()
            )
            return func(*args, **kwargs)

        return wrapper

    monkeypatch.setattr(KeyedTable, "_latest", spy_on(KeyedTable._latest, 1))
    monkeypatch.setattr(
        user_ledger, "aggregate_events", spy_on(user_ledger.aggregate_events, 1)
    )
    ledger.merge(2, *make_logs(300_000, "7", mark_ts=0))
    assert other_user_row_counts == [0, 0]
    assert rows_of(ledger.users().filter("conversions > 0"), "conversions") == [
        (300_002,)
    ]


def test_late_touch_creates_or_updates_match_for_existing_purchase(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, TouchMatcher)
    assert (
        harness.run([touch(1, "test", -1, 0)], [make_event(1, DAY)]).matches().isEmpty()
    )
    assert rows_of(harness.run([touch(1, "test", 0, 0)]).matches(), "touch_ts") == [
        (to_epoch_seconds(0),)
    ]

    job = harness.run(
        [touch(1, "test", 7, 0), touch(1, "test", DAY, 0)], [make_event(1, DAY)]
    )
    assert rows_of(job.matches(), "touch_ts") == [(to_epoch_seconds(7),)] * 2


def test_job_runs_with_processing_time_trigger(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, EnrolmentRegistry)
    query = harness.job().start(*harness.streams(), every="100 milliseconds")
    try:
        for arm, status in (("test", "test"), ("control", "both")):
            harness.deliver(EXPOSURE_LOG, [mark(1, arm)])
            query.processAllAvailable()
            assert rows_of(harness.job().users(), "status") == [(status,)]
    finally:
        query.stop()


def test_weekly_merge_upserts_deletes_resumes_and_is_idempotent(spark, tmp_path):
    week_1 = date(2018, 12, 31)
    week_2 = date(2019, 1, 7)
    week_3 = date(2019, 1, 14)
    marks = [
        *(mark(user, "test", 100) for user in (1, 2, 3)),
        mark(1, "test", 10, file_day=7),
        mark(2, "control", 200, file_day=7),
        mark(3, "test", 300, file_day=14),
        mark(4, "control", 0, file_day=14),
    ]
    logs = make_exposures(spark, marks), make_purchases(
        spark, [make_event(1, 50), make_event(4, 1, file_day=7)]
    )

    def merge(until):
        ledger = UserLedger(spark, str(tmp_path))
        weeks = merge_weeks(
            ledger, *(log.filter(f"file_day < DATE '{until}'") for log in logs)
        )
        columns = ("user_id", "conversions", "added_week", "changed_week")
        return weeks, rows_of(weekly_users(ledger), *columns)

    assert merge(until=week_2) == (
        [week_1],
        [(make_device_id(user), 0, week_1, week_1) for user in (1, 2, 3)],
    )
    expected = [
        (make_device_id(1), 1, week_1, week_2),
        (make_device_id(3), 0, week_1, week_1),
        (make_device_id(4), 1, week_3, week_3),
    ]
    assert merge(until=date.max) == ([week_2, week_3], expected)

    before = snapshot_mtimes(tmp_path)
    assert merge(until=date.max) == ([], expected)
    assert snapshot_mtimes(tmp_path) == before
