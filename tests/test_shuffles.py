"""Test the two ways reports reduce shuffling: Bloom filter prefiltering and bucketing by user."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from tests.support import (
    assert_same_rows,
    day,
    get_physical_plan,
    rows_of,
    snapshot_mtimes,
)
from twoarm.jobs.erasure import erase_devices
from twoarm.jobs.ingestion import LogStore
from twoarm.jobs.reporting import report_from_files
from twoarm.operators.cleaning import (
    EXPOSURE_LOG,
    OUTCOME_LOG,
    clean_exposures,
    clean_outcomes,
)
from twoarm.operators.prefilter import PREFILTER_SETTING, BloomFilter
from twoarm.operators.report import lift_report
from twoarm.operators.skew import HOT_ROWS_SETTING
from twoarm.scratch import materialize
from twoarm.settings import DayRange, ReportSettings
from twoarm.sources.user_buckets import BucketedCopy

SETTINGS = ReportSettings("acme", ["a"], DayRange(day(0), day(2)))


@pytest.fixture
def session(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.adaptive.enabled", "false")
    new_session.conf.set(HOT_ROWS_SETTING, "1000")
    return new_session


@pytest.fixture
def totals(monkeypatch):
    """Capture the arm totals DataFrames that reports compute, to inspect their executed plans."""
    captured_dfs = []

    def materialize_spy(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr("twoarm.operators.report.materialize", materialize_spy)
    return captured_dfs


def make_raw_logs(session, buyer_expr):
    """Return marks and touches for users 0 to 1,999, and 60,000 purchases.

    ``buyer_expr`` is the SQL expression for the user ID of each purchase.
    """

    def make_log(num_rows, user_expr, *columns):
        return session.range(num_rows).selectExpr(
            "timestamp_seconds(id) AS ts",
            f"lpad({user_expr}, 36, '0') AS user_id",
            "'a' AS audience",
            f"date_add('{day(0)}', int(id % 3)) AS file_day",
            *columns,
        )

    arm_expr = "if(id % 4 = 0 OR id = 2001, 'control', 'test') AS ab_test_group"
    event_type_expr = "if(id < 4000, 'mark', 'buying_conversion') AS event_type"
    exposures_df = make_log(
        6000,
        "id % 2000",
        arm_expr,
        "id % 7 AS campaign_id",
        "id AS cost_eur",
        event_type_expr,
    )
    return exposures_df, make_log(
        60_000, buyer_expr, "'purchase' AS partner_event", "id % 5 AS revenue_eur"
    )


def shuffled_rows(plan):
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = (plan.children().apply(index) for index in range(plan.children().size()))
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(shuffled_rows, children)
    )


@pytest.mark.parametrize("max_bytes, most_strangers", [(2**20, 0.02), (8192, 0.6)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, max_bytes, most_strangers
):
    bloom = BloomFilter.of(spark.range(0, 500_000, 10), "id", max_bytes)
    filtered_df = bloom.narrow(spark.range(500_000), "id")
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert true_positives == 50_000 and 0 < false_positives < most_strangers * 450_000
    assert 8 * bloom.words <= min(max_bytes, 2 * true_positives)


def test_prefilter_preserves_report_and_reduces_shuffle_when_most_buyers_are_unmarked(
    session, totals
):
    exposures_df, events_df = make_raw_logs(session, "id * 7 % 40000")
    logs = clean_exposures(exposures_df), clean_outcomes(events_df, "purchase")
    baseline_rows = rows_of(lift_report(*logs))
    session.conf.set(PREFILTER_SETTING, "0")
    assert rows_of(lift_report(*logs)) == baseline_rows

    shuffled_before, shuffled_after = (
        shuffled_rows(df._jdf.queryExecution().executedPlan()) for df in totals
    )
    assert shuffled_before - shuffled_after > 0.93 * events_df.count()


def test_repeated_reports_on_bucketed_tables_shuffle_neither_log(
    session, totals, tmp_path
):
    def run_report(settings, by_user):
        dirs = f"{tmp_path}/files", store.root, f"{tmp_path}/export"
        return rows_of(report_from_files(session, settings, *dirs, by_user=by_user))

    store = LogStore(session, f"{tmp_path}/store")
    exposures_df, events_df = make_raw_logs(session, "if(id % 3 = 0, 7, id % 4000)")
    store.load(EXPOSURE_LOG, exposures_df)
    store.load(OUTCOME_LOG, events_df)
    rows_per_file_df = store.by_user().outcomes.groupBy(input_file_name()).count()
    assert (
        max(row_count for _, row_count in rows_per_file_df.collect())
        < 0.25 * events_df.count()
    )
    mtimes_before = snapshot_mtimes(store.root)
    for table in session.catalog.listTables(pattern="*_by_user_*"):
        session.sql(f"DROP TABLE {table.name}")

    per_campaign_settings = replace(
        SETTINGS, days=DayRange(day(0), day(1)), per_campaign=True
    )
    for settings in (
        SETTINGS,
        per_campaign_settings,
        replace(SETTINGS, deduplication="gap"),
    ):
        assert_same_rows(
            run_report(settings, by_user=False), run_report(settings, by_user=True)
        )
        shuffle_match = re.search(
            r"Exchange hashpartitioning\(user_key", get_physical_plan(totals[-1])
        )
        assert bool(shuffle_match) == bool(settings.deduplication)
    assert snapshot_mtimes(store.root) == mtimes_before

    store.load(OUTCOME_LOG, events_df.limit(0), ["a"], [day(0)])
    assert store.by_user().outcomes.count() == 40_000


def get_bucket_folders(buckets):
    """Return the sorted names of the directories that a bucketed copy is read from."""
    files = buckets.exposures.inputFiles() + buckets.outcomes.inputFiles()
    return sorted({Path(file).parents[1].name for file in files})


def test_incremental_bucketing_writes_only_new_and_replaced_days(
    session, totals, tmp_path
):
    store = LogStore(session, f"{tmp_path}/store")
    exposures_df, events_df = make_raw_logs(session, "if(id % 4 = 0, 7, id % 4000)")
    store.load(EXPOSURE_LOG, exposures_df, days=[day(0), day(1)])
    store.load(OUTCOME_LOG, events_df, days=[day(0), day(1)])
    initial_buckets = store.by_user()
    mtimes_before = snapshot_mtimes(f"{store.root}/by_user")

    store.load(
        EXPOSURE_LOG, exposures_df.filter("campaign_id > 0"), days=[day(1), day(2)]
    )
    store.load(OUTCOME_LOG, events_df.filter("revenue_eur > 0"), days=[day(1), day(2)])
    _, increment_dir = get_bucket_folders(store.by_user())
    assert mtimes_before.items() <= snapshot_mtimes(f"{store.root}/by_user").items()
    assert (
        session.read.parquet(f"{store.root}/by_user/{increment_dir}/outcomes").count()
        == 32_000
    )
    assert initial_buckets.outcomes.count() == 40_000

    dirs = f"{tmp_path}/files", store.root, f"{tmp_path}/export"
    for settings in (SETTINGS, replace(SETTINGS, per_campaign=True)):
        reports = (
            report_from_files(session, settings, *dirs, by_user=by_user)
            for by_user in (False, True)
        )
        assert_same_rows(*map(rows_of, reports))
        assert not re.search(
            r"Exchange hashpartitioning\(user_key", get_physical_plan(totals[-1])
        )


def test_buckets_are_rebuilt_after_new_hot_key_too_many_increments_or_erasure(
    session, tmp_path
):
    store = LogStore(session, f"{tmp_path}/a store")
    bucketed_copy = BucketedCopy(
        store.root, store.exposures, store.outcomes, max_steps=2
    )

    def load_and_refresh(buyer_expr, file_day):
        store.load(
            OUTCOME_LOG, make_raw_logs(session, buyer_expr)[1], days=[day(file_day)]
        )
        return bucketed_copy.catch_up()

    uniform = load_and_refresh("id", 0)
    skewed = load_and_refresh("if(id % 2 = 0, 9, id)", 1)
    assert (
        not uniform.hot.parts
        and len(skewed.hot.parts) == len(get_bucket_folders(skewed)) == 1
    )
    assert [
        Path(directory).name for directory in bucketed_copy.unused_folders()
    ] == get_bucket_folders(uniform)
    assert [len(get_bucket_folders(load_and_refresh("id", 2))) for _ in range(2)] == [
        2,
        1,
    ]

    erasure = erase_devices(
        store.root, session.sql("SELECT lpad(3, 36, '0') AS user_id")
    )
    buckets = bucketed_copy.catch_up()
    assert buckets.outcomes.count() == 59_999
    assert len(erasure.folders_to_clear) == 3
    assert not {Path(directory).name for directory in erasure.folders_to_clear} & {
        *get_bucket_folders(buckets)
    }
