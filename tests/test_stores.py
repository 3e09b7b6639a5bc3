import logging

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    DAY,
    day,
    make_device_id,
    to_epoch_seconds,
    make_event,
    mark,
    get_physical_plan,
    make_raw_events,
    make_raw_exposures,
    rows_of,
    snapshot_mtimes,
    write_daily_file,
)
from twoarm import cli
from twoarm.frames import create_local_df
from twoarm.jobs.erasure import UnfinishedErasure, erase_devices
from twoarm.jobs.ingestion import LogStore
from twoarm.jobs.reconciliation import reconcile_outcomes
from twoarm.jobs.upgrade import to_compact_layout, upgrade_store
from twoarm.operators.cleaning import EXPOSURE_LOG, OUTCOME_LOG
from twoarm.settings import DayRange
from twoarm.sources.batch_tables import (
    BatchTable,
    AppendOnlyTable,
    KeyedTable,
    publish,
    read_published,
)
from twoarm.sources.daily_files import RawLogs
from twoarm.sources.deliveries import DeliveryArchive
from twoarm.streaming.files import FileIngest

DAYS = DayRange(day(0), day(2))
DEVICE_1_KEY = -2733230575043377727


class IngestionHarness:
    """Write raw files and ingest them into a store. Runs share only the on-disk state."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.files = folder / "files"
        self.root = folder / "store"

    def deliver(self, file_day, campaigns):
        lines = [
            f"2019-01-01T10:00:00Z,{make_device_id(1)},test,{id_},,mark"
            for id_ in campaigns
        ]
        header = "ts,user_id,ab_test_group,campaign_id,cost_eur,event_type"
        return write_daily_file(
            self.files, "a", EXPOSURE_LOG, file_day, [header, *lines]
        )

    def store(self, **options):
        return LogStore(self.spark, str(self.root), **options)

    def run(self, refresh=False, **options):
        logs = RawLogs(self.spark, str(self.files))
        ingested_df = self.store(**options).ingest_days(
            logs, ["a"], DAYS, DAYS, refresh
        )
        return [file_day for (file_day,) in rows_of(ingested_df, "file_day")]

    def campaigns(self):
        return [
            campaign
            for (campaign,) in rows_of(self.store().exposures.read(), "campaign_id")
        ]


@pytest.fixture
def ingestion(spark, tmp_path):
    return IngestionHarness(spark, tmp_path)


def test_incremental_run_ingests_only_new_days_even_if_old_files_changed(ingestion):
    ingestion.deliver(0, [1])
    ingestion.deliver(1, [])
    assert ingestion.run() == [day(0), day(1)]
    before = snapshot_mtimes(ingestion.root)

    ingestion.deliver(1, [9])
    ingestion.deliver(2, [3])
    assert ingestion.run() == [day(2)]
    assert ingestion.campaigns() == [1, 3]
    after = snapshot_mtimes(ingestion.root)
    assert before.items() <= after.items()

    assert ingestion.run() == []
    assert snapshot_mtimes(ingestion.root) == after


def test_day_is_reported_missing_only_if_neither_delivered_nor_stored(
    ingestion, caplog
):
    expired_file = ingestion.deliver(0, [1])
    ingestion.run()
    expired_file.unlink()
    ingestion.deliver(2, [3])

    caplog.clear()
    ingestion.run()
    assert ingestion.campaigns() == [1, 3]
    assert [message for message in caplog.messages if EXPOSURE_LOG in message] == [
        "Missing file, skipped: a/marks_and_spend/20190102.csv.gz"
    ]


def test_refresh_overwrites_redelivered_days_even_with_empty_files(ingestion):
    for file_day in range(3):
        ingestion.deliver(file_day, [file_day, file_day])
    ingestion.run()

    ingestion.deliver(1, [7])
    assert ingestion.run(refresh=True) == [day(1)]
    ingestion.deliver(2, [])
    assert ingestion.run(refresh=True) == [day(2)]
    assert ingestion.run(refresh=True) == []

    assert ingestion.campaigns() == [0, 0, 7]
    assert ingestion.store().exposures.read(days=[day(2)]).isEmpty()
    row_counts = rows_of(ingestion.store().inventory(), "file_day", "stored_rows")
    assert row_counts == [(day(0), 2), (day(1), 1), (day(2), 0)]


def fail_before_ledger_write(patch, load_number):
    """Interrupt the given load after its rows are written but before its ledger is."""
    original_write = DataFrameWriter.parquet

    def failing_write(writer, path):
        if f"/ledger/load={load_number:09d}" in path:
            raise KeyboardInterrupt
        original_write(writer, path)

    patch.setattr(DataFrameWriter, "parquet", failing_write)


def test_interrupted_run_keeps_committed_loads(ingestion, monkeypatch):
    for file_day in range(3):
        ingestion.deliver(file_day, [file_day])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_before_ledger_write(patch, 2)
        ingestion.run(files_per_load=1)
    assert ingestion.campaigns() == [0]
    assert ingestion.run() == [day(1), day(2)]
    assert ingestion.campaigns() == [0, 1, 2]


def test_resume_does_not_collect_250k_stored_days_to_driver(
    spark, tmp_path, monkeypatch
):
    files_df = spark.range(250_003).selectExpr(
        "id AS file_id",
        "string(id % 700) AS audience",
        f"'{EXPOSURE_LOG}' AS log_name",
        "date_from_unix_date(int(id DIV 700)) AS file_day",
        "timestamp_seconds(0) AS delivered_at",
        "'ts,user_id,ab_test_group' AS header_text",
    )
    line_expr = f"'2019-01-01T10:00,{make_device_id(1)},test' AS line_text"
    archive = DeliveryArchive(
        files_df, files_df.selectExpr("file_id AS line_id", "file_id", line_expr)
    )
    store = LogStore(spark, str(tmp_path))
    store.exposures.write(
        store.exposures.read(), archive.latest().filter("version.number >= 3")
    )

    collected = []
    original_collect = type(files_df).collect

    def collect_spy(df):
        collected.append(rows := original_collect(df))
        return rows

    monkeypatch.setattr(type(files_df), "collect", collect_spy)
    assert store.ingest_deliveries(archive, refresh=True).count() == 3
    assert (store.days().count(), store.exposures.read().count()) == (250_003, 3)
    assert max(map(len, collected)) <= 3


def test_many_superseded_days_are_filtered_with_anti_join(ingestion, monkeypatch):
    monkeypatch.setattr("twoarm.sources.day_store.ROWS_PER_WAVE", 0)
    for campaign, days in ((1, (0, 1)), (2, (1,))):
        marks = [mark(1, "test", campaign=campaign, file_day=n) for n in days]
        ingestion.store().load(EXPOSURE_LOG, make_raw_exposures(ingestion.spark, marks))
    assert "LeftAnti" in get_physical_plan(ingestion.store().exposures.read())
    assert ingestion.campaigns() == [1, 2]


def test_stream_ingests_new_files_and_new_part_files_of_stored_days(
    ingestion, tmp_path
):
    def catch_up():
        logs = RawLogs(ingestion.spark, str(ingestion.files))
        FileIngest(logs, ingestion.store(), str(tmp_path)).catch_up(logs.arrivals())
        return ingestion.campaigns()

    parts_dir = ingestion.deliver(0, [1]).with_name("20190102.csv.gz")
    parts_dir.mkdir()
    ingestion.deliver(9, [2]).rename(parts_dir / "first.gz")
    assert catch_up() == [1, 2]
    ingestion.deliver(9, [3]).rename(parts_dir / "second.gz")
    assert catch_up() == [1, 2, 3]
    before = snapshot_mtimes(ingestion.root)
    assert catch_up() == [1, 2, 3] and snapshot_mtimes(ingestion.root) == before


def test_validation_counts_are_computed_in_same_pass_as_write(spark, tmp_path, caplog):
    rows = [mark(1, "test")] * 2 + [
        mark(1, "x"),
        mark("id", "test"),
        mark(1, "test", None),
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = make_raw_exposures(spark, rows)
    store = LogStore(spark, str(tmp_path))
    with caplog.at_level(logging.INFO, "twoarm"):
        store.load(EXPOSURE_LOG, raw_df.mapInArrow(count_rows, raw_df.schema))
    assert rows_read.value == len(rows)
    assert store.counts[EXPOSURE_LOG] == {
        "valid": 2,
        "bad_arm": 1,
        "bad_user_id": 1,
        "no_time": 1,
    }
    assert "2 valid, 1 bad_arm, 1 bad_user_id, 1 no_time" in caplog.text

    for rejected_rows in ([], [make_event("id", 0)]):
        store.load(OUTCOME_LOG, make_raw_events(spark, rejected_rows))
    assert +store.counts[OUTCOME_LOG] == {"bad_user_id": 1}


def test_uncommitted_day_is_not_treated_as_stored(ingestion, monkeypatch):
    ingestion.deliver(0, [1])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_before_ledger_write(patch, 1)
        ingestion.run()
    assert list(ingestion.root.rglob("*.parquet"))
    assert ingestion.campaigns() == []
    assert ingestion.store().exposures.unused_folders() == []

    assert ingestion.run() == [day(0)]
    assert ingestion.campaigns() == [1]
    assert len(ingestion.store().exposures.unused_folders()) == 1


def test_reload_overwrites_only_target_partition_and_reads_prune_partitions(
    spark, tmp_path
):
    def make_log(campaign):
        partitions = [("a", 0), ("a", 1), ("b", 0)]
        return make_raw_exposures(
            spark, [mark(1, "test", 0, campaign, *key) for key in partitions]
        )

    store = LogStore(spark, str(tmp_path))
    store.load(EXPOSURE_LOG, make_log(campaign=1))
    reloaded_df = store.load(EXPOSURE_LOG, make_log(campaign=2), ["a"], [day(0)])

    assert rows_of(reloaded_df, "audience", "file_day", "campaign_id") == [
        ("a", day(0), 2)
    ]
    assert rows_of(store.exposures.read(), "audience", "file_day", "campaign_id") == [
        ("a", day(0), 2),
        ("a", day(1), 1),
        ("b", day(0), 1),
    ]
    # Corrupt the other partitions to verify that they are never read.
    for path in tmp_path.glob("*/*/audience=a/*/*.parquet"):
        path.write_text("not Parquet")
    assert rows_of(store.exposures.read(["b"]), "campaign_id") == [(1,)]


def test_outcomes_are_stored_per_revenue_event(spark, tmp_path):
    raw_df = make_raw_events(
        spark, [make_event(1, 0, 5), make_event(1, 0, 7, name="sub/scribe")]
    )
    stores = [
        LogStore(spark, str(tmp_path), name) for name in ("purchase", "sub/scribe")
    ]
    for store in stores:
        store.load(OUTCOME_LOG, raw_df)
    amounts = [rows_of(store.outcomes.read(), "revenue_micros") for store in stores]
    assert amounts == [[(5,)], [(7,)]]


def test_all_stored_layouts_upgrade_to_same_rows(spark, tmp_path):
    timestamp = "2019-01-01 10:00:00.9"
    layouts = {
        "ts string, user_id string, ab_test_group string": (
            timestamp,
            make_device_id(1),
            "test",
        ),
        "ts int, user_hash bigint, ab_test_group boolean": (
            to_epoch_seconds(0),
            DEVICE_1_KEY,
            True,
        ),
        "ts int, user_id bigint, ab_test_group boolean": (
            to_epoch_seconds(0),
            DEVICE_1_KEY,
            True,
        ),
    }
    common_schema = "campaign_id int, cost_eur double, event_type string, audience string, file_day date"
    common_values = (3, 5.0, "mark", "a", day(0), "stray")
    tables = [
        create_local_df(
            spark,
            [row + common_values],
            f"{layout_schema}, {common_schema}, stray string",
        )
        for layout_schema, row in layouts.items()
    ]
    upgraded_df = upgrade_store(tables, str(tmp_path))

    assert (
        rows_of(upgraded_df)
        == [("a", day(0), to_epoch_seconds(0), DEVICE_1_KEY, True, 3, 5, "mark")] * 3
    )
    assert rows_of(upgrade_store([upgraded_df], str(tmp_path))) == rows_of(upgraded_df)
    with pytest.raises(ValueError, match="unknown layout"):
        to_compact_layout(upgraded_df.drop("ts"))


def test_stored_outcomes_upgrade_with_or_without_dedup_flag(spark, tmp_path):
    schema = (
        "ts int, user_id string, revenue_eur double, audience string, file_day date"
    )
    unflagged_df = create_local_df(
        spark,
        [(to_epoch_seconds(0), make_device_id(1), float("nan"), "a", day(0))],
        schema,
    )
    flagged_df = unflagged_df.selectExpr("*", "true AS appsflyer_deduplicated")
    assert rows_of(
        upgrade_store([unflagged_df, flagged_df], str(tmp_path), OUTCOME_LOG)
    ) == [
        ("a", day(0), "purchase", to_epoch_seconds(0), DEVICE_1_KEY, None, flag)
        for flag in (False, True)
    ]


@pytest.fixture
def store_to_erase(spark, tmp_path):
    """Return a store with exposures for devices 1 and 2 on day 0, 1 on day 1, and 2 on day 2."""
    store = LogStore(spark, str(tmp_path), "sub/scribe")
    marks = [
        mark(user, "test", file_day=n)
        for user, n in ((1, 0), (1, 0), (2, 0), (1, 1), (2, 2))
    ]
    for _ in range(2):
        store.load(EXPOSURE_LOG, make_raw_exposures(spark, marks))
    store.load(
        OUTCOME_LOG,
        make_raw_events(spark, [make_event(n, 0, 5, "sub/scribe") for n in (1, 2)]),
    )
    return store


def erase_device_1(spark, root):
    ids = [[make_device_id(1)], [make_device_id(1)], ["unknown"], [None]]
    return erase_devices(str(root), create_local_df(spark, ids, "id string"), "id")


def files_with_device_1(root):
    columns_by_file = {
        path: pq.ParquetFile(path).read().to_pydict()
        for path in root.rglob("*.parquet")
    }
    return [
        f
        for f, columns in columns_by_file.items()
        if any(DEVICE_1_KEY in c for c in columns.values())
    ]


def test_erasure_removes_device_from_all_files_and_skips_unaffected_days(
    spark, store_to_erase, tmp_path
):
    untouched = {
        f: t
        for f, t in snapshot_mtimes(tmp_path).items()
        if f"file_day={day(2)}" in f.parts
    }
    erasure = erase_device_1(spark, tmp_path)

    assert rows_of(erasure.days) == [
        (OUTCOME_LOG, "a", day(0), 1, 1, 1, 5),
        (EXPOSURE_LOG, "a", day(0), 2, 1, 1, 0),
        (EXPOSURE_LOG, "a", day(1), 1, 1, 0, 0),
        (EXPOSURE_LOG, "a", day(2), 0, 0, 1, 0),
    ]
    assert not files_with_device_1(tmp_path) and not erasure.folders_to_clear
    assert ("a", day(1)) in rows_of(
        store_to_erase.exposures.days(), "audience", "file_day"
    )
    after = snapshot_mtimes(tmp_path)
    assert untouched and untouched.items() <= after.items()
    assert erase_device_1(spark, tmp_path).days.filter("erased_rows > 0").isEmpty()
    assert snapshot_mtimes(tmp_path) == after


def test_erasure_reports_files_from_earlier_runs_without_deleting_them(
    spark, store_to_erase, tmp_path, monkeypatch
):
    monkeypatch.setattr("twoarm.sources.day_store._own_loads", set())
    folders = sorted({str(path.parent) for path in files_with_device_1(tmp_path)})
    before = snapshot_mtimes(tmp_path)

    with pytest.raises(UnfinishedErasure) as exc_info:
        erase_device_1(spark, tmp_path).confirmed()
    assert exc_info.value.folders == folders
    assert before.items() <= snapshot_mtimes(tmp_path).items()
    assert (
        rows_of(store_to_erase.exposures.read(), "user_id")
        == [(make_device_id(2),)] * 2
    )


def test_erasure_covers_filtered_days_and_fails_while_bucketed_copy_remains(
    spark, tmp_path, capsys
):
    root = tmp_path / "store"
    ids_path = str(tmp_path / "ids")
    store = LogStore(spark, str(root), keep={EXPOSURE_LOG: "campaign_id = 1"})
    store.load(
        EXPOSURE_LOG, make_raw_exposures(spark, [mark(1, "test"), mark(2, "test")])
    )
    store.by_user(buckets=1)
    create_local_df(spark, [[make_device_id(1)]], "user_id string").write.parquet(
        ids_path
    )

    with pytest.raises(SystemExit, match="1"):
        cli.main(["erase", ids_path, "--store", str(root)])
    (bucketed_dir,) = root.glob("by_user/*")
    assert capsys.readouterr().out.splitlines()[-1] == str(bucketed_dir)
    assert all(bucketed_dir in file.parents for file in files_with_device_1(root))
    assert (
        store.exposures.read().count()
        == store.by_user(buckets=1).exposures.count()
        == 1
    )


def test_reconciliation_matches_duplicates_one_to_one_and_stores_unmatched_rows(
    spark, tmp_path
):
    schema = (
        "ts int, user_id string, revenue_eur bigint, audience string, file_day date"
    )
    stored_rows = [(5, 0), (None, 0), (7, 1), (7, 1), (7, 1), (9, 2)]
    stored_df = create_local_df(
        spark,
        [
            (to_epoch_seconds(0), make_device_id(1), r, "a", day(n))
            for r, n in stored_rows
        ],
        schema,
    )
    source_rows = [
        make_event(1, 0.5, r, file_day=n)
        for r, n in [(5, 0), (None, 0), (7, 1), (1, 1)]
    ]
    summary_df = reconcile_outcomes(
        to_compact_layout(stored_df, OUTCOME_LOG),
        make_raw_events(spark, source_rows),
        str(tmp_path),
    )
    assert [row[3:] for row in rows_of(summary_df)] == [
        ("current", 2, 2, 0, 0, 0),
        ("stale", 3, 2, 1, 2, -13),
        ("no_source", 1, 0, 0, 1, -9),
    ]
    unmatched_rows = rows_of(
        read_published(spark, str(tmp_path)), "side", "revenue_micros"
    )
    assert unmatched_rows == [("source", 1), ("stored", 7), ("stored", 7)]


def test_append_only_table_is_idempotent_and_prunes_week_partitions(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "ts bigint")
    for batch_id in range(6):
        before = snapshot_mtimes(tmp_path)
        for ts in (batch_id * 4 * DAY, -1):
            stored_df = table.append(
                batch_id, create_local_df(spark, [[ts]], "ts bigint")
            )
        assert rows_of(stored_df) == [(batch_id * 4 * DAY,)]
        assert before.items() < snapshot_mtimes(tmp_path).items()

    assert spark.read.parquet(str(tmp_path)).count() == 6
    assert (table.read().count(), table.read(before=3).count()) == (6, 3)
    # Corrupt the week 0 partitions to verify that they are never read.
    for path in tmp_path.glob("*/week=0/*.parquet"):
        path.write_text("not Parquet")
    assert rows_of(table.read("week = 1")) == [(8 * DAY,), (12 * DAY,)]


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    def make_df(*values):
        return create_local_df(spark, ([value] for value in values), "n int")

    table = BatchTable(spark, str(tmp_path), "n int")
    table.append(0, make_df(1, 1))
    assert rows_of(table.append(0, make_df(9))) == [(1,), (1,)]
    with pytest.raises(Exception, match="stopped"):
        table.append(
            1,
            make_df(2, 3)
            .repartition(2)
            .filter("assert_true(n = 2, 'stopped') IS NULL"),
        )
    assert table.last_number() == 0

    table.append(1, make_df(2, 3))
    assert rows_of(table.read()) == [(1,), (1,), (2,), (3,)]
    assert rows_of(table.read(before=1)) == [(1,), (1,)]


def test_keyed_table_upserts_and_deletes_across_compactions(spark, tmp_path):
    schema = "key string, n int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], rewrite_every=2)
    batches = [
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2), ("b", -1)],
        [(None, 3)],
        [],
        [("c", 5)],
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        for rows in (changes, [("a", 99)]):
            table.merge(batch_id, create_local_df(spark, rows, schema), deleted="n < 0")
        expected |= dict(changes)
        assert dict(table.read().collect()) == {
            key: n for key, n in expected.items() if n >= 0
        }
        assert dict(table.changes(batch_id).select("key", "n").collect()) == dict(
            changes
        )

    assert table.read().count() == 3
    assert len(table.batches()) == 1
    oldest_folders = sorted(map(str, tmp_path.iterdir()))[:2]
    assert table.unused_folders() == oldest_folders


def test_publish_replaces_table_without_deleting_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    previous_df = publish(spark.range(3), str(tmp_path))
    publish(spark.range(1), str(tmp_path))
    assert (previous_df.count(), read_published(spark, str(tmp_path)).count()) == (3, 1)
