import shutil
import uuid

import pytest

from tests.support import (
    day,
    make_device_id,
    mark,
    make_raw_exposures,
    rows_of,
    snapshot_mtimes,
)
from twoarm import cli
from twoarm.frames import create_local_df
from twoarm.jobs.erasure import erase_devices
from twoarm.jobs.ingestion import LogStore
from twoarm.operators.cleaning import EXPOSURE_LOG

AUDIENCES = ["", "007", "_a b/é=[1]%20'${x}'"]


@pytest.fixture
def names():
    return [f"{log}_{uuid.uuid4().hex}" for log in ("exposures", "purchases")]


def overwrite_days(store, campaigns_by_day):
    """Overwrite every audience's given day partitions with one mark of user n per campaign n."""
    marks = [
        mark(campaign, "test", 0, campaign, audience, file_day)
        for audience in AUDIENCES
        for file_day, campaigns in campaigns_by_day.items()
        for campaign in campaigns
    ]
    store.load(
        EXPOSURE_LOG,
        make_raw_exposures(store.spark, marks),
        AUDIENCES,
        [*map(day, campaigns_by_day)],
    )


def test_published_view_shows_only_current_partitions_after_each_change(
    spark, tmp_path, names
):
    def query_campaign_ids():
        view_df = spark.sql(f"SELECT * FROM {names[0]}")
        assert view_df.dtypes == store.exposures.read().dtypes
        assert rows_of(view_df) == rows_of(store.exposures.read())
        return [
            campaign
            for (campaign,) in rows_of(view_df.filter("audience = ''"), "campaign_id")
        ]

    store = LogStore(spark, str(tmp_path / "100% a store"))
    store.publish(*names)
    assert query_campaign_ids() == [] and spark.table(names[1]).isEmpty()
    overwrite_days(store, {0: [1], 1: [2, 2], 2: [3]})
    assert query_campaign_ids() == [1, 2, 2, 3]

    mtimes_before = snapshot_mtimes(tmp_path)
    overwrite_days(store, {1: [4], 2: [], 3: [5, 6]})
    assert query_campaign_ids() == [1, 4, 5, 6]
    assert mtimes_before.items() < snapshot_mtimes(tmp_path).items()
    erase_devices(
        store.root, create_local_df(spark, [[make_device_id(5)]], "user_id string")
    ).confirmed()
    assert query_campaign_ids() == [1, 4, 6]


def test_republishing_to_same_or_new_catalog_modifies_no_files(spark, tmp_path, names):
    store = LogStore(spark, str(tmp_path))
    for campaigns_by_day in ({0: [9]}, {0: [1], 1: [2]}, {1: [3]}):
        overwrite_days(store, campaigns_by_day)
    (superseded_dir,) = store.exposures.unused_folders()
    shutil.rmtree(superseded_dir)
    mtimes_before = snapshot_mtimes(tmp_path)
    for drop_from_catalog in (False, True, False):
        cli.main(["publish", *names, "--store", str(tmp_path)])
        assert rows_of(spark.table(names[0])) == rows_of(store.exposures.read())
        if drop_from_catalog:
            spark.sql(f"DROP VIEW {names[0]}")
            spark.sql(f"DROP TABLE {names[0]}_days")
    assert snapshot_mtimes(tmp_path) == mtimes_before

    # Corrupt another day's files to verify partition pruning: the query must not open them.
    for path in tmp_path.glob(f"*/*/*/file_day={day(0)}/*.parquet"):
        path.write_text("not Parquet")
    assert spark.table(names[0]).filter(f"file_day = '{day(1)}'").count() == len(
        AUDIENCES
    )


def test_rejects_conflicting_or_unsafe_table_names(spark, tmp_path, names):
    LogStore(spark, str(tmp_path / "one")).publish(*names)
    for invalid_names in (names, ["a; DROP TABLE b", "c"]):
        with pytest.raises(ValueError):
            LogStore(spark, str(tmp_path / "other")).publish(*invalid_names)
