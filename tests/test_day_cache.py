import pandas as pd
import pytest

from tests.support import (
    EURO,
    day,
    make_device_id,
    to_epoch_seconds,
    rows_of,
    snapshot_mtimes,
)
from twoarm import cli
from twoarm.jobs.cache_import import import_day_caches
from twoarm.jobs.reporting import report_from_files
from twoarm.operators.cleaning import EXPOSURE_LOG, OUTCOME_LOG
from twoarm.settings import DayRange, ReportSettings
from twoarm.sources.day_cache import (
    find_cached_days,
    read_grouped_by_schema,
    with_schema_fingerprints,
)

DEVICE_1_KEY = -2733230575043377727
AUDIENCE = "50% é-a"
MARK_FIELDS = {"campaign_id": 1, "cost_eur": float("nan"), "event_type": "mark"}
STRING_FIELDS = {"ts": "2019-01-01T11:00:00+01:00", "user_id": make_device_id(2)}
FILES = {
    f"one/{AUDIENCE}/{EXPOSURE_LOG}/20190101": [
        STRING_FIELDS | MARK_FIELDS | {"ab_test_group": "control"}
    ],
    f"one/{AUDIENCE}/{EXPOSURE_LOG}/20190102": [
        {"ts": to_epoch_seconds(0), "user_id": DEVICE_1_KEY, "ab_test_group": True}
        | MARK_FIELDS
    ],
    f"one/{AUDIENCE}/{OUTCOME_LOG}/20190101-in-app": [
        {
            "ts": to_epoch_seconds(5),
            "user_id": DEVICE_1_KEY,
            "revenue_eur": EURO,
            "audience": "stray",
        }
    ]
    * 2,
    f"two/{AUDIENCE}/{OUTCOME_LOG}/20190101-in-app": [
        {
            "ts": "soon",
            "user_id": make_device_id(1),
            "revenue_eur": 4.0,
            "appsflyer_deduplicated": True,
        }
    ],
    f"two/{AUDIENCE}/{OUTCOME_LOG}/20190102-in-app": [],
    f"two/{AUDIENCE}/{OUTCOME_LOG}/20190101-a%2Fb": [],
    f"two/{AUDIENCE}/{OUTCOME_LOG}/notes": [STRING_FIELDS],
}


@pytest.fixture
def caches(tmp_path):
    """Write two caches with pandas, which stores an empty day as a file with no columns."""
    for name, rows in FILES.items():
        path = tmp_path / "caches" / f"{name}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pd.DataFrame(rows).to_parquet(path)
    return [str(tmp_path / "caches" / name) for name in ("one", "two", "absent")]


def test_mixed_schema_import_is_idempotent_and_report_needs_no_raw_files(
    spark, caches, tmp_path, caplog
):
    store_path = str(tmp_path / "store")
    mtimes_before = snapshot_mtimes(tmp_path)
    summary_rows = rows_of(
        import_day_caches(spark, caches, store_path).drop("least_user_key")
    )
    assert [row[0] for row in summary_rows] == [OUTCOME_LOG] * 3 + [EXPOSURE_LOG] * 2
    assert {row[1] for row in summary_rows} == {AUDIENCE}
    assert [row[2:] for row in summary_rows] == [
        (day(0), "a/b", 1, 0, 0, 0, None, None, 0, 0),
        (
            day(0),
            "in-app",
            2,
            2,
            3,
            1,
            to_epoch_seconds(5),
            to_epoch_seconds(5),
            1,
            2 * EURO + 4,
        ),
        (day(1), "in-app", 1, 0, 0, 0, None, None, 0, 0),
        (day(0), None, 1, 1, 1, 1, to_epoch_seconds(0), to_epoch_seconds(0), 0, 0),
        (day(1), None, 1, 0, 1, 1, to_epoch_seconds(0), to_epoch_seconds(0), 1, 0),
    ]
    assert "notes.parquet" in caplog.text and "No such cache" in caplog.text

    mtimes_after = snapshot_mtimes(tmp_path)
    cli.main(["adopt", *caches, "--store", store_path])
    assert (
        mtimes_before.items() < mtimes_after.items()
        and snapshot_mtimes(tmp_path) == mtimes_after
    )

    settings = ReportSettings("acme", [AUDIENCE], DayRange(day(0), day(1)), "in-app")
    report_df = report_from_files(
        spark, settings, f"{tmp_path}/none", store_path, f"{tmp_path}/export"
    )
    assert rows_of(report_df, "test_users", "control_users", "test_revenue") == [
        (1, 1, 2.0)
    ]
    assert "Missing file" not in caplog.text


def test_falls_back_to_spark_schema_inference_when_fingerprinting_fails(spark, caches):
    files_df = find_cached_days(spark, caches)
    unreadable_df = files_df.selectExpr("replace(uri, 'file:', 'unknown:') AS uri")
    assert with_schema_fingerprints(unreadable_df).dropna().isEmpty()

    fingerprints = dict(rows_of(with_schema_fingerprints(files_df), "uri", "layout"))
    assert len(fingerprints) == 6 and len({*fingerprints.values()} - {None}) == 5
    fingerprinted, inferred = (
        read_grouped_by_schema(spark, by_uri)
        for by_uri in (fingerprints, dict.fromkeys(fingerprints))
    )
    assert [uris for uris, _ in fingerprinted] == [uris for uris, _ in inferred]


def test_import_without_cache_files_returns_empty_summary(spark, tmp_path):
    for cache_dirs in ([], [str(tmp_path)]):
        assert import_day_caches(spark, cache_dirs, str(tmp_path / "store")).isEmpty()
