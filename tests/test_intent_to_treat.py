from datetime import date

import pytest

from tests.support import (
    EURO,
    HOUR,
    collect_by_key,
    day,
    make_device_id,
    make_event,
    mark,
    make_raw_events,
    make_raw_exposures,
    rows_of,
    touch,
)
from twoarm.analysis.assignment_checks import score_uniformity
from twoarm.analysis.intent_to_treat import OPTED_OUT_ID, lift_by_setting
from twoarm.frames import create_local_df
from twoarm.operators.assignment import assign_arms, resolve_salt
from twoarm.sources.tables import SCHEMAS

MIDNIGHT = 14 * HOUR


def make_members(spark, ids):
    return create_local_df(
        spark, [(make_device_id(id_), "a") for id_ in ids], SCHEMAS["audience_members"]
    )


def test_lift_uses_hash_assigned_arms_and_rows_within_setting_period(strained_spark):
    spark = strained_spark
    assignments = rows_of(
        assign_arms(make_members(spark, range(10)), 0.5, salt=7), "arm", "user_id"
    )
    (_, control_user), (_, test_user) = assignments[0], assignments[-1]
    test_count = sum(arm == "test" for arm, _ in assignments)
    settings = [
        (1, "a", day(0), 0.5, None, 7),
        (2, "a", day(0), 0.5, None, 7),
        (3, "a", day(1), 0.5, None, 7),
        (4, "a", day(2), None, None, 7),
        (5, "a", day(9), 0.0, None, 7),
    ]
    exposures = [
        mark(test_user, "control"),
        touch(test_user, None, 0, EURO),
        touch(control_user, "test", 0, EURO),
    ]
    purchases = [
        *[make_event(test_user, MIDNIGHT - 0.5, 3 * EURO)] * 2,
        make_event(control_user, 0, None),
        make_event(control_user, MIDNIGHT),
        make_event(test_user, 0, audience="b"),
        *(make_event(excluded_id, 0) for excluded_id in (99, OPTED_OUT_ID, "short")),
    ]
    lift_df = lift_by_setting(
        make_members(spark, [*range(10), 0, OPTED_OUT_ID, "short", None]),
        create_local_df(spark, settings, SCHEMAS["audience_settings"]),
        make_raw_exposures(spark, exposures),
        make_raw_events(spark, purchases),
    )

    rows_by_setting = collect_by_key(lift_df, "setting_id")
    assert {id_: row[3:9] for id_, row in rows_by_setting.items()} == {
        1: (day(0), test_count, 10 - test_count, 0, 0, 0),
        2: (day(1), test_count, 10 - test_count, 2, 1, 1),
        3: (day(9), test_count, 10 - test_count, 0, 1, 0),
    }
    assert rows_by_setting[2].iroas == pytest.approx(6)


def test_salt_beyond_bigint_range_is_reported_as_twos_complement(spark):
    future_date = date(2300, 1, 1)
    settings_df = create_local_df(
        spark, [(1, "a", day(0), 0.5, future_date, None)], SCHEMAS["audience_settings"]
    )
    (row,) = score_uniformity(make_members(spark, [1]), settings_df).collect()
    assert row.salt == resolve_salt(future_date) - 2**64
    assert (
        row.mean_score
        == assign_arms(make_members(spark, [1]), 0.5, future_date).first().score
    )


def test_max_gap_is_independent_of_salt_batch_size(spark):
    rows = [
        (setting_id, "a", day(0), 0.5, None, setting_id % 3) for setting_id in range(4)
    ]
    settings_df = create_local_df(spark, rows, SCHEMAS["audience_settings"])
    members_df = make_members(spark, range(50))
    single_pass_df, multi_pass_df = (
        score_uniformity(members_df, settings_df, batch_size) for batch_size in (3, 2)
    )
    assert rows_of(multi_pass_df, "salt") == [(0,), (1,), (2,)]
    assert rows_of(multi_pass_df, "salt", "max_gap") == rows_of(
        single_pass_df, "salt", "max_gap"
    )
    assert score_uniformity(members_df, settings_df.limit(0)).isEmpty()
