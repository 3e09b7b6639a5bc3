import hashlib
import logging
from datetime import date

import pytest
import xxhash
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import make_device_id, rows_of
from twoarm.frames import create_local_df
from twoarm.operators.assignment import assign_arms, assign_by_setting, resolve_salt
from twoarm.sources.tables import SCHEMAS

REASSIGNMENT_DATE = date(2020, 10, 25)


def reference_score(user_id, salt):
    hash_input = hashlib.sha1(user_id.encode()).digest() + salt.to_bytes(8, "little")
    return xxhash.xxh32_intdigest(hash_input, seed=6530) / 0xFFFFFFFF


def make_devices(spark, ids):
    return create_local_df(
        spark, ([make_device_id(id_)] for id_ in ids), "user_id string"
    )


def test_known_scores_and_arms(spark):
    assert rows_of(
        assign_arms(make_devices(spark, [1, 2, None]), 0.2, REASSIGNMENT_DATE)
    ) == [
        (None, None, None),
        (make_device_id(1), 717314122 / 4294967295, "control"),
        (make_device_id(2), 936319132 / 4294967295, "test"),
    ]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=30), st.integers(0, 2**64 - 1))
@example([""], 2**63)
@example([make_device_id(1)], 2**64 - 1)
def test_scores_match_reference_hash_libraries(spark, ids, salt):
    assigned_df = assign_arms(make_devices(spark, ids).repartition(2), 0.5, salt=salt)
    assert rows_of(assigned_df, "user_id", "score") == sorted(
        (i, reference_score(i, salt)) for i in ids
    )


def test_score_equal_to_control_share_is_assigned_to_control(spark):
    score = reference_score(make_device_id(1), 42)
    assert (
        assign_arms(make_devices(spark, [1]), score, salt=42).first().arm == "control"
    )
    assert (
        assign_arms(make_devices(spark, [1]), score - 1e-15, salt=42).first().arm
        == "test"
    )


def test_increasing_control_share_keeps_existing_control_users(spark):
    devices_df = make_devices(spark, range(500))
    small_control, large_control = (
        set(
            rows_of(
                assign_arms(devices_df, share, REASSIGNMENT_DATE).filter(
                    "arm = 'control'"
                ),
                "user_id",
            )
        )
        for share in (0.2, 0.3)
    )
    assert small_control < large_control


def test_reshuffle_date_resolves_to_midnight_in_epoch_nanoseconds():
    assert resolve_salt(REASSIGNMENT_DATE) == 1603584000000000000
    assert resolve_salt(salt=0) == 0


@pytest.mark.parametrize(
    "share, reshuffle_date, salt",
    [
        (0.2, None, None),
        (0.2, REASSIGNMENT_DATE, 1),
        (0.2, None, -1),
        (0.2, None, 2**64),
        (0.2, date(1969, 12, 31), None),
        (20, REASSIGNMENT_DATE, None),
        (-0.1, REASSIGNMENT_DATE, None),
        (float("nan"), REASSIGNMENT_DATE, None),
    ],
)
def test_rejects_invalid_arguments(spark, share, reshuffle_date, salt):
    with pytest.raises(ValueError):
        assign_arms(make_devices(spark, [1]), share, reshuffle_date, salt)


def test_invalid_settings_are_logged_and_skipped(spark, caplog):
    beyond_signed_range = date(2400, 1, 1)
    rows = [
        (1, "a", REASSIGNMENT_DATE, 0.2, beyond_signed_range, None),
        (2, "a", REASSIGNMENT_DATE, 0.2, REASSIGNMENT_DATE, 7),
        (3, "a", REASSIGNMENT_DATE, 0.2, None, None),
        (4, "a", REASSIGNMENT_DATE, None, None, 7),
        (5, "a", REASSIGNMENT_DATE, 20.0, None, 7),
        (6, "a", REASSIGNMENT_DATE, 0.2, date(2600, 1, 1), None),
    ]
    members_df = create_local_df(
        spark, [(make_device_id(1), "a")] * 2, SCHEMAS["audience_members"]
    )
    settings_df = create_local_df(spark, rows, SCHEMAS["audience_settings"])
    with caplog.at_level(logging.WARNING, "twoarm"):
        assigned_df = assign_by_setting(members_df, settings_df)

    score = reference_score(make_device_id(1), resolve_salt(beyond_signed_range))
    assert rows_of(assigned_df, "setting_id", "score") == [(1, score)]
    assert sorted(caplog.messages) == [
        "Refused setting 2 of 'a': both a reshuffle date and a salt",
        "Refused setting 3 of 'a': neither a reshuffle date nor a salt",
        "Refused setting 4 of 'a': no control share",
        "Refused setting 5 of 'a': control share outside 0 to 1",
        "Refused setting 6 of 'a': salt does not fit 8 unsigned bytes",
    ]
