from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, trim

from tests.support import (
    START,
    at,
    make_device_id,
    to_epoch_seconds,
    make_event,
    make_exposures,
    mark,
    make_purchases,
    make_raw_events,
    make_raw_exposures,
    rows_of,
)
from twoarm.operators.cleaning import clean_events, clean_exposures, clean_outcomes
from twoarm.operators.dedup import GapRule, collapse_repeats, drop_close_repeats

CUTOFF = (datetime(2020, 9, 17, tzinfo=UTC) - START).total_seconds()

# (user, second, revenue, upstream dedup flag, kept by drop_close_repeats, kept by collapse_repeats)
DUPLICATE_CASES = [
    (1, 0, 5, False, True, True),
    (1, 40, 5, False, False, False),
    (1, 80, 5, False, False, False),
    (1, 140, 5, False, False, False),
    (1, 201, 5, False, True, False),
    (1, 240, 5, True, True, True),
    (1, 290, 5, None, False, False),
    (1, 10, 7, False, True, True),
    (2, 10, 7, False, True, True),
    (2, 20, None, False, True, True),
    (2, 21, None, False, True, True),
    (3, CUTOFF - 10, 5, False, True, True),
    (3, CUTOFF, 5, False, True, False),
]


def test_user_ids_are_validated_by_length_only(spark):
    valid_ids = [make_device_id(1), " " * 36, "🍂" * 36]
    invalid_ids = [None, "", make_device_id(1) + " ", make_device_id(1)[1:]]
    rows = [mark(user, "test") for user in valid_ids + invalid_ids]
    assert rows_of(make_exposures(spark, rows), "user_id") == [
        (user,) for user in sorted(valid_ids)
    ]
    assert clean_exposures(make_raw_exposures(spark, rows), id_length=35).count() == 1


def test_revenue_event_name_matches_exactly_and_dedup_flag_column_is_optional(spark):
    rows = [make_event(1, 0.9, name=name) for name in ("it's", "It's", "it's ", None)]
    cleaned_df = clean_outcomes(
        make_raw_events(spark, rows).drop("appsflyer_deduplicated"), "it's"
    )
    assert rows_of(cleaned_df, "ts", "upstream_deduped") == [
        (to_epoch_seconds(0), False)
    ]


def test_custom_filter_is_applied_before_validation(spark):
    raw_df = make_raw_events(
        spark,
        [
            make_event(make_device_id(1) + " ", 0, 5),
            make_event(2, 0, 7),
            make_event(3, None, 9),
        ],
    )

    def trim_ids(df):
        return df.withColumn("user_id", trim("user_id"))

    assert rows_of(clean_events(raw_df, trim_ids), "revenue_micros") == [(5,), (7,)]
    assert rows_of(clean_events(raw_df, "revenue_eur > 5"), "revenue_micros") == [(7,)]
    assert rows_of(clean_events(raw_df, col("revenue_eur") < 7), "revenue_micros") == []


@pytest.mark.parametrize(
    "rule, verdict", [(drop_close_repeats, 4), (collapse_repeats, 5)]
)
def test_dedup_rules_keep_expected_rows_and_are_idempotent(spark, rule, verdict):
    rows = [
        make_event(user, second, revenue, flag=flag)
        for user, second, revenue, flag, *_ in DUPLICATE_CASES
    ]
    deduped_df = rule(make_purchases(spark, rows), ["user_id"])

    expected = sorted(
        (make_device_id(case[0]), to_epoch_seconds(case[1]))
        for case in DUPLICATE_CASES
        if case[verdict]
    )
    assert rows_of(deduped_df, "user_id", "ts") == expected
    assert rows_of(rule(deduped_df, ["user_id"])) == rows_of(deduped_df)


@settings(max_examples=20, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.booleans()), max_size=25),
    st.integers(1, 9),
    st.integers(20, 45),
)
def test_gap_rule_matches_sequential_reference(spark, purchases, gap, cutoff):
    expected, previous_second = [], None
    for second, flag in sorted(
        purchases, key=lambda purchase: (purchase[0], not purchase[1])
    ):
        if (
            flag
            or second >= cutoff
            or previous_second is None
            or second - previous_second > gap
        ):
            expected.append((to_epoch_seconds(second), flag))
        previous_second = second

    rows = [make_event(1, second, flag=flag) for second, flag in purchases]
    deduped_df = drop_close_repeats(
        make_purchases(spark, rows), rule=GapRule(gap, at(cutoff))
    )
    assert rows_of(deduped_df, "ts", "upstream_deduped") == sorted(expected)


def test_gap_rule_requires_positive_gap_and_timezone_aware_cutoff():
    with pytest.raises(ValueError):
        GapRule(seconds=0)
    with pytest.raises(ValueError):
        GapRule(cutoff=datetime(2020, 9, 17))
