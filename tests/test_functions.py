import math
from datetime import UTC, date, datetime
from itertools import product

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_device_id
from twoarm.frames import create_local_df
from twoarm.functions.hashing import user_key
from twoarm.functions.literals import is_in, literal, lookup
from twoarm.functions.parsing import (
    is_valid_record,
    is_fully_split,
    parse_flag,
    parse_integer,
    parse_time,
    split_record,
)
from twoarm.functions.statistics import chi2_tail, cross_difference
from twoarm.functions.times import utc_date, week_start

NOON = int(datetime(2020, 9, 3, 12, tzinfo=UTC).timestamp())


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_df(spark, ([value] for value in values), f"x {data_type}")
    return [result for (result,) in df.selectExpr(expression).collect()]


def assert_evaluates_to(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(max_size=80), max_size=20))
def test_user_key_matches_reference_xxh64(spark, ids):
    expected = [int.from_bytes(xxhash.xxh64_digest(id_), signed=True) for id_ in ids]
    assert evaluate(spark, user_key("x"), ids) == expected


def test_user_key_for_known_id_and_null(spark):
    assert_evaluates_to(
        spark, user_key("x"), {make_device_id(1): -2733230575043377727, None: None}
    )


def test_parse_time_uses_utc_regardless_of_session_time_zone(strained_spark):
    cases = {
        "2020-09-03T12:00:00Z": NOON,
        "2020-09-03T12:00:00.999999999Z": NOON,
        "2020-09-03 12:00:00.250": NOON,
        "2020-09-03T14:00:00+02:00": NOON,
        "2020-09-03T08:30:00.5-0330": NOON,
        "2020-09-03T13:00:00+01": NOON,
        "2020-09-03T12:00": NOON,
        "2020-09-03 12:00Z": NOON,
        "2020-09-03T14:00+02:00": NOON,
        "1969-12-31T23:59:59.5Z": -1,
    }
    invalid_inputs = [
        "",
        "pending",
        "2020",
        "2020-09-31T25:61:00Z",
        " 2020-09-03T12:00:00Z",
        None,
    ]
    cases |= dict.fromkeys(invalid_inputs)
    assert_evaluates_to(strained_spark, f"unix_seconds({parse_time('x')})", cases)


def test_parse_integer_accepts_zero_fractional_part(spark):
    cases = {"15": 15, "1500000.0": 1500000, "-7.0": -7, f"{2**63 - 1}.0": 2**63 - 1}
    invalid_inputs = ["", "tbd", "1.5", "1e3", " 1", "1\n", str(2**63), None]
    assert_evaluates_to(
        spark, parse_integer("x"), cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_flag_is_case_insensitive(spark):
    assert_evaluates_to(
        spark, parse_flag("x"), {"true": True, "TRUE": True, "False": False, "1": None}
    )


def test_is_fully_split_agrees_with_is_valid_record(spark):
    texts = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('é,"\\\n', repeat=length)
    ]
    equality_expr = (
        f"({is_fully_split('x', split_record('x'))}) = {is_valid_record('x')}"
    )
    assert all(evaluate(spark, equality_expr, texts))


def test_chi2_tail_matches_erfc(spark):
    values = [0.0, 1e-12, 0.375, 3.84, 7.999, 8.0, 8.001, 50.0, 700.0, 1300.0]
    expected = [math.erfc(math.sqrt(value / 2)) for value in values]
    actual = evaluate(spark, chi2_tail("x"), values, "double")
    assert actual == pytest.approx(expected, rel=1e-12, abs=0)
    assert_evaluates_to(spark, chi2_tail("x"), {1e9: 0.0, None: None}, "double")


def test_cross_difference_is_exact_beyond_bigint_range(spark):
    difference_expr = cross_difference("3 * x + 1", "30000000000", "x", "10000000000")
    assert_evaluates_to(spark, difference_expr, {10**18 + 1: 1e10}, "bigint")


def test_utc_date_and_week_start_ignore_session_time_zone(strained_spark):
    date_cases = {
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        NOON + 43_199: date(2020, 9, 3),
    }
    assert_evaluates_to(strained_spark, utc_date("x"), date_cases, "bigint")
    week_start_cases = {
        date(2020, 9, 6): date(2020, 8, 31),
        date(2020, 9, 7): date(2020, 9, 7),
    }
    assert_evaluates_to(strained_spark, week_start("x"), week_start_cases, "date")


@pytest.mark.parametrize(
    "value",
    [
        "it's \\ ${env:HOME} \\u0041 🍂\n",
        "",
        -(2**63),
        0.1 + 0.2,
        1e-310,
        True,
        date(7, 1, 2),
        None,
    ],
)
def test_literals_round_trip(spark, value):
    assert evaluate(spark, literal(value), [""]) == [value]


def test_lookup_and_is_in_accept_empty_collections(spark):
    assert_evaluates_to(
        spark,
        lookup("x", {"a": 1, "b": 2, "c": 1}, 0),
        {"b": 2, "c": 1, "d": 0, None: 0},
    )
    assert_evaluates_to(spark, lookup("x", {}, 0), {"a": 0})
    assert_evaluates_to(spark, is_in("x", []), {"a": False})
