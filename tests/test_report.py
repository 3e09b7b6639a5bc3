import logging

import pytest

from tests import worked_example as example
from tests.support import (
    EURO,
    assert_same_rows,
    collect_by_key,
    make_event,
    make_exposures,
    mark,
    make_purchases,
    rows_of,
    touch,
)
from twoarm.frames import create_local_df
from twoarm.operators.metrics import (
    ARM_CONDITIONS,
    METRICS,
    TOTAL_COLUMNS,
    compute_lift_metrics,
)
from twoarm.operators.report import lift_report
from twoarm.operators.segments import Segments


def report(
    spark, exposures=example.EXPOSURES, events=example.EVENTS, groups=None, **options
):
    segments = None if groups is None else Segments.of(spark, groups, per_campaign=True)
    logs = make_exposures(spark, exposures), make_purchases(spark, events)
    return lift_report(*logs, segments, **options)


def compute_metrics(spark, hypotheses=1, use_converters=False, **totals):
    row = {**dict.fromkeys(TOTAL_COLUMNS, 0), **totals, "hypotheses": hypotheses}
    totals_df = create_local_df(
        spark, [row.values()], ", ".join(f"{name} bigint" for name in row)
    )
    return compute_lift_metrics(
        totals_df, ["hypotheses"], use_converters=use_converters
    ).first()


def arms(**pairs):
    return {
        f"{arm}_{name}": n
        for name, pair in pairs.items()
        for arm, n in zip(ARM_CONDITIONS, pair)
    }


def test_total_metrics_match_worked_example(spark, caplog):
    with caplog.at_level(logging.INFO, "twoarm"):
        (total,) = report(spark).selectExpr(*METRICS).collect()
    assert total.asDict() == pytest.approx(example.EXPECTED_TOTALS)
    assert caplog.messages == [
        "Removed 1 of 8 users (12.50000%) for being marked in both arms"
    ]


def test_segment_metrics_match_worked_example(spark, caplog):
    with caplog.at_level(logging.WARNING, "twoarm"):
        report_df = report(spark, groups=example.GROUPS)
    assert_same_rows(
        rows_of(report_df, *example.SEGMENT_COLUMNS), example.EXPECTED_SEGMENTS
    )
    (warning,) = caplog.messages
    assert rows_of(spark.read.parquet(warning.partition("see ")[2])) == [
        ("campaign", "c_3")
    ]


def test_group_of_all_campaigns_matches_total(spark):
    rows = collect_by_key(
        report(spark, groups={"all": [1, 2, 3, 3], "none": []}), "segment"
    )
    assert [rows["all"][metric] for metric in METRICS] == [
        rows["total"][m] for m in METRICS
    ]
    assert rows["all"].hypotheses == 2
    assert {rows["none"][metric] for metric in METRICS} == {None}


def test_hypothesis_count_includes_spend_only_and_null_campaigns_but_not_removed_ones(
    spark,
):
    extra_exposures = [
        touch(1, "test", 0, 5, campaign=8),
        mark(1, "test", campaign=None),
        mark(7, "test", campaign=9),
    ]
    campaigns_df = report(spark, example.EXPOSURES + extra_exposures, groups={}).filter(
        "campaign_id > 2"
    )
    assert rows_of(campaigns_df, "segment", "hypotheses") == [("c_3", 5), ("c_8", 5)]


@pytest.mark.parametrize("groups", [None, example.GROUPS])
@pytest.mark.parametrize(
    "exposures", [[], [mark(1, "test")], [mark(1, arm) for arm in ARM_CONDITIONS]]
)
def test_report_is_empty_when_either_arm_is_empty(spark, caplog, exposures, groups):
    with caplog.at_level(logging.WARNING, "twoarm"):
        assert report(spark, exposures, groups=groups).isEmpty()
    assert "The test or the control arm is empty: no report" in caplog.messages


def test_retained_contaminated_users_are_assigned_by_first_mark_per_segment(spark):
    exposures = [
        *(mark(1, "test", campaign=campaign) for campaign in (1, 2)),
        *(mark(2, "control", campaign=campaign) for campaign in (1, 2)),
        mark(3, "test", 0.2, campaign=1),
        mark(3, "control", 0.7, campaign=2),
        touch(3, "test", 9, EURO, campaign=1),
    ]
    report_df = report(spark, exposures, groups={}, remove_contaminated=False)
    assert rows_of(report_df, "segment", "test_users", "control_users", "ad_spend") == [
        ("c_1", 2, 1, 1.0),
        ("c_2", 1, 2, 0.0),
        ("total", 1, 2, 1.0),
    ]


def test_revenue_totals_beyond_long_range_do_not_overflow(spark):
    exposures = [mark(1, "test"), mark(2, "test"), mark(3, "control")]
    purchases = [make_event(user, 1, 2**62) for user in (1, 2)]
    assert report(spark, exposures, purchases).first().test_revenue == 2**63 / EURO


@pytest.mark.parametrize(
    "users, conversions, converters, use_converters, chi2, p_value",
    [
        (1000, (120, 90), (80, 80), False, 4.788508, 0.028650),
        (1000, (120, 90), (80, 80), True, 0, 1),
        (10, (11, 3), (6, 2), False, 3.333333, 0.067889),
        (10, (3, 11), (2, 6), False, 3.333333, 0.067889),
        (10, (10, 10), (6, 2), False, 0, 1),
        (10, (0, 0), (0, 0), False, 0, 1),
    ],
)
def test_significance(
    spark, users, conversions, converters, use_converters, chi2, p_value
):
    totals = arms(users=(users, users), conversions=conversions, converters=converters)
    metrics = compute_metrics(spark, use_converters=use_converters, **totals)
    assert (metrics.chi2, metrics.p_value) == pytest.approx((chi2, p_value), abs=1e-6)


def test_multiple_testing_correction_changes_significance_but_not_p_value(spark):
    totals = arms(users=(1000, 1000), conversions=(120, 90), converters=(80, 80))
    uncorrected = compute_metrics(spark, 1, **totals)
    corrected = compute_metrics(spark, 2, **totals)
    assert (uncorrected.significant, corrected.significant) == (True, False)
    assert uncorrected.p_value == corrected.p_value


def test_zero_divisor_returns_null_despite_floating_point_error(spark):
    assert 49 * (1 / 49) != 1
    metrics = compute_metrics(
        spark, spend_micros=EURO, **arms(users=(1, 49), conversions=(1, 49))
    )
    assert (metrics.incremental_conversions, metrics.icpa, metrics.iroas) == (
        0,
        None,
        0,
    )
