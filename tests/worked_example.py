"""Input data and expected results for a holdout test small enough to verify by hand."""

from tests.support import EURO, HOUR, make_event, mark, touch

EXPOSURES = [
    mark(1, "test", campaign=1),
    mark(1, "test", 2 * HOUR, campaign=2),
    mark(2, "test", campaign=1),
    mark(3, "test", campaign=2),
    mark(4, "test", campaign=3),
    mark(5, "control", campaign=1),
    mark(6, "control", campaign=2),
    mark(7, "test", campaign=1),
    mark(7, "control", 5, campaign=1),
    mark(8, None, campaign=1),
    mark("short-id", "test", campaign=1),
    touch(1, "test", 1800, 2 * EURO, campaign=1),
    touch(3, "test", 1800, 1 * EURO, campaign=2),
    touch(9, "test", 1800, 1 * EURO, campaign=1),
    touch(5, "control", 1800, 9 * EURO, campaign=1),
    touch(7, "test", 1800, 7 * EURO, campaign=1),
]

EVENTS = [
    make_event(1, HOUR, 10 * EURO),
    make_event(1, 3 * HOUR, 5 * EURO),
    make_event(2, -HOUR, 4 * EURO),
    make_event(2, 0.9, 3 * EURO),
    make_event(3, HOUR, None),
    make_event(4, HOUR, None, name="app_open"),
    make_event(5, HOUR, 4 * EURO),
    make_event(7, HOUR, 50 * EURO),
    make_event(9, HOUR, 6 * EURO),
]

GROUPS = {"g": [1, 2]}

EXPECTED_TOTALS = {
    "ad_spend": 4,
    "total_revenue": 19,
    "test_users": 4,
    "test_conversions": 3,
    "test_converters": 2,
    "test_revenue": 15,
    "control_users": 2,
    "control_conversions": 1,
    "control_converters": 1,
    "control_revenue": 4,
    "arm_ratio": 2,
    "scaled_control_conversions": 2,
    "scaled_control_revenue": 8,
    "incremental_conversions": 1,
    "incremental_converters": 0,
    "incremental_revenue": 7,
    "test_revenue_per_conversion": 5,
    "control_revenue_per_conversion": 4,
    "test_cvr": 0.75,
    "control_cvr": 0.5,
    "cvr_lift": 0.5,
    "iroas": 1.75,
    "cost_per_incremental_converter": None,
    "icpa": 4,
    "chi2": 0.375,
    "p_value": 0.5402913746,
    "significant": False,
}

SEGMENT_COLUMNS = (
    "segment",
    "hypotheses",
    "test_users",
    "control_users",
    "test_conversions",
    "control_conversions",
    "ad_spend",
    "iroas",
    "chi2",
)
EXPECTED_SEGMENTS = [
    ("total", 1, 4, 2, 3, 1, 4.0, 1.75, 0.375),
    ("g", 1, 3, 2, 3, 1, 4.0, 2.25, 1.875),
    ("c_1", 3, 2, 1, 2, 1, 3.0, 7 / 3, 0.0),
    ("c_2", 3, 2, 1, 2, 0, 1.0, 5.0, 3.0),
    ("c_3", 3, None, None, None, None, None, None, None),
]
