"""Naive per-user reference implementation of the lift measurement, in Python, for tiny tables."""

import math
from datetime import UTC, date, datetime
from types import SimpleNamespace as Record

import numpy as np
import pyarrow.parquet as pq

from tests.support import DAY
from tests.test_assignment import reference_score


class ReferenceTables:
    """Valid rows of the Parquet tables in a directory, with timestamps as epoch seconds."""

    def __init__(self, folder):
        def read_table(name):
            return [
                Record(**row)
                for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            ]

        def read_valid_rows(name):
            rows = [
                row
                for row in read_table(name)
                if row.ts and len(row.user_id or "") == 36
            ]
            return [
                Record(**vars(row) | {"ts": math.floor(row.ts.timestamp())})
                for row in rows
            ]

        self.events = read_valid_rows("attributions")
        arms = ("test", "control")
        self.exposures = [
            row
            for row in read_valid_rows("marks_and_spend")
            if row.ab_test_group in arms
        ]
        members = read_table("audience_members")
        self.members = {
            (row.audience, row.user_id) for row in members if row.user_id is not None
        }
        self.settings = []
        for row in sorted(
            read_table("audience_settings"), key=lambda s: (s.valid_from, s.setting_id)
        ):
            if (row.salt is None) != (
                row.reshuffle_date is None
            ) and row.control_share is not None:
                if row.salt is None:
                    row.salt = (
                        (row.reshuffle_date - date(1970, 1, 1)).days * DAY * 10**9
                    )
                if 0 <= row.control_share <= 1 and row.salt >= 0:
                    self.settings.append(row)
        self.users = self.enrol()

    def enrol(
        self,
        row_filter=lambda row: True,
        event="purchase",
        within=math.inf,
        campaign=None,
    ):
        """Return one record per user, excluding users in both arms. Unmarked users have no arm."""
        exposures, events = (
            list(filter(row_filter, log)) for log in (self.exposures, self.events)
        )
        users = []
        for user_id, rows in group_by(exposures, lambda row: row.user_id).items():
            if len({row.ab_test_group for row in rows if row.event_type == "mark"}) > 1:
                continue
            rows = [row for row in rows if campaign in (None, row.campaign_id)]
            marks = [
                (r.ts, r.audience, r.ab_test_group)
                for r in rows
                if r.event_type == "mark"
            ]
            mark_ts, stratum, arm = min(marks, default=(math.inf, None, None))
            user_events = [row for row in events if row.user_id == user_id]
            purchases = [
                r
                for r in user_events
                if r.partner_event == event and 0 < r.ts - mark_ts <= within
            ]
            touches = [row for row in rows if row.event_type == "buying_conversion"]
            costs = [
                row.cost_eur or 0 for row in touches if row.ab_test_group == "test"
            ]
            gap = min(
                (mark_ts - row.ts for row in user_events if row.ts < mark_ts),
                default=math.nan,
            )
            recency_buckets = {
                "day": gap <= DAY,
                "week": gap <= 7 * DAY,
                "older": gap > 0,
                "never": True,
            }
            users.append(
                Record(
                    id=user_id,
                    arm=arm,
                    mark_ts=mark_ts,
                    stratum=stratum,
                    campaigns={row.campaign_id for row in rows},
                    bought=purchases,
                    conversions=len(purchases),
                    converters=int(bool(purchases)),
                    micros=micros(purchases),
                    revenue=micros(purchases) / 1e6,
                    prior=[
                        row for row in user_events if 0 < mark_ts - row.ts <= 14 * DAY
                    ],
                    recency=next(
                        name for name, matches in recency_buckets.items() if matches
                    ),
                    reached=int(any(row.ts >= mark_ts for row in touches)),
                    paid=costs,
                )
            )
        return users

    def marks_with_settings(self):
        """Yield each mark with the setting effective on its date, or None if there is none."""
        for row in (row for row in self.exposures if row.event_type == "mark"):
            audience_settings = [s for s in self.settings if s.audience == row.audience]
            yield row, [
                None,
                *(s for s in audience_settings if s.valid_from <= to_utc_date(row.ts)),
            ][-1]


def group_by(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def to_utc_date(seconds):
    return datetime.fromtimestamp(seconds, UTC).date()


def micros(events):
    return sum(row.revenue_eur or 0 for row in events)


def filter_marked_users(users):
    return [user for user in users if user.arm]


def split_by_arm(users, metric):
    """Return the test and control values of ``metric``, an attribute name or a callable."""
    get_value = metric if callable(metric) else lambda user: getattr(user, metric)
    return [
        np.array([get_value(u) for u in users if u.arm == arm], float)
        for arm in ("test", "control")
    ]


def incremental(users, metric):
    test, control = split_by_arm(users, metric)
    return (
        test.sum() - control.mean() * len(test) if len(test) and len(control) else None
    )


def compare_arms(users, conversion_metric="conversions", revenue_metric="revenue"):
    """Return per-arm user and conversion counts, then incremental conversions and revenue."""
    arms = split_by_arm(users, conversion_metric)
    incrementals = incremental(users, conversion_metric), incremental(
        users, revenue_metric
    )
    return *map(len, arms), *(int(arm.sum()) for arm in arms), *incrementals


def p_value(arm_a, arm_b, on_converters=False):
    """Return the p-value of Pearson's chi-squared test on two arrays of conversions per user."""
    if on_converters or max(arm_a.mean(), arm_b.mean()) > 1:
        arm_a, arm_b = arm_a > 0, arm_b > 0
    observed = np.array([[arm.sum(), len(arm) - arm.sum()] for arm in (arm_a, arm_b)])
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    if not expected.all():
        return 1.0
    return math.erfc(math.sqrt(((observed - expected) ** 2 / expected).sum() / 2))


def reference_headline_metrics(users):
    """Return the ten headline metrics, or None if either arm is empty."""
    test, control = split_by_arm(users, "conversions")
    if not len(test) or not len(control):
        return None
    *counts, conversions, revenue = compare_arms(users)
    spend = sum(sum(user.paid) for user in users) / 1e6
    lift = test.mean() / control.mean() - 1 if control.any() else 0.0
    iroas = revenue / spend if spend else None
    return *counts, spend, conversions, revenue, lift, iroas, p_value(test, control)


def reference_arm(user_id, setting):
    return (
        "control"
        if reference_score(user_id, setting.salt) <= setting.control_share
        else "test"
    )
