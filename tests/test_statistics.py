"""Check each statistic against a per-user reference implementation in Python and NumPy.

The tests run on the edge-case tables, which contain many ties, with and without a control arm.
"""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import COLUMNS, write_tables
from tests.plain_model import (
    ReferenceTables,
    split_by_arm,
    compare_arms,
    to_utc_date,
    group_by,
    reference_arm,
    reference_headline_metrics,
    incremental,
    filter_marked_users,
    micros,
    p_value,
)
from tests.support import DAY, assert_same_rows, rows_of
from tests.test_assignment import reference_score
from twoarm.plans.catalog import QUERIES

DEFINITIONS = {}


def defines(function):
    DEFINITIONS[function.__name__] = function
    return function


def mean_difference_and_std_error(test, control):
    std_error = math.sqrt(sum(arm.var(ddof=1) / len(arm) for arm in (test, control)))
    return test.mean() - control.mean(), std_error


def smaller_arm(users):
    return min(map(len, split_by_arm(users, "conversions")))


@defines
def lift_confidence_intervals(tables):
    for metric in (
        ("conversions", "converters", "revenue")
        if smaller_arm(tables.users) > 1
        else ()
    ):
        test, control = split_by_arm(tables.users, metric)
        diff, std_error = mean_difference_and_std_error(test, control)
        yield metric, diff, std_error, *(
            (diff + z * std_error) * len(test) for z in (0, -1.96, 1.96)
        )


@defines
def variance_reduced_lift(tables):
    def prior_revenue(user):
        return (
            micros(row for row in user.prior if row.partner_event == "purchase") / 1e6
        )

    users = filter_marked_users(tables.users)
    cov = np.cov(
        [prior_revenue(user) for user in users], [user.revenue for user in users]
    )
    for method, theta in (("plain", 0.0), ("adjusted", cov[0, 1] / cov[0, 0])):
        arms = (
            y - theta * x
            for y, x in zip(
                split_by_arm(users, "revenue"), split_by_arm(users, prior_revenue)
            )
        )
        if smaller_arm(users) > 1:
            yield method, theta, *mean_difference_and_std_error(*arms)


@defines
def winsorized_lift(tables):
    revenues = sorted(user.micros for user in tables.users if user.micros > 0)
    for per_mille in (950, 990, 999) if smaller_arm(tables.users) else ():
        cap = revenues[-(-len(revenues) * per_mille // 1000) - 1]
        test, control = (
            arm.clip(max=cap) / 1e6 for arm in split_by_arm(tables.users, "micros")
        )
        incremental_revenue = test.sum() - control.mean() * len(test)
        yield per_mille, cap, sum(
            x > cap for x in revenues
        ), test.sum(), control.sum(), incremental_revenue


@defines
def stratified_lift(tables):
    if strata := list(
        filter(smaller_arm, group_by(tables.users, lambda u: u.stratum).values())
    ):
        users = sum(strata, [])
        metrics = ("conversions", "revenue")
        stratified = (
            sum(incremental(stratum, metric) for stratum in strata)
            for metric in metrics
        )
        yield len(strata), len(users), *stratified, *(
            incremental(users, metric) for metric in metrics
        )


@defines
def raked_control_lift(tables):
    if not smaller_arm(tables.users):
        return
    arms = group_by(tables.users, lambda user: user.arm)
    weights = np.ones(len(arms["control"]))
    for margin in ("stratum", "recency") * 20:
        targets = Counter(getattr(user, margin) for user in arms["test"])
        levels = np.array([getattr(user, margin) for user in arms["control"]])
        for level in set(levels):
            weights[levels == level] *= targets[level] / (
                weights[levels == level].sum() or 1
            )
    test, control = split_by_arm(tables.users, "conversions")
    weighted_mean = np.average(control, weights=weights)
    effective_size = weights.sum() ** 2 / (weights**2).sum()
    yield test.mean(), control.mean(), weighted_mean, test.mean() / weighted_mean - 1, effective_size


@defines
def reached_user_lift(tables):
    if smaller_arm(tables.users):
        reach_rates = (arm.mean() for arm in split_by_arm(tables.users, "reached"))
        effects = (
            incremental(tables.users, metric) for metric in ("conversions", "revenue")
        )
        yield *reach_rates, *(
            effect / incremental(tables.users, "reached") for effect in effects
        )


@defines
def time_to_conversion(tables):
    end_ts = max(row.ts for row in tables.exposures + tables.events)
    for arm, users in group_by(
        filter_marked_users(tables.users), lambda user: user.arm
    ).items():
        by_duration = group_by(
            users,
            lambda u: (min([end_ts, *(r.ts for r in u.bought)]) - u.mark_ts) // DAY,
        )
        at_risk, survival = len(users), 1.0
        for days, exiting_users in sorted(by_duration.items()):
            converted = sum(user.converters for user in exiting_users)
            survival *= 1 - converted / at_risk
            yield arm, days, at_risk, converted, len(
                exiting_users
            ) - converted, 1 - survival
            at_risk -= len(exiting_users)


@defines
def revenue_rank_test(tables):
    test, control = split_by_arm(tables.users, "micros")
    if n_pairs := len(test) * len(control):
        u_stat = ((np.sign(test[:, None] - control) + 1) / 2).sum()
        tie_term = sum(t**3 - t for t in Counter([*test, *control]).values())
        n = len(test) + len(control)
        z = (u_stat - n_pairs / 2) / math.sqrt(
            n_pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))
        )
        yield len(test), len(control), u_stat, u_stat / n_pairs, z, math.erfc(
            abs(z) / math.sqrt(2)
        )


@defines
def minimum_detectable_lift(tables):
    for audience, users in enrol_per_value(tables, "audience"):
        test, control = split_by_arm(users, "converters")
        for percent in (5, 10, 20, 50) if len(control) else ():
            n = len(test) + len(control)
            rate = control.mean()
            share = percent / 100
            std_error = math.sqrt(
                rate * (1 - rate) * (1 / (n * share) + 1 / (n * (1 - share)))
            )
            yield audience, percent, n, rate, 2.8 * std_error / rate if rate else None


@defines
def placebo_splits(tables):
    control = [user for user in tables.users if user.arm == "control"]
    conversions = np.array([user.conversions for user in control])
    for salt in range(1, 101):
        in_a = np.array(
            [reference_score(user.id, salt) <= 0.2 for user in control], bool
        )
        if in_a.any() and not in_a.all():
            groups = conversions[in_a], conversions[~in_a]
            totals = (
                int(agg(group))
                for agg in (len, sum, np.count_nonzero)
                for group in groups
            )
            yield salt, *totals, p_value(*groups), p_value(*groups, on_converters=True)


@defines
def campaign_false_discovery(tables):
    campaigns = set().union(*(user.campaigns for user in tables.users))
    reports = {
        id_: reference_headline_metrics(tables.enrol(campaign=id_))
        for id_ in campaigns - {None}
    }
    p_values = sorted((report[-1], id_) for id_, report in reports.items() if report)
    m = len(campaigns)
    ranked = [(rank, p) for rank, (p, _) in enumerate(p_values, 1)]
    for i, (p, id_) in enumerate(p_values):
        holm = max((m - rank + 1) * other_p for rank, other_p in ranked[: i + 1])
        fdr = min(m * other_p / rank for rank, other_p in ranked[i:])
        yield id_, p, *(min(adjusted_p, 1.0) for adjusted_p in (m * p, holm, fdr))


@defines
def cumulative_daily_lift(tables):
    for day in {row.file_day for row in tables.exposures + tables.events}:
        if report := reference_headline_metrics(
            tables.enrol(lambda row, day=day: row.file_day <= day)
        ):
            yield day, *report


@defines
def pre_mark_balance(tables):
    for name in {row.partner_event for user in tables.users for row in user.prior} - {
        None
    }:
        arms = split_by_arm(
            tables.users, lambda u, e=name: sum(r.partner_event == e for r in u.prior)
        )
        means = [arm.mean() if len(arm) else None for arm in arms]
        standardised_diff = None
        if smaller_arm(tables.users) > 1:
            standardised_diff = (means[0] - means[1]) / np.mean(
                [a.var(ddof=1) for a in arms]
            ) ** 0.5
        yield name, *means, standardised_diff


def enrol_per_value(tables, column):
    for value in {getattr(row, column) for row in tables.exposures}:
        yield value, tables.enrol(
            lambda row, value=value: getattr(row, column) == value
        )


@defines
def lift_by_audience(tables):
    return [
        (name, *reference_headline_metrics(u))
        for name, u in enrol_per_value(tables, "audience")
        if smaller_arm(u)
    ]


@defines
def lift_by_event(tables):
    names = {row.partner_event for row in tables.events} - {None}
    for name in names:
        if report := reference_headline_metrics(tables.enrol(event=name)):
            yield name, len(names), *report, report[-1] < 0.05 / len(names)


@defines
def lift_by_conversion_window(tables):
    for days in (1, 7, 14, 28):
        if report := reference_headline_metrics(tables.enrol(within=days * DAY)):
            yield days, *report


@defines
def lift_by_enrolment_week(tables):
    def enrolment_week(user):
        return to_utc_date(user.mark_ts) - timedelta(
            to_utc_date(user.mark_ts).weekday()
        )

    def purchases_by_age(user):
        return group_by(user.bought, lambda row: (row.ts - user.mark_ts) // (7 * DAY))

    def compare_arms_at_age(users, age):
        return compare_arms(
            users,
            lambda user: len(purchases_by_age(user).get(age, [])),
            lambda user: micros(purchases_by_age(user).get(age, [])) / 1e6,
        )

    for week, users in group_by(
        filter_marked_users(tables.users), enrolment_week
    ).items():
        for age in {age for user in users for age in purchases_by_age(user)}:
            yield week, age, *compare_arms_at_age(users, age)


@defines
def lift_by_recency(tables):
    for recency, users in group_by(
        filter_marked_users(tables.users), lambda user: user.recency
    ).items():
        yield recency, *compare_arms(users)


@defines
def frequency_response(tables):
    test = [user for user in tables.users if user.arm == "test"]
    for touches, users in group_by(test, lambda user: min(len(user.paid), 10)).items():
        metrics = [
            (1, u.converters, u.conversions, u.micros, sum(u.paid)) for u in users
        ]
        yield touches, *map(sum, zip(*metrics))


@defines
def top_revenue_users(tables):
    for arm, users in group_by(
        [u for u in tables.users if u.bought], lambda u: u.arm
    ).items():
        total_micros = sum(user.micros for user in users)
        for rank, user in enumerate(
            sorted(users, key=lambda u: (-u.micros, u.id))[:100], 1
        ):
            yield arm, rank, user.id, user.conversions, user.micros, user.micros / total_micros


@defines
def assignment_audit(tables):
    marks_by_file = group_by(
        tables.marks_with_settings(), lambda pair: (pair[0].audience, pair[0].file_day)
    )
    for file_key, marks in marks_by_file.items():
        misassigned = [
            m.user_id
            for m, s in marks
            if s and reference_arm(m.user_id, s) != m.ab_test_group
        ]
        yield *file_key, len(marks), sum(s is None for _, s in marks), len(
            misassigned
        ), len(set(misassigned))


@defines
def sample_ratio_check(tables):
    matched_marks = [pair for pair in tables.marks_with_settings() if pair[1]]
    marks_by_setting = group_by(matched_marks, lambda pair: pair[1].setting_id)
    for id_, marks in marks_by_setting.items():
        latest_first = sorted(
            ((m.ts, m.ab_test_group, m.user_id) for m, _ in marks), reverse=True
        )
        arms = Counter({user: arm for _, arm, user in latest_first}.values())
        share = marks[0][1].control_share
        chi2_result = (None, None, None)
        if 0 < share < 1:
            expected = {
                "control": arms.total() * share,
                "test": arms.total() * (1 - share),
            }
            chi2 = sum(
                (arms[arm] - count) ** 2 / count for arm, count in expected.items()
            )
            p = math.erfc(math.sqrt(chi2 / 2))
            chi2_result = chi2, p, p < 0.05 / len(marks_by_setting)
        sizes = arms["test"], arms["control"], arms["control"] / arms.total()
        yield id_, marks[0][1].audience, share, *sizes, *chi2_result


@defines
def reshuffle_transitions(tables):
    transitions = [
        ("test", "test"),
        ("control", "control"),
        ("test", "control"),
        ("control", "test"),
    ]
    for audience, members in group_by(tables.members, lambda member: member[0]).items():
        for old, new in pairwise(s for s in tables.settings if s.audience == audience):
            counts = Counter(
                (reference_arm(id_, old), reference_arm(id_, new)) for _, id_ in members
            )
            yield new.setting_id, old.setting_id, audience, *(
                counts[pair] for pair in transitions
            )


@defines
def assignment_uniformity(tables):
    ids = {user_id for _, user_id in tables.members}
    ecdf = np.linspace(0, 1, len(ids) + 1)
    for salt in {setting.salt for setting in tables.settings}:
        scores = np.sort([reference_score(user_id, salt) for user_id in ids])
        yield salt, len(ids), scores.mean(), np.abs(
            [scores - ecdf[1:], scores - ecdf[:-1]]
        ).max()


@pytest.fixture(scope="module", params=["both arms", "no control arm"])
def results(request, spark, awkward_dir, tmp_path_factory):
    """Yield the reference tables and a future for each selected query, run in a thread pool."""
    data_dir = awkward_dir
    if request.param == "no control arm":
        tables = {
            name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
            for name in COLUMNS
        }
        exposures = [
            row
            for row in tables["marks_and_spend"]
            if row["ab_test_group"] != "control"
        ]
        tables["marks_and_spend"] = exposures
        data_dir = write_tables(tmp_path_factory.mktemp("one_arm"), tables)
    cases = (item for item in request.session.items if item.module is request.module)
    names = dict.fromkeys(case.callspec.params["name"] for case in cases)
    with ThreadPoolExecutor(4) as pool:
        futures = {
            n: pool.submit(lambda n: rows_of(QUERIES[n](spark, data_dir)), n)
            for n in names
        }
        yield ReferenceTables(data_dir), futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_statistic_matches_reference_implementation(results, name):
    tables, futures = results
    expected = list(DEFINITIONS[name](tables))
    assert expected or not smaller_arm(tables.users)
    assert_same_rows(futures[name].result(), expected)
