"""Check that sketches, sampling and resampling stay within their stated error bounds."""

import math
from itertools import combinations, product

import numpy as np
import pytest

from tests.support import (
    EURO,
    collect_by_key,
    day,
    make_event,
    make_exposures,
    mark,
    make_purchases,
    rows_of,
    run_sql,
    touch,
)
from twoarm.analysis.approximations import (
    ReachSketches,
    audience_overlap,
    write_user_sample,
)
from twoarm.analysis.data_quality import find_heavy_hitter_devices
from twoarm.analysis.resampling import bootstrap_iroas, revenue_randomisation_test
from twoarm.plans import approximations, inference
from twoarm.plans.cohorts_sql import POST_MARK_CONVERSIONS, USER_OUTCOMES
from twoarm.plans.reports_sql import LIFT_REPORT_TOTAL
from twoarm.plans.shared_sql import ARM, MARKS
from twoarm.sources.tables import TableReader


@pytest.fixture(autouse=True)
def merge_sketches_in_several_lanes(monkeypatch):
    monkeypatch.setattr("twoarm.frames.TASKS_PER_LANE", 2)


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, sample_dir, awkward_dir):
    return sample_dir("sf0.1") if request.param == "large" else awkward_dir


def test_rolling_reach(spark, data_dir):
    sql = f"""SELECT audience, {ARM} AS arm, d.file_day, count(*) n, count(DISTINCT user_id) ids
              FROM (SELECT DISTINCT audience, is_test, file_day FROM {MARKS}) d
              JOIN {MARKS} m USING (audience, is_test)
              WHERE d.file_day - m.file_day BETWEEN 0 AND 6 GROUP BY ALL"""
    exact = sorted(zip(*run_sql(data_dir, sql).to_pydict().values()))
    estimated = rows_of(approximations.approx_rolling_reach(spark, data_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert [row[4] for row in estimated] == pytest.approx(
        [row[4] for row in exact], rel=0.04
    )


def test_stored_reach_sketches_support_range_queries_and_overwrites(spark, tmp_path):
    def make_marks(file_day, users):
        return make_exposures(
            spark, [mark(user, "test", file_day=file_day) for user in users]
        )

    for file_day, users in [(0, [1, 2]), (1, [8, 9]), (20, [2, 2, 3]), (1, [3])]:
        ReachSketches(spark, str(tmp_path)).update(make_marks(file_day, users))
    sketches = ReachSketches(spark, str(tmp_path))
    assert rows_of(sketches.between(day(0), day(20))) == [("a", "test", 6, 3)]
    assert rows_of(sketches.between(day(1), day(19))) == [("a", "test", 1, 1)]


def test_overlap_of_small_audiences_is_exact(spark, awkward_dir):
    members = {}
    for row in run_sql(
        awkward_dir, "FROM audience_members WHERE user_id IS NOT NULL"
    ).to_pylist():
        members.setdefault(row["audience"], set()).add(row["user_id"])
    assert rows_of(approximations.approx_audience_overlap(spark, awkward_dir)) == [
        (a, b, len(members[a] | members[b]), len(members[a] & members[b]))
        for a, b in combinations(sorted(members), 2)
    ]


def test_overlap_of_large_audiences_is_within_tolerance_and_ignores_duplicates(spark):
    a, b, c = (
        spark.range(*id_range).selectExpr(
            "string(id) AS user_id", f"'{name}' AS audience"
        )
        for name, id_range in {
            "a": (0, 400_000),
            "b": (300_000, 600_000),
            "c": (-9, 0),
        }.items()
    )
    members = a.union(b).union(c)
    estimated = rows_of(audience_overlap(members))

    sizes = [size for row in estimated for size in row[2:]]
    assert sizes == pytest.approx([600_000, 100_000, 400_009, 0, 300_009, 0], rel=0.03)
    assert rows_of(audience_overlap(members.union(members).coalesce(1))) == estimated


def test_order_value_quantiles(spark, data_dir):
    conversions = run_sql(data_dir, POST_MARK_CONVERSIONS).to_pandas().dropna()
    rows = approximations.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(rows) == 12
    for arm, percentile, count, value in rows:
        amounts = conversions.revenue_micros[conversions.arm == arm]
        target_rank = len(amounts) * percentile / 100
        tolerance = len(amounts) / 5000 + 1
        assert count == len(amounts)
        assert (
            (amounts < value).sum() + 1 - tolerance
            <= target_rank
            <= (amounts <= value).sum() + tolerance
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    rows_per_id = {-1: 300_000, -2: 1_001, -3: 499}
    device_id = """CASE WHEN id < 300000 THEN -1 WHEN id < 301001 THEN -2
                     WHEN id < 301500 THEN -3 ELSE id END"""
    ids_df = (
        spark.range(1_000_000)
        .selectExpr(f"lpad({device_id}, 36, ' ') AS user_id")
        .repartition(8)
    )
    log_df = ids_df.union(spark.range(5_000).selectExpr("'too short'"))

    heavy_hitters = {
        int(row.user_id): row
        for row in find_heavy_hitter_devices({"log": log_df}).collect()
    }
    assert set(heavy_hitters) == {-1, -2}
    for device_id, row in heavy_hitters.items():
        assert row.log_rows == 1_000_000
        assert 0 <= row.estimated_rows - rows_per_id[device_id] <= 500


def test_user_sample_keeps_all_rows_of_sampled_users_in_both_logs(
    spark, awkward_dir, tmp_path
):
    tables = TableReader(spark, awkward_dir)
    logs = tables.exposures(), tables.events()
    samples = write_user_sample(*logs, str(tmp_path), share=0.3)

    sampled_ids = {row.user_id for sample in samples for row in sample.collect()}
    assert 20 < len(sampled_ids) < 60
    for log, sample in zip(logs, samples):
        assert rows_of(sample) == rows_of(log.where(log.user_id.isin(sampled_ids)))


def test_sampled_preview_is_representative_of_each_arm(spark, sample_dir):
    users = run_sql(sample_dir("sf0.1"), USER_OUTCOMES).to_pandas()
    preview = collect_by_key(
        approximations.sampled_lift_preview(spark, sample_dir("sf0.1")), "arm"
    )
    for arm, members in users.groupby("arm"):
        _, sample_size, sample_rate = preview[arm]
        exact_rate = (members.conversions > 0).mean()
        assert abs(sample_size - len(members) / 10) <= math.sqrt(len(members))
        assert abs(sample_rate - exact_rate) <= 4 * math.sqrt(
            exact_rate * (1 - exact_rate) / sample_size
        )


def test_bootstrap_matches_numpy_resampling_and_is_deterministic(
    spark, strained_spark, sample_dir
):
    data_dir = sample_dir("sf0.01")
    users = run_sql(data_dir, USER_OUTCOMES).to_pandas()
    (total,) = run_sql(data_dir, LIFT_REPORT_TOTAL).to_pylist()
    rng = np.random.default_rng(0)
    means = {
        arm: rng.choice(np.sort(revenue) / EURO, (10_000, len(revenue))).mean(axis=1)
        for arm, revenue in users.groupby("arm").revenue_micros
    }
    iroas_replicates = (
        (means["test"] - means["control"]) * total["test_users"] / total["ad_spend"]
    )

    (result,) = inference.bootstrap_iroas(spark, data_dir).collect()
    assert result[:3] == pytest.approx((500, total["ad_spend"], total["iroas"]))
    assert result.std_error == pytest.approx(iroas_replicates.std(), rel=0.15)
    assert 0.005 < (iroas_replicates < result.iroas_low).mean() < 0.06
    assert 0.94 < (iroas_replicates < result.iroas_high).mean() < 0.995
    rerun_result = inference.bootstrap_iroas(strained_spark, data_dir).first()
    assert rerun_result == pytest.approx(result, rel=1e-12)


def test_bootstrap_requires_only_both_arms_and_spend(spark):
    def run_bootstrap(rows):
        logs = make_exposures(spark, rows), make_purchases(spark, [make_event(1, 5)])
        return rows_of(bootstrap_iroas(*logs))

    rows = [mark(2, "control"), mark(1, "test"), touch(1, "test", 0, 2 * EURO)]
    assert run_bootstrap(rows) == [(500, 2.0, 0.5, 0.0, 0.5, 0.5)]
    assert run_bootstrap(rows[1:]) == run_bootstrap(rows[:2]) == run_bootstrap([]) == []


def test_randomisation_test_matches_exact_enumeration(spark):
    audiences = {
        "clear": ([9, 9, 7, 8, 9, 6], [0, 0, 1]),
        "ties": ([0.1, 0.1, 0, 0, -0.3], [0.1, 0]),
        "pair": ([5], [0]),
        "flat": ([0.1, 0.1, 0.1], [0.1, 0.1]),
        "one arm": ([4, 2], []),
    }
    marks, purchases = [], []
    for name, (test, control) in audiences.items():
        for user, revenue in enumerate(test + control):
            marks.append(
                mark(user, "test" if user < len(test) else "control", audience=name)
            )
            purchases.append(make_event(user, 1, int(revenue * EURO), audience=name))
    logs = make_exposures(spark, marks), make_purchases(spark, purchases)
    results = collect_by_key(
        revenue_randomisation_test(*logs, replicates=20_000), "audience"
    )

    assert set(results) == set(audiences) - {"one arm"}
    for name, row in results.items():
        test, control = audiences[name]
        values, control_share = np.array(test + control), len(control) / len(
            test + control
        )
        observed = np.mean(test) - np.mean(control)
        control_masks = np.array(list(product((False, True), repeat=len(values))))[1:-1]
        differences = np.array(
            [values[~mask].mean() - values[mask].mean() for mask in control_masks]
        )
        probabilities = np.where(control_masks, control_share, 1 - control_share).prod(
            axis=1
        )
        exact_p_value = np.average(
            np.abs(differences) >= abs(observed) - 1e-12, weights=probabilities
        )
        assert row.difference == pytest.approx(observed, abs=1e-12)
        assert row.p_value == pytest.approx(exact_p_value, abs=0.012)
