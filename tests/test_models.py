import numpy as np
import pytest

from tests.support import (
    DAY,
    EURO,
    assert_same_rows,
    at,
    day,
    make_device_id,
    make_event,
    make_events,
    make_exposures,
    mark,
    make_purchases,
    rows_of,
    run_sql,
    touch,
)
from twoarm.frames import create_local_df
from twoarm.models import conversion
from twoarm.models.budget import (
    reallocate_budget,
    reallocate_trial_budget,
    optimize_budget_split,
)
from twoarm.models.clusters import k_means
from twoarm.models.logistic import fit_logistic
from twoarm.models.shrinkage import shrink_estimates
from twoarm.operators.enrolment import get_enrolled_users
from twoarm.plans import targeting
from twoarm.plans.shared_sql import EVENTS, USERS
from twoarm.sources.tables import SCHEMAS

BEHAVIOUR_EVENTS = ["app_open", "view_item", "add_to_cart", "purchase"]
_IS_RECENT = "ts >= mark_ts - 14 * 86400"
_EVENT_COUNT_EXPRS = (
    f"count(ts) FILTER ({_IS_RECENT} AND partner_event = '{e}') AS {e}"
    for e in BEHAVIOUR_EVENTS
)
HISTORIES_SQL = f"""
    SELECT u.user_id, is_test, conversions > 0 AS has_converted, count(ts) AS history_rows,
           count(ts) FILTER ({_IS_RECENT}) AS prior_rows, {", ".join(_EVENT_COUNT_EXPRS)}
    FROM {USERS} u LEFT JOIN {EVENTS} e ON e.user_id = u.user_id AND ts < mark_ts GROUP BY ALL"""


def with_histories(result_df, data_dir):
    results = result_df.toPandas()
    histories = run_sql(data_dir, HISTORIES_SQL).to_pandas()
    assert sorted(results.user_id) == sorted(histories.user_id)
    return results.merge(histories, on="user_id")


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def make_uplift_logs(users=4000):
    """Generate logs where only recently active (odd-numbered) users have a treatment effect."""
    rng = np.random.default_rng(0)
    marks, events = [], []
    for user in range(users):
        is_test, is_active = rng.random() < 0.6, user % 2
        marks.append(mark(user, "test" if is_test else "control"))
        events += [make_event(user, -60, name="app_open")] * is_active
        events += [make_event(user, 60)] * (
            rng.random() < 0.2 + 0.3 * is_test * is_active
        )
    return marks, events


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_odds_ratios_match_maximum_likelihood_fit(
    spark, sample_dir, awkward_dir, tables
):
    data_dir = sample_dir("sf0.01") if tables == "sample" else awkward_dir
    users = run_sql(data_dir, HISTORIES_SQL).to_pandas()
    fit = targeting.adjusted_odds_ratio(spark, data_dir).toPandas()

    activity = np.log1p(users[["prior_rows", "purchase"]])
    x = np.column_stack([np.ones(len(users)), users.is_test, activity])
    probs = 1 / (1 + np.exp(-x @ fit.coefficient))
    fisher_information = x.T * (probs * (1 - probs)) @ x
    assert list(fit.term) == ["intercept", "is_test", "prior_events", "prior_purchases"]
    assert x.T @ (users.has_converted - probs) == pytest.approx(0, abs=1e-8)
    variances = np.diag(np.linalg.inv(fisher_information))
    assert list(fit.std_error) == pytest.approx(np.sqrt(variances), rel=1e-7)
    assert list(fit.odds_ratio) == pytest.approx(np.exp(fit.coefficient))


def test_models_fitted_together_are_independent(spark):
    counts = [(0, 1, 3), (0, 0, 1), (1, 1, 1), (1, 0, 9)]
    df = create_local_df(spark, counts, "fold int, y int, n int")
    fits = fit_logistic(df, "y", ["1"], weights=["n * (1 - fold)", "n * fold", "0"])
    assert [fit.coefficients[0] for fit in fits] == pytest.approx(
        [np.log(3), -np.log(9), 0]
    )
    assert [fit.weight for fit in fits] == [4, 10, 0]


def test_propensity_is_calibrated_and_beats_event_count_baseline(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    users = with_histories(targeting.conversion_propensity(spark, data_dir), data_dir)
    control = users[users.arm == "control"]

    assert (users.converted == users.has_converted).all()
    assert list(users.fold.value_counts(normalize=True)) == pytest.approx(
        [0.2] * 5, abs=0.01
    )
    assert control.score.mean() == pytest.approx(control.converted.mean(), abs=0.005)
    model_auc = area_under_roc(control.score, control.converted)
    baseline_auc = area_under_roc(control.history_rows, control.converted)
    assert model_auc > baseline_auc


def test_lift_scores_beat_constant_baseline_in_each_arm(spark, sample_dir):
    scores = targeting.individual_lift_scores(spark, sample_dir("sf0.1")).toPandas()
    for arm, users in scores.groupby("arm"):
        predicted = users[f"p_{arm}"]
        assert predicted.mean() == pytest.approx(users.converted.mean(), abs=0.005)
        assert ((predicted - users.converted) ** 2).mean() < users.converted.var(ddof=0)


def test_lift_scores_recover_uplift_and_saved_model_reproduces_them(spark, tmp_path):
    marks, events = make_uplift_logs()
    exposures_df = make_exposures(spark, marks)
    events_df = make_events(spark, events)
    scores_df = conversion.lift_scores(exposures_df, events_df, str(tmp_path))

    lifts = np.array([lift for _, lift in rows_of(scores_df, "user_id", "lift_score")])
    assert lifts[0::2] == pytest.approx(0.0, abs=0.08)
    assert lifts[1::2] == pytest.approx(0.3, abs=0.08)

    users_df = get_enrolled_users(exposures_df, "user_id").select("user_id", "mark_ts")
    model = conversion.ConversionModel.load(spark, str(tmp_path))
    features_df = conversion.build_user_features(users_df, events_df)
    rescored = rows_of(features_df, "user_id", model.chance("test"))
    assert rescored == rows_of(scores_df, "user_id", "p_test")


def test_propensity_has_no_label_leakage_from_own_fold_or_test_arm(spark, tmp_path):
    marks, base_events = make_uplift_logs(users=400)

    def compute_scores(events):
        logs = make_exposures(spark, marks), make_events(spark, events)
        return conversion.propensity_scores(*logs, str(tmp_path))

    before_df = compute_scores(base_events)
    held_out_users = before_df.where("fold = 0 OR arm = 'test'").collect()
    after_df = compute_scores(
        base_events + [make_event(user.user_id, 5) for user in held_out_users]
    )
    for condition, expect_unchanged in (("fold = 0", True), ("fold = 1", False)):
        old, new = (
            rows_of(df.where(condition), "user_id", "score")
            for df in (before_df, after_df)
        )
        assert (old == new) is expect_unchanged


def test_scores_are_null_only_without_training_users(spark, tmp_path):
    marks = [mark(0, "control"), *(mark(user, "test") for user in range(1, 30))]
    logs = make_exposures(spark, marks), make_events(spark, [])
    users = (
        conversion.propensity_scores(*logs, str(tmp_path))
        .toPandas()
        .set_index("user_id")
    )
    assert (users.score.isna() == (users.fold == users.fold[make_device_id(0)])).all()
    assert users.score.dropna().between(0, 0.5).all()

    lifts = conversion.lift_scores(*logs, str(tmp_path)).toPandas().set_index("user_id")
    assert lifts.p_test.notna().all()
    assert (
        lifts.p_control.isna() == (lifts.fold == lifts.fold[make_device_id(0)])
    ).all()


@pytest.mark.parametrize(
    "query", [targeting.individual_lift_scores, targeting.behaviour_clusters]
)
def test_training_is_deterministic_across_session_configs(
    spark, strained_spark, awkward_dir, query
):
    assert rows_of(query(spark, awkward_dir)) == rows_of(
        query(strained_spark, awkward_dir)
    )


@pytest.mark.parametrize("size", [3, 257])
def test_gain_curve_matches_sorted_list_reference(strained_spark, size):
    rng = np.random.default_rng(size)
    users = [
        (
            make_device_id(n),
            (None, -0.1, 0.0, 0.2)[score_index],
            ("test", "control")[arm > 2],
            bool(outcome > 1),
        )
        for n, (score_index, arm, outcome) in enumerate(
            rng.integers(0, 4, (size, 3)).tolist()
        )
    ]
    ranked = sorted(users, key=lambda user: (user[1] is None, -(user[1] or 0), user[0]))
    expected = []
    for percent in range(10, 101, 10):
        top = ranked[: -(-size * percent // 100)]
        test, control = (
            [user[3] for user in top if user[2] == arm] for arm in ("test", "control")
        )
        gain = (
            sum(test) - sum(control) * len(test) / len(control)
            if test and control
            else None
        )
        expected.append(
            (percent, len(top), len(test), len(control), sum(test), sum(control), gain)
        )

    schema = "user_id string, lift_score double, arm string, converted boolean"
    curve_df = conversion.gain_curve(create_local_df(strained_spark, users, schema))
    assert_same_rows(rows_of(curve_df), expected)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_behaviour_clusters_converge_with_lower_inertia_than_activity_buckets(
    spark, sample_dir, awkward_dir, tables
):
    data_dir = sample_dir("sf0.01") if tables == "sample" else awkward_dir
    users = with_histories(targeting.behaviour_clusters(spark, data_dir), data_dir)
    points = np.log1p(users[BEHAVIOUR_EVENTS])

    def inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(users.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert set(users.cluster_id) <= set(range(5))
    assert (
        centroids.index[distances.argmin(axis=1)] == users.cluster_id
    ).mean() >= 0.98
    assert inertia(users.cluster_id) < inertia(
        users[BEHAVIOUR_EVENTS].sum(axis=1).clip(upper=4)
    )
    assert users.groupby(BEHAVIOUR_EVENTS).cluster_id.nunique().max() == 1
    for _, cluster in users.groupby("cluster_id"):
        test_rate = cluster.has_converted[cluster.is_test].mean()
        control_rate = cluster.has_converted[~cluster.is_test].mean()
        assert cluster.cluster_lift.to_numpy() == pytest.approx(
            test_rate - control_rate, nan_ok=True
        )


@pytest.mark.parametrize(
    "estimates, between",
    [
        ([0.3], 0),
        ([0.1, 0.1, 0.11], 0),
        ([-1.0, 0.0, 1.0], 0.99),
        ([0.0, 2e4], 2e8 - 0.01),
    ],
)
def test_shrinkage_with_equal_variances_matches_closed_form(spark, estimates, between):
    df = create_local_df(
        spark, [(e, 0.01) for e in estimates], "estimate double, variance double"
    )
    mean = float(np.mean(estimates))
    expected = [
        (between, mean, mean + (e - mean) * between / (between + 0.01))
        for e in estimates
    ]
    assert_same_rows(
        rows_of(shrink_estimates(df), "between_variance", "common", "shrunk"), expected
    )


def test_fits_report_non_convergence(spark):
    points_df = spark.range(20).selectExpr("double(id) AS x")
    (fit,) = fit_logistic(points_df.coalesce(1), "x > 9", ["1", "x"])
    assert not fit.settled
    with pytest.raises(ArithmeticError, match="did not settle"):
        k_means(points_df, ["x"], start="int(x > 0)", max_passes=2)


def test_budget_split_equalises_marginal_returns_within_bounds(spark):
    rows = [
        (1, 100, 1.0, 0.6),
        (2, 100, 1.2, 0.4),
        (3, 10, 50.0, 0.5),
        (4, 40, 0.0, 0.5),
    ]
    schema = "campaign_id int, spend int, expected_iroas double, elasticity double"
    split_df = optimize_budget_split(create_local_df(spark, rows, schema), max_change=2)
    _, spend, iroas, elasticity, factor = np.array(rows_of(split_df)).T

    assert spend @ factor == pytest.approx(250, rel=1e-12)
    assert factor[2:] == pytest.approx([2, 0.5])
    marginal_returns = iroas * elasticity * factor ** (elasticity - 1)
    assert marginal_returns[0] == pytest.approx(marginal_returns[1])


def plan_for_cohorts(spark, cohorts):
    """Return the budget plan for cohorts of (campaign, week, spend, daily incremental revenue).

    Amounts are in euros per test user.
    """
    exposures = [touch(0, "test", 0, 5 * EURO, campaign=9)]
    purchases = [make_event(0, 0, file_day=28)]
    for campaign, week, spend, daily_uplift in cohorts:
        for arm in ("test", "control") * 100:
            user, second = len(exposures), week * 7 * DAY
            exposures.append(mark(user, arm, second, campaign))
            purchases.append(
                make_event(user, second + 1, user % 7 * EURO // 10 + week * EURO)
            )
            if arm == "test":
                exposures.append(touch(user, arm, second, spend * EURO, campaign))
                uplift_by_day = enumerate(daily_uplift)
                purchases += [
                    make_event(user, second + 1 + n * DAY, int(x * EURO))
                    for n, x in uplift_by_day
                ]
    plan_df = reallocate_budget(
        make_exposures(spark, exposures), make_purchases(spark, purchases)
    )
    return plan_df.orderBy("campaign_id").collect()


def test_budget_model_recovers_elasticity_per_campaign(spark):
    cohorts = [
        (campaign, week, spend, [2 * spend**elasticity])
        for campaign, elasticity in ((1, 0.3), (2, 0.7))
        for week, spend in enumerate((1, 4, 16))
    ]
    flat, steep, unmeasured = plan_for_cohorts(spark, cohorts)
    assert (flat.elasticity, steep.elasticity) == pytest.approx((0.3, 0.7), abs=0.02)
    assert max(flat.elasticity_error, steep.elasticity_error) < 0.03
    assert (
        flat.proposed_spend
        < flat.current_spend
        == steep.current_spend
        < steep.proposed_spend
    )
    assert (unmeasured.proposed_spend, unmeasured.expected_iroas) == (5, None)


def test_cohort_age_does_not_confound_elasticity(spark):
    cohorts = [
        (1, week, spend, [0.1] * (28 - 7 * week))
        for week, spend in enumerate((4, 2, 1))
    ]
    assert plan_for_cohorts(spark, cohorts)[0].elasticity < 0.15


def test_trials_recover_elasticity_despite_cohort_trends_in_spend_and_revenue(spark):
    rng, trials, purchases = (
        np.random.default_rng(0),
        [],
        [(at(0), make_device_id(0), 0, day(60))],
    )
    for user in range(1, 6000):
        week, campaign = user % 3, user % 2
        spend = int(
            rng.choice([0, 1, 4, 16], p=np.array([4 - week, 3, 2, 1 + week]) / 10)
        )
        revenue_eur = 5 * week + 2 * spend ** (0.3, 0.7)[campaign] + rng.normal()
        trials += [
            (at(week * 7 * DAY), make_device_id(user), campaign, spend * EURO, day(0))
        ] * 2
        purchases.append(
            (
                at(week * 7 * DAY + 1),
                make_device_id(user),
                int(revenue_eur * EURO),
                day(0),
            )
        )
        purchases.append(
            (at((week * 7 + 15) * DAY), make_device_id(user), spend * EURO, day(0))
        )
    plan = reallocate_trial_budget(
        create_local_df(spark, trials, SCHEMAS["spend_trials"]),
        create_local_df(spark, purchases, SCHEMAS["trial_purchases"]),
    ).toPandas()
    assert list(plan.sort_values("campaign_id").elasticity) == pytest.approx(
        [0.3, 0.7], abs=0.03
    )
    assert plan.current_spend.sum() == sum(row[3] for row in trials) / 2 / EURO


@pytest.mark.parametrize("query", ["budget_reallocation", "trial_budget_reallocation"])
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_reallocation_preserves_total_spend_without_reducing_expected_revenue(
    spark, sample_dir, awkward_dir, tables, query
):
    data_dir = sample_dir("sf0.1") if tables == "sample" else awkward_dir
    plan = getattr(targeting, query)(spark, data_dir).toPandas()
    assert plan.proposed_spend.sum() == pytest.approx(plan.current_spend.sum())
    assert (
        (plan.proposed_spend / plan.current_spend).between(0.5 - 1e-9, 2 + 1e-9).all()
    )
    gain = (
        plan.proposed_incremental_revenue.sum() - plan.current_incremental_revenue.sum()
    )
    assert gain >= -1e-9 * plan.current_incremental_revenue.sum()
