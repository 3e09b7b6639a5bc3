"""Model conversion probability, with and without ads, from users' pre-enrolment behaviour."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from twoarm.frames import collect_small, create_local_df, named
from twoarm.functions.literals import array_literal
from twoarm.functions.times import DAY, WEEK
from twoarm.models.logistic import fit_logistic
from twoarm.operators.cleaning import ARM_NAME, PURCHASE, is_event
from twoarm.operators.conversions import (
    AFTER_MARK,
    BEFORE_MARK,
    aggregate_events,
    in_days_before_mark,
)
from twoarm.operators.enrolment import get_enrolled_users
from twoarm.operators.metrics import (
    ARM_SIZE_AGGS,
    ARM_CONDITIONS,
    incremental,
    sum_by_arm,
)
from twoarm.operators.ordering import Ordered, RunningAggregate
from twoarm.scratch import materialize
from twoarm.sources.batch_tables import publish, read_published

FOLDS = 5
BROWSING_EVENTS = ("app_open", "view_item", "add_to_cart")

# Ridge penalties. The treatment effect is small relative to noise, so its terms are penalized more.
_INTERCEPT_PENALTY = 0.01
_BASELINE_PENALTY = 2.0
_SHIFT_PENALTY = 30.0

# Newton's method converges quadratically, so a final step this small leaves negligible error.
_STEP_TOLERANCE = 1e-3
# Round coefficients so that the order of a distributed sum does not affect the scores.
_DECIMALS = 6

_MODEL_SCHEMA = "arm string, fold int, term string, formula string, coefficient double"
_SCORED_USER_COLUMNS = ("user_id", f"{ARM_NAME} AS arm", "converted", "fold")


def build_user_features(
    users: DataFrame, events: DataFrame, revenue_event: str = PURCHASE
) -> DataFrame:
    """Add model inputs to rows of ``user_id`` and ``mark_ts``.

    Adds features aggregated from the events before ``mark_ts``, the label ``converted``, and
    ``fold``, which depends only on the user id.
    """
    is_prior_purchase = f"{BEFORE_MARK} AND {is_event(revenue_event)}"
    aggs = {
        "converted": f"count_if({AFTER_MARK} AND {is_event(revenue_event)}) > 0",
        "all_events": f"count_if({BEFORE_MARK})",
        "week_events": f"count_if({in_days_before_mark(7)})",
        **{
            event: f"count_if({BEFORE_MARK} AND {is_event(event)})"
            for event in BROWSING_EVENTS
        },
        "purchases": f"count_if({is_prior_purchase})",
        "idle_days": f"(mark_ts - max(ts) FILTER (WHERE {BEFORE_MARK})) / {DAY}",
        "fold": f"int(pmod(xxhash64('fold', user_id), {FOLDS}))",
    }
    return aggregate_events(users, events, aggs, "user_id")


@dataclass(frozen=True)
class ConversionModel:
    """Logistic conversion models, one per arm and fold, each trained with that fold held out.

    Attributes:
        terms: The SQL formula of each term, over the columns from ``build_user_features``.
        coefficients: A coefficient per term for each (arm, fold) that had training users.
    """

    terms: Mapping[str, str]
    coefficients: Mapping[tuple[str, int], Mapping[str, float]]

    @classmethod
    def learn(cls, user_features: DataFrame) -> "ConversionModel":
        """Fit models for the arms present in ``user_features``.

        With two arms, both share a baseline and the test arm adds a penalized interaction for every
        term. The estimated difference is then far less noisy than with two separate models.
        """
        group_stats = user_features.groupBy(*named(arm=ARM_NAME), "fold").agg(
            *named(users="count(*)", days=f"sum(mark_ts DIV {DAY})")
        )
        groups = collect_small(group_stats, "arms and folds")
        if not groups:
            return cls({}, {})
        num_users = sum(group.users for group in groups)
        terms = _feature_expressions(
            middle_day=sum(group.days for group in groups) // num_users
        )
        feature_exprs = list(terms.values())
        penalties = [_INTERCEPT_PENALTY] + [_BASELINE_PENALTY] * (len(terms) - 1)
        if len({group.arm for group in groups}) == 2:
            feature_exprs += [f"if(is_test, {term}, 0)" for term in terms.values()]
            penalties += [_INTERCEPT_PENALTY] + [_SHIFT_PENALTY] * (len(terms) - 1)
        train_filters = [f"fold <> {fold}" for fold in range(FOLDS)]
        fits = fit_logistic(
            user_features,
            "converted",
            feature_exprs,
            train_filters,
            penalties,
            _STEP_TOLERANCE,
        )
        if not all(fit.settled for fit in fits):
            raise ArithmeticError("the conversion model did not settle")

        coefficients = {}
        for fold, fit in enumerate(fits):
            baseline, *interactions = fit.coefficients.reshape(-1, len(terms))
            for arm in {group.arm for group in groups if group.fold != fold}:
                values = np.around(
                    baseline + sum(interactions) * (arm == "test"), _DECIMALS
                )
                coefficients[arm, fold] = dict(zip(terms, values.tolist(), strict=True))
        return cls(terms, coefficients)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ConversionModel":
        """Load the latest model saved at ``path``."""
        terms, coefficients = {}, {}
        for row in collect_small(read_published(spark, path), "coefficients"):
            terms[row.term] = row.formula
            coefficients.setdefault((row.arm, row.fold), {})[row.term] = row.coefficient
        return cls(terms, coefficients)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a small table, replacing any existing model at ``path``."""
        rows = (
            (arm, fold, term, self.terms[term], coefficient)
            for (arm, fold), by_term in self.coefficients.items()
            for term, coefficient in by_term.items()
        )
        publish(create_local_df(spark, rows, _MODEL_SCHEMA).coalesce(1), path)

    def chance(self, arm: str) -> str:
        """Return the conversion probability in ``arm`` as SQL over ``build_user_features`` columns.

        Predictions are out-of-fold, and null if there is no model for the user's fold.
        """
        by_fold = [self.coefficients.get((arm, fold), {}) for fold in range(FOLDS)]
        log_odds = " + ".join(
            f"{array_literal((model.get(term) for model in by_fold), 'double')}[fold] * ({formula})"
            for term, formula in sorted(self.terms.items())
        )
        return f"1 / (1 + exp(-({log_odds or 'double(NULL)'})))"


def propensity_scores(
    exposures: DataFrame,
    events: DataFrame,
    model_path: str,
    revenue_event: str = PURCHASE,
) -> DataFrame:
    """Predict each enrolled user's conversion probability without ads, and save the model."""
    user_features = _build_enrolled_features(exposures, events, revenue_event)
    model = ConversionModel.learn(user_features.filter("NOT is_test"))
    model.save(user_features.sparkSession, model_path)
    return user_features.selectExpr(
        *_SCORED_USER_COLUMNS, f"{model.chance('control')} AS score"
    )


def lift_scores(
    exposures: DataFrame,
    events: DataFrame,
    model_path: str,
    revenue_event: str = PURCHASE,
) -> DataFrame:
    """Predict each enrolled user's lift in conversion probability from ads, and save the model."""
    user_features = _build_enrolled_features(exposures, events, revenue_event)
    model = ConversionModel.learn(user_features)
    model.save(user_features.sparkSession, model_path)
    probabilities = (f"{model.chance(arm)} AS p_{arm}" for arm in ARM_CONDITIONS)
    return user_features.selectExpr(
        *_SCORED_USER_COLUMNS, *probabilities, "p_test - p_control AS lift_score"
    )


def gain_curve(scores: DataFrame) -> DataFrame:
    """Compute incremental converters in the top 10%, 20% ... 100% of users by ``lift_score``."""
    sort_keys = {
        "unscored": "lift_score IS NULL",
        "shortfall": "-lift_score",
        "user_id": "user_id",
    }
    users = scores.select(*named(**sort_keys, is_test="arm = 'test'"), "converted")
    counts = {**ARM_SIZE_AGGS, **sum_by_arm(converters="int(converted)")}
    return (
        Ordered.by(users, *sort_keys)
        .with_running(
            place=RunningAggregate("sum", "1"),
            everyone=RunningAggregate("sum", "1", "all"),
        )
        .rows.groupBy(*named(tenth="int(10 * (place - 1) DIV everyone) + 1"))
        .agg(*named(**counts))
        .selectExpr("*", "explode(sequence(10 * tenth, 100, 10)) AS top_percent")
        .groupBy("top_percent")
        .agg(
            *named(
                users="sum(test_users + control_users)",
                **{c: f"sum({c})" for c in counts},
            )
        )
        .selectExpr("*", f"{incremental('converters')} AS incremental_converters")
    )


def adjusted_odds_ratios(
    exposures: DataFrame, events: DataFrame, revenue_event: str = PURCHASE
) -> DataFrame:
    """Estimate the effect of ads on conversion odds, controlling for pre-enrolment activity.

    The estimates are null if the fit does not converge, for example under perfect separation.
    """
    in_lookback = in_days_before_mark()
    is_purchase = is_event(revenue_event)
    aggs = {
        "converted": f"count_if({AFTER_MARK} AND {is_purchase}) > 0",
        "events": f"count_if({in_lookback})",
        "purchases": f"count_if({in_lookback} AND {is_purchase})",
    }
    users = aggregate_events(get_enrolled_users(exposures), events, aggs)
    user_counts = materialize(
        users.groupBy("is_test", *aggs).agg(*named(users="count(*)"))
    )
    terms = {
        "intercept": "1",
        "is_test": "is_test",
        "prior_events": "log1p(events)",
        "prior_purchases": "log1p(purchases)",
    }
    (fit,) = fit_logistic(
        user_counts, "converted", list(terms.values()), weights=["users"]
    )
    estimates = zip(terms, fit.coefficients, fit.std_errors, strict=True)
    if not (fit.weight and fit.settled):
        estimates = ((term, None, None) for term in terms)
    schema = "term string, coefficient double, std_error double"
    return create_local_df(user_counts.sparkSession, estimates, schema).selectExpr(
        "*", "exp(coefficient) AS odds_ratio"
    )


def _build_enrolled_features(
    exposures: DataFrame, events: DataFrame, revenue_event: str
) -> DataFrame:
    return materialize(
        build_user_features(
            get_enrolled_users(exposures, "user_id"), events, revenue_event
        )
    )


def _feature_expressions(middle_day: int) -> dict[str, str]:
    """Return SQL expressions for pre-enrolment activity, recency and enrolment date.

    The date is included because users who enrol later have less time to convert.
    """
    centred_weeks = f"((mark_ts - {middle_day * DAY}L) / {WEEK})"
    count_cols = ("all_events", "week_events", *BROWSING_EVENTS, "purchases")
    return {
        "intercept": "1",
        **{col: f"log1p({col})" for col in count_cols},
        "has_bought": "int(purchases > 0)",
        "was_seen": "int(idle_days IS NOT NULL)",
        "seen_this_week": "int((idle_days <= 7) IS TRUE)",
        "seen_today": "int((idle_days <= 1) IS TRUE)",
        "mark_week": f"asinh({centred_weeks})",
        "mark_week_squared": f"pow(asinh({centred_weeks}), 2)",
    }
