"""Estimate how each campaign's incremental revenue responds to spend.

A user's incremental revenue is modelled as ``level * spend ** elasticity``, which gives diminishing
returns. It is measured within weekly enrolment cohorts over a fixed follow-up window, so neither
cohort age nor purchase propensity confounds the response to spend. Each campaign has its own
elasticity, shrunk towards that of the other campaigns; the weaker its data, the more it is shrunk.
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from twoarm.frames import collect_small, named
from twoarm.functions.hashing import user_key
from twoarm.functions.literals import array_literal, literal
from twoarm.functions.money import micros_to_units
from twoarm.functions.times import DAY, utc_date, week_start
from twoarm.operators.cleaning import IS_MARK, IS_SPEND, OUTCOME_LOG, is_valid
from twoarm.operators.conversions import AFTER_MARK, aggregate_events
from twoarm.operators.enrolment import get_enrolled_users
from twoarm.scratch import materialize

TRIAL_DAYS = 14

_ELASTICITY_GRID = np.linspace(0.1, 0.9, 33)
# Candidate standard deviations of the campaign elasticities around their common mean.
_PRIOR_STDDEVS = (0.05, 0.1, 0.2, 0.4)
_MIN_VARIANCE = 1e-6
_CELL_AGGREGATES = {
    "users": "count(*)",
    "revenue": "avg(revenue)",
    "scatter": "var_pop(revenue) * count(*)",
}
_COHORT_KEY = {"cohort": week_start(utc_date("mark_ts"))}


def holdout_cells(
    exposures: DataFrame, outcomes: DataFrame, follow_up_days: int
) -> DataFrame:
    """Count ``users`` and average their ``spend`` and ``revenue`` per campaign, cohort and arm.

    Each user is attributed to the campaign of their first mark, along with all spend on them in
    the next ``follow_up_days``. Users whose window is not fully covered by outcomes are excluded.
    """
    first_campaign = (
        f"(min(struct(ts, campaign_id)) FILTER (WHERE {IS_MARK})).campaign_id"
    )
    users = get_enrolled_users(exposures, campaign_id=first_campaign).filter(
        "campaign_id IS NOT NULL"
    )
    costs = exposures.filter(IS_SPEND).select("user_key", "ts", "cost_micros")
    events = outcomes.select("user_key", "ts", "revenue_micros").unionByName(
        costs, True
    )
    user_totals = aggregate_events(
        _filter_fully_observed(users, outcomes, follow_up_days),
        events,
        {
            "revenue": _sum_within_days("revenue_micros", AFTER_MARK, follow_up_days),
            "spend": _sum_within_days(
                "cost_micros", "is_test AND ts >= mark_ts", follow_up_days
            ),
        },
    )
    cells = user_totals.groupBy("campaign_id", *named(**_COHORT_KEY), "is_test")
    return cells.agg(*named(spend="avg(spend)", **_CELL_AGGREGATES))


def trial_devices(trials: DataFrame) -> DataFrame:
    """Return devices assigned exactly one campaign and spend amount, with their enrolment time."""
    assignments = _filter_valid_rows(trials).filter(
        "campaign_id IS NOT NULL AND spend_eur >= 0"
    )
    return (
        assignments.groupBy("user_key")
        .agg(
            *named(
                mark_ts="min(ts)",
                campaign_id="min(campaign_id)",
                spend=micros_to_units("min(spend_eur)"),
                is_single="min(campaign_id) = max(campaign_id) AND min(spend_eur) = max(spend_eur)",
            )
        )
        .filter("is_single")
    )


def trial_cells(devices: DataFrame, purchases: DataFrame) -> DataFrame:
    """Aggregate trials like ``holdout_cells``, with a cell per randomly assigned spend amount."""
    purchases = _filter_valid_rows(purchases)
    device_totals = aggregate_events(
        _filter_fully_observed(devices, purchases, TRIAL_DAYS),
        purchases,
        {"revenue": _sum_within_days("revenue_eur", AFTER_MARK, TRIAL_DAYS)},
    )
    return device_totals.groupBy("campaign_id", *named(**_COHORT_KEY), "spend").agg(
        *named(**_CELL_AGGREGATES)
    )


def fit_response_curves(cells: DataFrame) -> DataFrame:
    """Estimate elasticity and return on spend for each campaign whose spend varies within a cohort.

    ``elasticity`` and ``elasticity_error`` are the mean and standard deviation of the posterior.
    ``estimate`` is the fitted incremental revenue per unit spent, with its sampling ``variance``.
    """
    cells = materialize(cells)
    # Pool the per-user variance, because small campaigns have too little data to estimate it.
    (pooled_variance,) = cells.selectExpr(
        "try_divide(sum(scatter), sum(users - 1))"
    ).first()
    noise_variance = literal(max(pooled_variance or 0.0, _MIN_VARIANCE))
    fits = materialize(_fit_elasticity_grid(cells, noise_variance))
    prior = array_literal(_estimate_common_prior(fits), "double")

    def weighted_mean(expr: str) -> str:
        return f"sum(weight * {expr}) / sum(weight)"

    posterior_var = (
        f"{weighted_mean('pow(candidate, 2)')} - pow({weighted_mean('candidate')}, 2)"
    )
    return (
        fits.selectExpr("*", f"likelihood * {prior}[place] AS weight")
        .groupBy("campaign_id")
        .agg(
            *named(
                elasticity=weighted_mean("candidate"),
                elasticity_error=f"sqrt(greatest({posterior_var}, 0))",
                estimate=weighted_mean("estimate"),
                variance=weighted_mean("variance"),
            )
        )
    )


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    derived_columns = named(ts="unix_seconds(ts)", user_key=user_key("user_id"))
    other_columns = (column for column in df.columns if column not in ("ts", "user_id"))
    return df.filter(is_valid(OUTCOME_LOG)).select(*derived_columns, *other_columns)


def _filter_fully_observed(
    users: DataFrame, outcomes: DataFrame, days: int
) -> DataFrame:
    (end_ts,) = outcomes.selectExpr(f"(unix_date(max(file_day)) + 1L) * {DAY}").first()
    return users.filter(f"mark_ts + {days * DAY} < {literal(end_ts)}")


def _sum_within_days(micros_column: str, start_condition: str, days: int) -> str:
    in_window = f"{start_condition} AND ts <= mark_ts + {days * DAY}"
    return micros_to_units(
        f"coalesce(sum({micros_column}) FILTER (WHERE {in_window}), 0)"
    )


def _fit_elasticity_grid(cells: DataFrame, noise_variance: str) -> DataFrame:
    """Fit each campaign's level by within-cohort least squares, per ``candidate`` elasticity."""
    candidates = (
        f"posexplode({array_literal(_ELASTICITY_GRID, 'double')}) AS (place, candidate)"
    )
    group_keys = ["campaign_id", "place", "candidate"]
    dose_comoment = "sum(users * dose * {0}) - sum(users * dose) * sum(users * {0}) / sum(users)".format
    return (
        cells.selectExpr("*", candidates)
        .selectExpr("*", "pow(greatest(spend, 0), candidate) AS dose")
        .groupBy(*group_keys, "cohort")
        .agg(
            *named(
                varies="max(dose) > min(dose)",
                spread=dose_comoment("dose"),
                gain=dose_comoment("revenue"),
                doses="sum(users * dose)",
                spent="sum(users * greatest(spend, 0))",
            )
        )
        .filter("varies AND spread > 0")
        .groupBy(*group_keys)
        .agg(
            *named(
                spread="sum(spread)", gain="sum(gain)", scale="sum(doses) / sum(spent)"
            )
        )
        .selectExpr(
            "*",
            f"pow(greatest(gain, 0), 2) / spread / {noise_variance} / 2 AS evidence",
        )
        .selectExpr(
            *group_keys,
            "gain / spread * scale AS estimate",
            f"{noise_variance} / spread * scale * scale AS variance",
            "exp(evidence - max(evidence) OVER (PARTITION BY campaign_id)) AS likelihood",
        )
    )


def _estimate_common_prior(fits: DataFrame) -> np.ndarray:
    """Average Gaussian priors on the grid, weighted by marginal likelihood across all campaigns."""
    means, stddevs = np.array(list(product(_ELASTICITY_GRID[::4], _PRIOR_STDDEVS))).T[
        :, :, None
    ]
    priors = np.exp(-(((_ELASTICITY_GRID - means) / stddevs) ** 2) / 2)
    priors /= priors.sum(axis=1, keepdims=True)
    prior_prob = f"{array_literal(priors.ravel(), 'double')}[curve * {len(_ELASTICITY_GRID)} + place]"
    evidence = (
        fits.selectExpr("*", f"explode(sequence(0, {len(priors) - 1})) AS curve")
        .groupBy("curve", "campaign_id")
        .agg(*named(chance=f"sum(likelihood * {prior_prob})"))
        .groupBy("curve")
        .agg(*named(log_chance="sum(ln(chance))"))
    )
    log_likelihoods = np.zeros(len(priors))
    for prior_index, log_likelihood in collect_small(evidence, "curves"):
        log_likelihoods[prior_index] = log_likelihood
    return np.average(
        priors, axis=0, weights=np.exp(log_likelihoods - log_likelihoods.max())
    )
