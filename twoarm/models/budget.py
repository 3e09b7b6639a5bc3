"""Optimize the allocation of a fixed total budget across campaigns.

Budget shifts to the campaigns with the highest marginal return, based on the curves fitted in
``response``. Changes are capped because the curves extrapolate poorly far from observed spend.
"""

import math

import numpy as np
from pyspark.sql import DataFrame

from twoarm.frames import collect_small, named, sum_columns
from twoarm.functions.literals import array_literal, literal
from twoarm.functions.money import micros_to_units, sum_micros
from twoarm.models.response import (
    fit_response_curves,
    holdout_cells,
    trial_cells,
    trial_devices,
)
from twoarm.models.shrinkage import posterior_spread, shrink_estimates
from twoarm.operators.cleaning import IS_SPEND
from twoarm.operators.enrolment import first_marks, exclude_users
from twoarm.scratch import materialize

_LEVELS_PER_PASS = 64
_LEVEL_PASSES = 3


def reallocate_budget(
    exposures: DataFrame,
    outcomes: DataFrame,
    max_change: float = 2.0,
    follow_up_days: int = 7,
) -> DataFrame:
    """Run ``propose_budget`` on a holdout test, using the same spend definition as the report.

    Spend per user varies across a campaign's cohorts but was not randomized, so treat the proposal
    as a hypothesis for the next test.
    """
    paid_exposures = exposures.filter(f"{IS_SPEND} AND campaign_id IS NOT NULL")
    valid_exposures = exclude_users(
        paid_exposures, first_marks(exposures).filter("contaminated")
    )
    spend = valid_exposures.groupBy("campaign_id").agg(
        *named(spend=micros_to_units(sum_micros("cost_micros")))
    )
    return propose_budget(
        spend, holdout_cells(exposures, outcomes, follow_up_days), max_change
    )


def reallocate_trial_budget(
    trials: DataFrame, purchases: DataFrame, max_change: float = 2.0
) -> DataFrame:
    """Run ``propose_budget`` on trials with randomized spend per device."""
    devices = materialize(trial_devices(trials))
    spend = devices.groupBy("campaign_id").agg(*sum_columns("spend"))
    return propose_budget(spend, trial_cells(devices, purchases), max_change)


def propose_budget(spend: DataFrame, cells: DataFrame, max_change: float) -> DataFrame:
    """Return the response estimates and current and proposed budget per campaign with ``spend``.

    ``expected_iroas`` is the observed return shrunk towards the pooled one to avoid fitting noise.
    No budget changes by more than a factor of ``max_change``, and a campaign whose return cannot
    be estimated keeps its current budget. The total budget is unchanged.
    """
    funded = spend.filter("spend > 0")
    campaigns = materialize(
        funded.join(fit_response_curves(cells), "campaign_id", "left")
    )
    shrunk = shrink_estimates(
        campaigns.filter("estimate IS NOT NULL"), posterior_spread
    )
    expected_returns = shrunk.selectExpr("*", "greatest(shrunk, 0D) AS expected_iroas")
    return (
        optimize_budget_split(expected_returns, max_change)
        .unionByName(campaigns.filter("estimate IS NULL"), allowMissingColumns=True)
        .selectExpr(
            "campaign_id",
            "spend AS current_spend",
            "estimate AS observed_iroas",
            "expected_iroas",
            "elasticity",
            "elasticity_error",
            "spend * coalesce(factor, 1) AS proposed_spend",
            "spend * expected_iroas AS current_incremental_revenue",
            "current_incremental_revenue * pow(factor, elasticity) AS proposed_incremental_revenue",
        )
    )


def optimize_budget_split(campaigns: DataFrame, max_change: float) -> DataFrame:
    """Add ``factor``, the revenue-maximizing ``spend`` multiplier given return and elasticity.

    At the optimum, all campaigns that are not at a bound have the same marginal return. Its log
    (``level``) is found by refining a grid search until total spend matches the budget.
    """
    if max_change <= 1:
        raise ValueError("max_change must be greater than 1")
    log_bound = math.log(max_change)
    log_marginal_return = "ln(greatest(expected_iroas * elasticity, 1e-9))"

    def factor_at(level: str) -> str:
        log_factor = f"({log_marginal_return} - {level}) / (1 - elasticity)"
        return f"exp(least(greatest({log_factor}, {literal(-log_bound)}), {literal(log_bound)}))"

    stats = campaigns.selectExpr(
        "sum(spend)", f"min({log_marginal_return})", f"max({log_marginal_return})"
    )
    budget, min_level, max_level = stats.first()
    if budget is None:
        return campaigns.selectExpr("*", "1D AS factor")
    low = min_level - log_bound
    high = max_level + log_bound
    for _ in range(_LEVEL_PASSES):
        levels = array_literal(np.linspace(low, high, _LEVELS_PER_PASS), "double")
        spend_by_level = (
            campaigns.selectExpr("*", f"explode({levels}) AS level")
            .groupBy("level")
            .agg(*named(total=f"sum(spend * {factor_at('level')})"))
        )
        grid = sorted(collect_small(spend_by_level, "levels"))
        num_over_budget = sum(total >= budget for _, total in grid[1:-1])
        (low, spend_at_low), (high, spend_at_high) = grid[
            num_over_budget : num_over_budget + 2
        ]
    # Interpolate between the two bracketing allocations to match the budget exactly.
    spend_range = spend_at_low - spend_at_high
    weight = literal((budget - spend_at_high) / spend_range if spend_range > 0 else 0.0)
    factor_expr = f"{weight} * {factor_at(literal(low))} + (1 - {weight}) * {factor_at(literal(high))}"
    return campaigns.selectExpr("*", f"{factor_expr} AS factor")
