"""Random-effects shrinkage of many noisy estimates towards their pooled mean.

Each row has an ``estimate`` and its sampling ``variance``. The amount of shrinkage depends on the
between-group variance of the true values, for which this module provides two estimators.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from twoarm.frames import collect_small, named, with_summary_columns
from twoarm.functions.literals import array_literal, literal
from twoarm.scratch import materialize

_TOLERANCE = 1e-11
_MAX_ITERATIONS = 100
# Grid for the between-group variance, as logs of its ratio to the harmonic mean sampling variance.
_LOG_RATIOS = np.linspace(math.log(1e-2), math.log(1e6), 81)


def paule_mandel_spread(estimates: DataFrame) -> float:
    """Return the between-group variance at which the Q statistic equals its degrees of freedom.

    See Paule and Mandel (1982). Uses Newton's method on 1/Q, which is nearly linear. Residuals
    are centred on the previous iteration's weighted mean for numerical stability.
    """
    moments = {
        f"w{power}_e{moment}": f"sum(pow(weight, {power}) * pow(error, {moment}))"
        for power in (1, 2)
        for moment in (0, 1, 2)
    }
    aggregates = named(freedom="count(*) - 1", **moments)
    between_var = mean = lower_bound = 0.0
    for _ in range(_MAX_ITERATIONS):
        terms = named(
            weight=f"1 / (variance + {literal(between_var)})",
            error=f"estimate - {literal(mean)}",
        )
        sums = estimates.select(*terms).agg(*aggregates).first()
        if sums.freedom < 1:
            return 0.0
        mean_shift = sums.w1_e1 / sums.w1_e0
        q_statistic = sums.w1_e2 - mean_shift * sums.w1_e1
        excess = q_statistic - sums.freedom
        if abs(excess) <= _TOLERANCE * sums.freedom or (
            between_var == 0 and excess < 0
        ):
            return between_var
        if excess > 0:
            lower_bound = between_var
        neg_derivative = (
            sums.w2_e2 - 2 * mean_shift * sums.w2_e1 + mean_shift**2 * sums.w2_e0
        )
        proposed = between_var + q_statistic / sums.freedom * excess / neg_derivative
        between_var = (
            proposed if proposed > lower_bound else (between_var + lower_bound) / 2
        )
        mean += mean_shift
    raise ArithmeticError(
        f"the between-variance did not settle in {_MAX_ITERATIONS} passes"
    )


def posterior_spread(estimates: DataFrame) -> float:
    """Estimate the between-group variance from the posterior mean of its log.

    Uses the restricted likelihood with a flat prior on the log scale. For non-empty input the
    result is never exactly 0, and a large number of uninformative estimates does not dilute it.
    """
    (typical_var,) = estimates.selectExpr("1 / avg(1 / variance)").first()
    if typical_var is None:
        return 0.0
    q_statistic = "sum(weight * estimate * estimate) - pow(sum(weight * estimate), 2) / sum(weight)"
    likelihoods = (
        estimates.selectExpr(
            "*", f"explode({array_literal(_LOG_RATIOS, 'double')}) AS log_ratio"
        )
        .selectExpr(
            "*", f"1 / (variance + {literal(typical_var)} * exp(log_ratio)) AS weight"
        )
        .groupBy("log_ratio")
        .agg(
            *named(
                log_likelihood=f"(sum(ln(weight)) - ln(sum(weight)) - ({q_statistic})) / 2"
            )
        )
    )
    return typical_var * math.exp(posterior_mean(likelihoods, default=0.0))


def shrink_estimates(
    estimates: DataFrame,
    variance_estimator: Callable[[DataFrame], float] = paule_mandel_spread,
) -> DataFrame:
    """Add ``between_variance``, the pooled mean ``common`` and each row's ``shrunk`` estimate."""
    estimates = materialize(estimates)
    df = estimates.selectExpr(
        "*", f"{literal(variance_estimator(estimates))} AS between_variance"
    )
    weight = "(1 / (variance + between_variance))"
    pooled_mean = df.selectExpr(f"sum(estimate * {weight}) / sum({weight}) AS common")
    shrunk_expr = (
        f"common + (estimate - common) * between_variance * {weight} AS shrunk"
    )
    return with_summary_columns(df, pooled_mean).selectExpr("*", shrunk_expr)


def posterior_mean(likelihoods: DataFrame, default: float) -> float:
    """Return the posterior mean under a uniform prior, given (candidate, log likelihood) rows."""
    rows = sorted(collect_small(likelihoods, "candidates"))
    if not rows:
        return default
    candidates, log_likelihood = np.array(rows).T
    return float(
        np.average(candidates, weights=np.exp(log_likelihood - log_likelihood.max()))
    )
