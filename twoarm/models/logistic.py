"""Logistic regression by Newton's method, fitting all cross-validation folds simultaneously.

Fitting the folds sequentially would scan the users once per fold and iteration. Instead, every
task accumulates each model's gradient and information matrix, and only those sums are collected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twoarm.frames import named

_MAX_ITERATIONS = 40
_STEP_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LogisticFit:
    """The estimates of one model and the total weight of its training rows.

    If ``settled`` is false, the fit did not converge and its estimates are invalid; the outcome
    may be perfectly separable.
    """

    coefficients: np.ndarray
    std_errors: np.ndarray
    weight: float
    settled: bool


def fit_logistic(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    weights: Sequence[str] = ("1",),
    penalties: Sequence[float] | None = None,
    tolerance: float = _STEP_TOLERANCE,
) -> list[LogisticFit]:
    """Fit one model per expression in ``weights``; a weight of 0 excludes a row from that model.

    ``label`` and ``features`` are also SQL expressions, so the feature ``1`` is an intercept.
    ``penalties`` are per-feature ridge penalties; without them this is a maximum likelihood fit.
    """
    input_exprs = [label, *weights, *features]
    training_df = df.selectExpr(
        *(f"double({expr}) AS c{i}" for i, expr in enumerate(input_exprs))
    )
    ridge = (
        np.zeros(len(features)) if penalties is None else np.asarray(penalties, float)
    )

    best_coefs = np.zeros((len(weights), len(features)))
    best_loss = np.full(len(weights), np.inf)
    step = np.zeros_like(best_coefs)
    for _ in range(_MAX_ITERATIONS):
        coefs = best_coefs + step
        total_weight, loss, gradient, information = _aggregate_newton_stats(
            training_df, coefs
        )
        loss += coefs**2 @ ridge / 2
        covariance = np.linalg.pinv(information + np.diag(ridge), hermitian=True)
        newton_step = np.einsum("mij,mj->mi", covariance, gradient - ridge * coefs)
        # Backtrack: if a step increased a model's loss, halve it and retry.
        improved = loss <= best_loss * (1 + 1e-12)
        best_coefs = np.where(improved[:, None], coefs, best_coefs)
        best_loss = np.where(improved, loss, best_loss)
        step = np.where(improved[:, None], newton_step, step / 2)
        if np.abs(step).max() < tolerance:
            break
    std_errors = np.sqrt(np.einsum("mii->mi", covariance).clip(0))
    converged = (np.abs(step).max(axis=1) < tolerance).tolist()
    return list(
        map(LogisticFit, best_coefs + step, std_errors, total_weight, converged)
    )


def _aggregate_newton_stats(
    df: DataFrame, coefficients: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute each model's total weight, log loss, gradient and information matrix in one pass."""
    n_models, n_features = coefficients.shape
    n_stats = 2 + n_features + n_features * n_features

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_models, n_stats))
        for batch in batches:
            columns = np.array([column.to_numpy() for column in batch.columns])
            label = columns[0]
            weights = columns[1 : 1 + n_models]
            x = columns[1 + n_models :]
            for stats, weight, log_odds in zip(
                sums, weights, coefficients @ x, strict=True
            ):
                log_normaliser = np.logaddexp(0, log_odds)
                prob = np.exp(log_odds - log_normaliser)
                stats[0] += weight.sum()
                stats[1] += weight @ (log_normaliser - label * log_odds)
                stats[2 : 2 + n_features] += x @ (weight * (label - prob))
                stats[2 + n_features :] += (
                    (x * (weight * prob * (1 - prob))) @ x.T
                ).ravel()
        yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = df.mapInArrow(aggregate_partition, "place bigint, value double")
    totals = partial_sums.groupBy("place").agg(*named(value="sum(value)")).toArrow()
    sums = np.zeros(n_models * n_stats)
    sums[totals["place"].to_numpy()] = totals["value"].to_numpy()
    sums = sums.reshape(n_models, n_stats)
    information = sums[:, 2 + n_features :].reshape(n_models, n_features, n_features)
    return sums[:, 0], sums[:, 1], sums[:, 2 : 2 + n_features], information
