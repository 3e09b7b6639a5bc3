"""A linear-chain conditional random field (CRF) with boolean labels.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class ChainModel:
    """The parameters of a binary linear-chain CRF.

    The score of a label sequence is the sum of ``features @ weights`` at each true label and
    ``transitions[a, b]`` for each pair of adjacent labels.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the best labels for one sequence by Viterbi decoding. Ties resolve to true."""
        emissions = (features @ self.weights).tolist()
        if not emissions:
            return []
        (stay_false, to_true), (to_false, stay_true) = self.transitions.tolist()
        false_score = 0.0
        true_score = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            backpointers.append(
                (
                    true_score + to_false >= false_score + stay_false,
                    true_score + stay_true >= false_score + to_true,
                )
            )
            false_score, true_score = (
                max(false_score + stay_false, true_score + to_false),
                max(false_score + to_true, true_score + stay_true) + emission,
            )
        labels = [true_score >= false_score]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]

    def fitted(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        precision: float,
    ) -> "ChainModel":
        """Return the MAP estimate for concatenated labelled sequences of the given ``lengths``.

        The Gaussian prior is centred on this model, so parameters for which the data has no
        evidence keep their current values.
        """
        mask = np.arange(lengths.max()) < lengths[:, None]
        padded_labels = np.zeros(mask.shape, np.int64)
        padded_labels[mask] = labels
        transition_counts = np.bincount(
            (2 * padded_labels[:, :-1] + padded_labels[:, 1:])[mask[:, 1:]], minlength=4
        )
        observed = np.concatenate([labels @ features, transition_counts])
        prior = np.concatenate([self.weights, self.transitions.ravel()])

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = _model_from_params(params).expectations(
                features, mask
            )
            delta = params - prior
            value = log_partition - params @ observed + precision * (delta @ delta) / 2
            return value, expected - observed + precision * delta

        return _model_from_params(_minimise_bfgs(loss, prior))

    def expectations(
        self, features: np.ndarray, mask: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the total log partition function and its gradient by forward-backward.

        ``mask`` has one row per sequence and is true at non-padding positions. ``features`` has
        one row per true entry in ``mask``.
        """
        emissions = np.zeros((*mask.shape, 2))
        emissions[mask, 1] = features @ self.weights
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(1, mask.shape[1]):
            forward[:, t] += np.logaddexp.reduce(
                forward[:, t - 1, :, None] + self.transitions, 1
            )
        for t in range(mask.shape[1] - 1, 0, -1):
            next_scores = self.transitions + (emissions[:, t] + backward[:, t])[:, None]
            backward[:, t - 1] = np.logaddexp.reduce(next_scores, 2) * mask[:, t, None]
        log_partitions = np.logaddexp.reduce(forward[:, 0] + backward[:, 0], 1)
        forward -= log_partitions[:, None, None]
        true_marginals = np.exp((forward + backward)[mask, 1])
        pair_log_marginals = (
            forward[:, :-1, :, None]
            + self.transitions
            + (emissions + backward)[:, 1:, None]
        )
        expected_transitions = np.exp(pair_log_marginals[mask[:, 1:]]).sum(0)
        return log_partitions.sum(), np.concatenate(
            [true_marginals @ features, expected_transitions.ravel()]
        )


def _model_from_params(params: np.ndarray) -> ChainModel:
    return ChainModel(params[:-4], params[-4:].reshape(2, 2))


def _minimise_bfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function with BFGS and a backtracking line search."""
    value, grad = loss(x)
    identity = inv_hessian = np.eye(len(x))
    for _ in range(_MAX_ITERATIONS):
        step = -inv_hessian @ grad
        if -grad @ step <= _TOLERANCE * (1 + abs(value)):
            return x
        while (trial := loss(x + step))[0] > value + 1e-4 * (grad @ step):
            step /= 4
        grad_delta = trial[1] - grad
        projection = identity - np.outer(step, grad_delta) / (grad_delta @ step)
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            grad_delta @ step
        )
        x, (value, grad) = x + step, trial
    raise ArithmeticError(f"the fit did not settle in {_MAX_ITERATIONS} steps")
