"""A linear-chain conditional random field (Lafferty et al., 2001) with binary labels.

Sequences are processed as a batch: ``bounds`` holds their row offsets in ``features``, and each
timestep is vectorised over all sequences that have not yet ended.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class ChainCRF(NamedTuple):
    """``weights`` score label 1 against label 0, and ``transitions[a, b]`` scores b after a."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most probable labels using the Viterbi algorithm."""
        scores = self._emissions(features)
        steps = _indices_by_timestep(bounds)
        backpointers = np.zeros(scores.shape, np.int64)
        for rows in steps:
            path_scores = scores[rows - 1, :, None] + self.transitions
            backpointers[rows] = path_scores.argmax(axis=1)
            scores[rows] += path_scores.max(axis=1)
        labels = scores.argmax(axis=1)
        for rows in reversed(steps):
            labels[rows - 1] = backpointers[rows, labels[rows]]
        return labels == 1

    def fitted(
        self,
        features: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        stiffness: float,
    ) -> "ChainCRF":
        """Fit a new model by MAP estimation, with a Gaussian prior centred on this model.

        ``stiffness`` is the prior's precision, i.e. the L2 regularisation strength.
        """
        steps = _indices_by_timestep(bounds)
        labels = labels.astype(np.int64)
        next_rows = np.concatenate([np.empty(0, np.int64), *steps])
        transition_counts = np.bincount(
            2 * labels[next_rows - 1] + labels[next_rows], minlength=4
        )
        observed = np.append(labels @ features, transition_counts)
        prior = np.append(self.weights, self.transitions)

        def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = _model_from_params(params)._expectations(
                features, bounds, steps
            )
            delta = params - prior
            loss = log_partition - params @ observed + stiffness * delta @ delta / 2
            return loss, expected - observed + stiffness * delta

        return _model_from_params(_minimise_bfgs(compute_loss, prior))

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack((np.zeros(len(features)), features @ self.weights))

    def _expectations(
        self, features: np.ndarray, bounds: np.ndarray, steps: list[np.ndarray]
    ) -> tuple[float, np.ndarray]:
        """Compute the log partition function and its gradient by the forward-backward algorithm."""
        emissions = self._emissions(features)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for rows in steps:
            forward[rows] += np.logaddexp.reduce(
                forward[rows - 1, :, None] + self.transitions, 1
            )
        lengths = np.diff(bounds)
        sequence_log_z = np.logaddexp.reduce(
            forward[bounds[1:][lengths > 0] - 1], axis=1
        )
        log_z = np.repeat(sequence_log_z, lengths[lengths > 0])
        counts = np.zeros((2, 2))
        for rows in reversed(steps):
            scores = self.transitions + (emissions[rows] + backward[rows])[:, None, :]
            backward[rows - 1] = np.logaddexp.reduce(scores, axis=2)
            counts += np.exp(
                forward[rows - 1, :, None] + scores - log_z[rows, None, None]
            ).sum(0)
        marginals = np.exp(forward[:, 1] + backward[:, 1] - log_z)
        return sequence_log_z.sum(), np.append(marginals @ features, counts)


def _model_from_params(params: np.ndarray) -> ChainCRF:
    return ChainCRF(params[:-4], params[-4:].reshape(2, 2))


def _indices_by_timestep(bounds: np.ndarray) -> list[np.ndarray]:
    """Group the row indices of all sequences by timestep, starting at the second timestep."""
    rows = bounds[:-1] + 1
    ends = bounds[1:]
    steps = []
    while (in_bounds := rows < ends).any():
        steps.append(rows[in_bounds])
        rows, ends = steps[-1] + 1, ends[in_bounds]
    return steps


def _minimise_bfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using BFGS with backtracking line search.

    ``loss_fn`` must return both the loss and its gradient.
    """
    loss, gradient = loss_fn(params)
    identity = inv_hessian = np.eye(len(params))
    while gradient @ inv_hessian @ gradient > 1e-6:
        step = -inv_hessian @ gradient
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 4
        grad_diff = trial[1] - gradient
        if step @ grad_diff <= 0:
            break
        update = identity - np.outer(step, grad_diff) / (step @ grad_diff)
        inv_hessian = update @ inv_hessian @ update.T + np.outer(step, step) / (
            step @ grad_diff
        )
        params, (loss, gradient) = params + step, trial
    return params
