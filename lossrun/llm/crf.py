"""A linear-chain conditional random field (CRF) with binary labels."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from lossrun.llm.arrays import segment_ids


class LinearChainCRF(NamedTuple):
    """CRF parameters.

    Label 1 has emission score ``features @ weights``, and each pair of adjacent labels adds
    ``transitions[previous, current]``.
    """

    weights: np.ndarray
    transitions: np.ndarray


def viterbi(
    model: LinearChainCRF, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring labels for each sequence, as booleans. Ties go to label 1."""
    emissions = (features * model.weights).sum(axis=1).tolist()
    (trans_00, trans_01), (trans_10, trans_11) = model.transitions.tolist()
    labels = np.zeros(len(emissions), bool)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        if start == stop:
            continue
        best_0 = 0.0
        best_1 = emissions[start]
        backpointers = []
        for emission in emissions[start + 1 : stop]:
            backpointers.append(
                (
                    best_1 + trans_10 >= best_0 + trans_00,
                    best_1 + trans_11 >= best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + emission,
            )
        path = [best_1 >= best_0]
        for prev_labels in reversed(backpointers):
            path.append(prev_labels[path[-1]])
        labels[start:stop] = path[::-1]
    return labels


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    prior: LinearChainCRF,
    l2_penalty: float,
) -> LinearChainCRF:
    """Maximize the conditional likelihood of non-empty sequences under a Gaussian prior."""
    prior_mean = np.concatenate([prior.weights, prior.transitions.ravel()])

    def unpack(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(
            unpack(params), features, labels, offsets
        )
        deviation = params - prior_mean
        return (
            loss + l2_penalty * deviation @ deviation / 2,
            gradient + l2_penalty * deviation,
        )

    return unpack(_minimize_bfgs(objective, prior_mean)) if len(labels) else prior


def negative_log_likelihood(
    model: LinearChainCRF, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the loss and its gradient with a forward-backward pass vectorized across sequences."""
    labels = labels.astype(np.intp)
    lengths = np.diff(offsets)
    sequence_ids = segment_ids(offsets)
    emissions = np.stack([np.zeros(len(labels)), features @ model.weights], axis=1)
    step_indices = [
        offsets[:-1][lengths > step] + step for step in range(1, lengths.max())
    ]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for idx in step_indices:
        path_scores = forward[idx - 1, :, None] + model.transitions
        forward[idx] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for idx in reversed(step_indices):
        path_scores = model.transitions + (emissions[idx] + backward[idx])[:, None]
        backward[idx - 1] = np.logaddexp(path_scores[..., 0], path_scores[..., 1])
    log_normalizers = np.logaddexp(*forward[offsets[1:] - 1].T)

    idx = np.flatnonzero(sequence_ids[1:] == sequence_ids[:-1]) + 1
    suffix_scores = (
        emissions[idx] + backward[idx] - log_normalizers[sequence_ids[idx], None]
    )
    expected = np.exp(
        forward[idx - 1, :, None] + model.transitions + suffix_scores[:, None]
    ).sum(axis=0)
    observed = np.bincount(2 * labels[idx - 1] + labels[idx], minlength=4)
    marginals = np.exp(forward[:, 1] + backward[:, 1] - log_normalizers[sequence_ids])
    loss = (
        log_normalizers.sum()
        - emissions[:, 1] @ labels
        - observed @ model.transitions.ravel()
    )
    return loss, np.concatenate(
        [(marginals - labels) @ features, expected.ravel() - observed]
    )


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = 200,
) -> np.ndarray:
    """Minimize a strictly convex objective using BFGS with a backtracking line search."""
    identity = np.eye(len(params))
    loss, gradient = objective(params)
    inv_hessian = identity
    for _ in range(max_steps):
        step = -inv_hessian @ gradient
        if -gradient @ step < 1e-6 * (1 + loss):
            break
        step /= max(1.0, np.abs(step).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        grad_delta = trial[1] - gradient
        projection = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
        params, (loss, gradient) = params + step, trial
    return params
