"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira 2001).

The score of a label sequence is the sum of ``features @ weights`` over the positions labelled 1, plus
``transitions[a, b]`` for each transition from label ``a`` to label ``b``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

UNLABELLED = -1


class ChainCrf(NamedTuple):
    weights: np.ndarray
    transitions: np.ndarray


def viterbi(
    scores: Sequence[float], transitions: Sequence[Sequence[float]]
) -> list[bool]:
    """Return the highest-scoring label sequence, given the score of label 1 at each position. Ties resolve to 1."""
    if not scores:
        return []
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    best_0, best_1, backpointers = 0.0, scores[0], []
    for score in scores[1:]:
        backpointers.append(
            (
                best_1 + trans_10 >= best_0 + trans_00,
                best_1 + trans_11 >= best_0 + trans_01,
            )
        )
        best_0, best_1 = (
            max(best_0 + trans_00, best_1 + trans_10),
            max(best_0 + trans_01, best_1 + trans_11) + score,
        )
    labels = [best_1 >= best_0]
    for prev_labels in reversed(backpointers):
        labels.append(prev_labels[labels[-1]])
    return labels[::-1]


def fit_chain_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    prior: ChainCrf,
    l2: float = 1.0,
    max_iter: int = 40,
) -> ChainCrf:
    """Fit a CRF by maximising the log-likelihood of the known ``labels``, with L2 regularisation towards ``prior``.

    The penalty is ``l2 / 2`` times the squared distance from ``prior``, so without labels the result is the prior.
    Sequence ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``. ``UNLABELLED`` positions are marginalised out (Tsuboi et
    al. 2008). The optimiser is BFGS with backtracking line search.
    """
    prior_params = np.concatenate([prior.weights, prior.transitions.ravel()])
    label_mask = np.stack([labels != 1, labels != 0], axis=1)

    def unflatten(params: np.ndarray) -> ChainCrf:
        return ChainCrf(params[:-4], params[-4:].reshape(2, 2))

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_z, expected = _forward_backward(
            unflatten(params), features, offsets, np.ones_like(label_mask)
        )
        log_z_constrained, observed = _forward_backward(
            unflatten(params), features, offsets, label_mask
        )
        deviation = params - prior_params
        return (
            log_z - log_z_constrained + l2 / 2 * deviation @ deviation,
            expected - observed + l2 * deviation,
        )

    params, (loss, grad) = prior_params, loss_and_grad(prior_params)
    inv_hessian = np.eye(len(prior_params)) / l2
    for _ in range(max_iter):
        step = -inv_hessian @ grad
        if -step @ grad < 1e-6:
            break
        step /= max(np.abs(step).max(), 1)
        while (trial := loss_and_grad(params + step))[
            0
        ] > loss + 1e-4 * step @ grad and step.any():
            step /= 2
        grad_diff = trial[1] - grad
        if (curvature := step @ grad_diff) > 0:
            correction = (
                np.eye(len(prior_params)) - np.outer(step, grad_diff) / curvature
            )
            inv_hessian = (
                correction @ inv_hessian @ correction.T
                + np.outer(step, step) / curvature
            )
        params, (loss, grad) = params + step, trial
    return unflatten(params)


def _forward_backward(
    model: ChainCrf, features: np.ndarray, offsets: np.ndarray, label_mask: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log partition function over the labels in ``label_mask`` and its gradient, summed over sequences."""
    scores = np.where(
        label_mask,
        np.stack([np.zeros(len(features)), features @ model.weights], axis=1),
        -np.inf,
    )
    max_scores = scores.max(axis=1, keepdims=True)
    potentials = np.exp(scores - max_scores)
    trans_potentials = np.exp(model.transitions)
    starts, lengths = offsets[:-1], np.diff(offsets)
    indices_by_step = [
        starts[lengths > step] + step for step in range(lengths.max(initial=0))
    ]
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scales = np.ones((len(features), 1))
    for step, idx in enumerate(indices_by_step):
        if step:
            forward[idx] *= forward[idx - 1] @ trans_potentials
        scales[idx] = forward[idx].sum(axis=1, keepdims=True)
        forward[idx] /= scales[idx]
    trans_counts = np.zeros((2, 2))
    for idx in indices_by_step[:0:-1]:
        message = potentials[idx] * backward[idx] / scales[idx]
        backward[idx - 1] = message @ trans_potentials.T
        trans_counts += trans_potentials * (forward[idx - 1].T @ message)
    gradient = np.concatenate(
        [(forward * backward)[:, 1] @ features, trans_counts.ravel()]
    )
    return float(np.log(scales).sum() + max_scores.sum()), gradient
