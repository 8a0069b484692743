"""A linear-chain conditional random field (CRF) with binary labels."""

from dataclasses import dataclass

import numpy as np

from shelfweek.executors import register_pickle_by_value
from shelfweek.llm.descent import minimize_adam

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission score ``features @ weights`` for label 1 and score ``transitions[a, b]`` from a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to label 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        scores = (features @ self.weights).tolist()
        if not scores:
            return []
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
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    prior: LinearChainCRF,
    prior_std: float = 3.0,
) -> LinearChainCRF:
    """Fit a CRF to equal-length labeled sequences by MAP estimation, with a Gaussian prior centered on ``prior``.

    ``features`` has shape (n_sequences, seq_len, n_features) and ``labels`` has shape (n_sequences, seq_len).
    """
    prior_params = np.append(prior.weights, prior.transitions)
    observed_counts = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    )

    def unpack(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        marginals, expected_counts = compute_marginals(unpack(params), features)
        nll_grad = np.append(
            np.tensordot(marginals - labels, features, 2),
            expected_counts.ravel() - observed_counts,
        )
        return nll_grad + (params - prior_params) / prior_std**2

    return unpack(minimize_adam(compute_gradient, prior_params, steps=200, rate=0.2))


def compute_marginals(
    model: LinearChainCRF, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's marginal probability of label 1 and the expected transition counts (forward-backward)."""
    scores = (features @ model.weights).T
    emissions = np.exp(-np.logaddexp(0, np.stack([scores, -scores], axis=2)))
    transition_potentials = np.exp(model.transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for t in range(1, len(scores)):
        forward[t] = _normalize(
            forward[t - 1] @ transition_potentials * emissions[t], 1
        )
        backward[-t - 1] = _normalize(
            (backward[-t] * emissions[-t]) @ transition_potentials.T, 1
        )
    pairwise = (
        forward[:-1, :, :, None]
        * transition_potentials
        * (emissions * backward)[1:, :, None, :]
    )
    return _normalize(forward * backward, 2)[:, :, 1].T, _normalize(
        pairwise, (2, 3)
    ).sum(axis=(0, 1))


def _normalize(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
