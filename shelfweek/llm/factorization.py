"""A second-order factorization machine for binary features (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np

from shelfweek.executors import register_pickle_by_value
from shelfweek.llm.descent import minimize_adam

register_pickle_by_value(__name__)

STEPS, BATCH_EXAMPLES = 1500, 256
# Pairwise interactions far outnumber individual features, so they get a stronger L2 penalty.
WEIGHT_PENALTY, FACTOR_PENALTY = 0.5, 5.0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model whose logit sums the bias, the active features' weights and their factors' pairwise dot products."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def chances(
        self, rows: np.ndarray, features: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Predict probabilities from distinct (row, feature) index pairs, in time linear in the number of pairs."""
        factors = self.factors[features]
        linear_terms = np.bincount(
            rows, self.weights[features] - (factors**2).sum(axis=1) / 2, num_rows
        )
        quadratic_terms = (
            sum(np.bincount(rows, column, num_rows) ** 2 for column in factors.T) / 2
        )
        return _sigmoid(self.bias + linear_terms + quadratic_terms)


def fit_factorization_machine(
    packed_features: np.ndarray,
    labels: np.ndarray,
    scales: np.ndarray,
    rank: int,
    pos_weight: float = 1.0,
) -> FactorizationMachine:
    """Fit the model by minimising logistic loss with an L2 penalty over rows of bit-packed features.

    Active features are fitted as if they had their value in ``scales``, so a larger scale is penalised
    less. Positive examples are weighted by ``pos_weight``. Mini-batches are sampled with a fixed seed, so
    training is reproducible.
    """
    rng, num_features, scales = (
        np.random.default_rng(0),
        len(scales),
        scales.astype(np.float32),
    )
    prior_logit = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))
    init_params = np.concatenate(
        [
            [prior_logit],
            np.zeros(num_features),
            rng.normal(0, 0.01, num_features * rank),
        ]
    ).astype(np.float32)

    def unpack_params(params: np.ndarray) -> FactorizationMachine:
        weights, factors = np.split(params[1:], [num_features])
        return FactorizationMachine(
            float(params[0]), weights * scales, factors.reshape(num_features, rank)
        )

    l2_penalty = np.repeat(
        [0, WEIGHT_PENALTY, FACTOR_PENALTY], [1, num_features, num_features * rank]
    ) / max(len(labels), 1)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        model = unpack_params(params)
        batch = rng.integers(len(labels), size=BATCH_EXAMPLES)
        features = np.unpackbits(
            packed_features[batch], axis=1, count=num_features
        ).astype(np.float32)
        factor_sums = features @ model.factors
        linear_terms = features @ (model.weights - (model.factors**2).sum(axis=1) / 2)
        errors = _sigmoid(
            model.bias + linear_terms + (factor_sums**2).sum(axis=1) / 2
        ) - labels[batch].astype(np.float32)
        errors[labels[batch] == 1] *= pos_weight
        weight_grad = errors @ features
        factor_grad = (
            features.T @ (errors[:, None] * factor_sums)
            - model.factors * weight_grad[:, None]
        )
        grad = np.concatenate(
            [[errors.sum()], weight_grad * scales, factor_grad.ravel()]
        )
        return grad / BATCH_EXAMPLES + l2_penalty * params

    return unpack_params(
        minimize_adam(compute_gradient, init_params, STEPS, rate=0.1)
        if len(labels)
        else init_params
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
