"""A factorisation machine for binary classification over sparse features (Rendle, "Factorization Machines", 2010).

Every pair of features interacts through the dot product of their factor vectors. The sum over all pairs equals half
of (the square of the sum - the sum of the squares), so a row is scored in time linear in its features.
"""

from dataclasses import dataclass

import numpy as np

from hearthline.llm.ragged import Ragged

_STEPS = 400
_ROWS_PER_STEP = 96
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class SparseRows:
    """The feature indices of each row, and their values in the same order."""

    features: Ragged
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        return SparseRows(
            self.features.take(rows),
            Ragged(self.values, self.features.offsets).take(rows).values,
        )

    def sums(self, per_feature: np.ndarray) -> np.ndarray:
        return Ragged(per_feature, self.features.offsets).reduce(np.add, np.float64)


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        penalties: np.ndarray,
        rank: int,
        seed: int,
    ) -> "FactorizationMachine":
        """Minimise the logistic loss with Adam. `penalties` holds the L2 penalty of each feature.

        Unless both classes are present, training is skipped and the model predicts the smoothed prior of class 1.
        """
        n_positives = labels.sum()
        n_features = len(penalties)
        prior = np.log((n_positives + 0.5) / (len(labels) - n_positives + 0.5))
        # One row per feature with its weight and factors, and a last row whose weight is added to the bias.
        parameters = np.zeros((n_features + 1, rank + 1))

        def build_model() -> FactorizationMachine:
            return cls(
                prior + parameters[-1, 0],
                parameters[:-1, 0].copy(),
                parameters[:-1, 1:].copy(),
            )

        if not 0 < n_positives < len(labels):
            return build_model()
        rng = np.random.default_rng(seed)
        parameters[:-1, 1:] = rng.normal(0, 0.02, (n_features, rank))
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_ROWS_PER_STEP)
            gradient = build_model()._gradient(
                rows.take(batch_indices), labels[batch_indices]
            )
            gradient[:-1] += penalties[:, None] * parameters[:-1]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
            )
            parameters -= _LEARNING_RATE * (1 - step / (_STEPS + 1)) * direction
        return build_model()

    def logits(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.logits(rows))

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, each feature's scaled factors, and their per-row sums."""
        features = rows.features.values
        values = rows.values
        scaled_factors = self.factors.take(features, axis=0) * values[:, None]
        factor_sums = rows.sums(scaled_factors)
        self_interactions = np.square(self.factors).sum(axis=1)[features] * values**2
        unary_terms = rows.sums(self.weights[features] * values - self_interactions / 2)
        return (
            self.bias + unary_terms + np.square(factor_sums).sum(axis=1) / 2,
            scaled_factors,
            factor_sums,
        )

    def _gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        logits, scaled_factors, factor_sums = self._forward(rows)
        errors = (_sigmoid(logits) - labels) / len(labels)
        row_indices = rows.features.owners
        weight_gradients = errors[row_indices] * rows.values
        columns = [
            weight_gradients,
            *((factor_sums[row_indices] - scaled_factors).T * weight_gradients),
        ]
        gradient = np.stack(
            [
                np.bincount(rows.features.values, c, len(self.weights) + 1)
                for c in columns
            ],
            axis=1,
        )
        gradient[-1, 0] = errors.sum()
        return gradient


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
