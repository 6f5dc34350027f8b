"""Linear and ridge regression from sufficient statistics.

One Spark aggregation reduces any number of listings to a Gram matrix with a row per feature. Matrices of disjoint
groups are additive, so every penalty, feature subset, fold and month is solved exactly without rescanning the data.
"""

from collections.abc import Collection, Hashable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, posexplode

from hearthline.models.encoding import INDICATOR_PREFIX, Encoder

# Components that explain less than this fraction of the feature variance are treated as floating-point noise.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """Fitted coefficients. `cost` is the minimised objective: the sum of squared errors plus the penalty."""

    intercept: float
    weights: dict[str, float]
    cost: float


@dataclass(frozen=True)
class Moments:
    """Gram matrix of (1, features, price), with `origin` subtracted from the features and price."""

    names: Sequence[str]
    origin: np.ndarray
    sums: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return replace(self, sums=self.sums + other.sums)

    @property
    def rows(self) -> int:
        return int(self.sums[0, 0])

    def fit(self, alpha: float, features: Collection[str] | None = None) -> LinearFit:
        """Minimise the sum of squared errors plus alpha times the squared weights; the intercept isn't penalised.

        Features that are constant or excluded from `features` get a weight of 0.
        """
        shifted_mean = self.sums[0, 1:] / self.rows
        scatter = self.sums[1:, 1:] - self.rows * np.outer(shifted_mean, shifted_mean)
        has_variance = np.diag(scatter) > 1e-14 * np.diag(self.sums)[1:]
        active = [
            i
            for i, name in enumerate(self.names)
            if has_variance[i] and (features is None or name in features)
        ]

        system = scatter[np.ix_(active, active)] + alpha * np.eye(len(active))
        scale = np.sqrt(np.diag(system))
        rcond = None if alpha else _RANK_TOLERANCE
        weights = np.zeros(len(self.names))
        weights[active] = (
            np.linalg.lstsq(
                system / np.outer(scale, scale), scatter[active, -1] / scale, rcond
            )[0]
            / scale
        )

        # The one-hot indicators sum to 1, so centre their weights and let the intercept absorb the offset.
        if indicator_indices := [
            i for i in active if self.names[i].startswith(INDICATOR_PREFIX)
        ]:
            weights[indicator_indices] -= weights[indicator_indices].mean()
        mean = self.origin + shifted_mean
        return LinearFit(
            intercept=float(mean[-1] - weights @ mean[:-1]),
            weights=dict(zip(self.names, weights.tolist(), strict=True)),
            cost=max(float(scatter[-1, -1] - weights @ scatter[:-1, -1]), 0.0),
        )

    def rmse(self, fit: LinearFit) -> float:
        """Return the root mean squared error of the fit on the rows these moments were computed from."""
        slopes = np.array([*(fit.weights[name] for name in self.names), -1.0])
        residual_coefs = np.array([fit.intercept + slopes @ self.origin, *slopes])
        return float(
            np.sqrt(max(residual_coefs @ self.sums @ residual_coefs, 0.0) / self.rows)
        )


def compute_moments_by_group(
    listings: DataFrame, encoder: Encoder, group_key: Column
) -> dict[Hashable, Moments]:
    """Compute the moments for each value of `group_key`, which must have low cardinality (e.g. fold or month)."""
    columns = [*encoder.columns(), F.col("price")]
    # Coordinates have a large mean and low variance. Shifting by any actual row avoids catastrophic cancellation.
    if (first_row := listings.select(array(*columns)).first()) is None:
        return {}
    origin = first_row[0]
    shifted = [
        lit(1.0),
        *(col - offset for col, offset in zip(columns, origin, strict=True)),
    ]
    names = [f"z{i}" for i in range(len(shifted))]
    gram_df = (
        listings.select(
            group_key.alias("group"),
            *[col.alias(name) for col, name in zip(shifted, names, strict=True)],
        )
        .select("*", posexplode(array(*names)).alias("at", "factor"))
        .groupBy("group", "at")
        .agg(array(*[F.sum(F.col("factor") * F.col(name)) for name in names]))
    )
    gram_by_group: dict[Hashable, np.ndarray] = {}
    for key, i, products in gram_df.collect():
        gram_by_group.setdefault(key, np.zeros((len(names), len(names))))[i] = products
    return {
        key: Moments(encoder.names, np.array(origin), matrix)
        for key, matrix in gram_by_group.items()
    }


def compute_moments(listings: DataFrame, encoder: Encoder) -> Moments | None:
    """Compute the moments of all listings, or return None if the input is empty."""
    return compute_moments_by_group(listings, encoder, lit(True)).get(True)
