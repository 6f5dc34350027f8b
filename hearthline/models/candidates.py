"""Candidate model families for champion selection, and the train/test split they share."""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, field, replace
from itertools import islice
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, when

from hearthline.errors import EmptySplitError
from hearthline.models.encoding import Encoder
from hearthline.models.formula import FormulaModel
from hearthline.models.moments import compute_moments
from hearthline.models.trees.binning import BinnedRows, bin_rows
from hearthline.models.trees.boosting import boost
from hearthline.models.trees.ensemble import TreeEnsemble
from hearthline.models.trees.forest import grow_forest
from hearthline.operators.features import SEED, TEST_FRACTION, is_holdout
from hearthline.schema import MODEL_INPUTS


@dataclass(frozen=True)
class Split:
    """Training and holdout sets, with an encoder fitted on the training set only.

    Use as a context manager to unpersist the data cached for tree models on exit.
    """

    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int
    encoder: Encoder
    _binned: dict[str, BinnedRows] = field(default_factory=dict, init=False)
    _lock: Lock = field(default_factory=Lock, init=False)

    @classmethod
    def of(
        cls, listings: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
    ) -> "Split":
        """Split imputed gold rows into training and holdout sets. Raises EmptySplitError if either is empty."""
        df = listings.select("house_id", "price", "log_price", *MODEL_INPUTS)
        is_test = is_holdout(test_fraction, seed)
        train_rows, test_rows, property_types = df.agg(
            count_if(~is_test),
            count_if(is_test),
            collect_set(when(~is_test, col("property_type"))),
        ).first()
        if not train_rows or not test_rows:
            raise EmptySplitError(
                f"the split has {train_rows} training rows and {test_rows} in the holdout"
            )
        return cls(
            df.filter(~is_test),
            df.filter(is_test),
            train_rows,
            test_rows,
            Encoder(sorted(property_types)),
        )

    def binned(self, label: str) -> BinnedRows:
        """Return the binned training data for tree models, computed once per label even with concurrent callers."""
        with self._lock:
            if label not in self._binned:
                self._binned[label] = bin_rows(
                    self.train, self.train_rows, self.encoder, label
                )
            return self._binned[label]

    def __enter__(self) -> "Split":
        return self

    def __exit__(self, *_: object) -> None:
        for binned in self._binned.values():
            binned.blocks.unpersist()


@dataclass(frozen=True)
class LeastSquares:
    """Linear regression, or ridge regression on the unscaled features when `alpha` is positive."""

    alpha: float = 0.0

    def fit(self, split: Split) -> FormulaModel:
        linear_fit = compute_moments(split.train, split.encoder).fit(self.alpha)
        return FormulaModel.linear(linear_fit.intercept, linear_fit.weights)


@dataclass(frozen=True)
class _TreeCandidate:
    # Every level doubles the size of a tree and of its histograms.
    max_depth = 14

    trees: int
    depth: int

    def __post_init__(self) -> None:
        if self.trees < 1 or not 1 <= self.depth <= self.max_depth:
            raise ValueError(
                f"this model needs at least one tree, and a depth from 1 to {self.max_depth}"
            )


@dataclass(frozen=True)
class RandomForest(_TreeCandidate):
    """Random forest that fits each tree on a bootstrap sample of the full training set, with no feature subsampling."""

    seed: int = SEED

    def fit(self, split: Split) -> TreeEnsemble:
        binned = split.binned("price")
        model = TreeEnsemble.from_grown(
            grow_forest(binned, self.trees, self.depth, self.seed),
            1 / self.trees,
            binned,
        )
        return replace(model, label_range=binned.label_range)


@dataclass(frozen=True)
class GradientBoosting(_TreeCandidate):
    """Gradient boosting with squared error loss: each tree fits the residuals, scaled by the learning rate `rate`.

    Each split is the best one over the full training set, so training is deterministic. `leaf_penalty` is an L2 penalty
    on the leaf values.
    """

    max_depth = 10

    rate: float
    leaf_penalty: float = 0.0
    label: str = "price"

    def fit(self, split: Split) -> TreeEnsemble:
        (model,) = self.fit_in_stages(split, self.trees)
        return model

    def fit_in_stages(
        self, split: Split, trees_per_stage: int
    ) -> Iterator[TreeEnsemble]:
        """Yield the ensemble after every `trees_per_stage` trees. Stopping early skips training the remaining trees."""
        binned = split.binned(self.label)
        fitted_trees = []
        tree_iter = boost(binned, self.trees, self.depth, self.rate, self.leaf_penalty)
        with closing(tree_iter):
            while stage := list(islice(tree_iter, trees_per_stage)):
                fitted_trees += stage
                yield TreeEnsemble.from_grown(fitted_trees, self.rate, binned)


Candidate = LeastSquares | RandomForest | GradientBoosting

# The five model families fitted by a training job, with their hyperparameters.
CANDIDATES: dict[str, Candidate] = {
    "linear_regression": LeastSquares(),
    "ridge_regression": LeastSquares(alpha=1.0),
    "random_forest": RandomForest(trees=200, depth=12),
    "gradient_boosting": GradientBoosting(trees=200, depth=4, rate=0.05),
    "deep_boosting": GradientBoosting(trees=300, depth=6, rate=0.05, leaf_penalty=1.0),
}
