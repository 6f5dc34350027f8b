"""Model analysis: feature selection, penalty tuning, early stopping and backtesting.

`listings` are gold rows with their model inputs populated.
"""

import operator
from collections.abc import Sequence
from contextlib import closing
from functools import reduce
from itertools import accumulate
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, get

from hearthline.functions.dates import utc_month
from hearthline.functions.statistics import error_metrics
from hearthline.models.candidates import CANDIDATES, GradientBoosting, Split
from hearthline.models.encoding import INDICATOR_PREFIX, Encoder
from hearthline.models.moments import compute_moments_by_group, compute_moments
from hearthline.models.trees.ensemble import TreeEnsemble
from hearthline.operators.features import SEED, fold_number
from hearthline.schema import NUMERIC_FEATURES
from hearthline.sources.scratch import create_local_dataframe

RIDGE_ALPHA = CANDIDATES["ridge_regression"].alpha
ALPHA_GRID = (1, 10, 100, 1_000, 10_000)
FOLDS = 5
EARLY_STOPPING_PATIENCE = 10
# Number of boosting rounds between evaluations on the holdout set.
_TREES_PER_EVALUATION = 64
# Costs within this relative tolerance of the minimum are treated as tied.
_COST_TOLERANCE = 1e-9


def ridge_weights(listings: DataFrame, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Fit a ridge model on all listings and return its intercept and feature weights."""
    terms = []
    if moments := compute_moments(listings, Encoder.fit(listings)):
        ridge_fit = moments.fit(alpha)
        terms = [("intercept", ridge_fit.intercept), *ridge_fit.weights.items()]
    return create_local_dataframe(
        listings.sparkSession, terms, "term string, weight double"
    )


def select_features_forward(
    listings: DataFrame, alpha: float = RIDGE_ALPHA
) -> DataFrame:
    """Rank the inputs by greedy forward selection, with the fraction of baseline ridge cost left after each step."""
    encoder = Encoder.fit(listings)
    moments = compute_moments(listings, encoder)
    baseline_cost = moments.fit(alpha, ()).cost if moments else 0.0
    remaining = {name: [name] for name in NUMERIC_FEATURES}
    remaining["property_type"] = [
        name for name in encoder.names if name.startswith(INDICATOR_PREFIX)
    ]

    steps, selected = [], []
    while remaining and baseline_cost:
        costs = {
            name: moments.fit(alpha, selected + features).cost
            for name, features in remaining.items()
        }
        best_feature = min(
            name
            for name, cost in costs.items()
            if cost <= min(costs.values()) * (1 + _COST_TOLERANCE)
        )
        selected += remaining.pop(best_feature)
        steps.append(
            (len(steps) + 1, best_feature, costs[best_feature] / baseline_cost)
        )
    return create_local_dataframe(
        listings.sparkSession, steps, "step_no int, feature string, cost_share double"
    )


def cross_validate_ridge(
    listings: DataFrame,
    alphas: Sequence[int] = ALPHA_GRID,
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the RMSE per alpha and fold, flagging the alpha with the lowest mean RMSE (the smallest on a tie).

    The RMSE is null for a fold that is empty or contains every row.
    """
    fold_moments = compute_moments_by_group(
        listings, Encoder.fit(listings), fold_number(num_folds, seed)
    )
    rmse_by_alpha = {alpha: {} for alpha in alphas}
    for fold, test_moments in fold_moments.items() if len(fold_moments) > 1 else ():
        train_moments = reduce(
            operator.add,
            [fold_moments[other] for other in sorted(fold_moments) if other != fold],
        )
        for alpha in alphas:
            rmse_by_alpha[alpha][fold] = test_moments.rmse(train_moments.fit(alpha))

    best_alpha = min(
        alphas, key=lambda alpha: (fmean(rmse_by_alpha[alpha].values() or [0]), alpha)
    )
    sizes = {fold: moments.rows for fold, moments in fold_moments.items()}
    rows = [
        (
            alpha,
            fold,
            sum(sizes.values()),
            sizes.get(fold, 0),
            rmse_by_alpha[alpha].get(fold),
            alpha == best_alpha,
        )
        for alpha in alphas
        for fold in range(1, num_folds + 1)
    ]
    schema = "alpha int, fold int, gold_rows bigint, fold_rows bigint, rmse double, chosen boolean"
    return create_local_dataframe(listings.sparkSession, rows, schema)


def backtest_by_month(listings: DataFrame, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Run an expanding-window ridge backtest, returning metrics for each UTC month of _ingested_at after the first."""
    encoder = Encoder.fit(listings)
    with_month_df = listings.withColumn("test_month", utc_month(col("_ingested_at")))
    monthly_moments = compute_moments_by_group(
        with_month_df, encoder, col("test_month")
    )
    months = sorted(monthly_moments)

    fit_rows = []
    for month, train_moments in zip(
        months[1:], accumulate(monthly_moments[month] for month in months), strict=False
    ):
        ridge_fit = train_moments.fit(alpha)
        fit_rows.append(
            (
                month,
                train_moments.rows,
                ridge_fit.intercept,
                list(ridge_fit.weights.values()),
            )
        )
    # One narrow row per month, so this is small enough to broadcast.
    models_df = create_local_dataframe(
        listings.sparkSession,
        fit_rows,
        "test_month date, train_rows bigint, intercept double, weights array<double>",
    )

    prediction = col("intercept") + sum(
        get("weights", i) * column for i, column in enumerate(encoder.columns())
    )
    metrics = error_metrics(col("prediction"), col("price"))
    return (
        with_month_df.join(broadcast(models_df), "test_month")
        .withColumn("prediction", prediction)
        .groupBy("test_month", "train_rows")
        .agg(
            count("*").alias("test_rows"),
            *[metric.alias(f"test_{name}") for name, metric in metrics.items()],
        )
    )


def learning_curve(
    split: Split, boosting: GradientBoosting, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Return training and holdout RMSE by tree count, stopping after `patience` trees with no holdout improvement."""

    def compute_staged_rmse(model: TreeEnsemble, df: DataFrame) -> list[float]:
        return [row.rmse for row in sorted(model.errors_by_tree_count(df).collect())]

    with closing(boosting.fit_in_stages(split, _TREES_PER_EVALUATION)) as stages:
        for model in stages:
            test_rmse = compute_staged_rmse(model, split.test)
            best_index, stop_index = find_early_stopping_point(test_rmse, patience)
            if stop_index - best_index == patience:
                break
    train_rmse = compute_staged_rmse(model, split.train)
    rows = [
        (i + 1, train_rmse[i], test_rmse[i], i == best_index)
        for i in range(stop_index + 1)
    ]
    schema = "tree_count int, train_rmse double, test_rmse double, is_best boolean"
    return create_local_dataframe(split.train.sparkSession, rows, schema)


def find_early_stopping_point(
    errors: Sequence[float], patience: int
) -> tuple[int, int]:
    """Return the index of the lowest error seen before stopping (the earliest on a tie) and the stopping index."""
    best_index = 0
    for i, error in enumerate(errors):
        if error < errors[best_index]:
            best_index = i
        elif i - best_index >= patience:
            return best_index, i
    return best_index, len(errors) - 1


def rank_importances(spark: SparkSession, model: TreeEnsemble) -> DataFrame:
    """Rank the model inputs by descending importance, breaking ties by name."""
    ranked = sorted(model.importances.items(), key=lambda item: (-item[1], item[0]))
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, 1)
    ]
    return create_local_dataframe(
        spark, rows, "feature string, importance double, place int"
    )
