"""Test the train/test split, linear models and model studies against NumPy reference implementations."""

import math
import statistics

import numpy as np
import pytest

from hearthline.errors import EmptySplitError
from hearthline.operators.cleaning import conform_to_bronze_schema, to_silver
from hearthline.operators.features import fold_number, is_holdout
from hearthline.queries import inputs, training, training_sql
from hearthline.queries.market_sql import PROPERTY_TYPE_SUMMARY
from hearthline.schema import LISTING_KEY, NUMERIC_FEATURES
from tests import brute_force, samples
from tests.compare import as_dicts, assert_same_rows, column, run_sql


class ReferenceTrainingMatrix:
    """The training matrix computed from its reference SQL definition."""

    def __init__(self, data_dir: str):
        self.rows = run_sql(data_dir, training_sql.DATED_TRAINING_MATRIX).to_pylist()
        self.features, self.prices = np.array(column(self.rows, "features")), np.array(
            column(self.rows, "price")
        )
        self.types = sorted(
            column(run_sql(data_dir, PROPERTY_TYPE_SUMMARY), "property_type")
        )
        self.names = [
            *(f"property_type={name}" for name in self.types),
            *NUMERIC_FEATURES,
        ]

    def aligned(self, rows: list[dict], column_name: str) -> np.ndarray:
        """Return a column of `rows`, aligned to this matrix's row order by listing key."""
        rows_by_key = brute_force.group_rows(rows, *LISTING_KEY)
        assert len(rows) == len(self.rows)
        return np.array(
            [
                rows_by_key[tuple(row[col] for col in LISTING_KEY)][0][column_name]
                for row in self.rows
            ]
        )


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def filled_dir(request):
    return request.getfixturevalue(request.param)


def is_split_ratio_within_tolerance(mask: np.ndarray) -> bool:
    return abs(mask.sum() - 0.2 * len(mask)) <= 1 + 2 * math.sqrt(len(mask))


def test_holdout_is_20_percent_of_each_stratum(spark, filled_dir):
    matrix = ReferenceTrainingMatrix(filled_dir)
    is_test = matrix.aligned(
        as_dicts(training.holdout_split(spark, filled_dir)), "is_test"
    )
    type_masks = matrix.features.T[: len(matrix.types)] == 1
    strata = [matrix.prices > 0, matrix.prices > np.median(matrix.prices), *type_masks]
    assert all(is_split_ratio_within_tolerance(is_test[stratum]) for stratum in strata)


def test_split_depends_on_seed_but_not_on_partitioning_or_row_order(spark):
    def get_holdout_titles(
        listings: list[dict], partitions: int, seed: int
    ) -> set[str]:
        silver_df = to_silver(
            conform_to_bronze_schema(
                samples.create_df(spark, "listings", listings).repartition(partitions)
            )
        )
        return set(column(silver_df.filter(is_holdout(seed=seed)), "title"))

    listings = samples.generate_listings(200)
    assert (
        get_holdout_titles(listings, 1, 42)
        == get_holdout_titles(listings[::-1] * 2, 5, 42)
        != get_holdout_titles(listings, 1, 43)
    )


@pytest.mark.parametrize(
    ("query", "alpha"),
    [(training.linear_price_model, 0.0), (training.ridge_price_model, 1.0)],
)
def test_predictions_match_exact_solution(spark, filled_dir, query, alpha):
    matrix = ReferenceTrainingMatrix(filled_dir)
    predictions = as_dicts(query(spark, filled_dir))
    train_mask = ~matrix.aligned(predictions, "is_test")
    intercept, weights, _ = brute_force.fit_ridge(
        matrix.features[train_mask], matrix.prices[train_mask], alpha
    )
    expected = intercept + matrix.features @ weights
    np.testing.assert_allclose(
        matrix.aligned(predictions, "predicted_price"), expected, atol=1
    )


def test_underdetermined_least_squares_fits_training_rows_exactly(spark, tmp_path):
    data_dir = samples.write_tables(tmp_path, listings=samples.generate_listings(12))
    predictions = as_dicts(training.linear_price_model(spark, data_dir))
    assert all(
        abs(row["predicted_price"] - row["price"]) < 1
        for row in predictions
        if not row["is_test"]
    )


def test_too_few_listings_raise_empty_split_error(spark, tmp_path):
    with pytest.raises(EmptySplitError):
        training.linear_price_model(
            spark, samples.write_tables(tmp_path, listings=[samples.make_listing()])
        )


@pytest.mark.parametrize("size", [0, 1])
def test_rmse_is_null_when_fold_is_empty_or_contains_all_rows(spark, tmp_path, size):
    data_dir = samples.write_tables(tmp_path, listings=[samples.make_listing()] * size)
    rows = training.ridge_cross_validation(spark, data_dir).collect()
    assert [row.rmse for row in rows] == [None] * 25 and sum(
        row.fold_rows for row in rows
    ) == 5 * size
    assert [row.alpha for row in rows if row.chosen] == [1] * 5


def test_ridge_coefficients_match_reference(spark, filled_dir):
    matrix = ReferenceTrainingMatrix(filled_dir)
    intercept, weights, _ = brute_force.fit_ridge(matrix.features, matrix.prices, 1.0)
    expected = {"intercept": intercept, **dict(zip(matrix.names, weights))}
    assert dict(
        training.ridge_coefficients(spark, filled_dir).collect()
    ) == pytest.approx(expected, rel=1e-8)


def test_constant_feature_has_zero_coefficient(spark, tmp_path):
    listings = [
        {**listing, "longitude": 72.8731, "property_type": "Villa"}
        for listing in samples.generate_listings(100)
    ]
    weights = dict(
        training.ridge_coefficients(
            spark, samples.write_tables(tmp_path, listings=listings)
        ).collect()
    )
    assert [
        weights[name] for name in ("longitude", "balcony_num", "property_type=Villa")
    ] == [0, 0, 0]


def test_forward_selection_adds_lowest_cost_feature_first(spark, filled_dir):
    matrix = ReferenceTrainingMatrix(filled_dir)
    source_features = np.array([name.partition("=")[0] for name in matrix.names])

    def compute_cost(names: list[str]) -> float:
        return brute_force.fit_ridge(
            matrix.features[:, np.isin(source_features, names)], matrix.prices, 1.0
        )[2]

    selected, expected = [], []
    while remaining := sorted(set(source_features.tolist()) - set(selected)):
        costs = [compute_cost([*selected, name]) for name in remaining]
        selected.append(
            next(
                name
                for name, cost in zip(remaining, costs)
                if cost <= min(costs) * (1 + 1e-9)
            )
        )
        expected.append(
            {
                "step_no": len(selected),
                "feature": selected[-1],
                "cost_share": compute_cost(selected) / compute_cost([]),
            }
        )
    assert_same_rows(training.forward_feature_selection(spark, filled_dir), expected)


def test_no_feature_is_selected_for_constant_price(spark, tmp_path):
    listings = [
        {**listing, "price": "1234567.89"} for listing in samples.generate_listings(30)
    ]
    assert training.forward_feature_selection(
        spark, samples.write_tables(tmp_path, listings=listings)
    ).isEmpty()


def test_cross_validation(spark, filled_dir):
    matrix = ReferenceTrainingMatrix(filled_dir)
    folds = matrix.aligned(
        as_dicts(
            inputs.build_silver(spark, filled_dir).withColumn("fold", fold_number(5))
        ),
        "fold",
    )
    assert all(is_split_ratio_within_tolerance(folds == fold) for fold in range(1, 6))

    def compute_rmse(alpha: int, test_mask: np.ndarray) -> float:
        intercept, weights, _ = brute_force.fit_ridge(
            matrix.features[~test_mask], matrix.prices[~test_mask], alpha
        )
        return brute_force.metrics(
            intercept + matrix.features[test_mask] @ weights, matrix.prices[test_mask]
        )["test_rmse"]

    errors = {
        alpha: [compute_rmse(alpha, folds == fold) for fold in range(1, 6)]
        for alpha in (1, 10, 100, 1000, 10000)
    }
    best_alpha = min(errors, key=lambda alpha: statistics.fmean(errors[alpha]))
    expected = [
        {
            "alpha": alpha,
            "fold": fold,
            "gold_rows": len(folds),
            "fold_rows": int((folds == fold).sum()),
        }
        | {"rmse": error, "chosen": alpha == best_alpha}
        for alpha in errors
        for fold, error in enumerate(errors[alpha], 1)
    ]
    assert_same_rows(
        training.ridge_cross_validation(spark, filled_dir), expected, tolerance=1e-7
    )


def test_backtest(spark, filled_dir):
    matrix = ReferenceTrainingMatrix(filled_dir)
    months = np.array(column(matrix.rows, "ingest_month"))
    expected = []
    for month in sorted(set(months))[1:]:
        train_mask = months < month
        test_mask = months == month
        intercept, weights, _ = brute_force.fit_ridge(
            matrix.features[train_mask], matrix.prices[train_mask], 1.0
        )
        metrics = brute_force.metrics(
            intercept + matrix.features[test_mask] @ weights, matrix.prices[test_mask]
        )
        row_counts = {
            "train_rows": int(train_mask.sum()),
            "test_rows": int(test_mask.sum()),
        }
        expected.append({"test_month": month, **row_counts, **metrics})
    assert_same_rows(
        training.monthly_backtest(spark, filled_dir), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    "query",
    [
        training.holdout_split,
        training.gate_probe_rows,
        training.ridge_coefficients,
        training.forward_feature_selection,
        training.monthly_backtest,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_probe_rows_are_twenty_complete_listings(spark, small_dir):
    matrix = ReferenceTrainingMatrix(small_dir)
    probes = as_dicts(training.gate_probe_rows(spark, small_dir))
    encoded = {
        (
            *(float(row["property_type"] == name) for name in matrix.types),
            *(row[name] for name in NUMERIC_FEATURES),
        )
        for row in probes
    }
    assert len(probes) == len(encoded) == 20 and encoded <= set(
        map(tuple, matrix.features.tolist())
    )
