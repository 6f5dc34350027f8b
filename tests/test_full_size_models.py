"""Tests that train the full-size candidate models on the provided listing datasets."""

import pytest

from hearthline.queries import layers, layers_sql, serving_sql, training
from hearthline.schema import NUMERIC_FEATURES
from tests.compare import as_dicts, column, run_sql


@pytest.mark.parametrize(
    "query",
    [
        training.forest_price_model,
        training.boosted_price_model,
        training.deep_boosted_price_model,
        training.log_price_model,
    ],
)
def test_tree_model_at_least_halves_median_baseline_error(spark, medium_dir, query):
    predictions = query(spark, medium_dir).toPandas()
    assert (
        len(predictions) == run_sql(medium_dir, layers_sql.SILVER_ROWS).num_rows
        and predictions.predicted_price.notna().all()
    )
    train = predictions[~predictions.is_test]
    test = predictions[predictions.is_test]
    error = test.predicted_price - test.price
    assert (
        error.abs().median() <= 0.5 * (test.price - train.price.median()).abs().median()
    )
    assert 1 - (error**2).mean() / test.price.var(ddof=0) > 0.86
    if query is training.forest_price_model:
        assert predictions.predicted_price.between(
            train.price.min(), train.price.max()
        ).all()
    if query is training.log_price_model:
        assert predictions.predicted_price.min() > 0


def test_all_candidates_are_evaluated_on_same_holdout(spark, small_dir):
    runs = training.train_candidates(spark, small_dir).toPandas().sort_values("place")
    assert (
        list(runs.place) == [1, 2, 3, 4, 5]
        and runs.test_rmse.is_monotonic_increasing
        and runs.run_id.is_unique
    )
    assert (
        set(runs.gold_rows) == {run_sql(small_dir, layers_sql.GOLD_ROWS).num_rows}
        and runs.test_rows.nunique() == 1
    )
    variances = list(runs.test_rmse**2 / (1 - runs.test_r2))
    assert (
        variances == pytest.approx(variances[:1] * 5)
        and (runs.test_mae <= runs.test_rmse).all()
    )


def test_saved_model_scores_only_complete_requests(spark, small_dir):
    requests = as_dicts(run_sql(small_dir, serving_sql.SERVING_FEATURES))
    is_complete_by_id = {
        row["request_id"]: all(row[name] is not None for name in NUMERIC_FEATURES)
        for row in requests
    }
    predictions = training.train_and_score_requests(spark, small_dir).collect()
    assert len(predictions) == len(is_complete_by_id)
    assert all(
        row.scored
        == is_complete_by_id[row.request_id]
        == (row.predicted_price is not None)
        for row in predictions
    )


def test_early_stopping_triggers_ten_trees_after_best_iteration(spark, small_dir):
    curve = (
        training.boosting_early_stopping(spark, small_dir)
        .toPandas()
        .set_index("tree_count")
    )
    best_tree_count = curve.test_rmse.idxmin()
    assert list(curve.index) == list(
        range(1, min(best_tree_count + 10, 200) + 1)
    ) and list(curve.index[curve.is_best]) == [best_tree_count]
    assert curve.train_rmse.is_monotonic_decreasing


def test_forest_feature_importance_ranks_area_in_top_two(spark, small_dir):
    ranking = as_dicts(
        training.forest_feature_importance(spark, small_dir).orderBy("place")
    )
    assert "area" in column(ranking, "feature")[:2] and sum(
        column(ranking, "importance")
    ) == pytest.approx(1)


def test_pipeline_registers_best_run_and_applies_promotion_gate(spark, small_dir):
    best_run, *other_runs = (
        training.files_to_champion(spark, small_dir).orderBy("test_rmse").collect()
    )
    assert (best_run.version, best_run.gold_rows) == (
        1,
        layers.files_to_gold(spark, small_dir).count(),
    )
    assert best_run.is_champion == (best_run.bad_predictions == 0)
    assert [
        (row.version, row.bad_predictions, row.is_champion) for row in other_runs
    ] == [(None, None, False)] * 4


def test_retraining_selects_best_run_across_jobs_as_challenger(spark, small_dir):
    first, second = (
        training.retrain_against_champion(spark, small_dir).orderBy("job_no").collect()
    )
    assert (first.version, second.version) == (
        1,
        2,
    ) and first.gold_rows < second.gold_rows
    assert second.challenger_rmse == min(first.job_best_rmse, second.job_best_rmse)
    assert (first.champion_rmse, second.champion_rmse) == (
        None,
        first.challenger_rmse if first.passed else None,
    )
    assert [job.passed for job in (first, second)] == [
        job.bad_predictions == 0 for job in (first, second)
    ]
    assert second.champion_after == max(
        [job.version for job in (first, second) if job.passed], default=None
    )
