"""Tests that trees trained from distributed histograms match an exhaustive greedy split search on the rows."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hearthline.models.candidates import GradientBoosting, RandomForest, Split
from hearthline.models.trees import binning, boosting, forest
from hearthline.models.trees.nodes import LEAF, route
from hearthline.queries import inputs
from tests import samples
from tests.compare import column, settings


@pytest.fixture(scope="module")
def split(spark, small_dir):
    multi_block_conf = settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}
    )
    with multi_block_conf, Split.of(
        inputs.build_listing_features(spark, small_dir)[0]
    ) as split:
        split.binned("price")
        yield split


def as_arrays(split: Split) -> tuple[np.ndarray, np.ndarray]:
    rows = np.array(split.train.select("price", *split.encoder.columns()).collect())
    return rows[:, 1:], rows[:, 0]


def fit_greedy_tree(
    features: np.ndarray, targets: np.ndarray, depth: int
) -> np.ndarray:
    """Return per-row predictions from a greedy tree that minimises squared error at each split."""

    def squared_error(left_mask: np.ndarray) -> float:
        return sum(targets[mask].var() * mask.sum() for mask in (left_mask, ~left_mask))

    predictions = np.full(len(targets), targets.mean())
    split_masks = (
        [
            feature <= value
            for feature in features.T
            for value in np.unique(feature)[:-1]
        ]
        if depth
        else []
    )
    if split_masks:
        errors = np.array([squared_error(mask) for mask in split_masks])
        left_mask = split_masks[np.argmax(errors <= errors.min() * (1 + 1e-12))]
        for mask in (left_mask, ~left_mask):
            predictions[mask] = fit_greedy_tree(
                features[mask], targets[mask], depth - 1
            )
    return predictions


def find_leaf(tree: tuple[np.ndarray, np.ndarray], row: np.ndarray) -> int:
    (features, values), node = tree, 1
    while features[node] != LEAF:
        node = 2 * node + int(row[features[node]] > values[node])
    return node


@pytest.mark.parametrize("share", [1, 1 / 8], ids=["any share", "small share"])
@pytest.mark.parametrize(
    "branch_rows",
    [1, 100, 10_000],
    ids=["histograms only", "both phases", "branches only"],
)
def test_forest_trees_match_greedy_fit_on_bootstrap_samples(
    split, monkeypatch, branch_rows, share
):
    monkeypatch.setattr(forest, "_BRANCH_SHARE", share)
    monkeypatch.setattr(forest, "_PASS_BYTES", 100_000)
    monkeypatch.setattr(forest, "_PASS_ROWS_PER_CORE", 100)
    binned = split.binned("price")
    trees = forest.grow_forest(binned, 2, 4, seed=7, branch_rows=branch_rows)
    blocks = binned.blocks.collect()
    for i, tree in enumerate(trees):
        codes, weights, targets = map(
            np.concatenate,
            zip(*[forest.bootstrap_block(block, 7, i) for block in blocks]),
        )
        assert int(weights.sum()) == pytest.approx(
            split.train_rows, abs=4 * split.train_rows**0.5
        )
        assert 0.55 < len(weights) / split.train_rows < 0.7
        codes = codes.repeat(weights, axis=0)
        targets = targets.repeat(weights)
        np.testing.assert_allclose(
            tree["value"][route(tree, codes)],
            fit_greedy_tree(codes, targets, 4),
            atol=1e-3,
        )


def test_shuffled_branch_group_size_is_bounded(split, monkeypatch):
    binned = split.binned("price")
    group_sizes = []
    group_by_key = RDD.groupByKey

    def spy_group_by_key(rdd: RDD, num_partitions: int) -> RDD:
        grouped_rdd = group_by_key(rdd, num_partitions)
        group_sizes.extend(
            grouped_rdd.values()
            .map(lambda blocks: sum(len(ids) for ids, _, _ in blocks))
            .collect()
        )
        return grouped_rdd

    monkeypatch.setattr(RDD, "groupByKey", spy_group_by_key)
    trees = forest.grow_forest(binned, 16, 8, seed=7)
    assert 0 < max(group_sizes) <= binned.count * 3 / 8
    for tree, expected in zip(
        trees, forest.grow_forest(binned, 16, 8, seed=7, branch_rows=1), strict=True
    ):
        splits = [
            nodes[nodes["rows"] > 0][["rows", "feature", "cut"]].tolist()
            for nodes in (tree, expected)
        ]
        assert splits[0] == splits[1]


def test_seeded_forest_is_deterministic_across_batch_sizes_and_partition_counts(
    spark, medium_dir, monkeypatch
):
    listings_df = inputs.build_listing_features(spark, medium_dir)[0]
    predictions = []
    layouts = set()
    monkeypatch.setattr(binning, "SAMPLE_ROWS", 2_000)
    for batch_rows, partition_rows in (
        (10_000, 10_000),
        (333, 10_000),
        (10_000, 1_500),
    ):
        monkeypatch.setattr(binning, "_MAX_PARTITION_ROWS", partition_rows)
        batch_conf = settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
        )
        with batch_conf, Split.of(listings_df) as split:
            model, blocks = (
                RandomForest(trees=20, depth=12).fit(split),
                split.binned("price").blocks,
            )
            layouts.add((blocks.getNumPartitions(), blocks.count()))
        predictions.append(
            column(
                listings_df.select("house_id", model.price().alias("p")).orderBy(
                    "house_id"
                ),
                "p",
            )
        )
    assert len(layouts) == 3
    np.testing.assert_allclose(predictions[1:], predictions[:1] * 2, rtol=1e-9)


def test_large_node_near_max_depth_uses_histograms_instead_of_shuffling_rows(split):
    binned = split.binned("price")
    node_sizes = np.array([100.0, 900_000.0])
    assert list(forest._should_shuffle_rows(binned, node_sizes, levels_left=1)) == [
        True,
        False,
    ]
    assert list(forest._should_shuffle_rows(binned, node_sizes, levels_left=10)) == [
        True,
        True,
    ]


@pytest.mark.parametrize(
    "sample_rows",
    [1, 300, None],
    ids=["useless sample", "partial sample", "whole sample"],
)
def test_boosted_trees_match_sequential_greedy_fit_for_any_sample_size(
    split, sample_rows
):
    binned = split.binned("price")
    _, codes, residuals = map(np.concatenate, zip(*binned.blocks.collect()))
    with_subsample = replace(
        binned, sample=tuple(array[:sample_rows] for array in binned.sample)
    )
    trees = list(
        boosting.boost(with_subsample, trees=20, depth=3, rate=0.2, leaf_penalty=0)
    )
    assert len(trees) == 20
    for tree in trees:
        expected = fit_greedy_tree(codes, residuals, 3)
        np.testing.assert_allclose(
            tree["value"][route(tree, codes)], expected, atol=1e-3
        )
        residuals = residuals - 0.2 * expected


def test_boosting_works_without_driver_sample(split):
    binned = split.binned("price")
    _, codes, residuals = map(np.concatenate, zip(*binned.blocks.collect()))
    (tree,) = boosting.boost(
        replace(binned, sample=None), trees=1, depth=3, rate=0.2, leaf_penalty=0
    )
    np.testing.assert_allclose(
        tree["value"][route(tree, codes)],
        fit_greedy_tree(codes, residuals, 3),
        atol=1e-3,
    )


def test_single_boosted_tree_matches_greedy_tree(spark, tmp_path):
    # Use fewer listings than bins so that binning preserves every candidate split.
    listings = [
        *samples.generate_listings(200),
        samples.make_listing(property_type="Studio Apartment", price="400000000"),
    ]
    split = Split.of(
        inputs.build_listing_features(
            spark, samples.write_tables(tmp_path, listings=listings)
        )[0]
    )
    model = GradientBoosting(trees=1, depth=3, rate=1.0).fit(split)
    predictions = column(
        split.train.select(model.price().alias("prediction")), "prediction"
    )
    np.testing.assert_allclose(predictions, fit_greedy_tree(*as_arrays(split), 3))


@pytest.mark.parametrize(
    "candidate",
    [
        GradientBoosting(trees=3, depth=2, rate=0.05),
        GradientBoosting(trees=21, depth=5, rate=0.3, leaf_penalty=1.0),
        GradientBoosting(trees=170, depth=2, rate=0.05),
    ],
    ids=["few", "penalised", "past a checkpoint"],
)
def test_each_boosted_tree_adds_residual_fit_scaled_by_learning_rate(
    spark, split, candidate
):
    cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    model, (features, prices) = candidate.fit(split), as_arrays(split)
    assert len(model.trees) == candidate.trees and model.intercept == pytest.approx(
        prices.mean()
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_before

    residuals = prices - model.intercept
    rmse_curve = []
    for tree in model.trees:
        leaves = np.array([find_leaf(tree, row) for row in features])
        assert leaves.max() < 2 << candidate.depth
        leaf_values = np.bincount(leaves, residuals)[leaves] / (
            np.bincount(leaves)[leaves] + candidate.leaf_penalty
        )
        np.testing.assert_allclose(
            tree[1][leaves], candidate.rate * leaf_values, atol=1e-3
        )
        residuals = residuals - candidate.rate * leaf_values
        rmse_curve.append(np.sqrt(np.mean(residuals**2)))
    assert rmse_curve == sorted(rmse_curve, reverse=True)
    assert column(
        model.errors_by_tree_count(split.train).orderBy("tree_count"), "rmse"
    ) == pytest.approx(rmse_curve)


def test_boosting_is_unaffected_by_repartitioning_and_cache_eviction(
    spark, split, monkeypatch
):
    binned = split.binned("price")
    params = {"depth": 3, "rate": 0.1, "leaf_penalty": 0}
    baseline_trees = list(boosting.boost(binned, trees=24, **params))

    monkeypatch.setattr(boosting, "_FAN_IN", 3)
    monkeypatch.setattr(boosting, "_CACHES_PER_CHECKPOINT", 2)
    repartitioned = replace(
        binned, blocks=spark.sparkContext.parallelize(binned.blocks.collect(), 8)
    )
    for tree, expected in zip(
        boosting.boost(repartitioned, trees=24, **params), baseline_trees, strict=True
    ):
        for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            cached_rdd.unpersist(True)
        assert (
            tree[["rows", "feature", "cut"]].tolist()
            == expected[["rows", "feature", "cut"]].tolist()
        )
        np.testing.assert_allclose(tree["value"], expected["value"], atol=1e-3)


def test_tree_can_isolate_single_rare_value(split):
    rare_house_id = split.train.agg(F.min("house_id")).first()[0]
    is_rare = col("house_id") == rare_house_id
    df = split.train.withColumns(
        {"age": is_rare.cast("int"), "price": when(is_rare, 9e6).otherwise(1e6)}
    )
    model = GradientBoosting(trees=1, depth=1, rate=1.0).fit(
        Split(df, split.test, split.train_rows, 1, split.encoder)
    )
    assert df.agg(F.max(F.abs(model.price() - col("price")))).first()[0] < 1e-3


@pytest.mark.parametrize(("trees", "depth"), [(0, 3), (5, 0), (5, 30)])
def test_rejects_invalid_tree_count_or_depth(trees, depth):
    with pytest.raises(ValueError, match="depth"):
        RandomForest(trees, depth)
