"""Test that batch routing through multiple trees matches row-by-row traversal of each tree."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, nullif

from hearthline.models.encoding import Encoder
from hearthline.models.trees import routing
from hearthline.models.trees.ensemble import TreeEnsemble
from hearthline.models.trees.nodes import LEAF
from hearthline.schema import NUMERIC_FEATURES
from tests.test_trees import find_leaf


def generate_random_tree(rng: np.random.Generator, depth: int) -> routing.Tree:
    """Generate a random tree in which some branches end before the maximum depth."""
    features = np.full(2 << depth, LEAF, np.int8)
    values = rng.normal(size=2 << depth)
    last_node = 1
    for node in range(1, 1 << depth):
        if node == 1 or (features[node >> 1] != LEAF and rng.random() < 0.85):
            features[node], values[node], last_node = (
                rng.integers(5),
                rng.integers(9),
                2 * node + 1,
            )
    return features[: last_node + 1], values[: last_node + 1]


@pytest.mark.parametrize("depth", [0, 1, 4, 6, 7, 12])
def test_leaf_values_match_row_by_row_traversal(depth, monkeypatch):
    monkeypatch.setattr(routing, "_MAX_ANSWERS", 1_000)
    rng = np.random.default_rng(depth)
    trees = [
        generate_random_tree(rng, tree_depth)
        for tree_depth in (depth, depth, depth // 2)
    ]
    matrix = rng.choice([*range(10), np.nan, np.inf, -np.inf], (400, 5))
    router = routing.Router(trees)
    actual = np.hstack(
        [list(router.leaf_values(chunk)) for chunk in router.pieces(matrix)]
    )
    assert actual.tolist() == [
        [tree[1][find_leaf(tree, row)] for row in matrix] for tree in trees
    ]


def test_shallow_trees_share_comparisons_and_skip_node_lookups(monkeypatch):
    rng = np.random.default_rng(0)
    compared_thresholds = []
    original_greater = np.greater

    def greater_spy(column, threshold, out):
        compared_thresholds.append(threshold)
        return original_greater(column, threshold, out=out)

    router = routing.Router([generate_random_tree(rng, 6) for _ in range(50)])
    monkeypatch.setattr(np, "greater", greater_spy)
    monkeypatch.delattr(routing, "descend")
    assert (
        len(list(router.leaf_values(np.zeros((10, 5))))) == 50
        and len(compared_thresholds) <= 5 * 9 + 1
    )


def test_features_are_passed_to_udf_as_single_column(spark, monkeypatch):
    column_counts = []
    original_arrow_udf = arrow_udf

    def arrow_udf_spy(*udf_args):
        return lambda *columns: column_counts.append(
            len(columns)
        ) or original_arrow_udf(*udf_args)(*columns)

    monkeypatch.setattr(F, "arrow_udf", arrow_udf_spy)
    stump = np.array([LEAF, 1, LEAF, LEAF], np.int8), np.array([0.0, 1.5, 10.0, 20.0])
    model = TreeEnsemble(Encoder(["Villa"]), "price", 100.0, [stump], {})
    feature_columns = {
        "property_type": lit("Villa"),
        **dict.fromkeys(NUMERIC_FEATURES, nullif("id", lit(2))),
    }
    prices = (
        spark.range(4, numPartitions=1)
        .withColumns(feature_columns)
        .select(model.price())
        .collect()
    )
    assert [price for (price,) in prices] == [
        110.0,
        110.0,
        None,
        120.0,
    ] and column_counts == [1]
