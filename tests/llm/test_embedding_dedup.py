"""Tests for embedding deduplication, checked against brute-force pairwise comparison."""

from dataclasses import replace

import numpy as np
import pytest

from hearthline.llm.embedding_dedup import (
    group_by_embedding_similarity,
    estimate_link_recall,
)
from hearthline.llm.product_grid import ProductGrid, l2_normalize
from hearthline.sources.scratch import create_local_dataframe, materialize
from tests.llm.corpus import (
    collect_sorted_by_id,
    connected_component_labels,
    with_conflicting_columns,
)
from tests.samples import INF, NAN


def create_embeddings_df(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id bigint, embedding array<double>")


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def test_cells_are_visited_nearest_first():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(200, 9)))
    grid = replace(ProductGrid.fit(vectors, 5, 0.95, 0.99, seed=1), reach=10.0)
    centroids = np.array(
        [[*left, *right] for left in grid.codebooks[0] for right in grid.codebooks[1]]
    )
    visited = np.column_stack([cells for _, cells in grid.traverse(vectors)])
    assert (
        visited == np.square(vectors[:, None] - centroids).sum(axis=2).argsort(axis=1)
    ).all()


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(1000, 64)))
    vectors = np.vstack(
        [originals, rotate_vectors(originals, np.repeat([0.9501, 0.9499], 500), rng)]
    )
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    groups_df = materialize(group_by_embedding_similarity(embeddings_df, cell_size=4))
    link_counts = np.reshape(collect_sorted_by_id(groups_df, "n_links"), (2, 2, 500))
    assert (
        not link_counts[:, 1].any()
        and link_counts[:, 0].mean() >= 0.97
        and (link_counts[0] == link_counts[1]).all()
    )
    assert estimate_link_recall(embeddings_df, groups_df) == pytest.approx(
        link_counts[:, 0].mean()
    )


def test_dense_cluster_with_border_points_and_duplicates_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    background = l2_normalize(rng.normal(size=(200, 8)))
    cosines = np.append(rng.uniform(0.99, 1, 150), rng.uniform(0.85, 0.99, 100))
    cluster = rotate_vectors(background[[0] * 250], cosines, rng)
    vectors = rng.permutation(
        np.vstack([background, cluster, cluster[::9], background[[5] * 3]])
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    groups_df = group_by_embedding_similarity(
        create_embeddings_df(spark, enumerate(vectors.tolist())),
        target_recall=1.0,
        cell_size=10,
        tile_side=20,
    )
    expected = zip(
        adjacency.sum(axis=1) - 1,
        connected_component_labels(len(vectors), np.argwhere(adjacency)),
    )
    assert collect_sorted_by_id(groups_df, "n_links", "component_id") == list(expected)


def test_handles_edge_case_vectors_null_ids_and_duplicate_rows(spark):
    unit_vector = [1, 0, 0, 0, 0]
    at_threshold = [19, 6, 1, 1, 1]
    invalid_vectors = [
        None,
        [],
        [0] * 5,
        [0] * 5,
        [1, None, 0, 0, 0],
        [1, NAN, 0, 0, 0],
        [INF, 0, 0, 0, 0],
    ]
    rows = [
        (None, unit_vector),
        (1, unit_vector),
        (1, unit_vector),
        (2, at_threshold),
        (3, [0, 0, 0, 0, 1e300]),
    ]
    rows += [
        (4, [0, 0, 0, 0, 1e-300]),
        (5, [1, 0]),
        (6, [2, 0]),
        (7, [1] * 5000),
        *enumerate(invalid_vectors, 10),
    ]
    groups_df = group_by_embedding_similarity(
        with_conflicting_columns(create_embeddings_df(spark, rows))
    )
    expected = [
        (0, None, True),
        (2, 1, True),
        (2, 1, True),
        (2, 1, False),
        (1, 3, True),
        (1, 3, False),
        (1, 5, True),
    ]
    expected += [
        (1, 5, False),
        (0, 7, True),
        *((0, vec_id, True) for vec_id in range(10, 17)),
    ]
    assert (
        collect_sorted_by_id(groups_df, "n_links", "component_id", "kept") == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        group_by_embedding_similarity(create_embeddings_df(spark, [])).collect() == []
    )
