"""Array representation of a regression tree, and vectorized traversal for a batch of rows.

The root is node 1, and the children of node n are 2n and 2n + 1.
"""

import numpy as np

# A node's training row count and fitted value. Rows whose bin of `feature` is above the threshold `cut` go right;
# `gain` is the split's reduction in squared error.
NODE = np.dtype(
    [("rows", "f8"), ("value", "f8"), ("gain", "f8"), ("feature", "i1"), ("cut", "u1")]
)
LEAF = -1
MAX_BINS = 256


def seedling(num_rows: int) -> np.ndarray:
    """Create a tree whose root is a leaf."""
    tree = resize_tree(np.empty(0, NODE), 2)
    tree["rows"][1] = num_rows
    return tree


def resize_tree(tree: np.ndarray, size: int) -> np.ndarray:
    """Return a copy of the tree with capacity for at least `size` nodes."""
    resized = np.zeros(max(size, len(tree)), NODE)
    resized["feature"], resized["cut"] = LEAF, MAX_BINS - 1
    resized[: len(tree)] = tree
    return resized


def get_leaves(tree: np.ndarray) -> np.ndarray:
    """Return the ids of the non-empty leaves."""
    return np.flatnonzero((tree["rows"] > 0) & (tree["feature"] == LEAF))


def children(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the child ids of the given nodes, skipping nodes that are leaves."""
    parents = nodes[tree["feature"][nodes] != LEAF]
    return np.concatenate([2 * parents, 2 * parents + 1])


def get_splittable_nodes(
    tree: np.ndarray, nodes: np.ndarray, max_depth: int
) -> np.ndarray:
    """Return the given nodes that have more than one row and have not reached `max_depth`."""
    return nodes[(nodes < 1 << max_depth) & (tree["rows"][nodes] > 1)]


def get_smaller_children(
    tree: np.ndarray, nodes: np.ndarray, max_depth: int
) -> np.ndarray:
    """Return the child with fewer rows for each node that has a splittable child, in ascending id order."""
    left = 2 * np.unique(
        get_splittable_nodes(tree, children(tree, nodes), max_depth) >> 1
    )
    return left + (tree["rows"][left + 1] < tree["rows"][left])


def get_depth(tree: np.ndarray) -> int:
    """Return the number of levels below the root that the tree array can hold."""
    return (len(tree) - 1).bit_length() - 1


def descend(
    features: np.ndarray,
    thresholds: np.ndarray,
    matrix: np.ndarray,
    nodes: np.ndarray | None = None,
    steps: int = 1,
) -> np.ndarray:
    """Return each row's leaf or, given the rows' current `nodes`, the node each reaches after `steps` more levels.

    A row goes right if its value exceeds the node's threshold. Leaves must have a threshold that no value exceeds.
    """
    # A leaf is its own left child, so rows that reach a leaf early stay there.
    left = np.arange(len(features)) * np.where(features == LEAF, 1, 2)
    columns = features.clip(0).astype(np.intp)
    thresholds = np.ascontiguousarray(thresholds)
    if nodes is None:
        nodes = left[1] + (matrix[:, columns[1]] > thresholds[1])
        steps = get_depth(features) - 1
    row_offsets = np.arange(0, matrix.size, matrix.shape[1])
    for _ in range(steps):
        nodes = left.take(nodes) + (
            matrix.take(row_offsets + columns.take(nodes)) > thresholds.take(nodes)
        )
    return nodes


def route(tree: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the leaf id for each binned row."""
    return descend(tree["feature"], tree["cut"], codes)
