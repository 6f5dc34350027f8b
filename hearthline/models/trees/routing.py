"""Vectorized traversal of a tree ensemble for a batch of rows.

Trees share a few split conditions near their roots. Each is evaluated once per batch, and a row's path through the top
levels is computed arithmetically from the results, which is much faster than looking up its node at every level.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from hearthline.models.trees.nodes import LEAF, get_depth, descend

# Two arrays indexed by node id: the split feature index (or LEAF), and the split threshold (or leaf value).
Tree = tuple[np.ndarray, np.ndarray]

# The arithmetic cost doubles with every level, so node lookups are faster beyond this depth.
_TOP_LEVELS = 6
# Maximum number of condition results held in memory at once, at one byte each.
_MAX_ANSWERS = 16 << 20


class Router:
    """Evaluates an ensemble, deduplicating the split conditions (feature > threshold) in the trees' top levels."""

    def __init__(self, trees: Sequence[Tree]):
        self._questions: dict[tuple[int, float], int] = {}
        self._trees, self._tops = trees, [self._top(tree) for tree in trees]

    def _top(self, tree: Tree) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the condition ids for each top level and the end node of each path. A leaf branches to itself."""
        (features, values), levels, end_nodes = tree, [], np.array([1])
        while not levels or (
            len(levels) < _TOP_LEVELS and (features[end_nodes] != LEAF).any()
        ):
            is_split = features[end_nodes] != LEAF
            conditions = zip(
                features[end_nodes].clip(0).tolist(),
                np.where(is_split, values[end_nodes], np.inf).tolist(),
                strict=True,
            )
            levels.append(
                np.array(
                    [
                        self._questions.setdefault(cond, len(self._questions))
                        for cond in conditions
                    ]
                )
            )
            end_nodes = np.where(
                is_split, [2 * end_nodes, 2 * end_nodes + 1], end_nodes
            ).T.ravel()
        return levels, end_nodes

    def pieces(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Split the rows into chunks that keep `leaf_values` within the memory limit."""
        return np.array_split(
            matrix, 1 + len(matrix) * len(self._questions) // _MAX_ANSWERS
        )

    def leaf_values(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's leaf values for the rows of the matrix."""
        columns = np.ascontiguousarray(matrix.T)
        masks = np.empty((len(self._questions), len(matrix)), bool)
        for (feature, threshold), mask in zip(self._questions, masks, strict=True):
            np.greater(columns[feature], threshold, out=mask)
        for (features, values), (levels, end_nodes) in zip(
            self._trees, self._tops, strict=True
        ):
            paths = np.arange(len(end_nodes), dtype=np.uint8)[:, None]
            for condition_ids in reversed(levels):
                left = paths[::2]
                right = paths[1::2]
                paths = masks.take(condition_ids, axis=0).view(np.uint8)
                right -= left
                paths *= right
                paths += left
            if (features[end_nodes] == LEAF).all():
                yield values[end_nodes].take(paths[0])
            else:
                thresholds = np.where(features == LEAF, np.inf, values)
                steps = get_depth(features) - len(levels)
                yield values.take(
                    descend(
                        features, thresholds, matrix, end_nodes.take(paths[0]), steps
                    )
                )
