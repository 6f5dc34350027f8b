"""Per-partition feature histograms, their aggregation across partitions, and split finding."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np

from hearthline.models.trees.nodes import resize_tree

# A gain below this fraction of a node's score is floating-point noise.
_GAIN_TOLERANCE = 1e-11

# A node's serialized histogram: a bitmap of the non-empty bins, and their row counts and target sums.
SparseBins = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class Histograms:
    """Row counts and target sums per feature and bin, for a set of nodes in one tree.

    `tallies` has one row per node, with the bins of all features concatenated; `widths` is each feature's bin count.
    Bin stats are stored as the complex number count + 1j * target_sum, so one scatter-add accumulates both.
    """

    nodes: np.ndarray
    widths: np.ndarray
    tallies: np.ndarray

    @classmethod
    def empty(cls, nodes: np.ndarray, widths: np.ndarray) -> "Histograms":
        return cls(nodes, widths, np.zeros((len(nodes), widths.sum()), complex))

    @classmethod
    def summed(
        cls,
        nodes: np.ndarray,
        widths: np.ndarray,
        partials: Iterable[tuple[int, SparseBins]],
    ) -> "Histograms":
        """Merge partial histograms from `filled_bins` for `nodes`, which must be sorted in ascending order."""
        merged = cls.empty(nodes, widths)
        for node, bins in partials:
            merged.add(node, bins)
        return merged

    def add(self, node: int, bins: SparseBins) -> None:
        bitmap, counts, target_sums = bins
        bin_stats = self.tallies[self.nodes.searchsorted(node)]
        bin_stats[np.flatnonzero(np.unpackbits(bitmap).view(bool))] += (
            counts + 1j * target_sums
        )

    def filled_bins(self) -> Iterator[tuple[int, SparseBins]]:
        """Yield each non-empty node's bins as plain arrays, to avoid pickling the class with every instance."""
        for node, bin_stats in zip(self.nodes.tolist(), self.tallies, strict=True):
            if len(nonempty_stats := bin_stats[nonempty_mask := bin_stats.real > 0]):
                counts = nonempty_stats.real.astype(
                    np.min_scalar_type(int(nonempty_stats.real.max()))
                )
                yield node, (
                    np.packbits(nonempty_mask),
                    counts,
                    nonempty_stats.imag.copy(),
                )

    @property
    def first_bins(self) -> np.ndarray:
        return self.widths.cumsum() - self.widths

    def with_siblings(self, parents: "Histograms") -> "Histograms":
        """Include sibling histograms, derived by subtraction from the parents. All nodes must be in ascending order."""
        sibling_stats = parents.tallies[parents.nodes.searchsorted(self.nodes >> 1)]
        sibling_stats -= self.tallies
        sibling_stats *= sibling_stats.real > 0
        node_idx = 2 * np.arange(len(self.nodes)) + (self.nodes & 1)
        stats = np.empty((2 * len(sibling_stats), sibling_stats.shape[1]), complex)
        stats[node_idx], stats[node_idx ^ 1] = self.tallies, sibling_stats
        return replace(
            self, nodes=np.sort([*self.nodes, *self.nodes ^ 1]), tallies=stats
        )

    def by_node(self) -> Iterator[tuple[int, "Histograms"]]:
        for i, node in enumerate(self.nodes.tolist()):
            yield node, replace(
                self, nodes=self.nodes[i : i + 1], tallies=self.tallies[i : i + 1]
            )

    def split(self, tree: np.ndarray, penalty: float = 0.0) -> np.ndarray:
        """Return a copy of the tree with each of these nodes fitted, and split if that reduces the squared error.

        A node's value is its mean target with L2 regularization, equivalent to adding `penalty` rows with target 0.
        The split with the highest gain is chosen.
        """

        def leaf_value(stats: np.ndarray) -> np.ndarray:
            return stats.imag / (np.maximum(stats.real, 1) + penalty)

        def score(stats: np.ndarray) -> np.ndarray:
            return stats.imag * leaf_value(stats)

        node_totals = self.tallies[:, : self.widths[0]].sum(axis=1)
        node_idx, feature, threshold, left = self._cuts(node_totals)
        right = node_totals.take(node_idx) - left
        gain = np.where(
            right.real > 0,
            score(left) + score(right) - score(node_totals).take(node_idx),
            0,
        )
        best = _select_best_splits(gain, node_idx, score(node_totals))

        parents = self.nodes[node_idx[best]]
        tree = resize_tree(tree, 2 * parents.max(initial=0) + 2)
        tree["feature"][parents], tree["cut"][parents], tree["gain"][parents] = (
            feature[best],
            threshold[best],
            gain[best],
        )
        for nodes, stats in (
            (self.nodes, node_totals),
            (2 * parents, left[best]),
            (2 * parents + 1, right[best]),
        ):
            tree["rows"][nodes], tree["value"][nodes] = stats.real, leaf_value(stats)
        return tree

    def _cuts(self, node_totals: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the node index, feature, bin and left-child stats of the candidate split after each non-empty bin."""
        nonempty_bins = np.flatnonzero(self.tallies.real > 0)
        node_idx, features = np.indices((len(self.nodes), len(self.widths))).reshape(
            2, -1
        )
        offsets = node_idx * self.widths.sum() + self.first_bins[features]
        starts = nonempty_bins.searchsorted(offsets)
        counts = np.diff(starts, append=len(nonempty_bins))

        # Use a single cumulative sum for all features. Each feature's bins add up to the node total, so subtract that
        # total at each feature boundary to reset the sum, then remove the remaining rounding error.
        increments = self.tallies.take(nonempty_bins)
        first_bin_stats = increments[starts]
        increments[starts[1:]] -= node_totals[node_idx[:-1]]
        left = increments.cumsum()
        left -= (left[starts] - first_bin_stats).repeat(counts)
        return (
            node_idx.repeat(counts),
            features.repeat(counts),
            nonempty_bins - offsets.repeat(counts),
            left,
        )


def _select_best_splits(
    gain: np.ndarray, node_idx: np.ndarray, node_scores: np.ndarray
) -> np.ndarray:
    """Return the index of each node's best split, skipping nodes with no gain above the tolerance.

    Ties within the tolerance resolve to the first candidate, so the result doesn't depend on summation order.
    """
    max_gain = np.maximum.reduceat(
        gain, node_idx.searchsorted(np.arange(len(node_scores)))
    )
    tolerance = _GAIN_TOLERANCE * (max_gain + node_scores)
    candidates = np.flatnonzero(
        gain > np.maximum(max_gain - tolerance, tolerance).take(node_idx)
    )
    return candidates[np.unique(node_idx[candidates], return_index=True)[1]]
