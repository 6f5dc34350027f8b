"""Histogram-based gradient boosting that chooses every split from the exact residuals of all rows.

Each tree level takes at most one pass over the data. Partitions build histograms for each node's smaller child, its
sibling is derived by subtraction, and splits are chosen from the merged histograms. Rows never leave the executors.

One tree's histograms usually predict the next tree's root split. The first pass speculatively builds the histogram for
that split's smaller child, which saves the second pass whenever the actual root histogram confirms the split.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark import RDD

from hearthline.models.trees.binning import CACHE_LEVEL, BinnedRows, Block
from hearthline.models.trees.histograms import SparseBins, Histograms
from hearthline.models.trees.nodes import seedling, get_smaller_children
from hearthline.models.trees.pages import (
    Layout,
    add_rows,
    leaf_numbers,
    paged,
    take_rows,
    get_node_row_indices,
    compute_row_stats,
    flatten_node_rows,
)
from hearthline.workers import CachedPickleFunction, reuse_freed_memory

# Each pass first applies the trees built since the residuals were last cached. Re-cache after this many trees.
_TREES_PER_CACHE = 4
# Number of caches between reliable checkpoints, which bounds residual recomputation after an executor is lost.
_CACHES_PER_CHECKPOINT = 8
# Maximum number of partitions whose histograms are merged on the driver. Above this, executors merge them.
_FAN_IN = 2
# Approximate number of histograms merged per task.
_HISTOGRAMS_PER_TASK = 256
# Task startup overhead exceeds the cost of a pass over this many rows.
_MIN_TASK_ROWS = 500_000

_ROOT = np.array([1])

# Packed bin codes and the corresponding residuals.
Page = tuple[np.ndarray, np.ndarray]


def boost(
    rows: BinnedRows, trees: int, depth: int, rate: float, leaf_penalty: float
) -> Iterator[np.ndarray]:
    """Yield each tree as it is built. The prediction is the mean label plus `rate` times each tree's leaf value."""
    speculative = seedling(rows.count)
    with closing(_Residuals(rows, rate)) as residuals:
        for _ in range(trees):
            first_pass = residuals.tally(
                speculative,
                np.append(_ROOT, get_smaller_children(speculative, _ROOT, depth)),
            )
            root_hist, *precomputed_hists = (hist for _, hist in first_pass.by_node())
            tree, levels = root_hist.split(seedling(rows.count), leaf_penalty), [
                root_hist
            ]
            if any(
                tree[field][1] != speculative[field][1] for field in ("feature", "cut")
            ):
                precomputed_hists = []
            while len(nodes := get_smaller_children(tree, levels[-1].nodes, depth)):
                smaller_child_hists = (
                    precomputed_hists.pop()
                    if precomputed_hists
                    else residuals.tally(tree, nodes)
                )
                levels.append(smaller_child_hists.with_siblings(levels[-1]))
                tree = levels[-1].split(tree, leaf_penalty)
            speculative = _next_root_histogram(tree, levels, rate).split(
                seedling(rows.count), leaf_penalty
            )
            residuals.subtract([tree])
            yield tree


def _next_root_histogram(
    tree: np.ndarray, levels: Sequence[Histograms], rate: float
) -> Histograms:
    """Estimate the root histogram after subtracting the tree, ignoring final splits, which lack child histograms."""
    values = tree["value"]
    prediction_sums = sum(
        (values[level.nodes] - values[level.nodes >> 1]) @ level.tallies.real
        for level in levels
    )
    return replace(levels[0], tallies=levels[0].tallies - 1j * rate * prediction_sums)


def _tally(
    layout: Layout,
    rate: float,
    pending_trees: Sequence[np.ndarray],
    tree: np.ndarray,
    nodes: np.ndarray,
    pages: Iterable[Page],
) -> Iterator[tuple[int, SparseBins]]:
    """Build one partition's histograms for `nodes`, applying `pending_trees` only to the rows in those nodes."""
    reuse_freed_memory()
    hist_buffer = layout.blank(len(nodes))
    num_roots = int(nodes[0] == 1)
    if num_roots:
        pages = map(partial(_subtract, layout, rate, pending_trees), pages)
        pending_trees = []
    for packed, residuals in pages:
        if num_roots:
            add_rows(hist_buffer, 0, packed, compute_row_stats(residuals))
        if len(nodes) > num_roots:
            row_indices, node_indices = flatten_node_rows(
                get_node_row_indices(tree, nodes[num_roots:], layout.unpack(packed))
            )
            packed, residuals = _subtract(
                layout, rate, pending_trees, take_rows(row_indices, packed, residuals)
            )
            add_rows(
                hist_buffer,
                num_roots + node_indices,
                packed,
                compute_row_stats(residuals),
            )
    return layout.histograms(nodes, hist_buffer).filled_bins()


def _add_up(
    bins_per_feature: np.ndarray,
    nodes: np.ndarray,
    partial_hists: Iterable[tuple[int, SparseBins]],
) -> Iterator[tuple[int, SparseBins]]:
    return Histograms.summed(nodes, bins_per_feature, partial_hists).filled_bins()


class _Residuals:
    """Training rows with the current residuals as their targets. The input blocks stay cached."""

    def __init__(self, rows: BinnedRows, rate: float):
        self._layout = Layout(rows.widths)
        self._trees = []
        self._tally = CachedPickleFunction(partial(_tally, self._layout, rate))
        self._subtract = CachedPickleFunction(partial(_subtract, self._layout, rate))
        self._add_up = CachedPickleFunction(partial(_add_up, rows.widths))
        num_partitions = rows.blocks.getNumPartitions()
        coalesce_factor = max(1, _MIN_TASK_ROWS * num_partitions // rows.count)
        self._partitions = min(
            num_partitions, max(2, math.ceil(num_partitions / coalesce_factor))
        )
        # Coalescing weakens data locality: tasks prefer the host of their blocks, not the executor that caches them.
        blocks = (
            rows.blocks.coalesce(self._partitions)
            if self._partitions < num_partitions
            else rows.blocks
        )
        self._caches = [
            blocks.mapPartitions(partial(_iter_packed_pages, self._layout)).persist(
                CACHE_LEVEL
            )
        ]

    def tally(self, tree: np.ndarray, nodes: np.ndarray) -> Histograms:
        """Compute the histograms for `nodes` in one pass over all rows. `nodes` must be in ascending order."""
        hist_rdd = self._caches[-1].mapPartitions(
            partial(self._tally, self._trees, tree, nodes)
        )
        if self._partitions > _FAN_IN:
            num_tasks = min(
                len(nodes),
                math.ceil(len(nodes) * self._partitions / _HISTOGRAMS_PER_TASK),
            )
            hist_rdd = hist_rdd.partitionBy(
                num_tasks, nodes.tolist().index
            ).mapPartitions(partial(self._add_up, nodes))
        return Histograms.summed(nodes, self._layout.widths, hist_rdd.collect())

    def subtract(self, trees: Sequence[np.ndarray]) -> None:
        """Update the residuals and unpersist older caches. Call after `tally`, which materializes the latest cache."""
        self._release(self._caches[:-1])
        self._trees = [*self._trees, *trees]
        if len(self._trees) >= _TREES_PER_CACHE:
            rdd, self._trees = (
                self._caches[-1]
                .map(partial(self._subtract, self._trees))
                .persist(CACHE_LEVEL),
                [],
            )
            if len(self._caches) % _CACHES_PER_CHECKPOINT == 0:
                rdd.checkpoint()
            self._caches.append(rdd)

    def close(self) -> None:
        self._release(self._caches)

    @staticmethod
    def _release(rdds: Iterable[RDD]) -> None:
        for rdd in rdds:
            if rdd.is_cached:
                rdd.unpersist()


def _iter_packed_pages(layout: Layout, blocks: Iterable[Block]) -> Iterator[Page]:
    return ((layout.pack(codes), targets) for _, codes, targets in paged(blocks))


def _subtract(
    layout: Layout, rate: float, trees: Sequence[np.ndarray], page: Page
) -> Page:
    packed, residuals = page
    columns = layout.unpack(packed) if trees else ()
    for tree in trees:
        residuals = residuals - (rate * tree["value"]).take(leaf_numbers(tree, columns))
    return packed, residuals
