"""Random forest training using the two-phase PLANET algorithm (Panda et al., VLDB 2009).

Large nodes are split level by level using histograms aggregated across partitions, with many trees sharing one pass.
Executors cache the histograms for one level, so only the smaller child's histogram is built from rows; its sibling's
is derived by subtraction. Once a node holds a small fraction of the rows, and those rows fit in one task and take fewer
bytes than the histograms of its remaining levels would, they are shuffled to a task that grows the subtree locally.
Both phases evaluate every split of every feature on all of the node's rows, so the trees don't depend on when the
switch happens.

Trees in a forest tend to have similar top splits. Nodes whose rows mostly overlap are therefore assigned to the same
group, and each row is shuffled only once per group.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
from pyspark import RDD

from hearthline.models.trees.binning import CACHE_LEVEL, BinnedRows, Block
from hearthline.models.trees.histograms import SparseBins, Histograms
from hearthline.models.trees.nodes import (
    children,
    get_leaves,
    resize_tree,
    seedling,
    get_smaller_children,
    get_splittable_nodes,
)
from hearthline.models.trees.pages import (
    Layout,
    add_rows,
    paged,
    take_rows,
    get_node_row_indices,
    compute_row_stats,
    flatten_node_rows,
)

# Maximum rows in a node whose subtree is grown by a single task: about 30 MB.
MAX_BRANCH_ROWS = 1_000_000
# Maximum size of such a node, and of a group of them, as fractions of the total row count.
_BRANCH_SHARE, _GROUP_SHARE = 1 / 8, 1 / 4
# A group is also capped at this row count and at this fraction of the per-core workload.
_MAX_GROUP_ROWS = 1_500_000
_GROUP_SHARE_OF_CORE = 1 / 3
# Per-pass limits: histogram memory per task, and shuffled rows per core.
_PASS_BYTES = 128 << 20
_PASS_ROWS_PER_CORE = 4_000_000

# Shuffle sizes: a non-empty bin is sent as its count and target sum; a row as its packed codes, id and target.
_BIN_BYTES, _ROW_BYTES_BESIDE_CODES = 12, 16
# CDF of the Poisson(1) distribution at 0, 1, 2 and so on.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
# Only about 2% of rows are sampled this many times or more.
_RARE_DRAWS = 4

# Bin codes, bootstrap counts and targets.
BootstrapSample = tuple[np.ndarray, np.ndarray, np.ndarray]
# Tree id, ids of the updated nodes, and their new records.
TreeUpdate = tuple[int, np.ndarray, np.ndarray]
ByTree = Mapping[int, np.ndarray]
# The histogram of a parent or of its smaller child, keyed by (tree id, parent id).
KeyedHistogram = tuple[tuple[int, int], tuple[int, SparseBins]]


def grow_forest(
    rows: BinnedRows,
    trees: int,
    depth: int,
    seed: int,
    branch_rows: int = MAX_BRANCH_ROWS,
) -> list[np.ndarray]:
    """Fit each tree to its own bootstrap sample. The prediction is the mean label plus the mean leaf value."""
    forest = [seedling(rows.count)] * trees

    def apply_updates(updates_rdd: RDD[TreeUpdate]) -> None:
        for tree_id, nodes, records in updates_rdd.collect():
            forest[tree_id] = resize_tree(forest[tree_id], nodes.max() + 1)
            forest[tree_id][nodes] = records
        updates_rdd.cleanShuffleDependencies()

    nodes_per_pass = _PASS_BYTES / Layout(rows.widths).blank(1).nbytes
    subtree_roots = [np.empty(0, int)] * trees
    branch_rows = min(branch_rows, rows.count * _BRANCH_SHARE)
    parents = []
    for level in range(depth):
        frontier, cached_rdds = [], []
        for tree_id, tree in enumerate(forest):
            nodes = get_splittable_nodes(tree, get_leaves(tree), depth)
            nodes = nodes[nodes >= 1 << level]
            sizes = tree["rows"][nodes]
            grow_locally = (sizes <= branch_rows) & _should_shuffle_rows(
                rows, sizes, depth - level, trees
            )
            subtree_roots[tree_id] = np.append(
                subtree_roots[tree_id], nodes[grow_locally]
            )
            frontier.append(nodes[~grow_locally])
        for tree_ids in _plan_passes(list(map(len, frontier)), nodes_per_pass):
            splits_rdd = _split_by_histograms(
                rows,
                _select_trees(forest, tree_ids),
                _select_trees(frontier, tree_ids),
                parents,
                level,
                seed,
            )
            cached_rdds.append(splits_rdd.persist(CACHE_LEVEL))
            apply_updates(splits_rdd.keys())
            splits_rdd.cleanShuffleDependencies()
        _release(parents)
        parents = cached_rdds
    _release(parents)

    groups, sizes = _group_branches(rows, forest, subtree_roots)
    rows_per_pass = _PASS_ROWS_PER_CORE * rows.blocks.context.defaultParallelism
    for group_ids in _plan_passes(sizes, rows_per_pass):
        apply_updates(
            _grow_branches(
                rows,
                list(forest),
                [groups[group_id] for group_id in group_ids],
                depth,
                seed,
            )
        )
    return forest


def bootstrap_block(block: Block, seed: int, tree: int) -> BootstrapSample:
    """Return a tree's bootstrap sample of the block."""
    ids, codes, targets = block
    counts = _bootstrap_counts(ids, seed, tree)
    sampled = np.flatnonzero(counts > 0)
    return codes.take(sampled, axis=0), counts.take(sampled), targets.take(sampled)


def _select_sampled_rows(
    node_rows: Sequence[np.ndarray],
    ids: np.ndarray,
    targets: np.ndarray,
    seed: int,
    tree: int,
) -> tuple[np.ndarray, ...]:
    """Filter the nodes' rows to a tree's bootstrap sample and return their row indices, node indices and stats."""
    row_idx, node_idx = flatten_node_rows(node_rows)
    ids, targets = take_rows(row_idx, ids, targets)
    sampled, counts, targets = bootstrap_block(
        (ids, np.arange(len(row_idx)), targets), seed, tree
    )
    return *take_rows(sampled, row_idx, node_idx), compute_row_stats(targets, counts)


def _bootstrap_counts(ids: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """Return each row's Poisson bootstrap count, determined only by the row id, the tree and the seed."""
    hashes = ids.view(np.uint64).copy()
    for multiplier in (
        np.random.default_rng([seed, tree]).integers(1 << 64, size=2, dtype=np.uint64)
        | 1
    ):
        hashes ^= hashes >> 32
        hashes *= multiplier
    hashes >>= 32
    uniform = hashes.astype(np.uint32)
    thresholds = (_POISSON_CDF * 2**32).astype(np.uint32)
    counts = sum(
        (uniform > threshold).view(np.uint8) for threshold in thresholds[:_RARE_DRAWS]
    )
    tail_idx = np.flatnonzero(counts == _RARE_DRAWS)
    counts[tail_idx] = thresholds.searchsorted(uniform.take(tail_idx))
    return counts


def _should_shuffle_rows(
    rows: BinnedRows, sample_counts: np.ndarray, levels_left: int, trees: int = 1
) -> np.ndarray:
    """Check, per node, whether shuffling its rows once costs less than shuffling histograms at every remaining level.

    A shuffled row is used by between one and all of the `trees`; the estimate uses the geometric mean of those bounds.
    """
    distinct_rows = sample_counts * (1 - _POISSON_CDF[0])
    row_bytes = (len(Layout(rows.widths).groups) + _ROW_BYTES_BESIDE_CODES) / math.sqrt(
        trees
    )
    bins = np.outer(
        rows.blocks.getNumPartitions() << np.arange(levels_left), rows.widths
    ).ravel()
    return (
        distinct_rows * row_bytes
        < np.minimum.outer(distinct_rows, bins).sum(axis=1) * _BIN_BYTES
    )


def _split_by_histograms(
    rows: BinnedRows,
    trees: ByTree,
    nodes: ByTree,
    parents: Sequence[RDD[tuple[TreeUpdate, KeyedHistogram]]],
    level: int,
    seed: int,
) -> RDD[tuple[TreeUpdate, KeyedHistogram]]:
    """Compute splits and histograms for the given nodes of one level. `parents` holds the previous level's output.

    Each sibling pair has its own shuffle key, which distributes aggregation and split finding across executors.
    """
    layout = Layout(rows.widths)
    nodes_to_build = {
        tree_id: (
            get_smaller_children(trees[tree_id], node_ids >> 1, level + 1)
            if level
            else node_ids
        )
        for tree_id, node_ids in nodes.items()
    }

    def build_histograms(blocks: Iterable[Block]) -> Iterator[KeyedHistogram]:
        cells = {
            tree_id: layout.blank(len(nodes_to_build[tree_id])) for tree_id in trees
        }
        for ids, codes, targets in paged(blocks):
            columns = layout.unpack(packed := layout.pack(codes))
            for tree_id, tree in trees.items():
                row_idx, node_idx, stats = _select_sampled_rows(
                    get_node_row_indices(tree, nodes_to_build[tree_id], columns),
                    ids,
                    targets,
                    seed,
                    tree_id,
                )
                add_rows(cells[tree_id], node_idx, *take_rows(row_idx, packed), stats)
        for tree_id in trees:
            for node, bins in layout.histograms(
                nodes_to_build[tree_id], cells.pop(tree_id)
            ).filled_bins():
                yield (tree_id, node >> 1), (node, bins)

    def is_needed(keyed_histogram: KeyedHistogram) -> bool:
        (tree_id, parent), _ = keyed_histogram
        return tree_id in nodes_to_build and parent in nodes_to_build[tree_id] >> 1

    def find_splits(
        partials: Iterable[KeyedHistogram],
    ) -> Iterator[tuple[TreeUpdate, KeyedHistogram]]:
        merged = {}
        for (tree_id, _), (node, bins) in partials:
            if (tree_id, node) not in merged:
                merged[tree_id, node] = Histograms.empty(
                    np.array([node]), layout.widths
                )
            merged[tree_id, node].add(node, bins)
        for (tree_id, child), child_hist in merged.items():
            if child in nodes_to_build[tree_id]:
                siblings = (
                    child_hist.with_siblings(merged[tree_id, child >> 1])
                    if level
                    else child_hist
                )
                yield from (
                    split_node(tree_id, node, hist)
                    for node, hist in siblings.by_node()
                    if node in nodes[tree_id]
                )

    def split_node(
        tree_id: int, node: int, histograms: Histograms
    ) -> tuple[TreeUpdate, KeyedHistogram]:
        tree = histograms.split(trees[tree_id])
        updated_nodes = np.concatenate(
            [histograms.nodes, children(tree, histograms.nodes)]
        )
        return (tree_id, updated_nodes, tree[updated_nodes]), (
            (tree_id, node),
            next(histograms.filled_bins()),
        )

    histogram_rdds = [
        rows.blocks.mapPartitions(build_histograms),
        *(rdd.values().filter(is_needed) for rdd in parents),
    ]
    num_partitions = min(
        sum(map(len, nodes_to_build.values())), rows.blocks.getNumPartitions()
    )
    return (
        rows.blocks.context.union(histogram_rdds)
        .partitionBy(num_partitions)
        .mapPartitions(find_splits)
    )


def _release(cached_rdds: Iterable[RDD]) -> None:
    for rdd in cached_rdds:
        rdd.unpersist()


def _group_branches(
    rows: BinnedRows, forest: Sequence[np.ndarray], subtree_roots: Sequence[np.ndarray]
) -> tuple[list[ByTree], np.ndarray]:
    """Group the subtree roots and return the groups with their estimated row counts, by descending workload.

    Each node is assigned to the group it adds the fewest new rows to, estimated from the sample used for the bin edges.
    The estimate only affects where a subtree is grown; it is still grown from all of its rows.
    """
    columns = np.ascontiguousarray(rows.sample[1].T)
    num_cores = rows.blocks.context.defaultParallelism
    total_load = sum(
        tree["rows"][nodes].sum()
        for tree, nodes in zip(forest, subtree_roots, strict=True)
    )
    max_rows = min(rows.count * _GROUP_SHARE, _MAX_GROUP_ROWS)
    max_load = total_load / num_cores * _GROUP_SHARE_OF_CORE
    groups = []
    sizes = np.empty(0)
    loads = np.empty(0)
    covered = np.zeros((columns.shape[1], 1), bool)
    for tree_id, (tree, nodes) in enumerate(zip(forest, subtree_roots, strict=True)):
        for node, load, sample_idx in zip(
            nodes.tolist(),
            tree["rows"][nodes],
            get_node_row_indices(tree, nodes, columns),
            strict=True,
        ):
            overlap = covered[sample_idx, : len(groups)].sum(axis=0, dtype=np.int32)
            added_rows = load * (1 - overlap / (len(sample_idx) + 1))
            candidates = np.flatnonzero(
                (sizes + added_rows <= max_rows) & (loads + load <= max_load)
            )
            if len(candidates):
                group_id = candidates[added_rows[candidates].argmin()]
                sizes[group_id] += added_rows[group_id]
                loads[group_id] += load
            else:
                group_id = len(groups)
                sizes = np.append(sizes, load)
                loads = np.append(loads, load)
                groups.append({})
                if group_id == covered.shape[1]:
                    covered = np.hstack([covered, np.zeros_like(covered)])
            covered[sample_idx, group_id] = True
            groups[group_id].setdefault(tree_id, []).append(node)
    order = np.argsort(-loads, kind="stable")
    return [
        {tree_id: np.sort(nodes) for tree_id, nodes in groups[i].items()} for i in order
    ], sizes[order]


def _grow_branches(
    rows: BinnedRows,
    forest: Sequence[np.ndarray],
    groups: Sequence[ByTree],
    depth: int,
    seed: int,
) -> RDD[TreeUpdate]:
    """Grow the subtrees of each group. A row is shuffled once per group, however many trees sample it."""
    layout = Layout(rows.widths)
    num_groups = len(groups)
    assignments = {}
    for group_id, nodes_by_tree in enumerate(groups):
        for tree_id, nodes in nodes_by_tree.items():
            assignments.setdefault(tree_id, {}).update(
                dict.fromkeys(nodes.tolist(), group_id)
            )

    def key_by_group(block: Block) -> Iterator[tuple[int, Block]]:
        ids, codes, targets = block
        columns, group_masks = layout.unpack(packed := layout.pack(codes)), np.zeros(
            (num_groups, len(ids)), bool
        )
        for tree_id, group_by_node in assignments.items():
            for group_id, row_idx in zip(
                group_by_node.values(),
                get_node_row_indices(
                    forest[tree_id], np.array([*group_by_node]), columns
                ),
                strict=True,
            ):
                group_masks[group_id][row_idx] = True
        for group_id in np.flatnonzero(group_masks.any(axis=1)).tolist():
            row_idx = np.flatnonzero(group_masks[group_id])
            yield group_id, (
                ids.take(row_idx),
                packed.take(row_idx, axis=1),
                targets.take(row_idx),
            )

    def grow_group(grouped_blocks: tuple[int, Iterable[Block]]) -> Iterator[TreeUpdate]:
        group_id, blocks = grouped_blocks
        ids, packed, targets = map(np.hstack, zip(*blocks, strict=True))
        columns = layout.unpack(packed)
        for tree_id, nodes in groups[group_id].items():
            row_idx, node_idx, stats = _select_sampled_rows(
                get_node_row_indices(forest[tree_id], nodes, columns),
                ids,
                targets,
                seed,
                tree_id,
            )
            leaf_rows = node_idx, *take_rows(row_idx, packed), stats
            yield tree_id, *_grow_subtrees(
                forest[tree_id], nodes, leaf_rows, layout, depth
            )

    return (
        rows.blocks.mapPartitions(paged)
        .flatMap(key_by_group)
        .groupByKey(num_groups)
        .flatMap(grow_group)
    )


def _grow_subtrees(
    tree: np.ndarray,
    nodes: np.ndarray,
    leaf_rows: Sequence[np.ndarray],
    layout: Layout,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow a subtree from each given leaf and return the ids and records of those nodes and their descendants.

    `leaf_rows` holds their rows, sorted by leaf: each row's index into `nodes`, its packed codes and its stats.
    """
    node_idx, packed, stats = leaf_rows
    starts = node_idx.searchsorted(np.arange(1, len(nodes)))
    node_rows = dict(
        zip(nodes.tolist(), np.split(np.arange(len(node_idx)), starts), strict=True)
    )
    updated_nodes = [nodes]
    level_hists = None
    columns = layout.unpack(packed)
    while len(nodes):
        node_rows = (
            _get_child_row_indices(tree, nodes >> 1, node_rows, columns)
            if level_hists
            else node_rows
        )
        row_idx, node_idx = flatten_node_rows(
            [node_rows[node] for node in nodes.tolist()]
        )
        add_rows(
            cells := layout.blank(len(nodes)),
            node_idx,
            *take_rows(row_idx, packed, stats),
        )
        node_hists = layout.histograms(nodes, cells)
        level_hists = (
            node_hists.with_siblings(level_hists) if level_hists else node_hists
        )
        tree = level_hists.split(tree)
        updated_nodes.append(children(tree, level_hists.nodes))
        nodes = get_smaller_children(tree, level_hists.nodes, depth)
    updated_nodes = np.concatenate(updated_nodes)
    return updated_nodes, tree[updated_nodes]


def _get_child_row_indices(
    tree: np.ndarray,
    parents: np.ndarray,
    node_rows: Mapping[int, np.ndarray],
    columns: Sequence[np.ndarray],
) -> dict[int, np.ndarray]:
    """Partition each parent's row indices between its two children."""
    child_rows = {}
    for parent, (feature, threshold) in zip(
        parents.tolist(), tree[["feature", "cut"]][parents].tolist(), strict=True
    ):
        row_idx = node_rows[parent]
        goes_right = columns[feature].take(row_idx, mode="wrap") > threshold
        child_rows[2 * parent], child_rows[2 * parent + 1] = row_idx.compress(
            ~goes_right
        ), row_idx.compress(goes_right)
    return child_rows


def _plan_passes(loads: Sequence[float], capacity: float) -> Iterator[list[int]]:
    """Batch the ids of trees or groups with a nonzero load into passes of roughly `capacity` each."""
    pass_ids = np.cumsum(loads) // capacity
    return (
        list(batch)
        for _, batch in groupby(np.flatnonzero(loads).tolist(), pass_ids.take)
    )


def _select_trees(arrays: Sequence[np.ndarray], numbers: Iterable[int]) -> ByTree:
    return {tree_id: arrays[tree_id] for tree_id in numbers}
