"""Columnar layout for repeated passes over binned rows, with low-cardinality features packed into shared bytes.

Building histograms costs one scatter-add per row and column. Features that share a byte are accumulated together and
separated into per-feature histograms afterwards, at a cost that doesn't depend on the number of rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np

from hearthline.models.trees.binning import Block
from hearthline.models.trees.histograms import Histograms
from hearthline.models.trees.nodes import LEAF, MAX_BINS, route

# Large enough to amortize NumPy call overhead, and small enough for a column to fit in the CPU cache.
_PAGE_ROWS = 100_000
# Nodes with a lower id hold so many rows that masking a whole column is faster than gathering their rows by index.
_MASKED_NODES = 32


def paged(blocks: Iterable[Block]) -> Iterator[Block]:
    """Concatenate blocks into pages of at least `_PAGE_ROWS` rows. The last page may be smaller."""
    buffer, num_rows = [], 0
    for block in blocks:
        buffer.append(block)
        if (num_rows := num_rows + len(block[0])) >= _PAGE_ROWS:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, num_rows = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))


class Layout:
    """Mixed-radix packing of features into the bytes of a row. `widths` is each feature's bin count."""

    def __init__(self, widths: np.ndarray):
        self.widths, self.groups = widths, []
        for feature in np.argsort(-widths, kind="stable").tolist():
            if candidates := [
                group
                for group in self.groups
                if widths[[*group, feature]].prod() <= MAX_BINS
            ]:
                candidates[0].append(feature)
            else:
                self.groups.append([feature])

    def pack(self, codes: np.ndarray) -> np.ndarray:
        """Pack bin codes of shape (rows, features) into an array of shape (bytes, rows)."""
        packed = np.empty((len(self.groups), len(codes)), np.uint8)
        for (first, *others), packed_column in zip(self.groups, packed, strict=True):
            packed_column[:] = codes[:, first]
            for feature in others:
                packed_column *= int(self.widths[feature])
                packed_column += codes[:, feature]
        return packed

    def unpack(self, packed: np.ndarray) -> list[np.ndarray]:
        """Unpack into one column of bin codes per feature."""
        columns = {}
        for (first, *others), packed_column in zip(self.groups, packed, strict=True):
            for feature in reversed(others):
                width = int(self.widths[feature])
                quotient = packed_column // width
                columns[feature], packed_column = (
                    packed_column - quotient * width,
                    quotient,
                )
            columns[first] = packed_column
        return [columns[feature] for feature in range(len(self.widths))]

    def blank(self, num_nodes: int) -> np.ndarray:
        """Allocate zeroed accumulator cells for `add_rows`, indexed by byte, node and byte value."""
        return np.zeros((len(self.groups), num_nodes, MAX_BINS), complex)

    def histograms(self, nodes: np.ndarray, cells: np.ndarray) -> Histograms:
        """Aggregate the nodes' accumulator cells by feature and bin."""
        feature_stats = []
        for byte_idx, num_values, bin_mapping in self._sums:
            byte_stats = cells[byte_idx, :, :num_values]
            feature_stats.append(
                byte_stats if bin_mapping is None else byte_stats @ bin_mapping
            )
        return Histograms(nodes, self.widths, np.hstack(feature_stats))

    @cached_property
    def _sums(self) -> list[tuple[int, int, np.ndarray | None]]:
        """Per feature: its byte index, that byte's cardinality, and a one-hot value-to-bin matrix (None if identity)."""
        mappings = {}
        for byte_idx, group in enumerate(self.groups):
            widths = self.widths[group]
            for feature, width, bins in zip(
                group, widths, np.indices(widths), strict=True
            ):
                is_identity = width == bins.size
                mappings[feature] = (
                    byte_idx,
                    bins.size,
                    None if is_identity else np.eye(width, dtype=complex)[bins.ravel()],
                )
        return [mappings[feature] for feature in range(len(self.widths))]


def add_rows(
    cells: np.ndarray,
    node_idx: np.ndarray | int,
    packed: np.ndarray,
    tallies: np.ndarray,
) -> None:
    """Accumulate row stats into `cells` in place. `node_idx` is a single node index or one per row."""
    offsets = np.intp(MAX_BINS) * node_idx
    flat_idx = np.empty(len(tallies), np.intp)
    for byte_stats, column in zip(cells, packed, strict=True):
        np.add.at(byte_stats.ravel(), np.add(offsets, column, out=flat_idx), tallies)


def take_rows(row_idx: np.ndarray, *arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """Select rows by index from columns or packed codes. Wrap mode avoids the slower bounds check."""
    return tuple(array.take(row_idx, axis=-1, mode="wrap") for array in arrays)


def compute_row_stats(targets: np.ndarray, weights: np.ndarray | int = 1) -> np.ndarray:
    """Return each row's histogram contribution, encoded as weight + 1j * weight * target."""
    stats = np.empty(len(targets), complex)
    stats.real, stats.imag = weights, weights * targets
    return stats


def get_node_row_indices(
    tree: np.ndarray,
    nodes: np.ndarray,
    columns: Sequence[np.ndarray],
    row_mask: np.ndarray | None = None,
) -> list[np.ndarray]:
    """Return the indices of the rows that reach each node, optionally restricted to `row_mask`."""

    def to_indices(rows: np.ndarray) -> np.ndarray:
        return np.flatnonzero(rows) if rows.dtype == bool else rows

    features, thresholds, nodes = tree["feature"], tree["cut"], nodes.tolist()
    node_rows = {1: np.ones(len(columns[0]), bool) if row_mask is None else row_mask}
    for node in sorted(
        {node >> shift for node in nodes for shift in range(node.bit_length() - 1)}
    ):
        parent = node >> 1
        compare = np.greater if node & 1 else np.less_equal
        column = columns[features[parent]]
        threshold = thresholds[parent]
        if parent < _MASKED_NODES:
            node_rows[node] = node_rows[parent] & compare(column, threshold)
        else:
            row_idx = node_rows[parent] = to_indices(node_rows[parent])
            node_rows[node] = row_idx.compress(compare(column.take(row_idx), threshold))
    return [to_indices(node_rows[node]) for node in nodes]


def flatten_node_rows(node_rows: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate per-node row indices and return them with each row's node index."""
    return np.concatenate(node_rows), np.arange(len(node_rows)).repeat(
        list(map(len, node_rows))
    )


def leaf_numbers(
    tree: np.ndarray, columns: Sequence[np.ndarray], node: int = 1
) -> np.ndarray:
    """Return the leaf id each row reaches from `node`, or a single id if `node` is itself a leaf."""
    if len(tree) > MAX_BINS:
        return route(tree, np.column_stack(columns))
    if (feature := tree["feature"][node]) == LEAF:
        return np.array([node], np.uint8)
    # Branchless uint8 arithmetic is much faster than a conditional select. Intermediate overflow is harmless.
    left = leaf_numbers(tree, columns, 2 * node)
    right = leaf_numbers(tree, columns, 2 * node + 1)
    leaf_ids = (columns[feature] > tree["cut"][node]).view(np.uint8)
    leaf_ids *= right - left
    leaf_ids += left
    return leaf_ids
