"""An inverted multi-index over unit vectors (Babenko and Lempitsky, "The Inverted Multi-Index", 2012).

Each half of a vector has its own codebook, and a grid cell is a pair of codewords. The squared distance from a vector
to a cell is the sum over both halves, so cells can be visited nearest first without enumerating them all.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

_LLOYD_STEPS = 6
_CALIBRATION_PAIRS = 4096
_DISTANCE_BATCH_SIZE = 1 << 21


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class ProductGrid:
    """An inverted multi-index that probes every cell whose squared distance is within `reach` of the nearest cell's."""

    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_codewords: int,
        min_cosine: float,
        recall: float,
        seed: int,
    ) -> "ProductGrid":
        """Fit codebooks on unit vectors and calibrate `reach` to achieve `recall` for neighbours at `min_cosine`.

        Calibration neighbours are generated by rotating sample vectors towards others. Closer ones have higher recall.
        """
        rng = np.random.default_rng(seed)
        halves = np.array_split(sample, 2, axis=1)
        grid = cls(
            tuple(
                _fit_codebook(half, n_codewords, 1 - min_cosine, rng) for half in halves
            ),
            0.0,
        )

        queries, targets = sample[
            rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))
        ]
        targets = targets + rng.normal(0, 1e-3, targets.shape)
        orthogonal = l2_normalize(
            targets - queries * (targets * queries).sum(axis=1, keepdims=True)
        )
        neighbours = queries * min_cosine + orthogonal * math.sqrt(1 - min_cosine**2)
        query_dist, neighbour_dist = (
            np.square(queries - grid._centres(x)).sum(axis=1)
            for x in (queries, neighbours)
        )
        return replace(
            grid,
            reach=float(
                np.quantile(neighbour_dist - query_dist, recall, method="higher")
            )
            + 1e-9,
        )

    @property
    def dimensions(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def traverse(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run the multi-sequence algorithm on a batch. Each step yields the active vector indices and their next cells.

        With both codebooks sorted by distance, the next cell is the first unvisited cell in one of the grid rows. A row
        becomes eligible only after the previous row has been visited, so step t scans at most t + 1 rows.
        """
        halves = zip(np.array_split(vectors, 2, axis=1), self.codebooks, strict=True)
        row_dist, col_dist = (_distances(half, codebook) for half, codebook in halves)
        row_order = np.argsort(row_dist, kind="stable")
        col_order = np.argsort(col_dist, kind="stable")
        row_dist = np.sort(row_dist)
        col_dist = np.pad(np.sort(col_dist), ((0, 0), (0, 1)), constant_values=np.inf)
        next_col = np.zeros(row_order.shape, np.int64)
        max_dist = row_dist[:, 0] + col_dist[:, 0] + self.reach
        active = np.arange(len(vectors))
        for n_rows in range(1, row_order.shape[1] * col_order.shape[1] + 1):
            frontier = (
                row_dist[active, :n_rows]
                + col_dist[active[:, None], next_col[active, :n_rows]]
            )
            in_range = frontier.min(axis=1) <= max_dist[active]
            active = active[in_range]
            row = frontier.argmin(axis=1)[in_range]
            if not len(active):
                return
            yield active, row_order[active, row] * col_order.shape[1] + col_order[
                active, next_col[active, row]
            ]
            next_col[active, row] += 1

    def _centres(self, vectors: np.ndarray) -> np.ndarray:
        halves = zip(np.array_split(vectors, 2, axis=1), self.codebooks, strict=True)
        return np.hstack(
            [codebook[_nearest_centroids(half, codebook)] for half, codebook in halves]
        )


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which affects neither ranking nor differences."""
    return np.square(codebook).sum(axis=1) - 2 * points @ codebook.T


def _nearest_centroids(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, math.ceil(len(points) * len(codebook) / _DISTANCE_BATCH_SIZE)
    )
    return np.concatenate(
        [_distances(batch, codebook).argmin(axis=1) for batch in batches]
    )


def _fit_codebook(
    points: np.ndarray, n_codewords: int, min_sq_dist: float, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ with seeds more than `min_sq_dist` apart, so a large near-duplicate cluster gets only one seed."""
    sq_norms = np.square(points).sum(axis=1)
    seeds = []
    sq_dists = np.full(len(points), np.inf)
    weights = np.ones(len(points))
    while len(seeds) < n_codewords and weights.any():
        seeds.append(rng.choice(len(points), p=weights / weights.sum()))
        sq_dists = np.minimum(
            sq_dists, sq_norms + _distances(points, points[seeds[-1:]])[:, 0]
        )
        weights = np.where(sq_dists > min_sq_dist + 1e-12, sq_dists, 0)
    codebook = points[seeds]
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest_centroids(points, codebook)
        sums = np.zeros_like(codebook)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(codebook))
        codebook = sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
    return codebook
