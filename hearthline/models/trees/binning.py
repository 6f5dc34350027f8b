"""Quantile binning for tree training. Each row is encoded as one byte per feature and a numeric target."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, xxhash64

from hearthline.models.encoding import Encoder
from hearthline.models.trees.nodes import MAX_BINS
from hearthline.sources.scratch import materialize
from hearthline.workers import enable_pickle_by_value

# A batch of a few thousand rows: house IDs, bin codes of shape (rows, features), and targets.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# Maximum sample size for computing bin edges. Rows are sampled by a hash of their ID.
SAMPLE_ROWS = 100_000
# Each partition sends a set of histograms on every pass. Below the minimum size, that overhead outweighs the
# cost of its rows. The maximum keeps a cached partition to a few hundred megabytes.
_MIN_PARTITION_ROWS = 4_000
_MAX_PARTITION_ROWS = 10_000_000
# Blocks are already pickled. A serialized storage level would add an extra copy on every pass.
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass(frozen=True)
class BinnedRows:
    """Cached blocks whose targets are the label minus its `mean`. Edge i is the inclusive upper bound of bin i."""

    blocks: RDD[Block]
    sample: Block
    encoder: Encoder
    edges: Sequence[np.ndarray]
    count: int
    label: str
    mean: float
    label_range: tuple[float, float]

    @property
    def widths(self) -> np.ndarray:
        """The number of bins for each feature."""
        return np.array([len(edges) + 1 for edges in self.edges])


def bin_rows(
    listings: DataFrame, count: int, encoder: Encoder, label: str
) -> BinnedRows:
    """Bin each feature by its quantiles and cache the binned rows. `count` is the number of listings."""
    features = {f"feature_{i}": column for i, column in enumerate(encoder.columns())}
    encoded_df = _repartition_evenly(
        listings.withColumns(features).select("house_id", label, *features), count
    )
    mins_col = F.array(*map(F.min, features))
    mean, label_min, label_max, mins = encoded_df.agg(
        avg(label), F.min(label), F.max(label), mins_col
    ).first()
    sample = _sample(encoded_df, count)
    edges = [
        _bin_edges(sample[name].to_numpy(), min_value)
        for name, min_value in zip(features, mins, strict=True)
    ]

    def bin_batch(batch: pa.RecordBatch | pa.Table) -> Block:
        ids, labels, *values = (column.to_numpy() for column in batch.columns)
        return (
            ids,
            np.column_stack(list(map(np.searchsorted, edges, values))).astype(np.uint8),
            labels - mean,
        )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [[array.tobytes()] for array in bin_batch(batch)],
                ["ids", "codes", "targets"],
            )

    def deserialize_block(row: Row) -> Block:
        codes = np.frombuffer(row.codes, np.uint8).reshape(-1, len(edges))
        return np.frombuffer(row.ids, np.int64), codes, np.frombuffer(row.targets)

    enable_pickle_by_value()
    blocks = encoded_df.mapInArrow(
        serialize_blocks, "ids binary, codes binary, targets binary"
    ).rdd.map(deserialize_block)
    # Cache eagerly so that every model sharing these blocks has its tasks scheduled on the executors holding them.
    blocks.persist(CACHE_LEVEL).count()
    return BinnedRows(
        blocks,
        bin_batch(sample),
        encoder,
        edges,
        count,
        label,
        mean,
        (label_min, label_max),
    )


def _repartition_evenly(rows: DataFrame, count: int) -> DataFrame:
    """Repartition evenly to avoid skew, since every pass waits for the largest partition."""
    parallelism = min(
        math.ceil(count / _MIN_PARTITION_ROWS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return materialize(
        rows.repartition(
            max(2, parallelism, math.ceil(count / _MAX_PARTITION_ROWS)), "house_id"
        )
    )


def _sample(rows: DataFrame, count: int) -> pa.Table:
    """Sample the same rows regardless of partitioning. Filtering first stops each task from sending a full sample."""
    sample_key = xxhash64("house_id", lit("sample")) / 2.0**64 + 0.5
    return (
        rows.filter(sample_key <= 2 * SAMPLE_ROWS / count)
        .orderBy(sample_key, "house_id")
        .limit(SAMPLE_ROWS)
        .toArrow()
    )


def _bin_edges(values: np.ndarray, global_min: float) -> np.ndarray:
    """Return the quantiles below the sample maximum, plus the global minimum to allow splits on rare indicators."""
    quantiles = np.quantile(
        values, np.arange(1, MAX_BINS - 1) / (MAX_BINS - 1), method="inverted_cdf"
    )
    return np.unique([global_min, *quantiles[quantiles < values.max()]])
