"""Compare the query rows of each index bucket with its indexed rows, in tiles of bounded size.

The `resident` column is true for indexed rows and false for query rows. A skewed bucket is split into a grid of tiles,
each pairing one shard of indexed rows with one shard of query rows, so every pair is compared exactly once and no task
has to hold the whole bucket. Pairs stay local to the task and are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from hearthline.llm.columns import Arrays, map_arrow_partitions
from hearthline.llm.ragged import run_starts
from hearthline.operators.dimension import Dimension


@dataclass(frozen=True)
class Tiles:
    """Tile i has the query rows `rows[starts[i]:middles[i]]` and the indexed rows `rows[middles[i]:ends[i]]`."""

    rows: pa.RecordBatch
    starts: np.ndarray
    middles: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Tiles":
        """Return the tiles of a sorted batch that contain both query rows and indexed rows."""
        starts = _tile_starts(batch)
        ends = np.append(starts[1:], len(batch))
        middles = ends - np.add.reduceat(
            batch["resident"].to_numpy(zero_copy_only=False), starts
        )
        has_pairs = (starts < middles) & (middles < ends)
        return cls(batch, starts[has_pairs], middles[has_pairs], ends[has_pairs])


def compare_in_tiles(
    entries_df: DataFrame,
    compare: Callable[[Tiles], Iterable[Arrays]],
    schema: str,
    tile_size: int,
) -> DataFrame:
    """Apply `compare` to tiles of `entries_df` (bucket long, resident boolean, node long, ...), which is read twice.

    A tile holds up to roughly `tile_size` query rows and as many indexed rows. Row order is deterministic, so a retried
    task produces identical output.
    """
    is_indexed = col("resident")
    shard_counts_df = entries_df.groupBy("bucket").agg(
        ceil(count_if(is_indexed) / tile_size).alias("resident_shares"),
        ceil(count_if(~is_indexed) / tile_size).alias("visitor_shares"),
    )
    hot_buckets = Dimension.of(
        shard_counts_df.filter(greatest("resident_shares", "visitor_shares") > 1),
        ["bucket"],
    )
    height = coalesce("resident_shares", lit(1))
    width = coalesce("visitor_shares", lit(1))
    node_hash = xxhash64("node")
    grid_row = sequence(
        pmod(node_hash, height) * width, (pmod(node_hash, height) + 1) * width - 1
    )
    grid_column = sequence(pmod(node_hash, width), height * width - 1, width)
    tiled_df = (
        hot_buckets.attach_to(entries_df)
        .filter(height * width > 0)
        .select(
            *entries_df.columns,
            explode(when(is_indexed, grid_row).otherwise(grid_column)).alias("tile")
        )
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "resident", "node")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in _align_batches_to_tiles(batches):
            yield from compare(Tiles.of(batch))

    return map_arrow_partitions(tiled_df, compare_tiles, schema)


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return run_starts(batch["bucket"].to_numpy(), batch["tile"].to_numpy())


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that every batch ends on a tile boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_starts(combined)[-1]
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending
