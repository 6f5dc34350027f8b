"""A distributed index from word windows to the earliest reference block that contains them.

Every document is split into reference blocks. For each document, the index returns candidate blocks from earlier
documents to parse it against: one for each of its windows that occurs in any earlier document.

Each task deduplicates its windows map-side and shuffles only the earliest occurrence of each, so even a passage shared
by a third of the corpus creates no hot key. The remaining windows are packed into binary payloads, one per index shard.
A larger corpus has more shards and smaller payloads, so payloads of equal size are packed and unpacked in batches.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from hearthline.llm.columns import Arrays, map_arrow_partitions, iter_text_chunks
from hearthline.llm.ragged import Ragged, run_starts
from hearthline.llm.words import Words, window_hashes

_WINDOWS_AT_ONCE = 1 << 20
# A word takes at least two bytes, and about six in prose, which bounds the number of windows per shard.
_TEXT_BYTES_PER_SHARD = 4 << 20
# Windows and matches are both stored as three longs.
_ENTRY_BYTES = 24


class _Windows(NamedTuple):
    keys: np.ndarray
    ids: np.ndarray
    blocks: np.ndarray


def find_candidate_blocks(
    texts: DataFrame, window_words: int, block_words: int
) -> DataFrame:
    """Return distinct (id, source_id, block) rows with source_id < id, given (text, id) rows.

    For every window of a text that also occurs in a text with a smaller id, one of its output rows identifies a block
    in which that window starts. Windows are compared by 64-bit hash, so each row is a candidate that must be verified.
    """
    spark = texts.sparkSession
    min_shards = math.ceil(
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 1) / _TEXT_BYTES_PER_SHARD
    )
    n_partitions = max(
        min(min_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        spark.sparkContext.defaultParallelism,
    )
    n_shards = math.ceil(min_shards / n_partitions) * n_partitions

    def assign_shards(keys: np.ndarray) -> np.ndarray:
        """Range-partition keys into shards, so that sorted keys are already grouped by shard."""
        return (keys >> 32) * n_shards >> 32

    def scatter_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for windows in _read_windows(batches, window_words, block_words):
            earliest, matches = _deduplicate_windows(windows)
            shard_ids, payloads = _pack_by_shard(
                assign_shards(earliest.keys), np.stack(earliest)
            )
            yield shard_ids, payloads, pa.nulls(len(shard_ids), pa.binary())
            # Route each match to its window's shard, so the shard is complete even if a retry reads in another order.
            matches = _unique_columns(
                np.vstack([assign_shards(matches[0]), matches[1:]])
            )
            shard_ids, payloads = _pack_by_shard(matches[0], matches[1:])
            yield shard_ids, pa.nulls(len(shard_ids), pa.binary()), payloads

    def match_windows(payloads: pa.Table) -> pa.Table:
        _, matches = _deduplicate_windows(_Windows(*_unpack(payloads["windows"])))
        matches = _unique_columns(
            np.hstack([matches[1:], _unpack(payloads["settled"])])
        )
        return pa.table(list(matches), ["id", "source_id", "block"])

    payloads_df = map_arrow_partitions(
        texts, scatter_windows, "shard int, windows binary, settled binary"
    )
    # Assign shards round-robin: with only a few shards per partition, hash partitioning would be heavily skewed.
    by_shard = payloads_df.repartitionById(n_partitions, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        match_windows, "id long, source_id long, block long"
    ).distinct()


def _read_windows(
    batches: Iterable[pa.RecordBatch], window_words: int, block_words: int
) -> Iterator[_Windows]:
    buffer, n_buffered = [], 0
    for texts, ids in iter_text_chunks(batches):
        word_hashes = Words.of(texts).hashes()
        keys, positions = window_hashes(word_hashes, window_words)
        row_ids = keys.owners
        blocks = (positions - word_hashes.offsets[row_ids]) // block_words
        buffer.append(
            (
                keys.values.view(np.int64),
                ids.to_numpy()[row_ids],
                blocks.astype(np.int32),
            )
        )
        n_buffered += len(positions)
        if n_buffered >= _WINDOWS_AT_ONCE:
            windows = _Windows(*map(np.concatenate, zip(*buffer)))
            buffer = []
            n_buffered = 0
            yield windows
    if n_buffered:
        yield _Windows(*map(np.concatenate, zip(*buffer)))


def _deduplicate_windows(windows: _Windows) -> tuple[_Windows, np.ndarray]:
    """Return the earliest window per key, sorted by key, and key, id, source_id and block arrays for later windows."""
    order = np.argsort(windows.keys)
    keys, ids, blocks = (column[order] for column in windows)
    starts = run_starts(keys)
    earliest = _Windows(keys[starts], ids[starts], blocks[starts])

    sizes = np.diff(starts, append=len(keys))
    dup_groups = np.flatnonzero(sizes > 1)
    is_duplicate = np.repeat(sizes > 1, sizes)
    groups = np.repeat(dup_groups, sizes[dup_groups])
    ids = ids[is_duplicate]
    blocks = blocks[is_duplicate]
    np.minimum.at(earliest.ids, groups, ids)
    is_later = ids > earliest.ids[groups]
    earliest.blocks[dup_groups] = np.iinfo(blocks.dtype).max
    np.minimum.at(earliest.blocks, groups[~is_later], blocks[~is_later])

    groups = groups[is_later]
    return earliest, np.stack(
        [
            earliest.keys[groups],
            ids[is_later],
            earliest.ids[groups],
            earliest.blocks[groups],
        ]
    )


def _unique_columns(rows: np.ndarray) -> np.ndarray:
    """Return the distinct columns of a 2D array in lexicographic order."""
    rows = rows[:, np.lexsort(rows[::-1])]
    return rows[:, run_starts(*rows)]


def _pack_by_shard(
    shard_ids: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Pack a 3 x N array of longs sorted by shard. Return distinct shard ids and their payloads, in arbitrary order.

    Payloads are byte-shuffled (the first bytes of the longs, then the second bytes and so on) to improve compression.
    """
    starts = run_starts(shard_ids)
    payload_shards = [shard_ids[:0]]
    payloads = [pa.array([], pa.binary())]
    for size, indices in _group_by_size(np.diff(starts, append=len(shard_ids))):
        entries = np.ascontiguousarray(
            rows.take(starts[indices, None] + np.arange(size), axis=1), "<i8"
        )
        byte_planes = (
            entries.view(np.uint8).reshape(3, -1, size, 8).transpose(1, 0, 3, 2).ravel()
        )
        payload_shards.append(shard_ids[starts[indices]])
        payloads.append(
            Ragged(
                byte_planes, np.arange(len(indices) + 1) * size * _ENTRY_BYTES
            ).to_binaries()
        )
    return np.concatenate(payload_shards), pa.concat_arrays(payloads)


def _unpack(payloads: pa.ChunkedArray) -> np.ndarray:
    """Unpack all non-null payloads into a 3 x N array of longs, with columns in arbitrary order."""
    payloads = payloads.drop_null().combine_chunks()
    byte_planes = [np.empty((_ENTRY_BYTES, 0), np.uint8)]
    for size, indices in _group_by_size(
        pc.binary_length(payloads).to_numpy() // _ENTRY_BYTES
    ):
        content = Ragged.of_bytes(payloads.take(indices)).values.reshape(
            -1, _ENTRY_BYTES, size
        )
        byte_planes.append(content.swapaxes(0, 1).reshape(_ENTRY_BYTES, -1))
    return np.stack(
        list(np.hstack(byte_planes).reshape(3, 8, -1).swapaxes(0, 1)), axis=2
    ).view("<i8")[..., 0]


def _group_by_size(sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct size with the indices at which it occurs."""
    order = np.argsort(sizes, kind="stable")
    starts = run_starts(sizes[order])
    return zip(sizes[order[starts]].tolist(), np.split(order, starts)[1:], strict=True)
