"""Shared helpers for starting streaming queries and processing each micro-batch exactly once.

Rows can arrive arbitrarily late and must never be dropped, so none of these jobs uses a watermark.
"""

from collections.abc import Callable, Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    first,
    floor,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hearthline.sources.namespace import Namespace
from hearthline.sources.scratch import materialize, materialize_columnar

_TIME_SPANS = 16
_MICROS_PER_DAY = 86_400_000_000


def start(
    writer: DataStreamWriter, namespace: Namespace, table: str, every: str | None
) -> StreamingQuery:
    """Start the streaming query that maintains a table, resuming from its checkpoint.

    `every` is the trigger interval, such as '1 minute'. If it is None, the query processes available data and stops.
    """
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", namespace.path(table, "checkpoint")
    ).start()


def filter_new_rows(
    namespace: Namespace,
    table: str,
    batch_df: DataFrame,
    time_column: str,
    key: str | None = None,
) -> DataFrame:
    """Return the batch's distinct rows that are not yet in the table, matching on `key` or by default on all columns.

    Deduplicating against the table itself needs no growing state store, covers rows written by batch jobs, and makes
    replays idempotent. Duplicates have the same `time_column` value, so the scan can skip row groups outside the
    batch's time ranges. The remaining rows are semi-joined on the batch's hashes before the exact comparison.
    """
    if not namespace.exists(table):
        return batch_df.distinct()
    batch_df, key_columns = materialize_columnar(batch_df.distinct()), (
        [key] if key else batch_df.columns
    )
    hashes_df = batch_df.select(xxhash64(*key_columns).alias("_arrived"))
    existing_df = namespace.read(table).filter(
        _build_time_range_filter(batch_df, time_column)
    )
    matched_df = existing_df.join(
        hashes_df, xxhash64(*key_columns) == col("_arrived"), "left_semi"
    )
    matched_df = matched_df.select(struct(*key_columns).alias("_stored"))
    return batch_df.join(
        matched_df, struct(*key_columns) == col("_stored"), "left_anti"
    )


def _build_time_range_filter(batch_df: DataFrame, time_column: str) -> Column:
    """Build a filter on the batch's time ranges, split at the largest gaps so that late rows barely widen the scan."""
    micros = unix_micros(time_column)
    daily_bounds = (
        batch_df.groupBy(floor(micros / _MICROS_PER_DAY))
        .agg(F.min(micros), F.max(micros))
        .collect()
    )
    ranges = sorted(
        (min_ts, max_ts) for day, min_ts, max_ts in daily_bounds if day is not None
    )
    split_indices = nlargest(
        _TIME_SPANS - 1,
        range(1, len(ranges)),
        key=lambda i: ranges[i][0] - ranges[i - 1][1],
    )
    predicate = isnull(time_column) if len(ranges) < len(daily_bounds) else lit(False)
    for start, end in pairwise(sorted({0, *split_indices, len(ranges)})):
        min_ts, max_ts = (
            timestamp_micros(lit(bound))
            for bound in (ranges[start][0], ranges[end - 1][1])
        )
        predicate |= col(time_column).between(min_ts, max_ts)
    return predicate


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. Write the result in update mode.

    Rows with the same key must be identical. A streaming dropDuplicates would send all of a key's duplicates to one
    task, while an aggregation combines them before the shuffle. A key is new if its first and last batch times match.
    """
    value_aggs = [
        first(name).alias(name) for name in stream_df.columns if name not in key
    ]
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(*key)
    aggregated_df = grouped.agg(
        *value_aggs,
        F.min("_batch_time").alias("_first"),
        F.max("_batch_time").alias("_last"),
    )
    return aggregated_df.filter(col("_first") == col("_last")).select(
        *stream_df.columns
    )


def append_batch_idempotently(
    namespace: Namespace, table: str, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a batch's rows unless the batch is already committed."""
    if not _is_batch_committed(namespace, table, batch_id):
        namespace.tagged(batch_id=batch_id).append(table, batch_df)


def add_to_totals(
    namespace: Namespace,
    table: str,
    increments_df: DataFrame,
    key: str,
    batch_id: int,
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Add a batch's sums to the running totals unless it is already committed. `finalize` adds derived columns."""
    # Materialize even a replayed batch, because Spark only commits the batch's state when it is evaluated.
    increments_df = materialize(increments_df)
    if _is_batch_committed(namespace, table, batch_id):
        return
    if namespace.exists(table):
        increments_df = increments_df.unionByName(
            namespace.read(table).select(*increments_df.columns)
        )
    totals_df = increments_df.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in increments_df.columns if name != key]
    )
    namespace.tagged(batch_id=batch_id).overwrite(table, finalize(totals_df))


def _is_batch_committed(namespace: Namespace, table: str, batch_id: int) -> bool:
    return namespace.tag(
        table, "batch_id", default=-1
    ) >= batch_id and namespace.last_append_arrived(table)
