"""Build training batches that minimise padding for a given number of length buckets.

Documents are split into sequences of at most `max_length` tokens, so the length histogram has at most that many rows
regardless of corpus size. Dynamic programming over it finds the optimal bucket lengths. Within each bucket,
sequences are put in a seeded random order and assigned to the largest batches that fit the token budget.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hearthline.llm.columns import named
from hearthline.operators.ordering import add_running_totals
from hearthline.sources.scratch import materialize_columnar


def optimal_bucket_lengths(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` ascending lengths that minimise padding when each sequence is padded to the next one.

    With `prefix_sums[i]` sequences among the i shortest lengths, a bucket for lengths i to j costs
    lengths[j] * (prefix_sums[j + 1] - prefix_sums[i]) tokens. That is linear in lengths[j] and the best start i only
    moves forward, so the convex hull trick adds each bucket in one pass. Ties go to the earlier start.
    """
    lengths = sorted(histogram)
    prefix_sums = [0, *accumulate(histogram[length] for length in lengths)]
    costs = [
        0,
        *(
            length * count
            for length, count in zip(lengths, prefix_sums[1:], strict=True)
        ),
    ]
    starts = [[0] * len(lengths)]
    for _ in range(min(buckets, len(lengths)) - 1):
        costs, best_starts = _add_bucket(costs, lengths, prefix_sums)
        starts.append(best_starts)
    bucket_lengths, end = [], len(lengths)
    while end:
        bucket_lengths.append(lengths[end - 1])
        end = starts.pop()[end - 1]
    return bucket_lengths[::-1]


def _add_bucket(
    costs: list[int], lengths: list[int], prefix_sums: list[int]
) -> tuple[list[int], list[int]]:
    """Given the minimum cost of each prefix of `lengths`, return the costs with one more bucket, and its starts."""

    def is_dominated(first: int, middle: int, last: int) -> bool:
        rise = costs[last] - costs[first]
        run = prefix_sums[last] - prefix_sums[first]
        return (costs[middle] - costs[first]) * run >= rise * (
            prefix_sums[middle] - prefix_sums[first]
        )

    hull, new_costs, starts = deque(), [0], []
    for last, length in enumerate(lengths):
        while len(hull) > 1 and is_dominated(hull[-2], hull[-1], last):
            hull.pop()
        hull.append(last)
        while len(hull) > 1 and costs[hull[1]] - costs[hull[0]] < length * (
            prefix_sums[hull[1]] - prefix_sums[hull[0]]
        ):
            hull.popleft()
        starts.append(hull[0])
        new_costs.append(
            costs[hull[0]] + length * (prefix_sums[last + 1] - prefix_sums[hull[0]])
        )
    return new_costs, starts


def plan_batches(
    documents: DataFrame,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 42,
) -> DataFrame:
    """Return one row per sequence: its document's id, token_start, n_tokens, bucket_length, padding, batch_id and slot.

    A batch holds sequences from one bucket in slots numbered from 0, and its size times bucket_length stays within
    `token_budget`. Only the last batch of a bucket can be partial. Batch ids are consecutive from 0, and the plan
    doesn't depend on the input partitioning. Skewed buckets are safe: no task sorts an entire bucket.

    No token is dropped: a long document is split into several sequences. A document whose length is null, zero or
    negative gets one row with 0 tokens and no batch. Duplicate rows and rows with a null id each get their own slots.
    Other columns are ignored, and empty input gives empty output.
    """
    lengths = documents.select(
        named(id_column).alias("id"), named(length_column).cast("long").alias("length")
    )
    numbered = materialize_columnar(
        lengths.withColumn("row", monotonically_increasing_id())
    )
    return (
        _build_plan(numbered, max_length, buckets, token_budget, seed)
        .drop("row")
        .withColumnRenamed("id", id_column)
    )


def pack_tokens(
    documents: DataFrame,
    id_column: str = "doc_id",
    tokens_column: str = "token_ids",
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 42,
) -> DataFrame:
    """Return the rows of `plan_batches`, each with its unpadded token_ids. The plan is built from lengths alone."""
    tokens = coalesce(named(tokens_column), array())
    rows = documents.select(named(id_column).alias("id"), tokens.alias("token_ids"))
    rows = rows.withColumns(
        {
            "length": F.size("token_ids").cast("long"),
            "row": monotonically_increasing_id(),
        }
    )
    rows = materialize_columnar(rows)
    plan = _build_plan(rows.drop("token_ids"), max_length, buckets, token_budget, seed)
    token_slice = F.slice(
        "token_ids", (col("token_start") + 1).cast("int"), col("n_tokens").cast("int")
    )
    # A shuffle hash join with the small plan as the build side avoids sorting the token rows.
    packed = (
        plan.hint("shuffle_hash")
        .join(rows.select("row", "token_ids"), "row")
        .withColumn("token_ids", token_slice)
    )
    return packed.drop("row").withColumnRenamed("id", id_column)


def build_padded_batches(packed: DataFrame, pad_id: int) -> DataFrame:
    """Pad and group `pack_tokens` rows by batch: batch_id, bucket_length, and lengths and input_ids in slot order."""
    padded = concat(
        "token_ids", array_repeat(lit(pad_id), col("padding").cast("int"))
    ).alias("ids")
    return (
        packed.filter(isnotnull("batch_id"))
        .groupBy("batch_id", "bucket_length")
        .agg(
            sort_array(collect_list(struct("slot", "n_tokens", padded))).alias("slots")
        )
        .selectExpr(
            "batch_id",
            "bucket_length",
            "slots.n_tokens AS lengths",
            "slots.ids AS input_ids",
        )
    )


def _build_plan(
    lengths: DataFrame, max_length: int, buckets: int, token_budget: int, seed: int
) -> DataFrame:
    """Build the batch plan from materialised rows (row, id, length), where `row` is unique."""
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "packing needs a bucket, and a token budget that holds the longest sequence"
        )
    length = greatest("length", lit(0))
    n_tokens = col("n_tokens")
    starts = explode(sequence(lit(0), greatest(length - 1, lit(0)), lit(max_length)))
    sequences = lengths.withColumn("token_start", starts).select(
        "row",
        "id",
        "token_start",
        least(length - col("token_start"), lit(max_length)).alias("n_tokens"),
    )

    histogram = dict(
        sequences.filter(n_tokens > 0).groupBy("n_tokens").count().collect()
    )
    bucket_lengths = [0, *optimal_bucket_lengths(histogram, buckets)]
    sequence_counts = [0] * len(bucket_lengths)
    for size, count in histogram.items():
        sequence_counts[bisect_left(bucket_lengths, size)] += count
    batch_sizes = [
        token_budget // max(bucket_length, 1) for bucket_length in bucket_lengths
    ]
    batch_counts = [
        -(-count // batch_size)
        for count, batch_size in zip(sequence_counts, batch_sizes, strict=True)
    ]

    def lookup_by_bucket(values: list[int]) -> Column:
        return array(*[lit(value).cast("long") for value in values])[col("bucket")]

    bucket = sum(
        (n_tokens > bucket_length).cast("int") for bucket_length in bucket_lengths
    )
    random_key = xxhash64("id", "token_start", lit(seed))
    bucketed = sequences.withColumns(
        {"bucket": bucket, "draw": random_key, "sequences": lit(1)}
    )
    ranked = add_running_totals(
        bucketed,
        ["bucket"],
        ["draw", "id", "token_start", "n_tokens", "row"],
        ["sequences"],
    )
    rank = col("sequences_so_far") - 1
    batch_size = lookup_by_bucket(batch_sizes)
    batch_id = lookup_by_bucket([0, *accumulate(batch_counts)]) + call_function(
        "div", rank, batch_size
    )
    return ranked.select(
        *sequences.columns,
        lookup_by_bucket(bucket_lengths).alias("bucket_length"),
        (lookup_by_bucket(bucket_lengths) - n_tokens).alias("padding"),
        when(n_tokens > 0, batch_id).alias("batch_id"),
        when(n_tokens > 0, rank % batch_size).alias("slot"),
    )
