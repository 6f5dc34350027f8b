"""Tests for length bucketing (checked against exhaustive search) and batch invariants."""

import random
from collections import Counter
from itertools import combinations

import pytest

from hearthline.llm import queries
from hearthline.llm.packing import (
    optimal_bucket_lengths,
    pack_tokens,
    build_padded_batches,
    plan_batches,
)
from hearthline.sources.scratch import create_local_dataframe
from tests.brute_force import group_rows
from tests.compare import as_dicts, assert_same_rows, column, settings
from tests.llm.corpus import with_conflicting_columns


def test_bucket_lengths_minimize_padding():
    rng = random.Random(0)
    for _ in range(300):
        histogram = {
            rng.randint(1, 30): rng.choice([1, 1, 7, 10**12])
            for _ in range(rng.randint(1, 9))
        }
        max_buckets, (*shorter, longest) = rng.randint(1, 5), sorted(histogram)
        bucket_lengths = optimal_bucket_lengths(histogram, max_buckets)
        candidates = [
            bucket_lengths,
            *(
                [*subset, longest]
                for size in range(max_buckets)
                for subset in combinations(shorter, size)
            ),
        ]
        padded_totals = [
            sum(
                count * min(limit for limit in limits if limit >= size)
                for size, count in histogram.items()
            )
            for limits in candidates
        ]
        assert len(bucket_lengths) <= max_buckets and padded_totals[0] == min(
            padded_totals
        )
    assert optimal_bucket_lengths({}, 3) == []


def test_batches_cover_all_tokens_within_budget_regardless_of_partitioning(spark):
    rng = random.Random(1)
    lengths = [
        rng.choice([17, rng.randint(1, 64), rng.randint(1, 400)]) for _ in range(900)
    ]
    lengths_df = with_conflicting_columns(
        create_local_dataframe(spark, enumerate(lengths), "doc_id bigint, size int")
    )
    options = {
        "length_column": "size",
        "max_length": 64,
        "buckets": 4,
        "token_budget": 300,
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan = as_dicts(plan_batches(lengths_df.repartition(5), **options))
    assert_same_rows(plan_batches(lengths_df, **options), plan)

    expected_chunks = [
        (doc_id, start, min(size - start, 64))
        for doc_id, size in enumerate(lengths)
        for start in range(0, size, 64)
    ]
    assert (
        sorted((row["doc_id"], row["token_start"], row["n_tokens"]) for row in plan)
        == expected_chunks
    )
    bucket_lengths = optimal_bucket_lengths(Counter(column(plan, "n_tokens")), 4)
    for row in plan:
        expected_length = min(
            limit for limit in bucket_lengths if limit >= row["n_tokens"]
        )
        assert (
            row["n_tokens"] + row["padding"] == row["bucket_length"] == expected_length
        )
    batches = group_rows(plan, "batch_id")
    partial_batch_buckets = []
    assert sorted(batches) == list(range(len(batches)))
    for batch_rows in batches.values():
        (length,) = set(column(batch_rows, "bucket_length"))
        assert (
            sorted(column(batch_rows, "slot")) == list(range(len(batch_rows)))
            and len(batch_rows) * length <= 300
        )
        partial_batch_buckets += [length] * (len(batch_rows) < 300 // length)
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))


def test_packs_edge_case_rows_into_padded_batches(spark):
    rows = [
        (1, [1, 2, 3, 4, 5, 6, 7]),
        (2, [8]),
        (2, [8]),
        (None, [9]),
        (3, []),
        (4, None),
    ]
    tokens_df = create_local_dataframe(
        spark, rows, "doc_id bigint, token_ids array<int>"
    )
    packed_df = pack_tokens(tokens_df, max_length=4, buckets=2, token_budget=8)
    assert sorted(
        column(packed_df.where("batch_id IS NULL AND n_tokens = 0"), "doc_id")
    ) == [3, 4]
    batches = [
        sorted(zip(row.input_ids, row.lengths))
        for row in sorted(build_padded_batches(packed_df, pad_id=0).collect())
    ]
    assert batches == [
        [([8], 1), ([8], 1), ([9], 1)],
        [([1, 2, 3, 4], 4), ([5, 6, 7, 0], 3)],
    ]
    assert pack_tokens(tokens_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="budget"):
        pack_tokens(tokens_df, max_length=4, token_budget=3)


def test_packing_query_has_low_padding_overhead(spark, small_dir):
    plan = queries.length_bucket_packing(spark, small_dir).toPandas()
    assert (
        plan.doc_id.nunique() == 200 and plan.padding.sum() < 0.1 * plan.n_tokens.sum()
    )
