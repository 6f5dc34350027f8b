"""Tests for substring deduplication, checked against an in-memory lookup of every sliding window."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hearthline.llm import queries, queries_sql, window_index
from hearthline.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_same_rows, physical_plan, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def deduplicate_substrings(
    texts: list[str | None], window_size: int
) -> list[list[str]]:
    seen_windows, deduplicated = set(), []
    for words in map(words_of, texts):
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen_windows
            for offset in range(window_size)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
        seen_windows.update(windows)
    return deduplicated


@pytest.mark.parametrize(
    ("min_words", "block_words", "shard_bytes"), [(13, 128, 1 << 20), (9, 4, 200)]
)
def test_handles_dense_overlapping_duplicates_and_edge_case_texts(
    spark, monkeypatch, min_words, block_words, shard_bytes
):
    monkeypatch.setattr(window_index, "_WINDOWS_AT_ONCE", 100)
    monkeypatch.setattr(window_index, "_TEXT_BYTES_PER_SHARD", shard_bytes)
    rng = random.Random(min_words)
    texts = [" ".join(rng.choices(["a", "A"], k=rng.randrange(80))) for _ in range(90)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(9, seed)}\n{generate_text(60)} {generate_text(5, seed)}"
            for seed in range(1, 50)
        ),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    result_df = remove_repeated_passages(
        docs_df, min_words=min_words, block_words=block_words
    )
    rows = collect_sorted_by_id(result_df, "n_words", "n_removed", "kept_text")
    expected = deduplicate_substrings(texts, min_words)
    assert [words_of(text) for _, _, text in rows] == expected
    assert [(n_words, n_words - n_removed) for n_words, n_removed, _ in rows] == [
        (len(words_of(text)), len(remaining_words))
        for text, remaining_words in zip(texts, expected)
    ]


def test_removes_passage_starting_inside_greedy_factor_and_preserves_remaining_whitespace(
    spark,
):
    texts = ["a b c d", "c d e", " x\ty\n a b\nc d e\n\nz  z\n"]
    result_df = remove_repeated_passages(create_documents_df(spark, texts), min_words=3)
    assert collect_sorted_by_id(result_df, "duplicate_spans") == [[], [], [(2, 7)]]
    assert collect_sorted_by_id(result_df, "kept_text") == [
        *texts[:2],
        " x\ty\n z  z\n",
    ]


def test_handles_duplicate_rows_extreme_or_null_ids_and_empty_input(spark):
    docs_df = create_documents_df(
        spark,
        [generate_text(20)] * 5,
        ids=[None, -(2**63), -(2**63), 2**63 - 1, 2**63 - 1],
    )
    assert collect_sorted_by_id(remove_repeated_passages(docs_df), "n_removed") == [
        0,
        0,
        0,
        20,
        20,
    ]
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, queries_sql.SUBSTRING_DEDUP_REMAINING_WORDS)
    assert_same_rows(queries.substring_dedup(spark, small_dir), expected)


def test_windows_are_shuffled_once(spark):
    texts_df = (
        create_documents_df(spark, [generate_text(20)])
        .select("text", "doc_id")
        .toDF("text", "id")
    )
    plan_above_scatter = physical_plan(
        window_index.find_candidate_blocks(texts_df, 13, 128)
    ).partition("scatter_windows")[0]
    assert plan_above_scatter.partition("match_windows")[2].count("Exchange") == 1


@pytest.mark.parametrize(
    ("entries", "shard_count"), [(0, 1), (1, 1), (500, 3), (500, 200), (500, 10**7)]
)
def test_each_packet_contains_exactly_its_shard_entries(entries, shard_count):
    rng = np.random.default_rng(0)
    shards = np.sort(rng.integers(shard_count, size=entries))
    rows = rng.integers(-(2**63), 2**63, (3, entries))
    packet_shards, packets = window_index._pack_by_shard(shards, rows)
    assert sorted(packet_shards) == sorted(set(shards))
    for i, shard in enumerate(packet_shards):
        single_packet = pa.chunked_array([packets[i : i + 1]])
        assert np.array_equal(
            window_index._unpack(single_packet), rows[:, shards == shard]
        )
    all_unpacked = window_index._unpack(
        pa.chunked_array([packets, pa.nulls(2, pa.binary())])
    )
    assert sorted(all_unpacked.T.tolist()) == sorted(rows.T.tolist())
