"""Tests for SimHash grouping and connected components, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from hearthline.llm import components
from hearthline.llm.simhash import find_hamming_links, group_by_simhash
from hearthline.sources.scratch import create_local_dataframe
from tests.compare import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    lowercase_words,
    generate_text,
    connected_component_labels,
    with_conflicting_columns,
)


def simhash(text: str | None) -> int:
    words = lowercase_words(text)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def cluster_fingerprints(fingerprints: list[int], max_distance: int) -> list[int]:
    links = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return connected_component_labels(len(fingerprints), links)


def test_groups_edge_case_texts_and_near_duplicates(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(600 + extra_words, seed)
            for seed in range(4)
            for extra_words in (0, 1, 3, 9, 30, 300)
        ),
    ]
    fingerprints = list(map(simhash, texts))
    component_ids = cluster_fingerprints(fingerprints, 4)
    assert len(set(component_ids)) < len(set(fingerprints))
    groups_df = group_by_simhash(
        with_conflicting_columns(create_documents_df(spark, texts))
    )
    expected = [
        (f"{fingerprint:016x}", component_id, component_id == doc_id)
        for doc_id, (fingerprint, component_id) in enumerate(
            zip(fingerprints, component_ids)
        )
    ]
    assert (
        collect_sorted_by_id(groups_df, "fingerprint", "component_id", "kept")
        == expected
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = create_documents_df(
        spark, ["a b", "a b", "a b", "a b", "c"], ids=[5, 5, 7, None, None]
    )
    expected = [(None, True), (None, True), (5, True), (5, True), (5, False)]
    assert (
        collect_sorted_by_id(group_by_simhash(docs_df), "component_id", "kept")
        == expected
    )
    assert group_by_simhash(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("distance", "segments", "tile_side"), [(4, 3, 8), (5, 2, 4096), (2, 5, 4096)]
)
def test_hamming_index_components_match_brute_force(
    spark, distance, segments, tile_side
):
    rng = random.Random(distance)

    def flip_random_bits(fingerprint: int, num_flips: int, bit_width: int = 64) -> int:
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(bit_width), num_flips)
        )

    centers = [rng.getrandbits(64) for _ in range(300)]
    dense_cluster = [flip_random_bits(centers[0], 4, bit_width=20) for _ in range(100)]
    fingerprints = sorted(
        {
            *centers,
            *dense_cluster,
            *(
                flip_random_bits(center, distance + i % 2)
                for i, center in enumerate(centers)
            ),
        }
    )
    signed_fingerprints = [
        (fingerprint ^ 1 << 63) - (1 << 63) for fingerprint in fingerprints
    ]
    links = find_hamming_links(
        create_local_dataframe(spark, zip(signed_fingerprints), "node bigint"),
        distance,
        segments,
        tile_side,
    ).collect()
    component_ids = connected_component_labels(
        len(fingerprints),
        [tuple(map(signed_fingerprints.index, link)) for link in links],
    )
    assert component_ids == cluster_fingerprints(fingerprints, distance)


def test_finds_components_of_chain_and_star_graphs_split_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 1)
    chain = random.Random(0).sample(range(60), 60)
    links = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(60, 99)),
        (100, 100),
        (101, 102),
        (102, 101),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        roots = components.find_component_roots(
            create_local_dataframe(spark, links, "node bigint, partner bigint")
        ).collect()
    assert sorted(roots) == [
        (node, root)
        for node, root in enumerate(connected_component_labels(103, links))
        if node != root
    ]
