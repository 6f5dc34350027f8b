"""Tests for the divergence rules and the quality classifier. The low-quality text is synthetic."""

import math
from itertools import combinations, cycle, islice, product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from hearthline.llm import queries, queries_sql
from hearthline.llm.divergence_rules import (
    apply_divergence_rules,
    jensen_shannon_distance,
    build_language_references,
)
from hearthline.llm.factorization import FactorizationMachine, SparseRows
from hearthline.llm.quality_classifier import FeatureExtractor, QualityClassifier
from hearthline.llm.ragged import Ragged
from hearthline.queries.inputs import table
from hearthline.sources.scratch import create_local_dataframe
from tests.compare import assert_same_rows, physical_plan, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def test_base_counts_match_reference_sql(spark, small_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d",
        "a a a a",
        "a a a",
        "x\n \nx\n \nx\r\n<#>",
        "ab c d a bc d",
    ]
    create_documents_df(spark, texts).toPandas().to_parquet(
        tmp_path / "documents.parquet"
    )
    for data_dir in (small_dir, str(tmp_path)):
        expected = run_sql(data_dir, queries_sql.BASE_QUALITY_COUNTS)
        assert_same_rows(
            queries.divergence_quality_rules(spark, data_dir).select(
                *expected.column_names
            ),
            expected,
        )


def test_jensen_shannon_distance(spark):
    pairs = [
        ([1, 3], [2, 6]),
        ([5, 0], [0, 2]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        ([1, 1], None),
    ]
    pairs_df = create_local_dataframe(
        spark, pairs, "own array<bigint>, usual array<bigint>"
    )
    distances = [
        row[0]
        for row in pairs_df.select(
            jensen_shannon_distance(col("own"), col("usual"))
        ).collect()
    ]
    assert distances == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
        None,
    ]


def test_language_reference_counts_character_classes_and_breaks_ties_by_word(spark):
    references_df = build_language_references(
        create_documents_df(spark, ["b a É9, b", None, "a c #"]), common_words=3
    )
    assert references_df.collect() == [
        ("xx", [7, 5, 1, 1, 1, 1], ["a", "b", "#"], [2, 2, 1, 2])
    ]


def test_rejects_divergent_documents_unless_language_is_null_or_rare(spark):
    clean = [generate_text(size, seed) for seed in range(30) for size in (50, 400)]
    no_common_words = " ".join(
        word for word in generate_text(400).split() if len(word) > 4
    )
    low_quality = [
        generate_text(200).upper(),
        generate_text(200).replace(" ", "$$$ "),
        no_common_words,
        generate_text(49),
        "la " * 300,
    ]
    language = (
        when(col("doc_id") == 65, None)
        .when(col("doc_id") == 66, "rare")
        .otherwise("xx")
    )
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*clean, *low_quality, low_quality[0], low_quality[0]]
        ).withColumn("lang", language)
    )
    result_df = apply_divergence_rules(docs_df.union(docs_df))
    assert (
        collect_sorted_by_id(result_df, "kept")
        == [True] * 120 + [False] * 10 + [True] * 4
    )
    assert not any(
        name in physical_plan(result_df) for name in ("Python", "Arrow", "Pandas")
    )
    assert apply_divergence_rules(create_documents_df(spark, [])).collect() == []


def test_rejects_short_text_without_common_words_when_reference_rate_is_20_percent(
    spark,
):
    def build_text(size: int, common_word_interval: int | None) -> str:
        words = [
            "".join(letters)
            for letters in islice(product(ascii_lowercase, repeat=3), size)
        ]
        if common_word_interval:
            words[::common_word_interval] = islice(
                cycle(ascii_lowercase[:16]), size // common_word_interval
            )
        return " ".join(words)

    references_df = build_language_references(
        create_documents_df(spark, [build_text(8_000, 5)])
    )
    texts = [
        build_text(size, common_word_interval)
        for common_word_interval in (5, 10, None)
        for size in (50, 100, 300)
    ]
    results = collect_sorted_by_id(
        apply_divergence_rules(create_documents_df(spark, texts), references_df),
        "base_failed",
        "kept",
    )
    assert results == [(False, True)] * 6 + [(False, False)] * 3


def test_linear_time_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.5, rng.normal(size=9), rng.normal(size=(9, 3)))
    row = dict(zip([0, 2, 3, 8], rng.normal(size=4)))
    expected = 0.5 + sum(
        model.weights[feature] * value for feature, value in row.items()
    )
    expected += sum(
        model.factors[a] @ model.factors[b] * row[a] * row[b]
        for a, b in combinations(row, 2)
    )
    rows = SparseRows(
        Ragged(np.array(list(row)), np.array([0, 0, 4])), np.array(list(row.values()))
    )
    assert model.logits(rows) == pytest.approx([0.5, expected])


def test_factorization_machine_learns_nonlinear_interaction():
    rows = SparseRows(
        Ragged(np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.arange(0, 9, 2)), np.ones(8)
    )
    labels = np.array([1, 0, 0, 1])
    model = FactorizationMachine.fit(rows, labels, np.full(4, 1e-4), rank=4, seed=0)
    assert model.probabilities(rows) == pytest.approx(labels, abs=0.05)


def test_held_out_accuracy(spark, medium_dir):
    scores_df = queries.quality_classifier_scores(spark, medium_dir).join(
        table(spark, medium_dir, "labels"), "doc_id"
    )
    held_out = scores_df.where("held_out").toPandas()
    assert (
        held_out.quality.nunique() == 2
        and (held_out.predicted == held_out.quality).mean() >= 0.97
    )


def test_classifier_uses_metadata_and_handles_edge_case_labels_and_texts(spark):
    site = when(col("doc_id") % 2 == 0, "good")
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [generate_text(30)] * 60).withColumn("site", site)
    )
    label_rows = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(60)),
        (1, 1),
        (2, None),
        (4, 7),
        (None, 0),
        (999, 0),
    ]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id bigint, quality int")
    options = {"features": FeatureExtractor(metadata=["site"])}
    classifier = QualityClassifier.fit(
        docs_df.union(docs_df), labels_df, max_rows=40, **options
    )
    assert collect_sorted_by_id(classifier.score(docs_df), "predicted") == [1, 0] * 30

    retrained = QualityClassifier.fit(
        docs_df.repartition(5), labels_df, max_rows=40, **options
    )
    assert np.array_equal(retrained.machine.factors, classifier.machine.factors)
    scores = collect_sorted_by_id(
        classifier.score(
            create_documents_df(spark, EDGE_CASE_TEXTS).withColumn("site", lit("new"))
        ),
        "score",
    )
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[-1] == scores[-2]
    )


def test_classifier_trained_without_labels_accepts_all_documents(spark):
    empty_df = create_documents_df(spark, [])
    classifier = QualityClassifier.fit(
        empty_df, create_local_dataframe(spark, [], "doc_id bigint, quality int")
    )
    assert (
        collect_sorted_by_id(
            classifier.score(create_documents_df(spark, [None, "a"])),
            "score",
            "predicted",
        )
        == [(0.5, 1)] * 2
    )
    assert classifier.score(empty_df).collect() == []
