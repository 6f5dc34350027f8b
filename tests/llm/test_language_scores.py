"""Tests for language model scores, checked against direct counts and a bit-by-bit context mixing reference."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hearthline.llm import context_mixing, queries
from hearthline.llm.context_mixing import compute_coding_costs
from hearthline.llm.language_scores import LanguageModel, score_texts
from hearthline.llm.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    lowercase_words,
    generate_text,
    with_conflicting_columns,
)

# Sized so that every context in these texts fits in the broadcast table.
CONTEXTS = ((1, 13), (2, 16))
TRAINING_TEXTS = [None, "One one", *(generate_text(200, seed) for seed in range(20))]


def modelled(text: str | None) -> bytes:
    return "".join(f"{word} " for word in lowercase_words(text)).encode() + b"\n"


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        create_documents_df(spark, TRAINING_TEXTS), contexts=CONTEXTS
    )


@pytest.mark.parametrize("common_words", [0, 30])
def test_base_scores_are_exact_regardless_of_broadcast_vocabulary_size(
    spark, model, common_words
):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scored_df = score_texts(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS)),
        model,
        common_words=common_words,
    )
    assert model.tokens == counts.total()
    for text, row in zip(EDGE_CASE_TEXTS, sorted(scored_df.collect()), strict=True):
        token_counts = [counts[token] for token in [*lowercase_words(text), None]]
        base_score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        assert row[1:4] == pytest.approx(
            (len(token_counts), np.count_nonzero(token_counts), base_score), rel=1e-10
        )
        assert row.score == pytest.approx(
            -row.bits_per_byte * len(modelled(text)) * math.log10(2)
        )


def test_coding_costs_match_bit_by_bit_reference(spark):
    def iter_bit_contexts(data: bytes):
        for offset, byte in enumerate(data):
            for bit in range(8):
                histories = [
                    (bytes(2) + data)[offset + 2 - length : offset + 2]
                    for length in (1, 2)
                ]
                yield offset, bit, histories, f"{byte:08b}"

    training_text = "abc cab bca aab " * 50
    text = modelled("cab abc abd ccc " * 60)
    counts = Counter(
        (history, bits[: bit + 1])
        for _, bit, histories, bits in iter_bit_contexts(modelled(training_text))
        for history in histories
    )

    def log_odds(history: bytes, bits: str) -> float:
        flipped = bits[:-1] + "10"[int(bits[-1])]
        return (
            round(
                10
                * math.log(
                    (counts[history, bits] + 0.25) / (counts[history, flipped] + 0.25)
                )
            )
            / 10
        )

    active_params = defaultdict(float)
    pending_params = defaultdict(float)
    expected_cost = 0
    for offset, bit, histories, bits in iter_bit_contexts(text):
        if offset % 256 == bit == 0:
            active_params = pending_params.copy()
        has_both_contexts = any(
            counts[histories[1], bits[: bit // 4 * 4] + first_bit] for first_bit in "01"
        )
        inputs = np.array([log_odds(history, bits[: bit + 1]) for history in histories])
        weights = (
            np.array([0.5, 0.5] if has_both_contexts else [1.0, 0.0])
            + active_params[bit, has_both_contexts]
        )
        logit_bucket = int(weights @ inputs)
        probability = 1 / (
            1 + math.exp(-weights @ inputs - active_params[logit_bucket])
        )
        pending_params[logit_bucket] += 0.002 * (1 - probability)
        pending_params[-logit_bucket] -= 0.002 * (1 - probability)
        pending_params[bit, has_both_contexts] = (
            pending_params[bit, has_both_contexts] + 0.001 * (1 - probability) * inputs
        )
        expected_cost -= math.log2(probability)

    predictors = LanguageModel.fit(
        create_documents_df(spark, [training_text]), contexts=CONTEXTS
    ).predictors
    batch = Ragged.of_bytes(pa.array([b"\n", text, text * 3]))
    assert compute_coding_costs(batch, predictors, CONTEXTS)[1] == pytest.approx(
        expected_cost, rel=1e-4
    )


@pytest.mark.parametrize("bits", [5, 9])
def test_scores_are_independent_of_broadcast_context_count(spark, bits):
    training_df = create_documents_df(spark, TRAINING_TEXTS)
    docs_df = create_documents_df(
        spark, EDGE_CASE_TEXTS, ids=[None, 1, 1, *range(2, 10)]
    )
    full_model = LanguageModel.fit(training_df)
    capped_model = LanguageModel.fit(
        training_df, contexts=[(length, bits) for length, _ in full_model.contexts]
    )
    batch = Ragged.of_bytes(pa.array(map(modelled, EDGE_CASE_TEXTS)))
    expected = compute_coding_costs(batch, full_model.predictors) * -math.log10(2)
    assert sorted(
        collect_sorted_by_id(score_texts(docs_df, capped_model), "score")
    ) == pytest.approx(sorted(expected), rel=1e-5)
    assert (
        len(capped_model.predictors.frequent.hashes) - 1
        <= 4 << bits
        < capped_model.context_odds.count()
    )
    with pytest.raises(ValueError, match="rare cells"):
        compute_coding_costs(batch, capped_model.predictors)


def test_each_context_is_counted_separately(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "_KEYS_HELD", 500)
    monkeypatch.setattr(context_mixing, "_BLOCKS_COUNTED_AT_ONCE", 3)
    expected_counts = Counter(
        ((bytes(length) + data)[offset : offset + length], high_nibble)
        for data in map(modelled, TRAINING_TEXTS)
        for offset, byte in enumerate(data)
        for length in (1, 3, 6)
        for high_nibble in (None, byte >> 4)
    )
    context_odds_df = LanguageModel.fit(
        create_documents_df(spark, TRAINING_TEXTS), contexts=((1, 5), (3, 5), (6, 5))
    ).context_odds
    assert sorted(collect_sorted_by_id(context_odds_df, "count")) == sorted(
        expected_counts.values()
    )


def test_next_byte_probabilities_sum_to_one(model):
    prefix = modelled(generate_text(100, seed=50))[:600]
    texts = Ragged.of_bytes(
        pa.array([prefix, *(prefix + bytes([byte]) for byte in range(256))])
    )
    prefix_cost, *extended_costs = compute_coding_costs(
        texts, model.predictors, CONTEXTS
    )
    assert np.exp2(prefix_cost - extended_costs).sum() == pytest.approx(1, abs=1e-3)


def test_coding_costs_are_independent_of_batching(model):
    texts = [
        modelled(f"{generate_text(20 * seed, seed)} 0x{seed}Z?") for seed in range(60)
    ] + [b"q" * 256, b"q" * 512]
    individual_costs = [
        compute_coding_costs(
            Ragged.of_bytes(pa.array([text])), model.predictors, CONTEXTS
        )[0]
        for text in texts
    ]
    assert compute_coding_costs(
        Ragged.of_bytes(pa.array(texts)), model.predictors, CONTEXTS
    ) == pytest.approx(individual_costs)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    untrained_model = LanguageModel.fit(empty_df, contexts=CONTEXTS)
    scored_df = score_texts(
        create_documents_df(spark, ["a b", "a b", "c"], ids=[1, 1, None]),
        untrained_model,
    )
    expected = [(2, 0, 0, 8), (3, 0, 0, 8), (3, 0, 0, 8)]
    np.testing.assert_allclose(
        collect_sorted_by_id(
            scored_df, "n_tokens", "n_known", "base_score", "bits_per_byte"
        ),
        expected,
        atol=1e-5,
    )
    assert score_texts(empty_df, untrained_model).collect() == []


def test_held_out_text_compresses_and_is_excluded_from_training(spark, small_dir):
    scores = queries.context_mixing_scores(spark, small_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in scores.doc_id
    ]
    training = scores[~scores.held_out]
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {
        training.n_tokens.sum()
    } and training.n_known.equals(training.n_tokens)
    assert (
        held_out.n_known.sum() < held_out.n_tokens.sum()
        and held_out.bits_per_byte.median() < 2.6
    )
