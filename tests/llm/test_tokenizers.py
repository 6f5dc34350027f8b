"""Tests for byte-pair encoding and prefix token counts, checked against the tokenizers library."""

import json
import random
from hashlib import sha256
from pathlib import Path
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from hearthline.llm import bpe, inputs, queries
from hearthline.llm.ragged import Ragged
from hearthline.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)
from hearthline.llm.vocabulary import get_tokenizer_path
from hearthline.sources.scratch import create_local_dataframe
from tests.compare import column, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    with_conflicting_columns,
)

# Synthetic fragments that exercise every splitting, normalization and merge rule.
FRAGMENTS = [
    *map(chr, range(0x300)),
    *" " * 150,
    *"aaaeeetthhnn'''srlvm01\n\n" * 12,
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
        "'re",
        "'LL",
        "ΟΔΟΣ",
        "😀",
        "日本語",
        "</w>",
        "İ",
        "aaaaaaa",
    ]
    * 8,
    *map(
        chr,
        [0x1680, 0x2003, 0x2028, 0x3000, 0x200B, 0xFEFF, 0x11F04, 0x323B0, 0x10FFFF]
        * 4,
    ),
]
COMBINING_CHARS = list(
    map(chr, [0x301, 0x323, 0x338, 0x1100, 0x1161, 0x11A8, 0x958, 0x212B] * 30)
)


def random_texts(count: int, fragments: list[str]) -> list[str]:
    rng = random.Random(count)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in load_reference_tokenizer(name).encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.fixture(scope="module")
def codec():
    return inputs.load_byte_codec()


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(get_tokenizer_path(inputs.WORD_TOKENIZER))


def test_encoding_matches_reference_and_round_trips(spark, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(5000, FRAGMENTS + COMBINING_CHARS),
        " " * 999,
        "ab" * 5000,
    ]
    round_trip_df = bpe.decode(
        bpe.encode(with_conflicting_columns(create_documents_df(spark, texts)), codec),
        codec,
    )
    expected = [
        (ids, len(ids), text or "")
        for ids, text in zip(reference_token_ids(inputs.BYTE_TOKENIZER, texts), texts)
    ]
    assert (
        collect_sorted_by_id(round_trip_df, "token_ids", "n_tokens", "decoded_text")
        == expected
    )


@pytest.mark.parametrize(
    "alphabet", [ascii_letters, digits, punctuation, "ACGT", "日本語のé"]
)
def test_very_long_word_encoding_matches_reference(codec, alphabet):
    word = "".join(random.Random(0).choices(alphabet, k=200_000))
    ids = codec.encode(Ragged.of_bytes(pa.array([word])))
    assert ids.to_lists().to_pylist() == reference_token_ids(
        inputs.BYTE_TOKENIZER, [word]
    )


def test_decoding_arbitrary_ids_matches_reference(spark, codec):
    rng = random.Random(0)
    id_sequences = [
        [rng.choice([50256, 60000, *range(100, 260)]) for _ in range(i % 9)]
        for i in range(500)
    ]
    tokens_df = create_local_dataframe(
        spark,
        enumerate([None, [None, 64, -1], *id_sequences]),
        "id int, token_ids array<int>",
    )
    expected = load_reference_tokenizer(inputs.BYTE_TOKENIZER).decode_batch(
        id_sequences, skip_special_tokens=False
    )
    assert collect_sorted_by_id(bpe.decode(tokens_df, codec), "decoded_text") == [
        "",
        "a",
        *expected,
    ]


def test_prefix_token_counts_match_reference(counter):
    texts = random_texts(1500, FRAGMENTS)
    prefixes = [text[: end + 1] for text in texts for end in range(len(text))]
    counts = counter.prefix_counts(Ragged.of_bytes(pa.array(texts))).values
    assert counts.tolist() == list(
        map(len, reference_token_ids(inputs.WORD_TOKENIZER, prefixes))
    )


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[:6], "\N{NO-BREAK SPACE}", "<|endoftext|>"], ids=repr
)
def test_handles_edge_case_text_in_single_row_batch(codec, counter, text):
    batch = Ragged.of_bytes(pa.array([text], pa.string()))
    assert codec.encode(batch).to_lists().to_pylist() == reference_token_ids(
        inputs.BYTE_TOKENIZER, [text]
    )
    assert [0, *counter.prefix_counts(batch).values][-1] == len(
        *reference_token_ids(inputs.WORD_TOKENIZER, [text])
    )


def test_total_token_counts_match_reference(spark, counter):
    texts = [*EDGE_CASE_TEXTS, *random_texts(5000, FRAGMENTS + COMBINING_CHARS)]
    counts_df = count_tokens(
        with_conflicting_columns(create_documents_df(spark, texts)), counter, limit=20
    )
    totals = map(len, reference_token_ids(inputs.WORD_TOKENIZER, texts))
    expected = [
        (len((text or "").encode()), total, total > 20)
        for text, total in zip(texts, totals)
    ]
    assert (
        collect_sorted_by_id(counts_df, "n_bytes", "n_tokens", "over_limit") == expected
    )


def test_token_budget_lookups_use_stored_prefix_counts(spark, counter):
    texts = ["", "internationalization of it", *random_texts(40, FRAGMENTS)]
    prefix_counts = col("prefix_counts")
    result_df = count_tokens(
        create_documents_df(spark, texts), counter, limit=2, keep_prefix_counts=True
    ).withColumns(
        {
            "within_five": longest_prefix_within(prefix_counts, lit(5)),
            "first_nine": tokens_in_prefix(prefix_counts, lit(9)),
        }
    )
    tokenizer = load_reference_tokenizer(inputs.WORD_TOKENIZER)
    expected = []
    for text in texts:
        counts = [len(tokenizer.encode(text[:end])) for end in range(len(text) + 1)]
        fit_chars_2, fit_chars_5 = (
            max(end for end, count in enumerate(counts) if count <= budget)
            for budget in (2, 5)
        )
        expected.append(
            (fit_chars_2, counts[fit_chars_2], fit_chars_5, counts[:10][-1])
        )
    assert (
        collect_sorted_by_id(
            result_df, "fit_chars", "fit_tokens", "within_five", "first_nine"
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark, codec, counter):
    empty_df = create_documents_df(spark, [])
    assert (
        bpe.round_trip(empty_df, codec).collect()
        == count_tokens(empty_df, counter).collect()
        == []
    )


def test_rejects_unsupported_tokenizers(tmp_path):
    config = json.loads(Path(get_tokenizer_path(inputs.BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    for tokenizer_cls, path in (
        (bpe.BytePairCodec, tmp_path / "other.json"),
        (bpe.BytePairCodec, get_tokenizer_path(inputs.WORD_TOKENIZER)),
        (PrefixCounter, get_tokenizer_path(inputs.BYTE_TOKENIZER)),
    ):
        with pytest.raises(ValueError):
            tokenizer_cls(path)


def test_queries_match_reference_on_sample_documents(spark, small_dir):
    texts = column(
        sorted(read_table_rows(small_dir, "documents"), key=lambda row: row["doc_id"]),
        "text",
    )
    expected = [
        (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for ids, text in zip(reference_token_ids(inputs.BYTE_TOKENIZER, texts), texts)
    ]
    assert (
        collect_sorted_by_id(
            queries.bpe_round_trip(spark, small_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
    totals = list(map(len, reference_token_ids(inputs.WORD_TOKENIZER, texts)))
    assert (
        collect_sorted_by_id(queries.prefix_token_counts(spark, small_dir), "n_tokens")
        == totals
    )
