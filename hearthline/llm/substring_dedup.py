"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

A document's reference set is every document with a smaller id, split into overlapping blocks and indexed by word
windows. A block that shares no window with the document cannot produce a long factor, so only the candidate blocks
from the index are fetched. The document is greedily factorized against them at word level: each factor is the longest
match starting where the previous one ended (Kuruppu, Puglisi and Zobel, 2010). Factors of at least `min_words` words
are duplicates.

A greedy factor can consume the start of the next passage and leave a remainder below the length threshold, so each
factor boundary is also checked for matches that span it. With this check, a word is removed if and only if it lies in
a window of `min_words` words that occurs in an earlier document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    inline,
    isnotnull,
    struct,
    transform,
)

from hearthline.functions.arrays import let
from hearthline.llm.columns import (
    Arrays,
    named,
    apply_text_udf,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from hearthline.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from hearthline.llm.window_index import find_candidate_blocks
from hearthline.llm.words import Words, splitmix64, window_hashes, split_words
from hearthline.sources.scratch import materialize_and_release

_SCHEMA = """n_words long, n_removed long, duplicate_spans array<struct<start_word: long, end_word: long>>,
    kept_text string"""


def remove_repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 13,
    block_words: int = 128,
) -> DataFrame:
    """Add n_words, n_removed, duplicate_spans (zero-based word indices, end exclusive) and kept_text.

    kept_text is the text with the spans and their trailing whitespace removed, and is otherwise unchanged. Duplicates
    are detected against the original input, so the first document containing a passage keeps it, and repeats within a
    document are retained. Words are compared exactly, so index hash collisions never cause a removal. `block_words`
    affects performance only.

    Null and empty texts have no words, and long texts are not truncated. Rows with the same id are not matched against
    each other, so duplicate rows produce duplicate results. Rows with a null id are neither modified nor used as
    references. Empty input produces empty output. Output columns overwrite existing columns of the same name; all
    others pass through.
    """
    if min(min_words, block_words) < 1:
        raise ValueError("passages and blocks need at least one word")
    doc_id = named(id_column).cast("long")
    text = text_or_empty(text_column)
    texts_df = documents.select(text.alias("text"), doc_id.alias("id")).filter(
        isnotnull("id")
    )
    candidates_df = materialize_and_release(
        find_candidate_blocks(texts_df, min_words, block_words)
    )
    blocks_df = materialize_and_release(
        _extract_block_texts(texts_df, candidates_df, min_words, block_words)
    )

    # Each document collects at most one block per window. AQE handles join skew from frequently referenced blocks.
    join_key = temp_column_name()
    reference_column = temp_column_name()
    references_df = (
        candidates_df.join(blocks_df, ["source_id", "block"])
        .groupBy(col("id").alias(join_key))
        .agg(collect_list("block_text").alias(reference_column))
    )

    def relative_lempel_ziv(targets: Ragged, block_lists: pa.Array) -> Arrays:
        words = Words.of(targets)
        return _remove_duplicate_spans(
            words, _mark_duplicate_words(words, block_lists, min_words)
        )

    parsed = apply_text_udf(relative_lempel_ziv, _SCHEMA, text, col(reference_column))
    return with_struct_fields(
        documents.join(references_df, doc_id == col(join_key), "left"), parsed
    ).drop(join_key, reference_column)


def _extract_block_texts(
    texts_df: DataFrame, candidates_df: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Return (source_id, block, block_text) per candidate block. A block covers every window that starts in it."""

    def slice_blocks(words: Column) -> Column:
        def build_block(block: Column) -> Column:
            content = F.slice(
                words,
                (block * block_words + 1).cast("int"),
                block_words + min_words - 1,
            )
            return struct(
                block.alias("block"), array_join(content, " ").alias("block_text")
            )

        return transform("blocks", build_block)

    block_ids_df = candidates_df.groupBy("source_id").agg(
        collect_set("block").alias("blocks")
    )
    sources_df = texts_df.join(block_ids_df, col("id") == col("source_id"))
    return sources_df.select(
        "source_id", inline(let(split_words(col("text")), slice_blocks))
    ).distinct()


def _mark_duplicate_words(
    words: Words, block_lists: pa.Array, min_words: int
) -> np.ndarray:
    """Return a mask of the words covered by a long factor when each text is parsed against its candidate blocks."""
    is_duplicate = np.zeros(len(words.starts), bool)
    block_counts = block_lists.value_lengths().fill_null(0).to_numpy()
    target_rows = np.flatnonzero(block_counts)
    if len(target_rows):
        positions = concat_ranges(words.offsets[target_rows], words.counts[target_rows])
        blocks = Words.of(Ragged.of_bytes(block_lists.flatten()))
        strings = pa.concat_arrays(
            [
                words.spellings().to_strings().take(positions),
                blocks.spellings().to_strings(),
            ]
        )
        symbols = strings.dictionary_encode().indices.to_numpy()
        targets = Ragged(
            symbols[: len(positions)], lengths_to_offsets(words.counts[target_rows])
        )
        target_ids = np.repeat(np.arange(len(target_rows)), block_counts[target_rows])
        for start, end in find_long_factors(
            targets,
            Ragged(symbols[len(positions) :], blocks.offsets),
            target_ids,
            min_words,
        ):
            is_duplicate[positions[start] : positions[end - 1] + 1] = True
    return is_duplicate


def find_long_factors(
    targets: Ragged, blocks: Ragged, target_ids: np.ndarray, min_length: int
) -> Iterator[tuple[int, int]]:
    """Yield long factors as (start, end) in `targets.values`. Block i is a reference for target row `target_ids[i]`.

    Positions where no block matches `min_length` symbols can only produce short factors and are skipped in one step.
    """

    def sorted_windows(
        rows: Ragged, row_targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, positions = window_hashes(
            Ragged(splitmix64(rows.values.astype(np.uint64)), rows.offsets), min_length
        )
        row_ids = keys.owners
        keys = keys.values + row_targets[row_ids].astype(np.uint64)
        order = np.argsort(keys)
        return (
            keys[order],
            positions[order],
            (rows.offsets[row_ids + 1] - positions)[order],
        )

    block_keys, block_starts, block_remaining = sorted_windows(blocks, target_ids)
    keys, starts, remaining = sorted_windows(targets, np.arange(len(targets)))
    low = np.searchsorted(block_keys, keys, "left")
    high = np.searchsorted(block_keys, keys, "right")
    matched = np.flatnonzero(low < high)
    matched = matched[np.argsort(starts[matched])]
    starts = starts[matched]
    remaining = remaining[matched]
    low = low[matched]
    high = high[matched]

    # Look one symbol past the longest block, so every comparison ends in a mismatch or at the end of its block.
    lookahead = np.arange(blocks.lengths.max() + 1)
    target_view, block_view = (
        sliding_window_view(np.append(rows.values, lookahead), len(lookahead))
        for rows in (targets, blocks)
    )
    cursor = 0
    while cursor < len(starts):
        start = starts[cursor]
        candidates = slice(low[cursor], high[cursor])
        is_match = (block_view[block_starts[candidates]] == target_view[start]) & (
            lookahead < block_remaining[candidates, None]
        )
        length = min(is_match.argmin(axis=1).max(), remaining[cursor])
        if length >= min_length:
            yield start, start + length
        # Boundary check: resume at the first window that extends past this factor.
        cursor = max(starts.searchsorted(start + length - min_length + 1), cursor + 1)


def _remove_duplicate_spans(words: Words, is_duplicate: np.ndarray) -> Arrays:
    texts = words.texts
    is_boundary = np.ones(len(is_duplicate) + 1, bool)
    is_boundary[1:-1] = is_duplicate[1:] != is_duplicate[:-1]
    is_boundary[words.offsets] = True
    starts = np.flatnonzero(is_duplicate & is_boundary[:-1])
    ends = np.flatnonzero(is_duplicate & is_boundary[1:]) + 1
    span_offsets = np.searchsorted(starts, words.offsets)
    row_ids = Ragged(starts, span_offsets).owners
    bounds = [starts - words.offsets[row_ids], ends - words.offsets[row_ids]]
    spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(bounds, ["start_word", "end_word"])
    )

    next_word_starts = np.append(words.starts, len(texts.values))[ends]
    removed_lengths = (
        np.minimum(next_word_starts, texts.offsets[row_ids + 1]) - words.starts[starts]
    )
    deduped_bytes = np.delete(
        texts.values, concat_ranges(words.starts[starts], removed_lengths)
    )
    deduped = Ragged(
        deduped_bytes, texts.offsets - lengths_to_offsets(removed_lengths)[span_offsets]
    )
    return (
        words.counts,
        Ragged(ends - starts, span_offsets).reduce(np.add, np.int64),
        spans,
        deduped.to_strings(),
    )
