"""Semi, anti and lookup joins for large, wide tables that shuffle keys and avoid shuffling most full rows.

One key-only shuffle of both sides builds a bounded-size bitmap that records which match values occur in each hash
slot. A row whose slot has a single value reads it from the broadcast bitmap. The remaining rows fall back to a
regular join, so the result is exact regardless of hash collisions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    count,
    get,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from hearthline.operators.dimension import broadcast_threshold, size_in_bytes
from hearthline.sources.scratch import materialize

# The bitmap is a table of pages of 64-bit words: at most 16 MB.
_WORDS_PER_PAGE, _MAX_PAGES = 16, 1 << 17
_SLOTS_PER_KEY = 16

Key = Sequence[Column | str]


def matched(rows: DataFrame, others: DataFrame, key: Key) -> DataFrame:
    """Return the rows whose key exists in `others` (a null-safe left semi join)."""
    return (
        add_max_match(rows, others, key, lit(1), highest=1)
        .filter(F.col("_answer") == 1)
        .drop("_answer")
    )


def unmatched(rows: DataFrame, others: DataFrame, key: Key) -> DataFrame:
    """Return the rows whose key does not exist in `others` (a null-safe left anti join)."""
    return (
        add_max_match(rows, others, key, lit(1), highest=1)
        .filter(F.col("_answer") == 0)
        .drop("_answer")
    )


def add_max_match(
    rows: DataFrame, others: DataFrame, key: Key, match_value: Column, highest: int
) -> DataFrame:
    """Add `_answer`: the maximum `match_value` among rows of `others` with the same key, or 0 if none match.

    `match_value` must be between 1 and `highest`. Both DataFrames are scanned more than once.
    """
    key_columns = [
        (F.col(col) if isinstance(col, str) else col).alias(f"_{i}")
        for i, col in enumerate(key)
    ]
    join_key = struct(*key_columns)
    right_keys_df = others.select(*key_columns)
    right_values_df = others.select(
        join_key.alias("_key"), match_value.alias("_answer")
    )
    max_values_df = right_values_df.groupBy("_key").agg(
        F.max("_answer").alias("_answer")
    )

    def join_values(left_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return (
            left_df.join(lookup_df, join_key == F.col("_key"), "left")
            .drop("_key")
            .fillna(0, ["_answer"])
        )

    key_count, size_bytes = right_keys_df.agg(
        count("*"), size_in_bytes(right_keys_df)
    ).first()
    if not key_count or size_bytes <= broadcast_threshold(rows.sparkSession):
        return join_values(rows, broadcast(max_values_df))

    all_keys_df = rows.select(join_key.alias("_key"), lit(0).alias("_answer")).union(
        right_values_df
    )
    slot_bits = highest + 1
    num_pages = min(
        _MAX_PAGES,
        math.ceil(key_count * _SLOTS_PER_KEY / (64 // slot_bits * _WORDS_PER_PAGE)),
    )
    page, word, shift = _hash_to_slot(
        join_key.cast(all_keys_df.schema["_key"].dataType), num_pages, slot_bits
    )
    probed_df = rows.join(
        broadcast(materialize(_build_bitmap(all_keys_df, num_pages, slot_bits))),
        page == F.col("_page"),
        "left",
    )
    value_mask = call_function("shiftright", get("_words", word), shift).bitwiseAND(
        (1 << slot_bits) - 1
    )
    is_resolved = bit_count(value_mask) == 1
    resolved_df = probed_df.filter(is_resolved).select(
        *rows.columns, bit_count(value_mask - 1).alias("_answer")
    )
    return resolved_df.union(
        join_values(probed_df.filter(~is_resolved).select(*rows.columns), max_values_df)
    )


def _hash_to_slot(key: Column, num_pages: int, slot_bits: int) -> list[Column]:
    """Return the page index, word index and bit offset of the slot that a key hashes to."""
    sizes = num_pages, _WORDS_PER_PAGE, 64 // slot_bits
    page, word, slot = (
        pmod(xxhash64(lit(seed), key), size).cast("int")
        for seed, size in enumerate(sizes)
    )
    return [page, word, slot * slot_bits]


def _build_bitmap(all_keys_df: DataFrame, num_pages: int, slot_bits: int) -> DataFrame:
    """Build the bitmap (`_page`, `_words`) from the left keys, whose `_answer` is 0, and the right keys and values."""
    page, word, shift = _hash_to_slot(F.col("_key"), num_pages, slot_bits)
    by_key = (
        all_keys_df.withColumn("_page", page)
        .repartition("_page")
        .groupBy("_page", "_key")
    )
    left_keys_df = by_key.agg(
        F.min("_answer").alias("_least"), F.max("_answer").alias("_answer")
    ).filter(F.col("_least") == 0)
    bit = call_function("shiftleft", lit(1).cast("bigint"), shift + F.col("_answer"))
    words = [
        bit_or(when(F.col("_word") == i, F.col("_bit")).otherwise(0))
        for i in range(_WORDS_PER_PAGE)
    ]
    return (
        left_keys_df.withColumns({"_word": word, "_bit": bit})
        .groupBy("_page")
        .agg(array(*words).alias("_words"))
    )
