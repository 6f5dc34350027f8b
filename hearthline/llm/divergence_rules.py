"""Quality rules that compare each document with its language's reference, using only built-in Spark functions.

A language's reference is two histograms over all of its documents: character classes, and its most common words
versus all others. A document fails if its Jensen-Shannon distance from either histogram exceeds a threshold.
Words are also compared in just two bins, common and other. Two bins have far less sampling noise than many, so this
detects a lack of common words even in a short text.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    flatten,
    isnotnull,
    length,
    lit,
    log2,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from hearthline.functions.arrays import let
from hearthline.llm.columns import named, text_or_empty
from hearthline.llm.words import WHITESPACE, split_words
from hearthline.operators.dimension import Dimension

# The character classes are word breaks, lowercase or caseless letters, these three, and everything else.
_RARE_CLASSES = (r"\p{Lu}", r"\p{N}", r"""[.,;:'"()\-]""")
_CLASS_COUNT = len(_RARE_CLASSES) + 3
# Listed explicitly, these are matched by a table lookup, several times faster than by their Unicode category.
_LOWERCASE_LATIN_LETTERS = "".join(
    letter for letter in map(chr, range(256)) if letter.islower()
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    A short text differs from its reference through sampling noise alone, so each squared distance threshold is raised
    by `chance_allowance` times the divergence expected by chance. Distances don't affect the result below `min_words`,
    or when the reference has fewer than `min_reference_words`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    character_distance: float = 0.22
    word_distance: float = 0.3
    chance_allowance: float = 2.0
    min_reference_words: int = 5_000


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the base-2 distance (0 to 1) between two equal-length histograms. Null if either is null or all zeros."""

    def normalize(histogram: Column) -> Column:
        return let(
            _array_sum(histogram),
            lambda total: transform(histogram, lambda count: try_divide(count, total)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        normalize(counts),
        normalize(reference),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(F.abs(_array_sum(terms) / 2))


def build_language_references(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    common_words: int = 16,
) -> DataFrame:
    """Aggregate all documents into one row of reference histograms per language.

    The columns are language, reference_classes, common_words (ties are broken lexicographically) and reference_words,
    which holds the counts of those words followed by the total of all others. Words are compared without normalisation.
    """
    word, count = col("word"), col("count")
    word_counts = (
        documents.select(
            named(language_column).alias("language"),
            explode(split_words(text_or_empty(text_column))),
        )
        .filter(isnotnull("language"))
        .groupBy("language", col("col").alias("word"))
        .count()
    )
    # Characters are classified once per distinct word.
    class_sums = [F.sum(col("classes")[index] * count) for index in range(_CLASS_COUNT)]
    totals = (
        word_counts.withColumn("marks", _extract_rare_chars(word))
        .withColumn(
            "classes", _char_class_histogram(lit(1), length(word), col("marks"))
        )
        .groupBy("language")
        .agg(
            array(*class_sums).alias("reference_classes"), F.sum(count).alias("n_words")
        )
    )
    # Spark applies the per-language top-N limit in each task before the shuffle for this window.
    rank = row_number().over(Window.partitionBy("language").orderBy(count.desc(), word))
    top_words = (
        word_counts.withColumn("place", rank)
        .filter(col("place") <= common_words)
        .groupBy("language")
        .agg(
            sort_array(collect_list(struct("place", "word", "count"))).alias("leaders")
        )
    )
    return totals.join(top_words, "language").select(
        "language",
        "reference_classes",
        col("leaders.word").alias("common_words"),
        _append_remainder_bin(col("leaders.count"), col("n_words")).alias(
            "reference_words"
        ),
    )


def apply_divergence_rules(
    documents: DataFrame,
    references: DataFrame | None = None,
    limits: QualityThresholds = QualityThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return one row per document: its id, five counts, base_failed, kept, character_distance and word_distance.

    The counts are n_words; word_chars, their code points; n_symbols, the characters #*$%&|<>; n_dup_lines, the
    non-blank lines that duplicate an earlier line; and n_repeat_words, the words in a repeated trigram. base_failed
    flags too few words or too many repeated words. A document is kept unless it fails that or a distance check.
    `references` comes from `build_language_references`, by default run on these documents. Texts are never shuffled.

    Null and empty texts have no words and fail; long texts are not truncated. If the language or its reference is
    missing, the distances are null and only the base rules apply. Rows are evaluated independently, even with null or
    duplicate ids, and a distance equal to its threshold passes. Other columns are ignored, and empty input gives
    empty output.
    """
    if references is None:
        references = build_language_references(documents, text_column, language_column)
    text, words, n_words, rare_chars = map(col, ("text", "words", "n_words", "marks"))
    rows = documents.select(
        named(id_column), named(language_column), text_or_empty(text_column)
    )
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
    )
    with_counts = (
        Dimension.of(references, ["language"])
        .attach_to(rows.toDF("id", "language", "text"))
        .withColumns({"words": split_words(text), "marks": _extract_rare_chars(text)})
        .withColumns(
            {
                "n_words": size(words).cast("long"),
                "word_chars": length(array_join(words, "")),
            }
        )
        .transform(_with_repeat_word_count)
        .withColumns(
            {
                "n_symbols": _count_chars_in_class(rare_chars, "[#*$%&|<>]"),
                "n_dup_lines": let(
                    non_blank_lines,
                    lambda lines: size(lines) - size(array_distinct(lines)),
                ),
                "classes": _char_class_histogram(
                    n_words, col("word_chars"), rare_chars
                ),
                "word_counts": _append_remainder_bin(
                    _count_occurrences(words, col("common_words")), n_words
                ),
            }
        )
    )
    with_distances = with_counts.withColumns(
        {
            "character_distance": jensen_shannon_distance(
                col("classes"), col("reference_classes")
            ),
            "word_distance": jensen_shannon_distance(
                col("word_counts"), col("reference_words")
            ),
            "share_distance": jensen_shannon_distance(
                *map(_collapse_common_bins, ("word_counts", "reference_words"))
            ),
        }
    )

    def exceeds_limit(
        distance_column: str, limit: float, bins: Column, observations: Column
    ) -> Column:
        expected_divergence = try_divide(bins - 1, observations * (8 * math.log(2)))
        return col(distance_column) > sqrt(
            limit**2 + limits.chance_allowance * expected_divergence
        )

    base_failed = (n_words < limits.min_words) | (
        col("n_repeat_words") * 100 > n_words * limits.max_repeat_percent
    )
    diverges = (_array_sum(col("reference_words")) >= limits.min_reference_words) & (
        exceeds_limit(
            "character_distance",
            limits.character_distance,
            lit(_CLASS_COUNT),
            col("word_chars"),
        )
        | exceeds_limit(
            "word_distance", limits.word_distance, size("reference_words"), n_words
        )
        | exceeds_limit("share_distance", limits.word_distance, lit(2), n_words)
    )
    return with_distances.select(
        col("id").alias(id_column),
        *[
            col(name).cast("long")
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ],
        base_failed.alias("base_failed"),
        (~base_failed & ~coalesce(diverges, lit(False))).alias("kept"),
        "character_distance",
        "word_distance",
    )


def _extract_rare_chars(text: Column) -> Column:
    """Remove whitespace and lowercase or caseless letters, so that later patterns have little text to scan."""
    remaining = regexp_replace(text, f"[ {_LOWERCASE_LATIN_LETTERS}]+", "")
    return regexp_replace(remaining, rf"[{WHITESPACE}\p{{Ll}}\p{{Lo}}\p{{M}}]+", "")


def _count_chars_in_class(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def _char_class_histogram(
    n_words: Column, word_chars: Column, rare_chars: Column
) -> Column:
    counts = array(
        n_words,
        word_chars - length(rare_chars),
        *[_count_chars_in_class(rare_chars, c) for c in _RARE_CLASSES],
    )
    return _append_remainder_bin(counts, n_words + word_chars)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _append_remainder_bin(counts: Column, total: Column) -> Column:
    """Append a bin holding `total` minus the sum of `counts`."""
    return let(
        counts.cast("array<long>"),
        lambda bins: array_append(bins, (total - _array_sum(bins)).cast("long")),
    )


def _collapse_common_bins(histogram_column: str) -> Column:
    """Collapse a word histogram into two bins: common words and all others."""

    def to_two_bins(counts: Column) -> Column:
        remainder = element_at(counts, -1)
        return array(_array_sum(counts) - remainder, remainder)

    return let(col(histogram_column), to_two_bins)


def _count_occurrences(words: Column, vocabulary: Column) -> Column:
    """Count the occurrences of each vocabulary word in `words`."""
    word_ids = array_remove(
        transform(words, lambda word: array_position(vocabulary, word)),
        lit(0).cast("long"),
    )

    def count_by_id(ids: Column) -> Column:
        return transform(
            vocabulary,
            lambda _, i: size(ids) - size(array_remove(ids, (i + 1).cast("long"))),
        )

    return let(word_ids, count_by_id)


def _with_repeat_word_count(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words to rows with words and n_words, without comparing every pair of trigrams.

    Each trigram is packed into one long, with a hash in the high bits and its position in the low bits. Sorting makes
    equal trigrams adjacent, and adjacent trigrams with equal hashes are then compared word by word.
    """
    words, n_words, pos_mask, sorted_keys = map(
        col, ("words", "n_words", "places", "ordered")
    )

    def trigram_key(pos: Column) -> Column:
        return (
            xxhash64(words[pos], words[pos + 1], words[pos + 2]).bitwiseOR(pos_mask)
            - pos
        )

    def has_same_hash(pair: Column) -> Column:
        return pair["ordered"].bitwiseOR(pos_mask) == pair["next"].bitwiseOR(pos_mask)

    def repeat_positions(pair: Column) -> Column:
        first, second = (
            (pos_mask - pair[name].bitwiseAND(pos_mask)).cast("int")
            for name in ("ordered", "next")
        )
        positions = array(
            *[pos + offset for pos in (first, second) for offset in range(3)]
        )
        return when(
            F.slice(words, first + 1, 3) == F.slice(words, second + 1, 3), positions
        ).otherwise(array())

    starts = when(n_words > 3, sequence(lit(0), size(words) - 3)).otherwise(array())
    pairs = F.filter(
        arrays_zip(
            sorted_keys, F.slice(sorted_keys, 2, size(sorted_keys)).alias("next")
        ),
        has_same_hash,
    )
    return (
        rows.withColumn("places", expr("shiftleft(1L, length(bin(n_words))) - 1"))
        .withColumn(
            "ordered",
            sort_array(
                transform(starts, lambda pos: coalesce(trigram_key(pos), lit(0)))
            ),
        )
        .withColumn(
            "n_repeat_words",
            size(array_distinct(flatten(transform(pairs, repeat_positions)))).cast(
                "long"
            ),
        )
    )
