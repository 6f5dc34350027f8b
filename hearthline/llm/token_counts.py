"""Exact token counts for every prefix of a text, computed by dynamic programming.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is compatible, meaning it is
unchanged when re-encoded on its own. So among the tokens ending at a given byte, exactly one is compatible with the
last token of the preceding prefix, and count[i] = count[i - length of that token] + 1. The text is never encoded:
totals, the longest prefix within a budget and the token count after truncation are all read from the stored counts.
"""

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    lit,
    size,
    transform,
    when,
)

from hearthline.llm.columns import (
    Arrays,
    apply_text_udf,
    text_or_empty,
    with_struct_fields,
)
from hearthline.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from hearthline.llm.vocabulary import FIRST_COMBINING_MARK, Vocabulary
from hearthline.llm.words import Words, is_word_byte

# Larger chunks have more shared word prefixes, each of which is computed only once.
_CHUNK_BYTES = 4 << 20
_MAX_CACHE_ENTRIES = 400_000


class _BoundedCache(dict):
    """Memoization cache that is cleared when it reaches its size limit."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: object) -> object:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = result = self._function(key)
        return result


class PrefixCounter:
    """Token counter matching the tokenizers library, for tokenizers that drop whitespace and mark word endings."""

    def __init__(self, path: str):
        self._vocabulary = vocabulary = Vocabulary.read(path)
        if not vocabulary.ends_word.any() or vocabulary.pieces("a \n b") != ["a", "b"]:
            raise ValueError(
                "prefix counts need a tokenizer that drops white space and marks the ends of words"
            )
        self._size = len(vocabulary.tokens)
        self._rank, self._made_by = {}, [(-1, -1, -1)] * self._size
        for rank, (left, right, merged) in enumerate(vocabulary.merges.tolist()):
            self._rank[left * self._size + right], self._made_by[merged] = rank, (
                rank,
                left,
                right,
            )
        self._inner, self._final = {}, {}
        for token_id, token in enumerate(vocabulary.tokens):
            if token_id not in vocabulary.specials.values():
                (self._final if vocabulary.ends_word[token_id] else self._inner)[
                    token
                ] = token_id
        self._beginnings = {
            token[:end] for token in vocabulary.tokens for end in range(len(token) + 1)
        }
        self._steps, self._fits = _BoundedCache(self._step), _BoundedCache(
            self._stay_apart
        )
        char_map = {
            char: vocabulary.normalize(char)
            for char in map(chr, range(ord(FIRST_COMBINING_MARK)))
        }
        char_map = {
            ord(char): form
            for char, form in char_map.items()
            if len(form) == 1 and vocabulary.pieces(form)
        }
        self._simple_forms = "".join(
            char_map.get(code_point, " ")
            for code_point in range(ord(FIRST_COMBINING_MARK))
        )
        self._simple_word = (
            "^[" + "".join(rf"\x{{{code_point:x}}}" for code_point in char_map) + "]+$"
        )

    def prefix_counts(self, texts: Ragged) -> Ragged:
        """Return the token count of the prefix ending at each code point (inclusive) of each text.

        A prefix that ends between a character and its combining marks is counted as if it included the marks.
        """
        words, word_ids = Words.of(texts).spellings().distinct_texts()
        is_char_start = texts.values & 0xC0 != 0x80
        offsets = texts.offsets - np.searchsorted(
            np.flatnonzero(~is_char_start), texts.offsets
        )
        cumulative = np.zeros(offsets[-1] + 1, np.int32)
        cumulative[1:][is_word_byte(texts.values[is_char_start])] = (
            self._word_gains(words).take(word_ids).values
        )
        np.cumsum(cumulative, out=cumulative)
        return Ragged(
            cumulative[1:] - np.repeat(cumulative[offsets[:-1]], np.diff(offsets)),
            offsets,
        )

    def _word_gains(self, words: pa.Array) -> Ragged:
        """Return the token count delta for each code point of each word.

        Words whose characters normalize one-to-one are pre-tokenized in bulk; the rest need character alignment.
        """
        vocabulary = self._vocabulary
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        is_simple = vocabulary.ordinary(words, self._simple_word)
        pieces = vocabulary.piece_pattern.findall(
            " ".join(words.filter(is_simple).tolist()).translate(self._simple_forms)
        )
        positions, special_spans = [], []
        for word, start in zip(
            words.filter(~is_simple).tolist(),
            offsets[:-1][~is_simple].tolist(),
            strict=True,
        ):
            parts = [*vocabulary.special_pattern.split(word), ""]
            for plain, special in zip(parts[::2], parts[1::2], strict=True):
                # A special token counts as plain text until its last character.
                for piece, source_offsets in self._aligned_pieces(plain + special[:-1]):
                    pieces.append(piece)
                    positions += [start + offset for offset in source_offsets]
                start += len(plain) + len(special)
                special_spans += [(start - len(special), start - 1)] if special else []

        deltas = np.zeros(offsets[-1], np.int32)
        positions = np.append(
            concat_ranges(offsets[:-1][is_simple], lengths[is_simple]),
            np.array(positions, np.int64),
        )
        np.add.at(
            deltas, positions, self._piece_gains(pa.array(pieces, pa.string())).values
        )
        for first, last in special_spans:
            deltas[last] = 1 - deltas[first:last].sum()
        return Ragged(deltas, offsets)

    def _aligned_pieces(self, text: str) -> Iterator[tuple[str, list[int]]]:
        """Normalize and pre-tokenize `text`, yielding each piece with its characters' offsets in the original text."""
        normalize = self._vocabulary.normalize
        normalized = normalize(text)
        source_offsets = []
        segment_start = 0
        for position in range(1, len(text)):
            if not unicodedata.combining(text[position]):
                segment = normalize(text[segment_start:position])
                if normalized.startswith(segment, len(source_offsets)):
                    source_offsets += [segment_start] * len(segment)
                    segment_start = position
                elif segment == " ":
                    segment_start = position
        source_offsets += [segment_start] * (len(normalized) - len(source_offsets))
        end = 0
        for piece in self._vocabulary.pieces(normalized):
            end = normalized.index(piece, end) + len(piece)
            yield piece, source_offsets[end - len(piece) : end]

    def _piece_gains(self, pieces: pa.Array) -> Ragged:
        """Like `_word_gains`, for pieces. Each sorted piece reuses the prefix counts shared with its predecessor."""
        encoded = pieces.dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        sorted_pieces = encoded.dictionary.take(order)
        piece_bytes = Ragged.of_bytes(sorted_pieces)
        data = piece_bytes.values
        row_ids = piece_bytes.owners
        positions = np.arange(len(piece_bytes.values))
        starts = piece_bytes.offsets[row_ids]
        prev_positions = positions - np.append(0, piece_bytes.lengths)[row_ids]
        mismatch_counts = lengths_to_offsets(
            (prev_positions >= starts) | (data != data[prev_positions])
        )
        is_new = mismatch_counts[1:] > mismatch_counts[starts]
        source = np.where(is_new, positions, prev_positions)
        while not np.array_equal(next_source := source[source], source):
            source = next_source

        counts = np.zeros(len(data), np.int32)
        counts[is_new] = self._count_prefixes(
            (positions - starts + 1)[is_new].tolist(), data[is_new].tolist()
        )
        counts = counts[source[np.roll(data, -1) & 0xC0 != 0x80]]
        offsets = lengths_to_offsets(pc.utf8_length(sorted_pieces).to_numpy())
        # An incomplete contraction, such as 'r in 're, splits into two single-token pieces.
        counts[
            offsets[
                pc.indices_nonzero(
                    pc.match_substring_regex(sorted_pieces, "^'[a-z]{2}$")
                ).to_numpy()
            ]
            + 1
        ] = 2
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return Ragged(deltas, offsets).take(
            np.argsort(order)[encoded.indices.to_numpy()]
        )

    def _count_prefixes(self, ends: list[int], last_bytes: list[int]) -> list[int]:
        """Count tokens by dynamic programming. Prefixes are given by length and last byte, in depth-first order.

        `last_tokens` and `inner_counts` hold the last token and the token count of each current prefix when it is
        treated as the start of a longer word.
        """
        transitions = self._steps
        compatible = self._fits
        vocab_size = self._size
        depth = max(ends, default=0) + 1
        suffixes = [b""] * depth
        last_tokens = [-vocab_size] * depth
        inner_counts = [0] * depth
        counts = []
        for end, byte in zip(ends, last_bytes, strict=True):
            suffixes[end], inner_tokens, final_tokens = transitions[
                suffixes[end - 1], byte
            ]
            for length, token in final_tokens:
                if compatible[last_tokens[end - length] + token]:
                    break
            counts.append(inner_counts[end - length] + 1)
            for length, token in inner_tokens:
                if compatible[last_tokens[end - length] + token]:
                    break
            last_tokens[end], inner_counts[end] = (
                token * vocab_size,
                inner_counts[end - length] + 1,
            )
        return counts

    def _step(self, suffix_and_byte: tuple[bytes, int]) -> tuple[bytes, tuple, tuple]:
        """Consume a byte; return the longest suffix that is a token prefix and the inner and final tokens ending there.

        Tokens are (length, id) pairs, sorted longest first because the longest is most often the compatible one.
        """
        text = suffix_and_byte[0] + bytes(suffix_and_byte[1:])
        suffixes = [
            text[start:]
            for start in range(len(text))
            if text[start:] in self._beginnings
        ]
        inner_tokens, final_tokens = (
            tuple(
                (len(suffix), token_ids[suffix])
                for suffix in suffixes
                if suffix in token_ids
            )
            for token_ids in (self._inner, self._final)
        )
        return suffixes[0], inner_tokens, final_tokens

    def _stay_apart(self, pair_key: int) -> bool:
        """Return True if no merge crosses the boundary between two adjacent tokens at any stage of encoding."""
        left, right = divmod(pair_key, self._size)
        rank_limit = len(self._rank)
        while left >= 0 and right >= 0:
            if self._rank.get(left * self._size + right, rank_limit) < rank_limit:
                return False
            if self._made_by[left][0] > self._made_by[right][0]:
                rank_limit, _, left = self._made_by[left]
            else:
                # On equal ranks, the leftmost merge is applied first.
                rank_limit = self._made_by[right][0] + 1
                right = self._made_by[right][1]
        return True


def count_tokens(
    documents: DataFrame,
    counter: PrefixCounter,
    limit: int = 2048,
    text_column: str = "text",
    keep_prefix_counts: bool = False,
) -> DataFrame:
    """Add n_bytes, n_tokens and over_limit, plus fit_chars and fit_tokens for the longest prefix within `limit` tokens.

    `keep_prefix_counts` also adds the full prefix_counts array, used by `tokens_in_prefix` and `longest_prefix_within`.

    Requires no shuffle. Null and empty texts count as 0, and long texts are not truncated. A special token string
    counts as one token. Rows are processed independently, so duplicate rows produce duplicate results and empty input
    produces empty output. Output columns overwrite existing columns of the same name; all others pass through,
    including nulls.
    """

    def prefix_token_counts(texts: Ragged) -> Arrays:
        table = counter.prefix_counts(texts)
        starts = table.offsets[:-1]
        counts = np.append(np.int32(0), table.values)
        valid_ends = np.append(0, np.flatnonzero(counts <= limit))
        fit_chars = np.maximum(
            valid_ends[np.searchsorted(valid_ends, table.offsets[1:], "right") - 1]
            - starts,
            0,
        )
        n_tokens, fit_tokens = (
            np.where(chars > 0, counts[starts + chars], 0)
            for chars in (table.lengths, fit_chars)
        )
        outputs = [texts.lengths, n_tokens, n_tokens > limit, fit_chars, fit_tokens]
        return [*outputs, table.to_lists()] if keep_prefix_counts else outputs

    schema = "n_bytes long, n_tokens long, over_limit boolean, fit_chars long, fit_tokens long"
    schema += ", prefix_counts array<int>" if keep_prefix_counts else ""
    text = text_or_empty(text_column)
    return with_struct_fields(
        documents,
        apply_text_udf(prefix_token_counts, schema, text, portion_bytes=_CHUNK_BYTES),
    )


def tokens_in_prefix(prefix_counts: Column, n_chars: Column) -> Column:
    """Return the token count of a text truncated to `n_chars` code points."""
    return coalesce(
        get(prefix_counts, (least(n_chars, size(prefix_counts)) - 1).cast("int")),
        lit(0),
    )


def longest_prefix_within(prefix_counts: Column, max_tokens: Column) -> Column:
    """Return the length in code points of the longest prefix with at most `max_tokens` tokens.

    Prefix counts are not monotonic: completing a word can lower the count.
    """
    valid_lengths = transform(
        prefix_counts, lambda count, index: when(count <= max_tokens, index + 1)
    )
    return coalesce(array_max(valid_lengths), lit(0))
