"""Byte-pair encoding (BPE) and decoding with vectorized merge passes.

The symbols of all distinct pre-tokenized pieces in a chunk of texts are stored in one flat array. Each pass finds the
lowest-ranked pair of every piece and merges it across all pieces at once. Ranks are looked up by binary search over the
sorted pair keys, and only for pairs that a merge has changed. Fully merged pieces are removed from the array.

A piece needs one pass per merge rank it uses, so it is first split between bytes that are never adjacent in any token.
No merge can cross these boundaries, and a long run of letters then costs about as much as short words do.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from hearthline.llm.columns import (
    Arrays,
    named,
    apply_text_udf,
    text_or_empty,
    with_struct_fields,
)
from hearthline.llm.ragged import Ragged, lengths_to_offsets, chunk_slices, run_starts
from hearthline.llm.vocabulary import Vocabulary
from hearthline.llm.words import SPACE
from hearthline.workers import enable_pickle_by_value

# Larger chunks contain more repeated words, and each distinct word is encoded only once per chunk.
_CHUNK_BYTES = 6 << 20
_SYMBOL_BATCH_SIZE = 1 << 17
# The possible UTF-8 lead bytes of a Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


class BytePairCodec:
    """BPE codec that matches the tokenizers library without added special tokens, truncation or padding."""

    def __init__(self, path: str):
        """Load a tokenizer from the JSON file at `path`. It must be lossless: no normalizer or end-of-word suffix."""
        self._vocabulary = vocabulary = Vocabulary.read(path)
        if (
            vocabulary.normalizer
            or vocabulary.ends_word.any()
            or vocabulary.pieces("a b") != ["a", " b"]
        ):
            raise ValueError(
                "this tokenizer changes its texts, so they can't be decoded"
            )
        self._tokens = Ragged.of_bytes(pa.array([*vocabulary.tokens, b""]))
        self._special_ids = np.array(list(vocabulary.specials.values()), np.int32)
        byte_to_id = {
            token: token_id
            for token_id, token in enumerate(vocabulary.tokens)
            if len(token) == 1
        }
        self._byte_ids = np.array(
            [byte_to_id[bytes([byte])] for byte in range(256)], np.int32
        )

        keys = self._pair_keys(vocabulary.merges[:, 0], vocabulary.merges[:, 1])
        self._no_merge = len(keys)
        self._sorted_keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._key_ranks = np.append(np.argsort(keys), self._no_merge).astype(np.int32)

        within_token = np.flatnonzero(np.diff(self._tokens.owners) == 0)
        self._never_joined = np.ones((256, 256), bool)
        self._never_joined[
            self._tokens.values[within_token], self._tokens.values[within_token + 1]
        ] = False

        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(special.encode()[0] for special in vocabulary.specials),
            ]
        ] = False

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        word_tokens, word_indices, word_offsets = self._encode_words(texts)
        return word_tokens.take(word_indices).joined(word_offsets)

    def count(self, texts: Ragged) -> np.ndarray:
        word_tokens, word_indices, word_offsets = self._encode_words(texts)
        return Ragged(word_tokens.lengths[word_indices], word_offsets).reduce(
            np.add, np.int64
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of ids to text. Unknown ids are skipped, and invalid UTF-8 becomes replacement characters."""
        unknown_id, texts = len(self._tokens) - 1, []
        for row_slice in chunk_slices(ids.lengths, _SYMBOL_BATCH_SIZE):
            offsets = ids.offsets[row_slice.start : row_slice.stop + 1]
            batch_ids = ids.values[offsets[0] : offsets[-1]]
            token_bytes = self._tokens.take(
                np.where(
                    (batch_ids >= 0) & (batch_ids < unknown_id), batch_ids, unknown_id
                )
            )
            text_bytes = token_bytes.joined(offsets - offsets[0]).to_binaries()
            texts += [text.decode(errors="replace") for text in text_bytes.to_pylist()]
        return pa.array(texts, pa.string())

    def _encode_words(self, texts: Ragged) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Return the token ids of each distinct word, every word's index into those, and each text's word offset.

        Texts are split at spaces that precede a non-whitespace character, since a piece always begins there.
        """
        data = texts.values
        spaces = np.flatnonzero(data[:-1] == SPACE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[self._opens_word[data[spaces + 1]]]] = is_boundary[
            texts.offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        distinct_words, word_indices = Ragged(data, boundaries).distinct_texts()

        # Ordinary words pre-tokenize the same way in any order, so concatenate them and split once.
        is_ordinary = self._vocabulary.ordinary(
            distinct_words, r"^ [!-~\x{A1}-\x{2FF}]"
        )
        order = np.argsort(~is_ordinary, kind="stable")
        words = distinct_words.take(order)
        n_ordinary = is_ordinary.sum()
        pieces = self._vocabulary.piece_pattern.findall(
            Ragged.of_bytes(words[:n_ordinary]).values.tobytes().decode()
        )
        pieces = pa.array(
            pieces
            + list(chain.from_iterable(map(self._split, words[n_ordinary:].tolist()))),
            pa.string(),
        )
        piece_offsets = np.searchsorted(
            Ragged.of_bytes(pieces).offsets, Ragged.of_bytes(words).offsets
        )

        encoded = pieces.dictionary_encode()
        word_tokens = (
            self._encode_pieces(encoded.dictionary)
            .take(encoded.indices.to_numpy())
            .joined(piece_offsets)
        )
        return (
            word_tokens,
            np.argsort(order)[word_indices],
            np.searchsorted(boundaries, texts.offsets),
        )

    def _split(self, word: str) -> Iterator[str]:
        vocabulary = self._vocabulary
        for part in vocabulary.special_pattern.split(word):
            yield from (
                [part] if part in vocabulary.specials else vocabulary.pieces(part)
            )

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        piece_bytes = Ragged.of_bytes(pieces)
        data = piece_bytes.values
        is_boundary = np.zeros(len(piece_bytes.values) + 1, bool)
        is_boundary[1:-1] = self._never_joined[data[:-1], data[1:]]
        is_boundary[piece_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        tokens = np.empty(len(data), np.int32)
        lengths = np.diff(boundaries)
        for segment_slice in chunk_slices(lengths, _SYMBOL_BATCH_SIZE):
            byte_slice = slice(
                boundaries[segment_slice.start], boundaries[segment_slice.stop]
            )
            tokens[byte_slice] = self._merge(
                self._byte_ids[data[byte_slice]], lengths[segment_slice]
            )
        special_idx = (
            pc.index_in(pieces, pa.array(self._vocabulary.specials, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        tokens[np.repeat(special_idx >= 0, piece_bytes.lengths)] = -1
        tokens[piece_bytes.offsets[:-1][special_idx >= 0]] = self._special_ids[
            special_idx[special_idx >= 0]
        ]
        starts = np.flatnonzero(tokens >= 0)
        return Ragged(tokens[starts], np.searchsorted(starts, piece_bytes.offsets))

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Fully merge pieces of the given lengths. Return each token id at its first byte's position, -1 elsewhere."""
        tokens = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        # Merge rank of each symbol paired with the next one.
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._no_merge
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks < self._no_merge
            finished = np.flatnonzero(~is_active)
            tokens[positions[finished]] = symbols[finished]

            merge_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            symbols[merge_starts] = self._vocabulary.merges[ranks[merge_starts], 2]
            ranks[merge_starts] = ranks[merge_starts - 1] = -1
            is_active[merge_starts + 1] = False
            lengths = np.add.reduceat(is_active, offsets[:-1])[
                min_ranks < self._no_merge
            ]
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            positions = positions[remaining]
            ranks = ranks[remaining]
            changed = np.flatnonzero(ranks[:-1] < 0)
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        return tokens

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self._tokens) + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(self._pair_keys(left, right)).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        positions = np.searchsorted(self._sorted_keys, keys)
        return np.where(
            self._sorted_keys[positions] == keys,
            self._key_ranks[positions],
            self._no_merge,
        )[pairs.indices]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, leftmost first, in each run of consecutive start positions (as in 'aaaa')."""
    starts = run_starts(positions - np.arange(len(positions)))
    first_of_run = np.repeat(positions[starts], np.diff(starts, append=len(positions)))
    return positions[(positions - first_of_run) & 1 == 0]


def encode(df: DataFrame, codec: BytePairCodec, text_column: str = "text") -> DataFrame:
    """Add token_ids and n_tokens columns. A special token's string within a text is encoded as that token.

    Requires no shuffle. Null and empty texts have no tokens, and long texts are not truncated. Rank ties go to the
    leftmost pair. Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    The new columns replace any with the same names; all other columns pass through, including nulls.
    """

    def byte_pair_encode(texts: Ragged) -> Arrays:
        ids = codec.encode(texts)
        return ids.to_lists(), ids.lengths

    schema = "token_ids array<int>, n_tokens long"
    text = text_or_empty(text_column)
    return with_struct_fields(
        df, apply_text_udf(byte_pair_encode, schema, text, portion_bytes=_CHUNK_BYTES)
    )


def encoded_lengths(
    df: DataFrame, codec: BytePairCodec, text_column: str = "text"
) -> DataFrame:
    """Like `encode`, but add only n_tokens, so the token ids never leave the Python worker."""

    def byte_pair_count(texts: Ragged) -> Arrays:
        return [codec.count(texts)]

    text = text_or_empty(text_column)
    return with_struct_fields(
        df,
        apply_text_udf(
            byte_pair_count, "n_tokens long", text, portion_bytes=_CHUNK_BYTES
        ),
    )


def decode(
    df: DataFrame, codec: BytePairCodec, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace decoded_text. A null array decodes to an empty string, and null or unknown ids are skipped."""

    def byte_pair_decode(ids: pa.Array) -> pa.Array:
        return codec.decode(Ragged.of_lists(ids, -1))

    enable_pickle_by_value()
    return df.withColumn(
        "decoded_text", arrow_udf(byte_pair_decode, "string")(named(ids_column))
    )


def round_trip(
    df: DataFrame, codec: BytePairCodec, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in one step, adding n_tokens, packed_ids (little-endian uint32) and decoded_text."""

    def byte_pair_round_trip(texts: Ragged) -> Arrays:
        ids = codec.encode(texts)
        return (
            ids.lengths,
            Ragged(ids.values.astype("<u4"), ids.offsets).to_binaries(),
            codec.decode(ids),
        )

    schema = "n_tokens long, packed_ids binary, decoded_text string"
    text = text_or_empty(text_column)
    return with_struct_fields(
        df,
        apply_text_udf(byte_pair_round_trip, schema, text, portion_bytes=_CHUNK_BYTES),
    )
