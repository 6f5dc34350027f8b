"""Word splitting and hashing. Words are delimited by the six ASCII whitespace characters."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, regexp_replace, split

from hearthline.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

WHITESPACE = r"\x20\x09-\x0D"
SPACE = ord(" ")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def split_words(text: Column) -> Column:
    """Split text into an array of words, empty for null input. Splitting on a single character is fastest."""
    return array_remove(
        split(regexp_replace(coalesce(text, lit("")), r"[\x09-\x0D]", " "), " "), ""
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != SPACE) & (data - np.uint8(9) > 4)


def lower_ascii(texts: Ragged) -> Ragged:
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return Ragged(texts.values + is_upper * np.uint8(32), texts.offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Word j is `texts.values[starts[j]:ends[j]]`, and text i contains words `offsets[i]` up to `offsets[i + 1]`."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Words":
        in_word = is_word_byte(texts.values)
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spellings(self) -> Ragged:
        """Return one row of bytes per word."""
        return Ragged(
            self.texts.values[is_word_byte(self.texts.values)],
            lengths_to_offsets(self.ends - self.starts),
        )

    def spaced(self) -> Ragged:
        """Return one row of bytes per word, with a trailing space."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        data = np.full(offsets[-1], SPACE, np.uint8)
        data[in_word] = self.texts.values[is_word_byte(self.texts.values)]
        return Ragged(data, offsets)

    def hashes(self) -> Ragged:
        """Return one row of 64-bit word hashes per text. Each word is hashed in full, in eight-byte chunks."""
        padded = np.concatenate([self.texts.values, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.texts.values), "<u8", padded, strides=1)
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return splitmix64(
                chunks + remaining_bytes.view(np.uint64) * _HASH_MULTIPLIER
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_chunks)
        byte_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        np.add.at(
            hashes,
            word_ids,
            hash_chunks(
                self.starts[word_ids] + byte_offsets, lengths[word_ids] - byte_offsets
            ),
        )
        return Ragged(hashes, self.offsets)


def window_hashes(word_hashes: Ragged, window_words: int) -> tuple[Ragged, np.ndarray]:
    """Return the hash and start position of every sliding window of `window_words` words within each row."""
    counts = np.maximum(word_hashes.lengths - window_words + 1, 0)
    rolling_hashes = np.zeros(
        max(len(word_hashes.values) - window_words + 1, 0), np.uint64
    )
    for shift in range(window_words):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += word_hashes.values[shift : shift + len(rolling_hashes)]
    positions = concat_ranges(word_hashes.offsets[:-1], counts)
    return (
        Ragged(splitmix64(rolling_hashes[positions]), lengths_to_offsets(counts)),
        positions,
    )
