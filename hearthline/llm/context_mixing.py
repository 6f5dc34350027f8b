"""A language model that mixes bit predictors of several context lengths with online logistic regression.

Each predictor conditions on the last few bytes. Spark counts which nibble follows each context across all training
texts, and those counts give the log-odds of every bit. During scoring, a mixer computes a weighted sum of the log-odds.
A gate selects the weight set based on the nibble's position in the byte and on how many predictors have seen their
context. An adaptive probability map (APM) then refines the sum using the outcomes of earlier sums of similar size.
After each block of bytes, the weights and the APM take a gradient step on that block's coding cost, so the model adapts
to the text being scored (Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression", 2005).

Every context has its own counts, in a table that grows with the training data. Tasks keep the most frequent contexts
in memory, and each text fetches the rare ones it needs through a join.

Every text starts from the same weights and a bit is predicted from earlier bytes only, so a score is a true
probability and doesn't depend on how rows are partitioned.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    shiftright,
    struct,
    substring,
    when,
)

from hearthline.llm.columns import Arrays, map_arrow_partitions, iter_text_chunks
from hearthline.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    run_starts,
)
from hearthline.llm.words import Words, lower_ascii

# (context length of 1 to 6 bytes, capacity bits) per predictor. Each entry adds room for 2**bits contexts, of any
# length and about 80 bytes each, to every task's frequent-context lookup. The capacity bits don't affect results.
CONTEXTS = ((1, 13), (2, 16), (3, 17), (5, 18))

_END_OF_TEXT = ord("\n")
_HISTORY_BYTES = 7
_BLOCK_BYTES = 256
_PADDING = np.uint64(2**64 - 1)
# These sizes don't affect results. Large batches deduplicate most n-grams, while small ones fit in the CPU cache.
_BLOCKS_COUNTED_AT_ONCE = 10_000
_PREDICT_BATCH_BLOCKS = 20_000
_SEARCH_BATCH_BLOCKS = 256
_TEXT_BATCH_SIZE = 24
_KEYS_HELD, _KEYS_SENT_AT_ONCE = 1 << 20, 1 << 16
_PSEUDO_COUNT = 0.25
_LOGIT_STEP = np.float32(1 / 10)
_MAX_LOGIT = 20
_MIXER_RATE, _MAP_RATE = np.float32(0.001), 0.002
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Contexts = Sequence[tuple[int, int]]


def to_model_bytes(words: Words) -> Ragged:
    """Build the model input for each text: every word followed by a space, then an end-of-text marker."""
    spaced = words.spaced().joined(words.offsets)
    return Ragged(
        np.insert(spaced.values, spaced.offsets[1:], _END_OF_TEXT),
        spaced.offsets + np.arange(len(spaced) + 1),
    )


@dataclass(frozen=True)
class _Blocks:
    """Fixed-size text blocks with their preceding bytes, ordered by block index, then by descending text length."""

    rows: np.ndarray
    filled: np.ndarray
    texts_per_step: np.ndarray
    text_order: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "_Blocks":
        order = np.argsort(-texts.lengths, kind="stable")
        lengths = texts.lengths[order]
        texts_per_step = np.searchsorted(
            -lengths, -np.arange(0, lengths[0], _BLOCK_BYTES)
        )
        text_idx = concat_ranges(np.zeros_like(texts_per_step), texts_per_step)
        block_offsets = np.repeat(
            np.arange(len(texts_per_step)) * _BLOCK_BYTES, texts_per_step
        )
        stream = np.insert(
            texts.values, np.repeat(texts.offsets[:-1], _HISTORY_BYTES), 0
        )
        stream = sliding_window_view(
            np.pad(stream, (0, _BLOCK_BYTES)), _HISTORY_BYTES + _BLOCK_BYTES
        )
        starts = texts.offsets[order] + order * _HISTORY_BYTES
        return cls(
            stream[starts[text_idx] + block_offsets],
            lengths[text_idx] - block_offsets,
            texts_per_step,
            order,
        )

    def n_grams(self, block_slice: slice, contexts: Contexts) -> np.ndarray:
        """Pack each byte into the high bits of a uint64, above its longest context. Use _PADDING past a text's end."""
        rows = self.rows[block_slice]
        lengths = self.filled[block_slice]
        unused_bits = 8 * (_HISTORY_BYTES - max(length for length, _ in contexts))
        windows = np.ndarray(
            (len(rows), _BLOCK_BYTES), "<u8", rows, strides=rows.strides
        )
        n_grams = windows & (_PADDING << unused_bits)
        partial = np.flatnonzero(lengths < _BLOCK_BYTES)
        n_grams[partial] = np.where(
            np.arange(_BLOCK_BYTES) < lengths[partial, None], n_grams[partial], _PADDING
        )
        return n_grams


def _context_keys(n_grams: np.ndarray, length: int, nibble_idx: int) -> np.ndarray:
    """Return each n-gram's int64 context key for nibble 0 (high) or 1 (low). Nibble 1's context includes nibble 0."""
    keys = n_grams >> 56 - 8 * length
    keys &= (1 << 8 * length) - 1 | 0xF0 * nibble_idx << 8 * length
    keys |= length << 56 | nibble_idx << 8 * length
    return keys.view(np.int64)


def _cell_keys(n_grams: np.ndarray, length: int) -> np.ndarray:
    """Return the n-grams' cell keys, one row per nibble. A cell key is the context key followed by the nibble."""
    target_bytes = (n_grams >> 56).view(np.int64)
    high_keys, low_keys = (
        _context_keys(n_grams, length, nibble_idx) << 4 for nibble_idx in (0, 1)
    )
    return np.stack([high_keys | target_bytes >> 4, low_keys | target_bytes & 15])


def _deduplicate_ngrams(n_grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and each input n-gram's index into them."""
    encoded = pa.array(n_grams.ravel()).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().reshape(
        n_grams.shape
    )


@dataclass(frozen=True)
class Lookup:
    """Hash table keyed by positive int64. The hash is bijective and compared in full, so keys never share an entry."""

    hashes: np.ndarray
    values: np.ndarray
    bucket_starts: np.ndarray
    shift: int

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "Lookup":
        hashes, first_indices = np.unique(
            keys.view(np.uint64) * _HASH_MULTIPLIER, return_index=True
        )
        hashes, shift = np.insert(hashes, 0, 0), 62 - len(hashes).bit_length()
        sorted_values = np.zeros((len(hashes), *values.shape[1:]), values.dtype)
        sorted_values[1:] = values[first_indices]
        starts = lengths_to_offsets(
            np.bincount((hashes >> shift).view(np.int64), minlength=1 << 64 - shift)
        )
        return cls(
            hashes,
            sorted_values,
            starts.clip(max=len(first_indices)).astype(np.int32),
            shift,
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in `values`. Unknown keys map to index 0, which holds zeros."""
        hashes = keys.ravel().view(np.uint64) * _HASH_MULTIPLIER
        slots = self.bucket_starts.take((hashes >> self.shift).view(np.int64)).astype(
            np.intp
        )
        pending = misses = np.flatnonzero(self.hashes.take(slots) != hashes)
        while len(pending):
            probe_slots = slots[pending]
            pending = pending[
                (self.hashes.take(probe_slots) < hashes[pending])
                & (probe_slots < len(self.hashes) - 1)
            ]
            slots[pending] += 1
        slots[misses] *= self.hashes.take(slots[misses]) == hashes[misses]
        return slots.reshape(keys.shape)


@dataclass(frozen=True)
class Predictors:
    """Per-task lookup of log-odds for contexts that meet a count threshold. `complete` means it covers all contexts."""

    frequent: Lookup
    complete: bool

    @classmethod
    def of(cls, frequent_df: DataFrame, total_contexts: int) -> "Predictors":
        """Build from the `fit_predictors` rows that meet a count threshold and the unfiltered row count."""
        keys, log_odds = (
            column.combine_chunks()
            for column in frequent_df.select("context", "log_odds").toArrow()
        )
        values = Ragged.of_bytes(log_odds).values.view(np.uint32).reshape(-1, 16)
        return cls(Lookup.of(keys.to_numpy(), values), len(keys) == total_contexts)


def fit_predictors(texts: DataFrame, contexts: Contexts = CONTEXTS) -> DataFrame:
    """Fit on every row of a single text column and return (context, count, log_odds) for each observed context.

    log_odds holds four signed bytes, one per bit, for each of the 16 possible next nibbles.
    """
    if not all(1 <= length < _HISTORY_BYTES and bits >= 0 for length, bits in contexts):
        raise ValueError("a context has 1 to 6 bytes, and its bits can't be negative")

    def iter_n_gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for (chunk,) in iter_text_chunks(
            batches, _BLOCKS_COUNTED_AT_ONCE * _BLOCK_BYTES
        ):
            blocks = _Blocks.of(to_model_bytes(Words.of(lower_ascii(chunk))))
            for start in range(0, len(blocks.rows), _BLOCKS_COUNTED_AT_ONCE):
                n_grams = blocks.n_grams(
                    slice(start, start + _BLOCKS_COUNTED_AT_ONCE), contexts
                ).ravel()
                n_grams.sort()
                n_grams = n_grams[: n_grams.searchsorted(_PADDING)]
                group_starts = run_starts(n_grams)
                n_grams, counts = n_grams[group_starts], np.diff(
                    group_starts, append=len(n_grams)
                )
                yield n_grams.view(np.int64), counts

    def iter_cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in batches:
            n_grams, counts = (column.to_numpy() for column in batch.columns)
            cells = np.concatenate(
                [
                    _cell_keys(n_grams.view(np.uint64), length)
                    for length in dict(contexts)
                ]
            )
            yield cells.ravel(), np.tile(counts, len(cells))

    def count_n_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        return _aggregate_partial_counts(iter_n_gram_counts(batches))

    def count_nibbles(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        return _aggregate_partial_counts(iter_cell_counts(batches))

    def to_log_odds(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in batches:
            keys, *nibble_counts = (column.to_numpy() for column in batch.columns)
            counts = np.column_stack(nibble_counts)
            log_odds = Ragged(
                _log_odds(counts.ravel()).ravel(), 64 * np.arange(len(keys) + 1)
            )
            yield keys, counts.sum(axis=1), log_odds.to_binaries()

    # Each task has already pre-aggregated its rows, so repartition first to skip a redundant map-side aggregation.
    n_grams = map_arrow_partitions(
        texts, count_n_grams, "n_gram long, count long"
    ).repartition("n_gram")
    cells = map_arrow_partitions(
        n_grams.groupBy("n_gram").sum("count"), count_nibbles, "cell long, count long"
    )
    cells = cells.withColumn("context", shiftright("cell", 4)).repartition("context")
    sums = [
        F.sum(when(col("cell") % 16 == nibble, col("count")).otherwise(0))
        for nibble in range(16)
    ]
    return map_arrow_partitions(
        cells.groupBy("context").agg(*sums),
        to_log_odds,
        "context long, count long, log_odds binary",
    )


def _aggregate_partial_counts(partial_counts: Iterable[Arrays]) -> Iterator[Arrays]:
    """Sum counts by key. The buffer is flushed whenever it fills up, so a key may be emitted more than once."""

    def flush(keys: np.ndarray, counts: np.ndarray) -> Iterator[Arrays]:
        for start in range(0, len(keys), _KEYS_SENT_AT_ONCE):
            yield keys[start : start + _KEYS_SENT_AT_ONCE], counts[
                start : start + _KEYS_SENT_AT_ONCE
            ]

    keys = counts = np.empty(0, np.int64)
    for batch_keys, batch_counts in partial_counts:
        keys, counts = np.append(keys, batch_keys), np.append(counts, batch_counts)
        order = np.argsort(keys, kind="stable")
        group_starts = run_starts(keys := keys[order])
        keys, counts = keys[group_starts], np.add.reduceat(counts[order], group_starts)
        if len(keys) >= _KEYS_HELD:
            yield from flush(keys, counts)
            keys = counts = np.empty(0, np.int64)
    yield from flush(keys, counts)


def _log_odds(counts: np.ndarray) -> np.ndarray:
    """Compute quantized log-odds for each bit of each context's nibbles, conditioned on the preceding bits."""
    logits = np.empty((len(counts), 4), np.int8)
    for bit in range(4):
        logs = np.log(counts.reshape(-1, 2, 8 >> bit).sum(axis=2) + _PSEUDO_COUNT)
        logits[:, bit] = np.repeat(
            np.clip(np.rint((logs - logs[:, ::-1]) / _LOGIT_STEP), -127, 127), 8 >> bit
        )
    return logits


def find_rare_cells(
    texts: Ragged, table: Predictors, contexts: Contexts = CONTEXTS
) -> Ragged:
    """For each row of `to_model_bytes`, return the distinct cells whose context is not in the frequent lookup."""
    if table.complete:
        return Ragged(np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64))
    blocks = _Blocks.of(texts)
    lengths = sorted(dict(contexts))
    pair_batches = []
    block_to_text = blocks.text_order[
        concat_ranges(np.zeros_like(blocks.texts_per_step), blocks.texts_per_step)
    ]
    for start in range(0, len(blocks.rows), _SEARCH_BATCH_BLOCKS):
        n_grams = blocks.n_grams(
            slice(start, start + _SEARCH_BATCH_BLOCKS), contexts
        ).ravel()
        # The low nibble's longest context contains all of the byte's other contexts, so if it is frequent, they are too.
        misses = np.flatnonzero(
            (table.frequent.find(_context_keys(n_grams, lengths[-1], 1)) == 0)
            & (n_grams != _PADDING)
        )
        cells = np.concatenate(
            [_cell_keys(n_grams[misses], length) for length in lengths]
        )
        text_idx = np.broadcast_to(
            block_to_text[start + misses // _BLOCK_BYTES], cells.shape
        )
        pair_batches.append(
            np.stack([cells, text_idx])[:, table.frequent.find(cells >> 4) == 0]
        )
    pairs = np.hstack(pair_batches)
    cells, text_idx = pairs[:, np.lexsort(pairs)]
    group_starts = run_starts(cells, text_idx)
    return Ragged(
        cells[group_starts],
        text_idx[group_starts].searchsorted(np.arange(len(texts) + 1)),
    )


def fetch_cells(rare_cells_df: DataFrame, predictors_df: DataFrame) -> DataFrame:
    """Join (row, cells) from `find_rare_cells` to the output of `fit_predictors`.

    Returns (row, fetched), dropping cells whose context was not seen in training.
    """
    cell = col("cell")
    log_odds = substring("log_odds", (cell % 16 * 4 + 1).cast("int"), lit(4))
    return (
        rare_cells_df.select("row", explode("cells").alias("cell"))
        .join(predictors_df, shiftright(cell, 4) == col("context"))
        .select("row", struct(cell, log_odds.alias("log_odds")).alias("answer"))
        .repartition("row")
        .groupBy("row")
        .agg(collect_list("answer").alias("fetched"))
    )


def build_fetched_lookup(fetched: pa.Array) -> Lookup:
    """Build a lookup of log-odds by cell from the `fetch_cells` output for a batch of texts."""
    cells, log_odds = fetched.flatten().flatten()
    return Lookup.of(cells.to_numpy(), Ragged.of_bytes(log_odds).values.view(np.uint32))


def compute_coding_costs(
    texts: Ragged,
    table: Predictors,
    contexts: Contexts = CONTEXTS,
    rare_lookup: Lookup | None = None,
) -> np.ndarray:
    """Return the coding cost in bits of each row of `to_model_bytes`. Texts are scored in lockstep, block by block."""
    if rare_lookup is None and not table.complete:
        raise ValueError(
            "the table holds only the frequent contexts, so the texts' rare cells are needed too"
        )
    blocks = _Blocks.of(texts)
    mixers = _MixerState(len(texts), len(contexts))
    costs = np.zeros(len(texts))
    step_offsets = lengths_to_offsets(blocks.texts_per_step)
    for steps in chunk_slices(blocks.texts_per_step, _PREDICT_BATCH_BLOCKS):
        batch = slice(step_offsets[steps.start], step_offsets[steps.stop])
        n_grams, n_gram_indices = _deduplicate_ngrams(blocks.n_grams(batch, contexts))
        inputs, gates = _predict_log_odds(
            n_grams, table.frequent, rare_lookup, contexts
        )
        nibble_offsets = np.array([[0], [len(n_grams)]])
        for start, n_active in zip(
            (step_offsets[steps] - batch.start).tolist(),
            blocks.texts_per_step[steps].tolist(),
        ):
            for text_start in range(0, n_active, _TEXT_BATCH_SIZE):
                text_slice = slice(
                    text_start, min(text_start + _TEXT_BATCH_SIZE, n_active)
                )
                idx = (
                    n_gram_indices[
                        start + text_slice.start : start + text_slice.stop, None
                    ]
                    + nibble_offsets
                )
                costs[text_slice] += mixers.code_and_learn(
                    text_slice, inputs.take(idx, axis=0), gates.take(idx)
                )
    # Padding in a text's last block has no prediction and costs exactly 8 bits per byte, so subtract it.
    return costs[np.argsort(blocks.text_order)] - 8 * (-texts.lengths % _BLOCK_BYTES)


def _predict_log_odds(
    n_grams: np.ndarray,
    frequent_lookup: Lookup,
    rare_lookup: Lookup | None,
    contexts: Contexts,
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-odds per predictor and bit, and the gate, for all high nibbles followed by all low nibbles.

    Padding has zero log-odds, so it doesn't update any weights. It uses the last gate, which is the cheapest to mix.
    """
    gates = np.zeros(2 * len(n_grams), np.uint8)
    inputs = np.empty((len(gates), len(contexts)), np.uint32)
    for predictor, (length, _) in enumerate(contexts):
        cells = _cell_keys(n_grams, length).ravel()
        slots = frequent_lookup.find(cells >> 4)
        inputs[:, predictor] = frequent_lookup.values.take(slots << 4 | cells & 15)
        if rare_lookup is not None:
            misses = np.flatnonzero(slots == 0)
            slots[misses] = rare_lookup.find(cells[misses])
            inputs[misses, predictor] = rare_lookup.values.take(slots[misses])
        if predictor:
            gates += slots > 0
    is_padding = np.tile(n_grams == _PADDING, 2)
    inputs[is_padding], gates[is_padding] = 0, len(contexts) - 1
    return inputs.view(np.int8), gates


class _MixerState:
    """Per-text mixer weights and APMs. All log-odds refer to the observed bit.

    In the common case every predictor has seen its context, which selects the last gate. Each block is therefore mixed
    in one matrix product with that gate's weights, and the few nibbles with another gate are recomputed with their own.
    """

    def __init__(self, texts: int, n_predictors: int):
        # Shape: (text, nibble, gate, predictor * bit). Each gate starts as an average of the predictors it counts.
        averages = (
            np.tri(n_predictors, dtype=np.float32)
            / np.arange(1, n_predictors + 1, dtype=np.float32)[:, None]
        )
        self._weights = np.tile(np.repeat(averages, 4, axis=1), (texts, 2, 1, 1))
        # Additive APM corrections, indexed by text and by the integer part of the mixed log-odds.
        self._maps = np.zeros((texts, 2 * _MAX_LOGIT + 1), np.float32)
        self._sum_by_bit = (
            np.tile(np.eye(4, dtype=np.float32), (n_predictors, 1)) * _LOGIT_STEP
        )
        self._places = np.arange(4 * n_predictors)
        self._bits = self._places % 4

    def code_and_learn(
        self, texts: slice, inputs: np.ndarray, gates: np.ndarray
    ) -> np.ndarray:
        """Return the cost in bits of one block per text, taking a gradient step on the weights and APMs afterwards."""
        weights = self._weights[texts]
        inputs = inputs.astype(np.float32)
        n_texts, _, n_gates, width = weights.shape
        rare_idx = np.flatnonzero(gates < n_gates - 1)
        weight_idx = rare_idx // _BLOCK_BYTES * n_gates + gates.take(rare_idx)
        rare_inputs = inputs.reshape(-1, width)[rare_idx]
        logits = inputs @ (weights[:, :, -1, :, None] * self._sum_by_bit)
        logits.reshape(-1, 4)[rare_idx] = (
            rare_inputs * weights.reshape(-1, width)[weight_idx] @ self._sum_by_bit
        )

        costs, errors = _refine_and_code(logits.reshape(n_texts, -1), self._maps[texts])
        errors = errors.reshape(-1, 4)
        rare_updates = (
            rare_inputs * errors[rare_idx][:, self._bits] * (_MIXER_RATE * _LOGIT_STEP)
        )
        np.add.at(
            weights.ravel(),
            (weight_idx[:, None] * width + self._places).ravel(),
            rare_updates.ravel(),
        )
        errors[rare_idx] = 0
        gradients = errors.reshape(logits.shape).swapaxes(2, 3) @ inputs
        weights[:, :, -1] += gradients[:, :, self._bits, self._places] * (
            _MIXER_RATE * _LOGIT_STEP
        )
        return costs


def _refine_and_code(
    logits: np.ndarray, apms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine the mixed log-odds and return per-text costs in bits and per-bit errors. Updates the APMs in place."""
    bins = logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits).astype(np.intp)
    bins += np.arange(_MAX_LOGIT, apms.size, apms.shape[1])[:, None]
    odds_against = (-apms).take(bins)
    odds_against -= logits
    inverse_probability = np.exp(odds_against, out=odds_against) + 1
    errors = np.divide(odds_against, inverse_probability, out=odds_against)
    # Keep the corrections antisymmetric so that the probabilities of a bit's two values sum to 1.
    error_sums = np.bincount(bins.ravel(), errors.ravel(), apms.size).reshape(
        apms.shape
    )
    apms += _MAP_RATE * (error_sums - error_sums[:, ::-1])
    return np.log2(inverse_probability, out=inverse_probability).sum(axis=1), errors
