"""A quality classifier: a factorisation machine over hashed words, structural statistics and metadata."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    floor,
    lit,
    log2,
    octet_length,
    xxhash64,
)

from hearthline.llm.columns import (
    Arrays,
    named,
    apply_text_udf,
    text_or_empty,
    with_struct_fields,
)
from hearthline.llm.factorization import FactorizationMachine, SparseRows
from hearthline.llm.ragged import Ragged, lengths_to_offsets, run_starts
from hearthline.llm.words import Words, lower_ascii, window_hashes
from hearthline.sources.scratch import materialize_columnar

_BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
_IN_CLASS = np.array(
    [[byte in members for members in _BYTE_CLASSES] for byte in range(256)], float
)
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_NUM_STATISTICS = len(_BYTE_CLASSES) + 7
_METADATA_FEATURES = 256
# Word and metadata features are high-dimensional and sparse, so they get stronger regularisation than the statistics.
_SPARSE_PENALTY, _STATISTIC_PENALTY = 1e-3, 1e-5


@dataclass(frozen=True)
class FeatureExtractor:
    """Converts rows to features. `metadata` lists categorical columns; a text size bucket is always added to them."""

    text_column: str = "text"
    metadata: Sequence[str] = ()
    word_features: int = 2048

    def inputs(self) -> tuple[Column, Column]:
        text = text_or_empty(self.text_column)
        categoricals = [
            floor(log2(octet_length(text) + 1) / 2),
            *map(named, self.metadata),
        ]
        return text, array(
            *[xxhash64(lit(index), column) for index, column in enumerate(categoricals)]
        )

    def penalties(self) -> np.ndarray:
        return np.repeat(
            [_STATISTIC_PENALTY, _SPARSE_PENALTY],
            [_NUM_STATISTICS, _METADATA_FEATURES + self.word_features],
        )

    def of(self, texts: Ragged, metadata: pa.Array) -> SparseRows:
        """Build sparse feature vectors: statistics, then metadata, then square roots of hashed term frequencies."""
        words = Words.of(lower_ascii(texts))
        hashes = words.hashes()
        categories = Ragged.of_lists(metadata, 0)
        rows = np.arange(len(texts))
        flat_indices = np.sort(
            hashes.owners * self.word_features
            + (hashes.values % self.word_features).view(np.int64)
        )
        starts = run_starts(flat_indices)
        word_rows, word_buckets = np.divmod(flat_indices[starts], self.word_features)
        word_values = np.sqrt(
            np.diff(starts, append=len(flat_indices)) / words.counts[word_rows]
        )
        feature_blocks = [
            (
                rows.repeat(_NUM_STATISTICS),
                np.tile(np.arange(_NUM_STATISTICS), len(rows)),
                _structural_features(texts, words, hashes),
            ),
            (
                categories.owners,
                _NUM_STATISTICS + categories.values % _METADATA_FEATURES,
                np.ones(len(categories.values)),
            ),
            (
                word_rows,
                _NUM_STATISTICS + _METADATA_FEATURES + word_buckets,
                word_values,
            ),
        ]
        row_ids, indices, values = map(
            np.concatenate, zip(*feature_blocks, strict=True)
        )
        order = np.argsort(row_ids, kind="stable")
        return SparseRows(
            Ragged(indices[order], lengths_to_offsets(np.bincount(row_ids))),
            values[order],
        )


def _structural_features(texts: Ragged, words: Words, hashes: Ragged) -> np.ndarray:
    """Return flattened per-text byte class, word shape and repetition ratios, square-rooted to amplify small values."""

    def row_fraction(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return Ragged(flags, offsets).reduce(np.add, np.int64) / np.maximum(
            np.diff(offsets), 1
        )

    def same_as_previous(values: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        is_repeat = np.ones(len(values), bool)
        is_repeat[run_starts(values, row_ids)] = False
        return is_repeat

    def duplicate_fraction(rows: Ragged) -> np.ndarray:
        row_ids = rows.owners
        return row_fraction(
            same_as_previous(
                np.sort(row_ids.view(np.uint64) << 40 | rows.values >> 24), row_ids
            ),
            rows.offsets,
        )

    histograms = np.bincount(
        texts.owners * 256 + texts.values, minlength=256 * len(texts)
    ).reshape(-1, 256)
    word_lengths = words.ends - words.starts
    fractions = [
        *(histograms @ _IN_CLASS).T / np.maximum(texts.lengths, 1),
        row_fraction(word_lengths <= 3, words.offsets),
        row_fraction(word_lengths > 20, words.offsets),
        row_fraction(~_IS_LETTER[texts.values[words.starts]], words.offsets),
        row_fraction(~_IS_LETTER[texts.values[words.ends - 1]], words.offsets),
        row_fraction(same_as_previous(hashes.values, hashes.owners), words.offsets),
        duplicate_fraction(hashes),
        duplicate_fraction(window_hashes(hashes, 3)[0]),
    ]
    return np.sqrt(np.column_stack(fractions)).ravel()


@dataclass(frozen=True)
class QualityClassifier:
    features: FeatureExtractor
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        label_column: str = "quality",
        features: FeatureExtractor = FeatureExtractor(),
        max_rows: int = 8_000,
        rank: int = 8,
        seed: int = 42,
    ) -> "QualityClassifier":
        """Train on the full text of at most `max_rows` labelled documents, sampled by a hash of their id.

        Labels other than 0 and 1, null ids and labels with no matching document are ignored. Conflicting labels resolve
        to the minimum, and rows are deduplicated by id. If either class is missing, every text gets the same score.
        """
        text, metadata = features.inputs()
        input_df = documents.select(
            named(id_column).alias("id"), text.alias("text"), metadata.alias("metadata")
        )
        sampled_labels = (
            labels.select(
                named(id_column).alias("id"),
                named(label_column).cast("int").alias("label"),
            )
            .filter(col("label").isin(0, 1))
            .groupBy("id")
            .agg(F.min("label").alias("label"))
            .join(input_df.select("id").distinct(), "id")
            .orderBy(xxhash64("id", lit(seed)), "id")
            .limit(max_rows)
        )

        def extract_features(texts: Ragged, metadata_hashes: pa.Array) -> Arrays:
            sparse = features.of(texts, metadata_hashes)
            return (
                sparse.features.to_lists(),
                Ragged(sparse.values, sparse.features.offsets).to_lists(),
            )

        schema = "numbers array<int>, values array<float>"
        example = apply_text_udf(
            extract_features, schema, col("text"), col("metadata")
        ).alias("example")
        examples = (
            input_df.join(broadcast(materialize_columnar(sampled_labels)), "id")
            .select("id", "label", example)
            .groupBy("id", "label")
            .agg(F.min("example").alias("example"))
            .select("id", "label", "example.*")
            .toArrow()
            .sort_by("id")
        )
        indices, values = (
            Ragged.of_lists(examples[name].combine_chunks(), 0)
            for name in ("numbers", "values")
        )
        training_data = SparseRows(indices, values.values), examples["label"].to_numpy()
        return cls(
            features,
            FactorizationMachine.fit(*training_data, features.penalties(), rank, seed),
        )

    def score(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add score (the probability of label 1) and predicted (1 if score >= `threshold`, otherwise 0).

        Requires no shuffle. Null text is scored as empty, long text is not truncated, and null metadata is its own
        category. Rows are processed independently, so duplicates are preserved and empty input gives empty output.
        Existing columns with the same names are overwritten; all others pass through unchanged, including nulls.
        """

        def predict_quality(texts: Ragged, metadata_hashes: pa.Array) -> Arrays:
            scores = self.machine.probabilities(
                self.features.of(texts, metadata_hashes)
            )
            return scores, (scores >= threshold).astype(np.int32)

        return with_struct_fields(
            documents,
            apply_text_udf(
                predict_quality, "score double, predicted int", *self.features.inputs()
            ),
        )
