"""Text likelihood scores from a context-mixing model, and from exact unigram frequencies as a baseline."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from hearthline.llm.columns import (
    Arrays,
    named,
    map_arrow_partitions,
    apply_text_udf,
    text_or_empty,
    iter_text_chunks,
)
from hearthline.llm.context_mixing import (
    CONTEXTS,
    Contexts,
    Predictors,
    compute_coding_costs,
    fetch_cells,
    build_fetched_lookup,
    fit_predictors,
    to_model_bytes,
    find_rare_cells,
)
from hearthline.llm.ragged import Ragged
from hearthline.llm.words import Words, lower_ascii
from hearthline.sources.scratch import materialize_and_release, materialize_columnar

SMOOTHING = 0.1

# No word is empty, so the empty string can serve as the end-of-text token.
_END_TOKEN = ""
_CHUNK_BYTES = 4 << 20
_CHUNKS_PER_BATCH = 3
_MAX_COMMON_WORD_LENGTH = 64


@dataclass(frozen=True)
class LanguageModel:
    """Token counts and context predictors fitted on the training texts.

    `counts` (token, count) and `context_odds` (context, count, log_odds) are materialised tables that grow with the
    training data. `predictors` is a bounded subset of `context_odds` holding the most frequent contexts.
    """

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    context_odds: DataFrame
    predictors: Predictors
    contexts: Contexts

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        text_column: str = "text",
        contexts: Contexts = CONTEXTS,
    ) -> "LanguageModel":
        """Fit on every text in full. A text's tokens are its words with A-Z lowercased, followed by an end token."""
        texts = training.select(text_or_empty(text_column))
        partial_counts = map_arrow_partitions(
            texts, _count_tokens, "token string, count long"
        )
        counts = materialize_and_release(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        total_tokens, distinct_tokens = counts.agg(F.sum("count"), count("*")).first()
        context_odds = materialize_and_release(fit_predictors(texts, contexts))
        frequent_contexts = _most_frequent(
            context_odds, sum(1 << bits for _, bits in contexts)
        )
        predictors = Predictors.of(frequent_contexts, context_odds.count())
        return cls(
            counts,
            total_tokens or 0,
            distinct_tokens,
            context_odds,
            predictors,
            contexts,
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    for chunks in batched(iter_text_chunks(batches, _CHUNK_BYTES), _CHUNKS_PER_BATCH):
        words = pa.chunked_array(
            Words.of(lower_ascii(texts)).spellings().to_strings() for (texts,) in chunks
        )
        yield words.value_counts().flatten()
        yield [_END_TOKEN], [sum(len(texts) for (texts,) in chunks)]


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    common_words: int = 300_000,
) -> DataFrame:
    """Return one row per document: its id, n_tokens, n_known, base_score, score and bits_per_byte.

    score is the log10 probability of the tokens under the context-mixing model, and bits_per_byte their coding cost per
    byte. base_score is their smoothed unigram log10 probability, and n_known counts those seen in training. The counts
    of the `common_words` most frequent tokens are broadcast. All other tokens are joined with the materialised counts,
    so that limit doesn't affect results, and the join has no hot keys. Contexts are handled the same way: a first pass
    lists each text's rare contexts, and a second scores the text after joining it with their log-odds.

    A null text is treated as empty, and an empty text has only its end token. Long texts are not truncated. Rows are
    scored independently, even with null or duplicate ids. A model fitted on no rows has an empty vocabulary and costs
    8 bits per byte. Other columns are ignored, and empty input gives empty output.
    """
    short_tokens = model.counts.filter(octet_length("token") <= _MAX_COMMON_WORD_LENGTH)
    common_counts = (
        _most_frequent(short_tokens, common_words).toArrow().combine_chunks()
    )
    counts_bc, predictors_bc = map(
        documents.sparkSession.sparkContext.broadcast, (common_counts, model.predictors)
    )
    contexts = model.contexts
    n_training_texts = (
        model.counts.filter(col("token") == _END_TOKEN).agg(F.sum("count")).first()[0]
        or 0
    )

    def score_words(texts: Ragged) -> Arrays:
        lookup = counts_bc.value
        words = Words.of(lower_ascii(texts))
        distinct_words, word_ids = words.spellings().distinct_texts()
        counts = (
            lookup["count"]
            .take(pc.index_in(distinct_words, lookup["token"]))
            .fill_null(0)
            .to_numpy()
        )
        log_counts = Ragged(
            np.log10(counts + SMOOTHING)[word_ids], words.offsets
        ).reduce(np.add, np.float64)
        rare_indices = np.flatnonzero((counts == 0)[word_ids])
        rare_offsets = np.searchsorted(rare_indices, words.offsets)
        model_bytes = to_model_bytes(words)
        return (
            words.counts + 1,
            words.counts - np.diff(rare_offsets) + (n_training_texts > 0),
            log_counts + math.log10(n_training_texts + SMOOTHING),
            pa.ListArray.from_arrays(
                rare_offsets, distinct_words.take(word_ids[rare_indices])
            ),
            find_rare_cells(model_bytes, predictors_bc.value, contexts).to_lists(),
            model_bytes.to_binaries(),
            model_bytes.lengths,
        )

    def compute_costs(model_bytes: Ragged, fetched: pa.Array) -> Arrays:
        return [
            compute_coding_costs(
                model_bytes,
                predictors_bc.value,
                contexts,
                build_fetched_lookup(fetched),
            )
        ]

    word_fields = "n_tokens long, n_common long, log_counts double, rare array<string>"
    schema = f"{word_fields}, cells array<long>, modelled binary, n_bytes long"
    scores = apply_text_udf(
        score_words, schema, text_or_empty(text_column), portion_bytes=_CHUNK_BYTES
    )
    scored = documents.select(
        named(id_column).alias("id"), scores.alias("scores")
    ).select("id", "scores.*")
    scored = materialize_columnar(
        scored.withColumn("row", monotonically_increasing_id())
    )
    counts_bc.unpersist()

    costs = apply_text_udf(
        compute_costs,
        "bits double",
        col("modelled"),
        col("fetched"),
        portion_bytes=_CHUNK_BYTES,
    )
    with_costs = scored.join(
        fetch_cells(scored, model.context_odds), "row", "left"
    ).withColumn("bits", costs["bits"])
    with_costs = materialize_and_release(
        with_costs.drop("modelled", "rare", "cells", "fetched")
    )
    predictors_bc.unpersist()

    # Rare words were scored as out-of-vocabulary; correct the scores of those seen in training.
    corrections = (
        scored.select("row", explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("correction"),
        )
    )
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    return with_costs.join(corrections, "row", "left").select(
        col("id").alias(id_column),
        "n_tokens",
        (col("n_common") + zeroifnull("n_rare")).alias("n_known"),
        (
            col("log_counts") + zeroifnull("correction") - col("n_tokens") * log_total
        ).alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` of the most frequent tokens. A log-scale histogram gives the cutoff without a sort."""
    magnitude = floor(log2("count") * 4)
    running_total, cutoff = 0, math.inf
    for level, n_tokens in sorted(
        counts.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (running_total := running_total + n_tokens) > limit:
            break
        cutoff = level
    return counts.filter(magnitude >= cutoff)
