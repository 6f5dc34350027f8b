"""Run each corpus operator on a full table from a data directory, summarising large outputs as counts and hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from hearthline.llm import bpe, inputs
from hearthline.llm.divergence_rules import apply_divergence_rules
from hearthline.llm.embedding_dedup import group_by_embedding_similarity
from hearthline.llm.language_scores import LanguageModel, score_texts
from hearthline.llm.packing import plan_batches
from hearthline.llm.pii import RECOGNIZERS, detect_pii
from hearthline.llm.simhash import group_by_simhash
from hearthline.llm.substring_dedup import remove_repeated_passages
from hearthline.llm.token_counts import PrefixCounter, count_tokens
from hearthline.llm.vocabulary import get_tokenizer_path
from hearthline.llm.words import split_words
from hearthline.queries.inputs import table


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.95 and flag one per group to keep."""
    return group_by_embedding_similarity(table(spark, data_dir, "embeddings"))


def length_bucket_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequences of up to 2,048 tokens to 65,536-token batches using 16 optimal length buckets."""
    return plan_batches(
        bpe.encoded_lengths(
            inputs.load_documents(spark, data_dir), inputs.load_byte_codec()
        )
    )


def divergence_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive, or atypical of their language in character or word usage."""
    return apply_divergence_rules(inputs.load_documents(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13+ words seen in an earlier document; return word counts and a hash of the remaining text."""
    kept_sha256 = sha2(concat_ws(" ", split_words(col("kept_text"))), 256).alias(
        "kept_sha256"
    )
    deduplicated = remove_repeated_passages(inputs.load_documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def context_mixing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 90% of the corpus."""
    documents = inputs.load_documents(spark, data_dir)
    is_holdout = inputs.is_held_out(10)
    model = LanguageModel.fit(documents.filter(~is_holdout))
    return score_texts(documents, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def quality_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained with 20% of the labels held out."""
    documents = inputs.load_documents(spark, data_dir)
    scored = inputs.quality_classifier(spark, documents, data_dir).score(documents)
    return scored.select(
        "doc_id", inputs.is_held_out(5).alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all PII spans per document, with counts and a hash for the four always-reported (`binding`) types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    mandatory_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.binding
    ]
    return detect_pii(inputs.load_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in mandatory_kinds
        ],
        sha2(format_spans(filter_spans(*mandatory_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints (4-word shingles) are connected by a Hamming distance of at most 4."""
    return group_by_simhash(inputs.load_documents(spark, data_dir))


def prefix_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document and measure the prefix that fits a 2,048-token context window."""
    counts = count_tokens(
        inputs.load_documents(spark, data_dir),
        PrefixCounter(get_tokenizer_path(inputs.WORD_TOKENIZER)),
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars", "fit_tokens"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    return bpe.round_trip(
        inputs.load_documents(spark, data_dir), inputs.load_byte_codec()
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )
