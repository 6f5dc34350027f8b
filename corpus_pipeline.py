"""Build training batches from raw documents: quality filtering, deduplication, PII redaction and sequence packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is an input folder as described in `hearthline.llm.inputs`. All
stages but the last return the input columns, regardless of their names, and preserve nulls. No stage truncates long
texts, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnotnull,
    isnull,
    length,
    row_number,
    when,
)

from hearthline.llm import bpe, inputs
from hearthline.llm.columns import named, temp_column_name
from hearthline.llm.packing import pack_tokens
from hearthline.llm.pii import detect_pii
from hearthline.llm.simhash import group_by_simhash
from hearthline.llm.substring_dedup import remove_repeated_passages
from hearthline.queries.inputs import table
from hearthline.sources.scratch import materialize_and_release, materialize_columnar


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on their labels in `sf_dir`.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null text is scored as empty text.
    The threshold is inclusive. If no document has a label, all are kept.
    """
    scored = inputs.quality_classifier(spark, docs, sf_dir).score(
        _protect_columns(docs)
    )
    return _restore_columns(scored.filter(col("predicted") == 1), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group.

    Null and empty texts count as duplicates of each other. If several rows share a retained id, only one is kept: the
    first when sorted by text. All rows with a null id are kept.
    """
    groups = group_by_simhash(
        inputs.ensure_min_partitions(docs), shingle_words=4, max_distance=4
    )
    kept_ids = materialize_columnar(groups.filter("kept").select("doc_id").distinct())
    rank = temp_column_name()
    window = Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    deduped = (
        docs.filter(isnotnull("doc_id"))
        .withColumn(rank, row_number().over(window))
        .filter(col(rank) == 1)
    )
    canonical_docs = deduped.join(kept_ids, "doc_id", "left_semi").select(
        *map(named, docs.columns)
    )
    return canonical_docs.union(docs.filter(isnull("doc_id")))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that occur in an earlier document. Documents left with no words are kept.

    Null and empty texts, and rows with a null id, are unchanged. Rows that share an id are not compared to each other.
    """
    return _restore_columns(
        remove_repeated_passages(_protect_columns(docs)), docs, col("kept_text")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with masks such as <EMAIL>. Overlapping spans share the first span's mask.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return _restore_columns(
        detect_pii(_protect_columns(docs)), docs, col("redacted_text")
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text and assign each sequence of token ids to a batch and slot. Other columns are dropped.

    Long texts are split into multiple sequences. A null or empty text produces a row with no tokens or batch.
    Duplicate rows and rows with a null id each get their own slots.
    """
    return pack_tokens(
        bpe.encode(inputs.ensure_min_partitions(docs), inputs.load_byte_codec())
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared checkpoint folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir))
    return docs


def _protect_columns(docs: DataFrame) -> DataFrame:
    """Rename all columns except doc_id and text so that an operator's output columns can't overwrite them."""
    names = [
        name if name in ("doc_id", "text") else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return inputs.ensure_min_partitions(docs).toDF(*names)


def _restore_columns(
    result: DataFrame, docs: DataFrame, new_text: Column | None = None
) -> DataFrame:
    """Restore the original columns of `docs`. Null text stays null, and n_chars is recomputed for changed text."""
    columns = {name: result[index] for index, name in enumerate(docs.columns)}
    if new_text is not None:
        changed = new_text != columns["text"]
        for name, value in {"text": new_text, "n_chars": length(new_text)}.items():
            if name in columns:
                columns[name] = when(changed, value).otherwise(columns[name])
    return result.select(*[column.alias(name) for name, column in columns.items()])
