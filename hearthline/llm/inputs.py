"""Loaders for the corpus tables in a data directory, and derived inputs for the queries and the corpus pipeline.

The directory holds one Parquet table `<name>.parquet` for each of:

- documents: doc_id, text, lang, source, n_chars
- labels: doc_id and quality (1 for good, 0 for junk) for a subset of the documents
- embeddings: vec_id, embedding

Tokenizer files are read from the directory set in the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, zeroifnull

from hearthline.concurrency import repartition_by_key
from hearthline.llm.bpe import BytePairCodec
from hearthline.llm.quality_classifier import QualityClassifier
from hearthline.llm.vocabulary import get_tokenizer_path
from hearthline.queries.inputs import table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition by doc_id if there are fewer partitions than cores, since each document is expensive to process."""
    needs_repartition = (
        df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_by_key(df, "doc_id") if needs_repartition else df


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(table(spark, data_dir, "documents"))


def is_held_out(folds: int) -> Column:
    """Flag one in `folds` documents, by id hash, as held out from training. Rows with a null id are always held out."""
    return zeroifnull(crc32(col("doc_id").cast("string").cast("binary"))) % folds == 0


def quality_classifier(
    spark: SparkSession, corpus: DataFrame, data_dir: str
) -> QualityClassifier:
    """Fit a classifier on `corpus` using the labels in `data_dir`, holding out a fifth of them."""
    return QualityClassifier.fit(
        corpus, table(spark, data_dir, "labels").filter(~is_held_out(5))
    )


def load_byte_codec() -> BytePairCodec:
    return BytePairCodec(get_tokenizer_path(BYTE_TOKENIZER))
