"""Stage-by-stage tests for the corpus pipeline. The low-quality text and email address are synthetic."""

import pytest
from pyspark.sql.functions import collect_list, flatten, length, sort_array, struct

import corpus_pipeline
from hearthline.llm import bpe, inputs
from hearthline.sources.scratch import create_local_dataframe, materialize_columnar
from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture
def folder(spark, tmp_path):
    def write_corpus(texts, ids, labels) -> str:
        docs_df = with_conflicting_columns(
            create_documents_df(spark, texts, ids)
        ).withColumn("n_chars", length("text").cast("long"))
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        create_local_dataframe(
            spark, labels, "doc_id bigint, quality int"
        ).write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_applies_only_its_expected_changes(spark, folder):
    passage = generate_text(60, seed=500)
    clean = {doc_id: generate_text(100 + 20 * doc_id, doc_id) for doc_id in range(30)}
    clean |= {
        30: None,
        31: generate_text(20_000, seed=31),
        32: f"{generate_text(90, seed=32)}\n{passage}",
        None: generate_text(80, seed=33),
    }
    low_quality = {
        100 + seed: generate_text(100, seed).replace(" ", "### ") for seed in range(12)
    }
    duplicates = {200: clean[31] + " More.", 201: clean[3], 202: ""}
    needs_cleanup = {
        300: f"{passage}\n{generate_text(70, seed=300)}",
        301: f"{generate_text(200, seed=301)} me@example.com",
    }
    texts = clean | low_quality | duplicates | needs_cleanup
    labels = [(doc_id, int(doc_id not in low_quality)) for doc_id in texts]
    data_dir = folder([*texts.values(), clean[5]], [*texts, 5], labels)

    deduplicated = {**clean, **needs_cleanup, 300: generate_text(70, seed=300)}
    redacted = {**deduplicated, 301: f"{generate_text(200, seed=301)} <EMAIL>"}
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_by_stage = [
        clean | duplicates | needs_cleanup,
        clean | needs_cleanup,
        deduplicated,
        redacted,
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_dtypes = docs_df.dtypes
        docs_df = materialize_columnar(stage(spark, docs_df, data_dir))
        rows = docs_df.collect()
        assert (
            docs_df.dtypes == input_dtypes
            and {row.doc_id: row.text for row in rows} == expected
        ), name
        assert len(rows) == len(expected) + (name == "quality_classifier")
        assert all(
            row.score == "extra" and (row.n_chars or 0) == len(row.text or "")
            for row in rows
        )

    ordered_chunks = sort_array(collect_list(struct("token_start", "token_ids")))[
        "token_ids"
    ]
    packed_df = corpus_pipeline.pack_into_batches(spark, docs_df, data_dir)
    decoded_df = bpe.decode(
        packed_df.groupBy("doc_id").agg(flatten(ordered_chunks).alias("token_ids")),
        inputs.load_byte_codec(),
    )
    assert dict(
        collect_sorted_by_id(decoded_df, "doc_id", "decoded_text")
    ) == redacted | {30: ""}


def test_empty_corpus_returns_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [], [])).collect() == []
