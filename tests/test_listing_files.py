"""Test ingestion and data quality checks for CSV files in the landing folder."""

import csv
import random

import pytest

from hearthline import tables
from hearthline.plans.refresh import ingest, refresh_bronze
from hearthline.queries import inputs, layers, layers_sql, quality, streams
from hearthline.schema import LISTING_COLUMNS
from hearthline.sources.landing import LandingFolder
from hearthline.streaming.listings import ingest_stream
from tests import brute_force, samples
from tests.compare import assert_same_rows, column, run_sql, read_table_rows


@pytest.mark.parametrize("query", [layers.raw_ingest, streams.stream_raw_ingest])
def test_every_record_is_ingested(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir),
        brute_force.parse_raw_rows(read_table_rows(data_dir, "listing_files")),
    )


def test_malformed_records_are_counted(spark, data_dir):
    expected = []
    for file in read_table_rows(data_dir, "listing_files"):
        header, *records = brute_force.parse_csv_records(file["csv_text"]) or [[]]
        expected.append(
            {
                "file_path": file["file_path"],
                "header_ok": tuple(header) == LISTING_COLUMNS,
                "record_count": len(records),
                "short_records": sum(len(record) < 15 for record in records),
                "long_records": sum(len(record) > 15 for record in records),
                "multiline_records": sum(
                    any("\n" in (field or "") for field in record) for record in records
                ),
            }
        )
    assert_same_rows(quality.malformed_record_report(spark, data_dir), expected)


def test_types_are_inferred_per_file_and_overall(spark, data_dir):
    rows = brute_force.parse_raw_rows(read_table_rows(data_dir, "listing_files"))
    overall_types = {
        name: brute_force.infer_narrowest_type(column(rows, name))
        for name in LISTING_COLUMNS
    }
    expected = [
        {
            "file_path": path,
            "column_name": name,
            "null_count": column(file_rows, name).count(None),
            "file_type": brute_force.infer_narrowest_type(column(file_rows, name)),
            "overall_type": overall_types[name],
        }
        for path, file_rows in brute_force.group_rows(rows, "_source_file").items()
        for name in LISTING_COLUMNS
    ]
    assert_same_rows(quality.infer_file_schema(spark, data_dir), expected)


def test_type_inference_is_lossless(spark, data_dir):
    rows = brute_force.parse_raw_rows(read_table_rows(data_dir, "listing_files"))
    types = {
        name: brute_force.infer_narrowest_type(column(rows, name))
        for name in LISTING_COLUMNS
    }
    expected = [
        {
            "_source_file": row["_source_file"],
            "column_types": list(types.values()),
            "texts": [row[name] for name in types if types[name] == "string"],
            "numbers": [
                row[name] and float(row[name])
                for name in types
                if types[name] != "string"
            ],
        }
        for row in rows
    ]
    assert_same_rows(layers.raw_ingest_inferred(spark, data_dir), expected, tolerance=0)


def test_files_to_gold_matches_reference_sql(spark, data_dir, tmp_path):
    records = brute_force.parse_raw_rows(read_table_rows(data_dir, "listing_files"))
    raw_rows = [
        {**row, "_ingested_at": samples.timestamp_for_day(0)} for row in records
    ]
    expected = run_sql(
        samples.write_text_listings(tmp_path, raw_rows), layers_sql.GOLD_ROWS
    )
    assert_same_rows(
        layers.files_to_gold(spark, data_dir).drop("house_id"), expected, tolerance=0
    )


def test_lineage_records_relative_path_and_single_ingestion_timestamp(
    namespace, tmp_path
):
    source_dir = tmp_path / "in box+%20"
    (source_dir / "2024" / "a b").mkdir(parents=True)
    for path in ("top.csv", "2024/a b/é+%41.csv"):
        (source_dir / path).write_text(
            samples.make_listings_csv([samples.make_listing()])
        )

    raw_df = ingest(namespace, LandingFolder(namespace.spark, f"{source_dir}/"))
    assert sorted(column(raw_df, "_source_file")) == ["2024/a b/é+%41.csv", "top.csv"]
    assert len(set(column(raw_df, "_ingested_at"))) == 1

    ingest(
        namespace,
        LandingFolder(namespace.spark, f"{source_dir}/top.csv"),
        ingested_at=samples.timestamp_for_day(3),
    )
    lineage_df = namespace.read(tables.RAW).select("_source_file", "_ingested_at")
    assert_same_rows(
        lineage_df,
        [{"_source_file": "top.csv", "_ingested_at": samples.timestamp_for_day(3)}],
    )


def test_explicit_or_inferred_raw_types_do_not_change_bronze(namespace, tmp_path):
    (tmp_path / "feed.csv").write_text(
        samples.make_listings_csv(
            [samples.make_listing(), samples.make_listing(price="3000000000")]
        )
    )
    source = LandingFolder(namespace.spark, str(tmp_path / "feed.csv"))

    def ingest_to_bronze(**options: object) -> tuple[list[str], list]:
        raw_types = dict(
            ingest(
                namespace, source, ingested_at=samples.timestamp_for_day(0), **options
            ).dtypes
        )
        typed_rows = sorted(refresh_bronze(namespace).collect())
        return [
            raw_types[name] for name in ("title", "price", "age", "latitude")
        ], typed_rows

    default_types, bronze_rows = ingest_to_bronze()
    assert default_types == ["string"] * 4
    assert ingest_to_bronze(infer_types=True) == (
        ["string", "bigint", "int", "double"],
        bronze_rows,
    )
    assert ingest_to_bronze(types={"price": "double"}) == (
        ["string", "double", "string", "string"],
        bronze_rows,
    )
