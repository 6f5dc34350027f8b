"""Data quality reports on the listing feed and the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from hearthline import tables
from hearthline.operators import quality
from hearthline.operators.cleaning import to_bronze, to_silver
from hearthline.queries import inputs
from hearthline.sources import listing_files
from hearthline.sources.namespace import Namespace
from hearthline.sources.scratch import materialize_columnar


def infer_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landed file to identify files that cause type widening."""
    records = listing_files.read_records(inputs.restore_listing_files(spark, data_dir))
    return listing_files.types_by_file(listing_files.listing_rows(records))


def malformed_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file's header and count the records that ingestion would pad or truncate."""
    return listing_files.audit_records(inputs.restore_listing_files(spark, data_dir))


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in each numeric column that fail to cast or are truncated."""
    return quality.count_cast_failures(inputs.read_listings(spark, data_dir))


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the listings that fail validation, each with all of its rule violations."""
    return Namespace.scratch(spark).overwrite(
        tables.QUARANTINE,
        quality.get_rejected_rows(inputs.build_bronze(spark, data_dir)),
    )


def cleaning_rule_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that each validation rule rejects, both independently and in sequence."""
    return quality.compute_rule_funnel(inputs.build_bronze(spark, data_dir))


def source_file_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained per source file at each stage from raw to silver."""
    raw = inputs.read_listings(spark, data_dir)
    bronze = materialize_columnar(to_bronze(raw))
    return quality.compute_yield_by_source_file(
        raw, bronze, to_silver(bronze, ["_source_file"])
    )


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of duplicate listings and the conflicting attributes in each group."""
    return quality.find_duplicate_groups(inputs.build_bronze(spark, data_dir))
