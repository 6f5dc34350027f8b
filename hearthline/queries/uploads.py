"""Queries for reading and scoring uploaded request files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthline.plans import scoring
from hearthline.queries import inputs
from hearthline.sources.uploads import (
    file_format,
    build_intake_report,
    parse_uploads,
    read_requests,
    read_uploads,
)


def upload_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded file can be scored and which required columns are missing."""
    return build_intake_report(
        parse_uploads(inputs.read_archive(spark, data_dir, "uploads"))
    ).drop("file_name")


def read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed request rows from uploaded CSV files. Column order can vary between files."""
    return _read_format(spark, data_dir, "csv")


def read_json_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed request rows from record-oriented or column-oriented JSON uploads."""
    return _read_format(spark, data_dir, "json")


def read_workbook_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed request rows from the first sheet of each uploaded .xlsx workbook."""
    return _read_format(spark, data_dir, "xlsx")


def score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all uploaded rows with the champion model and write one predictions file per upload."""
    folder = inputs.restore_uploads(inputs.read_archive(spark, data_dir, "uploads"))
    namespace = inputs.namespace_with_tables(spark, data_dir, *inputs.MODEL_TABLES)
    return scoring.score_uploads(
        namespace, read_uploads(folder), inputs.build_lookup(spark, data_dir)
    )


def _read_format(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    uploads = inputs.read_archive(spark, data_dir, "uploads").filter(
        file_format(col("file_name")) == name
    )
    return read_requests(inputs.restore_uploads(uploads), [name])
