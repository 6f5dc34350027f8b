"""CSV exports for downstream tools. Like a table overwrite, each export is published as a new snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string

from hearthline.functions.csv_text import format_record
from hearthline.sources.landing import write_files
from hearthline.sources.namespace import Namespace, Snapshot

# Standard CSV. Spark's defaults would trim values, escape quotes with backslashes and split multiline values.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(namespace: Namespace, name: str, df: DataFrame) -> DataFrame:
    """Publish `df` as a folder of CSV files with headers and return a DataFrame that reads them back."""
    folder = namespace.new_folder(name)
    df.write.options(**CSV_OPTIONS).csv(folder)
    return namespace.publish(
        name, Snapshot(folder, df.schema.jsonValue(), "csv", CSV_OPTIONS)
    )


def export_csv_per_upload(namespace: Namespace, name: str, records: DataFrame) -> None:
    """Publish one `<upload_id>.csv` file per upload from the `upload_id`, `row_no` and `values` (array) columns.

    Columns vary between uploads, so the row with the lowest `row_no` serves as each file's header.
    """
    folder = namespace.new_folder(name)
    lines = records.select(
        "upload_id", "row_no", format_record(col("values")).alias("file_bytes")
    )
    sorted_lines = lines.repartition("upload_id").sortWithinPartitions(
        "upload_id", "row_no"
    )
    write_files(
        sorted_lines.withColumn("file_path", format_string("%d.csv", "upload_id")),
        folder,
    )
    text_schema = lines.select(col("file_bytes").alias("csv_text")).schema
    namespace.publish(
        name, Snapshot(folder, text_schema.jsonValue(), "text", {"wholetext": "true"})
    )


def get_export_folder(namespace: Namespace, name: str) -> str:
    """Return the folder containing the current export."""
    return namespace.snapshot(name).folder
