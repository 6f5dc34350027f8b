"""Parse uploaded CSV, JSON and Excel files of properties into typed request rows.

An uploads DataFrame has the columns upload_id, file_name and file_bytes. It comes from a table or from `read_uploads`.
"""

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    size,
    struct,
    try_validate_utf8,
    when,
    xxhash64,
)

from hearthline.functions.arrays import evaluate_once
from hearthline.functions.csv_text import split_fields, strip_bom
from hearthline.functions.numbers import parse_number
from hearthline.functions.sheets import (
    parse_csv_records,
    parse_json_sheet,
    to_text_cells,
)
from hearthline.schema import REQUEST_COLUMNS, REQUEST_TYPES
from hearthline.sources.landing import LandingFolder
from hearthline.sources.workbooks import parse_workbook_sheet

FILE_FORMATS = ("csv", "json", "xlsx")

_VERDICT_COLUMNS = (
    "file_name",
    "file_format",
    "status",
    "missing_columns",
    "row_count",
)


def upload_path(upload_id: Column, file_name: Column) -> Column:
    """Build an upload's path relative to the uploads folder."""
    return concat(lit("upload_id="), upload_id.cast("string"), lit("/"), file_name)


def read_uploads(folder: LandingFolder) -> DataFrame:
    """Read each file in the folder as an upload. Files outside the `upload_path` layout use a path hash as their ID."""
    parsed_id = regexp_extract("file_path", r"\Aupload_id=(-?[0-9]++)/", 1).try_cast(
        "bigint"
    )
    return folder.all_files().select(
        coalesce(parsed_id, xxhash64("file_path")).alias("upload_id"),
        col("file_path").alias("file_name"),
        "file_bytes",
    )


def file_format(file_name: Column, formats: Collection[str] = FILE_FORMATS) -> Column:
    """Return the lowercase file extension if it matches one of `formats` (case-insensitive), otherwise null."""
    extension = regexp_extract(file_name, rf"(?i)\.({'|'.join(formats)})\z", 1)
    return when(extension != "", lower(extension))


def parse_uploads(
    uploads_df: DataFrame, formats: Collection[str] = FILE_FORMATS
) -> DataFrame:
    """Parse each upload once into small rows with the columns upload_id, row_no, verdict, places, width and cells.

    Row 0 of every upload holds the validation result in `verdict` and the header in `cells`. Only accepted uploads
    have data rows. The status is 'unsupported' (format not in `formats`), 'unreadable', 'missing_columns' or 'ok'.
    Malformed files never fail the job.
    """

    def column_if_format(format_name: str, column: str) -> Column:
        return when(col("file_format") == format_name, col(column))

    sheet = _parse_json_sheet()
    if "xlsx" in formats:
        sheet = coalesce(
            sheet, parse_workbook_sheet(column_if_format("xlsx", "file_bytes"))
        )
    header = col("header")
    missing = array_except(lit(sorted(REQUEST_COLUMNS)), "header")
    status = (
        when(isnull("file_format"), "unsupported")
        .when(header.isNull(), "unreadable")
        .when(size(missing) > 0, "missing_columns")
        .otherwise("ok")
    )
    row_count = coalesce(array_size("sheet.rows"), array_size("records") - 1).cast(
        "bigint"
    )
    positions = struct(
        *[
            array_position(header, name).cast("int").alias(name)
            for name in REQUEST_COLUMNS
        ]
    )
    # Each line is either a parsed sheet row or a CSV record not yet split into fields.
    sheet_rows = concat(
        array(to_text_cells(header)), coalesce("sheet.rows", array())
    ).alias("cells")
    lines = arrays_zip(sheet_rows, coalesce("records", array()).alias("record"))
    output_lines = F.slice(
        lines,
        1,
        when(col("status") == "ok", col("row_count") + 1).otherwise(1).cast("int"),
    )
    records = parse_csv_records(column_if_format("csv", "text")).alias("records")
    return (
        uploads_df.withColumn("file_format", file_format(col("file_name"), formats))
        .withColumn(
            "text", strip_bom(try_validate_utf8(col("file_bytes").cast("string")))
        )
        .select(
            "upload_id",
            "file_name",
            "file_format",
            evaluate_once(sheet.alias("sheet"), records),
        )
        .withColumn("header", coalesce("sheet.header", split_fields(get("records", 0))))
        .withColumns(
            {"status": status, "missing_columns": missing, "row_count": row_count}
        )
        .withColumns(
            {
                "verdict": struct(*_VERDICT_COLUMNS),
                "places": positions,
                "width": array_size(header),
            }
        )
        .select(
            "upload_id",
            "verdict",
            "places",
            "width",
            posexplode(output_lines).alias("row_no", "line"),
        )
        .withColumn("verdict", when(col("row_no") == 0, col("verdict")))
        .withColumn(
            "cells",
            coalesce("line.cells", to_text_cells(split_fields(col("line.record")))),
        )
        .drop("line")
    )


def build_intake_report(parsed_df: DataFrame) -> DataFrame:
    """Return upload_id, file_name, file_format, status, missing_columns and row_count for each parsed upload."""
    return parsed_df.filter(col("row_no") == 0).select("upload_id", "verdict.*")


def get_accepted_headers(parsed_df: DataFrame) -> DataFrame:
    """Return upload_id and header for each upload accepted for scoring."""
    return parsed_df.filter(col("verdict.status") == "ok").select(
        "upload_id", col("cells.text").alias("header")
    )


def extract_request_rows(parsed_df: DataFrame) -> DataFrame:
    """Return upload_id, a 1-based row_no and the typed request columns for each data row of the accepted uploads.

    For duplicate column names, the first occurrence is used. `as_written` holds the original text of every column.
    """
    padded = concat("cells.text", array_repeat(lit(None).cast("string"), "width"))
    return parsed_df.filter(col("row_no") > 0).select(
        "upload_id",
        "row_no",
        *map(_request_value, REQUEST_COLUMNS),
        F.slice(padded, 1, col("width")).alias("as_written"),
    )


def read_requests(
    folder: LandingFolder, formats: Collection[str] = FILE_FORMATS
) -> DataFrame:
    """Read typed request rows from the folder's valid files in the given formats."""
    uploads_df = read_uploads(folder).filter(
        file_format(col("file_name"), formats).isNotNull()
    )
    return extract_request_rows(parse_uploads(uploads_df, formats)).drop("as_written")


@cache
def _parse_json_sheet() -> Column:
    return when(col("file_format") == "json", parse_json_sheet(col("text")))


@cache
def _request_value(name: str) -> Column:
    cell = get("cells", col("places")[name] - 1)
    data_type = REQUEST_TYPES[name]
    value = (
        when(cell["is_text"], cell["text"])
        if data_type == "string"
        else parse_number(cell["text"], data_type)
    )
    return value.alias(name)
