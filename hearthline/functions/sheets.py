"""Parse uploaded CSV and JSON text into cells.

A sheet is a struct with a `header` of column names and `rows` of cells in header order. A cell is a struct with `text`
(null if the cell is empty) and `is_text` (false if the format marks the value as a number or other non-string type).
A JSON document is parsed into a sheet all at once. CSV is first split into records, which are then parsed individually.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    flatten,
    forall,
    format_string,
    from_json,
    get,
    length,
    lit,
    ltrim,
    map_contains_key,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    schema_of_variant,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    transform_keys,
    when,
)

from hearthline.functions.arrays import let
from hearthline.functions.csv_text import quotes_are_closed, split_records

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_csv_records(text: Column) -> Column:
    """Split CSV text into records, header first. Return null if there is no header or a quote is unterminated."""
    return when(
        quotes_are_closed(text),
        let(split_records(text), lambda rows: when(size(rows) > 0, rows)),
    )


def to_text_cells(values: Column) -> Column:
    return transform(values, lambda text: _cell(text, lit(True)))


def parse_json_sheet(text: Column) -> Column:
    """Parse record-oriented or column-oriented JSON into a sheet. Return null for any other input."""
    records = _parse_json(
        text,
        "array<map<string, variant>>",
        '[{"%s":null}]',
        lambda sentinel: get(sentinel, 0),
    )
    columns = _parse_json(
        text,
        "map<string, map<string, variant>>",
        '{"%s":null}',
        lambda sentinel: sentinel,
    )
    return when(text.rlike(r"\A\s*+\["), let(records, _records_to_sheet)).otherwise(
        let(columns, _columns_to_sheet)
    )


def _parse_json(
    text: Column,
    schema: str,
    sentinel_format: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse exactly one JSON document, rejecting the trailing content that Spark would otherwise ignore.

    The text is wrapped in a two-element array. The second element is a sentinel containing the text's digest, so the
    input can't forge it.
    """
    digest = sha2(text, 256)
    wrapped_json = concat(lit("["), text, format_string(f",{sentinel_format}]", digest))

    def extract_document(values: Column) -> Column:
        is_fully_parsed = (size(values) == 2) & map_contains_key(
            get_sentinel(get(values, 1)), digest
        )
        return when(is_fully_parsed, get(values, 0))

    return let(
        from_json(wrapped_json, f"array<{schema}>", _STRICT_JSON), extract_document
    )


def _records_to_sheet(records: Column) -> Column:
    """Convert [{column: value}] to a sheet whose header is the union of all record keys."""

    def build_sheet(header: Column) -> Column:
        rows = transform(
            records,
            lambda record: transform(header, lambda name: _json_cell(record[name])),
        )
        return _sheet(header, rows)

    keys = array_distinct(flatten(transform(records, lambda record: map_keys(record))))
    return when(
        forall(records, lambda record: record.isNotNull()), let(keys, build_sheet)
    )


def _columns_to_sheet(document: Column) -> Column:
    """Convert {column: {row number: value}} to a sheet with one row per distinct row number, in numeric order."""

    def normalize_key(key: Column) -> Column:
        return ltrim(key, lit("0"))

    def has_valid_row_keys(column: Column) -> Column:
        keys = map_keys(column)
        keys_are_unique = size(array_distinct(transform(keys, normalize_key))) == size(
            keys
        )
        return (
            column.isNotNull()
            & forall(keys, lambda key: key.rlike(r"\A[0-9]++\z"))
            & keys_are_unique
        )

    columns = map_values(document)
    normalized = transform(
        columns,
        lambda column: transform_keys(column, lambda key, _: normalize_key(key)),
    )
    return when(
        forall(columns, has_valid_row_keys),
        _sheet(map_keys(document), let(normalized, _transpose)),
    )


def _transpose(columns: Column) -> Column:
    """Transpose an array of {row number: value} maps into rows of cells.

    Key lookup in a Spark map is a linear scan, so each column is first aligned with the sorted row numbers in one
    hash-based pass and then accessed by index.
    """
    numbers = array_distinct(
        flatten(transform(columns, lambda column: map_keys(column)))
    )
    sorted_keys = sort_array(
        transform(
            numbers, lambda number: struct(length(number), number.alias("number"))
        )
    )
    row_index = map_from_entries(
        transform(sorted_keys, lambda entry: struct(entry["number"], lit(0)))
    )

    def build_rows(row_index: Column) -> Column:
        def align_column(column: Column) -> Column:
            return map_values(
                map_zip_with(
                    row_index,
                    column,
                    lambda _key, _placeholder, value: _json_cell(value),
                )
            )

        def zip_columns(cells: Column) -> Column:
            return transform(
                map_keys(row_index),
                lambda _, i: transform(cells, lambda column: get(column, i)),
            )

        return let(transform(columns, align_column), zip_columns)

    return let(row_index, build_rows)


def _json_cell(value: Column) -> Column:
    return _cell(value.try_cast("string"), schema_of_variant(value) == "STRING")


def _cell(text: Column, is_text: Column) -> Column:
    return struct(text.alias("text"), is_text.alias("is_text"))


def _sheet(header: Column, rows: Column) -> Column:
    return struct(header.alias("header"), rows.alias("rows"))
