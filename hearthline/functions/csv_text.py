"""Column expressions for parsing and formatting CSV text.

Records end with LF or CRLF. A double-quoted field may contain commas, line breaks and escaped (doubled) quotes; no
other character is special. Spark's multi-line CSV reader is unsuitable here: it infers one line ending per file,
normalizes line breaks inside fields, and doesn't expose a record's field count.

Stray quotes are treated as literal text so that they don't corrupt later records. A quoted field must start with a
quote, and spans multiple lines only if its closing quote is followed by a comma or the end of a record.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

# All quantifiers are possessive, so matching takes linear time and long fields can't overflow the stack.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = (
    rf'(?:"(?:[^"\n]++|"")*+"|"{_INSIDE_QUOTES}"(?=,|\r?\n|\r?\z))?+{_UNQUOTED_TEXT}'
)
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = rf'(?>"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED_TEXT}'
_CLOSED_TEXT = rf"\A{_CLOSED_FIELD}(?:(?:,|\r?\n){_CLOSED_FIELD})*+\z"
_OPENS_QUOTED_FIELD = rf'(?:{_CLOSED_FIELD},)*+"{_INSIDE_QUOTES}\z'
_CLOSES_QUOTED_FIELD = rf'\A{_INSIDE_QUOTES}"(?:,|\r?\z)'


def strip_bom(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def quotes_are_closed(text: Column) -> Column:
    """Return false if the text has an unterminated quoted field, as in a truncated file."""
    return text.rlike(_CLOSED_TEXT)


def get_quote_transitions(line: Column) -> dict[str, Column]:
    """Return flags for how a line changes the quote state, using the same rules as `split_records`.

    `decides`: the line has an unescaped quote, which resolves any field left open by an earlier line.
    `closes`: it resolves that field with a valid closing quote.
    `opens`: it ends inside a quoted field, assuming it started outside one.
    `reopens`: it ends inside a quoted field, assuming it started inside one.
    """
    decides = when(
        line.contains('"'), replace(line, lit('""')).contains('"')
    ).otherwise(False)
    closes = decides & line.rlike(_CLOSES_QUOTED_FIELD)
    opens = decides & line.rlike(rf"\A{_OPENS_QUOTED_FIELD}")
    reopens = when(
        closes, line.rlike(_CLOSES_QUOTED_FIELD + _OPENS_QUOTED_FIELD)
    ).otherwise(opens | ~decides)
    return {"decides": decides, "closes": closes, "opens": opens, "reopens": reopens}


def split_records(text: Column) -> Column:
    """Split CSV text into an ordered array of records without line terminators, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted, untrimmed field values. Empty fields, quoted or not, become null."""

    def parse_field(field: Column) -> Column:
        unquoted = replace(
            regexp_replace(field, rf'\A"({_INSIDE_QUOTES})"', "$1"), lit('""'), lit('"')
        )
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
        )

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return transform(
        when(record.contains('"'), raw_fields).otherwise(split(record, ",")),
        parse_field,
    )


def format_record(values: Column) -> Column:
    """Format an array of strings as a newline-terminated CSV record. Null becomes an empty field."""

    def format_field(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(r'[",\r\n]'), quoted).otherwise(value)

    return concat(array_join(transform(values, format_field), ",", ""), lit("\n"))
