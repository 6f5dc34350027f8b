"""Parse the first sheet of an Excel workbook. Spark has no Excel reader, so executors parse it in a Python UDF."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from hearthline.sources.xlsx import read_xlsx_cells
from hearthline.workers import enable_pickle_by_value

_CELL = pa.struct({"text": pa.string(), "is_text": pa.bool_()})
_SHEET = pa.struct({"header": pa.list_(pa.string()), "rows": pa.list_(pa.list_(_CELL))})


def parse_workbook_sheet(content: Column) -> Column:
    """Parse the workbook's first sheet into a sheet struct (see `functions.sheets`), or null if the file is corrupt."""

    def decode(contents: pa.Array) -> pa.Array:
        sheets = [
            _read_first_sheet(file.as_py()) if file.is_valid else None
            for file in contents
        ]
        return pa.array(sheets, _SHEET)

    enable_pickle_by_value()
    return arrow_udf(decode, from_arrow_type(_SHEET))(content)


def _read_first_sheet(content: bytes) -> dict | None:
    try:
        header, *rows = read_xlsx_cells(content) or [{}]
    except MemoryError:
        raise
    except Exception:
        # A corrupt file can raise almost any exception from zipfile, zlib or the XML parser.
        return None
    column_indices = range(max(header, default=-1) + 1)
    return {
        "header": [
            header[index][0] if index in header else None for index in column_indices
        ],
        "rows": [[row.get(index) for index in column_indices] for row in rows if row],
    }
