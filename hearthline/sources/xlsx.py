"""Read cell values from an .xlsx workbook."""

import posixpath
import re
from collections.abc import Iterator
from io import BytesIO
from xml.etree import ElementTree
from zipfile import ZipFile

# OOXML escape sequence for control characters and literal underscores.
_ESCAPE = re.compile(r"_x(00[0-9A-Fa-f]{2})_")

# A cell's value as a string, and whether the workbook stores it as text.
Cell = tuple[str, bool]


def read_xlsx_cells(content: bytes) -> list[dict[int, Cell]]:
    """Return the first sheet's rows in order, each as a mapping from column index to non-empty cell."""
    archive = ZipFile(BytesIO(content))
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    rels = _read_relationships(archive, workbook_path)
    first_sheet = _read_xml(archive, workbook_path).find("{*}sheets/{*}sheet")
    sheet_path = next(
        rels[value] for name, value in first_sheet.items() if name.endswith("}id")
    )
    shared_strings = (
        [_extract_text(item) for item in _read_xml(archive, rels["sharedStrings"])]
        if "sharedStrings" in rels
        else []
    )

    rows, row_number = {}, 0
    for row in _iter_rows(archive, sheet_path):
        row_number = int(row.get("r", row_number + 1))
        cells = rows.setdefault(row_number, {})
        column_index = -1
        for element in row.iterfind("{*}c"):
            column_index = (
                _column_index(element.get("r"))
                if element.get("r")
                else column_index + 1
            )
            if (cell := _parse_cell(element, shared_strings))[0]:
                cells[column_index] = cell
    return [rows[number] for number in sorted(rows)]


def _iter_rows(archive: ZipFile, sheet_path: str) -> Iterator[ElementTree.Element]:
    """Yield a sheet's row elements incrementally. The full XML tree would take many times the file size in memory."""
    with archive.open(sheet_path) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == "row":
                yield element
                element.clear()


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the archive paths of a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = {}
    for rel in _read_xml(archive, posixpath.join(folder, "_rels", f"{name}.rels")):
        target = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
            "/"
        )
        rels[rel.get("Id")] = rels[rel.get("Type", "").rpartition("/")[2]] = target
    return rels


def _parse_cell(element: ElementTree.Element, shared_strings: list[str]) -> Cell:
    cell_type = element.get("t")
    value = element.findtext("{*}v", "")
    if cell_type == "inlineStr":
        return "".join(_extract_text(item) for item in element.iterfind("{*}is")), True
    if cell_type == "s" and value:
        return shared_strings[int(value)], True
    if cell_type == "b" and value:
        return ("TRUE" if value == "1" else "FALSE"), False
    return value, cell_type == "str"


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic runs."""
    text = "".join(
        run.text or "" for run in [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    )
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(cell_ref: str) -> int:
    """Convert a cell reference to a 0-based column index, e.g. 0 for 'A7' and 26 for 'AA7'."""
    number = 0
    for letter in re.fullmatch(r"([A-Z]{1,3})[0-9]*", cell_ref)[1]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _read_xml(archive: ZipFile, part: str) -> ElementTree.Element:
    return ElementTree.fromstring(archive.read(part))
