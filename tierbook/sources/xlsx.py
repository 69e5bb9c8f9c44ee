"""Read the first worksheet of an xlsx file (ECMA-376) as rows of strings. Runs inside Spark tasks."""

from __future__ import annotations

import datetime
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# IDs of the built-in date formats, including the East Asian ones.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, 50, 51, 54, 57, 58}

_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def _iter_elements(
    archive: zipfile.ZipFile, part: str | None, tag: str
) -> Iterator[Element]:
    """Stream the elements matching `tag` in any namespace, clearing each one after use."""
    if part is None:
        return
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith("}" + tag):
                yield element
                element.clear()


def _extract_text(element: Element) -> str:
    """Extract the plain or rich text of an element, excluding phonetic guides."""
    text = "".join(
        run.text or "" for run in element.findall("{*}t") + element.findall("{*}r/{*}t")
    )
    return _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _is_date_format(format_code: str) -> bool:
    letters = set(_FORMAT_LITERAL_PATTERN.sub("", format_code).lower())
    return bool(letters & {"y", "d"}) or ("m" in letters and not letters & {"h", "s"})


def _read_date_styles(archive: zipfile.ZipFile, part: str | None) -> set[str]:
    """Return the indexes of the cell styles that format numbers as dates."""
    if part is None:
        return set()
    styles = ElementTree.fromstring(archive.read(part))
    is_date = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        is_date[custom_format.get("numFmtId")] = _is_date_format(
            custom_format.get("formatCode", "")
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index) for index, style in cell_styles if is_date.get(style.get("numFmtId"))
    }


def _format_serial_date(serial: str, uses_1904_epoch: bool) -> str:
    """Format an Excel serial date as `yyyy-MM-dd`. Out-of-range values are returned unchanged."""
    days = float(serial)
    # The 1900 date system counts the nonexistent 29 February 1900 as day 60.
    epoch = (
        datetime.date(1904, 1, 1)
        if uses_1904_epoch
        else datetime.date(1899, 12, 31 if days < 60 else 30)
    )
    if not 0 <= days < (datetime.date.max - epoch).days + 1:
        return serial
    return (epoch + datetime.timedelta(days=int(days))).isoformat()


def _column_index(address: str) -> int:
    index = 0
    for letter in re.fullmatch("([A-Z]{1,3})[0-9]*", address)[1]:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def read_first_tab(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Yield `(row_no, cells)` for each non-empty row. Rows and columns are zero-based; empty cells are None."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    parts = {}
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        part = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip("/")
        parts[rel.get("Id")] = parts[posixpath.basename(rel.get("Type"))] = part
    sheet_rel_id = next(
        value
        for name, value in workbook.find("{*}sheets/{*}sheet").items()
        if name.endswith("}id")
    )
    uses_1904_epoch = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.iterfind("{*}workbookPr")
    )
    shared_strings = [
        _extract_text(item)
        for item in _iter_elements(archive, parts.get("sharedStrings"), "si")
    ]
    date_styles = _read_date_styles(archive, parts.get("styles"))

    def read_cell_text(cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw = cell.findtext(cell.tag[:-1] + "v")
        if cell_type == "inlineStr":
            return "".join(_extract_text(child) for child in cell)
        if not raw:
            return None
        if cell_type == "s":
            return shared_strings[int(raw)]
        if cell_type == "b":
            return "FALSE" if raw in ("0", "false") else "TRUE"
        if cell_type == "d":
            return raw.partition("T")[0]
        return (
            _format_serial_date(raw, uses_1904_epoch)
            if cell_type == "n" and cell.get("s", "0") in date_styles
            else raw
        )

    row_no = -1
    for row in _iter_elements(archive, parts[sheet_rel_id], "row"):
        row_no = int(row.get("r", row_no + 2)) - 1
        column, values = -1, {}
        for cell in row:
            column = _column_index(cell.get("r")) if cell.get("r") else column + 1
            if text := read_cell_text(cell):
                values[column] = text
        if values:
            yield row_no, [values.get(column) for column in range(max(values) + 1)]
