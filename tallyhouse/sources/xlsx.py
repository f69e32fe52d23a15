"""Streaming reader for one worksheet of an XLSX file (ECMA-376), for use inside a Spark task."""

from __future__ import annotations

import posixpath
import re
import zipfile
from collections.abc import Collection, Iterator
from datetime import date, timedelta
from functools import reduce
from typing import BinaryIO
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring

# Number format IDs that the standard predefines as dates.
_BUILT_IN_DATE_FORMATS = {
    *range(14, 18),
    22,
    *range(27, 32),
    *range(34, 37),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")
_BYTES_PER_READ = 16_384

EXCEL_EPOCH = date(1899, 12, 30)
_EXCEL_EPOCH_1904 = date(1904, 1, 1)
# Excel treats 1900 as a leap year, so serials up to this one must be shifted forward by a day.
_LAST_SERIAL_BEFORE_LEAP_DAY = 59


def _stream_children(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[Element]:
    """Yield an element's children as they are parsed, without retaining them in memory."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part) as stream:
        while data := stream.read(_BYTES_PER_READ):
            parser.feed(data)
            for parent in document.findall(parent_path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    for parent in document.findall(parent_path):
        yield from parent


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the parts referenced by ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for rel in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        parts[rel.attrib["Id"]] = parts[rel.attrib["Type"].rpartition("/")[2]] = target
    return parts


def _is_date_format(format_code: str) -> bool:
    symbols = set(_FORMAT_LITERALS.sub("", format_code).lower())
    return bool(symbols & {"d", "y"}) or ("m" in symbols and not symbols & {"h", "s"})


class _ColumnIndexCache(dict):
    """Memoized mapping from column letters to zero-based column indexes."""

    def __missing__(self, letters: str) -> int:
        if not re.fullmatch("[A-Z]{1,3}", letters):
            raise ValueError(f"no such column: {letters}")
        self[letters] = (
            reduce(lambda acc, letter: acc * 26 + ord(letter) - 64, letters, 0) - 1
        )
        return self[letters]


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile, sheet_index: int):
        self.archive = archive
        workbook_part = "xl/workbook.xml"
        if workbook_part not in archive.namelist():
            workbook_part = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook_part)
        workbook = fromstring(archive.read(workbook_part))
        self.ns = workbook.tag.removesuffix("workbook")

        sheet = workbook.findall(f"{self.ns}sheets/{self.ns}sheet")[sheet_index]
        self.sheet = parts[
            [value for key, value in sheet.items() if key.endswith("}id")][0]
        ]
        properties = workbook.find(f"{self.ns}workbookPr")
        self.from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self.date_styles = (
            self._date_styles(parts["styles"]) if "styles" in parts else set()
        )
        self.text_tag, self.run_tag = f"{self.ns}t", f"{self.ns}r"
        self.cell_tags = [self.ns + name for name in ("c", "v", "is")]
        self.column_numbers = _ColumnIndexCache()
        self.strings = []
        if "sharedStrings" in parts:
            entries = _stream_children(archive, parts["sharedStrings"], f"{self.ns}sst")
            self.strings = [self._string(entry) for entry in entries]

    def _date_styles(self, part: str) -> set[str]:
        styles = fromstring(self.archive.read(part))
        is_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
        for fmt in styles.iterfind(f"{self.ns}numFmts/{self.ns}numFmt"):
            is_date[int(fmt.attrib["numFmtId"])] = _is_date_format(
                fmt.get("formatCode", "")
            )
        formats = styles.iterfind(f"{self.ns}cellXfs/{self.ns}xf")
        return {
            str(i)
            for i, xf in enumerate(formats)
            if is_date.get(int(xf.get("numFmtId", 0)))
        }

    def _string(self, entry: Element) -> str:
        text = entry.findtext(self.text_tag, "")
        for run in entry.findall(self.run_tag):
            text += run.findtext(self.text_tag, "")
        if "_x" not in text:
            return text
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _date(self, raw: str) -> str:
        try:
            serial = int(float(raw) // 1)
            if self.from_1904:
                return (_EXCEL_EPOCH_1904 + timedelta(serial)).isoformat()
            before_leap_day = 0 < serial <= _LAST_SERIAL_BEFORE_LEAP_DAY
            return (EXCEL_EPOCH + timedelta(serial + before_leap_day)).isoformat()
        except (OverflowError, ValueError):
            return raw

    def _stored_text(self, cell: Element, raw: str) -> str:
        cell_type = cell.get("t", "n")
        if cell_type == "n":
            return self._date(raw) if cell.get("s", "0") in self.date_styles else raw
        if cell_type == "s":
            return self.strings[int(raw)]
        return raw.partition("T")[0] if cell_type == "d" else raw

    def _texts(
        self, row: Element, columns: Collection[int] | None = None
    ) -> dict[int, str]:
        """Return a row's non-empty values by column index, limited to ``columns`` if given."""
        cell_tag, value_tag, inline_tag = self.cell_tags
        values = {}
        col_idx = -1
        column_indexes = self.column_numbers
        for cell in row.findall(cell_tag):
            cell_ref = cell.get("r")
            col_idx = (
                column_indexes[cell_ref.rstrip("0123456789")]
                if cell_ref
                else col_idx + 1
            )
            if columns is not None and col_idx not in columns:
                continue
            if text := cell.findtext(value_tag):
                text = self._stored_text(cell, text)
            elif (entry := cell.find(inline_tag)) is not None:
                text = self._string(entry)
            if text:
                values[col_idx] = text
        return values

    def rows(
        self, headings: Collection[str] | None
    ) -> Iterator[tuple[int, list[str | None]]]:
        row_idx = -1
        columns = None if headings is None else []
        for row in _stream_children(self.archive, self.sheet, f"*/{self.ns}sheetData"):
            row_idx = int(row.get("r", row_idx + 2)) - 1
            if row_idx == 0 and headings is not None:
                columns = sorted(
                    i for i, text in self._texts(row).items() if text in headings
                )
            values = self._texts(row, columns)
            if columns is None:
                if values:
                    yield row_idx, list(map(values.get, range(max(values) + 1)))
            elif values or self._texts(row):
                yield row_idx, list(map(values.get, columns))


def iter_sheet_rows(
    file: BinaryIO | str, sheet_index: int = 0, headings: Collection[str] | None = None
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield ``(row index, cell values)`` for each non-empty row of a worksheet.

    Sheet, row and column indexes are zero-based. Values are strings: the cell's text, its raw
    number, or ``YYYY-MM-DD`` for a date-formatted number. Missing cells and empty strings become
    ``None``. If ``headings`` is given, the same rows are yielded, but only with the columns whose
    header in row 0 is listed.
    """
    with zipfile.ZipFile(file) as archive:
        yield from _Workbook(archive, sheet_index).rows(headings)
