"""Export rows as XLSX workbooks, one per group.

Spark sorts the rows and renders their XML. Each task only streams that XML into a ZIP archive on
the shared file system, so no workbook is ever held in memory.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any, BinaryIO
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, DateType, NumericType, StringType

from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.functions.text import sentence
from tallyhouse.operators.columns import derive_columns, union_all
from tallyhouse.operators.joins import deduplicate_with_counts, skew_safe_join
from tallyhouse.operators.ordering import OrderedGroups, running_sum
from tallyhouse.sinks.tables import VersionedFolder
from tallyhouse.sources.landing import with_file_location
from tallyhouse.sources.xlsx import EXCEL_EPOCH
from tallyhouse.storage import SharedPath, materialize
from tallyhouse.task_files import publish_file

# Excel allows 1,048,576 rows per sheet, one of which is the header row.
ROWS_PER_SHEET = 1_048_575

_MANIFEST = pa.schema(
    {
        "owner": pa.string(),
        "path": pa.string(),
        "n_rows": pa.int64(),
        "n_sheets": pa.int32(),
    }
)

# Row number placeholder, substituted at write time. It cannot occur in escaped cell text.
_ROW_NUMBER = "<>"
_FIRST_SERIAL_DATE = date(1900, 3, 1)
# Characters that XML cannot represent are escaped as ``_xHHHH_``, as is text matching that form.
_NEEDS_ESCAPE = r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9a-fA-F]{4})"
_TEXT_CELL = '<c r="{}" t="inlineStr"><is><t xml:space="preserve">{}</t></is></c>'
_NUMBER_CELL = '<c r="{}"><v>{}</v></c>'
_DATE_CELL = '<c r="{}" s="1"><v>{}</v></c>'

# A minimal ECMA-376 package, with style 1 for dates. ``{}`` is the placeholder for sheet entries.
_SCHEMAS = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMAS}/spreadsheetml/2006/main"
_LINKS = f"{_SCHEMAS}/officeDocument/2006/relationships"
_TYPES = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_PLAIN_STYLE = 'fontId="0" fillId="0" borderId="0"'
_SHEET_PART = "worksheets/sheet{0}.xml"
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMAS}/package/2006/content-types">'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_TYPES}.sheet.main+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_TYPES}.styles+xml"/>'
        "{}</Types>"
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_LINKS}/officeDocument" Target="xl/workbook.xml"/>'
        "</Relationships>"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><sheets>{{}}</sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">'
        f'<Relationship Id="rId0" Type="{_LINKS}/styles" Target="styles.xml"/>'
        "{}</Relationships>"
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_MAIN}">'
        '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="2"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill></fills>'
        '<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>'
        f'<cellStyleXfs count="1"><xf numFmtId="0" {_PLAIN_STYLE}/></cellStyleXfs>'
        f'<cellXfs count="2"><xf numFmtId="0" {_PLAIN_STYLE} xfId="0"/>'
        f'<xf numFmtId="14" {_PLAIN_STYLE} xfId="0" applyNumberFormat="1"/></cellXfs>'
        '<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles>'
        "</styleSheet>"
    ),
}
_SHEET_ENTRIES = {
    "[Content_Types].xml": (
        f'<Override PartName="/xl/{_SHEET_PART}" ContentType="{_TYPES}.worksheet+xml"/>'
    ),
    "xl/workbook.xml": '<sheet name="Sheet{0}" sheetId="{0}" r:id="rId{0}"/>',
    "xl/_rels/workbook.xml.rels": (
        f'<Relationship Id="rId{{0}}" Type="{_LINKS}/worksheet" Target="{_SHEET_PART}"/>'
    ),
}


def _cell_reference(col_index: int) -> str:
    letters = ""
    while col_index >= 0:
        letters = chr(ord("A") + col_index % 26) + letters
        col_index = col_index // 26 - 1
    return letters + _ROW_NUMBER


def _cell_xml(col_index: int, name: str, kind: DataType) -> str:
    """Build the SQL expression for a cell's XML. Null values yield null, which omits the cell."""
    cell_ref = literal(_cell_reference(col_index))
    if isinstance(kind, NumericType):
        return sentence.sql(_NUMBER_CELL, cell_ref, name)
    if isinstance(kind, DateType):
        date_cell = sentence.sql(
            _DATE_CELL, cell_ref, f"datediff({name}, {literal(EXCEL_EPOCH)})"
        )
        text_cell = sentence.sql(_TEXT_CELL, cell_ref, name)
        return f"if({name} >= {literal(_FIRST_SERIAL_DATE)}, {date_cell}, {text_cell})"
    text_expr = f"string({name})"
    for char in "&<>":
        text_expr = f"replace({text_expr}, '{char}', '{escape(char)}')"
    return sentence.sql(_TEXT_CELL, cell_ref, text_expr)


def _escape_characters(xml: str) -> str:
    return re.sub(_NEEDS_ESCAPE, lambda match: f"_x{ord(match[0]):04X}_", xml)


def _split_into_sheets(
    header_row: str, rows_xml: Iterator[str], max_rows: int
) -> Iterator[Iterable[str]]:
    """Split rows into sheets that each start with the header row. Empty input yields one sheet."""
    yield chain([header_row], islice(rows_xml, max_rows))
    for first_row in rows_xml:
        yield chain([header_row, first_row], islice(rows_xml, max_rows - 1))


def _write_sheet(part: BinaryIO, rows_xml: Iterable[str]) -> int:
    row_no = 0
    with io.TextIOWrapper(part, "utf-8", newline="") as sheet:
        sheet.write(f'<worksheet xmlns="{_MAIN}"><sheetData>')
        for row_no, cells in enumerate(rows_xml, start=1):
            sheet.write(
                f'<row r="{row_no}">{cells.replace(_ROW_NUMBER, str(row_no))}</row>'
            )
        sheet.write("</sheetData></worksheet>")
    return row_no


def _write_package(target: BinaryIO, sheets: Iterable[Iterable[str]]) -> list[int]:
    """Write a workbook from the cell XML of each sheet's rows and return the per-sheet row counts."""
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as package:
        row_counts = [
            _write_sheet(
                package.open(f"xl/{_SHEET_PART.format(sheet_no)}", "w"), rows_xml
            )
            for sheet_no, rows_xml in enumerate(sheets, start=1)
        ]
        for name, xml in _FIXED_PARTS.items():
            entries = map(
                _SHEET_ENTRIES.get(name, "").format, range(1, len(row_counts) + 1)
            )
            package.writestr(name, xml.format("".join(entries)))
    return row_counts


def _write_files(
    xml_df: DataFrame,
    headings: Iterable[str],
    root: SharedPath,
    staging_dir: SharedPath,
    max_rows: int,
) -> DataFrame:
    """Write workbooks under ``root`` and return their manifest.

    ``xml_df`` has the columns ``(owner, path, xml, needs_escape)``. Each file's rows must be
    contiguous.
    """
    staging_dir.make_folder()
    output_uri = root.qualified()
    staging_uri = staging_dir.qualified()
    header_row = "".join(
        _TEXT_CELL.format(_cell_reference(col_index), escape(text))
        for col_index, text in enumerate(headings)
    )

    def iter_rows_xml(file_rows: Iterable[tuple]) -> Iterator[str]:
        for _, _, xml, needs_escape in file_rows:
            if xml is not None:
                yield _escape_characters(xml) if needs_escape else xml

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        manifest_rows = []
        for (owner, path), file_rows in groupby(rows, itemgetter(0, 1)):
            sheets = _split_into_sheets(header_row, iter_rows_xml(file_rows), max_rows)
            with publish_file(f"{output_uri}/{path}", staging_uri) as stream:
                row_counts = _write_package(stream, sheets)
            counts = {
                "n_rows": sum(row_counts) - len(row_counts),
                "n_sheets": len(row_counts),
            }
            manifest_rows.append({"owner": owner, "path": path, **counts})
        yield pa.RecordBatch.from_pylist(manifest_rows, _MANIFEST)

    return xml_df.mapInArrow(write_partition, from_arrow_schema(_MANIFEST))


def _assign_file_numbers(
    df: DataFrame, key: str, order_by: Sequence[str], max_rows: int
) -> DataFrame:
    """Add ``_volume``, the 1-based file number. Only groups above ``max_rows`` need ranking."""
    oversized_keys_df = (
        deduplicate_with_counts(df.select(key), "n")
        .where(f"n > {max_rows:d}")
        .select(key)
    )
    if oversized_keys_df.isEmpty():
        return derive_columns(df, _volume="1")
    small_df = skew_safe_join(df, oversized_keys_df, [key], "anti", nulls_match=True)
    large_df = skew_safe_join(df, oversized_keys_df, [key], "semi", nulls_match=True)
    # Add a stable tiebreaker so that rows with equal sort keys can be split into blocks.
    large_df = materialize(large_df.withColumn("_tie", F.monotonically_increasing_id()))
    ordered_groups = OrderedGroups.of(large_df, [key], [*order_by, "_tie"])
    ranked_df = ordered_groups.with_columns(_rank=running_sum("1")).rows
    numbered_df = ranked_df.selectExpr(
        *df.columns, f"(_rank - 1) div {max_rows:d} + 1 AS _volume"
    )
    return numbered_df.unionByName(derive_columns(small_df, _volume="1"))


def write_workbooks(
    df: DataFrame,
    headings: Mapping[str, str],
    root: SharedPath,
    staging_dir: SharedPath,
    *,
    group_by: str,
    file_path: str,
    order_by: Sequence[str],
    groups: DataFrame | None = None,
    rows_per_sheet: int = ROWS_PER_SHEET,
    one_sheet_each: bool = False,
) -> DataFrame:
    """Write one workbook per group and return a manifest (see ``WorkbookFolder.manifest``).

    Writing is lazy: files are created when the result is evaluated, and each is moved out of
    ``staging_dir`` once complete. ``df`` is read more than once, so it should be materialized.

    ``headings`` maps column names to header labels. ``file_path`` is a SQL expression for each
    group's unique path relative to ``root``. A group that exceeds one sheet continues on additional
    sheets or, with ``one_sheet_each``, in ``NAME.2.xlsx`` and so on. Every key in ``groups`` gets a
    workbook even if it has no rows.
    """
    if not 0 < rows_per_sheet <= ROWS_PER_SHEET:
        raise ValueError(
            f"A sheet holds 1 to {ROWS_PER_SHEET} rows, not {rows_per_sheet}"
        )
    column_types = {name: df.schema[name].dataType for name in headings}
    cell_exprs = [
        _cell_xml(col_index, *column)
        for col_index, column in enumerate(column_types.items())
    ]
    text_exprs = [
        "''",
        *[name for name, kind in column_types.items() if isinstance(kind, StringType)],
    ]
    stem = rf"regexp_replace({file_path}, r'(?i)\.xlsx\z', '')"
    output_columns = alias_columns(
        owner=f"string({group_by})",
        path=f"if(_volume = 1, {file_path}, concat_ws('.', {stem}, string(_volume), 'xlsx'))",
        xml=f"if(_is_row, concat_ws('', {', '.join(cell_exprs)}), NULL)",
        needs_escape=f"concat_ws(' ', {', '.join(text_exprs)}) RLIKE {literal(_NEEDS_ESCAPE)}",
    )
    if one_sheet_each:
        numbered_df = derive_columns(
            _assign_file_numbers(df, group_by, order_by, rows_per_sheet), _is_row="true"
        )
    else:
        numbered_df = derive_columns(df, _volume="1", _is_row="true")
    if groups is not None:
        numbered_df = union_all(
            [numbered_df, groups.selectExpr(group_by, "1 AS _volume")]
        )

    # Files are costly to write for their size, so set the partition count to stop AQE coalescing.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    xml_df = (
        numbered_df.repartition(n_partitions, group_by, "_volume")
        .sortWithinPartitions(group_by, "_volume", *order_by)
        .select(*output_columns)
    )
    return _write_files(xml_df, headings.values(), root, staging_dir, rows_per_sheet)


class WorkbookFolder(VersionedFolder):
    """A set of exported workbooks that is published and replaced atomically."""

    def replace(
        self,
        df: DataFrame,
        headings: Mapping[str, str],
        *,
        group_by: str,
        **write_options: Any,
    ) -> DataFrame:
        """Write a new version with ``write_workbooks`` and return its manifest."""
        with self.new_version() as version_dir:
            files_dir = version_dir / "files"
            staging_dir = version_dir / "_drafts"
            files_dir.make_folder()
            manifest_df = write_workbooks(
                df, headings, files_dir, staging_dir, group_by=group_by, **write_options
            )
            manifest_df.write.parquet(str(version_dir / "manifest"))
        return self.manifest().withColumnRenamed("owner", group_by)

    def manifest(self) -> DataFrame:
        """Return each workbook's ``owner`` (group key), relative ``path``, ``n_rows``, ``n_sheets``."""
        reader = self.root.spark.read.schema(from_arrow_schema(_MANIFEST))
        return reader.parquet(str(self.current_folder() / "manifest"))

    def locations(self) -> DataFrame:
        """Return the manifest with each workbook's full ``location`` added."""
        return with_file_location(self.files_folder(), self.manifest())

    def files_folder(self) -> SharedPath:
        """Return the directory containing the current version's workbooks."""
        return self.current_folder() / "files"
