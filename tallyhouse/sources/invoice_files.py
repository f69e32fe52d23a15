"""Decode invoice CSV files from the landing area, standalone or zipped, with per-file layouts.

For data records, ``part`` is ``headers`` or ``items`` and that part's columns are populated as
strings. Each file also produces one ``headers_lack`` or ``items_lack`` row, whose ``lacking`` column
lists the expected columns that are missing from the file.

Decoding is all-or-nothing per file. Each file is therefore streamed twice, once to validate it and
once to parse it, so a task holds only one chunk or one record in memory regardless of file size.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from io import BufferedReader
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal
from tallyhouse.operators.columns import normalize_column_name
from tallyhouse.schemas import (
    HEADER_CSV_NAMES,
    HEADER_FILE_SUFFIX,
    ITEM_CSV_NAMES,
    ITEM_FILE_SUFFIX,
)
from tallyhouse.sources.csv_records import (
    iter_line_chunks,
    measure,
    parse_records,
    skip_byte_order_mark,
)
from tallyhouse.sources.invoices import parse_headers, parse_items
from tallyhouse.sources.landing import (
    UNPACKING_ERRORS,
    UnreadableFileError,
    decode_files,
    unreadable_files,
)

FILE_SUFFIXES = {"headers": HEADER_FILE_SUFFIX, "items": ITEM_FILE_SUFFIX}
CSV_NAMES = {"headers": HEADER_CSV_NAMES, "items": ITEM_CSV_NAMES}
_COLUMNS = {**HEADER_CSV_NAMES, **ITEM_CSV_NAMES}
_RECORD_SCHEMA = pa.schema(
    {"part": pa.string(), "row_no": pa.int64(), "lacking": pa.list_(pa.string())}
    | dict.fromkeys(_COLUMNS, pa.string())
)


def _chunks_from_start(stream: BufferedReader) -> Iterator[bytes]:
    stream.seek(0)
    skip_byte_order_mark(stream)
    return iter_line_chunks(stream)


def _iter_decoded_batches(
    batches: Iterable[pa.RecordBatch], file_columns: list[str], part: str
) -> Iterator[pa.RecordBatch]:
    """Yield one row listing the file's missing columns, followed by its data records."""
    expected = CSV_NAMES[part]
    indices = {
        column: file_columns.index(name)
        for column, name in expected.items()
        if name in file_columns
    }
    missing_columns = [name for name in expected.values() if name not in file_columns]
    yield pa.RecordBatch.from_struct_array(
        pa.array(
            [{"part": f"{part}_lack", "lacking": missing_columns}],
            pa.struct(_RECORD_SCHEMA),
        )
    )

    row_no = 0
    for batch in batches:
        n_rows, nulls = len(batch), pa.nulls(len(batch), pa.string())
        columns = [
            pa.repeat(part, n_rows),
            pa.array(np.arange(row_no, row_no + n_rows)),
            pa.nulls(n_rows, pa.list_(pa.string())),
            *[
                batch.column(indices[column]) if column in indices else nulls
                for column in _COLUMNS
            ],
        ]
        yield pa.record_batch(columns, _RECORD_SCHEMA).slice(0 if row_no else 1)
        row_no += n_rows


def _validate_and_open_csv(
    stream: BufferedReader, part: str
) -> Iterator[pa.RecordBatch]:
    """Validate a CSV file and return a lazy iterator of its batches. Raise ``ValueError`` if invalid."""
    (stats,) = measure(_chunks_from_start(stream), False)
    if stats.problem:
        raise ValueError(f"in the {part}: {stats.problem}")
    batches = parse_records(_chunks_from_start(stream), stats.n_fields)
    first_batch = next(batches, None)
    key_column = CSV_NAMES[part]["access_key"]
    raw_names = (
        []
        if first_batch is None
        else [column[0].as_py() or "" for column in first_batch.columns]
    )
    file_columns = list(map(normalize_column_name, raw_names))
    if key_column not in file_columns:
        raise ValueError(f"the {part} have no column {key_column}")
    return _iter_decoded_batches(chain([first_batch], batches), file_columns, part)


def _decode_loose_file(stream: BufferedReader, part: str) -> Iterator[pa.RecordBatch]:
    try:
        return _validate_and_open_csv(stream, part)
    except ValueError as error:
        raise UnreadableFileError("unreadable_csv", error) from error


def decode_archive(stream: BufferedReader) -> Iterator[pa.RecordBatch]:
    """Decode a ZIP archive by reading its central directory, then seeking to each CSV member."""
    try:
        archive = zipfile.ZipFile(stream)
    except UNPACKING_ERRORS as error:
        raise UnreadableFileError("broken_archive", error) from error
    members = {}
    for part, suffix in FILE_SUFFIXES.items():
        matches = [
            member for member in archive.infolist() if member.filename.endswith(suffix)
        ]
        if len(matches) != 1:
            raise UnreadableFileError(
                "wrong_members", f"{len(matches)} members end in {suffix}"
            )
        members[part] = matches[0]
    try:
        return chain(
            *[
                _validate_and_open_csv(archive.open(info), part)
                for part, info in members.items()
            ]
        )
    except UNPACKING_ERRORS as error:
        raise UnreadableFileError("unreadable_member", error) from error


def is_archive() -> Column:
    """Return a predicate matching paths that end in ``.zip`` (case-insensitive)."""
    return F.col("path").rlike(r"(?i)\.zip\z")


def scan_zipped_csv(files_df: DataFrame) -> DataFrame:
    """Decode both CSV members of each ``.zip`` file for ``InvoiceFiles``, without extracting to disk."""
    return decode_files(files_df.where(is_archive()), decode_archive, _RECORD_SCHEMA)


def scan_loose_csv(files_df: DataFrame) -> DataFrame:
    """Decode each standalone header and item CSV file for ``InvoiceFiles``."""
    path = F.col("path")
    csv_files_df = files_df.where(
        path.endswith(HEADER_FILE_SUFFIX) | path.endswith(ITEM_FILE_SUFFIX)
    )
    part_expr = f"if(endswith(path, {literal(HEADER_FILE_SUFFIX)}), 'headers', 'items')"
    return decode_files(csv_files_df, _decode_loose_file, _RECORD_SCHEMA, [part_expr])


@dataclass(frozen=True)
class InvoiceFiles:
    """Typed views of decoded files. Materialize ``decoded`` first, or each view decodes them again."""

    decoded: DataFrame

    def raw(self, part: str) -> DataFrame:
        """Return the ``headers`` or ``items`` records with their values as unparsed strings."""
        records_df = self.decoded.where(f"part = '{part}'")
        return records_df.selectExpr("path", "modified_at", "row_no", *CSV_NAMES[part])

    @property
    def headers(self) -> DataFrame:
        return parse_headers(self.raw("headers"))

    @property
    def items(self) -> DataFrame:
        return parse_items(self.raw("items"))

    @property
    def unusable(self) -> DataFrame:
        return unreadable_files(self.decoded)
