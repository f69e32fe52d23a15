"""Recover records from invoice archives that fail strict decoding.

A damaged archive is scanned sequentially in the same task that failed to decode it. It is
*complete* if both CSV members pass their checksums and all their records parse, meaning it only
lacked its central directory or was encoded in Windows-1252. Otherwise the recovered records
identify the invoices it contained, but any of them may be missing items or a later header record.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from io import BufferedReader
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.operators.columns import normalize_column_name
from tallyhouse.sources.csv_records import measure, sift_records
from tallyhouse.sources.invoice_files import (
    CSV_NAMES,
    FILE_SUFFIXES,
    InvoiceFiles,
    decode_archive,
    is_archive,
)
from tallyhouse.sources.landing import UnreadableFileError, decode_files
from tallyhouse.sources.zip_members import (
    ZipMember,
    iter_member_line_chunks,
    iter_members,
)
from tallyhouse.storage import materialize

_BENIGN_FINDING = "recoded"
_SCHEMA = pa.schema(
    {"status": pa.string(), "findings": pa.string(), "is_complete": pa.bool_()}
    | {"part": pa.string(), "row_no": pa.int64(), "ragged": pa.string()}
    | dict.fromkeys(chain(*CSV_NAMES.values()), pa.string())
)

RecordIterator = Iterator[dict[str, pa.Array | np.ndarray]]


def _build_record_batch(n_rows: int, values: dict) -> pa.RecordBatch:
    """Build a ``_SCHEMA`` batch from arrays and scalars, filling missing columns with nulls."""

    def build_column(field: pa.Field) -> pa.Array:
        value = values.get(field.name)
        is_array = isinstance(value, pa.Array | np.ndarray)
        return value if is_array else pa.repeat(pa.scalar(value, field.type), n_rows)

    return pa.record_batch([build_column(field) for field in _SCHEMA], _SCHEMA)


def _map_record_columns(
    batches: Iterator[pa.RecordBatch], column_indices: dict[str, int]
) -> RecordIterator:
    row_no = 0
    for batch in batches:
        records, end = batch.slice(0 if row_no else 1), row_no + len(batch)
        columns = {
            name: records.column(index) for name, index in column_indices.items()
        }
        yield columns | {
            "row_no": np.arange(end - len(records), end),
            "ragged": records["ragged"],
        }
        row_no = end


def _salvage_part(
    stream: BufferedReader, members: list[ZipMember], part: str
) -> tuple[list[str], RecordIterator]:
    """Return the findings for an archive's headers or items CSV, and a lazy record iterator."""
    part_members = [
        member for member in members if member.name.endswith(FILE_SUFFIXES[part])
    ]
    if len(part_members) != 1:
        return ["repeated" if part_members else "missing"], iter(())
    (member,) = part_members
    (stats,) = measure(iter_member_line_chunks(stream, member), False)
    batches = sift_records(iter_member_line_chunks(stream, member), stats.n_fields)
    first_batch = next(batches, None)
    raw_names = (
        []
        if first_batch is None
        else [column[0].as_py() or "" for column in first_batch.columns[:-1]]
    )
    names = list(map(normalize_column_name, raw_names))
    column_indices = {
        target: names.index(source)
        for target, source in CSV_NAMES[part].items()
        if source in names
    }
    has_key = "access_key" in column_indices
    checks = {
        member.damage: member.damage,
        "no_key": not has_key and (raw_names or not member.damage),
        "ragged": stats.is_ragged,
        "unclosed_quote": stats.in_quotes and not member.damage,
        _BENIGN_FINDING: not stats.is_utf8,
    }
    records = (
        _map_record_columns(chain([first_batch], batches), column_indices)
        if has_key
        else iter(())
    )
    return [finding for finding, applies in checks.items() if applies], records


def _salvage_archive(stream: BufferedReader, status: str) -> Iterator[pa.RecordBatch]:
    members = [
        member
        for member in iter_members(stream)
        if member.name.endswith(tuple(FILE_SUFFIXES.values()))
    ]
    parts = {part: _salvage_part(stream, members, part) for part in FILE_SUFFIXES}
    findings = [
        f"{part}:{finding}"
        for part, (part_findings, _) in parts.items()
        for finding in part_findings
    ]
    metadata = {
        "status": status,
        "is_complete": all(finding.endswith(_BENIGN_FINDING) for finding in findings),
    }
    yield _build_record_batch(1, metadata | {"findings": ",".join(findings)})
    for part, (_, records) in parts.items():
        for columns in records:
            yield _build_record_batch(
                len(columns["row_no"]), metadata | columns | {"part": part}
            )


def decode_or_salvage(stream: BufferedReader) -> Iterator[pa.RecordBatch]:
    """Yield an archive's records. If it is damaged, salvage them and add one ``findings`` row."""
    try:
        batches = decode_archive(stream)
    except UnreadableFileError as error:
        yield from _salvage_archive(stream, error.problem)
        return
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns))
        yield _build_record_batch(
            len(batch), columns | {"status": "ok", "is_complete": True}
        )


@dataclass(frozen=True)
class SalvagedArchives:
    """Views over the records of every archive in a landing area, whether valid or damaged."""

    decoded: DataFrame

    @classmethod
    def of(cls, files_df: DataFrame) -> SalvagedArchives:
        return cls(
            materialize(
                decode_files(files_df.where(is_archive()), decode_or_salvage, _SCHEMA)
            )
        )

    @property
    def complete(self) -> InvoiceFiles:
        """Valid archives, plus damaged archives that were recovered without data loss."""
        return InvoiceFiles(self.decoded.where("is_complete"))

    @property
    def damaged(self) -> InvoiceFiles:
        """The well-formed records of all damaged archives."""
        return InvoiceFiles(self.decoded.where("status != 'ok' AND ragged IS NULL"))

    @property
    def findings(self) -> DataFrame:
        """One row per damaged archive, with its strict-decoding ``status`` and salvage ``findings``.

        Each finding is ``headers`` or ``items``, a colon, and one of ``missing``, ``repeated``,
        ``cut_off``, ``corrupt``, ``no_key``, ``ragged``, ``unclosed_quote`` or ``recoded``.
        """
        findings_df = self.decoded.where("findings IS NOT NULL")
        return findings_df.select(
            "path", "modified_at", "status", "findings", "is_complete"
        )

    @property
    def ragged_records(self) -> DataFrame:
        ragged_df = self.decoded.where("ragged IS NOT NULL")
        return ragged_df.selectExpr("path", "part", "row_no", "ragged AS text")
