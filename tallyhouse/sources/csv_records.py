"""Scan and parse a range of CSV bytes inside a Spark task.

Whether a comma or line break is a delimiter depends on the preceding quotes, and only odd-length
runs of quotes affect the quote state. At the start of a field, such a run toggles the state.
Anywhere else it either closes the open quoted field or is literal text, so the state after it is
always unquoted.
"""

from __future__ import annotations

import math
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from io import BufferedReader
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv

CHUNK_BYTES = 2 << 20
_IS_LINE_BREAK = np.isin(np.arange(256), list(b"\r\n"))
_IS_DELIMITER = np.isin(np.arange(256), list(b",\r\n"))


class ChunkStats(NamedTuple):
    """Constant-size statistics for a chunk of complete lines.

    ``widths`` holds ``(record index, comma count)`` for the first two records, and for the first
    later record whose count differs from the second's. The first record may have started before
    the chunk. ``open_commas`` counts the commas of a trailing record that continues after it.
    """

    in_quotes: bool = False
    n_bytes: int = 0
    is_utf8: bool = True
    open_commas: int = 0
    n_records: int = 0
    last_record_end: int = 0
    widths: tuple[tuple[int, int], ...] = ()

    def then(self, other: ChunkStats) -> ChunkStats:
        """Merge with the next chunk's stats, which must assume this chunk's final ``in_quotes``."""
        shifted_widths = [
            (self.n_records + index, n_commas if index else self.open_commas + n_commas)
            for index, n_commas in other.widths
        ]
        widths = [*self.widths, *shifted_widths]
        mismatched_widths = [width for width in widths[2:] if width[1] != widths[1][1]]
        return ChunkStats(
            other.in_quotes,
            self.n_bytes + other.n_bytes,
            self.is_utf8 and other.is_utf8,
            (
                other.open_commas
                if other.n_records
                else self.open_commas + other.open_commas
            ),
            self.n_records + other.n_records,
            (
                self.n_bytes + other.last_record_end
                if other.n_records
                else self.last_record_end
            ),
            (*widths[:2], *mismatched_widths[:1]),
        )

    @property
    def n_fields(self) -> int:
        return self.widths[0][1] + 1 if self.widths else 0

    @property
    def is_ragged(self) -> bool:
        return any(n_commas + 1 != self.n_fields for _, n_commas in self.widths)

    @property
    def problem(self) -> str | None:
        """The reason a complete file with these stats is unreadable, or None if it is valid."""
        if not self.is_utf8:
            return "not valid UTF-8"
        for index, n_commas in self.widths:
            if n_commas + 1 != self.n_fields:
                return f"record 0 has {self.n_fields} fields, but record {index} has {n_commas + 1}"
        return (
            f"a quote in record {self.n_records} is never closed"
            if self.in_quotes
            else None
        )


def skip_byte_order_mark(stream: BufferedReader) -> int:
    """Skip a leading UTF-8 BOM, if present, and return the number of bytes skipped."""
    return len(stream.read(len(BOM_UTF8))) if stream.peek(3).startswith(BOM_UTF8) else 0


def iter_line_chunks(
    stream: BufferedReader, n_bytes: float = math.inf, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[bytes]:
    """Yield the lines that start within the next ``n_bytes``, in newline-terminated chunks."""
    while n_bytes > 0 and (chunk := stream.read(min(chunk_bytes, n_bytes))):
        if not chunk.endswith(b"\n"):
            chunk += stream.readline()
        n_bytes -= len(chunk)
        yield chunk if chunk.endswith(b"\n") else chunk + b"\n"


class _Chunk:
    """A buffer of complete lines with an index of its quoted regions."""

    def __init__(self, lines: bytes, starts_in_quotes: bool):
        self.data = data = np.frombuffer(lines, np.uint8)
        quote_offsets = np.flatnonzero(data == ord('"'))
        # At offset 0, index -1 wraps to the final line feed, which acts as the previous line's end.
        run_starts, run_ends = (
            quote_offsets[data[quote_offsets + step] != ord('"')] for step in (-1, 1)
        )
        self._odd_runs = run_starts[(run_ends - run_starts) % 2 == 0]
        is_toggle = np.append(True, _IS_DELIMITER[data[self._odd_runs - 1]])
        n_toggles = is_toggle.cumsum() - (not starts_in_quotes)
        self._open_after = (
            n_toggles - np.maximum.accumulate(n_toggles * ~is_toggle)
        ) % 2 == 1
        self.ends_in_quotes = bool(self._open_after[-1])

    def _unquoted(self, mask: np.ndarray) -> np.ndarray:
        offsets = np.flatnonzero(mask)
        return offsets[~self._open_after[self._odd_runs.searchsorted(offsets)]]

    def commas(self) -> np.ndarray:
        return self._unquoted(self.data == ord(","))

    def record_ends(self) -> np.ndarray:
        """Return the offset after each line break that ends a record, ignoring empty lines."""
        line_breaks = self._unquoted(
            (self.data == ord("\n")) | (self.data == ord("\r"))
        )
        return line_breaks[~_IS_LINE_BREAK[self.data[line_breaks - 1]]] + 1


def _is_utf8(lines: bytes) -> bool:
    try:
        lines.decode()
    except UnicodeDecodeError:
        return False
    return True


def as_utf8(lines: bytes) -> bytes:
    """Transcode each non-UTF-8 line from Windows-1252, the encoding used by legacy programs."""
    if _is_utf8(lines):
        return lines
    return b"\n".join(
        line if _is_utf8(line) else line.decode("cp1252", "replace").encode()
        for line in lines.split(b"\n")
    )


def _compute_chunk_stats(lines: bytes, starts_in_quotes: bool) -> ChunkStats:
    chunk = _Chunk(lines, starts_in_quotes)
    comma_offsets = chunk.commas()
    record_ends = chunk.record_ends()
    boundaries = np.append(0, record_ends)
    commas_before = comma_offsets.searchsorted(boundaries)
    widths = commas_before[1:] - commas_before[:-1]
    sample_indices = [0, 1, *np.flatnonzero(widths[2:] != widths[1:2])[:1] + 2][
        : len(record_ends)
    ]
    return ChunkStats(
        chunk.ends_in_quotes,
        len(lines),
        _is_utf8(lines),
        len(comma_offsets) - int(commas_before[-1]),
        len(record_ends),
        int(boundaries[-1]),
        tuple((int(index), int(widths[index])) for index in sample_indices),
    )


def measure(chunks: Iterable[bytes], *starts_in_quotes: bool) -> list[ChunkStats]:
    """Compute stats over ``iter_line_chunks`` output for each initial quote state, in one pass."""
    totals = [ChunkStats(in_quotes) for in_quotes in starts_in_quotes]
    for lines in chunks:
        stats_by_state = {
            state: _compute_chunk_stats(lines, state)
            for state in {total.in_quotes for total in totals}
        }
        totals = [total.then(stats_by_state[total.in_quotes]) for total in totals]
    return totals


def _align_chunks_to_records(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Regroup chunks so that each ends on a record boundary."""
    pending, in_quotes = [], False
    for lines in chunks:
        chunk = _Chunk(lines, in_quotes)
        record_ends = chunk.record_ends()
        in_quotes = chunk.ends_in_quotes
        if len(record_ends):
            # Prepend an empty line so Arrow does not mistake a field's leading U+FEFF for a BOM.
            records = b"".join([b"\n", *pending, lines[: record_ends[-1]]])
            pending = [lines[record_ends[-1] :]]
            yield records
        elif in_quotes:
            pending.append(lines)


def _parse_records(records: bytes, n_fields: int) -> pa.Table:
    column_names = [str(index) for index in range(n_fields)]
    read_options = arrow_csv.ReadOptions(
        use_threads=False, block_size=len(records) + 1, column_names=column_names
    )
    parse_options = arrow_csv.ParseOptions(newlines_in_values=True)
    convert_options = arrow_csv.ConvertOptions(
        column_types=dict.fromkeys(column_names, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
    )
    return arrow_csv.read_csv(
        pa.BufferReader(records), read_options, parse_options, convert_options
    )


def parse_records(chunks: Iterable[bytes], n_fields: int) -> Iterator[pa.RecordBatch]:
    """Parse ``iter_line_chunks`` output into string columns, reading empty fields as null.

    The input must start on a record boundary. The buffer holds one chunk and grows only as needed
    to fit a single record.
    """
    for records in _align_chunks_to_records(chunks):
        yield from _parse_records(records, n_fields).to_batches()


def sift_records(chunks: Iterable[bytes], n_fields: int) -> Iterator[pa.RecordBatch]:
    """Parse a malformed file like ``parse_records``, transcoding its lines with ``as_utf8``.

    A record with the wrong field count keeps its position. Its fields are null and its raw text is
    stored in a trailing ``ragged`` column.
    """
    for records in _align_chunks_to_records(map(as_utf8, chunks)):
        chunk = _Chunk(records, False)
        boundaries = np.append(0, chunk.record_ends()).astype(np.int32)
        is_valid = np.diff(chunk.commas().searchsorted(boundaries)) == n_fields - 1
        valid_bytes = chunk.data[np.repeat(is_valid, np.diff(boundaries))].tobytes()
        # Arrow rejects input with no records, so append a dummy record.
        valid_table = _parse_records(
            b'\n%b""%b\n' % (valid_bytes, b"," * (n_fields - 1)), n_fields
        )
        raw_records = pa.StringArray.from_buffers(
            len(is_valid), *map(pa.py_buffer, (boundaries, records))
        )
        ragged = pc.utf8_trim(pc.if_else(is_valid, None, raw_records), "\r\n")
        aligned_table = valid_table.take(
            pa.array(is_valid.cumsum() - 1, mask=~is_valid)
        )
        yield from aligned_table.append_column("ragged", ragged).to_batches()
