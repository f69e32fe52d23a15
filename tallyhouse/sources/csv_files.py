"""Read CSV files of any size in parallel splits, even when quoted fields contain line breaks.

Spark's built-in reader cannot split a file in multiline mode, and it accepts ragged records and
unclosed quotes. This reader first summarizes each split twice, assuming it starts outside and
inside quotes. A prefix scan over a file's summaries selects the correct ones, which determine
whether the file is readable and where its record boundaries are. Tasks then parse the byte ranges
between those boundaries, so only the summaries are shuffled.

A malformed file is skipped entirely unless salvage mode is enabled. That mode rejects only ragged
records and the first line of any record with an unclosed quote. The scan resumes after that line
using the existing summaries that assumed a start outside quotes, so the rest of the file does not
need to be rescanned.
"""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.sql import literal
from tallyhouse.operators.columns import derive_columns
from tallyhouse.operators.ordering import OrderedGroups, running_sum
from tallyhouse.sources.csv_records import (
    CHUNK_BYTES,
    ChunkStats,
    as_utf8,
    iter_line_chunks,
    measure,
    parse_records,
    sift_records,
    skip_byte_order_mark,
)
from tallyhouse.storage import materialize
from tallyhouse.task_files import FILE_LOCATION, open_file_system, open_stream

# Files with these extensions are decompressed on read and are therefore not splittable.
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|zst)$"
_CHUNK_STATS_TYPE = pa.struct(
    dict.fromkeys(ChunkStats._fields, pa.int64())
    | {
        "in_quotes": pa.bool_(),
        "is_utf8": pa.bool_(),
        "widths": pa.list_(pa.list_(pa.int64())),
    }
)
_FILE_FIELDS = {"path": pa.string(), "location": pa.string()}
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    _FILE_FIELDS | {"start": pa.int64(), "shapes": pa.list_(_CHUNK_STATS_TYPE)}
)
_RECORD_RANGE_SCHEMA = pa.schema(
    _FILE_FIELDS
    | {
        "problem": pa.string(),
        "names": pa.list_(pa.string()),
        "is_unclosed": pa.bool_(),
    }
    | dict.fromkeys(["start", "n_bytes", "first_record", "n_records"], pa.int64())
)
_REJECTION_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "row_no": pa.int64(),
        "defect": pa.string(),
        "text": pa.string(),
    }
)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _open_at(location: str, offset: int) -> io.BufferedReader:
    if re.search(_COMPRESSED_SUFFIX_PATTERN, location):
        file_system, path = open_file_system(location)
        stream = io.BufferedReader(file_system.open_input_stream(path))
        stream.read(offset)
    else:
        stream = open_stream(location)
        stream.seek(offset)
    return stream


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute stats for the lines that start in each split. A null ``end`` means end of file."""
    for split in _rows(batches):
        start = split["start"]
        end = split["end"] or math.inf
        with _open_at(split["location"], max(start - 1, 0)) as stream:
            if start:
                start += len(stream.readline(split["end"] and end - start + 1)) - 1
            else:
                start = skip_byte_order_mark(stream)
                end = max(end, start + 1)
            split_stats = measure(iter_line_chunks(stream, end - start), False, True)
        if split_stats[0].n_bytes or not split["start"]:
            summary = split | {
                "start": start,
                "shapes": [stats._asdict() for stats in split_stats],
            }
            yield pa.RecordBatch.from_pylist([summary], _SPLIT_SUMMARY_SCHEMA)


def _read_column_names(location: str, start: int, n_fields: int) -> list[str | None]:
    with _open_at(location, start) as stream:
        lines = map(as_utf8, iter_line_chunks(stream, chunk_bytes=1))
        first_batch = next(parse_records(lines, n_fields), None)
    return (
        []
        if first_batch is None
        else [column[0].as_py() for column in first_batch.columns]
    )


def _merge_split_summaries(
    summaries: list[dict], first_record: int = 0
) -> tuple[ChunkStats, list[dict]]:
    """Return the merged stats and record ranges of consecutive splits.

    The first split must start on a record boundary.
    """
    merged, record_ranges = ChunkStats(), []
    for summary in summaries:
        previous = merged
        merged = merged.then(ChunkStats(**summary["shapes"][merged.in_quotes]))
        if merged.n_records > previous.n_records:
            record_ranges.append(
                {
                    "start": summaries[0]["start"] + previous.last_record_end,
                    "n_bytes": merged.last_record_end - previous.last_record_end,
                    "first_record": first_record + previous.n_records,
                    "n_records": merged.n_records - previous.n_records,
                }
            )
    return merged, record_ranges


def _recover_unclosed_quote_ranges(
    location: str, summaries: list[dict], stats: ChunkStats
) -> Iterator[dict]:
    """The stretches that an unclosed quote would swallow, after one for its record's first line."""
    n_records = stats.n_records
    while stats.in_quotes:
        resume_offset = start = summaries[0]["start"] + stats.last_record_end
        with _open_at(location, start) as stream:
            for line in stream:
                resume_offset += len(line)
                if line.strip(b"\r\n"):
                    break
            remaining_summaries = [
                summary
                for summary in summaries[1:]
                if summary["start"] >= resume_offset
            ]
            split_end = (
                remaining_summaries[0]["start"] if remaining_summaries else math.inf
            )
            (tail_stats,) = measure(
                iter_line_chunks(stream, split_end - resume_offset), False
            )
        rejected_range = {
            "start": start,
            "n_bytes": resume_offset - start,
            "first_record": n_records,
        }
        yield rejected_range | {"n_records": 1, "is_unclosed": True}
        summaries = [
            {"start": resume_offset, "shapes": [tail_stats._asdict()]},
            *remaining_summaries,
        ]
        stats, record_ranges = _merge_split_summaries(summaries, n_records + 1)
        yield from record_ranges
        n_records += 1 + stats.n_records


def _plan_record_ranges(summary_table: pa.Table, salvage: bool) -> pa.Table:
    """Compute one file's record ranges from its per-split summaries."""
    summaries = summary_table.sort_by("start").to_pylist()
    path, location, header_offset = (
        summaries[0][name] for name in ("path", "location", "start")
    )
    file_stats, record_ranges = _merge_split_summaries(summaries)
    problem = None if salvage and record_ranges else file_stats.problem
    metadata = {"path": path, "location": location, "problem": problem, "names": []}
    if problem or not record_ranges:
        return pa.Table.from_pylist(
            [metadata | {"first_record": 0, "n_records": 0}], _RECORD_RANGE_SCHEMA
        )
    metadata["names"] = _read_column_names(location, header_offset, file_stats.n_fields)
    record_ranges += _recover_unclosed_quote_ranges(location, summaries, file_stats)
    return pa.Table.from_pylist(
        [metadata | record_range for record_range in record_ranges],
        _RECORD_RANGE_SCHEMA,
    )


def _build_rejections(
    path: str, row_numbers: np.ndarray, defect: str, raw_records: pa.Array
) -> pa.StructArray:
    """Build a rejection struct for each non-null entry of ``raw_records``, and null otherwise."""
    paths, defects = (
        pc.if_else(raw_records.is_valid(), value, None) for value in (path, defect)
    )
    columns = [paths, pa.array(row_numbers), defects, raw_records]
    return pa.StructArray.from_arrays(
        columns, fields=_REJECTION_SCHEMA, mask=raw_records.is_null()
    )


def _read_record_range(record_range: dict, salvage: bool) -> Iterator[pa.RecordBatch]:
    n_fields = len(record_range["names"])
    with _open_at(record_range["location"], record_range["start"]) as stream:
        if record_range["is_unclosed"]:
            line = as_utf8(stream.read(record_range["n_bytes"])).decode().strip("\r\n")
            null_columns = dict.fromkeys(
                map(str, range(n_fields)), pa.nulls(1, pa.string())
            )
            yield pa.RecordBatch.from_pydict(null_columns | {"unclosed_quote": [line]})
        else:
            parse = sift_records if salvage else parse_records
            yield from parse(
                iter_line_chunks(stream, record_range["n_bytes"]), n_fields
            )


def _parse_record_range(
    record_range: dict, schema: pa.Schema, salvage: bool
) -> Iterator[pa.RecordBatch]:
    """Parse a record range and select the columns at the 1-based positions in its ``places``.

    Append sequence numbers if the range has a ``last_no``, and rejections in salvage mode.
    """
    row_no = record_range["first_record"]
    end_row_no = record_range["first_record"] + record_range["n_records"]
    for batch in _read_record_range(record_range, salvage):
        null_column, row_numbers = pa.nulls(len(batch), pa.string()), np.arange(
            row_no, row_no + len(batch)
        )
        columns = [
            batch.column(position - 1) if position else null_column
            for position in record_range["places"]
        ]
        if "last_no" in record_range:
            columns.append(row_numbers + (record_range["last_no"] - end_row_no + 1))
        if salvage:
            defect = batch.schema.names[-1]
            columns.append(
                _build_rejections(
                    record_range["path"], row_numbers, defect, batch[defect]
                )
            )
        yield pa.record_batch(columns, schema).slice(int(row_no == 0))
        row_no += len(batch)
    if row_no != end_row_no:
        raise OSError(f"{record_range['path']} was changed while it was being read")


def _max_split_bytes(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    number, unit = re.fullmatch(r"(\d+)([kmgt]?)b?", setting).groups()
    return int(number) << 10 * ["", "k", "m", "g", "t"].index(unit)


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return each matching file's ``path``, ``location`` (equal to ``path``) and ``length``."""
    path_exprs = [f"{FILE_LOCATION} AS {name}" for name in _FILE_FIELDS]
    return spark.read.load(pattern, "binaryFile").selectExpr(*path_exprs, "length")


@dataclass(frozen=True)
class CsvFiles:
    """UTF-8 CSV files, split into record-aligned byte ranges (``stretches``) for ``n_tasks`` tasks.

    Record 0 is the header, and empty lines are skipped. Every field is read as a string, or null if
    empty, because type inference would strip leading zeros from codes and make distinct 44-digit
    keys collide.
    """

    stretches: DataFrame
    n_tasks: int
    salvage: bool = False

    @classmethod
    def scan(cls, spark: SparkSession, path: str, salvage: bool = False) -> CsvFiles:
        return cls.of(list_files(spark, path), salvage)

    @classmethod
    def of(cls, files_df: DataFrame, salvage: bool = False) -> CsvFiles:
        """Scan files given their logical ``path``, physical ``location`` and ``length`` in bytes.

        With ``salvage``, a file is readable as long as its header record is complete.
        """
        spark = files_df.sparkSession
        total_bytes = files_df.groupBy().sum("length").first()[0] or 0
        bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
        split_size = min(max(bytes_per_core, CHUNK_BYTES), _max_split_bytes(spark))
        max_offset = f"if(location RLIKE {literal(_COMPRESSED_SUFFIX_PATTERN)}, 0, greatest(length - 1, 0))"
        splits_df = files_df.selectExpr(
            "*", f"explode(sequence(0L, {max_offset}, {split_size}L)) start"
        ).selectExpr(
            *_FILE_FIELDS,
            "start",
            f"if(start + {split_size} <= {max_offset}, start + {split_size}, NULL) AS end",
        )
        n_tasks = total_bytes // split_size + 1
        summaries_df = splits_df.repartition(n_tasks).mapInArrow(
            _summarize_splits, from_arrow_schema(_SPLIT_SUMMARY_SCHEMA)
        )
        ranges_df = summaries_df.groupBy("location").applyInArrow(
            lambda table: _plan_record_ranges(table, salvage),
            from_arrow_schema(_RECORD_RANGE_SCHEMA),
        )
        return cls(materialize(ranges_df), n_tasks, salvage)

    def requiring(self, column: str) -> CsvFiles:
        """Normalize column names and mark files that lack ``column`` as unreadable.

        Names are trimmed and lowercased, and spaces are replaced with ``_``.
        """
        normalized_names = (
            "transform(names, name -> replace(lower(trim(name)), ' ', '_'))"
        )
        missing_error = f"if(array_contains(names, {literal(column)}), NULL, {literal(f'no {column}')})"
        normalized_df = derive_columns(self.stretches, names=normalized_names)
        return replace(
            self,
            stretches=derive_columns(
                normalized_df, problem=f"coalesce(problem, {missing_error})"
            ),
        )

    @property
    def files(self) -> DataFrame:
        """Each file's ``path``, its column ``names``, and any ``problem``."""
        return self.stretches.where("first_record = 0").select(
            "path", "names", "problem"
        )

    @property
    def unreadable(self) -> DataFrame:
        return self.files.where("problem IS NOT NULL").drop("names")

    def select(
        self, column_mapping: Mapping[str, str], sequence_col: str | None = None
    ) -> DataFrame:
        """Select ``{output name: source column}`` from the readable files.

        Columns are resolved against each file's own header. A missing column yields nulls, and a
        duplicate name resolves to its first occurrence. ``sequence_col`` numbers the records from
        1, ordered by path and then by position in the file.

        Every action on the result parses the files again. In salvage mode, split the result with
        ``sound_records`` and ``rejected_records``.
        """
        schema = pa.schema(dict.fromkeys(column_mapping, pa.string()))
        positions = f"transform({literal([*column_mapping.values()])}, name -> array_position(names, name))"
        readable_df = derive_columns(
            self.stretches.where("problem IS NULL AND n_records > 0"), places=positions
        )
        if sequence_col is not None:
            schema = schema.append(pa.field(sequence_col, pa.int64()))
            ordered_ranges = OrderedGroups.of(readable_df, [], [*_FILE_FIELDS, "start"])
            cumulative_count = running_sum("n_records - int(first_record = 0)")
            readable_df = ordered_ranges.with_columns(last_no=cumulative_count).rows
        if salvage := self.salvage:
            schema = schema.append(pa.field("rejection", pa.struct(_REJECTION_SCHEMA)))

        def parse_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record_range in _rows(batches):
                yield from _parse_record_range(record_range, schema, salvage)

        repartitioned_df = readable_df.repartition(self.n_tasks)
        return repartitioned_df.mapInArrow(parse_partition, from_arrow_schema(schema))


def sound_records(salvaged: DataFrame) -> DataFrame:
    """Return the valid salvaged records, whose field count matches their file's header."""
    return salvaged.where("rejection IS NULL").drop("rejection")


def rejected_records(salvaged: DataFrame) -> DataFrame:
    """Return the ``path``, ``row_no``, ``defect`` and raw ``text`` of each rejected record.

    ``defect`` is either ``ragged`` or ``unclosed_quote``.
    """
    return salvaged.where("rejection IS NOT NULL").select("rejection.*")


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files into one materialized DataFrame with the first file's columns.

    Raise ``ValueError`` if any file is unreadable or all are empty.
    """
    csv_files = CsvFiles.scan(spark, path)
    files_df = csv_files.files.where("problem IS NOT NULL OR size(names) > 0")
    first_file = files_df.sort(files_df.problem.isNull(), "path").first()
    if first_file is None or first_file.problem:
        raise ValueError(
            f"{first_file.path}: {first_file.problem}"
            if first_file
            else f"{path} is empty"
        )
    return materialize(
        csv_files.select({name: name for name in first_file.names if name})
    )
