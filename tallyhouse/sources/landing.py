"""Read the landing area as one row per file, with ``path``, ``modified_at`` and ``n_bytes``.

A file's bytes are either stored inline in ``content`` or referenced by ``location``.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.sql import literal
from tallyhouse.functions.text import file_name_of, folder_of
from tallyhouse.operators.columns import derive_columns
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.file_tree import list_tree
from tallyhouse.sources.tables import (
    create_file_stream_reader,
    read_table,
    repartition_for_parsing,
)
from tallyhouse.storage import SharedPath
from tallyhouse.task_files import FILE_LOCATION, open_stream

LANDING_TABLE = "landing_files"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
ROWS_PER_BATCH = 10_000
_FILE_METADATA_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "problem": pa.string(),
        "detail": pa.string(),
    }
)

# Exceptions that ``zipfile`` raises on corrupt, encrypted or unsupported content.
UNPACKING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class UnreadableFileError(Exception):
    """Raised when a file cannot be decoded. ``problem`` is an error code and ``detail`` its message."""

    def __init__(self, problem: str, detail: object):
        super().__init__(f"{problem}: {detail}")
        self.problem = problem
        self.detail = str(detail)


# A decoder takes a seekable stream plus extra arguments. It may only raise before its first record.
Decoder = Callable[..., Iterable[pa.RecordBatch]]


def has_landing_table(root: SharedPath) -> bool:
    return (root / f"{LANDING_TABLE}.parquet").exists()


def with_file_location(root: SharedPath, files_df: DataFrame) -> DataFrame:
    """Add a fully qualified ``location`` by resolving each relative ``path`` against ``root``."""
    return derive_columns(
        files_df, location=f"{literal(root.qualified().rstrip('/') + '/')} || path"
    )


def read_landing(spark: SparkSession, location: str) -> DataFrame:
    """List the files at ``location`` from its landing table, falling back to the directory tree.

    A directory tree is listed in full, with timestamps in UTC. Files are not opened until decoded.
    """
    root = SharedPath(spark, str(location))
    if has_landing_table(root):
        files_df = read_table(spark, location, LANDING_TABLE)
        return files_df.withColumn("n_bytes", F.octet_length("content").cast("long"))
    return with_file_location(root, list_tree(root))


def read_landing_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Return a streaming DataFrame that emits each file in a directory tree once.

    Spark skips empty files and names starting with ``_`` or ``.``, treating them as in-progress uploads.
    """
    root = SharedPath(spark, str(folder))
    reader = create_file_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
    mtime_utc = "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
    files_df = reader.load(
        str(root), "binaryFile", recursiveFileLookup=True
    ).selectExpr(
        f"substr({FILE_LOCATION}, {len(root.qualified().rstrip('/')) + 2}) AS path",
        f"{mtime_utc} AS modified_at",
        "length AS n_bytes",
    )
    return with_file_location(root, files_df)


def file_inventory(files_df: DataFrame) -> DataFrame:
    """List all ``.xlsx`` and ``.xls`` files, readable or not, with the workbook count per folder."""
    workbooks_df = files_df.where(F.col("path").rlike(r"(?i)\.xlsx?\z")).select(
        "path",
        folder_of("path").alias("folder"),
        file_name_of("path").alias("file_name"),
        "n_bytes",
        "modified_at",
    )
    counts_df = workbooks_df.groupBy("folder").agg(F.count("*").alias("n_in_folder"))
    return skew_safe_join(workbooks_df, counts_df, ["folder"])


def _serialize_batch(batch: pa.RecordBatch) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


def buffer_until_complete(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer a bounded input fully before yielding, compressing batches past ``ROWS_PER_BATCH`` rows."""
    buffered, n_rows = [], 0
    for batch in batches:
        n_rows += len(batch)
        buffered.append(batch if n_rows <= ROWS_PER_BATCH else _serialize_batch(batch))
    for batch in buffered:
        yield from (
            pa.ipc.open_stream(batch) if isinstance(batch, pa.Buffer) else [batch]
        )


def _with_file_metadata(
    file_batches: list[tuple[tuple, pa.RecordBatch]],
) -> list[pa.RecordBatch]:
    metadata_rows, batches = zip(*file_batches)
    indices = np.repeat(np.arange(len(file_batches)), [len(batch) for batch in batches])
    metadata = pa.table(
        list(map(list, zip(*metadata_rows))), _FILE_METADATA_SCHEMA
    ).take(indices)
    records = pa.Table.from_batches(batches).combine_chunks()
    names = metadata.schema.names + records.schema.names
    return pa.table(metadata.columns + records.columns, names).to_batches()


def decode_files(
    files_df: DataFrame,
    decoder: Decoder,
    record_schema: pa.Schema,
    arg_exprs: Sequence[str] = (),
) -> DataFrame:
    """Decode each file into records on the executors, adding ``path`` and ``modified_at``.

    ``decoder`` receives the open file and the values of the SQL expressions in ``arg_exprs``. If it
    raises ``UnreadableFileError``, the file produces a single row with ``problem`` and ``detail``
    instead. Files referenced by ``location`` are fetched on demand using range reads.
    """
    source_col = "content" if "content" in files_df.columns else "location"

    def open_source(source: bytes | str | None) -> io.BufferedReader:
        return (
            io.BufferedReader(io.BytesIO(source))
            if source_col == "content"
            else open_stream(source)
        )

    def iter_file_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        null_record = pa.RecordBatch.from_pylist([{}], record_schema)
        for path, modified_at, source, *args in chain.from_iterable(
            zip(*b.columns) for b in batches
        ):
            try:
                with open_source(source.as_py()) as stream:
                    for records in decoder(stream, *[arg.as_py() for arg in args]):
                        yield (path.as_py(), modified_at.value, None, None), records
            except UnreadableFileError as error:
                yield (
                    path.as_py(),
                    modified_at.value,
                    error.problem,
                    error.detail,
                ), null_record

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_rows = [], 0
        for metadata, records in iter_file_batches(batches):
            pending.append((metadata, records))
            if (n_rows := n_rows + len(records)) >= ROWS_PER_BATCH:
                yield from _with_file_metadata(pending)
                pending, n_rows = [], 0
        if pending:
            yield from _with_file_metadata(pending)

    schema = from_arrow_schema(
        pa.schema([*_FILE_METADATA_SCHEMA, *record_schema]), prefer_timestamp_ntz=True
    )
    arg_columns = [
        f"{expr} AS argument_{index}" for index, expr in enumerate(arg_exprs)
    ]
    files_df = files_df.selectExpr("path", "modified_at", source_col, *arg_columns)
    # Location rows are small but costly to decode, so set a partition count to prevent AQE coalescing.
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    input_df = (
        repartition_for_parsing(files_df)
        if source_col == "content"
        else files_df.repartition(cores)
    )
    return input_df.mapInArrow(decode_batches, schema)


def unreadable_files(decoded_df: DataFrame) -> DataFrame:
    """Return the files that ``decode_files`` failed to decode, with the reason for each."""
    failed_df = decoded_df.where(F.col("problem").isNotNull())
    return failed_df.select("path", "modified_at", "problem", "detail")
