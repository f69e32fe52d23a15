"""Read raw tables stored in a data directory as ``NAME.parquet`` or ``NAME.csv``."""

from __future__ import annotations

import re
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyhouse.execution import run_concurrently
from tallyhouse.operators.columns import normalize_column_names
from tallyhouse.sources.csv_files import scan_csv
from tallyhouse.storage import SharedPath

GLOB_CHARS_PATTERN = r"[*?\[\]{}\\]"
# Types of the ingestion metadata columns. All other columns of a CSV table remain strings.
_LOAD_COLUMN_TYPES = {
    "row_no": "long",
    "header_seq": "long",
    "item_seq": "long",
    "event_id": "long",
    "received_at": "timestamp_ntz",
}


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> SharedPath:
    """Return a table's path, preferring Parquet over CSV. It may be a file or a directory."""
    root = SharedPath(spark, str(data_dir))
    parquet_path = root / f"{name}.parquet"
    csv_path = root / f"{name}.csv"
    return parquet_path if parquet_path.exists() or not csv_path.exists() else csv_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet or CSV table by name."""
    path = str(resolve_table_path(spark, data_dir, name))
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    df = normalize_column_names(scan_csv(spark, path))
    types = {
        column: dtype
        for column, dtype in _LOAD_COLUMN_TYPES.items()
        if column in df.columns
    }
    return df.withColumns(
        {column: F.col(column).cast(dtype) for column, dtype in types.items()}
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, running file listing and schema discovery concurrently."""
    return run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in names]
    )


def _aggregate_file_metadata(df: DataFrame, agg_expr: str) -> str | int | None:
    """Evaluate ``agg_expr`` over the metadata of the input files of ``df`` without opening them."""
    paths = [
        re.sub(GLOB_CHARS_PATTERN, r"\\\g<0>", unquote(path))
        for path in df.inputFiles()
    ]
    if not paths:
        return None
    return (
        df.sparkSession.read.load(paths, "binaryFile").selectExpr(agg_expr).first()[0]
    )


def compute_files_fingerprint(df: DataFrame) -> str | None:
    """Hash the input files' paths, sizes and modification times. Return ``None`` if there are no files."""
    return _aggregate_file_metadata(
        df, "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    )


def get_total_file_size(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``df``."""
    return _aggregate_file_metadata(df, "sum(length)") or 0


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition rows that cost far more to parse than to shuffle, if the scan would leave cores idle.

    This applies to tables with fewer files than cores, and to micro-batches, whose size is not known
    in advance. Larger tables are returned unchanged.
    """
    if df.isStreaming:
        return df.hint("rebalance")
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if len(df.inputFiles()) < cores else df


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that overrides Spark's ``maxFileAge`` so old files are not skipped."""
    options = {"maxFilesPerTrigger": max(files_per_batch, 1), "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)
