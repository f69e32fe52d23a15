"""Recursively list all files in a directory tree on the executors.

Spark's built-in listing skips empty files and names that start with ``_`` or ``.``. A delivered
file must not be missed for either reason.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.storage import SharedPath, materialize
from tallyhouse.task_files import open_file_system

# Directories are repartitioned across tasks down to this depth. Below it, a task lists a subtree.
_DISTRIBUTED_LISTING_LEVELS = 2
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "n_bytes": pa.int64(),
        "unlisted": pa.bool_(),
    }
)


def _expand_directories(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = open_file_system(root)
    base_path = f"{base_path.rstrip('/')}/"
    for batch in batches:
        yield batch.filter(~batch["unlisted"].to_numpy(zero_copy_only=False)).cast(
            _ENTRY_SCHEMA
        )
        for directory in batch.filter(batch["unlisted"])["path"].to_pylist():
            selector = FileSelector(base_path + directory, recursive=recursive)
            entries = [
                {
                    "path": file_info.path.removeprefix(base_path),
                    "modified_at": (file_info.mtime_ns or 0) // 1000,
                    "n_bytes": file_info.size,
                    "unlisted": not file_info.is_file,
                }
                for file_info in file_system.get_file_info(selector)
                if file_info.is_file
                or (file_info.type == FileType.Directory and not recursive)
            ]
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def list_tree(root: SharedPath) -> DataFrame:
    """Return a materialized listing of all files under ``root``.

    Each row has the file's relative ``path``, its ``modified_at`` in UTC and its ``n_bytes``.
    """
    schema = from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    entries_df = root.spark.sql(
        "SELECT '' AS path, NULL::TIMESTAMP_NTZ AS modified_at, 0L AS n_bytes, true AS unlisted"
    )
    for level in range(_DISTRIBUTED_LISTING_LEVELS + 1):
        if level:
            entries_df = entries_df.repartition(
                root.spark.sparkContext.defaultParallelism
            )
        list_level = partial(
            _expand_directories, root.qualified(), level == _DISTRIBUTED_LISTING_LEVELS
        )
        entries_df = entries_df.mapInArrow(list_level, schema)
    return materialize(entries_df.drop("unlisted"))
