"""Versioned Parquet tables with atomic commits.

Every write goes to a new ``table_version=N`` folder and becomes visible only once its commit file
exists. Readers therefore never see a partial write, and an interrupted job can safely be rerun.
This module never rewrites or deletes a folder: ``superseded_folders`` lists those that a retention
job may delete.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.operators.upserts import latest_per_key
from tallyhouse.storage import NO_SUCCESS_FILE_OPTIONS, SharedPath

_VERSION_COLUMN = "table_version"
_COMMIT_FILE = "_COMMIT.json"


class Version(NamedTuple):
    """A committed version folder and the metadata (``facts``) from its commit file."""

    folder: SharedPath
    facts: dict[str, Any]


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _version_dir_name(version_number: int) -> str:
    return f"{_VERSION_COLUMN}={version_number:09d}"


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by partition to avoid small files, while splitting large ones across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


class VersionedFolder:
    """A folder of numbered versions, each a full snapshot (``complete``) or an append."""

    def __init__(self, root: SharedPath):
        self.root = root
        self._committed: dict[str, Version] = {}
        self._last_written: int | None = None

    def _folder_names(self) -> list[str]:
        return [
            name for name in self.root.names() if name.startswith(f"{_VERSION_COLUMN}=")
        ]

    def _wrote_newest(self) -> bool:
        """Return whether this instance made the latest commit, so a stream can skip the listing."""
        last_written = self._last_written
        return (
            last_written is not None
            and not (self.root / _version_dir_name(last_written + 1)).exists()
        )

    @contextmanager
    def new_version(
        self, *, complete: bool = True, **metadata: Any
    ) -> Iterator[SharedPath]:
        """Yield a new version folder, and commit it on success. Not safe for concurrent writers."""
        if self._wrote_newest():
            version_number = self._last_written + 1
        else:
            version_number = (
                max(map(_parse_version_number, self._folder_names()), default=0) + 1
            )
        folder = self.root / _version_dir_name(version_number)
        yield folder
        temp_file = folder / f"{_COMMIT_FILE}.draft"
        commit_json = json.dumps({"complete": complete, **metadata})
        temp_file.write_text(commit_json)
        temp_file.move_to(folder / _COMMIT_FILE)
        self._committed = {
            _version_dir_name(version_number): Version(folder, json.loads(commit_json))
        }
        self._last_written = version_number

    def _names_newest_first(self) -> Iterator[str]:
        cached_names = (
            [_version_dir_name(self._last_written)] if self._wrote_newest() else []
        )
        yield from cached_names
        yield from (
            name for name in reversed(self._folder_names()) if name not in cached_names
        )

    def _newest_first(self) -> Iterator[Version]:
        """Yield committed versions, newest first. Commits are immutable, so they are cached."""
        for name in self._names_newest_first():
            commit_file = self.root / name / _COMMIT_FILE
            if name not in self._committed and commit_file.exists():
                self._committed[name] = Version(
                    self.root / name, json.loads(commit_file.read_text())
                )
            if name in self._committed:
                yield self._committed[name]

    def newest(self) -> Version | None:
        return next(self._newest_first(), None)

    def exists(self) -> bool:
        return self.newest() is not None

    def live_versions(self) -> list[Version]:
        """Return the committed versions from the latest back to the most recent full snapshot."""
        versions = []
        for version in self._newest_first():
            versions.append(version)
            if version.facts["complete"]:
                break
        if not versions:
            raise FileNotFoundError(f"Nothing has been committed to {self.root}")
        return versions

    def current_folder(self) -> SharedPath:
        """Return the folder of the latest committed version."""
        return self.live_versions()[0].folder

    def current_version(self) -> int:
        """Return the number of the latest committed version."""
        return _parse_version_number(str(self.current_folder()))

    def superseded_folders(self) -> list[SharedPath]:
        """Return the version folders older than any that a new reader would open."""
        folders = [self.root / name for name in self._folder_names()]
        return (
            folders[: folders.index(self.live_versions()[-1].folder)]
            if self.exists()
            else []
        )


class Table(VersionedFolder):
    """A versioned Parquet table, partitioned by ``partition_by``.

    Writes are idempotent per ``batch_id``: a micro-batch that is replayed after a restart is
    skipped if its ID is already committed. To compact the table, stop its stream and run
    ``table.replace(table.read())``.
    """

    def __init__(self, root: SharedPath, partition_by: Sequence[str] = ()):
        super().__init__(root)
        self.partition_by = list(partition_by)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            with self.new_version(schema=schema.jsonValue(), batch_id=None) as folder:
                folder.make_folder()

    def replace(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with ``df``, and return it as stored."""
        if not self.has_batch(batch_id):
            self._write(df, complete=True, batch_id=batch_id)
        return self.read()

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` to the table."""
        if not self.has_batch(batch_id):
            self._write(df, complete=False, batch_id=batch_id)

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the batch is already committed. Only the latest batch may be replayed."""
        last_batch_id = None if batch_id is None else self._last_batch_id()
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.root} is past batch {batch_id}: was its checkpoint lost?"
            )
        return last_batch_id is not None and batch_id == last_batch_id

    def schema(self) -> StructType:
        return StructType.fromJson(self.newest().facts["schema"])

    def read(self) -> DataFrame:
        versions = self.live_versions()
        schema = StructType.fromJson(versions[0].facts["schema"])
        reader = self.root.spark.read.schema(schema).option("basePath", str(self.root))
        return reader.parquet(
            *[str(version.folder) for version in versions]
        ).selectExpr(*schema.names)

    def _last_batch_id(self) -> int | None:
        latest = self.newest()
        return latest and latest.facts["batch_id"]

    def _write(self, df: DataFrame, *, complete: bool, batch_id: int | None) -> None:
        metadata = {
            "schema": df.schema.jsonValue(),
            "batch_id": self._last_batch_id() if batch_id is None else batch_id,
        }
        df = repartition_for_write(df, self.partition_by)
        writer = df.write.options(**NO_SUCCESS_FILE_OPTIONS).partitionBy(
            self.partition_by
        )
        with self.new_version(complete=complete, **metadata) as folder:
            writer.parquet(str(folder))


class UpsertTable(Table):
    """A table that keeps the latest row per key by ``order_by``, regardless of arrival order.

    Upserts are merge-on-read: each writes only its own rows, so its cost is independent of the
    table size.
    """

    def __init__(self, root: SharedPath, keys: Sequence[str], order_by: Sequence[str]):
        super().__init__(root)
        self.keys = list(keys)
        self.order_by = list(order_by)

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.order_by)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        self.append(self._latest(df), batch_id)

    def read(self) -> DataFrame:
        df = super().read()
        return df if len(self.live_versions()) == 1 else self._latest(df)
