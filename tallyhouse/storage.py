"""Cluster file system paths and shared storage for intermediate results."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Skip the _SUCCESS marker for writes whose completion is recorded elsewhere.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class SharedPath:
    """A file or folder on any file system that Spark can read."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def _open(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as Spark reports it for files under it."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._open()
        return fs.exists(path) and fs.getFileStatus(path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's children, or ``[]`` if it does not exist."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def make_folder(self) -> None:
        fs, path = self._open()
        fs.mkdirs(path)

    def move_to(self, target: SharedPath) -> None:
        fs, path = self._open()
        if not fs.rename(path, target._open()[1]):
            raise OSError(f"Could not move {self} to {target}")

    def read_text(self) -> str:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file; fail if the file already exists."""
        fs, path = self._open()
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-")


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a session that runs in one process may name none, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _get_local_temp_folder()
    return SharedPath(spark, folder) / "tallyhouse"


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> SharedPath:
    """Return ``output`` if given, otherwise a unique path for the job in the shared folder."""
    if output is not None:
        return SharedPath(spark, str(output))
    folder = get_shared_folder(spark) / f"{job_name}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", job_name, folder)
    return folder


def _create_scratch_folder(spark: SparkSession) -> SharedPath:
    """Create a folder that is private to this application and deleted when it exits."""
    folder = get_shared_folder(spark) / f"scratch-{uuid.uuid4().hex}"
    fs, path = folder._open()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def _write_and_reload(rows: DataFrame, folder: SharedPath) -> DataFrame:
    rows.write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(str(folder), "append")
    return folder.spark.read.schema(rows.schema).parquet(str(folder))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, truncating their lineage.

    Parquet is used rather than ``checkpoint()`` or caching because it allows column pruning in
    later reads and gives the planner accurate size statistics for choosing a join strategy.
    """
    return _write_and_reload(rows, _create_scratch_folder(rows.sparkSession))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[SharedPath]:
    """Create a temporary folder in the shared folder and delete it when the context exits."""
    folder = _create_scratch_folder(spark)
    try:
        yield folder
    finally:
        fs, path = folder._open()
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so long-running streams do not accumulate files.

    The data is read back with ``spark``, which defaults to the DataFrame's own session.
    """
    with scratch_folder(spark or rows.sparkSession) as folder:
        yield _write_and_reload(rows, folder)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count("*").alias("n_rows"))
    )
    return materialized_df, observation.get["n_rows"]
