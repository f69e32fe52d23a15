"""Backfill a streaming job with all currently available input.

Regardless of the input layout, a run processes data in several batches, ingests files added since
the previous run, rejects modified files, and completes any interrupted run. The query is stopped
after its first batch and restarted from its checkpoint, so a job that cannot resume fails fast
rather than hours later.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.execution import run_concurrently
from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sinks.tables import VersionedFolder
from tallyhouse.sources.tables import (
    GLOB_CHARS_PATTERN,
    create_file_stream_reader,
    read_tables,
    resolve_table_path,
)
from tallyhouse.storage import SharedPath
from tallyhouse.streaming.job import StreamingJob

DEFAULT_NUM_BATCHES = 3

_BATCH_COLUMN = "feed_drop"
# Batch size for resuming a backfill whose staged files are all in the stream's source folder.
_FILES_PER_BATCH = 1_000


class InputChangedError(RuntimeError):
    """Previously ingested files were modified or deleted, and a stream cannot retract them."""

    def __init__(self, job: StreamingJob):
        super().__init__(
            f"Input that {job.folder} has taken in was since altered or removed. "
            "Deliver additions as new, plainly named files, or start again in another folder."
        )


class _InputManifest(VersionedFolder):
    """Tracks a job's input: one version per run, with its file listing and any staged rows."""

    def __init__(self, job: StreamingJob, schema: StructType):
        super().__init__(job.folder / "feed")
        self.job, self.schema, self.arrived = job, schema, self.root / "arrived"

    def files(self) -> DataFrame:
        return self.root.spark.read.parquet(str(self.current_folder() / "files"))

    def rows(self) -> DataFrame:
        reader = self.root.spark.read.schema(self.schema)
        return reader.parquet(str(self.arrived), recursiveFileLookup=True)

    def deal(self, df: DataFrame, batches: int, files: DataFrame | None = None) -> None:
        """Stage a static DataFrame's rows unchanged, one partition per batch, and stream them."""
        batched = df.withColumn(
            _BATCH_COLUMN, F.pmod(F.monotonically_increasing_id(), F.lit(batches))
        )
        self.arrived.make_folder()
        with self.new_version(in_place=False) as folder:
            writes = [
                partial(
                    batched.write.parquet,
                    str(folder / "waiting"),
                    partitionBy=_BATCH_COLUMN,
                )
            ]
            if files is not None:
                writes.append(partial(files.write.parquet, str(folder / "files")))
            run_concurrently(self.root.spark, *writes)
        self.stream_dealt()

    def stream_dealt(self) -> None:
        staging = self.current_folder() / "waiting"
        version = self.current_version()
        partitions = [
            name for name in staging.names() if name.startswith(_BATCH_COLUMN)
        ]
        file_counts = [
            sum(n.endswith(".parquet") for n in (staging / p).names())
            for p in partitions
        ]
        reader = create_file_stream_reader(
            self.root.spark, self.schema, max(file_counts, default=_FILES_PER_BATCH)
        )
        start_query = self.job.starter(
            reader.parquet(str(self.arrived), recursiveFileLookup=True)
        )
        for partition_group in (
            (partitions[:1], partitions[1:]) if partitions else ([],)
        ):
            for partition in partition_group:
                (staging / partition).move_to(self.arrived / f"{version}-{partition}")
            start_query().awaitTermination()


def _list_input_files(*paths: SharedPath) -> DataFrame:
    return paths[0].spark.read.load(
        list(map(str, paths)), "binaryFile", recursiveFileLookup=True
    )


class _FeedSource:
    """The input tables of a feed, with a listing of their files."""

    def __init__(self, spark: SparkSession, data_dir: str, names: Sequence[str]):
        self.tables = read_tables(spark, data_dir, *names)
        self.paths = [resolve_table_path(spark, data_dir, name) for name in names]
        self.is_parquet = all(str(path).endswith(".parquet") for path in self.paths)
        self.files = _list_input_files(*self.paths).selectExpr(
            "_metadata.file_path", "length", "unix_millis(modificationTime) AS time"
        )

    @cached_property
    def _folders(self) -> list[Row]:
        aggs = alias_columns(
            n_files="count(*)",
            first_name="substring_index(min(path), '/', -1)",
            has_wildcard=f"any(path RLIKE {literal(GLOB_CHARS_PATTERN)})",
        )
        return [_list_input_files(path).agg(*aggs).first() for path in self.paths]

    def can_be_followed(self, min_files: int = 0) -> bool:
        if not (self.is_parquet and all(path.is_folder() for path in self.paths)):
            return False
        # Spark reads a batch multiple times if its file names contain glob characters.
        no_wildcards = not any(stats.has_wildcard for stats in self._folders)
        return (
            no_wildcards and max(stats.n_files for stats in self._folders) >= min_files
        )

    def streams(self, batches: int, first_file_only: bool) -> Iterator[DataFrame]:
        for table, path, stats in zip(self.tables, self.paths, self._folders):
            reader = create_file_stream_reader(
                path.spark, table.schema, math.ceil(stats.n_files / batches)
            )
            if first_file_only and stats.n_files:
                reader = reader.option("pathGlobFilter", stats.first_name)
            yield reader.parquet(str(path))

    def rows_beyond(self, known_files: DataFrame) -> Iterator[DataFrame]:
        """Yield each table's rows from new files. Files older than every new file are pruned."""
        new_files = self.files.subtract(known_files)
        min_mtime = F.lit(new_files.agg(F.min("time")).first()[0])
        for table in self.tables:
            recent = table.where(
                F.unix_millis("_metadata.file_modification_time") >= min_mtime
            )
            with_path = recent.select("*", "_metadata.file_path")
            yield skew_safe_join(with_path, new_files, ["file_path"], "semi").select(
                *table.columns
            )


def backfill(
    job: StreamingJob,
    data_dir: str,
    names: Sequence[str],
    combine: Callable[..., DataFrame] = lambda table: table,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Bring the job up to date with the feed that ``combine`` builds from the named tables.

    Input is append-only: new files are ingested, and if a previously ingested file was rewritten
    or deleted, ``InputChangedError`` is raised before anything is processed. Folders of Parquet
    files are streamed in place. Spark cannot split a file across micro-batches, so input with fewer
    files than ``batches`` is streamed from a staged copy.
    """
    source = _FeedSource(job.folder.spark, data_dir, names)
    feed = combine(*source.tables)
    manifest = _InputManifest(job, feed.schema)
    last_run = manifest.newest()
    if last_run and not manifest.files().subtract(source.files).isEmpty():
        raise InputChangedError(job)

    if last_run.facts["in_place"] if last_run else source.can_be_followed(batches):
        if not source.can_be_followed():
            raise InputChangedError(job)
        with manifest.new_version(in_place=True) as folder:
            source.files.write.parquet(str(folder / "files"))
        for first_file_only in (True, False):
            job.start(
                combine(*source.streams(batches, first_file_only))
            ).awaitTermination()
        return job.result()

    if last_run:
        manifest.stream_dealt()
        if source.is_parquet:
            feed = combine(*source.rows_beyond(manifest.files()))
        else:
            feed = feed.exceptAll(manifest.rows())
    manifest.deal(feed, batches, source.files)
    return job.result()


def backfill_files(
    job: StreamingJob, listing: DataFrame, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Bring the job up to date with a listing of landed files. Modified files count as new."""
    manifest = _InputManifest(job, listing.schema)
    if manifest.exists():
        manifest.stream_dealt()
        listing = listing.subtract(manifest.rows())
    manifest.deal(listing, batches)
    return job.result()
