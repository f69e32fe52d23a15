"""Base class for streaming jobs, handling the checkpoint location and trigger."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.execution import default_settings
from tallyhouse.storage import SharedPath
from tallyhouse.streaming.state import STATE_SETTINGS

# On a mounted file system, the default checkpoint file manager spawns several processes per rename.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}
# A query copies the session config on start, so concurrent starts must not reset each other's.
_QUERY_START_LOCK = threading.Lock()


class StreamingJob(ABC):
    """A streaming query whose micro-batches are applied to the tables in one folder.

    The checkpoint is stored in the same folder because the tables detect replayed batches by the
    batch IDs it assigns. It also holds the job's state, so it must be retained with the tables.
    """

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self.checkpoint = folder / "checkpoint"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Create any missing tables and return the stream that feeds ``apply_batch``."""

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, even after a partial write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def starter(
        self, stream: DataFrame, interval: str | None = None
    ) -> Callable[[], StreamingQuery]:
        """Return a function that starts the query or resumes it from its checkpoint."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply_batch)
            .option("checkpointLocation", str(self.checkpoint))
            .trigger(
                **{"processingTime": interval} if interval else {"availableNow": True}
            )
        )
        is_mounted = self.checkpoint.qualified().startswith("file:")
        settings = STATE_SETTINGS | (_MOUNTED_CHECKPOINT_CONF if is_mounted else {})

        def start_query() -> StreamingQuery:
            with _QUERY_START_LOCK, default_settings(stream.sparkSession, settings):
                return writer.start()

        return start_query

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        It triggers every ``interval`` (e.g. ``"1 minute"``) or, by default, runs until all
        available data has been processed.
        """
        return self.starter(stream, interval)()
