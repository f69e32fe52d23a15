"""Running vectorised Python over a table in slices of bounded size."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.execution import default_settings
from tallyhouse.llm.arrays import lengths_to_offsets, run_start_mask

# Working arrays are a few dozen times the size of a slice, so this bounds a worker's memory.
SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Built = TypeVar("Built")


def clean_text_column(column: str = "text") -> Column:
    """The column as valid UTF-8 under the name ``text``, with null as the empty text."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Just ``doc_id`` and a non-null ``text``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), clean_text_column()
    )


def _text_bytes(rows: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(rows["text"]).to_numpy()


def iter_slices(
    batches: Iterator[pa.RecordBatch],
    weigh: Callable[[pa.RecordBatch], np.ndarray] = _text_bytes,
) -> Iterator[pa.RecordBatch]:
    """Cut batches into non-empty slices that exceed ``SLICE_BYTES`` by at most one row."""
    for batch in batches:
        starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(weigh(batch))[:-1] // SLICE_BYTES)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, send Python a slice at a time, unless the session states a size itself."""
    return default_settings(spark, {_BATCH_BYTES_SETTING: str(SLICE_BYTES)})


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark free a stored step's shuffle files at once, not at some later collection."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def map_slices(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    weigh: Callable[[pa.RecordBatch], np.ndarray] = _text_bytes,
) -> DataFrame:
    """Turn each slice of ``rows`` into the columns of ``schema``, without a shuffle."""
    columns = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(columns)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers outlive tasks, and array code too rarely triggers the collection that would free
        # an earlier operator's model.
        gc.collect()
        for part in iter_slices(batches, weigh):
            yield pa.RecordBatch.from_pydict(compute(part), arrow_schema)
            pa.default_memory_pool().release_unused()

    task.__name__ = compute.__name__
    return rows.mapInArrow(task, columns)


def text_slice_udf(compute: Callable[[pa.Array], pa.Array], kind: str) -> Column:
    """A column worked out from slices of ``text``, while a row's other columns stay in the JVM."""

    def task(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gc.collect()
        for part in iter_slices(
            pa.record_batch([texts], ["text"]) for texts in columns
        ):
            yield compute(part["text"])
            pa.default_memory_pool().release_unused()

    task.__name__ = compute.__name__
    return F.arrow_udf(task, kind)(clean_text_column())


def cache_per_worker(
    spark: SparkSession, build: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """A getter for tasks that calls ``build(source)`` once per Python worker, not once per task.

    ``source`` is broadcast, so it must be plain data of bounded size.
    """
    slot = spark.sparkContext.broadcast({"source": source})

    def built() -> Built:
        held = slot.value
        if "built" not in held:
            held["built"] = build(held["source"])
        return held["built"]

    return built
