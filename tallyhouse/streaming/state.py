"""Per-key state for streaming jobs, backed by Spark's RocksDB state store.

The store stays partitioned by key across batches, lives on executor disks rather than on the heap,
and is restored from the checkpoint when an executor is lost. Each batch therefore reads and writes
only its own keys, regardless of the total state size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.sql import alias_columns
from tallyhouse.sinks.tables import Table, UpsertTable
from tallyhouse.storage import SharedPath

_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's changelog, and share one memory limit across an executor's stores.
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
}
# In a streaming query this is the checkpointed batch timestamp, so it is stable across replays.
_THIS_BATCH = "unix_millis(current_timestamp())"
_KEYS_HELD_BY_TASK = 200_000


def is_replay(table: Table, batch: DataFrame, batch_id: int) -> bool:
    """Return whether the batch was already written. If so, evaluate it only to commit its state."""
    if replayed := table.has_batch(batch_id):
        batch.write.format("noop").mode("append").save()
    return replayed


class StatefulUpsertTable(UpsertTable):
    """An upsert table that tracks the latest row per key in the streaming state store.

    Each batch's latest rows are written to Parquet for any reader to use. ``current`` reads the
    same rows from the state store, which holds no older versions and so needs no shuffle.
    """

    def __init__(
        self,
        root: SharedPath,
        checkpoint: SharedPath,
        keys: Sequence[str],
        order_by: Sequence[str],
    ):
        super().__init__(root, keys, order_by)
        self.checkpoint = checkpoint

    def follow(self, stream: DataFrame, *extra_keys: str) -> DataFrame:
        """Return a stream of the latest row seen so far for each key present in a batch."""
        keys = [*self.keys, *extra_keys]
        ordered_columns = dict.fromkeys([*self.order_by, *stream.columns])
        fields = [name for name in ordered_columns if name not in keys]
        latest_df = stream.groupBy(*keys).agg(
            *alias_columns(latest=f"max(struct({', '.join(fields)}))")
        )
        return latest_df.select(*keys, "latest.*").selectExpr(*stream.columns)

    def current(self) -> DataFrame:
        """Return the table as of the stream's last committed batch."""
        location = self.checkpoint.qualified()
        has_state = any(
            name.isdigit() for name in (self.checkpoint / "commits").names()
        )
        # Spark's state reader cannot resolve paths containing characters that need URL encoding.
        if not has_state or quote(location, safe="/:@=") != location:
            return self.read()
        state_df = self.root.spark.read.load(location, "statestore")
        (value_field,) = state_df.schema["value"].dataType.names
        return state_df.select("key.*", f"value.{value_field}.*").selectExpr(
            *self.schema().names
        )


def reduce_by_key(
    stream: DataFrame, key: str, value_expr: str, merge: Callable[[list[str]], str]
) -> DataFrame:
    """Emit ``(key, before, after)`` for each key whose reduced value changes in a batch.

    ``value_expr`` is a SQL expression for a non-null string, and ``merge`` must be commutative and
    associative. Spark's built-in streaming aggregates expose only the value after a batch, and
    cannot keep a count per distinct value.

    Each task combines its rows into one partial aggregate per key before the shuffle. The state
    stores these partials with their batch timestamps, so it grows per task that sees the key, not
    per row. Python handles many keys per call, as per-key calls would cost far more than the merge.
    """
    values_df = stream.selectExpr(key, f"{value_expr} AS text")

    def merge_values(values: list[str]) -> str | None:
        return merge(values) if len(values) > 1 else next(iter(values), None)

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = {}
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(key, use_threads=False)
                .aggregate([("text", "list")])
            )
            for group_key, values in zip(
                groups[key].to_pylist(), groups["text_list"].to_pylist()
            ):
                partials[group_key] = merge_values(
                    [partials[group_key], *values] if group_key in partials else values
                )
            if len(partials) >= _KEYS_HELD_BY_TASK:
                yield from pa.table(
                    [list(partials), list(partials.values())], batch.schema
                ).to_batches()
                partials = {}
        if partials:
            yield from pa.table(
                [list(partials), list(partials.values())], batch.schema
            ).to_batches()

    def compute_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = [
                merge_values(partials) for partials in batch["earlier"].to_pylist()
            ]
            after = [
                merge_values(partials if previous is None else [previous, *partials])
                for previous, partials in zip(before, batch["arrived"].to_pylist())
            ]
            columns = [
                batch[key],
                pa.array(before, pa.string()),
                pa.array(after, pa.string()),
            ]
            yield from pa.table(columns, [key, "before", "after"]).to_batches()

    output_schema = f"{key} {values_df.schema[key].dataType.simpleString()}, before string, after string"
    return (
        values_df.mapInArrow(combine_partition, values_df.schema)
        .selectExpr(key, f"struct({_THIS_BATCH} AS batch, text) AS part")
        .groupBy(key)
        .agg(*alias_columns(parts="collect_list(part)"))
        .selectExpr(
            key,
            f"filter(parts, part -> part.batch != {_THIS_BATCH}).text AS earlier",
            f"filter(parts, part -> part.batch = {_THIS_BATCH}).text AS arrived",
        )
        .mapInArrow(compute_changes, output_schema)
        .where("before IS DISTINCT FROM after")
    )
