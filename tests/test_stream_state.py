"""Stateful reduce by key must stay correct across restarts and avoid a Python call per key."""

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.streaming import state


def test_reduce_by_key_emits_each_change_once_and_keeps_state_in_jvm(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "_KEYS_HELD_BY_TASK", 2, raising=False)
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    stream_df = spark.readStream.schema("key long, amount long").parquet(str(feed_dir))
    sums_df = state.reduce_by_key(
        stream_df, "key", "string(amount)", lambda values: str(sum(map(int, values)))
    )

    def run_batch(file_name, rows):
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), ["key", "amount"]),
            feed_dir / file_name,
        )
        changes = []
        writer = sums_df.writeStream.foreachBatch(
            lambda batch_df, _: changes.extend(batch_df.collect())
        )
        writer = writer.outputMode("update").trigger(availableNow=True)
        query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].operatorName == "stateStoreSave"
        return sorted(map(tuple, changes))

    first_batch = [(1, 1)] * 15_000 + [(2, 5), (3, 7)] + [(1, 1)] * 10_000
    assert run_batch("a", first_batch) == [
        (1, None, "25000"),
        (2, None, "5"),
        (3, None, "7"),
    ]
    assert run_batch("b", [(1, 1), (2, 0), (4, 2)]) == [
        (1, "25000", "25001"),
        (4, None, "2"),
    ]
    assert run_batch("c", [(2, 5), (2, 5)]) == [(2, "5", "15")]
