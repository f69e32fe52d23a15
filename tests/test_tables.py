from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallyhouse import storage
from tallyhouse.sinks.tables import Table, UpsertTable
from tests.comparing import assert_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, value long"
    ).coalesce(1)


def test_failed_write_preserves_previous_version(frame, out):
    table = Table(out)
    original_df = table.replace(frame(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            frame(("b", 2)).selectExpr("key", "bigint(raise_error('stop')) AS value")
        )
    assert_rows(table.read(), [("a", 1)])

    assert_rows(table.replace(frame(("c", 3))), [("c", 3)])
    assert_rows(original_df, [("a", 1)])
    assert str(table.superseded_folders()[0]).endswith("=000000001")
    assert table.current_folder() not in table.superseded_folders()


def test_reading_missing_table_raises(out):
    with pytest.raises(FileNotFoundError):
        Table(out).read()


def test_partitioned_table_preserves_schema_even_when_empty(frame, out):
    table = Table(out, partition_by=["key"])
    assert table.replace(frame()).dtypes == [("key", "string"), ("value", "bigint")]
    assert_rows(table.replace(frame(("007", 1), (None, 2))), [("007", 1), (None, 2)])


def test_replayed_batch_is_ignored_even_after_compaction(frame, out):
    table = Table(out)
    for batch_id in (0, 0, 1, 1, 2):
        table.append(frame(("a", batch_id)), batch_id)
    table.replace(table.read())
    for batch_id in (2, 3):
        table.append(frame(("a", batch_id)), batch_id)
    assert_rows(table.read(), [("a", batch_id) for batch_id in range(4)])
    assert len(table.live_versions()) == 2
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.append(frame(("a", 9)), batch_id=1)
    assert table.read().count() == 4


def test_many_upsert_batches_write_each_row_once(spark, out):
    table = UpsertTable(out, ["id"], ["value"])
    for batch_id in range(70):
        table.upsert(spark.sql(f"SELECT {batch_id} AS id, 1 AS value"), batch_id)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(str(out)).rglob("*.parquet")
        )
        == 70
    )
    assert table.read().count() == 70


def test_writer_sees_commits_from_other_writers(frame, out):
    first_writer = Table(out)
    second_writer = Table(out)
    for value, table in enumerate(
        [first_writer, second_writer, first_writer, first_writer, second_writer]
    ):
        table.append(frame(("a", value)))
        assert first_writer.current_version() == value + 1
    assert_rows(first_writer.read(), [("a", value) for value in range(5)])


def test_upserts_do_not_depend_on_arrival_order(frame, out):
    table = UpsertTable(out, ["key"], ["value"])
    table.upsert(frame(("a", 5), ("a", 1), ("b", 1)))
    table.upsert(frame(("a", 4), ("b", 2), ("c", 1)))
    expected = [("a", 5), ("b", 2), ("c", 1)]
    assert_rows(table.read(), expected)
    table.replace(table.read())
    assert_rows(table.read(), expected)


def test_materialize_writes_to_shared_folder(spark, frame):
    (file,) = storage.materialize(frame(("a", 1))).inputFiles()
    assert Path(file).is_relative_to(storage.get_shared_folder(spark).qualified())


def test_materialized_context_deletes_only_its_own_files(spark, frame):
    source_df = storage.materialize(frame(("a", 1)))
    with storage.materialized(source_df) as scoped_df:
        (file,) = scoped_df.inputFiles()
        assert storage.SharedPath(spark, file).exists()
    assert not storage.SharedPath(spark, file).exists()
    assert_rows(source_df, [("a", 1)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(mock_spark)
