"""Test that delivery batches are joined to their items without passing through the Spark driver."""

from tallyhouse.plans import streams, streams_sql
from tallyhouse.sinks.keyed_copy import BucketedLookupTable
from tallyhouse.sinks.tables import Table
from tests.builders import write_tables
from tests.comparing import assert_matches_sql, get_physical_plan, count_shuffled_rows


def test_delivery_does_not_broadcast_batches(spark, tmp_path, out, monkeypatch):
    keys = ["0"] * 2_500 + [str(n % 1_000) for n in range(2_000)]
    data_dir = write_tables(
        tmp_path / "in",
        invoice_headers=[
            (n, str(n), None, "", "F", "G", "1", "202504") for n in range(900)
        ],
        invoice_items=[(n, key, "item", "1", "1") for n, key in enumerate(keys)],
    )
    original_write, plans = Table._write, []

    def capture_plan_and_write(table, df, **kwargs):
        df.collect()
        plans.append(get_physical_plan(df, "simple"))
        original_write(table, df, **kwargs)

    monkeypatch.setattr(Table, "_write", capture_plan_and_write)
    receipts_df = streams.stream_invoice_delivery(spark, data_dir, str(out))
    assert_matches_sql(receipts_df, data_dir, streams_sql.STREAM_INVOICE_DELIVERY)
    assert ["Broadcast" in plan for plan in plans] == [False] * 3


def test_lookup_does_not_shuffle_bucketed_table_even_with_few_buckets(
    spark, out, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(120_000).selectExpr("string(id) AS key", "id AS payload")
    matched_df = BucketedLookupTable(out, df, "key").matching(
        df.where("payload % 30 = 0")
    )
    assert count_shuffled_rows(matched_df, "payload") == 0
    assert matched_df.count() == 4_000
