"""Loading and correcting invoices must shuffle the wide item rows as little as possible."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.operators.invoices import filter_by_key
from tallyhouse.plans import invoices, invoices_sql
from tallyhouse.sinks import buckets
from tallyhouse.sinks.invoice_store import InvoiceStore
from tallyhouse.sources.invoices import scan_invoice_tables
from tests.builders import NOON, write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    count_shuffled_rows,
)
from tests.odd_rows import document


def write_scaling_data(folder, item_keys, posted_keys):
    """Write invoices 0 to 999 across two months, with synthetic items and webhook requests."""
    days = ["2025-03-01", "2025-04-01"]
    return write_tables(
        folder,
        invoice_headers=[
            (n, str(n), days[n % 2], "", "F", "G", "1") for n in range(1_000)
        ],
        invoice_items=[
            (n, key, f"item {n}", "1", "1", "5102") for n, key in enumerate(item_keys)
        ],
        webhook_requests=[
            (n, NOON, None, None, None, document(key))
            for n, key in enumerate(posted_keys)
        ],
        invoice_questions=[(1, NOON), (2, NOON, "", None, None, ["5102"])],
    )


def test_corrections_do_not_reshuffle_stored_items(
    spark, tmp_path, out, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(buckets, "MOST_ROWS_PER_BUCKET", 1_000)
    data_dir = write_scaling_data(
        tmp_path / "in", [str(n % 1_500) for n in range(3_000)], ["7", "new"]
    )
    original_save = DataFrameWriter.saveAsTable
    written_dfs = []

    def spy_save(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", spy_save)
    answers_df = invoices.invoice_feed_to_answers(spark, data_dir, str(out))
    assert_matches_sql(answers_df, data_dir, invoices_sql.INVOICE_FEED_TO_ANSWERS)
    load_shuffle_rows, correction_shuffle_rows = (
        count_shuffled_rows(df, "icms") for df in written_dfs if "icms" in df.columns
    )
    assert (load_shuffle_rows, correction_shuffle_rows) == (3_000, 4)


def test_corrections_handle_skewed_and_null_keys(spark, tmp_path, out):
    keys = ["1", "2", None] * 2_500 + [str(n) for n in range(900, 1_100)]
    data_dir = write_scaling_data(tmp_path / "in", keys, ["1", "950", "1050"])
    answers_df = invoices.invoice_feed_to_answers(spark, data_dir, str(out))
    assert_matches_sql(answers_df, data_dir, invoices_sql.INVOICE_FEED_TO_ANSWERS)


def test_corrections_reuse_key_counts_without_rescanning(spark, tmp_path, out):
    data_dir = write_scaling_data(
        tmp_path / "in", ["7", "7", "8", None, "orphan"], ["7", "7", "orphan", "new"]
    )
    plan_cls = buckets.BucketPlan
    spec_cls = buckets.BucketSpec
    with (
        mock.patch.object(plan_cls, "measure", wraps=plan_cls.measure) as measure_spy,
        mock.patch.object(
            spec_cls,
            "write_in_place",
            autospec=True,
            side_effect=spec_cls.write_in_place,
        ) as write_spy,
    ):
        answers_df = invoices.invoice_feed_to_answers(spark, data_dir, str(out))
    assert_matches_sql(answers_df, data_dir, invoices_sql.INVOICE_FEED_TO_ANSWERS)
    assert measure_spy.call_count == 1
    written_dfs = [call.args[1] for call in write_spy.call_args_list]
    _, corrected_df = (df for df in written_dfs if "icms" in df.columns)
    # One scan looks up the codes of the replaced items; the other copies the unchanged items.
    assert (
        len(
            re.findall(
                r"FileScan parquet \S*tallyhouse_",
                get_physical_plan(corrected_df, "simple"),
            )
        )
        == 2
    )


def test_bucket_count_accounts_for_feed_larger_than_store(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(buckets, "MOST_ROWS_PER_BUCKET", 10)
    # Synthetic webhook requests with an access key but no items.
    requests = [
        (n, NOON, None, None, None, f'{{"chave_acesso": "{n}"}}') for n in range(38)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        invoice_items=[(1, "7", "x", "1", "5"), (2, None, "y", "1", "3")],
        webhook_requests=requests,
        invoice_questions=[(1, NOON)],
    )
    answers_df = invoices.invoice_feed_to_answers(spark, data_dir, str(out))
    assert_rows(answers_df, [(1, "answered", 1, 3, 8, -5)])
    assert [
        InvoiceStore(root).read().n_buckets for root in (out / "as_loaded", out)
    ] == [4, 4]


def test_filter_by_key_returns_same_rows_regardless_of_keys_fit(spark, tmp_path, out):
    tables = scan_invoice_tables(
        spark, write_scaling_data(tmp_path / "in", ["7", "7", "8", None], [])
    )
    plan = buckets.BucketPlan.measure(tables.items, "access_key")
    store = InvoiceStore(out)
    items_df = store.replace(tables, how="left", plan=plan).items
    keys_df = spark.sql("SELECT explode(array('7', '7', 'new', NULL)) AS access_key")
    for keys_fit in (False, True):
        for how, expected in {"semi": [(0,), (1,)], "anti": [(2,), (3,)]}.items():
            filtered_df = filter_by_key(items_df, keys_df, how, keys_fit=keys_fit)
            assert_rows(filtered_df.select("item_seq"), expected)
    with pytest.raises(ValueError, match="stored buckets"):
        store.replace(tables, ["2025-03"], plan=plan)
