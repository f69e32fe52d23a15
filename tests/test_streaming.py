"""Streams that crash mid-batch must recover and produce the same tables as a clean run."""

import json
import os
import shutil
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators.vouchers import MOVEMENT_SHEETS
from tallyhouse.plans import streams, streams_sql
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.landing import read_landing_stream
from tallyhouse.sources.requests import stream_requests
from tallyhouse.storage import SharedPath
from tallyhouse.streaming.backfill import InputChangedError
from tallyhouse.streaming.invoices import ArchiveIngest
from tallyhouse.streaming.requests import (
    InvoiceUpsert,
    IssuerTotals,
    RequestIngest,
    RequestUpsert,
)
from tallyhouse.streaming.state import STATE_SETTINGS
from tests.builders import NOON, build_archive_bytes, build_arrow_table
from tests.comparing import assert_matches_sql, assert_rows, get_physical_plan, run_sql
from tests.odd_rows import document


@pytest.mark.parametrize(
    ("job", "last_table_written"),
    [
        ("stream_request_intake", "log"),
        ("stream_request_upsert", "requests"),
        ("stream_invoice_upsert", "invoices"),
        ("stream_invoice_upsert", "rejected_requests"),
        ("stream_issuer_totals", "totals"),
        ("stream_feed_health", "hours"),
        ("stream_cfop_totals", "totals"),
        ("stream_invoice_delivery", "receipts"),
        ("stream_voucher_refresh", "amounts"),
    ],
)
def test_recovers_from_crash_between_table_commit_and_checkpoint(
    spark, sample_dir, out, monkeypatch, job, last_table_written
):
    original_write = Table._write

    def write_then_crash(table, df, **metadata):
        original_write(table, df, **metadata)
        if metadata["batch_id"] == 1 and str(table.root).endswith(last_table_written):
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "_write", write_then_crash)
        getattr(streams, job)(spark, sample_dir, str(out))
    result_df = getattr(streams, job)(spark, sample_dir, str(out))
    assert_matches_sql(result_df, sample_dir, getattr(streams_sql, job.upper()))


@pytest.mark.parametrize("job", ["stream_issuer_totals", "stream_voucher_refresh"])
def test_recovers_from_crash_between_state_update_and_table_commit(
    spark, sample_dir, out, monkeypatch, job
):
    original_write = Table._write

    def compute_then_crash(table, df, **metadata):
        if metadata["batch_id"] == 1:
            df.collect()
            raise OSError("power cut")
        original_write(table, df, **metadata)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "_write", compute_then_crash)
        getattr(streams, job)(spark, sample_dir, str(out))
    result_df = getattr(streams, job)(spark, sample_dir, str(out))
    assert_matches_sql(result_df, sample_dir, getattr(streams_sql, job.upper()))


@pytest.mark.parametrize(
    "job", [RequestIngest, RequestUpsert, InvoiceUpsert, IssuerTotals]
)
def test_micro_batch_updates_only_its_own_keys(spark, tmp_path, out, monkeypatch, job):
    (tmp_path / "feed").mkdir()
    for batch_id in range(4):
        events = [
            (n, NOON, str(n), None, None, document(str(n)))
            for n in range(batch_id, 80, 4)
        ]
        pq.write_table(
            build_arrow_table("webhook_requests", events),
            tmp_path / "feed" / str(batch_id),
        )
    listings, original_names = [], SharedPath.names
    monkeypatch.setattr(
        SharedPath,
        "names",
        lambda path: listings.append(original_names(path)) or listings[-1],
    )
    monkeypatch.setattr(Table, "read", None)

    query = job(out).start(stream_requests(spark, str(tmp_path / "feed"), "parquet", 1))
    query.awaitTermination()
    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    assert [metrics.numRowsUpdated for metrics in state_metrics] == [20] * 4
    assert [metrics.numRowsTotal for metrics in state_metrics] == [20, 40, 60, 80]
    assert "rocksdbGetCount" in state_metrics[-1].customMetrics
    assert max(map(len, listings)) <= 1
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_current_rows_are_read_without_history_or_shuffle(spark, sample_dir, tmp_path):
    out = SharedPath(spark, str(tmp_path))
    result_df = streams.stream_invoice_upsert(spark, sample_dir, str(out))
    assert "Exchange" not in get_physical_plan(result_df)
    assert_rows(InvoiceUpsert(out).invoices.read().drop("items"), result_df.collect())


def test_live_feed_handles_late_and_duplicate_events_across_restarts(
    spark, tmp_path, out
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def ingest_events(file_name, *events):
        lines = [
            json.dumps(
                {
                    "event_id": event_id,
                    "received_at": f"2025-07-01T10:0{minute}:00",
                    "body": body,
                }
            )
            for event_id, minute, body in events
        ]
        (feed_dir / file_name).write_text("\n".join(lines))
        InvoiceUpsert(out).start(
            stream_requests(spark, str(feed_dir))
        ).awaitTermination()

    ingest_events("1.json", (1, 5, document("a", items=[7])), (2, 5, "oops"))
    ingest_events(
        "2.json",
        (3, 4, document("a", items=[8])),
        (2, 5, "oops"),
        (4, 6, document("b")),
    )
    job = InvoiceUpsert(out)
    stored_df = job.invoices.read().select(
        "access_key", "event_id", "items.line_amount"
    )
    assert_rows(stored_df, [("a", 1, [7]), ("b", 4, [5, 5])])
    assert_rows(job.rejected.read().select("event_id", "body"), [(2, "oops")])


def test_ingested_archives_are_not_reprocessed(spark, tmp_path, out):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = ArchiveIngest(out)
    for name in ("a", "b"):
        archive = landing_dir / f"{name}.zip"
        archive.write_bytes(build_archive_bytes([[name, "", "", "1"]], []))
        job.start(read_landing_stream(spark, str(landing_dir))).awaitTermination()
        # Corrupt the archive so that any attempt to reread it would record it as unusable.
        archive.write_bytes(b"spoiled")
    assert_rows(
        job.result().select("access_key", "path"), [("a", "a.zip"), ("b", "b.zip")]
    )
    assert job.unusable.read().isEmpty()


def test_upsert_key_is_configurable_and_backfill_is_idempotent(spark, sample_dir, out):
    expected_sql = streams_sql.STREAM_REQUEST_UPSERT.replace(
        "headers", "execution_mode"
    )
    for _ in range(2):
        stored_df = streams.stream_request_upsert(
            spark, sample_dir, str(out), 4, "execution_mode"
        )
    assert_rows(stored_df, run_sql(sample_dir, expected_sql).to_pylist())
    versions = RequestUpsert(out).requests.live_versions()
    assert [version.facts["batch_id"] for version in versions] == [3, 2, 1, 0, None]
    with pytest.raises(ValueError, match="colour"):
        RequestUpsert(out, match_on="colour")


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        ("stream_issuer_totals", ["webhook_requests"]),
        ("stream_voucher_refresh", MOVEMENT_SHEETS),
    ],
)
def test_multi_file_inputs_are_streamed_in_place(
    spark, sample_dir, tmp_path, out, job, tables
):
    streamed_names = [f"{name}.parquet" for name in tables]
    data_dir = shutil.copytree(
        sample_dir, tmp_path / "in", ignore=lambda *_: streamed_names
    )
    # The second half of the files arrives later, but with modification times years earlier.
    for half, mtime in enumerate([2e9, 1e9]):
        for name, part in product(streamed_names, range(3 * half, 3 * half + 3)):
            arrow_table = pq.read_table(f"{sample_dir}/{name}")
            (data_dir / name).mkdir(exist_ok=True)
            pq.write_table(arrow_table[part::6], data_dir / name / f"{part} a.parquet")
            os.utime(data_dir / name / f"{part} a.parquet", (mtime, mtime))
        result_df = getattr(streams, job)(spark, str(data_dir), str(out))
    assert_matches_sql(result_df, sample_dir, getattr(streams_sql, job.upper()))
    assert not (out / "feed" / "arrived").exists()

    pq.write_table(arrow_table, data_dir / name / "0 a.parquet")
    with pytest.raises(InputChangedError):
        getattr(streams, job)(spark, str(data_dir), str(out))


def test_files_with_glob_characters_in_name_are_read_once(spark, tmp_path):
    (tmp_path / "invoice_items.parquet").mkdir()
    pq.write_table(
        build_arrow_table("invoice_headers", []), tmp_path / "invoice_headers.parquet"
    )
    for n in range(6):
        arrow_table = build_arrow_table("invoice_items", [(n, "a", "", "1", "1")])
        pq.write_table(
            arrow_table, tmp_path / "invoice_items.parquet" / f"copy [{n}].parquet"
        )
    assert streams.stream_cfop_totals(spark, str(tmp_path)).first().n_lines == 6


@pytest.mark.parametrize(
    "files", [[[1, 2, 4]], [[1], [2], [4]]], ids=["one file", "three files"]
)
def test_ingests_new_files_and_rejects_modified_files_in_any_layout(
    spark, tmp_path, out, files
):
    data_dir = tmp_path / "in"
    (data_dir / "invoice_items.parquet").mkdir(parents=True)
    pq.write_table(
        build_arrow_table("invoice_headers", []), data_dir / "invoice_headers.parquet"
    )

    def ingest_and_get_total(amounts_by_file):
        for name, amounts in amounts_by_file.items():
            items = [(1, "a", "", "1", str(amount), "5102") for amount in amounts]
            file = data_dir / "invoice_items.parquet" / f"{name}.parquet"
            pq.write_table(build_arrow_table("invoice_items", items), file)
        return streams.stream_cfop_totals(spark, str(data_dir), str(out)).first().total

    assert ingest_and_get_total(dict(enumerate(files))) == 7
    assert Table(out / "totals").newest().facts["batch_id"] == 2
    assert ingest_and_get_total({"more": [8, 8]}) == 23
    assert Table(out / "months").current_version() == 1
    with pytest.raises(InputChangedError):
        ingest_and_get_total({0: [*files[0], 4]})
    assert Table(out / "totals").read().first().total == 23
