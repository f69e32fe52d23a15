import hashlib
import io
import json
import time
import urllib.error
import uuid
from collections import Counter
from decimal import Decimal
from operator import itemgetter
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from tallyhouse.plans import archives, invoices, streams
from tallyhouse.plans.invoices_sql import INVOICE_DOCUMENTS
from tallyhouse.sinks.delivery import (
    HttpSender,
    ResumableDelivery,
    deliver_documents,
    rehearsal_receiver,
)
from tallyhouse.sinks.tables import Table, VersionedFolder
from tests.builders import NOON, build_archive_bytes, write_tables
from tests.comparing import assert_rows, get_physical_plan, run_sql


@pytest.fixture
def receiver(tmp_path):
    """Wrap the dry-run receiver, logging each call to a file to capture calls from any process."""
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def send(access_key, body):
        (calls_dir / uuid.uuid4().hex).write_text(
            json.dumps([access_key, body, time.time()])
        )
        return rehearsal_receiver(access_key, body)

    def read_calls():
        return sorted(
            (json.loads(call.read_text()) for call in calls_dir.iterdir()),
            key=itemgetter(2),
        )

    return SimpleNamespace(
        send=send,
        calls=read_calls,
        keys=lambda: Counter(key for key, *_ in read_calls()),
    )


def documents(spark, keys):
    return spark.createDataFrame(
        [(key, "{}") for key in keys], "access_key string, body string"
    )


def test_receipts_record_errors_and_reading_them_does_not_resend(
    spark, tmp_path, out, receiver
):
    content = build_archive_bytes(
        [[key, "", "", ""] for key in ("k0", "k6", "k7", "k8", "k9", "")], []
    )
    data_dir = write_tables(tmp_path / "in", landing_files=[("a.zip", NOON, content)])
    result_df = archives.invoice_archive_delivery(
        spark, data_dir, str(out), receiver.send
    )
    assert result_df.count() == len(result_df.collect()) == len(receiver.calls()) == 6
    connection_error = "ConnectionError: the receiver did not answer"
    assert_rows(
        Table(out / "receipts")
        .read()
        .select("access_key", "status", "outcome", "response"),
        [
            ("k0", 200, "sent", None),
            ("k6", 201, "sent", None),
            ("k7", 204, "error", "no content"),
            ("k8", 500, "error", "internal error"),
            ("k9", None, "error", connection_error),
            (None, None, "error", connection_error),
        ],
    )


def test_pauses_only_after_status_200(spark, receiver):
    pending_df = documents(spark, ["k6", "k8", "k0", "k7"]).coalesce(1)
    deliver_documents(pending_df, receiver.send, pause_seconds=1.0).collect()
    calls = receiver.calls()
    paused_after = {
        key: next_sent_at - sent_at >= 1
        for (key, _, sent_at), (*_, next_sent_at) in zip(calls, calls[1:])
    }
    assert paused_after == {"k6": False, "k8": False, "k0": True}


def test_interrupted_round_resumes_without_resending_successes(spark, out, receiver):
    keys = [f"key{n}" for n in range(30)]
    delivery = ResumableDelivery(out, connections=2)
    delivery.fill_outbox(documents(spark, keys), portions=3)
    delivery.send_round(1, receiver.send, stop_after=1)
    assert 0 < len(receiver.keys()) < len(keys)

    resumed = ResumableDelivery(out)
    resumed.send_round(1, receiver.send)
    assert receiver.keys() == Counter(keys)
    for round_no in (2, 2, 1):
        resumed.send_round(round_no, receiver.send)
    attempts = {key: 2 if key[-1] in "789" else 1 for key in keys}
    assert receiver.keys() == attempts
    assert_rows(
        resumed.last_receipts().select("access_key", "round_no"), attempts.items()
    )


def test_send_round_reads_receipts_once_and_joins_only_started_batches(spark, out):
    delivery = ResumableDelivery(out)
    delivery.fill_outbox(documents(spark, [f"key{n}" for n in range(60)]), portions=3)
    receipts = delivery.receipts
    with (
        mock.patch.object(receipts, "read", wraps=receipts.read) as read_spy,
        mock.patch.object(receipts, "append", wraps=receipts.append) as append_spy,
    ):
        delivery.send_round(1, rehearsal_receiver, stop_after=1)
        delivery.send_round(1, rehearsal_receiver)
        delivery.send_round(2, rehearsal_receiver)
    assert read_spy.call_count == 3
    has_join = [
        "Join" in get_physical_plan(call.args[0], "simple")
        for call in append_spy.call_args_list
    ]
    assert has_join == [False] * 3 + [True] * 3
    assert_rows(receipts.read().groupBy("round_no").count(), [(1, 60), (2, 18)])
    assert get_physical_plan(delivery.pending(3), "simple").count("outcome:string") == 1


def test_keyless_documents_stay_pending_and_duplicates_are_all_sent(
    spark, out, receiver
):
    delivery = ResumableDelivery(out)
    delivery.fill_outbox(documents(spark, []), portions=1)
    delivery.send_round(1, receiver.send)
    delivery.fill_outbox(
        documents(spark, [None, "", "k0", "k0", "k8", "k8"]), portions=1
    )
    for round_no in (1, 1, 2):
        delivery.send_round(round_no, receiver.send)
    assert receiver.keys() == {None: 3, "": 2, "k0": 2, "k8": 4}
    assert_rows(
        delivery.pending(3).select("access_key"), [(None,), ("",), ("k8",), ("k8",)]
    )


def test_rerun_sends_new_invoices_and_extra_rounds_retry_failures(
    spark, tmp_path, out, receiver
):
    def deliver(keys, **options):
        data_dir = write_tables(tmp_path / "in", invoice_headers=list(enumerate(keys)))
        receipts_df = invoices.invoice_delivery_retry(
            spark, data_dir, str(out), receiver.send, **options
        )
        return receipts_df.select("access_key", "last_round")

    assert_rows(deliver(["k0", "k8"]), [("k0", 1), ("k8", 2)])
    assert_rows(
        deliver(["k0", "k8", "n1"], rounds=3), [("k0", 1), ("k8", 3), ("n1", 1)]
    )
    assert receiver.keys() == {"k0": 1, "k8": 3, "n1": 1}


def test_corrected_invoice_is_retried_with_new_payload(spark, tmp_path, out, receiver):
    def deliver_and_get_amounts(amount, **options):
        headers = [
            (n, key, "", "", "", "", amount) for n, key in enumerate(["k0", "k8"])
        ]
        data_dir = write_tables(tmp_path / "in", invoice_headers=headers)
        n_prior_calls = len(receiver.calls())
        invoices.invoice_delivery_retry(
            spark, data_dir, str(out), receiver.send, 1, **options
        )
        sent = [
            (key, json.loads(body)["cabecalho"])
            for key, body, _ in receiver.calls()[n_prior_calls:]
        ]
        return sorted((key, header["valor_nota_fiscal"]) for key, header in sent)

    assert deliver_and_get_amounts("1", rounds=1) == [("k0", 1), ("k8", 1)]
    assert deliver_and_get_amounts("2", rounds=2) == [("k8", 2), ("k8", 2)]
    assert deliver_and_get_amounts("2", rounds=2) == []
    assert deliver_and_get_amounts("1", rounds=1) == [("k8", 1)]
    last_receipt = (
        ResumableDelivery(out).last_receipts().where("access_key = 'k8'").first()
    )
    assert (last_receipt.revision, last_receipt.round_no) == (3, 1)
    assert (
        last_receipt.digest == hashlib.sha256(receiver.calls()[-1][1].encode()).digest()
    )


def test_payload_superseded_while_pending_is_never_sent(spark, out, receiver):
    delivery = ResumableDelivery(out)
    for n_batches, body in enumerate(["old", "new"], start=1):
        delivery.fill_outbox(
            spark.sql(f"SELECT 'k0' AS access_key, '{body}' AS body"), n_batches
        )
    delivery.send_round(1, receiver.send)
    assert [body for _, body, _ in receiver.calls()] == ["new"]


@pytest.mark.parametrize(
    "job", [invoices.invoice_delivery_retry, streams.stream_invoice_delivery]
)
def test_dry_run_does_not_count_as_delivery(spark, tmp_path, out, receiver, job):
    data_dir = write_tables(
        tmp_path, invoice_headers=[(1, "k0")], invoice_items=[(1, "k0", "x")]
    )
    job(spark, data_dir, str(out))
    job(spark, data_dir, str(out), send=receiver.send)
    ((_, body, _),) = receiver.calls()
    assert [item["descricao"] for item in json.loads(body)["itens"]] == ["x"]


def test_http_sender_posts_json_and_returns_error_statuses():
    # The URL is a test placeholder, and no connection is opened.
    url = "https://receiver.invalid/notas"
    http_error = urllib.error.HTTPError(url, 503, "busy", {}, io.BytesIO(b"try later"))
    with mock.patch("urllib.request.urlopen", side_effect=http_error) as urlopen:
        assert HttpSender(url, timeout_seconds=5)("k 1", '{"a": "ç"}') == (
            503,
            "try later",
        )
    (request,), options = urlopen.call_args
    assert (request.full_url, request.method, options) == (url, "POST", {"timeout": 5})
    assert request.data == '{"a": "ç"}'.encode()
    assert request.get_header("Content-type") == "application/json"
    assert request.get_header("Idempotency-key").startswith("k%201:")


def test_json_export_round_trips_and_rerun_overwrites_output(spark, sample_dir, out):
    for _ in range(2):
        exported = invoices.invoice_json_export(spark, sample_dir, str(out)).collect()
    reference_documents = run_sql(sample_dir, INVOICE_DOCUMENTS).to_pylist()
    expected = {
        document.pop("header_seq"): document for document in reference_documents
    }
    parsed = {
        row.header_seq: json.loads(row.body, parse_float=Decimal) for row in exported
    }
    assert parsed == expected
    assert all(
        row.n_items == len(expected[row.header_seq]["itens"]) for row in exported
    )

    export_dir = Path(str(VersionedFolder(out / "documents").current_folder()))
    written = [
        (file.parent.name, line.decode())
        for file in export_dir.glob("*/part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert sorted(written) == sorted(
        (f"file_month={row.file_month}", row.body) for row in exported
    )
