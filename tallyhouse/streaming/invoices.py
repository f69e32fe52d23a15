"""Streaming jobs for incoming invoice archives, headers and items."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.execution import run_concurrently
from tallyhouse.operators.archives import summarize_latest_invoices
from tallyhouse.operators.columns import union_all
from tallyhouse.operators.invoices import nest_invoices, with_json_body
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.totals import line_total_aggs, subtotal_aggs
from tallyhouse.schemas import TOTAL_TYPE, PAYLOAD_ITEM_FIELDS
from tallyhouse.sinks.delivery import Sender, deliver_documents
from tallyhouse.sinks.keyed_copy import BucketedLookupTable
from tallyhouse.sinks.tables import Table, UpsertTable
from tallyhouse.sources.invoice_files import InvoiceFiles, scan_zipped_csv
from tallyhouse.sources.invoices import parse_headers, parse_items
from tallyhouse.storage import SharedPath, materialized
from tallyhouse.streaming.job import StreamingJob


class ArchiveIngest(StreamingJob):
    """Upserts each invoice from the latest archive containing it, regardless of arrival order."""

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self.invoices = UpsertTable(
            folder / "invoices", ["access_key"], ["modified_at", "path"]
        )
        self.unusable = Table(folder / "unusable_archives")

    @staticmethod
    def _invoice_rows(files: InvoiceFiles) -> DataFrame:
        return summarize_latest_invoices(files.headers, files.items).select(
            "access_key",
            "path",
            "issue_date",
            "issuer_tax_id",
            "invoice_amount",
            "n_items",
            "item_total",
            "modified_at",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        files = InvoiceFiles(scan_zipped_csv(stream))
        self.invoices.create(self._invoice_rows(files).schema)
        self.unusable.create(files.unusable.schema)
        return files.decoded

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with materialized(batch) as decoded:
            files = InvoiceFiles(decoded)
            run_concurrently(
                batch.sparkSession,
                lambda: self.invoices.upsert(self._invoice_rows(files), batch_id),
                lambda: self.unusable.append(files.unusable, batch_id),
            )

    def result(self) -> DataFrame:
        return self.invoices.read().drop("modified_at")


class InvoiceDelivery(StreamingJob):
    """Sends a document for each incoming header record and stores exactly one receipt for it.

    The items are copied to a lookup table in the job's folder, once per ``revision``.
    """

    def __init__(
        self,
        folder: SharedPath,
        items: DataFrame,
        send: Sender,
        pause_seconds: float = 0.0,
        connections: int | None = None,
        revision: str | None = None,
    ):
        super().__init__(folder)
        payload_items = items.select("access_key", "item_seq", *PAYLOAD_ITEM_FIELDS)
        self.items = BucketedLookupTable(
            folder / "items", payload_items, "access_key", revision
        )
        self.deliver = partial(
            deliver_documents,
            send=send,
            pause_seconds=pause_seconds,
            connections=connections,
        )
        self.receipts = Table(folder / "receipts")

    def _receipts(self, headers: DataFrame, items: DataFrame) -> DataFrame:
        nested = nest_invoices(headers, items, matched=True)
        return self.deliver(with_json_body(nested, "header_seq", "access_key")).drop(
            "body"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        headers = parse_headers(stream)
        self.receipts.create(self._receipts(headers, self.items.bucketed).schema)
        return headers

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.receipts.append(
            self._receipts(batch, self.items.matching(batch)), batch_id
        )

    def result(self) -> DataFrame:
        return self.receipts.read().drop("response")


class CfopTotals(StreamingJob):
    """Totals incoming item amounts by CFOP and month, using the invoices known at job start.

    A stream-static join could neither pre-aggregate a batch nor split a skewed invoice key, so each
    batch is aggregated separately and merged into the small totals table. Invoice months are copied
    to a lookup table in the job's folder, once per ``revision``.
    """

    def __init__(
        self, folder: SharedPath, invoices: DataFrame, revision: str | None = None
    ):
        super().__init__(folder)
        months = invoices.select("access_key", "issue_month")
        self.months = BucketedLookupTable(
            folder / "months", months, "access_key", revision
        )
        self.totals = Table(folder / "totals")

    def prepare(self, stream: DataFrame) -> DataFrame:
        schema_ddl = (
            f"issue_month string, cfop string, total {TOTAL_TYPE}, n_lines long"
        )
        self.totals.create(StructType.fromDDL(schema_ddl))
        return parse_items(stream.select("access_key", "cfop", "line_amount"))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        per_invoice = batch.groupBy("access_key", "cfop").agg(*line_total_aggs())
        with_month = skew_safe_join(
            per_invoice, self.months.matching(batch), ["access_key"]
        )
        combined = union_all([with_month, self.totals.read()])
        updated_totals = combined.groupBy("issue_month", "cfop").agg(
            *subtotal_aggs("total")
        )
        self.totals.replace(updated_totals, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()
