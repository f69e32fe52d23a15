"""Entry points that backfill a streaming job from a data folder and return its stored output.

A rerun with the same ``output`` processes only new data. To process a feed continuously, start
the classes in ``tallyhouse.streaming`` on your own stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.vouchers import (
    DEFAULT_POLICY,
    MOVEMENT_SHEETS,
    MASTER_DATA_SHEETS,
    BenefitPolicy,
)
from tallyhouse.sinks.delivery import Sender, receipts_folder, rehearsal_receiver
from tallyhouse.sources.invoice_files import is_archive
from tallyhouse.sources.invoices import read_invoices, read_items
from tallyhouse.sources.landing import LANDING_TABLE, has_landing_table, read_landing
from tallyhouse.sources.payroll import read_sheets
from tallyhouse.sources.requests import REQUEST_SCHEMA
from tallyhouse.sources.tables import compute_files_fingerprint
from tallyhouse.storage import SharedPath, resolve_output_folder
from tallyhouse.streaming.backfill import DEFAULT_NUM_BATCHES, backfill, backfill_files
from tallyhouse.streaming.invoices import ArchiveIngest, CfopTotals, InvoiceDelivery
from tallyhouse.streaming.job import StreamingJob
from tallyhouse.streaming.requests import (
    FeedHealth,
    InvoiceUpsert,
    IssuerTotals,
    RequestIngest,
    RequestUpsert,
)
from tallyhouse.streaming.vouchers import VoucherRefresh, build_movement_feed


def _backfill_requests(job: StreamingJob, data_dir: str, batches: int) -> DataFrame:
    schema = StructType.fromDDL(REQUEST_SCHEMA)
    return backfill(
        job, data_dir, ["webhook_requests"], lambda df: df.to(schema), batches
    )


def stream_request_intake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Parse webhook requests into a typed log, flagging those without a valid invoice."""
    job = RequestIngest(resolve_output_folder(spark, output, "stream_request_intake"))
    return _backfill_requests(job, data_dir, batches)


def stream_request_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    match_on: str = "headers",
) -> DataFrame:
    """Upsert raw webhook requests, using ``match_on`` as the merge key."""
    job = RequestUpsert(
        resolve_output_folder(spark, output, "stream_request_upsert"), match_on
    )
    return _backfill_requests(job, data_dir, batches)


def stream_invoice_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain a table of the latest posted document for each invoice."""
    job = InvoiceUpsert(resolve_output_folder(spark, output, "stream_invoice_upsert"))
    return _backfill_requests(job, data_dir, batches)


def stream_issuer_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain monthly invoice totals per issuer, retracting amounts superseded by corrections."""
    job = IssuerTotals(resolve_output_folder(spark, output, "stream_issuer_totals"))
    return _backfill_requests(job, data_dir, batches)


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Monitor the feed with hourly counts of rejected requests and reposted invoices."""
    job = FeedHealth(resolve_output_folder(spark, output, "stream_feed_health"))
    return _backfill_requests(job, data_dir, batches)


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest each archive once on arrival, upserting its invoices if the archive is resent."""
    job = ArchiveIngest(resolve_output_folder(spark, output, "stream_archive_ingest"))
    if not has_landing_table(SharedPath(spark, str(data_dir))):
        return backfill_files(
            job, read_landing(spark, data_dir).where(is_archive()), batches
        )
    return backfill(
        job, data_dir, [LANDING_TABLE], lambda df: df.where(is_archive()), batches
    )


def stream_invoice_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    send: Sender | None = None,
    pause_seconds: float = 0.0,
    connections: int | None = None,
) -> DataFrame:
    """Send invoices as their headers arrive, with one receipt each; a dry run without ``send``."""
    folder = receipts_folder(
        resolve_output_folder(spark, output, "stream_invoice_delivery"), send
    )
    items = read_items(spark, data_dir)
    sender = send or rehearsal_receiver
    job = InvoiceDelivery(
        folder,
        items,
        sender,
        pause_seconds,
        connections,
        compute_files_fingerprint(items),
    )
    return backfill(job, data_dir, ["invoice_headers"], batches=batches)


def stream_cfop_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally update the monthly totals per CFOP as invoice lines arrive."""
    folder = resolve_output_folder(spark, output, "stream_cfop_totals")
    invoices = read_invoices(spark, data_dir)
    job = CfopTotals(folder, invoices, compute_files_fingerprint(invoices))
    return backfill(job, data_dir, ["invoice_items"], batches=batches)


def stream_voucher_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    policy: BenefitPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally update each employee's voucher amount as payroll movements arrive."""
    master_data = read_sheets(spark, data_dir, *MASTER_DATA_SHEETS, policy=policy)
    folder = resolve_output_folder(spark, output, "stream_voucher_refresh")
    revision = compute_files_fingerprint(master_data["employees"])
    job = VoucherRefresh(folder, **master_data, policy=policy, revision=revision)

    def union_movements(*sheets: DataFrame) -> DataFrame:
        return build_movement_feed(dict(zip(MOVEMENT_SHEETS, sheets)))

    return backfill(job, data_dir, MOVEMENT_SHEETS, union_movements, batches)
