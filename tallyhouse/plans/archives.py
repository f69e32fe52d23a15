"""Jobs that process the invoice archives and CSV files in a landing area."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.execution import run_concurrently
from tallyhouse.functions.documents import items_total
from tallyhouse.functions.money import sum_money
from tallyhouse.functions.sql import alias_columns
from tallyhouse.operators.archives import (
    ARCHIVE_ORDER,
    ARCHIVE_INVOICE_KEY,
    check_archives,
    join_sibling_headers,
    nest_archive_invoices,
    rank_archives,
    add_recovery_outcomes,
    summarize_latest_invoices,
    select_latest_tables,
)
from tallyhouse.operators.invoices import (
    InvoiceTables,
    keyless,
    find_orphan_items,
    with_json_body,
)
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.totals import invoice_total_aggs
from tallyhouse.schemas import HEADER_VALUE_COLUMNS, ITEM_VALUE_COLUMNS
from tallyhouse.sinks.delivery import (
    Sender,
    deliver_documents,
    receipts_folder,
    rehearsal_receiver,
)
from tallyhouse.sinks.invoice_store import InvoiceStore
from tallyhouse.sinks.tables import Table, UpsertTable
from tallyhouse.sources.damaged_archives import SalvagedArchives
from tallyhouse.sources.invoice_files import (
    InvoiceFiles,
    is_archive,
    scan_loose_csv,
    scan_zipped_csv,
)
from tallyhouse.sources.landing import read_landing
from tallyhouse.sources.requests import (
    DOCUMENT_COLUMNS,
    filter_accepted_documents,
    parse_requests,
    rejected_requests,
    clear_accepted_bodies,
)
from tallyhouse.storage import SharedPath, materialize, resolve_output_folder


def _load_archives(spark: SparkSession, data_dir: str) -> InvoiceFiles:
    return InvoiceFiles(materialize(scan_zipped_csv(read_landing(spark, data_dir))))


def _publish(
    files: InvoiceFiles,
    archive_ranks: DataFrame,
    folder: SharedPath,
    **quarantine_tables: DataFrame,
) -> InvoiceTables:
    """Write the latest version of each invoice to the store, along with the quarantine tables."""
    headers = files.raw("headers")
    items = files.raw("items")
    quarantine_tables["keyless_headers"] = keyless(headers)
    quarantine_tables["orphans"] = find_orphan_items(
        items, headers, ARCHIVE_INVOICE_KEY
    )
    latest_tables = select_latest_tables(files.headers, files.items, archive_ranks)
    store, *_ = run_concurrently(
        folder.spark,
        lambda: InvoiceStore(folder).replace(latest_tables, sized_by=items),
        *[
            partial(Table(folder / name).replace, df)
            for name, df in quarantine_tables.items()
        ],
    )
    return store


def invoice_archive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archive before loading, reporting its usability, size and missing columns."""
    return check_archives(scan_zipped_csv(read_landing(spark, data_dir)))


def invoice_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load unzipped item files as typed ``lines``, joined to the headers in their sibling files.

    Files that cannot be read are recorded in ``unreadable_files`` with the reason.
    """
    files = InvoiceFiles(materialize(scan_loose_csv(read_landing(spark, data_dir))))
    lines = join_sibling_headers(files.headers, files.items).select(
        "path", "row_no", "access_key", *HEADER_VALUE_COLUMNS, *ITEM_VALUE_COLUMNS
    )
    folder = resolve_output_folder(spark, output, "invoice_csv_load")
    stored_lines, _ = run_concurrently(
        spark,
        lambda: Table(folder / "lines").replace(lines),
        lambda: Table(folder / "unreadable_files").replace(files.unusable),
    )
    return stored_lines


def invoice_archive_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all archives into an invoice store, with resent archives taking precedence.

    Unusable archives, headers without a key and orphan items are quarantined in separate tables.
    Returns one row per stored item, and one for each invoice without items. The analytics jobs
    take ``output`` as their data directory.
    """
    archives = read_landing(spark, data_dir).where(is_archive())
    files, archive_ranks = run_concurrently(
        spark,
        lambda: InvoiceFiles(materialize(scan_zipped_csv(archives))),
        lambda: materialize(rank_archives(archives)),
    )
    folder = resolve_output_folder(spark, output, "invoice_archive_load")
    store = _publish(files, archive_ranks, folder, unusable_archives=files.unusable)
    lines = replace(
        store, invoices=store.invoices.drop("row_no")
    ).lines_and_bare_invoices()
    return lines.select(
        "access_key", "row_no", "path", *HEADER_VALUE_COLUMNS, *ITEM_VALUE_COLUMNS
    )


def invoice_archive_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all archives, recovering corrupt ones where safe, and list the affected invoices.

    The store matches ``invoice_archive_load``, plus archives that only lack their ZIP directory or
    are encoded in Windows-1252. Archives that are truncated, have ragged rows or lack a member are
    not loaded, but their headers identify what to request from the sender. Returns one row per
    invoice found in a corrupt archive, taken from the latest such archive, with its item totals
    and an ``outcome``: ``recovered``, ``superseded`` by a newer version, or else ``outdated`` or
    ``missing`` in the store. ``damaged_archives`` also lists archives that yielded no header, and
    ``ragged_records`` holds the records that could not be parsed.
    """
    archives = read_landing(spark, data_dir).where(is_archive())
    files, archive_ranks = run_concurrently(
        spark,
        lambda: SalvagedArchives.of(archives),
        lambda: materialize(rank_archives(archives)),
    )
    folder = resolve_output_folder(spark, output, "invoice_archive_recovery")
    quarantine_tables = {
        "damaged_archives": files.findings,
        "ragged_records": files.ragged_records,
    }
    store = _publish(files.complete, archive_ranks, folder, **quarantine_tables)
    affected_invoices = summarize_latest_invoices(
        files.damaged.headers, files.damaged.items
    )
    outcomes = add_recovery_outcomes(affected_invoices, store.invoices)
    return skew_safe_join(
        outcomes, files.findings.select("path", "findings"), ["path"]
    ).select(
        "access_key",
        "outcome",
        "path",
        "findings",
        "issue_date",
        "issuer_tax_id",
        "invoice_amount",
        "n_items",
        "item_total",
    )


def invoice_archive_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    send: Sender | None = None,
    pause_seconds: float = 0.0,
    connections: int | None = None,
) -> DataFrame:
    """Send a JSON document for each header record in the usable archives, and store the receipts.

    The result is read from the ``receipts`` table, so actions on it do not resend documents.
    Without a sender such as ``HttpSender`` this is a dry run.
    """
    files = _load_archives(spark, data_dir)
    nested_invoices = nest_archive_invoices(files.headers, files.items)
    documents = with_json_body(nested_invoices, "path", "row_no", "access_key")
    receipts = deliver_documents(
        documents, send or rehearsal_receiver, pause_seconds, connections
    )
    folder = receipts_folder(
        resolve_output_folder(spark, output, "invoice_archive_delivery"), send
    )
    stored_receipts, _ = run_concurrently(
        spark,
        lambda: Table(folder / "receipts").replace(receipts),
        lambda: Table(folder / "unusable_archives").replace(files.unusable),
    )
    return stored_receipts.drop("response")


def post_archives(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write JSON documents to ``inbox``, as the producer stage of ``invoice_archive_to_totals``."""
    files = _load_archives(spark, data_dir)
    documents = with_json_body(
        nest_archive_invoices(files.headers, files.items), *ARCHIVE_ORDER
    )
    folder = SharedPath(spark, str(output))
    run_concurrently(
        spark,
        lambda: Table(folder / "inbox").replace(documents.drop("n_items")),
        lambda: Table(folder / "unusable_archives").replace(files.unusable),
    )


def ingest_inbox(spark: SparkSession, output: str) -> UpsertTable:
    """Upsert ``inbox`` into ``invoices`` as the consumer stage, skipping a batch already applied."""
    folder = SharedPath(spark, str(output))
    inbox = Table(folder / "inbox")
    invoices = UpsertTable(folder / "invoices", ["access_key"], ARCHIVE_ORDER)
    if inbox.exists() and not invoices.has_batch(inbox.current_version()):
        parsed_requests = materialize(
            clear_accepted_bodies(parse_requests(inbox.read()))
        )
        Table(folder / "rejected_documents").replace(rejected_requests(parsed_requests))
        documents = filter_accepted_documents(parsed_requests).select(
            *DOCUMENT_COLUMNS, *ARCHIVE_ORDER
        )
        invoices.upsert(documents, batch_id=inbox.current_version())
    return invoices


def invoice_archive_to_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the invoice pipeline end to end, and aggregate the ingested invoices by issuer and month.

    Archives are converted to JSON documents, which the consumer parses, validates and upserts. If
    an earlier run stopped between the two stages, its pending documents are ingested first.
    """
    folder = str(resolve_output_folder(spark, output, "invoice_archive_to_totals"))
    ingest_inbox(spark, folder)
    post_archives(spark, data_dir, folder)
    invoices = ingest_inbox(spark, folder).read()
    item_aggs = alias_columns(
        n_items="sum(n_items)", item_total=sum_money(items_total.sql("items"))
    )
    return invoices.groupBy("issuer_tax_id", "issue_month").agg(
        *invoice_total_aggs(), *item_aggs
    )
