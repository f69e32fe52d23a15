"""Jobs that publish, export, deliver and update the stored invoices."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.execution import run_concurrently
from tallyhouse.functions.money import as_total
from tallyhouse.operators import feed
from tallyhouse.operators.columns import union_all
from tallyhouse.operators.invoices import (
    keyless,
    nest_invoices,
    find_orphan_items,
    with_json_body,
)
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.questions import answer_questions
from tallyhouse.operators.totals import month_control_totals
from tallyhouse.schemas import PAYLOAD_HEADER_FIELDS
from tallyhouse.sinks.buckets import BucketPlan
from tallyhouse.sinks.delivery import (
    ResumableDelivery,
    Sender,
    receipts_folder,
    recovered_rehearsal_receiver,
    rehearsal_receiver,
    write_json_lines,
)
from tallyhouse.sinks.invoice_store import InvoiceStore, MergedHeaders
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.csv_files import rejected_records, sound_records
from tallyhouse.sources.invoices import (
    build_invoice_tables,
    read_document_records,
    read_invoices,
    read_items,
    read_loaded_invoices,
    scan_invoice_csv,
    scan_invoice_tables,
)
from tallyhouse.sources.requests import (
    DOCUMENT_COLUMNS,
    filter_accepted_documents,
    parse_requests,
    read_posted_documents,
    read_requests,
    rejected_requests,
    clear_accepted_bodies,
)
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.storage import SharedPath, materialize, resolve_output_folder


def _quarantine_writers(
    headers: DataFrame, items: DataFrame, folder: SharedPath
) -> list[Callable]:
    return [
        lambda: Table(folder / "keyless_headers").replace(keyless(headers)),
        lambda: Table(folder / "orphans").replace(find_orphan_items(items, headers)),
    ]


def _publish(
    headers: DataFrame,
    items: DataFrame,
    folder: SharedPath,
    months: Sequence[str] | None = None,
) -> DataFrame:
    tables = build_invoice_tables(headers, items)
    store = InvoiceStore(folder)
    publish = partial(store.replace, tables, months)
    stored_tables, *_ = run_concurrently(
        folder.spark, publish, *_quarantine_writers(headers, items, folder)
    )
    return month_control_totals(stored_tables)


def invoice_month_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Publish the raw records as an invoice store and return each month's control totals.

    If ``months`` is given, only those months are overwritten. Headers without a key and orphan
    items are quarantined in separate tables. The analytics jobs can use ``output`` as their
    ``data_dir``.
    """
    headers, items = read_tables(spark, data_dir, "invoice_headers", "invoice_items")
    return _publish(
        headers,
        items,
        resolve_output_folder(spark, output, "invoice_month_store"),
        months,
    )


def invoice_store_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh an invoice store from the raw records, writing only changed months.

    Earlier months affected by late or corrected invoices are detected automatically. Each month is
    returned with its control totals and its ``action``: ``added``, ``rewritten``, ``removed`` or
    ``unchanged``. The resulting store matches a full load by ``invoice_month_store``.
    """
    headers, items = read_tables(spark, data_dir, "invoice_headers", "invoice_items")
    folder = resolve_output_folder(spark, output, "invoice_store_refresh")
    store = InvoiceStore(folder)
    refresh = partial(store.refresh, build_invoice_tables(headers, items))
    actions, *_ = run_concurrently(
        spark, refresh, *_quarantine_writers(headers, items, folder)
    )
    control_totals = month_control_totals(store.read())
    return skew_safe_join(
        actions, control_totals, ["issue_month"], nulls_match=True
    ).fillna(0)


def invoice_export_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like ``invoice_month_store``, but read monthly CSV exports too large for the landing area.

    Each file is split across multiple tasks, even if it is inside a ZIP archive. A file with
    inconsistent field counts, an unclosed quote, an unsupported encoding or no key column is
    skipped entirely and recorded in ``unreadable_files`` with the reason.
    """
    headers, items, unreadable_files = scan_invoice_csv(spark, data_dir)
    folder = resolve_output_folder(spark, output, "invoice_export_load")
    Table(folder / "unreadable_files").replace(unreadable_files)
    return _publish(headers, items, folder)


def invoice_export_salvage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like ``invoice_export_load``, but quarantine malformed records instead of whole files.

    A record with the wrong field count or an unclosed quote is written to ``rejected_records``
    with its file, record number and raw text, so the sender can fix all errors in one pass. Lines
    that are not valid UTF-8 are decoded as Windows-1252. Only files that have no key column or
    cannot be extracted are recorded in ``unreadable_files``.
    """
    *record_dfs, unreadable_files = scan_invoice_csv(spark, data_dir, salvage=True)
    folder = resolve_output_folder(spark, output, "invoice_export_salvage")
    rejected = union_all(map(rejected_records, record_dfs))
    run_concurrently(
        spark,
        lambda: Table(folder / "unreadable_files").replace(unreadable_files),
        lambda: Table(folder / "rejected_records").replace(rejected),
    )
    return _publish(*map(sound_records, record_dfs), folder)


def invoice_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one typed document per header record, with its items nested in file order."""
    return nest_invoices(*read_document_records(spark, data_dir)).select(
        "header_seq", "document.*"
    )


def invoice_json_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one document per header record as JSON Lines, partitioned by ``file_month``."""
    nested = nest_invoices(*read_document_records(spark, data_dir))
    documents = materialize(
        with_json_body(nested, "header_seq", "file_month", "access_key")
    )
    folder = resolve_output_folder(spark, output, "invoice_json_export")
    write_json_lines(documents, folder / "documents", partition_by="file_month")
    return documents


def _build_invoice_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = scan_invoice_tables(spark, data_dir)
    return with_json_body(nest_invoices(tables.invoices, tables.items), "access_key")


def invoice_delivery_retry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    send: Sender | None = None,
    portions: int = 2,
    pause_seconds: float = 0.0,
    connections: int | None = None,
    rounds: int = 2,
) -> DataFrame:
    """Deliver all invoices, retry failures, and return the latest receipt for each invoice.

    Each invoice is attempted in at most ``rounds`` rounds. A rerun with the same ``output`` resumes
    from the stored receipts: it sends invoices that are new or were corrected after failing, and
    also retries the remaining failures if ``rounds`` is increased. Without ``send``, this is a dry
    run that simulates an outage: the first round is interrupted midway and resumed, and the mock
    receiver recovers before the second round.
    """
    folder = receipts_folder(
        resolve_output_folder(spark, output, "invoice_delivery_retry"), send
    )
    delivery = ResumableDelivery(folder, pause_seconds, connections)
    delivery.fill_outbox(_build_invoice_payloads(spark, data_dir), portions)
    if send is None:
        delivery.send_round(1, rehearsal_receiver, stop_after=portions // 2)
    delivery.send_round(1, send or rehearsal_receiver)
    for round_no in range(2, rounds + 1):
        delivery.send_round(round_no, send or recovered_rehearsal_receiver)
    receipts = delivery.last_receipts()
    return receipts.selectExpr(
        "access_key", "round_no AS last_round", "status", "outcome"
    )


def invoice_correction_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    send: Sender | None = None,
    portions: int = 2,
    pause_seconds: float = 0.0,
    connections: int | None = None,
) -> DataFrame:
    """Forward posted invoices to the receiver and flag those whose delivered payload is stale.

    The first run starts by delivering the loaded invoices. A posted document is sent if its invoice
    is new, or as the next ``revision`` if delivery of a different payload failed. A delivered
    invoice is never resent, because the receiver would book it twice: if the posted payload
    differs, ``is_current`` is false and the correction must be sent out of band. A rerun sends only
    new payloads. Without ``send``, this is a dry run against a mock receiver that recovers before
    the posted documents are sent.
    """
    folder = receipts_folder(
        resolve_output_folder(spark, output, "invoice_correction_delivery"), send
    )
    delivery = ResumableDelivery(folder, pause_seconds, connections)
    if not delivery.outbox.exists():
        delivery.fill_outbox(_build_invoice_payloads(spark, data_dir), portions)
        delivery.send_round(1, send or rehearsal_receiver)
    posted_payloads = materialize(
        feed.serialize_posted_documents(read_posted_documents(spark, data_dir))
    )
    delivery.fill_outbox(posted_payloads, portions)
    delivery.send_round(1, send or recovered_rehearsal_receiver)
    receipts = delivery.receipts_for(posted_payloads)
    return receipts.select("access_key", "revision", "status", "outcome", "is_current")


def invoice_merge_preview(
    spark: SparkSession, data_dir: str, against: str | None = None
) -> DataFrame:
    """Preview the field-level changes from merging the posted documents, without applying them.

    The documents are compared with the invoices in the ``against`` folder, such as the output of an
    earlier ``invoice_header_merge``. It defaults to ``data_dir``.
    """
    posted_headers = materialize(
        feed.extract_posted_headers(read_posted_documents(spark, data_dir))
    )
    return feed.classify_merge_effects(
        read_invoices(spark, against or data_dir), posted_headers
    )


def invoice_header_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, reload: bool = True
) -> DataFrame:
    """Upsert the headers of the posted documents into the ``merged_headers`` table.

    The loaded invoices are merged first; set ``reload=False`` if they are unchanged since the last
    run. Only months with a changed header are rewritten, so replaying the same requests writes
    nothing. Readers see the previous version of the table until the write completes. Requests
    without a valid document are written to ``rejected_requests``. The analytics jobs can use
    ``output`` as their data folder, and will read the items from this job's ``data_dir``.
    """
    folder = resolve_output_folder(spark, output, "invoice_header_merge")
    table = MergedHeaders(folder)

    def load_target() -> None:
        loaded_headers = feed.to_merge_target(read_loaded_invoices(spark, data_dir))
        if not table.exists():
            table.start(loaded_headers, SharedPath(spark, str(data_dir)))
        elif reload:
            table.merge(loaded_headers)

    requests = clear_accepted_bodies(parse_requests(read_requests(spark, data_dir)))
    _, parsed_requests = run_concurrently(
        spark, load_target, lambda: materialize(requests.drop("items"))
    )
    posted_headers = feed.extract_posted_headers(
        filter_accepted_documents(parsed_requests)
    )
    merged, _ = run_concurrently(
        spark,
        lambda: table.merge(posted_headers),
        lambda: Table(folder / "rejected_requests").replace(
            rejected_requests(parsed_requests)
        ),
    )
    return merged.select("access_key", *PAYLOAD_HEADER_FIELDS, "event_id", "action")


def invoice_feed_to_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the posted documents into the stored invoices and report how each answer changes.

    A snapshot of the loaded invoices, including orphan lines, is stored under ``as_loaded``. The
    corrected headers and lines are then published in one atomic commit, so the analytics jobs can
    use ``output`` as their ``data_dir`` at any time. Requests without a valid document are written
    to ``rejected_requests``.
    """
    folder = resolve_output_folder(spark, output, "invoice_feed_to_answers")
    tables = scan_invoice_tables(spark, data_dir)
    requests = clear_accepted_bodies(parse_requests(read_requests(spark, data_dir)))

    parsed_requests = materialize(requests)
    documents = feed.get_latest_documents(
        filter_accepted_documents(parsed_requests), *DOCUMENT_COLUMNS[1:]
    )
    latest_documents, _ = run_concurrently(
        spark,
        lambda: materialize(documents),
        lambda: Table(folder / "rejected_requests").replace(
            rejected_requests(parsed_requests)
        ),
    )

    # Share one bucket plan across both stores, so keys are counted once and retained items stay
    # in the same bucket.
    keys = feed.select_item_keys(tables, latest_documents)
    bucket_plan = BucketPlan.measure(keys, "access_key", present_count=tables.n_buckets)
    loaded_tables = InvoiceStore(folder / "as_loaded").replace(
        tables, how="left", plan=bucket_plan
    )
    upserted_tables = feed.upsert_documents(
        loaded_tables, latest_documents, keys_fit=True
    )
    corrected_tables = InvoiceStore(folder).replace(upserted_tables, plan=bucket_plan)

    questions = read_table(spark, data_dir, "invoice_questions")
    previous_totals = answer_questions(questions, loaded_tables).selectExpr(
        "question_id", "total previous_total"
    )
    total_change = as_total("total - previous_total").alias("total_change")
    answers = answer_questions(questions, corrected_tables).join(
        previous_totals, "question_id"
    )
    return answers.select(
        "question_id", "status", "n_lines", "total", "previous_total", total_change
    )


def invoice_item_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``merged_items``, replacing each posted invoice's stored items with its latest ones.

    The table is replaced atomically, so readers never see a mix of an invoice's old and new items.
    """
    latest_documents = materialize(
        feed.get_latest_documents(read_posted_documents(spark, data_dir), "items")
    )
    folder = resolve_output_folder(spark, output, "invoice_item_merge")
    merged = feed.upsert_items(read_items(spark, data_dir), latest_documents)
    return Table(folder / "merged_items").replace(merged)


def invoice_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each posted invoice with its validity interval (SCD Type 2)."""
    return feed.build_version_history(read_posted_documents(spark, data_dir))


def invoice_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored invoices with the posted ones, per issuer."""
    stored_invoices = read_invoices(spark, data_dir)
    posted_documents = read_posted_documents(spark, data_dir)
    return feed.compute_feed_coverage(stored_invoices, posted_documents)
