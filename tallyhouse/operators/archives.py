"""Build invoices from delivered file records and resolve the latest version across archives."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.money import as_total, fill_zero
from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.functions.text import comma_list
from tallyhouse.operators.columns import derive_columns
from tallyhouse.operators.invoices import (
    InvoiceTables,
    get_latest_headers,
    nest_invoices,
)
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.ordering import OrderedGroups, running_sum
from tallyhouse.operators.upserts import latest_per_key
from tallyhouse.schemas import HEADER_FILE_SUFFIX, ITEM_FILE_SUFFIX

# Sort order for deduplicating an invoice's headers: the record that sorts last is kept.
ARCHIVE_ORDER = ("modified_at", "path", "row_no")

# Items join to a header only within the same archive.
ARCHIVE_INVOICE_KEY = ("path", "access_key")


def rank_archives(files: DataFrame) -> DataFrame:
    """Return ``(path, archive_no)``, numbered from 1 in ascending order of precedence."""
    ordered = OrderedGroups.of(
        files.select("modified_at", "path"), [], ["modified_at", "path"]
    )
    return ordered.with_columns(archive_no=running_sum("1")).rows.drop("modified_at")


def select_latest_tables(
    headers: DataFrame, items: DataFrame, archive_ranks: DataFrame
) -> InvoiceTables:
    """Select each access key's last header and its items from the newest archive with a header for it.

    ``header_seq`` and ``item_seq`` are unique and ordered by the ``archive_no`` from
    ``rank_archives``, then by ``row_no``.
    """
    seq_expr = "shiftleft(archive_no, 32) + row_no"
    latest_headers = skew_safe_join(
        get_latest_headers(headers, ARCHIVE_ORDER), archive_ranks, ["path"]
    )
    header_lookup = latest_headers.select(
        *ARCHIVE_INVOICE_KEY, "issue_month", "archive_no"
    )
    latest_items = skew_safe_join(items, header_lookup, ARCHIVE_INVOICE_KEY, "inner")
    return InvoiceTables(
        derive_columns(latest_headers, header_seq=seq_expr).drop("archive_no"),
        derive_columns(latest_items, item_seq=seq_expr).drop("archive_no"),
        split_by_month=True,
    )


def summarize_latest_invoices(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Return the headers that ``select_latest_tables`` selects, with their item count and total."""
    aggregates = alias_columns(n_items="count(*)", item_total="sum(line_amount)")
    item_totals = items.groupBy(*ARCHIVE_INVOICE_KEY).agg(*aggregates)
    joined = get_latest_headers(headers, ARCHIVE_ORDER).join(
        item_totals, list(ARCHIVE_INVOICE_KEY), "left"
    )
    return derive_columns(
        joined, n_items=fill_zero("n_items"), item_total=as_total("item_total")
    )


def add_recovery_outcomes(salvaged: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a recovery outcome to each invoice from a corrupt archive. Both inputs need unique keys.

    The ``outcome`` is ``recovered`` if this version is among the ``stored`` headers, ``superseded``
    if a newer one is, ``outdated`` if only an older one is, and ``missing`` otherwise.
    """
    version = "struct(modified_at, path)"
    outcome = f"""CASE
        WHEN stored IS NULL THEN 'missing'
        WHEN stored = {version} THEN 'recovered'
        WHEN stored > {version} THEN 'superseded'
        ELSE 'outdated'
    END"""
    stored_versions = stored.selectExpr("access_key", f"{version} AS stored")
    return derive_columns(
        salvaged.join(stored_versions, "access_key", "left"), outcome=outcome
    ).drop("stored")


def nest_archive_invoices(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Build one nested document per header record, with the items from the same archive."""
    return nest_invoices(headers, items, keys=ARCHIVE_INVOICE_KEY, order_by="row_no")


def check_archives(decoded: DataFrame) -> DataFrame:
    """Report each archive's status and, if it is ``ok``, its record counts and missing columns.

    Processes the output of ``scan_zipped_csv`` in a single pass, without materializing it.
    """
    missing_by_part = {
        part: f"if(part = '{part}', lacking, NULL)"
        for part in ("headers_lack", "items_lack")
    }
    counts = alias_columns(
        n_headers="count_if(part = 'headers')", n_items="count_if(part = 'items')"
    )
    per_key = (
        derive_columns(decoded, **missing_by_part)
        .groupBy(*ARCHIVE_INVOICE_KEY, "problem", *missing_by_part)
        .agg(*counts)
    )
    metrics = {
        "n_headers": "sum(n_headers)",
        "n_items": "sum(n_items)",
        "n_orphan_items": "sum(if(access_key IS NULL OR n_headers = 0, n_items, 0))",
        "missing_columns": comma_list.sql("concat(max(headers_lack), max(items_lack))"),
    }
    metrics_if_ok = {
        name: f"if(max(problem) IS NULL, {sql}, NULL)" for name, sql in metrics.items()
    }
    return per_key.groupBy("path").agg(
        *alias_columns(status="coalesce(max(problem), 'ok')", **metrics_if_ok)
    )


def join_sibling_headers(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Join each record of a standalone item file to the last matching header in its sibling file."""
    latest_headers = latest_per_key(
        headers.drop("modified_at"), ARCHIVE_INVOICE_KEY, ["row_no"]
    ).drop("row_no")
    stem = f"left(path, length(path) - {len(HEADER_FILE_SUFFIX)})"
    sibling_headers = derive_columns(
        latest_headers, path=f"{stem} || {literal(ITEM_FILE_SUFFIX)}"
    )
    return skew_safe_join(items, sibling_headers, ARCHIVE_INVOICE_KEY)
