"""Read invoice headers and items from raw tables, large CSV files or a month-partitioned store."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.execution import run_concurrently
from tallyhouse.functions.cells import (
    normalize_fiscal_code,
    normalize_label,
    to_amount,
    to_date_lenient,
    to_rate,
)
from tallyhouse.functions.days import month_of
from tallyhouse.operators.columns import (
    select_optional_columns,
    parse_columns,
    require_columns,
)
from tallyhouse.operators.invoices import InvoiceTables, get_latest_headers
from tallyhouse.schemas import (
    HEADER_CSV_NAMES,
    HEADER_FILE_SUFFIX,
    ITEM_CSV_NAMES,
    ITEM_FILE_SUFFIX,
    TAXES,
    PAYLOAD_HEADER_FIELDS,
    PAYLOAD_ITEM_FIELDS,
)
from tallyhouse.sinks.invoice_store import InvoiceStore, MergedHeaders
from tallyhouse.sources.csv_files import CsvFiles, list_files
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.zipped_files import extract_archives
from tallyhouse.storage import SharedPath, materialize, scratch_folder

ITEM_PARSERS = {
    "quantity": to_rate,
    "line_amount": to_amount,
    "cfop": normalize_fiscal_code,
    "ncm": normalize_fiscal_code,
    "category": normalize_label,
    **dict.fromkeys(TAXES, to_amount),
}


def parse_headers(raw_df: DataFrame) -> DataFrame:
    """Parse the invoice amount, and derive ``issue_date`` and ``issue_month`` if ``issued_at`` exists."""
    headers_df = parse_columns(raw_df, {"invoice_amount": to_amount})
    if "issued_at" not in raw_df.columns:
        return headers_df
    with_date_df = headers_df.withColumn("issue_date", to_date_lenient("issued_at"))
    return with_date_df.withColumn("issue_month", month_of("issue_date"))


def parse_items(raw_df: DataFrame) -> DataFrame:
    """Parse numeric item columns and normalize fiscal codes and categories."""
    return parse_columns(raw_df, ITEM_PARSERS)


def build_invoice_tables(
    raw_headers_df: DataFrame, raw_items_df: DataFrame
) -> InvoiceTables:
    """Parse raw records and deduplicate headers, keeping the last one loaded for each access key."""
    return InvoiceTables(
        get_latest_headers(parse_headers(raw_headers_df)), parse_items(raw_items_df)
    )


def read_header_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all loaded header records, including those with duplicate or null keys."""
    return parse_headers(read_table(spark, data_dir, "invoice_headers"))


def read_document_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read all headers and items projected to the payload fields, with nulls for missing columns."""

    def project(raw_df: DataFrame, fields: Iterable[str], *required: str) -> DataFrame:
        column_map = {name: name for name in (*required, *fields)}
        return select_optional_columns(
            require_columns(raw_df, required, "The invoice data"), column_map
        )

    headers_df, items_df = read_tables(
        spark, data_dir, "invoice_headers", "invoice_items"
    )
    header_fields = [*PAYLOAD_HEADER_FIELDS, "file_month"]
    return (
        parse_headers(project(headers_df, header_fields, "header_seq", "access_key")),
        parse_items(project(items_df, PAYLOAD_ITEM_FIELDS, "item_seq", "access_key")),
    )


def read_loaded_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one typed header per invoice from raw tables or a published store."""
    store = InvoiceStore(SharedPath(spark, str(data_dir)))
    if store.exists():
        return store.headers()
    return get_latest_headers(read_header_records(spark, data_dir))


def read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the merged headers in ``data_dir`` if present, falling back to its loaded invoices."""
    merged = MergedHeaders(SharedPath(spark, str(data_dir)))
    return (
        merged.headers() if merged.exists() else read_loaded_invoices(spark, data_dir)
    )


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all typed items from raw tables, a published store or the merged headers' source folder."""
    merged = MergedHeaders(SharedPath(spark, str(data_dir)))
    items_dir = merged.item_folder() if merged.exists() else str(data_dir)
    store = InvoiceStore(SharedPath(spark, items_dir))
    if store.exists():
        return store.items().drop("issue_month")
    return parse_items(read_table(spark, items_dir, "invoice_items"))


def scan_invoice_tables(spark: SparkSession, data_dir: str) -> InvoiceTables:
    """Read invoices and items from raw tables, a published store or merged headers.

    A store is already typed and has deduplicated headers. Its tables join without a shuffle, and
    queries that filter on a period benefit from partition pruning.
    """
    root = SharedPath(spark, str(data_dir))
    if MergedHeaders(root).exists():
        return InvoiceTables(
            read_invoices(spark, data_dir), read_items(spark, data_dir)
        )
    if (store := InvoiceStore(root)).exists():
        return store.read()
    return build_invoice_tables(
        *read_tables(spark, data_dir, "invoice_headers", "invoice_items")
    )


def scan_invoice_csv(
    spark: SparkSession, folder: str, salvage: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read a folder's monthly CSV files and return raw headers, raw items and the skipped files.

    The files may be inside ZIP archives. Sequence numbers are assigned by path, then by position
    within the file. ``salvage`` is passed through to ``CsvFiles``.
    """
    suffixes = [HEADER_FILE_SUFFIX, ITEM_FILE_SUFFIX]
    pattern = (
        SharedPath(spark, str(folder)) / f"*{{{','.join(suffixes)},.[zZ][iI][pP]}}"
    )

    def scan(
        suffix: str, csv_names: Mapping[str, str], sequence_col: str
    ) -> tuple[DataFrame, DataFrame]:
        # The suffix may also match a directory of files.
        matched_df = files_df.where(
            files_df["path"].rlike(rf"{re.escape(suffix)}(/[^/]*)?\z")
        )
        if matched_df.isEmpty():
            raise FileNotFoundError(
                f"No file in {folder} or in its archives ends in {suffix}"
            )
        files = CsvFiles.of(matched_df.where("problem IS NULL"), salvage).requiring(
            csv_names["access_key"]
        )
        return materialize(files.select(csv_names, sequence_col)), files.unreadable

    with scratch_folder(spark) as extract_dir:
        files_df = extract_archives(
            list_files(spark, str(pattern)), suffixes, extract_dir
        )
        (headers_df, header_errors_df), (items_df, item_errors_df) = run_concurrently(
            spark,
            lambda: scan(HEADER_FILE_SUFFIX, HEADER_CSV_NAMES, "header_seq"),
            lambda: scan(ITEM_FILE_SUFFIX, ITEM_CSV_NAMES, "item_seq"),
        )
    extract_errors_df = files_df.where("problem IS NOT NULL").select("path", "problem")
    return (
        headers_df,
        items_df,
        header_errors_df.union(item_errors_df).union(extract_errors_df),
    )
