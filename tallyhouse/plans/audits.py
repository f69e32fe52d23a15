"""Audit jobs that flag suspicious invoices, lines and trading relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import invoice_audits, trade_network
from tallyhouse.operators.anomalies import compute_anomaly_scores
from tallyhouse.operators.columns import union_all
from tallyhouse.operators.feed import get_latest_documents
from tallyhouse.sources.invoices import (
    ITEM_PARSERS,
    read_header_records,
    read_invoices,
    read_items,
    scan_invoice_tables,
)
from tallyhouse.sources.requests import read_posted_documents
from tallyhouse.sources.tables import read_table


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each invoice's amount with its items, and find unmatched headers and items."""
    return invoice_audits.reconcile_invoice_totals(scan_invoice_tables(spark, data_dir))


def invoice_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invoices loaded more than once, separating exact duplicates from conflicting versions."""
    return invoice_audits.find_header_conflicts(read_header_records(spark, data_dir))


def access_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed keys, invalid check digits, and headers inconsistent with their key.

    A key embeds its invoice's month and issuer. Each key is validated against its current header
    (origin ``stored``) and its latest document (``posted``), where they exist.
    """
    embedded_cols = ("issuer_tax_id", "issue_month")
    dfs_by_origin = {
        "stored": read_invoices(spark, data_dir),
        "posted": get_latest_documents(
            read_posted_documents(spark, data_dir), *embedded_cols
        ),
    }
    headers = union_all(
        df.selectExpr("access_key", f"'{origin}' AS origin", *embedded_cols)
        for origin, df in dfs_by_origin.items()
    )
    return invoice_audits.audit_access_keys(headers)


def invoice_duplicate_suspects(
    spark: SparkSession, data_dir: str, max_gap_days: int = 3
) -> DataFrame:
    """Find invoices that may have been issued twice under different access keys."""
    return invoice_audits.find_suspected_duplicates(
        read_invoices(spark, data_dir), max_gap_days
    )


def invoice_missing_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per field, the number of lines missing a value and the total amount affected."""
    invoices = read_invoices(spark, data_dir)
    raw_items = read_table(spark, data_dir, "invoice_items")
    return invoice_audits.missing_information(invoices, raw_items, ITEM_PARSERS)


def unit_price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 10.0
) -> DataFrame:
    """Flag lines priced far above or below the median unit price of their product code."""
    return invoice_audits.unit_price_outliers(read_items(spark, data_dir), factor)


def icms_rate_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose ICMS rate differs from the most common rate for their NCM and CFOP."""
    return invoice_audits.icms_rate_deviations(read_items(spark, data_dir))


def invoice_audit_sample(
    spark: SparkSession, data_dir: str, per_month: int = 50
) -> DataFrame:
    """Draw a reproducible sample stratified by month, with weights for estimating totals."""
    return invoice_audits.sample_for_audit(read_invoices(spark, data_dir), per_month)


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how unusual each invoice's amount, taxes, products and timing are for its issuer."""
    return compute_anomaly_scores(scan_invoice_tables(spark, data_dir))


def trade_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the invoice graph, to expose closed groups of firms."""
    return trade_network.trade_groups(read_invoices(spark, data_dir))


def supply_chain_tiers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Traverse a buyer's suppliers tier by tier. Defaults to the buyer with the most invoices."""
    return trade_network.supply_tiers(read_invoices(spark, data_dir), root)


def circular_invoicing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles of two or three firms that invoice each other, inflating their sales."""
    return trade_network.find_billing_cycles(read_invoices(spark, data_dir))
