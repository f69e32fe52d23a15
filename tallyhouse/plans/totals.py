"""Jobs that answer questions about invoice totals, taxes and trends."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.days import Period
from tallyhouse.operators import rankings, totals, trends
from tallyhouse.operators.questions import answer_questions
from tallyhouse.operators.replies import reply_to_questions
from tallyhouse.schemas import HEADER_VALUE_COLUMNS, ITEM_VALUE_COLUMNS, SALES_CFOPS
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.invoices import (
    read_header_records,
    read_invoices,
    read_items,
    scan_invoice_tables,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import resolve_output_folder

MARCH_2025 = Period(date(2025, 3, 1), date(2025, 3, 31))
APRIL_2025 = Period(date(2025, 4, 1), date(2025, 4, 30))
JANUARY_TO_APRIL_2025 = Period(date(2025, 1, 1), date(2025, 4, 30))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed items joined to their invoice headers, the fact table used for questions."""
    lines = scan_invoice_tables(spark, data_dir).lines()
    columns = [
        "item_seq",
        "access_key",
        "header_seq",
        *HEADER_VALUE_COLUMNS,
        *ITEM_VALUE_COLUMNS,
    ]
    return lines.select(*columns).drop("invoice_amount")


def invoice_line_search(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = JANUARY_TO_APRIL_2025,
    cfops: Sequence[str] | None = ("5.102", "5.105", "6906"),
    ncms: Sequence[str] | None = ("49019900",),
) -> DataFrame:
    """Return invoice lines filtered by period, CFOP and NCM. Pass ``None`` to disable a filter."""
    tables = scan_invoice_tables(spark, data_dir).narrow(period, cfops, ncms)
    source_columns = ["item_seq", "access_key", "issue_date", "issuer_tax_id"]
    item_columns = ["cfop", "ncm", "description", "quantity", "line_amount"]
    return tables.lines("left" if period is None else "inner").select(
        *source_columns, *item_columns
    )


def total_by_cfop(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None
) -> DataFrame:
    """Sum line amounts by fiscal operation code, such as CFOP 6906."""
    return totals.total_by_cfop(read_items(spark, data_dir), codes)


def total_by_ncm(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None
) -> DataFrame:
    """Sum line amounts by product code, such as NCM 49019900."""
    return totals.total_by_ncm(read_items(spark, data_dir), codes)


def total_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum line amounts by category. Raises an error if the items have no category column."""
    return totals.total_by_category(read_items(spark, data_dir))


def total_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum line amounts by issuer, regardless of spelling variations in the issuer name."""
    return totals.total_by_company(scan_invoice_tables(spark, data_dir))


def sales_total(
    spark: SparkSession,
    data_dir: str,
    period: Period = APRIL_2025,
    cfops: Sequence[str] = SALES_CFOPS,
) -> DataFrame:
    """Return total sales for a period, both as a number and as a formatted BRL string."""
    return totals.sales_total(scan_invoice_tables(spark, data_dir), period, cfops)


def explain_total(
    spark: SparkSession,
    data_dir: str,
    period: Period = APRIL_2025,
    cfops: Sequence[str] = SALES_CFOPS,
) -> DataFrame:
    """Break down ``sales_total`` into the intermediate results after each filter."""
    return totals.explain_total(scan_invoice_tables(spark, data_dir), period, cfops)


def compare_periods(
    spark: SparkSession,
    data_dir: str,
    period_a: Period = MARCH_2025,
    period_b: Period = APRIL_2025,
    by: Sequence[str] = ("recipient_tax_id", "category"),
) -> DataFrame:
    """Compare spending between two periods, grouped by recipient and category by default."""
    return totals.compare_periods(
        scan_invoice_tables(spark, data_dir), period_a, period_b, by
    )


def price_volume_bridge(
    spark: SparkSession,
    data_dir: str,
    period_a: Period = MARCH_2025,
    period_b: Period = APRIL_2025,
) -> DataFrame:
    """Split each category's change between two periods into price, volume and product effects."""
    return trends.price_volume_bridge(
        scan_invoice_tables(spark, data_dir), period_a, period_b
    )


def tax_totals(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("issuer_tax_id", "issue_month"),
) -> DataFrame:
    """Sum ICMS, IPI, PIS, COFINS and their tax base. Raises an error if a tax column is missing."""
    return totals.tax_totals(scan_invoice_tables(spark, data_dir), by)


def icms_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net each company's monthly ICMS on sales against purchases, carrying credit forward."""
    return trends.icms_balances(scan_invoice_tables(spark, data_dir))


def fiscal_summary_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a cube of totals by month, CFOP and category, so later queries avoid a full scan."""
    summary = totals.summary_cube(scan_invoice_tables(spark, data_dir))
    return Table(
        resolve_output_folder(spark, output, "fiscal_summary_cube") / "summary"
    ).replace(summary)


def invoice_question_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Answer a batch of questions, each with its own filters, and publish them as ``answers``.

    The table includes both the questions and their answers. Raises an error if any question
    filters on a column that is missing from the invoices.
    """
    questions = read_table(spark, data_dir, "invoice_questions")
    answers = answer_questions(questions, scan_invoice_tables(spark, data_dir))
    folder = resolve_output_folder(spark, output, "invoice_question_answers")
    stored_answers = Table(folder / "answers").replace(answers)
    return stored_answers.select(
        "question_id", "status", "n_lines", "total", "total_text"
    )


def invoice_chat_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply to free-text questions in natural language, with reasoning and any missing details."""
    questions = read_table(spark, data_dir, "invoice_questions")
    return reply_to_questions(questions, scan_invoice_tables(spark, data_dir))


def chat_message_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply to chat messages on totals, taxes, comparisons and breakdowns using only their text."""
    messages = read_table(spark, data_dir, "chat_messages")
    return reply_to_questions(messages, scan_invoice_tables(spark, data_dir))


def everyday_question_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply to informally written questions, using accent-insensitive matching for all words."""
    questions = read_table(spark, data_dir, "everyday_questions")
    return reply_to_questions(
        questions, scan_invoice_tables(spark, data_dir), ignore_accents=True
    )


def issuer_monthly_trend(
    spark: SparkSession, data_dir: str, cfops: Sequence[str] = SALES_CFOPS
) -> DataFrame:
    """Return monthly issuer sales with month-over-month, year-over-year and YTD metrics."""
    return trends.monthly_trend(scan_invoice_tables(spark, data_dir).sales(cfops))


def issuer_rolling_sales(
    spark: SparkSession,
    data_dir: str,
    days: int = 30,
    cfops: Sequence[str] = SALES_CFOPS,
) -> DataFrame:
    """Return each issuer's daily sales with a rolling total over the trailing ``days`` days."""
    return trends.rolling_sales(scan_invoice_tables(spark, data_dir).sales(cfops), days)


def late_invoice_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late and corrected invoices in each monthly file changed earlier months' totals."""
    return trends.restatements(read_header_records(spark, data_dir))


def top_issuers_per_ncm(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Rank the top issuers for each product code, with their share of its total value."""
    return rankings.top_issuers_per_ncm(scan_invoice_tables(spark, data_dir), places)


def recipient_supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the supplier concentration of each recipient's spending."""
    return rankings.supplier_concentration(read_invoices(spark, data_dir))


def issuer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all issuers by invoiced value and assign ABC (Pareto) classes."""
    return rankings.abc_classes(read_invoices(spark, data_dir))
