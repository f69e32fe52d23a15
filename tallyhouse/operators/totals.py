"""Totals of invoice lines by code, company, category, period and tax."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tallyhouse.functions.days import Period
from tallyhouse.functions.money import as_total, fill_zero, format_brl, ratio, sum_money
from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.operators.columns import derive_columns, require_columns, union_all
from tallyhouse.operators.invoices import (
    InvoiceTables,
    filter_by_cfop,
    filter_by_ncm,
    has_code,
)
from tallyhouse.schemas import SALES_CFOPS, TAXES


def line_total_aggs() -> list[Column]:
    """Return the ``total`` and ``n_lines`` aggregates over lines. Null amounts count as 0."""
    return alias_columns(total=sum_money("line_amount"), n_lines="count(*)")


def subtotal_aggs(subtotal_col: str = "line_total") -> list[Column]:
    """Return the same aggregates as ``line_total_aggs``, for pre-aggregated rows."""
    return alias_columns(
        total=sum_money(subtotal_col), n_lines=fill_zero("sum(n_lines)")
    )


def invoice_total_aggs() -> list[Column]:
    """Return the ``n_invoices`` and ``invoice_total`` aggregates over invoice headers."""
    return alias_columns(
        n_invoices="count(*)", invoice_total=sum_money("invoice_amount")
    )


def _total_by(items: DataFrame, column: str) -> DataFrame:
    require_columns(items, [column, "line_amount"], "The item table")
    return items.groupBy(column).agg(*line_total_aggs())


def total_by_cfop(items: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Sum line amounts per fiscal operation code (CFOP), optionally filtered to ``codes``."""
    return _total_by(filter_by_cfop(items, codes), "cfop")


def total_by_ncm(items: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Sum line amounts per product code (NCM), optionally filtered to ``codes``."""
    return _total_by(filter_by_ncm(items, codes), "ncm")


def total_by_category(items: DataFrame) -> DataFrame:
    """Sum line amounts per category. Lines with a null category form their own group."""
    return _total_by(items, "category")


def total_by_company(tables: InvoiceTables) -> DataFrame:
    """Sum line amounts per issuer, labeled with the issuer's most recently loaded name."""
    latest_name = """(
        max(struct(header_seq, issuer_name))
        FILTER (WHERE issuer_tax_id IS NOT NULL AND issuer_name IS NOT NULL)
    ).issuer_name"""
    per_issuer = (
        tables.require("issuer_tax_id", "issuer_name")
        .subtotals()
        .groupBy("issuer_tax_id")
    )
    return per_issuer.agg(*alias_columns(issuer_name=latest_name), *subtotal_aggs())


def sales_total(
    tables: InvoiceTables, period: Period, cfops: Sequence[str] = SALES_CFOPS
) -> DataFrame:
    """Return one row with the period's total sales, as a number and as formatted currency."""
    sales = tables.narrow(period, cfops).subtotals(how="inner").agg(*subtotal_aggs())
    return derive_columns(sales, total_text=format_brl("total"))


def explain_total(
    tables: InvoiceTables, period: Period, cfops: Sequence[str] = SALES_CFOPS
) -> DataFrame:
    """Compute the line count and total after each filter of ``sales_total``, in a single pass."""
    is_sale = has_code.sql("cfop", cfops) if cfops else "true"
    sales_aggs = alias_columns(
        n_sales=f"count_if({is_sale})",
        n_priced_sales=f"count_if({is_sale} AND line_amount IS NOT NULL)",
        sales=sum_money("line_amount", where=is_sale),
    )
    has_date = "issue_date IS NOT NULL"
    in_period = period.holds("issue_date")
    # Step description -> (invoice filter, count column, amount column).
    filter_steps = {
        "all lines": ("true", "n_lines", "line_total"),
        "the line has a header with a readable issue date": (
            has_date,
            "n_lines",
            "line_total",
        ),
        f"issued from {period.start} to {period.end}": (
            in_period,
            "n_lines",
            "line_total",
        ),
        f"CFOP is {' or '.join(cfops) or 'any'}": (in_period, "n_sales", "sales"),
        "the line amount is a number": (in_period, "n_priced_sales", "sales"),
    }
    step_structs = [
        f"""struct(
            {step} AS step, {literal(description)} AS predicate,
            {fill_zero.sql(f"sum(if({condition}, {count_col}, 0))")} AS n_lines,
            {sum_money.sql(amount_col, where=condition)} AS total
        )"""
        for step, (description, (condition, count_col, amount_col)) in enumerate(
            filter_steps.items()
        )
    ]
    per_invoice = tables.require("issued_at", "cfop", "line_amount").subtotals(
        *sales_aggs
    )
    return per_invoice.selectExpr(f"inline(array({', '.join(step_structs)}))")


def compare_periods(
    tables: InvoiceTables, period_a: Period, period_b: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's total in both periods, and the absolute and percent change from A to B."""
    in_a = period_a.holds("issue_date")
    in_b = period_b.holds("issue_date")
    lines = (
        tables.require(*by)
        .narrow(period_a.spanning(period_b))
        .lines("inner")
        .where(f"{in_a} OR {in_b}")
    )
    aggs = alias_columns(
        total_a=sum_money("line_amount", in_a), total_b=sum_money("line_amount", in_b)
    )
    return derive_columns(
        lines.groupBy(*by).agg(*aggs),
        delta=as_total("total_b - total_a"),
        pct=ratio("100 * (total_b - total_a)", "total_a"),
    )


def tax_totals(
    tables: InvoiceTables, by: Sequence[str] = (), taxes: Sequence[str] = TAXES
) -> DataFrame:
    """Return the tax amount and base (the total of the lines reporting it) per group and tax.

    Lines where a tax is null are excluded from that tax's totals rather than treated as tax-free.
    """
    invoice_aggs, tax_structs = {}, []
    for tax in taxes:
        invoice_aggs[f"{tax}_lines"] = f"count({tax})"
        invoice_aggs[f"{tax}_base"] = f"sum(if({tax} IS NULL, NULL, line_amount))"
        invoice_aggs[f"{tax}_amount"] = f"sum({tax})"
        tax_structs.append(f"""struct(
                {literal(tax.upper())} AS tax, sum({tax}_lines) AS n_lines,
                {sum_money.sql(f"{tax}_base")} AS base, {sum_money.sql(f"{tax}_amount")} AS amount
            )""")
    return (
        tables.require(*by, *taxes)
        .subtotals(*alias_columns(**invoice_aggs), apart_by=by)
        .groupBy(*by)
        .agg(*alias_columns(taxes=f"array({', '.join(tax_structs)})"))
        .selectExpr(*by, "inline(taxes)")
        .where("n_lines > 0")
        .withColumn("effective_rate", ratio("amount", "base"))
    )


def summary_cube(tables: InvoiceTables) -> DataFrame:
    """Compute a cube of totals and exact invoice counts over month, CFOP and category.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for CFOP and 1 for category.
    Each invoice belongs to one month, so distinct counts are additive across months. Only CFOP and
    category need grouping sets per invoice, and the month is rolled up from the small result.
    """
    code_cols = ["cfop", "category"]
    tables.require("issued_at", *code_cols)
    per_code = tables.items.groupBy("access_key", *code_cols).agg(*line_total_aggs())
    with_headers = InvoiceTables(tables.invoices, per_code).lines()
    aggs = subtotal_aggs("total")

    invoice_keys = ["access_key", "issue_month"]
    grouping_sets = [
        [*invoice_keys, *subset]
        for subset in (code_cols, code_cols[:1], code_cols[1:], [])
    ]
    per_invoice = with_headers.groupingSets(
        grouping_sets, *invoice_keys, *code_cols
    ).agg(*aggs, *alias_columns(code_level="grouping_id()"))
    group_cols = ["code_level", *code_cols]
    monthly = per_invoice.groupBy(*group_cols, "issue_month").agg(
        *aggs, *alias_columns(n_invoices="count(access_key)")
    )
    level = "int(code_level + 4 * grouping(issue_month))"
    return (
        monthly.groupingSets(
            [[*group_cols, "issue_month"], group_cols], *group_cols, "issue_month"
        )
        .agg(*aggs, *alias_columns(n_invoices="sum(n_invoices)", level=level))
        .select("level", "issue_month", *code_cols, "total", "n_lines", "n_invoices")
    )


def month_control_totals(store: InvoiceTables) -> DataFrame:
    """Return monthly row counts and totals for the invoices and items of a published store."""
    combined = union_all(
        [
            store.invoices.selectExpr(
                "issue_month", "invoice_amount", "true AS is_invoice"
            ),
            store.items.selectExpr("issue_month", "line_amount", "false AS is_invoice"),
        ]
    )
    aggs = alias_columns(
        n_invoices="count_if(is_invoice)",
        invoice_total=sum_money("invoice_amount"),
        n_lines="count_if(NOT is_invoice)",
        line_total=sum_money("line_amount"),
    )
    return combined.groupBy("issue_month").agg(*aggs)
