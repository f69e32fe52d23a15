"""Time series of sales, taxes and invoiced totals.

Rows are aggregated per day or month before any window function, so window partition size is
bounded by the date range rather than by a company's invoice volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.cells import normalize_label
from tallyhouse.functions.days import Period, month_number, month_of
from tallyhouse.functions.money import as_total, fill_zero, ratio, sum_money
from tallyhouse.functions.sql import alias_columns
from tallyhouse.operators.columns import derive_columns
from tallyhouse.operators.invoices import InvoiceTables
from tallyhouse.operators.totals import subtotal_aggs
from tallyhouse.operators.upserts import latest_per_key

# The first digit of a CFOP indicates whether goods are outgoing or incoming for the issuer.
_OUTGOING_CFOP_DIGITS = ("5", "6", "7")
_INCOMING_CFOP_DIGITS = ("1", "2", "3")


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Return each issuer's ``total`` per ``issue_month``, with a sequential ``month_no`` index."""
    month_no = month_number("issue_date").alias("month_no")
    return sales.groupBy("issuer_tax_id", "issue_month", month_no).agg(*subtotal_aggs())


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Return each issuer's monthly sales with previous-month, year-ago and year-to-date totals."""

    def lagged_total(months: int) -> str:
        frame = f"RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
        window = f"PARTITION BY issuer_tax_id ORDER BY month_no {frame}"
        return as_total.sql(f"sum(total) OVER ({window})")

    previous_total = lagged_total(1)
    ytd_window = "PARTITION BY issuer_tax_id, month_no div 12 ORDER BY month_no"
    metrics = alias_columns(
        previous_total=previous_total,
        year_ago_total=lagged_total(12),
        pct=ratio(f"100 * (total - {previous_total})", previous_total),
        year_to_date=as_total(f"sum(total) OVER ({ytd_window})"),
    )
    return monthly_sales(sales).select(
        "issuer_tax_id", "issue_month", "total", *metrics
    )


def rolling_sales(sales: DataFrame, days: int = 30) -> DataFrame:
    """Return each issuer's daily sales with rolling totals over the last ``days`` calendar days."""
    window = f"PARTITION BY issuer_tax_id ORDER BY unix_date(issue_date) RANGE {days - 1} PRECEDING"
    metrics = {
        "day_total": "total",
        f"total_{days}d": as_total(f"sum(total) OVER ({window})"),
        f"n_lines_{days}d": f"sum(n_lines) OVER ({window})",
    }
    daily = sales.groupBy("issuer_tax_id", "issue_date").agg(*subtotal_aggs())
    return daily.select("issuer_tax_id", "issue_date", *alias_columns(**metrics))


def restatements(header_records: DataFrame) -> DataFrame:
    """Compute how each monthly file changed the invoice count and total of each issue month.

    Months are not recomputed per file. A superseding record emits a positive delta for itself and
    a retraction for the previous version, and the results are running sums of those deltas.
    """

    def delta_sql(sign: int) -> str:
        month = month_of.sql("issue_date")
        amount = fill_zero.sql("invoice_amount")
        return (
            f"struct({month} AS issue_month, {sign} AS n, {sign} * {amount} AS amount)"
        )

    keyed = header_records.where("access_key IS NOT NULL").select(
        "access_key", "file_month", "header_seq", "issue_date", "invoice_amount"
    )
    per_file = latest_per_key(keyed, ["access_key", "file_month"], ["header_seq"])
    invoice_window = "(PARTITION BY access_key ORDER BY file_month)"
    changes = (
        derive_columns(per_file, standing_seq=f"max(header_seq) OVER {invoice_window}")
        .where("header_seq = standing_seq")
        .selectExpr(
            "file_month",
            f"array({delta_sql(1)}, lag({delta_sql(-1)}) OVER {invoice_window}) AS pair",
        )
        .selectExpr("file_month", "inline(pair)")
        .groupBy("file_month", "issue_month")
        .agg(*alias_columns(n_change="sum(n)", total_change=sum_money("amount")))
        .where("n_change != 0 OR total_change != 0")
    )
    running_window = "(PARTITION BY issue_month ORDER BY file_month)"
    running_totals = alias_columns(
        n_invoices=f"sum(n_change) OVER {running_window}",
        invoice_total=as_total(f"sum(total_change) OVER {running_window}"),
    )
    return changes.select(
        "file_month", "issue_month", *running_totals, "n_change", "total_change"
    )


def icms_balances(tables: InvoiceTables) -> DataFrame:
    """Compute ICMS debits, credits, the ``payable`` amount and carried credit per firm and month.

    An outgoing line is a debit for its issuer and a credit for its recipient; an incoming line is
    a credit for its issuer. Unused credit is carried forward but never refunded, so a firm's
    cumulative payments equal the running maximum of its balance.
    """
    icms_aggs = alias_columns(
        outgoing=sum_money("icms", where=f"left(cfop, 1) IN {_OUTGOING_CFOP_DIGITS}"),
        incoming=sum_money("icms", where=f"left(cfop, 1) IN {_INCOMING_CFOP_DIGITS}"),
    )
    ledger_entries = (
        "stack(2, issuer_tax_id, outgoing, incoming, recipient_tax_id, NULL, outgoing)"
    )
    monthly = (
        tables.require("issued_at", "cfop", "icms")
        .subtotals(*icms_aggs, how="inner")
        .selectExpr("issue_month", f"{ledger_entries} AS (tax_id, debit, credit)")
        .dropna(subset=["tax_id", "issue_month"])
        .groupBy("tax_id", "issue_month")
        .agg(*alias_columns(debit=sum_money("debit"), credit=sum_money("credit")))
    )
    running_window = "(PARTITION BY tax_id ORDER BY issue_month)"
    with_balance = derive_columns(
        monthly, balance=f"sum(debit - credit) OVER {running_window}"
    )
    with_paid = derive_columns(
        with_balance, paid=f"greatest(max(balance) OVER {running_window}, 0)"
    )
    metrics = alias_columns(
        payable=as_total(f"paid - lag(paid, 1, 0) OVER {running_window}"),
        carried_credit=as_total("paid - balance"),
    )
    return with_paid.select(*monthly.columns, *metrics)


def price_volume_bridge(
    tables: InvoiceTables, period_a: Period, period_b: Period
) -> DataFrame:
    """Break down the change in each category's total from ``period_a`` to ``period_b``.

    For a product sold in both periods, ``volume_effect`` is the change in quantity at the old
    average price, and the remainder is ``price_effect``. Together with new and dropped products,
    they sum exactly to the change. Only lines with an amount and a positive quantity are included.
    """
    in_a = period_a.holds("issue_date")
    in_b = period_b.holds("issue_date")
    product_aggs = {
        f"{name}_{suffix}": f"sum(if({in_period}, {column}, NULL))"
        for name, column in (("value", "line_amount"), ("units", "quantity"))
        for suffix, in_period in (("a", in_a), ("b", in_b))
    }
    products = (
        tables.require("category", "description", "quantity")
        .narrow(period_a.spanning(period_b))
        .lines("inner")
        .where(f"({in_a} OR {in_b}) AND quantity > 0 AND line_amount IS NOT NULL")
        .groupBy("category", normalize_label("description"))
        .agg(*alias_columns(**product_aggs))
    )
    volume_cents = (
        f"rint(double(100 * value_a) * {ratio.sql('units_b - units_a', 'units_a')})"
    )
    category_aggs = alias_columns(
        total_a=sum_money("value_a"),
        volume_effect=sum_money("volume"),
        price_effect=sum_money("value_b - value_a - volume"),
        new_products=sum_money("value_b", where="value_a IS NULL"),
        dropped_products=sum_money("-value_a", where="value_b IS NULL"),
        total_b=sum_money("value_b"),
    )
    with_volume = derive_columns(
        products, volume=f"CAST({volume_cents} AS DECIMAL(28,0)) * 0.01"
    )
    return with_volume.groupBy("category").agg(*category_aggs)
