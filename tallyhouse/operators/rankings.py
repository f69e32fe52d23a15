"""Rankings: top issuers, supplier concentration and ABC classification."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.money import ratio, sum_money
from tallyhouse.functions.sql import alias_columns
from tallyhouse.operators.columns import derive_columns
from tallyhouse.operators.invoices import InvoiceTables
from tallyhouse.operators.ordering import OrderedGroups, group_sum, running_sum
from tallyhouse.operators.totals import line_total_aggs

# An issuer qualifies for a class if higher-ranked issuers hold less than this percentage of value.
_CLASS_A_PERCENT, _CLASS_B_PERCENT = 80, 95


def top_issuers_per_ncm(tables: InvoiceTables, top_n: int = 5) -> DataFrame:
    """Return the top issuers by value for each product code, with their market share."""
    totals = (
        tables.lines("inner")
        .where("ncm IS NOT NULL AND issuer_tax_id IS NOT NULL")
        .groupBy("ncm", "issuer_tax_id")
        .agg(*line_total_aggs())
    )
    # Spark pushes the limit below the shuffle if row_number is the only window function. Adding a
    # windowed sum would send all of a code's issuers to one task, so it is aggregated separately.
    rank_expr = (
        "row_number() OVER (PARTITION BY ncm ORDER BY total DESC, issuer_tax_id)"
    )
    top_issuers = derive_columns(totals, place=rank_expr).where(f"place <= {top_n:d}")
    # Referencing both aggregates lets the two branches share a shuffle instead of scanning twice.
    market_totals = (
        totals.where("n_lines > 0")
        .groupBy("ncm")
        .agg(*alias_columns(market="sum(total)"))
    )
    return top_issuers.join(market_totals, "ncm").select(
        "ncm",
        "place",
        "issuer_tax_id",
        "total",
        "n_lines",
        ratio("total", "market").alias("share"),
    )


def billed_amounts(invoices: DataFrame) -> DataFrame:
    """Return the ``amount`` billed per issuer and recipient, counting only positive invoices."""
    return (
        invoices.dropna(subset=["issuer_tax_id", "recipient_tax_id"])
        .where("invoice_amount > 0")
        .groupBy("issuer_tax_id", "recipient_tax_id")
        .agg(*alias_columns(amount=sum_money("invoice_amount")))
    )


def supplier_concentration(invoices: DataFrame) -> DataFrame:
    """Return each buyer's top supplier and Herfindahl-Hirschman index (sum of squared shares)."""
    metrics = alias_columns(
        spend=sum_money("amount"),
        n_suppliers="count(*)",
        top_supplier="min(struct(-amount, issuer_tax_id)).issuer_tax_id",
        top_share=ratio("max(amount)", "sum(amount)"),
        concentration=ratio("sum(pow(amount, 2))", "pow(sum(amount), 2)"),
    )
    return billed_amounts(invoices).groupBy("recipient_tax_id").agg(*metrics)


def abc_classes(invoices: DataFrame) -> DataFrame:
    """Rank issuers by descending invoiced value, with their cumulative share and ABC class."""
    totals = (
        invoices.where("issuer_tax_id IS NOT NULL AND invoice_amount > 0")
        .groupBy("issuer_tax_id")
        .agg(
            *alias_columns(
                total=sum_money("invoice_amount"), negated="-sum(invoice_amount)"
            )
        )
    )
    ranked = OrderedGroups.of(totals, [], ["negated", "issuer_tax_id"]).with_columns(
        place=running_sum("1"), so_far=running_sum("total"), overall=group_sum("total")
    )
    metrics = alias_columns(
        cumulative_share=ratio("so_far", "overall"),
        abc_class=f"""CASE
            WHEN 100 * (so_far - total) < {_CLASS_A_PERCENT} * overall THEN 'A'
            WHEN 100 * (so_far - total) < {_CLASS_B_PERCENT} * overall THEN 'B'
            ELSE 'C'
        END""",
    )
    return ranked.rows.select("issuer_tax_id", "total", "place", *metrics)
