"""Data quality checks for duplicate, incomplete and outlier invoices and line items."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions import access_keys
from tallyhouse.functions.money import as_total, fill_zero, ratio, sum_money
from tallyhouse.functions.sql import SqlFunction, literal, alias_columns
from tallyhouse.functions.text import labels_that_apply
from tallyhouse.operators.columns import derive_columns, add_pushdown_barrier, union_all
from tallyhouse.operators.invoices import InvoiceTables
from tallyhouse.operators.joins import deduplicate_with_counts, skew_safe_join
from tallyhouse.operators.ordering import (
    OrderedGroups,
    group_sum,
    block_lag,
    running_sum,
)
from tallyhouse.schemas import HEADER_VALUE_COLUMNS, TOTAL_TYPE
from tallyhouse.storage import materialize

# Minimum number of lines a peer group needs to give a meaningful baseline.
_MIN_PEERS = 5
# Below this amount, rounding the tax to cents distorts its rate.
_MIN_RATED_AMOUNT = 10

_USABLE, _MISSING, _UNREADABLE = range(3)


def audit_access_keys(headers: DataFrame) -> DataFrame:
    """Flag ``well_formed`` access keys, then parse and validate them against their headers.

    If the header has no month or issuer, that comparison is null rather than a mismatch.
    """
    key_functions = {
        "key_month": access_keys.month_in_key,
        "key_issuer": access_keys.issuer_in_key,
        "check_digit_ok": access_keys.has_right_check_digit,
    }
    flagged = derive_columns(
        headers, well_formed=access_keys.is_well_formed("access_key")
    )
    key_fields = {
        name: f"if(well_formed, {f.sql('access_key')}, NULL)"
        for name, f in key_functions.items()
    }
    return derive_columns(flagged, **key_fields).selectExpr(
        "* EXCEPT (check_digit_ok)",
        "key_month = issue_month AS month_matches",
        f"key_issuer = {access_keys.as_in_key.sql('issuer_tax_id')} AS issuer_matches",
        "check_digit_ok",
    )


def reconcile_invoice_totals(tables: InvoiceTables) -> DataFrame:
    """Compare the header amount with the sum of the items for each access key in either table."""
    headers = tables.invoices.selectExpr(
        "access_key", "invoice_amount", "true AS has_header"
    )
    keyed_tables = InvoiceTables(headers, tables.items.where("access_key IS NOT NULL"))
    line_total = as_total.sql("line_total")
    output_columns = alias_columns(
        n_lines=fill_zero("n_lines"),
        line_total=line_total,
        difference=f"CAST(invoice_amount - {line_total} AS {TOTAL_TYPE})",
        status=f"""CASE
            WHEN has_header IS NULL THEN 'no_header'
            WHEN n_lines IS NULL THEN 'no_items'
            WHEN invoice_amount IS NULL OR n_priced < n_lines THEN 'incomplete'
            WHEN invoice_amount = {line_total} THEN 'matched'
            ELSE 'differs'
        END""",
    )
    joined = keyed_tables.subtotals(
        *alias_columns(n_priced="count(line_amount)"), how="full"
    )
    return joined.select("access_key", "invoice_amount", *output_columns)


def find_header_conflicts(header_records: DataFrame) -> DataFrame:
    """Report the number of versions and the differing fields for each key loaded more than once."""
    conflict_conditions = {
        field: f"min({field}) != max({field}) OR count({field}) BETWEEN 1 AND count(*) - 1"
        for field in HEADER_VALUE_COLUMNS
    }
    aggregates = alias_columns(
        n_rows="sum(n_rows)",
        n_versions="count(*)",
        current_seq="max(current_seq)",
        differing_fields=labels_that_apply(conflict_conditions),
    )
    duplicate_keys = deduplicate_with_counts(
        header_records.select("access_key"), "n"
    ).where("n > 1")
    return (
        skew_safe_join(header_records, duplicate_keys, ["access_key"], "semi")
        .groupBy("access_key", *HEADER_VALUE_COLUMNS)
        .agg(*alias_columns(n_rows="count(*)", current_seq="max(header_seq)"))
        .groupBy("access_key")
        .agg(*aggregates)
    )


def find_suspected_duplicates(invoices: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Find invoices issued within ``max_gap_days`` after one with the same parties and amount."""
    match_keys = ["issuer_tax_id", "recipient_tax_id", "invoice_amount"]
    order_by = ["issue_date", "access_key"]
    candidates = (
        invoices.select(*match_keys, *order_by).dropna().where("invoice_amount > 0")
    )
    ordered = OrderedGroups.of(candidates, match_keys, order_by)
    with_previous = ordered.with_columns(
        before=block_lag("struct(issue_date, access_key)")
    )
    return with_previous.rows.selectExpr(
        "access_key",
        "before.access_key AS previous_key",
        *match_keys,
        "issue_date",
        "datediff(issue_date, before.issue_date) AS gap_days",
    ).where(f"gap_days <= {max_gap_days:d}")


def missing_information(
    invoices: DataFrame, raw_items: DataFrame, parsers: Mapping[str, SqlFunction]
) -> DataFrame:
    """Count the usable, missing and unparseable lines per field, and total the affected amount.

    ``parsers`` maps item fields to their parsers. Each line is reduced to one state per field
    before any shuffle, and the few distinct state combinations are unpivoted last.
    """

    def field_state(raw: str, parsed: str) -> str:
        return f"if({raw} IS NULL, {_MISSING}, if({parsed} IS NULL, {_UNREADABLE}, {_USABLE}))"

    header_states = {
        "issued_at": field_state("issued_at", "issue_date"),
        **{
            name: field_state(name, name)
            for name in ("issuer_tax_id", "recipient_tax_id")
        },
    }
    item_states = {
        name: field_state(name, parse.sql(name)) for name, parse in parsers.items()
    }
    fields = [*header_states, *item_states]
    amount = parsers["line_amount"]("line_amount")
    lines = InvoiceTables(
        invoices.select("access_key", *alias_columns(**header_states)),
        raw_items.select("access_key", *alias_columns(amount=amount, **item_states)),
    ).lines()
    state_counts = (
        lines.fillna(_MISSING, list(header_states))
        .groupBy(*fields)
        .agg(*alias_columns(n_lines="count(*)", total="sum(amount)"))
        .unpivot(["n_lines", "total"], fields, "field_name", "state")
    )

    def count_lines(state: int) -> str:
        return f"sum(if(state = {state}, n_lines, 0))"

    aggregates = alias_columns(
        n_usable=count_lines(_USABLE),
        n_missing=count_lines(_MISSING),
        n_unreadable=count_lines(_UNREADABLE),
        affected_total=sum_money("total", where=f"state != {_USABLE}"),
    )
    # Report every field, even when the input has no lines.
    all_fields = invoices.sparkSession.sql(
        f"SELECT explode({literal(fields)}) AS field_name"
    )
    return union_all([state_counts, all_fields]).groupBy("field_name").agg(*aggregates)


def compute_exact_medians(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute each key's ``n_values`` and exact ``median`` without collecting its values in one task."""
    value_counts = deduplicate_with_counts(df.select(key_col, value_col), "n")
    ranked = OrderedGroups.of(value_counts, [key_col], [value_col]).with_columns(
        last_rank=running_sum("n"), n_values=group_sum("n")
    )
    middle_values = ranked.rows.where(
        "2 * last_rank >= n_values AND 2 * (last_rank - n) <= n_values"
    )
    return middle_values.groupBy(key_col, "n_values").agg(
        *alias_columns(median=f"avg({value_col})")
    )


def unit_price_outliers(items: DataFrame, factor: float = 10.0) -> DataFrame:
    """Find lines whose unit price is more than ``factor`` times above or below their NCM's median."""
    line_columns = ["item_seq", "access_key", "ncm"]
    unit_prices = materialize(
        add_pushdown_barrier(items.select(*line_columns, "quantity", "line_amount"))
        .where("ncm IS NOT NULL AND quantity > 0 AND line_amount > 0")
        .select(*line_columns, ratio("line_amount", "quantity").alias("unit_price"))
    )
    medians = compute_exact_medians(unit_prices, "ncm", "unit_price").where(
        f"n_values >= {_MIN_PEERS}"
    )
    outlier_columns = alias_columns(
        median_price="median",
        direction=f"""CASE
            WHEN unit_price > median * {float(factor)} THEN 'high'
            WHEN unit_price < median / {float(factor)} THEN 'low'
        END""",
    )
    flagged = skew_safe_join(unit_prices, medians, ["ncm"], "inner").select(
        *unit_prices.columns, *outlier_columns
    )
    return flagged.where("direction IS NOT NULL")


def icms_rate_deviations(items: DataFrame) -> DataFrame:
    """Find lines whose ICMS rate, in whole percent, differs from the mode for their NCM and CFOP."""
    peer_keys = ["ncm", "cfop"]
    # Round 100 * icms / line_amount half up using exact integer division.
    rate = "(200 * icms + line_amount) div (2 * line_amount) AS rate_pct"
    line_rates = materialize(
        add_pushdown_barrier(
            items.select("item_seq", *peer_keys, "line_amount", "icms")
        )
        .dropna(subset=peer_keys)
        .where(f"icms >= 0 AND line_amount >= {_MIN_RATED_AMOUNT}")
        .selectExpr("*", rate)
    )
    modal_rates = (
        deduplicate_with_counts(line_rates.select(*peer_keys, "rate_pct"), "n")
        .groupBy(*peer_keys)
        .agg(
            *alias_columns(
                usual_pct="min(struct(-n, rate_pct)).rate_pct", n_peers="sum(n)"
            )
        )
        .where(f"n_peers >= {_MIN_PEERS}")
    )
    return skew_safe_join(line_rates, modal_rates, peer_keys, "inner").where(
        "rate_pct != usual_pct"
    )


def sample_for_audit(invoices: DataFrame, per_month: int = 50) -> DataFrame:
    """Sample each month's invoices with the lowest SHA-256 key hashes, weighted by month size.

    Spark applies the limit in every task before the shuffle, so no task sorts an entire month.
    """
    sample_rank = "row_number() OVER (PARTITION BY issue_month ORDER BY sha2(access_key, 256)) AS draw_no"
    sampled = invoices.selectExpr(
        "access_key", "issue_month", sample_rank, "issuer_tax_id", "invoice_amount"
    ).where(f"draw_no <= {per_month:d}")
    weight = f"count(*) / least(count(*), {per_month:d})"
    weights = invoices.groupBy("issue_month").agg(*alias_columns(weight=weight))
    return skew_safe_join(sampled, weights, ["issue_month"], nulls_match=True)
