"""Detect which months differ between two invoice datasets without a row-by-row comparison.

Each month's digest is its row count and the sum of its 64-bit row hashes. Sums are independent of
order and support partial aggregation, so no wide rows are shuffled and no month or invoice causes
skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import alias_columns
from tallyhouse.operators.columns import union_all
from tallyhouse.operators.invoices import IN_BUCKET, InvoiceTables

_DIGEST_AGGREGATES = {"n_rows": "sum(n_rows)", "digest": "sum(digest)"}


def _hash_rows(df: DataFrame, group_column: str) -> DataFrame:
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent column.
    columns = sorted(set(df.columns) - {IN_BUCKET, "issue_month"})
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return df.selectExpr(
        group_column,
        "1L n_rows",
        f"CAST(xxhash64({hash_args}) AS DECIMAL(38, 0)) digest",
    )


def _compute_month_digests(tables: InvoiceTables) -> DataFrame:
    if tables.split_by_month:
        item_digests = _hash_rows(tables.items, "issue_month")
    else:
        per_invoice = (
            _hash_rows(tables.items, "access_key")
            .groupBy("access_key")
            .agg(*alias_columns(**_DIGEST_AGGREGATES))
        )
        item_digests = per_invoice.join(
            tables.invoices.select("access_key", "issue_month"), "access_key"
        )
    digests = union_all(
        [_hash_rows(tables.invoices, "issue_month"), item_digests.drop("access_key")]
    )
    return digests.groupBy("issue_month").agg(*alias_columns(**_DIGEST_AGGREGATES))


def compare_months(
    existing: InvoiceTables | None, incoming: InvoiceTables
) -> DataFrame:
    """Return each ``issue_month`` in either dataset with the ``action`` that syncs ``existing``.

    The action is ``added``, ``removed``, ``rewritten`` (a header or item differs) or ``unchanged``.
    """
    datasets = {"true": incoming} | ({"false": existing} if existing else {})
    digests = union_all(
        _compute_month_digests(tables).selectExpr("*", f"{is_new} AS is_new")
        for is_new, tables in datasets.items()
    )
    action = """CASE
        WHEN every(is_new) THEN 'added'
        WHEN NOT any(is_new) THEN 'removed'
        WHEN min(n_rows) = max(n_rows) AND min(digest) = max(digest) THEN 'unchanged'
        ELSE 'rewritten'
    END"""
    return digests.groupBy("issue_month").agg(*alias_columns(action=action))
