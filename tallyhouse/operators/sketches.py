"""Approximate aggregations using fixed-size sketches, where exact results need a large shuffle."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame

from tallyhouse.functions.cells import normalize_label
from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.operators.columns import derive_columns, add_pushdown_barrier
from tallyhouse.operators.invoices import InvoiceTables
from tallyhouse.schemas import AMOUNT_TYPE

# A theta sketch is exact up to 2**13 distinct recipients; above that, its standard error is 1.1%.
_THETA_BITS = 13
# A KLL sketch is exact up to this many values; above that, its rank error is within 0.04%.
_KLL_SIZE = 8_192
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Number of groups in which per-task sketches are pre-merged before the final merge.
_MERGE_GROUPS = 256


def recipient_sketches(tables: InvoiceTables) -> DataFrame:
    """Return ``n_lines`` and a mergeable ``sketch`` of recipients per product code and month."""
    lines = (
        tables.lines("inner").select("ncm", "issue_month", "recipient_tax_id").dropna()
    )
    sketch = f"theta_sketch_agg(xxhash64(recipient_tax_id), {_THETA_BITS})"
    return lines.groupBy("ncm", "issue_month").agg(
        *alias_columns(n_lines="count(*)", sketch=sketch)
    )


def estimate_monthly_recipients(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct recipients in each monthly sketch."""
    return derive_columns(sketches, n_recipients="theta_sketch_estimate(sketch)").drop(
        "sketch"
    )


def estimate_recipients_in_range(
    sketches: DataFrame, first_month: str = "0001-01", last_month: str = "9999-12"
) -> DataFrame:
    """Estimate distinct recipients per product code over a month range, without scanning lines."""
    aggs = alias_columns(
        n_lines="sum(n_lines)",
        n_recipients=f"theta_sketch_estimate(theta_union_agg(sketch, {_THETA_BITS}))",
    )
    in_range = sketches.where(sketches.issue_month.between(first_month, last_month))
    return in_range.groupBy("ncm").agg(*aggs)


def amount_quantiles(items: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile line amounts per product code.

    The sketch stores integer cents, so every estimate is an amount present in the data.
    """
    sketch = f"kll_sketch_agg_bigint(bigint(line_amount * 100), {_KLL_SIZE})"
    estimates = {
        name: f"CAST(kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.01 AS {AMOUNT_TYPE})"
        for name, rank in _QUANTILES.items()
    }
    return (
        items.groupBy("ncm")
        .agg(*alias_columns(n_lines="count(line_amount)", sketch=sketch))
        .where("n_lines > 0")
        .select("ncm", "n_lines", *alias_columns(**estimates))
    )


def frequent_products(items: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all products on at least ``min_share`` of the lines, and none below half that share.

    A frequent-items sketch never undercounts, and overcounts by at most 3.5 / sketch_size of all
    lines. Only sketches are shuffled, regardless of the cardinality of the descriptions.
    """
    sketch_size = math.ceil(8 / min_share)
    top_k = math.ceil(2 / min_share)
    merged_sketch = f"approx_top_k_combine(sketch, {sketch_size})"
    return (
        add_pushdown_barrier(
            items.select(normalize_label("description").alias("product"))
        )
        .where("product IS NOT NULL")
        .selectExpr("product", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")
        .groupBy("merge_group")
        .agg(
            *alias_columns(
                sketch=f"approx_top_k_accumulate(product, {sketch_size})", n="count(*)"
            )
        )
        # Group by a constant, or an empty partition would emit a sketch that cannot be merged.
        .groupBy(*alias_columns(everything="true"))
        .agg(
            *alias_columns(
                leaders=f"approx_top_k_estimate({merged_sketch}, {top_k})",
                n_all="sum(n)",
            )
        )
        .selectExpr("n_all", "inline(leaders) AS (product, n_lines)")
        .where(f"n_lines >= n_all * {literal(Decimal(str(min_share)))}")
        .drop("n_all")
    )
