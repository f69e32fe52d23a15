"""Jobs that produce estimates using sketches and machine learning models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.cells import ncm_level
from tallyhouse.operators import sketches
from tallyhouse.operators.forecasts import forecast_error, forecast_sales
from tallyhouse.operators.invoices import InvoiceTables
from tallyhouse.operators.labelling import held_out_accuracy, predict_labels
from tallyhouse.operators.segments import segment_issuers
from tallyhouse.schemas import SALES_CFOPS
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.invoices import read_items, scan_invoice_tables
from tallyhouse.storage import SharedPath, resolve_output_folder

log = logging.getLogger(__name__)

TRAINING_CUTOFF = date(2025, 4, 1)
FORECAST_MONTH = date(2025, 6, 1)


def approx_distinct_recipients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct recipients of each product code, per month and for ``all`` months.

    The monthly sketches are stored, so ``estimate_recipients_in_range`` can query any month range.
    """
    folder = resolve_output_folder(spark, output, "approx_distinct_recipients")
    monthly_sketches = sketches.recipient_sketches(scan_invoice_tables(spark, data_dir))
    stored_sketches = Table(folder / "recipient_sketches").replace(monthly_sketches)
    overall_estimates = sketches.estimate_recipients_in_range(
        stored_sketches
    ).withColumn("issue_month", F.lit("all"))
    return sketches.estimate_monthly_recipients(stored_sketches).unionByName(
        overall_estimates
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the line amounts for each product code."""
    return sketches.amount_quantiles(read_items(spark, data_dir))


def approx_frequent_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequently invoiced products among high-cardinality descriptions."""
    return sketches.frequent_products(read_items(spark, data_dir), min_share)


def _write_quality_metrics(metrics_df: DataFrame, folder: SharedPath) -> None:
    log.info("%s: %s", folder, Table(folder).replace(metrics_df).first().asDict())


def _predict_line_labels(
    tables: InvoiceTables, label: str, cutoff: date, folder: SharedPath
) -> DataFrame:
    predictions = predict_labels(tables.lines(), label, cutoff)
    stored_predictions = Table(folder / "predictions").replace(predictions)
    _write_quality_metrics(held_out_accuracy(stored_predictions), folder / "accuracy")
    return stored_predictions


def category_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trained_before: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict each line's category from its description, to classify uncategorized spending.

    Writes and logs the holdout ``accuracy`` on lines issued on or after ``trained_before``.
    """
    tables = scan_invoice_tables(spark, data_dir).require("description", "category")
    folder = resolve_output_folder(spark, output, "category_prediction") / "categories"
    return _predict_line_labels(tables, "category", trained_before, folder).selectExpr(
        "item_seq", "label AS category", "predicted AS predicted_category"
    )


def ncm_suggestion(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trained_before: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict each line's four-digit NCM heading, to fill missing codes and flag mismatches.

    Writes and logs the holdout ``accuracy`` on lines issued on or after ``trained_before``.
    """
    tables = scan_invoice_tables(spark, data_dir).require("description", "ncm")
    folder = resolve_output_folder(spark, output, "ncm_suggestion") / "headings"
    return _predict_line_labels(
        tables, ncm_level.sql("ncm", 4), trained_before, folder
    ).selectExpr(
        "item_seq",
        "label AS heading",
        "predicted AS suggested_heading",
        "(label = predicted) IS NOT TRUE AS needs_review",
    )


def issuer_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 8
) -> DataFrame:
    """Segment the issuers by the mix of categories they sell, to compare each with its peers."""
    return segment_issuers(scan_invoice_tables(spark, data_dir), n_segments)


def sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: date = FORECAST_MONTH,
    cfops: Sequence[str] = SALES_CFOPS,
) -> DataFrame:
    """Forecast each company's sales for ``month`` from earlier months, alongside the actuals.

    Writes and logs the ``forecast_error``.
    """
    forecasts = forecast_sales(scan_invoice_tables(spark, data_dir).sales(cfops), month)
    folder = resolve_output_folder(spark, output, "sales_forecast")
    _write_quality_metrics(forecast_error(forecasts), folder / "forecast_error")
    return forecasts
