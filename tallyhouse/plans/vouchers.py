"""Meal-voucher jobs that read from a directory with one table per payroll sheet."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.execution import run_concurrently
from tallyhouse.functions.days import Period
from tallyhouse.operators import voucher_audits, voucher_costs
from tallyhouse.operators.voucher_explanations import (
    explain_benefit,
    explain_benefit_as_text,
)
from tallyhouse.operators.vouchers import (
    DEFAULT_POLICY,
    MOVEMENT_SHEETS,
    MASTER_DATA_SHEETS,
    BenefitPolicy,
    build_benefit_worksheet,
    compute_entitlements,
    monthly_benefit,
    project_benefit_report,
    withheld_rows,
)
from tallyhouse.sinks.reports import (
    read_company_workbook_totals,
    read_csv_totals,
    write_company_workbooks,
    write_report,
    write_report_csv,
)
from tallyhouse.sinks.tables import Table
from tallyhouse.sinks.workbooks import ROWS_PER_SHEET, WorkbookFolder
from tallyhouse.sources.payroll import (
    load_benefit_inputs,
    read_raw_sheets,
    read_sheets,
    count_invalid_cells,
)
from tallyhouse.storage import SharedPath, resolve_output_folder

NEXT_PERIODS = (
    Period(date(2025, 5, 15), date(2025, 6, 15)),
    Period(date(2025, 6, 15), date(2025, 7, 15)),
    Period(date(2025, 7, 15), date(2025, 8, 15)),
)


def _load_worksheet(
    spark: SparkSession, data_dir: str, policy: BenefitPolicy
) -> DataFrame:
    return build_benefit_worksheet(load_benefit_inputs(spark, data_dir, policy), policy)


def period_folder(output: SharedPath, policy: BenefitPolicy) -> SharedPath:
    """Return a period-specific output directory, so a rerun overwrites only that period."""
    return output / f"{policy.period.start}_{policy.period.end}"


def voucher_monthly_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: BenefitPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Calculate the period's voucher payout and publish it as a table partitioned by company.

    Rows with an unparseable termination date go to the ``withheld`` table instead of ``report``.
    The job fails if the active employee list is missing any of its four required columns.
    """
    output_dir = period_folder(
        resolve_output_folder(spark, output, "voucher_monthly_report"), policy
    )
    entitlements_df = compute_entitlements(
        load_benefit_inputs(spark, data_dir, policy), policy
    )
    report_df, _ = run_concurrently(
        spark,
        lambda: write_report(
            project_benefit_report(entitlements_df), output_dir / "report"
        ),
        lambda: Table(output_dir / "withheld").replace(withheld_rows(entitlements_df)),
    )
    return report_df


def voucher_company_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: BenefitPolicy = DEFAULT_POLICY,
    rows_per_workbook: int = ROWS_PER_SHEET,
) -> DataFrame:
    """Export the report as a workbook per company and return per-company control totals.

    Totals are read back from the files to verify that the export matches the calculated report.
    """
    report_df = monthly_benefit(load_benefit_inputs(spark, data_dir, policy), policy)
    output_dir = period_folder(
        resolve_output_folder(spark, output, "voucher_company_export"), policy
    )
    workbook_folder = WorkbookFolder(output_dir / "workbooks")
    write_company_workbooks(report_df, workbook_folder, rows_per_workbook)
    return read_company_workbook_totals(workbook_folder)


def voucher_csv_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: BenefitPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Export the report as CSV files per company and return control totals read back from them.

    Unlike a workbook, a large company's CSV export is written and read by many tasks in parallel.
    """
    report_df = monthly_benefit(load_benefit_inputs(spark, data_dir, policy), policy)
    output_dir = period_folder(
        resolve_output_folder(spark, output, "voucher_csv_export"), policy
    )
    return read_csv_totals(write_report_csv(report_df, output_dir / "csv"))


def voucher_eligibility(
    spark: SparkSession, data_dir: str, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each active employee's voucher eligibility and any exclusion reasons."""
    sheets = read_sheets(spark, data_dir, "employees", "exclusion_lists")
    return voucher_audits.evaluate_eligibility(**sheets, policy=policy)


def voucher_day_steps(
    spark: SparkSession, data_dir: str, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the day count after each rule is applied, so payroll can audit any payment."""
    return voucher_audits.day_count_breakdown(_load_worksheet(spark, data_dir, policy))


def voucher_reasons(
    spark: SparkSession, data_dir: str, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """List the rules that excluded each employee or reduced their days or amount."""
    return explain_benefit(load_benefit_inputs(spark, data_dir, policy), policy)


def voucher_chat_explanations(
    spark: SparkSession, data_dir: str, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Generate a message for each employee that explains their voucher in plain Portuguese."""
    return explain_benefit_as_text(load_benefit_inputs(spark, data_dir, policy), policy)


def voucher_double_payments(
    spark: SparkSession, data_dir: str, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find employees paid more than once due to duplicate sheet rows, with the excess amount."""
    return voucher_audits.find_duplicate_payments(
        _load_worksheet(spark, data_dir, policy)
    )


def voucher_cost_rollup(
    spark: SparkSession, data_dir: str, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Sum voucher costs by company and state, with subtotals, for purchasing and accounting."""
    return voucher_costs.cost_rollup(_load_worksheet(spark, data_dir, policy))


def voucher_cost_bridge(
    spark: SparkSession, data_dir: str, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile each company's full-month cost to its payout, showing the deduction per rule."""
    return voucher_costs.cost_bridge(_load_worksheet(spark, data_dir, policy))


def voucher_late_adjustments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: BenefitPolicy = DEFAULT_POLICY,
    closed_at: datetime | None = None,
) -> DataFrame:
    """Publish the top-ups and clawbacks caused by rows that arrived after the period closed.

    ``closed_at`` defaults to the end of the period's last day. The published report is unchanged.
    """
    closed_at = closed_at or datetime.combine(
        policy.period.end + timedelta(days=1), time.min
    )
    inputs = load_benefit_inputs(spark, data_dir, policy)
    adjustments_df = voucher_costs.late_adjustments(inputs, closed_at, policy)
    output_dir = period_folder(
        resolve_output_folder(spark, output, "voucher_late_adjustments"), policy
    )
    return Table(output_dir / "adjustments").replace(adjustments_df)


def voucher_budget_periods(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[Period] = NEXT_PERIODS,
    policy: BenefitPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Forecast each company's cost for upcoming periods from known hires and terminations."""
    inputs = load_benefit_inputs(spark, data_dir, policy)
    return voucher_costs.budget_periods(inputs, periods, policy)


def voucher_policy_comparison(
    spark: SparkSession,
    data_dir: str,
    rate_rise: Decimal = Decimal("0.05"),
    proposed_share: Decimal = Decimal("0.85"),
    policy: BenefitPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare current costs with those under a daily rate increase and a new employer share."""
    worksheet_df = _load_worksheet(spark, data_dir, policy)
    return voucher_costs.compare_policy(worksheet_df, rate_rise, proposed_share)


def hr_cell_rejects(
    spark: SparkSession, data_dir: str, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count missing or unparseable IDs, dates and numbers that would silently become nulls."""
    return count_invalid_cells(read_raw_sheets(spark, data_dir), policy)


def hr_unmatched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find HR movement records with no matching active employee, which the report ignores."""
    sheets = read_sheets(spark, data_dir, "employees", *MOVEMENT_SHEETS)
    return voucher_audits.find_unmatched_records(sheets.pop("employees"), sheets)


def hr_conflicting_records(
    spark: SparkSession, data_dir: str, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find employees with conflicting records, such as a termination before the hire date."""
    sheets = read_sheets(
        spark, data_dir, "employees", "admissions", "vacations", "terminations"
    )
    return voucher_audits.find_conflicting_records(sheets, policy.period)


def union_resolution(
    spark: SparkSession, data_dir: str, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Look up each union's working days and daily rate, reporting missing or ambiguous matches."""
    sheets = read_sheets(spark, data_dir, *MASTER_DATA_SHEETS, policy=policy)
    return voucher_audits.resolve_unions(**sheets, policy=policy)
