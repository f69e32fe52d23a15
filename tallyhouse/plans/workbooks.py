"""Jobs that read payroll workbooks from a landing area (one folder of ten files per employer)."""

from __future__ import annotations

import re
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.execution import run_concurrently
from tallyhouse.functions.sql import literal
from tallyhouse.functions.text import folder_of
from tallyhouse.operators.columns import derive_columns, union_all
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.vouchers import (
    DEFAULT_POLICY,
    BenefitPolicy,
    compute_entitlements,
    project_benefit_report,
    withheld_rows,
)
from tallyhouse.plans.vouchers import period_folder
from tallyhouse.schemas import OUTGOING_REPORT_NAME, REPORT_FILE_STEM, SHEET_HEADINGS
from tallyhouse.sinks.reports import (
    UNSAFE_STEP,
    publish_folder_workbooks,
    write_folder_workbooks,
)
from tallyhouse.sinks.tables import Table
from tallyhouse.sinks.workbooks import ROWS_PER_SHEET, WorkbookFolder
from tallyhouse.sources.landing import file_inventory, read_landing, unreadable_files
from tallyhouse.sources.payroll import get_lookup_row_ranges, parse_sheet
from tallyhouse.sources.payroll_folders import (
    validate_payroll_folders,
    get_lookup_rows,
    scan_payroll_workbooks,
    build_workbook_benefit_inputs,
    select_workbook_sheet,
)
from tallyhouse.sources.workbooks import (
    scan_workbooks,
    explode_sheet_cells,
    validate_required_columns,
)
from tallyhouse.storage import materialize, resolve_output_folder


def workbook_inventory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a manifest of all spreadsheet files, including the file count per folder."""
    output_dir = resolve_output_folder(spark, output, "workbook_inventory")
    return Table(output_dir / "manifest").replace(
        file_inventory(read_landing(spark, data_dir))
    )


def workbook_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the first sheet of every workbook into cells and record any unreadable workbooks."""
    sheet_rows_df = materialize(
        scan_workbooks(read_landing(spark, data_dir)).drop("header")
    )
    output_dir = resolve_output_folder(spark, output, "workbook_cells")
    Table(output_dir / "unreadable_workbooks").replace(unreadable_files(sheet_rows_df))
    return explode_sheet_cells(sheet_rows_df)


def workbook_folder_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each payroll folder for missing or corrupt files and missing columns before a run."""
    return validate_payroll_folders(
        scan_payroll_workbooks(read_landing(spark, data_dir))
    )


def workbook_column_check(
    spark: SparkSession, data_dir: str, role: str = "employees"
) -> DataFrame:
    """List the missing columns of every workbook of the given role in the landing area."""
    records_df = scan_payroll_workbooks(read_landing(spark, data_dir), [role])
    return validate_required_columns(records_df, list(SHEET_HEADINGS[role].values()))


def workbook_records_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the eight employee-level sheets into one typed table per role and return their union.

    Rows for the folders in this run are overwritten in all eight tables. Rows for other folders
    are preserved.
    """
    records_df = materialize(
        scan_payroll_workbooks(read_landing(spark, data_dir), SHEET_HEADINGS)
    )
    loaded_folders_df = records_df.where("row_no IS NULL").select("folder").distinct()
    output_dir = resolve_output_folder(spark, output, "workbook_records_load")

    def overwrite_folder_rows(table_name: str, df: DataFrame) -> DataFrame:
        table = Table(output_dir / table_name)
        if table.exists():
            df = df.unionByName(
                skew_safe_join(table.read(), loaded_folders_df, ["folder"], "anti")
            )
        return table.replace(df)

    def load_role(role: str) -> DataFrame:
        sheet_df = parse_sheet(role, select_workbook_sheet(records_df, role))
        return overwrite_folder_rows(
            role, sheet_df.select("folder", "role", "row_no", *SHEET_HEADINGS[role])
        )

    unreadable_df = unreadable_files(records_df).withColumn("folder", folder_of("path"))
    _, *role_dfs = run_concurrently(
        spark,
        partial(overwrite_folder_rows, "unreadable_workbooks", unreadable_df),
        *[partial(load_role, role) for role in SHEET_HEADINGS],
    )
    return union_all(role_dfs)


def workbook_lookup_load(
    spark: SparkSession, data_dir: str, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Read each employer's working-day calendar and daily rates from the configured row ranges."""
    records_df = scan_payroll_workbooks(
        read_landing(spark, data_dir), get_lookup_row_ranges(policy)
    )
    return get_lookup_rows(records_df, policy)


def _compute_folder_entitlements(
    folders_df: DataFrame, records_df: DataFrame, policy: BenefitPolicy
) -> DataFrame:
    inputs = build_workbook_benefit_inputs(records_df, policy)
    employees_df = skew_safe_join(inputs.employees, folders_df, ["folder"], "semi")
    return compute_entitlements(replace(inputs, employees=employees_df), policy)


def voucher_workbook_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: BenefitPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the voucher pipeline for every employer's folder: list, validate, calculate and export.

    Publishes ``manifest``, ``validation``, ``withheld``, ``report`` and a workbook per folder. A
    folder that fails validation is recorded with its errors and does not block the others.
    The ``workbook_locations`` table holds the path of each workbook written by this run; for paths
    that are stable across runs, use ``voucher_report_publish``.
    """
    files_df = read_landing(spark, data_dir)
    output_dir = period_folder(
        resolve_output_folder(spark, output, "voucher_workbook_run"), policy
    )
    records_df, _ = run_concurrently(
        spark,
        lambda: materialize(scan_payroll_workbooks(files_df)),
        lambda: Table(output_dir / "manifest").replace(file_inventory(files_df)),
    )
    validation_df = Table(output_dir / "validation").replace(
        validate_payroll_folders(records_df)
    )
    valid_folders_df = validation_df.where("ok").select("folder")

    entitlements_df = _compute_folder_entitlements(valid_folders_df, records_df, policy)
    payments_df = project_benefit_report(entitlements_df)
    workbook_folder = WorkbookFolder(output_dir / "workbooks")
    report_df, *_ = run_concurrently(
        spark,
        lambda: Table(output_dir / "report").replace(payments_df),
        lambda: Table(output_dir / "withheld").replace(withheld_rows(entitlements_df)),
        lambda: write_folder_workbooks(payments_df, valid_folders_df, workbook_folder),
    )
    Table(output_dir / "workbook_locations").replace(workbook_folder.locations())
    return report_df


def voucher_report_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    report_name: str = f"{REPORT_FILE_STEM}.xlsx",
    policy: BenefitPolicy = DEFAULT_POLICY,
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> DataFrame:
    """Publish each employer's workbook to ``output/FOLDER/report_name`` and return the paths.

    Returns one row per payroll folder, with control totals read back from all sheets of its file.
    A report rolls over to a new sheet every ``rows_per_sheet`` rows. A rerun replaces each workbook
    atomically. Unsafe path segments in the folder name, such as ``..``, are prefixed with an
    underscore to prevent path traversal. A folder that fails validation is listed in
    ``rejected_folders`` with its errors, and any workbook from a previous run is left unchanged.
    Payments withheld because of an unparseable termination date are listed in ``withheld``.
    """
    if re.search(UNSAFE_STEP, report_name):
        raise ValueError(
            f"The report name must be a plain relative path, not {report_name!r}"
        )
    output_dir = resolve_output_folder(spark, output, "voucher_report_publish")
    records_df = materialize(scan_payroll_workbooks(read_landing(spark, data_dir)))
    validation_df = materialize(validate_payroll_folders(records_df))
    valid_folders_df = validation_df.where("ok").select("folder")
    invalid_folders_df = derive_columns(
        validation_df.where("NOT ok").drop("ok"), reason="'failed_validation'"
    )
    entitlements_df = _compute_folder_entitlements(valid_folders_df, records_df, policy)
    publish = partial(
        publish_folder_workbooks,
        project_benefit_report(entitlements_df),
        valid_folders_df,
        output_dir,
    )
    totals_df, rejected_df, _ = run_concurrently(
        spark,
        lambda: materialize(publish(report_name, rows_per_sheet)),
        lambda: Table(output_dir / "rejected_folders").replace(invalid_folders_df),
        lambda: Table(output_dir / "withheld").replace(withheld_rows(entitlements_df)),
    )
    published_df = totals_df.selectExpr(
        "owner AS folder",
        "if(readable, 'published', raise_error(path || ' does not open')) AS status",
        "path AS relative_path",
        f"{literal(str(output_dir / ''))} || path AS report_path",
        "n_rows",
        "total_amount",
    )
    return union_all(
        [published_df, rejected_df.selectExpr("folder", "'rejected' AS status")]
    )


def voucher_outbox_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``voucher_report_publish``, writing to each employer's outbox folder, ``saida``."""
    return voucher_report_publish(spark, data_dir, output, OUTGOING_REPORT_NAME)
