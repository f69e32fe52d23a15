"""Publish the voucher report, partitioned by company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tallyhouse.functions.cells import to_amount, to_id
from tallyhouse.functions.money import sum_money
from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.functions.text import safe_file_name
from tallyhouse.operators.columns import derive_columns
from tallyhouse.operators.voucher_costs import AMOUNT_COLUMNS
from tallyhouse.schemas import REPORT_FILE_STEM, REPORT_HEADINGS
from tallyhouse.sinks.tables import Table, VersionedFolder, repartition_for_write
from tallyhouse.sinks.workbooks import ROWS_PER_SHEET, WorkbookFolder, write_workbooks
from tallyhouse.sources.landing import with_file_location
from tallyhouse.sources.workbooks import decode_workbooks, promote_header
from tallyhouse.storage import SharedPath, materialize

# Partition by a dedicated column, so that the files keep all the report's columns and company
# codes that are not valid folder names (empty, very long) round-trip unchanged.
_COMPANY_FOLDER = "company_folder"
# Matches path segments that are empty, ``.`` or ``..``, which resolve to a different folder.
UNSAFE_STEP = r"(?<![^/])\.{0,2}(?![^/])"


def _with_company_folder(report: DataFrame) -> DataFrame:
    return report.withColumn(_COMPANY_FOLDER, safe_file_name("company"))


def _control_total_aggs() -> list[Column]:
    """Return the control total aggregates for report cells that were read back as text."""
    amount_sums = {name: sum_money(to_amount.sql(name)) for name in AMOUNT_COLUMNS}
    return alias_columns(final_days=f"sum({to_id.sql('final_days')})", **amount_sums)


def write_report(report: DataFrame, folder: SharedPath) -> DataFrame:
    """Publish the report as a Parquet table, and return it as stored."""
    table = Table(folder, partition_by=[_COMPANY_FOLDER])
    return table.replace(_with_company_folder(report)).drop(_COMPANY_FOLDER)


def write_report_csv(report: DataFrame, folder: SharedPath) -> SharedPath:
    """Publish the report as CSV files with the workbook headings, and return their folder."""
    df = repartition_for_write(_with_company_folder(report), [_COMPANY_FOLDER])
    sorted_df = df.sortWithinPartitions(_COMPANY_FOLDER, "employee_id")
    with VersionedFolder(folder).new_version() as version_dir:
        sorted_df.withColumnsRenamed(REPORT_HEADINGS).write.partitionBy(
            _COMPANY_FOLDER
        ).csv(
            str(version_dir),
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    return version_dir


def read_csv_totals(folder: SharedPath) -> DataFrame:
    """Read the CSV files back, and total each company's rows, days and amounts."""
    schema = ", ".join(
        f"`{name}` string" for name in (*REPORT_HEADINGS.values(), _COMPANY_FOLDER)
    )
    raw_df = folder.spark.read.csv(
        str(folder), schema, header=True, escape='"', multiLine=True
    )
    df = raw_df.toDF(*REPORT_HEADINGS, _COMPANY_FOLDER)
    # CSV reads an empty company code as null; the partition value still distinguishes the two.
    company_sql = (
        f"if({_COMPANY_FOLDER} = {safe_file_name.sql(literal(''))}, '', company)"
    )
    return df.groupBy(*alias_columns(company=company_sql)).agg(
        *alias_columns(n_rows="count(*)"), *_control_total_aggs()
    )


def write_company_workbooks(
    report: DataFrame,
    workbooks: WorkbookFolder,
    rows_per_workbook: int = ROWS_PER_SHEET,
) -> DataFrame:
    """Publish one workbook per company, ordered by employee, and return their manifest."""
    return workbooks.replace(
        report,
        REPORT_HEADINGS,
        group_by="company",
        file_path=f"'{REPORT_FILE_STEM}_' || {safe_file_name.sql('company')} || '.xlsx'",
        order_by=["employee_id"],
        rows_per_sheet=rows_per_workbook,
        one_sheet_each=True,
    )


def read_workbook_totals(manifest: DataFrame) -> DataFrame:
    """Read the workbooks back, and total rows, days and amounts per ``path`` and ``owner``.

    A workbook's sheets are read in parallel, each from its own offset in the file.
    """
    sheets = manifest.selectExpr("*", "explode(sequence(0, n_sheets - 1)) AS sheet_no")
    sheets = derive_columns(sheets, modified_at="CAST(NULL AS TIMESTAMP_NTZ)")
    sum_columns = {
        name: REPORT_HEADINGS[name] for name in ("final_days", *AMOUNT_COLUMNS)
    }
    raw_df = decode_workbooks(sheets, "sheet_no", list(sum_columns.values()))
    headings = {name: literal(heading) for name, heading in sum_columns.items()}
    file_aggs = alias_columns(
        readable="bool_and(problem IS NULL)", n_rows="count(row_no)"
    )
    file_totals = (
        promote_header(raw_df, headings)
        .groupBy("path")
        .agg(*file_aggs, *_control_total_aggs())
    )
    return file_totals.join(manifest.select("path", "owner"), "path")


def read_company_workbook_totals(workbooks: WorkbookFolder) -> DataFrame:
    """Read the workbooks back, and total each company's files, rows, days and amounts."""
    file_totals = read_workbook_totals(workbooks.locations()).withColumnRenamed(
        "owner", "company"
    )
    company_aggs = alias_columns(
        n_workbooks="int(count_if(readable))",
        n_rows="sum(n_rows)",
        final_days="sum(final_days)",
        **{name: sum_money(name) for name in AMOUNT_COLUMNS},
    )
    return file_totals.groupBy("company").agg(*company_aggs)


def _safe_path_sql(file_name: str, escape_char: str) -> str:
    """Build the SQL for ``FOLDER/file_name``, prefixing unsafe path segments with ``escape_char``.

    Folder names come from the data, so ``..`` must not allow path traversal and ``a//b`` must not
    collide with ``a/b``. Segments that already look escaped are escaped again to keep paths unique.
    """
    segment_pattern = literal(rf"(?<![^/]){escape_char}*\.{{0,2}}(?![^/])")
    escaped_folder = (
        f"regexp_replace(nullif(folder, ''), {segment_pattern}, '{escape_char}$0')"
    )
    return f"concat_ws('/', {escaped_folder}, {literal(file_name)})"


def write_folder_workbooks(
    report: DataFrame, folders: DataFrame, workbooks: WorkbookFolder
) -> DataFrame:
    """Publish a workbook for each of ``folders``, in a tree that mirrors the landing area."""
    return workbooks.replace(
        report,
        REPORT_HEADINGS,
        group_by="folder",
        file_path=_safe_path_sql(f"{REPORT_FILE_STEM}.xlsx", "%"),
        order_by=["company", "employee_id"],
        groups=folders,
    )


def publish_folder_workbooks(
    report: DataFrame,
    folders: DataFrame,
    root: SharedPath,
    report_name: str,
    rows_per_sheet: int,
) -> DataFrame:
    """Write each folder's workbook to ``root/FOLDER/report_name``, and return their totals.

    Existing workbooks are replaced atomically. See ``read_workbook_totals`` for the result.
    """
    manifest = write_workbooks(
        report,
        REPORT_HEADINGS,
        root,
        root / "_drafts",
        group_by="folder",
        file_path=_safe_path_sql(report_name, "_"),
        order_by=["company", "employee_id"],
        groups=folders,
        rows_per_sheet=rows_per_sheet,
    )
    return read_workbook_totals(with_file_location(root, materialize(manifest)))
