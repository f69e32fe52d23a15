"""Read payroll sheets from the landing area, where each employer has a folder of ten workbooks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallyhouse.functions.cells import to_days, to_rate
from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.functions.text import (
    comma_list,
    file_name_of,
    folder_of,
    translate_value,
)
from tallyhouse.functions.unions import union_key
from tallyhouse.operators.columns import derive_columns
from tallyhouse.operators.vouchers import BenefitInputs, BenefitPolicy
from tallyhouse.schemas import EXCLUSION_LISTS, SHEET_HEADINGS, WORKBOOK_NAMES
from tallyhouse.sources.payroll import (
    CELL_PARSERS,
    build_benefit_inputs,
    get_lookup_row_ranges,
)
from tallyhouse.sources.workbooks import (
    in_region,
    missing_headings,
    add_columns_by_position,
    promote_header,
    scan_workbooks,
)

# The two lookup sheets have no reliable headings, so columns A and B are mapped by position.
_LOOKUP_COLUMNS = {
    "union_calendar": ("calendar_union", "working_days"),
    "state_rates": ("state", "daily_rate"),
}


def _build_heading_exprs() -> dict[str, str]:
    """Map each column to a SQL expression that resolves its heading from the row's workbook role."""
    headings = defaultdict(dict)
    for role, columns in SHEET_HEADINGS.items():
        for column, heading in columns.items():
            headings[column][role] = heading
    return {
        column: translate_value.sql("role", by_role)
        for column, by_role in headings.items()
    }


def scan_payroll_workbooks(
    files_df: DataFrame, roles: Iterable[str] = WORKBOOK_NAMES
) -> DataFrame:
    """Read the workbooks with the given roles into one wide DataFrame of string columns.

    Column names match the per-sheet tables, and a column is null for roles that do not have it.
    As in ``scan_workbooks``, each file also produces a status row with a null ``row_no``.
    """
    role_by_name = {WORKBOOK_NAMES[role]: role for role in roles}
    role_expr = translate_value.sql(file_name_of.sql("path"), role_by_name)
    grid = derive_columns(
        scan_workbooks(files_df.where(f"{role_expr} IS NOT NULL")),
        folder=folder_of("path"),
        role=role_expr,
        # Only the termination sheet is known to have whitespace around its headings.
        header=f"if({role_expr} = 'terminations', transform(header, text -> trim(text)), header)",
    )
    records_df = promote_header(grid, _build_heading_exprs())
    for lookup_role, columns in _LOOKUP_COLUMNS.items():
        records_df = add_columns_by_position(
            records_df, columns, where=f"role = '{lookup_role}'"
        )
    return derive_columns(records_df, header="if(row_no IS NULL, header, NULL)").drop(
        "cells"
    )


def select_workbook_sheet(records_df: DataFrame, *roles: str) -> DataFrame:
    """Select the raw rows for roles that share a layout, projected to that layout's columns."""
    columns = SHEET_HEADINGS.get(roles[0]) or _LOOKUP_COLUMNS[roles[0]]
    rows_df = records_df.where(
        f"role IN ({', '.join(map(literal, roles))}) AND row_no IS NOT NULL"
    )
    sheet_df = rows_df.selectExpr("folder", "role", "row_no", *columns)
    return sheet_df.withColumnRenamed("calendar_union", "union_name")


def get_lookup_rows(records_df: DataFrame, policy: BenefitPolicy) -> DataFrame:
    """Return the data rows of all calendar and rate sheets, with a ``match_key`` for each label."""
    range_filters = [
        f"role = '{role}' AND {in_region.sql(*rows)}"
        for role, rows in get_lookup_row_ranges(policy).items()
    ]
    lookup_columns = alias_columns(
        label="coalesce(calendar_union, state)",
        match_key=f"coalesce({union_key.sql('calendar_union')}, state)",
        working_days=to_days("working_days"),
        daily_rate=to_rate("daily_rate"),
    )
    return (
        records_df.where(" OR ".join(range_filters))
        .where("coalesce(calendar_union, working_days, state, daily_rate) IS NOT NULL")
        .select("folder", "role", "row_no", *lookup_columns)
    )


def build_workbook_benefit_inputs(
    records_df: DataFrame, policy: BenefitPolicy
) -> BenefitInputs:
    """Build the voucher rule inputs for multiple folders, with IDs and lookups scoped per folder."""
    sheets = {
        name: select_workbook_sheet(records_df, name)
        for name in CELL_PARSERS.keys() & WORKBOOK_NAMES
    }
    exclusions_df = select_workbook_sheet(
        records_df, *EXCLUSION_LISTS
    ).withColumnRenamed("role", "list_name")
    return build_benefit_inputs(
        {**sheets, "exclusion_lists": exclusions_df}, ["folder"], policy
    )


def validate_payroll_folders(records_df: DataFrame) -> DataFrame:
    """Report each folder's missing or unreadable workbooks and missing employee sheet columns."""
    file_name = file_name_of.sql("path")
    missing_files = (
        f"array_except({literal([*WORKBOOK_NAMES.values()])}, collect_set({file_name}))"
    )
    missing_columns = missing_headings.sql([*SHEET_HEADINGS["employees"].values()])
    checks = {
        "missing_files": comma_list.sql(missing_files),
        "unreadable_files": comma_list.sql(
            f"collect_set(if(problem IS NULL, NULL, {file_name}))"
        ),
        "missing_columns": f"max(if(role = 'employees', {missing_columns}, NULL))",
    }
    folders_df = (
        records_df.where("row_no IS NULL")
        .groupBy("folder")
        .agg(*alias_columns(**checks))
    )
    return folders_df.selectExpr(
        "folder", f"concat({', '.join(checks)}) <=> '' AS ok", *checks
    )
