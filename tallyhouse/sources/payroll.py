"""Read raw payroll sheets and parse their string cells into typed columns."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.cells import to_date_lenient, to_days, to_id, to_rate
from tallyhouse.functions.sql import alias_columns
from tallyhouse.operators.columns import (
    derive_columns,
    parse_columns,
    require_columns,
    strip_column_names,
    union_all,
)
from tallyhouse.operators.vouchers import (
    DEFAULT_POLICY,
    MOVEMENT_SHEETS,
    BenefitInputs,
    BenefitPolicy,
)
from tallyhouse.schemas import EXCLUSION_LISTS, SHEET_HEADINGS
from tallyhouse.sources.tables import read_tables
from tallyhouse.sources.workbooks import filter_sheet_region

# Column parsers for each sheet. Columns not listed here remain strings.
CELL_PARSERS = {
    "employees": {"employee_id": to_id},
    "admissions": {"employee_id": to_id, "admission_date": to_date_lenient},
    "vacations": {"employee_id": to_id, "vacation_days": to_days},
    "terminations": {"employee_id": to_id, "termination_date": to_date_lenient},
    "exclusion_lists": {"employee_id": to_id},
    "union_calendar": {"working_days": to_days},
    "state_rates": {"daily_rate": to_rate},
}

RawSheets = Mapping[str, DataFrame]


def get_lookup_row_ranges(
    policy: BenefitPolicy = DEFAULT_POLICY,
) -> dict[str, tuple[int, int | None]]:
    """Return the first and last data row of each lookup sheet, excluding titles and notes."""
    return {"union_calendar": (2, None), "state_rates": policy.rate_rows}


def read_raw_sheets(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named sheets (all seven by default) without parsing their cells."""
    names = names or tuple(CELL_PARSERS)
    return dict(
        zip(names, map(strip_column_names, read_tables(spark, data_dir, *names)))
    )


def _filter_data_rows(
    name: str, sheet_df: DataFrame, policy: BenefitPolicy
) -> DataFrame:
    row_range = get_lookup_row_ranges(policy).get(name)
    return filter_sheet_region(sheet_df, *row_range) if row_range else sheet_df


def _with_unparseable_dates(terminations_df: DataFrame) -> DataFrame:
    """Preserve unparseable dates as text; treating them as null would pay terminated employees in full."""
    missing_columns = set(SHEET_HEADINGS["terminations"]) - set(terminations_df.columns)
    padded_df = derive_columns(
        terminations_df, **dict.fromkeys(missing_columns, "string(NULL)")
    )
    parsed_date = to_date_lenient.sql("termination_date")
    unparseable_date = f"if({parsed_date} IS NULL, string(termination_date), NULL)"
    return derive_columns(padded_df, unreadable_termination_date=unparseable_date)


def parse_sheet(
    name: str, raw_df: DataFrame, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Parse a sheet's data rows into typed columns. ``name`` is its table name or workbook role."""
    if name in EXCLUSION_LISTS:
        name = "exclusion_lists"
    if name == "terminations":
        raw_df = _with_unparseable_dates(raw_df)
    return parse_columns(_filter_data_rows(name, raw_df, policy), CELL_PARSERS[name])


def read_sheets(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    policy: BenefitPolicy = DEFAULT_POLICY,
) -> dict[str, DataFrame]:
    """Read and parse the data rows of the named sheets."""
    raw_sheets = read_raw_sheets(spark, data_dir, *names)
    return {
        name: parse_sheet(name, sheet_df, policy)
        for name, sheet_df in raw_sheets.items()
    }


def parse_movements(movements_df: DataFrame) -> DataFrame:
    """Parse a DataFrame that combines the columns of all four movement sheets."""
    parsers = ChainMap(*[CELL_PARSERS[name] for name in MOVEMENT_SHEETS])
    return parse_columns(_with_unparseable_dates(movements_df), parsers)


def build_benefit_inputs(
    sheets: RawSheets, scope: Sequence[str] = (), policy: BenefitPolicy = DEFAULT_POLICY
) -> BenefitInputs:
    """Validate the required columns of the active employee sheet, then parse all seven sheets."""
    require_columns(sheets["employees"], SHEET_HEADINGS["employees"], "The active list")
    parsed_sheets = {
        name: parse_sheet(name, sheets[name], policy) for name in CELL_PARSERS
    }
    return BenefitInputs(**parsed_sheets, scope=tuple(scope))


def load_benefit_inputs(
    spark: SparkSession, data_dir: str, policy: BenefitPolicy = DEFAULT_POLICY
) -> BenefitInputs:
    """Load the inputs for the voucher rules from one table per sheet."""
    return build_benefit_inputs(read_raw_sheets(spark, data_dir), policy=policy)


def count_invalid_cells(
    sheets: RawSheets, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count missing or unparseable ID, date and numeric cells by table, column and raw value."""

    def validate_cells(name: str) -> DataFrame:
        checks = [
            f"'{column}', string({column}), {parser.sql(column)} IS NULL"
            for column, parser in CELL_PARSERS[name].items()
        ]
        stack_expr = f"stack({len(checks)}, {', '.join(checks)}) AS (column_name, raw_value, rejected)"
        return _filter_data_rows(name, sheets[name], policy).selectExpr(
            f"'{name}' AS table_name", stack_expr
        )

    return (
        union_all(map(validate_cells, sheets))
        .where("rejected")
        .groupBy("table_name", "column_name", "raw_value")
        .agg(
            *alias_columns(
                problem="if(raw_value IS NULL, 'missing', 'unreadable')",
                n_rows="count(*)",
            )
        )
    )
