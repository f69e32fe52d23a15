from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tallyhouse.functions.days import Period
from tallyhouse.operators.columns import MissingColumnsError
from tallyhouse.operators.vouchers import DEFAULT_POLICY, BenefitPolicy, monthly_benefit
from tallyhouse.plans import vouchers
from tallyhouse.schemas import REPORT_HEADINGS
from tallyhouse.sinks import reports
from tallyhouse.sinks.tables import Table
from tallyhouse.sinks.workbooks import WorkbookFolder
from tallyhouse.sources.payroll import CELL_PARSERS, load_benefit_inputs
from tallyhouse.sources.xlsx import iter_sheet_rows
from tests.builders import NOON, drop_column, write_tables
from tests.comparing import assert_rows

CALENDAR = [
    (1, "B RJ", "9"),
    (2, "A SP", "22"),
    (3, "B RJ", "21"),
    (4, "C RS", "21"),
    (5, "D", "20"),
]
RATES = [
    (1, "São Paulo", "40"),
    (2, "Rio de Janeiro", "35.50"),
    (3, "Rio Grande do Sul", "33.33"),
    (5, "São Paulo", "99"),
]

# Inputs: union, vacations, hire date, termination date, notice. Expected: days, total, employer amount.
CASES = {
    "plain": ("A SP", [], None, None, None, 22, "880.00", "704.00"),
    "two vacations": ("C RS", [5, 5], None, None, None, 11, "366.63", "293.30"),
    "away all month": ("B RJ", [30], None, None, None, 0, "0", "0"),
    "fraction truncates": ("A SP", [2.5], None, None, None, 19, "760.00", "608.00"),
    "unknown union": ("Z RJ", [], None, None, None, 0, "0", "0"),
    "unknown state": ("D", [], None, None, None, 20, "0", "0"),
    "hired before": ("A SP", [], "04-10", None, None, 22, "880.00", "704.00"),
    "hired within": ("A SP", [], "04-22", None, None, 17, "680.00", "544.00"),
    "hired on a Saturday": ("A SP", [], "04-26", None, None, 13, "520.00", "416.00"),
    "hired on the last day": ("A SP", [], "05-15", None, None, 0, "0", "0"),
    "hired after": ("A SP", [], "05-20", None, None, 22, "880.00", "704.00"),
    "half to even": ("B RJ", [], "04-30", None, None, 10, "355.00", "284.00"),
    "division comes first": ("A SP", [11], "04-24", None, None, 7, "280.00", "224.00"),
    "lower-case notice": ("A SP", [], None, "05-02", "ok", 0, "0", "0"),
    "padded notice": ("A SP", [], None, "05-02", "OK ", 13, "520.00", "416.00"),
    "no notice": ("A SP", [], None, "05-02", None, 13, "520.00", "416.00"),
    "notice for the last day": ("A SP", [], None, "05-15", "OK", 0, "0", "0"),
    "notice for later": ("A SP", [], None, "05-20", "OK", 22, "880.00", "704.00"),
    "cap after rounding up": (
        "A SP",
        [2.5],
        None,
        "05-20",
        None,
        19,
        "760.00",
        "608.00",
    ),
    "left before": ("A SP", [], None, "04-10", None, 0, "0", "0"),
    "factors multiply": ("A SP", [], "04-22", "05-02", None, 10, "400.00", "320.00"),
}


def write_payroll_tables(folder, **sheets):
    return write_tables(folder, union_calendar=CALENDAR, state_rates=RATES, **sheets)


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    sheets = {"employees": [], "vacations": [], "admissions": [], "terminations": []}
    for index, (
        name,
        (union, vacation_days, hire_date, termination_date, notice, *_),
    ) in enumerate(CASES.items()):
        employee_id = str(index)
        sheets["employees"].append((employee_id, "1", name, union))
        sheets["vacations"] += [
            (employee_id, str(days), NOON) for days in vacation_days
        ]
        sheets["admissions"] += (
            [(employee_id, f"2025-{hire_date}", NOON)] if hire_date else []
        )
        sheets["terminations"] += (
            [(employee_id, f"2025-{termination_date}", notice, NOON)]
            if termination_date
            else []
        )
    return write_payroll_tables(tmp_path_factory.mktemp("cases"), **sheets)


@pytest.fixture(scope="module")
def case_report(spark, cases_dir):
    return monthly_benefit(load_benefit_inputs(spark, cases_dir)).collect()


@pytest.mark.parametrize("name", CASES)
def test_monthly_benefit_matches_expected_days_and_amounts(case_report, name):
    (row,) = [row for row in case_report if row.job_title == name]
    days, total_amount, employer_amount = CASES[name][-3:]
    assert (row.final_days, row.total_amount) == (days, Decimal(total_amount))
    assert (
        row.employer_amount
        == Decimal(employer_amount)
        == row.total_amount - row.employee_amount
    )


def test_loads_sheets_from_csv_files(spark, cases_dir, case_report, tmp_path):
    for name in CELL_PARSERS:
        table = pq.read_table(f"{cases_dir}/{name}.parquet")
        padded_table = table.rename_columns(
            [
                f" {column}" if "date" in column else column
                for column in table.column_names
            ]
        )
        pyarrow.csv.write_csv(padded_table, tmp_path / f"{name}.csv")
    assert_rows(monthly_benefit(load_benefit_inputs(spark, tmp_path)), case_report)


def test_explanations_match_benefit_calculation(spark, tmp_path):
    data_dir = write_payroll_tables(
        tmp_path,
        employees=[
            (str(n), "1", "Diretora" if n == 2 else None, "A SP") for n in range(1, 5)
        ],
        vacations=[("1", "2.5", NOON)],
        admissions=[("1", "2025-04-22", NOON)],
        terminations=[
            ("3", "a confirmar", None, NOON),
            ("4", "2025-05-02", "ok", NOON),
        ],
        exclusion_lists=[("2", "abroad", NOON)],
    )
    explanations_df = vouchers.voucher_chat_explanations(spark, data_dir)
    rows_by_id = {row.employee_id: row for row in explanations_df.collect()}
    expected_phrases = {
        1: [
            "R$ 600,00 por 15",
            "2,5 dia(s) de férias",
            "22/04/2025",
            "R$ 40,00",
            "R$ 120,00",
        ],
        2: ["não recebe", "exterior", "cargo"],
        3: ["retido", '"a confirmar"'],
        4: ["R$ 0,00 por 0 dia(s)", "02/05/2025 já foi comunicado"],
    }
    for employee_id, phrases in expected_phrases.items():
        assert all(
            phrase in rows_by_id[employee_id].explanation for phrase in phrases
        ), rows_by_id[employee_id]
    assert [rows_by_id[employee_id].final_days for employee_id in expected_phrases] == [
        15,
        None,
        None,
        0,
    ]


def test_report_is_partitioned_by_period_and_company(spark, tmp_path, out):
    employees = [
        ("1", "10", None, "A SP"),
        ("2", "20", None, "A SP"),
        ("3", "20", None, "A SP"),
    ]
    data_dir = write_payroll_tables(
        tmp_path / "a", employees=employees, terminations=[("3", "31/04", None, NOON)]
    )
    june_policy = BenefitPolicy(
        vouchers.NEXT_PERIODS[0], Decimal("0.9"), Decimal("0.1")
    )
    june_report_df = vouchers.voucher_monthly_report(
        spark, data_dir, str(out), june_policy
    )
    vouchers.voucher_monthly_report(spark, data_dir, str(out))

    folder = vouchers.period_folder(out, DEFAULT_POLICY)
    files = list(
        Path(str(Table(folder / "report").current_folder())).glob("*/*.parquet")
    )
    assert {file.parent.name for file in files} == {
        "company_folder=10",
        "company_folder=20",
    }
    assert pq.read_schema(files[0]).names == list(REPORT_HEADINGS)
    withheld_df = Table(folder / "withheld").read()
    assert_rows(
        withheld_df.select("employee_id", "unreadable_termination_date"), [(3, "31/04")]
    )

    vouchers.voucher_monthly_report(
        spark, write_payroll_tables(tmp_path / "b", employees=employees[:1]), str(out)
    )
    assert_rows(Table(folder / "report").read().select("employee_id"), [(1,)])
    assert Table(folder / "withheld").read().isEmpty()
    assert_rows(
        june_report_df.select("employee_id", "employer_amount"), [(1, 792), (2, 792)]
    )


def test_policy_with_additional_state_reads_additional_rate_row(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        employees=[("1", "1", "Gerente", "A MG"), ("2", "1", "Diretor", "A MG")],
        union_calendar=[(2, "A MG", "20")],
        state_rates=[(5, "Minas Gerais", "30"), (6, "Minas Gerais", "99")],
    )
    states = (*DEFAULT_POLICY.states, ("MG", "Minas Gerais"))
    policy = BenefitPolicy(excluded_title="gerente", states=states, rate_rows=(1, 5))
    report_df = vouchers.voucher_monthly_report(spark, data_dir, policy=policy)
    assert_rows(
        report_df.select("employee_id", "state", "total_amount"),
        [(2, "Minas Gerais", 600)],
    )


def test_report_raises_error_listing_missing_columns(spark, tmp_path):
    drop_column(write_payroll_tables(tmp_path), "employees", "union_name", "company")
    with pytest.raises(MissingColumnsError, match="company, union_name"):
        vouchers.voucher_monthly_report(spark, str(tmp_path))


def test_missing_termination_date_column_does_not_reduce_days(spark, tmp_path):
    write_payroll_tables(
        tmp_path,
        employees=[("1", "1", "", "A SP")],
        terminations=[("1", "x", "OK", NOON)],
    )
    drop_column(tmp_path, "terminations", "termination_date")
    assert (
        monthly_benefit(load_benefit_inputs(spark, tmp_path)).first().final_days == 22
    )


@pytest.mark.parametrize(
    "terms",
    [
        {"employer_share": Decimal("0.7")},
        {"employer_share": 0.8},
        {"period": Period(date(2025, 5, 1), date(2025, 4, 1))},
    ],
)
def test_invalid_policies_are_rejected(terms):
    with pytest.raises((TypeError, ValueError)):
        BenefitPolicy(**terms)


def test_large_company_is_split_into_full_sorted_workbooks(
    spark, tmp_path, out, many_blocks
):
    ids = [*map(str, range(30, 10, -1)), *[None] * 12, *["15"] * 3]
    employees = [
        *[(employee_id, None, "x", "A SP") for employee_id in ids],
        ("1", "77", "x", "A SP"),
    ]
    data_dir = write_payroll_tables(tmp_path / "in", employees=employees)
    totals_df = vouchers.voucher_company_export(
        spark, data_dir, str(out), rows_per_workbook=10
    )
    assert_rows(
        totals_df.select(totals_df.columns[:4]),
        [(None, 4, 35, 35 * 22), ("77", 1, 1, 22)],
    )

    workbooks = WorkbookFolder(
        vouchers.period_folder(out, DEFAULT_POLICY) / "workbooks"
    )
    stem = f"{workbooks.files_folder()}/VR_MENSAL_CALCULADO_not-given"
    files = [Path(f"{stem}{suffix}.xlsx") for suffix in ("", ".2", ".3", ".4")]
    sheets = [[cells for _, cells in iter_sheet_rows(file)] for file in files]
    assert all(sheet[0] == list(REPORT_HEADINGS.values()) for sheet in sheets)
    assert [len(sheet) - 1 for sheet in sheets] == [10, 10, 10, 5]
    written_ids = [cells[0] for sheet in sheets for cells in sheet[1:]]
    assert written_ids == sorted(ids, key=lambda employee_id: int(employee_id or 0))


def test_control_totals_decode_only_aggregated_columns(
    spark, tmp_path, out, monkeypatch
):
    employees = [
        ("1", "77", "x", "A SP"),
        ("1", "77", "x", "A SP"),
        (None, None, None, None),
    ]
    original_promote_header = reports.promote_header
    grid_dfs = []

    def spy_promote_header(grid, headings):
        grid_dfs.append(grid)
        return original_promote_header(grid, headings)

    monkeypatch.setattr(reports, "promote_header", spy_promote_header)
    data_dir = write_payroll_tables(tmp_path / "in", employees=employees)
    totals_df = vouchers.voucher_company_export(spark, data_dir, str(out))
    assert_rows(
        totals_df.select(totals_df.columns[:4]), [("77", 1, 2, 44), (None, 1, 1, 0)]
    )
    (grid_df,) = grid_dfs
    widths_df = grid_df.where("row_no > 0").selectExpr("size(cells)", "size(header)")
    assert_rows(widths_df, [(4, 4)] * 3)


def test_single_state_policy_resolves_rate(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        employees=[("1", "7", "", "B RJ")],
        union_calendar=CALENDAR,
        state_rates=RATES,
    )
    policy = BenefitPolicy(states=(("RJ", "Rio de Janeiro"),))
    report_df = monthly_benefit(load_benefit_inputs(spark, data_dir, policy), policy)
    assert report_df.first().total_amount == Decimal("745.50")
