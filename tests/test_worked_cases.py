"""Test jobs on small synthetic datasets against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.cli import discover_jobs
from tests.builders import NOON, write_tables
from tests.comparing import assert_rows

CLOSING_DATE = datetime(2025, 5, 16)
# With these lookup tables, a full month for union "A SP" is 22 working days at 10.00 per day.
PAYROLL_LOOKUPS = {
    "union_calendar": [(2, "A SP", "22")],
    "state_rates": [(1, "São Paulo", "10")],
}


def staff(*employee_ids, company="7"):
    return [(employee_id, company, "ANALISTA", "A SP") for employee_id in employee_ids]


def header(
    seq,
    access_key,
    issue_date="2025-04-01",
    name=None,
    issuer="F",
    recipient="G",
    amount="10",
):
    return seq, access_key, issue_date, name, issuer, recipient, amount, "202504"


def item(
    seq,
    access_key,
    amount,
    quantity="1",
    description="x",
    cfop="5102",
    ncm="1",
    category=None,
    icms=None,
):
    return seq, access_key, description, quantity, amount, cfop, ncm, category, icms


CASES = {
    "icms_balance": (
        {
            "invoice_headers": [
                header(1, "a", "2025-01-31"),
                header(2, "b", "2025-02-01", issuer="G", recipient=None),
                header(3, "c", "2025-04-01", issuer="G", recipient=None),
                header(4, "d", None),
            ],
            "invoice_items": [
                item(1, "a", "1", icms="30"),
                item(2, "b", "1", icms="10"),
                item(3, "c", "1", icms="50"),
                item(4, "c", "1", cfop="1202", icms="5"),
                item(5, "d", "1", icms="99"),
            ],
        },
        # G's January credit of 30 carries forward to offset February's 10 and 20 of April's net 45.
        [
            ("F", "2025-01", 30, 0, 30, 0),
            ("G", "2025-01", 0, 30, 0, 30),
            ("G", "2025-02", 10, 0, 0, 20),
            ("G", "2025-04", 50, 5, 25, 0),
        ],
    ),
    "price_volume_bridge": (
        {
            "invoice_headers": [
                header(1, "a", "2025-03-31"),
                header(2, "b", "2025-04-01"),
            ],
            "invoice_items": [
                item(1, "a", "20", "10", "pen"),
                item(2, "b", "45", "15", " Pen"),
                item(3, "a", "7", "1", "old"),
                item(4, "b", "4", "1", "new"),
                item(5, "b", "99", "0", "pen"),
            ],
        },
        # Volume effect: 5 extra pens at the prior price of 2.00. Price effect: 15 pens at +1.00.
        [(None, 27, 10, 15, 4, -7, 49)],
    ),
    "hr_conflicting_records": (
        {
            "employees": staff("1", "2")
            + staff("01", company="8")
            + staff("2", company=None),
            "admissions": [
                ("2", "2025-05-02"),
                ("3", "2025-05-02"),
                (None, "2025-05-02"),
            ],
            "terminations": [
                ("2", "2025-05-02"),
                ("3", "2025-05-01"),
                (None, "2025-05-01"),
            ],
            "vacations": [("2", "30"), ("3", "30"), ("3", "0.5")],
        },
        [(1, "several_companies"), (3, "left_before_hired,impossible_vacation")],
    ),
    "fiscal_summary_cube": (
        {
            "invoice_items": [
                item(1, "a", "1"),
                item(2, "a", "?", cfop="5.102"),
                item(3, None, "2"),
            ]
        },
        [
            (level, None, None if level & 2 else "5102", None, 3, 3, 1)
            for level in range(8)
        ],
    ),
    "hr_cell_rejects": (
        {
            "employees": staff("1.0", "1.5", "1.5", None),
            "admissions": [("1", "2025-04-31"), ("1", " 2025-04-30T08")],
            "union_calendar": [(1, "A", "dias"), (2, "A", "7,5")],
            "state_rates": [(4, "X", ""), (5, "X", "nota")],
        },
        [
            ("employees", "employee_id", "1.5", "unreadable", 2),
            ("employees", "employee_id", None, "missing", 1),
            ("admissions", "admission_date", "2025-04-31", "unreadable", 1),
            ("union_calendar", "working_days", "7,5", "unreadable", 1),
            ("state_rates", "daily_rate", "", "unreadable", 1),
        ],
    ),
    "hr_unmatched_records": (
        {
            "employees": staff("001", None),
            "vacations": [
                ("1.0", "1", NOON),
                ("2", "1", CLOSING_DATE),
                ("02", None, NOON),
            ],
            "exclusion_lists": [(None, "intern", NOON), ("S/N", "abroad", NOON)],
        },
        [
            ("vacations", 2, 2, NOON, CLOSING_DATE),
            ("exclusion_lists", None, 2, NOON, NOON),
        ],
    ),
    "icms_rate_deviations": (
        {
            "invoice_items": [
                *[
                    item(seq, "a", "10", icms=str(tax))
                    for seq, tax in enumerate([1.2, 1.15, 1.8, 1.8, 0])
                ],
                item(5, "a", "9.99", icms="5"),
                item(6, "a", "10", icms="-1"),
                *[item(seq, "a", "10", ncm="2", icms=str(seq)) for seq in range(7, 11)],
            ]
        },
        # 11.5% rounds to 12%, which ties with 18% for the mode; the lower rate breaks the tie.
        [
            (2, "1", "5102", 10, Decimal("1.8"), 18, 12, 5),
            (3, "1", "5102", 10, Decimal("1.8"), 18, 12, 5),
            (4, "1", "5102", 10, 0, 0, 12, 5),
        ],
    ),
    "invoice_header_conflicts": (
        {
            "invoice_headers": [
                header(1, "a", "2025-04-01 08:00", amount="12.5"),
                header(2, "a", amount="12.50"),
                header(3, "b"),
                header(4, "b", name="Alfa", amount="11"),
                header(5, "c"),
                header(6, None),
                header(7, None),
            ]
        },
        [("a", 2, 1, 2, ""), ("b", 2, 2, 4, "issuer_name,invoice_amount")],
    ),
    "invoice_item_merge": (
        {
            "invoice_items": [
                item(seq, access_key, str(seq))
                for seq, access_key in enumerate([*"abcc", None])
            ],
            "webhook_requests": [
                (event_id, NOON, None, None, None, body)
                for event_id, body in (
                    (2, '{"chave_acesso": "a", "itens": [{"valor_total": 9}]}'),
                    (1, '{"chave_acesso": "a", "itens": [{}, {}]}'),
                    (3, '{"chave_acesso": "b"}'),
                )
            ],
        },
        [
            ("a", 1, None, None, 9, "posted"),
            ("c", 1, "x", 1, 2, "stored"),
            ("c", 2, "x", 1, 3, "stored"),
        ],
    ),
    "invoice_reconciliation": (
        {
            "invoice_headers": [
                header(seq, access_key) for seq, access_key in enumerate("abcd")
            ],
            "invoice_items": [
                item(seq, access_key, amount)
                for seq, (access_key, amount) in enumerate(
                    zip("abcce", ["10", "9.99", "10", "?", "1"])
                )
            ],
        },
        [
            ("a", 10, 1, 10, 0, "matched"),
            ("b", 10, 1, Decimal("9.99"), Decimal("0.01"), "differs"),
            ("c", 10, 2, 10, 0, "incomplete"),
            ("d", 10, 0, 0, 10, "no_items"),
            ("e", None, 1, 1, None, "no_header"),
        ],
    ),
    "issuer_rolling_sales": (
        {
            "invoice_headers": [
                header(day, str(day), f"2025-03-{day:02}") for day in (1, 30, 31)
            ],
            "invoice_items": [item(day, str(day), str(day)) for day in (1, 30, 31)]
            + [item(2, "1", None), item(3, "1", "99", cfop="6906")],
        },
        # 1 March is inside the rolling window on the 30th (29 days back), but not the 31st (30).
        [
            ("F", date(2025, 3, 1), 1, 1, 2),
            ("F", date(2025, 3, 30), 30, 31, 3),
            ("F", date(2025, 3, 31), 31, 61, 2),
        ],
    ),
    "recipient_supplier_concentration": (
        {
            "invoice_headers": [
                header(seq, str(seq), issuer=issuer, amount=amount)
                for seq, (issuer, amount) in enumerate(zip([*"BAGC", None], "44209"))
            ]
        },
        [("G", 10, 3, "A", 0.4, 0.36)],
    ),
    "total_by_company": (
        {
            "invoice_headers": [
                header(1, "a", name="Old"),
                header(2, "b", name="New"),
                header(3, "c"),
                header(4, "no lines", name="Newest"),
                header(5, "d", name="Nobody", issuer=None),
            ],
            "invoice_items": [
                item(seq, access_key, str(2**seq))
                for seq, access_key in enumerate("abcde")
            ],
        },
        [("F", "New", 7, 3), (None, None, 24, 2)],
    ),
    "union_resolution": (
        {
            "employees": [
                ("1", "7", "", name) for name in ("a\xa0sp-rj", "B paraná", None, None)
            ],
            "union_calendar": [
                (2, "A SP-RJ", "20.5"),
                (3, "B PARANÁ", "1"),
                (4, "b paraná", "2"),
            ],
            "state_rates": [(4, "Rio de Janeiro", "35"), (5, "Paraná", "1")],
        },
        [
            ("a\xa0sp-rj", 1, "A SP-RJ", "Rio de Janeiro", 1, 20.5, 1, 35),
            ("B paraná", 1, "B PARANÁ", "Paraná", 2, None, 0, None),
            (None, 2, None, None, 0, None, 0, None),
        ],
    ),
    "unit_price_outliers": (
        {
            "invoice_items": [
                item(seq, "a", str(price))
                for seq, price in enumerate([1, 2, 10, 20, 149, 151])
            ]
            + [item(6, "a", "999", "0")]
            + [item(seq, "a", str(100 ** (seq - 7)), ncm="2") for seq in range(7, 11)]
        },
        [(0, "a", "1", 1.0, 15.0, "low"), (5, "a", "1", 151.0, 15.0, "high")],
    ),
    "voucher_budget_periods": (
        {
            **PAYROLL_LOOKUPS,
            "employees": staff("1", "2", company=None),
            "vacations": [("1", "10")],
            "terminations": [("2", "2025-07-15", "ok")],
        },
        # The termination notice takes effect in the period that ends on the termination date.
        [
            (date(2025, 5, 15), None, 2, 2, 44, 440, 352),
            (date(2025, 6, 15), None, 2, 1, 22, 220, 176),
            (date(2025, 7, 15), None, 2, 1, 22, 220, 176),
        ],
    ),
    "voucher_cost_bridge": (
        {
            **PAYROLL_LOOKUPS,
            "employees": staff("1"),
            "vacations": [("1", "1")],
            "admissions": [("1", "2025-04-30")],
            "terminations": [("1", "2025-05-02", "OK ")],
        },
        # 21 days are halved to 10.5 and rounded to 10, then prorated by 13/22 and rounded to 6.
        [("7", 220, 10, 110, 40, 60)],
    ),
    "voucher_csv_export": (
        {
            **PAYROLL_LOOKUPS,
            "employees": staff("1", "1", company='a,"b"\n')
            + staff("2", company="")
            + staff("3", company=None),
        },
        [
            ('a,"b"\n', 2, 44, 440, 352, 88),
            ("", 1, 22, 220, 176, 44),
            (None, 1, 22, 220, 176, 44),
        ],
    ),
    "voucher_double_payments": (
        {
            **PAYROLL_LOOKUPS,
            "employees": staff("1", "2", "3", None, None) + staff("1.0", company=None),
            "admissions": [
                ("2", "2025-04-15"),
                ("2", "2025-05-14"),
                ("3", "2025-04-15"),
                ("3", "2025-05-15"),
            ],
        },
        [(1, 2, 1, 440, 220, 220), (2, 2, 1, 230, 220, 10)],
    ),
    "voucher_eligibility": (
        {
            "employees": [
                ("01", "7"),
                (None, "7", "x"),
                ("2", "7", "Assistente de diretoria"),
            ],
            "exclusion_lists": [
                ("1", "on_leave"),
                *[("1.0", "abroad")] * 2,
                (None, "intern"),
            ],
        },
        [
            (1, "7", None, "abroad,on_leave", False, False),
            (None, "7", "x", "", False, True),
            (2, "7", "Assistente de diretoria", "", True, False),
        ],
    ),
    "voucher_late_adjustments": (
        {
            **PAYROLL_LOOKUPS,
            "employees": staff("1", "2", "3"),
            "vacations": [
                ("1", "2", datetime(2025, 5, 15, 23, 59, 59)),
                ("2", "2", CLOSING_DATE),
            ],
            "exclusion_lists": [("3", "abroad", CLOSING_DATE)],
        },
        [("7", 2, 220, 200, -20, -4), ("7", 3, 220, 0, -220, -44)],
    ),
    "workbook_inventory": (
        {
            "landing_files": [
                (path, NOON, b"")
                for path in (
                    "a.XLS",
                    "d/~$b.xlsx",
                    "d/c.xlsx",
                    "d/e/f.xlsx",
                    "d/g.xlsm",
                )
            ]
        },
        [
            ("a.XLS", "", "a.XLS", 0, NOON, 1),
            ("d/~$b.xlsx", "d", "~$b.xlsx", 0, NOON, 2),
            ("d/c.xlsx", "d", "c.xlsx", 0, NOON, 2),
            ("d/e/f.xlsx", "d/e", "f.xlsx", 0, NOON, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def comparisons(spark, tmp_path_factory, for_each_job):
    base_dir = tmp_path_factory.mktemp("worked")

    def assert_job_output(name):
        tables, expected = CASES[name]
        assert_rows(
            discover_jobs()[name](spark, write_tables(base_dir / name, **tables)),
            expected,
        )

    return for_each_job(assert_job_output)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(comparisons, name):
    comparisons[name].result()
