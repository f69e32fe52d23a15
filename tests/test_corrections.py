"""Test how invoice corrections propagate to the store, the merged headers and the receiver."""

import json
from pathlib import Path

import pytest

from tallyhouse.operators.invoices import InvoiceTables
from tallyhouse.operators.month_changes import compare_months
from tallyhouse.plans import invoices
from tallyhouse.sinks.invoice_store import InvoiceStore
from tallyhouse.sinks.tables import Table
from tests.builders import NOON, write_tables
from tests.comparing import assert_rows, count_scanned_rows


def header(seq, key, issued_at, amount="10"):
    return seq, key, issued_at, "Alfa", "F1", "F2", amount, "202505"


def build_request_row(event_id, key, issued_at, amount=10, line_amounts=()):
    header_fields = {
        "data_emissao": issued_at,
        "razao_social_emitente": "Alfa",
        "cnpj_emitente": "F1",
        "cnpj_destinatario": "F2",
        "valor_nota_fiscal": amount,
    }
    lines = [
        {"descricao": "x", "quantidade": 1, "valor_total": value}
        for value in line_amounts
    ]
    body = json.dumps({"chave_acesso": key, "cabecalho": header_fields, "itens": lines})
    return event_id, NOON, None, None, None, body


def test_refresh_writes_only_changed_month_partitions(spark, tmp_path, out):
    def refresh(issue_dates, amounts):
        headers = [
            header(ord(key), key, issued_at) for key, issued_at in issue_dates.items()
        ]
        items = [(ord(key), key, "x", "1", amount) for key, amount in amounts.items()]
        data_dir = write_tables(
            tmp_path / "in", invoice_headers=headers, invoice_items=items
        )
        months_df = invoices.invoice_store_refresh(spark, data_dir, str(out))
        return months_df.select("issue_month", "action", "n_invoices", "line_total")

    def list_store_files():
        return set(Path(f"{out}/invoice_store").rglob("*.parquet"))

    issue_dates = {"a": "2025-01-05", "b": "2025-02-05", "c": "2025-03-05", "d": "?"}
    amounts = {"a": "1", "b": "2", "c": "3", "z": "9"}
    assert {month.action for month in refresh(issue_dates, amounts).collect()} == {
        "added"
    }

    files_before = list_store_files()
    corrected = (issue_dates | {"c": "2025-04-05"}, amounts | {"b": "20", "z": "90"})
    assert_rows(
        refresh(*corrected),
        [
            ("2025-01", "unchanged", 1, 1),
            ("2025-02", "rewritten", 1, 20),
            ("2025-03", "removed", 0, 0),
            ("2025-04", "added", 1, 3),
            (None, "unchanged", 1, 0),
        ],
    )
    files_after = list_store_files()
    assert {file.parent.name[-7:] for file in files_after - files_before} == {
        "2025-02",
        "2025-04",
    }
    assert count_scanned_rows(InvoiceStore(out).headers()) == 4
    assert_rows(Table(out / "orphans").read().select("line_amount"), [("90",)])

    assert {month.action for month in refresh(*corrected).collect()} == {"unchanged"}
    assert list_store_files() == files_after


@pytest.mark.parametrize(
    ("arriving", "action"),
    [
        ([("y", "z"), ("x", None)], "unchanged"),
        ([(None, "x"), ("y", "z")], "rewritten"),
        ([("x", None), *[("y", "z")] * 3], "rewritten"),
    ],
    ids=["another order", "a value in the next column", "two more copies"],
)
def test_months_are_compared_as_multisets_of_rows(spark, arriving, action):
    def build_tables(item_rows):
        invoice_df = spark.sql("SELECT 'k' AS access_key, '2025-01' AS issue_month")
        items_df = spark.createDataFrame(item_rows, "cfop string, ncm string")
        return InvoiceTables(invoice_df, items_df.selectExpr("*", "'k' AS access_key"))

    stored = build_tables([("x", None), ("y", "z")])
    assert_rows(compare_months(stored, build_tables(arriving)), [("2025-01", action)])


def test_merge_preview_reports_pending_changes(spark, tmp_path, out):
    headers = [header(n, key, "2025-01-05") for n, key in enumerate("abc")]
    requests = [
        build_request_row(5, "a", "2025-01-05"),
        build_request_row(6, "b", "2025-02-01", None),
        build_request_row(7, "n", None, 3),
    ]
    data_dir = write_tables(
        tmp_path / "a", invoice_headers=headers, webhook_requests=requests * 2
    )
    assert_rows(
        invoices.invoice_merge_preview(spark, data_dir),
        [
            ("a", 5, "same", "", "2025-01", "2025-01", 0),
            ("b", 6, "changed", "issued_at,invoice_amount", "2025-01", "2025-02", -10),
            ("n", 7, "new", "", None, None, 3),
        ],
    )

    invoices.invoice_header_merge(spark, data_dir, str(out))
    late_data_dir = write_tables(
        tmp_path / "b",
        webhook_requests=[requests[1], build_request_row(1, "n", None, 4)],
    )
    preview_df = invoices.invoice_merge_preview(spark, late_data_dir, against=str(out))
    actual_df = preview_df.select("access_key", "effect", "amount_change")
    assert_rows(actual_df, [("b", "same", 0), ("n", "outdated", 0)])


def test_corrections_replace_failed_payloads_and_flag_delivered_ones(
    spark, tmp_path, out
):
    def reject_negative_amounts(access_key, body):
        return (
            422 if json.loads(body)["cabecalho"]["valor_nota_fiscal"] < 0 else 200
        ), ""

    issued_at = "2025-01-05"
    loaded_amounts = {"mended": "-1", "still wrong": "-1", "late": "1", "repeated": "1"}
    posted_amounts = {
        "mended": 1,
        "still wrong": -1,
        "late": 2,
        "repeated": "1.00",
        "new": 1,
    }
    data_dir = write_tables(
        tmp_path / "in",
        invoice_headers=[
            header(n, key, issued_at, loaded_amounts[key])
            for n, key in enumerate(loaded_amounts)
        ],
        invoice_items=[(n, key, "x", "1", "7") for n, key in enumerate(loaded_amounts)],
        webhook_requests=[
            build_request_row(n, key, issued_at, posted_amounts[key], [7])
            for n, key in enumerate(posted_amounts)
        ],
    )
    for _ in range(2):
        result_df = invoices.invoice_correction_delivery(
            spark, data_dir, str(out), reject_negative_amounts, portions=1
        )
        assert_rows(
            result_df,
            [
                ("mended", 2, 200, "sent", True),
                ("still wrong", 1, 422, "error", True),
                ("late", 1, 200, "sent", False),
                ("repeated", 1, 200, "sent", True),
                ("new", 1, 200, "sent", True),
            ],
        )
        assert Table(out / "receipts").read().count() == len(loaded_amounts) + 2
