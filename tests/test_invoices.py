import json
import re
from codecs import BOM_UTF8
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.functions.days import Period
from tallyhouse.operators.columns import MissingColumnsError, derive_columns
from tallyhouse.operators.invoices import InvoiceTables
from tallyhouse.operators.upserts import upsert_table
from tallyhouse.plans import invoices, totals
from tallyhouse.plans.invoices_sql import INVOICE_HEADER_MERGE
from tallyhouse.plans.totals_sql import SALES_TOTAL
from tallyhouse.sinks.invoice_store import InvoiceStore, MergedHeaders
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.requests import parse_requests
from tests.builders import (
    HEADER_CSV_COLUMNS,
    ITEM_CSV_COLUMNS,
    NOON,
    build_csv_bytes,
    drop_column,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    count_scanned_rows,
)
from tests.odd_rows import document

HEADERS = [
    (1, "a", "2025-03-31", "Alfa", "F1", "F2", "10", "202503"),
    (2, "b", "2025-04-01", "Alfa", "F1", "F2", "20", "202504"),
    (3, None, "2025-04-01", "Alfa", "F1", "F2", "1,5", "202504"),
]
ITEMS = [
    (1, "a", "x", "1", "10", "5102", "1", "Livros"),
    (2, "b", "y", "1", "20", "6.906", "2", "Livros", "5"),
    (3, "c", "z", "1", "30", "6906", "2"),
    (4, None, "z", "1", "40"),
]


def requests(*bodies, first_id=1):
    return [
        (event_id, NOON + timedelta(seconds=event_id), None, None, None, body)
        for event_id, body in enumerate(bodies, first_id)
    ]


def test_request_parsing_is_strict_and_preserves_decimal_precision(spark):
    # These request bodies are synthetic, and most are intentionally invalid.
    malformed = [
        None,
        "",
        "[]",
        "7",
        "{'chave_acesso': 'k'}",
        '{"chave_acesso": "k"',
        "{} {}",
    ]
    malformed += [
        '{"chave_acesso": "k", "x": NaN}',
        '{"chave_acesso": "k"}, "seal": 1}',
    ]
    malformed += ['{"chave_acesso": "k", "itens": [{"valor_total": 01e2}]}']
    missing_key = [
        "{}",
        '{"chave_acesso": 1}',
        '{"chave_acesso": ["k"]}',
        '{"CHAVE_ACESSO": "k"}',
    ]
    valid = {
        ' {"chave_acesso": "k", "cabecalho": [1], "itens": {"valor_total": 1}}\n': [],
        '{"chave_acesso": "j", "chave_acesso": "k"}': [],
        '{"chave_acesso": "k", "x": 1, "x": 2, "cabecalho": []}': [],
        '{"chave_acesso": "k", "itens": [{"valor_total": 1234567890123456.78e0}]}': [
            Decimal("1234567890123456.78")
        ],
        '{"itens": [3, {"valor_total": " 1.005"}], "chave_acesso": "k"}': [
            None,
            Decimal("1.01"),
        ],
        '{"chave_acesso": "k", "itens": [{"valor_total": 1234567890123456.785}]}': [
            Decimal("1234567890123456.79")
        ],
        document("k", items=[1e20, 1e-7, True, "7,5", [1]]): [
            None,
            0,
            None,
            None,
            None,
        ],
    }
    expected = [
        *[(body, "malformed", None, None) for body in malformed],
        *[(body, "no_key", None, None) for body in missing_key],
        *[(body, "ok", "k", amounts) for body, amounts in valid.items()],
    ]
    parsed_df = parse_requests(
        spark.createDataFrame([row[:1] for row in expected], "body string")
    )
    assert_rows(
        parsed_df.select("body", "status", "access_key", "items.line_amount"), expected
    )


def test_truncated_body_is_malformed(spark):
    full_body = document("k", amount=-1.5, issuer=None, items=[True, 2.5e30])
    truncated_df = spark.createDataFrame(
        [(full_body[:end],) for end in range(len(full_body))], "body string"
    )
    assert_rows(
        parse_requests(truncated_df).select("status").distinct(), [("malformed",)]
    )


def test_overwrites_only_selected_month_partition(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "a", invoice_headers=HEADERS, invoice_items=ITEMS
    )
    invoices.invoice_month_store(spark, data_dir, str(out))
    orphans_df = Table(out / "orphans").read().select("item_seq", "reason")
    assert_rows(orphans_df, [(3, "no_header"), (4, "no_key")])
    assert_rows(Table(out / "keyless_headers").read(), HEADERS[2:])

    updated_headers = [(*header[:6], "99", header[7]) for header in HEADERS]
    data_dir = write_tables(tmp_path / "b", invoice_headers=updated_headers)
    control_totals = invoices.invoice_month_store(
        spark, data_dir, str(out), months=["2025-04"]
    )
    assert_rows(control_totals, [("2025-03", 1, 10, 1, 10), ("2025-04", 1, 99, 0, 0)])
    assert totals.sales_total(spark, str(out), totals.MARCH_2025).first().total == 10


def build_monthly_tables(spark, rows, schema="issue_month string, n int"):
    df = derive_columns(
        spark.createDataFrame(rows, schema).coalesce(1), access_key="'k'"
    )
    return InvoiceTables(df, df, split_by_month=True)


def test_overwritten_and_emptied_partitions_are_read_in_one_scan(spark, out):
    store = InvoiceStore(out)
    store.replace(
        build_monthly_tables(
            spark, [("2025-01", 1), ("2025-02", 1), ("2025-03", 1), (None, 1)]
        )
    )
    store.replace(
        build_monthly_tables(spark, [("2025-02", 2), (None, 2)]), ["2025-02", None]
    )
    stored = store.replace(
        build_monthly_tables(spark, [("2025-02", 3)] * 2), ["2025-02", "2025-03"]
    )
    for df in (stored.invoices, stored.items):
        plan = get_physical_plan(df.where("issue_month = '2025-02'"))
        (scan,) = [line for line in plan.splitlines() if "PartitionFilters" in line]
        assert "= 2025-02" in scan
        expected = [("2025-01", 1), ("2025-02", 3), ("2025-02", 3), (None, 2)]
        assert_rows(df.select("issue_month", "n"), expected)


def test_scans_only_live_rows_after_repeated_partition_overwrites(spark, out):
    store = InvoiceStore(out)
    store.replace(build_monthly_tables(spark, [("2025-01", 0), ("2025-02", 0)] * 3))
    for n in range(1, 11):
        stored = store.replace(
            build_monthly_tables(spark, [("2025-02", n)] * 3), ["2025-02"]
        )
    assert count_scanned_rows(stored.invoices) == count_scanned_rows(stored.items) == 6

    superseded_dirs = [folder.qualified() for folder in store.superseded_folders()]
    files = [f"file:{file}" for file in Path(str(out)).rglob("*.parquet")]
    live_files = [file for file in files if not file.startswith(tuple(superseded_dirs))]
    assert len(superseded_dirs) == 2 + 9 and len(live_files) == 4
    input_files = stored.invoices.inputFiles() + stored.items.inputFiles()
    assert {Path(file).name for file in input_files} == {
        Path(file).name for file in live_files
    }


@pytest.mark.parametrize(
    ("row", "columns"), [([2.5], "n double"), ([2, "x"], "n int, s string")]
)
def test_partition_overwrite_requires_matching_schema(spark, out, row, columns):
    store = InvoiceStore(out)
    store.replace(build_monthly_tables(spark, [("2025-01", 1)]), ["2025-01"])
    mismatched_tables = build_monthly_tables(
        spark, [("2025-02", *row)], f"issue_month string, {columns}"
    )
    with pytest.raises(ValueError, match="Publish all months"):
        store.replace(mismatched_tables, ["2025-02"])
    assert_rows(store.replace(mismatched_tables).invoices, [("2025-02", *row, "k")])


def test_store_query_prunes_partitions_and_matches_raw_tables(spark, sample_dir, out):
    invoices.invoice_month_store(spark, sample_dir, str(out))
    result_df = totals.sales_total(spark, str(out))
    partition_filters = [
        line
        for line in get_physical_plan(result_df).splitlines()
        if "PartitionFilters" in line
    ]
    assert len(partition_filters) == 2 and all(
        ">= 2025-04" in line for line in partition_filters
    )
    assert_matches_sql(result_df, sample_dir, SALES_TOTAL)


def test_failure_between_header_and_item_writes_preserves_previous_version(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path / "a", invoice_headers=HEADERS, invoice_items=ITEMS
    )
    invoices.invoice_month_store(spark, data_dir, str(out))
    stored = InvoiceStore(out).read()
    updated_headers_df = derive_columns(
        stored.invoices, issue_date="DATE '2025-04-02'", issue_month="'2025-04'"
    )
    failing_items_df = derive_columns(
        stored.items, issue_month="'2025-04'", ncm="string(raise_error('power cut'))"
    )
    with pytest.raises(Exception, match="power cut"):
        InvoiceStore(out).replace(
            InvoiceTables(updated_headers_df, failing_items_df, split_by_month=True)
        )
    assert totals.sales_total(spark, str(out), totals.MARCH_2025).first().total == 10


def test_csv_load_preserves_row_order_across_files_and_splits(
    spark, tmp_path, out, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    key = "0" * 44
    for month in (1, 2):
        headers = [
            [key, "2025-01-05", "007", f"{month}{n:02}"] for n in range(20 * month)
        ]
        items = [[key, f'"{month}",\n{n:02}', "1", "5.102"] for n in range(20 * month)]
        stem = tmp_path / f"20250{month}_NFs"
        Path(f"{stem}_Cabecalho.csv").write_bytes(
            BOM_UTF8 + build_csv_bytes([HEADER_CSV_COLUMNS, *headers])
        )
        Path(f"{stem}_Itens.csv").write_bytes(
            build_csv_bytes([ITEM_CSV_COLUMNS, *items])
        )

    # These three files are intentionally invalid.
    csv_header = build_csv_bytes([ITEM_CSV_COLUMNS])
    (tmp_path / "ragged_NFs_Itens.csv").write_bytes(
        csv_header + f"{key},CABO 2,5 MM,3,10".encode()
    )
    (tmp_path / "legacy_NFs_Itens.csv").write_bytes(
        csv_header + f"{key},ç,3,10".encode("latin-1")
    )
    (tmp_path / "no key_NFs_Itens.csv").write_bytes(b"a,b\n1,2")

    control_totals = invoices.invoice_export_load(spark, str(tmp_path), str(out))
    assert_rows(control_totals, [("2025-01", 1, 239, 60, 60)])
    lines = InvoiceStore(out).read().lines().orderBy("item_seq").collect()
    assert [line.description for line in lines] == sorted(
        line.description for line in lines
    )
    assert (lines[0].description, lines[0].issuer_tax_id, lines[0].ncm) == (
        '"1",\n00',
        "007",
        None,
    )
    unreadable_files = Table(out / "unreadable_files").read().collect()
    errors_by_file = {Path(path).name[:6]: error for path, error in unreadable_files}
    assert errors_by_file == {
        "ragged": "record 0 has 4 fields, but record 1 has 5",
        "legacy": "not valid UTF-8",
        "no key": "no chave_de_acesso",
    }


def test_header_merge_is_incremental(spark, tmp_path, out):
    events = requests(document("b", amount=21), "oops", document("n", amount=5)) * 2
    first_batch_dir = write_tables(
        tmp_path / "a", invoice_headers=HEADERS, webhook_requests=events
    )
    first_run_rows = (
        invoices.invoice_header_merge(spark, first_batch_dir, str(out))
        .drop("action")
        .collect()
    )
    assert_rows(
        invoices.invoice_header_merge(spark, first_batch_dir, str(out)).drop("action"),
        first_run_rows,
    )
    rejected_df = (
        Table(out / "rejected_requests").read().select("event_id", "status", "body")
    )
    assert_rows(rejected_df, [(2, "malformed", "oops")])

    second_batch_dir = write_tables(
        tmp_path / "b",
        invoice_headers=[HEADERS[1], (4, "z", *HEADERS[0][2:])],
        webhook_requests=requests(document("a", None), first_id=9),
    )
    merged_df = invoices.invoice_header_merge(spark, second_batch_dir, str(out))
    assert_rows(
        merged_df.select("access_key", "invoice_amount", "event_id", "action"),
        [
            ("a", None, 9, "updated"),
            ("b", 21, 1, "kept"),
            ("n", 5, 3, "kept"),
            ("z", 10, None, "kept"),
        ],
    )


def test_issue_date_update_moves_sales_and_rewrites_only_affected_partitions(
    spark, tmp_path, out
):
    def merge_date_update(issue_date, event_id):
        body = json.dumps(
            {"chave_acesso": "a", "cabecalho": {"data_emissao": issue_date}}
        )
        events = requests(body, first_id=event_id)
        tables = {
            "invoice_headers": HEADERS,
            "invoice_items": ITEMS,
            "webhook_requests": events,
        }
        data_dir = write_tables(tmp_path / "in", **tables)
        invoices.invoice_header_merge(spark, data_dir, str(out), reload=False)

    merge_date_update("2025-02-10", event_id=5)
    merge_date_update("2025-01-10", event_id=4)
    headers_dir = MergedHeaders(out).current_folder() / "headers"
    assert [name for name in headers_dir.names() if "=" in name] == [
        "issue_month=2025-02"
    ]
    assert MergedHeaders(out).current_version() == 2
    assert count_scanned_rows(MergedHeaders(out).headers()) == 2
    february = Period(date(2025, 2, 1), date(2025, 2, 28))
    assert totals.sales_total(spark, str(out), february).first().total == 10
    assert totals.sales_total(spark, str(out), totals.MARCH_2025).first().total == 0


def test_replaying_requests_writes_no_new_header_files(spark, sample_dir, out):
    def list_output_paths():
        return set(Path(f"{out}/merged_headers").rglob("*"))

    invoices.invoice_header_merge(spark, sample_dir, str(out))
    first_run_paths = list_output_paths()
    rerun_df = invoices.invoice_header_merge(spark, sample_dir, str(out))
    assert_matches_sql(rerun_df, sample_dir, INVOICE_HEADER_MERGE)
    assert list_output_paths() == first_run_paths
    assert count_scanned_rows(MergedHeaders(out).headers()) == rerun_df.count()


def test_upsert_distinguishes_changes_from_identical_and_stale_updates(spark):
    def create_df(*rows):
        return spark.createDataFrame(rows, "key string, version int, value string")

    target = create_df(
        ("same", 1, None), ("newer", 1, "x"), ("older", 5, "x"), ("alone", 1, "x")
    )
    updates = create_df(
        ("same", 1, None), ("newer", 2, None), ("older", 4, "y"), ("new", None, None)
    )
    assert_rows(
        upsert_table(
            target, updates.union(create_df(("newer", 0, "z"))), ["key"], ["version"]
        ),
        [
            ("same", 1, None, "updated", False),
            ("newer", 2, None, "updated", True),
            ("older", 5, "x", "updated", False),
            ("new", None, None, "inserted", True),
            ("alone", 1, "x", "kept", False),
        ],
    )


def test_small_upsert_does_not_shuffle_target(spark):
    target = spark.range(10**10).selectExpr("id", "0 AS version")
    merged_df = upsert_table(
        target, spark.range(2).selectExpr("id", "1 version"), ["id"], ["version"]
    )
    joins = re.findall(
        r"(\w+Join) .*(LeftAnti|LeftSemi)", get_physical_plan(merged_df, "simple")
    )
    assert sorted(joins) == [
        ("BroadcastHashJoin", "LeftAnti"),
        ("BroadcastHashJoin", "LeftSemi"),
    ]


def test_webhook_documents_propagate_to_answers_and_downstream_jobs(
    spark, tmp_path, out
):
    header = {
        "data_emissao": "2025-04-02",
        "cnpj_emitente": "F1",
        "razao_social_emitente": "Nova",
    }
    items = [{"descricao": name, "valor_total": 7} for name in ("x", "unknown", None)]
    corrected_body = json.dumps(
        {"chave_acesso": "a", "cabecalho": header, "itens": items}
    )
    march, april = (tuple(month) for month in (totals.MARCH_2025, totals.APRIL_2025))
    data_dir = write_tables(
        tmp_path / "in",
        invoice_headers=HEADERS,
        invoice_items=[*ITEMS, (5, "a", "x", "1", "1", "6906")],
        webhook_requests=requests(
            document("a"), corrected_body, '{"chave_acesso": "b"}', "oops"
        )
        * 2,
        invoice_questions=[
            (1, NOON, "", *march),
            (2, NOON, "", *april, ["5102"]),
            (3, NOON, ""),
        ],
    )
    expected = [
        (1, "no_data", 0, 0, 11, -11),
        (2, "answered", 1, 7, 0, 7),
        (3, "answered", 5, 91, 101, -10),
    ]
    for _ in range(2):
        assert_rows(
            invoices.invoice_feed_to_answers(spark, data_dir, str(out)), expected
        )
    company_totals = totals.total_by_company(spark, str(out))
    assert_rows(company_totals, [("F1", "Nova", 21, 3), (None, None, 70, 2)])
    assert (
        totals.invoice_lines(spark, str(out)).select("item_seq").distinct().count() == 5
    )
    assert_rows(Table(out / "rejected_requests").read().select("body"), [("oops",)])


def test_jobs_accept_filter_parameters(spark, tmp_path):
    data_dir = write_tables(tmp_path, invoice_headers=HEADERS, invoice_items=ITEMS)
    assert_rows(totals.total_by_cfop(spark, data_dir, ["6.906"]), [("6906", 50, 2)])
    assert_rows(totals.total_by_ncm(spark, data_dir, ["none"]), [])
    assert totals.invoice_line_search(spark, data_dir, None, None, None).count() == len(
        ITEMS
    )
    one_day = Period(date(2025, 3, 31), date(2025, 3, 31))
    assert_rows(totals.sales_total(spark, data_dir, one_day), [(10, 1, "R$ 10,00")])
    overlapping_df = totals.compare_periods(
        spark, data_dir, one_day, totals.JANUARY_TO_APRIL_2025, by=[]
    )
    assert_rows(overlapping_df, [(10, 30, 20, 200.0)])
    tax_totals_df = totals.tax_totals(spark, data_dir, by=["issuer_tax_id", "cfop"])
    assert_rows(tax_totals_df, [("F1", "6906", "ICMS", 1, 20, 5, 0.25)])


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (totals.total_by_category, "category"),
        (totals.tax_totals, "pis"),
        (totals.invoice_question_answers, "category"),
    ],
)
def test_jobs_raise_error_naming_missing_column(spark, tmp_path, job, column):
    question = (1, NOON, "", None, None, None, None, None, "Livros")
    drop_column(
        write_tables(tmp_path, invoice_questions=[question]), "invoice_items", column
    )
    with pytest.raises(MissingColumnsError, match=column):
        job(spark, str(tmp_path))


def test_questions_require_only_filtered_columns(spark, tmp_path, out):
    question = (1, NOON, "", None, None, ["6906"])
    data_dir = write_tables(
        tmp_path / "in", invoice_items=ITEMS, invoice_questions=[question]
    )
    drop_column(data_dir, "invoice_items", "category", "ncm")
    assert (
        totals.invoice_question_answers(spark, data_dir, str(out)).first().total == 50
    )
    assert Table(out / "answers").read().first().cfops == ["6906"]
