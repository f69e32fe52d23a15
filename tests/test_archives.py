"""Test the archive jobs against a plain-Python reference that reads the same files row by row."""

import json
import tracemalloc
import zipfile
from collections import defaultdict
from contextlib import suppress
from datetime import date, timedelta
from decimal import Decimal
from operator import attrgetter
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse import task_files
from tallyhouse.functions.days import Period
from tallyhouse.plans import archives, streams, totals
from tallyhouse.schemas import (
    HEADER_CSV_NAMES,
    HEADER_VALUE_COLUMNS,
    ITEM_CSV_NAMES,
    ITEM_VALUE_COLUMNS,
)
from tallyhouse.sinks.invoice_store import InvoiceStore
from tallyhouse.sinks.tables import Table
from tallyhouse.sources import invoice_files
from tallyhouse.sources.invoice_files import InvoiceFiles, scan_zipped_csv
from tallyhouse.sources.landing import UnreadableFileError, read_landing
from tallyhouse.task_files import StorageError, open_stream
from tests.builders import NOON, build_archive_bytes, write_tables, build_zip_bytes
from tests.comparing import assert_rows
from tests.plain_invoices import read_archive, read_csv, get_latest_headers, total

header_values = attrgetter(*HEADER_VALUE_COLUMNS)
item_values = attrgetter(*ITEM_VALUE_COLUMNS)

ORIGINAL_ARCHIVE = build_archive_bytes(
    [
        ["k0", "2025-01-05", "007", "3"],
        ["k6", "?", "", "x"],
        ["", "2025-01-05", "007", "1"],
    ],
    [["k0", "old", "3", "5102"], ["", "keyless", "1", ""], ["k9", "orphan", "1", ""]],
)
RESENT_ARCHIVE = build_archive_bytes(
    [["k0", "2025-01-05", "007", "4"], ["k0", "2025-02-01 10:00", "007", "5"]],
    [
        ["k0", 'z, "new"\r\nline', "2.505", "5.102"],
        ["k0", "a", "", ""],
        ["k6", "stray", "9", ""],
    ],
)
KEYS_ONLY_CSV = b"\xef\xbb\xbf\n Chave de Acesso ,x,CHAVE DE ACESSO\n\nk7,1,other\n"
# Most of these files are intentionally malformed.
EDGE_CASE_FILES = [
    ("odd/z first.zip", NOON, ORIGINAL_ARCHIVE),
    ("odd/a resent.ZIP", NOON + timedelta(microseconds=1), RESENT_ARCHIVE),
    ("odd/a copy.zip", NOON + timedelta(microseconds=1), RESENT_ARCHIVE),
    ("odd/no records.zip", NOON, build_archive_bytes([], [])),
    ("odd/empty.zip", NOON, b""),
    ("odd/cut.zip", NOON, ORIGINAL_ARCHIVE[:-30]),
    *[
        (
            f"odd/{name}.zip",
            NOON,
            build_zip_bytes({"d/_NFs_Cabecalho.csv": KEYS_ONLY_CSV, **members}),
        )
        for name, members in {
            "sparse": {"_NFs_Itens.csv": KEYS_ONLY_CSV, "note.txt": b"\xff"},
            "two item files": {
                "a_NFs_Itens.csv": KEYS_ONLY_CSV,
                "b_NFs_Itens.csv": KEYS_ONLY_CSV,
            },
            "ragged": {"_NFs_Itens.csv": KEYS_ONLY_CSV + b"k7,1\n"},
            "latin": {"_NFs_Itens.csv": KEYS_ONLY_CSV + "k7,ç,1\n".encode("latin-1")},
            "blank": {"_NFs_Itens.csv": b""},
        }.items()
    ],
    ("odd/lone_NFs_Itens.csv", NOON, b"chave de acesso,ncm\nk7," + b"0" * 200_000),
    ("odd/lone_NFs_Cabecalho.csv", NOON, KEYS_ONLY_CSV + b"k7\n"),
]


@pytest.fixture(scope="module")
def files(data_root):
    sample = pq.read_table(data_root / "sf0.01" / "landing_files.parquet").to_pylist()
    return EDGE_CASE_FILES + [
        (file["path"], file["modified_at"], file["content"]) for file in sample
    ]


@pytest.fixture(scope="module")
def landing_dir(files, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("landing"), landing_files=files)


@pytest.fixture(scope="module")
def opened(files):
    return [read_archive(*file) for file in files if file[0].lower().endswith(".zip")]


def get_orphan_items(archive):
    header_keys = {header.access_key for header in archive.headers} - {None}
    return [item for item in archive.items if item.access_key not in header_keys]


def assert_unusable_recorded(out, parsed_archives):
    unusable_df = Table(out / "unusable_archives").read().select("path", "problem")
    assert_rows(
        unusable_df, [(a.path, a.status) for a in parsed_archives if a.status != "ok"]
    )


def test_archive_check_matches_reference(spark, landing_dir, opened):
    def get_expected_metrics(a):
        if a.status != "ok":
            return [None] * 4
        return (
            len(a.headers),
            len(a.items),
            len(get_orphan_items(a)),
            ",".join(a.missing),
        )

    assert len({archive.status for archive in opened}) == 4
    expected = [
        (archive.path, archive.status, *get_expected_metrics(archive))
        for archive in opened
    ]
    assert_rows(archives.invoice_archive_check(spark, landing_dir), expected)


def test_archive_load_matches_reference(spark, landing_dir, opened, out):
    expected = []
    for h in get_latest_headers(opened):
        lines = [(item.row_no, item_values(item)) for item in h.items]
        for row_no, values in lines or [(None, [None] * len(ITEM_VALUE_COLUMNS))]:
            expected.append((h.access_key, row_no, h.path, *header_values(h), *values))
    assert_rows(archives.invoice_archive_load(spark, landing_dir, str(out)), expected)

    stored = InvoiceStore(out).read()
    for df, seq_col in ((stored.invoices, "header_seq"), (stored.items, "item_seq")):
        seq_values = [
            row[seq_col] for row in df.sort("modified_at", "path", "row_no").collect()
        ]
        assert seq_values == sorted(set(seq_values))

    assert_unusable_recorded(out, opened)
    keyless = [
        (a.path, h.row_no) for a in opened for h in a.headers if not h.access_key
    ]
    assert_rows(Table(out / "keyless_headers").read().select("path", "row_no"), keyless)
    orphans = [(a.path, item.row_no) for a in opened for item in get_orphan_items(a)]
    assert_rows(Table(out / "orphans").read().select("path", "row_no"), orphans)


def test_store_queries_are_correct_after_load_rerun(spark, tmp_path, out):
    data_dir = write_tables(tmp_path, landing_files=EDGE_CASE_FILES)
    for _ in range(2):
        archives.invoice_archive_load(spark, data_dir, str(out))
    february = Period(date(2025, 2, 1), date(2025, 2, 28))
    assert_rows(
        totals.sales_total(spark, str(out), february), [(Decimal("2.51"), 1, "R$ 2,51")]
    )
    assert totals.invoice_lines(spark, str(out)).count() == 3


def test_large_member_is_streamed_and_loaded_only_if_fully_valid(spark, tmp_path):
    items = [["k", f"item\n{n:0200}", "1", ""] for n in range(30_000)]
    valid, ragged = (
        build_archive_bytes([["k", "", "", ""]], rows)
        for rows in (items, [*items, ["k"]])
    )
    data_dir = write_tables(
        tmp_path, landing_files=[("a.zip", NOON, valid), ("b.zip", NOON, ragged)]
    )
    loaded_df = archives.invoice_archive_load(spark, data_dir).select(
        "path", "row_no", "description"
    )
    assert_rows(
        loaded_df, [("a.zip", n, item[1]) for n, item in enumerate(items, start=1)]
    )


@pytest.mark.parametrize("padding", [1_000, 3_000], ids=["37 MB", "77 MB"])
def test_multi_chunk_record_loads_regardless_of_file_size(spark, tmp_path, padding):
    items = [["k", "x" * padding, "1", ""]] * 20_000
    items.insert(15_000, ["k", 'a long, "long"\n' * 1_150_000, "1", ""])
    (tmp_path / "a.zip").write_bytes(build_archive_bytes([["k", "", "", ""]], items))
    items_df = InvoiceFiles(scan_zipped_csv(read_landing(spark, str(tmp_path)))).items
    stats_df = items_df.selectExpr(
        "count(*)", "max(struct(length(description), row_no))"
    )
    assert_rows(stats_df, [(20_001, (15 * 1_150_000, 15_001))])


@pytest.mark.parametrize("opening", [b"", b'k,"'], ids=["sound", "unclosed quote"])
def test_peak_memory_does_not_grow_with_archive_size(tmp_path, opening):
    def measure_peak_bytes(megabytes):
        items = (
            b"chave de acesso,x\n"
            + opening
            + (b"k," + b"x" * 997 + b"\n") * 1_000 * megabytes
        )
        with zipfile.ZipFile(tmp_path / "a.zip", "w", zipfile.ZIP_STORED) as archive:
            archive.writestr("_NFs_Cabecalho.csv", KEYS_ONLY_CSV)
            archive.writestr("_NFs_Itens.csv", items)
        tracemalloc.start()
        n_rows = arrow_peak = 0
        with open_stream(f"file:{tmp_path}/a.zip") as stream, suppress(
            UnreadableFileError
        ):
            for batch in invoice_files.decode_archive(stream):
                n_rows, arrow_peak = n_rows + len(batch), max(
                    arrow_peak, pa.total_allocated_bytes()
                )
        python_peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert n_rows == (0 if opening else 1_000 * megabytes + 3)
        return python_peak + arrow_peak

    assert measure_peak_bytes(160) < measure_peak_bytes(16) + (2 << 20)


def test_unclosed_quote_marks_file_unreadable(spark, tmp_path, out):
    # Intentionally malformed: the last field of record 2 has an unclosed quote.
    items = b"chave de acesso,ncm\nk,1\n" + b'k,"2\n' + b"k,3\n" * 998
    zipped = build_zip_bytes(
        {"_NFs_Cabecalho.csv": KEYS_ONLY_CSV, "_NFs_Itens.csv": items}
    )
    files = [("a.zip", NOON, zipped), ("a_NFs_Itens.csv", NOON, items)]
    data_dir = write_tables(tmp_path, landing_files=files)
    assert (
        archives.invoice_archive_check(spark, data_dir).first().status
        == "unreadable_member"
    )
    assert archives.invoice_csv_load(spark, data_dir, str(out)).isEmpty()
    detail = Table(out / "unreadable_files").read().first().detail
    assert detail == "in the items: a quote in record 2 is never closed"


def test_storage_outage_is_not_reported_as_corrupt_archive(monkeypatch):
    failing_file = mock.Mock(
        **{"size.return_value": 100, "read_at.side_effect": OSError("timed out")}
    )
    monkeypatch.setattr(task_files, "open_file", lambda location: failing_file)
    with pytest.raises(StorageError):
        invoice_files.decode_archive(open_stream("file:/a.zip"))


def test_standalone_csv_load_matches_reference(spark, landing_dir, files, out):
    records_by_path, unreadable = {}, []
    for path, _, content in files:
        if path.endswith(("_NFs_Itens.csv", "_NFs_Cabecalho.csv")):
            try:
                csv_names = (
                    ITEM_CSV_NAMES if path.endswith("Itens.csv") else HEADER_CSV_NAMES
                )
                records_by_path[path] = read_csv(content, csv_names)[0]
            except ValueError:
                unreadable.append((path,))

    expected = []
    for path in [path for path in records_by_path if path.endswith("Itens.csv")]:
        header_records = records_by_path.get(
            path.removesuffix("Itens.csv") + "Cabecalho.csv", []
        )
        headers = {
            h.access_key: header_values(h) for h in header_records if h.access_key
        }
        for item in records_by_path[path]:
            header = headers.get(item.access_key, [None] * len(HEADER_VALUE_COLUMNS))
            expected.append(
                (path, item.row_no, item.access_key, *header, *item_values(item))
            )
    assert_rows(archives.invoice_csv_load(spark, landing_dir, str(out)), expected)
    assert_rows(Table(out / "unreadable_files").read().select("path"), unreadable)


def build_expected_payload(header):
    return {
        "chave_acesso": header.access_key,
        "cabecalho": {
            "data_emissao": header.issued_at,
            "razao_social_emitente": header.issuer_name,
            "cnpj_emitente": header.issuer_tax_id,
            "cnpj_destinatario": header.recipient_tax_id,
            "valor_nota_fiscal": header.invoice_amount,
        },
        "itens": [
            {
                "descricao": i.description,
                "quantidade": i.quantity,
                "valor_total": i.line_amount,
            }
            for i in header.items
        ],
    }


def test_archive_delivery_matches_reference(spark, landing_dir, opened, out):
    receipts = archives.invoice_archive_delivery(spark, landing_dir, str(out)).collect()
    headers = {(a.path, h.row_no): h for a in opened for h in a.headers}
    assert sorted((receipt.path, receipt.row_no) for receipt in receipts) == sorted(
        headers
    )
    status_by_key_suffix = dict(zip("012345678", [200] * 6 + [201, 204, 500]))
    for receipt in receipts:
        header = headers[receipt.path, receipt.row_no]
        assert json.loads(receipt.body, parse_float=Decimal) == build_expected_payload(
            header
        )
        assert receipt.n_items == len(header.items)
        assert receipt.status == status_by_key_suffix.get(
            (header.access_key or "")[-1:]
        )
        assert receipt.outcome == ("sent" if receipt.status in (200, 201) else "error")
    assert_unusable_recorded(out / "rehearsal", opened)


def test_end_to_end_totals_resume_after_posting_stage(spark, landing_dir, opened, out):
    groups = defaultdict(list)
    for h in get_latest_headers(opened):
        groups[h.issuer_tax_id, h.issue_date and f"{h.issue_date:%Y-%m}"].append(h)
    expected = []
    for group_key, headers in groups.items():
        items = [item for header in headers for item in header.items]
        invoice_total = total(headers, "invoice_amount")
        expected.append(
            (
                *group_key,
                len(headers),
                invoice_total,
                len(items),
                total(items, "line_amount"),
            )
        )

    archives.post_archives(spark, landing_dir, str(out))
    assert_rows(
        archives.invoice_archive_to_totals(spark, landing_dir, str(out)), expected
    )
    keyless = [
        (a.path, "no_key") for a in opened for h in a.headers if not h.access_key
    ]
    assert_rows(
        Table(out / "rejected_documents").read().select("path", "status"), keyless
    )


def test_streaming_ingest_matches_reference(spark, landing_dir, opened, out):
    get_fields = attrgetter(
        "access_key", "path", "issue_date", "issuer_tax_id", "invoice_amount"
    )
    expected = [
        (*get_fields(h), len(h.items), total(h.items, "line_amount"))
        for h in get_latest_headers(opened)
    ]
    assert_rows(streams.stream_archive_ingest(spark, landing_dir, str(out)), expected)
    assert_unusable_recorded(out, opened)
