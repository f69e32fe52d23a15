"""Tests for invoice archive recovery. Archives built here are synthetic and corrupted on purpose."""

import io
import random
import tracemalloc
import zipfile
from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.archives import invoice_archive_recovery
from tallyhouse.sinks.invoice_store import InvoiceStore
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.damaged_archives import decode_or_salvage
from tests.builders import (
    HEADER_CSV_COLUMNS,
    ITEM_CSV_COLUMNS,
    NOON,
    build_archive_bytes,
    build_csv_bytes,
    write_tables,
    build_zip_bytes,
)
from tests.comparing import assert_rows
from tests.plain_invoices import read_archive, get_latest_headers, total

HEADERS = [[f"k{n}", "2025-01-05", "007", str(1_000 + n)] for n in range(3)]
ITEMS = [[f"k{n % 3}", f'pão "{n}",\nde sal', "1", str(5_100 + n)] for n in range(6)]
MEMBERS = {
    "a_NFs_Cabecalho.csv": b"\xef\xbb\xbf"
    + build_csv_bytes([HEADER_CSV_COLUMNS, *HEADERS]),
    "note.txt": b"",
    "a_NFs_Itens.csv": build_csv_bytes([ITEM_CSV_COLUMNS, *ITEMS]).rstrip(),
}


class NonSeekableStream(io.BytesIO):
    """Stream that rejects seeks, so checksums are written in data descriptors after each member."""

    def seek(self, *_):
        raise OSError


def build_test_archive(method=zipfile.ZIP_DEFLATED, target=io.BytesIO, zip64=False):
    with zipfile.ZipFile(buffer := target(), "w", method) as archive:
        for name, content in MEMBERS.items():
            with archive.open(name, "w", force_zip64=zip64) as member:
                member.write(content)
    return buffer.getvalue()


LAYOUTS = {
    "deflated": build_test_archive(),
    "stored": build_test_archive(zipfile.ZIP_STORED),
    "stored zip64": build_test_archive(zipfile.ZIP_STORED, zip64=True),
    "piped": build_test_archive(target=NonSeekableStream),
    "piped zip64": build_test_archive(target=NonSeekableStream, zip64=True),
}


def strip_central_directory(content):
    return content[: content.index(b"PK\1\2")]


def recover_archive(content):
    """Return an archive's metadata row and the field values of its valid headers and items."""
    batches = decode_or_salvage(io.BufferedReader(io.BytesIO(content)))
    rows = pa.Table.from_batches(batches).to_pylist()

    def select_fields(part, *names):
        valid_rows = [
            row for row in rows if row["part"] == part and row["ragged"] is None
        ]
        return [[row[name] for name in ("access_key", *names)] for row in valid_rows]

    headers = select_fields("headers", "issued_at", "issuer_tax_id", "invoice_amount")
    return (
        rows[0],
        headers,
        select_fields("items", "description", "line_amount", "cfop"),
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncation_at_any_offset_yields_only_complete_records(layout):
    content = strip_central_directory(LAYOUTS[layout])
    record_counts = []
    for length in range(len(content) + 1):
        metadata, headers, items = recover_archive(content[:length])
        assert headers == HEADERS[: len(headers)] and items == ITEMS[: len(items)]
        assert not metadata["is_complete"] or (headers, items) == (HEADERS, ITEMS)
        assert "corrupt" not in metadata["findings"]
        record_counts.append(len(headers) + len(items))
    assert record_counts == sorted(record_counts) and len(set(record_counts)) > 6
    assert metadata.items() >= {"status": "broken_archive", "is_complete": True}.items()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_corrupted_byte_never_raises_or_falsely_reports_complete(layout):
    rng = random.Random(layout)
    for _ in range(150):
        content = bytearray(strip_central_directory(LAYOUTS[layout]))
        content[rng.randrange(len(content))] ^= rng.randrange(1, 256)
        metadata, headers, items = recover_archive(bytes(content))
        assert not metadata["is_complete"] or (headers, items) == (HEADERS, ITEMS)


@pytest.mark.parametrize(
    ("item_files", "findings", "n_items"),
    [
        ([], "items:missing", 0),
        ([b"chave de acesso\nk\n"] * 2, "items:repeated", 0),
        ([b""], "items:no_key", 0),
        ([b"a,b\n1,2\n"], "items:no_key", 0),
        ([b"chave de acesso\nk,1\nk\n"], "items:ragged", 1),
        ([b'chave de acesso\nk\n"k\n\xe7\n'], "items:unclosed_quote,items:recoded", 1),
    ],
)
def test_findings_report_cause_of_data_loss(item_files, findings, n_items):
    members = {f"{n}_NFs_Itens.csv": content for n, content in enumerate(item_files)}
    members["_NFs_Cabecalho.csv"] = MEMBERS["a_NFs_Cabecalho.csv"]
    metadata, headers, items = recover_archive(build_zip_bytes(members))
    assert (metadata["findings"], metadata["is_complete"]) == (findings, False)
    assert (headers, len(items)) == (HEADERS, n_items)


def test_peak_memory_does_not_grow_with_damaged_archive_size():
    def measure_peak_bytes(megabytes):
        content = build_archive_bytes(
            HEADERS, [["k", "x" * 990, "1", ""]] * 1_000 * megabytes
        )
        stream = io.BufferedReader(io.BytesIO(strip_central_directory(content)))
        tracemalloc.start()
        assert sum(map(len, decode_or_salvage(stream))) == 1_000 * megabytes + 4
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(60) < measure_peak_bytes(10) + (2 << 20)


def test_reports_outcome_for_each_invoice_in_damaged_archives(spark, tmp_path, out):
    def build_archive(amount, *keys, extra_items=()):
        items = [[key, "", amount, ""] for key in keys]
        return build_archive_bytes(
            [[key, "", "", amount] for key in keys], [*items, *extra_items]
        )

    contents = {
        "old.zip": build_archive("1", "a", "b"),
        "cut.zip": strip_central_directory(build_archive("2", "b", "c", "d", "")),
        "ragged.zip": build_archive(
            "3", "a", "e", "e", "f", extra_items=[["e", "CABO 2", "5", "1", ""]]
        ),
        "new.zip": build_archive("4", "d", "f"),
        "empty.zip": b"",
    }
    files = [
        (path, NOON + timedelta(n), body)
        for n, (path, body) in enumerate(contents.items())
    ]
    report = invoice_archive_recovery(
        spark, write_tables(tmp_path, landing_files=files), str(out)
    )
    assert_rows(
        report.select(
            "access_key", "outcome", "path", "findings", "n_items", "item_total"
        ),
        [
            ("a", "outdated", "ragged.zip", "items:ragged", 1, 3),
            ("b", "recovered", "cut.zip", "", 1, 2),
            ("c", "recovered", "cut.zip", "", 1, 2),
            ("d", "superseded", "cut.zip", "", 1, 2),
            ("e", "missing", "ragged.zip", "items:ragged", 2, 6),
            ("f", "superseded", "ragged.zip", "items:ragged", 1, 3),
        ],
    )
    stored = InvoiceStore(out).read().lines().select("access_key", "line_amount")
    assert_rows(stored, [("a", 1), ("b", 2), ("c", 2), ("d", 4), ("f", 4)])
    damaged = Table(out / "damaged_archives").read().select("path", "is_complete")
    assert_rows(
        damaged, [("cut.zip", True), ("ragged.zip", False), ("empty.zip", False)]
    )
    assert_rows(
        Table(out / "ragged_records").read(),
        [("ragged.zip", "items", 5, "e,CABO 2,5,1,")],
    )


def test_sample_recovery_matches_archives_transcoded_to_utf8(spark, data_root, out):
    def to_utf8(member):
        try:
            return member.decode().encode()
        except UnicodeDecodeError:
            return member.decode("cp1252").encode()

    transcoded_archives, valid_paths = [], set()
    for file in pq.read_table(
        data_root / "sf0.01" / "landing_files.parquet"
    ).to_pylist():
        path = file["path"]
        modified_at = file["modified_at"]
        content = file["content"]
        if path.lower().endswith(".zip") and zipfile.is_zipfile(io.BytesIO(content)):
            zip_file = zipfile.ZipFile(io.BytesIO(content))
            members = {
                name: to_utf8(zip_file.read(name)) for name in zip_file.namelist()
            }
            transcoded_archives.append(
                read_archive(path, modified_at, build_zip_bytes(members))
            )
            valid_paths |= (
                {path}
                if read_archive(path, modified_at, content).status == "ok"
                else set()
            )
    latest_headers = get_latest_headers(transcoded_archives)

    report = invoice_archive_recovery(
        spark, str(data_root / "sf0.01"), str(out)
    ).collect()
    assert Counter(row.outcome for row in report).keys() >= {"recovered", "missing"}
    assert {
        (row.access_key, row.path, row.n_items, row.item_total)
        for row in report
        if row.outcome == "recovered"
    } == {
        (h.access_key, h.path, len(h.items), total(h.items, "line_amount"))
        for h in latest_headers
        if h.path not in valid_paths
    }
    items = [
        (h.path, item.row_no, item.description)
        for h in latest_headers
        for item in h.items
    ]
    assert_rows(
        InvoiceStore(out).items().select("path", "row_no", "description"), items
    )
