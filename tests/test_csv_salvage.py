"""Test malformed and zipped CSV exports. All files are synthetic; any corruption is intentional."""

import gzip
import io
import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tallyhouse.plans import invoices
from tallyhouse.sinks.invoice_store import InvoiceStore
from tallyhouse.sinks.tables import Table
from tallyhouse.sources import zipped_files
from tallyhouse.sources.csv_files import CsvFiles, rejected_records, sound_records
from tallyhouse.sources.csv_records import as_utf8, iter_line_chunks, sift_records
from tallyhouse.sources.invoices import scan_invoice_csv
from tallyhouse.storage import materialize, get_shared_folder
from tests.builders import (
    HEADER_CSV_COLUMNS,
    ITEM_CSV_COLUMNS,
    build_archive_bytes,
    build_csv_bytes,
    build_zip_bytes,
)
from tests.comparing import assert_rows
from tests.test_csv_files import (
    CSV_FRAGMENTS,
    ends_in_quotes,
    generate_noisy_records,
    parse_sequentially,
)


@hypothesis_settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.sampled_from(CSV_FRAGMENTS + generate_noisy_records(0, 8)), max_size=12
    ),
    st.integers(1, 40),
    st.sampled_from([1, 3]),
)
def test_permissive_parse_matches_sequential_parser_without_dropping_records(
    fragments, chunk_size, n_fields
):
    text = "".join(fragments)
    expected = parse_sequentially(text)[: -1 if ends_in_quotes(text) else None]
    batches = sift_records(
        iter_line_chunks(io.BytesIO(text.encode()), chunk_bytes=chunk_size), n_fields
    )
    actual = [[*row.values()] for batch in batches for row in batch.to_pylist()]
    for (*fields, corrupt_record), record in zip(actual, expected, strict=True):
        if len(record) == n_fields:
            assert (fields, corrupt_record) == (record, None)
        else:
            assert fields == [None] * n_fields and parse_sequentially(
                corrupt_record
            ) == [record]


def test_only_non_utf8_lines_are_transcoded():
    mixed = "ação\n".encode() + "ação €\r\n".encode("cp1252") + b"\x81\n"
    assert as_utf8(mixed).decode() == "ação\nação €\r\n\ufffd\n"


def test_salvage_rejects_only_malformed_records_in_any_split(
    spark, tmp_path, settings, many_blocks
):
    settings({"spark.sql.files.maxPartitionBytes": "1500"})
    error_by_record = {
        "a,b": "ragged",
        'a,"' + "1\n" * 900 + '",c,d': "ragged",
        'a,b,"c': "unclosed_quote",
    }
    *ragged, unclosed = error_by_record
    valid, rejected, seq = [], [], 0
    for name, n_trailing, encode in [
        ("a", 400, bytes),
        ("b", 0, bytes),
        ("c.gz", 3, gzip.compress),
    ]:
        records = [*generate_noisy_records(name, 150), *ragged * 2, "não,é,"]
        random.Random(name).shuffle(records)
        records += [unclosed, *[f'{n},"",z' for n in range(n_trailing)]]
        lines = [
            text.encode("cp1252" if text.startswith("não") else "utf-8")
            for text in records
        ]
        (tmp_path / name).write_bytes(encode(b"\r\n\n".join([b"x,y,z", *lines])))
        for row_no, text in enumerate(records, start=1):
            seq += 1
            if text in error_by_record:
                rejected.append(
                    (f"file:{tmp_path / name}", row_no, error_by_record[text], text)
                )
            else:
                valid.append((*parse_sequentially(text)[0], seq))
    (tmp_path / "d").write_text('x,"y,z\n1,2,3\n')

    csv_files = CsvFiles.scan(spark, str(tmp_path), salvage=True)
    records_df = materialize(csv_files.select({name: name for name in "xyz"}, "number"))
    assert_rows(sound_records(records_df), valid)
    assert_rows(rejected_records(records_df), rejected)
    assert_rows(
        csv_files.unreadable.select("problem"),
        [("a quote in record 0 is never closed",)],
    )


def test_month_is_published_without_malformed_records(spark, tmp_path, out):
    headers = build_csv_bytes(
        [HEADER_CSV_COLUMNS, ["a", "2025-01-05", "007", "3"], ["b", "2025-01-06"]]
    )
    items = (
        ",".join(ITEM_CSV_COLUMNS)
        + '\na,pão,1,\na,CABO 2,5,9,\na,"TV,9,\na,sal,2,\nb,,4,\n'
    )
    legacy_members = {
        "x_NFs_Cabecalho.csv": headers,
        "x_NFs_Itens.csv": items.encode("cp1252"),
    }
    (tmp_path / "202501.zip").write_bytes(build_zip_bytes(legacy_members))
    (tmp_path / "202502_NFs_Itens.csv").write_text("no,key\n1,2\n")

    totals_df = invoices.invoice_export_salvage(spark, str(tmp_path), str(out))
    assert_rows(totals_df, [("2025-01", 1, 3, 2, 3)])
    assert_rows(InvoiceStore(out).items().select("description"), [("pão",), ("sal",)])
    member_path = f"file:{tmp_path}/202501.zip/x_NFs_{{}}.csv".format
    assert_rows(
        Table(out / "rejected_records").read(),
        [
            (member_path("Cabecalho"), 2, "ragged", "b,2025-01-06"),
            (member_path("Itens"), 2, "ragged", "a,CABO 2,5,9,"),
            (member_path("Itens"), 3, "unclosed_quote", 'a,"TV,9,'),
        ],
    )
    assert_rows(Table(out / "orphans").read().select("access_key"), [("b",)])
    assert_rows(
        Table(out / "unreadable_files").read().select("problem"),
        [("no chave_de_acesso",)],
    )


def test_zipped_and_standalone_exports_are_read_in_filename_order(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "20k"})
    items = [["a", f'"{n}",\n{"x" * 100}', "1", ""] for n in range(500)]
    (tmp_path / "1 first.ZIP").write_bytes(
        build_archive_bytes([["a", "", "", "1"]], items)
    )
    (tmp_path / "2_NFs_Cabecalho.csv").write_bytes(
        build_csv_bytes([HEADER_CSV_COLUMNS, ["a", "", "", "2"]])
    )
    path_traversal_members = {
        "../_NFs_Cabecalho.csv": build_csv_bytes(
            [HEADER_CSV_COLUMNS, ["a", "", "", "3"]]
        )
    }
    (tmp_path / "3.zip").write_bytes(
        valid_zip := build_zip_bytes(path_traversal_members)
    )
    (tmp_path / "4.zip").write_bytes(valid_zip[:-30])
    (tmp_path / "5.zip").write_bytes(valid_zip[:70] + bytes(4) + valid_zip[74:])
    (tmp_path / "6.zip").write_bytes(build_zip_bytes({"note.txt": b""}))

    headers_df, items_df, unreadable_df = scan_invoice_csv(spark, str(tmp_path))
    assert_rows(
        headers_df.select("header_seq", "invoice_amount"),
        [(1, "1"), (2, "2"), (3, "3")],
    )
    expected_items = [(n, item[1]) for n, item in enumerate(items, start=1)]
    assert_rows(items_df.select("item_seq", "description"), expected_items)
    problems = [problem.split()[0] for _, problem in sorted(unreadable_df.collect())]
    assert problems == ["broken_archive:", "unreadable_member:", "no"]
    shared_dir = Path(get_shared_folder(spark).qualified().removeprefix("file:"))
    assert not list(shared_dir.glob(f"scratch-*/{'[0-9a-f]' * 32}"))


def test_exports_without_header_file_publish_nothing(spark, tmp_path, out):
    (tmp_path / "202501_NFs_Itens.csv").write_bytes(build_csv_bytes([ITEM_CSV_COLUMNS]))
    with pytest.raises(FileNotFoundError, match="_NFs_Cabecalho.csv"):
        invoices.invoice_export_load(spark, str(tmp_path), str(out))
    assert not InvoiceStore(out).exists()


def test_member_write_failure_is_not_reported_as_corrupt_archive(tmp_path):
    (tmp_path / "a.zip").write_bytes(build_archive_bytes([], []))
    archive_info = {
        "path": "a.zip",
        "location": f"file:{tmp_path}/a.zip",
        "ending": ".csv",
    }
    with pytest.raises(OSError):
        zipped_files._extract_archive(
            archive_info, (".csv",), f"file:{tmp_path}/a.zip/no folder"
        )
