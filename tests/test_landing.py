import os
from datetime import datetime

import pyarrow as pa

from tallyhouse.plans import archives, streams, workbooks
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.landing import decode_files, read_landing
from tests.builders import build_archive_bytes
from tests.comparing import assert_rows


def write_landing_files(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
        os.utime(root / path, (86_400, 86_400))
    return str(root)


def read_file_contents(files_df):
    schema = pa.schema({"content": pa.binary()})
    return decode_files(
        files_df, lambda file: [pa.record_batch([[file.read()]], schema)], schema
    )


def test_read_landing_preserves_special_characters_and_utc_timestamps(spark, tmp_path):
    paths = ["a+b/100% c#?.xlsx", "FÉRIAS%20.xlsx"]
    files_df = read_landing(
        spark,
        write_landing_files(tmp_path / "área 1", dict.fromkeys(paths, b"abc")) + "/",
    )
    assert_rows(files_df.select("path", "n_bytes"), [(path, 3) for path in paths])
    contents_df = read_file_contents(files_df).select("path", "modified_at", "content")
    assert_rows(contents_df, [(path, datetime(1970, 1, 2), b"abc") for path in paths])


def test_files_excluded_by_path_filter_are_not_opened(spark, tmp_path):
    files_df = read_landing(
        spark,
        write_landing_files(tmp_path, {"wanted.zip": b"abc", "other.xlsx": b"abc"}),
    )
    (tmp_path / "other.xlsx").unlink()
    assert_rows(
        read_file_contents(files_df.where("path LIKE '%.zip'")).select("content"),
        [(b"abc",)],
    )


def test_empty_and_hidden_files_are_listed(spark, tmp_path):
    files = {
        "a.xlsx": b"x",
        "empty.xlsx": b"",
        "_b.xlsx": b"x",
        ".old/c/d/_e/.f.XLS": b"xy",
    }
    inventory_df = workbooks.workbook_inventory(
        spark, write_landing_files(tmp_path, files)
    )
    assert_rows(
        inventory_df.select("path", "n_bytes"),
        [(path, len(content)) for path, content in files.items()],
    )


def test_empty_and_hidden_archives_are_validated_and_streamed(spark, tmp_path, out):
    first_archive, second_archive = (
        build_archive_bytes([[key, "", "", "1"]], []) for key in "ab"
    )
    landing_dir = write_landing_files(
        tmp_path / "in", {"empty.zip": b"", "_new/a.zip": first_archive}
    )
    status_df = archives.invoice_archive_check(spark, landing_dir).select(
        "path", "status"
    )
    assert_rows(status_df, [("empty.zip", "broken_archive"), ("_new/a.zip", "ok")])

    streams.stream_archive_ingest(spark, landing_dir, str(out))
    write_landing_files(tmp_path / "in", {"b.zip": second_archive})
    ingested_df = streams.stream_archive_ingest(spark, landing_dir, str(out))
    assert_rows(
        ingested_df.select("access_key", "path"), [("a", "_new/a.zip"), ("b", "b.zip")]
    )
    assert_rows(
        Table(out / "unusable_archives").read().select("path"), [("empty.zip",)]
    )
