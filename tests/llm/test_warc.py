import base64
import gzip
import hashlib
import re
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest

from tallyhouse.llm import warc
from tallyhouse.llm.queries import archived_pages
from tallyhouse.llm.warc import read_archives, resolve_revisits, write_archives
from tallyhouse.storage import SharedPath
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import fetch_sql_rows, table

# A synthetic payload that looks like the start of a WARC record.
WARC_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\xff\x00"


def build_captures_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), payload=pa.binary())


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_resolved_records(spark, directory, *columns):
    return resolve_revisits(read_archives(spark, str(directory))).select(*columns)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_identical_payloads_are_deduplicated_and_round_trip(
    spark, out, settings, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    large_payload = "é".encode() * 2_000_000
    cases = [(n, f"http://a/{n}", WARC_LIKE_PAYLOAD, 999) for n in range(300)] + [
        (999, "http://a/ b\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD, None),
        (None, "http://no-id/", WARC_LIKE_PAYLOAD, None),
        (1000, None, None, 1001),
        (1001, "", b"", None),
        *[(1002, "http://large/", large_payload, None)] * 2,
    ]
    manifest = write_archives(
        build_captures_df(spark, [case[:3] for case in cases]), str(out)
    )
    assert sum(row.n_records for row in manifest.collect()) == len(cases)

    columns = (
        "page_id payload payload_bytes payload_digest record_type refers_to".split()
    )
    expected = [
        (
            page_id,
            body,
            len(body),
            digest(body),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, payload, original_id in cases
        for body in [payload or b""]
    ]
    assert_rows(read_resolved_records(spark, out, *columns), expected)

    raw = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(str(out)).rglob("*.warc.gz")
    )
    assert raw.count(WARC_LIKE_PAYLOAD) == 2
    referenced_ids = set(re.findall(rb"WARC-Refers-To: (\S+)", raw))
    assert len(referenced_ids) == 2 and referenced_ids <= set(
        re.findall(rb"WARC-Record-ID: (\S+)", raw)
    )


def test_write_tolerates_task_failures(spark, out, lose_first_attempts):
    lose_first_attempts(warc)
    rows = [(page_id, "u", b"%d" % (page_id % 50)) for page_id in range(100)]
    write_archives(build_captures_df(spark, rows).repartition(3), str(out))
    assert_rows(read_resolved_records(spark, out, "page_id", "url", "payload"), rows)
    assert len(list(Path(str(out)).rglob("*.draft"))) == 3


def test_payloads_are_not_shuffled(spark, out, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans, materialize = [], warc.materialize
    monkeypatch.setattr(
        warc,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    write_archives(
        build_captures_df(spark, [(n, "u", b"%d" % (n % 3)) for n in range(9)]),
        str(out),
    )
    staging_plan, final_plan = plans
    assert "payload" in staging_plan and "Exchange" not in staging_plan
    assert "payload#" not in final_plan and "Exchange" in final_plan


def test_rerun_after_failure_leaves_no_stale_records(spark, out, monkeypatch):
    rows = [(n, "u", b"%d" % n) for n in range(20)]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(
            SharedPath, "move_to", mock.Mock(side_effect=OSError("power cut"))
        )
        write_archives(build_captures_df(spark, rows).repartition(4), str(out))
    assert len(list(Path(str(out)).rglob("*.warc.gz"))) == 4
    write_archives(build_captures_df(spark, rows).repartition(2), str(out))
    assert_rows(read_resolved_records(spark, out, "page_id", "url", "payload"), rows)


def test_payloads_below_min_bytes_are_not_deduplicated(spark, out):
    rows = [(1, "u", b"a"), (2, "u", b"a"), (3, "u", b"ab"), (4, "u", b"ab")]
    write_archives(build_captures_df(spark, rows), str(out), min_bytes=2)
    expected = [(1, None), (2, None), (3, 4), (4, None)]
    assert_rows(read_resolved_records(spark, out, "page_id", "refers_to"), expected)


def test_resolves_third_party_archives_and_reports_corrupt_files(spark, tmp_path):
    def build_record(record_type, record_id, fields, block):
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <{record_id}>\r\n{fields}"
        return f"{header}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    digest_field = f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'body').hexdigest()}\r\n"
    records = [
        build_record("request", "q", "", "GET /"),
        build_record("revisit", "b", digest_field, ""),
        build_record("revisit", "c", "WARC-Payload-Digest: sha1:LOST\r\n", ""),
        build_record(
            "response",
            "a",
            "Content-Type: application/http\r\n",
            "HTTP/1.1 200\r\n\r\nbody",
        ),
    ]
    (tmp_path / "a+b %.warc").write_bytes(b"".join(records))
    expected = [("<a>", b"body", None), ("<b>", b"body", "<a>"), ("<c>", None, None)]
    assert_rows(
        read_resolved_records(
            spark, tmp_path, "record_id", "payload", "refers_to_record"
        ),
        expected,
    )

    # Deliberately truncate the record.
    (tmp_path / "cut.warc").write_bytes(records[-1][:-8])
    with pytest.raises(Exception, match="cut.warc is damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_output_that_is_not_overwritten(spark, out):
    assert write_archives(build_captures_df(spark, []), str(out)).count() == 0
    assert read_resolved_records(spark, out, "page_id").count() == 0
    with pytest.raises(FileExistsError):
        write_archives(build_captures_df(spark, []), str(out))


def test_sample_pages_round_trip(spark, corpus_dir):
    sql = "SELECT page_id, encode(html), nullif(max(page_id) OVER (PARTITION BY html), page_id)"
    expected = [
        (
            page_id,
            len(body),
            digest(body),
            "response" if original_id is None else "revisit",
            original_id,
        )
        for page_id, body, original_id in fetch_sql_rows(
            corpus_dir, f"{sql} FROM pages"
        )
    ]
    assert_rows(archived_pages(spark, corpus_dir), expected)
