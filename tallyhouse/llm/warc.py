"""Write and read deduplicated WARC archives, and resolve their revisit records.

Each task first writes all its pages as response records to a staging file (a draft). Only the
headers are shuffled, by payload digest and with partial aggregation, to find duplicates. Each
resulting revisit is sent to the task that turns its draft into an archive. Payloads are never
shuffled. Reads and writes stream record by record, so archives can be arbitrarily large.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.sql import alias_columns
from tallyhouse.llm.tasks import SLICE_BYTES, iter_slices
from tallyhouse.llm.warc_records import (
    build_gzipped_record,
    parse_records,
    extract_payload,
    sha1_base32,
)
from tallyhouse.operators.columns import union_all
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.storage import SharedPath, materialize, scratch_folder
from tallyhouse.task_files import open_file, publish_file

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_BYTES = 512
# Each record occupies the byte range [start, end) in the draft file of partition ``part``.
_HEADERS = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "digest": pa.binary(),
        "n_bytes": pa.int64(),
    }
    | {"part": pa.int32(), "draft": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_RECORDS = pa.schema(
    {
        "archive": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so the URL cannot break its header field."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def _build_capture_record(
    capture: dict, run: uuid.UUID, date: str, media_type: str
) -> bytes:
    def make_record_id(page_id: int | None, url: str | None) -> str:
        return f"<{uuid.uuid5(run, repr((page_id, url, capture['digest']))).urn}>"

    fields = {
        "WARC-Type": "revisit" if "original_id" in capture else "response",
        "WARC-Record-ID": make_record_id(capture["page_id"], capture["url"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['digest']).decode()}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if "original_id" in capture:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(
                capture["original_id"], capture["original_url"]
            ),
            "WARC-Refers-To-Target-URI": _escape_target_uri(capture["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: {media_type}\r\nContent-Length: {capture['n_bytes']}"
    return build_gzipped_record(
        fields, f"{http_headers}\r\n\r\n".encode() + capture.get("payload", b"")
    )


def _build_warcinfo_record(file_name: str, run: uuid.UUID, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(run, file_name).urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return build_gzipped_record(
        fields, b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"
    )


@dataclass(frozen=True)
class _WarcWriter:
    """Executor-side writer for one run, targeting the ``drafts`` and ``archives`` folders."""

    drafts: str
    archives: str
    run: uuid.UUID
    date: str
    media_type: str

    def _record(self, capture: dict) -> bytes:
        return _build_capture_record(capture, self.run, self.date, self.media_type)

    def write_draft(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Each attempt has a draft of its own, since a retry may get its rows in another order."""
        slices = iter_slices(
            batches, lambda batch: pc.binary_length(batch["payload"]).to_numpy()
        )
        if (first := next(slices, None)) is None:
            return
        draft = {"part": TaskContext.get().partitionId(), "draft": uuid.uuid4().hex}
        offset = 0
        with publish_file(f"{self.drafts}/{draft['draft']}") as file:
            for batch in chain([first], slices):
                captures = batch.to_pylist()
                for capture in captures:
                    capture["digest"] = hashlib.sha1(capture["payload"]).digest()
                    capture |= draft | {
                        "n_bytes": len(capture["payload"]),
                        "start": offset,
                    }
                    capture["end"] = offset = offset + file.write(self._record(capture))
                yield pa.RecordBatch.from_pylist(captures, _HEADERS)

    def finish_drafts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Copy each draft to an archive, replacing duplicate responses with revisit records.

        Expects each draft's revisits sorted by offset, followed by an end-of-file marker row.
        """
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (part, draft), draft_rows in groupby(rows, itemgetter("part", "draft")):
            name, offset = f"part-{part:06d}.warc.gz", 0
            with (
                open_file(f"{self.drafts}/{draft}") as source,
                publish_file(f"{self.archives}/{name}") as file,
            ):
                file.write(_build_warcinfo_record(name, self.run, self.date))
                for row in draft_rows:
                    for start in range(offset, row["start"], SLICE_BYTES):
                        file.write(
                            source.read_at(
                                min(SLICE_BYTES, row["start"] - start), start
                            )
                        )
                    if row["n_records"] is None:
                        file.write(self._record(row))
                        offset = row["end"]
                stats = {"n_records": [row["n_records"]], "n_bytes": [file.tell()]}
            yield pa.record_batch({"archive": [f"archives/{name}"], **stats})


def _find_revisits(headers: DataFrame, min_bytes: int) -> DataFrame:
    """Return the headers of duplicate payloads, with the page id and URL of each original."""
    originals = (
        headers.where(F.col("n_bytes") >= min_bytes)
        .groupBy("digest")
        .agg(
            F.count("*").alias("n_copies"),
            F.max(F.struct("page_id", "url")).alias("original"),
        )
        .where("n_copies > 1")
        .selectExpr(
            "digest", "original.page_id AS original_id", "original.url AS original_url"
        )
    )
    return skew_safe_join(headers, originals, ["digest"], "inner").where(
        "page_id < original_id"
    )


def write_archives(
    captures: DataFrame,
    folder: str,
    *,
    min_bytes: int = 0,
    media_type: str = "text/html; charset=utf-8",
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``(page_id, url, payload)`` rows as WARC records with new headers, one file per task.

    Identical payloads of at least ``min_bytes`` are deduplicated: the row with the largest
    ``page_id`` is written as a response and the others as revisits of it. A null payload is written
    as empty and a null URL as ``about:blank``. A row with a null ``page_id`` is always a response,
    and duplicate rows produce duplicate records. Empty input produces no files, and extra columns
    are ignored. Each task holds one slice, or one oversized page, in memory.

    The files are committed together to ``folder/archives``, which is never overwritten; a job that
    fails before the commit can be rerun. Returns ``(archive, n_records, n_bytes)``.
    """
    spark, run = captures.sparkSession, uuid.uuid4()
    root = SharedPath(spark, str(folder))
    output_dir = root / "archives"
    temp_dir = root / f"_unfinished-{run.hex}"
    if output_dir.exists():
        raise FileExistsError(f"{output_dir} exists already")
    temp_dir.make_folder()
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    pages = captures.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(binary(payload), X'') payload",
    )
    with scratch_folder(spark) as drafts_dir:
        writer = _WarcWriter(
            drafts_dir.qualified(), temp_dir.qualified(), run, date, media_type
        )
        headers = materialize(
            pages.mapInArrow(writer.write_draft, from_arrow_schema(_HEADERS))
        )
        eof_markers = headers.groupBy("part", "draft").agg(
            *alias_columns(start="max(end)", n_records="count(*)")
        )
        n_partitions = (headers.agg(F.max("part")).first()[0] or 0) + 1
        manifest = materialize(
            union_all([_find_revisits(headers, min_bytes), eof_markers])
            .repartitionById(n_partitions, "part")
            .sortWithinPartitions("part", "start")
            .mapInArrow(
                writer.finish_drafts, "archive string, n_records long, n_bytes long"
            )
        )
    temp_dir.move_to(output_dir)
    return manifest


def _parse_payload_digest(fields: dict[str, str]) -> str | None:
    """Return the payload digest as unprefixed base32, converting the hex that some writers use."""
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2].upper()
    is_hex = re.fullmatch("[0-9A-F]{40}", digest)
    return (
        base64.b32encode(bytes.fromhex(digest)).decode() if is_hex else digest or None
    )


def _read_captures(path: str, with_payloads: bool) -> Iterator[dict]:
    with open_file(path) as file:
        stream = io.BufferedReader(file, SLICE_BYTES)
        for fields, block in parse_records(
            gzip.open(stream) if path.endswith(".gz") else stream
        ):
            record = {
                "archive": path,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                "url": fields.get("warc-target-uri"),
                "captured_at": fields.get("warc-date"),
            }
            if record["record_type"] == "revisit":
                yield record | {"payload_digest": _parse_payload_digest(fields)}
            elif record["record_type"] == "response":
                payload = extract_payload(fields, block)
                record |= {
                    "payload_digest": sha1_base32(payload),
                    "payload_bytes": len(payload),
                }
                yield record | {"payload": payload} if with_payloads else record


def read_archives(
    spark: SparkSession, folder: str, *, with_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from all ``.warc`` and ``.warc.gz`` files under a folder.

    Returns ``archive, record_type, record_id, page_id, url, captured_at, payload_digest,
    payload_bytes, payload``. A response's digest is computed from its payload. A revisit's digest
    comes from its header, and its length and payload are null. A corrupt archive fails the job with
    an error that includes its path.
    """

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            try:
                for record in _read_captures(path, with_payloads):
                    records.append(record)
                    n_bytes += _HEADER_BYTES + len(record.get("payload", b""))
                    if n_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORDS)
                        records, n_bytes = [], 0
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error
        yield pa.RecordBatch.from_pylist(records, _RECORDS)

    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = spark.read.load(str(folder), "binaryFile", **options)
    paths = files.selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path"
    )
    return paths.mapInArrow(read_records, from_arrow_schema(_RECORDS))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit from ``read_archives`` with its original response's length and payload.

    Adds ``refers_to`` and ``refers_to_record``, the original's ``page_id`` and ``record_id``. If
    several responses share a digest, the original is the one with the largest ``page_id``, then
    ``record_id``. Unmatched revisits keep their nulls. ``records`` is scanned three times.
    """
    latest = F.max(F.struct("page_id", "record_id", "payload_bytes", "payload"))
    responses = records.where("record_type = 'response'")
    originals = responses.groupBy("payload_digest").agg(latest.alias("original"))
    revisits = records.where("record_type = 'revisit'").select(*_RECORDS.names)
    resolved = skew_safe_join(revisits, originals, ["payload_digest"]).withColumns(
        {
            "payload_bytes": F.col("original.payload_bytes"),
            "payload": F.col("original.payload"),
            "refers_to": F.col("original.page_id"),
            "refers_to_record": F.col("original.record_id"),
        }
    )
    return resolved.drop("original").unionByName(
        responses.select(*_RECORDS.names), allowMissingColumns=True
    )
