"""Serialize and parse individual WARC 1.1 records."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_WBITS = 31


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_gzipped_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so it can be read directly from its offset."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
    record = b"".join([f"WARC/1.1\r\n{headers}\r\n".encode(), block, b"\r\n\r\n"])
    return compressor.compress(record) + compressor.flush()


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Raises ValueError if a record is malformed or truncated.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A record starts with {line[:20]!r}")
        fields, name = {}, None
        while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if name and header_line[0] in " \t":
                fields[name] = f"{fields[name]} {header_line.strip()}".lstrip()
            else:
                raw_name, _, value = header_line.partition(":")
                name = raw_name.lower()
                fields[name] = value.strip(" \t")
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("A record is cut short")
        yield fields, block


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the block with any HTTP headers stripped. Transfer encodings are not decoded."""
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(b"\r\n\r\n")[2] if is_http else block
