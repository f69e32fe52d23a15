"""Read ZIP archive members without the central directory, for use inside a Spark task.

The central directory is at the end of the archive, so a truncated upload has none. However, each
member has its own local header, with a checksum either there or in a trailing data descriptor.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from tallyhouse.sources.csv_records import iter_line_chunks, skip_byte_order_mark

# Local file header: signature, flags, compression method, CRC-32, compressed size, and the lengths
# of the name and extra fields. If the trailer flag is set, the CRC and sizes follow the data in a
# data descriptor, which may start with its own signature.
_LOCAL_HEADER_FORMAT = "<4s2xHH4xII4xHH"
_LOCAL_HEADER_BYTES = struct.calcsize(_LOCAL_HEADER_FORMAT)
_SIGNATURE = b"PK\3\4"
_TRAILER_MARK = b"PK\7\10"
_TRAILER_FLAG = 8
_LONGEST_TRAILER = 24
# A compressed size of 0xFFFFFFFF means the actual size is in the ZIP64 extra field with this tag.
_ZIP64_SIZE, _ZIP64_TAG = 0xFFFFFFFF, 1
_READ_CHUNK_BYTES = 256 << 10


class ZipMember(NamedTuple):
    """The byte range of a member's compressed data and its number of usable uncompressed bytes.

    ``damage`` may be ``cut_off`` (truncated; only complete lines are usable) or ``corrupt``
    (nothing is usable). Members that are encrypted, or neither stored nor deflated, fail checksum
    validation.
    """

    name: str
    start: int
    end: int
    is_deflated: bool
    n_bytes: int = 0
    damage: str | None = None


class _MemberReader(io.RawIOBase):
    """Reads a member's available bytes. Multiple readers can interleave reads on one archive."""

    def __init__(self, archive: io.BufferedReader, member: ZipMember):
        self._archive = archive
        self._member = member
        self._offset = member.start
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def _fetch(self, n_bytes: int) -> bytes:
        self._archive.seek(self._offset)
        raw = self._archive.read(min(n_bytes, self._member.end - self._offset))
        self._offset += len(raw)
        return raw

    def _inflate(self, n_bytes: int) -> bytes:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._fetch(
                _READ_CHUNK_BYTES
            )
            if (
                data := self._inflater.decompress(compressed, n_bytes)
            ) or not compressed:
                return data
        return b""

    def readinto(self, buffer: memoryview) -> int:
        data = (self._inflate if self._member.is_deflated else self._fetch)(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    @property
    def marked_end(self) -> int | None:
        """The end offset of the deflate stream, or ``None`` if its end has not been reached."""
        return (
            self._offset - len(self._inflater.unused_data)
            if self._inflater.eof
            else None
        )


def _get_compressed_size(declared_size: int, extra: bytes) -> int:
    while declared_size == _ZIP64_SIZE and len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_TAG:
            return int.from_bytes(extra[12:20], "little")
        extra = extra[4 + length :]
    return declared_size


def _read_data_descriptor(
    archive: io.BufferedReader, offset: int
) -> tuple[int | None, int]:
    """Return the CRC at ``offset`` (``None`` if truncated) and the next candidate header offset."""
    archive.seek(offset)
    descriptor = archive.read(_LONGEST_TRAILER + len(_SIGNATURE))
    crc_bytes = descriptor.removeprefix(_TRAILER_MARK)[:4]
    crc = int.from_bytes(crc_bytes, "little") if len(crc_bytes) == 4 else None
    return crc, offset + max(descriptor.rfind(_SIGNATURE), 0)


def _verified(
    archive: io.BufferedReader,
    member: ZipMember,
    expected_crc: int | None,
    has_descriptor: bool,
) -> tuple[ZipMember, int]:
    """Decompress and validate a member. Return it with the next candidate header offset."""
    reader = _MemberReader(archive, member)
    next_offset = member.end
    crc = n_bytes = last_line_end = 0
    try:
        while chunk := reader.read(_READ_CHUNK_BYTES):
            if b"\n" in chunk:
                last_line_end = n_bytes + chunk.rindex(b"\n") + 1
            crc, n_bytes = zlib.crc32(chunk, crc), n_bytes + len(chunk)
    except zlib.error:
        return member._replace(damage="corrupt"), next_offset
    if has_descriptor and reader.marked_end:
        expected_crc, next_offset = _read_data_descriptor(archive, reader.marked_end)
    if expected_crc is None:
        return member._replace(n_bytes=last_line_end, damage="cut_off"), next_offset
    if expected_crc != crc:
        return member._replace(damage="corrupt"), next_offset
    return member._replace(n_bytes=n_bytes), next_offset


def iter_members(archive: io.BufferedReader) -> Iterator[ZipMember]:
    """Yield members from the start of the archive until no valid local header follows."""
    archive_size = archive.seek(0, io.SEEK_END)
    offset = 0
    while offset + _LOCAL_HEADER_BYTES <= archive_size:
        archive.seek(offset)
        header = archive.read(_LOCAL_HEADER_BYTES)
        signature, flags, method, crc, compressed_size, *field_lengths = struct.unpack(
            _LOCAL_HEADER_FORMAT, header
        )
        if (
            signature != _SIGNATURE
            or archive.tell() + sum(field_lengths) > archive_size
        ):
            return
        name, extra = map(archive.read, field_lengths)
        start = archive.tell()
        is_deflated = method == zipfile.ZIP_DEFLATED
        # Only deflate streams mark their own end, so other members' descriptors cannot be located.
        has_descriptor = is_deflated and bool(flags & _TRAILER_FLAG)
        end = (
            archive_size
            if has_descriptor
            else start + _get_compressed_size(compressed_size, extra)
        )
        member = ZipMember(
            name.decode(errors="replace"), start, min(end, archive_size), is_deflated
        )
        expected_crc = None if has_descriptor or end > archive_size else crc
        member, offset = _verified(archive, member, expected_crc, has_descriptor)
        yield member


def iter_member_line_chunks(
    archive: io.BufferedReader, member: ZipMember
) -> Iterator[bytes]:
    """Apply ``iter_line_chunks`` to a member's usable bytes, skipping any byte order mark."""
    stream = io.BufferedReader(_MemberReader(archive, member), _READ_CHUNK_BYTES)
    return iter_line_chunks(
        stream, member.n_bytes and member.n_bytes - skip_byte_order_mark(stream)
    )
