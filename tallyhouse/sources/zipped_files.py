"""Extract the members of large ZIP archives so that each can be read by many tasks in parallel.

Compressed data is not splittable. Decompression is cheap compared with parsing and casting, so a
single task extracts each member once, in chunks, and does nothing else with it.
"""

from __future__ import annotations

import uuid
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.sql import literal
from tallyhouse.operators.columns import derive_columns
from tallyhouse.sources.csv_records import CHUNK_BYTES
from tallyhouse.sources.landing import UNPACKING_ERRORS, UnreadableFileError
from tallyhouse.storage import SharedPath, materialize
from tallyhouse.task_files import open_stream, publish_file

# Small archives are grouped into one task, provided there are enough tasks to use all cores.
_COMPRESSED_BYTES_PER_TASK = 16 << 20
_EXTRACTED_FILES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "location": pa.string(),
        "length": pa.int64(),
        "problem": pa.string(),
    }
)


def _iter_member_chunks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[bytes]:
    """Yield a member's chunks. Read errors mark it unreadable; write errors fail the task."""
    try:
        with archive.open(member) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                yield chunk
    except UNPACKING_ERRORS as error:
        raise UnreadableFileError("unreadable_member", error) from error


def _extract_member(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, folder: str
) -> dict:
    location = f"{folder}/{uuid.uuid4().hex}"
    try:
        with publish_file(location) as file:
            length = sum(map(file.write, _iter_member_chunks(archive, member)))
    except UnreadableFileError as error:
        return {"problem": str(error)}
    return {"location": location, "length": length}


def _extract_archive(
    work_item: dict, suffixes: tuple[str, ...], folder: str
) -> list[dict]:
    path = work_item["path"]
    with open_stream(work_item["location"]) as stream:
        try:
            archive = zipfile.ZipFile(stream)
        except UNPACKING_ERRORS as error:
            return [{"path": path, "problem": f"broken_archive: {error}"}]
        if not any(name.endswith(suffixes) for name in archive.namelist()):
            return [
                {"path": path, "problem": f"no member ends in {' or '.join(suffixes)}"}
            ]
        return [
            {"path": f"{path}/{member.filename}"}
            | _extract_member(archive, member, folder)
            for member in archive.infolist()
            if member.filename.endswith(work_item["ending"])
        ]


def extract_archives(
    files: DataFrame, suffixes: Sequence[str], output_folder: SharedPath
) -> DataFrame:
    """Replace each ``.zip`` in a ``list_files`` listing with its members that match ``suffixes``.

    A member's ``path`` is ``<archive path>/<member name>``, and its ``location`` is the extracted
    file in ``output_folder``. Archives that cannot be opened or have no matching member, and
    members that fail checksum validation, are reported in the ``problem`` column instead.
    """
    is_zip = files["path"].rlike(r"(?i)\.zip\z")
    non_archives = derive_columns(files.where(~is_zip), problem="string(NULL)")
    archives = files.where(is_zip)
    n_archives, n_bytes = archives.selectExpr("count(*)", "sum(length)").first()
    if not n_archives:
        return non_archives
    folder = output_folder.qualified()
    cores = output_folder.spark.sparkContext.defaultParallelism
    n_tasks = min(
        n_archives * len(suffixes), max(cores, n_bytes // _COMPRESSED_BYTES_PER_TASK)
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for work_item in batch.to_pylist():
                extracted = _extract_archive(work_item, tuple(suffixes), folder)
                yield pa.RecordBatch.from_pylist(extracted, _EXTRACTED_FILES_SCHEMA)

    members = (
        archives.selectExpr(
            "path", "location", f"explode({literal(suffixes)}) AS ending"
        )
        .repartitionByRange(n_tasks, "path", "ending")
        .mapInArrow(extract_partition, from_arrow_schema(_EXTRACTED_FILES_SCHEMA))
    )
    return non_archives.unionByName(materialize(members.distinct()))
