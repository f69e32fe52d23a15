"""Pure-Python reference reader that parses landing-zone invoice files record by record."""

import csv
import io
import re
import zipfile
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

from tallyhouse.schemas import HEADER_CSV_NAMES, ITEM_CSV_NAMES, TAXES

_DECIMAL_SCALES = {
    "quantity": 4,
    **dict.fromkeys(["invoice_amount", "line_amount", *TAXES], 2),
}


def _parse_cell(name, cell):
    if name in _DECIMAL_SCALES:
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell):
            return None
        return Decimal(cell).quantize(
            Decimal(10) ** -_DECIMAL_SCALES[name], ROUND_HALF_UP
        )
    if name in ("cfop", "ncm"):
        return re.sub("[^0-9]", "", cell) or None
    return (cell.strip(" ").upper() if name == "category" else cell) or None


def _date(cell):
    try:
        return date.fromisoformat(re.match(r" *(\d{4}-\d\d-\d\d)([ T]|$)", cell)[1])
    except (TypeError, ValueError):
        return None


def read_csv(content, column_mapping):
    """Return typed records and missing column names. Raise ``ValueError`` if unreadable."""
    csv.field_size_limit(2**30)
    rows = [
        row
        for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if row
    ]
    names = [name.strip(" ").lower().replace(" ", "_") for name in (rows or [[]])[0]]
    if "chave_de_acesso" not in names or len(set(map(len, rows))) > 1:
        raise ValueError("unreadable")
    records = []
    for row_no, row in enumerate(rows[1:], start=1):
        cells = dict(reversed(list(zip(names, row))))
        values = {
            name: _parse_cell(name, cells.get(source, ""))
            for name, source in column_mapping.items()
        }
        issue_date = _date(values.get("issued_at"))
        records.append(SimpleNamespace(row_no=row_no, issue_date=issue_date, **values))
    return records, [
        source for source in column_mapping.values() if source not in names
    ]


def read_archive(path, modified_at, content):
    archive = SimpleNamespace(
        path=path, modified_at=modified_at, headers=[], items=[], status="ok"
    )
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(content))
        archive.status = "wrong_members"
        (header_name,) = [
            n for n in zip_file.namelist() if n.endswith("_NFs_Cabecalho.csv")
        ]
        (item_name,) = [n for n in zip_file.namelist() if n.endswith("_NFs_Itens.csv")]
        archive.status = "unreadable_member"
        headers, missing_header_cols = read_csv(
            zip_file.read(header_name), HEADER_CSV_NAMES
        )
        archive.items, missing_item_cols = read_csv(
            zip_file.read(item_name), ITEM_CSV_NAMES
        )
    except (ValueError, zipfile.BadZipFile):
        archive.status = archive.status.replace("ok", "broken_archive")
        return archive
    archive.status, archive.headers, archive.missing = (
        "ok",
        headers,
        sorted(missing_header_cols + missing_item_cols),
    )
    for header in headers:
        key = header.access_key
        header.path = path
        header.items = [
            item for item in archive.items if key and item.access_key == key
        ]
    return archive


def get_latest_headers(archives):
    """Return the latest header for each access key, with its ``items`` from the same archive."""
    sorted_archives = sorted(
        archives, key=lambda archive: (archive.modified_at, archive.path)
    )
    headers = [header for archive in sorted_archives for header in archive.headers]
    return list(
        {header.access_key: header for header in headers if header.access_key}.values()
    )


def total(records, name):
    return sum((getattr(record, name) or 0 for record in records), Decimal("0.00"))
