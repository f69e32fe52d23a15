"""Builders for small input tables and files, independent of the code under test."""

import csv
import io
import zipfile
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

NOON = datetime(2025, 5, 1, 12)

TABLE_COLUMNS = {
    "employees": "employee_id company job_title union_name",
    "admissions": "employee_id admission_date received_at",
    "vacations": "employee_id vacation_days received_at",
    "terminations": "employee_id termination_date termination_notice received_at",
    "exclusion_lists": "employee_id list_name received_at",
    "union_calendar": "row_no union_name working_days",
    "state_rates": "row_no state daily_rate",
    "invoice_headers": "header_seq access_key issued_at issuer_name issuer_tax_id "
    "recipient_tax_id invoice_amount file_month",
    "invoice_items": "item_seq access_key description quantity line_amount cfop ncm category "
    "icms ipi pis cofins",
    "webhook_requests": "event_id received_at headers path_params query_params body "
    "webhook_url execution_mode",
    "invoice_questions": "question_id asked_at question date_from date_to cfops ncm "
    "issuer_tax_id category",
    "chat_messages": "question_id asked_at question",
    "everyday_questions": "question_id asked_at question",
    "landing_files": "path modified_at content",
}
_COLUMN_TYPES = {
    **dict.fromkeys(
        ["row_no", "header_seq", "item_seq", "event_id", "question_id"], pa.int64()
    ),
    **dict.fromkeys(["received_at", "asked_at", "modified_at"], pa.timestamp("us")),
    **dict.fromkeys(["date_from", "date_to"], pa.date32()),
    "cfops": pa.list_(pa.string()),
    "content": pa.binary(),
}


def build_arrow_table(name, rows):
    """Build a raw input table from tuples. Omitted trailing columns are null."""
    columns = TABLE_COLUMNS[name].split()
    schema = pa.schema(
        {column: _COLUMN_TYPES.get(column, pa.string()) for column in columns}
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet. Unspecified tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLE_COLUMNS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def drop_column(folder, table, *columns):
    path = Path(folder) / f"{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(list(columns)), path)


def build_zip_bytes(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_csv_bytes(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode()


HEADER_CSV_COLUMNS = [
    "CHAVE DE ACESSO",
    "DATA EMISSÃO",
    "CPF/CNPJ Emitente",
    "VALOR NOTA FISCAL",
]
ITEM_CSV_COLUMNS = [
    "CHAVE DE ACESSO",
    "DESCRIÇÃO DO PRODUTO/SERVIÇO",
    "VALOR TOTAL",
    "CFOP",
]


def build_archive_bytes(headers, items):
    return build_zip_bytes(
        {
            "202501_NFs_Cabecalho.csv": build_csv_bytes([HEADER_CSV_COLUMNS, *headers]),
            "202501_NFs_Itens.csv": build_csv_bytes([ITEM_CSV_COLUMNS, *items]),
        }
    )


SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_xlsx_from_xml(sheet_data, shared_strings="", settings=""):
    """Build an XLSX workbook from raw XML. Its first tab is stored as the second worksheet.

    Styles: 1 a built-in date, 2 a custom date, 3 a number with a quoted "d", 4 a time of day.
    """
    targets = {"worksheet": "worksheets/sheet1.xml", "styles": "/xl/styles.xml"}
    parts = [
        *targets.items(),
        ("worksheet", "worksheets/sheet2.xml"),
        ("sharedStrings", "s.xml"),
    ]
    relationships = "".join(
        f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(parts)
    )
    formats = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165, 20)
    )
    dummy_row = '<row r="1"><c r="A1"><v>999</v></c></row>'
    sheet_template = (
        f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>%s</sheetData></worksheet>'
    )
    return build_zip_bytes(
        {
            "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{settings}<sheets>'
            '<sheet name="B" sheetId="2" r:id="r2"/><sheet name="A" sheetId="1" r:id="r0"/>'
            "</sheets></workbook>",
            "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
            "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>'
            '<numFmt numFmtId="164" formatCode="[$-416]dd/mm/yyyy"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;dias&quot;"/>'
            f"</numFmts><cellXfs>{formats}</cellXfs></styleSheet>",
            "xl/s.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
            "xl/worksheets/sheet1.xml": sheet_template % dummy_row,
            "xl/worksheets/sheet2.xml": sheet_template % sheet_data,
        }
    )


def build_workbook_bytes(rows):
    """Build an XLSX workbook from rows of strings, numbers, dates and ``None``."""

    def to_cell_xml(value):
        if value is None:
            return "<c/>"
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, date):
            return f'<c s="2"><v>{(value - date(1899, 12, 30)).days}</v></c>'
        return f"<c><v>{value}</v></c>"

    return build_xlsx_from_xml(
        "".join(f"<row>{''.join(map(to_cell_xml, row))}</row>" for row in rows)
    )


def payroll_folder(folder, **sheets):
    """Build landing rows for ten payroll workbooks. ``FÉRIAS=rows`` sets one; ``None`` omits it."""
    workbooks = {
        "ATIVOS": [["MATRICULA", "EMPRESA", "TITULO DO CARGO", "Sindicato"]],
        "ADMISSÃO ABRIL": [["MATRICULA", "Admissão"]],
        "FÉRIAS": [["MATRICULA", "DIAS DE FÉRIAS"]],
        "DESLIGADOS": [["MATRICULA", "DATA DEMISSÃO", "COMUNICADO DE DESLIGAMENTO"]],
        "APRENDIZ": [["MATRICULA"]],
        "ESTÁGIO": [["MATRICULA"]],
        "AFASTAMENTOS": [["MATRICULA"]],
        "EXTERIOR": [["Cadastro"]],
        "Base dias uteis": [["Título"], ["SINDICATO", "DIAS"], ["SIND SP", 22]],
        "Base sindicato x valor": [["ESTADO", "VALOR"], ["São Paulo", 40]],
        **{name.replace("_", " "): rows for name, rows in sheets.items()},
    }
    prefix = f"{folder}/" if folder else ""
    return [
        (
            f"{prefix}{name}.xlsx",
            NOON,
            rows if isinstance(rows, bytes) else build_workbook_bytes(rows),
        )
        for name, rows in workbooks.items()
        if rows is not None
    ]
