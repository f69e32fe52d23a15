"""Column types and mappings from column names to the field names in files and payloads."""

AMOUNT_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,2)"

# Measure name for the sum of all taxes on a line.
ALL_TAXES = "taxes"
TAXES = ("icms", "ipi", "pis", "cofins")

# Typed value columns of invoice headers and items.
HEADER_VALUE_COLUMNS = (
    "issue_date",
    "issuer_name",
    "issuer_tax_id",
    "recipient_tax_id",
    "invoice_amount",
)
ITEM_VALUE_COLUMNS = (
    "description",
    "quantity",
    "line_amount",
    "cfop",
    "ncm",
    "category",
    *TAXES,
)

# Fiscal operation codes (CFOP) that count as sales.
SALES_CFOPS = ("5102", "5105")

# Lists of employees who are ineligible for a voucher.
EXCLUSION_LISTS = ("apprentice", "intern", "on_leave", "abroad")

# State codes that may appear in a union name, paired with the state names in the rate sheet.
STATES = (
    ("SP", "São Paulo"),
    ("RJ", "Rio de Janeiro"),
    ("RS", "Rio Grande do Sul"),
    ("PR", "Paraná"),
)

# File names of the ten workbooks in a payroll folder, keyed by role.
WORKBOOK_NAMES = {
    "employees": "ATIVOS.xlsx",
    "admissions": "ADMISSÃO ABRIL.xlsx",
    "vacations": "FÉRIAS.xlsx",
    "terminations": "DESLIGADOS.xlsx",
    "apprentice": "APRENDIZ.xlsx",
    "intern": "ESTÁGIO.xlsx",
    "on_leave": "AFASTAMENTOS.xlsx",
    "abroad": "EXTERIOR.xlsx",
    "union_calendar": "Base dias uteis.xlsx",
    "state_rates": "Base sindicato x valor.xlsx",
}

# Column headings of the employee-level workbooks, keyed by role.
SHEET_HEADINGS = {
    "employees": {
        "employee_id": "MATRICULA",
        "company": "EMPRESA",
        "job_title": "TITULO DO CARGO",
        "union_name": "Sindicato",
    },
    "admissions": {"employee_id": "MATRICULA", "admission_date": "Admissão"},
    "vacations": {"employee_id": "MATRICULA", "vacation_days": "DIAS DE FÉRIAS"},
    "terminations": {
        "employee_id": "MATRICULA",
        "termination_date": "DATA DEMISSÃO",
        "termination_notice": "COMUNICADO DE DESLIGAMENTO",
    },
    "apprentice": {"employee_id": "MATRICULA"},
    "intern": {"employee_id": "MATRICULA"},
    "on_leave": {"employee_id": "MATRICULA"},
    "abroad": {"employee_id": "Cadastro"},
}

# Voucher report file names, and its columns in output order mapped to their workbook headings.
REPORT_FILE_STEM = "VR_MENSAL_CALCULADO"
OUTGOING_REPORT_NAME = "saida/VR_MENSAL_CALCULADA.xlsx"
REPORT_HEADINGS = {
    "employee_id": "MATRICULA",
    "company": "EMPRESA",
    "job_title": "TITULO DO CARGO",
    "union_name": "Sindicato",
    "state": "ESTADO",
    "working_days": "DIAS_UTEIS",
    "vacation_days": "DIAS DE FÉRIAS",
    "admission_date": "Admissão",
    "termination_date": "DATA DEMISSÃO",
    "termination_notice": "COMUNICADO DE DESLIGAMENTO",
    "final_days": "DIAS_FINAIS",
    "daily_rate": "VALOR_DIA",
    "total_amount": "VALOR_VR",
    "employer_amount": "EMPRESA_R$",
    "employee_amount": "COLAB_R$",
}

# Invoice CSV file name suffixes and normalised column names.
HEADER_FILE_SUFFIX = "_NFs_Cabecalho.csv"
ITEM_FILE_SUFFIX = "_NFs_Itens.csv"
HEADER_CSV_NAMES = {
    "access_key": "chave_de_acesso",
    "issued_at": "data_emissão",
    "issuer_name": "razão_social_emitente",
    "issuer_tax_id": "cpf/cnpj_emitente",
    "recipient_tax_id": "cnpj_destinatário",
    "invoice_amount": "valor_nota_fiscal",
}
ITEM_CSV_NAMES = {
    "access_key": "chave_de_acesso",
    "description": "descrição_do_produto/serviço",
    "quantity": "quantidade",
    "line_amount": "valor_total",
    "cfop": "cfop",
    "ncm": "ncm",
    "category": "categoria",
    "icms": "icms",
    "ipi": "ipi",
    "pis": "pis",
    "cofins": "cofins",
}

# Field names of the JSON invoice payload.
PAYLOAD_KEY = "chave_acesso"
PAYLOAD_HEADER = "cabecalho"
PAYLOAD_ITEMS = "itens"
PAYLOAD_HEADER_FIELDS = {
    "issued_at": "data_emissao",
    "issuer_name": "razao_social_emitente",
    "issuer_tax_id": "cnpj_emitente",
    "recipient_tax_id": "cnpj_destinatario",
    "invoice_amount": "valor_nota_fiscal",
}
PAYLOAD_ITEM_FIELDS = {
    "description": "descricao",
    "quantity": "quantidade",
    "line_amount": "valor_total",
}

# Sort key that orders posted requests from earliest to latest; event_id breaks ties.
ARRIVAL_ORDER = ("received_at", "event_id")
