"""SQL fragments shared by the DuckDB reference queries: parsing expressions and typed CTEs."""

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def number(expr: str, data_type: str = "DECIMAL(18,2)") -> str:
    trimmed = f"trim({expr}, ' ')"
    return f"if(regexp_full_match({trimmed}, '{_NUMBER_PATTERN}'), try_cast({trimmed} AS {data_type}), NULL)"


def employee_id(expr: str = "employee_id") -> str:
    decimal_id = number(expr, "DECIMAL(38,19)")
    return f"(CASE WHEN {decimal_id} = trunc({decimal_id}) THEN try_cast({decimal_id} AS BIGINT) END)"


def day(expr: str) -> str:
    return rf"try_cast(regexp_extract({expr}, '^ *(\d\d\d\d-\d\d-\d\d)([ T]|$)', 1) AS DATE)"


def month(date_expr: str) -> str:
    return f"strftime({date_expr}, '%Y-%m')"


def fiscal_code(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '[^0-9]', '', 'g'), '')"


def label(expr: str) -> str:
    return f"nullif(upper(trim({expr}, ' ')), '')"


def total(expr: str, where: str = "true") -> str:
    return f"coalesce(sum({expr}) FILTER ({where}), 0)::DECIMAL(28,2)"


def ratio(numerator: str, denominator: str) -> str:
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"


def format_brl(amount: str) -> str:
    cents = f"(abs({amount}) * 100)::HUGEINT"
    return (
        f"'R$ ' || if({amount} < 0, '-', '') || format('{{:t.}}', {cents} // 100)"
        f" || ',' || lpad(({cents} % 100)::VARCHAR, 2, '0')"
    )


HEADERS = f"""
header_records AS (
    SELECT * REPLACE ({number("invoice_amount")} AS invoice_amount),
           {day("issued_at")} AS issue_date, {month(day("issued_at"))} AS issue_month
    FROM invoice_headers
),
invoices AS (
    SELECT * FROM header_records WHERE access_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY access_key ORDER BY header_seq DESC) = 1
)"""

ITEMS = f"""
items AS (
    SELECT item_seq, access_key, description, {number("quantity", "DECIMAL(18,4)")} AS quantity,
           {number("line_amount")} AS line_amount, {fiscal_code("cfop")} AS cfop, {fiscal_code("ncm")} AS ncm,
           {label("category")} AS category, {number("icms")} AS icms, {number("ipi")} AS ipi,
           {number("pis")} AS pis, {number("cofins")} AS cofins
    FROM invoice_items
)"""

LINES = (
    f"{HEADERS}, {ITEMS}, lines AS (FROM items LEFT JOIN invoices USING (access_key))"
)

REQUESTS = f"""
objects AS (
    SELECT DISTINCT event_id, received_at,
           CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
    FROM webhook_requests
),
documents AS (
    SELECT event_id, received_at, (doc ->> 'chave_acesso') AS access_key,
           (doc ->> '$.cabecalho.data_emissao') AS issued_at,
           (doc ->> '$.cabecalho.razao_social_emitente') AS issuer_name,
           (doc ->> '$.cabecalho.cnpj_emitente') AS issuer_tax_id,
           (doc ->> '$.cabecalho.cnpj_destinatario') AS recipient_tax_id,
           {number("(doc ->> '$.cabecalho.valor_nota_fiscal')")} AS invoice_amount,
           {day("issued_at")} AS issue_date,
           [struct_pack(
               description := (item ->> 'descricao'),
               quantity := {number("(item ->> 'quantidade')", "DECIMAL(18,4)")},
               line_amount := {number("(item ->> 'valor_total')")}
           ) FOR item IN json_extract(doc, '$.itens[*]')] AS posted_items
    FROM objects
    WHERE json_type(doc, 'chave_acesso') = 'VARCHAR' AND (doc ->> 'chave_acesso') <> ''
),
latest AS (
    FROM documents QUALIFY row_number() OVER (
        PARTITION BY access_key ORDER BY received_at DESC, event_id DESC) = 1
)"""


def answers_sql(lines_table: str) -> str:
    """Build a query for the count and total of the lines matching each question's filters."""
    return f"""
    SELECT question_id, count(item_seq) AS n_lines, {total("line_amount")} AS total
    FROM (
        SELECT *, [{fiscal_code("listed")} FOR listed IN cfops] AS codes, {fiscal_code("ncm")} AS ncm_digits,
               {label("category")} AS category_label
        FROM invoice_questions
    ) q LEFT JOIN {lines_table} l
      ON (q.date_from IS NULL OR l.issue_date >= q.date_from)
     AND (q.date_to IS NULL OR l.issue_date <= q.date_to)
     AND (q.ncm IS NULL OR l.ncm = q.ncm_digits)
     AND (q.issuer_tax_id IS NULL OR l.issuer_tax_id = q.issuer_tax_id)
     AND (q.category IS NULL OR l.category = q.category_label)
     AND (coalesce(len(q.codes), 0) = 0 OR list_contains(q.codes, l.cfop))
    GROUP BY question_id"""
