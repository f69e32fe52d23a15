"""DuckDB reference queries for the jobs that publish, deliver and update invoices."""

from tallyhouse.plans.shared_sql import (
    HEADERS,
    ITEMS,
    LINES,
    REQUESTS,
    answers_sql,
    month,
    total,
)

INVOICE_MONTH_STORE = f"""WITH {HEADERS}, {ITEMS}
SELECT issue_month, count(*) AS n_invoices, {total("invoice_amount")} AS invoice_total,
       coalesce(sum(n), 0)::BIGINT AS n_lines, {total("summed")} AS line_total
FROM invoices LEFT JOIN (
    SELECT access_key, count(*) AS n, sum(line_amount) AS summed FROM items GROUP BY access_key
) USING (access_key)
GROUP BY issue_month"""

INVOICE_DOCUMENTS = f"""WITH {HEADERS}, {ITEMS}
SELECT header_seq, access_key AS chave_acesso,
       struct_pack(data_emissao := issued_at, razao_social_emitente := issuer_name,
                   cnpj_emitente := issuer_tax_id, cnpj_destinatario := recipient_tax_id,
                   valor_nota_fiscal := invoice_amount) AS cabecalho,
       coalesce((
           SELECT list(struct_pack(descricao := description, quantidade := quantity,
                                   valor_total := line_amount) ORDER BY item_seq)
           FROM items WHERE items.access_key = header_records.access_key), []) AS itens
FROM header_records"""

INVOICE_DELIVERY_RETRY = f"""WITH {HEADERS}
SELECT access_key, if(right(access_key, 1) BETWEEN '0' AND '6', 1, 2) AS last_round,
       CASE right(access_key, 1) WHEN '6' THEN 201 WHEN '8' THEN 500 ELSE 200 END AS status,
       if(status = 500, 'error', 'sent') AS outcome
FROM invoices"""

_HEADER_COLUMNS = "access_key, issued_at, issuer_name, issuer_tax_id, recipient_tax_id, invoice_amount"

INVOICE_HEADER_MERGE = f"""WITH {HEADERS}, {REQUESTS}
SELECT {_HEADER_COLUMNS}, event_id,
       if(access_key IN (SELECT access_key FROM invoices), 'updated', 'inserted') AS action
FROM latest
UNION ALL
SELECT {_HEADER_COLUMNS}, NULL, 'kept' FROM invoices ANTI JOIN latest USING (access_key)"""

_DIFFERING_FIELDS = ", ".join(
    f"if(p.{name} IS DISTINCT FROM s.{name}, '{name}', NULL)"
    for name in _HEADER_COLUMNS.split(", ")[1:]
)

INVOICE_MERGE_PREVIEW = f"""WITH {HEADERS}, {REQUESTS}
SELECT access_key, event_id,
       CASE WHEN header_seq IS NULL THEN 'new'
            WHEN coalesce({_DIFFERING_FIELDS}) IS NULL THEN 'same' ELSE 'changed' END AS effect,
       if(header_seq IS NULL, '', concat_ws(',', {_DIFFERING_FIELDS})) AS changed_fields,
       s.issue_month AS stored_month, {month("p.issue_date")} AS posted_month,
       (coalesce(p.invoice_amount, 0)::DECIMAL(27,2) - coalesce(s.invoice_amount, 0))::DECIMAL(28,2)
           AS amount_change
FROM latest p LEFT JOIN invoices s USING (access_key)"""

INVOICE_CORRECTION_DELIVERY = f"""WITH {HEADERS}, {ITEMS}, {REQUESTS},
loaded_items AS (
    SELECT access_key, list(struct_pack(description, quantity, line_amount) ORDER BY item_seq) items
    FROM items GROUP BY access_key
),
compared AS (
    SELECT access_key, right(access_key, 1) AS digit, header_seq IS NOT NULL AS was_loaded,
           coalesce({_DIFFERING_FIELDS}) IS NOT NULL
               OR posted_items IS DISTINCT FROM coalesce(l.items, []) AS differs,
           NOT was_loaded OR (differs AND digit NOT BETWEEN '0' AND '6') AS is_passed_on
    FROM latest p LEFT JOIN invoices s USING (access_key)
        LEFT JOIN loaded_items l USING (access_key)
)
SELECT access_key, if(was_loaded AND is_passed_on, 2, 1) AS revision,
       CASE WHEN digit = '8' THEN 500 WHEN is_passed_on OR digit BETWEEN '0' AND '5' THEN 200
            WHEN digit = '6' THEN 201 WHEN digit = '7' THEN 204 END AS status,
       if(status IN (200, 201), 'sent', 'error') AS outcome,
       is_passed_on OR NOT differs AS is_current
FROM compared"""

INVOICE_ITEM_MERGE = f"""WITH {ITEMS}, {REQUESTS}
SELECT access_key, row_number() OVER (PARTITION BY access_key ORDER BY item_seq)::INT AS item_no,
       description, quantity, line_amount, 'stored' AS origin
FROM items ANTI JOIN latest USING (access_key) WHERE access_key NOT NULL
UNION ALL
SELECT access_key, generate_subscripts(posted_items, 1)::INT,
       unnest(posted_items, recursive := true), 'posted'
FROM latest"""

INVOICE_FEED_TO_ANSWERS = f"""WITH {LINES}, {REQUESTS},
posted AS (
    SELECT event_id AS item_seq, access_key, issue_date, issuer_tax_id,
           unnest(posted_items, recursive := true)
    FROM latest
),
first_codes AS (
    SELECT access_key, description, cfop, ncm, category FROM items
    QUALIFY row_number() OVER (PARTITION BY access_key, description ORDER BY item_seq) = 1
),
corrected AS (
    FROM lines ANTI JOIN latest USING (access_key)
    UNION ALL BY NAME FROM posted LEFT JOIN first_codes USING (access_key, description)
)
SELECT question_id, if(now.n_lines > 0, 'answered', 'no_data') AS status, now.n_lines, now.total,
       was.total AS previous_total, (now.total - was.total)::DECIMAL(28,2) AS total_change
FROM ({answers_sql("corrected")}) now JOIN ({answers_sql("lines")}) was USING (question_id)"""

INVOICE_VERSION_HISTORY = f"""WITH {REQUESTS},
compared AS (
    SELECT *, row(issued_at, issuer_name, issuer_tax_id, recipient_tax_id, invoice_amount,
                  posted_items) AS content,
           content IS DISTINCT FROM lag(content) OVER (
               PARTITION BY access_key ORDER BY received_at, event_id) AS is_new
    FROM documents
),
numbered AS (
    SELECT *, sum(is_new::INT) OVER (
        PARTITION BY access_key ORDER BY received_at, event_id)::INT AS version_no
    FROM compared
)
SELECT access_key, version_no, event_id, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY access_key ORDER BY version_no) AS valid_to,
       n_posts, invoice_amount, len(posted_items) AS n_items
FROM (SELECT *, count(*) OVER (PARTITION BY access_key, version_no) AS n_posts FROM numbered)
WHERE is_new"""

INVOICE_FEED_COVERAGE = f"""WITH {HEADERS}, {REQUESTS}
SELECT if(header_seq IS NULL, p.issuer_tax_id, s.issuer_tax_id) AS issuer_tax_id,
       CASE WHEN event_id IS NULL THEN 'not_posted' WHEN header_seq IS NULL THEN 'not_stored'
            WHEN s.invoice_amount IS DISTINCT FROM p.invoice_amount THEN 'other_amount'
            ELSE 'same_amount' END AS status,
       count(*) AS n_invoices, {total("s.invoice_amount")} AS stored_total,
       {total("p.invoice_amount")} AS posted_total
FROM invoices s FULL JOIN latest p USING (access_key) GROUP BY 1, 2"""
