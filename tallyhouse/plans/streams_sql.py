"""DuckDB reference queries that compute each streaming job's final output from static tables."""

from tallyhouse.plans.shared_sql import LINES, REQUESTS, month, total
from tallyhouse.plans.vouchers_sql import REPORT_SUMS, WITH_REPORT

STREAM_REQUEST_INTAKE = f"""WITH {REQUESTS}
SELECT event_id, received_at,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN access_key IS NULL THEN 'no_key' ELSE 'ok' END
           AS status,
       access_key, issue_date, issuer_tax_id, invoice_amount, len(posted_items) AS n_items
FROM objects LEFT JOIN documents USING (event_id, received_at)"""

STREAM_REQUEST_UPSERT = """
SELECT * FROM (SELECT DISTINCT * FROM webhook_requests)
QUALIFY headers IS NULL
     OR row_number() OVER (PARTITION BY headers ORDER BY received_at DESC, event_id DESC) = 1"""

STREAM_INVOICE_UPSERT = f"""WITH {REQUESTS}
SELECT access_key, event_id, received_at, issued_at, issuer_name, issuer_tax_id, recipient_tax_id,
       invoice_amount, len(posted_items) AS n_items,
       coalesce(list_sum([item.line_amount FOR item IN posted_items]), 0)::DECIMAL(28,2)
           AS item_total
FROM latest"""

STREAM_ISSUER_TOTALS = f"""WITH {REQUESTS}
SELECT issuer_tax_id, {month("issue_date")} AS issue_month, count(*) AS n_invoices,
       {total("invoice_amount")} AS invoice_total
FROM latest GROUP BY ALL"""

STREAM_FEED_HEALTH = f"""WITH {REQUESTS}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_requests,
       count(*) - count(access_key) AS n_rejected, count(DISTINCT access_key) AS n_invoices,
       n_requests - n_rejected - n_invoices AS n_repeats
FROM objects LEFT JOIN documents USING (event_id, received_at) GROUP BY 1"""

STREAM_INVOICE_DELIVERY = """
SELECT header_seq, access_key,
       (SELECT count(*) FROM invoice_items i WHERE i.access_key = h.access_key) AS n_items,
       CASE WHEN right(access_key, 1) BETWEEN '0' AND '5' THEN 200
            ELSE CASE right(access_key, 1) WHEN '6' THEN 201 WHEN '7' THEN 204 WHEN '8' THEN 500 END
       END AS status,
       if(status IN (200, 201), 'sent', 'error') AS outcome
FROM invoice_headers h"""

STREAM_CFOP_TOTALS = f"""WITH {LINES}
SELECT issue_month, cfop, {total("line_amount")} AS total, count(*) AS n_lines
FROM lines GROUP BY issue_month, cfop"""

STREAM_VOUCHER_REFRESH = f"""{WITH_REPORT}
SELECT company, employee_id, count(*) AS n_rows, {REPORT_SUMS}
FROM report GROUP BY company, employee_id"""
